"""DuckDB SQL equivalents of the scoring jobs."""

from starsift.plans.shared_sql import (
    WORD_PATTERN,
    collapse_whitespace,
    with_lexicon_scores,
    with_model_scores,
    with_served_predictions,
    star_label,
    contextual_word_valences,
)

LEXICON_WORD_VALENCES = f"""
SELECT review_id, word_no, token, valence
FROM reviews JOIN {contextual_word_valences("reviews")} USING (text) WHERE valence IS NOT NULL
"""

LEXICON_SCORES = f"""
SELECT review_id, lex_neg, lex_neu, lex_pos, lex_compound, lexicon_label
FROM {with_lexicon_scores("reviews")}
"""

LEXICON_SENTIMENT_BY_RATING = f"""
SELECT score, lexicon_label, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY score) AS share
FROM {with_lexicon_scores("reviews")} WHERE {collapse_whitespace("text")} <> '' GROUP BY score, lexicon_label
"""

LEXICON_GAPS = f"""
WITH words AS (
    SELECT token, count(*) AS n_reviews, avg(score) AS avg_score,
        (avg(score) - (SELECT avg(score) FROM reviews)) * sqrt(count(*)) AS evidence
    FROM (SELECT DISTINCT review_id, score,
        lower(unnest(regexp_extract_all(text, '{WORD_PATTERN}'))) AS token FROM reviews)
    WHERE score IS NOT NULL AND token NOT IN (SELECT token FROM lexicon) GROUP BY token
)
SELECT * FROM words ORDER BY abs(evidence) DESC, token LIMIT 100
"""

MODEL_PROBABILITIES = f"""
SELECT review_id, model_neg, model_neu, model_pos, model_label FROM {with_model_scores("reviews")}
"""

SCORE_REVIEWS = f"""
WITH polar AS {with_lexicon_scores("reviews")}
SELECT review_id, cleaned_text, prediction, class_id, confidence,
    CASE WHEN NOT failed THEN lex_compound END AS lex_compound, failed
FROM {with_served_predictions("polar")}
"""

SCORE_WITH_BOTH_MODELS = f"""
WITH polar AS {with_lexicon_scores("reviews")}
SELECT review_id, score, {star_label()} AS true_label, lex_neg, lex_neu, lex_pos, lex_compound,
    model_neg, model_neu, model_pos, lexicon_label, model_label
FROM {with_model_scores("polar")} WHERE text IS NOT NULL AND score IS NOT NULL
"""

PRODUCT_SENTIMENT_SCORECARD = f"""
SELECT product_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
    avg(score) AS avg_score,
    count(*) FILTER (prediction = 'negative') AS n_negative,
    count(*) FILTER (prediction = 'neutral') AS n_neutral,
    count(*) FILTER (prediction = 'positive') AS n_positive,
    count(*) FILTER (prediction = 'unknown') AS n_unknown,
    count(*) FILTER (prediction = 'positive' AND score < 3 OR prediction = 'negative' AND score > 3)
        AS contradictions
FROM {with_served_predictions("reviews")} WHERE product_id IS NOT NULL GROUP BY ALL
"""
