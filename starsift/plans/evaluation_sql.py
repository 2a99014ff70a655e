"""DuckDB reference queries for the evaluation reports."""

from starsift.plans.shared_sql import (
    argmax_class,
    class_name,
    polarity_label,
    round_half_up,
    star_label,
)

_LABELLED = f"""(
    SELECT *, {polarity_label()} AS lexicon_label,
        {argmax_class("model_neg", "model_neu", "model_pos")} AS class_id,
            {class_name()} AS model_label
    FROM model_scores)"""

_WITH_GROUND_TRUTH = f"""(
    SELECT *, {star_label()} AS truth
    FROM {_LABELLED} JOIN reviews USING (review_id) WHERE score IS NOT NULL)"""

_CLASSES = "unnest(['negative', 'neutral', 'positive'])"
_SCORERS = "(SELECT unnest(['lexicon', 'model']) AS scorer)"


def _unpivot_predictions(relation: str) -> str:
    return f"""(SELECT truth, unnest(['lexicon', 'model']) AS scorer,
        unnest([lexicon_label, model_label]) AS guess FROM {relation})"""


def classification_report(relation: str) -> str:
    """Build the report query for a relation with `truth`, `lexicon_label` and `model_label`."""
    return f"""
    WITH counts AS (
        SELECT scorer, class_name, count(*) FILTER (truth = class_name) AS support,
            count(*) FILTER (guess = class_name) AS predicted,
            count(*) FILTER (guess = class_name AND truth = class_name) AS correct,
            coalesce(count(*) FILTER (guess = truth) / nullif(count(truth), 0), 0) AS accuracy
        FROM (SELECT scorer, {_CLASSES} AS class_name FROM {_SCORERS})
        LEFT JOIN {_unpivot_predictions(relation)} USING (scorer) GROUP BY ALL
    ), classes AS (
        SELECT scorer, class_name, coalesce(correct / nullif(predicted, 0), 0) AS p,
            coalesce(correct / nullif(support, 0), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support, accuracy,
            coalesce(support / nullif(sum(support) OVER (PARTITION BY scorer), 0), 0) AS weight
        FROM counts
    )
    SELECT scorer, class_name, p AS precision_score, r AS recall_score, f AS f1_score, support,
        accuracy FROM classes
    UNION ALL SELECT scorer, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT, accuracy
        FROM classes GROUP BY ALL
    UNION ALL SELECT scorer, 'weighted', sum(weight * p), sum(weight * r), sum(weight * f),
        sum(support)::BIGINT, accuracy FROM classes GROUP BY ALL
    """


LABEL_MODEL_SCORES = f"""
SELECT review_id, lexicon_label, model_label, class_id,
    [model_neg, model_neu, model_pos][class_id + 1] AS confidence
FROM {_LABELLED}
"""

ATTACH_REVIEW_METADATA = """
SELECT model_scores.*, reviews.* EXCLUDE (review_id), reviews.review_id IS NOT NULL AS has_review
FROM model_scores LEFT JOIN reviews ON reviews.review_id = model_scores.review_id
"""

LABEL_DISTRIBUTION = f"""
SELECT source, label, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY source) AS pct
FROM (SELECT unnest(['truth', 'lexicon', 'model']) AS source,
    unnest([truth, lexicon_label, model_label]) AS label FROM {_WITH_GROUND_TRUTH})
WHERE label IS NOT NULL GROUP BY source, label
"""

CONFUSION_MATRIX = f"""
SELECT scorer, actual, predicted, count(*) FILTER (truth = actual AND guess = predicted) AS n
FROM (SELECT *, {_CLASSES} AS predicted FROM (SELECT scorer, {_CLASSES} AS actual FROM {_SCORERS}))
LEFT JOIN {_unpivot_predictions(_WITH_GROUND_TRUTH)} USING (scorer) GROUP BY ALL
"""

CLASSIFICATION_REPORT = classification_report(_WITH_GROUND_TRUTH)

F1_COMPARISON = f"""
SELECT class_name, max(f1_score) FILTER (scorer = 'lexicon') AS lexicon_f1,
    max(f1_score) FILTER (scorer = 'model') AS model_f1
FROM ({CLASSIFICATION_REPORT}) WHERE class_name NOT IN ('macro', 'weighted') GROUP BY ALL
"""

SCORER_AGREEMENT = f"""
SELECT lexicon_label, model_label, count(*) AS n,
    count(*) FILTER (lexicon_label = truth) AS lexicon_correct,
    count(*) FILTER (model_label = truth) AS model_correct
FROM {_WITH_GROUND_TRUTH} GROUP BY ALL
"""

PROMOTION_GATE = f"""
SELECT count(*) AS n, count(*) FILTER (model_label = truth) AS correct,
    coalesce((20000 * correct + n) // nullif(2 * n, 0), 0) / 10000 AS accuracy,
    0.8e0 AS threshold, accuracy >= threshold AS passed
FROM {_WITH_GROUND_TRUTH}
"""

LEXICON_THRESHOLD_SWEEP = f"""
WITH judged AS {_WITH_GROUND_TRUTH}, counts AS (
    SELECT *, (SELECT count(*) FROM judged WHERE truth = CASE
        WHEN lex_compound >= pos_hundredths / 100 THEN 'positive'
        WHEN lex_compound <= neg_hundredths / 100 THEN 'negative'
        WHEN lex_compound IS NOT NULL THEN 'neutral' END) AS correct
    FROM (SELECT step::INTEGER AS pos_hundredths,
        -unnest(range(5, 100, 5))::INTEGER AS neg_hundredths
        FROM range(5, 100, 5) AS steps(step))
)
SELECT *, coalesce(correct / (SELECT nullif(count(*), 0) FROM judged), 0) AS accuracy,
    row_number() OVER (ORDER BY correct DESC, pos_hundredths, neg_hundredths DESC) = 1 AS is_best
FROM counts
"""

POLARITY_BY_RATING = f"""
SELECT score, measure, count(value) AS n, avg(value) AS mean,
    stddev_samp(value) / sqrt(count(value)) AS std_error
FROM (SELECT score, unnest(['lex_neg', 'lex_neu', 'lex_pos', 'lex_compound']) AS measure,
    unnest([lex_neg, lex_neu, lex_pos, lex_compound]) AS value FROM {_WITH_GROUND_TRUTH})
GROUP BY ALL
"""

MODEL_SCORE_PAIRS = f"""
WITH measured AS (
    SELECT review_id, score, unnest(range(6)) AS i,
        unnest(['lex_neg', 'lex_neu', 'lex_pos', 'model_neg', 'model_neu', 'model_pos']) AS measure,
        unnest([lex_neg, lex_neu, lex_pos, model_neg, model_neu, model_pos]) AS value
    FROM {_WITH_GROUND_TRUTH}
), binned AS (
    SELECT *, least(1 + floor(10 * value), 10)::INTEGER AS bin FROM measured
        WHERE value BETWEEN 0 AND 1
)
SELECT x.measure AS measure_x, y.measure AS measure_y, x.score, x.bin AS x_bin, y.bin AS y_bin,
    count(*) AS n
FROM binned AS x JOIN binned AS y ON x.review_id = y.review_id AND x.i < y.i GROUP BY ALL
"""

RATING_CONTRADICTIONS = "\nUNION ALL ".join(
    f"""(SELECT '{scorer}' AS scorer, '{kind}' AS kind, review_id, {prefix}_{suffix} AS strength, text
    FROM model_scores JOIN reviews USING (review_id) WHERE score = {rating} AND strength IS NOT NULL
    ORDER BY strength DESC, review_id LIMIT 1)"""
    for scorer, prefix in (("lexicon", "lex"), ("model", "model"))
    for kind, rating, suffix in (
        ("positive_one_star", 1, "pos"),
        ("negative_five_star", 5, "neg"),
    )
)

EXPORT_RUN_REPORTS = f"""
WITH report AS ({CLASSIFICATION_REPORT}), flat AS (
    SELECT scorer || '_' || unnest(['f1', 'precision', 'recall', 'support']) || '_'
        || class_name AS name,
        unnest([f1_score, precision_score, recall_score, support]) AS value
    FROM report WHERE class_name NOT IN ('macro', 'weighted')
    UNION ALL
    SELECT scorer || '_'
        || unnest(['accuracy', 'weighted_f1', 'weighted_precision', 'weighted_recall']),
        unnest([accuracy, f1_score, precision_score, recall_score])
    FROM report WHERE class_name = 'weighted'
)
SELECT name AS metric_name, {round_half_up("value", 4)} AS metric_value FROM flat
"""

EXPORT_SCORED_CSV = """
SELECT * REPLACE (nullif(product_id, '') AS product_id, nullif(user_id, '') AS user_id,
    nullif(profile_name, '') AS profile_name, nullif(summary, '') AS summary,
        nullif(text, '') AS text)
FROM reviews JOIN model_scores USING (review_id)
"""
