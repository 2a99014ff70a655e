"""DuckDB SQL equivalents of the text feature extraction jobs."""

from starsift.plans.shared_sql import WHITESPACE_CHARS


def _tokens(table: str, id_column: str) -> str:
    return rf"""(
    SELECT doc, position, coalesce(lemma, word) AS token
    FROM (SELECT doc, generate_subscripts(words, 1) AS position, unnest(words) AS word
        FROM (SELECT {id_column} AS doc, regexp_split_to_array(regexp_replace(lower(text),
            '[^\p{{L}}\p{{N}}_{WHITESPACE_CHARS}]', '', 'g'), '[{WHITESPACE_CHARS}]+') AS words FROM {table}))
    LEFT JOIN word_forms ON form = word
    WHERE regexp_full_match(word, '\p{{L}}+') AND is_stop IS NOT TRUE)"""


_CORPUS = _tokens("reviews", "review_id")

_VOCABULARY = f"""(
    SELECT token AS term,
        ln((1 + (SELECT count(text) FROM reviews)) / (1 + count(DISTINCT doc))) + 1 AS idf
    FROM {_CORPUS}
        WHERE length(token) >= 2 GROUP BY token ORDER BY count(*) DESC, token LIMIT 5000)"""


def _tfidf_weights(tokens: str) -> str:
    return f"""(
    SELECT *, tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY doc)) AS weight
    FROM (SELECT doc, term, count(*)::INTEGER AS tf, idf
        FROM {tokens} JOIN {_VOCABULARY} ON term = token GROUP BY ALL))"""


TOKENIZE_CORPUS = f"""
SELECT review_id, coalesce(string_agg(token, ' ' ORDER BY position), '') AS cleaned_text,
    count(token)::INTEGER AS n_tokens, (score >= 4)::INTEGER AS label
FROM reviews LEFT JOIN {_CORPUS} ON doc = review_id WHERE text IS NOT NULL GROUP BY ALL
"""

TFIDF_FEATURES = (
    f"SELECT doc AS review_id, term, tf, idf, weight FROM {_tfidf_weights(_CORPUS)}"
)

TFIDF_TRANSFORM = f"""
SELECT id, term, coalesce(weight, 0) AS weight
FROM realtime_predictions LEFT JOIN {_tfidf_weights(_tokens("realtime_predictions", "id"))} ON doc = id
"""

DOCUMENT_VECTORS = f"""
WITH means AS (
    SELECT doc, dimension, count(*) AS n, avg(value::DOUBLE) AS mean
    FROM (SELECT doc, generate_subscripts(embedding, 1) AS dimension, unnest(embedding) AS value
        FROM {_CORPUS} JOIN model_weights USING (token))
    GROUP BY ALL
), vectors AS (SELECT doc, n, list(mean ORDER BY dimension) AS vector FROM means GROUP BY ALL)
SELECT review_id, coalesce(n, 0)::INTEGER AS n_known,
    coalesce(vector, list_transform(range(100), lambda i: 0e0)) AS vector
FROM reviews LEFT JOIN vectors ON doc = review_id WHERE text IS NOT NULL
"""
