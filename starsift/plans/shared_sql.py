"""DuckDB SQL expressions and subqueries shared across the query modules."""

from html.entities import html5

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}[:punct:]](?:[^{WHITESPACE_CHARS}]*[^{WHITESPACE_CHARS}[:punct:]])?"

LIVE = """(
    SELECT * REPLACE (timezone('UTC', processed_at) AS processed_at) FROM realtime_predictions)"""


def star_label(score: str = "score") -> str:
    """Map a star rating to a sentiment label."""
    return f"""CASE WHEN {score} < 3 THEN 'negative' WHEN {score} = 3 THEN 'neutral'
        WHEN {score} > 3 THEN 'positive' END"""


def polarity_label(compound: str = "lex_compound") -> str:
    """Map a compound polarity score to a sentiment label."""
    return f"""CASE WHEN {compound} >= 0.05 THEN 'positive' WHEN {compound} <= -0.05 THEN 'negative'
        WHEN {compound} IS NOT NULL THEN 'neutral' END"""


def argmax_class(negative: str, neutral: str, positive: str) -> str:
    """Select the class id with the highest score, or null if any score is null."""
    return f"""CASE WHEN {negative} + {neutral} + {positive} IS NULL THEN NULL
        WHEN {negative} >= {neutral} AND {negative} >= {positive} THEN 0
        WHEN {neutral} >= {positive} THEN 1 ELSE 2 END"""


def class_name(class_id: str = "class_id") -> str:
    """Map a class id to its label."""
    return f"['negative', 'neutral', 'positive'][{class_id} + 1]"


def has_content(text: str = "text") -> str:
    """Check whether the text contains a non-whitespace character."""
    return f"coalesce(regexp_matches({text}, '[^{WHITESPACE_CHARS}]'), false)"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    """Collapse runs of ASCII whitespace to single spaces and trim the result."""
    return rf"trim(regexp_replace({text}, '[\t-\r ]+', ' ', 'g'), ' ')"


def round_half_up(value: str, decimals: int) -> str:
    """Round a double half up, using its decimal string representation."""
    return f"round(({value})::VARCHAR::DECIMAL(38, {decimals + 9}), {decimals})::DOUBLE"


def try_parse_timestamp(text: str) -> str:
    """Parse a string as a UTC timestamp, or null if it is invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE WHEN regexp_full_match({text}, '{datetime_pattern}') THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)')
        THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) END"""


def try_parse_integer(text: str, data_type: str) -> str:
    """Parse a CSV field as an integer, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *')
        THEN try_cast(trim({text}) AS {data_type}) END"""


def json_number(field: str, data_type: str) -> str:
    """Extract a numeric field from `body`, or null if its JSON type does not match."""
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if data_type == "DOUBLE" else "")
    return f"""CASE WHEN json_type(body, '$.{field}') IN ({json_types})
        THEN try_cast(body ->> '$.{field}' AS {data_type}) END AS {field}"""


# Split each raw CSV record into the list of fields `f`.
CSV_FIELDS = """(
    SELECT row_no, list_transform(
        regexp_extract_all(csv_record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM review_csv)"""

# All topic messages; `body` is null unless the payload is a JSON object.
MESSAGES = """(
    SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS body
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS valid
        FROM review_topic))"""

EVENTS = f"""(
    SELECT * FROM (
        SELECT msg_offset, body ->> '$.review_id' AS review_id,
            body ->> '$.product_id' AS product_id, body ->> '$.user_id' AS user_id,
            body ->> '$.profile_name' AS profile_name,
            {json_number("helpfulness_numerator", "INTEGER")},
            {json_number("helpfulness_denominator", "INTEGER")},
            {json_number("score", "INTEGER")}, {json_number("review_time", "BIGINT")},
            body ->> '$.summary' AS summary, body ->> '$.text' AS text,
            {try_parse_timestamp("(body ->> '$.event_time')")} AS event_time
        FROM {MESSAGES})
    WHERE review_id IS NOT NULL AND text IS NOT NULL)"""


def contextual_word_valences(table: str) -> str:
    """Tokenize each distinct `text` and compute the contextual valence of its sentiment words."""
    return rf"""(
    WITH words AS (
        SELECT text, generate_subscripts(found, 1)::INTEGER AS word_no, unnest(found) AS word
        FROM (SELECT DISTINCT text, regexp_extract_all(text, '{WORD_PATTERN}') AS found FROM {table})
    ), looked_up AS (
        SELECT text, word_no, lower(word) AS token,
            CASE WHEN kind = 'valence' THEN valence END AS base,
            regexp_matches(word, '\p{{Lu}}') AND NOT regexp_matches(word, '\p{{Ll}}') AS capitals,
            CASE kind WHEN 'booster' THEN 0.293e0 WHEN 'dampener' THEN -0.293e0 ELSE 0 END AS shift,
            CASE kind WHEN 'negator' THEN -0.74e0 ELSE 1 END AS factor
        FROM words LEFT JOIN lexicon ON lexicon.token = lower(word)
    )
    SELECT text, word_no, token,
        (base + sign(base) * (
            CASE WHEN capitals AND NOT bool_and(capitals) OVER whole THEN 0.733 ELSE 0 END
            + lag(shift, 1, 0) OVER ordered + 0.95 * lag(shift, 2, 0) OVER ordered
            + 0.9 * lag(shift, 3, 0) OVER ordered))
        * lag(factor, 1, 1) OVER ordered * lag(factor, 2, 1) OVER ordered
        * lag(factor, 3, 1) OVER ordered
        * CASE sign(word_no - min(word_no) FILTER (token = 'but') OVER whole)
            WHEN -1 THEN 0.5 WHEN 1 THEN 1.5 ELSE 1 END AS valence
    FROM looked_up
    WINDOW whole AS (PARTITION BY text), ordered AS (PARTITION BY text ORDER BY word_no))"""


def with_lexicon_scores(table: str) -> str:
    """Add the four lexicon scores and the lexicon label to `table`."""
    return f"""(
    WITH tallies AS (
        SELECT text, coalesce(sum(valence), 0) AS net,
            coalesce(sum(valence + 1) FILTER (valence > 0), 0) AS up,
            coalesce(sum(1 - valence) FILTER (valence < 0), 0) AS down,
            count(*) FILTER (coalesce(valence, 0) = 0) AS others,
            length(text) - length(replace(text, '?', '')) AS questions,
            0.292e0 * least(length(text) - length(replace(text, '!', '')), 4) + CASE
                WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions
                    ELSE 0 END AS e
        FROM {contextual_word_valences(table)} GROUP BY text
    ), stressed AS (
        SELECT text, others, CASE WHEN abs(net) < 1e-9 THEN 0 ELSE net + sign(net) * e END AS s,
            up + CASE WHEN up - down >= 1e-9 THEN e ELSE 0 END AS p,
            down + CASE WHEN down - up >= 1e-9 THEN e ELSE 0 END AS n
        FROM tallies
    )
    SELECT given.*, coalesce(n / (p + n + others), 0) AS lex_neg,
        coalesce(others / (p + n + others), 0) AS lex_neu,
        coalesce(p / (p + n + others), 0) AS lex_pos,
        coalesce(s / sqrt(s * s + 15), 0) AS lex_compound, {polarity_label()} AS lexicon_label
    FROM {table} AS given LEFT JOIN stressed USING (text))"""


def with_model_scores(table: str, text_column: str = "text") -> str:
    """Score `text_column`, adding class probabilities, the `best` class id and `model_label`."""
    return f"""(
    WITH words AS (
        SELECT seen, lower(unnest(regexp_extract_all(seen, '[A-Za-z]+')[:512] || [''])) AS token
        FROM (SELECT DISTINCT {text_column} AS seen FROM {table} WHERE {text_column} IS NOT NULL)
    ), logits AS (
        SELECT seen, coalesce(sum(w_neg), 0) AS a, coalesce(sum(w_neu), 0) + 0.5 AS b,
            coalesce(sum(w_pos), 0) AS c, greatest(a, b, c) AS peak,
            exp(a - peak) + exp(b - peak) + exp(c - peak) AS odds
        FROM words LEFT JOIN model_weights USING (token) GROUP BY seen
    )
    SELECT given.*, exp(a - peak) / odds AS model_neg, exp(b - peak) / odds AS model_neu,
        exp(c - peak) / odds AS model_pos, {argmax_class("a", "b", "c")} AS best,
        {class_name("best")} AS model_label
    FROM {table} AS given LEFT JOIN logits ON seen = given.{text_column})"""


def with_cleaned_text(table: str) -> str:
    """Add `cleaned_text`: decode HTML entities, strip tags, URLs and non-letters, and lowercase."""
    html_entities = " ".join(
        f"{name}={'+'.join(str(ord(c)) for c in value)}"
        for name, value in html5.items()
    )
    legacy_entity_pattern = "|".join(
        sorted((name for name in html5 if ";" not in name), key=len, reverse=True)
    )
    return rf"""(
    WITH entities AS (
        SELECT split_part(entry, '=', 1) AS name, array_to_string(list_transform(
            string_split(split_part(entry, '=', 2), '+'), lambda c: chr(c::INTEGER)), '') AS value
        FROM unnest(string_split('{html_entities}', ' ')) AS listed(entry)
    ), pieces AS (
        SELECT text, generate_subscripts(found, 1) AS i, unnest(found) AS piece
        FROM (SELECT DISTINCT text, string_split(text, '&') AS found FROM {table})
    ), numbered AS (
        SELECT *, regexp_extract(piece, '^#(\d+|[xX][0-9a-fA-F]+);?') AS digits,
            try_cast('0' || lower(trim(digits, '#;')) AS INTEGER) AS point
        FROM pieces
    ), decoded AS (
        SELECT text, string_agg(CASE
            WHEN i = 1 THEN piece
            WHEN digits <> '' THEN chr(CASE WHEN point BETWEEN 1 AND 127
                OR point BETWEEN 160 AND 55295 THEN point ELSE 65533 END)
                    || piece[length(digits) + 1:]
            ELSE coalesce(closed.value || piece[length(closed.name) + 1:],
                unclosed.value || piece[length(unclosed.name) + 1:], '&' || piece)
            END, '' ORDER BY i) AS plain
        FROM numbered
        LEFT JOIN entities AS closed ON closed.name = regexp_extract(piece, '^[A-Za-z0-9]+;')
        LEFT JOIN entities AS unclosed ON unclosed.name = regexp_extract(piece, '^({legacy_entity_pattern})')
        GROUP BY text
    )
    SELECT given.*, lower(trim(regexp_replace(regexp_replace(regexp_replace(plain,
        '<[^>]+>', ' ', 'g'), '(http|www)[^{WHITESPACE_CHARS}]+', ' ', 'g'), '[^A-Za-z]+', ' ', 'g')))
            AS cleaned_text
    FROM {table} AS given LEFT JOIN decoded USING (text))"""


def with_served_predictions(table: str) -> str:
    """The rows, which have no prediction yet, with the served model's result and `failed`."""
    return f"""(
    WITH checked AS (
        SELECT * REPLACE (CASE WHEN {has_content()} THEN cleaned_text END AS cleaned_text)
        FROM {with_cleaned_text(table)}
    )
    SELECT * EXCLUDE (model_neg, model_neu, model_pos, best, model_label),
        coalesce(model_label, 'unknown') AS prediction, coalesce(best, -1) AS class_id,
        coalesce(greatest(model_neg, model_neu, model_pos), 0) AS confidence, best IS NULL AS failed
    FROM {with_model_scores("checked", "cleaned_text")})"""


def histogram(table: str, num_bins: int) -> str:
    """Build a histogram query over column `x` with equal-width bins from min to max."""
    return f"""
    WITH spanned AS (SELECT x, min(x) OVER () AS a, max(x) OVER () AS b FROM {table}
        WHERE x IS NOT NULL),
    counts AS (
        SELECT CASE WHEN a = b THEN 1
            ELSE least(1 + floor({num_bins} * (x - a) / (b - a)), {num_bins}) END AS bin,
            count(*) AS n
        FROM spanned GROUP BY ALL
    ), bins AS (SELECT unnest(range(1, {num_bins + 1})) AS bin, a, b
        FROM (SELECT DISTINCT a, b FROM spanned))
    SELECT bins.bin::INTEGER AS bin, a + (bins.bin - 1) * (b - a) / {num_bins} AS lo,
        a + bins.bin * (b - a) / {num_bins} AS hi, coalesce(n, 0) AS n
    FROM bins LEFT JOIN counts ON counts.bin = bins.bin"""
