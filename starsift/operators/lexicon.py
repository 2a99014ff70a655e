"""Rule-based sentiment scoring using lexicon word valences adjusted for context.

The rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis
of Social Media Text" (ICWSM 2014). They are implemented as array expressions over each row's words,
so scoring needs no row key, shuffle or Python UDF.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.functions.labels import Thresholds, polarity_label
from starsift.functions.text import bare_words
from starsift.operators.lookup import look_up
from starsift.operators.reviews import is_valid

SCORE_COLUMNS = ("lex_neg", "lex_neu", "lex_pos", "lex_compound")

# The published VADER rule weights.
_CAPITALS_BOOST = 0.733
_MODIFIER_BOOST = 0.293
_TWO_BACK, _THREE_BACK = 0.95, 0.9
_NEGATION_FACTOR = -0.74
_BEFORE_BUT, _AFTER_BUT = 0.5, 1.5
_PER_EXCLAMATION, _MAX_EXCLAMATIONS = 0.292, 4
_PER_QUESTION, _MANY_QUESTIONS = 0.18, 0.96
_COMPOUND_SCALE = 15

# Valences that cancel out leave floating-point error, which must not trigger punctuation emphasis.
_EPSILON = 1e-9

# A word either has its own valence, or shifts or scales the valences that follow it.
_LEXICON_ENTRY_SQL = f"""struct(
    CASE kind WHEN 'valence' THEN valence END AS valence,
    CASE kind WHEN 'booster' THEN {_MODIFIER_BOOST}D
              WHEN 'dampener' THEN -{_MODIFIER_BOOST}D END AS shift,
    CASE kind WHEN 'negator' THEN {_NEGATION_FACTOR}D END AS factor)"""


def _is_all_caps_sql(word: str) -> str:
    return rf"({word} NOT RLIKE r'\p{{Ll}}' AND {word} RLIKE r'\p{{Lu}}')"


_CONTEXT_SQL = f"""struct(
    int(array_position(_tokens, 'but')) - 1 AS but_index,
    exists(_words, word -> NOT {_is_all_caps_sql("word")}) AS mixed_case)"""

# Each word's valence, adjusted for all caps, modifiers, negation and contrast; null if it has none.
_VALENCES_SQL = f"""transform(_entries.valence, (base, i) -> CASE WHEN base IS NOT NULL THEN
    (base + signum(base) * (
        IF(_words[i] <> _tokens[i] AND _context.mixed_case AND {_is_all_caps_sql("_words[i]")},
           {_CAPITALS_BOOST}D, 0)
        + coalesce(get(_entries, i - 1).shift, 0)
        + coalesce(get(_entries, i - 2).shift * {_TWO_BACK}, 0)
        + coalesce(get(_entries, i - 3).shift * {_THREE_BACK}, 0)))
    * coalesce(get(_entries, i - 1).factor, 1)
    * coalesce(get(_entries, i - 2).factor, 1)
    * coalesce(get(_entries, i - 3).factor, 1)
    * CASE WHEN _context.but_index IN (-1, i) THEN 1
           WHEN i < _context.but_index THEN {_BEFORE_BUT}D ELSE {_AFTER_BUT}D END
    END)"""

_TOTALS_SQL = """struct(
    aggregate(_valences, 0D, (sum, v) -> sum + v) AS net,
    aggregate(_valences, 0D, (sum, v) -> IF(v < 0, sum + 1 - v, sum)) AS neg,
    size(_words) - size(filter(_valences, v -> v <> 0)) AS neu,
    aggregate(_valences, 0D, (sum, v) -> IF(v > 0, sum + 1 + v, sum)) AS pos,
    octet_length(text) - octet_length(replace(text, '!')) AS exclamations,
    octet_length(text) - octet_length(replace(text, '?')) AS questions)"""

_EMPHASIS_SQL = f"""({_PER_EXCLAMATION}D * least(_tally.exclamations, {_MAX_EXCLAMATIONS})
    + CASE WHEN _tally.questions > 3 THEN {_MANY_QUESTIONS}D
           WHEN _tally.questions > 1 THEN {_PER_QUESTION}D * _tally.questions ELSE 0 END)"""

# Punctuation emphasis increases the magnitude of `net` and is added to the larger of `neg` and `pos`.
_EMPHASIZED_TOTALS_SQL = f"""struct(
    IF(abs(_tally.net) < {_EPSILON}, 0, _tally.net + signum(_tally.net) * {_EMPHASIS_SQL}) AS net,
    _tally.neg + IF(_tally.neg - _tally.pos < {_EPSILON}, 0, {_EMPHASIS_SQL}) AS neg,
    _tally.neu AS neu,
    _tally.pos + IF(_tally.pos - _tally.neg < {_EPSILON}, 0, {_EMPHASIS_SQL}) AS pos)"""

_SCORE_EXPRESSIONS = {
    **{
        f"lex_{side}": f"coalesce(try_divide(_s.{side}, _s.neg + _s.neu + _s.pos), 0)"
        for side in ("neg", "neu", "pos")
    },
    "lex_compound": f"_s.net / sqrt(_s.net * _s.net + {_COMPOUND_SCALE})",
}


def word_valences(
    reviews: DataFrame, lexicon: DataFrame, key: str = "review_id"
) -> DataFrame:
    """Return one row per sentiment word in `text`: `key`, 1-based `word_no`, `token`, `valence`."""
    return (
        _with_token_arrays(reviews, lexicon)
        .select(
            key, "_tokens", F.posexplode(F.expr(_VALENCES_SQL)).alias("i", "valence")
        )
        .filter("valence IS NOT NULL")
        .selectExpr(key, "i + 1 AS word_no", "_tokens[i] AS token", "valence")
    )


def with_lexicon_scores(
    reviews: DataFrame, lexicon: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add `SCORE_COLUMNS` and `lexicon_label` for `text`. A text without words scores zero.

    The first three scores are the negative, neutral and positive proportions of the text, and
    `lex_compound` is its polarity from -1 to 1.
    """
    return (
        _with_token_arrays(reviews, lexicon)
        .withColumn("_valences", once(F.array_compact(F.expr(_VALENCES_SQL))))
        .withColumn("_tally", once(F.expr(_TOTALS_SQL)))
        .select(*reviews.columns, once(F.expr(_EMPHASIZED_TOTALS_SQL)).alias("_s"))
        .withColumns(
            {name: F.expr(score_sql) for name, score_sql in _SCORE_EXPRESSIONS.items()}
        )
        .withColumn("lexicon_label", polarity_label(F.col("lex_compound"), thresholds))
        .drop("_s")
    )


def find_missing_lexicon_words(
    reviews: DataFrame, lexicon: DataFrame, limit: int
) -> DataFrame:
    """Return the out-of-lexicon words whose mean review rating deviates most from the overall mean.

    `evidence` is the deviation times the square root of the review count, so a rare word needs
    a larger deviation. Its sign indicates the sign that the word's valence should have.
    """
    valid_reviews = reviews.filter(is_valid())
    tokens = F.array_distinct(bare_words(F.lower("text")))
    token_stats = (
        valid_reviews.select(F.explode(tokens).alias("token"), "score")
        .groupBy("token")
        .agg(F.count("*").alias("n_reviews"), F.avg("score").alias("avg_score"))
    )
    deviation = F.col("avg_score") - reviews.agg(F.avg("score")).scalar()
    return (
        token_stats.join(lexicon, "token", "left_anti")
        .withColumn("evidence", deviation * F.sqrt("n_reviews"))
        .orderBy(F.abs("evidence").desc(), "token")
        .limit(limit)
    )


def _with_token_arrays(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the parallel arrays `_words`, `_tokens` and `_entries`, and the `_context` struct."""
    tokenized = reviews.withColumn(
        "_words", once(bare_words(F.coalesce("text", F.lit(""))))
    )
    lowered = tokenized.withColumn(
        "_tokens", once(F.expr("transform(_words, word -> lower(word))"))
    )
    dictionary = lexicon.selectExpr("token AS word", f"{_LEXICON_ENTRY_SQL} AS entry")
    with_entries = look_up(lowered, F.col("_tokens"), dictionary, "_entries")
    return with_entries.withColumn("_context", once(F.expr(_CONTEXT_SQL)))
