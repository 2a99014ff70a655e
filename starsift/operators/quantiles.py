"""Approximate and exact quantiles, with a bounded amount of work per task."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import explode_rows, constant_rows, partition_salt

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A KLL sketch of this size has a normalized rank error below 0.07%, with 99% confidence.
_SKETCH_SIZE = 4096

# Each bracket is divided into `_STEPS` steps. The margin is over four times the sketch's rank error.
_STEPS, _MARGIN_STEPS = 1000, 3


class _QuantileBracket(NamedTuple):
    """An inclusive range of a column, with at most about `size` values between its bounds."""

    column: str
    low: float
    high: float
    size: int


def estimate_quantiles(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of `value` per group, with its count `n` and maximum `highest`.

    Nulls are ignored. Each estimate is one of the input values.
    """
    summaries = _aggregate_quantile_sketches(
        values.filter(F.col("value").isNotNull()), keys, [*quantiles.values()]
    )
    estimates = (F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles))
    return summaries.select(*keys, "n", *estimates, "highest")


def compute_exact_quartiles(df: DataFrame, max_ranked: int = 10_000) -> DataFrame:
    """Compute exact, linearly interpolated `QUARTILES` per `column_name` for finite double columns.

    Each quartile is bracketed, and each sketch pass narrows the bracket by a factor of about 100,
    until it holds at most `max_ranked` values. Only those values are shuffled and ranked. Nulls are
    ignored, and a column without values produces no row.
    """
    counts = df.agg(*map(F.count, df.columns)).first()
    targets = [(name, q) for name in df.columns for q in QUARTILES]
    positions = [p * (count - 1) for count in counts for p in QUARTILES.values()]
    brackets = [
        _QuantileBracket(name, -math.inf, math.inf, count)
        for name, count in zip(df.columns, counts)
        for _ in QUARTILES
    ]
    while oversized := {b for b in brackets if b.size > max(max_ranked, 2 * _STEPS)}:
        brackets = _narrow_brackets(df, brackets, positions, sorted(oversized))

    distinct = sorted(set(brackets))
    target_rows = [
        {
            "column_name": name,
            "quartile": q,
            "bracket": distinct.index(bracket),
            "at": position,
        }
        for (name, q), bracket, position in zip(targets, brackets, positions)
    ]
    ranked = _compute_cumulative_counts(df, distinct).join(
        F.broadcast(constant_rows(df.sparkSession, target_rows)), "bracket"
    )
    return ranked.groupBy("column_name").agg(
        *(_interpolate_quartile(q).alias(q) for q in QUARTILES)
    )


def _aggregate_quantile_sketches(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[float]
) -> DataFrame:
    """Compute each group's row count `rows`, and `n`, `highest` and quantile `estimates` of `value`."""
    partial_sketches = values.groupBy(*keys, partition_salt().alias("lane")).agg(
        F.count("*").alias("rows"),
        F.count("value").alias("n"),
        F.max("value").alias("highest"),
        F.kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"),
    )
    sketch = F.kll_merge_agg_double("sketch", _SKETCH_SIZE)
    rank_array = F.from_json(F.lit(str(list(ranks))), "array<double>")
    return partial_sketches.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("n").alias("n"),
        F.max("highest").alias("highest"),
        F.when(
            F.sum("n") > 0, F.kll_sketch_get_quantile_double(sketch, rank_array)
        ).alias("estimates"),
    )


def _expand_by_bracket(
    df: DataFrame, brackets: Sequence[_QuantileBracket]
) -> DataFrame:
    """Explode each non-null value into one row per bracket of its column."""
    rows = explode_rows(
        {
            "bracket": i,
            "value": F.col(bracket.column),
            "low": bracket.low,
            "high": bracket.high,
        }
        for i, bracket in enumerate(brackets)
    )
    return df.select(rows).filter(F.col("value").isNotNull())


def _narrow_brackets(
    df: DataFrame,
    brackets: list[_QuantileBracket],
    positions: list[float],
    oversized: list[_QuantileBracket],
) -> list[_QuantileBracket]:
    """Narrow oversized brackets around their positions. Sizes exclude values equal to a bound."""
    value = F.col("value")
    below_high = _expand_by_bracket(df, oversized).filter(value < F.col("high"))
    interior = below_high.withColumn("value", F.when(value > F.col("low"), value))
    ranks = [step / _STEPS for step in range(_STEPS + 1)]
    summaries = {
        oversized[row.bracket]: row
        for row in _aggregate_quantile_sketches(interior, ["bracket"], ranks).collect()
    }

    def narrow(bracket: _QuantileBracket, position: float) -> _QuantileBracket:
        summary = summaries.get(bracket)
        if summary is None or summary.n <= 2 * _STEPS:
            return bracket._replace(size=summary.n if summary else 0)
        step = round((position - (summary.rows - summary.n)) / summary.n * _STEPS)
        low_step = min(step - _MARGIN_STEPS, _STEPS)
        high_step = max(step + _MARGIN_STEPS, 0)
        return bracket._replace(
            low=summary.estimates[low_step] if low_step > 0 else bracket.low,
            high=summary.estimates[high_step] if high_step < _STEPS else bracket.high,
            size=summary.n * (2 * _MARGIN_STEPS + 1) // _STEPS,
        )

    return [
        narrow(b, position) if b in oversized else b
        for b, position in zip(brackets, positions)
    ]


def _compute_cumulative_counts(
    df: DataFrame, brackets: Sequence[_QuantileBracket]
) -> DataFrame:
    """Compute cumulative value counts per bracket, mapping out-of-range values to -inf or inf."""
    value = F.col("value")
    sentinel = F.when(value < F.col("low"), -math.inf).when(
        value > F.col("high"), math.inf
    )
    counts = (
        _expand_by_bracket(df, brackets)
        .groupBy("bracket", sentinel.otherwise(value).alias("value"))
        .count()
    )
    window = Window.partitionBy("bracket").orderBy(value)
    return counts.withColumn("so_far", F.sum("count").over(window))


def _interpolate_quartile(quartile: str) -> Column:
    position = F.when(F.col("quartile") == quartile, F.col("at"))
    lower = F.min(F.when(F.col("so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("so_far") > F.ceil(position), F.col("value")))
    interpolated = lower + (upper - lower) * (F.max(position) % 1)
    return F.when(F.abs(interpolated) < math.inf, interpolated).otherwise(
        F.raise_error("a quartile is not finite, or lies outside its bracket")
    )
