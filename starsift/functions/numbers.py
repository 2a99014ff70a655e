"""Number parsing and arithmetic that never raises on dirty data."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a signed ASCII integer, ignoring outer spaces; null if invalid or out of range."""
    return F.regexp_extract(text, r"^ *([+-]?\d+) *\z", 1).try_cast(data_type)


def parse_truncated(text: Column, data_type: str) -> Column:
    """Parse like `parse_integer`, but accept and truncate a fractional part."""
    return F.regexp_extract(text, r"^ *([+-]?\d+)(?:\.\d+)? *\z", 1).try_cast(data_type)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_aggregate(value: Column, decimals: int) -> Column:
    """Round a sum or mean half up, ignoring floating-point error that depends on row order."""
    return F.round(F.round(value, decimals + 8), decimals)


def softmax(logits: Sequence[Column]) -> list[Column]:
    """Convert logits to probabilities, subtracting the maximum to avoid overflow."""
    max_logit = F.greatest(*logits)
    exp_logits = [F.exp(logit - max_logit) for logit in logits]
    total = reduce(operator.add, exp_logits)
    return [exp_logit / total for exp_logit in exp_logits]


def equal_width_bin(
    value: Column, bins: int, low: Column | float, high: Column | float
) -> Column:
    """Return the value's 1-based equal-width bin in `[low, high]`, or null if out of range.

    The last bin includes `high`. If `low` equals `high`, that value falls in the first bin.
    """
    index = F.floor(ratio_or_zero(bins * (value - low), F.lit(high - low)))
    return F.when(value.between(low, high), F.least(index + 1, F.lit(bins)).cast("int"))
