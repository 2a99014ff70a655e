"""Jobs expressible in SQL must match DuckDB results, including on edge-case and empty tables."""

import pytest
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "other", [[{"x": 1.0001}], [{"x": None}], [], [{"x": 1.0}] * 2]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"x": 1.0}], other)
