"""Test exact and approximate statistics against brute-force reference results."""

from bisect import bisect_left, bisect_right
from itertools import zip_longest

import numpy as np
import pytest

from starsift.operators import distributions, live, quantiles
from starsift.operators.exploration import feature_correlations
from starsift.operators.ranking import with_row_number
from starsift.plans import (
    corpus,
    corpus_sql,
    dashboards,
    dashboards_sql,
    evaluation,
    evaluation_sql,
)
from starsift.schemas import REVIEWS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    records,
    run_sql,
    collect_sorted_tuples,
)


def assert_near_rank(estimate, sorted_values, p):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= p * len(sorted_values) <= max_rank + tolerance


@pytest.mark.parametrize("steps, max_ranked", [(1000, 50_000), (1000, 0), (20, 0)])
def test_quartiles_are_exact_after_any_number_of_passes(
    spark, monkeypatch, steps, max_ranked
):
    monkeypatch.setattr(quantiles, "_STEPS", steps)
    rng = np.random.default_rng(1)
    samples = {f"normal_{n}": rng.normal(size=n) for n in (1, 2, 40, 41, 2001, 30_002)}
    samples["hot_value"] = np.where(rng.random(12_000) < 0.34, 0.5, rng.random(12_000))
    samples["gap_at_the_median"] = np.repeat([1.0, 9.0], 6000)
    samples["constant"] = np.zeros(9000)
    schema = ", ".join(f"{name} double" for name in [*samples, "only_nulls"])
    df = make_df(spark, schema, list(zip_longest(*samples.values()))).repartition(5)
    actual = collect_sorted_tuples(quantiles.compute_exact_quartiles(df, max_ranked))
    assert {name: quartiles for name, *quartiles in actual} == {
        name: pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12)
        for name, values in samples.items()
    }


def test_rank_error_is_bounded_when_merging_many_sketches(spark):
    num_rows = 2_000_000
    probabilities = {"low": 0.25, "middle": 0.5, "tail": 0.99}
    df = spark.range(num_rows, numPartitions=150).selectExpr(
        f"double(id * 7919 % {num_rows}) AS value"
    )
    [actual] = records(quantiles.estimate_quantiles(df, [], probabilities))
    assert (actual["n"], actual["highest"]) == (num_rows, num_rows - 1)
    for name, p in probabilities.items():
        assert_near_rank(actual[name], range(num_rows), p)


def test_histogram_assigns_constant_values_to_first_bin(spark):
    df = make_df(spark, "x int", [(7,), (7,), (None,)])
    assert collect_sorted_tuples(distributions.histogram(df, "x", 2)) == [
        (1, 7, 7, 2),
        (2, 7, 7, 0),
    ]


def test_constant_feature_has_null_correlation(spark):
    votes = {"helpfulness_numerator": 1, "helpfulness_denominator": 10}
    rows = [{"score": i % 5, "text": "a" * (i % 5 + 1), **votes} for i in range(997)]
    correlations_df = feature_correlations(make_df(spark, REVIEWS, rows).repartition(7))
    assert dict(
        collect_sorted_tuples(
            correlations_df.filter("feature_x = 'score'"), "feature_y", "correlation"
        )
    ) == {
        "score": pytest.approx(1),
        "n_chars": pytest.approx(1),
        "n_words": None,
        "helpfulness": None,
    }


def test_row_numbers_are_consecutive_for_skewed_ids(spark):
    ids = [-(2**63), *range(3000), *range(2**62, 2**62 + 1500), 2**63 - 1]
    df = make_df(spark, "id long", [(i,) for i in ids]).repartition(5)
    assert collect_sorted_tuples(with_row_number(df, "id", "line")) == [
        (i, n) for n, i in enumerate(ids, 1)
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
class TestEstimates:
    @pytest.fixture
    def folder(self, request, tables):
        return request.getfixturevalue(tables)

    def test_latency_percentiles(self, spark, folder):
        daily_latencies = run_sql(
            dashboards_sql.SORTED_DAILY_LATENCIES, folder
        ).sort_by("processed_day")
        actual = collect_sorted_tuples(
            dashboards.approx_latency_percentiles(spark, folder)
        )
        for (day, n, *estimates, max_latency), expected in zip(
            actual, daily_latencies.to_pylist(), strict=True
        ):
            latencies = expected["latencies"]
            assert (day, n, max_latency) == (
                expected["processed_day"],
                len(latencies),
                latencies[-1],
            )
            for estimate, p in zip(estimates, (0.5, 0.95, 0.99)):
                assert_near_rank(estimate, latencies, p)

    def test_feature_quartiles(self, spark, folder):
        expected = run_sql(f"{corpus_sql.SORTED_FEATURE_VALUES} ORDER BY 1, 2", folder)
        actual = collect_sorted_tuples(corpus.approx_numeric_quartiles(spark, folder))
        for (_, _, n, *estimates), values in zip(
            actual, expected["sorted"].to_pylist(), strict=True
        ):
            assert n == len(values)
            for estimate, p in zip(estimates, (0.25, 0.5, 0.75)):
                assert_near_rank(estimate, values, p)

    def test_distinct_counts_are_exact_at_low_cardinality(self, spark, folder):
        result_df = dashboards.approx_daily_distincts(spark, folder)
        assert_matches_sql(result_df, dashboards_sql.EXACT_DAILY_DISTINCTS, folder)

    def test_bootstrap_intervals_match_normal_approximation(self, spark, folder):
        statement = f"""FROM ({evaluation_sql.POLARITY_BY_RATING})
            WHERE measure = 'lex_compound' AND n > 0 ORDER BY score"""
        actual = records(
            evaluation.polarity_bootstrap_intervals(spark, folder), "score"
        )
        for row, expected in zip(
            actual, run_sql(statement, folder).to_pylist(), strict=True
        ):
            assert (row["n"], row["mean"]) == (
                expected["n"],
                pytest.approx(expected["mean"]),
            )
            assert -1 <= row["ci_lo"] <= row["ci_hi"] <= 1
            if row["n"] >= 200:
                z_scores = [
                    (row[bound] - row["mean"]) / expected["std_error"]
                    for bound in ("ci_lo", "ci_hi")
                ]
                assert z_scores == pytest.approx([-1.96, 1.96], abs=0.4)


def test_high_cardinality_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    df = spark.range(300_000).selectExpr(
        "id AS batch_id",
        "string(id % 100000) AS review_id",
        "IF(id % 3 = 0, '', NULL) AS product_id",
        "string(id DIV 2) AS user_id",
        "timestamp_seconds(id DIV 2) AS processed_at",
    )
    baseline = collect_sorted_tuples(live.estimate_daily_distinct_counts(df))
    with_duplicates = collect_sorted_tuples(
        live.estimate_daily_distinct_counts(
            df.union(df.filter("batch_id % 7 = 0")).repartition(3)
        )
    )
    assert [row[2:] for row in baseline] == [row[2:] for row in with_duplicates]
    assert baseline[-1][1:] == pytest.approx(
        (300_000, 300_000, 100_000, 1, 150_000), rel=0.03
    )


def test_bootstrap_is_deterministic_and_bounded_by_input_range(spark):
    df = spark.range(50_001).selectExpr(
        "id", "least(id DIV 25000, 2) AS g", "IF(id < 25000, sin(id), 0.1D) AS value"
    )
    first, second = (
        records(distributions.bootstrap_means(df.repartition(n), "g", ["id"]), "g")
        for n in (2, 7)
    )
    assert_same_rows(first, second)
    assert first[0]["ci_hi"] - first[0]["ci_lo"] == pytest.approx(
        3.92 * (0.5 / 25_000) ** 0.5, rel=0.15
    )
    assert [(row["ci_lo"], row["ci_hi"]) for row in first[1:]] == [(0.1, 0.1)] * 2
