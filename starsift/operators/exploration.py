"""Aggregations for the exploratory data analysis charts of a review corpus."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starsift.functions.columns import explode_rows, constant_rows
from starsift.functions.labels import star_label
from starsift.functions.text import word_count
from starsift.functions.times import epoch_year
from starsift.operators.distributions import box_stats
from starsift.operators.quantiles import (
    QUARTILES,
    estimate_quantiles,
    compute_exact_quartiles,
)
from starsift.operators.ranking import get_top_n
from starsift.operators.reviews import (
    FEATURE_COLUMNS,
    is_valid,
    with_features,
    with_true_label,
)


def column_profile(df: DataFrame) -> DataFrame:
    """Return the ordinal position, data type and non-null count of each column."""
    counts = df.agg(
        F.count("*").alias("n_rows"), F.array(*map(F.count, df.columns)).alias("filled")
    )
    profile_rows = explode_rows(
        {
            "column_name": name,
            "column_no": i + 1,
            "data_type": data_type,
            "non_null": F.col("filled")[i],
        }
        for i, (name, data_type) in enumerate(df.dtypes)
    )
    return counts.select(profile_rows, "n_rows")


def numeric_summary(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each numeric column."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    values = df.select(*(F.col(name).cast("double") for name in numeric_cols))
    stats = values.agg(
        explode_rows(
            {
                "column_name": name,
                "n": F.count(name),
                "mean": F.avg(name),
                "std_dev": F.stddev_samp(name),
                "min_value": F.min(name),
                "max_value": F.max(name),
            }
            for name in numeric_cols
        )
    )
    return stats.join(
        F.broadcast(compute_exact_quartiles(values)), "column_name", "left"
    ).select(
        "column_name", "n", "mean", "std_dev", "min_value", *QUARTILES, "max_value"
    )


def feature_quartiles(reviews: DataFrame) -> DataFrame:
    """Estimate quartiles of length, word count and helpfulness per true label in a single pass."""
    rated = with_features(with_true_label(reviews.filter(F.col("score").isNotNull())))
    measures = explode_rows(
        {"measure": c, "value": F.col(c).cast("double")} for c in FEATURE_COLUMNS
    )
    values = rated.select("true_label", measures)
    return estimate_quantiles(values, ["true_label", "measure"], QUARTILES).drop(
        "highest"
    )


def word_count_boxes(reviews: DataFrame) -> DataFrame:
    """Compute box plot statistics of word counts per true label."""
    valid_reviews = with_true_label(reviews.filter(is_valid()))
    return box_stats(
        valid_reviews.withColumn("value", word_count(F.col("text"))), "true_label"
    )


def feature_correlations(reviews: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix of star ratings and features.

    Each pair uses the reviews where both values are non-null. The correlation is null if either
    feature is constant.
    """
    pairs = list(combinations_with_replacement(("score", *FEATURE_COLUMNS), 2))
    correlations = with_features(reviews).agg(
        *(_safe_correlation(F.col(x), F.col(y)).alias(f"{x}_{y}") for x, y in pairs)
    )
    cells = {cell: F.col(f"{x}_{y}") for x, y in pairs for cell in ((x, y), (y, x))}
    return correlations.select(
        explode_rows(
            {"feature_x": x, "feature_y": y, "n": cell["n"], "correlation": cell["r"]}
            for (x, y), cell in cells.items()
        )
    )


def summary_terms(reviews: DataFrame, word_forms: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent terms in review summaries, excluding stop words.

    `weight` is the term's count divided by the count of the most frequent term.
    """
    terms = F.regexp_extract_all(
        F.lower("summary"), F.lit(r"\p{L}(?:[\p{L}']*\p{L})?"), 0
    )
    stop_words = word_forms.filter("is_stop").select(F.col("form").alias("term"))
    occurrences = reviews.select(F.explode(terms).alias("term"))
    counts = occurrences.groupBy("term").agg(F.count("*").alias("n"))
    top = (
        counts.join(stop_words, "term", "left_anti")
        .orderBy(F.desc("n"), "term")
        .limit(limit)
    )
    return top.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy()))


def top_products(reviews: DataFrame, limit: int) -> DataFrame:
    """Return the top products by row count from either the corpus or the history."""
    product_reviews = reviews.filter(F.col("product_id").isNotNull())
    counts = product_reviews.groupBy("product_id").agg(F.count("*").alias("n"))
    return get_top_n(counts, limit, F.desc("n"), F.asc("product_id"))


def ratings_overview(reviews: DataFrame) -> DataFrame:
    """Compute rating, sentiment and yearly metrics in a single pass.

    Return one row per `chart` and `bucket`, with the metric value in `figure`.
    """
    score = F.col("score")
    aggs = {
        "n": F.count("*"),
        "n_rated": F.count(score),
        "stars": F.sum(score),
        "n_texts": F.count("text"),
        "chars": F.sum(F.length("text")),
    }
    subtotals = reviews.groupBy(
        score, epoch_year(F.col("review_time")).alias("year")
    ).agg(*(expr.alias(name) for name, expr in aggs.items()))
    buckets = {
        "rating": score.cast("string"),
        "sentiment": star_label(score),
        "year": F.col("year").cast("string"),
        "overall": "all",
    }
    default_overall = constant_rows(
        reviews.sparkSession, [{"axis": "overall", "bucket": "all"}]
    )
    totals = (
        subtotals.select(
            *aggs, explode_rows({"axis": a, "bucket": b} for a, b in buckets.items())
        )
        .unionByName(default_overall, allowMissingColumns=True)
        .filter(F.col("bucket").isNotNull())
        .groupBy("axis", "bucket")
        .agg(*(F.sum(name).alias(name) for name in aggs))
        .withColumn("all_rated", F.sum("n_rated").over(Window.partitionBy("axis")))
    )
    n = F.col("n").cast("double")
    avg_score = F.try_divide("stars", "n_rated")
    charts = [
        ("rating", "count", n),
        ("rating", "avg_length", F.try_divide("chars", "n_texts")),
        ("sentiment", "count", n),
        ("sentiment", "pct", F.try_divide(100 * n, "all_rated")),
        ("year", "count", n),
        ("year", "avg_score", avg_score),
        ("overall", "avg_score", avg_score),
    ]
    chart_rows = explode_rows(
        {"chart": f"{axis}_{name}", "shown": F.col("axis") == axis, "figure": metric}
        for axis, name, metric in charts
    )
    return (
        totals.select("bucket", chart_rows)
        .filter("shown")
        .select("chart", "bucket", "figure")
    )


def _safe_correlation(x: Column, y: Column) -> Column:
    """Return a struct of the non-null pair count `n` and the Pearson correlation `r`.

    Computed from the covariance and variances because Spark's `corr` raises on a constant column.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    clamped_r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(r, F.lit(1.0))))
    return F.struct(F.count(x).alias("n"), clamped_r.alias("r"))
