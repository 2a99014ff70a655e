"""Evaluate the lexicon scorer and the model against labels derived from star ratings.

The input is a scored table with `true_label`, `lexicon_label` and `model_label`. Each report
aggregates it to a few rows in a single pass, and includes all its rows even when a class is
missing. A review without a prediction counts as incorrect, and division by zero returns 0.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import explode_rows, constant_rows
from starsift.functions.labels import (
    CLASSES,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    PROMOTION_THRESHOLD,
    Thresholds,
    argmax_class,
    class_name,
    polarity_label,
)
from starsift.functions.numbers import ratio_or_zero, round_aggregate
from starsift.operators.inference import PROBABILITY_COLUMNS

SCORERS = ("lexicon", "model")

_LABEL_COLUMNS = {
    "truth": "true_label",
    "lexicon": "lexicon_label",
    "model": "model_label",
}
_CONFUSION_CELL_KEY = ("scorer", "actual", "predicted")
_MEASURES = ("precision", "recall", "f1")
_DECIMALS = 4


def with_labels(scores: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Add `lexicon_label`, and the model's `model_label`, `class_id` and `confidence`."""
    class_id = argmax_class([F.col(name) for name in PROBABILITY_COLUMNS])
    return scores.withColumns(
        {
            "lexicon_label": polarity_label(F.col("lex_compound"), thresholds),
            "model_label": class_name(class_id),
            "class_id": class_id,
            "confidence": F.when(
                class_id.isNotNull(), F.greatest(*PROBABILITY_COLUMNS)
            ),
        }
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the count `n` for every combination of `scorer`, `actual` and `predicted` class."""
    return _confusion_counts(scored).filter("predicted IS NOT NULL")


def label_distribution(scored: DataFrame) -> DataFrame:
    """Return count `n` and percentage `pct` of each `label` per `source` (truth or a scorer)."""
    labels = explode_rows(
        {"source": s, "label": F.col(name)} for s, name in _LABEL_COLUMNS.items()
    )
    counts = (
        scored.select(labels)
        .dropna()
        .groupBy("source", "label")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn(
        "pct", 100 * F.col("n") / F.sum("n").over(Window.partitionBy("source"))
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per `scorer` and class, plus scorer accuracy.

    In addition to the classes, `class_name` includes 'macro' (the unweighted mean) and 'weighted'
    (the support-weighted mean).
    """
    weight = F.col("weight")
    support = F.col("support")
    report_rows = explode_rows(
        [
            {"class_name": F.col("label"), "weight": F.lit(1).cast("long")},
            {"class_name": "macro", "weight": F.lit(1).cast("long")},
            {"class_name": "weighted", "weight": support},
        ]
    )
    return (
        _per_class_metrics(scored)
        .select("*", report_rows)
        .groupBy("scorer", "class_name")
        .agg(
            *(
                ratio_or_zero(F.sum(weight * F.col(m)), F.sum(weight)).alias(
                    f"{m}_score"
                )
                for m in _MEASURES
            ),
            F.sum(support).alias("support"),
            F.first("accuracy").alias("accuracy"),
        )
    )


def f1_comparison(scored: DataFrame) -> DataFrame:
    """Return per-class F1 scores with one column per scorer."""
    return (
        _per_class_metrics(scored)
        .groupBy(F.col("label").alias("class_name"))
        .agg(
            *(
                F.max(F.when(F.col("scorer") == s, F.col("f1"))).alias(f"{s}_f1")
                for s in SCORERS
            )
        )
    )


def scorer_agreement(scored: DataFrame) -> DataFrame:
    """Count reviews and each scorer's correct predictions for every pair of predicted labels."""
    label_cols = [_LABEL_COLUMNS[scorer] for scorer in SCORERS]
    return scored.groupBy(*label_cols).agg(
        F.count("*").alias("n"),
        *(
            F.count_if(F.col(label_col) == F.col("true_label")).alias(
                f"{scorer}_correct"
            )
            for scorer, label_col in zip(SCORERS, label_cols)
        ),
    )


def flat_metrics(report: DataFrame) -> DataFrame:
    """Flatten a classification report into rounded, named metrics such as `model_f1_neutral`."""
    label = F.col("class_name")
    overall = {"accuracy": "accuracy"} | {
        f"weighted_{m}": f"{m}_score" for m in _MEASURES
    }
    per_class = {"support": "support"} | {m: f"{m}_score" for m in _MEASURES}

    def build_metric_map(columns: dict[str, str], *suffix: Column) -> Column:
        names = [F.concat_ws("_", "scorer", F.lit(name), *suffix) for name in columns]
        values = [
            round_aggregate(F.col(c).cast("double"), _DECIMALS)
            for c in columns.values()
        ]
        return F.map_from_arrays(F.array(*names), F.array(*values))

    metric_map = F.when(label == "weighted", build_metric_map(overall)).when(
        label.isin(*CLASSES), build_metric_map(per_class, label)
    )
    return report.select(F.explode(metric_map).alias("metric_name", "metric_value"))


def headline(report: DataFrame) -> DataFrame:
    """Return one row per scorer with `n_reviews` and rounded `accuracy` and `weighted_f1`."""
    return report.filter(F.col("class_name") == "weighted").select(
        "scorer",
        F.col("support").alias("n_reviews"),
        round_aggregate(F.col("accuracy"), _DECIMALS).alias("accuracy"),
        round_aggregate(F.col("f1_score"), _DECIMALS).alias("weighted_f1"),
    )


def promotion_gate(
    scored: DataFrame, threshold: float = PROMOTION_THRESHOLD
) -> DataFrame:
    """Return one row where `passed` is true if the model's rounded accuracy meets `threshold`."""
    counts = scored.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("model_label") == F.col("true_label")).alias("correct"),
    )
    accuracy = round_aggregate(ratio_or_zero(F.col("correct"), F.col("n")), _DECIMALS)
    return counts.withColumns(
        {
            "accuracy": accuracy,
            "threshold": F.lit(threshold),
            "passed": accuracy >= threshold,
        }
    )


def threshold_sweep(
    scored: DataFrame, hundredths: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute lexicon accuracy for every pair of positive and negative thresholds.

    `hundredths` lists the candidate magnitudes in units of 0.01. Relative to an all-neutral
    baseline, a threshold's gain is the number of reviews of its class beyond it minus the neutral
    reviews beyond it. The gain is independent of the other threshold, so one aggregate per
    threshold covers all pairs. `is_best` marks the most accurate pair, breaking ties toward zero.
    """

    def build_gain_array(label: str, sign: int) -> Column:
        gain_sql = f"CASE true_label WHEN '{label}' THEN 1 WHEN '{NEUTRAL}' THEN -1 END"
        candidates = (
            f"struct(coalesce(sum({gain_sql}) FILTER (WHERE {sign} * lex_compound >= {t} / 100), 0)"
            f" AS gain, {-t} AS closeness)"
            for t in hundredths
        )
        return F.array(*map(F.expr, candidates))

    gains = scored.agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("true_label") == NEUTRAL, F.col("lex_compound"))).alias(
            "neutral"
        ),
        build_gain_array(POSITIVE, 1).alias("upper"),
        build_gain_array(NEGATIVE, -1).alias("lower"),
    )
    high, low = F.col("high"), F.col("low")
    correct = F.col("neutral") + high["gain"] + low["gain"]
    return (
        gains.withColumn("high", F.explode("upper"))
        .withColumn("low", F.explode("lower"))
        .select(
            (-high["closeness"]).alias("pos_hundredths"),
            low["closeness"].alias("neg_hundredths"),
            correct.alias("correct"),
            ratio_or_zero(correct, F.col("n")).alias("accuracy"),
            ((high == F.array_max("upper")) & (low == F.array_max("lower"))).alias(
                "is_best"
            ),
        )
    )


def _confusion_counts(scored: DataFrame) -> DataFrame:
    """Compute each scorer's confusion matrix, including cells where `predicted` is null."""
    predictions = explode_rows(
        {"scorer": s, "predicted": F.col(_LABEL_COLUMNS[s])} for s in SCORERS
    )
    observed = scored.select(
        predictions, F.col("true_label").alias("actual"), F.lit(1).alias("n")
    )
    zeros = [
        dict(zip(_CONFUSION_CELL_KEY, cell), n=0)
        for cell in product(SCORERS, CLASSES, CLASSES)
    ]
    cells = observed.unionByName(constant_rows(scored.sparkSession, zeros))
    return cells.groupBy(*_CONFUSION_CELL_KEY).agg(F.sum("n").alias("n"))


def _per_class_metrics(scored: DataFrame) -> DataFrame:
    def count_where(condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, n, 0))")

    counts = (
        _confusion_counts(scored)
        .withColumn("label", F.explode(F.lit(list(CLASSES))))
        .groupBy("scorer", "label")
        .agg(
            count_where("actual = label").alias("support"),
            count_where("predicted = label").alias("predicted"),
            count_where("actual = label AND predicted = label").alias("correct"),
            ratio_or_zero(count_where("actual = predicted"), F.sum("n")).alias(
                "accuracy"
            ),
        )
    )
    correct = F.col("correct")
    predicted = F.col("predicted")
    support = F.col("support")
    return counts.withColumns(
        {
            "precision": ratio_or_zero(correct, predicted),
            "recall": ratio_or_zero(correct, support),
            "f1": ratio_or_zero(2 * correct, predicted + support),
        }
    )
