"""Evaluate and compare stored scores from the lexicon scorer and the model."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.labels import Thresholds
from starsift.operators import evaluation, score_analysis
from starsift.operators.distributions import bootstrap_means
from starsift.operators.joins import attach_reviews, with_stars
from starsift.operators.reviews import with_true_label
from starsift.plans.scoring import build_run_parameters
from starsift.sources.csv_files import export_csv, read_csv_export
from starsift.sources.files import scratch_folder
from starsift.sources.runs import RunLog
from starsift.sources.tables import read_table


def save_reports(scored_df: DataFrame, run: RunLog) -> tuple[DataFrame, DataFrame]:
    """Save a scored table's classification report and flattened metrics, and return both."""
    report = run.save("report", evaluation.classification_report(scored_df))
    return report, run.save("metrics", evaluation.flat_metrics(report))


def label_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert polarity scores and class probabilities to labels with a confidence score."""
    labelled_df = evaluation.with_labels(read_table(spark, data_dir, "model_scores"))
    return labelled_df.select(
        "review_id", "lexicon_label", "model_label", "class_id", "confidence"
    )


def attach_review_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join scores to reviews, keeping scores with no matching review."""
    scores = read_table(spark, data_dir, "model_scores")
    return attach_reviews(scores, read_table(spark, data_dir, "reviews"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the true labels and of each scorer's predictions."""
    return evaluation.label_distribution(_read_labelled_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's 3x3 confusion matrix of true versus predicted sentiment."""
    return evaluation.confusion_matrix(_read_labelled_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per scorer and class, with averages and accuracy."""
    return evaluation.classification_report(_read_labelled_scores(spark, data_dir))


def f1_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two scorers' per-class F1 scores."""
    return evaluation.f1_comparison(_read_labelled_scores(spark, data_dir))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the two scorers' labels and count each one's correct predictions per pair."""
    return evaluation.scorer_agreement(_read_labelled_scores(spark, data_dir))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check model accuracy against the promotion threshold. A failed check does not raise."""
    return evaluation.promotion_gate(_read_labelled_scores(spark, data_dir))


def lexicon_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the lexicon scorer's positive and negative thresholds against the true labels."""
    return evaluation.threshold_sweep(_read_labelled_scores(spark, data_dir))


def polarity_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lexicon scores and their standard errors per star rating."""
    return score_analysis.polarity_by_rating(_read_scores_with_ratings(spark, data_dir))


def polarity_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for mean lexicon polarity per star rating."""
    polarities = _read_scores_with_ratings(spark, data_dir).withColumnRenamed(
        "lex_compound", "value"
    )
    return bootstrap_means(polarities, "score", ["review_id"])


def model_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of each pair of scores per star rating, for a pair plot."""
    return score_analysis.compute_pairwise_histograms(
        _read_scores_with_ratings(spark, data_dir)
    )


def rating_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's most positive one-star review and most negative five-star review."""
    reviews = read_table(spark, data_dir, "reviews")
    return score_analysis.contradictions(
        _read_scores_with_ratings(spark, data_dir), reviews
    )


def export_run_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Save both scorers' reports, flattened metrics and the run parameters; return the metrics."""
    run = RunLog(
        spark, output or scratch_folder(spark, "runs"), run_id or uuid.uuid4().hex
    )
    report, metrics = save_reports(_read_labelled_scores(spark, data_dir), run)
    row_count = evaluation.headline(report).first()["n_reviews"]
    run.save_values("parameters", build_run_parameters(row_count, Thresholds()))
    return metrics


def export_scored_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the reviews with both scorers' results as CSV, and read the export back."""
    output = output or scratch_folder(spark, "scored-csv")
    scores = read_table(spark, data_dir, "model_scores")
    scored_df = read_table(spark, data_dir, "reviews").join(scores, "review_id")
    export_csv(scored_df, output)
    return read_csv_export(spark, output, scored_df.schema)


def _read_scores_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores")
    return with_stars(scores, read_table(spark, data_dir, "reviews"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.with_labels(
        with_true_label(_read_scores_with_ratings(spark, data_dir))
    )
