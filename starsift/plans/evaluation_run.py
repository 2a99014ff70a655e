"""Periodic evaluation pipeline, from CSV ingestion to the model promotion decision.

Each stage reads only the persisted output of the previous stage, so a scheduler can run the stages
as separate tasks and a failed run can resume from the stage that failed.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.concurrency import run_together
from starsift.functions.labels import PROMOTION_THRESHOLD, Thresholds
from starsift.models.base import MAX_TOKENS
from starsift.models.locations import snapshot_model, open_model
from starsift.operators.evaluation import headline
from starsift.operators.reviews import take_valid_reviews
from starsift.plans.evaluation import save_reports
from starsift.plans.preparation import ingest, save_labelled
from starsift.plans.scoring import score_and_save
from starsift.sources import files
from starsift.sources.csv_files import export_csv
from starsift.sources.runs import STAGING, ModelRegistry, RunLog
from starsift.sources.scans import spread

log = logging.getLogger(__name__)

STAGES = ("ingest", "label", "score", "evaluate", "decide")


@dataclass(frozen=True)
class EvaluationConfig:
    """Paths and settings for a run. If `sample_size` is unset, all valid records are evaluated.

    `source` is the path to the review CSV files, `lexicon` is the path to a Parquet table and
    `model` is any location supported by `open_model`.
    """

    source: str
    lexicon: str
    model: str
    output: str
    run_id: str
    sample_size: int | None = None
    positive_threshold: float = Thresholds.positive
    negative_threshold: float = Thresholds.negative
    max_tokens: int = MAX_TOKENS
    promotion_threshold: float = PROMOTION_THRESHOLD
    model_name: str = "review-sentiment"
    promote_to: str = STAGING


class EvaluationRun:
    """A single run of the evaluation pipeline, with one method for each stage in `STAGES`."""

    def __init__(self, spark: SparkSession, config: EvaluationConfig) -> None:
        self.spark, self.config = spark, config
        self.records = RunLog(spark, f"{config.output}/runs", config.run_id)
        self.versions = ModelRegistry(
            spark, f"{config.output}/models", config.model_name
        )

    def run(self, stages: Sequence[str] = STAGES) -> None:
        """Run the given stages in pipeline order, stopping at the first failure."""
        for stage in sorted(stages, key=STAGES.index):
            log.info("Run %s: stage %s", self.config.run_id, stage)
            getattr(self, stage)()

    def ingest(self) -> None:
        """Validate the CSV files and save them as the raw stage."""
        add_row_numbers = bool(self.config.sample_size)
        ingest(self.spark, self.config.source, self._path("raw"), add_row_numbers)

    def label(self) -> None:
        """Select the reviews to evaluate and save them with their true labels."""
        valid_reviews = take_valid_reviews(
            self._saved("raw"), self.config.sample_size, order="row_no"
        )
        save_labelled(valid_reviews.drop("row_no"), self._path("labelled"))

    def score(self) -> None:
        """Run both scorers and save their results and the scoring parameters.

        The model is snapshotted first, so the version promoted later is the one that was evaluated.
        """
        config = self.config
        snapshot_location = snapshot_model(
            self.spark, config.model, self.versions.new_folder()
        )
        score_and_save(
            spread(self._saved("labelled")).withMetadata(
                "true_label", {"run_id": config.run_id}
            ),
            self.spark.read.schema(schemas.LEXICON).parquet(config.lexicon),
            open_model(
                self.spark,
                snapshot_location,
                config.model_name,
                max_tokens=config.max_tokens,
            ),
            self._path("scored"),
            self.records,
            Thresholds(config.positive_threshold, config.negative_threshold),
            model_location=snapshot_location,
        )

    def evaluate(self) -> None:
        """Save the reports and metrics as JSON, and the scored table as CSV."""
        scored_df = self._saved("scored")
        if scored_df.schema["true_label"].metadata["run_id"] != self.config.run_id:
            raise ValueError(
                f"the scored stage in {self.config.output} belongs to another run"
            )
        jobs = [
            lambda: save_reports(scored_df, self.records),
            lambda: export_csv(scored_df, self._path("scored_csv")),
        ]
        run_together(self.spark, jobs)

    def decide(self) -> None:
        """Register a new model version if accuracy meets the threshold, and record the decision."""
        config = self.config
        model_summary = headline(self.records.read("report")).filter(
            F.col("scorer") == "model"
        )
        accuracy = model_summary.first()["accuracy"]
        decision = {
            "accuracy": accuracy,
            "threshold": config.promotion_threshold,
            "registered": accuracy >= config.promotion_threshold,
        }
        if decision["registered"]:
            params_schema = "model_location string, max_tokens int"
            scoring_params = self.records.read("parameters", params_schema).first()
            version = self.versions.register(
                scoring_params.model_location,
                scoring_params.max_tokens,
                config.run_id,
                config.promote_to,
            )
            decision |= {
                "model": config.model_name,
                "version": version,
                "stage": config.promote_to,
            }
        self.records.save_values("decision", decision)
        log.info("Run %s: %s", config.run_id, decision)

    def summary(self) -> DataFrame:
        """Return one summary row per scorer for a completed run, with a `registered` flag."""
        passed_gate = self.records.read("decision", "registered boolean").scalar()
        is_registered = (F.col("scorer") == "model") & passed_gate
        return headline(self.records.read("report")).withColumn(
            "registered", is_registered
        )

    def _path(self, stage: str) -> str:
        return f"{self.config.output}/{stage}"

    def _saved(self, stage: str) -> DataFrame:
        if not files.is_complete(self.spark, self._path(stage)):
            raise FileNotFoundError(
                f"the {stage} stage has not been saved in {self.config.output}"
            )
        return self.spark.read.parquet(self._path(stage))
