"""Storage layout for the inputs and outputs shared between jobs."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from txrisk.models.registry import Registry
from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources.logs import PredictionLog, read_log
from txrisk.streaming.labels import OutcomeTable
from txrisk.streaming.requests import FeatureState
from txrisk.streaming.scoring import ScoringStream


@dataclass(frozen=True)
class Workspace:
    """Paths of all tables, logs and reports. The defaults are relative to the workspace directory."""

    transactions: str = "transactions.parquet"
    bounds: str = "split.json"
    live: str = "live.parquet"
    selection: str = "vendor_columns.json"
    features: str = "features.parquet"
    training: str = "training"
    registry: str = "models"
    scored: str = "scored.parquet"
    exported: str = "exported_requests"
    requests: str = "inbox/requests"
    label_posts: str = "inbox/label_posts"
    state: str = "feature_state"
    predictions: str = "logs/predictions"
    set_aside: str = "logs/set_aside_requests"
    reloads: str = "logs/model_reloads"
    labels: str = "logs/labels"
    quarantine: str = "logs/rejected_posts"
    checkpoints: str = "checkpoints"
    dashboards: str = "dashboards"
    drift_reports: str = "reports/drift"
    skew_report: str = "reports/serving_skew.json"

    @classmethod
    def at(cls, base_dir: str, **overrides: str | None) -> "Workspace":
        """Create the default layout under ``base_dir``, applying any path ``overrides`` by field name."""
        return cls(
            **{
                field.name: overrides.get(field.name) or f"{base_dir}/{field.default}"
                for field in fields(cls)
            }
        )

    def prediction_log(
        self, spark: SparkSession, registry: Registry | None = None
    ) -> DataFrame:
        """Read the prediction log with the columns monitored by the ``registry``'s models.

        Without a registry, include every column found in any log file.
        """
        if registry:
            return read_log(spark, self.predictions, registry.log_schema())
        return read_log(
            spark, self.predictions, TABLE_SCHEMAS["prediction_log"], extra_columns=True
        )

    def label_log(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.labels, TABLE_SCHEMAS["label_log"])

    def partitioned_log(self, registry: Registry) -> PredictionLog:
        return PredictionLog(registry.spark, self.predictions, registry.log_schema())

    def current_outcomes(self, predictions: DataFrame, labels: DataFrame) -> DataFrame:
        """Incrementally update the drift job's own outcome table from both streams and return its contents."""
        outcomes = OutcomeTable(
            predictions.sparkSession, f"{self.drift_reports}/outcomes"
        )
        outcomes.start(
            predictions, labels, f"{self.drift_reports}/outcomes_checkpoint"
        ).awaitTermination()
        return outcomes.read()

    def feature_state(self, spark: SparkSession) -> FeatureState:
        return FeatureState(spark, self.state, f"{self.checkpoints}/scoring")

    def scoring(
        self, registry: Registry, version: str | None = None, backfill: bool = False
    ) -> ScoringStream:
        log_paths = self.predictions, self.set_aside, self.reloads
        return ScoringStream(
            registry, self.feature_state(registry.spark), *log_paths, version, backfill
        )
