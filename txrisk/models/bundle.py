"""A deployable model bundle: everything needed to turn a feature table row into a decision."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.policy import Thresholds
from txrisk.models.calibration import Calibration
from txrisk.models.forest import Forest
from txrisk.models.growing import TreeSettings
from txrisk.models.scoring import probability, with_margin, with_reasons
from txrisk.operators.encoding import Encoders
from txrisk.operators.features import (
    feature_vectors,
    unpack_vector_exprs,
    with_value_maps,
)
from txrisk.operators.feeds import DEFAULT_REQUEST_SCHEMA, RequestSchema
from txrisk.operators.ordered import percentiles
from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources import files

REFERENCE_ROWS = 20_000


@dataclass(frozen=True)
class Model:
    """``value_maps`` override the default flag codes. ``requests`` lists fields to validate even if no feature uses them."""

    version: str
    forest: Forest
    encoders: Encoders
    calibration: Calibration
    thresholds: Thresholds
    settings: TreeSettings = TreeSettings()
    monitor_columns: tuple[str, ...] = ()
    latency_p95_ms: float = 0.0
    notes: dict = field(default_factory=dict)
    value_maps: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    requests: RequestSchema = DEFAULT_REQUEST_SCHEMA

    @property
    def feature_names(self) -> tuple[str, ...]:
        return self.forest.feature_names

    @property
    def request_schema(self) -> RequestSchema:
        return self.requests.covering(self.feature_names)

    def vectors(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the model's input vector for each row of a feature table."""
        return feature_vectors(
            with_value_maps(features_df, self.value_maps),
            self.feature_names,
            self.encoders,
            keep_cols,
        )

    def score(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``raw_score``, ``score`` and ``decision`` for each row of a feature table."""
        return self.score_vectors(self.vectors(features_df, keep_cols), keep_cols)

    def score_vectors(
        self, vectors_df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Score precomputed feature vectors."""
        return self._decided(with_margin(vectors_df, self.forest, keep_cols))

    def serve_vectors(
        self, vectors_df: DataFrame, keep_cols: Sequence[str], start_time: float
    ) -> DataFrame:
        """Like :meth:`score_vectors`, adding ``reasons`` and the ``latency_ms`` since ``start_time`` (epoch seconds)."""
        return self._decided(
            with_reasons(vectors_df, self.forest, keep_cols, since=start_time)
        )

    def _decided(self, margins_df: DataFrame) -> DataFrame:
        return (
            margins_df.selectExpr(
                "* EXCEPT (margin)", f"{probability('margin')} AS raw_score"
            )
            .selectExpr("*", f"{self.calibration.calibrated('raw_score')} AS score")
            .selectExpr("*", f"{self.thresholds.decide()} AS decision")
        )

    def reference_rows(self, vectors_df: DataFrame) -> DataFrame:
        """Convert labelled vectors to drift reference rows: score, label and one column per feature."""
        scored_df = self.score_vectors(
            vectors_df, ["transaction_id", "is_fraud", "features"]
        )
        feature_exprs = unpack_vector_exprs(self.feature_names, self.feature_names)
        return scored_df.selectExpr(
            "transaction_id", "bigint(is_fraud) AS is_fraud", "score", *feature_exprs
        )

    def measure_latency(self, vectors_df: DataFrame) -> float:
        """Return the p95 per-row latency of scoring and explaining, in milliseconds, measured over all rows."""
        timed_df = with_reasons(vectors_df, self.forest, ())
        return percentiles(timed_df, "latency_ms", [95]).collect()[0][0] or 0.0

    def describe(self) -> dict:
        """Return the model metadata: everything except the trees and the encoder table."""
        return {
            "model_version": self.version,
            "feature_names": self.feature_names,
            "monitor_columns": self.monitor_columns,
            **asdict(self.calibration),
            "review_threshold": self.thresholds.review,
            "block_threshold": self.thresholds.block,
            "target_prior": self.encoders.prior,
            "latency_p95_ms": self.latency_p95_ms,
            **asdict(self.settings),
            "notes": self.notes,
            "value_maps": self.value_maps,
            "request_schema": asdict(self.request_schema),
        }

    @classmethod
    def assemble(
        cls, metadata: dict, nodes_df: DataFrame, encoders_df: DataFrame
    ) -> "Model":
        """Build a model from its metadata, tree nodes and encoder table."""
        return cls(
            version=metadata["model_version"],
            forest=Forest.collect(nodes_df, metadata["feature_names"]),
            encoders=Encoders(
                encoders_df.select("feature", "category_key", "encoded"),
                metadata["target_prior"],
            ),
            calibration=Calibration(
                tuple(metadata["knot_x"]), tuple(metadata["knot_y"])
            ),
            thresholds=Thresholds(
                float(metadata["review_threshold"]), float(metadata["block_threshold"])
            ),
            settings=TreeSettings.among(metadata),
            monitor_columns=tuple(metadata["monitor_columns"]),
            latency_p95_ms=metadata["latency_p95_ms"],
            notes=metadata.get("notes", {}),
            **parse_input_fields(metadata),
        )

    def save(self, path: str) -> None:
        """Write a self-contained bundle of Parquet and JSON. The metadata is written last, as the commit marker."""
        spark = self.encoders.table.sparkSession
        self.forest.save(spark, f"{path}/nodes")
        self.encoders.table.select("feature", "category_key", "encoded").write.parquet(
            f"{path}/encoders"
        )
        files.write_json(spark, f"{path}/model.json", self.describe())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        metadata = files.read_json(spark, f"{path}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"no complete model bundle in {path}")
        nodes_df = spark.read.schema(TABLE_SCHEMAS["model_nodes"]).parquet(
            f"{path}/nodes"
        )
        encoders_df = spark.read.schema(TABLE_SCHEMAS["model_encoders"]).parquet(
            f"{path}/encoders"
        )
        return cls.assemble(metadata, nodes_df, encoders_df)


def share_broadcast_budget(models: Sequence[Model]) -> Sequence[Model]:
    """Split the broadcast budget among models used in one query plan, as the driver holds all its broadcasts at once."""
    if len(models) == 1:
        return models
    return [
        replace(model, encoders=replace(model.encoders, budget_share=1 / len(models)))
        for model in models
    ]


def parse_input_fields(metadata: dict) -> dict:
    """Parse the ``value_maps`` and ``requests`` fields of a model from its metadata."""
    schema_fields = metadata.get("request_schema", asdict(DEFAULT_REQUEST_SCHEMA))
    schema = RequestSchema(
        tuple(schema_fields["numbers"]), tuple(schema_fields["texts"])
    )
    return {"value_maps": metadata.get("value_maps", {}), "requests": schema}
