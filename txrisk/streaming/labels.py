"""Ingest delayed fraud labels and match them with predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.feeds import (
    accepted,
    validate_label_posts,
    explode_labels,
    get_quarantined_rows,
)
from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources.logs import append_once
from txrisk.sources.scratch import materialize
from txrisk.streaming.runner import BatchId, start_foreach_batch
from txrisk.streaming.upsert import UpsertTable

LABEL_SCHEMA = f"post_id bigint, label_no int, {TABLE_SCHEMAS['label_log']}"


def start_label_ingestion(
    posts: DataFrame,
    log_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append labels from valid posts to the label log, and quarantine invalid posts with their errors."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        validated_df = materialize(validate_label_posts(batch_df))
        append_once(
            get_quarantined_rows(validated_df, "post_id"), quarantine_dir, batch_id.name
        )
        append_once(explode_labels(accepted(validated_df)), log_dir, batch_id.name)

    return start_foreach_batch(posts, process_batch, checkpoint, trigger_interval)


class OutcomeTable:
    """The latest prediction and label for each transaction, stored in ``table_dir``.

    Labels can take months to arrive, far too long to buffer in a stream-stream join. Both streams are
    upserted into one table instead, using a max aggregation that is order-independent and idempotent.
    """

    _SCHEMA = """transaction_id bigint, label struct<received_at timestamp, is_fraud int>,
        prediction struct<logged_at timestamp, model_version string, score double, decision string,
        transaction_dt bigint>"""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = UpsertTable(spark, table_dir, self._SCHEMA, self._latest)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return df.groupBy("transaction_id").agg(
            *(F.max(column).alias(column) for column in ("label", "prediction"))
        )

    def start(
        self,
        predictions: DataFrame,
        labels: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        prediction_sql = "struct(logged_at, model_version, score, decision, transaction_dt) AS prediction"
        prediction_updates = predictions.selectExpr("transaction_id", prediction_sql)
        label_updates = labels.selectExpr(
            "transaction_id", "struct(received_at, int(is_fraud) AS is_fraud) AS label"
        )
        updates = label_updates.unionByName(
            prediction_updates, allowMissingColumns=True
        )
        return start_foreach_batch(
            updates, self._table.upsert, checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the transactions that have a prediction. Early labels are excluded until their prediction arrives."""
        scored_df = self._table.read().where("prediction IS NOT NULL")
        return scored_df.select(
            "transaction_id", "prediction.*", "label.is_fraud", "label.received_at"
        )
