"""Online history features, computed by two stateful streams keyed by card and pseudo-user.

The *admission* stream tracks each card's latest event position, quarantines late and invalid requests and logs the
rest. The *feature* stream consumes that log and holds the event history. It runs the same operator that builds the
offline table, with prior events supplied from state, so online and offline features match by construction. Spark
commits state with each batch; a batch retried after a failure sees the same state and skips completed writes.
"""

import threading
import time
import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.entity_state import (
    SEED_SCHEMA,
    to_entity_cells,
    flag_late_requests,
    build_initial_state,
)
from txrisk.operators.feeds import (
    DEFAULT_REQUEST_SCHEMA,
    SchemaTimeline,
    accepted,
    validate_requests_on_arrival,
)
from txrisk.operators.history import history_features
from txrisk.operators.hot_keys import KeyStats
from txrisk.schema import EVENT_ORDER
from txrisk.session import (
    to_struct_type,
    get_min_task_rows,
    overridden,
    create_df_from_records,
    choose_shuffle_join_hint,
    get_shuffle_partitions,
)
from txrisk.sources import files
from txrisk.sources.logs import append_once
from txrisk.sources.scratch import Scratch
from txrisk.streaming.runner import (
    BatchId,
    ReconfigurableStream,
    Stream,
    catch_up,
    read_stream,
    start_foreach_batch,
)
from txrisk.streaming.state import (
    earlier_events,
    earlier_positions,
    pre_aggregate_cells,
    read_entity_state,
)

QUARANTINE_SCHEMA = """request_id bigint, received_at timestamp, payload string, status string, transaction_id bigint,
    errors array<struct<field string, message string, error_type string>>"""
_ADMITTED_SCHEMA = """request_id bigint, received_at timestamp, payload string, transaction_id bigint, card1 bigint,
    transaction_dt bigint, transaction_amt double, addr1 double, d1 double, device_info string, p_emaildomain string"""

_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # With changelog checkpointing, a commit uploads only the entries that its batch changed.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.pollingDelay": "100ms",
}
# A stream copies the session config on startup, so streams must not start concurrently.
_STREAM_START_LOCK = threading.Lock()
_PAYMENTS_PER_PAGE = 512
_MIN_PAGES_PER_PARTITION = 16
# In-memory size of one payment's history features.
_FEATURE_ROW_BYTES = 256


class FeatureBatch(NamedTuple):
    """The accepted ``rows`` of a micro-batch with their history features.

    ``began`` is the processing start time in epoch seconds. ``first`` and ``last`` are the earliest and latest
    ``received_at`` in epoch microseconds.
    """

    rows: DataFrame
    batch: BatchId
    began: float
    first: int | None
    last: int | None


FeatureBatchHandler = Callable[[FeatureBatch], None]


class FeatureState:
    """Streaming history state for all cards and pseudo-users, stored in ``checkpoints`` (by default under ``folder``).

    A micro-batch reads, expires and writes only the entries of its own cards and pseudo-users. State initialized for
    more payments than one task should process groups keys into shared pages, and a batch writes the pages it touches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, checkpoints: str | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._checkpoints = checkpoints or f"{folder}/checkpoints"

    def _generation(self) -> str:
        return max(
            files.list_names(self._spark, f"{self._folder}/seeds"), default="unseeded"
        )

    def _pages(self) -> int:
        return int(self._generation().partition("-pages-")[2] or 0)

    def checkpoint(self, stream_name: str) -> str:
        return f"{self._checkpoints}/{self._generation()}/{stream_name}"

    def seed(self, payments: DataFrame) -> None:
        """Reinitialize with ``payments`` as the history, resetting the streams' state and source offsets.

        The streams load the history in parallel on their next start, before processing any request.
        """
        self._begin(build_initial_state(payments), payments.count())

    def reset(self, expected_payments: int) -> None:
        """Reinitialize with an empty history, sizing the state for about ``expected_payments``."""
        self._begin(
            create_df_from_records(self._spark, [], SEED_SCHEMA), expected_payments
        )

    def _begin(self, seed_df: DataFrame, payments: int) -> None:
        """Create a state generation. Its name encodes the page count, so later config changes cannot remap keys."""
        generation_number = (
            len(files.list_names(self._spark, f"{self._folder}/seeds")) + 1
        )
        name = f"{generation_number:06d}-{uuid.uuid4().hex[:12]}"
        if payments > get_min_task_rows(self._spark):
            min_pages = _MIN_PAGES_PER_PARTITION * get_shuffle_partitions(self._spark)
            name += f"-pages-{max(payments // _PAYMENTS_PER_PAGE, min_pages)}"
        append_once(seed_df, f"{self._folder}/seeds", name)

    def warm(self, payments: DataFrame) -> None:
        """Like :meth:`seed`, but load the history eagerly, so it is queryable and does not delay requests."""
        self.seed(payments)
        catch_up([self._start_features(self._admitted(), "request_id", None, None)])

    def entities(self) -> DataFrame:
        """Read the current state from the checkpoint, with one row per card and per pseudo-user."""
        return read_entity_state(
            self._spark, self.checkpoint("features"), self._pages()
        )

    def start_payments(
        self,
        payments: DataFrame,
        on_batch: FeatureBatchHandler,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start the feature stream on typed payments. A micro-batch that arrives out of event order is an error."""
        return [self._start_features(payments, "transaction_id", on_batch, interval)]

    def start_requests(
        self,
        requests: DataFrame,
        quarantine_dir: str,
        on_batch: FeatureBatchHandler | None = None,
        get_schemas: Callable[[], SchemaTimeline] = lambda: {0: DEFAULT_REQUEST_SCHEMA},
        interval: str | None = None,
    ) -> list[Stream]:
        """Start both streams on raw requests. ``on_batch`` receives the accepted requests and must be idempotent.

        Requests that violate the schema in effect on arrival, and late requests (including retries) that are not
        after their card's latest event, are written to ``quarantine_dir`` and do not update the state.
        ``get_schemas`` is called before every micro-batch.
        """
        admitted_dir = self._admitted_dir()

        def start_admission(
            schemas: SchemaTimeline, check_schemas_current: Callable[[], None]
        ) -> StreamingQuery:
            def process_batch(both: DataFrame, batch_id: BatchId) -> None:
                check_schemas_current()
                self._admit(admitted_dir, quarantine_dir, both, batch_id)

            validated_df = validate_requests_on_arrival(requests, schemas).select(
                *to_struct_type(_ADMITTED_SCHEMA).names, "errors"
            )
            validated_df = _shuffle_for_reuse(validated_df, "request_id")
            positions_df = self._seeded(
                accepted(validated_df).select("card1", *EVENT_ORDER),
                "entity_key IS NULL",
            )
            return self._start(
                "admission",
                validated_df,
                earlier_positions(positions_df, self._pages()),
                process_batch,
                interval,
            )

        admission_stream = ReconfigurableStream(get_schemas, start_admission)
        return [
            admission_stream,
            self._start_features(self._admitted(), "request_id", on_batch, interval),
        ]

    def _admitted_dir(self) -> str:
        return f"{self._folder}/admitted/{self._generation()}"

    def _admitted(self) -> DataFrame:
        return read_stream(self._spark, self._admitted_dir(), _ADMITTED_SCHEMA)

    def _seeded(self, rows: DataFrame, seed_filter: str) -> DataFrame:
        """Union ``rows`` with the seed rows matching ``seed_filter``, which arrive in the stream's first batch."""
        seed_df = read_stream(
            self._spark, f"{self._folder}/seeds/{self._generation()}", SEED_SCHEMA
        ).where(seed_filter)
        return rows.selectExpr("*", "false AS is_seed").union(
            seed_df.selectExpr(*rows.columns, "true")
        )

    def _start(
        self,
        name: str,
        rows: DataFrame,
        state_df: DataFrame,
        process_batch: Callable,
        interval: str | None,
    ):
        """Run ``process_batch`` on each micro-batch of ``rows``, unioned with ``state_df`` as the ``past`` struct."""
        both = rows.unionByName(
            state_df.selectExpr("struct(*) AS past"), allowMissingColumns=True
        )
        with _STREAM_START_LOCK, overridden(self._spark, _STREAM_SETTINGS):
            return start_foreach_batch(
                both, process_batch, self.checkpoint(name), interval or "0 seconds"
            )

    def _start_features(
        self,
        payments: DataFrame,
        key: str,
        on_batch: FeatureBatchHandler | None,
        interval: str | None,
    ) -> StreamingQuery:
        cells_df = self._seeded(
            pre_aggregate_cells(to_entity_cells(payments)), "entity_key IS NOT NULL"
        )
        process_batch = (
            partial(self._add_features, key, on_batch) if on_batch else _drain_batch
        )
        return self._start(
            "features",
            payments,
            earlier_events(cells_df, self._pages()),
            process_batch,
            interval,
        )

    def _admit(
        self, admitted_dir: str, quarantine_dir: str, both: DataFrame, batch_id: BatchId
    ) -> None:
        """Write quarantined requests before admitted ones, so readers of an admitted batch also see its quarantine."""
        with Scratch(self._spark) as scratch:
            validated_df, latest_positions_df = _apart(scratch.table(both, "requests"))
            late_df = scratch.table(
                flag_late_requests(accepted(validated_df), latest_positions_df).where(
                    "is_late"
                ),
                "late",
            )
            flagged_df = validated_df.join(late_df, "request_id", "left")
            is_rejected = "is_late IS true OR size(errors) > 0"
            quarantined_df = flagged_df.where(is_rejected).selectExpr(
                *(
                    "request_id",
                    "received_at",
                    "payload",
                    "IF(is_late, 'late', 'invalid') AS status",
                ),
                *("IF(is_late, transaction_id, NULL) AS transaction_id", "errors"),
            )
            append_once(quarantined_df.hint("rebalance"), quarantine_dir, batch_id.name)
            append_once(
                flagged_df.where(f"NOT ({is_rejected})").drop("is_late", "errors"),
                admitted_dir,
                batch_id.name,
            )

    def _add_features(
        self,
        key: str,
        on_batch: FeatureBatchHandler,
        both: DataFrame,
        batch_id: BatchId,
    ) -> None:
        start_time = time.time()
        observation = Observation()
        received_micros = (
            F.unix_micros("received_at")
            if "received_at" in both.columns
            else F.lit(None).cast("long")
        )
        count_exprs = F.count("*").alias("rows"), F.count(key).alias("payments")
        observed_df = both.observe(
            observation,
            *count_exprs,
            F.min(received_micros).alias("first"),
            F.max(received_micros).alias("last"),
        )
        with Scratch(self._spark) as scratch:
            payments, state_df = _apart(scratch.table(observed_df, "payments"))
            metrics = observation.get
            if metrics["payments"]:
                card_stats = (
                    KeyStats(metrics["rows"], {})
                    if metrics["rows"] <= get_min_task_rows(self._spark)
                    else None
                )
                features_df = history_features(payments, key, state_df, card_stats)
                if metrics["payments"] > get_min_task_rows(self._spark):
                    features_df = features_df.hint(
                        choose_shuffle_join_hint(
                            self._spark, metrics["payments"] * _FEATURE_ROW_BYTES
                        )
                    )
                on_batch(
                    FeatureBatch(
                        payments.join(features_df, key),
                        batch_id,
                        start_time,
                        metrics["first"],
                        metrics["last"],
                    )
                )


def _shuffle_for_reuse(rows: DataFrame, key: str) -> DataFrame:
    """Shuffle ``rows`` by ``key`` so all branches of the query plan reuse the exchange instead of recomputing them.

    Each row is packed into one column, since Spark reuses an exchange only if no branch prunes or filters its input.
    """
    return (
        rows.selectExpr(key, "array(struct(*)) AS _whole")
        .repartition(key)
        .selectExpr("inline_outer(_whole)")
    )


def _apart(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    return both.where("past IS NULL").drop("past"), both.where(
        "past IS NOT NULL"
    ).select("past.*")


def _drain_batch(both: DataFrame, _: BatchId) -> None:
    """Write the batch to the noop sink, since a stateful operator commits its state only if its output is consumed."""
    both.write.format("noop").mode("append").save()
