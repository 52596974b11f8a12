"""Streaming service that scores raw requests and appends decisions and explanations to the prediction log."""

import logging
import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.payment import row_feature_columns
from txrisk.models.bundle import Model, share_broadcast_budget
from txrisk.models.registry import Registry, from_micros
from txrisk.operators.features import unpack_vector_exprs
from txrisk.operators.feeds import RequestSchema, SchemaTimeline, decode_payloads
from txrisk.schema import HISTORY_FEATURES, LOGGED_FEATURES, TABLE_SCHEMAS
from txrisk.session import create_df_from_tuples
from txrisk.sources.logs import PredictionLog, append_once, read_log
from txrisk.sources.scratch import Scratch
from txrisk.streaming.requests import (
    QUARANTINE_SCHEMA,
    FeatureBatch,
    FeatureBatchHandler,
    FeatureState,
)
from txrisk.streaming.runner import Stream

logger = logging.getLogger(__name__)

# Counts shown to analysts with each decision. Stored as exact integers alongside the model's 32-bit inputs.
_ACTIVITY_FEATURES = ("card1_cnt_24h", "card1_n_prev", "uid_n_prev")

PREDICTION_SCHEMA = f"""{TABLE_SCHEMAS["prediction_log"]}, request_id bigint, features array<float>,
    activity struct<{", ".join(f"{name} bigint" for name in _ACTIVITY_FEATURES)}>,
    reasons array<struct<feature string, feature_value float, contribution double>>"""
RELOAD_SCHEMA = (
    "reloaded_at timestamp, model_version string, status string, error string"
)


class ScoringStream:
    """Scores each request with the model that was champion when it was received, or with a pinned ``version``.

    The registry is checked on every micro-batch, so a promotion takes effect without a restart and without
    affecting the feature state. Every model reload, successful or failed, is logged to ``reload_dir``.
    Each request is validated against its champion's schema, so successive models may read different fields.

    With ``backfill``, predictions are timestamped with the request's arrival time instead of the wall clock.
    ``latency_ms`` is measured from the start of the micro-batch and covers feature lookup, scoring and explanation.
    """

    def __init__(
        self,
        registry: Registry,
        state: FeatureState,
        log_dir: str,
        quarantine_dir: str,
        reload_dir: str,
        version: str | None = None,
        backfill: bool = False,
    ):
        self._spark = registry.spark
        self._registry = registry
        self._version = version
        self._backfill = backfill
        self.state = state
        self.log = PredictionLog(registry.spark, log_dir, PREDICTION_SCHEMA)
        self._set_aside_dir = quarantine_dir
        self._reload_dir = reload_dir
        self._loaded: dict[str, Model] = {}
        self._schemas: dict[str, RequestSchema] = {}
        self._serving: str | None = None

    def start(
        self,
        requests: DataFrame,
        interval: str | None = None,
        handler: FeatureBatchHandler | None = None,
    ) -> list[Stream]:
        """Start the streaming queries. A custom ``handler`` replaces :meth:`score` and should delegate to it."""
        self._newest_loadable([version for version, _ in self._terms()], None, [])
        return self.state.start_requests(
            requests, self._set_aside_dir, handler or self.score, self.schemas, interval
        )

    def schemas(self) -> SchemaTimeline:
        """Return the timeline of request schema changes. If a schema is unreadable, the previous one stays active."""
        timeline, active_schema = {}, None
        for version, start in self._terms():
            try:
                schema = self._schemas[version] = self._schemas.get(
                    version
                ) or self._registry.request_schema(version)
            except Exception:
                logger.exception("cannot read the request schema of model %s", version)
                continue
            if schema != active_schema:
                timeline[start if timeline else 0] = active_schema = schema
        return timeline

    def predictions(self) -> DataFrame:
        return self.log.read()

    def set_aside(self) -> DataFrame:
        return read_log(self._spark, self._set_aside_dir, QUARANTINE_SCHEMA)

    def reloads(self) -> DataFrame:
        return read_log(self._spark, self._reload_dir, RELOAD_SCHEMA)

    def score(self, feature_batch: FeatureBatch, entry_name: str | None = None) -> None:
        """Score a batch and log its predictions idempotently under ``entry_name``, which defaults to the batch name."""
        entry_name = entry_name or feature_batch.batch.name
        reloads = []
        routes = self._duties(feature_batch, reloads)
        if reloads:
            append_once(
                create_df_from_tuples(self._spark, reloads, RELOAD_SCHEMA).coalesce(1),
                self._reload_dir,
                entry_name,
            )
        with Scratch(self._spark) as scratch:
            df = (
                scratch.table(feature_batch.rows, "arrivals")
                if len(routes) > 1
                else feature_batch.rows
            )
            models = share_broadcast_budget(list(routes.values()))
            scored_dfs = (
                self._records(df.where(cond), model, feature_batch.began)
                for cond, model in zip(routes, models)
            )
            self.log.append_once(
                reduce(lambda a, b: a.unionByName(b, True), scored_dfs), entry_name
            )

    def _terms(self) -> list[tuple[str, int]]:
        """Return the model versions to serve, each with its start time in epoch microseconds."""
        serving_periods = (
            [(self._version, 0)]
            if self._version
            else [period[:2] for period in self._registry.terms()]
        )
        if not serving_periods:
            raise LookupError(f"no model is registered in {self._registry.folder}")
        return serving_periods

    def _duties(self, feature_batch: FeatureBatch, reloads: list) -> dict[str, Model]:
        """Return the models needed for this batch, keyed by the SQL predicate that selects each model's requests."""
        versions, (_, *starts) = zip(*self._terms())
        first = feature_batch.first or 0
        last = feature_batch.last or 0
        period_expr = " + ".join(
            [
                "0",
                *(f"IF(unix_micros(received_at) >= {start}, 1, 0)" for start in starts),
            ]
        )
        routes = {}
        for index in range(
            sum(start <= first for start in starts),
            sum(start <= last for start in starts) + 1,
        ):
            reload_micros = (
                max([first, *starts[:index]])
                if self._backfill
                else int(time.time() * 1e6)
            )
            model = routes[f"{period_expr} = {index}"] = self._newest_loadable(
                versions[: index + 1], reload_micros, reloads
            )
            if self._serving not in (None, model.version):
                reloads.append((from_micros(reload_micros), model.version, "ok", None))
            self._serving = model.version
        self._loaded = {model.version: model for model in routes.values()}
        return routes

    def _newest_loadable(
        self, versions: list[str], reload_micros: int | None, reloads: list
    ) -> Model:
        """Load the last of ``versions``, falling back to earlier versions for as long as it fails to load."""
        *fallback_versions, version = versions
        if version not in self._loaded:
            try:
                model = self._registry.load(version)
                logger.info(
                    "loaded model %s; encoders joined by shuffle: %s",
                    version,
                    model.encoders.oversized,
                )
            except Exception as error:
                if not fallback_versions:
                    raise
                logger.exception(
                    "cannot load model %s, keeping its predecessor", version
                )
                reloads.append(
                    (from_micros(reload_micros), version, "failed", str(error))
                )
                return self._newest_loadable(fallback_versions, reload_micros, reloads)
            self._loaded[version] = model
        return self._loaded[version]

    def _records(
        self, requests_df: DataFrame, model: Model, start_time: float
    ) -> DataFrame:
        """Build prediction log rows with the full feature vector and a separate column per monitored feature."""
        request_expr = f"struct(request_id, received_at, payload, struct({', '.join(_ACTIVITY_FEATURES)}) AS activity) AS request"
        schema = model.request_schema
        passthrough_cols = ["request", "transaction_id", "transaction_dt"]
        decoded_df = decode_payloads(
            requests_df.selectExpr(request_expr, "payload", *HISTORY_FEATURES),
            schema.fields,
            schema,
        )
        vectors_df = model.vectors(
            decoded_df.selectExpr("*", *row_feature_columns()), passthrough_cols
        )
        feature_exprs = unpack_vector_exprs(
            model.feature_names,
            list(dict.fromkeys([*LOGGED_FEATURES, *model.monitor_columns])),
        )
        logged_at_expr = (
            "request.received_at" if self._backfill else "current_timestamp()"
        )
        return (
            model.serve_vectors(vectors_df, [*passthrough_cols, "features"], start_time)
            .selectExpr(
                "request.*",
                "* EXCEPT (request)",
                f"{logged_at_expr} AS logged_at",
                *feature_exprs,
            )
            .withColumn("model_version", F.lit(model.version))
        )
