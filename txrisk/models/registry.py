"""Model registry: versions, roles, drift references and retraining history.

Roles are never stored. They are derived from two append-only tables, ``model_versions`` and ``retrain_runs``,
so recording a promotion switches the champion in a single write. Both tables grow by one row per
training run, independently of payment volume.
"""

import uuid
from copy import copy
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models.bundle import Model, parse_input_fields
from txrisk.operators.feeds import RequestSchema
from txrisk.schema import LOGGED_FEATURES, TABLE_SCHEMAS
from txrisk.session import create_df_from_records
from txrisk.sources import files
from txrisk.sources.logs import append_once, read_log
from txrisk.sources.tables import table_path


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime. Collecting microseconds avoids local time zone conversion."""
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )


class ChampionPeriod(NamedTuple):
    """A version's period as champion, in epoch microseconds; ``end`` is ``None`` for the current champion."""

    version: str
    start: int
    end: int | None


def get_champion_before(periods: list[ChampionPeriod], epoch_seconds: int) -> str:
    """Return the last version promoted before ``epoch_seconds``, falling back to the initial champion."""
    initial, *promoted = periods
    return next(
        (
            period
            for period in reversed(promoted)
            if period.start < epoch_seconds * 1_000_000
        ),
        initial,
    ).version


def get_champion_periods(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the champion periods. The first starts at the earliest registration, later ones at each promotion."""
    first_version = versions.orderBy("registered_at").limit(1)
    starts = first_version.selectExpr(
        "model_version", "registered_at AS champion_from", "false AS promoted"
    ).unionByName(
        runs.where("decision = 'PROMOTED'").selectExpr(
            "challenger_version AS model_version",
            "run_at AS champion_from",
            "true AS promoted",
        )
    )
    return starts.selectExpr(
        "model_version",
        "champion_from",
        "lag(champion_from) OVER (ORDER BY promoted DESC, champion_from DESC) AS champion_until",
        "row_number() OVER (ORDER BY promoted DESC, champion_from DESC) AS recency",
    )


def get_model_roles(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each version's latest champion period and its champion, previous champion and challenger flags."""
    champions = (
        get_champion_periods(versions, runs)
        .groupBy("model_version")
        .agg(
            F.expr("min_by(struct(champion_from, champion_until), recency) AS term"),
            F.expr("bool_or(recency = 1) AS is_champion"),
            F.expr("bool_or(recency = 2) AS is_previous_champion"),
        )
    )
    return versions.join(champions, "model_version", "left").selectExpr(
        "model_version",
        "term.*",
        "coalesce(is_champion, false) AS is_champion",
        "coalesce(is_previous_champion, false) AS is_previous_champion",
        "registered_at = max(registered_at) OVER () AND count(*) OVER () > 1 AS is_challenger",
    )


class Registry:
    """A registry of the models in ``folder``, layered over an optional read-only ``base`` folder.

    A model is stored either as a bundle under ``bundles`` or as rows in the ``model_nodes``,
    ``model_encoders`` and ``drift_reference`` tables. New models are always written as bundles.
    """

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None):
        self.spark, self.folder = spark, folder
        self._folders = [folder] if base in (None, folder) else [folder, base]
        self._runs_until: datetime | None = None

    def as_of(self, timestamp: datetime) -> "Registry":
        """Return a view that excludes runs after ``timestamp`` and therefore reports the champion at that time."""
        view = copy(self)
        view._runs_until = timestamp
        return view

    def table(self, name: str) -> DataFrame:
        dfs = (
            read_log(self.spark, table_path(folder, name), TABLE_SCHEMAS[name])
            for folder in self._folders
        )
        df = reduce(DataFrame.unionByName, dfs)
        return (
            df.where(F.col("run_at") <= self._runs_until)
            if name == "retrain_runs" and self._runs_until
            else df
        )

    def _rows_of(self, name: str, version: str) -> DataFrame:
        return self.table(name).where(F.col("model_version") == version)

    def _stored(self, rel_path: str) -> str | None:
        return next(
            (
                p
                for folder in self._folders
                if files.exists(self.spark, p := f"{folder}/{rel_path}")
            ),
            None,
        )

    def _append(self, name: str, record: dict) -> None:
        record_df = create_df_from_records(self.spark, [record], TABLE_SCHEMAS[name])
        append_once(
            record_df, table_path(self.folder, name), f"entry-{uuid.uuid4().hex}"
        )

    def describe(self, version: str) -> dict:
        """Return a version's metadata from ``model_versions``."""
        rows = self._rows_of("model_versions", version).drop("registered_at").collect()
        if not rows:
            raise LookupError(f"model version {version!r} is not registered")
        return rows[0].asDict()

    def versions(self) -> list[str]:
        """Return all versions in registration order."""
        registered = self.table("model_versions").selectExpr(
            "unix_micros(registered_at)", "model_version"
        )
        return [version for _, version in sorted(registered.collect())]

    def unjudged(self, registered_at: datetime) -> str | None:
        """Return the challenger registered at ``registered_at`` that has no recorded decision, if any."""
        evaluated = self.table("retrain_runs").selectExpr(
            "challenger_version AS model_version"
        )
        candidates = self.table("model_versions").where(
            F.col("registered_at") == registered_at
        )
        pending = (
            candidates.join(evaluated, "model_version", "left_anti")
            .select("model_version")
            .collect()
        )
        return next(
            (version for (version,) in pending if version != self.terms()[0].version),
            None,
        )

    def log_schema(self) -> str:
        """Return the prediction log schema, including every feature monitored by a registered version."""
        monitored = (
            self.table("model_versions")
            .selectExpr("explode(monitor_columns)")
            .distinct()
            .collect()
        )
        extra_cols = sorted({name for (name,) in monitored} - set(LOGGED_FEATURES))
        return ", ".join(
            [
                TABLE_SCHEMAS["prediction_log"],
                *(f"`{name}` float" for name in extra_cols),
            ]
        )

    def load(self, version: str) -> Model:
        if bundle_path := self._stored(f"bundles/{version}"):
            return Model.load(self.spark, bundle_path)
        nodes = self._rows_of("model_nodes", version)
        encoders = self._rows_of("model_encoders", version)
        return Model.assemble(self.describe(version), nodes, encoders)

    def request_schema(self, version: str) -> RequestSchema:
        """Return a version's request schema without loading its trees."""
        bundle_path = self._stored(f"bundles/{version}")
        metadata = (
            files.read_json(self.spark, f"{bundle_path}/model.json")
            if bundle_path
            else self.describe(version)
        )
        return parse_input_fields(metadata)["requests"].covering(
            metadata["feature_names"]
        )

    def encoder_entries(self) -> DataFrame:
        """Return the union of all versions' encoder tables, bundled or not."""
        bundled = (
            self.load(version).encoders.table.withColumn(
                "model_version", F.lit(version)
            )
            for version in self.versions()
            if self._stored(f"bundles/{version}")
        )
        return reduce(DataFrame.unionByName, bundled, self.table("model_encoders"))

    def terms(self) -> list[ChampionPeriod]:
        """Return all champion periods, oldest first."""
        periods = get_champion_periods(
            self.table("model_versions"), self.table("retrain_runs")
        )
        bound_exprs = "unix_micros(champion_from)", "unix_micros(champion_until)"
        df = periods.selectExpr("-recency", "model_version", *bound_exprs)
        return [ChampionPeriod(*row[1:]) for row in sorted(df.collect())]

    def champion(self) -> str:
        if periods := self.terms():
            return periods[-1].version
        raise LookupError(f"no model is registered in {self.folder}")

    def register(self, model: Model, registered_at: datetime | None = None) -> Model:
        """Save a model under the next version number. The first becomes champion; later ones are challengers."""
        existing = [
            *self.versions(),
            *files.list_names(self.spark, f"{self.folder}/bundles"),
        ]
        model = replace(
            model,
            version=str(
                max((int(name) for name in existing if name.isdecimal()), default=0) + 1
            ),
        )
        model.save(f"{self.folder}/bundles/{model.version}")
        self._append(
            "model_versions",
            model.describe() | {"registered_at": registered_at or datetime.now(UTC)},
        )
        return model

    def record_run(self, run: dict) -> None:
        """Append a retraining decision. A promotion takes effect as soon as it is recorded."""
        self._append("retrain_runs", run)

    def run_times(self) -> list[datetime]:
        timestamps = (
            self.table("retrain_runs").selectExpr("unix_micros(run_at)").dropna()
        )
        return [from_micros(micros) for (micros,) in timestamps.collect()]

    def last_run_at(self) -> datetime | None:
        return max(self.run_times(), default=None)

    def write_reference(self, model: Model, df: DataFrame) -> None:
        """Overwrite a version's drift reference."""
        folder = f"{self.folder}/references/{model.version}"
        df.withColumn("model_version", F.lit(model.version)).write.mode(
            "overwrite"
        ).parquet(f"{folder}/rows")
        metadata = {
            "model_version": model.version,
            "monitor_columns": model.monitor_columns,
        }
        files.write_json(self.spark, f"{folder}/reference.json", metadata)

    def reference(self, version: str) -> DataFrame:
        """Return a version's drift reference, or an empty DataFrame if none was written."""
        if path := self._stored(f"references/{version}/rows"):
            return self.spark.read.parquet(path)
        return self._rows_of("drift_reference", version)
