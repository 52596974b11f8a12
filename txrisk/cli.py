"""Command line for the jobs: ``python -m txrisk <job> --workspace <folder> [options]``."""

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from functools import partial
from importlib import import_module
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.policy import Costs
from txrisk.models.boosting import Budget
from txrisk.models.bundle import Model
from txrisk.models.feature_list import FeatureList
from txrisk.models.registry import Registry
from txrisk.operators.drift import DriftRules
from txrisk.operators.prepare import simulate_drift
from txrisk.operators.sampling import CARD_FRACTION, sample_cards
from txrisk.operators.timeline import SplitFractions
from txrisk.plans import evaluation, monitoring, preparation, retraining, training
from txrisk.plans.service import CHECK_EVERY, Service
from txrisk.plans.workspace import Workspace
from txrisk.schema import TABLE_SCHEMAS, get_model_features, get_vendor_input_columns
from txrisk.session import build_session
from txrisk.sources.buckets import TIME_SLICE_COLUMN, read_bucketed
from txrisk.streaming import dashboards, series
from txrisk.streaming.labels import OutcomeTable, start_label_ingestion
from txrisk.streaming.runner import Stream, catch_up, read_stream
from txrisk.streaming.scoring import RELOAD_SCHEMA


class Option(NamedTuple):
    """A command-line option of a job. A default of ``False`` makes it a boolean flag."""

    help: str
    default: object = None
    kind: type = str
    required: bool = False


class Job(NamedTuple):
    run: Callable
    paths: Sequence[str]
    options: dict[str, Option]


JOBS: dict[str, Job] = {}

SAMPLE_OPTION = Option(
    "use only a fifth of the cards, with their whole histories", False
)
VERSION_OPTION = Option("the model version; the champion by default")
MAX_ROUNDS_OPTION = Option("the most boosting rounds of a fit", Budget.round_cap, int)
WINDOW_OPTION = Option(
    "how many recent predictions are compared", DriftRules.window, int
)
INTERVAL_OPTION = Option(
    "keep running with this trigger interval, such as '10 seconds'; else stop when caught up"
)
FEED_FORMAT_OPTION = Option("the format of the feed's files", "json")


def job(*paths: str, **options: Option) -> Callable:
    """Register the decorated function as a CLI job that uses the named workspace ``paths``."""

    def register(func: Callable) -> Callable:
        JOBS[func.__name__] = Job(func, paths, options)
        return func

    return register


def _load_model(spark: SparkSession, space: Workspace, version: str | None) -> Model:
    registry = Registry(spark, space.registry)
    return registry.load(version or registry.champion())


def _read_payments(spark: SparkSession, space: Workspace) -> DataFrame:
    return spark.read.parquet(space.transactions).drop(TIME_SLICE_COLUMN)


def _load_retraining_inputs(
    spark: SparkSession, space: Workspace
) -> retraining.Evidence:
    payments_df = _read_payments(spark, space)
    bounds = preparation.load_bounds(spark, space.bounds)
    return retraining.Evidence(
        payments_df,
        bounds.live_start,
        space.prediction_log(spark),
        space.label_log(spark),
    )


def _read_request_stream(
    spark: SparkSession, space: Workspace, feed_format: str
) -> DataFrame:
    return read_stream(
        spark, space.requests, TABLE_SCHEMAS["score_requests"], feed_format
    )


def _read_label_stream(
    spark: SparkSession, space: Workspace, feed_format: str
) -> DataFrame:
    return read_stream(
        spark, space.label_posts, TABLE_SCHEMAS["label_posts"], feed_format
    )


def _watch(streams: Sequence[Stream], seconds: float = float("inf")) -> None:
    """Wait until all streams terminate or the timeout expires. Raise as soon as any stream fails."""
    deadline = time.monotonic() + seconds
    while time.monotonic() < deadline:
        if all([stream.awaitTermination(1) for stream in streams]):
            return


@job(
    "transactions",
    transactions_csv=Option("the raw transaction file or folder", required=True),
    identity_csv=Option("the raw identity file or folder", required=True),
    sample=SAMPLE_OPTION,
    multi_line=Option(
        "allow line breaks inside quoted fields; each file is then read by one task",
        False,
    ),
)
def ingest(spark, space, transactions_csv, identity_csv, sample, multi_line):
    """Join the raw CSV extracts and write the transaction table."""
    fraction = CARD_FRACTION if sample else None
    preparation.ingest(
        spark, transactions_csv, identity_csv, space.transactions, fraction, multi_line
    )


@job(
    *("transactions", "bounds", "live"),
    train=Option("the share of rows for train", SplitFractions.train, float),
    valid=Option("the share of rows for valid", SplitFractions.valid, float),
    live_of_test=Option(
        "the share of test that is the live slice", SplitFractions.live_of_test, float
    ),
)
def split(spark, space, **fractions):
    """Split the transactions by time and write the split boundaries and the live slice."""
    transactions_df = spark.read.parquet(space.transactions)
    preparation.split_by_time(
        transactions_df, space.bounds, space.live, SplitFractions(**fractions)
    ).show()


@job(
    *("transactions", "bounds", "selection"),
    max_null_rate=Option("drop columns that are missing more often", 0.85, float),
    max_correlation=Option("drop columns this correlated with a kept one", 0.75, float),
)
def select(spark, space, **limits):
    """Run feature selection on the vendor columns using the training split."""
    train_df = spark.read.parquet(space.transactions).where(
        preparation.load_bounds(spark, space.bounds).condition("train")
    )
    preparation.choose_vendor_columns(train_df, space.selection, **limits)


@job("transactions", "features")
def features(spark, space):
    """Build the offline feature table."""
    preparation.build_features(read_bucketed(spark, space.transactions), space.features)


@job(
    "features",
    "bounds",
    "training",
    feature_list=Option("a JSON file that lists the inputs", required=True),
)
def matrix(spark, space, feature_list):
    """Fit the encoders for a feature list and write its training matrix."""
    feature_spec = FeatureList.load(spark, feature_list)
    bounds = preparation.load_bounds(spark, space.bounds)
    features_df = feature_spec.with_mapped(spark.read.parquet(space.features))
    training.build_matrix(
        features_df,
        bounds,
        feature_spec,
        f"{space.training}/matrices/{quote(feature_spec.version, safe='')}-list",
    )


@job(
    *("features", "bounds", "selection", "registry", "training"),
    sample=SAMPLE_OPTION,
    trials=Option("how many tree settings are tried", Budget.trials, int),
    round_cap=MAX_ROUNDS_OPTION,
    feature_list=Option(
        "a JSON file that lists the inputs; by default all features, with the chosen vendor columns"
    ),
)
def train(spark, space, sample, trials, round_cap, feature_list):
    """Train and calibrate a model, evaluate its decision costs, explain it and register it."""
    features_df = spark.read.parquet(space.features)
    if feature_list:
        model_features = FeatureList.load(spark, feature_list)
    else:
        model_features = get_model_features(
            preparation.load_vendor_columns(spark, space.selection)
        )
    run = training.train_and_publish(
        sample_cards(features_df) if sample else features_df,
        preparation.load_bounds(spark, space.bounds),
        model_features,
        Registry(spark, space.registry),
        space.training,
        Budget(round_cap=round_cap, trials=trials),
    )
    return {"model_version": run.model.version, **run.model.notes}


@job(
    "training",
    review=Option("the cost of a manual review", Costs.review, float),
    false_decline=Option(
        "the cost of blocking a legitimate payment", Costs.false_decline, float
    ),
    catch_rate=Option(
        "the share of reviewed fraud that is stopped", Costs.catch_rate, float
    ),
)
def evaluate(spark, space, **costs):
    """Rebuild the metrics report from the saved scores."""
    scores_df = spark.read.parquet(f"{space.training}/scores.parquet")
    metrics_df = evaluation.report_scores(
        scores_df, f"{space.training}/metrics.json", Costs(**costs)
    )
    metrics_df.select(
        "model_name", "pr_auc", "roc_auc", "test_cost", "saved_pct"
    ).orderBy("test_cost").show(truncate=False)


@job("features", "registry", "scored", version=VERSION_OPTION)
def score(spark, space, version):
    """Score the whole feature table."""
    evaluation.score_table(
        spark.read.parquet(space.features),
        _load_model(spark, space, version),
        space.scored,
    )


@job(
    *("live", "selection", "exported"),
    shift_from=Option(
        "from this event time on, inflate amounts and swap devices", kind=int
    ),
)
def export(spark, space, shift_from):
    """Write the live slice as JSON scoring requests, with the vendor columns that models use."""
    live_df = spark.read.parquet(space.live)
    vendor_columns = preparation.load_vendor_columns(spark, space.selection)
    live_df = live_df if shift_from is None else simulate_drift(live_df, shift_from)
    preparation.export_requests(
        live_df, space.exported, get_vendor_input_columns(vendor_columns)
    )


@job(
    *("transactions", "bounds", "state", "checkpoints"),
    until=Option("the cut-off event time; the live start by default", kind=int),
)
def warm(spark, space, until):
    """Rebuild the online feature state from all transactions before a cutoff time."""
    until = (
        preparation.load_bounds(spark, space.bounds).live_start
        if until is None
        else until
    )
    space.feature_state(spark).warm(
        _read_payments(spark, space).where(f"transaction_dt < {until}")
    )


@job(
    *(
        "requests",
        "registry",
        "state",
        "predictions",
        "set_aside",
        "reloads",
        "checkpoints",
    ),
    version=VERSION_OPTION,
    feed_format=FEED_FORMAT_OPTION,
    interval=INTERVAL_OPTION,
)
def serve(spark, space, version, feed_format, interval):
    """Score the request stream and write the results to the prediction log."""
    scoring = space.scoring(Registry(spark, space.registry), version)
    (_watch if interval else catch_up)(
        scoring.start(_read_request_stream(spark, space, feed_format), interval)
    )


@job(
    "label_posts",
    "labels",
    "quarantine",
    "checkpoints",
    feed_format=FEED_FORMAT_OPTION,
    interval=INTERVAL_OPTION,
)
def labels(spark, space, feed_format, interval):
    """Validate the label stream and write valid labels to the label log."""
    label_posts_df = _read_label_stream(spark, space, feed_format)
    _watch(
        [
            start_label_ingestion(
                label_posts_df,
                space.labels,
                space.quarantine,
                f"{space.checkpoints}/labels",
                interval,
            )
        ]
    )


@job(
    *(
        "requests",
        "predictions",
        "reloads",
        "labels",
        "registry",
        "dashboards",
        "checkpoints",
    ),
    feed_format=FEED_FORMAT_OPTION,
    interval=INTERVAL_OPTION,
    max_delay=Option(
        "a watermark for the counters, such as '7 days'; by default no row is too late"
    ),
)
def track(spark, space, feed_format, interval, max_delay):
    """Keep the dashboard counters, the drift and performance series and the outcome table up to date."""
    registry = Registry(spark, space.registry)
    predictions_df = read_stream(spark, space.predictions, registry.log_schema())
    labels_df = read_stream(spark, space.labels, TABLE_SCHEMAS["label_log"])
    serving_events_df = dashboards.serving_events(
        predictions_df, read_stream(spark, space.reloads, RELOAD_SCHEMA)
    )
    panels = {
        "decision_rates": (dashboards.DECISION_RATES, predictions_df),
        "model_reloads": (dashboards.MODEL_RELOADS, serving_events_df),
        "score_histogram": (dashboards.SCORE_HISTOGRAM, predictions_df),
        "bucket_quantiles": (dashboards.BUCKET_QUANTILES, predictions_df),
        "label_rate": (dashboards.LABEL_RATE, labels_df),
        "error_rates": (
            dashboards.ERROR_RATES,
            _read_request_stream(spark, space, feed_format),
        ),
    }
    output_dir = space.dashboards
    start_fns = {
        name: dashboards.Dashboard(*panel, f"{output_dir}/{name}", max_delay).start
        for name, panel in panels.items()
    }
    start_fns["drift"] = series.build_drift_series(
        predictions_df, registry, f"{output_dir}/drift"
    ).start
    start_fns["performance"] = series.build_performance_series(
        predictions_df, labels_df, f"{output_dir}/performance"
    ).start
    start_fns["outcomes"] = partial(
        OutcomeTable(spark, f"{output_dir}/outcomes").start, predictions_df, labels_df
    )
    _watch(
        [
            start(f"{space.checkpoints}/{name}", interval)
            for name, start in start_fns.items()
        ]
    )


@job(
    "predictions",
    "labels",
    "registry",
    "drift_reports",
    version=VERSION_OPTION,
    window=WINDOW_OPTION,
)
def drift(spark, space, version, window):
    """Check the latest predictions for drift."""
    registry = Registry(spark, space.registry)
    outcomes = space.current_outcomes(
        read_stream(spark, space.predictions, TABLE_SCHEMAS["prediction_log"]),
        read_stream(spark, space.labels, TABLE_SCHEMAS["label_log"]),
    )
    prediction_log = space.partitioned_log(registry)
    rules = DriftRules(window=window)
    return monitoring.check_recent_drift(
        prediction_log, outcomes, registry, space.drift_reports, version, rules
    )


@job(
    *("transactions", "bounds", "predictions", "labels", "registry"),
    trigger=Option(f"what started the run: {', '.join(retraining.TRIGGERS)}", "manual"),
    round_cap=MAX_ROUNDS_OPTION,
)
def retrain(spark, space, trigger, round_cap):
    """Train a challenger and promote it if it beats the champion."""
    return retraining.retrain(
        _load_retraining_inputs(spark, space),
        Registry(spark, space.registry),
        trigger,
        Budget(round_cap),
    )


@job(
    *("transactions", "bounds", "predictions", "labels", "registry", "drift_reports"),
    auto_retrain=Option("start retraining when it is called for", False),
    window=WINDOW_OPTION,
    round_cap=MAX_ROUNDS_OPTION,
)
def monitor(spark, space, auto_retrain, window, round_cap):
    """Check for drift and decide whether to retrain."""
    drift_summary = drift(spark, space, None, window)
    registry = Registry(spark, space.registry)

    def start_retraining(trigger: str) -> dict:
        return retraining.retrain(
            _load_retraining_inputs(spark, space),
            registry,
            trigger,
            Budget(round_cap),
            drift=drift_summary,
        )

    return monitoring.retrain_if_needed(
        drift_summary,
        registry,
        start_retraining=start_retraining if auto_retrain else None,
    )


@job("features", "predictions", "registry", "skew_report", version=VERSION_OPTION)
def skew(spark, space, version):
    """Compare the logged features and scores with an offline recomputation."""
    offline_df = spark.read.parquet(space.features)
    model = _load_model(spark, space, version)
    return monitoring.check_serving_skew(
        offline_df, space.prediction_log(spark), model, space.skew_report
    )


@job(
    *(
        "transactions",
        "bounds",
        "registry",
        "requests",
        "label_posts",
        "state",
        "predictions",
        "set_aside",
    ),
    *("reloads", "labels", "quarantine", "drift_reports", "checkpoints"),
    feed_format=FEED_FORMAT_OPTION,
    interval=INTERVAL_OPTION,
    round_cap=MAX_ROUNDS_OPTION,
)
def loop(spark, space, feed_format, interval, round_cap):
    """Score requests, ingest labels, check for drift every five minutes, and retrain on drift or weekly."""
    payments_df = _read_payments(spark, space)
    bounds = preparation.load_bounds(spark, space.bounds)
    service = Service(
        space,
        Registry(spark, space.registry),
        payments_df,
        bounds.live_start,
        Budget(round_cap),
    )
    source_dfs = _read_request_stream(spark, space, feed_format), _read_label_stream(
        spark, space, feed_format
    )
    if not interval:
        return service.catch_up(*source_dfs)
    streams = service.start(*source_dfs, interval)
    while True:
        _watch(streams, CHECK_EVERY.total_seconds())
        logging.getLogger(__name__).info("%s", service.settle(datetime.now(UTC)))


@job(
    name=Option(
        "a function of txrisk.queries, such as profiling.daily_volume", required=True
    ),
    data=Option("the folder that holds the tables", required=True),
    out=Option("store the result here as Parquet instead of showing its first rows"),
)
def query(spark, space, name, data, out):
    """Run one of the predefined analytical queries."""
    module_name, _, function_name = name.partition(".")
    result_df = getattr(import_module(f"txrisk.queries.{module_name}"), function_name)(
        spark, data
    )
    if out:
        result_df.write.parquet(out)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Card-payment risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    default_paths = {field.name: field.default for field in fields(Workspace)}
    for name, (func, paths, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.add_argument(
            "--workspace",
            default="workspace",
            help="the folder that default paths lie in",
        )
        for key, option in (
            {
                path: Option(f"default: WORKSPACE/{default_paths[path]}")
                for path in paths
            }
            | options
        ).items():
            kwargs = (
                {"action": "store_true"}
                if option.default is False
                else {"type": option.kind}
            )
            flag = f"--{key.replace('_', '-')}"
            subparser.add_argument(
                flag,
                help=option.help,
                default=option.default,
                required=option.required,
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    func, paths, options = JOBS[args["job"]]
    spark = SparkSession.getActiveSession() or build_session(f"txrisk {args['job']}")
    space = Workspace.at(args["workspace"], **{path: args[path] for path in paths})
    result = func(spark, space, **{key: args[key] for key in options})
    if result is not None:
        print(json.dumps(result, indent=2, default=str))
