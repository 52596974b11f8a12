"""Batch operators for streaming entity state: building the initial state and flagging late requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.history import AMOUNT_SUM_TYPE, SQUARE_SUM_TYPE, to_events
from txrisk.operators.hot_keys import find_hot_keys, salted_left_join
from txrisk.operators.ordered import running_totals
from txrisk.schema import RETENTION_SECONDS
from txrisk.session import get_task_count

SEED_SCHEMA = f"""entity_key string, card1 bigint, device string, email string, transaction_dt bigint, n bigint,
    amt {AMOUNT_SUM_TYPE}, amt_sq {SQUARE_SUM_TYPE}, transaction_id bigint"""

_EVENT_POSITION = "struct(transaction_dt, transaction_id)"


def to_entity_cells(payments: DataFrame) -> DataFrame:
    """Explode each payment into a card row and a pseudo-user row. Only the latter has the device and email domain."""
    return _events_to_cells(to_events(payments))


def _events_to_cells(events: DataFrame) -> DataFrame:
    exploded = events.selectExpr(
        "*", "explode(array_compact(array(string(card1), uid))) AS entity_key"
    )
    user_columns = (
        f"IF(entity_key = uid, {column}, NULL) AS {column}"
        for column in ("device", "email")
    )
    return exploded.selectExpr(
        "entity_key", "card1", *user_columns, "transaction_dt", "n", "amt", "amt_sq"
    )


def _aggregate_cells(cells: DataFrame, group_expr: str) -> DataFrame:
    return (
        cells.groupBy(
            "entity_key", "card1", "device", "email", F.expr(group_expr).alias("_apart")
        )
        .agg(
            *(F.expr("max(transaction_dt) AS transaction_dt"), F.expr("sum(n) AS n")),
            F.expr(f"CAST(sum(amt) AS {AMOUNT_SUM_TYPE}) AS amt"),
            F.expr(f"CAST(sum(amt_sq) AS {SQUARE_SUM_TYPE}) AS amt_sq"),
        )
        .drop("_apart")
    )


def _compact_history(payments: DataFrame) -> DataFrame:
    """Aggregate cells per second within a week of each entity's latest event, and older ones by device and email only.

    Regular cards need a single shuffle, whose partitioning is reused for their pseudo-users and the aggregation.
    Hot cards are too large for one task, so their cells stay distributed and get each entity's latest timestamp
    from a salted join.
    """
    stats = find_hot_keys(payments, "card1")
    events = to_events(payments)
    is_hot = F.coalesce(F.col("card1").isin(list(stats.hot)), F.lit(None in stats.hot))
    time_bucket = (
        f"IF(transaction_dt >= last_dt - {RETENTION_SECONDS}, transaction_dt, NULL)"
    )
    regular_cells = _events_to_cells(
        events.where(~is_hot).repartition(
            get_task_count(payments.sparkSession, stats.rows), "card1"
        )
    )
    last_dt = F.expr("max(transaction_dt) OVER (PARTITION BY card1, entity_key)")
    compacted = _aggregate_cells(
        regular_cells.withColumn("last_dt", last_dt), time_bucket
    )
    if not stats.hot:
        return compacted
    hot_cells = _events_to_cells(events.where(is_hot))
    latest = hot_cells.groupBy("entity_key").agg(
        F.expr("max(transaction_dt) AS last_dt")
    )
    joined = salted_left_join(
        _aggregate_cells(hot_cells, "transaction_dt"),
        latest,
        "entity_key",
        "transaction_dt, device",
        alike=hot_cells,
    )
    return compacted.unionByName(_aggregate_cells(joined, time_bucket))


def build_initial_state(payments: DataFrame) -> DataFrame:
    """Build the initial streaming state: compacted cells, plus each card's latest position with a null ``entity_key``."""
    latest = (
        payments.groupBy("card1")
        .agg(F.expr(f"max({_EVENT_POSITION}) AS position"))
        .select("card1", "position.*")
    )
    high_water_marks = latest.selectExpr(
        *(f"bigint({name}) AS {name}" for name in latest.columns)
    )
    return _compact_history(payments).unionByName(
        high_water_marks, allowMissingColumns=True
    )


def flag_late_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``request_id`` and ``is_late``, which is true if the card had already reached that event position.

    A late request never advances its card's high-water mark, so the running maximum over all earlier arrivals
    equals the maximum over accepted ones, and no request depends on the result for another. Each card's latest
    position in ``history`` is added as a sentinel row that sorts before all arrivals.
    """
    arrivals = requests.selectExpr(
        "card1",
        "unix_micros(received_at) AS arrival",
        "request_id",
        f"{_EVENT_POSITION} AS position",
        "true AS is_request",
    )
    high_water_marks = history.groupBy("card1").agg(
        F.expr(f"max({_EVENT_POSITION}) AS position")
    )
    sentinels = high_water_marks.selectExpr(
        "*", f"{-(2**62)}L AS arrival", "card1 AS request_id", "false AS is_request"
    )
    return (
        running_totals(
            arrivals.unionByName(sentinels),
            ["arrival", "request_id"],
            ["card1"],
            maxima=["position"],
        )
        .where("is_request")
        .selectExpr(
            "request_id", "coalesce(position <= position_before, false) AS is_late"
        )
    )
