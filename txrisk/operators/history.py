"""Leakage-free history features per card and pseudo-user, for both batch and streaming.

Every feature is a difference of running totals ordered by ``(transaction_dt, transaction_id)``: the totals
just before the payment, minus the totals just before the window start. The cost is therefore linear
regardless of how many payments a window holds, and ties within a second are broken by transaction id.

Totals are computed over *events*. An event is a payment or, in streaming state, an aggregate of ``n``
payments that have expired from all windows. Non-hot cards need one shuffle, which is reused for their
pseudo-users. Hot cards and pseudo-users are pre-aggregated per second and distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.payment import PSEUDO_USER_EXPR
from txrisk.functions.sql import MONEY_TYPE
from txrisk.operators.hot_keys import KeyStats, find_hot_keys
from txrisk.operators.ordered import PRECEDING_ROWS_FRAME, with_range_id
from txrisk.schema import EVENT_ORDER, RETENTION_SECONDS, WINDOWS
from txrisk.session import get_task_count
from txrisk.sources.scratch import materialize

AMOUNT_SUM_TYPE = "decimal(27, 9)"
SQUARE_SUM_TYPE = "decimal(37, 11)"
EVENT_SCHEMA = f"""card1 bigint, uid string, transaction_dt bigint, transaction_id bigint, n bigint,
    amt {AMOUNT_SUM_TYPE}, amt_sq {SQUARE_SUM_TYPE}, device string, email string"""

# Below this variance, a pseudo-user's amounts are treated as constant.
ZERO_VARIANCE_TOLERANCE = 1e-6

_ORDER_BY = f"ORDER BY {', '.join(EVENT_ORDER)}"
_CELL_KEYS = ("transaction_dt", "_range")
_NOVELTY_COLUMNS = {"device": "device_info", "email": "p_emaildomain"}
_PARTITION_KEYS = {"card1": "card1", "uid": "card1, uid"}
_WINDOW_MEASURES = ("n", "amt")
_LIFETIME_MEASURES = {
    "card1": _WINDOW_MEASURES,
    "uid": (*_WINDOW_MEASURES, "amt_sq", "new_device", "new_email"),
}


def to_events(payments: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project payments to the event schema, appending ``extra_exprs``."""
    amount = f"CAST(transaction_amt AS {MONEY_TYPE})"
    return payments.selectExpr(
        "bigint(card1) AS card1",
        f"{PSEUDO_USER_EXPR} AS uid",
        "bigint(transaction_dt) AS transaction_dt",
        "bigint(transaction_id) AS transaction_id",
        "1L AS n",
        f"CAST({amount} AS {AMOUNT_SUM_TYPE}) AS amt",
        f"CAST({amount} * {amount} AS {SQUARE_SUM_TYPE}) AS amt_sq",
        *(
            f"{column if column in payments.columns else 'string(NULL)'} AS {kind}"
            for kind, column in _NOVELTY_COLUMNS.items()
        ),
        *extra_exprs,
    )


def history_features(
    payments: DataFrame,
    key: str = "transaction_id",
    past_events: DataFrame | None = None,
    cards: DataFrame | KeyStats | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``key``, the pass-through ``carry`` expressions and the 24 history features for each payment.

    ``key`` uniquely identifies a row of ``payments``. ``past_events`` count as history but produce no output
    rows. ``cards`` is an optional cheaper table to scan for hot cards, or their precomputed ``KeyStats``.
    """
    pack_exprs, unpack_exprs = (
        ([f"struct({', '.join(carry)}) AS _carried"], ["_carried.*"])
        if carry
        else ([], [])
    )
    events = to_events(payments, f"{key} AS _key", "transaction_amt", *pack_exprs)
    if past_events is not None:
        events = events.unionByName(past_events, allowMissingColumns=True)
    card_stats = (
        cards
        if isinstance(cards, KeyStats)
        else find_hot_keys(events if cards is None else cards, "card1")
    )
    is_hot = F.col("card1").isin(list(card_stats.hot)).eqNullSafe(True)
    non_hot_events = events.where(~is_hot).repartition(
        get_task_count(events.sparkSession, card_stats.rows), "card1"
    )
    totals = _window_totals(
        _flag_first_uses_by_window(_window_totals(non_hot_events, "card1")), "uid"
    )
    if card_stats.hot:
        totals = totals.unionByName(_hot_card_totals(events.where(is_hot)))
    return _with_variance(totals.where("_key IS NOT NULL")).selectExpr(
        f"_key AS {key}", *unpack_exprs, *_feature_columns()
    )


def _flag_first_uses_by_window(events: DataFrame) -> DataFrame:
    """Flag each pseudo-user's first use of each device and email domain."""
    flag_template = "int({0} IS NOT NULL AND row_number() OVER (PARTITION BY card1, uid, {0} {1}) = 1) AS new_{0}"
    return events.selectExpr(
        "*", *(flag_template.format(kind, _ORDER_BY) for kind in _NOVELTY_COLUMNS)
    )


def _window_totals(
    events: DataFrame, entity: str, partition_keys: str | None = None
) -> DataFrame:
    """Add running totals before each event and each window start; expanding frames add each row only once."""
    partition_by = f"PARTITION BY {partition_keys or _PARTITION_KEYS[entity]}"
    preceding_window = f"OVER ({partition_by} {_ORDER_BY} {PRECEDING_ROWS_FRAME})"
    expired_window = f"OVER ({partition_by} ORDER BY transaction_dt RANGE BETWEEN UNBOUNDED PRECEDING AND {{}} PRECEDING)"
    return events.selectExpr(
        "*",
        f"max(transaction_dt) {preceding_window} AS {entity}_last_dt",
        *(
            f"coalesce(sum({measure}) {preceding_window}, 0) AS {entity}_{measure}"
            for measure in _LIFETIME_MEASURES[entity]
        ),
        *(
            f"coalesce(sum({measure}) {expired_window.format(seconds + 1)}, 0) AS {entity}_{measure}_before_{window_name}"
            for window_name, seconds in WINDOWS.items()
            for measure in _WINDOW_MEASURES
        ),
    )


def _hot_card_totals(events: DataFrame) -> DataFrame:
    """Compute all totals for hot-card events. Most of their pseudo-users are still small enough for a plain window."""
    events = with_range_id(materialize(_flag_first_uses_by_join(events)), EVENT_ORDER)
    hot_uids = list(find_hot_keys(events, "uid").hot)
    user_totals = _window_totals(events.where(~F.col("uid").isin(hot_uids)), "uid")
    if hot_uids:
        hot_events = events.where(F.col("uid").isin(hot_uids))
        user_totals = user_totals.unionByName(
            _event_totals_from_cells(hot_events, _cell_totals(hot_events, "uid"), "uid")
        )
    return _event_totals_from_cells(
        user_totals, _cell_totals(events, "card1"), "card1"
    ).drop("_range")


def _flag_first_uses_by_join(events: DataFrame) -> DataFrame:
    """Add the same flags as :func:`_flag_first_uses_by_window`, using partial aggregation before the shuffle."""
    first_uses = (
        events.unpivot(["uid", *EVENT_ORDER], list(_NOVELTY_COLUMNS), "kind", "value")
        .where("value IS NOT NULL")
        .groupBy("uid", "kind", "value")
        .agg(F.min(F.struct(*EVENT_ORDER)).alias("first"))
        .groupBy("uid", *(f"first.{name}" for name in EVENT_ORDER))
        .agg(
            *(
                F.expr(f"max(int(kind = '{kind}')) AS new_{kind}")
                for kind in _NOVELTY_COLUMNS
            )
        )
    )
    return events.join(first_uses, ["uid", *EVENT_ORDER], "left").fillna(
        0, [f"new_{kind}" for kind in _NOVELTY_COLUMNS]
    )


def _cell_totals(events: DataFrame, entity: str) -> DataFrame:
    """Compute :func:`_window_totals` per *cell*: an entity's events grouped by second and range id.

    Regardless of an entity's volume, a week has only slightly more cells than seconds, and no window is longer
    than a week. Each week is therefore a partition of bounded size that needs only the previous week's cells
    and one summary event for all earlier weeks.
    """
    measures = _LIFETIME_MEASURES[entity]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in measures]
    cells = (
        events.groupBy(entity, *_CELL_KEYS)
        .agg(*sum_exprs)
        .selectExpr(
            "*",
            "_range AS transaction_id",
            f"transaction_dt div {RETENTION_SECONDS} AS week",
        )
    )
    older_weeks_window = f"OVER (PARTITION BY {entity} ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)"
    summaries = (
        cells.groupBy(entity, "week")
        .agg(*sum_exprs, F.expr("max(transaction_dt) AS last_dt"))
        .selectExpr(
            *(
                entity,
                "week AS for_week",
                f"max(last_dt) {older_weeks_window} AS transaction_dt",
            ),
            *(f"sum({name}) {older_weeks_window} AS {name}" for name in measures),
        )
        .where("transaction_dt IS NOT NULL")
    )
    weekly_cells = cells.selectExpr(
        "*", "explode(array(week, week + 1)) AS for_week"
    ).unionByName(summaries, True)
    totals = _window_totals(weekly_cells, entity, f"{entity}, for_week").where(
        "week = for_week"
    )
    return totals.drop("transaction_id", "week", "for_week", *measures)


def _event_totals_from_cells(
    events: DataFrame, cell_totals: DataFrame, entity: str
) -> DataFrame:
    """Compute :func:`_window_totals` by combining the totals before each cell with running totals within it."""
    join_keys = [entity, *_CELL_KEYS]
    preceding_window = (
        f"OVER (PARTITION BY {', '.join(join_keys)} {_ORDER_BY} {PRECEDING_ROWS_FRAME})"
    )
    total_exprs = {
        name: f"{entity}_{name} + coalesce(sum({name}) {preceding_window}, 0)"
        for name in _LIFETIME_MEASURES[entity]
    }
    total_exprs["last_dt"] = (
        f"greatest({entity}_last_dt, max(transaction_dt) {preceding_window})"
    )
    return events.join(cell_totals, join_keys).withColumns(
        {f"{entity}_{name}": F.expr(sql) for name, sql in total_exprs.items()}
    )


def _with_variance(totals: DataFrame) -> DataFrame:
    """Add the sample ``variance`` of the pseudo-user's previous amounts.

    Both sums are first centered, in exact decimal arithmetic, on an integer near the mean. This avoids
    catastrophic cancellation in the floating-point subtraction, even for large, nearly equal amounts.
    """
    centering_term = "CAST(uid_n * centre * centre AS decimal(26, 0)) + CAST(2 * centre * rest AS decimal(35, 9))"
    centered_sum_sq = f"CAST(uid_amt_sq AS {SQUARE_SUM_TYPE}) - CAST({centering_term} AS {SQUARE_SUM_TYPE})"
    return totals.selectExpr(
        "*",
        "CAST(floor(try_divide(double(uid_amt), uid_n)) AS decimal(13, 0)) AS centre",
        f"CAST(uid_amt - CAST(uid_n * centre AS {AMOUNT_SUM_TYPE}) AS {MONEY_TYPE}) AS rest",
        f"try_divide(double({centered_sum_sq}) - try_divide(pow(double(rest), 2), uid_n), uid_n - 1) AS variance",
    )


def _velocity_columns(entity: str) -> list[str]:
    """Build count, sum and recency expressions; card features are null for payments without a card."""
    exprs = {}
    for window_name in WINDOWS:
        exprs[f"cnt_{window_name}"] = f"{entity}_n - {entity}_n_before_{window_name}"
        exprs[f"amt_{window_name}"] = (
            f"double({entity}_amt - {entity}_amt_before_{window_name})"
        )
    exprs |= {
        "n_prev": f"{entity}_n",
        "secs_since_last": f"transaction_dt - {entity}_last_dt",
    }
    return [
        f"IF({entity} IS NULL, NULL, {expr}) AS {entity}_{name}"
        for name, expr in exprs.items()
    ]


def _feature_columns() -> list[str]:
    columns = [*_velocity_columns("card1"), *_velocity_columns("uid")]
    # Tree models can treat 0 specially, so an amount equal to the mean must give exactly 0, with no rounding error.
    scaled_deviation = f"CAST(CAST(uid_n AS decimal(15, 0)) * CAST(amt AS {MONEY_TYPE}) AS {AMOUNT_SUM_TYPE}) - uid_amt"
    columns += [
        "try_divide(double(uid_amt), uid_n) AS uid_amt_mean_prev",
        f"IF(variance < {ZERO_VARIANCE_TOLERANCE}d, 0d, sqrt(variance)) AS uid_amt_std_prev",
        "try_divide(transaction_amt, uid_amt_mean_prev) AS uid_amt_to_mean",
        f"try_divide(double({scaled_deviation}), uid_n) / (uid_amt_std_prev + 1) AS uid_amt_zscore",
    ]
    for kind in _NOVELTY_COLUMNS:
        columns += [
            f"uid_new_{kind} AS uid_n_{kind}s_prev",
            f"IF({kind} IS NOT NULL AND uid_n > 0, new_{kind}, NULL) AS uid_{kind}_is_new",
        ]
    return columns
