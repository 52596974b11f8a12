"""Streaming state for cards and pseudo-users, stored in Spark's keyed state store.

Payments are pre-aggregated in parallel before they reach a state key, to one position per card or one *cell* (a
partial aggregate) per entity and second. A hot key's input therefore grows with the time span, not with its traffic.
The stateful processors only emit prior state; per-payment work is left to the batch operators, which split hot keys.

Each state key costs several round trips between Python and the state store. For large state, cards and pseudo-users
are therefore hashed into buckets called *pages*, each stored under a single key.
"""

import json
import pickle
import sys
from bisect import bisect_left
from collections import defaultdict, namedtuple
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal, localcontext
from itertools import batched, count, groupby, pairwise, zip_longest
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    MapState,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.types import ArrayType

from txrisk.operators.history import AMOUNT_SUM_TYPE, EVENT_SCHEMA, SQUARE_SUM_TYPE
from txrisk.schema import EVENT_ORDER, RETENTION_SECONDS, WINDOWS
from txrisk.session import to_struct_type

SLICE_SECONDS = 256

_POSITION_SCHEMA = "transaction_dt bigint, transaction_id bigint"
_SLICE_SCHEMA = (
    f"seconds array<bigint>, counts array<bigint>, amounts array<{AMOUNT_SUM_TYPE}>"
)
_ENTITY_SCHEMA = f"""n_seen bigint, amt_sum {AMOUNT_SUM_TYPE}, last_dt bigint, n_recent bigint, amt_recent {AMOUNT_SUM_TYPE},
    oldest_recent_dt bigint, amt_sumsq {SQUARE_SUM_TYPE}, devices array<string>, emails array<string>,
    slice_starts array<bigint>, {_SLICE_SCHEMA}"""
_HIGH_WATER_MARK_SCHEMA = f"card1 bigint, {_POSITION_SCHEMA}"
_SUM_COLUMNS = ("n", "amt", "amt_sq")

# Bounds Python worker memory regardless of partition size.
_BATCHES_PER_AGGREGATION = 16
_ROWS_PER_PACK = 10_000
_DECIMAL_PRECISION = 40
_ZERO = Decimal(0)
_EMPTY_TOTALS = (None, 0, _ZERO)
# IDs of history summary events start here so that they sort before real payments in the same second.
_FIRST_SUMMARY_ID = -(2**62)

_to_json = json.JSONEncoder(
    separators=(",", ":"), check_circular=False, default=str
).encode


def _advance_high_water_mark(
    card: int, stored_mark: tuple | None, rows: Iterable[Row]
) -> tuple[tuple, list[tuple]]:
    """Return a card's new high-water mark and output rows with the previous one. Seed rows count as prior state."""
    max_by_is_seed = {True: stored_mark or (), False: ()}
    for row in rows:
        max_by_is_seed[row.is_seed] = max(
            max_by_is_seed[row.is_seed], (row.transaction_dt, row.transaction_id)
        )
    previous = max_by_is_seed[True]
    incoming = max_by_is_seed[False]
    return max(previous, incoming), [(card, *previous)] if previous and incoming else []


class _HighWaterMarkProcessor(StatefulProcessor):
    """Tracks high-water marks with one state key per card."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._front = handle.getValueState("front", _POSITION_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        high_water_mark, output_rows = _advance_high_water_mark(
            key[0], self._front.get(), rows
        )
        self._front.update(high_water_mark)
        return (
            Row("card1", "transaction_dt", "transaction_id")(*values)
            for values in output_rows
        )


class _RunningTotals:
    """An entity's cumulative ``(second, count, amount)`` at the end of each second in which it made a payment.

    The open time slice (``newest``) is stored in the entity's state row. Full slices are separate map state entries,
    keyed by ``key_prefix`` and start time, and are loaded only when a window boundary falls inside them.
    """

    def __init__(
        self,
        slices: MapState,
        key_prefix: tuple,
        slice_starts: Sequence[int],
        *open_slice_columns: Sequence,
    ):
        self._slices = slices
        self._owner = key_prefix
        self._read = {}
        self.starts = list(slice_starts)
        self.newest = list(zip(*open_slice_columns))

    def _full(self, start: int) -> list[tuple]:
        if start not in self._read:
            self._read[start] = list(zip(*self._slices.getValue((*self._owner, start))))
        return self._read[start]

    @property
    def latest(self) -> tuple:
        return self.newest[-1] if self.newest else _EMPTY_TOTALS

    def _locate(self, second: int) -> tuple[list, int]:
        entries = self.newest
        if self.starts and second <= entries[0][0]:
            entries = self._full(
                self.starts[max(bisect_left(self.starts, second) - 1, 0)]
            )
        return entries, bisect_left(entries, (second,))

    def before(self, second: int) -> tuple:
        entries, index = self._locate(second)
        return entries[index - 1] if index else _EMPTY_TOTALS

    def add(self, second: int, n: int, amount: Decimal) -> None:
        last_second, prev_count, prev_amount = self.latest
        if last_second is not None and second < last_second:
            raise ValueError(
                f"a payment of second {second} arrived after one of second {last_second}"
            )
        if second == last_second:
            self.newest.pop()
        elif len(self.newest) >= SLICE_SECONDS:
            self.starts.append(self.newest[0][0])
            self._slices.updateValue(
                (*self._owner, self.starts[-1]), _transpose_to_columns(self.newest)
            )
            self.newest = []
        self.newest.append((second, prev_count + n, prev_amount + amount))

    def expire(self, cutoff: int) -> int:
        """Evict all but the last entry before ``cutoff``, and return the oldest second at or after it."""
        while self.starts and [*self.starts[1:2], self.newest[0][0]][0] < cutoff:
            self._slices.removeKey((*self._owner, self.starts.pop(0)))
        entries, index = self._locate(cutoff)
        oldest_second = (
            entries[index][0]
            if index < len(entries)
            else [*self.starts[1:2], self.newest[0][0]][0]
        )
        if index > 1:
            del entries[: index - 1]
            if self.starts:
                self._slices.updateValue(
                    (*self._owner, self.starts[0]), _transpose_to_columns(entries)
                )
        return oldest_second


def _transpose_to_columns(entries: Iterable[tuple]) -> tuple[list, ...]:
    return tuple(map(list, zip(*entries)))


class _EntityState:
    """Mutable in-memory state of a card or pseudo-user, loaded from its state row."""

    def __init__(
        self, state_row: Sequence | None, slices: MapState, key_prefix: tuple = ()
    ):
        self._squares, devices, emails, *totals = (
            state_row[6:] if state_row else (_ZERO, (), (), ())
        )
        self._devices = set(devices)
        self._emails = set(emails)
        self._totals = _RunningTotals(slices, key_prefix, *totals)

    def advance(
        self, entity_key: str, rows: Iterable[Row]
    ) -> tuple[tuple, Iterable[tuple]]:
        """Merge cells into the state. Return the new state row and events summarising history before the non-seed cells."""
        cells_by_is_seed = defaultdict(list)
        for row in rows:
            cells_by_is_seed[row.is_seed].append(row)
        seed_cells = cells_by_is_seed[True]
        new_cells = cells_by_is_seed[False]
        with localcontext(prec=_DECIMAL_PRECISION):
            self.absorb(seed_cells)
            history = (
                self.past_for(cell.transaction_dt for cell in new_cells)
                if new_cells and self._totals.newest
                else []
            )
            self.absorb(new_cells)
            return self.settled(), (
                _history_to_events(new_cells[0].card1, entity_key, history)
                if history
                else ()
            )

    def absorb(self, cells: list[Row]) -> None:
        for cell in sorted(cells, key=attrgetter("transaction_dt")):
            self._totals.add(cell.transaction_dt, cell.n, cell.amt)
            self._squares += cell.amt_sq
        self._devices |= {cell.device for cell in cells} - {None}
        self._emails |= {cell.email for cell in cells} - {None}

    def past_for(self, seconds: Iterable[int]) -> list[tuple]:
        """Return the fewest ``(second, n, amt, amt_sq, device, email)`` rows that reproduce the history at ``seconds``."""
        latest = self._totals.latest
        boundaries = {
            self._totals.before(second - duration)
            for second in seconds
            for duration in WINDOWS.values()
        }
        intervals = pairwise(
            [_EMPTY_TOTALS, *sorted({*boundaries, latest} - {_EMPTY_TOTALS})]
        )
        deltas = [
            (
                end[0],
                end[1] - start[1],
                end[2] - start[2],
                self._squares * (end == latest),
            )
            for start, end in intervals
        ]
        device_email_pairs = zip_longest(sorted(self._devices), sorted(self._emails))
        return [
            *((*delta, None, None) for delta in deltas),
            *((latest[0], 0, _ZERO, _ZERO, *pair) for pair in device_email_pairs),
        ]

    def settled(self) -> tuple:
        """Evict entries older than the retention period and return the entity's new state row."""
        last_second, n, amount = self._totals.latest
        _, n_expired, amount_expired = self._totals.before(
            last_second - RETENTION_SECONDS
        )
        recent = (
            n - n_expired,
            amount - amount_expired,
            self._totals.expire(last_second - RETENTION_SECONDS),
        )
        lifetime = self._squares, sorted(self._devices), sorted(self._emails)
        return (
            n,
            amount,
            last_second,
            *recent,
            *lifetime,
            self._totals.starts,
            *_transpose_to_columns(self._totals.newest),
        )


class _EntityHistory(StatefulProcessor):
    """Tracks payment history with one state key per entity."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._entity = handle.getValueState("entity", _ENTITY_SCHEMA)
        self._slices = handle.getMapState("slices", "start bigint", _SLICE_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        new_state, events = _EntityState(self._entity.get(), self._slices).advance(
            key[0], rows
        )
        self._entity.update(new_state)
        make_event = Row(
            "card1",
            "uid",
            "transaction_dt",
            "transaction_id",
            "n",
            "amt",
            "amt_sq",
            "device",
            "email",
        )
        return (make_event(*values) for values in events)


def _history_to_events(
    card: int, entity_key: str, history: list[tuple]
) -> Iterator[tuple]:
    """Convert an entity's history summary to events.

    A card's totals are the sum over its pseudo-users, so its history is assigned to a placeholder pseudo-user named
    after the card. A real pseudo-user's history is subtracted from the placeholder to avoid double counting.
    """
    for summary_id, (second, n, amount, *rest) in zip(
        count(_FIRST_SUMMARY_ID), history
    ):
        yield card, entity_key, second, summary_id, n, amount, *rest
        if n and entity_key != str(card):
            yield card, str(
                card
            ), second, summary_id, -n, amount.copy_negate(), _ZERO, None, None


class _PagedStateProcessor(StatefulProcessor):
    """Stores a page's state rows as JSON arrays in a single value, and decodes only those that a batch updates.

    Input and output rows are serialised in chunks (the ``pack`` column). Input rows have the given ``columns``,
    the first of which is the member key: the card or entity within the page.
    """

    def __init__(self, columns: Sequence[str]):
        self._names = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._page = handle.getValueState("page", "members map<string, string>")
        self._record = namedtuple("Record", self._names)._make

    def advance(
        self, member_key: int | str, state_row: list | None, rows: list[tuple]
    ) -> tuple[tuple, Iterable[tuple]]:
        """Return the new state row and the output rows for one member of the page."""
        raise NotImplementedError

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        rows_by_member, (member_states,), output_rows = (
            defaultdict(list),
            self._page.get() or ({},),
            [],
        )
        for row in rows:
            for values in pickle.loads(row.pack):
                rows_by_member[values[0]].append(self._record(values))
        for member_key, member_rows in rows_by_member.items():
            state_json = member_states.get(str(member_key))
            new_state, member_output = self.advance(
                member_key, state_json and json.loads(state_json), member_rows
            )
            member_states[str(member_key)] = _to_json(new_state)
            output_rows += member_output
        self._page.update((member_states,))
        return (
            Row(pack=_to_json(chunk)) for chunk in batched(output_rows, _ROWS_PER_PACK)
        )


class _PagedHighWaterMarkProcessor(_PagedStateProcessor):
    def advance(
        self, member_key: int, state_row: list | None, rows: list[tuple]
    ) -> tuple[tuple, Iterable[tuple]]:
        return _advance_high_water_mark(
            member_key, state_row and tuple(state_row), rows
        )


class _PagedEntityProcessor(_PagedStateProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._slices = handle.getMapState(
            "slices", "entity_key string, start bigint", _SLICE_SCHEMA
        )

    def advance(
        self, member_key: str, state_row: list | None, rows: list[tuple]
    ) -> tuple[tuple, Iterable[tuple]]:
        if state_row:
            (
                *leading_fields,
                sum_squares,
                devices,
                emails,
                starts,
                seconds,
                counts,
                amounts,
            ) = state_row
            state_row = (
                *leading_fields,
                Decimal(sum_squares),
                devices,
                emails,
                starts,
                seconds,
                counts,
                map(Decimal, amounts),
            )
        return _EntityState(state_row, self._slices, (member_key,)).advance(
            member_key, rows
        )


def _page(key_col: str, pages: int) -> str:
    return f"pmod(xxhash64({key_col}), {pages})"


def _pack_rows_by_page(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Group rows by ``page``, the table's first column, and serialise each group as one or more pickled lists."""
    for batch in table.sort_by("page").to_batches(_ROWS_PER_PACK):
        # Converting through NumPy is much faster, but would turn null integers into NaN.
        page_ids, *columns = (
            c.to_pylist() if c.null_count else c.to_numpy(False).tolist()
            for c in batch.columns
        )
        rows_by_page = groupby(zip(page_ids, zip(*columns)), itemgetter(0))
        pickled_by_page = {
            page: pickle.dumps([row for _, row in rows]) for page, rows in rows_by_page
        }
        yield pa.record_batch(
            {"page": list(pickled_by_page), "pack": list(pickled_by_page.values())}
        )


def _aggregate_within_partitions(
    rows: DataFrame, value_cols: Sequence[str], agg_func: str, pages: int = 0
) -> DataFrame:
    """Partially aggregate ``value_cols`` within each partition, grouping by all other columns.

    ``last`` selects the largest tuple of values. With ``pages``, the results are serialised in chunks, grouped by
    the page that their first column hashes to.
    """
    if pages:
        rows = rows.selectExpr(f"{_page(rows.columns[0], pages)} AS page", "*")
    all_cols = rows.columns
    group_cols = [name for name in all_cols if name not in value_cols]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_AGGREGATION):
            table = pa.Table.from_batches(chunk)
            ordered = (
                table.sort_by([(name, "ascending") for name in value_cols])
                if agg_func == "last"
                else table
            )
            grouped = ordered.group_by(group_cols, use_threads=False).aggregate(
                [(name, agg_func) for name in value_cols]
            )
            columns = [
                grouped[name if name in group_cols else f"{name}_{agg_func}"]
                for name in all_cols
            ]
            aggregated = pa.table(columns, all_cols).cast(table.schema)
            yield from (
                _pack_rows_by_page(aggregated) if pages else aggregated.to_batches()
            )

    return rows.mapInArrow(
        aggregate_partition,
        "page bigint, pack binary" if pages else rows.schema.toNullable(),
    )


def _typed(array_col: str, schema: str) -> list[str]:
    """Return SQL expressions that cast the elements of the string array ``array_col`` to the fields of ``schema``."""
    return [
        (
            f"from_json({array_col}[{index}], '{field.dataType.simpleString()}') AS {field.name}"
            if isinstance(field.dataType, ArrayType)
            else f"CAST({array_col}[{index}] AS {field.dataType.simpleString()}) AS {field.name}"
        )
        for index, field in enumerate(to_struct_type(schema))
    ]


def _answers(
    packed_df: DataFrame, processor: _PagedStateProcessor, schema: str
) -> DataFrame:
    output_df = packed_df.groupBy("page").transformWithState(
        processor, "pack string", "append", "none"
    )
    exploded_df = output_df.selectExpr(
        "explode(from_json(pack, 'array<array<string>>')) AS answer"
    )
    return exploded_df.selectExpr(*_typed("answer", schema))


def earlier_positions(requests: DataFrame, pages: int = 0) -> DataFrame:
    """Return the high-water mark from previous batches for each card in a micro-batch of valid ``requests``.

    ``pages`` must not change for an existing checkpoint. If it is 0, each card has its own state key.
    """
    positions_df = requests.select("card1", "is_seed", *EVENT_ORDER)
    latest_df = _aggregate_within_partitions(positions_df, EVENT_ORDER, "last", pages)
    if pages:
        return _answers(
            latest_df,
            _PagedHighWaterMarkProcessor(positions_df.columns),
            _HIGH_WATER_MARK_SCHEMA,
        )
    return latest_df.groupBy("card1").transformWithState(
        _HighWaterMarkProcessor(), _HIGH_WATER_MARK_SCHEMA, "append", "none"
    )


def pre_aggregate_cells(cells: DataFrame) -> DataFrame:
    """Sum ``cells`` by entity and second within each partition. Seed rows are already aggregated this way."""
    return _aggregate_within_partitions(cells, _SUM_COLUMNS, "sum")


def earlier_events(cells: DataFrame, pages: int = 0) -> DataFrame:
    """Return events summarising the prior history of each entity in a micro-batch of pre-aggregated ``cells``.

    Seed rows are partitioned by page, so each page receives them in a few chunks regardless of the state size.
    """
    partition_expr = "xxhash64(entity_key, transaction_dt)"
    if pages:
        partition_expr = f"IF(is_seed, {_page('entity_key', pages)}, {partition_expr})"
    per_second_df = _aggregate_within_partitions(
        cells.repartition(F.expr(partition_expr)), _SUM_COLUMNS, "sum", pages
    )
    if pages:
        return _answers(
            per_second_df, _PagedEntityProcessor(cells.columns), EVENT_SCHEMA
        )
    return per_second_df.groupBy("entity_key").transformWithState(
        _EntityHistory(), EVENT_SCHEMA, "append", "none"
    )


def read_entity_state(
    spark: SparkSession, checkpoint: str, pages: int = 0
) -> DataFrame:
    """Read one row per card and pseudo-user, as of the last batch committed by the :func:`earlier_events` query."""
    state_df = (
        spark.read.format("statestore")
        .option("stateVarName", "page" if pages else "entity")
        .load(checkpoint)
    )
    if pages:
        members_df = state_df.selectExpr(
            "explode(value.members) AS (entity_key, member)"
        )
        decoded_df = members_df.selectExpr(
            "entity_key", "from_json(member, 'array<string>') AS fields"
        )
        entities_df = decoded_df.selectExpr(
            "entity_key", *_typed("fields", _ENTITY_SCHEMA)
        )
    else:
        entities_df = state_df.select("key.*", "value.*")
    return entities_df.selectExpr(
        *(
            "IF(contains(entity_key, '_'), 'uid', 'card1') AS entity_kind",
            "entity_key",
            "n_seen",
        ),
        *("double(amt_sum) AS amt_sum", "double(amt_sumsq) AS amt_sumsq", "last_dt"),
        *("n_recent", "double(amt_recent) AS amt_recent", "oldest_recent_dt"),
        *(
            f"IF(entity_kind = 'uid', {column}, NULL) AS {column}"
            for column in ("devices", "emails")
        ),
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
