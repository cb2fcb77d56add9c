"""Shuffle billions of small records by batching them into compressed messages.

An n-gram or a suffix is smaller than Spark's per-row overhead. Each task therefore sorts its records by destination
shard and emits one row (a message) per shard, with the records serialised as a small Parquet file. Spark shuffles
those rows.

Only large messages compress well, so a task never writes to more than `fan_out` addresses. With more shards than
that, the shuffle takes multiple hops: records are routed to a range of shards first and repartitioned from there.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

FAN_OUT = 512
MESSAGE_SCHEMA = "address int, kind tinyint, payload binary"
BUNDLE_SCHEMA = "address int, parcels array<struct<kind: tinyint, payload: binary>>"

_ARROW_MESSAGE_SCHEMA = pa.schema(
    {"address": pa.int32(), "kind": pa.int8(), "payload": pa.binary()}
)
_SHARD = "_shard"
_RELAY_BYTES = 32 << 20
_AGGREGATION_BATCH_BYTES = 48 << 20


def encode(table: pa.Table, bytewise: bool = False) -> bytes:
    """Serialise a table as compressed Parquet. Ids, counts and other numbers repeat, so they are dictionary-encoded.

    Dictionary encoding would only inflate distinct hashes, so strictly ascending hash columns are delta-encoded.

    `bytewise` suits mostly small integers and sorted byte strings, and requires that there are no nulls. It uses
    byte stream split encoding for integers and prefix compression for byte strings.
    """
    encodings = {
        field.name: "DELTA_LENGTH_BYTE_ARRAY"
        for field in table.schema
        if pa.types.is_binary(field.type)
    }
    if bytewise:
        table = pa.table(
            table.columns,
            pa.schema(field.with_nullable(False) for field in table.schema),
        )
        encodings = dict.fromkeys(encodings, "DELTA_BYTE_ARRAY")
        encodings |= {
            field.name: "BYTE_STREAM_SPLIT"
            for field in table.schema
            if pa.types.is_integer(field.type)
        }
    encodings |= {
        name: "DELTA_BINARY_PACKED"
        for name in table.column_names
        if _are_ascending_hashes(table[name])
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=[name for name in table.column_names if name not in encodings],
        column_encoding=encodings,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _are_ascending_hashes(column: pa.ChunkedArray) -> bool:
    return pa.types.is_uint64(column.type) and bool(
        pc.all(pc.less(column[:-1], column[1:])).as_py()
    )


def decode(payload: pa.Buffer) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)


def pack_message(
    address: int, table: pa.Table, kind: int = 0, bytewise: bool = False
) -> pa.RecordBatch:
    """Serialise all of `table` into a single message."""
    return pa.record_batch(
        [[address], [kind], [encode(table, bytewise)]], _ARROW_MESSAGE_SCHEMA
    )


def bundle_messages(*parcels: pa.RecordBatch) -> pa.RecordBatch:
    """Combine messages for one address into a single `BUNDLE_SCHEMA` row, so file splits cannot separate them."""
    messages = pa.concat_batches(parcels)
    contents = pa.ListArray.from_arrays(
        [0, len(messages)], messages.drop_columns("address").to_struct_array()
    )
    return pa.record_batch({"address": messages["address"][:1], "parcels": contents})


def coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into tables of about `target_bytes` each."""
    buffered, buffered_bytes = [], 0
    for table in tables:
        buffered.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= target_bytes:
            table = pa.concat_tables(
                buffered, promote_options="permissive"
            ).combine_chunks()
            buffered = []
            buffered_bytes = 0
            yield table
    if buffered:
        yield pa.concat_tables(buffered, promote_options="permissive").combine_chunks()


def sum_by_key(tables: Iterable[pa.Table], key: str) -> list[pa.Table]:
    """Incrementally sum all other columns by `key`. Return a list of one table, or an empty list without input."""
    totals = []
    for table in coalesce_tables(tables, _AGGREGATION_BATCH_BYTES):
        value_columns = [name for name in table.column_names if name != key]
        sums = pa.concat_tables([*totals, table]).group_by(key, use_threads=False)
        sums = sums.aggregate([(name, "sum") for name in value_columns]).rename_columns(
            [key, *value_columns]
        )
        totals = [sums.select(table.column_names).combine_chunks()]
    return totals


class Inbox:
    """The messages sent to one shard, decoded lazily. Message kinds must be read in ascending order."""

    def __init__(self, shard: int, parcels: Iterator[tuple[int, int, pa.Buffer]]):
        self.shard = shard
        self._parcels = parcels
        self._next = next(parcels, None)

    def read(self, kind: int = 0) -> Iterator[pa.Table]:
        return map(decode, self._payloads(kind))

    def unopened(self, kind: int) -> Iterator[pa.RecordBatch]:
        """Yield the messages of one kind without decoding them, so they can be forwarded unchanged."""
        for payload in self._payloads(kind):
            yield pa.record_batch(
                [[self.shard], [kind], [payload.to_pybytes()]], _ARROW_MESSAGE_SCHEMA
            )

    def _payloads(self, kind: int) -> Iterator[pa.Buffer]:
        while self._next is not None and self._next[1] <= kind:
            (_, message_kind, payload), self._next = self._next, next(
                self._parcels, None
            )
            if message_kind == kind:
                yield payload


def iter_inboxes(batches: Iterable[pa.RecordBatch]) -> Iterator[Inbox]:
    """Yield an inbox for each group of consecutive messages with the same address."""
    messages = (
        (address, kind, payload.as_buffer())
        for batch in batches
        for address, kind, payload in zip(
            batch["address"].to_pylist(), batch["kind"].to_pylist(), batch["payload"]
        )
    )
    return (
        Inbox(address, group) for address, group in groupby(messages, itemgetter(0))
    )


def unpack_messages(parcels: DataFrame, kind: int, schema: str) -> DataFrame:
    """Decode the messages of one kind into a DataFrame with one row per record."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for inbox in iter_inboxes(batches)
            for table in inbox.read(kind)
            for batch in table.to_batches()
        )

    return parcels.where(parcels["kind"] == kind).mapInArrow(decode_batches, schema)


@dataclass(frozen=True)
class Exchange:
    """Shuffles records to `shards` numbered shards: tasks `pack` them, and `receive` processes them per shard."""

    shards: int
    fan_out: int = FAN_OUT
    bytewise: bool = False

    def __post_init__(self):
        if self.shards < 1 or not 2 <= self.fan_out <= 1 << 16:
            raise ValueError(
                "An exchange needs a shard, and a fan-out from 2 to 65,536"
            )

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).astype(np.int32)

    def pack(
        self, table: pa.Table, shards: np.ndarray, kind: int = 0
    ) -> pa.RecordBatch:
        """Serialise records into `MESSAGE_SCHEMA` rows that route each record to its shard."""
        return self._pack(table, shards, kind, self._spans()[0])

    def receive(
        self,
        messages: DataFrame,
        handler: Callable[[Inbox], Iterable[pa.RecordBatch]],
        schema: str,
        *stored_messages: DataFrame
    ) -> DataFrame:
        """Run `handler` on every non-empty shard. `messages` come from `pack`, `stored_messages` from `pack_message`."""
        for span in self._spans()[1:]:
            messages = _partition_by_address(messages).mapInArrow(
                partial(self._relay, span=span), MESSAGE_SCHEMA
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for inbox in iter_inboxes(batches):
                yield from handler(inbox)

        return _partition_by_address(
            reduce(DataFrame.union, stored_messages, messages)
        ).mapInArrow(process_partition, schema)

    def _spans(self) -> list[int]:
        """Return the number of shards that an address covers at each hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _pack(
        self, table: pa.Table, shards: np.ndarray, kind: int, span: int
    ) -> pa.RecordBatch:
        if span > 1:
            table = table.append_column(_SHARD, pa.array(shards, pa.int32()))
        if (shards[1:] < shards[:-1]).any():
            sort_indices = np.argsort(
                (shards // span % self.fan_out).astype(np.uint16), kind="stable"
            )
            table, shards = table.take(sort_indices), shards[sort_indices]
        range_ids = shards // span
        starts = np.flatnonzero(
            np.concatenate([[len(range_ids) > 0], range_ids[1:] != range_ids[:-1]])
        )
        payloads = [
            encode(table[start:end], self.bytewise)
            for start, end in zip(starts, [*starts[1:], len(table)])
        ]
        # Any address in the range is valid. Choosing by partition id balances the load and is deterministic on retry.
        first_shards = range_ids[starts] * span
        addresses = first_shards + TaskContext.get().partitionId() % np.minimum(
            span, self.shards - first_shards
        )
        return pa.record_batch(
            [addresses.tolist(), [kind] * len(starts), payloads], _ARROW_MESSAGE_SCHEMA
        )

    def _relay(
        self, batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (_, kind), group in groupby(
            rows, lambda row: (row[0].as_py() // (span * self.fan_out), row[1].as_py())
        ):
            for table in coalesce_tables(
                (decode(row[2].as_buffer()) for row in group), _RELAY_BYTES
            ):
                yield self._pack(
                    table.drop_columns(_SHARD), table[_SHARD].to_numpy(), kind, span
                )


def _partition_by_address(parcels: DataFrame) -> DataFrame:
    return parcels.repartition("address").sortWithinPartitions("address", "kind")
