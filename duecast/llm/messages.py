"""Exchange NumPy columns between blocks of work through a standard Spark shuffle.

With several values per word of the corpus, one row per value would be many times larger than the
corpus itself. All data from one block to another is therefore packed into a single compressed row.
"""

import pickle
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.functions.expressions import with_columns, union_by_name
from duecast.llm.tables import materialise
from duecast.llm.words import run_starts
from duecast.sources.scratch import release_partition

FAN_OUT = 128
MESSAGES_DDL = "kind string, sender long, receiver long, payload binary"
_SCHEMA = pa.schema(
    {"kind": "string", "sender": "int64", "receiver": "int64", "payload": "binary"}
)
# Sentinel sender for a merged message, whose first column holds each row's original sender.
_MULTIPLE_BLOCKS = -1


def make_state_message(kind: str, block: int, *arrays: np.ndarray) -> pa.RecordBatch:
    """Build a message that passes a block's state to its later steps. Array lengths may differ."""
    return pa.record_batch(
        [[kind], [block], [block], [_serialise_arrays(arrays)]], _SCHEMA
    )


@dataclass(frozen=True)
class Router:
    """Routes messages among approximately `n_blocks` receivers.

    With many blocks, an all-to-all exchange would shrink messages to single values, so each block
    writes to at most about `fan_out` others. Beyond that, rows first go to an intermediate block in
    the target range of receivers, which merges its input and forwards it to narrower ranges.
    """

    n_blocks: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def spans(self) -> list[int]:
        """The size of the receiver range at each intermediate hop; empty for direct delivery."""
        powers = (self.fan_out**n for n in count(1))
        return list(takewhile(lambda span: span < self.n_blocks, powers))[::-1]

    def send(
        self, kind: str, sender: int, receivers: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build messages routing each row of `columns` to its receiver. `receivers` must be sorted."""
        if not self.spans:
            return _split_by_receiver(kind, sender, receivers, columns)
        return self.forward(
            0, kind, sender, [receivers, np.full(len(receivers), sender), *columns]
        )

    def forward(
        self, hop: int, kind: str, block: int, columns: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Forward rows one hop. The first two columns are the final receiver and original sender."""
        if hop < len(self.spans):
            span = self.spans[hop]
            next_hops = columns[0] % self.n_blocks // span * span + block % span
            sender = block
        else:
            (next_hops, *columns), sender = columns, _MULTIPLE_BLOCKS
        order = np.argsort(next_hops, kind="stable")
        return _split_by_receiver(
            kind, sender, next_hops[order], [column[order] for column in columns]
        )


class Inbox:
    """The messages received by one block. Rows are returned in sender order."""

    def __init__(self, messages: pa.Table):
        self.block: int = messages["receiver"][0].as_py()
        self._messages = messages

    def read(self, kind: str) -> list[np.ndarray]:
        return self.read_with_senders(kind)[1:]

    def read_with_senders(self, kind: str) -> list[np.ndarray]:
        """Return the sender of each row, followed by the payload columns."""
        matching = self._messages.filter(pc.field("kind") == kind).sort_by("sender")
        parts = [
            _deserialise_arrays(payload.as_py()) for payload in matching["payload"]
        ]
        columns = [np.concatenate(chunks) for chunks in zip(*parts)]
        if matching["sender"][0].as_py() == _MULTIPLE_BLOCKS:
            order = np.argsort(columns[0], kind="stable")
            return [column[order] for column in columns]
        return [
            np.repeat(matching["sender"].to_numpy(), [len(part[0]) for part in parts]),
            *columns,
        ]


class MessageStore:
    """Materialised messages, partitioned by kind so each can be read and released separately."""

    def __init__(self, messages: DataFrame, router: Router):
        self._messages = materialise(messages, "kind")
        self.route = router

    def kept(self, kind: str) -> DataFrame:
        return self._messages.filter(col("kind") == kind)

    def sent(self, kind: str) -> DataFrame:
        return relay_messages(self.route, kind, self.kept(kind))

    def discard(self, *kinds: str) -> None:
        for kind in kinds:
            release_partition(self._messages, "kind", kind)


def process_messages(
    handler: Callable[[Inbox], pa.Table], schema: str, *messages: DataFrame
) -> DataFrame:
    """Group messages by receiver, apply `handler` to each inbox and return the resulting rows.

    Blocks are few and equally sized, so they are partitioned round-robin rather than by hash.
    """
    n_tasks = int(messages[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assigned = with_columns(union_by_name(messages), task=f"int(receiver % {n_tasks})")
    groups = assigned.repartitionById(n_tasks, "task").groupBy("task", "receiver")
    return groups.applyInArrow(lambda received: handler(Inbox(received)), schema)


def exchange_messages(
    handler: Callable[[Inbox], Iterable[pa.RecordBatch]], *messages: DataFrame
) -> DataFrame:
    """Run `process_messages` with a handler that emits new messages."""

    def collect_outgoing(inbox: Inbox) -> pa.Table:
        return pa.Table.from_batches(handler(inbox), _SCHEMA)

    return process_messages(collect_outgoing, MESSAGES_DDL, *messages)


def relay_messages(router: Router, kind: str, messages: DataFrame) -> DataFrame:
    """Forward the output of `Router.send` through all intermediate hops."""

    def forward(hop: int, inbox: Inbox) -> list[pa.RecordBatch]:
        return [router.forward(hop, kind, inbox.block, inbox.read(kind))]

    for hop in range(1, len(router.spans) + 1):
        messages = exchange_messages(partial(forward, hop), messages)
    return messages


def _split_by_receiver(
    kind: str, sender: int, receivers: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    starts = run_starts(receivers)
    bounds = zip(starts, [*starts[1:], None])
    payloads = [
        _serialise_arrays(column[start:end] for column in columns)
        for start, end in bounds
    ]
    n = len(starts)
    return pa.record_batch(
        [[kind] * n, [sender] * n, receivers[starts], payloads], _SCHEMA
    )


def _serialise_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialise arrays, compressing each byte plane separately so small values take little space."""
    codec, packed = pa.Codec("zstd"), []
    for array in arrays:
        planes = (
            np.ascontiguousarray(array)
            .view(np.uint8)
            .reshape(-1, array.itemsize)
            .T.copy()
        )
        compressed = {
            n: codec.compress(plane, True)
            for n, plane in enumerate(planes)
            if plane.any()
        }
        packed.append((array.dtype.str, len(array), compressed))
    return pickle.dumps(packed)


def _deserialise_arrays(payload: bytes) -> list[np.ndarray]:
    codec, arrays = pa.Codec("zstd"), []
    for dtype, length, compressed in pickle.loads(payload):
        array = np.zeros(length, dtype)
        for n, plane in compressed.items():
            content = np.frombuffer(codec.decompress(plane, length), np.uint8)
            array.view(np.uint8)[n :: array.itemsize] = content
        arrays.append(array)
    return arrays
