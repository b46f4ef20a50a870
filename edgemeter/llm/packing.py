"""Pack tokenised documents into training sequences of a fixed length with little padding.

Full windows of a document become sequences of their own. What is left of the
documents of a group is dealt whole to windows by Karmarkar-Karp differencing: the
two partial partitions with the largest imbalance are merged so that their
imbalances oppose, until one partition with near-equal windows remains. A window
over its capacity gives the end of one document to windows with room; what finds
none raises the number of windows. So most documents that fit a window stay whole.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm.tokens import encoded_texts, tokenizer_path

#: Windows' worth of tokens that are balanced together.
_GROUP = 256


_Window = tuple[int, list[int]]
#: A stretch of an item: its number, where it starts, how long it is.
_Cut = tuple[int, int, int]


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` lists with near-equal sums; returns item numbers by window.

    A partial partition is kept as its windows' sums above its smallest window,
    largest first; windows at zero without items are left out.
    """
    largest = itemgetter(0)
    heap: list[tuple[int, int, list[_Window]]] = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(a) + len(b) > windows:
            # The windows that overlap: a's largest meet b's smallest.
            alone = windows - len(b)
            a, rest = a[:alone], a[alone:]
            b = [(x + y, i + j) for (x, i), (y, j) in zip(rest, reversed(b[len(b) - len(rest) :]), strict=True)] + b[: len(b) - len(rest)]
        joined = sorted(a + b, key=largest, reverse=True)
        if len(joined) == windows and joined[-1][0]:
            least = joined[-1][0]
            joined = [(size - least, items) for size, items in joined]
        heapq.heappush(heap, (-joined[0][0], tie, joined))
        tie += 1
    return [items for _, items in heap[0][2]] if heap else []


def _trimmed(window: list[_Cut], over: int) -> list[_Cut]:
    """Take ``over`` tokens out of a window: the end of the shortest item that has as many, after whole items if none has."""
    taken = []
    window.sort(key=itemgetter(2))
    while over:
        at = min(bisect_left(window, over, key=itemgetter(2)), len(window) - 1)
        item, start, size = window.pop(at)
        part = min(over, size)
        if part < size:
            window.append((item, start, size - part))
        taken.append((item, start + size - part, part))
        over -= part
    return taken


def full_windows(sizes: list[int], capacity: int) -> tuple[list[list[_Cut]], list[_Cut]]:
    """As many full windows as the items give, and what is left: less than one window.

    Every item is at most ``capacity`` long. Few are cut, as windows are near-equal
    before any is.
    """
    count = sum(sizes) // capacity
    if not count:
        return [], [(i, 0, size) for i, size in enumerate(sizes)]
    windows = [[(i, 0, sizes[i]) for i in dealt] for dealt in difference(sizes, count)]
    windows += [[] for _ in range(count - len(windows))]
    spare, rooms = [], []
    for at, window in enumerate(windows):
        over = sum(size for _, _, size in window) - capacity
        if over > 0:
            spare += _trimmed(window, over)
        elif over < 0:
            rooms.append((-over, at))
    rooms.sort()
    spare.sort(key=itemgetter(2))
    left = []
    while spare:
        item, start, size = spare.pop()
        while size and rooms:
            # The smallest room that holds all of it, else the largest.
            room, at = rooms.pop(min(bisect_left(rooms, (size, 0)), len(rooms) - 1))
            part = min(room, size)
            windows[at].append((item, start, part))
            start, size = start + part, size - part
            if room > part:
                insort(rooms, (room - part, at))
        if size:
            left.append((item, start, size))
    return windows, left


@dataclass
class _Pieces:
    """Output columns, and the pieces that wait for a window."""

    capacity: int
    task: int
    sequences: int = 0
    rows: list[tuple] = field(default_factory=list)
    waiting: list[tuple[int, int, np.ndarray, int]] = field(default_factory=list)
    waiting_tokens: int = 0

    def emit(self, window: list[tuple[int, int, np.ndarray, int]]) -> None:
        sequence = (self.task << 40) + self.sequences
        self.sequences += 1
        offset = 0
        for doc, start, ids, doc_tokens in window:
            self.rows.append((doc, start, len(ids), ids.tobytes(), doc_tokens, sequence, offset))
            offset += len(ids)

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            self.emit([(doc, start, ids[start : start + self.capacity], len(ids))])
        if full < len(ids):
            self.waiting.append((doc, full, ids[full:], len(ids)))
            self.waiting_tokens += len(ids) - full
            if self.waiting_tokens >= _GROUP * self.capacity:
                self.deal()

    def deal(self) -> None:
        """Emit full windows; less than one window's tokens wait on."""

        def pieces(cuts: list[_Cut]) -> list[tuple[int, int, np.ndarray, int]]:
            rows = [(self.waiting[i], at, size) for i, at, size in sorted(cuts)]
            return [(doc, start + at, ids[at : at + size], tokens) for (doc, start, ids, tokens), at, size in rows]

        windows, left = full_windows([len(p[2]) for p in self.waiting], self.capacity)
        for window in windows:
            self.emit(pieces(window))
        self.waiting = pieces(left)
        self.waiting_tokens = sum(len(p[2]) for p in self.waiting)

    def close(self) -> None:
        self.deal()
        if self.waiting:
            self.emit(self.waiting)
        self.waiting, self.waiting_tokens = [], 0

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[] for _ in schema]
        self.rows = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers.
    Each document is its text's tokens and the end token; every token lies in one
    piece, and the pieces of a sequence follow each other from offset 0. A null
    text is empty, so it packs as the end token alone. Repeated rows and rows
    without an id pack like all others. Other columns are left out.

    A task packs its own rows while it reads them, so nothing is shuffled, and
    memory is bounded by the longest text and one group of windows. Only the last
    window of a task can be part-filled. Sequence numbers are unique,
    not gapless: the task's number stands in their upper bits.
    """
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("start", pa.int64()),
            ("length", pa.int64()),
            ("ids", pa.binary()),
            ("doc_tokens", pa.int64()),
            ("sequence_id", pa.int64()),
            ("offset", pa.int64()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _Pieces(capacity, TaskContext.get().partitionId())
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoded_texts(batch.column(1), tokenizer_file, end), strict=True):
                pieces.add(doc, ids)
                if len(pieces.rows) >= 2000:
                    yield pieces.take(schema)
        pieces.close()
        yield pieces.take(schema)

    return docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_path())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
