"""A language model of word triples over the whole corpus, and the score of every text under it.

The model is an interpolated modified Kneser-Ney model. Spark counts words, then
triples of words; from the different triples follow the counts of pairs, and from
the different pairs those of words. All of them end up as arrays in files of the
shared folder, which workers map into memory and search. Counts travel as packed
arrays with one entry per different triple, pair or word.

Triples are dealt to files by their middle word. So a file has all triples that
begin with a pair, and all that end with one, and counts these pairs by itself.
Only the triples around very common words are dealt by a hash of the whole triple,
and their pairs are summed in a further step, so no common word lands in one task.

Words are numbered from common to rare, which keeps most numbers small when they
travel. A pair is the number of the first word, then that of the second, in 64 bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm.kneser_ney import count_of_counts, discounts, merge_counts
from edgemeter.llm.shared_files import map_file, write_parts
from edgemeter.llm.word_scan import TextBuffer, mix, scan_words, slices_by_bytes
from edgemeter.session import fresh_dir

#: Hash that stands for the end of a text; counted as a word.
_END = 0x2545F4914F6CDD1D
#: Tokens of the learning texts for each file of triples.
_FILE_TOKENS = 1_000_000
#: Entries that a task collects before it merges them.
_COLLECTED = 1_000_000
#: Keys that share their first bits in a file, on average.
_BUCKET = 16


@dataclass
class WordNumbers:
    """The count and the number of each word, by its hash, in files with ascending ranges of hashes.

    Words are numbered by the binary length of their counts, the longest first. A file
    holds each word's place among its words of the same length; ``starts`` has the
    number of the first of these, by file and length.
    """

    files: list[tuple[str, int, int]]  # name, first hash, words
    starts: np.ndarray
    lengths: np.ndarray  # words by binary length of their counts
    n_tokens: int

    def __post_init__(self) -> None:
        self._open: dict[str, tuple[np.ndarray, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    @classmethod
    def write(cls, counted: DataFrame, folder: str) -> WordNumbers:
        """``counted`` has ``word, n``, each word once."""

        def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            whole = [b for b in batches if len(b)]
            if whole:
                word, n = (np.concatenate([b.column(i).to_numpy() for b in whole]) for i in (0, 1))
                length = np.frexp(n.astype(np.float64))[1]
                sizes = np.bincount(length, minlength=65)
                order = np.argsort(length.astype(np.uint8), kind="stable")
                place = np.empty(len(n), "<u4")
                place[order] = np.arange(len(n)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                uri = f"{folder}/{uuid.uuid4().hex}.words"
                write_parts(uri, [word.astype("<i8"), place, n.astype("<u4" if n.max() < 1 << 32 else "<i8")])
                columns = [[uri], [int(word[0])], [int(n.sum())], pa.array([sizes.tolist()], pa.list_(pa.int64()))]
                yield pa.record_batch(columns, names=["file", "first", "total", "sizes"])

        listed = f"{folder}/words"
        ordered = counted.select("word", "n").repartitionByRange("word").sortWithinPartitions("word")
        ordered.mapInArrow(save, "file string, first long, total long, sizes array<long>").write.parquet(listed)
        rows = sorted(counted.sparkSession.read.parquet(listed).collect(), key=lambda r: r["first"])  # one per file
        sizes = np.array([r["sizes"] for r in rows], np.int64).reshape(-1, 65)
        lengths = sizes.sum(axis=0)
        longer = lengths[::-1].cumsum()[::-1] - lengths
        starts = longer + np.cumsum(sizes, axis=0) - sizes
        return cls([(r["file"], r["first"], sum(r["sizes"])) for r in rows], starts, lengths, sum(r["total"] for r in rows))

    def __len__(self) -> int:
        return int(self.lengths.sum())

    def _columns(self, i: int) -> tuple[np.ndarray, ...]:
        name, _, n = self.files[i]
        if name not in self._open:
            data = map_file(name)
            counts = data[12 * n :]
            self._open[name] = data[: 8 * n].view("<i8"), data[8 * n : 12 * n].view("<u4"), counts.view(f"<u{len(counts) // n}")
        return self._open[name]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word: -1 and 0 where it is unknown."""
        numbers, counts = np.full(len(words), -1, np.int64), np.zeros(len(words), np.int64)
        file = np.searchsorted([f[1] for f in self.files], words, "right") - 1
        for i in np.unique(file[file >= 0]).tolist():
            here = np.flatnonzero(file == i)
            known, place, n = self._columns(i)
            at = np.minimum(np.searchsorted(known, words[here]), len(known) - 1)
            same = known[at] == words[here]
            here, at = here[same], at[same]
            counts[here] = n[at]
            numbers[here] = self.starts[i, np.frexp(counts[here].astype(np.float64))[1]] + place[at]
        return numbers, counts


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end behind each, and the text of each."""
    words = scan_words(TextBuffer.of(column), fold_case=True)
    sizes = np.bincount(words.text, minlength=len(column))
    text = np.repeat(np.arange(len(column)), sizes + 1)
    hashes = np.full(len(text), _END, np.int64)
    ends = np.cumsum(sizes + 1) - 1
    inner = np.ones(len(text), bool)
    inner[ends] = False
    hashes[inner] = words.hash.view(np.int64)
    return hashes, text


def _before(values: np.ndarray, text: np.ndarray, start: int) -> np.ndarray:
    """The value before each one in its text; ``start`` stands for what precedes a text."""
    before = np.concatenate([[start], values[:-1]])[: len(values)]
    before[np.flatnonzero(np.diff(text, prepend=-1))] = start
    return before


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Unknown words (-1) give keys that no known pair has."""
    return (first.astype(np.uint64) << np.uint64(32)) | (second.astype(np.uint64) & np.uint64(0xFFFFFFFF))


def _halves(pairs: np.ndarray) -> list[np.ndarray]:
    return [pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)]


def _triple(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of triples, from the pair of their first two words and their last word."""
    return mix(mix(context) + (last.astype(np.uint64) & np.uint64(0xFFFFFFFF)))


@dataclass
class Dealing:
    """How triples and pairs are dealt to files."""

    files: int
    common: int  # words below this number are dealt by whole triples and pairs
    start: int  # number that stands for what precedes a text

    def is_common(self, middle: np.ndarray) -> np.ndarray:
        """Unknown words (-1) count as common."""
        return (middle.astype(np.int64) < self.common) | (middle == self.start)

    def of_triples(self, middle: np.ndarray, triples: np.ndarray) -> np.ndarray:
        return mix(np.where(self.is_common(middle), triples, middle.astype(np.uint64))) % np.uint64(self.files)

    def of_pairs(self, middle: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """``pairs`` are mixed. Those of common words have files of their own, behind the others."""
        return self.of_triples(middle, pairs) + np.where(self.is_common(middle), np.uint64(self.files), np.uint64(0))


def _by_file(file: np.ndarray, files: int) -> Iterator[tuple[int, np.ndarray]]:
    """The files that occur, each with its places in their order."""
    file = file.astype(np.uint16 if files < 1 << 16 else np.int64)
    order = np.argsort(file, kind="stable")
    edges = np.concatenate([[0], np.cumsum(np.bincount(file, minlength=files))])
    for i in np.flatnonzero(np.diff(edges)).tolist():
        yield i, order[edges[i] : edges[i + 1]]


def _small_numbers(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Whole numbers for a file. Nearly all are small, so each takes a byte; those from 255 on stand in a list."""
    values = np.concatenate(columns)
    large = np.flatnonzero(values >= 255)
    return [np.array([len(large)], "<i8"), large.astype("<i8"), values[large].astype("<i8"), np.minimum(values, 255).astype(np.uint8)]


def _read_small(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What ``_small_numbers`` wrote, at places of the columns one after another."""
    n = int(data[:8].view("<i8")[0])
    large, exact = data[8 : 8 + 16 * n].view("<i8").reshape(2, n)
    values = data[8 + 16 * n :][places].astype(np.int64)
    full = np.flatnonzero(values == 255)
    values[full] = exact[np.searchsorted(large, places[full])]
    return values


@dataclass
class HashedFiles:
    """Whole numbers by hashed 64-bit key, in files of sorted keys.

    A key's first bits say in which of a file's buckets it lies, and the next 32 bits
    stand there. So an absent key is taken for another once in some 250 million times.
    Most keys share few different rows of numbers, so a row is kept once per file and
    each key has its place, the most frequent rows first.
    """

    columns: int
    files: list[str | None]

    @staticmethod
    def write(uri: str, keys: np.ndarray, columns: list[np.ndarray]) -> None:
        """``keys`` are ascending."""
        bits = max(1, (len(keys) // _BUCKET).bit_length())
        sizes = np.bincount((keys >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        rows = np.stack(columns).astype("<i8")
        mixed = np.zeros(len(keys), np.uint64)
        for column in rows:
            mixed = mix(mixed + column.astype(np.uint64) + np.uint64(1))
        _, first, place, n = np.unique(mixed, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        about = np.array([len(keys), bits, len(order)], "<i8")
        rest = ((keys << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
        write_parts(uri, [about, rows[:, first[order]], sizes.astype("<u4"), rest, *_small_numbers([rank[place]])])

    def find(self, keys: np.ndarray, file: np.ndarray) -> np.ndarray:
        """One row per column, with zeros where a key is absent from its file."""
        found = np.zeros((self.columns, len(keys)))
        for i, here in _by_file(file, len(self.files)):
            if name := self.files[i]:
                data = map_file(name)
                n, bits, different = data[:24].view("<i8").tolist()
                edges = np.cumsum([24, 8 * self.columns * different, 4 << bits, 4 * n])
                rows, sizes, rest, places = np.split(data, edges)[1:]
                rows, sizes, rest = rows.view("<i8").reshape(self.columns, different), sizes.view("<u4"), rest.view("<u4")
                ends = np.cumsum(sizes, dtype=np.int64)
                wanted = keys[here]
                bucket = (wanted >> np.uint64(64 - bits)).astype(np.int64)
                wanted = ((wanted << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
                end = ends[bucket]
                low, high = end - sizes[bucket], end
                for _ in range(int(sizes.max()).bit_length()):
                    middle = (low + high) >> 1
                    less = (rest[np.minimum(middle, n - 1)] < wanted) & (middle < high)
                    low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
                same = np.flatnonzero((low < end) & (rest[np.minimum(low, n - 1)] == wanted))
                found[:, here[same]] = rows[:, _read_small(places, low[same])]
        return found


@dataclass
class NumberedFiles:
    """Whole numbers by word number, dealt to files in turn."""

    columns: int
    files: list[tuple[str, int] | None]  # name, words

    def take(self, numbers: np.ndarray) -> np.ndarray:
        """One row per column, with zeros for unknown words (-1)."""
        found = np.zeros((self.columns, len(numbers)))
        known = np.flatnonzero(numbers >= 0)
        for i, here in _by_file(numbers[known] % len(self.files), len(self.files)):
            if file := self.files[i]:
                data, place = map_file(file[0]), numbers[known[here]] // len(self.files)
                for column in range(self.columns):
                    found[column, known[here]] = _read_small(data, place + column * file[1])
        return found


class _Counts:
    """Counts by key, merged whenever many have come together."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.size += len(self.parts[-1][0])

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*self.parts, strict=True)) if self.parts else (np.zeros(0, np.int64),) * 2
        self.parts, self.size = [], 0
        return merge_counts(keys, counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = _Counts()

    def taken() -> pa.RecordBatch:
        return pa.record_batch([pa.array(x) for x in counts.take()], names=["word", "n"])

    for whole in batches:
        for batch in slices_by_bytes(whole, 0):
            counts.add(_tokens(batch.column(0))[0])
            if counts.size > _COLLECTED:
                yield taken()
    yield taken()


def _kept(counts: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Counts less their discounts."""
    return counts - np.where(counts > 0, taken[np.clip(counts, 1, 3).astype(np.int64) - 1], 0.0)


@dataclass
class LanguageModel:
    """Where the model lies, and its global numbers.

    ``triples`` has their counts. ``contexts`` has, for each pair that triples begin
    with, its tokens and its triples seen once, twice and more often; ``pairs`` the
    different words before a pair. ``by_word`` has the different words before a word,
    the different triples with the word in the middle, and how many of the pairs
    that it begins follow one, two or more different words.
    ``taken`` are the discounts of triples, pairs and words.
    """

    words: WordNumbers
    dealing: Dealing
    by_word: NumberedFiles
    contexts: HashedFiles
    pairs: HashedFiles
    triples: HashedFiles
    taken: tuple[np.ndarray, np.ndarray, np.ndarray]
    n_pairs: int
    unknown: float

    @property
    def n_tokens(self) -> int:
        return self.words.n_tokens

    def score(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, tokens known from the learning texts, both log10 probabilities."""
        hashes, text = _tokens(column)
        n, size = len(column), len(self.words)
        different, back = np.unique(hashes, return_inverse=True)
        numbers, seen = self.words.find(different)
        of_triples, of_pairs, of_words = self.taken
        # The start of a text comes behind the words.
        before, first, *kinds = self.by_word.take(np.append(numbers, size))
        alone = _kept(before, of_words) / max(self.n_pairs, 1) + self.unknown
        rest = np.where(first > 0, of_pairs @ np.stack(kinds) / np.maximum(first, 1), 1.0)
        last = _before(back, text, len(different))
        word = numbers[back]
        middle = _before(word, text, size)
        context, pair = _pair(_before(middle, text, size), middle), _pair(middle, word)
        triple = _triple(context, word)
        context, pair = mix(context), mix(pair)
        (left,) = self.pairs.find(pair, self.dealing.of_pairs(middle, pair))
        p = _kept(left, of_pairs) / np.maximum(first, 1)[last] + rest[last] * alone[back]
        total_seen, *kinds = self.contexts.find(context, self.dealing.of_pairs(middle, context))
        # What was taken from a context's triples goes to pairs.
        leaves = np.where(total_seen > 0, of_triples @ np.stack(kinds) / np.maximum(total_seen, 1), 1.0)
        (count,) = self.triples.find(triple, self.dealing.of_triples(middle, triple))
        p = _kept(count, of_triples) / np.maximum(total_seen, 1) + leaves * p
        base = (seen + 1) / (self.n_tokens + size + 1)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, weights=values, minlength=n)

        return {
            "n_tokens": np.bincount(text, minlength=n),
            "n_known": total((word >= 0).astype(float)).astype(np.int64),
            "base_score": total(np.log10(base)[back]),
            "score": total(np.log10(p)),
        }


def _packets(file: np.ndarray, columns: list[np.ndarray], files: int) -> pa.Table:
    """Rows of ``part, packed``: the columns' entries for one file each, as 32-bit or, for large counts, 64-bit numbers.

    The first column is ascending. Bytes of equal weight lie together, as most high ones are zero.
    """
    kind = np.dtype("<u8" if any(len(c) and c.max() >= 1 << 32 for c in columns) else "<u4")
    parts, packed = [], []
    for i, here in _by_file(file % files, files):
        parts.append(i)
        steps = np.diff(columns[0][here].astype("<i8"), prepend=0)
        values = np.stack([x.astype(kind) for x in (steps, *(c[here] for c in columns[1:]))])
        planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(columns), -1, kind.itemsize).transpose(0, 2, 1))
        packed.append(len(here).to_bytes(4, "little") + bytes([kind.itemsize]) + pa.compress(planes.tobytes(), "zstd", asbytes=True))
    return pa.table({"part": pa.array(parts, pa.int64()), "packed": pa.array(packed, pa.binary())})


def _unpacked(rows: pa.Table, columns: int) -> np.ndarray:
    parts = []
    for packed in rows["packed"].to_pylist():
        n, width = int.from_bytes(packed[:4], "little"), packed[4]
        planes = np.frombuffer(pa.decompress(packed[5:], width * n * columns, "zstd"), np.uint8).reshape(columns, width, n)
        values = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(f"<u{width}")[:, :, 0]
        values[0] = np.cumsum(values[0], dtype=values.dtype)
        parts.append(values)
    return np.concatenate(parts, axis=1)


def _count_triples(words: WordNumbers, dealing: Dealing) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Different triples of texts: their middle, first and last word and their count, packed by file."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []

        def taken() -> Iterator[pa.RecordBatch]:
            ends, last = (np.concatenate(x) for x in zip(*parts, strict=True))
            parts.clear()
            # Sorted by their words, which then repeat and shrink to little.
            order = np.lexsort((last, ends))
            ends, last = ends[order], last[order]
            first = np.flatnonzero(np.concatenate([[True], (ends[1:] != ends[:-1]) | (last[1:] != last[:-1])]))
            seen = np.diff(np.append(first, len(ends)))
            (middle, before), last = _halves(ends[first]), last[first]
            file = dealing.of_triples(middle, _triple(_pair(before, middle), last))
            yield from _packets(file, [middle, before, last, seen], dealing.files).to_batches()

        for whole in batches:
            for batch in slices_by_bytes(whole, 0):
                hashes, text = _tokens(batch.column(0))
                different, back = np.unique(hashes, return_inverse=True)
                word = words.find(different)[0][back]
                middle = _before(word, text, dealing.start)
                parts.append((_pair(middle, _before(middle, text, dealing.start)), word.astype(np.uint32)))
                if sum(len(p[1]) for p in parts) > _COLLECTED:
                    yield from taken()
        if parts:
            yield from taken()

    return count


#: Rows between the steps of counting: packed numbers for a later ``step``, or a finished file of a ``kind``.
_STEP_ROWS = "step string, part long, packed binary, kind string, file string, keys long, seen array<long>"
_FILE_ROW = pa.schema(
    [("step", pa.string()), ("part", pa.int64()), ("packed", pa.binary()), ("kind", pa.string())]
    + [("file", pa.string()), ("keys", pa.int64()), ("seen", pa.list_(pa.int64()))]
)


def _count_grams(texts: DataFrame, words: WordNumbers, dealing: Dealing, folder: str) -> DataFrame:
    """Count triples, pairs and words into files; returns a row for each file."""
    files = dealing.files

    def saved(kind: str, part: int, keys: np.ndarray, columns: list[np.ndarray], seen: np.ndarray) -> pa.Table:
        uri = f"{folder}/{uuid.uuid4().hex}.{kind}"
        HashedFiles.write(uri, keys, columns)
        return pa.table([[x] for x in ("file", part, None, kind, uri, len(keys), seen.tolist())], schema=_FILE_ROW)

    def for_step(step: str, packets: pa.Table) -> pa.Table:
        return packets.append_column("step", pa.array([step] * len(packets), pa.string()))

    def joined(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables([_FILE_ROW.empty_table(), *tables], promote_options="default").select(_FILE_ROW.names)

    def save_pairs(part: int, contexts: np.ndarray, sums: list[np.ndarray], pairs: np.ndarray, left: np.ndarray) -> list[pa.Table]:
        """Files of whole counts, and what they add to the counts of words."""
        tables = []
        if len(contexts):
            mixed = mix(contexts)
            order = np.argsort(mixed)
            tables.append(saved("contexts", part, mixed[order], [c[order] for c in sums], np.zeros(4, np.int64)))
        if len(pairs):
            mixed = mix(pairs)
            order = np.argsort(mixed)
            tables.append(saved("pairs", part, mixed[order], [left[order]], count_of_counts(left)))
            head, tail = (x.astype(np.int64) for x in _halves(pairs))
            found, at = np.unique(np.concatenate([tail, head]), return_inverse=True)
            columns = [np.bincount(at[: len(tail)], minlength=len(found))]
            columns += [np.bincount(at[len(tail) :], weights=w, minlength=len(found)) for w in (left, left == 1, left == 2, left > 2)]
            tables.append(for_step("words", _packets(found, [found, *columns], files)))
        return tables

    def merge_triples(key: tuple, rows: pa.Table) -> pa.Table:
        part = key[0].as_py()
        middle, first, last, seen = _unpacked(rows, 4)
        context = _pair(first, middle)
        keys = _triple(context, last)
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.add.reduceat(seen[order].astype(np.int64), new)
        keys, order = keys[new], order[new]
        context, pair = context[order], _pair(middle[order], last[order])
        del middle, first, last, seen, order
        tables = [saved("triples", part, keys, [counts], count_of_counts(counts))]
        del keys
        contexts, at = np.unique(context, return_inverse=True)
        sums = [np.bincount(at, weights=w, minlength=len(contexts)).astype(np.int64) for w in (counts, counts == 1, counts == 2, counts > 2)]
        pairs, left = np.unique(pair, return_counts=True)
        # Triples of common words lie in all files, so their pairs are summed later.
        split, split_pairs = dealing.is_common(_halves(contexts)[1]), dealing.is_common(_halves(pairs)[0])
        if split.any():
            some = contexts[split]
            tables.append(for_step("contexts", _packets(mix(mix(some)), [*_halves(some), *(s[split] for s in sums)], files)))
            some = pairs[split_pairs]
            tables.append(for_step("pairs", _packets(mix(mix(some)), [*_halves(some), left[split_pairs]], files)))
        tables += save_pairs(part, contexts[~split], [s[~split] for s in sums], pairs[~split_pairs], left[~split_pairs])
        return joined(tables)

    def merge_pairs(key: tuple, rows: pa.Table) -> pa.Table:
        step, part = (k.as_py() for k in key)
        if step not in ("contexts", "pairs"):
            return rows
        first, second, *columns = _unpacked(rows, 6 if step == "contexts" else 3)
        pairs, at = np.unique(_pair(first, second), return_inverse=True)
        sums = [np.bincount(at, weights=c, minlength=len(pairs)).astype(np.int64) for c in columns]
        none = pairs[:0]
        return joined(save_pairs(files + part, pairs, sums, none, none) if step == "contexts" else save_pairs(files + part, none, [], pairs, sums[0]))

    def merge_words(key: tuple, rows: pa.Table) -> pa.Table:
        step, part = (k.as_py() for k in key)
        if step != "words":
            return rows
        number, *columns = _unpacked(rows, 6)
        n = -(-(dealing.start + 1 - part) // files)
        sums = [np.bincount((number // files).astype(np.int64), weights=c, minlength=n).astype(np.int64) for c in columns]
        uri = f"{folder}/{uuid.uuid4().hex}.by-word"
        write_parts(uri, _small_numbers(sums))
        before = sums[0]
        seen = [*count_of_counts(before).tolist(), int((before > 2).sum()), int(before.sum())]
        return pa.table([[x] for x in ("file", part, None, "words", uri, n, seen)], schema=_FILE_ROW)

    triples = texts.mapInArrow(_count_triples(words, dealing), "part long, packed binary").groupBy("part")
    pairs = triples.applyInArrow(merge_triples, _STEP_ROWS).groupBy("step", "part")
    merged = pairs.applyInArrow(merge_pairs, _STEP_ROWS).groupBy("step", "part")
    merged.applyInArrow(merge_words, _STEP_ROWS).drop("packed").write.parquet(f"{folder}/files")
    return texts.sparkSession.read.parquet(f"{folder}/files")


def train_language_model(texts: DataFrame) -> LanguageModel:
    """Learn from a table of one text column (null: an empty text, which is only an end).

    Without any row the model knows no word and gives every token probability 1.
    """
    folder = fresh_dir(texts.sparkSession, "language-model")
    counted = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = WordNumbers.write(counted, folder)
    files = max(1, -(-words.n_tokens // _FILE_TOKENS))
    dealing = Dealing(files, int(words.lengths[(_FILE_TOKENS // 4).bit_length() + 1 :].sum()), len(words))
    by_word = NumberedFiles(5, [None] * files)
    grams = {"contexts": HashedFiles(4, [None] * (2 * files)), "pairs": HashedFiles(1, [None] * (2 * files)), "triples": HashedFiles(1, [None] * files)}
    seen = {"words": np.zeros(6, np.int64)} | {kind: np.zeros(4, np.int64) for kind in grams}
    for row in _count_grams(texts, words, dealing, folder).collect():  # one per file
        kind = row["kind"]
        seen[kind] += np.array(row["seen"])
        if kind == "words":
            by_word.files[row["part"]] = (row["file"], row["keys"])
        else:
            grams[kind].files[row["part"]] = row["file"]
    taken = discounts(seen["triples"]), discounts(seen["pairs"]), discounts(seen["words"][:4])
    once, twice, _, _, more, n_pairs = seen["words"].tolist()
    rest = float(taken[2] @ [once, twice, more]) / n_pairs if n_pairs else 1.0
    return LanguageModel(words, dealing, by_word, **grams, taken=taken, n_pairs=n_pairs, unknown=rest / (len(words) + 1))


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row.

    Scores are log10 probabilities of the whole text and its end: ``score`` by the
    model, ``base_score`` by single words with one added to each count. A null
    text is empty. Repeated rows are scored one by one. Other columns are left out.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_by_bytes(whole, 1):
                found = model.score(batch.column(1))
                yield pa.record_batch([batch.column(0), *map(pa.array, found.values())], names=["doc_id", *found])

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, n_known long, base_score double, score double")


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model that has not seen every seventh, picked by checksum."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out).select("text"))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
