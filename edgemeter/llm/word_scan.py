"""Words of whole text columns as NumPy arrays, without a Python object per word.

A word is a longest run of bytes outside space and ``\\x09``-``\\x0D``. All of
these separators are single bytes in UTF-8, so words are found on the raw
buffer of an Arrow string column and each gets a 64-bit hash there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes looked at together; bounds the memory of a scan whatever a text's length.
_SPAN = 1 << 17

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start : start + length]``; empty runs get 0.

    Runs are sorted and do not overlap; what lies between them is ignored.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    full = lengths > 0
    starts, lengths = starts[full], lengths[full]
    if not len(starts):
        return out
    first = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    taken = values[inside + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    terms = taken * _powers(int(lengths.max()))[inside]
    out[full] = mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))
    return out


@dataclass
class TextBuffer:
    """The UTF-8 bytes of a string column; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Null texts count as empty."""
        column = column.cast(pa.large_string()).fill_null("")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(raw[ends[0] : ends[-1]], ends - ends[0])


@dataclass
class Words:
    """Words in reading order: text number, byte range in the buffer, hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray


def scan_words(buffer: TextBuffer, fold_case: bool = False) -> Words:
    """All words of all texts. ``fold_case`` hashes A-Z as a-z."""
    data, offsets = buffer.data, buffer.offsets
    starts, lengths, hashes = [], [], []
    at = 0
    while at < len(data):
        end = _safe_end(data, offsets, at)
        part = data[at:end]
        solid = ~_BLANK[part]
        begins, stops = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        stops[:-1] &= ~solid[1:]
        cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        begins[cuts] = solid[cuts]
        stops[cuts - 1] = solid[cuts - 1]
        s = np.flatnonzero(begins)
        n = np.flatnonzero(stops) - s + 1
        starts.append(s + at)
        lengths.append(n)
        hashes.append(run_hashes(_FOLD[part] if fold_case else part, s, n))
        at = end
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(
        text=np.searchsorted(offsets, start, "right") - 1,
        start=start,
        length=np.concatenate(lengths) if lengths else np.zeros(0, np.int64),
        hash=np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
    )


def _safe_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """Where the span that begins at ``at`` ends without cutting a word."""
    end = at + _SPAN
    while end < len(data):
        text_start = int(offsets[np.searchsorted(offsets, end, "right") - 1])
        blanks = np.flatnonzero(_BLANK[data[max(at, text_start, end - 4096) : end]])
        if len(blanks):
            return int(max(at, text_start, end - 4096) + blanks[-1] + 1)
        if text_start > at:
            return text_start
        end += 4096
    return len(data)


def slices_by_bytes(batch: pa.RecordBatch, column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in stretches of rows with about ``most`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)
