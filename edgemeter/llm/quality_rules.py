"""Keep or reject documents by counts of words, symbols and repeats, and by perplexity.

A modified Kneser-Ney model of byte triples is counted over all documents of a
language that pass the plain counts. Every document is then measured with the
model of its language. Prose of one language lies close together; lists, shouting
and symbol soup cost the model more, copied phrases less. A band around the
language's median, as wide as its usual spread allows, decides.

Byte triples number at most 2**24, so a language's model stays small on a corpus
of any size, and tasks send a few thousand counts instead of texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm.kneser_ney import Level, fit_levels, probabilities
from edgemeter.llm.shared_files import map_file, write_parts
from edgemeter.llm.word_scan import TextBuffer, mix, run_hashes, scan_words, slices_by_bytes
from edgemeter.session import cut_lineage, fresh_dir

_ORDER = 3
_BITS = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WINDOW = 8

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: does its hash occur again in its group, and did it occur before?"""
    keys = mix(hashes ^ mix(groups.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before = np.zeros(len(keys), bool)
    again = np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again, before


def text_counts(buffer: TextBuffer) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated windows, per text."""
    n, data, offsets = len(buffer.offsets) - 1, buffer.data, buffer.offsets
    words = scan_words(buffer)

    def total(flags: np.ndarray) -> np.ndarray:
        """Set bytes of each text."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    lead = (data & 0xC0) != 0x80
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))

    # Lines with a word: from a line break (or the text's start) to the next.
    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_text = np.searchsorted(offsets[:-1], line_start, "right") - 1
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    with_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, line_start)
    line_start, ends, line_text = line_start[with_word], ends[with_word], line_text[with_word]
    _, copy = _repeated(line_text, run_hashes(data, line_start, ends - line_start))

    repeat_words = np.zeros(n, np.int64)
    if len(words.hash) >= _WINDOW:
        windows = len(words.hash) - _WINDOW + 1
        key = np.zeros(windows, np.uint64)
        for i in range(_WINDOW):
            key = mix(key * np.uint64(3) + words.hash[i : i + windows])
        inside = np.flatnonzero(words.text[_WINDOW - 1 :] == words.text[:windows])
        again, before = _repeated(words.text[inside], key[inside])
        hit = inside[again | before]
        step = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(step, hit, 1)
        np.add.at(step, hit + _WINDOW, -1)
        repeat_words = np.bincount(words.text[np.cumsum(step)[:-1] > 0], minlength=n)
    return {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": total(lead & ~blank),
        "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_text[copy], minlength=n),
        "n_repeat_words": repeat_words,
    }


def fails_counts(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or nearly a third of its words repeat earlier ones."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def _triples(buffer: TextBuffer) -> np.ndarray:
    """Each byte with the two before it in its text (0 before the start)."""
    data = buffer.data.astype(np.int64)
    keys = data.copy()
    for back in range(1, _ORDER):
        keys[back:] |= data[:-back] << (_BITS * back)
        for i in range(back):
            starts = buffer.offsets[:-1] + i
            starts = starts[starts < buffer.offsets[1:]]
            keys[starts] &= (1 << (_BITS * back)) - 1
    return keys


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str | None, np.ndarray, TextBuffer]]:
    """Rows of one language at a time, from batches of ``lang, text, ...``."""
    rows: dict[str | None, list[int]] = {}
    for i, language in enumerate(batch.column(0).to_pylist()):
        rows.setdefault(language, []).append(i)
    for language, at in rows.items():
        yield language, np.array(at), TextBuffer.of(batch.column(1).take(pa.array(at)))


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices_by_bytes(whole, 1):
            for language, _, buffer in _by_language(batch):
                good = ~fails_counts(text_counts(buffer))
                used = np.repeat(good, np.diff(buffer.offsets))
                seen = np.bincount(_triples(buffer)[used])
                keys = np.flatnonzero(seen)
                yield pa.record_batch([pa.array([language] * len(keys), pa.string()), pa.array(keys), pa.array(seen[keys])], names=["lang", "key", "n"])


def _save_model(folder: str, levels: list[Level]) -> str:
    uri = f"{folder}/{uuid.uuid4().hex}.model"
    arrays = [a for lv in levels for a in (lv.keys, lv.share, lv.contexts, lv.rest)]
    write_parts(uri, [np.array([len(a) for a in arrays], "<i8"), *arrays])
    return uri


def _load_model(uri: str) -> list[Level]:
    data = map_file(uri)
    at, arrays = 8 * 4 * _ORDER, []
    for i, length in enumerate(data[:at].view("<i8").tolist()):
        width, kind = (4, "<f4") if i % 2 else (8, "<u8")
        arrays.append(np.frombuffer(data[at : at + length * width].tobytes(), kind))
        at += length * width
    return [Level(*arrays[i : i + 4]) for i in range(0, len(arrays), 4)]


def judge_documents(
    docs: DataFrame,
    spread: float = 4.0,
    short_bytes: int = 500,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``bits_per_byte`` and ``kept`` for every document.

    A document is kept when the counts pass and its bits per byte lie within
    ``spread`` usual deviations of its language's median; the band widens for
    texts of about ``short_bytes`` and less, which vary more. Null texts have no
    words and fail. Rows without a language form one of their own, and a language
    without a passing document rejects by the counts alone. Repeated rows are
    judged one by one. Other columns are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text"), F.col(f"`{id_col}`").alias("doc_id")
    )
    folder = fresh_dir(spark, "language-models")

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        counts = table.sort_by("key")
        levels = fit_levels(counts["key"].to_numpy().astype(np.uint64), counts["n"].to_numpy(), _ORDER, _BITS)
        return pa.table({"lang": pa.array([key[0].as_py()], pa.string()), "file": [_save_model(folder, levels)]})

    counted = rows.select("lang", "text").mapInArrow(_count_triples, "lang string, key long, n long")
    models = cut_lineage(
        counted.groupBy("lang", "key").agg(F.sum("n").alias("n")).groupBy("lang").applyInArrow(fit, "lang string, file string")
    )
    files = {r["lang"]: r["file"] for r in models.collect()}  # one name per language

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str | None, list[Level]] = {}
        for whole in batches:
            for batch in slices_by_bytes(whole, 1):
                for language, at, buffer in _by_language(batch):
                    counts = text_counts(buffer)
                    sizes = np.diff(buffer.offsets)
                    bits = np.zeros(len(at))
                    if language in files and len(buffer.data):
                        if language not in opened:
                            opened[language] = _load_model(files[language])
                        keys = _triples(buffer)
                        known = np.flatnonzero(np.bincount(keys))
                        cost = np.zeros(1 << (_BITS * _ORDER), np.float32)
                        cost[known] = -np.log2(probabilities(opened[language], known.astype(np.uint64), _BITS, 1 / 256))
                        along = np.concatenate([[0], np.cumsum(cost[keys], dtype=np.float64)])
                        bits = np.diff(along[buffer.offsets]) / np.maximum(sizes, 1)
                    columns = [batch.column(2).take(pa.array(at)), pa.array([language] * len(at), pa.string())]
                    columns += [pa.array(counts[c].astype(np.int64)) for c in _COUNTS]
                    columns += [pa.array(fails_counts(counts)), pa.array(sizes), pa.array(bits)]
                    yield pa.record_batch(columns, names=["doc_id", "lang", *_COUNTS, "base_failed", "n_bytes", "bits_per_byte"])

    kind = dict(rows.dtypes)["doc_id"]
    measured = cut_lineage(
        rows.mapInArrow(
            measure,
            f"doc_id {kind}, lang string, {', '.join(f'{c} long' for c in _COUNTS)}, base_failed boolean, n_bytes long, bits_per_byte double",
        )
    )
    passed = measured.where(~F.col("base_failed"))
    middle = passed.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("bits_per_byte", 0.5, 10000).alias("middle"))
    usual = (
        passed.join(middle, F.col("lang").eqNullSafe(F.col("of")))
        .groupBy("of", "middle")
        .agg(F.percentile_approx(F.abs(F.col("bits_per_byte") - F.col("middle")), 0.5, 10000).alias("usual"))
    )
    width = 1.4826 * spread * F.greatest(F.col("usual"), F.lit(0.005)) * F.sqrt(1 + F.lit(short_bytes) / F.greatest("n_bytes", F.lit(1)))
    within = F.coalesce(F.abs(F.col("bits_per_byte") - F.col("middle")) <= width, F.lit(True))
    return measured.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & within).alias("kept"), "bits_per_byte", "lang"
    )


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_documents(spark.read.parquet(f"{tables}/documents.parquet"))
