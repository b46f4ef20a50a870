"""Token numbers of whole texts with a byte-level BPE tokenizer.

Such a tokenizer never joins bytes across the places where it splits a text
first. The parts used here are unions of its own splits, so a text's tokens are
those of its parts in a row. Each different part is encoded once and remembered,
which spares most of the work on natural text. Only texts that hold the string of one
of the tokenizer's added tokens, which it looks for first, are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from edgemeter.llm.word_scan import slices_by_bytes

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Plain words before white space or a mark, then any other run, then white space.
_PART = re.compile(
    rf"[{_SPACE}]?[{_LETTER}]+(?=[{_SPACE}.,;:!?|%&$#*]|$)|[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])"
)
#: Words and parts that a worker remembers of each; bounds its memory.
_REMEMBERED = 800_000


class TextEncoder:
    """Encodes texts as the tokenizer does by itself: an added token's string gives that token."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self._added = [t["content"] for t in spec.get("added_tokens") or []]
        first = spec.get("pre_tokenizer") or {}
        self._in_parts = (
            first.get("type") == "ByteLevel"
            and not first.get("add_prefix_space")
            and first.get("use_regex", True)
            and not spec.get("normalizer")
        )
        self._parts: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._line_break = self._raw(["\n"])[0] if self._in_parts else b""

    def encode(self, text: str) -> np.ndarray:
        """The token numbers of one text, as unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The token numbers of each text. Takes memory for all words of the texts."""
        plain = [self._single_blanks(text) for text in texts]
        found = iter(self._by_words([text for text, p in zip(texts, plain, strict=True) if p]))
        return [next(found) if p else self._encode_other(text) for text, p in zip(texts, plain, strict=True)]

    def _has_added(self, text: str) -> bool:
        return any(added in text for added in self._added)

    def _single_blanks(self, text: str) -> bool:
        """Whether only single blanks and line breaks lie between the text's words."""
        return self._in_parts and not self._has_added(text) and " ".join(text.split()) == text.replace("\n", " ")

    def _encode_other(self, text: str) -> np.ndarray:
        in_parts = self._in_parts and not self._has_added(text)
        return np.frombuffer((self._by_parts if in_parts else self._raw)([text])[0], dtype="<u4")

    def _by_words(self, texts: list[str]) -> list[np.ndarray]:
        """Token numbers of texts with single blanks: each different word is looked up once.

        A word with what precedes it is a whole number of parts. The line break put in
        front of each text is cut off again.
        """
        if not texts:
            return []
        lines = pa.array(["\n" + text.replace("\n", " \n") for text in texts], pa.large_string())
        split = pc.split_pattern(lines, " ")
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._words
        if len(known) > _REMEMBERED:
            known.clear()
        found = list(map(known.get, different))
        if new := [w for w, ids in zip(different, found, strict=True) if ids is None]:
            known.update(zip(new, self._by_parts([w if w[:1] == "\n" else f" {w}" for w in new]), strict=True))
            found = list(map(known.get, different))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = words.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        # From a token's place in the texts to its place among the different words' tokens.
        shift = (np.cumsum(sizes) - sizes)[word] - (ends - sizes[word])
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(ends[-1]) + np.repeat(shift, sizes[word])]
        stops = ends[split.offsets.to_numpy()[1:] - 1].tolist()
        skipped = len(self._line_break) // 4
        return [ids[start + skipped : stop] for start, stop in zip([0, *stops], stops, strict=False)]

    def _by_parts(self, texts: list[str]) -> list[bytes]:
        split = [_PART.findall(t) for t in texts]
        known = self._parts
        if len(known) > _REMEMBERED:
            known.clear()
        new = [p for p in {p for parts in split for p in parts} if p not in known]
        # Plain words are encoded as the lines of one text, which costs less than as many texts.
        plain = [p for p in new if p.removeprefix(" ").isalpha()]
        for at in range(0, len(plain), 1024):
            lines = plain[at : at + 1024]
            known.update(zip(lines, self._lines(lines), strict=True))
        other = [p for p in new if p not in known]
        known.update(zip(other, self._raw(other), strict=True))
        return [b"".join([known[p] for p in parts]) for parts in split]

    def _lines(self, lines: list[str]) -> list[bytes]:
        """Token numbers of texts without line breaks, which a single token stands for."""
        found = np.frombuffer(self._raw(["\n".join(lines)])[0], dtype="<u4")
        breaks = np.flatnonzero(found == np.frombuffer(self._line_break, dtype="<u4")[0]).tolist()
        data = found.tobytes()
        return [data[4 * a : 4 * b] for a, b in zip([0, *(x + 1 for x in breaks)], [*breaks, len(found)], strict=True)]

    def _raw(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(tokenizer_file)


def encoded_texts(texts: pa.Array, tokenizer_file: str, end: int) -> Iterator[np.ndarray]:
    """Token numbers of each text (null: empty) with the end token behind them."""
    encode_all = encoder(tokenizer_file).encode_all
    for part in slices_by_bytes(pa.record_batch([texts], names=["text"]), 0, 8 << 20):
        for ids in encode_all([text or "" for text in part.column(0).to_pylist()]):
            yield np.append(ids, np.uint32(end)).astype("<u4", copy=False)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
