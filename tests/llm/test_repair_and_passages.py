"""Conversation repair, spelling variants and repeated passages against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgemeter.llm import shared_passages
from edgemeter.llm.chat_repair import apply_edits, cheapest_repair, repair_conversations, repair_digests, turn_faults
from edgemeter.llm.fm_index import FMIndex
from edgemeter.llm.shared_passages import drop_repeated_passages
from edgemeter.llm.spelling_variants import count_words, document_words, spelling_variants


def every_repair(initials: str, faults: list[int], longest: int):
    """Cost and letters of all repairs, by trying every string of edits."""
    for size in range(longest + 1):
        for edits in product("DIKR", repeat=size):
            at, roles, cost = 0, "", 0
            for edit in edits:
                due = "a" if roles[-1:] == "u" else "u"
                if edit == "I":
                    roles, cost = roles + due, cost + 3
                    continue
                if at == len(initials) or (edit != "D" and faults[at] in (1, 2)):
                    break
                cost += {"D": 4, "K": 0, "R": 3}[edit] + (3 if faults[at] == 3 and edit != "D" else 0)
                roles += {"D": "", "K": initials[at], "R": due}[edit]
                at += 1
            else:
                if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
                    yield cost, "".join(edits)


def test_cheapest_repair_is_the_first_of_all():
    rng = random.Random(4)
    for _ in range(150):
        n = rng.randrange(0, 5)
        initials, faults = "".join(rng.choice("suax") for _ in range(n)), [rng.choice([0, 0, 1, 2, 3]) for _ in range(n)]
        assert cheapest_repair(list(initials), faults) == min(every_repair(initials, faults, n + 2)), (initials, faults)


def test_very_long_conversation_is_repaired():
    rng = random.Random(1)
    turns = [(rng.choice(["user", "assistant"]), f"text {i}.") for i in range(30_000)]
    faults = turn_faults(turns)
    _, edits = cheapest_repair([r[0] for r, _ in turns], faults)
    assert re.fullmatch("(ua)*", "".join(role[0] for role, _ in apply_edits(turns, edits)))


def test_repaired_conversations(spark):
    # Turns made up for this test: nulls, repeats, a missing number, a clashing column.
    rows = [
        (1, 0, "user", "Hello?", "x"), (1, 1, "assistant", "Yes.", "x"), (1, 1, "assistant", "Yes.", "x"), (1, 4, "user", "and", "x"),
        (2, None, None, None, "x"), (3, 0, "assistant", " \t", None), (None, 0, "system", "Be kind.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repaired string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r["conv_id"]: r for r in repair_conversations(turns, ids).collect()}
    assert {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in got.items()} == {
        1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 1, 0, 0, 0, 4, "D"), 9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 4, "D"),
    }
    assert [tuple(t) for t in got[1]["repaired"]] == [("user", "Hello?"), ("assistant", "Yes.")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_digests(repair_conversations(turns, ids)).collect()}
    assert digests[9] == digests[3] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repair_conversations(turns.limit(0)).collect() == []


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("min_chars", [2, 5])
def test_spelling_variants_against_all_pairs(spark, min_chars):
    rng = random.Random(min_chars)
    words = {"".join(rng.choice("abÉ") for _ in range(rng.randrange(min_chars, 8))) for _ in range(250)} | {"ab" * 3000, "ab" * 3000 + "a"}
    counts = {w: rng.choice([2, 3, 30, 400]) for w in words}
    given = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")
    expected, form = set(), {}
    around = {w: [v for v in words if near(w, v)] for w in words}
    for w in words:
        best = min(around[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best
    for w in words:
        root = w
        while root in form:
            root = form[root]
        expected.add((w, form.get(w), root, counts[w], len(around[w]), counts.get(form.get(w))))
    assert {tuple(r) for r in spelling_variants(given, min_chars).collect()} == expected
    assert spelling_variants(given.limit(0), min_chars).collect() == []


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Àbc-DEF x"), (1, "Àbc\tdef"), (2, None), (None, "")], "doc_id long, text string")
    words = document_words(docs, 3)
    assert Counter(r["word"] for r in words.collect()) == {"Àbc": 2, "def": 2}
    assert {tuple(r) for r in count_words(words, 3, 2).collect()} == {("Àbc", 2), ("def", 2)}


def flat(sequences: list[list[int]]) -> np.ndarray:
    return np.array([x for s in sequences for x in s], np.uint64)


def test_matching_statistics():
    rng = random.Random(3)
    for _ in range(60):
        held = [[rng.randrange(1, 4) for _ in range(rng.randrange(1, 14))] for _ in range(rng.randrange(1, 6))]
        weights = [rng.choice([1, 2]) for _ in held]
        asked = held[:2] + [[rng.randrange(1, 6) for _ in range(9)]]
        index = FMIndex(flat(held), np.array([len(s) for s in held]), np.array(weights))

        def weight(part: list[int], held=held, weights=weights) -> int:
            return sum(w * sum(s[i : i + len(part)] == part for i in range(len(s) - len(part) + 1)) for s, w in zip(held, weights, strict=True))

        for least in (1, 2):
            expected = [
                max([n for n in range(1, len(q) - i + 1) if weight(q[i : i + n]) >= least], default=0) for q in asked for i in range(len(q))
            ]
            assert index.matching_statistics(flat(asked), np.array([len(q) for q in asked]), least).tolist() == expected


def plain_removal(texts: list[str | None], window: int) -> list[tuple]:
    words = [[w for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w] for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("window", [1, 5, 12])
@pytest.mark.parametrize("blocks", [False, True])
def test_repeated_passages(spark, monkeypatch, window, blocks):
    if blocks:
        monkeypatch.setattr(shared_passages, "_SHARD_WORDS", 300)
        monkeypatch.setattr(shared_passages, "_BLOCK_WORDS", 60)
    rng = random.Random(window)
    pool = [f"w{i}" for i in range(60)]
    passages = [" ".join(rng.choice(pool) for _ in range(rng.randrange(3, 40))) for _ in range(6)]
    texts = [
        " \n".join(rng.choice([rng.choice(passages), " ".join(rng.choice(pool) for _ in range(rng.randrange(0, 30)))]) for _ in range(rng.randrange(0, 5)))
        for _ in range(40)
    ]
    texts += [None, "", " \t", "same " * 50, "a b " * 30, texts[0], texts[0], "Ünï " * 3]
    ids = [*range(len(texts) - 3), None, None, 0]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)], "doc_id int, text string, anchor string, version int")
    got = Counter((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in drop_repeated_passages(docs, window).collect())
    assert got == Counter((i, *r) for i, r in zip(ids, plain_removal(texts, window), strict=True))
    assert drop_repeated_passages(docs.limit(0), window).select(F.col("text")).collect() == []
