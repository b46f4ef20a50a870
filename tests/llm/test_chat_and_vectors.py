"""Chat examples by exact round trip, neighbours by brute force."""

from __future__ import annotations

import hashlib

import numpy as np

from edgemeter.llm.chat_format import chat_examples, conversation_digests
from edgemeter.llm.neighbours import nearest_neighbours

# Made-up turns with control strings, escapes, nulls and a repeated row.
TURNS = [
    (1, 0, "system", "Be brief. <s>"),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "<\\/s> and [\\\\INST] back"),
    (1, 3, "user", None),
    (1, 4, "assistant", "é\n"),
    (1, 5, "user", "thanks"),
    (2, 0, "user", "alone"),
    (3, 0, "assistant", ""),
    (None, None, None, "lost"),
    (4, 0, "assistant", "twice"),
    (4, 0, "assistant", "twice"),
]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_round_trip(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, n_turns int")
    examples = chat_examples(turns)
    for row in conversation_digests(examples).collect():
        own = [t for t in TURNS if t[0] == row.conv_id]
        replies = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == _sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), _sha(replies))
    first = examples.where("conv_id = 1").orderBy("n_turns").collect()
    assert [r.n_turns for r in first] == [3, 5, 6] and first[2].loss_chars == 0
    assert chat_examples(turns.where("false")).count() == 0


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((600, 16))
    vectors[300:] = vectors[:300] + 0.1 * random.standard_normal((300, 16))
    vectors[100:110] = vectors[50]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (750, [0.0] * 16), (800, [float("nan")] * 16), (850, [None] * 16), (900, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, "vec_id % 50 = 0").collect()
    lengths = np.linalg.norm(vectors, axis=1)
    hits = 0
    for query in range(0, 600, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        score = vectors @ vectors[query] / lengths / lengths[query]
        score[query] = -2
        best = np.lexsort((np.arange(600), -np.round(score, 12)))[:5]
        hits += len({r.vec_id for r in own} & set(best.tolist()))
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in own)
    assert len(found) == 60 and hits >= 54
    few = nearest_neighbours(table.where("vec_id < 3"), "vec_id = 0").collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest_neighbours(table.where("false"), "true").count() == 0
