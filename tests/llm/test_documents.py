"""Operations on documents against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import glob
import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from edgemeter.llm import language_model, packing, quality_rules, shared_files, shared_lines, simhash, source_mix, token_files
from edgemeter.llm.elias_fano import EliasFano
from edgemeter.llm.kneser_ney import discounts
from edgemeter.llm.quality_classifier import fit_rules, score_quality
from edgemeter.llm.tokens import TextEncoder, tokenizer_path
from edgemeter.session import shared_dir

from ..compare import bag

SHARED = "  This made-up notice stands in many of the test's documents.  "
# Made-up documents: nulls, empty and long texts, copies, a repeated row and clashing column names.
ROWS = [
    (1, f"one\n{SHARED}\nlast", "a"),
    (2, SHARED.upper(), "a"),
    (3, f"{SHARED}\n\n{SHARED}", "a"),
    (4, f"four {'word ' * 3000}\n{SHARED}", "b"),
    (5, f"{SHARED}\n five", None),
    (6, None, "b"),
    (7, "", "b"),
    (8, " \t\n", None),
    (9, "the same few words again and again", "a"),
    (9, "the same few words again and again", "a"),
    (None, "a text without an id", None),
]
SCHEMA = "doc_id long, text string, source string, lines string, component long, n_dropped string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "kept", 5, "old") for r in ROWS], SCHEMA)


def test_shared_lines_stay_in_the_largest_id_only(docs):
    found = shared_lines.drop_shared_lines(docs)
    assert found.columns == ["doc_id", "text", "source", "lines", "component", "n_lines", "n_dropped"]
    texts = bag([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()])
    want = [(1, "one\nlast", 3, 1), (2, "", 1, 1), (3, "", 3, 2), (4, ROWS[3][1].split("\n")[0], 2, 1)]
    want += [(i, t or "", (t or "").count("\n") + 1, 0) for i, t, _ in ROWS[4:]]
    assert texts == bag(want)


def test_shared_lines_match_sql(spark, sf01):
    found = [tuple(r) for r in shared_lines.shared_line_report(spark, sf01).collect()]
    database = duckdb.connect()
    database.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf01}/documents.parquet'")
    assert bag(found) == bag(database.execute(shared_lines.SHARED_LINE_SQL).fetchall())


def test_mix_holds_every_row_and_stays_within_a_block(spark, docs):
    rows = source_mix.mix_sources(docs.withColumn("n_bytes", docs["component"])).collect()
    assert bag([(r.doc_id, r.text) for r in rows]) == bag([r[:2] for r in ROWS])
    # Made-up documents that each fill one block; the sources run dry in different cycles.
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    blocks = {"a": 140, "b": 31, "c": 7}
    full = [(i, s, 99) for s in blocks for i in range(blocks[s])]
    mixed = source_mix.mix_sources(
        spark.createDataFrame(full, "doc_id long, source string, n_bytes long"), weights, block_size=100, cycle_blocks=20
    ).collect()
    mixed.sort(key=lambda r: r.mix_slot)
    order = [r.source for r in mixed]
    assert Counter(order) == blocks and [r.mix_slot for r in mixed] == list(range(len(full)))
    for s in blocks:
        assert [r.mix_block for r in mixed if r.source == s] == list(range(blocks[s]))
    # The ideal mix: all sources flow at their weights until they run dry.
    for slots in range(len(order) + 1):
        low, high = 0.0, 1e4
        for _ in range(80):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(min(weights[s] * middle, blocks[s]) for s in blocks) < slots else (low, middle)
        for s in blocks:
            assert abs(order[:slots].count(s) - min(weights[s] * high, blocks[s])) < 1 + 1e-5


def _fingerprint(text):
    import xxhash

    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    rows = simhash.simhash_groups(docs).collect()
    assert bag([(r.doc_id, int(r.fingerprint, 16)) for r in rows]) == bag([(i, _fingerprint(t)) for i, t, _ in ROWS])
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[6] == groups[7] == groups[8] == 6 and groups[9] == 9 and groups[None] is None
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({c or 0 for c in groups.values()})


def test_trie_join_finds_all_near_pairs():
    random = np.random.default_rng(3)
    values = []
    for base in random.integers(0, 2**63, 150, dtype=np.uint64).tolist():
        for flips in (0, 1, 2, 3, 4):
            near = base
            for bit in random.choice(64, flips, replace=False).tolist():
                near ^= 1 << bit
            values.append(near)
    values = np.unique(np.array(values, np.uint64))
    found = [p for i, j in simhash.trie_pairs(values, values, 64, 0, 3) for p in zip(i.tolist(), j.tolist(), strict=True)]
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    assert sorted(found) == sorted(map(tuple, near.tolist()))


def _tokens(text, end):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_encoder_equals_the_tokenizer():
    encoder = TextEncoder(tokenizer_path())
    # Made-up text with odd blanks, contractions and a special token's string.
    for text in ["", " ", "a  b", "I'll go.\n\nNow \n there\t!", "x\x1cy　z ", "<|endoftext|> don't", "two words<|endoftext|>\n and more", "日本 ß!!\r\n"]:
        assert encoder.encode(text).tolist() == _tokens(text, 0)[:-1]


def test_texts_encoded_together_keep_their_own_tokens():
    texts = ["one two\nthree", "", "two  blanks", "\n", "one", "<s> one", " one two", "one\n\ntwo ", "one two\nthree"]
    found = TextEncoder(tokenizer_path()).encode_all(texts)
    assert [ids.tolist() for ids in found] == [_tokens(text, 0)[:-1] for text in texts]


def test_packing_holds_every_token_once(docs):
    pieces = packing.pack_documents(docs.where("doc_id is null or doc_id <> 9"), tokenizer_path()).collect()
    texts = {i: t for i, t, _ in ROWS if i != 9}
    for doc, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == _tokens(text, 0)
        assert own[0].start == 0 and all(a.start + a.length == b.start for a, b in zip(own, own[1:], strict=False))
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)]).tolist()[:-1]
        assert own[-1].offset + own[-1].length <= 1024


def test_differencing_is_near_equal():
    sizes = np.random.default_rng(5).integers(1, 257, 2000).tolist()
    windows = packing.difference(sizes, 256)
    assert sorted(i for w in windows for i in w) == list(range(2000))
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert max(sums) - min(sums) <= 10  # a hundredth of a window


@pytest.mark.parametrize("low,high,n", [(1, 257, 2000), (1, 1024, 600), (600, 1024, 400), (1024, 1025, 3), (5, 6, 1), (1, 2, 0)])
def test_windows_are_full_and_few_items_are_cut(low, high, n):
    sizes = np.random.default_rng(n).integers(low, high, n).tolist()
    windows, left = packing.full_windows(sizes, 1024)
    assert len(windows) == sum(sizes) // 1024 and all(sum(size for *_, size in w) == 1024 for w in windows)
    cuts = sorted(c for w in [*windows, left] for c in w)
    # Every item from its start to its end, without gaps.
    for i, size in enumerate(sizes):
        own = [c for c in cuts if c[0] == i]
        assert [at for _, at, _ in own] == np.cumsum([0, *(s for *_, s in own)]).tolist()[:-1]
        assert sum(s for *_, s in own) == size
    if high <= 1024 and low == 1 and n:
        assert len(cuts) - n < len(windows)  # less than one cut for each window


def test_token_files_round_trip(docs, scratch_dir):
    files = token_files.write_token_files(docs, os.path.join(scratch_dir, "tokens"), tokenizer_path(), end=2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)]).tolist()[:-1]
    texts = {i: t for i, t, _ in ROWS}
    assert all(np.frombuffer(r.tokens, "<u4").tolist() == _tokens(texts[r.doc_id], 2) for r in rows)


@pytest.mark.parametrize("count,top", [(0, 1), (1, 1), (900, 3), (900, 10**12)])
def test_elias_fano_selects(count, top):
    values = np.sort(np.random.default_rng(1).integers(0, top, count))
    assert EliasFano.encode(values).select(np.arange(count)).tolist() == values.tolist()


def test_quality_counts_and_bands(spark):
    # Made-up prose of one kind, and a text of symbols that the band must reject.
    random = np.random.default_rng(2)
    prose = [" ".join(random.choice(["river", "stone", "under", "light", "of", "the", "walks"], 60)) for _ in range(80)]
    rows = [(i, t, "en") for i, t in enumerate(prose)] + [(900, " ".join(f"{i}#%$&" for i in range(60)), "en"), (901, None, None), (902, "short\nshort", None)]
    found = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(found) == len(rows) and sum(found[i].kept for i in range(80)) >= 76
    assert not found[900].kept and not found[900].base_failed
    assert found[901].base_failed and found[901].n_words == 0 and found[902].n_dup_lines == 1


def test_language_model_counts_and_beats_single_words(spark):
    # Made-up corpus in which each word fixes the next.
    cycle = "we read the long report before lunch today".split()
    texts = [" ".join(cycle[(i + k) % 8] for k in range(30)) for i in range(40)]
    model = language_model.train_language_model(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"))
    counts = Counter(w for t in texts for w in [*t.split(), None]) + Counter([None])
    n, v = sum(counts.values()), len(counts)
    assert model.n_tokens == n
    asked = [(1, texts[3].upper()), (2, "an unknown report"), (3, None)]
    rows = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    for doc, text in asked:
        words = [*(text or "").lower().split(), None]
        assert rows[doc].n_tokens == len(words) and rows[doc].n_known == sum(w in counts for w in words)
        assert rows[doc].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    assert rows[1].score > rows[1].base_score / 3 and rows[2].score < -3


def _kneser_ney(texts):
    """log10 probability of a text by a plain model of word triples with dictionaries."""
    def triples(text):
        words = ["<", "<", *text.split(), ">"]
        return [tuple(words[i : i + 3]) for i in range(len(words) - 2)]

    levels = [Counter(t for text in texts for t in triples(text))]
    levels += [Counter(g[1:] for g in levels[0])]
    levels += [Counter(g[1:] for g in levels[1])]
    taken = [discounts(np.array([sum(c == k for c in level.values()) for k in range(1, 5)])) for level in levels]

    def p(gram):
        if not gram:
            return 1 / (len(levels[2]) + 1)
        level, off = levels[3 - len(gram)], taken[3 - len(gram)]
        same = {g: c for g, c in level.items() if g[:-1] == gram[:-1]}
        if not same:
            return p(gram[1:])
        lost = {g: off[min(c, 3) - 1] for g, c in same.items()}
        return (same.get(gram, 0) - lost.get(gram, 0) + sum(lost.values()) * p(gram[1:])) / sum(same.values())

    return lambda text: sum(math.log10(p(t)) for t in triples(text))


def test_language_model_knows_word_triples(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_FILE_TOKENS", 300)  # several files
    random = np.random.default_rng(6)
    texts = [" ".join(random.choice(list("abcdefghij"), 9, p=np.arange(1, 11) / 55)) for _ in range(150)]
    # Made-up phrases: "red sun rises" never occurs, though both of its pairs do.
    texts += ["red sun sets", "old sun rises"] * 5 + ["often said"] * 300
    model = language_model.train_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = ["often said", "red sun sets", "red sun rises", "a b c d", "j j new j i", "", "sun"]
    rows = language_model.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    scores = {asked[r.doc_id]: r.score for r in rows}
    plain = _kneser_ney(texts)
    assert scores == pytest.approx({t: plain(t) for t in asked})
    assert scores["red sun sets"] > scores["red sun rises"] + 0.5


def test_language_model_takes_little_disk(spark):
    random = np.random.default_rng(8)
    words = [f"w{i}" for i in (random.pareto(0.7, 200_000) * 20).astype(int).clip(max=20_000)]
    texts = [(" ".join(words[i : i + 100]),) for i in range(0, len(words), 100)]
    known = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/language-model-*"))
    model = language_model.train_language_model(spark.createDataFrame(texts, "text string"))
    (folder,) = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/language-model-*")) - known
    size = sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(f))
    assert size < 13 * model.n_tokens


@pytest.mark.parametrize(
    "spark_name,native",
    [
        ("s3a://bucket/a b/c", "s3://bucket/a b/c"),
        ("wasbs://box@name.blob.core.windows.net/a", "abfss://box@name.dfs.core.windows.net/a"),
        ("hdfs://host:8020/s3a://a", "hdfs://host:8020/s3a://a"),
        ("/local/folder", "/local/folder"),
        ("file:/local/folder", "file:/local/folder"),
    ],
)
def test_shared_folders_of_hadoop_connectors(spark_name, native):
    assert shared_files.native_address(spark_name) == native


def test_counts_beyond_32_bits_travel_whole():
    keys = np.arange(1, 6, dtype=np.uint64)
    seen = np.array([1, 2**32 + 7, 3, 2**40, 5])
    packed = language_model._packets(keys, [keys, seen], 3)
    more = language_model._packets(keys, [keys, np.ones(5)], 3)
    first, counts = language_model._unpacked(pa.concat_tables([packed, more]), 2)
    found = Counter()
    for key, n in zip(first.tolist(), counts.tolist(), strict=True):
        found[key] += n
    assert found == {k: n + 1 for k, n in zip(keys.tolist(), seen.tolist(), strict=True)}


def test_language_model_is_learnt_without_reading_its_files_here(spark, monkeypatch):
    def refuse(uri):
        raise AssertionError(f"{uri} was opened outside a task")

    monkeypatch.setattr(language_model, "map_file", refuse)
    texts = spark.createDataFrame([("one two two",), ("two",)], "text string")
    assert language_model.train_language_model(texts).n_tokens == 6


def test_classifier_learns_and_has_a_value_for_every_text(spark):
    good = [(i, f"The clerk wrote number {i} down, and then he left the room. It was late.", 1) for i in range(60)]
    bad = [(100 + i, f"BUY {i} | NOW | CHEAP | {i} | !!! | ###", 0) for i in range(60)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    rules = fit_rules(labelled, trees=5)
    scores = score_quality(labelled, rules).collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in scores)
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x")], "doc_id long, text string, score string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, rules).collect())


@pytest.mark.parametrize(
    "apply",
    [
        shared_lines.drop_shared_lines,
        lambda d: source_mix.mix_sources(d, size_col="component"),
        simhash.simhash_groups,
        simhash.drop_near_duplicates,
        lambda d: packing.pack_documents(d, tokenizer_path()),
        lambda d: quality_rules.judge_documents(d, lang_col="source"),
        lambda d: language_model.score_texts(d, language_model.train_language_model(d.select("text"))),
        lambda d: score_quality(d, fit_rules(d, label_col="component")),
    ],
)
def test_empty_tables_give_empty_results(docs, apply):
    assert apply(docs.where("false")).count() == 0


def test_no_document_gives_no_token_file(docs, scratch_dir):
    files = token_files.write_token_files(docs.where("false"), os.path.join(scratch_dir, "none"), tokenizer_path(), end=2)
    assert token_files.read_token_files(files).count() == 0
