"""Toxicity, language identification, fingerprints and packing on small rows."""

import hashlib
import os
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pigeon.llm import fingerprints, language, packing, toxicity
from pigeon.llm.splits import held_out
from tests.conftest import data_root

DOCS = "doc_id long, text string, lang string, id string, score string, label string"
ODD = [(-1, None), (-2, ""), (-3, " \n"), (-4, "12 ... 34"), (-5, "<|endoftext|> don't, ÄÖ ß"), (None, "No id here"), (7, "Same id"), (7, "Same id"), (-6, "long " * 60_000)]


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")


def test_language_of_held_out_documents(spark, corpus):
    model = language.learn_languages(corpus)
    rows = language.identify_languages(spark, corpus, model).join(corpus.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    odd = {r["doc_id"]: r for r in language.identify_languages(spark, docs_of(spark, ODD), model).collect()}
    assert [odd[i]["lang_pred"] for i in (-1, -2, -3, -4)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.keep_identified(spark, docs_of(spark, ODD), model).count() == len(ODD) - 4


def test_texts_in_no_known_language_are_dropped(spark, corpus):
    model = language.learn_languages(corpus)
    known = corpus.where(held_out("doc_id"))
    assert language.keep_identified(spark, known, model).count() == known.where(F.col("text").rlike(r"\p{L}")).count() > 200
    rows = [(1, "Это обычный русский текст о погоде."), (2, "xqzv kjwq zzxv pqkw vvxj qqzk wjxq"), (3, "x")]
    assert [r["doc_id"] for r in language.keep_identified(spark, docs_of(spark, rows), model).collect()] == [3]


def test_cross_parsing_counts_longest_matches():
    sample, text = "abracadabra cab", "cadabrabra zab"
    parser = language.CrossParser({"x": sample})
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        phrases, at = phrases + 1, at + size
    costs, letters = parser.costs(pa.array([text, None, "abracadabra"]))
    assert costs[0, 0] * len(text) / parser.bits[0] == pytest.approx(phrases)
    assert letters.tolist() == [13, 0, 11] and costs[0, 2] * 11 / parser.bits[0] == pytest.approx(1)


def test_languages_without_labels(spark):
    model = language.learn_languages(docs_of(spark, ODD))
    assert {r["lang_pred"] for r in language.identify_languages(spark, docs_of(spark, ODD), model).collect()} == {"und"}
    assert language.keep_identified(spark, docs_of(spark, ODD), model).count() == len(ODD)


def test_large_alphabets_stay_small_and_keep_their_texts(spark):
    """Made-up texts of random letters, far harder to cover than any language."""
    rng = random.Random(3)
    texts = ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(400)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "zh", "", "", "") for i, t in enumerate(texts)] + [(999, "Plain English words", "zh", "", "", "")], DOCS)
    model = language.learn_languages(docs.where("doc_id < 120"))
    assert len(pickle.dumps(model)) < 10_000_000
    kept = {r["doc_id"] for r in language.keep_identified(spark, docs, model).collect()}
    assert kept >= set(range(150))


def test_packed_moves_hold_every_transition():
    rng = random.Random(5)
    moves = language.suffix_automaton([2 + rng.randrange(40) for _ in range(2000)])
    packed = language.PackedMoves(moves, 42)
    for state, own in enumerate(moves):
        slots = packed.starts[state] + np.arange(42)
        assert {c: packed.targets[at] for c, at in enumerate(slots) if packed.owners[at] == state} == own


def test_toxicity_of_held_out_documents(spark, corpus):
    labels = spark.read.parquet(f"{data_root()}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_root()}/sf0.1/documents.parquet")
    model = toxicity.learn_toxicity(docs, labels)
    rows = toxicity.toxicity_scores(spark, docs, model).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = [[r["predicted"] for r in rows if r["toxic"] == x] for x in (1, 0)]
    assert np.mean(toxic) > 0.8 and np.mean(clean) < 0.01
    odd = toxicity.toxicity_scores(spark, docs_of(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.keep_clean(spark, docs_of(spark, ODD), model).count() == len(ODD)


def test_machine_learns_a_pair_that_neither_term_shows():
    """Label 1 exactly if terms 0 and 1 meet or neither is there: no linear rule does that."""
    rng = np.random.default_rng(3)
    has = rng.integers(0, 2, (2000, 2))
    rows = [[f for f in (0, 1) if h[f]] + [2 + int(rng.integers(0, 20))] for h in has]
    features, bounds = np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    labels = (has[:, 0] == has[:, 1]).astype(int)
    machine = toxicity.FactorizationMachine(22).fit(features, bounds, labels, steps=3000, decay=1e-5)
    assert ((machine.scores(features, bounds) > 0.5) == labels).mean() > 0.95


def test_toxicity_without_labels(spark):
    model = toxicity.learn_toxicity(docs_of(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int"))
    scored = toxicity.toxicity_scores(spark, docs_of(spark, ODD), model).collect()
    assert len(scored) == len(ODD) and all(r["score"] < 1e-9 and r["predicted"] == 0 for r in scored)
    assert toxicity.keep_clean(spark, docs_of(spark, ODD), model).count() == len(ODD)


def test_scores_sum_over_all_pairs_of_terms():
    rng = np.random.default_rng(6)
    machine = toxicity.FactorizationMachine(30)
    machine.bias, machine.weights = -0.5, rng.normal(size=30).astype(np.float32)
    machine.factors = rng.normal(size=(30, 4)).astype(np.float32)
    rows = [np.array([3]), np.array([], int), np.array([0, 4, 9, 29]), np.arange(12)]
    found = machine.scores(np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])]))
    for score, row in zip(found, rows):
        pairs = sum(float(machine.factors[a] @ machine.factors[b]) for i, a in enumerate(row) for b in row[i + 1 :])
        assert score == pytest.approx(1 / (1 + np.exp(0.5 - machine.weights[row].sum() - pairs)), rel=1e-4)


def test_fingerprints_of_neighbours_and_edits(spark, corpus):
    rows = corpus.select("doc_id", "text").orderBy("doc_id").limit(150).collect()
    rows = [(r[0], r[1]) for r in rows] + [(10_000, None), (10_001, "x"), (10_002, rows[0][1])]
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(spark, docs_of(spark, rows)).collect()}
    assert len(found) == len(rows)
    for at, (doc, text) in enumerate(rows):
        own, following = text or "", rows[(at + 1) % len(rows)][1] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert found[doc]["n_chars"] == len(own)
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if len(own) > 500:
            assert found[doc]["near_edited"] > found[doc]["near_next"] or own == following
    assert found[10_002]["fingerprint"] == found[rows[0][0]]["fingerprint"]
    assert found[10_002]["near_next"] == 1


def test_fingerprints_estimate_the_overlap_of_phrases():
    rng = random.Random(2)
    words = [f"{rng.randrange(10**6):x}" for _ in range(4000)]
    a, b = " ".join(words[:3000]), " ".join(words[:2000] + words[3000:])
    values, bounds = fingerprints.symbols(pa.array([a, b]))
    x, y = (fingerprints.phrases(values[s:e].tolist()) for s, e in zip(bounds[:-1], bounds[1:]))
    marks = fingerprints.fingerprints([a, b])
    assert abs(fingerprints.likeness(*marks) - len(x & y) / len(x | y)) < 0.15
    assert fingerprints.likeness(*fingerprints.fingerprints(["", " "])) == 1


def test_fingerprints_of_few_and_odd_rows(spark):
    assert fingerprints.compare_with_edits(spark, docs_of(spark, [])).count() == 0
    assert fingerprints.compare_with_edits(spark, docs_of(spark, [(3, "only one")])).first()["near_next"] == 1
    assert fingerprints.compare_with_edits(spark, docs_of(spark, ODD)).count() == len(ODD)


def test_packing_keeps_every_token(spark, corpus):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = [(r[0], r[1]) for r in corpus.select("doc_id", "text").limit(300).collect()] + [r for r in ODD if r[0] is not None and r[0] < 0]
    pieces = packing.pack(spark, docs_of(spark, rows), file, window=256).collect()
    tokens, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p["token_ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        tokens.setdefault(p["id"], []).append((p["start"], ids))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc, text in rows:
        assert sum((ids for _, ids in sorted(tokens[doc])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack(spark, docs_of(spark, []), file).count() == 0


def test_pieces_go_where_squared_counts_grow_least():
    packer = packing.SumOfSquares(10)
    rng, levels = random.Random(4), [0] * 11
    for _ in range(300):
        size = rng.randrange(1, 10)
        growth = {}
        for level in range(0, 11 - size):
            if level == 0 or levels[level]:
                after = list(levels)
                after[level] -= level > 0
                after[level + size] += level + size < 10
                growth[level] = sum(x * x for x in after) - sum(x * x for x in levels)
        before = packer.count.copy()
        packer.place((0, 0, np.zeros(size, np.uint32), size), size)
        moved = [h for h in growth if h and packer.count[h] < before[h]] or [0]
        assert growth[moved[0]] == min(growth.values())
        levels = packer.count.tolist()


def test_fuller_open_sequences_stay_as_placed():
    packer, rng = packing.SumOfSquares(64), random.Random(5)
    for doc in range(400):
        size = rng.randrange(1, 64)
        packer.place((doc, 0, np.arange(size, dtype=np.uint32), size), size)
    waiting = [[(p[0], len(p[2])) for p in sequence] for level in packer.open for sequence in level][::-1]
    tokens = sum(size for sequence in waiting for _, size in sequence)
    closed = [[(p[0], len(p[2])) for p in sequence] for sequence in packer.close()]
    assert tokens > 3 * 64 and sum(size for sequence in closed for _, size in sequence) == tokens
    for before, after in zip(waiting[: tokens // 64], closed):
        assert after[: len(before)] == before and sum(size for _, size in after) == 64
