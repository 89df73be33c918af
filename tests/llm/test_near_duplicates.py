"""The Jaccard join against a comparison of all pairs of word-shingle sets."""

import random
import re

import numpy as np
import pytest

from pigeon.llm import jaccard
from pigeon.llm.components import components

COLUMNS = "doc_id long, text string, a string, id string, digest int"


def brute_force(rows):
    """Set sizes and components from every pair of documents."""
    sets = {}
    for doc, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = [w for w in re.split("[ \t-\r]+", lowered) if w]
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


def made_up_documents():
    """Random words with edited copies of varying closeness, made up for the test."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows, passage = [], [rng.choice(vocabulary) for _ in range(50)]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 7, 40, 300]))]
        if rng.random() < 0.4:
            base += passage
        for edits in range(rng.choice([1, 4, 9])):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    odd = [None, "", " \t\n ", "one", "ONE", "one two three four", "One  two\tthree four", "é É", " ", rows[0][1].upper(), "x" * 5000]
    return rows + [(len(rows) + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("tile_weight", [jaccard.TILE_WEIGHT, 2_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, tile_weight):
    monkeypatch.setattr(jaccard, "TILE_WEIGHT", tile_weight)
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], COLUMNS)
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(spark, docs).collect()}
    assert found == brute_force(rows)


def test_common_passages_chain_no_candidates(spark):
    """Each made-up text shares one passage with the next; only the last has a near copy."""
    rng = random.Random(8)
    passages = [[f"w{rng.randrange(10**6)}" for _ in range(20)] for _ in range(41)]
    rows = [(i, " ".join(passages[i] + [f"own{i}x{j}" for j in range(120)] + passages[i + 1])) for i in range(40)]
    rows.append((40, rows[39][1] + " end"))
    docs = spark.createDataFrame(rows, "id long, text string").repartition(2)
    sets = docs.mapInArrow(jaccard._sketches(5), "id long, n long, digest binary, sketch array<long>")
    edges = jaccard._candidate_edges(spark, sets).where("a <> b").distinct()
    assert [tuple(r) for r in edges.collect()] == [(40, 39)]


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert jaccard.near_duplicates(spark, spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(None, "a b c d e f", "", "", 0), (4, "a b c d e f", "", "", 0), (4, "a b c d e f", "", "", 0), (7, "a b c d e f", "", "", 0)]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert sorted((r[0] or 0, r[1], r[2]) for r in jaccard.near_duplicates(spark, docs).collect()) == [(0, 2, 4), (4, 2, 4), (4, 2, 4), (7, 2, 4)]
    assert sorted((r["doc_id"] or 0) for r in jaccard.one_per_group(spark, docs).collect()) == [0, 4]


def test_bitmaps_never_hide_a_link():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, 200, dtype=np.uint64)
        sets += [np.unique(base), np.unique(np.concatenate([base[:186], rng.integers(0, 2**63, 14, dtype=np.uint64)]))]
    links = jaccard.linked_groups(list(range(len(sets))), sets)
    assert sorted(links) == [(i + 1, i) for i in range(0, 120, 2)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(3, 3), (5, 4), (5, 4)]
    found = components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 30)}, 5: 4}
    assert {r["vertex"]: r["component"] for r in found} == expected
