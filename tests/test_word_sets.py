"""Word sets that tell marked messages from others, against counting every set."""

import random
from collections import Counter
from itertools import combinations

import pytest

from pigeon.operators import wordsets


@pytest.mark.parametrize("small", [False, True])
def test_word_sets_match_counting_every_set(spark, monkeypatch, small):
    rnd = random.Random(4)
    names = ["ab", "b", "é", "zu", "日本", "c1", "d", "e"]
    rows = [(" ".join(rnd.choices(names, k=rnd.randint(0, 9))), rnd.random() < 0.5) for _ in range(300)]
    rows += [(None, True), ("ab b d", True), ("ab b d", True)]
    counter = wordsets._set_counter
    if small:  # Blocks of a few sets, found by search: the way of long messages and many sets.
        def counted(levels):
            count = counter(levels)

            def run(batches):
                usual = wordsets.BLOCK, wordsets.TABLE
                wordsets.BLOCK, wordsets.TABLE = 7, 0
                try:
                    yield from count(batches)
                finally:
                    wordsets.BLOCK, wordsets.TABLE = usual

            return run

        monkeypatch.setattr(wordsets, "_set_counter", counted)
    df = spark.createDataFrame(rows, "content string, bad boolean")
    found = {tuple(r["words"]): (r["messages"], r["marked_messages"]) for r in wordsets.telling_word_sets(spark, df, "bad", 0.03, 0.6).collect()}
    every, marked = Counter(), Counter()
    for text, bad in rows:
        for size in (1, 2, 3):
            for s in combinations(sorted(set((text or "").split())), size):
                every[s] += 1
                marked[s] += bad
    total = sum(bad for _, bad in rows)
    telling = {s for s in every if marked[s] >= 0.03 * total and marked[s] >= 0.6 * every[s]}
    smallest = {s for s in telling if not any(set(t) < set(s) for t in telling)}
    assert {len(s) for s in smallest} >= {2, 3}
    assert found == {s: (every[s], marked[s]) for s in smallest}
