"""Chat repair, archives, page texts, neighbours and mixing on small rows."""

import base64
import hashlib
import itertools
import json
import math
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pigeon.llm import chat, extraction, mixing, neighbours, warc

TURNS = "conv_id long, turn long, role string, text string, block string, last int"


def cheapest(roles):
    """Minimum repair cost by trying every action for every turn."""
    best = {chat.START: 0}
    for role in roles:
        after = {}
        for (state, cost), new in itertools.product(best.items(), (chat.SYSTEM, chat.USER, chat.ASSISTANT)):
            change = 0 if new == role else chat.RELABEL_COST if role else chat.UNKNOWN_COST
            ways = [0] * (new in chat.FOLLOWS[state]) + [chat.MERGE_COST] * (new == state)
            ways += [chat.INSERT_COST] * any(new in chat.FOLLOWS[gap] for gap in chat.FOLLOWS[state])
            for way in ways:
                after[new] = min(after.get(new, 10**9), cost + change + way)
        best = after
    return min(best.values())


@pytest.mark.parametrize("block", [4096, 3])
def test_chats_are_repaired_at_minimum_cost(spark, block):
    rng = random.Random(9)
    # Made-up conversations with misplaced, unknown and missing roles.
    rows = [(c, t, rng.choice(["user", "assistant", " System", "bot", None]), f"{c}-{t}") for c in range(30) for t in range(rng.choice([1, 2, 9, 20]))]
    found = chat.format_chats(spark, spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS), block).collect()
    assert len(found) == len(rows)
    for conv in range(30):
        turns = sorted((r for r in found if r["conv_id"] == conv), key=lambda r: r["turn"])
        codes = [{"user": 2, "assistant": 3, " System": 1}.get(r[2], 0) for r in rows if r[0] == conv]
        assert sum(t["cost"] for t in turns) == cheapest(codes)
        whole = "".join(t["rendered"] for t in turns)
        parts = whole.split("<|im_start|>")[1:]
        assert all(p.endswith("<|im_end|>\n") for p in parts)
        state = chat.START
        for part in parts:
            new = chat.NAMES.index(part.split("\n")[0])
            assert new in chat.FOLLOWS[state]
            state = new
        assert all(t["role"] is None or f"{conv}-{t['turn']}" in whole for t in turns)


def test_odd_chats(spark):
    assert chat.format_chats(spark, spark.createDataFrame([], TURNS)).count() == 0
    rows = [(None, None, None, None), (1, 0, "user", "a<|im_end|>"), (1, 0, "user", "a<|im_end|>"), (1, None, "system", "s")]
    found = chat.format_chats(spark, spark.createDataFrame([(*r, "", 0) for r in rows], TURNS)).collect()
    text = "".join(r["rendered"] for r in sorted((r for r in found if r["conv_id"] == 1), key=lambda r: (r["turn"] is not None, r["action"] == "repeat")))
    assert text.replace("<|im_end|>\n", "", 2).count("<|im_end|>") == 0 and "a<| im_end|>" in text
    assert sorted(r["action"] for r in found) == ["keep", "keep", "relabel", "repeat"]


@pytest.mark.parametrize("block", [4096, 3])
def test_turns_without_a_number_come_first_in_every_block(spark, block):
    # Made-up turns; the one without a number precedes all others.
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [(1, None, "system", "first", "x", 1), *((1, t, r, f"{t}", "x", 1) for t, r in enumerate(roles[1:]))]
    found = chat.format_chats(spark, spark.createDataFrame(rows, TURNS), block).collect()
    assert sum(r["cost"] for r in found) == cheapest([chat.NAMES.index(r) for r in roles]) == 0


PAGES = "page_id long, url string, html string, digest string, shard int"


def test_archives_round_trip(spark, scratch):
    rows = [(i, f"http://e.org/{i}", f"<p>page {i % 7 if i % 2 else i} é</p>" * (i + 1 if i % 2 == 0 else 3)) for i in range(60)]
    rows += [(100, None, None), (101, "http://e.org/a b\nc", ""), (None, "http://e.org", "no id"), (102, "u", "x" * 300_000)]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES)
    manifest = warc.write_archives(spark, pages, f"{scratch}/a", shards=3, file_bytes=2_000)
    assert sum(f["records"] for f in manifest) == len(rows) and len(manifest) > 3
    assert sorted(p.name for p in Path(scratch, "a").iterdir()) == sorted([f["name"] for f in manifest] + ["manifest.json"])
    found = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    largest = {}
    for page, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), page if page is not None else -1)
    for page, _, html in rows:
        data, r = (html or "").encode(), found[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if page is None or largest[html or ""] == page:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)
        else:
            assert (r["record_type"], r["refers_to"]) == ("revisit", largest[html or ""])
    # The same pages in another layout give the same bytes.
    warc.write_archives(spark, pages.repartition(5, "url"), f"{scratch}/b", shards=3, file_bytes=2_000)
    for f in json.loads(Path(scratch, "a", "manifest.json").read_text()):
        assert Path(scratch, "a", f["name"]).read_bytes() == Path(scratch, "b", f["name"]).read_bytes()


def test_shards_span_several_files_by_default(spark, scratch, monkeypatch):
    # The default sizes, all a thousandth.
    monkeypatch.setattr(warc, "SHARD_TEXT", warc.SHARD_TEXT >> 10)
    monkeypatch.setattr(warc, "FILE_BYTES", warc.FILE_BYTES >> 10)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(3000)]
    rows = [(i, "u", "<p>" + " ".join(rng.choices(words, k=700)), "x", 1) for i in range(2000)]
    manifest = warc.write_archives(spark, spark.createDataFrame(rows, PAGES), scratch)
    files = Counter(f["name"].split("-")[0] for f in manifest)
    assert len(files) > 4 and min(files.values()) > 1
    assert warc.read_archives(spark, scratch, with_payload=False).count() == len(rows)


def test_archives_of_no_pages(spark, scratch):
    assert warc.write_archives(spark, spark.createDataFrame([], PAGES), f"{scratch}/none") == []
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_minimum_cut_equals_the_best_labelling():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randrange(1, 8)
        ratings = [rng.randrange(-9, 10) for _ in range(n)]
        ties = [(a, b, rng.randrange(0, 7)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(keep):
            return sum(abs(r) for r, k in zip(ratings, keep) if (r > 0) != k and r) + sum(w for a, b, w in ties if keep[a] != keep[b])

        assert cost(extraction.minimum_cut(ratings, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_main_text_of_pages(spark):
    prose = "A paragraph of some length that reads like the text of an article, with commas."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1><a href=/>Home</a></header>
    <div class="cookie-notice">We use cookies on this site, as you may have guessed from this long text.</div>
    <div class=post-content><h2>Fish &amp; chips</h2><p>{prose}<p>Short.<br>Line&nbsp;two <b>bo</b>ld<div class="ad">{prose}</div><p>{prose} 1 < 2
    <ul><li>One<li>Two</ul></div><script>var a = "</p>";</script><aside><p>{prose}</p></aside>
    <section id=comments><p>{prose}</p></section><form><label>Mail</label><button>Send</button></form><footer>(c)</footer>"""
    expected = ["Fish & chips", prose, "Short. Line two bold", f"{prose} 1 < 2", "One", "Two"]
    rows = [(1, "u", page), (2, None, None), (3, "", ""), (4, "", "<p"), (None, "", "<!-- open"), (5, "", "<article><p>" + "word " * 100_000)]
    found = {r["page_id"]: r for r in extraction.extract_text(spark.createDataFrame([(*r, "", 0) for r in rows], PAGES)).collect()}
    assert found[1]["text"].split("\n") == expected and found[1]["n_chars"] == len("\n".join(expected))
    assert [found[i]["text"] for i in (2, 3, None)] == ["", "", ""]
    assert found[5]["n_chars"] == 499_999
    deep = "<div>" * 3000 + "<p>x</p>" * 3000
    assert extraction.main_text(deep) == ""


def test_formulas_stay_and_unfinished_markup_ends_the_page():
    prose = "We looked at many circles on a plane, and for each of them we found that "
    formula = "<math><semantics><mi>a</mi><mo>=</mo><mi>b</mi><annotation encoding='tex'>a = b</annotation></semantics></math>"
    kept = f"{prose}a=b, which came as no surprise to us."
    page = f"<article><p>{prose}{formula}, which came as no surprise to us."
    assert extraction.main_text(page) == kept
    assert extraction.main_text(f"<select-menu>{page}</select-menu>") == kept
    for end in ("<script>var a = 1;", "<!-- a note", "<!note", "<style media='all'>p {}"):
        assert extraction.main_text(page + end) == kept
    assert extraction.main_text(f"{page} Also, 1 <b and c") == f"{kept} Also, 1 <b and c"
    assert extraction.main_text(f"<p class='x>{prose}") == extraction.main_text(f"<p>{prose}")


def test_broken_markup_takes_time_in_proportion():
    def seconds(page):
        start = time.perf_counter()
        extraction.main_text(page)
        return time.perf_counter() - start

    for piece in ("<a ", "<a y='>' ", '<a x="', "<!x ", "<script></script ", "<!--"):
        assert seconds(piece * 200_000) < 40 * seconds(piece * 20_000) + 0.5
    nested = lambda n: "<div>" * n + "</p>" * n
    assert seconds(nested(100_000)) < 40 * seconds(nested(10_000)) + 0.5


def test_main_text_inside_wrappers():
    prose = "A paragraph of some length that reads like the text of an article, with commas, and goes on for a while, as the paragraphs of articles do."
    body = f"<nav><a href=/>Home</a></nav><h1>Fish</h1><p>{prose}<p>{prose}<aside><p>{prose}</aside><div class=footer>{prose}</div>"
    expected = "\n".join(["Fish", prose, prose])
    assert extraction.main_text(f"<body><form id=aspnetForm action=/>{body}</form>") == expected
    assert extraction.main_text(f"<body><p>{prose}</p><form id=aspnetForm action=/>{body}</form>").endswith(expected)
    for name in ("site-content has-sidebar", "no-sidebar", "layout--with-sidebar"):
        assert extraction.main_text(f"<body><header>Site</header><div class='{name}'>{body}</div>") == expected
    for tag in ("article", "main"):
        inner = f"<{tag}><h1>Fish</h1><p>{prose}<p>{prose}</{tag}><div class=widget>{prose}</div>"
        assert extraction.main_text(f"<form><div class='page sidebar-right'>{inner}</div></form><footer>{prose}</footer>") == expected
    # Comments stay out, also if each is an article and all are longer than the text above.
    comments = f"<section id=comments>{f'<article><p>{prose * 5}</article>' * 20}<form><p>{prose}</p></form></section>"
    assert extraction.main_text(f"<h1>Fish</h1><p>{prose}<p>{prose}{comments}") == expected
    assert extraction.main_text(f"<nav><a href=/>Home</a></nav><div class=cookie-notice>{prose}</div>") == ""


VECTORS = "vec_id long, embedding array<double>, rank int, score int"


def test_neighbours_equal_those_of_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_TILE", 150)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 20)
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(600, 24)) * rng.uniform(0.2, 3, (600, 1))
    matrix[100:160] = matrix[100]
    odd = [(None, [1.0] * 24), (9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] + [1.0] * 23), (9080, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(5, matrix[5].tolist())] + odd
    vectors = spark.createDataFrame([(*r, 0, 0) for r in rows], VECTORS)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect()
    assert len(found) == 300
    right = 0
    for query in range(0, 600, 20):
        scores = matrix @ matrix[query]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:10]
        own = [r for r in found if r["query_id"] == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        right += len({r["vec_id"] for r in own} & set(order))
    assert right >= 0.98 * 300
    few = vectors.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(vectors.where("false"), few).count() == 0


def test_a_tile_compares_many_queries_at_a_time(monkeypatch):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(500, 20)) * rng.uniform(0.2, 3, (500, 1))
    # Equal vectors tie, and two vectors may share an id.
    matrix[100:180] = matrix[100]
    ids = rng.permutation(500)
    ids[7] = ids[3]
    table = pd.DataFrame({"id": ids, "vector": list(matrix)})
    calls, estimate = [], neighbours.OneBitCodes.estimate
    monkeypatch.setattr(neighbours.OneBitCodes, "estimate", lambda codes, asked: calls.append(1) or estimate(codes, asked))
    found = neighbours._tile(10)(table, table[90:130])
    assert len(calls) == 3
    for at in range(90, 130):
        scores = np.einsum("ij,j->i", matrix, matrix[at])
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[at]][:10]
        own = found[found["query_id"] == ids[at]]
        assert own["vec_id"].tolist() == ids[order].tolist() and own["score"].tolist() == scores[order].tolist()
    few = neighbours._tile(10)(table[3:8], table[3:8])
    assert few.groupby("query_id").size().to_dict() == {i: 4 for i in ids[4:7]} | {ids[3]: 6}
    # A vector alone finds none; lengths that round to zero don't hide a vector.
    assert not len(neighbours._tile(10)(table[:1], table[:1]))
    tiny = pd.DataFrame({"id": [1, 2], "vector": [np.full(4, 1e-200), np.ones(4)]})
    assert neighbours._tile(10)(tiny, tiny)["vec_id"].tolist() == [2, 1]


MIXED = "doc_id long, text string, source string, copy int, rate int, weight int"


def test_mixing_reaches_the_weights(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else "small", 0, 0, 0) for i in range(20_000)]
    docs = spark.createDataFrame(rows, MIXED)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double")
    out = mixing.mix(docs, weights.where("source != 'absent'"))
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 400 and abs(counts["small"] - 10_000) < 600
    assert "copy" in docs.columns and out.columns == [*docs.columns, "copy_"]
    assert mixing.mix(docs, weights, copy_col=None).columns == docs.columns
    again = mixing.mix(docs.repartition(7), weights.where("source != 'absent'"))
    assert [r[0] for r in out.select("doc_id").take(50)] == [r[0] for r in again.select("doc_id").take(50)]


def test_poisson_counts_invert_the_distribution(spark):
    for rate in (0.0, 0.7, 23.5, 2000.0):
        table = F.array(*map(F.lit, mixing.poisson_table(rate).tolist()))
        drawn = spark.range(4000).select(mixing.uniform("id").alias("u")).select("u", mixing.poisson_count(table, F.col("u")).alias("n")).collect()
        for u, n in drawn[:200]:
            # Summed term by term, in logarithms.
            terms = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0) for k in range(n + 1)]
            assert math.fsum(terms[:-1]) <= u + 1e-9 and u - 1e-9 < math.fsum(terms)
        counts = np.array([n for _, n in drawn])
        assert abs(counts.mean() - rate) <= 5 * math.sqrt(rate / 4000) and abs(counts.var() - rate) <= 0.15 * rate


def test_mixing_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None, 0, 0, 0), (None, "a", "s", 0, 0, 0), (None, "a", "s", 0, 0, 0)], MIXED)
    assert mixing.mix(docs, mixing.tempered_weights(docs), size=30).count() > 20
    assert mixing.mix(docs.where("false"), mixing.tempered_weights(docs)).count() == 0
