"""Graph algorithms, sessions, running maxima and sketches against brute force."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from pigeon.operators.graph import connected_components, pagerank, reach_within
from pigeon.operators.ordering import running_max_before
from pigeon.operators.sessions import sessionize
from pigeon.operators.sketches import distinct_sketch, estimate, heavy_hitters, merged_estimate


def random_edges(seed, n_vertices, n_edges, hub=None):
    rnd = random.Random(seed)
    names = [f"8{v:04d}" for v in range(n_vertices)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(n_edges)]
    if hub:
        # One busy number talks to a third of all numbers.
        edges += [(names[0], rnd.choice(names)) for _ in range(n_edges // 3)]
    edges += [("chain1", "chain2"), ("chain2", "chain3"), ("chain3", "chain4"), ("solo", "solo")]
    return edges


def test_components_match_union_find(spark):
    edges = random_edges(1, 300, 200, hub=True)
    # A help-desk-like number in contact with half of all numbers.
    edges += [("80000", f"8{v:04d}") for v in range(100, 250)]
    df = spark.createDataFrame(edges, "src string, dst string")
    # Small buckets, so the test also runs the hub path of the rounds.
    got = {r.vertex: r.component for r in connected_components(spark, df, rows_per_bucket=20).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in {x for e in edges for x in e}:
        groups[find(v)].append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    assert got == want
    # Direction and repetition do not matter.
    flipped = spark.createDataFrame([(b, a) for a, b in edges] * 2, "src string, dst string")
    assert {r.vertex: r.component for r in connected_components(spark, flipped).collect()} == want


def test_pagerank_matches_power_iteration(spark):
    edges = random_edges(2, 60, 150, hub=True)
    df = spark.createDataFrame([(a, b, 1.0) for a, b in edges], "src string, dst string, weight double")
    got = {r.vertex: r.score for r in pagerank(spark, df, rows_per_bucket=20).collect()}
    names = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        spread = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                spread += r[i] * w[i] / out[i]
        new = 0.15 / n + 0.85 * (spread + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-16:
            break
        r = new
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) for v in names) < 1e-10


def test_reach_matches_breadth_first_search(spark):
    edges = random_edges(3, 200, 260, hub=True)
    sources = ["80000", "80007", "chain1"]
    e = spark.createDataFrame(edges, "src string, dst string")
    s = spark.createDataFrame([(v,) for v in sources], "vertex string")
    got = {r.vertex: (r.hops, r.sources_at_min) for r in reach_within(spark, e, s, 3, rows_per_bucket=20).collect()}
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    per = defaultdict(dict)
    for src in sources:
        dist = {src: 0}
        q = deque([src])
        while q:
            u = q.popleft()
            if dist[u] == 3:
                continue
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, d in dist.items():
            per[v][src] = d
    want = {}
    for v, m in per.items():
        h = min(m.values())
        want[v] = (h, sum(1 for d in m.values() if d == h))
    assert got == want


def brute_sessions(events, gap):
    out = {}
    for key in {k for k, _ in events}:
        times = sorted(t for k, t in events if k == key)
        start = None
        prev = None
        for t in times:
            if prev is None or t - prev >= gap:
                start = t
            out.setdefault((key, start), []).append(t)
            prev = t
    return {k: (min(v), max(v), len(v)) for k, v in out.items()}


def test_sessions_match_brute_force(spark):
    rnd = random.Random(4)
    events = [("busy", rnd.randrange(0, 86400)) for _ in range(3000)]
    events += [("quiet", t) for t in (0, 1799, 3599, 5400, 5400, 90000)]
    events += [("x", rnd.randrange(0, 86400)) for _ in range(40)]
    df = spark.createDataFrame(events, "k string, t long").withColumn("ts", F.timestamp_seconds("t"))
    s = sessionize(df, "k", "ts", gap=1800)
    got = {
        (r.k, r.start): (r.a, r.b, r.n)
        for r in s.groupBy("k", F.unix_seconds("session_start").alias("start"))
        .agg(F.min("t").alias("a"), F.max("t").alias("b"), F.count("*").alias("n"))
        .collect()
    }
    assert got == brute_sessions(events, 1800)


def test_running_max_before_matches_scan(spark):
    rnd = random.Random(5)
    rows = [(i // 7, f"f{i % 7}", i, rnd.randrange(-1000, 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b string, c long, v long")
    out = running_max_before(spark, df, ["a", "b", "c"], "v", "seen", partitions=5)
    got = {(r.a, r.b, r.c): r.seen for r in out.collect()}
    best = None
    want = {}
    for a, b, c, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[(a, b, c)] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_heavy_hitters_within_error_bound(spark):
    rnd = random.Random(6)
    words = [f"w{int(rnd.paretovariate(1.1))}" for _ in range(40000)]
    occ = spark.createDataFrame([(i % 2 == 0, w) for i, w in enumerate(words)], "spam boolean, word string")
    occ = occ.repartition(6)
    k = 50
    got = heavy_hitters(occ, ["spam"], "word", k=k, top=20).collect()
    truth = defaultdict(lambda: defaultdict(int))
    for i, w in enumerate(words):
        truth[i % 2 == 0][w] += 1
    for spam, counts in truth.items():
        n = sum(counts.values())
        mine = {r.item: r.estimate for r in got if r.spam == spam}
        assert len(mine) <= 20
        for w, est in mine.items():
            assert counts[w] - n / (k + 1) <= est <= counts[w]
        twentieth = sorted(counts.values(), reverse=True)[19]
        for w, c in counts.items():
            if c > twentieth + 2 * n / (k + 1):
                assert w in mine


def test_distinct_sketches_are_close_and_mergeable(spark):
    rows = [(g, f"{g}-{i % (g * 37 + 5)}") for g in range(1, 8) for i in range(6000)]
    rows += [(0, "")] * 3
    df = spark.createDataFrame(rows, "g int, v string")
    sk = df.groupBy("g").agg(distinct_sketch("v").alias("s"))
    got = {r.g: r.e for r in sk.select("g", estimate("s").alias("e")).collect()}
    for g, e in got.items():
        exact = 1 if g == 0 else min(6000, g * 37 + 5)
        assert abs(e - exact) <= max(0.05 * exact, 0.0 if exact > 100 else 0.5)
    merged = sk.agg(merged_estimate("s").alias("e")).first().e
    exact_all = df.select("v").distinct().count()
    assert abs(merged - exact_all) <= 0.05 * exact_all


def test_hourly_sender_estimates_merge_stored_sketches(spark, small_dir):
    from pigeon.functions.sendtime import hour_start
    from pigeon.plans._shared import messages
    from pigeon.plans.sketches import hourly_senders_from_sketches

    got = {(r.hour_start, r.is_spam): r.senders_estimate for r in hourly_senders_from_sketches(spark, small_dir).collect()}
    exact = {
        (r.h, r.is_spam): r.n
        for r in messages(spark, small_dir)
        .groupBy(hour_start("bucket").alias("h"), "is_spam")
        .agg(F.count_distinct("sender_norm").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 0.5)
