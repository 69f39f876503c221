"""Vector codes, whitening and address rules against plain Python over the same rows.

All vectors, hosts and rules are made up for the tests; the stored tables are read too.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatplan.llm import queries, url_filter, vector_codes, whitening

INF, NAN = float("inf"), float("nan")
SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, place int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, i % 3 or None, "clash", "clash", 0) for i, v in rows], SCHEMA)


def odd_vectors(n=300, width=16, seed=3):
    """Clusters with copies, ties, huge numbers and vectors that must be left out."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, width))
    rows = [(i, (centres[rng.integers(20)] + 0.05 * rng.normal(size=width)).tolist()) for i in range(n)]
    rows += [(n + i, rows[7][1]) for i in range(200)]
    rows += [(n + 200, [1e30] * width), (n + 201, [-1e30] * width), (n + 202, [0.0] * width), (n + 203, [-0.0] * width)]
    bad = [None, [], [1.0], [None] * width, [NAN] + [0.0] * (width - 1), [INF] + [0.0] * (width - 1), [0.0] * (width + 1)]
    return rows, [(-i - 1 if v and len(v) == width else n + 300 + i, v) for i, v in enumerate(bad)]


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Lloyd's algorithm over ``{id: vector}`` by comparing everything with everything."""
    ids = sorted(rows)
    grid = np.clip(np.floor(np.array([rows[i] for i in ids], np.float32).astype(float) * 4096), -2**25, 2**25).astype(np.int64)
    codes, errors, digits = [], 0, []
    for part in np.split(grid, parts, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            near = ((part[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
            for e in set(near.tolist()):
                members = part[near == e]
                book[e] = [int(s) // len(members) for s in members.sum(axis=0)]
        distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        codes.append(distance.argmin(axis=1))
        errors = errors + distance.min(axis=1)
        digits += book.ravel().tolist()
    text = ["".join(f"{c:02x}" for c in row) for row in np.stack(codes, axis=1).tolist()]
    return dict(zip(ids, zip(text, errors.tolist()))), hashlib.sha256(",".join(map(str, digits)).encode()).hexdigest()


@pytest.mark.parametrize("n, width", [(300, 16), (5, 8), (1, 24)])
def test_codes_equal_a_full_comparison(spark, n, width):
    good, bad = odd_vectors(n, width) if n > 100 else ([(i, [float(i)] * width) for i in range(n)], [])
    rows = vectors(spark, bad + good).repartition(5)
    books = vector_codes.fit_codebooks(rows)
    want, digest = plain_codes(dict(good))
    assert {r.vec_id: (r.code, r.error) for r in vector_codes.encode(rows, books).collect()} == want
    assert vector_codes.digest(books) == digest


def test_codes_of_short_and_uneven_vectors(spark):
    rows = vectors(spark, [(i, [float(i), 1.0, 2.0]) for i in range(20)])
    books = vector_codes.fit_codebooks(rows)
    assert [b.shape[1] for b in books] == [1, 1, 1]
    assert vector_codes.encode(rows, books, keep=("vec_id", "label")).count() == 20


@pytest.mark.parametrize("spread, dims", [(0, 3), (1, 1), (40, 8), (5000, 2)])
def test_tree_search_finds_the_nearest_entry(spread, dims):
    rng = np.random.default_rng(dims)
    points, entries = rng.integers(-spread, spread + 1, (3001, dims)), rng.integers(-spread, spread + 1, (13, dims))
    tree = vector_codes.grow(points, 32)
    nodes, node_entries, rows, row_entries = vector_codes.nearest(tree, entries)
    found = np.full(len(points), -1)
    for node, entry in zip(nodes.tolist(), node_entries.tolist()):
        found[tree.order[tree.rows(node)]] = entry
    found[tree.order[rows]] = row_entries
    assert (found == ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_no_vectors(spark):
    for rows in (vectors(spark, []), vectors(spark, [(1, None), (2, [NAN])])):
        assert vector_codes.encode(rows, vector_codes.fit_codebooks(rows)).count() == 0
        model = whitening.fit(rows, "embedding")
        assert model is None and whitening.whiten(rows, model, "embedding").count() == 0


def plain_whitening(grid):
    x = np.array(grid, float)
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    return centred, values[::-1], components[:, ::-1]


@pytest.mark.parametrize("rank", [12, 5])
def test_whitening_equals_an_eigendecomposition(spark, rank):
    rng = np.random.default_rng(rank)
    values = rng.integers(-9, 9, (400, rank)) @ rng.integers(-9, 9, (rank, 12)) + 1_000_000
    grid = {i: [float(x) for x in row] for i, row in enumerate(values.tolist())}
    rows = spark.createDataFrame([*grid.items(), (-1, None), (999, [NAN] * 12)], "vec_id long, vector array<double>").repartition(3)
    model = whitening.fit(rows)
    centred, variances, components = plain_whitening([grid[i] for i in sorted(grid)])
    assert len(model.variances) == rank and np.allclose(model.variances, variances[:rank], rtol=1e-9)
    assert math.isclose(model.total, variances.sum(), rel_tol=1e-9)
    got = whitening.whiten(rows, model).orderBy("vec_id").collect()
    want = centred @ components[:, :rank] / np.sqrt(variances[:rank])
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(want), atol=1e-6)
    total = values.sum(axis=0)
    assert [int(r.deviation) for r in got] == ((400 * values - total) ** 2).sum(axis=1).tolist()
    assert whitening.identity_error(whitening.whiten(rows, model), model) < 1e-9


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = spark.createDataFrame([(i, [float((-1) ** i * 2**29), 0.0]) for i in range(101)], "vec_id long, vector array<double>")
    model = whitening.fit(rows)
    x = [(-1) ** i * 2**29 for i in range(101)]
    got = [int(r.deviation) for r in whitening.whiten(rows, model).orderBy("vec_id").collect()]
    assert got == [(101 * v - sum(x)) ** 2 for v in x]


def test_equal_vectors_have_no_components(spark):
    rows = spark.createDataFrame([(i, [3.0, 4.0]) for i in range(9)], "vec_id long, vector array<double>")
    model = whitening.fit(rows)
    white = whitening.whiten(rows, model)
    assert {(tuple(r.whitened), int(r.deviation)) for r in white.collect()} == {((), 0)}
    assert whitening.identity_error(white, model) == 0


def plain_verdict(url, rules):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:]
        path = path[:min((path.find(c) for c in "?#" if c in path), default=len(path))]
    fits = [(len(h) + len(p), len(h), h + p) for h, p in rules
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    blocked = {h + p for (h, p), verdicts in rules.items() if "block" in verdicts}
    return host, path, best and best[2], "allow" if not best or best[2] not in blocked else "block"


ODD_URLS = [None, "", "no scheme", "://", "http://", "HTTP://WWW.Example.COM/EN/", "a://b://c/d", "http://x?q=/en/", "http://x#/en/",
            "http://..", "http://com", "http://com/", "http://É.com/\n/x", "http://x.com/" + "a/" * 50_000]


def test_address_rules_equal_a_search_through_all_rules(spark):
    rng = random.Random(5)
    label = lambda: rng.choice("abcdefgh") + rng.choice("xyz")
    host = lambda: ".".join(label() for _ in range(rng.randint(1, 3)))
    path = lambda: "/" + "".join(label() + "/" for _ in range(rng.randint(0, 2)))
    rules = defaultdict(set)
    for _ in range(1500):
        rules[host(), rng.choice([path(), path(), ""])].add(rng.choice(["allow", "block"]))
    rules["", "/"].add("block")
    urls = ODD_URLS + [f"http://{host()}.{host()}{path()}p?{label()}" for _ in range(3000)]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string, key string")
    given = spark.createDataFrame([(h, p, v) for (h, p), vs in rules.items() for v in vs], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, given).collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert len({v[2] for v in got.values()}) > 200


def test_filters_know_every_key_of_the_corpus(spark):
    keys = spark.range(60_000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("key % 7 = 0")
    filters = url_filter.cascade(listed, keys)
    assert len(filters) > 2
    wrong = keys.where(url_filter.listed_in(filters, F.col("key")) != (F.col("key") % 7 == 0))
    assert wrong.count() == 0


def test_addresses_without_rules_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    rules = spark.createDataFrame([("com", None, "block")], none.schema)
    assert [(r.rule, r.verdict) for r in url_filter.judge(pages, none).collect()] == [(None, "allow")]
    assert [(r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()] == [("com", "block")]
    assert url_filter.judge(pages.limit(0), rules).count() == 0


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, tables_root):
    return os.path.join(tables_root, request.param)


def _embeddings(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    return {r.vec_id: r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}


def test_compressed_vectors_of_stored_tables(spark, tables):
    rows = _embeddings(spark, tables)
    want, digest = plain_codes({i: r.embedding for i, r in rows.items()})
    per_label = defaultdict(int)
    for i, (_, error) in want.items():
        per_label[rows[i].label] += error
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in queries.compressed_vectors(spark, tables).collect()}
    assert got == {i: (c, e, per_label[rows[i].label], digest) for i, (c, e) in want.items()}


def test_whitened_vectors_of_stored_tables(spark, tables):
    rows = _embeddings(spark, tables)
    ids = sorted(rows)
    grid = np.array([[math.floor(64 * x) + 1_000_000 for x in rows[i].embedding] for i in ids])
    centred, variances, components = plain_whitening(grid)
    got = defaultdict(dict)
    for r in queries.whitened_vectors(spark, tables).collect():
        got[r.vec_id][r.component] = r
    assert sorted(got) == ids and all(sorted(g) == list(range(1, 33)) for g in got.values())
    values = np.array([[got[i][c].whitened for c in range(1, 33)] for i in ids])
    want = centred @ components[:, :32] / np.sqrt(variances[:32])
    assert np.allclose(values * np.sign((values * want).sum(axis=0)), want, atol=1e-8)
    n, total = len(ids), grid.sum(axis=0)
    assert [got[i][1].deviation for i in ids] == ((n * grid - total) ** 2).sum(axis=1).tolist()
    assert np.allclose([got[ids[0]][c].explained for c in range(1, 33)], variances[:32] / variances.sum(), rtol=1e-8)
    assert got[ids[0]][1].n == n and got[ids[0]][1].identity_error < 1e-8


def test_judged_pages_of_stored_tables(spark, tables):
    rules = {(host, path): {verdict} for host, path, verdict in queries.ADDRESS_RULES}
    rows = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect()
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in queries.judged_pages(spark, tables).collect())
    plain = ((r.page_id, *plain_verdict(r.url, rules)) for r in rows)
    assert got == sorted((i, h, p, rule or "", v) for i, h, p, rule, v in plain)
