"""The text operators against brute force, exact round trips and held-out rows.

All texts, insults and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatplan.llm import (fingerprints, language, mixing, near_dedup, packing, quality, repetition, secrets,
                          toxicity, warc)
from seatplan.llm.queries import tokenizer_json
from seatplan.llm.words import shingle_sets, split_words
from seatplan.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def near_copies(seed=1):
    """Base texts, with copies that differ in none to a dozen words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(6):
        base = rng.choices(vocabulary, k=rng.randint(30, 200))
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6, 12])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


def crowd(seed=5):
    """Versions of one text that differ so much that only some pairs are near duplicates."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for n in range(250):
        copy = list(base)
        for at in rng.sample(range(150), rng.choice([2, 3, 4, 5, 6])):
            copy[at] = f"x{n}y{at}"
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("percent, made", [(80, near_copies), (85, near_copies), (80, crowd), (88, crowd)])
def test_near_duplicates_equal_brute_force(spark, percent, made):
    texts = made()
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(documents(spark, texts), percent).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_repeated_passages_equal_brute_force():
    rng = random.Random(2)
    texts = ["a " * 70, "a b " * 30, "x\n\n x\n x\nx"]
    for _ in range(60):
        words = rng.choices("abcdefghij", k=rng.randint(0, 120))
        cut = words[:rng.randint(0, 40)]
        texts.append(" ".join(words + cut))
    rows = repetition.measure(split_words(pa.array(texts)))
    for text, row in zip(texts, rows.itertuples()):
        words, covered, longest = WORD.findall(text), set(), 0
        for a, b in combinations(range(len(words)), 2):
            n = 0
            while b + n < len(words) and words[a + n] == words[b + n]:
                n += 1
            if n >= 8:
                covered |= {*range(a, a + n), *range(b, b + n)}
                longest = max(longest, n)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words, row.longest_passage) == (len(words), len(again), longest)
        assert row.covered_fraction == len(covered) / max(len(words), 1)


def test_each_limit_on_repeats_drops_documents():
    new = iter(range(10_000))
    words = lambda n: [f"w{next(new)}" for _ in range(n)]
    short = [words(10) for _ in range(10)]
    long, kept = words(60), words(40)
    texts = [sum(short + short[::-1], []) + words(300), long + words(500) + long, kept + words(500) + kept]
    rows = repetition.measure(split_words(pa.array([" ".join(t) for t in texts])))
    rules = repetition.Rules()
    assert not rows.base_failed.any()
    assert (rows.covered_fraction > rules.max_covered).tolist() == [True, False, False]
    assert (rows.longest_passage > rules.max_passage).tolist() == [False, True, False]
    assert rows.kept.tolist() == [False, False, True]


def test_resemblance_of_columns_equals_that_of_arrays_without_python_workers(spark):
    rng = np.random.default_rng(7)
    pool = rng.integers(0, 2**64, 300, dtype=np.uint64)
    sketch = lambda n: np.sort(rng.choice(pool, n, replace=False))[:fingerprints.SKETCH_SIZE]
    pairs = [(sketch(a), sketch(b)) for a, b in [(0, 0), (0, 5), (5, 0), (3, 4), (90, 80), (290, 295), (300, 20), (250, 250)]]
    rows = [(i, fingerprints.encode(a), fingerprints.encode(b)) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame([*rows, (len(rows), None, "")], "i int, a string, b string")
    got = df.select("i", fingerprints.resemblance_of(F.col("a"), F.col("b")).alias("r"))
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    want = [fingerprints.resemblance(a, b) for a, b in pairs] + [1.0]
    assert [r.r for r in got.orderBy("i").collect()] == want


def test_fingerprints_estimate_resemblance_and_merge(spark):
    texts = [" ".join(f"t{i}" for i in range(a, a + 2000)) for a in (0, 500, 5000)]
    sets = list(shingle_sets(split_words(pa.array(texts))))
    a, b, c = (s[:fingerprints.SKETCH_SIZE] for s in sets)
    exact = len(np.intersect1d(sets[0], sets[1])) / len(np.union1d(sets[0], sets[1]))
    assert abs(fingerprints.resemblance(a, b) - exact) < 0.15
    assert fingerprints.resemblance(a, a) == 1 and fingerprints.resemblance(a, c) == 0
    assert abs(fingerprints.distinct_count(a) / len(sets[0]) - 1) < 0.3
    whole = np.union1d(sets[0], sets[1])[:fingerprints.SKETCH_SIZE]
    parts = fingerprints.fingerprint(documents(spark, texts[:2])).withColumn("book", F.lit("x"))
    merged = fingerprints.merge_fingerprints(parts, "book").first()
    assert (fingerprints.decode(merged.text_fingerprint) == whole).all()


def test_pack_uses_every_token_once_without_padding():
    rng = random.Random(3)
    for _ in range(50):
        lengths = [rng.choice([1, rng.randint(1, 1500), rng.randint(1, 5000)]) for _ in range(rng.randint(0, 120))]
        sequences = packing.pack(lengths)
        assert all(n == 1024 or n & (n - 1) == 0 for n in (sum(p[2] for p in s) for s in sequences))
        pieces = sorted(p for s in sequences for p in s)
        for doc, length in enumerate(lengths):
            own, at = [p for p in pieces if p[0] == doc], 0
            for _, start, n in own:
                assert start == at
                at += n
            assert at == length


def test_packed_ids_equal_the_tokenizer(spark):
    texts = ["It's 3 o'clock,   isn't it?\n\n Yes", "<|endoftext|> as text", "a  <|endoftext|>  b<|endoftext|><|endoftext|> ",
             "a <|endoftext|> b <|endoftext", "日本語 🙂 é", None, " " * 30_000 + "x"]
    rng = random.Random(5)
    blanks = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\u3000", "a", "'s", "7", "é", "!"]
    texts += ["".join(rng.choices(blanks, k=rng.randint(1, 12))) for _ in range(1000)]
    tokenizer = Tokenizer.from_str(tokenizer_json())
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_json()).orderBy("doc_id", "start").collect()
    ids_of = defaultdict(list)
    for p in pieces:
        ids_of[p.doc_id].append(bytes(p.ids))
    for i, text in enumerate(texts):
        ids = b"".join(ids_of[i])
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


SECRET = "password=abc123def456"  # made up for the test


@pytest.mark.parametrize("wrap", [
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: quote(s, safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: quote(base64.b64encode(base64.b64encode(s.encode())).decode(), safe=""),
])
def test_wrapped_secrets_are_found_in_place(wrap):
    text = f"é before {wrap(SECRET)} after"
    plain, found = secrets.find_all(text)
    assert plain == [] and [s[0] for s in found] == ["assign"]
    assert text[:9] == "é before " and found[0][1] == 9 and found[0][2] <= len(text) - len(" after")
    clean = secrets.redact(text, found)
    assert clean.startswith("é before [secret]") and secrets.find_all(clean)[1] == []


@pytest.mark.parametrize("wrap", [lambda s: base64.b64encode(s.encode()).decode(), lambda s: quote(s, safe="")])
def test_each_copy_of_a_wrapped_secret_is_found(wrap):
    copy = wrap(SECRET)
    found = secrets.find_all(text := f"{copy} and {copy}")[1]
    assert len(found) == 2 and secrets.redact(text, found).count("[secret]") == 2
    assert found[1][1] - found[0][1] == len(copy) + len(" and ")


def test_secrets_across_escapes_and_line_ends():
    text = "é token=abc%2Bdef123, %FF"
    assert [text[a:b] for _, a, b in secrets.find_all(text)[1]] == ["token=abc%2Bdef123"]
    code = quote(base64.b64encode(f"?>~>>~~?? {SECRET}".encode()).decode())
    assert "/" in code and "%2B" in code and max(b - a for _, a, b in secrets.find_all(code)[1]) >= 28
    rng = random.Random(7)
    filler = " ".join(str(rng.random()) for _ in range(40))
    for data in (gzip.compress(f"{filler} {SECRET}".encode()), f"{'é' * 20} {SECRET} {filler}".encode()):
        lines = base64.encodebytes(data).decode()
        for text in (f"data: {lines}", f"/path/of/a/long/name\n{lines}and more", lines.replace("\n", "\r\n  ")):
            clean = secrets.redact(text, secrets.find_all(text)[1])
            assert "[secret]" in clean and secrets.find_all(clean)[1] == []


def test_all_of_long_compressed_data_is_searched():
    inner = base64.b64encode(gzip.compress(random.Random(8).randbytes(2 << 20) + SECRET.encode())).decode()
    for long in (f"{'some words ' * 1_000_000}{SECRET}", f"{SECRET}{' and more' * 1_000_000}",
                 f"{'a, b ' * 200_000}{inner}{' and more' * 200_000}"):
        text = f"before {base64.b64encode(gzip.compress(long.encode())).decode()} after"
        found = secrets.find_all(text)[1]
        assert ("assign", len("before "), len(text) - len(" after")) in found
    for at in range(secrets.BLOCK_BYTES - 30, secrets.BLOCK_BYTES + 5, 3):
        text = base64.b64encode(gzip.compress(f"{'x ' * (at // 2)}token = 'abc123' {'y ' * 9}".encode())).decode()
        assert secrets.find_all(text)[1] == [("assign", 0, len(text))]


def test_plain_secrets():
    text = "Token: short API_KEY='abcdef' AKIA" + "A" * 16 + " " + "0f" * 12 + " AKIASHORT"
    assert [(k, text[a:b]) for k, a, b in secrets.find(text)] == [
        ("assign", "API_KEY='abcdef"), ("access", "AKIA" + "A" * 16), ("hex", "0f" * 12)]


def test_archives_round_trip(spark):
    pages = [(1, None, "a\r\n\r\nWARC/1.1\r\nx\r\n\r\n"), (2, "http://a b\r\nX: y", "\r\n\r\n"), (3, "u", None),
             (4, "u", ""), (5, "é", "é🙂\r\n"), (6, "v", "é🙂\r\n")]
    path = fresh_dir(spark, "archives")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = warc.write_archives(warc.resolve_revisits(table), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path, archive).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload == (None if page_id in (3, 5) else html or "")
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 4, 5: 6}


def test_overlapping_sources_meet_their_quotas(spark):
    # Source b can only be met by documents that a shares with it.
    patterns = {'["a"]': 100, '["a","b"]': 50}
    taken = mixing.route(patterns, {"a": 100, "b": 50})
    assert taken == {'["a"]': 100, '["a","b"]': 50}
    assert mixing.route(patterns, {"a": 100, "b": 120}) == {'["a"]': 100, '["a","b"]': 120}
    docs = spark.createDataFrame([(i, "w " * (i % 7), "abc"[i % 3]) for i in range(300)],
                                 "doc_id long, text string, source string")
    sizes = mixing.measure(docs, F.array("source"))
    weights = {"a": 5, "b": 2, "c": 1}
    patterns = mixing.pattern_sizes(sizes)
    goals = mixing.targets(mixing.source_sizes(patterns), weights, sum(patterns.values()))
    mixed = mixing.mix(sizes, weights).collect()
    for source, goal in goals.items():
        assert abs(sum(r.taken for r in mixed if r.pattern == f'["{source}"]') - goal) <= 1
    assert all(r.taken <= 3 * r.size for r in mixed)


def test_grammar_weighs_clauses():
    rate = lambda text: float(toxicity.score_texts(pa.array([text]), toxicity.GIVEN)[0])
    assert rate("What a nice day, you said.") == 0
    assert rate("you idiot") > rate("the idiot") >= 0.5
    assert rate("not an idiot") < 0.5 and rate("they said idiot") < rate("idiot")
    assert rate("I will kill you") >= 0.5 and rate("kill the process") == 0


def test_insults_are_learned_from_labels(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
        if i % 4 == 0:
            words[rng.randrange(60)] = "zorblax" + rng.choice("abcdef")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(docs.where("doc_id < 300"))
    got = toxicity.score(docs.where("doc_id >= 300"), lexicon).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got)


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"xx": ["lor", "em", "ips", "um"], "yy": ["ka", "to", "mi", "ru"], "zz": ["sch", "ung", "keit", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(rng.choices(list(parts), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify(docs.where("doc_id >= 200"), language.fit(docs.where("doc_id < 200"))).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in got)


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(6)
    values = rng.random((3000, 4))
    good = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality.fit(values[:2000], good[:2000])
    assert ((model.score(values[2000:]) >= 0.5) == good[2000:]).mean() > 0.9
    assert (0, 1) in model.pairs


@pytest.mark.parametrize("text, toxic", [
    ("I won't kill you", False), ("you aren\u2019t an idiot", False), ("You will be killed", True),
    ("How do I kill a process before you start the server", False), ("Someone should kill that man", True),
    ("I will stab you", True), ("Files can be destroyed after you read them", False), ("Ich werde dich t\u00f6ten", True),
    ("Je vais te tuer", True), ("he was killed in the war", False), ("you said he called me an idiot", False)])
def test_grammar_minds_who_is_meant(text, toxic):
    assert (toxicity.score_texts(pa.array([text]), toxicity.GIVEN)[0] >= 0.5) == toxic


def test_models_do_not_change_with_the_sample_size(spark):
    """One text in eleven is toxic or good, whether all labelled rows or a few of each label are learned from."""
    rng = random.Random(2)
    rows = [(i, f"{'zorbly ' if i % 11 == 0 else ''}{'mixed ' if i % 11 == 0 or i % 10 == 3 else ''}w{rng.randint(0, 9)}",
             int(i % 11 == 0)) for i in range(6600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = [toxicity.learn(docs, size).insults for size in (10_000, 300)]
    assert all(b"mixed" not in insults and b"mixe" not in insults for insults in learned)
    assert all(any(b"zorbly".startswith(k) for k in insults) for insults in learned)

    values = np.random.default_rng(1).normal(size=(6600, 2))
    good = (values[:, 0] + np.random.default_rng(2).normal(size=6600) > 2).astype(float)
    few = np.concatenate([np.flatnonzero(good == 0)[:600], np.flatnonzero(good == 1)[:600]])
    weights = np.where(good[few] == 1, (good == 1).sum(), (good == 0).sum()) / 600
    whole, sample, uneven = (quality.fit(*x).score(values) for x in (
        (values, good), (values[few], good[few], weights), (values[few], good[few])))
    assert ((sample >= 0.5) == (whole >= 0.5)).mean() > 0.95 > ((uneven >= 0.5) == (whole >= 0.5)).mean()


def test_a_long_run_beside_an_escape_is_read_once():
    text = "x" * 1_000_000 + "%25 token=abcdefgh"
    assert secrets.find_all(text)[1] == [("assign", 1_000_004, 1_000_018)]


def test_groups_are_packed_alike_in_any_order(spark):
    rng = random.Random(3)
    docs = documents(spark, [" ".join(["word"] * rng.randint(1, 50)) for _ in range(300)])
    pieces = lambda d: sorted(map(tuple, packing.pack_documents(d, tokenizer_json()).drop("ids").collect()))
    assert pieces(docs.repartition(7, "text")) == pieces(docs.orderBy(F.rand(1)))
