"""Every text operator on odd rows: nulls, empty, very long and repeated texts, clashing columns, no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seatplan.llm import (fingerprints, language, mixing, near_dedup, packing, quality, repetition, secrets,
                          toxicity)
from seatplan.llm.queries import tokenizer_json

TEXTS = [None, "", " \n\t ", "word", "a b c d e f g h", "a b c d e f g h", "é ñ 日本語 🙂", "x" * 20_000,
         "very long text " * 5_000, "1234 5678", "\x00 odd \x1f bytes"]
CLASHES = ("id", "key", "size", "part", "score", "component", "pattern", "taken", "slot", "copies", "place", "words")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", len(text or ""), i % 2)
            for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxic int")
    return docs.withColumns({name: F.lit("clash") for name in CLASHES})


def _quality(docs):
    rows = quality.measured(docs)
    sample = rows.toPandas()
    model = quality.fit(sample[list(quality.FEATURES)].to_numpy(), (sample["doc_id"] % 2).to_numpy())
    return quality.score(rows, model)


OPERATORS = {
    "mixing": lambda d: mixing.mix(sizes := mixing.measure(d, F.array("source")),
                                   mixing.cycled_weights(mixing.source_sizes(mixing.pattern_sizes(sizes)))),
    "toxicity": lambda d: toxicity.score(d, toxicity.learn(d)),
    "without_toxic": lambda d: toxicity.without_toxic(d),
    "language": lambda d: language.identify(d, language.fit(d)),
    "quality": _quality,
    "packing": lambda d: packing.pack_documents(d, tokenizer_json()).select("doc_id").distinct(),
    "fingerprints": lambda d: fingerprints.fingerprint(d),
    "repetition": lambda d: repetition.apply_rules(d),
    "secrets": lambda d: secrets.scan(d),
    "redacted": lambda d: secrets.redacted(d),
    "near_duplicates": lambda d: near_dedup.near_duplicates(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(odd, name):
    got = sorted(r.doc_id for r in OPERATORS[name](odd).select("doc_id").collect())
    assert got == list(range(len(TEXTS)))


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows(odd, name):
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_defined_results(odd):
    langs = {r.doc_id: r.lang_pred for r in OPERATORS["language"](odd).collect()}
    assert [langs[i] for i in (0, 1, 2, 9)] == ["und"] * 4
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in OPERATORS["near_duplicates"](odd).collect()}
    assert groups[0] == (0, 0) and groups[1] == (0, 1) and groups[3] == (1, 3)
    assert groups[4] == groups[5] == (4, 4)
    scores = {r.doc_id: r.score for r in toxicity.score(odd).collect()}
    assert set(scores.values()) == {0.0}


def test_pipeline_with_repeated_and_missing_ids(spark):
    import corpus_pipeline

    text = lambda name: " ".join(f"{name}{i}" for i in range(20))
    rows = [(1, text("a"))] * 3 + [(1, text("b")), (None, text("c")), (None, text("d")), (None, text("a")), (2, text("b"))]
    docs = spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string")
    found = lambda df: sorted(((r.doc_id, r.text[0]) for r in df.collect()), key=str)
    assert found(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == [
        (1, "a"), (1, "b"), (None, "c"), (None, "d")]
    assert found(corpus_pipeline.mix_sources(spark, docs, "")) == found(docs)


def test_pipeline_keeps_the_columns(spark, tmp_path):
    import corpus_pipeline

    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, f"{root}/sf0.001")
        made.write.parquet(path := str(tmp_path / name))
        if name != "packing":
            assert made.columns == docs.columns
        docs = spark.read.parquet(path)
        assert 0 < docs.count() <= 3 * before
    room = docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).select("n").distinct()
    assert all(n & (n - 1) == 0 and n <= 1024 for (n,) in room.collect())
