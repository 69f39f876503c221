"""Text operators over the stored tables, as functions of ``(spark, tables_dir)``.

Each reads its whole table, runs one operator of this package with production
settings and returns one row per document, page or piece.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from seatplan.llm import (language, mixing, near_dedup, packing, quality, repetition, secrets, toxicity, url_filter,
                          vector_codes, warc, whitening)
from seatplan.llm.samples import balanced_sample, fold
from seatplan.llm.tables import stored
from seatplan.session import fresh_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's content; tasks get it from the driver and need no file of their own."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources, weighted 5, 2, 1 in turn."""
    sizes = mixing.measure(_documents(spark, tables_dir), F.array("source"))
    patterns = mixing.pattern_sizes(sizes)
    sources = mixing.source_sizes(patterns)
    weights = mixing.cycled_weights(sources)
    goals = mixing.targets(sources, weights, sum(sources.values()))
    figures = spark.createDataFrame(
        [(pattern, size, goals[json.loads(pattern)[0]]) for pattern, size in patterns.items()],
        "pattern string, source_size long, target double")
    return (mixing.mix(sizes, weights)
            .join(F.broadcast(figures), "pattern")  # one row per source, as many as the mix allows
            .select("doc_id", "size", "source_size", "target", "taken"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(_documents(spark, tables_dir), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    return repetition.apply_rules(_documents(spark, tables_dir))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: plain ones by kind, and all with those found in decoded layers."""
    found = secrets.scan(_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(secrets.spans_text(F.col("plain_spans")), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and list the records read back."""
    path = fresh_dir(spark, "archives")
    archive = warc.write_archives(warc.resolve_revisits(spark.read.parquet(f"{tables_dir}/pages.parquet")), path)
    return warc.read_archives(spark, path, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles or more."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir), percent=85)


def _labelled(spark: SparkSession, tables_dir: str, docs: DataFrame, label: str) -> DataFrame:
    """``docs`` that have the label, with it."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(F.col(label).isNotNull())
    return docs.join(labels.select("doc_id", label), "doc_id")


def toxicity_lexicon(spark: SparkSession, tables_dir: str, docs: DataFrame) -> toxicity.Lexicon:
    """Insults learned from the labelled documents outside the held-out fifth."""
    known = docs.where(fold(F.col("doc_id"), 5) != 0).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    sample = balanced_sample(labels.select("doc_id", "toxic"), "toxic", toxicity.SAMPLE_TEXTS)
    # The sample's size is bounded, so the texts need no shuffle to meet it.
    return toxicity.learn_from_sample(known.join(F.broadcast(sample), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out to judge it by."""
    docs = _documents(spark, tables_dir)
    scores = toxicity.score(docs, toxicity_lexicon(spark, tables_dir, docs))
    return scores.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a third is held out from learning."""
    docs, held_out = _documents(spark, tables_dir), fold(F.col("doc_id"), 3) == 1
    model = language.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; a third of the labels is held out to judge it by."""
    held_out = fold(F.col("doc_id"), 3) == 1
    rows = stored(quality.measured(_documents(spark, tables_dir)), "document-features")
    sample = balanced_sample(_labelled(spark, tables_dir, rows.where(~held_out), "quality"), "quality",
                             quality.SAMPLE_TEXTS // 2).toArrow()
    values = np.column_stack([sample[f].to_numpy() for f in quality.FEATURES])
    scores = quality.score(rows, quality.fit(
        values, sample["quality"].to_numpy().astype(float), sample["sample_weight"].to_numpy()))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors and those of all vectors of the same label."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    books = vector_codes.fit_codebooks(rows)
    coded = stored(vector_codes.encode(rows, books, keep=("vec_id", "label")), "vector-codes")
    errors = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return (coded.join(errors, coded["label"].eqNullSafe(errors["label"]))
            .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256")))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components, one row for each."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", whitening.on_grid(F.col("embedding"), 64, 1_000_000).alias("vector"))
    model = whitening.fit(rows)
    model = model and whitening.leading(model, 32)
    white = stored(whitening.whiten(rows, model), "whitened-vectors")
    shares = [] if model is None else (model.variances / model.total).tolist()
    return white.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(white, model)).alias("identity_error"))


ADDRESS_RULES = [  # host, path, verdict
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address rules allow or block each page."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return url_filter.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
