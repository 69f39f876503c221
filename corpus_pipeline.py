"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before it kept, and its result is written
before the next one starts, so a failed run repeats one stage only. All stages
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatplan.llm import mixing, near_dedup, packing, secrets, toxicity
from seatplan.llm.queries import tokenizer_json, toxicity_lexicon
from seatplan.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Toxic documents go. Insults are learned from the labels beside the documents."""
    return toxicity.without_toxic(docs, toxicity_lexicon(spark, sf_dir, docs))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, ``_row``, as a ``doc_id`` may be repeated or missing."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, ``_row``: its ``doc_id`` where no other row has that.

    So the result does not hang on how rows are spread over files. Rows whose
    ``doc_id`` is repeated or missing get numbers above all others.
    """
    again = stored(docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows"))
                   .where("_rows > 1 OR _id IS NULL").select("_id", F.lit(True).alias("_again")), "repeated-ids")
    fresh = F.lit(1 << 62) + F.monotonically_increasing_id()
    rows = docs.join(again, docs["doc_id"].eqNullSafe(again["_id"]), "left")
    return stored(rows.withColumn("_row", F.when(F.col("_again"), fresh).otherwise(F.col("doc_id").cast("long")))
                  .select(*docs.columns, "_row"), "keyed-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays, once."""
    rows = keyed(docs)
    groups = near_dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = stored(groups.select(F.col("doc_id").alias("_row"), "component_id")
                     .join(rows.select("_row", "doc_id"), "_row"), "near-duplicate-groups")
    stay = (members.groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first"))
            .select("first._row"))
    gone = members.join(stay, "_row", "left_anti").select("_row")
    return rows.join(gone, "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are masked in the texts, and lengths follow."""
    return secrets.redacted(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are left out or repeated as whole rows, so that sources reach their weights."""
    rows = numbered(docs)
    sizes = mixing.measure(rows, F.array("source"), "_row")
    weights = mixing.cycled_weights(mixing.source_sizes(mixing.pattern_sizes(sizes)))
    copies = (mixing.mix(sizes, weights).where("taken > 0")
              .select("_row", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
              .where("copies > 0"))
    return (rows.join(copies, "_row")
            .select(*(rows[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), copies["copies"])).alias("_copy"))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces that fill sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
