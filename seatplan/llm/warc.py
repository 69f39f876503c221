"""Web pages as WARC archives that store equal payloads once.

Of several pages with the same payload the one with the largest id becomes a
``response`` record; the others become ``revisit`` records that name it and
carry headers only. The choice needs each page's digest alone, so that is all
that is shuffled to make it.

Archives are gzip-compressed files of plain WARC 1.1 records, written and read
by Spark's text source, so they may lie in any store that Spark reaches. All
records of one writing carry the same fresh ``WARC-Warcinfo-ID`` right after
the version line. No payload can hold it, so it tells where records begin.

A null payload counts as empty, and a null address is left out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seatplan.llm.tables import stored

END = "\r\n\r\n"
VERSION = "WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{}>\r\n"
RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32: 8 digits for every 10 hexadecimal ones."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its ``bytes`` and ``digest``, and the page it ``refers_to``.

    ``refers_to`` is null for responses. Payloads of fewer than ``min_bytes``
    bytes are never revisits. The originals of repeated payloads are stored
    first, which lets Spark see their size and split a digest that very many
    pages share.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload"),
                           F.octet_length(payload).cast("long").alias("bytes"),
                           payload_digest(payload).alias("digest"))
    originals = stored(
        records.where(F.col("bytes") >= min_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "original"), "original-pages")
    return (records.join(originals, "digest", "left")
            .withColumn("refers_to", F.when(F.col("original") != F.col("page_id"), F.col("original")))
            .drop("original"))


def _fields(*pairs: tuple[str, Column | str]) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value,
                                      F.lit("\r\n")) for name, value in pairs))


def write_archives(records: DataFrame, path: str) -> str:
    """Write resolved records; returns the archives' id, which ``read_archives`` asks for."""
    archive = str(uuid.uuid4())
    revisit = F.col("refers_to").isNotNull()
    name = lambda page: F.concat(F.lit(f"<{RECORD_ID}"), page.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _fields(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes").cast("string"))), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    header = _fields(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                    "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", name(F.col("refers_to"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(block).cast("string")))
    (records.select(F.concat(F.lit(VERSION.format(archive)), header, F.lit("\r\n"), block).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))
    return archive


def read_archives(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """Records of archives: ids, type, address, digest, payload and its full length.

    ``payload`` is null for revisits; ``payload_bytes`` is the length of the
    payload that was seen, also for these.
    """
    start = VERSION.format(archive)
    text = spark.read.option("lineSep", END + start).text(path)
    field = lambda part, name: F.nullif(F.regexp_extract(part, rf"(?:^|\n){name}: ([^\r]*)", 1), F.lit(""))
    page = lambda value: F.regexp_extract(value, rf"{RECORD_ID}(-?\d+)", 1)
    at = F.locate(END, F.col("value"))
    rest = F.col("value").substr(at + 4, F.length("value"))
    parts = text.select(F.col("value").substr(F.lit(1), at).alias("warc"), rest.alias("block"))
    split = F.locate(END, F.col("block"))
    parts = parts.select("warc", F.col("block").substr(F.lit(1), split).alias("http"),
                         F.col("block").substr(split + 4, F.length("block")).alias("payload"))
    size = field(F.col("http"), "Content-Length").cast("long")
    kind = field(F.col("warc"), "WARC-Type")
    # The last record of a file still has the blank lines that end it.
    whole = F.when(F.octet_length("payload") > size, F.col("payload").substr(
        F.lit(1), F.length("payload") - 4)).otherwise(F.col("payload"))
    return parts.select(
        page(field(F.col("warc"), "WARC-Record-ID")).cast("long").alias("page_id"),
        kind.alias("record_type"),
        field(F.col("warc"), "WARC-Target-URI").alias("url"),
        F.regexp_replace(field(F.col("warc"), "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        page(field(F.col("warc"), "WARC-Refers-To")).try_cast("long").alias("refers_to"),
        size.alias("payload_bytes"),
        F.when(kind == "response", whole).alias("payload"))
