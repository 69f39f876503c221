"""Allow and block rules for web addresses, looked up in a cascade of Bloom filters.

A rule names a host and the beginning of a path. It fits that host and all its
subdomains where the path begins so; of several fitting rules the longest
decides, at equal length the one with the longer host. A key that both lists
hold is blocked.

A Bloom filter never misses a listed key but takes some others for listed. So
a second filter holds just those others, a third the listed keys that the second
takes for others, and so on until a filter makes no mistake on any key that
occurs in the corpus. The whole cascade then tells exactly which keys are
listed, and the addresses meet no join, however long the list is. Its size
follows the list's length and only the logarithm of the corpus.

Everything is SQL functions. An address that is null or has no ``://`` has an
empty host and path, which no rule fits. Rules without a host fit nothing.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from seatplan.llm.tables import stored

MOST_BITS = 1 << 31
MISTAKEN = 1 / 64  # of all other keys, by each filter; the first one is stricter in a large corpus
BUCKET = 4096  # bytes of one bitmap that SQL builds


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of an address."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


@dataclass
class Bloom:
    """Bits of a Bloom filter; ``seed`` gives each filter hashes of its own."""

    bits: bytes
    size: int
    hashes: int
    seed: int

    def places(self, key: Column) -> Column:
        """The bits that stand for a key, from 0."""
        both = F.xxhash64(key, F.lit(self.seed))
        first, step = both.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(both, 32)
        return F.transform(F.array(*[F.lit(i) for i in range(self.hashes)]), lambda i: (first + i * step) % self.size)

    def passes(self, key: Column) -> Column:
        byte = lambda place: F.conv(F.hex(F.substring(F.lit(self.bits), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.forall(self.places(key), lambda place: F.getbit(byte(place).cast("int"), (place % 8).cast("int")) == 1)


def bloom(keys: DataFrame, count: int, rate: float, seed: int) -> Bloom:
    """A filter of ``count`` keys that takes about ``rate`` of all others for listed."""
    hashes = max(1, math.ceil(-math.log2(rate)))
    size = 8 * math.ceil(count * hashes / math.log(2) / 8)
    if size > MOST_BITS:
        raise ValueError(f"{count} keys need a filter of {size} bits; {MOST_BITS} are the most that tasks can hold")
    empty = Bloom(b"", size, hashes, seed)
    spark = keys.sparkSession
    buckets = (keys.select(F.explode(empty.places(F.col("key"))).alias("place")).select((F.col("place") + 1).alias("place"))
               .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    all_buckets = spark.range(1, 2 + (size - 1) // (8 * BUCKET)).select(
        F.col("id").alias("bucket"), F.lit(bytes(BUCKET)).alias("bits"))
    whole = buckets.unionByName(all_buckets).groupBy("bucket").agg(F.max("bits").alias("bits"))
    parts = F.array_sort(F.collect_list(F.struct("bucket", "bits")))  # as many as the filter's size allows
    bits = b"".join(bytes(p.bits) for p in whole.agg(parts.alias("parts")).first().parts)
    return Bloom(bits[:size // 8], size, hashes, seed)


def cascade(listed: DataFrame, corpus: DataFrame) -> list[Bloom]:
    """Filters that together know exactly which ``key`` of ``corpus`` is in ``listed``.

    ``corpus`` may repeat keys. It is read twice: to estimate its number of
    keys, and to find those that the first filter takes for listed.
    """
    inside = stored(listed.select("key").distinct(), "listed-keys")
    count = inside.count()
    if not count:
        return []
    others = max(1, corpus.agg(F.approx_count_distinct("key")).first()[0])
    filters = [bloom(inside, count, min(MISTAKEN, count / others), 0)]
    outside = stored(corpus.select("key").where(filters[0].passes(F.col("key"))).distinct()
                     .join(inside, "key", "left_anti"), "mistaken-keys")
    while count := outside.count():
        filters.append(bloom(outside, count, MISTAKEN, len(filters)))
        inside, outside = outside, stored(inside.where(filters[-1].passes(F.col("key"))), "mistaken-keys")
    return filters


def listed_in(filters: list[Bloom], key: Column) -> Column:
    """Whether a key of the corpus is listed: the first filter that it fails to pass decides."""
    answer = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        answer = F.when(filters[level].passes(key), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has the columns host, path and verdict, 'allow' or 'block'. Where
    none fits, ``rule`` is null and the verdict ``otherwise``.
    """
    rules = stored(rules.where("host != '' AND verdict IS NOT NULL").select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("key"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.char_length(F.coalesce("path", F.lit(""))).alias("length")), "address-rules")
    # How many labels of a host and characters of a path rules have; few pairs, however many rules.
    shapes = [tuple(r) for r in rules.select("labels", "length").distinct().collect()]
    host, path = split_url(url)
    pages = pages.withColumns({"host": host, "path": path})
    key = lambda labels, length: F.struct(
        F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(length))).alias("key"),
        F.char_length(F.substring_index("host", ".", -labels)).alias("host_length"))
    keys = F.array(*[key(*shape) for shape in shapes]) if shapes else F.array().cast("array<struct<key:string,host_length:int>>")

    known = cascade(rules, pages.select(F.explode(keys).alias("k")).select("k.key"))
    blocked = cascade(rules.where("verdict = 'block'"), rules)
    fitting = F.filter(keys, lambda k: listed_in(known, k["key"]))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(
        F.char_length(k["key"]).alias("length"), k["host_length"].alias("host_length"), k["key"].alias("key"))))
    return (pages.withColumn("rule", longest["key"])
            .withColumn("verdict", F.when(F.col("rule").isNull(), otherwise)
                        .when(listed_in(blocked, F.col("rule")), "block").otherwise("allow")))
