"""Near-duplicates by SimHash, with pivot tables to discard pairs.

Texts are fingerprinted in one pass. Cut into five blocks of bits, two distinct
fingerprints that differ in at most two bits agree on at least three blocks, so only
fingerprints that share three blocks are compared. These hold about 38 bits, so few
meet that are not alike, also among billions. For each the Hamming distances to a set of
reference fingerprints (pivots) are known; by the triangle inequality a pair whose
distances to any pivot differ by more than the limit cannot be a link. The rest are
verified bit by bit. Links join into groups.

Three blocks shared by very many fingerprints would give a square of pairs. There,
fingerprints are joined over midpoints instead: two lie within two bits exactly
when some value lies within one bit of both.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.ordering import join_per_key
from linkrank.operators.algorithms import components_of_keys
from linkrank.sources.files import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
# First bit and width of each block.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
PIVOTS = 16
# Fingerprints sharing three blocks beyond which midpoints take over.
PAIRED_BUCKET = 200
# Shingles hashed at a time, which bounds memory on very long texts.
CHUNK = 1 << 16


def text_simhash(text: str | None) -> int:
    """Unsigned 64-bit SimHash over shingles of three words, repeats included. ASCII
    letters are lower-cased; white space is the six ASCII characters. A text of fewer
    words is one shingle; a null or blank text has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        stop = min(start + CHUNK, n)
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(b" ".join(words[i : i + SHINGLE_WORDS]), HASH_SEED)
                for i in range(start, stop)
            ],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([text_simhash(t.as_py()) for t in batch.column(1)], dtype=np.uint64)
        yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["id", "bits"])


def simhashes(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``<key>, bits``: the fingerprint of every text as a signed long."""
    hashed = docs.select(F.col(key).cast("long"), "text").mapInArrow(_hash_batches, "id long, bits long")
    return hashed.withColumnRenamed("id", key)


def _pivot_distances(bits: Column) -> list[Column]:
    draw = random.Random(HASH_SEED)
    pivots = [draw.getrandbits(64) - (1 << 63) for _ in range(PIVOTS)]
    return [F.bit_count(bits.bitwiseXOR(F.lit(p))).cast("byte") for p in pivots]


def _shared_parts(bits: Column) -> Column:
    """The fingerprint with all but three of its blocks blanked, for every choice of three."""
    masks = [((1 << width) - 1) << at for at, width in BLOCKS]
    chosen = [sum(three) for three in itertools.combinations(masks, len(BLOCKS) - MAX_BITS)]
    return F.array(*[bits.bitwiseAND(F.lit(m - (1 << 64) * (m >> 63))) for m in chosen])


def links(prints: DataFrame, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """``src, dst``: links between distinct fingerprints (``bits``) of at most two
    differing bits. Every such pair is joined by a link or by a chain of links."""
    banded = prints.select(
        "bits",
        F.array(*_pivot_distances(F.col("bits"))).alias("far"),
        F.posexplode(_shared_parts(F.col("bits"))).alias("band", "value"),
    )
    crowded = (
        banded.groupBy("band", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > paired_bucket)
        .select(F.col("band").alias("_band"), F.col("value").alias("_value"))
        .checkpoint()
    )
    same = (F.col("band") == F.col("_band")) & (F.col("value") == F.col("_value"))
    few = join_per_key(banded, crowded, same, "left_anti")
    many = join_per_key(banded, crowded, same, "left_semi").select("bits").distinct()

    a, b = few.alias("a"), few.alias("b")
    furthest = F.greatest(*[F.abs(F.col("a.far")[i] - F.col("b.far")[i]) for i in range(PIVOTS)])
    paired = (
        a.join(
            b,
            (F.col("a.band") == F.col("b.band"))
            & (F.col("a.value") == F.col("b.value"))
            & (F.col("a.bits") < F.col("b.bits"))
            & (furthest <= MAX_BITS),
        )
        .where(F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MAX_BITS)
        .select(F.col("a.bits").alias("src"), F.col("b.bits").alias("dst"))
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64) * (i == 63)) for i in range(64)])
    near = many.select("bits", F.explode(flips).alias("_flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("_flip")).alias("middle")
    )
    # At most 65 fingerprints share a midpoint.
    chained = near.select(
        F.min("bits").over(Window.partitionBy("middle")).alias("src"), F.col("bits").alias("dst")
    ).where("src < dst")
    return paired.unionByName(chained).distinct()


def fingerprint_groups(hashed: DataFrame) -> DataFrame:
    """``bits, component``: each distinct fingerprint and the smallest one its links reach."""
    prints = hashed.select("bits").distinct().checkpoint()
    components = components_of_keys(links(prints).checkpoint()).withColumnRenamed("page", "bits")
    return prints.join(components, "bits", "left").select("bits", F.coalesce("component", "bits").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits. ``component_id`` is the smallest ``doc_id`` that
    chains of links reach, the row itself included; it is null only if no document
    of the group has an id. Texts without words share fingerprint 0.
    """
    hashed = simhashes(docs).checkpoint()
    groups = fingerprint_groups(hashed).checkpoint()
    first = hashed.groupBy("bits").agg(F.min("doc_id").alias("first"))
    smallest = groups.join(first, "bits").groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("bits", "component_id")
    return hashed.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`near_duplicates` over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without near-duplicates: exactly one row of each group stays, that of the
    smallest ``doc_id``. A row without an id stays only if its whole group has none. Texts
    without words are one group. Rows are told apart by number, so ids may repeat."""
    # Stored, so that a row keeps its number.
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    hashed = simhashes(rows, "_row").checkpoint()
    ids = rows.select("_row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row").alias("_place"))
    first = hashed.join(ids, "_row").groupBy("bits").agg(F.min("_place").alias("_place"))
    kept = fingerprint_groups(hashed).join(first, "bits").groupBy("component").agg(F.min("_place").alias("_place"))
    return rows.join(kept.select("_place._row"), "_row", "left_semi").select(*docs.columns)
