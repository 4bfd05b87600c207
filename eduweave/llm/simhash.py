"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has 64 bits, each set if it is set in over half of its
shingles' hashes. Two fingerprints within ``max_bits`` (3) differing bits link
their documents, and linked documents form groups.

Links are found among distinct fingerprints only. The 64 bits are cut into
parts; two fingerprints within the limit agree on all but as many parts, so
candidates are those that share the bits of some choice of parts. A bucket of
candidates that is too full is cut again by the same rule on its remaining
bits, until so few bits are left that no bucket can be large. Every candidate
carries its distances to a table of pivot fingerprints. A pair whose distances
to one pivot differ by more than the limit can't be close and is discarded;
the others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.llm.columns import packed, unpacked
from eduweave.llm.components import components
from eduweave.session import stored

SHINGLE = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 16
FULL_BUCKET = 64
ALL_BITS = (1 << 64) - 1


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text; 0 for a null text or one without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, HASH_SEED)]
    else:
        ends = np.cumsum([len(word) + 1 for word in words])
        starts = np.concatenate([[0], ends[:-shingle]]).tolist()
        stops = (ends[shingle - 1:] - 1).tolist()
        hashes = [digest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops, strict=True)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at:at + (1 << 16)], dtype=">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as a long with the same 64 bits."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((simhash(text, shingle) for text in texts), np.uint64, len(texts))
            yield pd.Series(prints.view(np.int64))

    return hashed(text)


def bit_masks(agreed: int, max_bits: int) -> list[int]:
    """Wider masks of agreement: any two values that share the ``agreed`` bits
    and differ in at most ``max_bits`` others share the bits of some mask."""
    free = [bit for bit in range(64) if not agreed >> bit & 1]
    parts = [sum(1 << int(bit) for bit in part) for part in np.array_split(free, min(max(2 * max_bits, 1), len(free)))]
    return [agreed | sum(chosen) for chosen in combinations(parts, len(parts) - max_bits)]


def signed(bits: int) -> int:
    """The 64 bits of an unsigned number as a signed one."""
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS,
                full_bucket: int = FULL_BUCKET) -> DataFrame:
    """Pairs (a, b) of the distinct longs ``fingerprint`` that differ in few bits.

    Pairs within a group of near copies are listed only where they share a
    small bucket; members of a very full bucket are linked through narrower
    ones, down to at most 8 free bits, so no link is lost.
    """
    level = {0}
    left = prints.select("fingerprint", F.lit(0).cast("long").alias("agreed"))
    found = None
    while True:
        wider = {mask: bit_masks(mask, max_bits) for mask in level}
        level = {mask for masks in wider.values() for mask in masks}
        last = max(64 - bin(mask).count("1") for mask in level) <= 8
        # From an Arrow table, since executors start Python processes to read a list.
        steps = spark.createDataFrame(pa.table({
            "agreed": [signed(mask) for mask in wider], "masks": [[signed(m) for m in masks] for masks in wider.values()]}))
        keyed = left.join(F.broadcast(steps), "agreed").select("fingerprint", F.explode("masks").alias("agreed"))
        keyed = keyed.distinct().withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("agreed")))
        sizes = keyed.groupBy("agreed", "bits").agg(F.count("*").alias("n")).where("n > 1")
        keyed = stored(spark, keyed.join(sizes, ["agreed", "bits"]), "buckets")
        small = keyed if last else keyed.where(F.col("n") <= full_bucket)
        pairs = _verified(small, max_bits)
        found = pairs if found is None else found.unionByName(pairs)
        left = keyed.where(F.col("n") > full_bucket).select("fingerprint", "agreed")
        if last or left.isEmpty():
            return found.distinct()
        level = {row["agreed"] & ALL_BITS for row in left.select("agreed").distinct().collect()}


def _verified(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Pairs that share a bucket, pass the pivot tables and are close."""
    pivots = [signed(xxhash.xxh64_intdigest(str(i), HASH_SEED)) for i in range(PIVOTS)]
    table = F.array(*(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte") for p in pivots))
    rows = keyed.select("agreed", "bits", "fingerprint", table.alias("distances"))
    a, b = rows.alias("a"), rows.alias("b")
    apart = [F.abs(F.col("a.distances")[i] - F.col("b.distances")[i]) <= max_bits for i in range(PIVOTS)]
    same = (F.col("a.agreed") == F.col("b.agreed")) & (F.col("a.bits") == F.col("b.bits"))
    pairs = a.join(b, same & (F.col("a.fingerprint") < F.col("b.fingerprint")))
    for survives in apart:
        pairs = pairs.where(survives)
    pairs = pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def grouped(spark: SparkSession, docs: DataFrame, text: str, key: str, keep: list[str] | None,
            shingle: int, max_bits: int) -> DataFrame:
    """Packed documents with ``fingerprint``, ``key``, their ``component`` and its smallest key."""
    marked = packed(docs, keep, fingerprint=fingerprint(F.col(text), shingle), key=F.col(key))
    marked = stored(spark, marked, "fingerprints")
    prints = stored(spark, marked.groupBy("fingerprint").agg(F.min("key").alias("least")), "prints")
    groups = components(spark, close_pairs(spark, prints, max_bits))
    groups = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(groups.drop("least").join(names, "component"), "fingerprint")


def near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id",
                    keep: list[str] | None = None, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest ``key`` in the document's group, itself
    included; it is null only if the whole group has null keys. Null texts and
    texts without words have fingerprint 0 and link like any other. Repeated
    rows stay. ``keep`` names the columns to return (default: all); those that
    bear a result's name are replaced. The fingerprints are stored once.
    """
    return unpacked(grouped(spark, docs, text, key, keep, shingle, max_bits), "fingerprint", "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id",
                      shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest key.

    Of rows that repeat that key one stays, and of a group whose keys are all null.
    """
    df = grouped(spark, docs, text, key, None, shingle, max_bits)
    return df.where(F.col("key").eqNullSafe(F.col("component_id"))).dropDuplicates(["component"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    df = near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    return df.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
