"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (shares as they are), then normalised. The exponent
is found by repeated section, to meet a target entropy of the weights or a
limit on how often a source may repeat. The weights are realised as a token
budget for each source: whole passes over its documents, and for the rest a
permutation of its blocks of documents, of which the last one is cut.

Only sums by source and block are ever ordered, never a source's documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eduweave.llm.columns import packed, unpacked
from eduweave.session import stored

BYTES_PER_TOKEN = 4
BLOCK_DOCUMENTS = 10_000
MAX_REPEATS = 1.5
SECTIONS = 8
ROUNDS = 7


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text at four bytes each; a null text has none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN)


def temperature(shares: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                budget: float | None = None) -> tuple[float, float, float]:
    """(exponent, norm, budget) for a table with the ``share`` of each source.

    With ``entropy`` (in nats) the exponent is the largest whose weights reach
    it, or 0 if none does. With ``max_repeats`` it is the smallest for which no
    source is seen more often, or 1. ``budget`` is in units of all tokens; None
    means as much as lets every source be seen whole at least once.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either a target entropy or a limit on repeats")
    low, high, p = 0.0, 1.0, F.col("share")
    for _ in range(ROUNDS):
        points = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        sums = shares.agg(*(measure for t in points for measure in (
            F.sum(p ** t), F.sum(p ** t * F.log(p)), F.max(p ** (t - 1)), F.max(p ** (1 - t))))).first()
        found = []
        for i, t in enumerate(points):
            norm, logs, most, least = sums[4 * i:4 * i + 4]
            size = budget or norm * least
            if entropy is not None:
                found.append((t, norm, size, math.log(norm) - t * logs / norm >= entropy))
            else:
                found.append((t, norm, size, most * size / norm <= max_repeats * (1 + 1e-9)))
        good = [i for i, x in enumerate(found) if x[3]]
        at = (max(good) if good else 0) if entropy is not None else (min(good) if good else SECTIONS)
        if entropy is not None:
            low, high = points[at], points[min(at + 1, SECTIONS)]
        else:
            low, high = points[max(at - 1, 0)], points[at]
    return found[at][:3]


def mixed(spark: SparkSession, docs: DataFrame, source: str = "source", text: str = "text",
          tokens: Column | None = None, keep: list[str] | None = None, entropy: float | None = None,
          max_repeats: float | None = MAX_REPEATS, budget_tokens: float | None = None, seed: int = 0) -> DataFrame:
    """The documents as often as the mix asks for, with ``epoch`` and ``place``.

    ``epoch`` counts a document's repeats from 1, and ``place`` is the mix's
    order within an epoch. Without ``budget_tokens`` no document is lost: the
    source seen least is seen once. With it, documents of a source past its
    budget are left out. A null source counts as the empty one. Documents
    without tokens go with their source's whole passes. ``tokens`` replaces the
    estimate of four bytes a token. ``keep`` names the columns to return.
    """
    size = tokens if tokens is not None else estimated_tokens(F.col(text))
    df = packed(docs, None, source=F.coalesce(F.col(source).cast("string"), F.lit("")), tokens=size)
    blocks = max(1, round(docs.count() / BLOCK_DOCUMENTS))
    df = df.withColumn("rank", F.xxhash64(F.lit(seed), "row"))
    df = df.withColumn("block", F.pmod(F.xxhash64("rank"), F.lit(blocks)))
    if keep:
        df = df.withColumn("row", F.struct(*(F.col("row")[name].alias(name) for name in keep)))

    sums = stored(spark, df.groupBy("source", "block").agg(F.sum("tokens").alias("size")), "blocks")
    sources = sums.groupBy("source").agg(F.sum("size").alias("total"))
    everything = sources.agg(F.sum("total")).first()[0]
    if not everything:
        return unpacked(df.withColumns({"epoch": F.lit(1), "place": F.col("rank")}), "epoch", "place")
    shares = sources.where("total > 0").withColumn("share", F.col("total") / everything)
    budget = budget_tokens / everything if budget_tokens else None
    power, norm, budget = temperature(shares, entropy, None if entropy else max_repeats, budget)

    # Whole passes of each source, then room for more tokens, filled block by block.
    passes = F.col("share") ** power / norm * budget / F.col("share") + 1e-9
    shares = shares.select("source", F.floor(passes).cast("int").alias("passes"),
                           ((passes - F.floor(passes)) * F.col("total")).alias("room"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    plan = sums.join(shares, "source", "left").withColumn("room", F.col("room") - F.sum("size").over(order) + F.col("size"))
    cut = plan.where("room > 0 AND room < size").select("source", "block", "room")
    running = Window.partitionBy("source", "block").orderBy("rank")
    last = df.select("source", "block", "rank", "tokens").join(cut, ["source", "block"])
    last = last.withColumn("filled", F.sum("tokens").over(running)).where("filled <= room")
    last = last.groupBy("source", "block").agg(F.max("rank").alias("last"))
    plan = stored(spark, plan.join(last, ["source", "block"], "left").select(
        "source", "block", F.coalesce("passes", F.lit(1)).alias("passes"),
        F.coalesce(F.col("room") >= F.greatest("size", F.lit(1)), F.lit(False)).alias("whole"), "last"), "mix")

    df = df.join(plan, ["source", "block"])
    more = F.col("whole") | F.coalesce(F.col("rank") <= F.col("last"), F.lit(False))
    df = df.withColumn("times", F.col("passes") + more.cast("int")).where("times > 0")
    df = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return unpacked(df.withColumn("place", F.xxhash64(F.lit(seed), "epoch", "source", "block", "rank")),
                    "epoch", "place")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often, and where, each document occurs in the mix of all sources."""
    return mixed(spark, spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id", "source"])
