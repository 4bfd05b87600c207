"""Quality rules for documents and for the hosts that they come from.

Every document is measured and judged by base rules. The failures are then
summed by host, and each host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to the hosts themselves, so that a host with few
documents is not condemned by one bad page. Documents of a host whose shrunk
rate is too high are rejected with it.

Everything is a DataFrame expression. Texts are measured inside their own row,
so no word or line is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.llm.columns import packed, unpacked, words_of
from eduweave.session import stored

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.5


def with_measures(docs: DataFrame, text: str = "text", host: str = "source",
                  keep: list[str] | None = None) -> DataFrame:
    """Pack each document and measure its whole text.

    Returns ``row`` (the document's columns ``keep``, or all), ``host``, the measures and ``base_failed``.
    A null text has no words and all measures 0, and so fails.
    """
    df = packed(docs, keep, host=F.col(host).cast("string"), text=F.coalesce(F.col(text), F.lit("")))
    df = df.withColumns({
        "words": words_of(F.col("text")),
        "lines": F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != ""),
    })
    word = F.col("words")
    grams = F.transform(F.sequence(F.lit(0), F.size(word) - WINDOW),
                        lambda i: F.xxhash64(*(word[i + k] for k in range(WINDOW))))
    df = df.select(
        "row", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(word) >= WINDOW, grams).alias("grams"),
    )
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    df = df.withColumn("grams", F.when(repeats, F.sort_array(
        F.transform("grams", lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))))
    gram = F.col("grams")
    twice = F.filter("grams", lambda x, i: F.coalesce(F.get(gram, i - 1)["gram"] == x["gram"], F.lit(False))
                     | F.coalesce(F.get(gram, i + 1)["gram"] == x["gram"], F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc["n"] + at + WINDOW - F.greatest(at, acc["end"])).alias("n"),
                                 (at + WINDOW).alias("end")),
        lambda acc: acc["n"])
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("grams")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return df.withColumn("base_failed", failed)


def host_rates(measured: DataFrame) -> DataFrame:
    """Failures of each host and its rate under the empirical beta prior.

    The prior's mean is the failure rate of all documents. Its weight comes from how far the
    hosts' own rates scatter around it, less the scatter that chance alone gives to hosts with
    few documents. Hosts that differ no more than by chance give a heavy prior. Documents
    without a host are left out.
    """
    hosts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    size, rate = F.col("n").cast("double"), F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                      F.sum(size * rate * rate).alias("squares"), F.sum(size * size).alias("sizes")).first()
    n = total["n"] or 1
    mean = (total["failed"] or 0) / n
    chance = mean * (1 - mean)
    scatter = (total["squares"] or 0) - n * mean * mean - chance * (total["hosts"] - 1)
    between = max(scatter / max(n - (total["sizes"] or 0) / n - (total["hosts"] - 1), 1.0), 1e-6)
    weight = max(chance / between - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judged(spark: SparkSession, docs: DataFrame, text: str = "text", host: str = "source",
           keep: list[str] | None = None, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Every document with its measures, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept if it passes the base rules and its host's shrunk
    failure rate is at most ``max_rate``. A document without a host is judged
    by the base rules alone, with a null ``host_rate``. Repeated rows stay.
    ``keep`` names the columns to return (default: all); columns that bear a
    result's name are replaced. The measured rows are stored once.
    """
    measured = stored(spark, with_measures(docs, text, host, keep), "measured")
    rates = host_rates(measured).select("host", F.col("rate").alias("host_rate"))
    df = measured.join(rates, "host", "left")
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate)
    return unpacked(df.withColumn("kept", kept), *MEASURES, "base_failed", "host_rate", "kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts of all documents, without their texts."""
    return judged(spark, spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
