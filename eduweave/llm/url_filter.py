"""URL filter: allow and block rules, and a learned verdict for all other URLs.

Rules name a host and the start of a path. What no rule covers is judged by a
logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled URLs. Everything stays in DataFrame operations and
Spark's own machine-learning library.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.llm.columns import packed, unpacked

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4)
HASHED_FEATURES = 1 << 16
MAX_LABELLED = 20_000


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


CRAWL_RULES = [
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def char_grams(text: Column) -> Column:
    """All runs of 3 and of 4 characters of a text, its ends marked."""
    chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    return F.flatten(F.array(*(_runs(chars, n) for n in GRAM_LENGTHS)))


def _runs(chars: Column, n: int) -> Column:
    parts = chars
    for k in range(1, n):
        parts = F.zip_with(parts, F.slice(chars, k + 1, F.size(chars)), lambda a, b: F.concat(a, b))
    return F.filter(parts, lambda gram: gram.isNotNull())


def trained(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """A classifier from a table of (host, path, verdict), or None if that is empty.

    Each (host, path) counts once. At most ``max_labelled`` of them are used,
    chosen by a hash of their text.
    """
    urls = labelled.groupBy("host", "path").agg(F.max((F.col("verdict") == BLOCK).cast("double")).alias("label"))
    urls = urls.orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled)
    urls = urls.select(char_grams(F.concat("host", "path")).alias("grams"), "label").cache()
    try:
        if urls.isEmpty():
            return None
        hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES, binary=True)
        model = LogisticRegression(maxIter=50, regParam=1e-3).fit(hashed.transform(urls))
        return PipelineModel([hashed, model])
    finally:
        urls.unpersist()


def filtered(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, url: str = "url",
             keep: list[str] | None = None) -> DataFrame:
    """Every row with ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    ``labelled`` has columns host, path and verdict. Without it, the URLs that
    a rule decides are the labelled ones, and the classifier carries the rules
    over to hosts that they don't name. With no labelled URL at all, or when
    it finds a block less likely than not, the verdict is ``allow``. Null and
    odd URLs have an empty host and path and are judged like others. ``keep``
    names the columns to return (default: all); those that bear a result's name
    are replaced.
    """
    host, path = host_and_path(F.col(url))
    df = packed(pages, keep, host=host, path=path)
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    df = df.withColumns({"rule": rule, "verdict": verdict})
    model = trained(labelled if labelled is not None else df.where("rule IS NOT NULL"))
    if model is None:
        df = df.withColumn("block_probability", F.lit(None).cast("double"))
    else:
        df = model.transform(df.withColumn("grams", char_grams(F.concat("host", "path"))))
        df = df.withColumn("block_probability", vector_to_array("probability")[1])
    learned = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return unpacked(df.withColumn("verdict", F.coalesce("verdict", learned)),
                    "host", "path", "rule", "block_probability", "verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The filter's verdict on the URL of every page."""
    return filtered(spark.read.parquet(f"{folder}/pages.parquet"), CRAWL_RULES, keep=["page_id"])
