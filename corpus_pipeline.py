"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.llm import host_quality, mixing, packing, simhash, suffix_sort
from eduweave.session import stored


#: The columns that the stages read; any others are the caller's own.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """``stage``, with the caller's own columns kept as they are, even if a result of the stage has their name."""
    @functools.wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        own = [name for name in docs.columns if name not in COLUMNS]
        if not own:
            return stage(spark, docs, folder)
        read = [name for name in docs.columns if name in COLUMNS]
        df = stage(spark, docs.select(*read, F.struct(*own).alias("callers_own")), folder)
        return df.select(*(name if name in read else F.col("callers_own")[name].alias(name) for name in docs.columns))

    return kept


@keeping_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, and whose source does."""
    return host_quality.judged(spark, docs).where("kept").select(docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(spark, docs)


@keeping_columns
def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings that others share; those with nothing left go."""
    cut = suffix_sort.without_repeats(spark, docs, as_text=True).where("n_removed < n_bytes")
    return cut.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType)).select(docs.columns)


@keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, and those of small sources more often."""
    return mixing.mixed(spark, docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens (``ids``), placed in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed_sequences(spark, docs, tokenizer, keep=["doc_id", "source", "lang"], with_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
