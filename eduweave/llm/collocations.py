"""Phrases whose words keep company, mined by Toivonen's sampling method.

A phrase can only be frequent if its parts are. A sample of the texts proposes
frequent phrases. One pass over all texts then counts these exactly, and with
them their negative border: the phrases outside the proposal all of whose parts are
in it. Where a phrase of the border turns out to be frequent, longer ones with it
may be too, and another pass counts those. It counts every phrase without a
part that is known to be rare, so nothing is left open after it.

Until then phrases are 64-bit keys, which are quick to count. Sets of keys are
sent to the tasks as bits at places given by the keys. These have a fixed size
at any scale; keys that share a place only cause phrases to be counted in
vain. A last pass counts the frequent phrases again by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eduweave.session import stored

UNDETERMINED = "und"
LONGEST = 4
MIN_COUNT = 30
COVERED_PERCENT = 80
SCALE = 2_000_000
TOP = 2000
SAMPLE_SHARE = 1 / 16
SAMPLE_COUNT = 2
FILTER_BITS = 26
#: Bytes of text that are split at once, and keys that are counted before they are handed on.
BLOCK = 1 << 20
WAITING_KEYS = 1 << 20

WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
MULTIPLIER = 0x9E3779B97F4A7C15


class Block(NamedTuple):
    """Words of one language: where each lies in ``data``, and in which piece between punctuation marks.

    The first ``seen`` words end the block before and only begin phrases.
    """

    lang: str
    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    piece: np.ndarray
    seen: int


def word_blocks(lang: str, data: bytes) -> Iterator[Block]:
    """The words of a text in blocks, which overlap by as many words as a phrase can reach back."""
    at, seen, size = 0, 0, BLOCK
    while at < len(data):
        part = data[at:at + size]
        kinds = KINDS[np.frombuffer(part, np.uint8)]
        last = at + size >= len(data)
        if not last:
            edges = np.flatnonzero(kinds)
            kinds = kinds[:edges[-1] + 1 if len(edges) else 0]
        word = np.concatenate([[False], kinds == WORD, [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        starts, stops = edges[::2], edges[1::2]
        if not last and len(starts) < LONGEST:
            size *= 2
            continue
        yield Block(lang, part, starts, stops, np.cumsum(kinds == BREAK)[starts], seen)
        if last:
            return
        seen = LONGEST - 1
        at, size = at + int(starts[-seen]), BLOCK


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def phrase_keys(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1: the key of the phrase that begins at each word, and whether it counts.

    It does if it lies within one piece and wasn't counted with the block before.
    """
    size = len(block.data)
    powers = np.cumprod(np.full(size + 1, MULTIPLIER, np.uint64))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(block.data, np.uint8)] * powers[:-1], out=sums[1:])
    inverse = np.cumprod(np.full(size + 1, pow(MULTIPLIER, -1, 1 << 64), np.uint64))
    words = _mixed((sums[block.stops] - sums[block.starts]) * inverse[block.starts])
    salt = np.uint64(int.from_bytes(block.lang.encode()[:64], "little") * MULTIPLIER % (1 << 64))
    key, found = _mixed(words ^ salt), []
    for n in range(1, LONGEST + 1):
        if n > 1:
            key = _mixed(key[:-1] * np.uint64(MULTIPLIER) + words[n - 1:])
        within = block.piece[:len(key)] == block.piece[n - 1:]
        found.append((key, within & (np.arange(len(key)) + n - 1 >= block.seen)))
        if len(key) < 2:
            break
    return found


class KeySet:
    """A set of keys as bits; it may also hold a key that wasn't put in."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is in the set."""
        place = keys & np.uint64((1 << FILTER_BITS) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    @staticmethod
    def of(keys: DataFrame) -> KeySet:
        """The set of the column ``key``. Spark puts the bits together; the driver gets 8 MB at most."""
        place = F.pmod("key", F.lit(1 << FILTER_BITS)) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        for row in parts.toLocalIterator():
            at = (row["part"] - 1) * len(row["bits"])
            bits[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
        return KeySet(bits)


#: Takes a block's keys by length; says which of them to count.
Choice = Callable[[list[tuple[np.ndarray, np.ndarray]]], list[np.ndarray]]


def every_phrase(keys: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """All phrases: for the sample."""
    return [counts for _, counts in keys]


def proposed_or_border(proposed: KeySet) -> Choice:
    """Phrases whose parts are all proposed, whether they are themselves or not."""
    def choice(keys: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        chosen, parts = [], None
        for key, counts in keys:
            known = np.ones(len(key), bool) if parts is None else parts[:-1] & parts[1:]
            chosen.append(known & counts)
            parts = known & proposed.holds(key)
        return chosen

    return choice


def beyond_border(proposed: KeySet, frequent: KeySet) -> Choice:
    """Phrases not counted with the border, and without a part that was counted and found rare."""
    def choice(keys: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        chosen, parts, hopeful = [], None, None
        for key, counts in keys:
            known = np.ones(len(key), bool) if parts is None else parts[:-1] & parts[1:]
            possible = np.ones(len(key), bool) if parts is None else hopeful[:-1] & hopeful[1:]
            chosen.append(possible & ~known & counts)
            parts = known & proposed.holds(key)
            hopeful = possible & (~known | frequent.holds(key))
        return chosen

    return choice


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The words of all texts (lang, text), those of one language and batch together."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts, waiting, size = batch["text"].filter(pa.compute.equal(batch["lang"], lang)).cast(pa.binary()), [], 0
            for at in range(len(texts) + 1):
                text = texts[at].as_py() if at < len(texts) else None
                if waiting and (text is None or size + len(text) > BLOCK):
                    # A line break between texts keeps phrases within them. Of bytes, only A to Z have another case.
                    yield from word_blocks(lang.as_py(), b"\n".join(waiting).lower())
                    waiting, size = [], 0
                if text is not None:
                    waiting.append(text)
                    size += len(text)


def frequent_keys(texts: DataFrame, choice: Choice, min_count: int) -> DataFrame:
    """Keys of the chosen phrases of ``texts`` (lang, text) that occur ``min_count`` times or more."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for block in _blocks(batches):
            keys = phrase_keys(block) if len(block.starts) else []
            waiting += [key[take] for (key, _), take in zip(keys, choice(keys), strict=True)]
            size += sum(map(len, waiting[len(waiting) - len(keys):]))
            if size > WAITING_KEYS:
                yield summed(waiting)
                waiting, size = [], 0
        if waiting:
            yield summed(waiting)

    def summed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})

    counts = texts.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count).select("key")


def counted_phrases(texts: DataFrame, chosen: KeySet) -> DataFrame:
    """(lang, phrase, size, n): how often the chosen phrases occur. The empty phrase, of size 0, stands for all words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            rows = [("", 0, len(block.starts) - block.seen)]
            parts = None
            for size, (key, counts) in enumerate(phrase_keys(block) if len(block.starts) else [], 1):
                parts = chosen.holds(key) & (True if parts is None else parts[:-1] & parts[1:])
                at = np.flatnonzero(parts & counts)
                _, first, n = np.unique(key[at], return_index=True, return_counts=True)
                edges = [(block.starts[at[first] + i].tolist(), block.stops[at[first] + i].tolist()) for i in range(size)]
                words = [[block.data[a:b] for a, b in zip(*edge, strict=True)] for edge in edges]
                rows += [(b" ".join(phrase).decode(), size, count)
                         for *phrase, count in zip(*words, n.tolist(), strict=True)]
            phrases, sizes, counts = zip(*rows, strict=True)
            yield pa.RecordBatch.from_pydict({"lang": [block.lang] * len(rows), "phrase": phrases,
                                              "size": pa.array(sizes, pa.int32()), "n": counts})

    counts = texts.mapInArrow(counted, "lang string, phrase string, size int, n long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def phrase_counts(spark: SparkSession, docs: DataFrame, lang: str = "lang", text: str = "text",
                  min_count: int = MIN_COUNT, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """(lang, phrase, size, n): all phrases of up to four words that occur ``min_count`` times or more in a language.

    Letters A to Z count as lower case, and phrases end at punctuation and line
    breaks. A null language is ``und`` and a null text is empty. Repeated rows count each time. The row of
    size 0 holds the number of all words of the language. ``sample_share`` changes the work, never the result.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    proposed = KeySet.of(frequent_keys(texts.sample(sample_share, seed=1), every_phrase, SAMPLE_COUNT))
    frequent = stored(spark, frequent_keys(texts, proposed_or_border(proposed), min_count), "phrase-keys")
    found = KeySet.of(frequent)
    if (found.bits & ~proposed.bits).any():
        more = stored(spark, frequent_keys(texts, beyond_border(proposed, found), min_count), "phrase-keys")
        found = KeySet(found.bits | KeySet.of(more).bits)
    counts = counted_phrases(texts, found)
    return stored(spark, counts.where((F.col("n") >= min_count) | (F.col("size") == 0)), "phrases")


def collocations(spark: SparkSession, docs: DataFrame, lang: str = "lang", text: str = "text",
                 min_count: int = MIN_COUNT, top: int = TOP, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Each language's ``top`` phrases of two to four words that keep together best.

    A phrase is cut in two where its parts fit worst. Its ``score`` is 2,000,000 times its
    count ``a`` divided by the counts ``l`` and ``r`` of the two parts, rounded down, so it is 1,000,000 if they
    occur nowhere else. Phrases that mostly occur within one longer phrase are left out. ``n`` is the number of all words of
    the language. Ranks go by score, then count, then the phrase's bytes. See
    :func:`phrase_counts` for nulls and repeated rows.
    """
    counts = phrase_counts(spark, docs, lang, text, min_count, sample_share)
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    words, size = F.col("words"), F.col("size")

    def part(first: F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice(words, first, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr(f"CAST({SCALE} AS DECIMAL(38, 0)) * a DIV (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda first: part(first, length))))
    longer = phrases.where("size > 2").select("lang", "n", F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").cast("decimal(38,0)").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a").cast("decimal(20,0)")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    return kept.join(total, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"),
        F.col("cut.score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents that keep together best, by language."""
    return collocations(spark, spark.read.parquet(f"{folder}/documents.parquet"))
