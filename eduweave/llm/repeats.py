"""Finding passages that occur more than once in a corpus, at any size.

A text is a row of units (words or bytes). A passage counts as repeated if a
window of a given number of units starts at two places anywhere. To find such
windows without comparing all places with each other, each window is filed
under its anchor: the short run of units inside it with the smallest hash.
Equal windows have equal anchors, and neighbouring windows mostly share one, so
that they are filed together as one piece of text. Only pieces whose anchor
occurs at two places can hold a repeated window. Each different piece among
them is then handed once, with the number of its copies, to a matcher that
compares the texts themselves.

An anchor that very many different pieces share, such as the edge of a passage
quoted everywhere, would gather them in one task. Windows of such crowded
anchors are instead counted by their own hash, which Spark sums in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.session import stored

#: Different pieces of one anchor that are still compared in one task.
CROWDED = 1000
#: Parts that the places of one anchor are dealt out to.
PARTS = 16
#: Units of a text that are hashed at once, and bytes of pieces that are matched at once.
BLOCK = 1 << 20
SHARD_BYTES = 1 << 20

MULTIPLIER = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 21) - 1)

#: Takes pieces, their numbers of copies and the window; says of each piece which of its windows are repeated.
Matcher = Callable[[list[bytes], list[int], int], list[np.ndarray]]


@dataclass(frozen=True)
class Units:
    """What texts are compared by: words that white space separates, or bytes.

    ``window`` units make a passage, and ``anchor`` units the run it is filed under.
    """

    words: bool
    window: int
    anchor: int


class Hasher:
    """Hashes of runs of units, taken from running sums of weighted values."""

    def __init__(self, units: Units) -> None:
        self.units = units
        self.bytes = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
        size = BLOCK + units.window
        self.powers = np.cumprod(np.full(size, MULTIPLIER, np.uint64))
        self.inverse = np.cumprod(np.full(size, pow(MULTIPLIER, -1, 1 << 64), np.uint64))

    def values(self, data: bytes) -> np.ndarray:
        """A 64-bit value for each unit of a text, the same in every process."""
        if self.units.words:
            return np.array(list(map(xxhash.xxh64_intdigest, data.split())), np.uint64)
        return self.bytes[np.frombuffer(data, np.uint8)]

    def spans(self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A hash of the values from each start to its stop, wherever the span lies."""
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=sums[1:])
        x = (sums[stops] - sums[starts]) * self.inverse[starts]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))

    def runs(self, values: np.ndarray, length: int) -> np.ndarray:
        """A hash of each run of ``length`` values."""
        starts = np.arange(len(values) - length + 1)
        return self.spans(values, starts, starts + length)

    def pieces(self, data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """(start, windows, anchor, piece) of each piece of a text, in blocks.

        A piece holds neighbouring windows with one anchor; ``piece`` is the
        hash of its units. Of equal hashes in a window the first is its anchor.
        """
        values, window = self.values(data), self.units.window
        for at in range(0, len(values) - window + 1, BLOCK):
            part = values[at:at + BLOCK + window - 1]
            runs = self.runs(part, self.units.anchor)
            ranked = (runs & ~PLACE) | np.arange(len(runs), dtype=np.uint64)
            least = smallest(ranked, window - self.units.anchor + 1)
            starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
            stops = np.append(starts[1:], len(least))
            piece = self.spans(part, starts, stops + window - 1)
            yield starts + at, stops - starts, runs[least[starts] & PLACE], piece


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def text_keys(text: Column) -> dict[str, Column]:
    """Two hashes that together stand for a whole text."""
    return {"t1": F.xxhash64(text), "t2": F.xxhash64(F.lit("second"), text)}


def repeated_spans(spark: SparkSession, docs: DataFrame, text: str, units: Units, matcher: Matcher,
                   crowded: int = CROWDED) -> DataFrame:
    """(t1, t2, spans): for each text with repeated windows, the units that they cover.

    Spans are ``struct<start, stop>`` in units and may overlap. A text stands
    for all rows that hold it, and its copies count as places of their own.
    Null texts have no units.
    """
    texts = docs.select(F.col(text).alias("text")).where("text IS NOT NULL").withColumns(text_keys(F.col("text")))
    places = stored(spark, texts.mapInPandas(
        _filed(units), "t1 long, t2 long, start int, windows int, anchor long, piece long"), "places")
    shared = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    # One anchor may hold a large part of all places, so its rows are dealt out over several parts.
    dealt = places.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)))
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    places = stored(spark, dealt.join(shared, ["anchor", "part"], "left_semi").groupBy(places.columns).agg(
        F.count("*").alias("copies")), "shared-places")

    pieces = places.groupBy("anchor", "piece").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("t1", "t2", "start", "windows")).alias("at"))
    full = pieces.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowded)
    wanted = pieces.join(full, "anchor", "left").groupBy("at.t1", "at.t2").agg(F.collect_list(F.struct(
        "anchor", "piece", "copies", "at.start", "at.windows", F.col("n").isNotNull().alias("crowded"))).alias("take"))
    once = texts.groupBy("t1", "t2").agg(F.first("text").alias("text"))
    wanted = once.join(wanted, ["t1", "t2"]).select(
        "text", "take.anchor", "take.piece", "take.copies", "take.start", "take.windows", "take.crowded")
    pieces = stored(spark, wanted.mapInPandas(
        _cut(units), "anchor long, piece long, copies long, data binary, hashes array<long>"), "pieces")

    hits = pieces.where("data IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor", "piece").mapInPandas(
        _matched(matcher, units.window), "anchor long, piece long, first array<int>, past array<int>")
    window = pieces.where("hashes IS NOT NULL").select("anchor", "piece", "copies", F.posexplode("hashes"))
    twice = window.groupBy("col").agg(F.sum("copies").alias("n")).where("n > 1")
    hits = hits.unionByName(window.join(twice, "col", "left_semi").groupBy("anchor", "piece").agg(
        F.collect_list("pos").alias("first")).withColumn("past", F.transform("first", lambda i: i + 1)))

    spans = F.arrays_zip("first", "past")
    spans = F.transform(spans, lambda x: F.struct(
        (F.col("start") + x["first"]).alias("start"),
        (F.col("start") + x["past"] + (units.window - 1)).alias("stop")))
    found = places.join(hits, ["anchor", "piece"]).select("t1", "t2", spans.alias("spans"))
    return found.groupBy("t1", "t2").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _filed(units: Units) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Files every window of a text under its anchor."""
    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(units)
        for batch in batches:
            rows, counts = [], []
            for text in batch["text"]:
                found = list(hasher.pieces(text.encode()))
                counts.append(sum(len(x[0]) for x in found))
                rows += found
            if rows:
                start, windows, anchor, piece = (np.concatenate(column) for column in zip(*rows, strict=True))
                yield pd.DataFrame({
                    "t1": np.repeat(batch["t1"].to_numpy(), counts), "t2": np.repeat(batch["t2"].to_numpy(), counts),
                    "start": start.astype(np.int32), "windows": windows.astype(np.int32),
                    "anchor": anchor.view(np.int64), "piece": piece.view(np.int64)})

    return filed


def _cut(units: Units) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cuts the wanted pieces out of their texts; of crowded anchors, the hashes of their windows."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, rows, size = Hasher(units), [], 0
        names = ["anchor", "piece", "copies", "data", "hashes"]
        for batch in batches:
            for text, *wanted in batch.itertuples(index=False):
                data = text.encode()
                data = data.split() if units.words else data
                for anchor, piece, copies, start, windows, crowded in zip(*wanted, strict=True):
                    part = data[start:start + windows + units.window - 1]
                    part = b" ".join(part) if units.words else part
                    hashes = hasher.runs(hasher.values(part), units.window).view(np.int64) if crowded else None
                    rows.append((anchor, piece, copies, None if crowded else part, hashes))
                    size += len(part)
                if size > 16 * SHARD_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return cut


def _matched(matcher: Matcher, window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Hands shards of whole anchors to the matcher."""
    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size, last = [], 0, None
        for batch in batches:
            for row in zip(batch["anchor"], batch["piece"], batch["copies"], batch["data"], strict=True):
                if size > SHARD_BYTES and row[0] != last:
                    yield hits(rows)
                    rows, size = [], 0
                last = row[0]
                rows.append(row)
                size += len(row[3])
        if rows:
            yield hits(rows)

    def hits(rows: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
        found = []
        flags = matcher([row[3] for row in rows], [row[2] for row in rows], window)
        for (anchor, piece, _, _), repeated in zip(rows, flags, strict=True):
            if repeated.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
                found.append((anchor, piece, edges[::2].astype(np.int32), edges[1::2].astype(np.int32)))
        return pd.DataFrame(found, columns=["anchor", "piece", "first", "past"])

    return matched


def covered(n_units: int, starts: np.ndarray | None, stops: np.ndarray | None) -> np.ndarray:
    """Which units of a text some span covers."""
    marks = np.zeros(n_units + 1, np.int64)
    if starts is not None:
        np.add.at(marks, starts, 1)
        np.add.at(marks, stops, -1)
    return np.cumsum(marks[:-1]) > 0


def with_spans(spark: SparkSession, docs: DataFrame, text: str, units: Units, matcher: Matcher) -> DataFrame:
    """Packed documents, each with its ``text`` and the ``starts`` and ``stops`` of its repeated spans."""
    spans = repeated_spans(spark, docs.select(text), text, units, matcher)
    spans = spans.select("t1", "t2", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
    return docs.withColumns(text_keys(F.col("text"))).join(spans, ["t1", "t2"], "left").drop("t1", "t2")
