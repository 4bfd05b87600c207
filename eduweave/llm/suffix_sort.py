"""Removal of byte strings that occur elsewhere, by deep-shallow suffix sorting.

The suffixes that may repeat are sorted in shards. A multikey quicksort orders
them by their first bytes, eight at a time. Most differ by then. Groups that
still agree at the shallow depth have long common prefixes, and each is ordered
by a blind trie, which looks only at the bytes where its members part.
Neighbours in the order that agree over the whole length threshold are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.llm.columns import packed, unpacked
from eduweave.llm.repeats import Units, covered, with_spans

MIN_BYTES = 400
ANCHOR_BYTES = 100
SHALLOW_DEPTH = 64
RESULT = "kept {}, n_bytes long, n_removed long, removed array<struct<start: int, stop: int>>"


def agreeing_groups(data: np.ndarray, places: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Multikey quicksort to a depth: the groups of suffixes that agree so far, two members at least."""
    keys = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), 8)
    keys = np.ascontiguousarray(keys).view(">u8").ravel().astype(np.uint64)
    group = np.zeros(len(places), np.int64)
    for at in range(0, depth, 8):
        key = keys[places + at]
        order = np.lexsort((key, group))
        places, group, key = places[order], group[order], key[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        places, group = places[shared], group[shared]
        if not len(places):
            return
    yield from np.split(places, np.flatnonzero(np.diff(group)) + 1)


class BlindTrie:
    """Suffixes in order of their first ``window`` bytes; inner nodes know only where their members part."""

    def __init__(self, data: bytes, window: int) -> None:
        self.data, self.window = data, window
        self.root: list | None = None  # a leaf is [None, places], an inner node [depth, {byte: node}]

    def add(self, place: int) -> None:
        """Add the suffix at ``place``."""
        data, node = self.data, self.root
        if node is None:
            self.root = [None, [place]]
            return
        while node[0] is not None:
            node = node[1].get(data[place + node[0]]) or next(iter(node[1].values()))
        other = node[1][0]
        common = self._common(place, other)
        if common == self.window:
            node[1].append(place)
            return
        node = self.root
        while node[0] is not None and node[0] < common:
            node = node[1][data[place + node[0]]]
        if node[0] == common:
            node[1][data[place + common]] = [None, [place]]
        else:
            node[:] = [common, {data[other + common]: [*node], data[place + common]: [None, [place]]}]

    def _common(self, a: int, b: int) -> int:
        """How many of the first ``window`` bytes two suffixes share."""
        first, second = self.data[a:a + self.window], self.data[b:b + self.window]
        if first == second:
            return self.window
        differ = int.from_bytes(first, "big") ^ int.from_bytes(second, "big")
        return self.window - (differ.bit_length() + 7) // 8

    def leaves(self) -> Iterator[list[int]]:
        """In order, the places whose suffixes agree over the whole window."""
        waiting = [self.root] if self.root else []
        while waiting:
            depth, below = waiting.pop()
            if depth is None:
                yield below
            else:
                waiting += [below[byte] for byte in sorted(below, reverse=True)]


def repeated_windows(pieces: list[bytes], copies: list[int], window: int) -> list[np.ndarray]:
    """Of each piece, the windows that occur at two places or more, by sorting their suffixes."""
    data = b"".join(pieces)
    counts = np.array([len(piece) - window + 1 for piece in pieces])
    ends = np.cumsum([len(piece) for piece in pieces])
    first = ends - [len(piece) for piece in pieces]
    owner = np.repeat(np.arange(len(pieces)), counts)
    places = np.arange(len(owner)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    times = np.zeros(len(data), np.int64)
    times[places] = np.array(copies)[owner]
    repeated = times > 1
    for group in agreeing_groups(np.frombuffer(data, np.uint8), places, min(SHALLOW_DEPTH, window - window % 8)):
        trie = BlindTrie(data, window)
        for place in group.tolist():
            trie.add(place)
        for same in trie.leaves():
            if len(same) > 1:
                repeated[same] = True
    return [repeated[at:at + n] for at, n in zip(first, counts, strict=True)]


def without_repeats(spark: SparkSession, docs: DataFrame, text: str = "text", min_bytes: int = MIN_BYTES,
                    keep: list[str] | None = None, as_text: bool = False) -> DataFrame:
    """Every document with ``kept``, ``n_bytes``, ``n_removed`` and ``removed``.

    A byte of the UTF-8 text is removed if a string of ``min_bytes`` bytes
    around it also starts anywhere else, in this document or another. ``kept``
    holds the other bytes, and may cut a character; ``as_text`` makes it a
    string, without what is left of characters that were cut. ``removed`` lists
    the maximal removed spans. A null text is empty. Repeated rows count as
    places of their own. ``keep`` names the columns to return (default: all);
    those that bear a result's name are replaced.
    """
    @F.pandas_udf(RESULT.format("string" if as_text else "binary"))
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, stops in batches:
            df = pd.DataFrame([_cleaned(*row) for row in zip(texts, starts, stops, strict=True)],
                              columns=["kept", "n_bytes", "n_removed", "removed"])
            if as_text:
                df["kept"] = [data.decode(errors="ignore") for data in df["kept"]]
            yield df

    # Spark would run a deterministic function once more for each filter on its result, in a Python process of its own.
    cleaned = cleaned.asNondeterministic()
    units = Units(words=False, window=min_bytes, anchor=min(ANCHOR_BYTES, min_bytes))
    df = with_spans(spark, packed(docs, keep, text=F.col(text)), "text", units, repeated_windows)
    df = df.withColumn("result", cleaned("text", "starts", "stops")).select("row", "result.*")
    return unpacked(df, "kept", "n_bytes", "n_removed", "removed")


def _cleaned(text: str | None, starts: np.ndarray | None,
             stops: np.ndarray | None) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    data = text.encode() if text else b""
    if starts is None:
        return data, len(data), 0, []
    gone = covered(len(data), starts, stops)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return kept, len(data), int(gone.sum()), list(zip(edges[::2], edges[1::2], strict=True))


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated strings, as a digest."""
    df = without_repeats(spark, spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    return df.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                     F.sha2("kept", 256).alias("kept_sha256"))
