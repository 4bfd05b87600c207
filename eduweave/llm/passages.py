"""Removal of word passages that occur elsewhere, by suffix automata.

The passages that may be repeated are dealt out to reference shards. Each task
builds the suffix automaton of one shard and streams the documents' pieces
through it for their matching statistics: at each word, the automaton's state
says how often the words up to there, back to the length threshold, occur in
the whole corpus. The maximal spans above the threshold are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.llm.columns import packed, unpacked
from eduweave.llm.repeats import Units, covered, with_spans

MIN_WORDS = 35
ANCHOR_WORDS = 8
RESULT = "kept string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"


class SuffixAutomaton:
    """All runs of words in some sequences, as states that share their endings."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [0]
        self.length = [0]

    def add(self, words: list[bytes]) -> None:
        """Add one sequence."""
        follow, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            known = follow[last].get(word)
            if known is not None:
                last = known if length[known] == length[last] + 1 else self._split(last, word, known)
                continue
            new = len(follow)
            follow.append({})
            length.append(length[last] + 1)
            link.append(0)
            state = last
            while word not in follow[state]:
                follow[state][word] = new
                if state == 0:
                    break
                state = link[state]
            else:
                known = follow[state][word]
                link[new] = known if length[known] == length[state] + 1 else self._split(state, word, known)
            last = new

    def _split(self, state: int, word: bytes, known: int) -> int:
        """A copy of ``known`` for the shorter runs that reach it through ``state``."""
        follow, link, length = self.next, self.link, self.length
        copy = len(follow)
        follow.append(dict(follow[known]))
        length.append(length[state] + 1)
        link.append(link[known])
        link[known] = copy
        while follow[state].get(word) == known:
            follow[state][word] = copy
            if state == 0:
                break
            state = link[state]
        return copy

    def states(self, words: list[bytes], window: int) -> list[int]:
        """For each window of ``words``, the state that holds exactly it and what always precedes it.

        0 where the sequences don't contain the window.
        """
        follow, link, length = self.next, self.link, self.length
        found, state, matched = [], 0, 0
        for word in words:
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
            while length[link[state]] >= window:
                state = link[state]
                matched = length[state]
            found.append(state if matched >= window else 0)
        return found[window - 1:]


def repeated_windows(pieces: list[bytes], copies: list[int], window: int) -> list[np.ndarray]:
    """Of each piece, the windows that occur at two places or more, by one automaton of them all."""
    automaton = SuffixAutomaton()
    sequences = [piece.split(b" ") for piece in pieces]
    for words in sequences:
        automaton.add(words)
    states = [np.array(automaton.states(words, window), np.int64) for words in sequences]
    times = np.zeros(len(automaton.next), np.int64)
    for found, n in zip(states, copies, strict=True):
        np.add.at(times, found, n)
    return [times[found] > 1 for found in states]


def without_repeats(spark: SparkSession, docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                    keep: list[str] | None = None) -> DataFrame:
    """Every document with ``kept``, ``n_words``, ``n_removed`` and ``removed``.

    A word is removed if a run of ``min_words`` words around it also starts
    anywhere else, in this document or another. ``kept`` joins the other words
    by one space, and ``removed`` lists the maximal removed spans in words. A
    null text has no words and an empty ``kept``. Repeated rows count as places
    of their own. ``keep`` names the columns to return (default: all); those
    that bear a result's name are replaced.
    """
    @F.pandas_udf(RESULT)
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, stops in batches:
            yield pd.DataFrame([_cleaned(*row) for row in zip(texts, starts, stops, strict=True)],
                               columns=["kept", "n_words", "n_removed", "removed"])

    units = Units(words=True, window=min_words, anchor=min(ANCHOR_WORDS, min_words))
    df = with_spans(spark, packed(docs, keep, text=F.col(text)), "text", units, repeated_windows)
    df = df.withColumn("result", cleaned("text", "starts", "stops")).select("row", "result.*")
    return unpacked(df, "kept", "n_words", "n_removed", "removed")


def _cleaned(text: str | None, starts: np.ndarray | None,
             stops: np.ndarray | None) -> tuple[str, int, int, list[tuple[int, int]]]:
    words = text.encode().split() if text else []
    if starts is None:
        return b" ".join(words).decode(), len(words), 0, []
    gone = covered(len(words), starts, stops)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
    kept = b" ".join([words[i] for i in np.flatnonzero(~gone).tolist()])
    return kept.decode(), len(words), int(gone.sum()), list(zip(edges[::2], edges[1::2], strict=True))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest."""
    df = without_repeats(spark, spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    return df.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
