"""Best-fit packing of tokenized documents into training sequences.

Documents are placed longest first, each into the open sequence with the
tightest room that still holds it. Only lengths matter for that, and there are
no more of them than a sequence has tokens. So the plan is made from the count
of each length: a segment tree over the remaining capacities finds the tightest
open sequences in logarithmic time, and all documents of one length go there
together. Spark then numbers the documents of each length and looks up their
places in the plan.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eduweave.llm.columns import packed, unpacked
from eduweave.session import stored

CAPACITY = 2048
END_OF_DOCUMENT = 0
PIECE = "piece int, start long, length long, ids_crc32 long"
#: Bytes of text whose pieces are held at once.
BATCH_BYTES = 1 << 20
#: Pieces whose ids are listed at once.
LISTED_ROWS = 1000

#: How a byte-level tokenizer splits a text before merging; possessive, so long runs need no stack.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class Placement(NamedTuple):
    """Documents ``rank`` to ``rank + n`` of one length, ``per`` to a sequence from ``first`` on."""

    length: int
    rank: int
    n: int
    first: int
    per: int
    offset: int


class OpenSequences:
    """Ranges of open sequences by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, n: int) -> None:
        """Open ``n`` sequences with ``room`` tokens left each."""
        if room and n:
            self.ranges.setdefault(room, []).append((first, n))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        """Remove one range of sequences with exactly ``room`` left."""
        ranges = self.ranges[room]
        found = ranges.pop()
        if not ranges:
            self._mark(room, False)
        return found

    def _mark(self, room: int, value: bool) -> None:
        at = room + self.size
        self.any[at] = value
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity that holds ``length`` tokens."""
        at = length + self.size
        while not self.any[at]:
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        return at - self.size


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Best-fit-decreasing places for ``counts`` documents of each length."""
    waiting, plan, opened = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            room = waiting.tightest(length)
            if room is None:
                new = -(-(count - rank) // (capacity // length))
                room, first, n = capacity, opened, new
                opened += new
            else:
                first, n = waiting.take(room)
            per = room // length
            filled = min(n, (count - rank) // per)
            if filled:
                plan.append(Placement(length, rank, filled * per, first, per, capacity - room))
                waiting.add(room - per * length, first, filled)
                rank, first, n = rank + filled * per, first + filled, n - filled
            rest = count - rank
            if n and 0 < rest < per:
                plan.append(Placement(length, rank, rest, first, rest, capacity - room))
                waiting.add(room - rest * length, first, 1)
                rank, first, n = count, first + 1, n - 1
            waiting.add(room, first, n)
    return plan


@functools.lru_cache(maxsize=1)
def byte_level_encoding(file: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE file (JSON), in a faster implementation with the same ids.

    Special tokens in a text are recognised, as the file's own library does.
    """
    described = json.loads(file)
    vocabulary, special = described["model"]["vocab"], described["added_tokens"]
    # Such files write a byte that doesn't print as a character from 256 on, in order.
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(prints)]
    byte_of = {chr(byte): byte for byte in prints} | {chr(256 + i): byte for i, byte in enumerate(others)}
    names = {token["content"]: token["id"] for token in special}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in names}
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)]
              for pair in described["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the tokenizer's merges must follow their order")
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=names)


def piece_spans(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Where a document's pieces begin and end; only the first may be shorter than a sequence if it is cut."""
    edges = [0, *range(n_ids % capacity or min(n_ids, capacity), n_ids + 1, capacity)]
    return list(zip(edges, edges[1:], strict=False))


def cut_pieces(ids: np.ndarray, capacity: int, with_ids: bool) -> list[tuple[int, int, int, int, np.ndarray | None]]:
    """The pieces of a document's ids: number, start, length, CRC-32 of the ids and, if asked for, the ids."""
    return [(piece, a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes()), ids[a:b] if with_ids else None)
            for piece, (a, b) in enumerate(piece_spans(len(ids), capacity))]


def text_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch of documents in parts with about ``BATCH_BYTES`` bytes of text, or one longer document."""
    sizes = np.cumsum([0 if text is None else len(text) for text in batch["text"].cast(pa.binary()).to_pylist()])
    at = 0
    while at < len(sizes):
        past = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BATCH_BYTES, "right")))
        yield batch.slice(at, past - at)
        at = past


def id_type(encoding: tiktoken.Encoding) -> str:
    """The smallest unsigned type for all ids."""
    return "<u2" if encoding.max_token_value < 1 << 16 else "<u4"


def listed_ids(df: DataFrame, file: str) -> DataFrame:
    """``df`` with its last column, ``ids``, as lists of numbers instead of their bytes."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = id_type(byte_level_encoding(file))
        for batch in batches:
            for at in range(0, len(batch), LISTED_ROWS):
                part = batch.slice(at, LISTED_ROWS)
                data = part["ids"].to_pylist()
                ends = np.cumsum([0, *map(len, data)]) // np.dtype(kind).itemsize
                ids = pa.array(np.frombuffer(b"".join(data), kind).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=part.schema.names)

    return df.mapInArrow(listed, StructType([*df.schema[:-1], *StructType.fromDDL("ids array<int>")]))


def token_pieces(batch: pa.RecordBatch, encoding: tiktoken.Encoding, capacity: int, with_ids: bool) -> pa.RecordBatch:
    """The pieces of the documents in ``batch`` (row, text), each beside its document's ``row``."""
    ids = [np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(END_OF_DOCUMENT))
           for text in batch["text"].to_pylist()]
    rows = [(i, *piece) for i, own in enumerate(ids) for piece in cut_pieces(own, capacity, with_ids)]
    at, piece, start, length, crc32, cut = zip(*rows, strict=True)
    columns = {"row": batch["row"].take(pa.array(at)), "piece": pa.array(piece, pa.int32()), "start": np.array(start, np.int64),
               "length": np.array(length, np.int64), "ids_crc32": np.array(crc32, np.int64)}
    if with_ids:
        kind = id_type(encoding)
        columns["ids"] = pa.array([own.astype(kind).tobytes() for own in cut], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def numbered(lengths: list[int], seen: list[int]) -> list[int]:
    """For each piece, how many of its length came before it; ``seen`` counts them by length."""
    found = []
    for length in lengths:
        found.append(seen[length])
        seen[length] += 1
    return found


def packed_sequences(spark: SparkSession, docs: DataFrame, tokenizer: str, text: str = "text",
                     keep: list[str] | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The documents' token pieces with their places in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file, read by the driver. Each
    document's ids end with id 0; a null text is empty and so has that id alone.
    Longer documents are cut. Adds ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, and ``ids`` if asked for;
    these replace columns of the same name. Repeated rows are packed each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen = byte_level_encoding(shared.value), [0] * (capacity + 1)
        for batch in batches:
            for part in text_batches(batch):
                found = token_pieces(part, encoding, capacity, with_ids)
                yield found.append_column("nth", pa.array(numbered(found["length"].to_pylist(), seen), pa.int64()))

    df = packed(docs, keep, text=F.col(text))
    found = StructType.fromDDL(PIECE + ", ids binary" * with_ids + ", nth long")
    df = df.mapInArrow(pieces, StructType([df.schema["row"], *found]))
    df = stored(spark, df.withColumn("part", F.spark_partition_id()), "token-pieces")

    # The rank of a piece among those of its length: its rank in its part, after all earlier parts.
    parts = stored(spark, df.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    counts = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    df = df.join(parts.select("length", "part", before.alias("before")), ["length", "part"])
    df = df.withColumn("rank", F.col("before") + F.col("nth"))

    # From an Arrow table, since executors start Python processes to read a list.
    plan = pa.Table.from_pylist([place._asdict() for place in best_fit_plan(counts, capacity)],
                                pa.schema([(name, pa.int64()) for name in Placement._fields]))
    plan = spark.createDataFrame(plan).toDF("length", "first_rank", "n", "first", "per", "base")
    step = F.col("rank") - F.col("first_rank")
    df = df.join(F.broadcast(plan), "length").where((step >= 0) & (step < F.col("n")))
    df = df.withColumns({"sequence_id": F.col("first") + F.floor(step / F.col("per")),
                         "offset": F.col("base") + step % F.col("per") * F.col("length")})
    df = unpacked(df, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)
    return listed_ids(df, shared.value) if with_ids else df


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, keep=["doc_id"])
