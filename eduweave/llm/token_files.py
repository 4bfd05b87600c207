"""A corpus as flat files of token ids, which training jobs map into memory.

Every task writes shards of its own: the ids of its documents one after the
other as unsigned integers, the 64-bit offset of each document among them, and
the documents' keys. Nothing has to be known about other tasks for that. When
all shards are written, a prefix sum over their sizes gives the place of each
in the whole corpus. Shards are ordered by key.

The folder also holds a small table of its shards. Files that a failed or
repeated task left behind aren't in it and don't count.
"""

from __future__ import annotations

import functools
import json
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eduweave.session import scratch_folder, stored

END_OF_DOCUMENT = 1
SHARD_IDS = 64 << 20
#: Stands for a null key in the files.
NO_KEY = -(1 << 63)
#: Characters of a text that are split into words at once, and of remembered words.
BLOCK = 1 << 20
REMEMBERED = 24 << 20
#: Words that are encoded together.
TOGETHER = 200
MARKS = tuple(",.;:!?")
#: Bytes of ids that a reading task hands on at once.
BATCH_BYTES = 8 << 20
SHARDS = "part int, number int, name string, width int, documents long, ids long"


class WordIds:
    """Ids of whole texts by a tokenizer file (JSON), without special tokens around them.

    If the tokenizer drops white space, words are encoded on their own, so that
    each different word is encoded once while it is remembered. If it also marks the
    ends of words, many are encoded together and told apart by that.
    """

    def __init__(self, file: str) -> None:
        self.tokenizer = Tokenizer.from_str(file)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        one, other, both = self._encoded(["a", "b", " a  b\n"])
        self.by_word = one + other == both
        mark = json.loads(file)["model"].get("end_of_word_suffix") or None
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if mark and token.endswith(mark)]] = True
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, self.type).tobytes()
                for found in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        plain = [word for word in words if word.isalpha()] if self.ends.any() else []
        for at in range(0, len(plain), TOGETHER):
            part = plain[at:at + TOGETHER]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids)
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * self.type.itemsize).tolist()
            data = ids.astype(self.type).tobytes()
            # Some letters fall apart when they change case; such words are encoded one by one below.
            if len(ends) == len(part):
                self.known.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        rest = [word for word in words if word not in self.known]
        self.known.update(zip(rest, self._encoded(rest), strict=True))
        self.size += sum(map(len, words)) + 16 * len(words)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of ``type``."""
        if not self.by_word:
            return self._encoded(texts)
        return [b"".join(map(self._block, blocks(text))) if len(text) > BLOCK else ids for text, ids in zip(
            texts, self._words([text if len(text) <= BLOCK else "" for text in texts]), strict=True)]

    def _block(self, text: str) -> bytes:
        return self._words([text])[0]

    def _words(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = set().union(*split) - self.known.keys()
        # A letter and a mark after it are always apart, so the word without the mark will do.
        ended = [word for word in new if word[-1:] in MARKS and word[-2:-1].isalpha()] if self.ends.any() else []
        stems = {word[:-1] for word in ended}
        self._learn(list((new - set(ended) | stems | {*MARKS}) - self.known.keys()))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1]]) for word in ended)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def blocks(text: str, size: int = BLOCK) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut at spaces only."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


@functools.lru_cache(maxsize=1)
def _word_ids(file: str) -> WordIds:
    """One tokenizer for all tasks of a worker process, with the words that it remembers."""
    return WordIds(file)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


class _Shard:
    """Files of one shard while they are written."""

    def __init__(self, store: fs.FileSystem, top: str) -> None:
        self.store, self.top, self.name = store, top, uuid.uuid4().hex
        self.stream = store.open_output_stream(f"{top}/{self.name}.ids")
        self.offsets, self.keys = [0], []

    def add(self, keys: list[int], ids: list[bytes], width: int) -> None:
        self.stream.write(b"".join(ids))
        self.keys += keys
        self.offsets += (self.offsets[-1] + np.cumsum([len(x) // width for x in ids])).tolist()

    def closed(self) -> tuple[str, int, int]:
        """(name, documents, ids)."""
        self.stream.close()
        for kind, values in (("offsets", self.offsets), ("keys", self.keys)):
            with self.store.open_output_stream(f"{self.top}/{self.name}.{kind}") as stream:
                stream.write(np.array(values, "<i8").tobytes())
        return self.name, len(self.keys), self.offsets[-1]


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", end_id: int = END_OF_DOCUMENT, shard_ids: int = SHARD_IDS) -> None:
    """Encode every document and write its ids, then ``end_id``, to token files in ``folder``.

    ``tokenizer`` is the path of a tokenizer file (JSON), read by the driver.
    ``folder`` must be new and open to all executors. Documents are in ascending order of
    their whole-number ``key``, null keys first; those with equal keys are all
    written, in the order of a hash of their texts. A null text is empty, so it has the end id alone.
    Ids take two bytes if the vocabulary allows it, else four.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Sorted before they are encoded: Spark reads the rows twice to find even ranges.
    order = ["key", F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, number, shard = _word_ids(shared.value), TaskContext.get().partitionId(), 0, None
        end, width = np.array([end_id], encode.type).tobytes(), encode.type.itemsize
        store, top = _store(folder)
        store.create_dir(top)

        def row() -> pd.DataFrame:
            name, documents, ids = shard.closed()
            return pd.DataFrame([(part, number, name, width, documents, ids)],
                                columns=[field.split()[0] for field in SHARDS.split(", ")])

        for batch in batches:
            keys = [NO_KEY if pd.isna(value) else int(value) for value in batch["key"].astype("object")]
            for at in range(0, len(batch), 1000):
                shard = shard or _Shard(store, top)
                shard.add(keys[at:at + 1000], [ids + end for ids in encode(batch["text"].iloc[at:at + 1000].tolist())],
                          width)
                if shard.offsets[-1] > shard_ids:
                    yield row()
                    shard, number = None, number + 1
        if shard:
            yield row()

    shards = stored(spark, rows.mapInPandas(written, SHARDS), "shards")
    # A row for each shard: small, whatever the corpus holds.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("ids").over(before), F.lit(0)).cast("long")
    shards.withColumn("start", start).write.parquet(f"{folder}/shards")


@contextmanager
def mapped(store: fs.FileSystem, path: str, kind: np.dtype | str) -> Iterator[np.ndarray]:
    """A file's numbers, mapped into memory; files of a remote store by way of a temporary copy."""
    if isinstance(store, fs.LocalFileSystem):
        yield np.memmap(path, kind, "r")
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as stream:
            shutil.copyfileobj(stream, copy)
            yield np.memmap(copy, kind, "r")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in token files: ``key``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds the document's
    ids, its end included, as unsigned 32-bit little-endian integers.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = _store(folder)
        for shard in (row for batch in batches for row in batch.itertuples(index=False)):
            path = f"{top}/{shard.name}"
            with (mapped(store, f"{path}.ids", f"<u{shard.width}") as ids, mapped(store, f"{path}.keys", "<i8") as keys,
                  mapped(store, f"{path}.offsets", "<i8") as offsets):
                at = 0
                while at < len(keys):
                    past = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES // 4, "right")) - 1)
                    edges = offsets[at:past + 1]
                    data = ids[edges[0]:edges[-1]].astype("<u4").tobytes()
                    cuts = (4 * (edges - edges[0])).tolist()
                    own = pd.Series(keys[at:past], dtype="Int64")
                    yield pd.DataFrame({
                        "key": own.mask(own == NO_KEY), "start": shard.start + edges[:-1],
                        "ids": [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]})
                    at = past

    shards = spark.read.parquet(f"{folder}/shards")
    # One shard to a task: their few rows say nothing about the work.
    shards = shards.repartition(max(1, shards.count()), "name")
    return shards.mapInPandas(documents, "key long, start long, ids binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, written to token files and read back.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    target = scratch_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark, spark.read.parquet(f"{folder}/documents.parquet"), target, tokenizer)
    return read_token_files(spark, target).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
