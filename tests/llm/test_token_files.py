"""Token files against the tokenizer itself, on texts that the test makes up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eduweave.llm import token_files
from eduweave.session import scratch_folder


def tokenizer(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_every_documents_ids_in_order(spark, name):
    rng = random.Random(1)
    words = ["It's", "übung,", "12", "\x1c", "été", "<|endoftext|>", "日本語", "a" * 90, "...", "　x", "ΑΣ"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(300)]
    rows += [(7, "twice"), (7, "twice"), (None, "no key"), (400, None), (401, " \n\t"), (-3, "first " * 9)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, ids int").repartition(5)
    folder = scratch_folder(spark, "token-files")
    token_files.write_token_files(spark, docs, folder, tokenizer(name), shard_ids=500)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda row: row["start"])
    keys = [row["key"] for row in found]
    assert keys == sorted((key for key, _ in rows), key=lambda key: (key is not None, key or 0))
    library, start, read = Tokenizer.from_file(tokenizer(name)), 0, []
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["start"] == start and ids[-1] == 1
        start += len(ids)
        read.append((row["key"], ids[:-1]))
    wanted = [(key, library.encode(text or "", add_special_tokens=False).ids) for key, text in rows]
    assert sorted(read, key=str) == sorted(wanted, key=str)


def test_a_very_long_text_is_encoded_whole(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 50)
    monkeypatch.setattr(token_files, "REMEMBERED", 100)
    text = "A long, long text; " * 40 + "x" * 300 + "\nand its end."
    with open(tokenizer(), encoding="utf-8") as file:
        encode = token_files.WordIds(file.read())
    library = Tokenizer.from_file(tokenizer())
    for value in (text, "short", ""):
        assert np.frombuffer(encode([value])[0], encode.type).tolist() == library.encode(value).ids


def test_no_documents(spark):
    folder = scratch_folder(spark, "token-files")
    token_files.write_token_files(spark, spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer())
    assert token_files.read_token_files(spark, folder).count() == 0
