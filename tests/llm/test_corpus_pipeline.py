"""The stages from raw documents to training sequences."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from eduweave.llm import packing
from eduweave.session import stored


def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.byte_level_encoding(file.read())


def test_packed_sequences_hold_the_documents_tokens(spark):
    texts = {1: "One short text.", 2: "word " * 3000, 3: "Ein zweiter, größerer Text.\n", 4: None}
    docs = spark.createDataFrame([(i, text, "en", "a") for i, text in texts.items()],
                                 "doc_id long, text string, lang string, source string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect()
    for doc_id, text in texts.items():
        ids = [i for row in rows if row["doc_id"] == doc_id for i in row["ids"]]
        assert ids[-1] == packing.END_OF_DOCUMENT and encoding().decode(ids[:-1]) == (text or "")


def test_all_stages_keep_the_callers_columns(spark, tmp_path):
    # Made-up documents: a near copy, a passage that two share, one too short and one very long.
    rng = random.Random(9)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))

    shared, first = prose(90), prose(400)
    texts = [first, first + " end", f"{prose(50)} {shared} {prose(50)}", f"{prose(60)} {shared}", "too short", None,
             prose(9000)]
    rows = [(i, text, "en", "ab"[i % 2], len(text or ""), f"note {i}", -i) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words int"
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, ""), "stage")
        assert docs.columns == [field.split()[0] for field in schema.split(", ")]
        assert all(row["kept"] == f"note {row['doc_id']}" and row["n_words"] == -row["doc_id"] for row in docs.collect())
    left = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert set(left) == {0, 2, 3, 6} and left[0] == first and left[6] == texts[6]
    assert not any(shared in text for text in left.values())

    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found.setdefault(row["doc_id"], {})[row["start"]] = row["ids"]
    for doc_id, pieces in found.items():
        ids = [i for _, ids in sorted(pieces.items()) for i in ids]
        assert encoding().decode(ids[:-1]) == left[doc_id]
    assert set(found) == set(left)


def test_strings_are_cut_in_one_pass_and_leave_whole_characters(spark, capsys):
    # Made-up texts: the shared string ends within a character, whose first byte "é" and "è" have in common.
    shared = "".join(random.Random(3).choices("abcdefgh", k=500))
    texts = [f"1{shared}é one", f"2{shared}è two", "größer", shared, None, ""]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, n_chars int")
    df = corpus_pipeline.cut_repeated_strings(spark, docs, "")
    capsys.readouterr()
    df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {tuple(row) for row in df.collect()} == {(0, "1 one", 5), (1, "2 two", 5), (2, "größer", 6)}


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
