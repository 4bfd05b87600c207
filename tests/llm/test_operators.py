"""The text operators on small tables with odd rows, which the tests make up."""

from __future__ import annotations

import hashlib
import random

import pandas as pd
import pytest

from eduweave.llm import (
    host_quality, language, mixing, neighbours, packing, passages, simhash, suffix_sort, url_filter, warc_zip,
)
from eduweave.session import scratch_folder

SCHEMA = "doc_id long, text string, source string, row string, kept string"


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = sentence(0, 60)
    rows = [(1, f"{sentence(1, 30)} {shared} {sentence(2, 30)}", "a"), (2, f"{shared} {sentence(3, 50)}", "a"),
            (3, sentence(4, 80), "b"), (4, sentence(4, 80), "b"), (5, None, "b"), (6, "", None), (7, " \n ", ""),
            (8, sentence(5, 12), None), (None, sentence(6, 20), "a"), (3, sentence(4, 80), "b")]
    # Columns named like results and working columns.
    return spark.createDataFrame([(*row, "old", "old") for row in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules(spark, docs, nothing):
    rows = host_quality.judged(spark, docs).collect()
    assert len(rows) == 10 and {row["row"] for row in rows} == {"old"}
    assert {row["doc_id"] for row in rows if row["base_failed"]} == {5, 6, 7}
    assert host_quality.judged(spark, nothing).count() == 0


def test_hosts_are_rejected_only_on_enough_evidence(spark):
    # Made up: 30 good hosts, one that fails throughout, and one with a single document, which fails.
    rows = [(sentence(100 * host + i, 20), f"good{host}") for host in range(30) for i in range(20)]
    rows += [("too short", "bad")] * 38 + [(sentence(i, 20), "bad") for i in (7001, 7002)] + [("too short", "small")]
    found = host_quality.judged(spark, spark.createDataFrame(rows, "text string, source string")).collect()
    assert {row["source"] for row in found if not row["base_failed"] and not row["kept"]} == {"bad"}
    rates = {row["source"]: row["host_rate"] for row in found}
    assert rates["bad"] > 0.8 and rates["good0"] < 0.05


def test_chance_alone_leaves_hosts_alike(spark):
    # Hosts of four documents, each of which fails with the same chance.
    rng = random.Random(9)
    rows = [(f"h{i // 4}", rng.random() < 0.3) for i in range(4000)]
    rates = [row["rate"] for row in host_quality.host_rates(
        spark.createDataFrame(rows, "host string, base_failed boolean")).collect()]
    assert len(rates) == 1000 and max(rates) < 0.4 and min(rates) > 0.2


def test_repeated_passages_and_strings(spark, docs, nothing):
    rows = {(row["doc_id"], row["n_removed"], row["n_words"]) for row in passages.without_repeats(spark, docs).collect()}
    assert rows == {(1, 60, 120), (2, 60, 110), (3, 80, 80), (4, 80, 80), (5, 0, 0), (6, 0, 0), (7, 0, 0), (8, 0, 12),
                    (None, 0, 20)}
    rows = {row["doc_id"]: row for row in suffix_sort.without_repeats(spark, docs, min_bytes=300).collect()}
    assert rows[1]["n_removed"] == len(sentence(0, 60)) + 2 - 1 and rows[3]["kept"] == b"" and rows[5]["n_bytes"] == 0
    assert suffix_sort.without_repeats(spark, nothing).count() == 0


def test_near_duplicates(spark, docs, nothing):
    rows = {(row["doc_id"], row["component_id"]) for row in simhash.near_duplicates(spark, docs).collect()}
    assert {(3, 3), (4, 3), (5, 5), (6, 5), (7, 5), (8, 8), (None, None)} <= rows
    assert simhash.one_of_each_group(spark, docs).count() == 6
    assert simhash.near_duplicates(spark, nothing).count() == 0


def test_mix_loses_no_document_and_limits_repeats(spark, docs, nothing):
    rows = mixing.mixed(spark, docs, max_repeats=3.0).groupBy("doc_id", "text").count().collect()
    assert len(rows) == 9 and max(row["count"] for row in rows if row["doc_id"] != 3) <= 3
    assert mixing.mixed(spark, nothing).count() == 0


def test_packing(spark, docs, nothing, tmp_path):
    import os
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.packed_sequences(spark, docs, tokenizer, capacity=128).collect()
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 128 and {row["doc_id"] for row in rows} == {1, 2, 3, 4, 5, 6, 7, 8, None}
    assert packing.packed_sequences(spark, nothing, tokenizer).count() == 0


def test_url_rules(spark):
    urls = {"http://a.example.org/es/x": ("example.org/es/", "block"), "http://EXAMPLE.org/en/17?q": ("example.org/en/1", "block"),
            "https://notexample.org/es/": ("org/", "allow"), "http://x.com/de/#top": ("com/de/", "block"),
            "mailto:x": (None, None), None: (None, None)}
    pages = spark.createDataFrame([(url, "old") for url in urls], "url string, path string")
    rows = url_filter.filtered(pages, url_filter.CRAWL_RULES).collect()
    assert all(row["rule"] == urls[row["url"]][0] for row in rows)
    assert all(row["verdict"] == urls[row["url"]][1] for row in rows if row["rule"])
    assert len(rows) == len(urls)


def test_archives_return_every_page(spark):
    # Made-up pages, two with equal payloads and one with line breaks in its address.
    pages = [(1, "http://a/\r\nX: y", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b/%0A", None), (None, "c", "é\r\n\r\n")]
    folder = scratch_folder(spark, "archives")
    packages = warc_zip.write_packages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {row["key"]: row for row in warc_zip.read_packages(packages, folder).collect()}
    assert {(row["key"], row["url"]) for row in rows.values()} == {(key and str(key), url) for key, url, _ in pages}
    assert rows["1"]["record_type"] == "revisit" and rows["1"]["refers_to"] == "2" and rows["1"]["payload_bytes"] == 11
    assert rows["3"]["payload_bytes"] == 0 and rows[None]["payload_bytes"] == len("é\r\n\r\n".encode())
    assert hashlib.sha1(b"").digest().hex() == "da39a3ee5e6b4b0d3255bfef95601890afd80709"


def test_nearest_neighbours(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(200)]
    vectors += [(200 + i, vectors[7][1]) for i in range(15)]
    odd = [(900, None), (901, [0.0] * 4), (902, [float("nan")] * 4), (903, [1.0, None, 1.0, 1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    rows = neighbours.nearest(spark, table, "vec_id % 100 = 0").collect()
    for query in (0, 100, 200):
        target = dict(vectors)[query]
        near = sorted((sum((a - b) ** 2 for a, b in zip(v, target)) ** 0.5, i) for i, v in vectors if i != query)[:10]
        assert [row["vec_id"] for row in sorted(rows, key=lambda r: r["rank"]) if row["query_id"] == query] == [i for _, i in near]


def test_languages(spark):
    rng = random.Random(4)
    words = {"x": ["lorin", "tavo", "misel", "karu"], "y": ["schtor", "wegund", "brecht", "zwolf"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate("xy" * 40)]
    rows += [(100, None, "x"), (101, "12 !", "y"), (102, "tavo", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row["doc_id"]: row for row in language.identified(spark, table, table["doc_id"] % 5 != 0).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:80])
    assert [found[i]["lang_pred"] for i in (100, 101, 102)] == ["und", "und", "x"]
    assert language.identified(spark, table.limit(0), table["doc_id"] > 0).count() == 0
    # One text alone leaves nothing to calibrate on.
    assert language.identified(spark, table.where("doc_id = 1"), table["doc_id"] > 0).first()["lang_pred"] == "y"


def test_calibration_judges_by_texts_that_its_models_have_not_seen():
    counts = pd.DataFrame({"lang": "x", "gram": language.trigrams("abc abd"), "n": 5, "seen": 0})
    assert language.calibrated(counts, pd.DataFrame({"lang": ["x"], "text": ["abc"]})) == (language.SHARPNESS, {})
    counts["seen"] = 4
    _, limits = language.calibrated(counts, pd.DataFrame({"lang": ["x", "z"], "text": ["zzz", "abc"]}))
    assert limits == {"x": pytest.approx(language.Models(counts.assign(n=4)).entropies("zzz")[0])}
