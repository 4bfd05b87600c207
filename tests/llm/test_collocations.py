"""Collocations against counting every phrase in dictionaries, on texts that the test makes up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eduweave.llm import collocations


def brute_force(rows, min_count, top):
    """(lang, rank, phrase, a, l, r, n, score) of every language."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        phrases = {phrase: n for phrase, n in f.items() if len(phrase) > 1 and n >= min_count}
        best = []
        for phrase, a in phrases.items():
            cuts = [(2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if not any(len(other) > len(phrase) and 100 * n >= 80 * a and any(
                    other[i:i + len(phrase)] == phrase for i in range(len(other))) for other, n in phrases.items()):
                best.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = ["a", "B", "ça", "Éa", "d", "e f", "of", "new", "york", "city", "日本"]
    ends = [" ", " ", " ", " ", "\t", "  ", ". ", ", ", "\n", "..."]
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))))
            for _ in range(150)]
    rows += [("en", "the one rare phrase here")] * 12 + [("en", None), ("fr", ""), ("xx", "word")]
    return rows + [("en", "in New York city " * 400), ("fr", "x" * 500 + " y " + "z" * 300)]


@pytest.mark.parametrize("share", [0.0, 0.2, 1.0])
def test_equals_brute_force_whatever_the_sample(spark, rows, share):
    table = spark.createDataFrame([(*row, "old") for row in rows], "lang string, text string, phrase string")
    found = collocations.collocations(spark, table.repartition(3), min_count=8, top=40, sample_share=share)
    assert sorted(tuple(row) for row in found.collect()) == brute_force(rows, 8, 40)


@pytest.mark.parametrize("block", [5, 40, 1 << 21])
def test_blocks_count_every_phrase_once(monkeypatch, rows, block):
    monkeypatch.setattr(collocations, "BLOCK", block)
    # Some blocks are shorter than a word.
    data = "\n".join(text or "" for _, text in rows).encode().lower()
    sizes = Counter()
    for part in collocations.word_blocks("en", data):
        sizes.update({n: int(counts.sum()) for n, (_, counts) in enumerate(collocations.phrase_keys(part), 1)})
    pieces = [len(re.findall(b"[^ \t]+", piece)) for piece in re.split(b"[.,;:!?\n\x0b\x0c\r]", data)]
    assert sizes == {n: sum(max(0, words - n + 1) for words in pieces) for n in range(1, 5)}


def test_no_documents(spark):
    assert collocations.collocations(spark, spark.createDataFrame([], "lang string, text string")).count() == 0
