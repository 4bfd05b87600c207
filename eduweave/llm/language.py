"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of character trigrams,
counted over all its training texts. The trigrams' probabilities lie in arrays
sorted by hash, one column for each language. A text goes to the language with
the lowest cross-entropy per character. A calibration turns the entropies into a
confidence, and rejects texts that are less likely under their best model than
nearly all labelled texts of its language. It uses models made without a tenth of
the labelled texts, and judges by that tenth: texts that a model has seen look too likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eduweave.llm.columns import packed, unpacked
from eduweave.session import stored

UNDETERMINED = "und"
MAX_GRAMS = 500_000
CALIBRATION_TEXTS = 4000
REJECTED_SHARE = 0.001
#: One labelled text in so many is kept from the models that the calibration uses.
UNSEEN = 10
#: How sharply entropies tell languages apart if there is no text to calibrate on.
SHARPNESS = 10.0
CHUNK = 1 << 19
BITS = 21
LOW = np.int64((1 << BITS) - 1)


def trigrams(text: str) -> np.ndarray:
    """The character trigrams of a text in lower case, each as one number.

    Other characters than letters count as spaces, runs of them as one.
    """
    text = "".join(c if c.isalpha() else " " for c in text.lower()) if not text.isascii() else text.lower()
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    letter = (codes > 127) | ((codes >= 97) & (codes <= 122))
    codes = np.where(letter, codes, 32)
    codes = codes[np.concatenate([[True], letter[1:] | letter[:-1]])]
    return codes[:-2] << 2 * BITS | codes[1:-1] << BITS | codes[2:]


class Models:
    """Kneser-Ney trigram models of all languages, in arrays sorted by gram."""

    def __init__(self, counts: pd.DataFrame) -> None:
        """``counts`` has columns lang, gram and n."""
        self.languages = sorted(counts["lang"].unique())
        grams = np.unique(counts["gram"].to_numpy())
        pairs, tails = np.unique(grams & (LOW << BITS | LOW)), np.unique(grams & LOW)
        contexts = np.unique(grams >> BITS)
        table = {3: grams, 2: pairs, 1: tails}
        shape = len(self.languages)
        self.unknown = np.zeros(shape)
        self.single, self.double, self.triple = (np.zeros((len(table[n]), shape)) for n in (1, 2, 3))
        self.back_one, self.back_two = np.ones((len(np.unique(pairs >> BITS)), shape)), np.ones((len(contexts), shape))
        self.tails, self.pairs, self.grams = tails, pairs, grams
        self.firsts, self.contexts = np.unique(pairs >> BITS), contexts
        for i, language in enumerate(self.languages):
            self._fit(i, counts[counts["lang"] == language])
        self.grams_log = np.log(self.triple).astype(np.float32)

    def _fit(self, i: int, own: pd.DataFrame) -> None:
        """Fill one language's column, from single characters up."""
        gram, n = own["gram"].to_numpy(), own["n"].to_numpy().astype(float)
        # Below the highest order, a gram counts once for each different character before it.
        pair, before = np.unique(gram & (LOW << BITS | LOW), return_counts=True)
        tail, ahead = np.unique(pair & LOW, return_counts=True)
        self.unknown[i] = 1 / (len(self.tails) + 1)
        off, total = _discount(ahead), ahead.sum()
        self.single[:, i] = self.unknown[i] * off * len(tail) / total
        self.single[np.searchsorted(self.tails, tail), i] += (ahead - off) / total
        self.double[:, i] = self._level(self.firsts, self.back_one, i, self.pairs, pair, before,
                                        self.single[np.searchsorted(self.tails, self.pairs & LOW), i])
        lower = self.double[np.searchsorted(self.pairs, self.grams & (LOW << BITS | LOW)), i]
        self.triple[:, i] = self._level(self.contexts, self.back_two, i, self.grams, gram, n, lower)

    @staticmethod
    def _level(contexts: np.ndarray, back: np.ndarray, i: int, grams: np.ndarray, own: np.ndarray,
               n: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Discounted counts, with what was taken off spread by the lower order."""
        off = _discount(n)
        at = np.searchsorted(contexts, own >> BITS)
        total = np.bincount(at, n, len(contexts))
        kinds = np.bincount(at, minlength=len(contexts))
        known = total > 0
        back[known, i] = off * kinds[known] / total[known]
        probability = back[np.searchsorted(contexts, grams >> BITS), i] * lower
        probability[np.searchsorted(grams, own)] += (n - off) / total[at]
        return probability

    def entropies(self, text: str) -> np.ndarray:
        """Nats per character of a whole text under each language's model."""
        total, count = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), CHUNK):
            grams = trigrams(text[at:at + CHUNK])
            place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            known = self.grams[place] == grams
            total += self.grams_log[place[known]].sum(0, dtype=np.float64)
            if not known.all():
                total += np.log(self._backed_off(grams[~known])).sum(0)
            count += len(grams)
        return -total / max(count, 1)

    def _backed_off(self, grams: np.ndarray) -> np.ndarray:
        """Probabilities of trigrams that no language has."""
        pairs = grams & (LOW << BITS | LOW)
        single = _looked_up(self.tails, self.single, grams & LOW, self.unknown)
        double = _looked_up(self.firsts, self.back_one, pairs >> BITS, 1.0) * single
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        double = np.where((self.pairs[place] == pairs)[:, None], self.double[place], double)
        return _looked_up(self.contexts, self.back_two, grams >> BITS, 1.0) * double


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray | float) -> np.ndarray:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[place] == wanted)[:, None], values[place], other)


def _discount(counts: np.ndarray) -> float:
    """What each count gives up, from how many are 1 and 2."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once and twice else 0.5


def gram_counts(texts: DataFrame, max_grams: int = MAX_GRAMS) -> DataFrame:
    """(lang, gram, n, seen) over all ``texts`` (lang, text, unseen); of each language the most frequent ``max_grams``.

    ``n`` counts a trigram in all texts, ``seen`` in those that aren't ``unseen``.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (language, unseen), group in batch.groupby(["lang", "unseen"]):
                waiting, size = [], 0
                for text in [*group["text"], None]:
                    if text is None or size > CHUNK:
                        if waiting:
                            grams, n = np.unique(np.concatenate(waiting), return_counts=True)
                            yield pd.DataFrame({"lang": language, "gram": grams, "n": n, "seen": 0 if unseen else n})
                        waiting, size = [], 0
                    for at in range(0, len(text or ""), CHUNK):
                        waiting.append(trigrams(text[at:at + CHUNK]))
                        size += len(waiting[-1])

    counts = texts.select("lang", "unseen", "text").mapInPandas(counted, "lang string, gram long, n long, seen long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_grams).drop("rank")


def _confidence(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    """Shares of belief in each language."""
    weights = np.exp(-sharpness * (entropies - entropies.min(-1, keepdims=True)))
    return weights / weights.sum(-1, keepdims=True)


def calibrated(counts: pd.DataFrame, labelled: pd.DataFrame) -> tuple[float, dict[str, float]]:
    """How sharply entropies tell languages apart, and each language's highest plausible entropy.

    ``labelled`` texts are judged by models of the ``seen`` counts, which they aren't part of.
    A language without such texts has no highest entropy.
    """
    seen = counts[counts["seen"] > 0]
    labelled = labelled[labelled["lang"].isin(seen["lang"].unique())]
    if not len(labelled):
        return SHARPNESS, {}
    models = Models(seen.assign(n=seen["seen"]))
    entropies = np.stack([models.entropies(text) for text in labelled["text"]])
    truth = np.searchsorted(models.languages, labelled["lang"])
    steps = np.geomspace(1, 1000, 40)
    likely = [np.log(_confidence(entropies, step)[np.arange(len(truth)), truth] + 1e-9).mean() for step in steps]
    own = entropies[np.arange(len(truth)), truth]
    limits = {models.languages[i]: float(np.quantile(own[truth == i], 1 - REJECTED_SHARE)) for i in np.unique(truth)}
    return float(steps[int(np.argmax(likely))]), limits


def identified(spark: SparkSession, docs: DataFrame, training: Column, text: str = "text", lang: str = "lang",
               keep: list[str] | None = None, max_grams: int = MAX_GRAMS,
               calibration_texts: int = CALIBRATION_TEXTS) -> DataFrame:
    """Every document with ``lang_pred``, ``score`` from 0 to 1 and ``plausible``.

    Learns from the rows for which ``training`` holds and ``lang`` isn't null:
    the models from all of them, the calibration from a tenth, at most
    ``calibration_texts``, chosen by a hash of the text. ``lang_pred`` is a
    learned language; it is ``und``, with score 0, for null texts, texts without
    a letter, and if there is nothing to learn from. ``plausible`` is false for
    those, and for texts that fit even the best model unusually badly.
    """
    known = docs.where(training & F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where(F.col("text").rlike(r"\p{L}"))
    known = known.withColumn("unseen", F.pmod(F.xxhash64(F.lit("unseen"), "text"), F.lit(UNSEEN)) == 0)
    counts = stored(spark, gram_counts(known, max_grams), "grams").toPandas()
    if len(counts):
        models = Models(counts)
        # Only hashes are ordered; the texts are fetched once the last hash of the sample is known.
        short = known.where(F.col("unseen") & (F.octet_length("text") <= CHUNK)).withColumn("order", F.xxhash64("text"))
        last = short.select("order").distinct().orderBy("order").limit(calibration_texts).agg(F.max("order")).first()[0]
        sample = short.where(F.col("order") <= F.lit(last)).limit(calibration_texts).toPandas()
        sharpness, limits = calibrated(counts, sample)
        limits = np.array([limits.get(language, np.inf) for language in models.languages])
        shared = spark.sparkContext.broadcast((models, sharpness, limits))

    @F.pandas_udf("lang_pred string, score double, plausible boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, sharpness, limits = shared.value if len(counts) else (None, 0.0, None)
        for texts in batches:
            rows = []
            for value in texts:
                if own is None or not value or not any(map(str.isalpha, value)):
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                entropies = own.entropies(value)
                best = int(entropies.argmin())
                rows.append((own.languages[best], float(_confidence(entropies, sharpness)[best]),
                             bool(entropies[best] <= limits[best])))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "plausible"])

    df = packed(docs, keep, result=judged(F.col(text)))
    return unpacked(df.select("row", "result.*"), "lang_pred", "score", "plausible")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", F.coalesce(fold == 0, F.lit(False)))
    return identified(spark, docs, ~F.col("held_out") & F.col("doc_id").isNotNull(), keep=["doc_id", "held_out"])
