"""Language identification by mixture inference over byte n-grams.

Training counts hashed n-grams per language over all labelled documents. A
document is taken as a mixture: expectation-maximisation finds the share of
each language that makes its n-grams most likely. Languages are added to a
document's set only while the gain in likelihood outweighs a penalty, so a
few borrowed words do not make a document bilingual.

The result is the whole set with its shares. The main language is the one with
the largest share, and its score is that share. Null texts and texts without a
letter have no language: their main one is ``und`` with score 0. Without any
labelled document that holds for every text. Rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import as_bytes, as_text

NGRAM = 3
BUCKETS = 1 << 15
ROUNDS = 25
#: What one more language must gain, in units of the logarithm of the n-gram count. N-grams overlap, so it exceeds the usual half.
PENALTY = 2.0 * NGRAM
#: Count tables that a training task holds before it passes them on.
HELD_LANGUAGES = 64

MODEL = "lang string, bucket int, n long"


def ngrams(raw: bytes) -> np.ndarray:
    """Hashed n-grams of the text, its ASCII letters in lower case."""
    codes = np.frombuffer(b" " + raw.lower() + b" ", np.uint8).astype(np.uint32)
    mixed = codes[: len(codes) - NGRAM + 1].copy()
    for i in range(1, NGRAM):
        mixed = mixed * np.uint32(0x01000193) ^ codes[i : len(codes) - NGRAM + 1 + i]
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def ngram_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each hashed n-gram occurs in each language's documents: lang, bucket, n."""

    def emit(tables: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, counts in tables.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])],
                ["lang", "bucket", "n"])
        tables.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, raw in zip(batch.column(1).to_pylist(), as_bytes(batch.column(0))):
                if lang not in tables and len(tables) >= HELD_LANGUAGES:
                    yield from emit(tables)
                counts = tables.setdefault(lang, np.zeros(BUCKETS, np.int64))
                np.add.at(counts, ngrams(raw), 1)
        yield from emit(tables)

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, lang_col)
    return labelled.mapInArrow(count, MODEL).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def language_model(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, and each one's smoothed n-gram probabilities.

    The table has BUCKETS entries per language, so its size is set by the
    number of languages and not by the corpus.
    """
    rows = counts.toArrow()
    langs = sorted(set(rows["lang"].to_pylist()))
    table = np.zeros((len(langs), BUCKETS))
    place = {lang: i for i, lang in enumerate(langs)}
    table[[place[lang] for lang in rows["lang"].to_pylist()], rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return langs, (table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)


def fit_mixture(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages that maximise the document's likelihood, and its logarithm."""
    shares = np.full(len(likelihood), 1 / len(likelihood))
    total = counts.sum()
    for _ in range(ROUNDS if len(likelihood) > 1 else 0):
        before = shares
        shares = shares * (likelihood @ (counts / (shares @ likelihood))) / total
        if np.abs(shares - before).max() < 1e-3:
            break
    return shares, float(counts @ np.log(shares @ likelihood))


def choose_languages(likelihood: np.ndarray, counts: np.ndarray) -> list[tuple[int, float]]:
    """The best language set with shares, largest first."""
    full, _ = fit_mixture(likelihood, counts)
    order, penalty = np.argsort(-full, kind="stable"), PENALTY * np.log(counts.sum() + 1)
    best = (order[:1], np.ones(1), fit_mixture(likelihood[order[:1]], counts)[1])
    for size in range(2, len(order) + 1):
        shares, fit = fit_mixture(likelihood[order[:size]], counts)
        if fit - best[2] <= penalty:
            break
        best = (order[:size], shares, fit)
    return [(int(best[0][i]), float(min(best[1][i], 1.0))) for i in np.argsort(-best[1], kind="stable")]


def detect_languages(text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """Each text's languages as an array of (lang, share), largest share first; empty without a letter."""
    langs, table = model

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def detect(texts: pa.Array) -> pa.Array:
        out = []
        for raw in as_bytes(texts):
            if not langs or not any(map(str.isalpha, as_text(raw))):
                out.append([])
                continue
            buckets = np.bincount(ngrams(raw), minlength=BUCKETS)
            used = np.flatnonzero(buckets)
            out.append([{"lang": langs[i], "share": share} for i, share in choose_languages(table[:, used], buckets[used])])
        return pa.array(out, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    return detect(text)


def main_language(languages: Column) -> Column:
    """The language with the largest share, as a struct of lang and score."""
    return F.struct(F.coalesce(F.get(languages, F.lit(0))["lang"], F.lit("und")).alias("lang"),
                    F.coalesce(F.get(languages, F.lit(0))["share"], F.lit(0.0)).alias("score"))
