"""Spelling variants: words that differ from a more frequent word by one letter.

Two words one edit apart share at least one of any two bigrams that don't
overlap. So every word names two of its rare bigrams, its pivots, chosen by
dynamic programming over their positions, and looks them up among the rare
bigrams of the other words. A shared bigram counts only where the positions
allow it: the edit lies on one side of it, in one half of that side, and all
letters outside that half must agree. What is left is verified by edit distance.

Rare means first in one order of all bigrams, by frequency. A word's gram
prefix is its three rarest bigrams; two of them never overlap. Of two words,
the one whose prefix ends earlier in that order finds its surviving pivot in
the prefix of the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored

#: Shortest word with two bigrams that don't overlap.
SHORTEST = 4
PREFIX_GRAMS = 3
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and everything else as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, word) per run of Latin letters in every text, A to Z lower-cased. Null texts have none."""
    runs = F.split(lower_ascii(F.col(text_col)), "[^a-zÀ-ÿ]+")
    return docs.select(F.col(id_col), F.explode(runs).alias("word")).where("word != ''")


def pivots(word: str, grams: list[int], counts: dict[str, int]) -> tuple[int, int]:
    """The two positions of ``grams``, at least two apart, whose bigrams are rarest together."""
    none = (math.inf, -1)
    cheapest, pair = [none, none], (math.inf, -1, -1)
    for at in range(len(word) - 1):
        cost = counts[word[at:at + 2]] if at in grams else math.inf
        pair = min(pair, (cheapest[-2][0] + cost, cheapest[-2][1], at))
        cheapest.append(min(cheapest[-1], (cost, at)))
    return pair[1:]


def gram_keys(word: str, at: int, longer: int = 0) -> Iterator[int]:
    """What stays of a word with the bigram at ``at`` when a part beside it is left out, as 64-bit hashes.

    The part is half of what lies on one side of the bigram. Places are those
    of a word shorter by ``longer``, so that two words whose lengths differ by
    that get an equal key if they agree outside the part.
    """
    size = len(word) - longer
    for start, end in ((0, at - longer), (at + 2, size)):
        middle = (start + end) // 2
        for low, high in ((start, middle), (middle, end)) if end - start > 1 else ((start, end),):
            if start <= end and low <= high + longer:
                yield xxhash.xxh64_intdigest(f"{size}:{low}:{high}:{word[:low]}{word[high + longer:]}") - (1 << 63)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), a before b, of words that differ by one inserted, deleted or replaced code point.

    ``words`` has the columns word and n, without repeated words, each of
    four letters or more. The table of bigrams that every task gets is as
    large as the square of the alphabet: 8,100 for ``text_words``.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2)))
    counts = dict(words.select(pair.alias("gram")).groupBy("gram").count().collect())
    rank = {gram: i for i, gram in enumerate(sorted(counts, key=lambda gram: (counts[gram], gram)))}
    schema = pa.schema([("key", pa.int64()), ("word", pa.string()), ("pivot", pa.bool_())])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                found, owners, kinds = [], [], []
                for word in batch.column(0).slice(start, 4096).to_pylist():
                    order = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
                    last = sorted(order)[PREFIX_GRAMS - 1]
                    prefix = [i for i, place in enumerate(order) if place <= last]
                    own = {key for at in pivots(word, prefix, counts) for key in gram_keys(word, at)}
                    others = {key for at in prefix for longer in (-1, 0, 1) for key in gram_keys(word, at, longer)}
                    found += [*own, *others]
                    owners += [word] * (len(own) + len(others))
                    kinds += [True] * len(own) + [False] * len(others)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(owners), pa.array(kinds)], schema=schema)

    entries = stored(words.select("word").mapInArrow(keys, "key long, word string, pivot boolean"), "gram-keys")
    own = entries.where("pivot").select("key", F.col("word").alias("one"))
    met = own.join(entries.where("not pivot").select("key", F.col("word").alias("other")), "key")
    near = met.where((F.col("one") != F.col("other")) & (F.levenshtein("one", "other", 1) == 1))
    return near.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Every word of ``forms`` with the last form it leads to. Each round doubles the steps taken."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        if not further.where("moved").head(1):
            return further.select("word", "root")
        ways = further.drop("moved")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each frequent word with its number of near words and the more frequent form it is a variant of.

    ``words`` has one row per occurrence, in the column ``word``; other
    columns don't matter, null words don't count, and repeated rows count as
    often as they occur. Words of ``min_length`` code points and ``min_count``
    occurrences or more are returned: word, n (occurrences), form (the near
    word with the largest n, of several the first in code-point order, if that
    n is at least ``ratio`` times the word's; else null), root (where the chain
    of forms ends), n_near and form_n. No words give no rows.
    """
    if min_length < SHORTEST or ratio < 2:
        raise ValueError(f"words need {SHORTEST} letters or more, and forms twice the word's count or more")
    known = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= min_count), "word-counts")
    pairs = stored(near_words(known), "near-words")
    sides = pairs.unionByName(pairs.select(F.col("a").alias("b"), F.col("b").alias("a")))
    near = sides.join(known.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    has_form = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
