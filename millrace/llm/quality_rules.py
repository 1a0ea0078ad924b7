"""Rejecting documents whose make-up differs from their language's.

Two histograms describe a document: its characters by class, and its words by
a list of common words. Both are compared with the average document of the
same language by Jensen-Shannon distance. Repetition and length have plain
limits of their own. Everything is built from DataFrame functions.

A reference needs enough words to be meaningful; languages with fewer, and
documents without a language, are compared with the average of all documents.
Null texts have no words and fail the length limit. Rows are judged one by
one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.common import stored

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "der", "die", "und", "den", "das", "ist", "mit",
                "la", "de", "le", "les", "des", "et", "en", "un", "que", "el", "los", "las", "se", "del", "por"]

REPEAT_WINDOW = 3
#: Up to this many repeated windows of a document are looked up one by one.
FEW_REPEATS = 32

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.2
#: Below this many words the common-word histogram says too little.
MIN_WORDS_FOR_HISTOGRAM = 120
MIN_REFERENCE_WORDS = 10_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    # Splitting at a plain space is several times faster than at a pattern.
    spaced = reduce(lambda t, white: F.replace(t, F.lit(white), F.lit(" ")), "\t\n\x0b\f\r", text)
    return F.array_remove(F.split(spaced, " "), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    return bound(lines, lambda some: F.size(some) - F.size(F.array_distinct(some)))


def window_hashes(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """One hash per window of consecutive words; a text with fewer words has none."""
    starts = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window))))
    return F.when(F.size(words) >= window, hashes).otherwise(F.array().cast("array<long>"))


def repeated_words(hashes: Column, repeats: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window found twice or more, given all windows' hashes and the repeated ones.

    The places of repeated windows are sorted, and each adds the words up to
    the next one. A few repeated hashes are looked up directly; if there are
    many, windows are sorted by hash, so that equal ones are neighbours.
    """
    def neighbours(s: Column) -> Column:
        same = lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"])
        return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    direct = F.array_compact(F.transform(hashes, lambda x, i: F.when(F.array_contains(repeats, x), i)))
    placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return (F.when(F.size(repeats) == 0, 0).when(F.size(repeats) <= FEW_REPEATS, bound(direct, covered))
            .otherwise(bound(placed, lambda s: bound(neighbours(s), covered))))


def document_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """Replaces the text with the counts that the rules use.

    The steps are separate, so that each array is worked out once per document.
    """
    text, count = F.col(text_col), lambda pattern: F.regexp_count(text_col, F.lit(pattern))
    split = docs.withColumn(text_col, F.coalesce(text, F.lit(""))).withColumn("words", words_of(text))
    hashed = split.withColumn("hashes", window_hashes(F.col("words"))).withColumn("sorted", F.sort_array("hashes"))
    repeats = F.filter("sorted", lambda x, i: F.coalesce(x == F.get("sorted", i - 1), F.lit(False)))
    common = F.filter("words", lambda word: word.isin(COMMON_WORDS))
    ready = hashed.withColumns({"repeats": F.array_distinct(repeats), "common": common})
    counted = ready.withColumns({
        "n_words": F.size("words").cast("long"), "n_chars": F.length(text), "n_bytes": F.octet_length(text),
        "word_chars": F.length(F.array_join("words", "")).cast("long"), "n_symbols": count("[#*$%&|<>]").cast("long"),
        "n_marks": count("""[0-9.,;:!?'"()-]"""), "n_dup_lines": repeated_lines(text).cast("long"),
        "n_repeat_words": repeated_words(F.col("hashes"), F.col("repeats")).cast("long"),
        "common": F.concat(F.array(F.size("words") - F.size("common")), F.transform(
            F.array(*map(F.lit, COMMON_WORDS)), lambda word: F.size(F.filter("common", lambda own: own == word))))})
    return counted.drop(text_col, "words", "hashes", "sorted", "repeats")


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; no counts give no shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return bound(total, lambda n: F.when(n > 0, F.transform(counts, lambda x: x / n)))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 for equal ones, 1 for disjoint ones."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)))


def _histograms(counts: DataFrame) -> DataFrame:
    """Adds the shares of character classes and of common words."""
    beyond_ascii = F.col("n_bytes") - F.col("n_chars")
    letters = F.greatest(F.col("word_chars") - F.col("n_symbols") - F.col("n_marks") - beyond_ascii, F.lit(0))
    classes = F.array(*(c.cast("double") for c in (
        F.col("n_chars") - F.col("word_chars"), F.col("n_symbols"), F.col("n_marks"), beyond_ascii, letters)))
    return counts.withColumns({"classes": shares(classes), "words": shares(F.col("common").cast("array<double>"))})


def language_references(documents: DataFrame) -> DataFrame:
    """One row per language: the typical histograms of its documents within the plain limits.

    Character classes take the median, which a minority of junk does not move;
    common words are too rare for that and take the mean.
    """
    sizes = {"classes": 5, "words": len(COMMON_WORDS) + 1}
    cells = [(kind, i) for kind, size in sizes.items() for i in range(size)]
    typical = {"classes": lambda share: F.percentile_approx(share, 0.5, 1000), "words": F.avg}
    sums = documents.where(~F.col("base_failed")).groupBy("lang").agg(
        F.sum("n_words").alias("n_words"), *(typical[kind](F.col(kind)[i]).alias(f"{kind}{i}") for kind, i in cells))
    everything = Window.partitionBy(F.lit(0))  # one row per language
    own = F.coalesce(F.col("n_words") >= MIN_REFERENCE_WORDS, F.lit(False)) & (F.col("lang") != "")
    pooled = lambda cell: F.sum(F.col(cell) * F.col("n_words")).over(everything)
    pick = lambda cell: F.coalesce(F.when(own, F.col(cell)).otherwise(pooled(cell)), F.lit(0.0))
    return sums.select("lang", *(shares(F.array(*(pick(f"{kind}{i}") for i in range(size)))).alias(f"{kind}_reference")
                                 for kind, size in sizes.items()))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: id, the counts, base_failed, both distances and kept."""
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(lang_col, F.lit("")).alias("lang"),
                        F.col(text_col).alias("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    found = _histograms(stored(document_counts(found, "text"), "document-counts")).withColumn("base_failed", failed)
    judged = found.join(language_references(found), "lang", "left").withColumns({
        "class_distance": divergence(F.col("classes"), F.col("classes_reference")),
        "word_distance": F.when(F.col("n_words") >= MIN_WORDS_FOR_HISTOGRAM,
                                F.coalesce(divergence(F.col("words"), F.col("words_reference")), F.lit(1.0)))})
    near = (F.coalesce(F.col("class_distance") <= MAX_CLASS_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True)))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "class_distance", "word_distance", (~F.col("base_failed") & near).alias("kept"))
