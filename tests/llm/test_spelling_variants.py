"""Spelling variants compared with a search over all pairs of made-up words."""

import random
import re
from collections import Counter

from millrace.llm.spelling_variants import spelling_variants, text_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(counts):
    known = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in known if one_edit(word, other)] for word in known}
    form = {}
    for word, others in near.items():
        if others and known[best := min(others, key=lambda o: (-known[o], o))] >= 2 * known[word]:
            form[word] = best
    rows = {}
    for word, n in known.items():
        root = word
        while root in form:
            root = form[root]
        rows[word] = (form.get(word), root, n, len(near[word]), known.get(form.get(word)))
    return rows


def test_variants_equal_a_search_over_all_pairs(spark):
    rng = random.Random(4)
    counts = Counter()
    for _ in range(120):
        word = "".join(rng.choices("abcéÀ", k=rng.randint(4, 9)))
        counts[word] += rng.randint(1, 60)
        for _ in range(8):
            at, more = rng.randrange(max(len(word), 1)), rng.choice(["", "a", "b", "ba"])
            word = word[:at] + more + word[at + 1:]
            counts[word] += rng.randint(1, 12)
    words = spark.createDataFrame([(word, 0, 0.5) for word, n in counts.items() for _ in range(n)] + [(None, 1, 1.5)],
                                  "word string, n int, form double")
    got = {row.word: tuple(row)[1:] for row in spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    want = plain_variants(counts)
    assert got == want
    assert sum(row[0] is not None for row in want.values()) > 50 and sum(row[0] is None for row in want.values()) > 50


def test_words_are_runs_of_latin_letters(make_docs, odd_texts):
    texts = odd_texts + ["İstanbul KÖLN Kelvin don't x9y", "ÀÉ÷×ÿ Ā"]
    rows = text_words(make_docs(texts)).collect()
    want = Counter((i, "".join(c.lower() if c.isascii() else c for c in run))
                   for i, text in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert Counter((row.doc_id, row.word) for row in rows) == want


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("alone",)] * 3, "word string")).collect()[0].root == "alone"
