"""The filter audit compared with running every order of the filters document by document."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from millrace.llm import filter_audit


def plain_audit(docs, filters):
    """docs: (part, set of failed filters, good, toxic)."""
    result = {}
    for part in {doc[0] or "" for doc in docs}:
        own = [doc for doc in docs if (doc[0] or "") == part]
        shapley = dict.fromkeys(filters, 0)
        for order in map("".join, permutations(filters)):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [doc for doc in left if letter in doc[1]]
                kept = [doc for doc in left if letter not in doc[1]]
                shapley[letter] += len(gone)
                result[part, order, step] = [len(kept), len(gone), sum(letter in doc[1] for doc in own) - len(gone),
                                             sum(doc[1] == {letter} for doc in own), sum(bool(doc[2]) for doc in gone),
                                             sum(bool(doc[3]) for doc in gone)]
                left = kept
        for (at, order, step), row in result.items():
            if at == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in result.items()}


def test_audit_equals_running_every_order(spark):
    rng = random.Random(2)
    docs = [(rng.choice(["en", "de", "", None]), {x for x in "ABCD" if rng.random() < 0.3},
             rng.choice([True, False, None]), rng.random() < 0.2) for _ in range(300)] + [("fr", set(), None, None)]
    rows = [(part, sum(1 << "ABCD".index(x) for x in failed), good, toxic, "x") for part, failed, good, toxic in docs]
    marked = spark.createDataFrame(rows, "part string, mask int, good boolean, toxic boolean, count string")
    got = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.audit_filters(marked, "ABCD").collect()}
    assert got == plain_audit(docs, "ABCD")


def test_no_documents_give_no_rows(spark):
    marked = spark.createDataFrame([], "part string, mask int, good boolean, toxic boolean")
    assert filter_audit.audit_filters(marked, "AB").count() == 0


def test_text_faults_equal_a_plain_check(make_docs, odd_texts):
    texts = odd_texts + ["A" * 3 + "b" * 97, "A" * 4 + "é" * 96, "w " * 199, " ".join(map(str, range(200))), "a|b"]
    got = make_docs(texts).select("doc_id", filter_audit.text_faults(F.col("text")).alias("faults")).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        words = text.encode().split()
        want = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
                any(c in "#$%&*|" for c in text)]
        assert row.faults == sum(fault << i for i, fault in enumerate(want)), text[:50]


def test_repeats_are_later_copies(make_docs):
    docs = make_docs(["x", "y", "x", None, "", "x", "z"], ids=[5, 6, 7, 8, 9, 5, None])
    got = sorted((row.doc_id or -1, row.repeats) for row in filter_audit.repeats(docs).collect())
    assert got == [(-1, False), (5, False), (5, False), (6, False), (7, True), (8, False), (9, True)]
