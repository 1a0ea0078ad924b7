"""How a set of document filters interact, over every order in which they could run.

A document's failures form a mask with one bit per filter. The mask alone
decides what each step of each order does to the document, so every mask has
one big integer whose fields hold the outcomes of all steps of all orders.
The sum of these integers over the documents of a part counts every outcome at
once. A field has 64 bits, so no count can run into the next field.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import as_bytes, stored

FIELD_BYTES = 8
#: What a step can do to a document: pass it on, remove it, or find a fault in one that is already gone.
OUTCOMES = ("kept", "removed", "redundant")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
#: Bytes of a code point after its first.
LATER_BYTES = bytes(range(0x80, 0xC0))
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_faults(text: Column, min_words: int = 200, min_distinct: int = 50, max_capitals: int = 3) -> Column:
    """A mask of a text's faults; a null text counts as empty.

    Bit 0: under ``min_words`` words. Bit 1: under ``min_distinct`` percent of
    them distinct. Bit 2: over ``max_capitals`` percent of the code points are
    A to Z. Bit 3: a symbol of ``SYMBOLS`` occurs.
    """

    @F.arrow_udf("int")
    def faults(texts: pa.Array) -> pa.Array:
        found = []
        for raw in as_bytes(texts):
            words = raw.split()
            points = len(raw.translate(None, LATER_BYTES))
            found.append((len(words) < min_words) | (100 * len(set(words)) < min_distinct * len(words)) << 1
                         | (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > max_capitals * points) << 2
                         | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)
        return pa.array(found, pa.int32())

    return faults(text)


def repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with ``repeats``: whether a document with a smaller id has the same text.

    Null texts count as empty, and a document without an id repeats nothing.
    Texts are compared by SHA-256. The first of each text is found by partial
    aggregation and joined back by id, so copies of one text don't meet in one task.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    rows = stored(docs.withColumn("text_digest", digest).drop(text_col), "text-digests")
    first = rows.groupBy("text_digest").agg(F.min(id_col).alias(id_col)).withColumn("is_first", F.lit(True))
    return (rows.join(first, ["text_digest", id_col], "left")
            .withColumn("repeats", F.col("is_first").isNull() & F.col(id_col).isNotNull()).drop("text_digest", "is_first"))


@cache
def packed_outcomes(filters: int) -> list[int]:
    """For every mask, the integer whose fields are 1 for what each step of each order does, by outcome, order and step."""
    orders, packed = list(permutations(range(filters))), []
    for mask in range(1 << filters):
        fields = np.zeros((len(OUTCOMES), len(orders), filters), "<u8")
        for row, order in enumerate(orders):
            gone = False
            for step, number in enumerate(order):
                fails = bool(mask >> number & 1)
                if fails or not gone:
                    fields[2 if gone else 1 if fails else 0, row, step] = 1
                gone |= fails
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return packed


def audit_filters(docs: DataFrame, filters: str) -> DataFrame:
    """Per part, order of the filters and step: what the step does to the part's documents.

    ``docs`` has the columns part, mask (bit i: the document fails the filter
    named by letter i of ``filters``), good and toxic (booleans, null counts as
    false). One row (part, filter_order, step) holds counts of documents: kept
    after the step, removed by it, redundant (failing it, but removed before),
    unique_fails (failing only this filter), good_lost and toxic_lost (removed
    by it), and shapley: removed by this filter, summed over all orders. Only
    parts with documents have rows; a null part counts as an empty name.
    """
    flags = [F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("good", "toxic")]
    counted = docs.select(F.coalesce("part", F.lit("")).alias("part"), "mask", *flags).groupBy("part", "mask", "good", "toxic").count()
    names = ["".join(order) for order in permutations(filters)]
    size = len(filters)

    def unpacked(total: int) -> np.ndarray:
        fields = len(OUTCOMES) * len(names) * size
        return np.frombuffer(total.to_bytes(fields * FIELD_BYTES, "little"), "<u8").reshape(len(OUTCOMES), len(names), size).astype(np.int64)

    def audit(rows: pa.Table) -> pa.Table:
        everyone = good = toxic = 0
        packed = packed_outcomes(size)
        for row in rows.to_pylist():
            share = row["count"] * packed[row["mask"]]
            everyone += share
            good += share * row["good"]
            toxic += share * row["toxic"]
        kept, removed, redundant = unpacked(everyone)
        letter = np.array([[filters.index(x) for x in name] for name in names])
        alone = {name[-1]: removed[i, -1] for i, name in enumerate(names)}
        unique = np.array([alone[x] for x in filters])[letter]
        shapley = np.bincount(letter.ravel(), removed.ravel(), size).astype(np.int64)[letter]
        counts = [kept, removed, redundant, unique, unpacked(good)[1], unpacked(toxic)[1], shapley]
        return pa.table({"part": [rows["part"][0].as_py()] * letter.size, "filter_order": np.repeat(names, size),
                         "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(names)),
                         **{name: count.ravel() for name, count in zip(COUNTS, counts)}})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return counted.groupBy("part").applyInArrow(audit, schema)
