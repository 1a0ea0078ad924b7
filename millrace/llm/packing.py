"""Packing tokenised documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence. The histogram of piece
lengths decides the packing: lengths are placed longest first, each into the
open pack that is shortest so far, and equal packs are handled together as one
pattern with a count. The histogram has at most ``capacity`` entries whatever
the corpus size, so this step is small. Pieces then take their places in the
patterns by their rank among the pieces of equal length.

A null text is an empty document: just its end token. Rows that share an id are
packed as separate documents.
"""

from __future__ import annotations

import zlib
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.common import as_bytes, as_text, stored
from millrace.llm.token_counts import WORD_UNITS, UnitTable, read_model, word_encoder

PIECES = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                             ("doc_tokens", pa.int64())]))
#: Ranks are counted within this many groups of pieces per length, so that no length meets in one task.
RANK_GROUPS = 512


@lru_cache(maxsize=4)
def _id_table(model: bytes, ranks: bytes) -> UnitTable:
    encode = word_encoder(model, ranks)
    return UnitTable(lambda unit: array("I", encode(unit)).tobytes())


def token_ids(text: str, model: bytes, ranks: bytes) -> bytes:
    """The text's ids as little-endian 32-bit numbers."""
    return b"".join(map(_id_table(model, ranks).__getitem__, WORD_UNITS.findall(text)))


def token_pieces(text: Column, tokenizer: str, folder: str | None = None, capacity: int = 1024,
                 end_id: int = 0) -> Column:
    """Each text's ids and an end id, cut into pieces of at most ``capacity`` ids.

    ``tokenizer`` is the name shared by its ``.json`` and ``.tiktoken`` files.
    """
    model, ranks = (read_model(f"{tokenizer}.{kind}", folder) for kind in ("json", "tiktoken"))
    end = array("I", [end_id]).tobytes()

    @F.arrow_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for raw in as_bytes(texts):
            ids = token_ids(as_text(raw), model, ranks) + end
            parts = [ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
            out.append([{"start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part),
                         "doc_tokens": len(ids) // 4} for i, part in enumerate(parts)])
        return pa.array(out, PIECES)

    return cut(text)


def pack_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns as (count, [(length, pieces of that length in each pack), ...]).

    Lengths go longest first; each goes to the packs with the least content
    that still have room, and opens new packs when none has. A group of equal
    packs is split when only some of them take a piece, so the number of
    patterns stays within a few per length.
    """
    open_packs: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            used = min((u for u in open_packs if u + length <= capacity), default=None)
            if used is None:
                each = capacity // length
                packs, rest = divmod(left, each)
                for count, times in ((packs, each), (1 if rest else 0, rest)):
                    if count:
                        open_packs.setdefault(length * times, []).append((count, [(length, times)]))
                break
            count, content = open_packs[used].pop()
            if not open_packs[used]:
                del open_packs[used]
            # As many pieces as fit go to each pack at once; the last packs may get fewer.
            each = min((capacity - used) // length, max(1, left // count))
            taken = min(count, left // each)
            left -= taken * each
            open_packs.setdefault(used + each * length, []).append((taken, [*content, (length, each)]))
            if count > taken:
                open_packs.setdefault(used, []).append((count - taken, content))
    return [pack for packs in open_packs.values() for pack in packs]


def _slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, ...]]:
    """Rows (length, first rank, end rank, times, first sequence, offset): which ranks of a length go where."""
    rows, sequence, rank = [], 0, {}
    for count, content in patterns:
        offset = 0
        for length, times in content:
            first = rank.get(length, 0)
            rank[length] = first + count * times
            rows.append((length, first, rank[length], times, sequence, offset))
            offset += length * times
        sequence += count
    return rows


def with_rank(pieces: DataFrame, by: str, order: list[str]) -> DataFrame:
    """Adds ``rank``, counting from 0 without gaps among the rows of equal ``by``.

    Rows are numbered within hashed groups, and each group starts where the
    groups before it end. Only the group counts meet in one place.
    """
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)))
    before = Window.partitionBy(by).orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy(by, "rank_group").agg(F.count("*").alias("n"))
              .select(by, "rank_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy(by, "rank_group").orderBy(*order)
    return (grouped.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, [by, "rank_group"])
            .withColumn("rank", F.col("first") + F.col("place"))
            .drop("rank_group", "first", "place"))


def pack_documents(docs: DataFrame, tokenizer: str, folder: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence, at which offset.

    Columns: the id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    spark = docs.sparkSession
    cut = token_pieces(F.col(text_col), tokenizer, folder, capacity, end_id)
    pieces = stored(docs.select(F.col(id_col), F.inline(cut)), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    rows = _slots(pack_patterns(histogram, capacity))
    schema = "length long, first long, end long, times long, sequence long, at long"
    # One row per length holds all its slots, at most a few per length, so the join is on equal lengths.
    slots = (spark.createDataFrame(rows, schema).groupBy("length")
             .agg(F.sort_array(F.collect_list(F.struct("first", "end", "times", "sequence", "at"))).alias("slots")))
    ranked = with_rank(pieces, "length", [id_col, "start", "ids_crc32"]).join(F.broadcast(slots), "length")
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") < s["end"]))[0]
    placed = ranked.withColumn("slot", slot).withColumn("step", F.col("rank") - F.col("slot.first"))
    return placed.select(
        id_col, "start", "length", "ids_crc32", "doc_tokens",
        (F.col("slot.sequence") + F.floor(F.col("step") / F.col("slot.times"))).cast("long").alias("sequence_id"),
        (F.col("slot.at") + F.col("step") % F.col("slot.times") * F.col("length")).alias("offset"))
