"""Removing word sequences that an earlier document already holds.

The unit is a window of ``window`` consecutive words. A window is removed if
the same words also stand in a document with a smaller id. Comparing every
window of a corpus would move many times its size, so texts are first parsed
by recompression: runs of a word, and then pairs of neighbours, are replaced
by symbols, round after round. A symbol's name is a hash of what it stands
for, so that all tasks name equal sequences alike without exchanging a
dictionary. Each symbol also carries the stretch of words that its making
depended on. Wherever that stretch recurs, the same symbol stands there.

Each window is filed under the longest symbol whose stretch lies inside it, or
of equally long ones the smallest-named. Neighbouring windows filed under one symbol form a block, and only blocks
are compared:

1. A symbol found in one place only settles its block: nothing repeats.
2. Equal blocks repeat as a whole, so all but the first one's windows go.
3. What is left are first blocks whose symbol also stands in other
   surroundings. A window reaches at least half of its remaining length to one
   side of the symbol, so it can only repeat where the words on that side do.
   The windows of blocks that share a side are compared one by one.

Null and short texts have no windows. Documents without an id are kept whole
and do not affect others; rows that share an id never affect each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import as_bytes, stored

PAIR_ROUNDS = 5
#: Words that are parsed together.
BATCH_WORDS = 200_000

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, one to one."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def sequence_hashes(words: np.ndarray, base: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any stretches [start, end) of the words."""
    inverse = pow(base, -1, 1 << 64)
    powers, back = (np.cumprod(np.concatenate([np.ones(1, U), np.full(len(words), x, U)])) for x in (base, inverse))
    sums = np.concatenate([np.zeros(1, U), np.cumsum(words * powers[:-1])])
    return lambda start, end: mix((sums[end] - sums[start]) * back[start] + (end - start).astype(U))


def parse(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of the word hashes: names, numbers of words, and the stretch [low, high) that each depends on."""
    edge = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
    stop = np.concatenate([edge[1:], [len(words)]])
    size = stop - edge
    names = np.where(stop - edge > 1, mix(words[edge] + (stop - edge).astype(U) * U(BASES[0])), words[edge])
    low, high = edge - 1, stop + 1
    for step in range(PAIR_ROUNDS):
        # Each name is a left or a right part in this round; a left part followed by a right part is a pair.
        left = (mix(names + U(BASES[1] * (step + 1) % (1 << 64))) & U(1)).astype(bool)
        pair = np.concatenate([left[:-1] & ~left[1:], [False]])
        after = np.concatenate([np.arange(1, len(names)), [len(names) - 1]])
        second = np.concatenate([[False], pair[:-1]])
        new_low = np.where(left, low, np.concatenate([low[:1], low[:-1]]))
        names = np.where(pair, mix(names * U(BASES[0]) + names[after]), names)
        size = np.where(pair, size + size[after], size)
        high = np.where(left, high[after], high)
        names, size, low, high = (part[~second] for part in (names, size, new_low, high))
    return names, size, low, high


def file_windows(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the windows at the given starts: the name each is filed under, which symbol that is (-1: none), and its sides.

    The sides are two 16-bit hashes: of the symbol's stretch with the words
    before it, and with the words after it, as far as half of what a window
    has room for.
    """
    names, size, low, high = parse(words)
    # The longest symbol comes first: short ones stand in many places that share nothing else.
    order = (U(15) - np.minimum(size, 15).astype(U)) << U(60) | names >> U(4)
    first = np.searchsorted(low, starts, "left")
    last = np.searchsorted(high, starts + window, "right") - 1
    width = last - first + 1
    symbol = np.full(len(starts), -1)
    table, span = np.arange(len(names)), 1
    while (width >= span).any():
        # table[i] is the first in order among the ``span`` symbols from i on, the leftmost of equals.
        now = (width >= span) & (width < 2 * span)
        a, b = table[first[now]], table[last[now] - span + 1]
        symbol[now] = np.where(order[a] <= order[b], a, b)
        if len(table) > span:
            a, b = table[:-span], table[span:]
            table = np.where(order[a] <= order[b], a, b)
        span *= 2
    hashes = sequence_hashes(words, BASES[1])
    own = hashes(starts, starts + window)
    low, high = np.clip(low, 0, len(words)), np.clip(high, 0, len(words))
    reach = np.maximum(window - (high - low) + 1, 0) // 2
    before, after = hashes(np.maximum(low - reach, 0), high), hashes(low, np.minimum(high + reach, len(words)))
    sides = (before >> U(48) << U(16) | after >> U(48)).astype(np.uint32).view(np.int32)
    return np.where(symbol >= 0, names[symbol], own), symbol, np.where(symbol >= 0, sides[symbol], 0)


def word_batches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of texts: all word hashes with a separator after each text, and where each text starts and ends.

    Separators differ from each other, so nothing that spans two texts repeats.
    """
    parts, start, end, at = [], [], [], 0
    for text in texts:
        words = text.split()
        parts += [np.fromiter(map(xxhash.xxh3_64_intdigest, words), U, len(words)), mix(np.array([at + 1], U))]
        start.append(at)
        end.append(at + len(words))
        at = end[-1] + 1
        if at >= BATCH_WORDS:
            yield np.concatenate(parts), np.array(start), np.array(end)
            parts, start, end, at = [], [], [], 0
    if parts:
        yield np.concatenate(parts), np.array(start), np.array(end)


def _ranges(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the range of each."""
    owner = np.repeat(np.arange(len(start)), count)
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + start[owner], owner


def _lists(kinds: dict[str, np.ndarray], owner: np.ndarray, texts: int) -> pa.Array:
    """One list of structs per text."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.StructArray.from_arrays([pa.array(v) for v in kinds.values()], list(kinds)))


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _half(x: np.ndarray) -> np.ndarray:
    """The upper half of each number, to tell apart sequences whose names already agree."""
    return (x >> U(32)).astype(np.uint32).view(np.int32)


def _blocks(window: int):
    @F.arrow_udf("array<struct<name:long,body:long,size:int,sides:int,first:int,last:int>>")
    def blocks(texts: pa.Array) -> pa.Array:
        out = []
        for words, start, end in word_batches(as_bytes(texts)):
            starts, owner = _ranges(start, np.maximum(end - start - window + 1, 0))
            if not len(starts):
                none = np.empty(0, np.int32)
                out.append(_lists({"name": np.empty(0, np.int64), "body": np.empty(0, np.int64), "size": none, "sides": none,
                                   "first": none, "last": none}, owner, len(start)))
                continue
            names, symbol, sides = file_windows(words, starts, window)
            # Without a symbol a window bears its own name; within a long run of one word, neighbours are equal windows.
            opens = np.concatenate([[True], (symbol[1:] != symbol[:-1]) | (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])])
            head = np.flatnonzero(opens)
            tail = np.concatenate([head[1:], [len(starts)]]) - 1
            until = starts[np.where(symbol[head] < 0, head, tail)] + window
            # Blocks under one symbol agree in their names, so the body alone has to tell all their surroundings apart.
            body = sequence_hashes(words, BASES[0])(starts[head], until)
            base = start[owner[head]]
            out.append(_lists({"name": _signed(names[head]), "body": _signed(body),
                               "size": (until - starts[head]).astype(np.int32), "sides": sides[head].astype(np.int32),
                               "first": (starts[head] - base).astype(np.int32),
                               "last": (starts[tail] - base).astype(np.int32)}, owner[head], len(start)))
        return pa.concat_arrays(out)

    return blocks


def _windows(window: int):
    @F.arrow_udf("array<struct<name:long,body:int,first:int>>")
    def windows(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out, at, spans = [], 0, spans.to_pylist()
        for words, start, end in word_batches(_expanded(texts)):
            ranges = [(i, s["first"], s["last"]) for i in range(len(start)) for s in spans[at + i] or ()]
            at += len(start)
            text, first, last = np.array(ranges, np.int64).reshape(-1, 3).T
            places, owner = _ranges(first, last - first + 1)
            begin = places + start[text[owner]]
            one, two = (sequence_hashes(words, base)(begin, begin + window) for base in BASES)
            out.append(_lists({"name": _signed(one), "body": _half(two), "first": places.astype(np.int32)}, text[owner], len(start)))
        return pa.concat_arrays(out)

    return windows


KEPT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _without(digest: bool):
    @F.arrow_udf("struct<n_words:long,n_removed:long,text:string>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for raw, removed in zip(_expanded(texts), spans.to_pylist()):
            words = raw.split()
            keep = np.ones(len(words), bool)
            for span in removed or ():
                keep[span["first"]:span["last"]] = False
            kept = b" ".join(words if keep.all() else [word for word, stays in zip(words, keep) if stays])
            out.append({"n_words": len(words), "n_removed": int(len(words) - keep.sum()),
                        "text": hashlib.sha256(kept).hexdigest() if digest else kept.decode("utf-8", "replace")})
        return pa.array(out, KEPT)

    return without


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns id, digest, text; the digest tells apart different texts that share an id.

    Texts are compressed, because they are shuffled twice.
    """
    @F.arrow_udf("binary")
    def compressed(texts: pa.Array) -> pa.Array:
        return pa.array(map(zstandard.ZstdCompressor(level=3).compress, as_bytes(texts)), pa.binary())

    return docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("digest"),
                       compressed(F.col(text_col)).alias("text"))


def _expanded(texts: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, texts.to_pylist()))


def repeated_spans(docs: DataFrame, texts: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Word spans [first, last) to remove, as one array per document: columns id, digest, spans."""
    blocks = stored(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.hash(text_col).alias("digest"), F.inline(_blocks(window)(text_col))), "blocks")
    # Most names stand in one place only; a plain count sorts those out before anything larger is shuffled.
    repeated = blocks.groupBy("name").count().where("count > 1").select("name")
    found = stored(blocks.join(repeated, "name", "left_semi"), "repeated-blocks")
    # The id is part of the key, so that the copies of a block spread over all tasks.
    firsts = found.groupBy("name", "body", "size").agg(F.min("id").alias("id"))
    whole = found.join(firsts, ["name", "body", "size", "id"], "left_anti").select("id", "digest", "first", "last")

    before, after = F.shiftrightunsigned("sides", 16), F.col("sides").bitwiseAND(0xFFFF) + 0x10000
    sides = (found.join(firsts, ["name", "body", "size", "id"], "left_semi")
             .withColumn("side", F.explode(F.array(before, after))))
    shared_sides = sides.groupBy("name", "side").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    still_open = (sides.join(shared_sides, ["name", "side"], "left_semi").groupBy("id", "digest")
                  .agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    windows = stored(texts.join(still_open, ["id", "digest"])
                     .select("id", "digest", F.inline(_windows(window)("text", "spans"))), "windows")
    earliest = windows.groupBy("name", "body").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    single = (windows.join(earliest, ["name", "body"]).where("id > first_id")
              .select("id", "digest", "first", F.col("first").alias("last")))
    return (whole.unionByName(single).groupBy("id", "digest")
            .agg(F.collect_set(F.struct("first", (F.col("last") + window).alias("last"))).alias("spans")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
                   digest: bool = False) -> DataFrame:
    """One row per document: id, n_words, n_removed and the kept words joined by single spaces.

    With ``digest`` the last column is the kept text's SHA-256 instead of the text.
    """
    texts = keyed_texts(docs, id_col, text_col)
    kept = texts.join(repeated_spans(docs, texts, id_col, text_col, window), ["id", "digest"], "left").select(
        F.col("id").alias(id_col), _without(digest)("text", "spans").alias("kept"))
    return kept.select(id_col, "kept.n_words", "kept.n_removed", F.col("kept.text").alias("kept_sha256" if digest else "text"))
