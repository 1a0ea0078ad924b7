"""Scoring documents with a backoff n-gram language model.

The model holds every word, pair and triple of words of the training texts,
however rare, so it grows with the corpus and no task could hold it. Texts are
gathered in blocks. Each block sends the hashes of its distinct n-grams, with
their training counts, to parts that each own a range of hashes. A part adds
up the counts of all blocks and answers each block with the sums. A common
n-gram travels once per block, so none makes a part large.

With the sums, a block builds the part of the backoff automaton that its texts
can reach. States are n-grams of the training texts. An arc reads a word and
adds its log probability; where a state has no arc for the word, a failure arc
leads to the state without its oldest word. Each text is walked once.

Words are split at white space, with ASCII letters in lower case, and each
text ends with an end token. A null text is just that token. Rows that share
an id are scored together, as if their texts followed each other, each with
its own end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from millrace.llm.common import as_bytes, pack, stored, unpack

#: The end token; no word is empty.
END = b""
ORDER = 3
#: How many observations the shorter context's probability counts for.
PRIOR = 5.0
#: Words of a block, and n-grams that a part owns; both bound a task's memory, not the model.
BLOCK_WORDS = 1_500_000
PART_GRAMS = 6_000_000

U = np.uint64
FACTOR = U(0x9E3779B97F4A7C15)
#: An n-gram's hash holds its number of words in these bits. The lowest bit is free to mark training texts.
SIZE_BITS = U(6)
TRAINED = U(1)


def tokens_of(raw: bytes) -> list[bytes]:
    return [*raw.lower().split(), END]


def _blocks(kind: pa.DataType):
    """Gathers rows of id, text, scored, trained in blocks, with words as numbers into the block's word hashes."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh() -> tuple:
            number: defaultdict[bytes, int] = defaultdict()
            number.default_factory = number.__len__
            return number, [], [], 0

        def block() -> pa.RecordBatch:
            ids, sizes, scored, trained = zip(*texts)
            words = np.fromiter(map(xxhash.xxh3_64_intdigest, number), U, len(number))
            columns = [pa.array([ids], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int32())),
                       pa.array([scored], pa.list_(pa.bool_())), pa.array([trained], pa.list_(pa.bool_())),
                       pa.array([size]), pa.array([words.tobytes()]), pa.array([pack(np.concatenate(codes))])]
            return pa.RecordBatch.from_arrays(columns, ["ids", "sizes", "scored", "trained", "size", "words", "codes"])

        number, texts, codes, size = fresh()
        for batch in batches:
            marks = (batch.column(i).to_pylist() for i in (0, 2, 3))
            for raw, key, scored, trained in zip(as_bytes(batch.column(1)), *marks):
                words = tokens_of(raw)
                codes.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                texts.append((key, len(words), scored, trained))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield block()
                    number, texts, codes, size = fresh()
        if texts:
            yield block()

    return gather


def gram_hashes(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For 1 to ORDER words, the hash of the n-gram that ends at each word; 0 where the text has fewer words so far."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((ORDER, len(words)), U)
    longer = np.zeros(len(words), U)
    for n in range(ORDER):
        x = np.concatenate([np.zeros(1, U), longer[:-1]]) * FACTOR + words
        x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
        longer = x ^ (x >> U(31))
        out[n] = np.where(place >= n, longer & ~(SIZE_BITS | TRAINED) | U(2 * (n + 1)), U(0))
    return out


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and for each value its place among them.

    As numpy's ``unique`` does, in less memory: no more than three arrays of the values' size at a time, besides them.
    """
    order = np.argsort(values, axis=None)
    ordered = values.ravel()[order]
    first = np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]])
    distinct = ordered[first]
    del ordered
    places = np.cumsum(first, dtype=np.int32)
    places -= 1
    at = np.empty(len(order), np.int32)
    at[order] = places
    return distinct, at.reshape(values.shape)


def _hashes_of(words: bytes, codes: bytes, sizes: np.ndarray) -> np.ndarray:
    return gram_hashes(np.frombuffer(words, U)[unpack(codes).astype(np.int64)], sizes)


def _questions(part_bits: int):
    """From blocks to rows of part, block, the part's n-grams in the block and how often its training texts hold them."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.arange(1, 1 << part_bits, dtype=U) << U(64 - part_bits) if part_bits else np.empty(0, U)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"])
                hashes = _hashes_of(row["words"], row["codes"], sizes)
                hashes |= np.repeat(np.array(row["trained"], U) * TRAINED, sizes)
                # Sorted and unmarked in place, as this array is the largest of the task.
                marked = hashes.ravel()
                marked.sort()
                trained = (marked & TRAINED).astype(np.uint8)
                marked &= ~TRAINED
                first = np.flatnonzero(np.concatenate([[True], marked[1:] != marked[:-1]]))
                grams, times = marked[first], np.add.reduceat(trained, first, dtype=U)
                del hashes, marked, trained, first
                cuts = np.searchsorted(grams, limits)
                steps = [pack(np.diff(part, prepend=U(0))) for part in np.split(grams, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(steps), dtype=np.int32)), pa.array(np.full(len(steps), row["block"])),
                     pa.array(steps, pa.binary()), pa.array(map(pack, np.split(times, cuts)), pa.binary())],
                    ["part", "block", "grams", "times"])

    return ask


def _answers(table: pa.Table) -> pa.Table:
    """The training counts of a part's n-grams for each block, and a row without a block that counts the part's words."""
    pieces = [np.cumsum(unpack(raw), dtype=U) for raw in table["grams"].to_pylist()]
    ends = np.cumsum([len(piece) for piece in pieces])
    asked = np.concatenate(pieces)
    del pieces
    grams, at = numbered(asked)
    del asked
    counts = np.zeros(len(grams), np.int64)
    for piece, raw in zip(np.split(at, ends[:-1]), table["times"].to_pylist()):
        # No n-gram comes twice in a block's piece.
        counts[piece] += unpack(raw).astype(np.int64)
    words = counts[(grams & SIZE_BITS) == 2]
    answers = [pack(counts[piece]) for piece in np.split(at, ends[:-1])]
    part = table["part"][0].as_py()
    return pa.table({"part": pa.array([part] * (len(ends) + 1), pa.int32()),
                     "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
                     "counts": pa.array([*answers, None], pa.binary()),
                     "tokens": pa.array([0] * len(ends) + [int(words.sum())], pa.int64()),
                     "distinct": pa.array([0] * len(ends) + [int((words > 0).sum())], pa.int64())})


class Automaton:
    """The states and arcs of the backoff model that some texts can reach.

    ``grams`` are the texts' distinct n-grams, the first standing for none:
    the root. ``counts`` tells how often the training texts hold each, and
    ``arcs[n, i]`` which of them ends at word i with n words before it. An
    n-gram is an arc from its words but the last and, if short enough, a state.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, arcs: np.ndarray, denominator: int):
        shorter, source = np.zeros((2, len(grams)), arcs.dtype)
        for n in range(1, ORDER):
            shorter[arcs[n]] = arcs[n - 1]
            source[arcs[n, 1:]] = arcs[n - 1, :-1]
        shorter[0] = source[0] = 0
        chance = (counts + 1) / denominator
        size = ((grams & SIZE_BITS) >> U(1)).astype(np.uint8)
        for n in range(2, ORDER + 1):
            own = np.flatnonzero(size == n)
            chance[own] = (counts[own] + PRIOR * chance[shorter[own]]) / (counts[source[own]] + PRIOR)
        del source, own
        # The root has an arc for every word, known or not.
        self.exists = memoryview((counts > 0) | (size == 1))
        self.weight = memoryview(np.log10(chance, out=chance))
        share = counts + PRIOR
        np.divide(PRIOR, share, out=share)
        self.failure = memoryview(np.log10(share, out=share))
        self.shorter = memoryview(shorter)

    def walk(self, arcs: np.ndarray) -> float:
        """A text's log10 probability, given its columns of the arcs."""
        exists, weight, failure, shorter = self.exists, self.weight, self.failure, self.shorter
        state = size = 0
        total = 0.0
        for options in zip(*map(memoryview, arcs)):
            arc = options[size]
            while not exists[arc]:
                total += failure[state]
                state = shorter[state]
                size -= 1
                arc = options[size]
            total += weight[arc]
            if size < ORDER - 1:
                state = arc
                size += 1
            else:
                state = shorter[arc]
        return total


def _scores(kind: pa.DataType, denominator: int):
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        columns: list[list] = [[], [], [], [], []]
        for row in blocks.to_pylist():
            sizes = np.array(row["sizes"])
            hashes = _hashes_of(row["words"], row["codes"], sizes)
            counts = np.concatenate([unpack(raw).view(np.int64) for raw in answers.sort_by("part")["counts"].to_pylist()])
            counts[0] = 0
            grams, arcs = numbered(hashes)
            del hashes
            model = Automaton(grams, counts, arcs, denominator)
            del grams
            start, scored = np.cumsum(sizes) - sizes, np.array(row["scored"])
            words = counts[arcs[0]]
            sums = (sizes, np.add.reduceat((words > 0).astype(np.int64), start),
                    np.add.reduceat(np.log10((words + 1) / denominator), start))
            columns[0] += [key for key, wanted in zip(row["ids"], scored) if wanted]
            for column, values in zip(columns[1:], sums):
                column += values[scored].tolist()
            columns[4] += [model.walk(arcs[:, at:at + n]) for at, n in zip(start[scored], sizes[scored])]
        kinds = [kind, pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_documents(docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: n_tokens, n_known, train_tokens, base_score and score.

    ``training`` is a table of texts, or a condition that picks them from
    ``docs``, which saves reading them twice. ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the tokens, with c a token's training
    count, N all training tokens and V the distinct ones. ``score`` is the
    backoff model's log10 probability.
    """
    def texts(table: DataFrame, scored: bool, trained: Column) -> DataFrame:
        key = F.col(id_col) if scored else F.lit(None).cast(docs.schema[id_col].dataType)
        return table.select(key.alias("id"), F.col(text_col).alias("text"), F.lit(scored).alias("scored"),
                            F.coalesce(trained, F.lit(False)).alias("trained"))

    if isinstance(training, Column):
        rows = texts(docs, True, training)
    else:
        rows = texts(docs, True, F.lit(False)).unionByName(texts(training, False, F.lit(True)))
    name = docs.schema[id_col].dataType.simpleString()
    kind = to_arrow_type(docs.schema[id_col].dataType)
    blocks = stored(rows.mapInArrow(_blocks(kind), f"ids array<{name}>, sizes array<int>, scored array<boolean>, "
                                    "trained array<boolean>, size long, words binary, codes binary")
                    .withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    part_bits = (ORDER * size // PART_GRAMS).bit_length()
    answers = stored(blocks.mapInArrow(_questions(part_bits), "part int, block long, grams binary, times binary")
                     .groupBy("part").applyInArrow(_answers, "part int, block long, counts binary, tokens long, distinct long"),
                     "ngram-counts")
    total, distinct = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct"))).first()
    scores = (blocks.groupBy("block").cogroup(answers.where("block is not null").select("part", "block", "counts").groupBy("block"))
              .applyInArrow(_scores(kind, total + distinct + 1),
                            f"id {name}, n_tokens long, n_known long, base_score double, score double"))
    return (scores.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    "base_score", "score"))
