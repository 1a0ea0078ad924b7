"""Counting a tokenizer's tokens without building the ids of whole documents.

A text is cut into pre-tokens that the tokenizer never merges across. Each
distinct pre-token of the corpus is tokenized once; a document's count is the
sum over its pre-tokens of frequency times pieces.

Documents are gathered in blocks that keep how often each document holds each
pre-token. A block sends its distinct pre-tokens, once each, to parts that own
a range of their hashes. Parts count the pieces and answer every block. So a
frequent pre-token travels once per block and not once per document.

Rows are counted one by one, so ids may be missing or shared. A null text
counts as empty and has no tokens. No documents give no rows.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from millrace.llm.common import as_bytes, as_text, pack, stored, unpack

#: What the byte-level split pattern treats as white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_UNITS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Sentence-piece models write a space as U+2581 and merge it only with what follows.
PIECE_UNITS = re.compile("[ \u2581]*[^ \u2581]+|[ \u2581]+")

KEPT_UNITS = 300_000
LONGEST_KEPT = 64

#: Text of a block, and pre-tokens that a part owns; both bound a task's memory.
BLOCK_BYTES = 16_000_000
PART_UNITS = 2_000_000


class UnitTable(dict):
    """What a tokenizer makes of each pre-token, worked out at its first use.

    The table starts anew when full, and long pre-tokens are not kept, so
    its memory is bounded whatever the corpus holds.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, unit: str):
        made = self.encode(unit)
        if len(unit) <= LONGEST_KEPT:
            if len(self) >= KEPT_UNITS:
                self.clear()
            self[unit] = made
        return made


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, read on the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def word_tokenizer(model: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(model.decode())


#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def word_encoder(model: bytes, ranks: bytes) -> Callable[[str], list[int]]:
    """Encodes single pre-tokens of the tokenizer ``model``, given its merges as a rank file.

    Both hold the same vocabulary, and the rank encoder is several times
    faster. It knows no special tokens, so pre-tokens with one go to the model.
    """
    import tiktoken

    tokenizer = word_tokenizer(model)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary

    def ids(unit: str) -> list[int]:
        if any(token in unit for token in special):
            return tokenizer.encode(unit, add_special_tokens=False).ids
        return encode(unit)

    return ids


def piece_counter(model: bytes, pieces: bool) -> Callable[[str], int]:
    """Counts the pieces of a pre-token; ``pieces`` tells a sentence-piece model from a byte-level one."""
    if not pieces:
        tokenizer = word_tokenizer(model)
        return lambda unit: len(tokenizer.encode(unit, add_special_tokens=False).ids)
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    # The library puts a space before each text, so a unit is given without its first one.
    return lambda unit: len(processor.encode(unit[1:])) if len(unit) > 1 else 1


def units_of(text: str, pieces: bool) -> list[str]:
    if not text:
        return []
    return PIECE_UNITS.findall(" " + text) if pieces else WORD_UNITS.findall(text)


def _pack_units(units: list[bytes]) -> bytes:
    batch = pa.record_batch([pa.array(units, pa.large_binary())], ["unit"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack_units(raw: bytes) -> pa.ChunkedArray:
    return pa.ipc.open_stream(raw).read_all()["unit"]


def _blocks(kind: pa.DataType, pieces: bool):
    """Gathers rows of id, text in blocks: the pre-tokens in the order of their hashes, and each document's frequencies."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh() -> tuple:
            number: defaultdict[str, int] = defaultdict()
            number.default_factory = number.__len__
            return number, [], [], [], 0

        def block() -> pa.RecordBatch:
            ids, n_bytes, sizes = zip(*texts)
            units = [unit.encode() for unit in number]
            order = np.argsort(np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units)))
            place = np.empty(len(units), np.int64)
            place[order] = np.arange(len(units))
            columns = [pa.array([ids], pa.list_(kind)), pa.array([n_bytes], pa.list_(pa.int64())),
                       pa.array([sizes], pa.list_(pa.int32())), pa.array([len(units)], pa.int64()),
                       pa.array([_pack_units([units[i] for i in order])], pa.binary()),
                       pa.array([pack(place[np.concatenate(codes)])], pa.binary()),
                       pa.array([pack(np.concatenate(times))], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["ids", "n_bytes", "sizes", "n_units", "units", "codes", "times"])

        number, texts, codes, times, size = fresh()
        for batch in batches:
            for key, raw in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                units = Counter(units_of(as_text(raw), pieces))
                codes.append(np.fromiter(map(number.__getitem__, units), np.int64, len(units)))
                times.append(np.fromiter(units.values(), np.int64, len(units)))
                texts.append((key, len(raw), len(units)))
                size += len(raw)
                if size >= BLOCK_BYTES:
                    yield block()
                    number, texts, codes, times, size = fresh()
        if texts:
            yield block()

    return gather


def _questions(part_bits: int):
    """From blocks to rows of part, block and the part's pre-tokens in the block."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits) if part_bits else []
        for batch in batches:
            for row in batch.to_pylist():
                units = _unpack_units(row["units"]).to_pylist()
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units))
                cuts = [0, *np.searchsorted(hashes, limits), len(units)]
                parts = [_pack_units(units[start:end]) for start, end in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([row["block"]] * len(parts)),
                                                  pa.array(parts, pa.binary())], ["part", "block", "units"])

    return ask


def _answers(model: bytes, pieces: bool):
    """Counts the pieces of each distinct pre-token of a part and lists them for each block."""
    def answer(table: pa.Table) -> pa.Table:
        asked = [_unpack_units(raw).combine_chunks() for raw in table["units"].to_pylist()]
        distinct = pa.concat_arrays(asked).dictionary_encode()
        count = piece_counter(model, pieces)
        found = np.fromiter((count(unit.as_py().decode()) for unit in distinct.dictionary), np.int64, len(distinct.dictionary))
        counts = np.split(found[distinct.indices.to_numpy()], np.cumsum([len(units) for units in asked])[:-1])
        return pa.table({"part": table["part"], "block": table["block"], "counts": pa.array(map(pack, counts), pa.binary())})

    return answer


def _sums(kind: pa.DataType):
    def add(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        pieces = np.concatenate([unpack(raw) for raw in answers.sort_by("part")["counts"].to_pylist()])
        row = blocks.to_pylist()[0]
        tokens = pieces[unpack(row["codes"]).astype(np.int64)] * unpack(row["times"])
        ends = np.cumsum(row["sizes"])
        until = np.concatenate([[0], np.cumsum(tokens.astype(np.int64))])
        return pa.table([pa.array(row["ids"], kind), pa.array(row["n_bytes"], pa.int64()),
                         pa.array(until[ends] - until[ends - row["sizes"]], pa.int64())], ["id", "n_bytes", "n_tokens"])

    return add


def count_tokens(docs: DataFrame, name: str, folder: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes in UTF-8 and n_tokens under the tokenizer file ``name``.

    ``.model`` files are sentence-piece models whose pieces hold a space only
    at their start; ``.json`` files are byte-level BPE tokenizers.
    """
    model, pieces = read_model(name, folder), name.endswith(".model")
    id_type = docs.schema[id_col].dataType
    kind, id_name = to_arrow_type(id_type), id_type.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = stored(texts.mapInArrow(_blocks(kind, pieces), f"ids array<{id_name}>, n_bytes array<long>, sizes array<int>, "
                                     "n_units long, units binary, codes binary, times binary")
                    .withColumn("block", F.monotonically_increasing_id()), "pre-token-blocks")
    n_units = blocks.agg(F.coalesce(F.sum("n_units"), F.lit(0))).first()[0]
    answers = (blocks.select("block", "units").mapInArrow(_questions((n_units // PART_UNITS).bit_length()),
                                                          "part int, block long, units binary")
               .groupBy("part").applyInArrow(_answers(model, pieces), "part int, block long, counts binary"))
    sums = (blocks.select("block", "ids", "n_bytes", "sizes", "codes", "times").groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(_sums(kind), f"id {id_name}, n_bytes long, n_tokens long"))
    return sums.withColumnRenamed("id", id_col)
