"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from millrace.session import shared_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs one task and not the work before it.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores as it takes to differ from all columns."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [text or b"" for text in texts.cast(kind).to_pylist()]


def as_text(raw: bytes) -> str:
    return raw.decode("utf-8", "replace")


def pack(numbers: np.ndarray) -> bytes:
    """The numbers' bytes, first all lowest ones and so on, compressed."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()
