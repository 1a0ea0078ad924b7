"""Near-duplicate vectors by random-hyperplane signs, verified by their cosine.

Each table gives a vector one bit per random hyperplane: the side on which it
lies. Vectors with equal bits share a bucket and are compared exactly. The
number of bits follows the number of vectors, so buckets keep their size, and
the number of tables follows from the share of links that must be found.

Equal vectors are compared as one. Buckets over a size limit are cut into
parts that meet pair by pair in tasks of their own. Tasks return one row per
vector, with the number of its links and one link to its group, never pairs;
a pair counts only in the first table that brings it together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored
from millrace.llm.components import connected_components

SEED = 42
BUCKET_ROWS = 512
#: Larger buckets are cut into parts of about so many vectors.
PART_ROWS = 2048
#: Cut buckets are broadcast up to this number, copied vectors above this number of copies are.
BROADCAST_ROWS = 1_000_000
MANY_COPIES = 100_000


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & F.exists(vector, lambda x: x != 0)
    return F.coalesce(sound, F.lit(False))


def table_sizes(count: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a bucket, and tables needed for a pair at the limit to meet with probability ``recall``."""
    bits = min(30, max(1, round(math.log2(max(count, 1) / BUCKET_ROWS))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def with_buckets(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """The vectors with their bucket in every table, in ``buckets``."""

    @F.arrow_udf("array<int>")
    def buckets(column: pa.Array) -> pa.Array:
        sizes = column.value_lengths().to_numpy()
        found = np.empty((len(column), tables), np.int32)
        for size in np.unique(sizes):
            planes = np.random.default_rng([SEED, size]).standard_normal((size, tables * bits))
            at = np.flatnonzero(sizes == size)
            sides = unit_rows(column.take(pa.array(at)), size) @ planes > 0
            found[at] = sides.reshape(-1, tables, bits) @ (1 << np.arange(bits))
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * tables, found.ravel())

    return vectors.withColumn("buckets", buckets("vector"))


def _join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the smallest root of their groups. Roots point to themselves."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, root[root]):
            root[:] = root[root]


def _search(min_cosine: float):
    def search(rows: pa.Table) -> pa.Table:
        """Links of each vector within one bucket, or between two parts of it."""
        rows = rows.sort_by([("part", "ascending"), ("id", "ascending")]).combine_chunks()
        part, table = rows["part"].to_numpy(), rows["table"][0].as_py()
        first, second = rows["one"][0].as_py(), rows["two"][0].as_py()
        unit = unit_rows(rows["vector"].chunk(0), len(rows["vector"][0])) if len(rows) else np.empty((0, 1))
        earlier = rows["buckets"].chunk(0).flatten().to_numpy().reshape(len(rows), -1)[:, :table]
        copies, links, root = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        middle = int(np.searchsorted(part, second)) if first != second else 0
        for start in range(0, middle if first != second else len(rows), 256):
            end = min(start + 256, middle) if first != second else start + 256
            others = middle if first != second else start
            a, b = np.nonzero(unit[start:end] @ unit[others:].T >= min_cosine)
            a, b = a + start, b + others
            new = a < b
            a, b = a[new], b[new]
            for at in range(0, table):
                new = earlier[a, at] != earlier[b, at]
                a, b = a[new], b[new]
            links += np.bincount(a, copies[b], len(rows)).astype(np.int64) + np.bincount(b, copies[a], len(rows)).astype(np.int64)
            _join_groups(root, a, b)
        linked = pa.array(np.flatnonzero(links))
        return pa.table({"id": rows["id"].take(linked), "links": pa.array(links).take(linked),
                         "root": rows["id"].take(pa.array(root)).take(linked)})

    return search


def near_vectors(vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.999) -> DataFrame:
    """Links between distinct vectors: id, links (vectors linked within a bucket, copies included) and root.

    ``vectors`` has the columns id, vector and copies, one row per distinct
    vector. Links from id to root connect the same groups as all links found.
    """
    bits, tables = table_sizes(vectors.count(), min_cosine, recall)
    signed = stored(with_buckets(vectors, bits, tables), "vector-buckets")
    place = [F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket")]
    full = stored(signed.select(*place).groupBy("size", "table", "bucket").count().where(F.col("count") > PART_ROWS)
                  .select("size", "table", "bucket", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")), "full-buckets")
    if full.count() <= BROADCAST_ROWS:
        full = F.broadcast(full)
    entries = signed.select("id", "vector", "copies", "buckets", *place).join(full, ["size", "table", "bucket"], "left")
    parts = F.coalesce("parts", F.lit(1))
    own = entries.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn(
        "met", F.explode(F.sequence(F.lit(0), parts - 1)))
    pairs = own.withColumn("one", F.least("part", "met")).withColumn("two", F.greatest("part", "met")).drop("met", "parts")
    id_type = vectors.schema["id"].dataType.simpleString()
    return pairs.groupBy("size", "table", "bucket", "one", "two").applyInArrow(
        _search(min_cosine), f"id {id_type}, links long, root {id_type}")


def link_embeddings(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.9,
                    recall: float = 0.999) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    n_links counts the other vectors found with a cosine of ``min_cosine`` or
    more; component_id is the smallest id reachable over such links, the
    vector's own included; kept marks the vector that has it. Vectors that are
    null, empty or zero or hold null or non-finite components link with
    nothing, and so do vectors of different lengths. Repeated rows link like
    any copies. Of the links at the limit, a share of ``recall`` is expected
    to be found, and more of those above it.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    sound = rows.where(comparable(F.col("vector")))
    vectors = stored(sound.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    found = stored(near_vectors(vectors.where("id is not null"), min_cosine, recall), "vector-links")
    groups = connected_components(found.select("id", "root"), "id", "root")
    judged = (vectors.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("vector", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    judged = stored(judged, "vector-groups")
    copied = F.broadcast(judged.where(F.col("copies") > MANY_COPIES))
    named = sound.join(copied, "vector", "left_anti").join(judged, "vector").unionByName(sound.join(copied, "vector"))
    alone = rows.where(~comparable(F.col("vector"))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (named.select("id", "n_links", "component_id").unionByName(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))
