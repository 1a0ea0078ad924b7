"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Each document gets a 64-bit fingerprint of its word shingles. Distinct
fingerprints are spread over shards by a vantage-point tree: every node keeps
the fingerprints within a radius of its vantage point on one side and the rest
on the other. A fingerprint so close to the boundary that a partner may lie
beyond it also visits the other side, so every pair within the distance limit
meets in exactly the shards where one of them is at home. Shards search their
own tree the same way and compare what is left directly.

Null and wordless texts have fingerprint zero and link like any other. Rows
that share an id are fingerprinted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import as_bytes, stored
from millrace.llm.components import connected_components

SEED = 42
#: Fingerprints read on the driver to choose vantage points and radii.
TREE_SAMPLE = 50_000
SHARD_ROWS = 8_192
DIRECT_ROWS = 512


def fingerprint_of(raw: bytes, shingle: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes."""
    words = raw.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(part, SEED) for part in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = np.ascontiguousarray(hashes[at:at + (1 << 14)], dtype="<u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def simhash(text: Column, shingle: int = 3) -> Column:
    """Each text's fingerprint as a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(raw, shingle) for raw in as_bytes(texts)], pa.int64())

    return fingerprint(text)


def _distance(points: np.ndarray, vantage: int) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(vantage)).astype(np.int16)


def _split(points: np.ndarray) -> tuple[int, int] | None:
    """A vantage point and radius that divide the points as evenly as a few tries find."""
    best = None
    for vantage in points[np.linspace(0, len(points) - 1, 5).astype(int)]:
        counts = np.bincount(_distance(points, vantage), minlength=65).cumsum()
        radius = int(np.abs(counts[:-1] - len(points) / 2).argmin())
        off = abs(counts[radius] - len(points) / 2)
        if 0 < counts[radius] < len(points) and (best is None or off < best[0]):
            best = (off, int(vantage), radius)
    return best and best[1:]


def _sides(points: np.ndarray, home: np.ndarray, vantage: int, radius: int, reach: int):
    """For both sides: which points go there, and which of those are at home there.

    A pair across the boundary needs to meet once only, so points at home
    inside visit the outside, and not the other way round.
    """
    distance = _distance(points, vantage)
    inside = distance <= radius
    yield inside & home | ~home & (distance <= radius + reach), inside & home
    yield ~inside & home | (distance > radius - reach), ~inside & home


def build_tree(sample: np.ndarray, leaf: int) -> list[tuple[int, int, int, int]]:
    """Nodes (vantage, radius, inner, outer); a negative child is the shard -1 - child."""
    nodes, shards = [], 0

    def grow(points: np.ndarray) -> int:
        nonlocal shards
        cut = _split(points) if len(points) > leaf else None
        if cut is None:
            shards += 1
            return -shards
        at = len(nodes)
        nodes.append(None)
        inside = _distance(points, cut[0]) <= cut[1]
        nodes[at] = (*cut, grow(points[inside]), grow(points[~inside]))
        return at

    grow(np.unique(sample))
    return nodes


def route(points: np.ndarray, nodes: list, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard with points: its number, their positions, and whether they are at home there."""
    stack = [(0 if nodes else -1, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, rows, home = stack.pop()
        if not len(rows):
            continue
        if node < 0:
            yield -1 - node, rows, home
            continue
        vantage, radius, *children = nodes[node]
        for child, (goes, stays) in zip(children, _sides(points[rows], home, vantage, radius, reach)):
            stack.append((child, rows[goes], stays[goes]))


def close_links(points: np.ndarray, home: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (point, smaller point) that connect all points within ``reach`` bits of one at home.

    Small subtrees are compared directly. Of the pairs found there, only one
    link per point is kept, to the smallest point of its connected group.
    """
    stack = [(points, home)]
    while stack:
        points, home = stack.pop()
        if not home.any() or len(points) < 2:
            continue
        cut = _split(points[home]) if home.sum() > DIRECT_ROWS else None
        if cut:
            stack += [(points[goes], stays[goes]) for goes, stays in _sides(points, home, *cut, reach)]
            continue
        points, owners = np.concatenate([points[home], points[~home]]), int(home.sum())
        pairs = []
        for at in range(0, owners, DIRECT_ROWS):
            near = np.bitwise_count(points[at:min(at + DIRECT_ROWS, owners), None] ^ points[None, :]) <= reach
            a, b = np.nonzero(near)
            pairs.append(np.stack([a + at, b])[:, a + at != b])
        a, b = np.concatenate(pairs, axis=1)
        label = np.arange(len(points))
        if not len(a):
            continue
        rank = np.argsort(points)
        label[rank] = np.arange(len(points))
        while True:
            low = np.minimum(label[a], label[b])
            new = label.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            new = np.minimum(new, new[rank[new]])
            if (new == label).all():
                break
            label = new
        smallest = points[rank[label]]
        linked = smallest != points
        yield points[linked], smallest[linked]


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that differ in ``max_bits`` or fewer.

    ``fingerprints`` has one column, ``fingerprint``, without repeats.
    """
    count = fingerprints.count()
    share = min(1.0, TREE_SAMPLE / max(count, 1))
    drawn = fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.array([row[0] for row in drawn.collect()], np.int64).view(np.uint64)
    nodes = build_tree(sample, max(16, int(SHARD_ROWS * share)))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for shard, rows, home in route(points, nodes, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard, np.int32)), pa.array(points[rows].view(np.int64)), pa.array(home)],
                    ["shard", "fingerprint", "home"])

    def search(table: pa.Table) -> pa.Table:
        points = table["fingerprint"].to_numpy().view(np.uint64)
        found = list(close_links(points, table["home"].to_numpy(), max_bits))
        a, b = (np.concatenate([pair[i] for pair in found]) if found else np.empty(0, np.uint64) for i in (0, 1))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (fingerprints.mapInArrow(visits, "shard int, fingerprint long, home boolean")
            .groupBy("shard").applyInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id among the documents reachable over links
    of at most ``max_bits`` differing bits, the document itself included. It
    is null only where no document of the group has an id.
    """
    prints = stored(docs.select(F.col(id_col), simhash(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprint-groups")
    components = connected_components(link_fingerprints(groups.select("fingerprint"), max_bits))
    named = (groups.join(components, groups["fingerprint"] == components["node"], "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    named = stored(named, "fingerprint-components")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
