"""Near-duplicate vectors compared with the cosines of all pairs."""

import numpy as np

from millrace.llm import embedding_links


def plain_links(vectors, min_cosine):
    """(n_links, smallest reachable id) of every vector, where ids are positions and odd vectors are None."""
    sound = [i for i, v in enumerate(vectors) if v is not None]
    links = {i: [] for i in range(len(vectors))}
    for size in {len(vectors[i]) for i in sound}:
        at = [i for i in sound if len(vectors[i]) == size]
        unit = np.array([vectors[i] for i in at], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(unit @ unit.T >= min_cosine)):
            if a != b:
                links[at[a]].append(at[b])
    component = {}
    for i in links:
        if i not in component:
            waiting = [i]
            while waiting:
                if (node := waiting.pop()) not in component:
                    component[node] = i
                    waiting += links[node]
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


def made_up_vectors(rng, groups, size=16):
    """Loners, chains and tight groups of near copies, and some equal vectors."""
    vectors = []
    for members in groups:
        centre = rng.standard_normal(size)
        for _ in range(members):
            vectors.append((centre + rng.standard_normal(size) * rng.choice([0.05, 0.2, 0.3])).tolist())
    vectors += vectors[:5] + [vectors[7]] * 9
    return [vectors[i] for i in rng.permutation(len(vectors))]


def links_of(spark, vectors, **settings):
    rows = [(i, vector, "x", 3) for i, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, part int").repartition(3)
    return {row.vec_id: tuple(row)[1:] for row in embedding_links.link_embeddings(df, **settings).collect()}


def test_links_equal_all_pairs_with_cut_buckets(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "PART_ROWS", 40)
    monkeypatch.setattr(embedding_links, "BUCKET_ROWS", 100)
    monkeypatch.setattr(embedding_links, "MANY_COPIES", 8)
    vectors = made_up_vectors(np.random.default_rng(1), [1] * 150 + [2] * 30 + [9, 25, 180])
    nothing = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    plain = [*vectors, *[None] * len(nothing), [1.0, 2.0], [2.0, 4.1]]
    assert links_of(spark, [*vectors, *nothing, [1.0, 2.0], [2.0, 4.1]], recall=1 - 1e-9) == plain_links(plain, 0.9)


def test_most_links_at_the_limit_are_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BUCKET_ROWS", 16)
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(400):
        one, other = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        vectors += [one.tolist(), (0.901 * one + (1 - 0.901 ** 2) ** 0.5 * other).tolist()]
    got = links_of(spark, vectors, recall=0.95)
    assert 0.9 <= sum(row[0] for row in got.values()) / 800 <= 1


def test_empty_table(spark):
    assert links_of(spark, []) == {}
