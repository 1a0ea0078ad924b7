"""Operators that compare documents with each other or learn from them, against brute force."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm import components, language_id, language_model, simhash, substring_dedup, url_filters


def plain_removal(docs, window):
    first = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in docs]
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, words in split:
        gone = {k for at in range(len(words) - window + 1) if i is not None and first[tuple(words[at:at + window])] < i
                for k in range(at, at + window)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("window,vocabulary", [(50, 3000), (50, 2), (20, 5)])
def test_repeats_are_removed_exactly(make_docs, odd_texts, monkeypatch, window, vocabulary):
    monkeypatch.setattr(substring_dedup, "BATCH_WORDS", 3000)
    rng = random.Random(vocabulary)
    passages = [[str(rng.randrange(vocabulary)) for _ in range(rng.randint(window - 1, 3 * window))] for _ in range(8)]
    texts = list(odd_texts)
    for _ in range(90):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [str(rng.randrange(vocabulary)) for _ in range(rng.randint(0, 60))]
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randint(0, 20)])
            words += passage[start:]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "odd"
        texts.append(" ".join(words))
    texts += texts[-10:]
    ids = rng.sample(range(1000), len(texts))
    rows = substring_dedup.remove_repeats(make_docs(texts, ids), window=window, digest=True).collect()
    assert sorted(map(tuple, rows), key=str) == plain_removal(list(zip(ids, texts)), window)


def test_repeats_with_missing_and_repeated_ids(make_docs):
    text = " ".join(map(str, range(60)))
    rows = substring_dedup.remove_repeats(make_docs([text] * 4, [None, 3, 3, 5]), digest=False).collect()
    assert sorted(((r.doc_id, r.n_removed) for r in rows), key=str) == [(3, 0), (3, 0), (5, 60), (None, 0)]


def test_a_phrase_in_similar_surroundings_is_no_repeat(make_docs):
    # Made-up texts of one window each that differ in the first word, chosen so that half of their hashes' bits agree.
    rest = [f"w{i}" for i in range(49)]
    hashes = lambda words: np.array([xxhash.xxh3_64_intdigest(word.encode()) for word in words], np.uint64)
    words = np.column_stack([hashes(f"v{i}" for i in range(300_000)), np.tile(hashes(rest), (300_000, 1))]).ravel()
    starts = np.arange(0, len(words), 50)
    upper = substring_dedup.sequence_hashes(words, substring_dedup.BASES[0])(starts, starts + 50) >> np.uint64(32)
    order = np.argsort(upper, kind="stable")
    same = np.flatnonzero(upper[order][1:] == upper[order][:-1])
    assert len(same)
    texts = [" ".join([f"v{order[i]}", *rest]) for at in same[:3] for i in (at, at + 1)]
    rows = substring_dedup.remove_repeats(make_docs(texts)).collect()
    assert {r.doc_id: r.n_removed for r in rows} == dict.fromkeys(range(len(texts)), 0)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def test_near_duplicates_equal_brute_force(make_docs, odd_texts):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(900)}" for _ in range(300)] for _ in range(12)]
    texts = list(odd_texts)
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            words[rng.randrange(300)] = "new"
        texts.append(" ".join(words))
    ids = rng.sample(range(1000), len(texts))
    prints = dict(zip(ids, map(plain_fingerprint, texts)))
    close = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    low = plain_components(ids, close)
    rows = simhash.near_duplicates(make_docs(texts, ids)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", low[i]) for i in ids}


def test_tree_search_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 200)
    monkeypatch.setattr(simhash, "DIRECT_ROWS", 20)
    rng = random.Random(8)
    seeds = [rng.getrandbits(64) for _ in range(150)] + [0]
    points = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for s in seeds for _ in range(15)}
    points |= {sum(1 << b for b in rng.sample(range(12), rng.randint(0, 12))) for _ in range(500)}
    signed = {int(np.uint64(p).view(np.int64)): p for p in points}
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long").repartition(4)
    found = components.connected_components(simhash.link_fingerprints(frame, 2)).collect()
    got = {p: p for p in signed} | {r.node: r.component for r in found}
    close = [(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 2]
    assert got == plain_components(list(signed), close)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (200, 201)]
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == (
        {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200})
    assert len(rows) == 73
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_language_is_found_on_held_out_texts(spark, make_docs):
    rng = random.Random(1)
    words = {"en": "the of and this with that from have".split(), "de": "der und nicht eine mit auf werden sich".split(),
             "fr": "les des une dans pour avec est que".split()}
    draw = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    langs = [rng.choice(list(words)) for _ in range(120)]
    model = language_id.language_model(language_id.ngram_counts(make_docs([draw(x, 60) for x in langs], langs=langs)))
    tests = [draw("de", 40), draw("fr", 5), draw("en", 300) + draw("de", 100), None, "", "12 :)", "é"]
    rows = make_docs(tests).select("doc_id", language_id.main_language(language_id.detect_languages(F.col("text"), model)).alias("r")).collect()
    got = {row.doc_id: row.r for row in rows}
    assert [got[i].lang for i in range(6)] == ["de", "fr", "en", "und", "und", "und"]
    assert got[0].score == 1 and 0.6 < got[2].score < 0.9 and got[3].score == 0 and got[6].lang in words
    nothing = language_id.language_model(language_id.ngram_counts(make_docs(["a"], langs=[None])))
    assert make_docs(["a"]).select(language_id.main_language(language_id.detect_languages(F.col("text"), nothing)).alias("r")).first().r.lang == "und"


@pytest.mark.parametrize("condition", [False, True])
def test_scores_equal_plain_counts(make_docs, odd_texts, monkeypatch, condition):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 500)
    monkeypatch.setattr(language_model, "PART_GRAMS", 3000)
    docs, trained = make_docs(odd_texts), F.col("doc_id") % 3 != 2
    rows = language_model.score_documents(docs, trained if condition else make_docs(odd_texts).where(trained)).collect()
    tokens = {i: (text or "").encode().lower().split() + [b""] for i, text in enumerate(odd_texts)}
    count = Counter(word for i, words in tokens.items() if i % 3 != 2 for word in words)
    total, size = sum(count.values()), len(count)
    grams = Counter(tuple(words[at:at + n]) for i, words in tokens.items() if i % 3 != 2
                    for n in (1, 2, 3) for at in range(len(words) - n + 1))

    def chance(gram):
        if len(gram) == 1:
            return (grams[gram] + 1) / (total + size + 1)
        prior = language_model.PRIOR
        return (grams[gram] + prior * chance(gram[1:])) / (grams[gram[:-1]] + prior)

    assert len(rows) == len(odd_texts)
    for row in rows:
        words = tokens[row.doc_id]
        base = sum(math.log10((count[word] + 1) / (total + size + 1)) for word in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(word in count for word in words), total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score < 0
        score = sum(math.log10(chance(tuple(words[max(0, at - 2):at + 1]))) for at in range(len(words)))
        assert row.score == pytest.approx(score, rel=1e-9)


def test_sequences_of_rare_words_are_known(make_docs):
    rng = random.Random(5)
    common = [f"c{i}" for i in range(9000)] * 4
    rng.shuffle(common)
    rare = [f"r{i}" for i in range(30)]
    training = make_docs([" ".join(common), " ".join(rare), " ".join(rare)])
    texts = [" ".join(rare), " ".join(reversed(rare))]
    score = {r.doc_id: r.score for r in language_model.score_documents(make_docs(texts), training).collect()}
    assert score[0] > score[1] + 20


def test_numbering_of_ngrams_takes_little_memory():
    values = np.random.default_rng(1).integers(0, 300_000, (3, 200_000)).astype(np.uint64)
    tracemalloc.start()
    distinct, at = language_model.numbered(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    want, places = np.unique(values, return_inverse=True)
    assert np.array_equal(distinct, want) and np.array_equal(at, places.reshape(values.shape))
    assert peak < 3.5 * values.nbytes
    assert [len(part) for part in language_model.numbered(values[:0])] == [0, 0]


def test_probabilities_sum_to_one():
    rng = random.Random(2)
    text = rng.choices(range(4), k=4000)
    # The text is a ring, so that each of its n-grams has a next word.
    ring = text + text[:2]
    hashes = language_model.gram_hashes(np.array(ring, np.uint64), np.array([len(ring)]))
    seen = Counter(gram for n in range(3) for gram in hashes[n, n:n + 4000].tolist())
    for context in ((), (1,), (1, 2), (3, 3)):
        texts = np.array([(*context, word) for word in range(4)], np.uint64)
        size = len(context) + 1
        grams, arcs = np.unique(language_model.gram_hashes(texts.ravel(), np.full(4, size)), return_inverse=True)
        arcs = arcs.reshape(3, -1)
        model = language_model.Automaton(grams, np.array([seen[gram] for gram in grams.tolist()]), arcs, 4005)
        chances = [10 ** (model.walk(arcs[:, at:at + size]) - model.walk(arcs[:, at:at + size - 1]))
                   for at in range(0, 4 * size, size)]
        assert sum(chances) == pytest.approx(1, abs=0.01)


def test_model_prefers_held_out_text_to_shuffled_words(make_docs):
    rng = random.Random(3)
    following = {i: rng.sample(range(40), 3) for i in range(40)}

    def walk(n):
        at, out = 0, []
        for _ in range(n):
            at = rng.choice(following[at])
            out.append(f"w{at}")
        return out

    held = [walk(200) for _ in range(5)]
    texts = [" ".join(words) for words in held] + [" ".join(rng.sample(words, len(words))) for words in held]
    training = make_docs([" ".join(walk(200)) for _ in range(100)])
    score = {r.doc_id: r for r in language_model.score_documents(make_docs(texts), training).collect()}
    assert all(score[i].score > score[i + 5].score + 50 and score[i].score > score[i].base_score for i in range(5))


def test_url_rules_and_aliases(spark):
    # Made-up addresses and pages.
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block"),
                                   ("spam.net", "/", "block")], "host string, path string, verdict string")
    canonical = lambda to: f'<html><LINK href="{to}" rel="canonical"></html>'
    pages = [
        (1, "http://A.Example.ORG/es/1", None), (2, "https://x.org/en", ""), (3, None, None), (4, "no address", "x"),
        (5, "http://shop.net/a", canonical("https://spam.net/b")), (6, "https://www.shop.net/a/?utm_source=q#top", ""),
        (7, "http://good.net/a", '<meta http-equiv="refresh" content="0; url=https://x.org/en">'),
        (8, "http://myspam.net/", ""), (9, "http://x.com/de/1?y=/fr/", ""), (10, "http://x.org", ""),
        (11, "http://free.net/x", '<link rel=canonical href=/y>'), (11, "http://free.net/x", '<link rel=canonical href=/y>'),
    ]
    rows = url_filters.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 12
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("x.org", "/en", "org/", "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("shop.net", "/a", None, "block"), 6: ("www.shop.net", "/a/", None, "block"),
        7: ("good.net", "/a", None, "allow"), 8: ("myspam.net", "/", None, "allow"),
        9: ("x.com", "/de/1", "com/de/", "block"), 10: ("x.org", "", None, "allow"), 11: ("free.net", "/x", None, "allow")}


def test_links_are_resolved_against_their_page(spark):
    # Made-up addresses and pages.
    rules = spark.createDataFrame([("spam.net", "/", "block"), ("a.com", "/x/b.html", "block"), ("b.com", "/y/", "block"),
                                   ("c.com", "/c", "block")], "host string, path string, verdict string")
    links = [("https://shop.net/a", "//spam.net/b"), ("http://a.com/x/a.html", "b.html?u=http://free.net/"),
             ("http://b.com/x/z/a", "../../y/./b"), ("http://c.com", "c"), ("http://d.com/a", "mailto:spam.net"),
             ("http://e.com/a", "#top"), ("http://f.com/a", "http://spam.net/f")]
    pages = [(i, url, f'<link rel="canonical" href="{to}">') for i, (url, to) in enumerate(links)]
    rows = url_filters.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {0, 1, 2, 3, 6}


def test_empty_corpora(make_docs):
    none = make_docs(["x"]).where("doc_id < 0")
    assert substring_dedup.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert language_model.score_documents(none, none).count() == 0
