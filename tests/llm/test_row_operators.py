"""Operators that judge each document by itself, compared with plain versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm import decontamination, packing, quality_rules, secret_scan, token_counts


def plain_secrets(text):
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [("assign", m.start(), m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def forge_token(body):
    """A made-up token with a right checksum."""
    crc, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = secret_scan.DIGITS_62[digit] + digits
    return f"ghp_{body}{digits}"


def test_secrets_equal_a_plain_search(make_docs, odd_texts):
    # Made-up credentials, whole and broken ones side by side.
    parts = ["password", "PassWd", "secret", "token", "api_key", "apikey", "=", ":", " ", "'", '"', "AKIA", "ABCDEF12",
             "deadbeef", "0123456789abcdef", "é", "\n", "==", "ſecret", "K"]
    rng = random.Random(3)
    texts = odd_texts + ["".join(rng.choices(parts, k=rng.randint(3, 60))) for _ in range(400)]
    got = make_docs(texts).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s")).collect()
    assert len(got) == len(texts)
    for row in got:
        base = [tuple(s) for s in row.s if s.kind in secret_scan.BASE_KINDS]
        assert base == plain_secrets(texts[row.doc_id])


def test_checksums_tell_tokens_from_lookalikes(make_docs):
    good = forge_token("Ab3" * 10)
    bad = good[:-1] + ("A" if good[-1] != "A" else "B")
    rows = make_docs([f"é {good} end", bad, None]).select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("s"), secret_scan.redacted(F.col("text")).alias("r")).collect()
    by_id = {row.doc_id: row for row in rows}
    assert [tuple(s) for s in by_id[0].s] == [("forge", 2, 42)] and by_id[0].r == "é [secret] end"
    assert not by_id[1].s and by_id[1].r == bad and by_id[2].r is None


def test_token_counts_equal_the_library(make_docs, odd_texts, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(token_counts, "PART_UNITS", 500)

    rng = random.Random(5)
    parts = [*"ab 09.'", "  ", "\n", "\t", "é", "▁", "　", "\x00", "\x85", "<s>", "<unk>", " the", " ", "😀"]
    texts = odd_texts + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500)]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = token_counts.count_tokens(make_docs(texts), "piece_bpe_32k.model").collect()
    assert sorted(map(tuple, got)) == [(i, len((text or "").encode()), len(model.encode(text or ""))) for i, text in enumerate(texts)]
    words = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = token_counts.count_tokens(make_docs(odd_texts), "byte_bpe_50k.json").collect()
    assert {row.doc_id: row.n_tokens for row in got} == {
        i: len(words.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(odd_texts)}


def test_token_counts_of_shared_ids_and_of_no_documents(make_docs):
    got = token_counts.count_tokens(make_docs(["a b", "a b", None], ids=[7, 7, None]), "piece_bpe_32k.model")
    assert sorted((row.doc_id or 0, row.n_bytes, row.n_tokens) for row in got.collect()) == [(0, 0, 0), (7, 3, 2), (7, 3, 2)]
    assert token_counts.count_tokens(make_docs(["a"]).where("false"), "piece_bpe_32k.model").count() == 0


def test_packing_places_every_id_once(make_docs, odd_texts):
    from tokenizers import Tokenizer
    import numpy as np

    parts = ["a", " b", "  ", "\n", "　x", "<|endoftext|>", "don't", " 12", "\x1c", "\x85"]
    rng = random.Random(6)
    texts = odd_texts + ["".join(rng.choices(parts, k=rng.randint(0, 900))) for _ in range(300)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(make_docs(texts), "byte_bpe_50k").collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for row in sorted(pieces[i], key=lambda r: r.start):
            part = ids[at:at + row.length].tobytes()
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += row.length
        assert at == len(ids)
    for content in sequences.values():
        at = 0
        for offset, length in sorted(content):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(row.length for row in rows)
    assert len(sequences) <= total / 1024 * 1.03 + 1


def test_patterns_hold_every_piece():
    rng = random.Random(1)
    histogram = {length: rng.randint(1, 10**6) for length in range(1, 1025)}
    patterns = packing.pack_patterns(histogram, 1024)
    held = Counter()
    for count, content in patterns:
        assert sum(length * times for length, times in content) <= 1024
        for length, times in content:
            held[length] += count * times
    assert held == histogram
    assert sum(count for count, _ in patterns) < 1.02 * sum(k * v for k, v in histogram.items()) / 1024
    assert len(patterns) < 20_000


def plain_matches(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, body in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        size = min(window, len(own))
        grams = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("limit", [100_000, 40])
def test_benchmark_matches_equal_a_plain_search(spark, make_docs, odd_texts, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
    rng = random.Random(9)
    draw = lambda n, letters: " ".join(rng.choices(letters, k=n))
    items = [(i, draw(rng.randint(1, 12), "abcd")) for i in range(12)]
    items += [(20, None), (21, "..."), (22, "a b"), (22, "b a b"), (10, draw(9, "AB")), (23, draw(3, "ab"))]
    texts = odd_texts + [draw(rng.randint(0, 80), rng.choice(["ab", "abcd", "abcdefgh"])) for _ in range(200)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.match_benchmark(make_docs(texts), benchmark, window=5, result="name").select(
        "doc_id", "name", decontamination.hit_words(F.col("name")).alias("hits")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.name.n_words, row.hits, row.name["items"]) == plain_matches(texts[row.doc_id], items, 5)


def test_contamination_starts_at_a_twentieth(spark, make_docs):
    passage, other = [f"p{i}" for i in range(13)], [f"w{i}" for i in range(300)]
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    docs = make_docs([" ".join(passage + other[:n]) for n in (0, 247, 248)] + [" ".join(other)])
    found = decontamination.match_benchmark(docs, benchmark)
    got = found.select("doc_id", decontamination.is_contaminated(F.col("benchmark_match"))).collect()
    assert dict(map(tuple, got)) == {0: True, 1: True, 2: False, 3: False}


def test_passages_are_cut_from_documents_that_stay(spark, make_docs, scratch):
    passage, other = " ".join(f"p{i}" for i in range(13)), " ".join(f"é{i}," for i in range(300))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [f"{other} ({passage.upper()}!) {other} {passage}", passage, other, None]
    rows = corpus_pipeline.remove_benchmark(spark, make_docs(texts), scratch).collect()
    clean = f"{other} (!) {other} "
    assert {r.doc_id: (r.text, r.n_chars) for r in rows} == {0: (clean, len(clean)), 2: (other, len(other)), 3: (None, None)}


def test_documents_are_kept_row_by_row(spark, make_docs, scratch):
    # Made-up documents with missing and shared ids.
    words = random.Random(6).sample([f"w{i}" for i in range(900)], 200)
    good, other = " ".join(words[:100]), " ".join(words[100:])
    docs = make_docs([good, "short", good, "brief", other, other]).withColumn(
        "doc_id", F.when(F.col("doc_id") < 2, None).when(F.col("doc_id") < 4, 7))
    kept = corpus_pipeline.keep_good_quality(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(None, good), (7, good), (None, other), (None, other)], key=str)
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs), scratch).where("length(text) > 5").collect()
    assert sorted(((r.doc_id, r.text) for r in single), key=str) == sorted([(7, good), (None, other)], key=str)


def plain_quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if grams[tuple(words[i:i + 3])] > 1}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_a_plain_version(make_docs, odd_texts):
    rng = random.Random(2)
    texts = odd_texts + ["".join(rng.choices(["a ", "b ", "c\n", "é#", " ", "\n", "\r\n", "\x0b"], k=rng.randint(0, 90)))
                         for _ in range(300)]
    rows = quality_rules.judge_quality(make_docs(texts, langs=[rng.choice(["en", None, "fr"]) for _ in texts])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_quality(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_empty_tables(spark, make_docs):
    none = make_docs(["x"]).where("doc_id < 0")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert none.select(secret_scan.secret_spans(F.col("text"))).count() == 0
    assert decontamination.match_benchmark(none, benchmark).count() == 0
    assert decontamination.match_benchmark(make_docs(["a b"]), benchmark.where("false")).first().benchmark_match.spans == []
    assert quality_rules.judge_quality(none).count() == 0
    assert packing.pack_documents(none, "byte_bpe_50k").count() == 0


def test_redacted_digest_is_stable():
    assert secret_scan.redact(b"token=abcdefgh1") == "[secret]"
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
