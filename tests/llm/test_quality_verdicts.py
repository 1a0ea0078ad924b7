import math
import random
import re

import pytest

from millrace.llm import quality_rules as rules


def plain_distance(p, q):
    part = lambda a, m: a * math.log2(a / m) if a else 0.0
    return math.sqrt(max(sum(part(a, (a + b) / 2) + part(b, (a + b) / 2) for a, b in zip(p, q)) / 2, 0))


def plain_shares(counts):
    return [c / sum(counts) for c in counts]


def plain_classes(text):
    symbols, marks = len(re.findall(r"[#*$%&|<>]", text)), len(re.findall(r"""[0-9.,;:!?'"()-]""", text))
    solid, beyond = len(re.sub(r"[\x20\x09-\x0D]", "", text)), len(text.encode()) - len(text)
    return plain_shares([len(text) - solid, symbols, marks, beyond, max(solid - symbols - marks - beyond, 0)])


def plain_verdicts(docs, failed):
    """Both distances per document, given (text, language) pairs and which of them fail the plain limits."""
    words, classes = [text.split() for text, _ in docs], [plain_classes(text) for text, _ in docs]
    common = rules.COMMON_WORDS
    histograms = [plain_shares([sum(w not in common for w in own), *map(own.count, common)]) for own in words]
    typical, sizes = {}, {}
    for lang in {lang or "" for _, lang in docs}:
        good = [i for i, (_, other) in enumerate(docs) if (other or "") == lang and not failed[i]]
        sizes[lang] = sum(len(words[i]) for i in good)
        typical[lang] = ([sorted(column)[math.ceil(len(good) / 2) - 1] for column in zip(*(classes[i] for i in good))],
                         [sum(column) / len(good) for column in zip(*(histograms[i] for i in good))])
    pooled = [[sum(x * sizes[lang] for x, lang in zip(column, typical)) for column in zip(*(own[kind] for own in typical.values()))]
              for kind in (0, 1)]
    for i, (_, lang) in enumerate(docs):
        by_class, by_word = typical[lang] if lang and sizes[lang] >= rules.MIN_REFERENCE_WORDS else pooled
        yield (plain_distance(classes[i], plain_shares(by_class)),
               plain_distance(histograms[i], plain_shares(by_word)) if len(words[i]) >= rules.MIN_WORDS_FOR_HISTOGRAM else None)


def test_verdicts_equal_a_plain_version(make_docs):
    rng = random.Random(4)
    vocabulary = {lang: rules.COMMON_WORDS[part] + [a + b for a in consonants for b in ("a", "en", "o.", "ü", "is")]
                  for lang, part, consonants in (("aa", slice(0, 8), "bcdfghjklm"), ("bb", slice(8, 15), "npqrstvwxz"))}

    def text(lang, junk=0.0):
        words = vocabulary[lang]
        often = [1 / (i + 1) for i in range(len(words))]
        return " ".join("#" * rng.randint(1, 9) if rng.random() < junk else rng.choices(words, often)[0]
                        for _ in range(rng.randint(60, 400)))

    docs = [(text("aa"), "aa") for _ in range(80)] + [(text("bb"), "bb") for _ in range(8)] + [(text("aa"), None) for _ in range(3)]
    docs += [(text("bb"), "aa") for _ in range(3)] + [(text("aa", 0.8), "aa") for _ in range(3)]
    rows = rules.judge_quality(make_docs([t for t, _ in docs], langs=[lang for _, lang in docs])).orderBy("doc_id").collect()
    wanted = list(plain_verdicts(docs, [row.base_failed for row in rows]))
    for row, (by_class, by_word) in zip(rows, wanted, strict=True):
        assert row.class_distance == pytest.approx(by_class, abs=1e-6)
        assert row.word_distance == (None if by_word is None else pytest.approx(by_word, abs=1e-6))
        assert row.kept == (not row.base_failed and by_class <= rules.MAX_CLASS_DISTANCE and (by_word or 0) <= rules.MAX_WORD_DISTANCE)
    kept = [row.kept for row in rows if not row.base_failed and row.n_words >= rules.MIN_WORDS_FOR_HISTOGRAM]
    assert any(kept) and not all(kept)
    assert not any(row.kept for row in rows[91:] if row.n_words >= rules.MIN_WORDS_FOR_HISTOGRAM)
