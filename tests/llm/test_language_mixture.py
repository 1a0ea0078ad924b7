"""Language sets compared with a search over all sets of languages, and texts without letters."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from millrace.llm import language_id


def plain_fit(likelihood, counts, rounds=3000):
    """Expectation-maximisation, one n-gram and one language at a time."""
    shares = [1 / len(likelihood)] * len(likelihood)
    for _ in range(rounds):
        new = [0.0] * len(shares)
        for gram, count in enumerate(counts):
            each = [share * row[gram] for share, row in zip(shares, likelihood)]
            for i, part in enumerate(each):
                new[i] += count * part / sum(each) / sum(counts)
        shares = new
    return shares, sum(count * np.log(sum(share * row[gram] for share, row in zip(shares, likelihood)))
                       for gram, count in enumerate(counts))


def test_language_set_equals_a_search_over_all_sets():
    rng = np.random.default_rng(2)
    table = rng.dirichlet(np.full(12, 0.3), 3) + 1e-4
    table /= table.sum(axis=1, keepdims=True)
    for mixture in ([1, 0, 0], [0, 0.5, 0.5], [0.3, 0, 0.7], [0.4, 0.3, 0.3]):
        counts = rng.multinomial(1500, np.array(mixture) @ table)
        penalty = language_id.PENALTY * np.log(counts.sum() + 1)
        sets = [chosen for size in (1, 2, 3) for chosen in combinations(range(3), size)]
        fits = {chosen: plain_fit(table[list(chosen)], counts, 300) for chosen in sets}
        best = max(sets, key=lambda chosen: fits[chosen][1] - penalty * len(chosen))
        got = language_id.choose_languages(table, counts)
        assert sorted(i for i, _ in got) == list(best)
        np.testing.assert_allclose(sorted(share for _, share in got), sorted(fits[best][0]), atol=0.03)


def test_mixed_texts_and_texts_without_letters(make_docs):
    rng = random.Random(1)
    alphabets = {"aa": "abcde", "bb": "lmnop"}
    draw = lambda lang, n: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(n))
    model = language_id.language_model(language_id.ngram_counts(make_docs([draw(x, 300) for x in alphabets], langs=list(alphabets))))
    texts = [f"{draw('aa', 120)} {draw('bb', 40)}", draw("bb", 30), "²½", "①", "12 _", None, ""]
    rows = make_docs(texts).select("doc_id", language_id.detect_languages(F.col("text"), model).alias("found")).collect()
    found = {row.doc_id: [(x.lang, x.share) for x in row.found] for row in rows}
    assert [lang for lang, _ in found[0]] == ["aa", "bb"] and abs(found[0][0][1] - 0.75) < 0.05
    assert [lang for lang, _ in found[1]] == ["bb"]
    assert all(found[i] == [] for i in range(2, 7))
