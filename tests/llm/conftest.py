import random

import pytest


@pytest.fixture()
def make_docs(spark):
    """Documents from texts; the extra columns bear names that the operators use themselves."""
    def make(texts, ids=None, langs=None):
        rows = [(i, text, lang, "s", 1, "x", 2)
                for i, text, lang in zip(ids or range(len(texts)), texts, langs or ["en"] * len(texts))]
        schema = "doc_id long, text string, lang string, source string, n_chars long, name string, id int"
        return spark.createDataFrame(rows, schema).repartition(3)

    return make


@pytest.fixture()
def odd_texts():
    """Made-up texts with nulls, white space only, repeats, ties and one very long text."""
    rng = random.Random(7)
    words = ["alpha", "beta", "Gamma", "delta.", "écho", "the", "of", "x"]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    common = sentence(70)
    return [None, "", "  \n\t ", "a", "a " * 300, common, common, f"{sentence(20)} {common}\n{sentence(9)}",
            sentence(400), sentence(12000), f"{common[:200]} odd {common[200:]}", "日本   語\x1c#$% \x85 the"]
