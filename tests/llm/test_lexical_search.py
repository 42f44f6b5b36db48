"""Lexical search on small rows made up for the tests, against scoring every document for every item."""

import math
import random
import re

import numpy as np
import pyarrow as pa

from cardmetrics.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def plain_search(docs, items, top=10):
    split_docs = [(i, split(text)) for i, text in docs]
    count, total = sum(bool(x) for _, x in split_docs), sum(len(x) for _, x in split_docs)
    answers = []
    for item_id, text in items:
        found = []
        for doc_id, own in split_docs:
            score = 0
            for term in split(text):
                if tf := own.count(term):
                    df = sum(term in x for _, x in split_docs)
                    m = 25 + 75 * len(own) * count // total
                    score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10 ** 9 * tf // (1000 * tf + 8 * m))
            if score:
                found.append((-score, doc_id is None, doc_id))
        answers += [(item_id, rank, x[2], -x[0]) for rank, x in enumerate(sorted(found)[:top], 1)]
    return answers


def made():
    draw = random.Random(8)
    words = ["Straße", "straße", "a1", "日本", "x_y", "The", "the", "o'clock", *(f"w{k}" for k in range(60))]
    text = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(words, weights=[40 / (k + 1) for k in range(len(words))], k=n))
    docs = [(k, text(draw.choice((1, 2, 5, 5, 5, 30, 200)))) for k in range(150)]
    docs += [(200 + k, "the same w1 w2") for k in range(30)] + [(300, None), (301, ""), (302, " ._"), (None, "w1 w2"), (5, docs[5][1]), (303, "w3 " * 70_000)]
    items = [(k, text(draw.choice((1, 4, 20)))) for k in range(25)] + [(90, None), (91, ""), (92, "nowhere"), (93, "w1 w1 w2"), (None, "w2")]
    return docs, items


def test_the_best_documents_are_those_of_scoring_all(spark, monkeypatch):
    docs, items = made()
    tables = (spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, m long, terms long").repartition(3),
              spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, item long"))
    key = lambda x: tuple((v is None, v or 0) for v in x)
    expected = sorted(plain_search(docs, items), key=key)
    assert sorted(map(tuple, lexical_search.best_documents(*tables).collect()), key=key) == expected
    monkeypatch.setattr(lexical_search, "ITEMS_TOGETHER", 12)
    monkeypatch.setattr(lexical_search, "SCORES_TOGETHER", 50)
    monkeypatch.setattr(lexical_search, "PART_DOCUMENTS", 7)
    assert sorted(map(tuple, lexical_search.best_documents(*tables).collect()), key=key) == expected


def test_an_index_of_all_terms_gives_the_same_scores(spark):
    docs, items = made()
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    asked = lexical_search.terms(pa.array([t for _, t in items]))
    numbers = np.arange(len(items))
    results = [sorted(map(tuple, lexical_search._search(lexical_search.build_index(docs, wanted), numbers, asked, 5).collect()), key=str)
               for wanted in (None, np.unique(asked.hashes))]
    best = [{(i, s) for i, _, s in x} for x in results]
    assert best[0] == best[1] and results[0]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{x} long, text string") for x in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for given in ((docs, items), (docs, some), (some.withColumnRenamed("item_id", "doc_id"), items)):
        found = lexical_search.best_documents(*given)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and not found.count()
