"""Ranked search against scores of every document, worked out one by one."""

import math
import random
import re

import pytest

from dunlin.llm.ranked_search import Search, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top=10):
    counted = [(d, terms(t)) for d, t in docs if terms(t)]
    n_docs, length = len(counted), sum(len(t) for _, t in counted)
    out = []
    for item_id, text in items:
        weights = {}
        for term in set(terms(text)):
            df = sum(term in t for _, t in counted)
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        scored = []
        for d, t in counted:
            m = 100 - 90 + 90 * len(t) * n_docs // length
            score = sum(w * (1000000000 * t.count(x) // (1000 * t.count(x) + 8 * m)) for x, w in weights.items() if x in t)
            if score > 0:
                scored.append((-score, d is None, d or 0, d))
        out += [(item_id, rank, d, -score) for rank, (score, _, _, d) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def corpus(n, words=300):
    rng = random.Random(n)
    vocabulary = ["".join(rng.choices("abcdeÉéüß日09", k=rng.randint(1, 5))) for _ in range(words)]
    common = vocabulary[:5]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 80)) + rng.choices(common, k=5)).capitalize() + "!") for i in range(n)]
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.randint(1, 90)))) for i in range(25)]
    return docs, items


@pytest.mark.parametrize("s", [Search(), Search(block_documents=16), Search(round_terms=40, block_postings=100)])
def test_the_best_documents_of_each_query(spark, s):
    docs, items = corpus(400)
    docs += [(1000 + i, docs[3][1]) for i in range(30)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, docs[5][1]), (7, docs[7][1]), (2003, docs[9][1] * 300)]
    items += [(90, None), (91, " "), (92, "Unheardof"), (3, items[3][1]), (None, items[4][1]), (93, docs[3][1]), (94, docs[5][1])]
    random.Random(1).shuffle(docs)
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    found = ranked_documents(frame, asked, s)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items)


def test_empty_tables(spark):
    docs, items = corpus(5)
    no_docs, no_items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert ranked_documents(no_docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), no_items).count() == 0
