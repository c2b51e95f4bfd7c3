"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from alertlake.llm import ranked_search
from alertlake.llm.ranked_search import ranked_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, items, top=10) -> set[tuple]:
    terms = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    counted = [(i, c) for i, c in ((i, terms(text)) for i, text in docs) if c]
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = set()
    for item, text in set(items):
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * sum(c.values()) * len(counted) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in terms(text).items() if c[t])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return out


def made_up(seed: int):
    """Texts over a small vocabulary, with many ties, repeated rows and odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "日本"]
    text = lambda k: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=k))
    docs = [(i, text(rng.choice((3, 20, 200)))) for i in range(300)]
    docs += [(i + 1000, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " .,; "), (None, "w1 w2"), docs[5]]
    items = [(i, text(12)) for i in range(25)] + [(90, docs[7][1]), (91, None), (92, ""), (93, "absent words"), (0, "w1 W1 w1"), (None, "w50")]
    return docs, items + items[:2]


@pytest.mark.parametrize("seed", range(3))
def test_same_as_scoring_everything(spark, seed, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 11)
    docs, items = made_up(seed)
    documents = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    got = ranked_documents(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    # One document is stored twice, so it may take two ranks; all else is unique.
    assert {tuple(r) for r in got} == expected(docs, items)


def test_reading_in_blocks_changes_nothing(spark):
    docs, items = made_up(9)
    queries = ranked_search.Queries([text or "" for _, text in items])
    assert queries.count == len(items)
    documents = spark.createDataFrame(docs * 12, "doc_id long, text string").coalesce(1)  # more than one block of documents
    got = ranked_documents(documents, spark.createDataFrame(items, "item_id long, text string"), top=3).collect()
    assert {tuple(r) for r in got} == expected(docs * 12, items, top=3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_documents(none, items).count() == 0
    assert ranked_documents(items.toDF("doc_id", "text"), items.limit(0)).count() == 0
