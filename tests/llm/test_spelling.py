"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from alertlake.llm.spelling import near_pairs, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and distance(v, w) == 1] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words(seed: int) -> list[str | None]:
    """Words over a few letters, so that many are near each other, with odd rows among them."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abÉ") for _ in range(rng.randrange(4, 9))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(150)], k=40)) for _ in range(60)]
    return texts + [None, "", "  ", "x" * 3000, "Été été ÉTÉ1été"] + texts[:3]


@pytest.mark.parametrize("seed", range(3))
def test_all_near_words_are_found(spark, seed):
    texts = made_up_words(seed)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = [tuple(r) for r in spelling_variants(rows).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(texts)


def test_forms_are_followed_to_the_end(spark):
    chain = ["abcde"] * 3 + ["abcdef"] * 6 + ["abcdefg"] * 12 + ["abcdefgh"] * 24 + ["abcdefghi"] * 48
    got = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(1, " ".join(chain))], "doc_id long, text string")).collect()}
    assert got["abcde"] == ("abcdef", "abcdefghi") and got["abcdefghi"] == (None, "abcdefghi")


def test_no_side_of_the_comparison_is_sent_to_the_driver(spark, tmp_path):
    spark.createDataFrame([("abcdef", 3), ("abcdeg", 9)], "word string, n long").write.parquet(str(tmp_path / "words"))
    pairs = near_pairs(spark.read.parquet(str(tmp_path / "words")))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [("abcdef", 3, "abcdeg", 9)]


def test_no_words(spark):
    for rows in ([], [(1, None), (None, "ab ab ab")]):
        assert spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
