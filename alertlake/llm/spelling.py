"""Spelling variants: each word of the corpus with the more frequent word it is a slip of.

Two words are near if one inserted, deleted or replaced character turns one
into the other. To find them without comparing all words, the longer word of a
pair is cut into two disjoint chunks, and the other gives all its positional
grams of these lengths. One edit leaves a chunk whole and moves it by at most
one place, so near words meet on an equal chunk and gram, and are then verified.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F

from .tables import written
from .terms import count_terms

# Letters of a word: A to Z, and U+00C0 to U+00FF in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")

MIN_LENGTH, MIN_COUNT = 5, 3

# How many times as frequent as a variant its form is at least.
DOMINANCE = 2


def words_of(text: str) -> list[bytes]:
    """The maximal runs of letters, with A to Z in lower case."""
    return LETTERS.findall(text.encode().lower())


def frequent_words(documents: DataFrame) -> DataFrame:
    """(word, n) of the words in all texts of ``documents`` (doc_id, text) that are long and frequent enough."""
    counts = count_terms(documents, words_of).where(F.col("n") >= MIN_COUNT)
    return counts.select(F.decode("term", "UTF-8").alias("word"), "n").where(F.length("word") >= MIN_LENGTH)


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one character: a, a_n, b, b_n, each pair once."""
    length = F.length("word")
    half = F.floor(length / 2).cast("int")

    def part(at, size):
        return F.struct(at.alias("at"), F.col("word").substr(at + 1, size).alias("part"))

    # In a word shorter by one, what follows the edit stands one place further left.
    zero = F.lit(0)
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(F.array(
        part(zero, half), part(half, length - half), F.struct((half - 1).alias("at"), F.col("word").substr(half + 1, length - half).alias("part")))))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.inline(F.flatten(F.transform(
        F.array(half, half + 1), lambda size: F.transform(F.sequence(zero, length - size), lambda at: part(at, size))))))
    shorter = F.length("a") - F.length("b")
    near = ((shorter == 1) | ((shorter == 0) & (F.col("a") < F.col("b")))) & (F.levenshtein("a", "b", 1) == 1)
    # The grams take far more room than the words they are estimated by: broadcast, they would fill the driver.
    found = chunks.join(grams.hint("merge"), (chunks["at"] == grams["at"]) & (chunks["part"] == grams["part"]) & near)
    return found.select("a", "a_n", "b", "b_n").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following the forms from a word ends.

    Each round doubles the steps that a word has behind it. As every form is
    more frequent than its variant, there are no circles.
    """
    state = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not state.where("moved").isEmpty():
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = written(state.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return state.select("word", "root")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The words of ``documents`` (doc_id, text) with the form that each is a variant of.

    Returns a row per word of at least five letters that occurs three times or
    more: word, form (the most frequent near word, the first in code-point
    order among equals, if it is at least twice as frequent; else NULL), root
    (where following the forms ends; the word itself without one), n, n_near
    (how many near words it has) and form_n. Repeated rows count each; NULL and
    empty texts have no words; other columns are ignored. No words, no rows.
    """
    words = written(frequent_words(documents), "words")
    pairs = near_pairs(words)
    both = pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    best_n = -F.col("best.col1")
    has_form = best_n >= DOMINANCE * F.col("n")
    near = written(near.select("word", "n_near", F.when(has_form, F.col("best.near")).alias("form"),
                               F.when(has_form, best_n).alias("form_n")), "near-words")
    return (words.join(near.hint("merge"), "word", "left")
            .join(roots(near.where("form IS NOT NULL")).hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
