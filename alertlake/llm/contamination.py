"""Benchmark decontamination: benchmark passages in documents, edits included.

A passage may begin anywhere in a benchmark text. If a document holds one with
few edits, the two share many character q-grams, all on neighbouring diagonals
and within the passage's length. Where enough of them meet, alignments to both
sides of each shared stretch decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read
from .byte_tokens import mixed
from .tables import text_slices

FILTER_BITS = 22
SLICE_CHARS = 1_000_000

# Pairs of equal q-grams that are compared at a time. Repetitive texts have very many.
PAIRS = 2_000_000

# Shared places from which alignments are made at a time.
ALIGNED = 20_000


def gram_size(length: int) -> int:
    """The ``q`` for a benchmark text of so many characters: short enough that its edits leave a q-gram whole."""
    return 8 if length >= 32 else 4 if length >= 4 else 1


@dataclass(frozen=True)
class Matching:
    """Length of the passages looked for (of a shorter text, the whole), the
    share of one that may be edited, and the benchmark characters that are
    sent to every task at a time."""

    window: int = 90
    edits: float = 0.1
    block_chars: int = 4_000_000


def _folded() -> np.ndarray:
    """For each code point, its lower case if it is a letter or digit, and else 0."""
    folded = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x3000):
        low = chr(c).lower()
        folded[c] = (ord(low) if len(low) == 1 else c) if chr(c).isalnum() else 0
    return folded


FOLDED = _folded()


def normalized(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of all texts, in lower case, with one 0 between words.

    Also where each character was, and where each text starts and the last ends.
    A 0 closes each text.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    chars = FOLDED[np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum(sizes)
    keep = chars > 0
    keep[1:] |= chars[:-1] > 0
    keep[ends - 1] = True
    places = np.flatnonzero(keep)
    return chars[places], places, np.searchsorted(places, np.append(0, ends))


def grams(chars: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` characters from each place on; ``q`` is a power of two."""
    out = chars.astype(np.uint64)
    factor, width = 0x9E3779B97F4A7C15, 1
    while width < q:
        out = out[:-width] * np.uint64(pow(factor, width, 2**64)) + out[width:] if len(out) > width else out[:0]
        width *= 2
    return mixed(out)


class Benchmark:
    """Benchmark items (id and characters) one after another, and an index of their q-grams."""

    def __init__(self, known: list[tuple[int, np.ndarray]], matching: Matching, q: int = 8):
        self.items, self.window, self.q = [item for item, _ in known], matching.window, q
        self.chars = np.concatenate([np.zeros(0, np.uint32), *[chars for _, chars in known]]).astype(np.int32)
        lengths = np.array([len(chars) for _, chars in known], np.int64)
        self.bounds = np.append(0, np.cumsum(lengths))
        self.sizes = np.minimum(lengths, matching.window)
        self.budgets = (self.sizes * matching.edits).astype(np.int64)
        # One edit spoils at most q of the q-grams of a passage.
        self.least = np.maximum(1, self.sizes - q + 1 - q * self.budgets)
        self.slack = int(self.budgets.max(initial=0))
        self.step = 2 * self.slack + 8

    def item_at(self, place: np.ndarray) -> np.ndarray:
        """The number of the item that holds each place."""
        return np.searchsorted(self.bounds, place, "right") - 1

    @cached_property
    def index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter bits, the sorted q-grams, and the place of each."""
        hashes = grams(self.chars, self.q)
        place = np.arange(len(hashes))
        place = place[place + self.q <= self.bounds[self.item_at(place) + 1]]
        place = place[np.argsort(hashes[place], kind="stable")]
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[hashes[place] >> np.uint64(64 - FILTER_BITS)] = True
        return bits, hashes[place], place

    def regions(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where stretches begin that items and ``chars`` share, in both, if enough q-grams meet around them.

        ``chars`` are worked through in parts that overlap by the length of a
        passage, so that the pairs of equal q-grams held at once stay few.
        """
        bits, known, _ = self.index
        hashes = grams(chars, self.q)
        at = np.flatnonzero(bits[hashes >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(known, hashes[at], "left")
        count = np.searchsorted(known, hashes[at], "right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        pairs, passage, begin, end = np.cumsum(count), self.window + self.slack + self.q, 0, 0
        while end < len(at):
            end = int(max(np.searchsorted(pairs, pairs[begin] + PAIRS), np.searchsorted(at, at[begin] + 2 * passage, "right")))
            yield self._regions(at[begin:end], first[begin:end], count[begin:end])
            begin = int(np.searchsorted(at, at[min(end, len(at)) - 1] - passage))

    def _regions(self, at: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The regions around q-grams at places ``at``, each of which items hold ``count`` times.

        Those of a passage lie in one band of diagonals: band ``b`` starts at
        diagonal ``b * step`` and overlaps the next one by the largest edit
        budget. A stretch longer than a passage is listed again after each
        passage's length.
        """
        place = self.index[2][np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        at = np.repeat(at, count)
        diagonal = at - place + len(self.chars)
        also = np.flatnonzero(diagonal % self.step <= self.slack)
        hit = np.concatenate((np.arange(len(at)), also))
        band = diagonal[hit] // self.step
        band[len(at):] -= 1
        keys = (band + 1) << 32 | place[hit]
        order = np.argsort(keys)
        hit, keys = hit[order], keys[order]
        item = self.item_at(place[hit])
        last = np.arange(len(hit)) + self.least[item] - 1
        begins = np.flatnonzero(last < len(hit))
        ends = last[begins]
        enough = (keys[ends] - keys[begins] <= self.sizes[item[begins]] - self.q) & (item[ends] == item[begins])
        change = np.bincount(begins[enough], minlength=len(hit) + 1) - np.bincount(ends[enough] + 1, minlength=len(hit) + 1)
        hit = np.unique(hit[np.cumsum(change)[:-1] > 0])
        hit = hit[np.lexsort((place[hit], diagonal[hit]))]
        place, at = place[hit], at[hit]
        fresh = np.ones(len(hit), bool)
        fresh[1:] = (np.diff(place) != 1) | (np.diff(at) != 1) | (np.diff(self.item_at(place)) != 0)
        run = np.flatnonzero(fresh)
        along = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
        chosen = along % self.window == 0
        return place[chosen], at[chosen]

    def _reach(self, chars: np.ndarray, place: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray,
               way: int) -> np.ndarray:
        """How many characters of the item from ``place`` on are found from ``at`` on with 0, 1, ... edits.

        ``way`` is 1 for what follows and -1 for what comes before. Only
        ``chars`` from ``low`` to ``high`` count.
        """
        item, across = self.item_at(place), np.arange(-self.slack, self.slack + 1, dtype=np.int16)
        begin = min(way, 0)

        def along(source: np.ndarray, start: np.ndarray, steps: np.ndarray, low: np.ndarray, high: np.ndarray, none: int) -> np.ndarray:
            places = (start + begin)[:, None] + way * steps
            return np.where((places >= low[:, None]) & (places < high[:, None]), source[np.clip(places, 0, len(source) - 1)], none)

        pattern = along(self.chars, place, np.arange(self.window), self.bounds[item], self.bounds[item + 1], -1)
        text = along(chars, at, np.arange(-self.slack, self.window + self.slack), low, high, -2)
        reach = np.zeros((len(place), self.slack + 1), np.int64)
        cost = np.tile(np.where(across >= 0, across, 1000).astype(np.int16), (len(place), 1))
        going = np.arange(len(place))
        for row in range(self.window):
            changed = cost + (pattern[:, row, None] != text[:, row:row + len(across)])
            changed[:, :-1] = np.minimum(changed[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(changed - across, axis=1) + across
            fewest = np.where(pattern[:, row] >= 0, cost.min(axis=1), self.slack + 1)
            alive = fewest <= self.slack
            if not alive.all():
                going, pattern, text, cost, fewest = going[alive], pattern[alive], text[alive], cost[alive], fewest[alive]
            reach[going, fewest] = row + 1
        return np.maximum.accumulate(reach, axis=1)

    def passages(self, chars: np.ndarray, place: np.ndarray, at: np.ndarray, low: np.ndarray,
                 high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The fewest edits in a passage around each shared place, and where its item's part begins and ends.

        Without a passage the edits are more than any budget.
        """
        if len(place) > ALIGNED:
            cuts = range(ALIGNED, len(place), ALIGNED)
            parts = zip(*(np.split(a, cuts) for a in (place, at, low, high)))
            return tuple(map(np.concatenate, zip(*(self.passages(chars, *part) for part in parts))))
        before, after = (self._reach(chars, place, at, low, high, way) for way in (-1, 1))
        sizes = self.sizes[self.item_at(place)]
        edits, begin, end = np.full(len(place), self.slack + 1), place.copy(), place.copy()
        for total in range(self.slack + 1):
            for left in range(total + 1):
                length = before[:, left] + after[:, total - left]
                better = (length >= sizes) & ((edits > total) | (edits == total) & (length > end - begin))
                edits[better] = total
                begin[better] = (place - before[:, left])[better]
                end[better] = (place + after[:, total - left])[better]
        return edits, begin, end

    def distances(self, chars: np.ndarray, place: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The fewest edits in a passage around each shared place of a single text."""
        return self.passages(chars, place, at, np.zeros_like(at), np.full_like(at, len(chars)))[0]


def covered(stretches: set[tuple[int, int]]) -> int:
    """How many places lie in one of the stretches or more."""
    total = reached = 0
    for begin, end in sorted(stretches):
        total += max(0, end - max(begin, reached))
        reached = max(reached, end)
    return total


def blocks(benchmark: DataFrame, matching: Matching) -> Iterator[Benchmark]:
    """The benchmark (item_id, text) in blocks of bounded size, each of items with one size of q-grams."""
    held: dict[int, list] = {}
    for item, text in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        chars = np.trim_zeros(normalized([text])[0])
        if not len(chars):
            continue
        q = gram_size(min(len(chars), matching.window))
        own = held.setdefault(q, [])
        own.append((item, chars))
        if sum(len(chars) for _, chars in own) > matching.block_chars:
            yield Benchmark(held.pop(q), matching, q)
    for q, own in held.items():
        yield Benchmark(own, matching, q)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, matching: Matching | None = None) -> DataFrame:
    """Where ``documents`` (doc_id, text) hold passages of ``benchmark`` (item_id, text).

    Returns a row per document row and item: doc_id, item_id, windows (how many
    times a passage's length was found of the item), edits (the fewest in one
    passage) and start (about where the first begins, in code points). Every
    passage of the item with the length of a window counts. Case and marks make
    no difference. Texts without letters and digits match nothing, nor do NULL
    ones; repeated rows and NULL ids are kept. A large benchmark is taken in
    blocks, with one pass over the documents for each, and so are its items of
    less than 32 characters.
    """
    matching = matching or Matching()
    schema = "doc_id long, item_id long, windows long, edits long, start long"

    def search(block: Benchmark) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch, texts in text_slices(batches, SLICE_CHARS):
                chars, places, bounds = normalized(texts)
                found: dict[tuple[int, int], list] = {}
                for place, at in known.regions(chars):
                    row = np.searchsorted(bounds, at, "right") - 1
                    edits, begin, end = known.passages(chars, place, at, bounds[row], bounds[row + 1])
                    item = known.item_at(place)
                    starts = np.maximum(at - place + begin, bounds[row])
                    fine = edits <= known.budgets[item]
                    for r, i, e, s, *stretch in zip(*(c[fine].tolist() for c in (row, item, edits, starts, begin, end))):
                        hit = found.setdefault((r, known.items[i]), [set(), int(known.sizes[i]), e, s])
                        hit[0].add(tuple(stretch))
                        hit[2:] = min(hit[2], e), min(hit[3], s)
                ids = batch.column(0).to_pylist()
                out = [(ids[r], item_id, covered(stretches) // size, e, int(places[s] - places[bounds[r]]))
                       for (r, item_id), (stretches, size, e, s) in found.items()]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                     ["doc_id", "item_id", "windows", "edits", "start"])

        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

    found = documents.sparkSession.createDataFrame([], schema)
    for block in blocks(benchmark, matching):
        found = found.union(search(block))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items?"""
    return benchmark_matches(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
