"""Token ids of whole texts from a byte-level tokenizer file, one distinct word at a time.

A byte-level tokenizer never joins the end of a word with the white space
after it, so texts can be cut there and each distinct piece tokenized once.
Texts are handled as the bytes of an Arrow column, without a Python string for
every word.
"""

from __future__ import annotations

import base64
import os
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

# White space in one byte, and in two or three bytes of UTF-8, as split patterns take it.
SPACES = b"\t\n\x0b\x0c\r "
WIDE_SPACES = [int.from_bytes(chr(c).encode(), "big")
               for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
IS_SPACE = np.isin(np.arange(256), list(SPACES))

# How the tokenizers of rank files split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pieces a worker remembers before it starts afresh.
REMEMBERED = 250_000

IDS = np.dtype("<u4")

# Bytes tokenized at once; a longer text is one slice of its own.
SLICE_BYTES = 1_000_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES):
    """(first, end) rows of consecutive slices of about ``max_bytes`` of text."""
    ends = text_bytes(texts)[1][1:]
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield first, end
        first = end


class ByteRuns:
    """64-bit hashes of runs of bytes, equal runs giving equal hashes.

    A run is a polynomial over random byte values, so that one running
    product serves all runs of a buffer. With ``words``, white space at the
    end of a run and the case of A to Z make no difference.
    """

    def __init__(self, words: bool = False, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
        if words:
            self.values[65:91] = self.values[97:123]
            self.values[IS_SPACE] = 0
        self.base = int(rng.integers(1, 2**62)) * 2 + 1
        self.powers = self.inverses = np.ones(1, np.uint64)

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The hash of each run from one start to the next; the last ends with ``data``."""
        if len(self.powers) < len(data):
            size = 1 << int(len(data)).bit_length()
            step = np.full(size, self.base, np.uint64)
            back = np.full(size, pow(self.base, -1, 2**64), np.uint64)
            step[0] = back[0] = 1
            self.powers, self.inverses = np.cumprod(step), np.cumprod(back)
        if not len(starts):
            return np.zeros(0, np.uint64)
        sums = np.add.reduceat(self.values[data] * self.powers[:len(data)], starts)
        return mixed(sums * self.inverses[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with all bits spread over each other (one to one)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts start, and where white space follows something else."""
    space = IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    wide = np.flatnonzero(cut[1:-1] & (data[:-1] >= 0x80)) + 1
    if len(wide):
        code = (data[wide - 2].astype(np.int64) << 8) | data[wide - 1]
        code |= np.where(code >> 8 >= 0xC0, 0, data[np.maximum(wide - 3, 0)].astype(np.int64) << 16)
        cut[wide[np.isin(code, WIDE_SPACES)]] = False
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut[:-1])


def byte_encoding(path: str, specials: dict[str, int]):
    """The tokenizer whose byte sequences and ranks the file at ``path`` lists."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=specials)


class WordTokenizer:
    """Tokenizes texts by the rank file at ``path``, remembering pieces.

    The strings in ``specials`` become their ids wherever a text holds them.
    """

    def __init__(self, path: str, specials: dict[str, int]):
        self.encoding = byte_encoding(path, specials)
        self.widths = np.zeros(self.encoding.n_vocab, np.int64)
        for token in range(self.encoding.n_vocab):
            with suppress(KeyError):
                self.widths[token] = len(self.encoding.decode_single_token_bytes(token))
        self.runs = ByteRuns()
        self.known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts and the last ends.

        A NULL text has no ids.
        """
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, IDS), np.zeros(len(texts) + 1, np.int64)
        codes, distinct = pd.factorize(self.runs.hashes(data, starts))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = [self.known.get(h) for h in distinct.tolist()]
        new = [i for i, found in enumerate(ids) if found is None]
        if new:
            where = np.empty(len(distinct), np.int64)
            where[codes] = np.arange(len(codes))
            bounds = np.append(starts, len(data))
            learnt = self._tokenize(data, bounds[where[new]], bounds[where[new] + 1])
            for i, h, found in zip(new, distinct[new].tolist(), learnt):
                ids[i] = self.known[h] = found
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // IDS.itemsize
        begins = np.cumsum(sizes) - sizes
        sizes = sizes[codes]
        ends = np.cumsum(sizes)
        places = np.repeat(begins[codes] - (ends - sizes), sizes) + np.arange(ends[-1])
        return (np.frombuffer(b"".join(ids), IDS)[places],
                np.append(0, ends)[np.searchsorted(starts, offsets)])

    def _tokenize(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The ids of each run of ``data``, as bytes.

        Runs that start with white space and end without it can stand in one
        text, since no token crosses from one to the next.
        """
        raw = data.tobytes()
        encode = lambda text: self.encoding.encode_to_numpy(text.decode(), allowed_special="all").astype(IDS)
        found = [b""] * len(begins)
        joined = IS_SPACE[data[begins]] & ~IS_SPACE[data[ends - 1]] & (data[ends - 1] < 0x80)
        for i in np.flatnonzero(~joined).tolist():
            found[i] = encode(raw[begins[i]:ends[i]]).tobytes()
        together = np.flatnonzero(joined)
        ids = encode(b"".join([raw[a:b] for a, b in zip(begins[together].tolist(), ends[together].tolist())]))
        last = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(ends[together] - begins[together])) + 1
        packed, first = ids.tobytes(), 0
        for i, end in zip(together.tolist(), (last * IDS.itemsize).tolist()):
            found[i] = packed[first:end]
            first = end
        return found


@lru_cache(maxsize=2)
def word_tokenizer(path: str, end_of_text: int) -> WordTokenizer:
    """The tokenizer of this worker process, kept between tasks.

    ``end_of_text`` is the id of the text ``<|endoftext|>``.
    """
    return WordTokenizer(path, {"<|endoftext|>": end_of_text})
