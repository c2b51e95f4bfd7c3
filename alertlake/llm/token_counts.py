"""Token counts of documents, without tokenizing any text as a whole.

A piece tokenizer never joins the end of a word with the space after it. Each
distinct pre-token (a word with the spaces before it) is tokenized once, and a
document's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read
from .tables import written
from .terms import count_terms, sum_over_terms

# The character that stands for a space inside pieces.
SPACE_MARK = "▁"

PRE_TOKENS = re.compile(rb" +[^ ]*")


def pre_tokens(text: str) -> list[bytes]:
    """Words with the spaces before them; the first gets one more, as in the tokenizer."""
    return PRE_TOKENS.findall(b" " + text.replace(SPACE_MARK, " ").encode()) if text else []


@lru_cache(maxsize=2)
def piece_tokenizer(path: str):
    """The model file at ``path``, if pre-tokens can stand alone in it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lstrip(SPACE_MARK) for i in range(model.get_piece_size()))
    if any(SPACE_MARK in piece for piece in pieces) or model.encode("a  b ", out_type=str)[-1] != SPACE_MARK:
        raise ValueError(f"{path} joins words or changes white space, so its tokens cannot be counted by word")
    return model


def token_counts(documents: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_bytes, n_tokens and over_limit.

    ``model`` is a sentencepiece file. Tokens are counted without begin and
    end tokens; NULL and empty texts have none. Repeated rows are counted each
    for itself, and other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_tokenizer(model).encode
        for batch in batches:
            # The tokenizer puts a space before each text itself.
            texts = [term[1:].decode() for term in batch.column("term").to_pylist()]
            sizes = [len(ids) if text else 1 for text, ids in zip(texts, encode(texts, num_threads=1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("term"), batch.column("n"), pa.array(sizes, pa.float64())], ["term", "n", "tokens"])

    pieces = written(count_terms(documents, pre_tokens).mapInArrow(run, "term binary, n long, tokens double"), "pieces")
    return sum_over_terms(documents, pre_tokens, pieces, ["tokens"]).select(
        "doc_id", "n_bytes", F.round("tokens").cast("long").alias("n_tokens"),
        (F.round("tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """How many tokens does each document have, and which exceed a context of 4,096?

    ``model`` is by default the 32,000-piece one in TOKENIZER_DIR.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read(spark, tables_dir, "documents"), model)
