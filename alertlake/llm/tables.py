"""Helpers shared by the text operators: stored intermediate tables and text batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

from ..session import written

__all__ = ["text_slices", "written"]


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int,
                text_column: int = 1) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive slices of the batches with their texts (NULL as ``""``).

    A slice holds about ``max_bytes`` of text, or one row where a single text
    is longer, so memory follows the longest text and not the batch.
    """
    for batch in batches:
        texts = [t or "" for t in batch.column(text_column).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > max_bytes:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if start < len(texts):
            yield batch.slice(start), texts[start:]
