"""Walking Arrow batches of texts as bounded blocks of UTF-8 bytes, for numpy work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 3 << 20
BLOCK_ROWS = 1024


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", tail: str = "", rows: int = BLOCK_ROWS
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows of the batch, their bytes end to end, n+1 byte offsets).

    A block holds at most BLOCK_BYTES of text and ``rows`` rows; a longer text
    stands alone and whole.  NULL counts as empty.  ``tail`` is added after
    every text, so that patterns can't run from one text into the next.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
            last = min(max(last, first + 1), first + rows, len(texts))
            part = texts.slice(first, last - first)
            if tail:
                part = pc.binary_join_element_wise(part, *(pa.scalar(x, pa.large_string()) for x in ("", tail)))
            at = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
            buffer = part.buffers()[2]
            data = np.frombuffer(buffer, np.uint8)[at[0] : at[-1]] if buffer else np.zeros(0, np.uint8)
            yield batch.slice(first, last - first), data, at - at[0]
            first = last


def with_columns(rows: pa.RecordBatch, names: list[str], **columns) -> pa.RecordBatch:
    """The named columns of ``rows`` followed by the given arrays."""
    arrays = [rows.column(n) for n in names] + [pa.array(v) for v in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=[*names, *columns])
