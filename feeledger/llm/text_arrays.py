"""Texts as flat byte arrays, for work on whole Arrow batches at once.

A batch's texts lie end to end in one NumPy array of UTF-8 bytes, so words, lines
and pieces are found with a few array operations instead of a loop over texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time. A longer text is still handled whole.
SLICE_BYTES = 3_000_000


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Blank characters are 0x20 and 0x09-0x0D; every other byte belongs to a word.
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Letters, digits and everything beyond ASCII; made for lower-cased text.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Words of a batch: ``data`` holds each followed by one space.

    Word ``i`` is ``data[bounds[i]:bounds[i + 1] - 1]``; text ``t`` has the words
    ``first[t]`` to ``first[t + 1] - 1``.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offsets between texts (null counts as empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def ended_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`text_bytes`, with a line feed after each text, so no word or line crosses texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    none = pa.scalar("", pa.large_string())
    return text_bytes(pc.binary_join_element_wise(texts, none, pa.scalar("\n", pa.large_string())))


def pieces(data: np.ndarray, cuts: np.ndarray) -> pa.LargeBinaryArray:
    """The byte strings between consecutive ``cuts`` of ``data``, without copying it."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)


def codes(values: pa.Array | np.ndarray) -> np.ndarray:
    """A number for each value, equal for equal values, counting up in order of first appearance."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def split_words(texts: pa.Array, is_word: np.ndarray, lower: bool = False) -> Words:
    """Find the runs of ``is_word`` bytes in each text, after lower-casing A-Z if ``lower``."""
    data, offsets = ended_texts(texts)
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    first = np.searchsorted(np.flatnonzero(inside & ~before), offsets)
    kept = inside | before
    inside = inside[kept]
    data = np.where(inside, data[kept], np.uint8(0x20))
    return Words(data, np.concatenate(([0], np.flatnonzero(~inside) + 1)), first)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts hold about ``most`` bytes at most, or are one text.

    The column may also hold lists of token ids, which count four bytes each.
    """
    values = batch.column(column)
    sizes = pc.binary_length(values) if not pa.types.is_nested(values.type) else pc.multiply(pc.list_value_length(values), 4)
    sizes = sizes.fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
        yield batch.slice(start, end - start)


def by_slice(column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """A function for ``mapInArrow`` that applies ``work`` to each slice of the batches.

    Spark keeps Python workers for later tasks, and Arrow keeps what it has freed, so
    that is given back after each batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield work(part)
            pa.default_memory_pool().release_unused()

    return run
