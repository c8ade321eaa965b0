"""Convert Arrow text batches to NumPy arrays of bytes, words and hashes without per-word Python objects."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    is_run_start,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
)

CHUNK_BYTES = 2**20
# Fixed per-row overhead, so a chunk cannot hold an unbounded number of empty texts.
_BYTES_PER_ROW = 256


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` to bound a task's working memory. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // chunk_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each chunk of texts and the matching rows of any other columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in iter_chunk_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`; text `t` begins at byte `text_starts[t]` and at word `offsets[t]`."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> "Words":
        """Split texts into words, defined as maximal runs of bytes that satisfy `is_word_byte`."""
        data, text_starts = to_utf8_buffers(texts)
        word_mask = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[text_starts] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(data, text_starts, starts, ends, starts.searchsorted(text_starts))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes. Reads eight bytes at a time."""
        lengths = np.clip(self.ends - self.starts, 1, prefix_bytes)
        block_counts = (lengths + 7) >> 3
        byte_offsets = concat_ranges(0, block_counts) << 3
        remaining = (np.repeat(lengths, block_counts) - byte_offsets).view(np.uint64)
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        blocks = uint64_view[np.repeat(self.starts, block_counts) + byte_offsets] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return np.add.reduceat(
            mix64(mix64(blocks) + remaining), lengths_to_offsets(block_counts)[:-1]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in one flat array, along with per-text offsets.

        A text with fewer than `width` words yields one shingle of all its words. A text with no words yields none.
        """
        word_counts = np.diff(self.offsets)
        # Zero-pad after each text so shingles do not cross text boundaries.
        padded = np.zeros(len(self.starts) + len(word_counts) * width, np.uint64)
        padded[np.arange(len(self.starts)) + parent_indices(self.offsets) * width] = (
            self.hashes()
        )
        starts = self.offsets[:-1] + np.arange(len(word_counts)) * width
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        return rolling_hashes(padded, width)[
            concat_ranges(starts, starts + counts)
        ], lengths_to_offsets(counts)
