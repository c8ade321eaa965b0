"""NumPy helpers for hashing and for ragged lists stored in a flat array."""

import numpy as np

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `window_size` values along the last axis."""
    num_windows = max(values.shape[-1] - window_size + 1, 0)
    hashes = values[..., :num_windows].copy()
    for shift in range(1, window_size):
        hashes *= _GOLDEN_GAMMA
        hashes += values[..., shift : shift + num_windows]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, end)`."""
    lengths = np.maximum(ends - starts, 0)
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def group_indices_by_hash(hashes: np.ndarray) -> np.ndarray:
    """Return indices grouped by hash, in ascending order within each group.

    Packing the indices into the low bits of the hashes and sorting is much faster than a stable argsort.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    return (packed & index_mask).view(np.int64)


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in a sorted table, returning a membership mask and the table indices of the matches."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(0, np.int64)
    indices = np.minimum(table.searchsorted(keys), len(table) - 1)
    found = table[indices] == keys
    return found, indices[found]
