"""A fixed-size cache of token ids for the words a Python worker has already encoded."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.words import MIX_1, MIX_2, mix64

# The cache uses 45 MiB for a vocabulary of up to 65,536 tokens.
SLOTS = 1 << 20
MAX_WORD_BYTES = 23
MAX_IDS = 10

# Maps a batch of words to their concatenated token ids and the token count per word.
WordEncoder = Callable[[pa.LargeBinaryArray], tuple[np.ndarray, np.ndarray]]


class WordEncodingCache:
    """A direct-mapped cache of ``encode`` results for short words. A slot collision evicts the existing entry."""

    def __init__(self, encode: WordEncoder, max_token_id: int):
        self._encode = encode
        self._keys = np.zeros((SLOTS, 3), np.uint64)
        self._counts = np.zeros(SLOTS, np.uint8)
        self._ids = np.zeros((SLOTS, MAX_IDS), np.min_scalar_type(max_token_id))

    def ids_of(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id array and each word's start offset and token count in it. Each word must be non-empty."""
        keys, is_short = _keys(words)
        slots = (
            mix64(keys[:, 0] + keys[:, 1] * MIX_1 + keys[:, 2] * MIX_2) % SLOTS
        ).astype(np.intp)
        key_diffs = self._keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(
            key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2] | ~is_short
        )
        miss_ids, miss_counts = self._encode(words.take(misses))

        cached_ids = self._ids.take(slots, axis=0).ravel()
        starts = np.arange(len(words)) * MAX_IDS
        counts = self._counts[slots].astype(np.int64)
        starts[misses], counts[misses] = (
            len(cached_ids) + np.cumsum(miss_counts) - miss_counts,
            miss_counts,
        )
        ids = np.concatenate(
            [cached_ids, miss_ids, np.zeros(MAX_IDS, np.int32)], dtype=np.int32
        )

        cacheable = misses[is_short[misses] & (miss_counts <= MAX_IDS)]
        write_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[write_slots], self._counts[write_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        self._ids[write_slots] = sliding_window_view(ids, MAX_IDS)[starts[to_cache]]
        return ids, starts, counts


def _keys(words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key (prefix and length packed into three integers) and whether the whole word fits."""
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset :][: len(words) + 1]
    lengths = np.diff(bounds)
    width = MAX_WORD_BYTES + 1
    padded = np.append(np.frombuffer(data, np.uint8), np.zeros(width, np.uint8))
    keys = sliding_window_view(padded, width)[bounds[:-1]] * (
        np.arange(width) < lengths[:, None]
    )
    keys[:, -1] = np.minimum(lengths, width)
    return keys.view(np.uint64), lengths < width
