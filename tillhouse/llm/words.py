"""Vectorized word tokenization and hashing over batches of UTF-8 text, without a Python object per word."""

import re
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

# Both word patterns use only ASCII delimiters, so they can be matched byte by byte.
NOT_SPACE = r"[^\x20\x09-\x0D]+"
LOWER_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt hashes with small integers, so equal hashes stay equal only if their salts match."""
    return hashes + salts.astype(np.uint64) * GOLDEN_GAMMA


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def get_duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    adjacent_matches = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[adjacent_matches + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[adjacent_matches]] = True
    return is_duplicate, is_redundant


class TextBuffer:
    """Newline-terminated texts concatenated in ``data``. Text ``i`` starts at byte offset ``bounds[i]``."""

    def __init__(self, texts: Sequence[bytes], lower: bool = False):
        data = b"\n".join([*texts, b" " * 16])
        self.data = data.lower() if lower else data
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        # Overlapping view of the eight bytes at each offset as a little-endian uint64.
        self.octets = np.ndarray(len(data) - 7, "<u8", self.data, strides=(1,))

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the bytes that individually match ``pattern``."""
        return np.frombuffer(
            self.data.translate(_build_byte_lookup_table(pattern)), bool
        )

    def count(self, offsets: np.ndarray) -> np.ndarray:
        """Count how many of the sorted ``offsets`` fall within each text."""
        return np.diff(np.searchsorted(offsets, self.bounds))

    def rows_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the sorted ``offsets``."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.count(offsets))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        lengths = ends - starts
        hashes = salt_hashes(mix64(self._leading(starts, lengths)), lengths)
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) // 8
        spans = np.repeat(long_spans, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = mix64(
            salt_hashes(
                mix64(self._leading(starts[spans] + offsets, lengths[spans] - offsets)),
                offsets,
            )
        )
        np.add.at(hashes, spans, chunk_hashes)
        return mix64(hashes)

    def _leading(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.octets[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]


class Words:
    """The words matching ``pattern`` in all texts. ``counts`` has one entry per text; other arrays have one per word."""

    def __init__(self, texts: TextBuffer, pattern: str = NOT_SPACE):
        self.texts = texts
        boundaries = np.flatnonzero(np.diff(texts.matching(pattern), prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = texts.count(self.starts)
        self.rows = texts.rows_at(self.starts)
        self.places = concat_ranges(0, self.counts)
        # Number of words remaining in the text, including the current word.
        self.remaining = self.counts[self.rows] - self.places

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.texts.span_hashes(self.starts, self.ends)

    def window_hashes(self, width: int, base: np.uint64 = GOLDEN_GAMMA) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word, truncated at the end of its text."""
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        sums = self.hashes.copy()
        for offset in range(1, width):
            sums *= base
            sums += padded[offset : offset + len(sums)] * (self.remaining > offset)
        return mix64(sums)

    def covered(self, start_mask: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any window of ``width`` words starting where ``start_mask`` is true."""
        cumulative_starts = np.cumsum(start_mask)
        return (
            cumulative_starts
            > np.append(np.zeros(width, int), cumulative_starts)[
                : len(cumulative_starts)
            ]
        )

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.rows[selection], minlength=len(self.counts))


@cache
def _build_byte_lookup_table(pattern: str) -> bytes:
    return bytes(re.fullmatch(pattern, chr(byte)) is not None for byte in range(256))
