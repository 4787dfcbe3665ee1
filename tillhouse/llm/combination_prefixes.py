"""Prefix filtering with k-wise token signatures (based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016).

Each set's tokens are sorted by ascending frequency and assigned to frequency classes. A rare token is a signature by
itself; the two frequent classes use token pairs and triples, which are far more selective. Combinations are formed
within small groups of a class, so the signature count stays proportional to the set size.

If a group with ``n`` prefix tokens shares no ``k``-combination with another set, at least ``n - k + 1`` of its tokens
are missing from that set. The prefix is extended until this lower bound exceeds the number of mismatches allowed by
the similarity threshold, which guarantees that two similar sets share a signature.
"""

import numpy as np

from tillhouse.llm.words import mix64, concat_ranges, salt_hashes

# Tokens occurring in more sets than the first limit are indexed in pairs; above the second limit, in triples.
CLASS_LIMITS = (32, 1024)

# Below this similarity threshold, groups would be too few and too large, so only single-token signatures are used.
MIN_COMBINING_PERCENT = 50

# Sets are bucketed into size levels that grow by this factor. The level determines the number of groups.
LEVEL_RATIO = 4
_LEVEL_SIZES = LEVEL_RATIO ** np.arange(17)


def compute_signatures(
    sizes: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold_percent: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute prefix signatures for sets of the given ``sizes``, stored consecutively in ``tokens``.

    Returns each signature's set index, its hash, and an upper bound on the overlap with any set for which it is the
    first shared signature.
    """
    min_overlap = -(-sizes * threshold_percent // 100)
    # Pairs match at the smaller set's level, so emit signatures for every level a smaller similar set could have.
    min_levels = _size_level(min_overlap)
    level_counts = _size_level(sizes) - min_levels + 1
    set_ids = np.repeat(np.arange(len(sizes)), level_counts)
    levels = concat_ranges(min_levels, level_counts)

    by_frequency = np.lexsort(
        (tokens, frequencies, np.repeat(np.arange(len(sizes)), sizes))
    )
    token_indices = by_frequency[
        concat_ranges((np.cumsum(sizes) - sizes)[set_ids], sizes[set_ids])
    ]
    tokens = tokens[token_indices]
    set_level_ids = np.repeat(np.arange(len(set_ids)), sizes[set_ids])

    # A pair group plus a triple group can leave three mismatches uncounted; a level's smallest set must allow for that.
    num_groups = ((-(-_LEVEL_SIZES[levels] * threshold_percent // 100) - 1) // 3)[
        set_level_ids
    ]
    use_combinations = (num_groups > 0) & (threshold_percent >= MIN_COMBINING_PERCENT)
    classes = np.where(
        use_combinations, np.searchsorted(CLASS_LIMITS, frequencies[token_indices]), 0
    )
    group_ids = np.where(
        classes > 0,
        3 * ((tokens >> 1).view(np.int64) % np.maximum(num_groups, 1)) + classes,
        0,
    )
    by_group = np.lexsort((group_ids, set_level_ids))
    positions = np.empty_like(by_group)
    positions[by_group] = _positions_in_runs(
        set_level_ids[by_group], group_ids[by_group]
    )

    ends_combination = positions >= classes
    mismatches = np.cumsum(ends_combination) - ends_combination
    mismatches -= mismatches[np.cumsum(sizes[set_ids]) - sizes[set_ids]][set_level_ids]
    max_overlap = sizes[set_ids][set_level_ids] - mismatches
    in_prefix = ends_combination & (max_overlap >= min_overlap[set_ids][set_level_ids])

    last_idx, hashes = _hash_combinations(
        tokens[by_group], classes[by_group], positions[by_group], in_prefix[by_group]
    )
    last_idx = by_group[last_idx]
    return (
        set_ids[set_level_ids[last_idx]],
        salt_hashes(hashes, levels[set_level_ids[last_idx]]),
        max_overlap[last_idx],
    )


def _size_level(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_SIZES, sizes, "right") - 1


def _positions_in_runs(outer_keys: np.ndarray, inner_keys: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position within its run of consecutive equal key pairs."""
    starts = np.flatnonzero(
        np.diff(outer_keys, prepend=-1) | np.diff(inner_keys, prepend=-1)
    )
    return concat_ranges(0, np.diff(starts, append=len(outer_keys)))


def _hash_combinations(
    tokens: np.ndarray,
    classes: np.ndarray,
    positions: np.ndarray,
    in_prefix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each prefix token of frequency class ``c`` with every choice of ``c`` preceding tokens in its group.

    ``positions`` holds each token's position within its group. Returns each combination's last token index and hash.
    """
    last_idx = first_idx = np.flatnonzero(in_prefix)
    hashes = tokens[last_idx]
    results = []
    for num_added in range(len(CLASS_LIMITS) + 1):
        is_complete = classes[last_idx] == num_added
        results.append((last_idx[is_complete], hashes[is_complete]))
        num_choices = np.where(is_complete, 0, positions[first_idx])
        last_idx = np.repeat(last_idx, num_choices)
        first_idx = concat_ranges(first_idx - num_choices, num_choices)
        hashes = mix64(np.repeat(hashes, num_choices)) + tokens[first_idx]
    return tuple(map(np.concatenate, zip(*results)))
