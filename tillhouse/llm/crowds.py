"""Tiled verification of candidate pairs in dense groups of near-duplicates.

A heavily duplicated text tends to have variants that fall just below the similarity threshold. Each variant shares
signatures with most of the group and must be compared with all of those sets to rule out a match. A row-based join
would produce each pair once per signature and shuffle a shingle set with every pair. Here each set is shuffled once
per tile, and candidate pairs are never materialized as rows.

A posting's ``lead`` is the largest component with its signature. Sets in other components are that group's probes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import concat_ranges
from tillhouse.operators.lookup import lookup_join
from tillhouse.session import get_shuffle_partitions

# Each side of a tile holds about TILE_SETS sets, or fewer if their total shingle count exceeds TILE_SHINGLES.
TILE_SETS = 1024
TILE_SHINGLES = 1 << 19

# Tiling is worthwhile for groups with at least this many pairs, unless few of the pairs collide on a signature.
MIN_CROWD_PAIRS = 4096
MAX_PAIRS_PER_COLLISION = 64

# Tokens found in more than this fraction of the sets on both sides of a tile are counted by matrix multiplication.
COMMON_TOKEN_FRACTION = 1 / 8


def find_dense_groups(postings: DataFrame) -> DataFrame:
    """Return each ``lead`` that benefits from tiled verification, with its tile grid's ``rows`` and ``columns``."""
    pair_count = F.count_if(_is_outside_lead_component()) * F.count("*")
    by_signature = postings.groupBy("lead", "signature").agg(
        pair_count.alias("meetings")
    )
    collisions = by_signature.groupBy("lead").agg(F.sum("meetings").alias("meetings"))
    tile_fraction = F.least(
        F.greatest(F.col("size") / TILE_SHINGLES, F.lit(1 / TILE_SETS)), F.lit(1.0)
    )
    grids = (
        _group_members(postings)
        .groupBy("lead")
        .agg(
            pair_count.alias("pairs"),
            F.ceil(F.sum(F.when(_is_outside_lead_component(), tile_fraction))).alias(
                "rows"
            ),
            F.ceil(F.sum(tile_fraction)).alias("columns"),
        )
    )
    large_groups = grids.filter(F.col("pairs") >= MIN_CROWD_PAIRS).join(
        collisions, "lead"
    )
    return large_groups.filter(
        F.col("pairs") / MAX_PAIRS_PER_COLLISION <= F.col("meetings")
    ).select("lead", "rows", "columns")


def find_dense_group_edges(
    postings: DataFrame, dense_groups: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Compare each probe in ``dense_groups`` with every set in its group, using the full shingle sets.

    Returns enough edges between components ``one`` and ``other`` to preserve the connectivity of all similar pairs.
    """
    # These rows are few and compress well, so adaptive query execution would coalesce them into a single partition.
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    members = lookup_join(
        _group_members(postings), dense_groups, "lead", "inner"
    ).repartition(num_partitions, "set_id")
    members = lookup_join(members, sets.select("set_id", "shingles"), "set_id", "inner")
    grid_row, grid_col = (
        F.pmod(F.xxhash64("set_id"), dimension) for dimension in ("rows", "columns")
    )

    def assign_tile(row: Column, col: Column, is_probe: bool) -> Column:
        return F.struct(
            (row * F.col("columns") + col).alias("tile"),
            F.lit(is_probe).alias("is_probe"),
        )

    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1),
        lambda col: assign_tile(grid_row, col, True),
    )
    col_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1),
        lambda row: assign_tile(row, grid_col, False),
    )
    assignments = F.when(
        _is_outside_lead_component(), F.concat(row_tiles, col_tiles)
    ).otherwise(col_tiles)
    tiled_members = members.select(
        "lead", "set_id", "component", "shingles", F.inline(assignments)
    )
    tiles = tiled_members.repartition(num_partitions, "lead", "tile").groupBy(
        "lead", "tile"
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(percent, tile)

    return tiles.applyInArrow(find_edges, "one long, other long")


def _is_outside_lead_component() -> Column:
    return F.col("component") != F.col("lead")


def _group_members(postings: DataFrame) -> DataFrame:
    return postings.select("lead", "set_id", "component", "size").distinct()


def _find_tile_edges(percent: int, tile: pa.Table) -> pa.Table:
    """Find edges from the tile's probes to its other sets, skipping components already connected in this tile."""
    tile = tile.sort_by([("is_probe", "descending"), ("set_id", "ascending")])
    shingles = tile["shingles"].combine_chunks()
    components = tile["component"].to_numpy().copy()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    num_probes = tile["is_probe"].to_numpy().sum()
    tokens = shingles.flatten().dictionary_encode().indices.to_numpy()
    src_ids, dst_ids = [], []
    for probe, overlaps in enumerate(_count_overlaps(tokens, sizes, num_probes)):
        is_similar = 100 * overlaps >= percent * (
            sizes[probe] - overlaps + sizes[num_probes:]
        )
        neighbors = np.unique(
            components[num_probes:][
                is_similar & (components[num_probes:] != components[probe])
            ]
        )
        if len(neighbors):
            src_ids += [components[probe]] * len(neighbors)
            dst_ids += neighbors.tolist()
            components[np.isin(components, neighbors)] = components[probe]
    return pa.table(
        {"one": pa.array(src_ids, pa.int64()), "other": pa.array(dst_ids, pa.int64())}
    )


def _count_overlaps(
    tokens: np.ndarray, sizes: np.ndarray, num_probes: int
) -> Iterator[np.ndarray]:
    """Yield the overlap of each of the first ``num_probes`` sets with every remaining set. Token ids start at 0."""
    set_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    offsets = np.append(0, np.cumsum(sizes))
    num_targets = len(sizes) - num_probes
    split = offsets[num_probes]
    probe_freqs, target_freqs = (
        np.bincount(side, minlength=tokens.max() + 1)
        for side in np.split(tokens, [split])
    )
    common_mask = (probe_freqs > COMMON_TOKEN_FRACTION * num_probes) & (
        target_freqs > COMMON_TOKEN_FRACTION * num_targets
    )

    is_common = common_mask[tokens]
    matrix = np.zeros((len(sizes), common_mask.sum()))
    matrix[set_indices[is_common], (np.cumsum(common_mask) - 1)[tokens[is_common]]] = 1
    common_overlaps = matrix[:num_probes] @ matrix[num_probes:].T

    # Count the remaining tokens with an inverted index from each token to the target sets that contain it.
    rare_indices = split + np.flatnonzero(~is_common[split:])
    postings = set_indices[rare_indices[np.argsort(tokens[rare_indices])]] - num_probes
    counts = np.where(common_mask, 0, target_freqs)
    starts = np.cumsum(counts) - counts
    for probe in range(num_probes):
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        matched_targets = postings[
            concat_ranges(starts[probe_tokens], counts[probe_tokens])
        ]
        yield common_overlaps[probe].astype(np.int64) + np.bincount(
            matched_targets, minlength=num_targets
        )
