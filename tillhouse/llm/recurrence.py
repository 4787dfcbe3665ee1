"""Duplicate detection for hashed corpus features, such as shingles or anchors.

Most features are unique, and one Spark row per feature would be several times the size of the corpus. Features are
therefore shuffled as packed rows ("parcels"), one per text block and hash bucket, with four hash bytes per feature.
The bucket count scales with the input to keep each bucket small. Features are deduplicated within a block before
bucketing to limit skew: even a passage shared by a third of the corpus adds at most one entry per block to any bucket.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import to_list_array, map_blocks, sanitized_text
from tillhouse.llm.words import get_duplicate_masks
from tillhouse.sizing import scale_shuffle_partitions

PARCEL_BLOCK_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20

# Above this many buckets, a block's packed rows would be nearly empty. Features are then shuffled in two stages: first
# by bucket range, then by bucket after each range is repacked.
MAX_DIRECT_BUCKETS = 16_384

PACKED_FEATURES_SCHEMA = (
    "address int, keys array<{}>, owners array<long>, tags array<int>"
)

# Maps a block of texts to three arrays with one entry per feature: row index, small integer tag and 64-bit hash.
FeatureExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def owner() -> Column:
    """Return the id that a document's features are reported under. Rows with the same ``doc_id`` share it."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(sanitized_text())).alias(
        "owner"
    )


def find_duplicate_features(texts: DataFrame, features: FeatureExtractor) -> DataFrame:
    """Return the ``owner`` and ``tag`` of every feature whose hash occurs more than once in ``texts``.

    Intended for candidate generation: there are no false negatives, but a few rows are duplicates or false positives.
    Also scales the session's shuffle partitions to the measured text size, including for downstream candidate stages.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = scale_shuffle_partitions(texts.sparkSession, text_bytes)
    buckets = num_partitions * max(
        1, round(text_bytes / TEXT_BYTES_PER_BUCKET / num_partitions)
    )
    # Sort for determinism: a retried task must produce the same blocks and packed rows as the failed attempt.
    sorted_texts = texts.select("owner", "text").sortWithinPartitions("owner", "text")
    is_two_stage = buckets > MAX_DIRECT_BUCKETS
    pack_block = partial(
        _extract_and_pack_features,
        features,
        buckets,
        math.isqrt(buckets) if is_two_stage else 1,
    )
    packed = map_blocks(
        sorted_texts,
        pack_block,
        PACKED_FEATURES_SCHEMA.format("long" if is_two_stage else "int"),
        PARCEL_BLOCK_BYTES,
    )
    if is_two_stage:
        by_range = packed.hint("rebalance", "address").sortWithinPartitions(
            "address", "keys", "owners", "tags"
        )
        packed = map_blocks(
            by_range,
            _repack_by_bucket,
            PACKED_FEATURES_SCHEMA.format("int"),
            PARCEL_BLOCK_BYTES,
            "keys",
        )
    # Assign buckets to partitions round-robin. Hash partitioning on so few keys would cause heavy skew.
    partitioned = packed.repartitionById(num_partitions, "address")
    return partitioned.groupBy("address").applyInArrow(
        _find_duplicates_in_bucket, "owner long, tag int"
    )


def _extract_and_pack_features(
    features: FeatureExtractor,
    buckets: int,
    buckets_per_parcel: int,
    block: pa.RecordBatch,
) -> list:
    rows, tags, hashes = features(block)
    keys = ((hashes >> 32) * np.uint64(buckets) >> 32 << 32 | hashes & 0xFFFFFFFF).view(
        np.int64
    )
    return _pack_features(
        keys, block["owner"].to_numpy()[rows], tags.astype(np.int32), buckets_per_parcel
    )


def _repack_by_bucket(block: pa.RecordBatch) -> list:
    return _pack_features(
        *(block[name].flatten().to_numpy() for name in ("keys", "owners", "tags")), 1
    )


def _pack_features(
    keys: np.ndarray, owners: np.ndarray, tags: np.ndarray, buckets_per_parcel: int
) -> list:
    """Pack features by the bucket id in the upper 32 bits of their keys. Single-bucket rows omit those bits."""
    is_duplicate, is_redundant = get_duplicate_masks(keys)
    distinct_indexes = np.flatnonzero(~is_redundant)
    shuffle_keys = (keys[distinct_indexes] >> 32) // buckets_per_parcel
    shuffle_keys = shuffle_keys.astype(np.min_scalar_type(shuffle_keys.max(initial=0)))
    group_keys, sizes = np.unique(shuffle_keys, return_counts=True)
    # Duplicates within the block are detectable on their own, so they share one row under a separate shuffle key.
    output_indexes = np.append(
        distinct_indexes[np.argsort(shuffle_keys, kind="stable")],
        np.flatnonzero(is_duplicate),
    )
    duplicates_key = (keys ^ owners).sum() | -1 << 31
    group_keys, sizes = np.append(
        group_keys.astype(np.int64), duplicates_key
    ), np.append(sizes, is_duplicate.sum())
    keys = keys.astype(np.int32) if buckets_per_parcel == 1 else keys
    return [
        group_keys,
        *(
            to_list_array(column[output_indexes], sizes)
            for column in (keys, owners, tags)
        ),
    ]


def _find_duplicates_in_bucket(parcels: pa.Table) -> pa.Table:
    is_duplicate, _ = get_duplicate_masks(pc.list_flatten(parcels["keys"]).to_numpy())
    features = pa.table(
        {
            "owner": pc.list_flatten(parcels["owners"]),
            "tag": pc.list_flatten(parcels["tags"]),
        }
    )
    return features.filter(is_duplicate).combine_chunks()
