"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune documents that cannot match because too many of their shingles occur nowhere else.
2. Deduplicate the remaining shingle sets, so that exact copies add no join cost.
3. Index the sets by the signatures from ``combination_prefixes``, using the observed shingle frequencies.
4. Verify pairs that share a signature and pass the length and positional filters against their full shingle sets.

Grouping needs only enough edges to connect each component. Each set is therefore first verified against one centre set
per signature, which connects a dense group of near-duplicates in linear work. All remaining candidate pairs that span
different components are then verified, so no edge between groups is missed. Where there are many such pairs, the
``crowds`` module verifies them in bulk.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.combination_prefixes import CLASS_LIMITS, compute_signatures
from tillhouse.llm.corpus import (
    to_list_array,
    map_blocks,
    row_key,
    stored,
    checkpoint_and_count,
    select_texts,
    to_utf8_bytes,
)
from tillhouse.llm.crowds import find_dense_group_edges, find_dense_groups
from tillhouse.llm.recurrence import owner, find_duplicate_features
from tillhouse.llm.sparse_joins import sparse_lookup, split_by_keys
from tillhouse.llm.words import TextBuffer, Words, get_duplicate_masks, salt_hashes
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.tiles import tiled_join

PROFILE_SCHEMA = "row_key struct<doc_id: long, text_hash: long>, n_shingles long, set_key binary, shingles array<long>"
SIGNATURE_SCHEMA = "signature long, set_id long, size long, reach long"

MAX_PRECEDING_SIGNATURES = 8

# Postings on each side of a tile, when the comparisons for a skewed signature are split across tasks.
TILE_POSTINGS = 250


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents into connected components, linking pairs with at least ``percent`` Jaccard similarity.

    A document's set holds the 64-bit hashes of its distinct shingles of ``shingle_words`` words, with A-Z lowercased;
    a shorter text is one shingle. Returns one row per input row: ``doc_id``, ``row_key``, ``n_shingles``,
    ``component_id`` (the smallest id in its group), ``group_size`` and ``is_first`` (whether it represents the group).

    A null, empty or blank text has no shingles and matches nothing. Texts are never truncated. A row with a null id
    is matched like any other, and its ``component_id`` is null only if every id in its group is null. Rows that share
    an id are each evaluated on their own text. Ties for representative go to the smaller text hash, and duplicate rows
    get the same result. Other columns are ignored; empty input returns no rows.
    """
    set_join = _SetJoin(docs, shingle_words, percent)
    members = _with_component(set_join.members(), set_join.components())
    sort_key = F.struct(F.col("row_key.doc_id").isNull(), "row_key")
    groups = members.groupBy("component").agg(
        F.min(sort_key)["row_key"].alias("first"), F.count("*").alias("group_size")
    )
    return lookup_join(
        members, groups.filter(F.col("group_size") > 1), "component"
    ).select(
        "row_key.doc_id",
        "row_key",
        "n_shingles",
        F.coalesce("first.doc_id", "row_key.doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("first", "row_key") == F.col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the representative of each group from ``near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated to one row.
    """
    key_counts = (
        near_duplicate_groups(docs, shingle_words, percent)
        .groupBy("row_key", "is_first")
        .count()
    )
    duplicate_keys = stored(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    candidates, unmatched = split_by_keys(
        docs.select(row_key(), F.struct("*").alias("document")),
        duplicate_keys,
        "row_key",
    )
    deduplicated = candidates.join(
        duplicate_keys.filter(~F.col("is_first")), "row_key", "left_anti"
    ).dropDuplicates(["row_key"])
    return deduplicated.union(unmatched).select("document.*")


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return every similar pair of distinct shingle sets as ``doc_a``, ``doc_b`` and ``jaccard``.

    Each set is identified by its smallest document id. Documents are shingled as in ``near_duplicate_groups``. Prefer
    that function for large groups of near-duplicates, because this one returns a row for every similar pair.
    """
    set_join = _SetJoin(docs, shingle_words, percent)
    postings = stored(
        _with_preceding_signatures(
            set_join.postings.withColumn("component", F.col("set_id"))
        )
    )
    edges = set_join.verified(set_join.candidates_apart(postings, postings))
    id_cols = "one_doc", "other_doc"
    return edges.select(
        F.least(*id_cols).alias("doc_a"), F.greatest(*id_cols).alias("doc_b"), "jaccard"
    )


class _SetJoin:
    """Checkpointed state of one join: per-row profiles, distinct candidate sets and postings for shared signatures."""

    def __init__(self, docs: DataFrame, shingle_words: int, percent: int):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the similarity must be from 1 to 100 percent"
            )
        self.percent = percent
        texts = select_texts(docs, owner())
        shared_shingles = find_duplicate_features(
            texts, partial(_shingle_features, shingle_words)
        )
        counts = shared_shingles.groupBy("owner").agg(
            F.count("*").alias("recurring"), F.min("tag").alias("size")
        )
        candidate_docs = counts.filter(
            100 * F.col("recurring") >= percent * F.col("size").cast("long")
        )
        flagged_texts = sparse_lookup(
            texts, candidate_docs.select("owner", "size"), "owner"
        )
        flagged_texts = flagged_texts.select(
            row_key(), "text", F.col("size").isNotNull().alias("may_link")
        )
        profiles = map_blocks(
            flagged_texts, partial(_build_profiles, shingle_words), PROFILE_SCHEMA
        )
        self.profiles = stored(
            profiles.withColumn("row_id", F.monotonically_increasing_id())
        )
        candidate_profiles = self.profiles.filter(F.col("set_key").isNotNull())
        self.sets = stored(
            candidate_profiles.groupBy("set_key", "shingles").agg(
                F.min("row_id").alias("set_id"), F.min("row_key.doc_id").alias("doc_id")
            )
        )
        self.postings = stored(_with_centres(stored(self._postings())))

    def members(self) -> DataFrame:
        """Return each row with its set id, or with a unique id if the row cannot match any other."""
        members = lookup_join(
            self.profiles.drop("shingles"),
            self.sets.select("set_key", "set_id"),
            "set_key",
        )
        return members.select(
            "row_key", "n_shingles", F.coalesce("set_id", "row_id").alias("set_id")
        )

    def components(self) -> DataFrame:
        """Compute the connected components of the set similarity graph."""
        components = connected_components(
            self.verified(self._candidates_with_centres()).select("one", "other")
        )
        # Skip signatures shared by only two sets, as their single pair has already been verified.
        labelled = _with_component(
            self.postings.filter(F.col("sets") > 2).drop("centre", "sets"), components
        )
        component_stats = labelled.groupBy("signature", "component").agg(
            F.count("*").alias("count"), F.min("size").alias("size")
        )
        signature_stats = component_stats.groupBy("signature").agg(
            F.max(F.struct("count", "component"))["component"].alias("lead"),
            F.count("*").alias("components"),
            F.min("size").alias("least_size"),
        )
        unresolved = signature_stats.filter(F.col("components") > 1).drop("components")
        can_match = self._suffices(F.col("reach"), F.col("size"), F.col("least_size"))
        postings, count = checkpoint_and_count(
            _with_preceding_signatures(
                lookup_join(labelled, unresolved, "signature", "inner").filter(
                    can_match
                )
            )
        )
        if not count:
            return components
        edges, count = checkpoint_and_count(self._links_apart(postings))
        return connected_components(edges.union(components)) if count else components

    def candidates_apart(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return candidate pairs that share a signature, belong to different components and may be similar."""
        posting = F.struct("set_id", "size", "reach", "component", "trail")
        sides = left.select("signature", posting.alias("one")), right.select(
            "signature", posting.alias("other")
        )
        pairs = tiled_join(*sides, ["signature"], TILE_POSTINGS).filter(
            F.col("one.component") != F.col("other.component")
        )
        return self._within_bounds(
            pairs.filter(~F.arrays_overlap("one.trail", "other.trail"))
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs of set ids (``one``, ``other``) that meet the threshold, with their ``jaccard``."""
        for side in ("one", "other"):
            sets = self.sets.select("set_id", "doc_id", "shingles").toDF(
                side, f"{side}_doc", f"{side}_set"
            )
            candidates = lookup_join(candidates, sets, side, "inner")
        # Wrapping the intersection in explode() stops Spark from recomputing it for every reference.
        overlap = F.explode(
            F.array(F.size(F.array_intersect("one_set", "other_set")).cast("long"))
        )
        sizes = F.size("one_set"), F.size("other_set")
        edges = candidates.withColumn("overlap", overlap).filter(
            self._suffices(F.col("overlap"), *sizes)
        )
        jaccard = F.col("overlap") / (sizes[0] - F.col("overlap") + sizes[1])
        return edges.select(
            "one", "other", "one_doc", "other_doc", jaccard.alias("jaccard")
        )

    def _postings(self) -> DataFrame:
        tokens = self.sets.select("set_id", F.explode("shingles").alias("token"))
        frequent_tokens = stored(
            tokens.groupBy("token").count().filter(F.col("count") > CLASS_LIMITS[0])
        )
        frequent_by_set = (
            lookup_join(tokens, frequent_tokens, "token", "inner")
            .groupBy("set_id")
            .agg(F.collect_list(F.struct("token", "count")).alias("frequent"))
        )
        sets = self.sets.select("set_id", "shingles").join(
            frequent_by_set, "set_id", "left"
        )
        return map_blocks(
            sets,
            partial(_compute_block_signatures, self.percent),
            SIGNATURE_SCHEMA,
            sized_by="shingles",
        )

    def _candidates_with_centres(self) -> DataFrame:
        """Pair each posting with its signature's centre."""
        pairs = self.postings.select(
            F.struct("set_id", "size", "reach").alias("one"),
            F.col("centre").alias("other"),
        )
        return self._within_bounds(
            pairs.filter(F.col("one.set_id") != F.col("other.set_id"))
        )

    def _links_apart(self, postings: DataFrame) -> DataFrame:
        """Find edges between components that share a signature and contain similar sets."""
        dense_groups, count = checkpoint_and_count(find_dense_groups(postings))
        sparse_postings = (
            postings.join(dense_groups, "lead", "left_anti") if count else postings
        )
        # Every unresolved pair has a set outside the signature's largest component, so skip that component's self-join.
        candidates = self.candidates_apart(
            sparse_postings.filter(F.col("component") != F.col("lead")), sparse_postings
        )
        edges = self.verified(candidates).select("one", "other")
        return (
            edges.union(
                find_dense_group_edges(postings, dense_groups, self.sets, self.percent)
            )
            if count
            else edges
        )

    def _within_bounds(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs of sets that pass the length and positional filters."""
        left, right = F.col("one"), F.col("other")
        candidates = pairs.filter(
            self._suffices(
                F.least(left["reach"], right["reach"]), left["size"], right["size"]
            )
        )
        set_ids = left["set_id"], right["set_id"]
        return candidates.select(
            F.greatest(*set_ids).alias("one"), F.least(*set_ids).alias("other")
        ).distinct()

    def _suffices(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        return 100 * overlap >= self.percent * (left_size - overlap + right_size)


def _with_centres(postings: DataFrame) -> DataFrame:
    """Keep postings whose signature is shared by multiple sets, adding its set count (``sets``) and ``centre``.

    The centre is the set with the smallest fraction of tokens rarer than the signature's.
    """
    centrality = F.struct(F.col("reach") / F.col("size"), -F.col("set_id"))
    centres = postings.groupBy("signature").agg(
        F.max_by(F.struct("set_id", "size", "reach"), centrality).alias("centre"),
        F.count("*").alias("sets"),
    )
    return lookup_join(
        postings, centres.filter(F.col("sets") > 1), "signature", "inner"
    )


def _with_preceding_signatures(postings: DataFrame) -> DataFrame:
    """Add a ``trail`` column with the signatures that immediately precede each posting in its set.

    Two sets with overlapping trails were already paired on an earlier signature, so each pair is generated roughly
    once, however many signatures it shares.
    """
    window = Window.partitionBy("set_id").orderBy(F.desc("reach"), "signature")
    return postings.withColumn(
        "trail",
        F.collect_list("signature").over(
            window.rowsBetween(-MAX_PRECEDING_SIGNATURES, -1)
        ),
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``set_id``."""
    labelled = lookup_join(df, components.toDF("set_id", "component"), "set_id")
    return labelled.withColumn("component", F.coalesce("component", "set_id"))


def _hash_shingles(width: int, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles."""
    words = Words(TextBuffer(to_utf8_bytes(block), lower=True))
    start_indices = np.flatnonzero((words.remaining >= width) | (words.places == 0))
    row_indices = words.rows[start_indices]
    hashes = words.window_hashes(width)[start_indices]
    _, is_duplicate = get_duplicate_masks(salt_hashes(hashes, row_indices))
    return row_indices[~is_duplicate], hashes[~is_duplicate]


def _shingle_features(
    width: int, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, set size (used as the tag) and hash of each shingle."""
    row_indices, hashes = _hash_shingles(width, block)
    return row_indices, np.bincount(row_indices)[row_indices], hashes


def _build_profiles(width: int, block: pa.RecordBatch) -> list:
    """Return each row's shingle count and, for candidate rows, the sorted shingle set and its digest."""
    row_indices, hashes = _hash_shingles(width, block)
    sizes = np.bincount(row_indices, minlength=block.num_rows)
    is_candidate = (sizes > 0) & block["may_link"].to_numpy(zero_copy_only=False)
    tokens = hashes[is_candidate[row_indices]].view(np.int64)
    set_keys = []
    for shingles in np.split(tokens, np.cumsum(sizes * is_candidate)[:-1]):
        shingles.sort()
        set_keys.append(hashlib.sha256(shingles).digest() if len(shingles) else None)
    return [
        block["row_key"],
        sizes,
        set_keys,
        to_list_array(tokens, sizes * is_candidate),
    ]


def _compute_block_signatures(percent: int, block: pa.RecordBatch) -> list:
    sizes = block["shingles"].value_lengths().to_numpy().astype(np.int64)
    tokens = block["shingles"].flatten()
    frequent_tokens = block["frequent"].flatten()
    frequencies = (
        frequent_tokens.field("count")
        .take(pc.index_in(tokens, frequent_tokens.field("token")))
        .fill_null(0)
    )
    set_indices, hashes, max_overlaps = compute_signatures(
        sizes, tokens.to_numpy().view(np.uint64), frequencies.to_numpy(), percent
    )
    return [
        hashes.view(np.int64),
        block["set_id"].take(set_indices),
        sizes[set_indices],
        max_overlaps,
    ]
