"""Near-duplicate clustering: BagMinHash LSH candidates, verified by exact multiset similarity.

Document pairs are never enumerated, since one group of duplicates could produce billions of them.

1. Exact duplicates are collapsed, and texts whose signatures match in a band share an LSH bucket.
   All buckets with the same minimum member (the pivot) form a *candidate group*.
2. Each group is verified in blocks of bounded size. A block emits only enough edges to connect its
   similar texts. Most groups fit in a single block, and a large group of near duplicates is
   connected in linear time through overlapping blocks.
3. A multi-block group that still spans several clusters is *unresolved*: some of its pairs were
   never compared. Similar texts must share one of their rarest shingles (prefix filtering), so
   these texts are regrouped by those shingles, which separates texts that only share boilerplate.
   In the new groups, every block outside the largest cluster is compared with every other block.

The cost is quadratic only when many texts all fall just below the similarity threshold, and even
then the work is distributed evenly across tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.llm.bags import (
    compute_band_keys,
    build_shingle_bags,
    signatures,
    compute_similarity_matrix,
)
from martwright.llm.rarity import rarest_shingles
from martwright.llm.texts import (
    digest,
    pack_keyed_rows,
    to_list_array,
    map_texts,
    document_join_key,
    sanitize_text,
)
from martwright.operators.columns import with_columns_computed_once
from martwright.operators.components import connected_components
from martwright.operators.joins import (
    join_group_aggregates,
    prefiltered_semi_join,
    prepare_for_skew_join,
)
from martwright.workspace import MaterializeFn, materialize, temporary_tables

# Bytes of text per block slot. Long texts take several slots, so their blocks hold fewer texts.
_BYTES_PER_SLOT = 1 << 14


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, LSH and blocking parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is 3e-6 at the threshold and 4e-13 at 0.9. A lower threshold
    needs fewer rows per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_texts: int = 256

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.bands, self.band_rows, self.block_texts
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and all counts must be positive"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``class_size`` per document.

    A cluster is a connected component of pairs at or above the threshold, identified by its
    smallest ID. Words are compared in lowercase. A text shorter than one shingle only matches texts
    with the same words, so all empty, blank and null texts form one cluster. Rows are clustered by
    text alone, even if IDs are duplicated; ``class_id`` is null only if all the cluster's IDs are.
    """
    labelled = _assign_cluster_labels(docs, config)
    clustered = join_group_aggregates(
        labelled, ["label"], class_id=F.min("doc_id"), class_size=count("*")
    )
    return clustered.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest ID and leaving columns unchanged."""
    key = struct("doc_id", "digest")
    canonical_key = min_by(key, struct(col("doc_id").isNull(), key)).alias("key")
    representatives = (
        _assign_cluster_labels(docs, config).groupBy("label").agg(canonical_key)
    )
    keyed_rows = pack_keyed_rows(docs).dropDuplicates(["key"])
    return keyed_rows.join(representatives, "key", "left_semi").select("row.*")


def _assign_cluster_labels(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``label`` (the digest identifying its cluster) per row."""
    hashed_docs = docs.select(
        document_join_key().alias("key"), _lsh_band_keys(config).alias("buckets")
    )
    doc_signatures = materialize(hashed_docs.select("key.*", "buckets"), "signatures")
    deduplicated = doc_signatures.dropDuplicates(["digest"])
    buckets = deduplicated.select(_member_key(), explode("buckets").alias("bucket"))
    with temporary_tables() as materialize_temp:
        members = materialize_temp(_build_candidate_groups(buckets))
        texts = materialize_temp(_get_candidate_texts(docs, members, config))
        labels = materialize(
            _verify_candidates(members, texts, config, materialize_temp), "classes"
        )
    labelled = doc_signatures.join(labels, "digest", "left")
    return labelled.select(
        "doc_id", "digest", coalesce("label", "digest").alias("label")
    )


def _lsh_band_keys(config: NearDuplicateConfig) -> Column:
    def compute_keys(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        minhashes = signatures(bags, config.bands * config.band_rows)
        return to_list_array(
            compute_band_keys(minhashes, config.bands).ravel(),
            [config.bands] * len(texts),
        )

    return map_texts("text", compute_keys, "array<bigint>")


def _member_key() -> Column:
    """Return a compact 64-bit key for a text. Collisions only cause unnecessary verification."""
    return xxhash64("digest").alias("member")


def _build_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Map (``bucket``, ``member``) rows to distinct (``pivot``, ``member``) rows.

    The pivot is the bucket's minimum member. Single-member buckets are dropped.
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("member").alias("pivot"), count("*").alias("size")
    )
    shared_buckets = prepare_for_skew_join(
        bucket_stats.filter(col("size") > 1).drop("size")
    )
    return buckets.join(shared_buckets, "bucket").select("pivot", "member").distinct()


def _get_candidate_texts(
    docs: DataFrame, members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the distinct texts in any candidate group, with their slot counts as ``places``."""
    texts = with_columns_computed_once(
        docs.select(sanitize_text().alias("text")), digest=digest(col("text"))
    )
    candidates = prefiltered_semi_join(
        texts.select("*", _member_key()), members, "member"
    )
    # Cap at half a block so that any two texts, however long, fit in one block for comparison.
    max_slots = lit(max(config.block_texts // 2, 1))
    slots = least(floor(octet_length("text") / _BYTES_PER_SLOT) + 1, max_slots)
    return candidates.dropDuplicates(["digest"]).withColumn("places", slots)


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """Verify candidates by exact similarity and return their ``digest`` and cluster ``label``."""
    singletons = texts.select(
        "member", "digest", "places", col("digest").alias("label")
    )
    blocks = _block_count(F.sum("places"), config)
    groups = materialize_temp(
        join_group_aggregates(
            members.join(singletons, "member"), ["pivot"], blocks=blocks
        )
    )
    clusters = materialize_temp(
        _merge_similar_clusters(
            singletons, _assign_overlapping_blocks(groups), texts, config
        )
    )
    large_groups = (
        groups.filter(col("blocks") > 1)
        .select("pivot", "digest")
        .join(clusters, "digest")
    )
    is_mixed = F.min("label") != F.max("label")
    unresolved_groups = join_group_aggregates(
        large_groups, ["pivot"], is_mixed=is_mixed
    ).filter("is_mixed")
    unresolved_texts = materialize_temp(
        texts.join(unresolved_groups, "digest", "left_semi")
    )
    if not unresolved_texts.isEmpty():
        prefixes = rarest_shingles(
            unresolved_texts, config.shingle_words, config.threshold
        )
        buckets = materialize_temp(
            unresolved_texts.select(_member_key(), explode(prefixes).alias("bucket"))
        )
        regrouped = materialize_temp(
            _build_candidate_groups(buckets).join(clusters, "member")
        )
        clusters = _merge_similar_clusters(
            clusters, _block_pairs(regrouped, config), unresolved_texts, config
        )
    return clusters.select("digest", "label")


def _block_count(slots: Column, config: NearDuplicateConfig) -> Column:
    return ceil(slots / config.block_texts)


def _hash_to_block(blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("pivot", "digest", lit(salt)), blocks)


def _assign_overlapping_blocks(groups: DataFrame) -> DataFrame:
    """Assign each text to up to two blocks of its group, so that clusters can span blocks."""
    blocks = 2 * col("blocks") - 1
    block_ids = array_distinct(
        array(_hash_to_block(blocks, 0), _hash_to_block(blocks, 1))
    )
    return groups.select(
        "pivot", "digest", "label", explode(block_ids).alias("meeting")
    )


def _block_pairs(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Assign texts to block pairs in each group, skipping pairs within its largest cluster."""
    cluster_sizes = members.groupBy("pivot", "label").agg(
        F.sum("places").alias("places")
    )
    group_sizes = cluster_sizes.groupBy("pivot").agg(
        F.max(struct("places", "label"))["label"].alias("largest"),
        _block_count(F.max("places"), config).alias("inside"),
        _block_count(F.sum("places") - F.max("places"), config).alias("outside"),
    )
    n_inside = col("inside")
    n_outside = col("outside")
    in_largest_cluster = col("label") == col("largest")
    block_id = when(in_largest_cluster, n_outside + _hash_to_block(n_inside)).otherwise(
        _hash_to_block(n_outside)
    )
    other_block_ids = sequence(
        lit(0), when(in_largest_cluster, n_outside).otherwise(n_outside + n_inside) - 1
    )
    assigned = members.join(
        prepare_for_skew_join(group_sizes.filter(n_outside > 0)), "pivot"
    ).withColumn("own", block_id)
    paired = assigned.withColumn("other", explode(other_block_ids)).filter(
        col("own") != col("other")
    )
    pair_key = sort_array(array("own", "other")).alias("meeting")
    return paired.select("pivot", "digest", "label", pair_key)


def _merge_similar_clusters(
    clusters: DataFrame,
    block_assignments: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Compare texts in each block or block pair and give connected clusters the same ``label``."""

    def find_edges(block: pa.Table) -> pa.Table:
        similarity = compute_similarity_matrix(
            block["text"].combine_chunks(), config.shingle_words
        )
        roots = _find_component_roots(similarity >= config.threshold)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        labels = block["label"].cast(pa.binary())
        return pa.table(
            {"a": labels.take(non_roots), "b": labels.take(roots[non_roots])}
        )

    grouped = block_assignments.join(texts.select("digest", "text"), "digest").groupBy(
        "pivot", "meeting"
    )
    components = connected_components(
        grouped.applyInArrow(find_edges, "a binary, b binary")
    )
    relabelled = clusters.join(components.toDF("label", "merged"), "label", "left")
    return relabelled.withColumn("label", coalesce("merged", "label")).drop("merged")


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component.

    The adjacency matrix must be symmetric with an all-true diagonal.
    """
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
