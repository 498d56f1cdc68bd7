"""Near-duplicate detection using similarity sketches, LSH banding and exact shingle comparison.

Buckets are never expanded into all pairs, and documents with identical shingle sets are processed
once. Each bucket's members are verified against one representative, its *hub*, which resolves a
group of any size in linear time. Two members are then compared only if they are not yet connected
and their distances to the hub allow a match. These comparisons run in tiles of bounded size, each
returning a spanning forest. Bucket size is not capped, so no candidate pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plaudit.llm.batches import to_bytes_list, to_list_array, slice_batches
from plaudit.llm.components import connected_components, merge_components
from plaudit.llm.corpus import drop_null_ids, select_texts, valid_text
from plaudit.llm.joins import salted_join, semi_join_by_id
from plaudit.llm.sketches import SimilarityConfig
from plaudit.plans.shapes import latest_per_key
from plaudit.plans.shared_storage import checkpointed, materialised, shuffles_released

BLOCK_BYTES = 1 << 20

# Per-row overhead added to each text's size, which bounds the number of short texts in a block.
_ROW_BYTES = 1_500
_MATRIX_COLUMNS = 2_048


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked if their shingle sets meet the similarity threshold. ``component_id`` is
    the smallest id in the connected component, and that document is the one kept. Each task
    compares two blocks of about ``block_bytes`` of text at a time.

    Null texts and texts without words have no shingles and no links. Rows with a null id are
    dropped. Rows that share an id are deduplicated by keeping the one with the highest text hash.
    """
    docs = drop_null_ids(docs)
    with shuffles_released(docs.sparkSession):
        sketches = materialised(_compute_sketches(docs, similarity))
        distinct_sets = materialised(
            sketches.filter(col("n_shingles") > 0)
            .groupBy("set_digest")
            .agg(F.min("doc_id").alias("original"), any_value("bands").alias("bands"))
        )
        hub_pairs = materialised(_build_hub_pairs(distinct_sets))
        texts = materialised(_get_candidate_texts(docs, hub_pairs))
        hub_pairs = materialised(_checked(hub_pairs, texts, similarity))
    hub_components = connected_components(
        hub_pairs.filter("linked").select("hub", "doc_id")
    )
    unresolved = checkpointed(
        _find_unresolved_pairs(hub_pairs, hub_components, similarity)
    )
    cross_links = _find_cross_component_links(
        unresolved, texts, similarity, block_bytes
    )
    components = merge_components(hub_components, cross_links)

    representatives = distinct_sets.join(
        components.toDF("original", "smallest"), "original", "left"
    )
    component_id = coalesce("smallest", "original", "doc_id")
    return salted_join(
        sketches, representatives.drop("bands"), ["set_digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                similarity.shingle_hashes(text) for text in to_bytes_list(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "bands": to_list_array(similarity.band_keys(shingle_sets)),
                }
            )

    sketch_schema = "n_shingles BIGINT, set_digest BINARY, bands ARRAY<BIGINT>"
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    sketches = texts.mapInArrow(
        sketch_batches, f"doc_id BIGINT, text_hash BIGINT, {sketch_schema}"
    )
    return latest_per_key(sketches, ["doc_id"], "text_hash")


def _build_hub_pairs(distinct_sets: DataFrame) -> DataFrame:
    """Pair each ``hub`` with every other ``doc_id`` in its buckets.

    A bucket's hub is the member whose buckets have the largest total size. It is the most central
    in its group, so most comparisons against it match and most buckets choose the same hub.
    """
    band_entries = distinct_sets.select("original", explode("bands")).toDF(
        "doc_id", "key"
    )
    buckets = band_entries.groupBy("key").count().filter(col("count") > 1)
    members = checkpointed(salted_join(band_entries, buckets, ["key"]))
    centrality = members.groupBy("doc_id").agg(F.sum("count").alias("company"))
    hub = min_by("doc_id", struct(-col("company"), "doc_id"))
    hubs = members.join(centrality, "doc_id").groupBy("key").agg(hub.alias("hub"))
    hub_pairs = salted_join(members, hubs, ["key"]).filter(col("hub") != col("doc_id"))
    return hub_pairs.select("hub", "doc_id").distinct()


def _get_candidate_texts(docs: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """Fetch candidate texts in the second and final corpus scan; later steps shuffle only these."""
    ids = hub_pairs.select(explode(array("hub", "doc_id")).alias("doc_id")).distinct()
    texts = semi_join_by_id(docs.select(col("doc_id").cast("long"), valid_text()), ids)
    return texts.groupBy("doc_id").agg(max_by("text", xxhash64("text")).alias("text"))


def _checked(
    hub_pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each hub pair on its exact word shingles, adding ``linked`` and ``ring`` columns.

    ``ring`` is the Jaccard distance from the hub in percent, rounded down.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_hub_shingles = lru_cache(1)(similarity.shingles)
        for batch in slice_batches(batches):
            hub_sets = (
                get_hub_shingles(text.as_buffer().to_pybytes())
                for text in batch["hub_text"]
            )
            set_pairs = zip(
                hub_sets, map(similarity.shingles, to_bytes_list(batch["text"]))
            )
            counts = [
                (len(hub_set & doc_set), len(hub_set), len(doc_set))
                for hub_set, doc_set in set_pairs
            ]
            intersection, *sizes = np.array(counts).T
            union = sum(sizes) - intersection
            yield pa.record_batch(
                {
                    "hub": batch["hub"],
                    "doc_id": batch["doc_id"],
                    "linked": similarity.holds(intersection, *sizes),
                    "ring": 100 * (union - intersection) // union,
                }
            )

    text_pairs = salted_join(
        hub_pairs.join(texts, "doc_id"), texts.toDF("hub", "hub_text"), ["hub"]
    )
    return text_pairs.mapInArrow(
        verify_pairs, "hub BIGINT, doc_id BIGINT, linked BOOLEAN, ring BIGINT"
    )


def _find_unresolved_pairs(
    hub_pairs: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return hub pairs that could link to another component, with their current ``component``.

    Jaccard distance obeys the triangle inequality, so the ``ring`` values of two linked members
    differ by at most the distance threshold. This avoids comparing clusters that are similar but
    too far apart to match.
    """
    with_components = hub_pairs.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    component = coalesce("component", "doc_id").alias("component")
    members = checkpointed(with_components.select("hub", "ring", "doc_id", component))
    component_ranges = members.groupBy("hub", "ring").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    max_distance = 100 - similarity.threshold_pct
    distance_window = (
        Window.partitionBy("hub")
        .orderBy("ring")
        .rangeBetween(-max_distance, max_distance)
    )
    has_multiple_components = F.min("lowest").over(distance_window) != F.max(
        "highest"
    ).over(distance_window)
    unresolved_rings = component_ranges.select(
        "hub", "ring", has_multiple_components.alias("mixed")
    ).filter("mixed")
    return salted_join(members, unresolved_rings, ["hub", "ring"], "left_semi")


def _find_cross_component_links(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Find links between components that share a hub.

    Blocks of the largest component are paired only with blocks of the remaining (minor) components.
    """
    texts = checkpointed(texts.join(unresolved, "doc_id", "left_semi"))
    members = _prune_candidates(
        unresolved.join(_count_shared_shingles(texts, similarity), "doc_id"), similarity
    )

    component_weights = members.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_weights.groupBy("hub").agg(
        max_by("component", struct("weight", "component")).alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("stray_blocks"),
        ceil(F.max("weight") / block_bytes).alias("linked_blocks"),
    )
    in_minor_component = col("component") != col("largest")
    num_minor_blocks = col("stray_blocks")
    id_hash = xxhash64("doc_id")
    largest_component_block = num_minor_blocks + pmod(id_hash, "linked_blocks")
    block = when(in_minor_component, pmod(id_hash, num_minor_blocks)).otherwise(
        largest_component_block
    )
    num_paired_blocks = when(
        in_minor_component, num_minor_blocks + col("linked_blocks")
    ).otherwise(num_minor_blocks)
    block_assignments = salted_join(
        members, block_counts.filter(num_minor_blocks > 0), ["hub"]
    ).select(
        "hub",
        "doc_id",
        "component",
        block.alias("block"),
        num_paired_blocks.alias("partners"),
    )
    tiles = (
        block_assignments.join(texts, "doc_id")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .select(
            "hub",
            array_sort(array("block", "partner")).alias("tile"),
            "component",
            "text",
        )
    )
    return tiles.groupBy("hub", "tile").applyInArrow(
        lambda tile: _spanning_forest(similarity, tile), "a BIGINT, b BIGINT"
    )


def _count_shared_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's byte ``weight``, shingle set ``size`` and ``shared`` shingle count."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                similarity.shingle_hashes(text).view(np.int64)
                for text in to_bytes_list(batch["text"])
            ]
            yield batch.select(["doc_id", "weight"]).append_column(
                "shingles", pa.array(shingle_sets)
            )

    weighted_texts = texts.withColumn(
        "weight", octet_length("text").cast("long") + _ROW_BYTES
    )
    schema = "doc_id BIGINT, weight BIGINT, shingles ARRAY<BIGINT>"
    shingle_sets = materialised(weighted_texts.mapInArrow(hash_shingles, schema))
    unshared_counts = (
        shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("texts"), F.min("doc_id").alias("doc_id"))
        .filter(col("texts") == 1)
        .groupBy("doc_id")
        .count()
    )
    sizes = shingle_sets.select(
        "doc_id", "weight", F.size("shingles").cast("long").alias("size")
    )
    shared_count = col("size") - zeroifnull("count")
    return sizes.join(unshared_counts, "doc_id", "left").select(
        *sizes.columns, shared_count.alias("shared")
    )


def _prune_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep members whose similarity upper bound within their hub meets the threshold.

    This prunes most of a bucket whose members share only a common passage, as well as documents
    in a cluster that have too many unique edits.
    """
    size = col("size")
    shared_count = col("shared")
    members = checkpointed(
        members.filter(similarity.holds(shared_count, size, shared_count))
    )
    min_sizes = members.groupBy("hub").agg(F.min("size").alias("smallest"))
    may_link = similarity.holds(shared_count, size, greatest("smallest", shared_count))
    return checkpointed(salted_join(members, min_sizes, ["hub"]).filter(may_link))


def _spanning_forest(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return links between components, at most one per document, that span the tile's matches."""
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    shingle_sets = [
        [
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in similarity.shingles(text)
        ]
        for text in to_bytes_list(tile["text"])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    adjacency = similarity.holds(
        _compute_intersection_sizes(shingle_sets, sizes), sizes[:, None], sizes
    )
    np.fill_diagonal(adjacency, True)

    roots = np.arange(len(shingle_sets))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots
        roots = np.where(adjacency, roots[roots], len(shingle_sets)).min(axis=1)
    component_ids = tile["component"].to_numpy()
    needs_link = component_ids != component_ids[roots]
    return pa.table(
        {"a": component_ids[needs_link], "b": component_ids[roots][needs_link]}
    )


def _compute_intersection_sizes(sets: list[list[int]], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix in column chunks.

    Only off-diagonal entries are valid, because elements unique to one set are skipped.
    """
    elements = np.concatenate(sets)
    row_indices = np.repeat(np.arange(len(sets)), sizes)
    is_shared = np.bincount(elements) > 1
    col_indices = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    row_indices = row_indices[is_shared[elements]]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        in_chunk = (col_indices >= start) & (col_indices < start + _MATRIX_COLUMNS)
        chunk = np.zeros((len(sets), _MATRIX_COLUMNS), np.float32)
        chunk[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersections += (chunk @ chunk.T).astype(np.int64)
    return intersections
