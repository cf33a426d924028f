"""Cluster similar sets into connected components, starting from their LSH buckets.

A bucket may hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Deduplicate identical sets.
2. Compare every member of a bucket with its pivot, the bucket's most central member. This takes
   linear time and links near-duplicates into initial clusters (the `family` column).
3. Prune candidates by count filtering. Only links between different clusters still matter, and they
   require shingles that occur in multiple clusters, so sets with too few of those are dropped.
4. Compare the remaining members outside a bucket's largest cluster (the `stray` column) with its
   other remaining members, in tiles of bounded size.

Any two sets that share a bucket and meet the threshold therefore end up in the same component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.llm import arrays
from groundstop.llm.collisions import find_key_collisions
from groundstop.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    merge_components,
    union_find,
)
from groundstop.llm.corpus import materialize, filter_duplicate_keys
from groundstop.llm.words import NON_BLANK, TokenizedTexts, build_shingle_sets

SHINGLE_SETS_SCHEMA = "id long, n long, shingles array<long>"
BLOCK_SETS = 1024

_SHINGLES_PER_SET = 512
_PRODUCT_COLUMNS = 2048


def shingle_texts(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle set of each text, splitting words on ASCII whitespace."""
    words = TokenizedTexts(texts, NON_BLANK)
    return build_shingle_sets(
        words.hashes(), words.bounds[:-1], np.diff(words.bounds), shingle_words
    )


def build_shingle_batch(
    ids: pa.Array, texts: list[bytes], shingle_words: int
) -> pa.RecordBatch:
    """Convert texts to a record batch matching `SHINGLE_SETS_SCHEMA`."""
    shingles, bounds = shingle_texts(texts, shingle_words)
    sets = arrays.list_array(shingles.view(np.int64), bounds)
    return pa.record_batch({"id": ids, "n": np.diff(bounds), "shingles": sets})


def cluster_by_similarity(
    sketches: DataFrame,
    load_shingle_sets: Callable[[DataFrame], DataFrame],
    threshold: float,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster sets by exact Jaccard similarity and map each `id` to its `component`.

    `sketches` is a materialized table of non-empty sets (id, fingerprint, buckets).
    `load_shingle_sets` takes a table of ids and returns their full sets (`SHINGLE_SETS_SCHEMA`); it
    only receives ids that share a bucket. Each component is identified by its smallest id, which
    has no row in the output.
    """
    min_jaccard = Fraction(str(threshold))
    exact_matches = filter_duplicate_keys(
        sketches.select("id", "fingerprint"), "fingerprint", other=F.min("id")
    )
    duplicates = materialize(exact_matches.filter("id != other").select("id", "other"))

    deduplicated = sketches.select("id", "buckets").join(duplicates, "id", "left_anti")
    members = find_key_collisions(
        deduplicated, _flatten_bucket_memberships, ["bucket"], ["id"]
    ).select("id", "bucket")
    collisions = filter_duplicate_keys(materialize(members), "bucket").groupBy("id")
    candidates = materialize(
        collisions.agg(F.sum("group_size").alias("weight"), _collect_buckets())
    )
    sets = materialize(load_shingle_sets(candidates.select("id")))

    pivot_pairs = materialize(_compare_with_pivots(candidates, sets, min_jaccard))
    clusters = connected_components(
        duplicates.union(pivot_pairs.filter("linked").select("id", "other"))
    )

    unresolved = materialize(_find_unresolved_sets(pivot_pairs, clusters))
    remaining_candidates = materialize(_prune_candidates(unresolved, sets, min_jaccard))
    # Materialize, or each task would need one Python worker for tiles and another for components.
    tile_links = materialize(
        _compare_in_tiles(remaining_candidates, sets, min_jaccard, block_sets)
    )
    return merge_components(clusters, tile_links)


def _flatten_bucket_memberships(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for batch in batches:
        ids = np.repeat(
            batch["id"].to_numpy(), batch["buckets"].value_lengths().to_numpy()
        )
        yield np.column_stack((batch["buckets"].flatten().to_numpy(), ids))


def _explode_buckets() -> Column:
    return F.explode("buckets").alias("bucket")


def _collect_buckets() -> Column:
    return F.collect_list("bucket").alias("buckets")


def _has_multiple_families() -> Column:
    return F.min("family") != F.max("family")


def _meets_jaccard_threshold(overlap, total_size, min_jaccard: Fraction):
    """Check the Jaccard threshold given two sets' intersection size and the sum of their sizes."""
    return (
        overlap * min_jaccard.denominator
        >= (total_size - overlap) * min_jaccard.numerator
    )


def _compare_with_pivots(
    candidates: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return one row per member and pivot (`other`), with their buckets and a `linked` flag."""
    members = candidates.select("id", "weight", _explode_buckets())
    pairs = (
        filter_duplicate_keys(
            members, "bucket", other=F.max_by("id", F.struct("weight", "id"))
        )
        .filter("id != other")
        .groupBy("id", "other")
        .agg(_collect_buckets())
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    is_linked = _meets_jaccard_threshold(
        overlap, F.col("n") + F.col("other_n"), min_jaccard
    )
    return (
        pairs.join(sets, "id")
        .join(sets.toDF("other", "other_n", "other_shingles"), "other")
        .select("id", "n", "other", "buckets", is_linked.alias("linked"))
    )


def _find_unresolved_sets(pivot_pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the sets that share `buckets` with another cluster, along with their own `family`.

    A pivot has already been compared with every member of its bucket, so it is excluded there.
    """
    members = pivot_pairs.join(clusters, "id", "left").select(
        "id", "n", F.coalesce("component", "id").alias("family"), _explode_buckets()
    )
    unresolved = filter_duplicate_keys(
        members, "bucket", mixed=_has_multiple_families()
    ).filter("mixed")
    return unresolved.groupBy("id", "n", "family").agg(_collect_buckets())


def _prune_candidates(
    unresolved: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep the members of each bucket that could be similar to a member of another cluster.

    Shingles unique to one cluster cannot be in a cross-cluster intersection. This gives each set
    an upper bound (`reach`) on the size of any set with which it can still meet the threshold.
    """
    shingles = sets.join(unresolved.select("id", "family"), "id").select(
        "id", "family", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(_has_multiple_families().alias("crosses"))
        .filter("crosses")
    )
    counts = (
        shingles.join(materialize(shared_shingles), "shingle", "left_semi")
        .groupBy("id")
        .count()
    )

    n_shared = F.col("count")
    max_size = F.floor(
        n_shared
        * (min_jaccard.numerator + min_jaccard.denominator)
        / min_jaccard.numerator
    ) - F.col("n")
    members = materialize(
        unresolved.join(counts, "id")
        .filter(_meets_jaccard_threshold(n_shared, F.col("n") + n_shared, min_jaccard))
        .select("id", "n", "family", max_size.alias("reach"), _explode_buckets())
    )
    with_bounds = filter_duplicate_keys(
        members, "bucket", smallest=F.min("n"), farthest=F.max("reach")
    )
    candidates = with_bounds.filter("reach >= smallest AND n <= farthest")
    return candidates.select("bucket", "id", "n", "family")


def _compare_in_tiles(
    candidates: DataFrame, sets: DataFrame, min_jaccard: Fraction, block_sets: int
) -> DataFrame:
    """Return cluster links spanning all similar pairs not within a bucket's largest cluster."""
    block_fraction = F.least(
        F.greatest(F.col("n") / _SHINGLES_PER_SET, F.lit(1)) / block_sets, F.lit(1)
    )
    cluster_sizes = candidates.groupBy("bucket", "family").agg(
        F.sum(block_fraction).alias("blocks")
    )
    grids = cluster_sizes.groupBy("bucket").agg(
        F.max_by("family", F.struct("blocks", "family")).alias("largest"),
        F.ceil(F.sum("blocks") - F.max("blocks")).alias("n_rows"),
        F.ceil(F.sum("blocks")).alias("n_columns"),
    )
    with_grid = candidates.join(
        materialize(grids.filter("n_rows > 0")), "bucket"
    ).withColumn("stray", F.col("family") != F.col("largest"))

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count_col))

    def list_blocks(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    width = F.col("n_columns")
    column_tiles = F.transform(
        list_blocks("n_rows"), lambda row: row * width + hash_to_block("n_columns")
    )
    row_tiles = F.transform(
        list_blocks("n_columns"),
        lambda column: hash_to_block("n_rows") * width + column,
    )
    tiles = F.when(F.col("stray"), F.array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    return (
        with_grid.select(
            "bucket", "id", "family", "stray", F.explode(tiles).alias("tile")
        )
        .join(sets, "id")
        .groupBy("bucket", "tile")
        .applyInArrow(lambda tile: _link_tile(tile, min_jaccard), LINKS_SCHEMA)
    )


def _link_tile(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Compute intersection sizes by multiplying incidence matrices and return a spanning forest."""
    cluster_ids = tile["family"].to_numpy()
    sizes = tile["n"].to_numpy()
    probe_rows = np.flatnonzero(tile["stray"].to_numpy())
    shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
    order = np.argsort(shingles)
    is_first = arrays.run_starts(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    row_idx = arrays.parent_indices(arrays.counts_to_bounds(sizes))[order[is_shared]]
    col_idx = np.cumsum(is_first[is_shared]) - 1

    overlap = np.zeros((len(probe_rows), len(tile)), np.int64)
    for start in range(0, col_idx.max(initial=-1) + 1, _PRODUCT_COLUMNS):
        low, high = np.searchsorted(col_idx, [start, start + _PRODUCT_COLUMNS])
        incidence = np.zeros((len(tile), col_idx[high - 1] + 1 - start), np.float32)
        incidence[row_idx[low:high], col_idx[low:high] - start] = 1
        overlap += (incidence[probe_rows] @ incidence.T).astype(np.int64)
    probe_idx, match_idx = np.nonzero(
        _meets_jaccard_threshold(overlap, sizes[probe_rows, None] + sizes, min_jaccard)
    )
    return pa.Table.from_batches(
        [union_find(cluster_ids[probe_rows[probe_idx]], cluster_ids[match_idx])]
    )
