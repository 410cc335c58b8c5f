"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

Documents that share one of their rarest shingles are assigned to the same cell. Each cell is split into bounded-size
tiles, and within each tile a ``CountTree`` generates candidate pairs, which are verified by comparing their sets.

``jaccard_links`` returns every similar pair of distinct sets. ``jaccard_groups`` returns the connected components
without enumerating pairs: a pair is verified only if its documents are not yet connected. Large near-duplicate groups
are contracted first, using randomly overlapping tiles, so their cost is linear rather than quadratic in their size.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty, make_temp_column_name
from tillhouse.llm.corpus import with_row_keys
from tillhouse.llm.count_tree import CountTree, is_similar
from tillhouse.llm.shingles import SimilarityJoinConfig, find_shared_shingles
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.grouping import sum_by_key, union_by_name
from tillhouse.operators.joins import left_join_fill_zero, lookup
from tillhouse.storage.scratch import materialize, releasing_shuffles

# Fixed per-document weight added to the shingle count, so tiles of very short texts also stay small.
_BASE_WEIGHT = 256


class JaccardLinks(NamedTuple):
    """Similarity join result. Identical shingle sets form an equivalence class to avoid pairing exact duplicates.

    ``members`` has each row's id, ``n_shingles``, ``class_id`` (the minimum id in its class) and ``n_links`` (the
    number of other rows it matches). ``pairs`` has ``class_a``, ``class_b``, ``n_common`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    min_percent: int = 75,
    layout: SimilarityJoinConfig = SimilarityJoinConfig(),
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each text is represented by its distinct shingles of ``width`` words, with ASCII letters lowercased; shingles are
    compared by 64-bit hash. A shorter text is a single shingle. Two rows match if their Jaccard similarity is at least
    ``min_percent``. A null or blank text has an empty set and matches nothing. Rows with duplicate or null ids are
    treated as separate documents, and null ids sort last. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    keyed_docs = with_row_keys(
        docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")),
        "id",
    )
    components = _compute_components(keyed_docs, width, min_percent, layout)
    members = (
        keyed_docs.select("key", "id")
        .join(components, "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    roots = keyed_docs.select(
        F.col("key").alias("root"), F.col("id").alias("component_id")
    )
    n_shingles = F.coalesce("size", F.lit(0)).alias("n_shingles")
    return members.join(roots, "root").select(
        F.col("id").alias(id_col), n_shingles, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    min_percent: int = 75,
    layout: SimilarityJoinConfig = SimilarityJoinConfig(),
) -> DataFrame:
    """Keep one row with the minimum id per ``jaccard_groups`` component, leaving its columns unchanged."""
    key_col = make_temp_column_name()
    keyed_docs = with_row_keys(docs, id_col, key_col)
    texts = keyed_docs.select(
        F.col(key_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    components = _compute_components(texts, width, min_percent, layout)
    with releasing_shuffles(docs.sparkSession):
        duplicates = materialize(
            components.filter(F.col("key") != F.col("root")).select(
                F.col("key").alias(key_col)
            )
        )
    return keyed_docs.join(duplicates, key_col, "left_anti").drop(key_col)


def jaccard_links(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    min_percent: int = 75,
    layout: SimilarityJoinConfig = SimilarityJoinConfig(),
) -> JaccardLinks:
    """Return all similar pairs under the same rules as ``jaccard_groups``. A row with no words forms its own class.

    Exact duplicates add no pairs, but n distinct near-duplicates of one text produce about n * n / 2. Use
    ``jaccard_groups`` to avoid that cost when only the components are needed.
    """
    keyed_docs = with_row_keys(
        docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")),
        "id",
    )
    with releasing_shuffles(docs.sparkSession):
        shingle_sets = materialize(
            find_shared_shingles(keyed_docs, width, min_percent, layout)
        )
        classes = materialize(_group_identical_sets(shingle_sets))
        representatives = classes.filter(F.col("key") == F.col("label"))
        candidates = _select_candidates(shingle_sets, layout).join(
            representatives.select("key", "label"), "key"
        )
        links = materialize(
            _links(
                _build_exhaustive_tiles(candidates, min_percent), min_percent
            ).distinct()
        )

    symmetric_links = links.select("one", "other").union(links.select("other", "one"))
    neighbors = symmetric_links.toDF("label", "key").join(
        representatives.select("key", "copies"), "key"
    )
    link_counts = left_join_fill_zero(
        classes, sum_by_key(neighbors, "label", outside="copies"), "label"
    )
    ids = keyed_docs.select("key", "id")
    members = ids.join(link_counts, "key", "left").withColumn(
        "label", F.coalesce("label", "key")
    )
    members = members.join(ids.toDF("label", "class_id"), "label").select(
        F.col("id").alias(id_col),
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        "class_id",
        F.coalesce(F.col("copies") - 1 + F.col("outside"), F.lit(0)).alias("n_links"),
    )
    pairs = links.join(ids.toDF("one", "class_a"), "one").join(
        ids.toDF("other", "class_b"), "other"
    )
    return JaccardLinks(
        members, pairs.select("class_a", "class_b", "n_common", "similarity")
    )


def _compute_components(
    docs: DataFrame, width: int, min_percent: int, layout: SimilarityJoinConfig
) -> DataFrame:
    """Return ``key``, ``size`` and ``root`` (the component's minimum key) for each row with at least one word."""
    with releasing_shuffles(docs.sparkSession):
        shingle_sets = materialize(
            find_shared_shingles(docs, width, min_percent, layout)
        )
        candidates = _select_candidates(shingle_sets, layout)
        dense_groups = find_component_roots(
            _link_labels_within_tiles(
                _build_dense_group_tiles(candidates, layout), min_percent
            )
        ).toDF("key", "label")
        tiles = _build_exhaustive_tiles(
            _with_component_labels(candidates, dense_groups), min_percent
        )
        roots = find_component_roots(
            _link_labels_within_tiles(tiles, min_percent)
        ).toDF("label", "root")
    sets_with_roots = _with_component_labels(shingle_sets, dense_groups).join(
        roots, "label", "left"
    )
    return sets_with_roots.select(
        "key", "size", F.coalesce("root", "label").alias("root")
    )


def _group_identical_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return each ``key`` and ``size`` with the count (``copies``) and minimum key (``label``) of identical sets."""
    may_have_duplicates = F.size("shared") == F.col("size")
    hash_input = F.when(may_have_duplicates, F.col("shared").cast("string")).otherwise(
        F.col("key").cast("string")
    )
    digests = shingle_sets.select(
        "key", "size", F.sha2(hash_input, 256).alias("digest")
    )
    classes = digests.groupBy("digest").agg(
        F.min("key").alias("label"), F.count("*").alias("copies")
    )
    return lookup(digests, classes, "digest").drop("digest")


def _select_candidates(
    shingle_sets: DataFrame, layout: SimilarityJoinConfig
) -> DataFrame:
    """Select documents with enough shared shingles to match, adding ``weight`` as a fraction of chunk capacity."""
    weight = (
        F.least(F.size("shared") + _BASE_WEIGHT, F.lit(layout.chunk_shingles // 4))
        / layout.chunk_shingles
    )
    return shingle_sets.filter(F.col("prefix_length") > 0).withColumn("weight", weight)


def _with_component_labels(
    shingle_sets: DataFrame, dense_groups: DataFrame
) -> DataFrame:
    """Add a ``label`` shared by documents already known to be connected, defaulting to the document's key."""
    return shingle_sets.join(dense_groups, "key", "left").withColumn(
        "label", F.coalesce("label", "key")
    )


def _build_dense_group_tiles(
    candidates: DataFrame, layout: SimilarityJoinConfig
) -> DataFrame:
    """Assign each document in a dense group to one small tile per anchor.

    Each anchor's shortest document is replicated to all of that anchor's tiles to keep them connected. Among texts
    built around a common passage, the shortest is also the most likely to match the others.
    """
    anchored = candidates.select(
        "key", "size", "shared", "weight", F.posexplode("anchors").alias("low", "cell")
    )
    n_chunks = F.ceil(
        F.greatest(F.sum("weight"), F.count("*") / (2 * layout.crowd))
    ).alias("chunks")
    anchor_stats = anchored.groupBy("cell", "low").agg(
        n_chunks, F.min(F.struct("size", "key"))["key"].alias("key")
    )
    skewed_anchors = materialize(anchor_stats.filter(F.col("chunks") > 1))

    salt = F.pmod(F.xxhash64("key", "low"), F.coalesce("chunks", F.lit(1)))
    salted = anchored.join(
        skewed_anchors.drop("key"), ["cell", "low"], "left"
    ).withColumn("high", salt)
    replicated = skewed_anchors.withColumn(
        "high", F.explode(_index_sequence(F.col("chunks")))
    ).join(candidates, "key")
    return union_by_name([salted, replicated]).withColumn("label", F.col("key"))


def _assign_cells(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Assign documents that share a prefix shingle to a cell identified by their minimum label.

    A pair only needs to be co-located for its first common shingle, and the shingles from that position onward bound
    its overlap. Positional filtering drops a posting if that bound is too low to match even the shortest document
    with the same prefix shingle (Xiao et al., 2008).
    """
    prefix = F.posexplode(
        F.slice("shared", 1, F.col("prefix_length").cast("int"))
    ).alias("place", "shingle")
    postings = (
        candidates.withColumn("n_shared", F.size("shared").cast("long"))
        .select("*", prefix)
        .drop("shared")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("label").alias("cell"),
        F.max("label").alias("last"),
        F.min("size").alias("shortest"),
    )
    shared_postings = lookup(
        postings, shingle_stats.filter(F.col("cell") != F.col("last")), "shingle"
    )
    may_match = is_similar(
        F.col("n_shared") - F.col("place"),
        F.col("size"),
        F.col("shortest"),
        min_percent,
    )
    return (
        shared_postings.filter(may_match)
        .select("key", "label", "weight", "cell")
        .distinct()
    )


def _build_exhaustive_tiles(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Split each cell into chunks and pair them into (``low``, ``high``) tiles that cover every pair of its labels.

    The label with the largest total weight gets dedicated trailing chunks, which are not paired with each other.
    """
    assignments = materialize(_assign_cells(candidates, min_percent))
    label_weights = assignments.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight")
    )
    cells = label_weights.groupBy("cell").agg(
        F.max(F.struct("weight", "label")).alias("host"), F.sum("weight").alias("all")
    )
    chunk_plans = cells.filter(F.col("all") > F.col("host.weight")).select(
        "cell",
        F.col("host.label").alias("host"),
        F.ceil("host.weight").alias("host_chunks"),
        F.ceil(F.col("all") - F.col("host.weight")).alias("guest_chunks"),
    )
    n_other_chunks = F.col("guest_chunks")
    n_dominant_chunks = F.col("host_chunks")
    is_dominant = F.col("label") == F.col("host")
    key_hash = F.xxhash64("key")
    chunk_id = F.when(
        is_dominant, n_other_chunks + F.pmod(key_hash, n_dominant_chunks)
    ).otherwise(F.pmod(key_hash, n_other_chunks))
    paired_chunk_ids = _index_sequence(
        F.when(is_dominant, n_other_chunks).otherwise(
            n_other_chunks + n_dominant_chunks
        )
    )
    chunk_pairs = assignments.join(materialize(chunk_plans), "cell").select(
        "*", chunk_id.alias("own"), F.explode(paired_chunk_ids).alias("partner")
    )
    tiles = chunk_pairs.filter(F.col("own") != F.col("partner")).select(
        "key",
        "label",
        "cell",
        F.least("own", "partner").alias("low"),
        F.greatest("own", "partner").alias("high"),
    )
    return tiles.join(candidates.select("key", "size", "shared"), "key")


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _link_labels_within_tiles(tiles: DataFrame, min_percent: int) -> DataFrame:
    """Self-join each tile and link each non-root label to the minimum label of its component within that tile."""

    def merge_components(labels: np.ndarray, tree: CountTree) -> pa.Table:
        roots = labels.copy()
        for query in range(len(labels)):
            mask = roots != roots[query]
            mask[:query] = False
            for candidate in tree.candidates(query, mask) if mask.any() else ():
                low, high = sorted((roots[query], roots[candidate]))
                if low != high and tree.verified_overlap(query, candidate):
                    roots[roots == high] = low
        return pa.table(
            {"label": labels[labels != roots], "root": roots[labels != roots]}
        )

    return _map_tiles(merge_components, tiles, min_percent, "label long, root long")


def _links(tiles: DataFrame, min_percent: int) -> DataFrame:
    """Self-join each tile and return every similar pair of labels, with ``one`` < ``other``."""

    def find_similar_pairs(labels: np.ndarray, tree: CountTree) -> pa.Table:
        pairs = [
            (query, candidate, overlap)
            for query, label in enumerate(labels)
            for candidate in tree.candidates(query, labels > label)
            if (overlap := tree.verified_overlap(query, candidate))
        ]
        left, right, n_common = np.array(pairs, np.int64).reshape(-1, 3).T
        similarity = n_common / (tree.sizes[left] + tree.sizes[right] - n_common)
        return pa.table(
            {
                "one": labels[left],
                "other": labels[right],
                "n_common": n_common,
                "similarity": similarity,
            }
        )

    return _map_tiles(
        find_similar_pairs,
        tiles,
        min_percent,
        "one long, other long, n_common long, similarity double",
    )


def _map_tiles(
    search_fn: Callable[[np.ndarray, CountTree], pa.Table],
    tiles: DataFrame,
    min_percent: int,
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to each tile's labels and an R-tree built over its shingle sets."""

    def index_and_search(tile: pa.Table) -> pa.Table:
        tree = CountTree(
            tile["shared"].to_numpy(), tile["size"].to_numpy(), min_percent
        )
        return search_fn(tile["label"].to_numpy(), tree)

    members = tiles.select("cell", "low", "high", "label", "size", "shared")
    return members.groupBy("cell", "low", "high").applyInArrow(index_and_search, schema)
