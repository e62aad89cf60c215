"""Find near-duplicate embeddings with cross-polytope LSH, verifying every candidate pair.

Identical vectors are deduplicated first. Bucket sizes are computed from codes alone, and vectors are
shuffled only to non-singleton buckets, once per distinct set of members. Large buckets are split
into shards, and each pair of shards is compared as one tile. A pair of vectors is counted only in
its lowest shared bucket, so tasks emit a count and one edge per vector instead of all pairs. Dense
clusters of near duplicates are verified in bulk, so tiles only check their members against vectors
outside the cluster.
"""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.batches import (
    unflatten_lists,
    flatten_lists,
    group_boundaries,
    align_batches_to_groups,
)
from orderloom.llm.buckets import assign_shard
from orderloom.llm.columns import pack_columns, unpack_columns
from orderloom.llm.cross_polytope import CrossPolytope, unit_vectors
from orderloom.llm.crowds import find_dense_clusters
from orderloom.llm.links import local_component_roots, with_component_ids
from orderloom.scratch import materialize, temporary_folder

_BUCKET_KEYS = ["label", "dimensions", "code"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_shard", "high_shard"]
_VALUES_PER_BATCH = 1 << 17


def with_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    shard_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Match rows with the same ``label`` and an ``embedding`` cosine similarity of at least ``threshold``.

    Adds or replaces ``n_links`` (the number of direct matches), ``component_id`` (the lowest
    ``vec_id`` in the row's connected component) and ``kept`` (whether that ID is the row's own). No
    match is below the threshold in double precision; a pair exactly at the threshold is found with
    probability ``recall``.

    All rows are preserved. A row has no matches if its label is null, or if its vector is null,
    empty or zero or has a null or non-finite element. Vectors of different dimensions never match.
    Duplicate rows match each other. A row with a null ID is marked ``kept`` only if no row in its
    component has an ID. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    packed = pack_columns(
        vectors, ["n_links", "component_id", "kept"], content=_embedding_hash()
    )
    valid_rows = packed.filter(
        _is_valid_vector(col("row.embedding")) & col("row.label").isNotNull()
    )
    group_sizes = valid_rows.groupBy(
        "row.label", size("row.embedding").alias("dimensions")
    ).count()
    max_group_size, max_dimensions = group_sizes.agg(
        F.max("count"), F.max("dimensions")
    ).first()
    lsh = CrossPolytope.tuned(
        max_group_size or 1, max_dimensions or 1, threshold, recall, seed
    )

    with temporary_folder(vectors.sparkSession) as folder:
        nodes = materialize(_hashed_nodes(valid_rows, lsh), folder)
        buckets = materialize(_shared_buckets(nodes), folder, drop_shuffle_files=True)
        candidates = _assign_largest_bucket(
            nodes, buckets.filter(col("count") > shard_size // 4)
        )
        clusters = materialize(
            find_dense_clusters(candidates, _BUCKET_KEYS, threshold, folder), folder
        )
        tiles = _replicate_to_tiles(
            nodes, _assign_shards(nodes, buckets, clusters, shard_size, folder)
        )
        matches = materialize(_verified(tiles, threshold), folder).union(clusters)
        edges = matches.select(col("node").alias("a"), col("leader").alias("b"))
        members = nodes.select("node", "content", "copies", "first_id")
        members = with_component_ids(members, edges, folder)
        match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        n_links = col("copies") - 1 + zeroifnull("partners")
        results = members.join(match_counts, "node", "left")
        results = materialize(
            results.select("content", n_links.alias("n_links"), "component_id")
        )

    component_id = coalesce("component_id", "row.vec_id")
    return unpack_columns(
        packed.join(results, "content", "left"),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("row.vec_id")).alias("kept"),
    )


def _embedding_hash() -> Column:
    """Hash the label and embedding to 128 bits, with a null flag and size because xxhash64 skips nulls."""
    inputs = [col("label").isNull(), size("embedding"), "label", "embedding"]
    return struct(
        *(xxhash64(lit(half), *inputs).alias(half) for half in ("high", "low"))
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _hashed_nodes(valid_rows: DataFrame, lsh: CrossPolytope) -> DataFrame:
    """Deduplicate vectors and add their LSH ``codes``. Node IDs are stable only once materialized."""

    @arrow_udf("array<long>")
    def compute_bucket_codes(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        codes = np.zeros((len(lengths), lsh.tables * lsh.probes), np.int64)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            batch_size = _VALUES_PER_BATCH // length + 1
            for rows in np.split(indices, range(batch_size, len(indices), batch_size)):
                codes[rows] = lsh.codes(_to_normalized_matrix(embeddings.take(rows)))
        return unflatten_lists(codes.ravel(), np.full(len(codes), codes.shape[1]))

    distinct = valid_rows.groupBy("content").agg(
        first("row.label").alias("label"),
        first("row.embedding").alias("embedding"),
        count("*").alias("copies"),
        F.min("row.vec_id").alias("first_id"),
    )
    hashed = distinct.withColumn("codes", compute_bucket_codes("embedding"))
    return hashed.withColumns(
        {"node": monotonically_increasing_id(), "dimensions": size("embedding")}
    )


def _explode_buckets(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    return nodes.select(
        "node", *extra_cols, "label", "dimensions", explode("codes").alias("code")
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return buckets with a ``count`` above one, keeping the lowest code per distinct set of nodes."""
    member_signature = struct(F.min("node"), bit_xor(xxhash64("node"))).alias("members")
    return (
        _explode_buckets(nodes)
        .groupBy(_BUCKET_KEYS)
        .agg(count("*").alias("count"), member_signature)
        .filter(col("count") > 1)
        .groupBy("label", "dimensions", "count", "members")
        .agg(F.min("code").alias("code"))
        .drop("members")
    )


def _assign_largest_bucket(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the nodes that belong to any of ``buckets``, each with its largest bucket's ``code``."""
    bucket_code = F.max(struct("count", "code"))["code"].alias("code")
    return nodes.join(
        _explode_buckets(nodes)
        .join(buckets, _BUCKET_KEYS)
        .groupBy("node")
        .agg(bucket_code),
        "node",
    )


def _assign_shards(
    nodes: DataFrame,
    buckets: DataFrame,
    clusters: DataFrame,
    shard_size: int,
    folder: str,
) -> DataFrame:
    """Return each node's shard assignments, sorted by bucket code.

    An assignment holds the bucket code, the node's shard and the number of shards to compare with.
    A bucket's core is its largest dense cluster. Core shards are numbered last and are paired only
    with non-core shards.
    """
    clusters = clusters.select("node", col("leader").alias("crowd"))
    cores = (
        _explode_buckets(nodes.join(clusters, "node"), "crowd")
        .groupBy(*_BUCKET_KEYS, "crowd")
        .count()
        .groupBy(_BUCKET_KEYS)
        .agg(F.max(struct("count", "crowd")).alias("core"))
    )
    core_size = zeroifnull("core.count")
    layouts = buckets.join(cores, _BUCKET_KEYS, "left").select(
        *_BUCKET_KEYS,
        col("core.crowd").alias("core_crowd"),
        ceil(core_size / shard_size).alias("inner"),
        ceil((col("count") - core_size) / shard_size).alias("outer"),
    )
    core_shards = col("inner")
    non_core_shards = col("outer")
    is_core = col("crowd") == col("core_crowd")
    shard = assign_shard("node") + when(is_core, non_core_shards).otherwise(0)
    paired_shards = when(is_core, non_core_shards).otherwise(
        non_core_shards + core_shards
    )
    assignment = struct("code", shard.alias("shard"), paired_shards.alias("others"))
    return (
        _explode_buckets(nodes)
        .join(materialize(layouts.filter(non_core_shards > 0), folder), _BUCKET_KEYS)
        .join(clusters, "node", "left")
        .withColumn("shards", when(is_core, core_shards).otherwise(non_core_shards))
        .groupBy("node")
        .agg(
            first("crowd").alias("crowd"),
            sort_array(collect_list(assignment)).alias("seats"),
        )
    )


def _replicate_to_tiles(nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each vector to every tile (a pair of shards in one bucket) that it belongs to."""
    cluster_id = coalesce("crowd", "node").alias("crowd")
    return (
        nodes.join(assignments, "node")
        .select("*", posexplode("seats").alias("place", "seat"))
        .select(
            "*", "seat.*", F.slice("seats.code", 1, col("place")).alias("lower_codes")
        )
        .withColumn("other", explode(sequence(lit(0), col("others") - 1)))
        .withColumn("low_shard", least("shard", "other"))
        .withColumn("high_shard", greatest("shard", "other"))
        .select(
            *_TILE_KEYS,
            "shard",
            "node",
            cluster_id,
            "copies",
            "embedding",
            "lower_codes",
        )
    )


def _verified(tiles: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs and return one row per matched node per tile.

    ``partners`` is the node's match count in the tile, including exact duplicates of its matches.
    ``leader`` is the root of its component within the tile.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _TILE_KEYS):
            match_counts = np.zeros(len(batch), np.int64)
            roots = np.arange(len(batch))
            for rows in starmap(
                slice, pairwise(group_boundaries(batch, _TILE_KEYS).tolist())
            ):
                match_counts[rows], roots[rows] = _verify_tile(batch[rows], threshold)
                roots[rows] += rows.start
            nodes = batch["node"]
            matches = {
                "node": nodes,
                "partners": match_counts,
                "leader": nodes.take(roots),
            }
            yield pa.record_batch(matches).filter(match_counts > 0)

    grouped = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "shard")
    return grouped.mapInArrow(verify_partition, "node long, partners long, leader long")


def _verify_tile(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    vectors = _to_normalized_matrix(tile["embedding"])
    shards = tile["shard"].to_numpy()
    left = np.flatnonzero(shards == tile["low_shard"][0].as_py())
    right = np.flatnonzero(shards == tile["high_shard"][0].as_py())
    is_match = (vectors[left] @ vectors[right].T >= threshold) & (left[:, None] < right)
    cluster_ids = tile["crowd"].to_numpy()
    is_match &= cluster_ids[left, None] != cluster_ids[right]
    if is_match.any():
        membership = _membership_matrix(tile["lower_codes"])
        is_match &= membership[left] @ membership[right].T == 0
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    match_counts[left] += is_match @ copies[right]
    match_counts[right] += copies[left] @ is_match
    rows, columns = np.nonzero(is_match)
    return match_counts, local_component_roots(len(tile), left[rows], right[columns])


def _membership_matrix(code_lists: pa.Array) -> np.ndarray:
    """Build a 0/1 row-by-bucket membership matrix for the buckets that contain multiple rows."""
    codes, counts = flatten_lists(code_lists)
    _, bucket_indices, sizes = np.unique(codes, return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(counts)), counts)
    is_shared = sizes[bucket_indices] > 1
    matrix = np.zeros((len(counts), np.count_nonzero(sizes > 1)), np.float32)
    matrix[rows[is_shared], np.cumsum(sizes > 1)[bucket_indices[is_shared]] - 1] = 1
    return matrix


def _to_normalized_matrix(embeddings: pa.Array) -> np.ndarray:
    return unit_vectors(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))
