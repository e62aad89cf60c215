"""Near-duplicate document detection using SimHash (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first, then sharded so that a probe only searches trees that can
contain a match: with the bits split into ``max_distance + 2`` blocks, two fingerprints within that
Hamming distance agree on at least two whole blocks (Manku, Jain and Das Sarma, 2007). Each value of
a block pair defines a bucket. Each bucket is indexed by trees of bounded size, one per shard, and
every pair of shards in a bucket is compared. The search is exact.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from orderloom.llm import bk_trees
from orderloom.llm.batches import unflatten_lists, flatten_lists, slices_by_size
from orderloom.llm.buckets import in_shared_buckets, assign_shard
from orderloom.llm.columns import pack_columns, content_hash, text_bytes, unpack_columns
from orderloom.llm.links import local_component_roots, with_component_ids
from orderloom.scratch import materialize, temporary_folder

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A-Z are lowercased,
    words are split on ASCII whitespace, and repeated shingles count each time. A text with fewer
    than ``shingle_words`` words forms one shingle, and long texts are not truncated. A null or
    empty text, or one without words, has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_simhashes(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _majority_bits(value.as_py(), shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_simhashes(text_bytes(text))


def with_components(
    df: DataFrame,
    max_distance: int = 3,
    tree_size: int = 512,
    broadcast_nodes: int = 200_000,
    parent: str | None = None,
) -> DataFrame:
    """Find connected components of rows whose ``fingerprint`` is within ``max_distance`` bits.

    Adds ``component_id``, the lowest ``doc_id`` in the component, and ``component``, a label that
    is unique even when ids aren't. Existing columns with those names are replaced. All rows are
    preserved: a row with a null id is matched like any other, a null fingerprint is treated as 0,
    and empty input gives empty output. ``df`` is read twice, and the result is backed by files
    under ``parent`` or the shared folder.

    Each tree has up to about ``tree_size`` nodes. The trees are broadcast if they have at most
    ``broadcast_nodes`` nodes in total; otherwise a shuffle join delivers them to the same shards.
    """
    if not 0 <= max_distance <= 14:
        raise ValueError("max_distance must be from 0 to 14")
    df = pack_columns(df, ["component", "component_id"], node=zeroifnull("fingerprint"))
    with temporary_folder(df.sparkSession) as temp_dir:
        nodes = materialize(
            df.groupBy("node").agg(F.min("row.doc_id").alias("first_id")), temp_dir
        )
        trees = materialize(
            _build_shard_trees(nodes, max_distance, tree_size, temp_dir), temp_dir
        )
        components = with_component_ids(
            nodes, _find_links(trees, max_distance, broadcast_nodes), temp_dir
        )
        components = materialize(components.drop("first_id"), parent)
    return unpack_columns(df.join(components, "node"), "component", "component_id")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text`` and its ``component_id``.

    Other columns are ignored. See ``simhash`` and ``with_components`` for edge cases.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return with_components(materialize(fingerprints), max_distance).drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Null ids sort last, ties are broken by a hash of the text, and identical rows are deduplicated.
    Texts without words form one group. Empty input gives empty output.
    """
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        content_hash(text_bytes("text")).alias("content"),
    )
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    with temporary_folder(docs.sparkSession) as temp_dir:
        fingerprints = materialize(
            docs.select("doc_id", sort_key.alias("key"), fingerprint), temp_dir
        )
        groups = with_components(fingerprints, max_distance, parent=temp_dir).groupBy(
            "component"
        )
        keys_to_keep = materialize(groups.agg(F.min("key").alias("key")).select("key"))
    distinct_docs = pack_columns(docs, [], key=sort_key).dropDuplicates(["key"])
    return unpack_columns(distinct_docs.join(keys_to_keep, "key", "left_semi"))


def _majority_bits(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _build_shard_trees(
    nodes: DataFrame, max_distance: int, tree_size: int, temp_dir: str
) -> DataFrame:
    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = bk_trees.build_forest(*flatten_lists(batch["nodes"]))
            batch = batch.append_column(
                "parents", unflatten_lists(forest.parents, forest.sizes)
            )
            yield batch.append_column(
                "edges", unflatten_lists(forest.edges, forest.sizes)
            )

    n_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    bucketed_nodes = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    shards = (
        in_shared_buckets(bucketed_nodes, ["bucket"], tree_size, temp_dir)
        .groupBy("bucket", assign_shard("node"))
        .agg(collect_set("node").alias("nodes"))
    )
    tree_schema = "bucket long, shard int, nodes array<long>, parents array<int>, edges array<byte>"
    return shards.mapInArrow(build_trees, tree_schema)


def _find_links(trees: DataFrame, max_distance: int, broadcast_nodes: int) -> DataFrame:
    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_counts = (
                flatten_lists(batch["nodes"])[1] * flatten_lists(batch["probes"])[1]
            )
            for batch_slice in slices_by_size(pair_counts, _PAIRS_PER_BATCH):
                yield _spanning_links(batch[batch_slice], max_distance)

    # Distance is symmetric, so a tree only needs to be probed by its own shard and later shards.
    target_shard = explode(sequence(lit(0), "shard")).alias("shard")
    probes = trees.select("bucket", target_shard, col("nodes").alias("probes"))
    if (trees.agg(F.sum(size("nodes"))).first()[0] or 0) <= broadcast_nodes:
        trees = broadcast(trees)
    return probes.join(trees, ["bucket", "shard"]).mapInArrow(
        search_trees, "a long, b long"
    )


def _spanning_links(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    (nodes, sizes), (probes, counts) = flatten_lists(batch["nodes"]), flatten_lists(
        batch["probes"]
    )
    parents = flatten_lists(batch["parents"])[0]
    edges = flatten_lists(batch["edges"])[0]
    forest = bk_trees.BKForest(nodes, parents, edges, sizes)
    pairs = bk_trees.search(
        forest, probes, np.repeat(np.arange(len(sizes)), counts), max_distance
    )
    vertices, endpoints = np.unique(np.concatenate(pairs), return_inverse=True)
    roots = vertices[local_component_roots(len(vertices), *np.split(endpoints, 2))]
    return pa.record_batch(
        {"a": vertices[vertices != roots], "b": roots[vertices != roots]}
    )
