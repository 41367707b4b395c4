"""Cluster near-duplicates: find candidates with Order MinHash, verify with banded alignment.

1. Exact duplicates collapse into one node, and nodes are bucketed by sketch key.
2. Buckets with the same minimum member (the hub) form a neighbourhood, so a text is shuffled once
   for many buckets. Each neighbourhood is partitioned into bounded blocks that all include the hub,
   and a task finds near-duplicate edges within each block. Most neighbourhoods fit in one block and
   need no further work.
3. In the rest, texts with too many unique shingles to be near-duplicates are pruned, and texts
   already in the same cluster are not compared. The remainder is compared across pairs of blocks.

Candidate pairs are never materialized, and no candidate is dropped because its bucket is large.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerlake.frames import join_lookup
from ledgerlake.llm.alignment import find_spanning_edges
from ledgerlake.llm.arrays import to_list_array
from ledgerlake.llm.columns import (
    document_key,
    text_or_empty,
    unique_column_name,
    with_lookup_columns,
)
from ledgerlake.llm.linking import find_cluster_roots
from ledgerlake.llm.order_minhash import Shingles
from ledgerlake.llm.words import text_slices
from ledgerlake.sources.scratch import materialize

# Block comparison is quadratic in row count, so shorter texts count as this size to limit rows.
_MIN_TEXT_BYTES = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Two texts are near-duplicates if their case-insensitive sequences of ``shingle_words``-word
    shingles have an edit similarity (1 - edit distance / longer length) of at least ``threshold``.
    They are candidates if they match in any of ``bands`` samples of ``minima`` shingles. With the
    defaults, the false negative rate is 1 in 4,000 at the threshold and 1 in 180 million at 0.9.
    ``block_bytes`` is roughly how much text a task compares at once; it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    minima: int = 3
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.minima) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and all counts positive."
            )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's cluster (``class_id``, ``class_size``) and a ``kept`` flag to ``docs``.

    A cluster is a connected component of near-duplicates. Its smallest id is the ``class_id``, and
    that document is kept.

    Null, empty and blank texts form one cluster, and a text shorter than a shingle only matches
    texts with the same words. A null id is kept only if its cluster has no other id, and ties
    between texts with the same id are broken by hash. Rows with the same id and text are one
    document: each counts towards the size, and all get the same result. Other columns pass through
    unless an output column replaces them. Empty input gives empty output.
    """
    assignments = _assign_clusters(docs, config, id_col, text_col)
    return with_lookup_columns(
        docs,
        document_key(id_col, text_col),
        assignments,
        lambda assignment: {
            name: assignment[name] for name in ("class_id", "class_size", "kept")
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, with the input columns."""
    key_col = unique_column_name(docs, "key")
    representatives = _assign_clusters(docs, config, id_col, text_col).filter("kept")
    # Match the stored key's type exactly so the join needs no cast and reuses the previous shuffle.
    join_key = document_key(id_col, text_col).cast(
        representatives.schema["key"].dataType
    )
    distinct_docs = docs.withColumn(key_col, join_key).dropDuplicates([key_col])
    return distinct_docs.join(
        representatives.select(col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return the cluster id, cluster size and ``kept`` flag for each document ``key``."""
    texts = docs.select(document_key(id_col, text_col), text_or_empty(text_col)).toDF(
        "key", "text"
    )
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    roots = _cluster_candidates(
        _build_candidate_neighbourhoods(sketches, texts), config
    )

    members = join_lookup(sketches.groupBy("key", "node").count(), roots, ["node"])
    members = members.select("key", "count", coalesce("root", "node").alias("root"))
    sort_key = struct(col("key.id").isNull().alias("unnamed"), "key")
    clusters = members.groupBy("root").agg(
        F.min(sort_key)["key"].alias("keeper"), F.sum("count").alias("class_size")
    )
    return join_lookup(members, clusters, ["root"]).select(
        "key",
        col("keeper.id").alias("class_id"),
        "class_size",
        (col("key") == col("keeper")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's ``buckets`` and ``node`` (128-bit digest of its shingle sequence)."""

    @arrow_udf("node binary, buckets array<long>")
    def sketch_batch(batch: pa.Array) -> pa.Array:
        nodes, bucket_keys = [], []
        for rows in text_slices(batch):
            shingles = Shingles.of(batch[rows], config.shingle_words)
            bucket_keys.append(shingles.sketch(config.bands, config.minima))
            nodes += [
                xxhash.xxh3_128_digest(shingles.row(i))
                for i in range(len(bucket_keys[-1]))
            ]
        offsets = np.arange(len(nodes) + 1) * config.bands
        columns = [
            pa.array(nodes, pa.binary()),
            to_list_array(np.concatenate(bucket_keys).ravel(), offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["node", "buckets"])

    return texts.select("key", sketch_batch("text").alias("sketch")).select(
        "key", "sketch.*"
    )


def _build_candidate_neighbourhoods(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``text`` and neighbourhood ``hubs`` of each ``node`` that has a candidate."""
    nodes = sketches.groupBy("node").agg(
        F.min("key").alias("key"), first("buckets").alias("buckets")
    )
    nodes = materialize(nodes.withColumn("rank", _short_node_id()), "nodes")
    entries = nodes.select("rank", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("rank").alias("hub"), F.count("*").alias("size")
    )
    shared_buckets = materialize(
        buckets.filter(col("size") > 1).drop("size"), "shared-buckets"
    )
    hubs = (
        entries.join(shared_buckets, "bucket")
        .groupBy("rank")
        .agg(collect_set("hub").alias("hubs"))
    )
    candidates = nodes.drop("buckets").join(hubs, "rank").select("key", "node", "hubs")
    with_text = (
        join_lookup(texts, candidates, ["key"], "inner")
        .drop("key")
        .dropDuplicates(["node"])
    )
    return materialize(with_text, "candidates")


def _short_node_id() -> Column:
    """Hash a node to a compact 64-bit id. A collision only produces extra candidates."""
    return xxhash64("node")


def _cluster_candidates(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    weight = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)) / config.block_bytes
    members = candidates.select(
        explode("hubs").alias("hub"),
        "node",
        "text",
        least(weight, lit(1.0)).alias("weight"),
    )
    block_counts = materialize(
        members.groupBy("hub").agg(ceil(F.sum("weight")).alias("blocks")), "hubs"
    )
    hashed_block = array(pmod(xxhash64("node", "hub"), "blocks"))
    blocks = when(
        _short_node_id() == col("hub"), _index_sequence(col("blocks"))
    ).otherwise(hashed_block)
    tiles = members.join(block_counts, "hub").withColumn("tile", explode(blocks))
    roots = find_cluster_roots(
        _find_tile_edges(tiles.withColumn("root", col("node")), config)
    )

    split_hubs = block_counts.filter(col("blocks") > 1).select("hub")
    if split_hubs.isEmpty():
        return roots
    split_members = materialize(
        members.join(materialize(split_hubs, "hubs"), "hub"), "crowds"
    )
    unresolved = join_lookup(
        _filter_by_shingle_overlap(split_members, config), roots, ["node"]
    )
    unresolved = materialize(
        unresolved.withColumn("root", coalesce("root", "node")), "unsettled"
    )
    edges = _find_tile_edges(_assign_tiles(unresolved), config)
    return find_cluster_roots(edges.union(roots.select("node", "root")))


def _filter_by_shingle_overlap(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other members to reach the threshold."""

    @arrow_udf("array<long>")
    def label_shingles(batch: pa.Array) -> pa.Array:
        parts = (
            Shingles.of(batch[rows], config.shingle_words)
            for rows in text_slices(batch)
        )
        return pa.concat_arrays(
            [to_list_array(p.labelled().view(np.int64), p.bounds) for p in parts]
        )

    below_threshold = (
        members.dropDuplicates(["node"])
        .select(
            _short_node_id().alias("rank"), label_shingles("text").alias("shingles")
        )
        .withColumn("size", size("shingles"))
        .select("rank", "size", explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("rank").alias("rank"),
            F.min("size").alias("size"),
        )
        .filter(col("texts") == 1)
        .groupBy("rank", "size")
        .count()
        .filter(col("size") - col("count") < col("size") * config.threshold - 1e-6)
    )
    keyed_members = members.withColumn("rank", _short_node_id())
    return join_lookup(
        keyed_members, below_threshold.select("rank"), ["rank"], "left_anti"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into one tile per block pair, skipping pairs within the largest cluster."""
    clusters = members.groupBy("hub", "root").agg(F.sum("weight").alias("weight"))
    layout = (
        clusters.groupBy("hub")
        .agg(
            F.max(struct("weight", "root"))["root"].alias("largest"),
            ceil(F.max("weight")).alias("settled_blocks"),
            ceil(F.sum("weight") - F.max("weight")).alias("open_blocks"),
        )
        .filter(col("open_blocks") > 0)
    )
    in_largest_cluster = col("root") == col("largest")
    member_hash = xxhash64("node", "hub")
    block = when(
        in_largest_cluster, col("open_blocks") + pmod(member_hash, "settled_blocks")
    ).otherwise(pmod(member_hash, "open_blocks"))
    num_paired_blocks = col("open_blocks") + when(in_largest_cluster, 0).otherwise(
        col("settled_blocks")
    )
    tile_id = shiftleft(least(block, "partner"), 32) + greatest(block, "partner")
    return (
        members.join(materialize(layout, "tile-layout"), "hub")
        .withColumn("partner", explode(_index_sequence(num_paired_blocks)))
        .withColumn("tile", tile_id)
    )


def _find_tile_edges(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
        roots = tile["root"].combine_chunks()
        cluster_ids = roots.dictionary_encode().indices.to_numpy()
        pairs = np.array(
            [*find_spanning_edges(shingles, cluster_ids, config.threshold)], np.int64
        )
        left, right = pairs.reshape(-1, 2).T
        return pa.table({"node": roots.take(left), "peer": roots.take(right)})

    groups = tiles.select("hub", "tile", "root", "text").groupBy("hub", "tile")
    return materialize(
        groups.applyInArrow(find_edges, "node binary, peer binary"), "links"
    )


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
