"""Deduplicate embeddings with an exact cosine similarity join based on the pigeonhole principle.

Identical vectors are collapsed into one weighted node. Each node is rotated and split into
low-dimensional blocks (see ``subspaces``), and every block is range-joined on a grid. A candidate
pair is verified by exact cosine similarity only in the first block where it matches, so the union
of the joins has no duplicate pairs. Skewed cells are split into tiles of bounded size. Each tile
emits only link counts and a spanning forest, so a large cluster of near-duplicates is never
materialized as pairs.

Each node is replicated to many cells, and most nodes have no links. To reduce shuffle size, the
join first runs on points quantized to one byte per coordinate, with distance budgets widened to
avoid false negatives. Full vectors are shuffled only for nodes that pass this prefilter.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from ledgerlake.frames import join_lookup
from ledgerlake.llm.arrays import from_list_array
from ledgerlake.llm.columns import with_lookup_columns
from ledgerlake.llm.linking import find_cluster_roots, merge_component_labels
from ledgerlake.llm.subspaces import (
    Block,
    Grid,
    quantize_points,
    rotate_vectors,
    split_into_blocks,
    normalize_vectors,
)
from ledgerlake.llm.words import text_bytes
from ledgerlake.sources.scratch import materialize

_ROWS_PER_CHUNK = 256
_VALUES_PER_CHUNK = 1 << 20
_CELL_KEYS = ["dimensions", "block", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the similarity join. They do not affect its result.

    A block has ``block_dimensions`` coordinates, and a task compares about ``tile_rows`` vectors
    with as many others at a time. The grids are fitted on at most ``sample_rows`` vectors.
    """

    block_dimensions: int = 8
    tile_rows: int = 8192
    sample_rows: int = 4096


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    layout: JoinLayout = JoinLayout(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster ``vectors`` by similarity, adding ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. Each
    connected component is identified by its smallest id, and rows with that id are marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other. A
    component id is null only if all ids in the component are null. Other columns pass through
    unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold is a cosine, from -1 to 1.")
    nodes = materialize(_build_nodes(vectors, id_col, vector_col), "vector-nodes")
    candidates = materialize(
        _prefilter_nodes(nodes, threshold, layout), "vector-suspects"
    )
    edges = materialize(
        _verify_candidates(candidates, threshold, layout), "vector-links"
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_cluster_roots(edges.filter(col("node") != col("peer")))
    members = (
        nodes.select("node", "weight", "first_id")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    assignments = join_lookup(members, component_ids, ["root"]).select(
        col("node").alias("key"),
        (coalesce("links", lit(0)) + col("weight") - 1).alias("n_links"),
        "component_id",
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        component_id = coalesce(match["component_id"], col(id_col))
        return {
            "n_links": coalesce(match["n_links"], lit(0)),
            "component_id": component_id,
            "kept": col(id_col).eqNullSafe(component_id),
        }

    return with_lookup_columns(
        vectors, _vector_digest(vector_col), assignments, build_output_columns
    )


def _vector_digest(vector_col: str) -> Column:
    """Return a 128-bit digest for finite, nonzero vectors and empty bytes for all others."""

    @arrow_udf("binary")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        values, offsets = from_list_array(batch)
        rows = np.split(
            values.cast(pa.float64()).to_numpy(zero_copy_only=False), offsets[1:-1]
        )
        is_valid = (np.isfinite(row).all() and row.any() for row in rows)
        digests = [
            xxhash.xxh3_128_digest(row) if ok else b""
            for row, ok in zip(rows, is_valid)
        ]
        return pa.array(digests, pa.binary())

    # Declared non-deterministic only so that Spark does not copy it into filters and run it twice.
    return hash_vectors.asNondeterministic()(vector_col)


def _build_nodes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Deduplicate valid vectors into weighted nodes with ``point`` and ``coarse`` columns.

    ``point`` is the rotated vector and ``coarse`` is its quantized form. All vector columns are
    packed as binary, which Spark copies much faster than arrays when shuffling them to cells.
    """

    def rotate_and_pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimensions(batches):
            values = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            matrix = values.astype("<f4" if values.dtype == np.float32 else "<f8")
            packed = batch.drop_columns("vector").append_column(
                "vector", _pack_matrix(matrix)
            )
            points = rotate_vectors(matrix)
            packed = packed.append_column("point", _pack_matrix(points))
            yield packed.append_column("coarse", _pack_matrix(quantize_points(points)))

    hashed = vectors.select(_vector_digest(vector_col), id_col, vector_col).toDF(
        "node", "id", "vector"
    )
    nodes = (
        hashed.filter(F.length("node") > 0)
        .groupBy("node")
        .agg(
            count("*").alias("weight"),
            F.min("id").alias("first_id"),
            first("vector").alias("vector"),
        )
        .withColumn("dimensions", size("vector"))
    )
    base_ddl = nodes.drop("vector").schema.toNullable().toDDL()
    return nodes.mapInArrow(
        rotate_and_pack, f"{base_ddl}, vector binary, point binary, coarse binary"
    )


@dataclass(frozen=True)
class _Grids:
    threshold: float
    block_dimensions: int
    fitted: dict[int, list[Grid]]

    def of(self, dimensions: int) -> list[Grid]:
        """Return one grid per block, using single-cell grids for unsampled vector lengths."""
        blocks = split_into_blocks(dimensions, self.block_dimensions, self.threshold)
        return self.fitted.get(dimensions) or [Grid(block, []) for block in blocks]


def _fit_grids(nodes: DataFrame, threshold: float, layout: JoinLayout) -> _Grids:
    sample = (
        nodes.orderBy("node")
        .limit(layout.sample_rows)
        .select("dimensions", "point")
        .toArrow()
    )
    cells_per_sample = nodes.count() / max(len(sample), 1) / layout.tile_rows
    grids = _Grids(threshold, layout.block_dimensions, {})
    for batch in _split_by_dimensions(sample.combine_chunks().to_batches()):
        points, target_cells = (
            _unpack_matrix(batch, "point", "i"),
            len(batch) * cells_per_sample,
        )
        blocks = [grid.block for grid in grids.of(points.shape[1])]
        grids.fitted[points.shape[1]] = [
            Grid.fit(block, points, target_cells) for block in blocks
        ]
    return grids


def _assign_tiles(
    nodes: DataFrame,
    grids: _Grids,
    layout: JoinLayout,
    key_col: str,
    *payload_cols: str,
) -> DataFrame:
    """Replicate each node to its grid cells, with one row per tile in which it is compared.

    A cell's resident nodes and its replicas from other cells are hashed into separate buckets
    (``part``), and a tile is a pair of buckets. Every bucket is paired with every resident bucket;
    replicas are not compared with each other in that cell. Only ``key_col`` and ``payload_cols``
    are passed through with the tile assignment.
    """

    def assign_cells(
        passthrough_cols: list[str], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimensions(batches):
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                chunk = batch.slice(start, _ROWS_PER_CHUNK)
                points = _unpack_matrix(chunk, "point", "i")
                for block_idx, grid in enumerate(grids.of(points.shape[1])):
                    row_indices, cells, is_resident = grid.visits(points)
                    cell_arrays = [
                        np.full(len(cells), block_idx, np.int32),
                        cells,
                        is_resident,
                    ]
                    columns = [
                        *chunk.select(passthrough_cols).take(row_indices).columns,
                        *cell_arrays,
                    ]
                    yield pa.record_batch(
                        columns, [*passthrough_cols, "block", "cell", "resident"]
                    )

    def explode_to_cells(*columns: str) -> DataFrame:
        schema = nodes.select("dimensions", *columns).schema
        projected = nodes.select(*dict.fromkeys([*schema.names, "point"]))
        cell_ddl = "block int, cell long, resident boolean"
        return projected.mapInArrow(
            partial(assign_cells, schema.names), f"{schema.toDDL()}, {cell_ddl}"
        )

    is_resident = col("resident")
    cell_sizes = (
        explode_to_cells()
        .groupBy(*_CELL_KEYS)
        .agg(
            ceil(count_if(is_resident) / layout.tile_rows).alias("resident_parts"),
            ceil(count_if(~is_resident) / layout.tile_rows).alias("guest_parts"),
        )
    )
    cell_sizes = materialize(cell_sizes.filter(col("resident_parts") > 0), "cell-sizes")
    resident_buckets = col("resident_parts")
    replica_buckets = col("guest_parts")
    key_hash = xxhash64(key_col)
    bucket = when(is_resident, pmod(key_hash, resident_buckets)).otherwise(
        resident_buckets + pmod(key_hash, replica_buckets)
    )
    paired_buckets = sequence(
        lit(0).cast("long"),
        resident_buckets + when(is_resident, replica_buckets).otherwise(0) - 1,
    )
    return (
        explode_to_cells(key_col, *payload_cols)
        .join(cell_sizes, _CELL_KEYS)
        .withColumn("part", bucket)
        .withColumn("partner", explode(paired_buckets))
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .select(*_TILE_KEYS, "part", key_col, *payload_cols)
    )


def _prefilter_nodes(
    nodes: DataFrame, threshold: float, layout: JoinLayout
) -> DataFrame:
    """Return the nodes that may have a link, based on their quantized points.

    Nodes are keyed by a 64-bit hash (``tag``). At worst, a collision sends both to verification.
    """
    grids = _fit_grids(nodes, threshold, layout)

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        (batch,) = tile.combine_chunks().to_batches()
        points = _unpack_matrix(batch, "coarse", "i").astype(np.float32)
        dimensions = points.shape[1]
        block = grids.of(dimensions)[batch["block"][0].as_py()].block.coarse(dimensions)
        full_block = split_into_blocks(dimensions, dimensions, threshold)[0].coarse(
            dimensions
        )
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _find_candidate_pairs(
            points, *_split_tile_sides(batch), [block]
        ):
            needs_check = ~(is_candidate[left] & is_candidate[right])
            left = left[needs_check]
            right = right[needs_check]
            is_close = full_block.admits(points, left, right)
            is_candidate[left[is_close]] = is_candidate[right[is_close]] = True
        return pa.table({"tag": batch["tag"].filter(is_candidate)})

    tagged_nodes = nodes.withColumn("tag", xxhash64("node"))
    tiles = _assign_tiles(tagged_nodes, grids, layout, "tag", "coarse").groupBy(
        *_TILE_KEYS
    )
    candidate_tags = materialize(
        tiles.applyInArrow(prefilter_tile, "tag long").distinct(), "vector-tags"
    )
    return tagged_nodes.join(candidate_tags, "tag", "left_semi").drop("tag", "coarse")


def _verify_candidates(
    nodes: DataFrame, threshold: float, layout: JoinLayout
) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and one connected ``peer``."""
    grids = _fit_grids(nodes, threshold, layout)

    def verify_tile(tile: pa.Table) -> pa.Table:
        (batch,) = tile.combine_chunks().to_batches()
        points = _unpack_matrix(batch, "point", "i")
        unit_vectors = normalize_vectors(_unpack_matrix(batch, "vector", "f"))
        blocks = [grid.block for grid in grids.of(points.shape[1])][
            : batch["block"][0].as_py() + 1
        ]
        weights = batch["weight"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        labels = np.arange(len(batch))
        for left, right in _find_candidate_pairs(
            points.astype(np.float32), *_split_tile_sides(batch), blocks
        ):
            is_linked = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= threshold
            )
            left, right = left[is_linked], right[is_linked]
            np.add.at(link_counts, left, weights[right])
            np.add.at(link_counts, right, weights[left])
            labels = merge_component_labels(labels, left, right)
        linked_rows = np.flatnonzero(link_counts)
        node_ids = batch["node"].take(linked_rows)
        peer_ids = batch["node"].take(labels[linked_rows])
        return pa.table(
            {"node": node_ids, "peer": peer_ids, "links": link_counts[linked_rows]}
        )

    tiles = _assign_tiles(
        nodes, grids, layout, "node", "weight", "vector", "point"
    ).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(verify_tile, "node binary, peer binary, links long")


def _split_tile_sides(tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row indices of a tile's two buckets, which may be the same bucket."""
    buckets = tile["part"].to_numpy()
    return [
        np.flatnonzero(buckets == tile[side][0].as_py()) for side in ("low", "high")
    ]


def _find_candidate_pairs(
    points: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    blocks: list[Block],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within the distance budget of the last block but of no earlier block."""
    *earlier_blocks, block = blocks
    coordinates = points[:, block.columns]
    sq_norms = np.einsum("ij,ij->i", coordinates, coordinates)
    probes = np.column_stack([-2 * coordinates, np.ones_like(sq_norms)])
    targets = np.column_stack([coordinates, sq_norms])[right_rows].T.copy()
    is_self_join = np.array_equal(left_rows, right_rows)
    step = max(1, _VALUES_PER_CHUNK // points.shape[1])
    for start in range(0, len(left_rows), _ROWS_PER_CHUNK):
        chunk = left_rows[start : start + _ROWS_PER_CHUNK]
        matches = np.flatnonzero(
            probes[chunk] @ targets <= (block.budget - sq_norms[chunk])[:, None]
        )
        for offset in range(0, len(matches), step):
            left, right = np.divmod(matches[offset : offset + step], len(right_rows))
            left, right = chunk[left], right_rows[right]
            if is_self_join:
                left, right = left[left < right], right[left < right]
            for earlier_block in earlier_blocks:
                is_new = ~earlier_block.admits(points, left, right)
                left, right = left[is_new], right[is_new]
            yield left, right


def _split_by_dimensions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        for length in np.unique(lengths):
            yield batch.filter(lengths == length)


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _unpack_matrix(batch: pa.RecordBatch, column: str, dtype_kind: str) -> np.ndarray:
    """Decode a binary column of equal-length vectors into a matrix of NumPy ``dtype_kind``."""
    data, _ = text_bytes(batch[column].view(pa.string()))
    shape = (len(batch), batch["dimensions"][0].as_py())
    return data.view(f"<{dtype_kind}{len(data) // math.prod(shape)}").reshape(shape)
