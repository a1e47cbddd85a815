"""Find near-duplicate embeddings with an exact pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least t lie within a squared distance of 2 (1 - t). After a rotation, the
dimensions are split into equal blocks, and in at least one block the pair is within that block's share of the distance.
Each block is therefore range-joined independently on a grid, and all candidates are verified on the full vectors.

A pair is assigned to the first block in which it is within range, so it is counted once. Pairs are never shuffled: each
task emits only each vector's neighbour count and one edge to the root of its local component.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillcast.functions.hashing import fingerprint
from tillcast.llm.arrays import (
    offsets_from_sizes,
    to_list_array,
    chunk_slices,
    to_struct_array,
)
from tillcast.llm.components import union_sets, with_component_minimum
from tillcast.llm.frames import bounded_sample, pack_input, unpack_input
from tillcast.llm.subspaces import (
    Grid,
    Subspaces,
    compact_pair_matrix,
    range_join,
    rescale_vectors,
    within_squared_distance,
)
from tillcast.operators.lookups import join_lookup, salted_join
from tillcast.operators.staging import pin
from tillcast.schema import SEED

# Replicas outnumber a cell's own vectors, so split a cell only when it exceeds its target row count by this factor.
_CELL_SKEW_FACTOR = 4
_COMPONENTS_PER_BATCH = 1 << 16

_CELL_KEY = ("dims", "block", "cell")


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(rows).flatten().to_numpy().reshape(len(rows), length)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (is_finite & exists(vector, lambda x: x != 0)).eqNullSafe(True)


def _assign_cells(
    vectors: pa.ListArray, subspaces: Subspaces, grids: Sequence[Grid]
) -> pa.ListArray:
    chunks = []
    for rows, matrix in _group_by_dimension(vectors):
        for block, (grid, points) in enumerate(zip(grids, subspaces.points(matrix))):
            point_indices, cells = grid.reach(points, subspaces.budget)
            cell_deltas = cells - grid.home(points)[point_indices]
            assignments = (
                rows[point_indices],
                np.full(len(cells), block, np.int32),
                cells,
                cell_deltas == 0,
            )
            chunks.append([column[cell_deltas >= 0] for column in assignments])
    rows, blocks, cells, is_resident = map(np.concatenate, zip(*chunks))
    assignments = to_struct_array(
        block=blocks, cell=cells, is_resident=is_resident
    ).take(np.argsort(rows, kind="stable"))
    return to_list_array(offsets_from_sizes(np.bincount(rows)), assignments)


def _cell_members(
    nodes: DataFrame, subspaces: Subspaces, grids: Sequence[Grid]
) -> DataFrame:
    """Assign each vector to its own cell in every block, and replicate it to higher-numbered cells within range."""

    @arrow_udf("array<struct<block: int, cell: long, is_resident: boolean>>")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for rows in chunk_slices(
                vectors.value_lengths().to_numpy(), _COMPONENTS_PER_BATCH
            ):
                yield _assign_cells(vectors[rows], subspaces, grids)

    return nodes.select(
        "node",
        "copies",
        "vector",
        size("vector").alias("dims"),
        inline_outer(assign_cells("vector")),
    )


def _split_into_tiles(members: DataFrame, rows_per_part: int) -> DataFrame:
    """Split skewed cells into parts and create a ``tile`` for each pair of parts. Other cells form a single tile."""
    skewed_cells = (
        members.groupBy(*_CELL_KEY)
        .agg(ceil(count("*") / rows_per_part).alias("parts"))
        .filter("parts > 1")
    )
    num_parts = coalesce("parts", lit(1))
    return (
        join_lookup(members, skewed_cells, _CELL_KEY, "left")
        .withColumn("part", pmod(xxhash64("node"), num_parts))
        .withColumn("other_part", explode(sequence(lit(0), num_parts - 1)))
        .withColumn(
            "tile",
            least("part", "other_part") * num_parts + greatest("part", "other_part"),
        )
        .drop("parts")
    )


def _link_tile(tile: pa.Table, subspaces: Subspaces, threshold: float) -> pa.Table:
    ((_, vectors),) = _group_by_dimension(tile["vector"].combine_chunks())
    nodes, copies, is_resident, part, other_part = (
        tile[name].to_numpy()
        for name in ("node", "copies", "is_resident", "part", "other_part")
    )
    vectors = rescale_vectors(vectors)
    block = tile["block"][0].as_py()
    points = subspaces.points(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    for part_id in np.unique(part):
        query_indices = np.flatnonzero(is_resident & (part == part_id))
        candidate_indices = np.flatnonzero(other_part == part_id)
        for rows, columns, pair_mask in range_join(
            points[block][query_indices],
            points[block][candidate_indices],
            subspaces.budget,
        ):
            rows = query_indices[rows]
            columns = candidate_indices[columns]
            pair_mask &= ~is_resident[columns] | (nodes[rows, None] < nodes[columns])
            rows, columns, pair_mask = compact_pair_matrix(rows, columns, pair_mask)
            pair_mask &= (
                vectors[rows]
                @ vectors[columns].T
                / np.outer(norms[rows], norms[columns])
                >= threshold
            )
            for earlier_points in points[:block]:
                rows, columns, pair_mask = compact_pair_matrix(rows, columns, pair_mask)
                if len(rows):
                    pair_mask &= ~within_squared_distance(
                        earlier_points[rows], earlier_points[columns], subspaces.budget
                    )
            degrees[rows] += pair_mask @ copies[columns]
            degrees[columns] += copies[rows] @ pair_mask
            left, right = np.nonzero(pair_mask)
            union_sets(roots, rows[left], columns[right])
    return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _compute_local_links(
    nodes: DataFrame,
    threshold: float,
    block_dims: int,
    cell_rows: int,
    sample_rows: int,
) -> DataFrame:
    """Return the neighbour count (``links``) and local component ``root`` of each matched ``node``, per tile."""
    sample = (
        bounded_sample(nodes, "content", sample_rows)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    largest_group = max(
        (matrix for _, matrix in _group_by_dimension(sample)),
        key=len,
        default=np.ones((1, 1)),
    )
    subspaces = Subspaces.for_cosine(
        threshold, largest_group.shape[1], block_dims, SEED
    )
    num_cells = nodes.count() / cell_rows
    grids = [Grid.fit(points, num_cells) for points in subspaces.points(largest_group)]

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, subspaces, threshold)

    tiles = _split_into_tiles(
        _cell_members(nodes, subspaces, grids), _CELL_SKEW_FACTOR * cell_rows
    )
    return tiles.groupBy(*_CELL_KEY, "tile").applyInArrow(
        link_tile, "node long, root long, links long"
    )


def group_by_cosine(
    vectors: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
    block_dims: int = 8,
    cell_rows: int = 8192,
    sample_rows: int = 4096,
) -> DataFrame:
    """Cluster rows by linking all pairs whose double-precision cosine similarity is at least ``threshold``.

    The added columns are:

    - ``n_links``: the number of other rows directly linked to the row.
    - ``component_id``: the minimum id in the row's connected component, including its own.
    - ``kept``: whether ``component_id`` equals the row's id.

    Grids are fitted on a sample of at most ``sample_rows`` to hold about ``cell_rows`` vectors per cell. Neither these
    nor ``block_dims`` affect the result. Identical vectors, including duplicate rows, are deduplicated before the join
    and linked to each other. A vector that is null, empty, all zeros or has a null or non-finite element is never
    linked, nor are vectors of different lengths. A null id is never the minimum and is never kept.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    rows = pack_input(
        vectors, id=col(key), vector=col(vector), content=struct(*fingerprint(vector))
    )
    valid_rows = rows.filter(_is_finite_nonzero(col("vector")))
    invalid_rows = rows.filter(~_is_finite_nonzero(col("vector")))
    nodes = pin(
        valid_rows.groupBy("content", "vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )

    local_links = pin(
        _compute_local_links(nodes, threshold, block_dims, cell_rows, sample_rows)
    )
    edges = local_links.filter("node <> root").select(
        col("node").alias("left"), col("root").alias("right")
    )
    degrees = local_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_minimum(
        nodes.drop("vector"), edges, "first_id", "least_id"
    ).join(degrees, "node", "left")

    clustered_rows = salted_join(
        valid_rows, pin(components), ["content"], key_count="copies"
    )
    component_id = coalesce("least_id", "id")
    return unpack_input(
        clustered_rows.unionByName(invalid_rows, allowMissingColumns=True),
        n_links=coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0)),
        component_id=component_id,
        kept=(component_id == col("id")).eqNullSafe(True),
    )
