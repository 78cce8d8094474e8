"""Find near-duplicate vectors with an exact range join using pivot-based partitioning.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each
vector is assigned to the cell of its nearest pivot and replicated to the other cells that the
triangle inequality cannot prune. Each cell is then joined independently, in tiles of bounded size.
A tile returns link counts and a spanning forest rather than all matching pairs. The choice of
pivots affects only performance, not the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    reverse,
    sequence,
    size,
    when,
    xxhash64,
)

from tiffin.llm.arrays import sizes_to_offsets
from tiffin.llm.frames import run_phase, with_component_ids
from tiffin.operators.joins import lookup
from tiffin.storage.folders import materialize

# Safety margin on every bound, so floating-point error cannot drop a link.
_TOLERANCE = 1e-6
_CHUNK_ROWS = 512
_SAMPLE_PER_PIVOT = 4


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dim)
    # Scale first to avoid overflow and underflow when squaring the components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _choose_pivots(
    points_df: DataFrame, dim: int, pivot_count: int, min_cosine: float
) -> np.ndarray:
    """Sample up to ``pivot_count`` pivots, far enough apart that a dense cluster gets only one."""
    ordered_df = (
        points_df.filter(size("embedding") == dim).orderBy("digest").select("embedding")
    )
    sample = (
        ordered_df.limit(_SAMPLE_PER_PIVOT * pivot_count)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    candidates = _normalize_vectors(sample, dim)
    pivots = []
    while len(candidates) and len(pivots) < pivot_count:
        pivots.append(candidates[0])
        is_distant = (
            _cosine_to_euclidean(candidates @ pivots[-1])
            > 2 * _cosine_to_euclidean(min_cosine) + _TOLERANCE
        )
        candidates = candidates[is_distant]
    return np.array(pivots)


def _assign_cells(pivots: np.ndarray, min_cosine: float) -> Column:
    """Compute each vector's ``home`` cell, ``core`` flag and replica cells (``visits``).

    The core lies within half the threshold angle of the pivot, so its vectors form a clique.
    Vectors whose dimension differs from the pivots' are assigned to one cell per dimension.
    """
    dim = pivots.shape[1]
    radius = _cosine_to_euclidean(min_cosine) + _TOLERANCE
    core_cosine = math.sqrt((1 + min_cosine) / 2) + _TOLERANCE

    def assign_chunk(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        matches_dim = dims == dim
        cosines = _normalize_vectors(vectors.filter(matches_dim), dim) @ pivots.T
        nearest = cosines.argmax(axis=1)
        max_cosines = cosines.max(axis=1, keepdims=True)
        # A neighbor y in another cell implies d(x, other) <= d(y, other) + r <= d(y, home) + r
        # <= d(x, home) + 2r. Also, x must be within r of the hyperplane bisecting the two pivots.
        replicate = (
            _cosine_to_euclidean(cosines)
            <= _cosine_to_euclidean(max_cosines) + 2 * radius
        )
        replicate &= (
            max_cosines - cosines
            <= radius * _cosine_to_euclidean(pivots[nearest] @ pivots.T) + _TOLERANCE
        )
        # Replicate in only one direction per pair of cells, chosen by parity to balance the load.
        cells = np.arange(len(pivots))
        source_cells = nearest[:, None]
        replicate &= (cells != source_cells) & (
            ((cells + source_cells) % 2 == 1) == (source_cells < cells)
        )
        home = -dims
        is_core = np.zeros(len(matches_dim), bool)
        replica_counts = np.zeros(len(matches_dim), int)
        home[matches_dim], is_core[matches_dim], replica_counts[matches_dim] = (
            nearest,
            max_cosines[:, 0] >= core_cosine,
            replicate.sum(1),
        )
        replica_cells = pa.ListArray.from_arrays(
            sizes_to_offsets(replica_counts).astype(np.int32),
            np.nonzero(replicate)[1].astype(np.int32),
        )
        return pa.StructArray.from_arrays(
            [home, is_core, replica_cells], ["home", "core", "visits"]
        )

    @arrow_udf("home int, core boolean, visits array<int>")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _CHUNK_ROWS)
        return pa.concat_arrays(
            [assign_chunk(vectors.slice(start, _CHUNK_ROWS)) for start in starts]
        )

    return assign_batch("embedding")


def _assign_tiles(assigned_df: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each cell into blocks and replicate each block to its ``(low, high)`` tiles.

    Blocks are numbered core first, then rim (non-core members), then visitor (replicas). Core-core
    pairs need no comparison, and visitor-visitor pairs are handled in other cells.
    """
    vector_cols = ["node", "copies", "embedding"]
    members_df = assigned_df.selectExpr(
        *vector_cols, "home AS cell", "IF(core, 'core', 'rim') AS role"
    )
    replicas_df = assigned_df.selectExpr(
        *vector_cols, "explode(visits) AS cell", "'visitor' AS role"
    )
    cell_vectors_df = members_df.unionByName(replicas_df)
    block_counts_df = cell_vectors_df.groupBy("cell").agg(
        *(
            ceil(count_if(col("role") == role) / block_size).alias(f"{role}s")
            for role in ("core", "rim", "visitor")
        )
    )
    blocks_df = lookup(
        cell_vectors_df, materialize(block_counts_df), "cell"
    ).selectExpr(
        *vector_cols,
        "cell",
        """CASE role WHEN 'core' THEN pmod(xxhash64(node), cores)
                     WHEN 'rim' THEN cores + pmod(xxhash64(node), rims)
                     ELSE cores + rims + pmod(xxhash64(node), visitors) END AS block""",
        "IF(role = 'core', cores, 0) AS first",
        "cores + rims + IF(role = 'visitor', 0, visitors) - 1 AS last",
    )
    other_block = explode(sequence("first", "last"))
    paired_df = blocks_df.filter("first <= last").withColumn("other", other_block)
    return paired_df.selectExpr(
        *vector_cols,
        "cell",
        "block",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each linked pair in place, compressing paths and using the smallest index as root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _join_tiles(tiles_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return each linked vector's link count and smallest connected node within each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, block = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        low, high = (tile[name][0].as_py() for name in ("low", "high"))
        unit_vectors = _normalize_vectors(
            tile["embedding"].combine_chunks(), len(tile["embedding"][0])
        )
        rows = np.flatnonzero(block == low)
        columns = np.flatnonzero(block == high)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        right_vectors = unit_vectors[columns]
        for start in range(0, len(rows), _CHUNK_ROWS):
            chunk = rows[start : start + _CHUNK_ROWS]
            column_offset = start if low == high else 0
            is_similar = (
                unit_vectors[chunk] @ right_vectors[column_offset:].T >= min_cosine
            )
            row, column = np.divmod(
                np.flatnonzero(is_similar), max(is_similar.shape[1], 1)
            )
            is_unique_pair = (row < column) | (low != high)
            left = chunk[row[is_unique_pair]]
            right = columns[column_offset + column[is_unique_pair]]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            _union_components(roots, left, right)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    by_tile = tiles_df.groupBy("cell", "low", "high")
    return by_tile.applyInArrow(join_tile, "node bigint, links bigint, root bigint")


def _build_core_edges(assigned_df: DataFrame) -> DataFrame:
    """Build the edges and link counts within each core, without pairwise comparisons."""
    cores_df = assigned_df.filter("core")
    totals_df = cores_df.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return lookup(cores_df, totals_df, "home").selectExpr(
        "node", "total - copies AS links", "root"
    )


def _cluster_distinct_vectors(
    vectors_df: DataFrame,
    min_cosine: float,
    cell_size: int,
    block_size: int,
    max_pivots: int,
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct vector, keyed by ``digest``."""
    distinct_df = vectors_df.groupBy("digest", "embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    points_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    dim_counts_df = points_df.groupBy(size("embedding").alias("length")).count()
    dim, vector_count = dim_counts_df.orderBy(desc("count"), "length").first() or (0, 0)
    if not vector_count:
        return points_df.selectExpr(
            "digest", "copies AS n_links", "first_id AS component_id"
        )
    pivot_count = min(math.ceil(vector_count / cell_size), max_pivots)
    assignment = _assign_cells(
        _choose_pivots(points_df, dim, pivot_count, min_cosine), min_cosine
    )
    assigned_df = materialize(
        points_df.select("node", "copies", "embedding", inline(array(assignment)))
    )
    edges_df = _join_tiles(
        _assign_tiles(assigned_df, block_size), min_cosine
    ).unionByName(_build_core_edges(assigned_df))
    edges_df = materialize(edges_df)
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    clustered_df = with_component_ids(points_df.drop("embedding"), edges_df).join(
        degrees_df, "node", "left"
    )
    return clustered_df.selectExpr(
        "digest", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
    )


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.95,
    cell_size: int = 4096,
    block_size: int = 8192,
    max_pivots: int = 4096,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows with float64 cosine similarity of at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether the row has that id). Uses one pivot per
    ``cell_size`` vectors, up to ``max_pivots``. A task holds two blocks of about ``block_size``
    vectors.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. Otherwise, identical vectors and duplicate rows
    are always linked. A null id is ignored when choosing the component id and is never kept. Other
    columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine is from -1 to 1")
    vector = col("embedding")
    digest = array(xxhash64(vector), xxhash64(reverse(vector), size(vector)))
    hashed_df = vectors_df.select(
        "vec_id", vector, when(_is_valid_vector(vector), digest).alias("digest")
    )
    valid_df = hashed_df.filter("digest IS NOT NULL")
    components_df = run_phase(
        vectors_df.sparkSession,
        lambda: _cluster_distinct_vectors(
            valid_df, min_cosine, cell_size, block_size, max_pivots
        ),
    )
    clustered_df = lookup(hashed_df, components_df, "digest", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return clustered_df.withColumn(
        "kept", expr("coalesce(vec_id = component_id, false)")
    )
