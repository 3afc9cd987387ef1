"""Exact top-k maximum inner product search for many queries, implemented as a Voronoi kNN join.

1. Assign queries and data vectors to their nearest pivot, and compute statistics for each cell.
2. Use the statistics to bound the search radius around each pivot (see `voronoi`).
3. Group neighboring query cells, and replicate each data vector only to the groups in range of it.
4. Split each group into tiles with a bounded number of queries and vectors, regardless of cell
   skew. Score each tile with a matrix product, then merge the per-tile top-k results.

Pivots are chosen from a bounded sample. They affect how much is pruned, but never the result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    floor,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from cartlake.llm import voronoi
from cartlake.llm.arrays import slice_by_budget, to_list_array, to_struct_array
from cartlake.llm.frames import materialize, quoted
from cartlake.operators.dedup import get_earliest_records
from cartlake.sources.tables import literal_table

MAX_PIVOTS = 1024
SAMPLES_PER_PIVOT = 8
TILE_COMPONENTS = 2**20
_ROWS_PER_BATCH = 2048
_SCORES_PER_BATCH = 2**21
_EXCLUDED = np.iinfo(np.int64).min

ToPoints = Callable[[pa.Array], np.ndarray]


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component to `floor(scale * x)`; null for a null vector or non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Find the `k` integer vectors in `data` with the highest inner product for each query.

    Returns `query_id`, a 1-based `rank`, the vector's id and `score`, with fewer than `k` rows per
    query if there are too few vectors. Ties go to the smaller id. Rows with a null id, vector or
    component are dropped, duplicate ids keep only the lexicographically smallest vector, and short
    vectors are zero-padded. Raises `ValueError` if the norms could make a score overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, data = (
        materialize(_clean_vectors(df, id_col, vector_col)) for df in (queries, data)
    )
    query_stats = _compute_vector_stats(queries)
    data_stats = _compute_vector_stats(data)
    if query_stats.norm * data_stats.norm >= 2**63 * (1 - 1e-9):
        raise ValueError(
            "Inner products of these vectors can overflow; use a smaller scale"
        )
    id_types = [df.schema["id"].dataType.simpleString() for df in (queries, data)]
    schema = "query_id {}, id {}, score BIGINT".format(*id_types)
    candidates = literal_table(data.sparkSession, [], schema)
    if query_stats.rows and data_stats.rows:
        projection = voronoi.SphereProjection(
            max(query_stats.width, data_stats.width), data_stats.norm
        )
        tile_rows = max(tile_components // max(projection.width, 1), 1)
        pivots = _fit_pivots(data, data_stats.rows, projection)
        tiled_dfs = _deal_into_tiles(
            queries, data, projection, pivots, k + exclude_own_id, tile_rows
        )
        query_tiles, data_tiles = (
            df.groupBy("group", "part", "slice") for df in tiled_dfs
        )
        # Doubles represent all sums exactly up to 2**53, and multiply much faster than integers.
        dtype = np.float64 if query_stats.norm * data_stats.norm < 2**52 else np.int64
        search_tile = partial(_search_tile, k, exclude_own_id, projection.width, dtype)
        candidates = query_tiles.cogroup(data_tiles).applyInArrow(search_tile, schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(id_col), "score")


@dataclass(frozen=True)
class _VectorStats:
    """The row count, maximum dimension and maximum L2 norm of a set of vectors."""

    rows: int
    width: int
    norm: float


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(quoted(vector_col)).cast("array<bigint>")
    vectors = df.select(col(quoted(id_col)).alias("id"), vector.alias("vector"))
    valid_vectors = vectors.filter(
        isnotnull("id") & forall("vector", lambda x: x.isNotNull())
    )
    return get_earliest_records(valid_vectors, ["id"], ["vector"])


def _compute_vector_stats(vectors: DataFrame) -> _VectorStats:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    stats = vectors.agg(
        F.count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    return _VectorStats(*(value or 0 for value in stats))


def _fit_pivots(
    data: DataFrame, rows: int, projection: voronoi.SphereProjection
) -> np.ndarray:
    n_pivots = min(math.isqrt(rows), MAX_PIVOTS)
    sample_size = n_pivots * SAMPLES_PER_PIVOT
    presampled = data.sample(fraction=min(4 * sample_size / rows, 1.0), seed=0)
    sample = presampled.orderBy(xxhash64("id")).limit(sample_size).toArrow()
    return voronoi.choose_pivots(projection.data_points(sample["vector"]), n_pivots)


def _map_pivot_distances(
    to_points: ToPoints,
    pivots: np.ndarray,
    func: Callable[[np.ndarray], pa.Array],
    dtype: str,
) -> Column:
    """Build a column by applying `func` to the distances between each `vector` and the pivots."""

    def apply_in_chunks(vectors: pa.Array) -> pa.Array:
        chunks = (
            vectors[i : i + _ROWS_PER_BATCH]
            for i in range(0, len(vectors), _ROWS_PER_BATCH)
        )
        return pa.concat_arrays(
            [func(voronoi.distances(to_points(c), pivots)) for c in chunks]
        )

    return arrow_udf(apply_in_chunks, dtype)("vector")


def _assign_cells(
    vectors: DataFrame, to_points: ToPoints, pivots: np.ndarray
) -> DataFrame:
    """Add the `cell` of each vector and its `offset`, the distance from that cell's pivot."""

    def find_nearest_pivot(distances: np.ndarray) -> pa.StructArray:
        return to_struct_array(
            cell=distances.argmin(axis=1), offset=distances.min(axis=1)
        )

    assignment = _map_pivot_distances(
        to_points, pivots, find_nearest_pivot, "STRUCT<cell BIGINT, offset DOUBLE>"
    )
    return vectors.select("*", inline(array(assignment)))


def _summarize_cells(assignments: DataFrame, n_cells: int) -> voronoi.CellSummary:
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, count, radius in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("offset")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return voronoi.CellSummary(counts, radii)


def _find_nearest_to_pivots(
    assignments: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell and offset of the `k` points in each cell that are nearest to its pivot."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("offset"))
    nearest = assignments.withColumn("place", rank).filter(col("place") <= k).toArrow()
    return nearest["cell"].to_numpy(), nearest["offset"].to_numpy()


def _deal_into_tiles(
    queries: DataFrame,
    data: DataFrame,
    projection: voronoi.SphereProjection,
    pivots: np.ndarray,
    k: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign queries and data to tiles, keyed by `group`, query `part` and data `slice`."""
    queries = materialize(_assign_cells(queries, projection.query_points, pivots))
    data_cells = materialize(
        _assign_cells(data, projection.data_points, pivots).select("cell", "offset")
    )
    query_summary = _summarize_cells(queries, len(pivots))
    data_summary = _summarize_cells(data_cells, len(pivots))
    search_radii = voronoi.compute_search_radii(
        pivots, query_summary, *_find_nearest_to_pivots(data_cells, k), k
    )
    is_candidate = (
        voronoi.distances(pivots, pivots) - data_summary.radii <= search_radii[:, None]
    )

    cells = voronoi.order_cells_by_proximity(
        pivots, np.flatnonzero(query_summary.counts)
    )
    groups = list(slice_by_budget(query_summary.counts[cells], tile_rows))
    layout_rows = []
    for group, group_cells in enumerate(cells[span] for span in groups):
        n_parts = math.ceil(query_summary.counts[group_cells].sum() / tile_rows)
        n_slices = math.ceil(
            data_summary.counts[is_candidate[group_cells].any(axis=0)].sum() / tile_rows
        )
        layout_rows += [
            (cell, group, n_parts, n_slices) for cell in group_cells.tolist()
        ]
    layout = literal_table(
        data.sparkSession, layout_rows, "cell INT, group INT, parts INT, slices INT"
    )

    def find_groups_in_range(distances: np.ndarray) -> pa.ListArray:
        starts = [span.start for span in groups]
        row, group = np.nonzero(
            np.logical_or.reduceat(distances <= search_radii[cells], starts, axis=1)
        )
        return to_list_array(group.astype(np.int32), row, len(distances))

    target_groups = _map_pivot_distances(
        projection.data_points, pivots[cells], find_groups_in_range, "ARRAY<INT>"
    )
    replicas = data.withColumn("group", explode(target_groups))
    replicas = replicas.join(broadcast(layout.drop("cell").distinct()), "group")
    grouped_queries = queries.join(broadcast(layout), "cell")
    return _replicate_to_tiles(
        grouped_queries, one="part", every="slice"
    ), _replicate_to_tiles(replicas, one="slice", every="part")


def _replicate_to_tiles(df: DataFrame, one: str, every: str) -> DataFrame:
    """Hash-partition rows along the tile axis `one` and replicate them along the axis `every`."""
    bucket = pmod(xxhash64("id"), col(f"{one}s")).cast("int").alias(one)
    replica_index = explode(sequence(lit(0), col(f"{every}s") - 1)).alias(every)
    return df.select("id", "vector", "group", bucket, replica_index)


def _search_tile(
    k: int,
    exclude_own_id: bool,
    width: int,
    number: type,
    queries: pa.Table,
    data: pa.Table,
) -> pa.Table:
    # `argmax` returns the first maximum, so sorting breaks ties in favor of the smaller id.
    data = data.sort_by("id")
    query_matrix, data_matrix = (
        voronoi.to_dense_matrix(table["vector"], width).astype(number)
        for table in (queries, data)
    )
    self_indices = pc.index_in(queries["id"], data["id"]).fill_null(-1).to_numpy()
    top_indices, scores = np.zeros((2, len(queries), min(k, len(data))), np.int64)
    for row_slice in slice_by_budget(
        np.full(len(queries), len(data)), _SCORES_PER_BATCH
    ):
        products = (query_matrix[row_slice] @ data_matrix.T).astype(np.int64)
        row_indices = np.arange(len(products))
        if exclude_own_id:
            has_self_match = self_indices[row_slice] >= 0
            products[has_self_match, self_indices[row_slice][has_self_match]] = (
                _EXCLUDED
            )
        for rank in range(top_indices.shape[1]):
            top_indices[row_slice, rank] = max_indices = products.argmax(axis=1)
            scores[row_slice, rank] = products[row_indices, max_indices]
            products[row_indices, max_indices] = _EXCLUDED
    query_indices, rank = np.nonzero(scores != _EXCLUDED)
    ids = {
        "query_id": queries["id"].take(query_indices),
        "id": data["id"].take(top_indices[query_indices, rank]),
    }
    return pa.table(ids | {"score": scores[query_indices, rank]})
