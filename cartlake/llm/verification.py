"""Verify Jaccard join candidates against their full n-gram sets without materializing pairs.

A node's `home` is the smallest node it shares a bucket with, so near-duplicates share a home. In
an oversized home, the nodes close to the centroid (the majority n-grams) are provably all pairwise
similar. They form a clique, whose edges are counted arithmetically in time linear in its size.

The clique and the remaining nodes of a home each form a group, which is split into cells of
bounded size. A tile is a pair of cells from groups that share a bucket, and its nodes are compared
by matrix multiplication. Each pair is thus compared at most once, however many buckets it shares.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartlake.llm.frames import materialize
from cartlake.llm.minhash import Shingles
from cartlake.llm.words import concat_utf8
from cartlake.operators.joins import join_dimension

CELL_BYTES = 2**20
_MAX_CELL_NODES = 512


@dataclass(frozen=True)
class Verifier:
    """Verifies candidates given a Jaccard threshold, n-gram width in words, and bytes per cell."""

    threshold: float
    width: int
    cell_bytes: int = CELL_BYTES

    def links(self, candidates: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return rows of `node`, `links` and `parent`, a connected node with `parent <= node`.

        `candidates` has one row per `node` and shared `bucket`. `nodes` has each node's `home`,
        `text`, `size` and number of `copies`. A node's `links` sum to the total copies of its
        neighbours, and its parent pointers connect it to all of them.
        """
        flagged = nodes.drop("text").join(self._clique_members(nodes), "node", "left")
        grouped = flagged.withColumn("group", xxhash64("home", "in_clique"))
        node_cells = materialize(self._with_cells(grouped, "group"))
        probes = _visits(candidates, node_cells).join(
            nodes.select("node", "text"), "node"
        )
        return materialize(
            self._compare_in_tiles(probes).unionByName(_clique_links(node_cells))
        )

    def _with_cells(self, nodes: DataFrame, key: str) -> DataFrame:
        """Hash-partition the nodes of each `key` into `n_cells` cells and add the `cell` id."""
        total_bytes = F.sum(greatest("size", lit(self.cell_bytes // _MAX_CELL_NODES)))
        cell_counts = nodes.groupBy(key).agg(
            ceil(total_bytes / self.cell_bytes).alias("n_cells")
        )
        cell_id = pmod(xxhash64("digest"), col("n_cells"))
        return join_dimension(nodes, cell_counts, key).withColumn("cell", cell_id)

    def _clique_members(self, nodes: DataFrame) -> DataFrame:
        """Return `node` and `in_clique` for the nodes near the centroid of an oversized home."""
        threshold, width = self.threshold, self.width

        def compute_centroid(cell: pa.Table) -> pa.Table:
            centroid = Shingles.of(cell["text"], width).majority().tobytes()
            return cell.select(["home", "n_cells"])[:1].append_column(
                "centre", [[centroid]]
            )

        def filter_near_centroid(cell: pa.Table, centroids: pa.Table) -> pa.Table:
            centroid = np.frombuffer(concat_utf8(centroids["centre"])[0], np.uint64)
            is_close = Shingles.of(cell["text"], width).form_clique(centroid, threshold)
            return cell.select(["node"]).filter(is_close)

        oversized = self._with_cells(nodes, "home").filter("n_cells > 1")
        first_cells = oversized.filter("cell = 0").groupBy("home")
        schema = "home BIGINT, n_cells BIGINT, centre BINARY"
        centroids = materialize(first_cells.applyInArrow(compute_centroid, schema))
        per_cell = centroids.select(
            "home", _explode_cell_ids("n_cells").alias("cell"), "centre"
        )
        cogrouped = oversized.groupBy("home", "cell").cogroup(
            per_cell.groupBy("home", "cell")
        )
        members = cogrouped.applyInArrow(
            filter_near_centroid, nodes.select("node").schema
        )
        return members.withColumn("in_clique", lit(True))

    def _compare_in_tiles(self, probes: DataFrame) -> DataFrame:
        threshold, width = self.threshold, self.width

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            cell_keys = tile["own"].to_numpy()
            left, right = (
                np.flatnonzero(cell_keys == tile[side][0].as_py())
                for side in ("low", "high")
            )
            intersection, union = Shingles.of(tile["text"], width).overlaps(left, right)
            adjacency = np.zeros((len(tile), len(tile)), bool)
            adjacency[np.ix_(left, right)] = intersection / union >= threshold
            adjacency |= adjacency.T
            np.fill_diagonal(adjacency, False)
            nodes = tile["node"]
            links = adjacency @ tile["copies"].to_numpy()
            parents = nodes.take(_label_components(adjacency))
            return pa.table({"node": nodes, "parent": parents, "links": links}).filter(
                links > 0
            )

        own_key = xxhash64("group", "cell")
        other_key = xxhash64("other_group", "other_cell")
        tiles = probes.withColumn(
            "other_cell", _explode_cell_ids("other_cells")
        ).select(
            "node",
            "text",
            "copies",
            own_key.alias("own"),
            least(own_key, other_key).alias("low"),
            greatest(own_key, other_key).alias("high"),
        )
        id_type = probes.schema["node"].dataType.simpleString()
        schema = f"node {id_type}, parent {id_type}, links BIGINT"
        return tiles.groupBy("low", "high").applyInArrow(compare_tile, schema)


def _explode_cell_ids(n_cells_col: str) -> Column:
    return explode(sequence(lit(0), col(n_cells_col) - 1))


def _visits(candidates: DataFrame, node_cells: DataFrame) -> DataFrame:
    """Pair each node with every group it shares a bucket with, excluding its own clique."""
    node_groups = node_cells.selectExpr(
        "node", "group AS other_group", "n_cells AS other_cells"
    )
    bucket_groups = candidates.join(node_groups, "node").drop("node").distinct()
    probes = (
        join_dimension(candidates, bucket_groups, "bucket").drop("bucket").distinct()
    )
    return node_cells.join(probes, "node").filter(
        "in_clique IS NULL OR other_group != group"
    )


def _clique_links(node_cells: DataFrame) -> DataFrame:
    members = node_cells.filter("in_clique")
    cliques = members.groupBy("group").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("all_copies")
    )
    joined = join_dimension(members, cliques, "group")
    return joined.selectExpr("node", "parent", "all_copies - copies AS links")


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
