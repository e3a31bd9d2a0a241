"""Exact k-nearest-neighbour search for low-dimensional points.

The space is partitioned, one axis at a time, into cells with roughly equal point counts. A point's neighbours
within its own cell give an upper bound on its search radius, and only cells within that radius are searched.
Split boundaries are stored in DataFrames, so nothing that grows with the data is collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from courtside.operators.joins import broadcast_if_small
from courtside.operators.ranking import top_k_per_group
from courtside.session import materialize, materialize_with_metrics

# Maximum offset applied during cell assignment, so points with equal coordinates can be split across cells.
_JITTER = 1e-9

# ID of the cell that contains all points before the first split.
_ROOT_CELL_ID = 0


def nearest_neighbours(
    points: DataFrame, key: str, axes: list[str], k: int, cell_points: int = 1000
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours: ``key``, ``position``, ``neighbour`` and Euclidean ``distance``.

    ``key`` must be a unique bigint column; ties in distance go to the smaller key. Axes should have unit scale.
    """
    # Among points with identical coordinates, only the first k + 1 can be a neighbour of any point.
    candidates = top_k_per_group(
        points.select(F.col(key).alias("id"), *axes), axes, ["id"], k + 1, "copy"
    )
    candidates, metrics = materialize_with_metrics(
        candidates.withColumn("cell", F.lit(_ROOT_CELL_ID).cast("bigint")),
        rows=F.count("*"),
    )
    num_cells = max(1, math.ceil(metrics["rows"] / cell_points))
    indexed, splits = _partition_into_cells(candidates, axes, num_cells)

    find_radius, search_radius = _make_cell_search_functions(axes, k + 1)
    axes_ddl = ", ".join(f"{axis} double" for axis in axes)
    probes = _group_by_cell(indexed, num_cells).applyInArrow(
        find_radius, f"{axes_ddl}, radius double, cell bigint"
    )
    cogrouped = _group_by_cell(
        _route_probes_to_cells(probes, axes, splits), num_cells
    ).cogroup(_group_by_cell(indexed, num_cells))
    nearest = (
        cogrouped.applyInArrow(
            search_radius, f"{axes_ddl}, distance double, neighbour bigint"
        )
        .groupBy(*axes)
        .agg(
            F.slice(
                F.sort_array(F.collect_list(F.struct("distance", "neighbour"))),
                1,
                k + 1,
            ).alias("nearest")
        )
    )

    neighbours = F.slice(
        F.filter("nearest", lambda match: match.neighbour != F.col(key)), 1, k
    )
    exploded = points.join(broadcast_if_small(nearest), axes).select(
        key, F.posexplode(neighbours)
    )
    return exploded.select(
        key, (F.col("pos") + 1).alias("position"), "col.neighbour", "col.distance"
    )


def _group_by_cell(df: DataFrame, num_cells: int) -> GroupedData:
    # The searches are compute-heavy for their input size, so fix the partition count to prevent coalescing.
    num_partitions = min(
        num_cells, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # toDF assigns new expression IDs, avoiding ambiguous column references between the two sides of a cogroup.
    return df.toDF(*df.columns).repartition(num_partitions, "cell").groupBy("cell")


def _subcell_id(bucket: Column) -> Column:
    return F.col("cell") * (F.size("cuts") + 1) + bucket


def _bucket_index(coord: Column) -> Column:
    return F.size(F.filter("cuts", lambda boundary: boundary < coord))


def _partition_into_cells(
    points: DataFrame, axes: list[str], num_cells: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign points to about ``num_cells`` cells. Also return a DataFrame of per-cell ``cuts`` for each split axis."""
    depth = min(len(axes), math.ceil(math.log(num_cells, 3)))
    splits = []
    for axis in axes[:depth]:
        num_buckets = math.ceil(num_cells ** (1 / depth))
        coord = F.col(axis) + F.hash("id", F.lit(axis)) * (_JITTER / 2**31)
        quantiles = F.percentile_approx(
            coord, [i / num_buckets for i in range(1, num_buckets)], 100 * num_buckets
        )
        splits.append(
            broadcast_if_small(points.groupBy("cell").agg(quantiles.alias("cuts")))
        )
        points = materialize(
            points.join(splits[-1], "cell")
            .withColumn("cell", _subcell_id(_bucket_index(coord)))
            .drop("cuts")
        )
    return points, splits


def _route_probes_to_cells(
    probes: DataFrame, axes: list[str], splits: list[DataFrame]
) -> DataFrame:
    """Replicate each probe to every ``cell`` within its search ``radius``."""
    routed = probes.withColumn("gap", F.lit(0.0))
    for axis, axis_splits in zip(axes, splits):
        bucket, coord = F.col("slab"), F.col(axis)
        axis_distance = (
            F.greatest(F.get("cuts", bucket - 1) - coord, coord - F.get("cuts", bucket))
            - 2 * _JITTER
        )
        routed = (
            routed.join(axis_splits, "cell")
            .withColumn("slab", F.explode(F.sequence(F.lit(0), F.size("cuts"))))
            .withColumns(
                {
                    "cell": _subcell_id(bucket),
                    "gap": F.hypot("gap", F.greatest(axis_distance, F.lit(0.0))),
                }
            )
            .filter(F.col("gap") <= F.col("radius"))
            .drop("cuts", "slab")
        )
    return routed.drop("gap")


def _make_cell_search_functions(axes: list[str], k: int):
    """Build the two per-cell search functions as closures, so executors needn't import this package."""

    def iter_distances(probes: pa.Table, candidates: pa.Table):
        """Yield each probe batch with its distance matrix and each probe's ``k``-th smallest distance."""
        columns = [candidates[axis].to_numpy() for axis in axes]
        for batch in probes.combine_chunks().to_batches(
            max_chunksize=max(1, 2**16 // len(candidates))
        ):
            sq_distances = sum(
                (batch[axis].to_numpy()[:, None] - column) ** 2
                for axis, column in zip(axes, columns)
            )
            distances = np.sqrt(sq_distances)
            if len(candidates) < k:
                yield batch, distances, np.full(len(batch), np.inf)
            else:
                yield batch, distances, np.partition(distances, k - 1, axis=1)[:, k - 1]

    def find_radius(candidates: pa.Table) -> pa.Table:
        probes = candidates.filter(candidates["copy"].to_numpy() == 1).select(axes)
        radii = [radius for _, _, radius in iter_distances(probes, candidates)]
        with_radius = probes.append_column(
            "radius", pa.chunked_array(radii, pa.float64())
        )
        return with_radius.append_column("cell", pa.repeat(_ROOT_CELL_ID, len(probes)))

    def search_radius(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        schema = pa.schema(
            [
                *((axis, pa.float64()) for axis in [*axes, "distance"]),
                ("neighbour", pa.int64()),
            ]
        )
        ids = candidates["id"].to_numpy()
        result_batches = []
        for batch, distances, local_radius in (
            iter_distances(probes, candidates) if len(candidates) else ()
        ):
            row_idx, col_idx = np.nonzero(
                distances
                <= np.minimum(local_radius, batch["radius"].to_numpy())[:, None]
            )
            columns = [
                *batch.select(axes).take(row_idx).columns,
                distances[row_idx, col_idx],
                ids[col_idx],
            ]
            result_batches.append(pa.record_batch(columns, schema=schema))
        return pa.Table.from_batches(result_batches, schema)

    return find_radius, search_radius
