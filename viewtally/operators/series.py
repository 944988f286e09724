"""Build hourly time series per page and correlate them in tiles of bounded size.

Each task correlates one tile of *probes* (query pages) with one tile of *members* (candidates) by
matrix multiplication and returns a few rows per page. The pairs are never materialized as rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewtally.functions import clock
from viewtally.operators.joins import join_lookup
from viewtally.operators.views import preaggregate_views_by, sum_views, sum_views_by
from viewtally.schemas import PAGE_KEY
from viewtally.storage.scratch import materialize

_TILE_CELLS = 8_000_000
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class Timeline:
    """The ledger's sorted epoch hours, used as the time axis of all series."""

    hours: np.ndarray

    @classmethod
    def of(cls, ledger: DataFrame) -> Timeline:
        return cls(
            np.sort(ledger.select(clock.epoch_hour()).toArrow().column(0).to_numpy())
        )

    def tile_size(self, requested_size: int) -> int:
        """Return the pages per tile: ``requested_size``, capped for long timelines."""
        return max(1, min(requested_size, _TILE_CELLS // max(1, len(self.hours))))

    def series(self, df: DataFrame, min_views: int) -> DataFrame:
        """Return ``views`` and packed ``points`` per page, skipping constant or low-view series."""

        @arrow_udf("BINARY")
        def pack_series(hours: pa.Array, views: pa.Array) -> pa.Array:
            return pa.array(map(self._pack, hours, views), pa.binary())

        has_variance = (count("*") < len(self.hours)) | (
            F.min("views") < F.max("views")
        )
        points = collect_list(struct("epoch_hour", "views"))
        partial_sums = preaggregate_views_by(
            df, *PAGE_KEY, clock.epoch_hour().alias("epoch_hour")
        )
        return (
            sum_views_by(partial_sums.repartition(*PAGE_KEY), *PAGE_KEY, "epoch_hour")
            .groupBy(*PAGE_KEY)
            .agg(sum_views(), points.alias("points"), has_variance.alias("varies"))
            .filter(col("varies") & (col("views") >= min_views))
            .select(
                *PAGE_KEY,
                "views",
                pack_series("points.epoch_hour", "points.views").alias("points"),
            )
        )

    def _pack(self, hours: pa.ListScalar, views: pa.ListScalar) -> bytes:
        """Encode hourly views as a compressed dense array of the smallest integer type that fits."""
        counts = views.values.to_numpy()
        dense = np.zeros(len(self.hours), np.min_scalar_type(counts.max()))
        dense[self.hours.searchsorted(hours.values.to_numpy())] = counts
        return zlib.compress(dense, 1)

    def unit_vectors(self, points: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode, centre and scale series so that their dot products are Pearson correlations."""
        dense = np.zeros((len(points), len(self.hours)))
        for row, raw in enumerate(map(zlib.decompress, points.to_pylist())):
            dense[row] = np.frombuffer(raw, f"u{len(raw) // len(self.hours)}")
        dense -= dense.mean(axis=1, keepdims=True)
        return dense / np.linalg.norm(dense, axis=1, keepdims=True)

    def correlations(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (probe indices, member indices, correlation matrix) for each block of probes.

        Self-correlations are set to negative infinity so that a page never matches itself.
        """
        vectors = self.unit_vectors(tile["points"])
        is_probe = tile["is_probe"].to_numpy()
        is_member = tile["is_member"].to_numpy()
        probes = np.flatnonzero(is_probe)
        members = np.flatnonzero(is_member)
        if not len(members):
            return
        member_vectors = vectors[members].T
        for start in range(0, len(probes), _BLOCK_ROWS):
            block = probes[start : start + _BLOCK_ROWS]
            correlations = vectors[block] @ member_vectors
            self_matches = np.flatnonzero(is_member[block])
            correlations[
                self_matches, np.searchsorted(members, block[self_matches])
            ] = -np.inf
            yield block, members, correlations


def group_within_tiles(pages: DataFrame, group_col: str, tile_size: int) -> GroupedData:
    """Split each group into tiles so that pages are compared only within their own tile."""
    flagged = pages.withColumns({"is_probe": lit(True), "is_member": lit(True)})
    with_counts = _with_tile_counts(flagged, group_col, tile_size)
    return with_counts.withColumn("tile", _tile_id("member_tiles")).groupBy(
        group_col, "tile"
    )


def group_across_tiles(pages: DataFrame, group_col: str, tile_size: int) -> GroupedData:
    """Tile pages so that each ``is_probe`` page is paired exactly once with every page in its group.

    A group's tasks form a grid of probe tiles by member tiles. Each page is replicated as a member
    along its member tile's column and, if flagged, as a probe along its probe tile's row.
    """
    row = _tile_id("probe_tiles")
    column = _tile_id("member_tiles")
    step, is_probe = col("step"), col("is_probe")
    # Non-negative steps index the column's cells; negative steps index the row's other cells.
    first_step = when(is_probe, 1 - col("member_tiles")).otherwise(0)
    cell_cols = {
        "row": when(step >= 0, step).otherwise(row),
        "column": pmod(column + least(step, lit(0)), "member_tiles"),
        "is_probe": is_probe & ((step < 0) | (step == row)),
        "is_member": step >= 0,
    }
    return (
        _with_tile_counts(pages, group_col, tile_size)
        .filter(col("probe_tiles") > 0)
        .withColumn("step", explode(sequence(first_step, col("probe_tiles") - 1)))
        .withColumns(cell_cols)
        .groupBy(group_col, "row", "column")
    )


def _with_tile_counts(pages: DataFrame, group_col: str, tile_size: int) -> DataFrame:
    counts = pages.groupBy(group_col).agg(
        ceil(count_if("is_probe") / tile_size).alias("probe_tiles"),
        ceil(count("*") / tile_size).alias("member_tiles"),
    )
    return join_lookup(pages, materialize(counts), [group_col], "inner")


def _tile_id(tile_count_col: str) -> Column:
    return pmod(xxhash64(*PAGE_KEY), tile_count_col)
