"""Correlation matrices of the series within each group, computed in tiles."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from candlelake.operators.joins import salted_join, with_shards
from candlelake.session import materialize, ship_package

CELL_COLUMNS = {
    "group": "STRING",
    "id_a": "STRING",
    "id_b": "STRING",
    "shared": "BIGINT",
    "correlation": "DOUBLE",
}


def correlate_within_groups(
    members_df: DataFrame, series_df: DataFrame, min_overlap: int, block_size: int = 64
) -> DataFrame:
    """Compute pairwise Pearson correlations of ``(group, id)`` members over the ``steps`` where both have ``values``.

    Each group's matrix is split into tiles of about ``block_size`` by ``block_size`` members, one per UDF call. Series
    are shuffled once per tile instead of once per pair, and large groups are spread across many tasks. The
    correlation is null if either series is constant over the overlapping steps.
    """
    ship_package(members_df.sparkSession)
    blocks_df = with_shards(
        members_df.select("group", "id").distinct(), ["group"], col("id"), block_size
    )
    blocks_df = materialize(
        blocks_df.withColumnsRenamed({"shard": "block", "shards": "blocks"})
    )
    tiles = (
        salted_join(series_df, blocks_df, "id", col("group"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(
            "group",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
    )
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in CELL_COLUMNS.items()
    )
    return tiles.applyInPandas(
        lambda key, tile: _correlate_tile(*key, tile, min_overlap), schema
    )


def _correlate_tile(
    group: str, low_block: int, high_block: int, tile: pd.DataFrame, min_overlap: int
) -> pd.DataFrame:
    tile = tile.sort_values("id")
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    steps, col_indices = np.unique(
        np.concatenate(tile["steps"].to_list()), return_inverse=True
    )
    matrix = np.full((len(tile), len(steps)), np.nan)
    matrix[np.repeat(np.arange(len(tile)), tile["steps"].map(len)), col_indices] = (
        np.concatenate(tile["values"].to_list())
    )

    cells = []
    for row, block in enumerate(blocks):
        other_rows = (
            row
            + 1
            + np.flatnonzero(blocks[row + 1 :] == low_block + high_block - block)
        )
        overlap_counts, correlations = _pearson(matrix[row], matrix[other_rows])
        cells += [
            (group, ids[row], *cell)
            for cell in zip(ids[other_rows], overlap_counts, correlations)
            if cell[1] >= min_overlap
        ]
    return pd.DataFrame(cells, columns=list(CELL_COLUMNS))


def _pearson(
    series: np.ndarray, other_series: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and correlation of ``series`` with each other series. NaN marks a missing value."""
    overlap_mask = ~np.isnan(series) & ~np.isnan(other_series)
    overlap_counts = overlap_mask.sum(axis=1)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Shift by the first overlapping value so a constant series is exactly zero despite rounding error in its mean.
        shifted = np.where(
            overlap_mask,
            values
            - np.take_along_axis(
                values, overlap_mask.argmax(axis=1, keepdims=True), axis=1
            ),
            0,
        )
        return np.where(
            overlap_mask,
            shifted - shifted.sum(axis=1, keepdims=True) / overlap_counts[:, None],
            0,
        )

    with np.errstate(all="ignore"):
        x = subtract_mean(np.broadcast_to(series, other_series.shape))
        y = subtract_mean(other_series)
        return overlap_counts, (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
