"""Mean and standard deviation per colour channel, computed from exact sums that can be aggregated in any order."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumagrade.operators.image_outputs import per_image_output
from lumagrade.runtime import collect_at_most
from lumagrade.settings import CHANNELS


def _sum_per_channel(values: np.ndarray) -> np.ndarray:
    sum_dtype = np.uint32 if len(values) < 1 << 16 else np.int64
    return values.sum(axis=0, dtype=sum_dtype).sum(axis=0, dtype=np.int64)


CHANNEL_SUMS = per_image_output(
    "n_pixels bigint, channel_sums array<bigint>, channel_squares array<bigint>",
    lambda image: image.shape[0] * image.shape[1],
    _sum_per_channel,
    lambda image: _sum_per_channel(np.square(image, dtype=np.uint16)),
)


class NormalisationStats(NamedTuple):
    """Per-channel mean and standard deviation for normalisation, on the 0..1 scale."""

    mean: list[float]
    std: list[float]


def channel_stats(sums_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the pixel mean and population standard deviation of RGB images, per group and ``channel``.

    Expects one row per image with the ``CHANNEL_SUMS`` columns. Also supports streaming DataFrames.
    """
    per_channel_df = sums_df.selectExpr(
        *group_cols,
        "n_pixels",
        f"inline(arrays_zip(array{CHANNELS}, channel_sums, channel_squares)) AS (channel, total, squares)",
    )
    totals_df = per_channel_df.groupBy(*group_cols, "channel").agg(
        expr("count(*) AS n_images"),
        expr("sum(n_pixels) AS n_pixels"),
        expr("sum(cast(total AS decimal(20, 0))) AS total"),
        expr("sum(cast(squares AS decimal(20, 0))) AS squares"),
    )
    # Centring on the integer part of the mean is exact, so a constant channel has a standard deviation of exactly 0.
    centred_df = totals_df.withColumn("centre", expr("total div n_pixels")).selectExpr(
        "*",
        "double(total - centre * n_pixels) / n_pixels AS offset",
        "double(squares - centre * (2 * total - centre * n_pixels)) / n_pixels AS square",
    )
    return centred_df.selectExpr(
        *group_cols,
        "channel",
        "n_images",
        "n_pixels",
        "centre + offset AS mean_255",
        "sqrt(greatest(0D, square - offset * offset)) AS std_255",
    ).selectExpr("*", "mean_255 / 255 AS mean_unit", "std_255 / 255 AS std_unit")


def collect_normalisation_stats(stats_df: DataFrame) -> NormalisationStats | None:
    """Collect the means and standard deviations of one ``compute_channel_stats`` group; None if it has no images."""
    rows = {
        row.channel: row
        for row in collect_at_most(
            stats_df, len(CHANNELS), "rows of channel statistics"
        )
    }
    if not rows:
        return None
    return NormalisationStats(
        [rows[name].mean_unit for name in CHANNELS],
        [rows[name].std_unit for name in CHANNELS],
    )
