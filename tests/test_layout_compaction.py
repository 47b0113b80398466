"""Test small-file compaction for the per-class layout."""

import pytest

from lumagrade.plans.layout import compact_layout


def create_images_df(spark, start, stop, grade, n_partitions=1):
    columns = [
        "string(id) id_code",
        f"{grade} diagnosis",
        "string(id) file_path",
        "binary(string(id)) file_bytes",
    ]
    return spark.range(start, stop, numPartitions=n_partitions).selectExpr(*columns)


def test_compaction_raises_when_layout_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        compact_layout(spark, str(tmp_path))
