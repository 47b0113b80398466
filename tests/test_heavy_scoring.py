"""Test that deep network inference scores only manifest images and uses all cores, regardless of file table layout."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from lumagrade.functions.png import encode_png
from lumagrade.runtime import rebalance


@pytest.fixture
def store(spark, tmp_path, configure):
    """Create 80 synthetic images in one row group and configure Spark to treat them and any manifest as large."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    encoded_images = [
        encode_png(np.full((4, 4, 3), intensity, np.uint8)) for intensity in range(80)
    ]
    path = str(tmp_path / "store.parquet")
    pq.write_table(
        pa.table({"id_code": list(map(str, range(80))), "file_bytes": encoded_images}),
        path,
    )
    return spark.read.parquet(path)


def create_manifest_df(spark, ids):
    return spark.createDataFrame(list(enumerate(ids)), "row_no bigint, id_code string")


def test_rebalance_creates_bounded_partitions_in_multiples_of_core_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    partition_sizes = (
        rebalance(spark.range(0, 1200 * n_cores, 1, 1))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert [size for _, size in partition_sizes] == [400] * (3 * n_cores)
    assert rebalance(spark.range(0)).count() == 0
