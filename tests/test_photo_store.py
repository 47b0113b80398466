"""Test the bucketed image store and the ingestion of individual files into it."""

import re
from hashlib import sha256

import pytest
from lumagrade.plans import datasets, ingestion, layout
from tests.support.builders import write_table
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

LOOSE_FILES = {
    "a.png": b"1",
    "_b.png": b"2",
    ".c.png": b"1",
    "e.png": b"",
    "_x/.y/d %20é+.png": b"3",
    "n.txt": b"4",
}


def collect_file_bytes(files_df):
    return {
        path: row["file_bytes"]
        for path, row in collect_by_key(files_df, "file_path").items()
    }


def create_numbered_files_df(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "concat('in/', id, '.png') file_path", "binary(string(id)) file_bytes"
    )


def get_operators_above_store_scans(df, capsys):
    """Execute the query and return the physical plan operators from the root to each store scan."""
    df.collect()
    df.explain()
    ancestors, operator_paths = [], []
    for line in capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = [(level, text) for level, text in ancestors if level < depth] + [
            (depth, line)
        ]
        if "FileScan" in line and "lumagrade_store" in line:
            operator_paths.append(" ".join(text for _, text in ancestors))
    return operator_paths


def test_jobs_return_same_rows_from_store_and_table(spark, odd_tables, tmp_path):
    files_path, manifest_path = (
        f"{odd_tables}/{name}.parquet" for name in ("input_files", "train_manifest")
    )
    ingestion.pack_files(spark, files_path, store_path := f"{tmp_path}/store")
    tensors_df = datasets.manifest_tensors(spark, odd_tables, store=store_path)
    assert_same_rows(
        tensors_df, collect_rows(datasets.manifest_tensors(spark, odd_tables))
    )
    # Exclude the row with null bytes, which the store saves as an empty file.
    store_result_df, table_result_df = (
        layout.sort_images(
            spark, manifest_path, source, f"{tmp_path}/sorted", "train_images"
        ).filter("id_code != 'null'")
        for source in (store_path, files_path)
    )
    assert_same_rows(store_result_df, collect_rows(table_result_df))
