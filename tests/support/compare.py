"""Helpers for comparing results regardless of row order and for reading job outputs."""

import csv
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from lumagrade.sources.tables import SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict keyed by ``key_columns``, asserting that the keys are unique."""
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: list[dict],
    rel_tol: float = 1e-9,
    abs_tol: float = 1e-12,
) -> None:
    """Assert that the rows match, ignoring order.

    Floats may differ within the relative or absolute tolerance. The other columns must identify each row.
    """

    def sort_key(row: dict) -> list[str]:
        return [
            repr(None if isinstance(value, float) else value)
            for _, value in sorted(row.items())
        ]

    def approx_if_float(value: object) -> object:
        return (
            pytest.approx(value, rel=rel_tol, abs=abs_tol)
            if isinstance(value, float)
            else value
        )

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    assert len(actual_rows) == len(expected)
    for row, expected_row in zip(actual_rows, sorted(expected, key=sort_key)):
        assert row == expected_row or row == {
            name: approx_if_float(value) for name, value in expected_row.items()
        }


def assert_plausible_count(count: int, trials: int, probability: float) -> None:
    """Assert that ``count`` is within five standard deviations of the binomial mean."""
    assert (
        abs(count - trials * probability)
        <= 5 * (trials * probability * (1 - probability)) ** 0.5
    )


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(sql, tables_dir)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert_same_rows(actual_table, expected_table.to_pylist())


def read_csv_lines(folder: str | Path, header: list[str]) -> list[list[str]]:
    """Read the data rows of a folder's CSV part files in order, asserting that each file starts with ``header``."""
    rows = []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            part_header, *part_rows = csv.reader(file)
        assert part_header == header
        rows += part_rows
    return rows


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, so tests can verify that a job changed nothing."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
