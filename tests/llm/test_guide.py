"""Check that the README lists every job and that its example and commands run."""

import re
import runpy
from importlib.resources import files

from lumagrade.llm import queries
from lumagrade.sources.outputs import read_published
from tests.llm.corpora import create_documents_df, make_edge_case_rows

GUIDE = files("lumagrade.llm").joinpath("README.md").read_text(encoding="utf-8")


def test_readme_lists_all_jobs():
    assert [name for name in queries.__all__ if f"`{name}`" not in GUIDE] == []


def test_readme_example_runs(spark):
    namespace = {"docs": create_documents_df(spark, make_edge_case_rows())}
    exec(re.search(r"```python\n(.*?)```", GUIDE, re.DOTALL)[1], namespace)
    assert max(len(row.ids) for row in namespace["sequences"].collect()) == 4 * 1024


def test_job_runs_from_cli(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        [
            "llm",
            "nearest_embeddings",
            small_tables,
            "--k",
            "2",
            "--report",
            str(tmp_path),
        ],
    )
    runpy.run_module("lumagrade.llm", run_name="__main__")
    assert {row.rank for row in read_published(spark, str(tmp_path)).collect()} == {
        1,
        2,
    }
