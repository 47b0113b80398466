"""Test that the README lists every job."""

import re
from pathlib import Path

from lumagrade.cli import discover_jobs

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [
        name
        for name in discover_jobs()
        if f"`{name}`" not in README and f"lumagrade {name}" not in README
    ] == []
