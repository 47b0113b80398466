import pytest

from lumagrade.cli import build_parser, discover_jobs, main
from lumagrade.sources.outputs import read_published


def test_job_runs_with_options_and_publishes_report(
    spark, odd_tables, tmp_path, capsys
):
    main(["stratified_folds", odd_tables, "--n-folds", "3", "--report", str(tmp_path)])
    assert "|row_no|label|fold|" in capsys.readouterr().out
    assert {row.fold for row in read_published(spark, str(tmp_path)).collect()} == {
        1,
        2,
        3,
    }


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert (
            exc_info.value.code == 0 and f"lumagrade {name}" in capsys.readouterr().out
        )
