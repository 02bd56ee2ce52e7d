"""Tests for the command-line interface."""

import pytest

from statlens.cli import discover_jobs, main
from statlens.sources.outputs import Outputs


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_result_and_reports(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "clean_raw_cars",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--set",
            "last_year=2005",
        ]
    )
    output_store = Outputs(spark, str(tmp_path))
    assert (
        output_store.read_table("result").selectExpr("max(reg_year)").first()[0] == 2005
    )
    assert output_store.read_table("implausible_years").count() > 0


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["pivot_mean", "--set", "colour=red"]]
)
def test_invalid_arguments_are_reported_before_spark_starts(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "anywhere"])
    assert arguments[0] in capsys.readouterr().err
