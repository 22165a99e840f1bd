"""End-to-end CLI tests, from importing spreadsheet exports to running jobs."""

import csv
from datetime import date
from pathlib import Path

import pytest

from taktline.cli import main
from taktline.plans.catalog import JOBS
from taktline.sources.tabs import TABS
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    collect_rows,
    write_input_tables,
)
from tests.tiny_plant import TABLES


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_every_job_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"`{name}`" not in docs_text] == []


def test_job_runs_on_imported_csv_exports(spark, tiny_plant, tmp_path):
    for name, tab in TABS.items():
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            padding = [""] * len(tab.fields)
            records = ([*row, *padding[len(row) :]] for row in TABLES[name])
            csv.writer(file).writerows(
                [[field.header for field in tab.fields], *records]
            )
    main(["import", str(tmp_path), f"{tmp_path}/in", "--loaded-at", "2024-01-30T17:00"])
    options = ["--run-at", "2024-01-30T17:00-03:00", "--save", f"{tmp_path}/out"]
    main(["run", "weekly_oee_summary", f"{tmp_path}/in", *options])
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/out"), "weekly_oee_summary", tiny_plant
    )


def test_run_at_defaults_to_current_time(spark, tiny_plant, tmp_path):
    main(["run", "weekly_oee_summary_compat", tiny_plant, "--save", f"{tmp_path}/out"])
    days = collect_rows(spark.read.parquet(f"{tmp_path}/out"), "day")
    assert days and all(abs((date.today() - day).days) < 10 for (day,) in days)


def test_loads_config_from_file(spark, tiny_plant, tmp_path, capsys):
    (tmp_path / "plant.toml").write_text(
        'max_stop_s = 500\ndate_forms = ["d/M/yyyy"]\n'
    )
    main(
        [
            "run",
            "aggregate_downtime",
            tiny_plant,
            "--config",
            str(tmp_path / "plant.toml"),
        ]
    )
    output = capsys.readouterr().out
    assert "Molde" in output and "Ajuste" not in output


def test_rejects_unknown_config_key(tiny_plant, tmp_path, capsys):
    (tmp_path / "plant.toml").write_text("shift_hours = 8\n")
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "aggregate_downtime",
                tiny_plant,
                "--config",
                str(tmp_path / "plant.toml"),
            ]
        )
    assert "shift_hours" in capsys.readouterr().err


def test_missing_table_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match=r"stops\.parquet"):
        main(["run", "aggregate_downtime", str(tmp_path)])


def test_missing_column_exits_with_error_message(spark, tmp_path):
    folder = write_input_tables(
        tmp_path, stops=make_arrow_table("stops", []).drop_columns("stop_s")
    )
    with pytest.raises(SystemExit, match="stop_s"):
        main(["run", "aggregate_downtime", folder])
