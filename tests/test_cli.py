from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from shelfcast.cli import build_parser, main
from shelfcast.plans.catalog import JOBS
from shelfcast.sources.schemas import ORDERS
from tests.building import write_table


def test_cli_options_match_job_parameters():
    argv = "run action_plan_generation --source in --as-of 2025-03-01 --open-model json:loads".split()
    options = build_parser().parse_args(argv)
    assert (options.as_of, options.open_model) == (date(2025, 3, 1), json.loads)
    assert "output" not in options


def test_date_dependent_job_requires_as_of_option(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args("run nightly_run --source in --output out".split())
    assert "required: --as-of" in capsys.readouterr().err


def test_every_job_is_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"| `{name}` |" not in readme
    ] == []


def test_save_option_writes_result_to_parquet(spark, awkward_source, tmp_path):
    main(
        [
            "run",
            "latest_fact_rows",
            "--source",
            awkward_source,
            "--n-rows",
            "2",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 8
