"""The command line runs a job by name and writes its table."""

from __future__ import annotations

import os

import pytest

from patrolscope.__main__ import main
from patrolscope.sources.sinks import read_table


def test_cli_runs_a_job(spark, data_root, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "cli")
    main(["street_day_parts", "--source", os.path.join(data_root, "sf0.001"), "--output", out, "--show", "5"])
    assert "day_part" in capsys.readouterr().out
    assert read_table(spark, os.path.join(out, "street_day_parts")).count() == 4


def test_cli_rejects_unknown_jobs(spark, data_root):
    with pytest.raises(SystemExit):
        main(["no_such_job", "--source", os.path.join(data_root, "sf0.001")])
