"""End-to-end tests on a stored warehouse: the daily run, the backfill and the CLI."""

from datetime import date

import pytest
from tillhouse.cli import JOBS, main
from tillhouse.plans import refresh

FIRST = date(2025, 1, 1)
SECOND = date(2025, 2, 2)
THIRD = date(2025, 2, 3)


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
