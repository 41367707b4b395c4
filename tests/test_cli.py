"""End-to-end tests for the command-line interface."""

import pytest

from ledgerlake.cli import main
from tests.support import rows

AMOUNTS = {
    **{"1": 10, "1.01": 10, "1.01.01": 10, "2": 10, "2.01": 10},
    **{"3.01": 9, "3.01.01": 9, "3.02": -5, "3.03": 4, "4.01": 1, "5.01": 1, "7.01": 1},
    **{"6.01": 5, "6.02": -2, "6.03": -1, "6.05": 20, "6.05.02": 10},
}


def test_missing_input_logs_message_and_returns_nonzero_exit_code(lake, caplog):
    assert main(["curate", "--lake", lake.root, "--step", "dre"]) == 1
    assert "step 'empresas' first" in caplog.text


def test_rejects_unknown_dataset():
    with pytest.raises(SystemExit):
        main(["ingest", "--lake", "lake", "--landing", "landing", "--dataset", "xyz"])
