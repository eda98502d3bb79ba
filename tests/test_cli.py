"""Tests for the command-line interface."""

import json
import uuid

import pytest
from tierline.cli import main
from tierline.cli.queries import QUERIES
from tierline.plans.maintenance import CompactedHistory, CurrentRanges, FrequencyTable


def test_list_command_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_database_table_requires_url(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "stream",
                "member-freq",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
                "--weights",
                "database:w",
            ]
        )
    assert "--weights needs a TABLE" in capsys.readouterr().err
