import json
import re
from pathlib import Path

import pytest

from shopmart import cli
from tests.support import assert_matches_sql_definition


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_result_can_be_saved(spark, messy, tmp_path):
    assert cli.main(["kpi_ltv", messy, "--save", f"{tmp_path}/ltv"]) == 0
    assert_matches_sql_definition(
        spark.read.parquet(f"{tmp_path}/ltv"), messy, "kpi_ltv"
    )


def test_options_are_parsed_by_their_type(spark, messy, tmp_path, capsys):
    cli.main(
        [
            "inventory_as_of",
            messy,
            "--as-of",
            "1999-01-01",
            "--save",
            f"{tmp_path}/stock",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/stock").isEmpty()
    request = json.dumps({"measures": ["orders"], "dimensions": ["status"]})
    cli.main(["bi_adhoc_query", messy, "--request", request])
    assert "Cancelled" in capsys.readouterr().out


def test_failed_data_tests_set_the_exit_code(messy, capsys):
    assert cli.main(["warehouse_test_run", messy, "--strict"]) == 1
    assert "data tests failed" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(
        cli.get_all_jobs()
    )
