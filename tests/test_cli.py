"""The command-line entry point runs a job and prints or stores its result."""

import os

import pytest

from carelake.__main__ import available_jobs, main


def test_cli_prints_and_writes(spark, capsys, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert "top_diagnoses" in available_jobs()
    assert main(["count_visits", source]) == 0
    assert "total_consultations" in capsys.readouterr().out
    out = str(tmp_path / "result")
    assert main(["visits_by_year", source, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_a_salt_has_no_default(spark, capsys):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with pytest.raises(SystemExit):
        main(["salted_pseudonyms", source])
    assert "needs --salt" in capsys.readouterr().err
    assert main(["salted_pseudonyms", source, "--salt", "s", "--rows", "1"]) == 0
