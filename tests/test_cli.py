"""Tests for the command-line interface."""

import pytest

from emberlog import cli
from emberlog.jobs.catalog import get_all_jobs, load_sql_definitions
from tests.support.tables import make_telemetry_log, collect_tuples, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_and_describes_all_jobs(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    for name in get_all_jobs():
        cli.main(["describe", name])
    assert "--set grace_minutes=...  (default: 1439)" in capsys.readouterr().out
    assert load_sql_definitions().keys() <= get_all_jobs().keys()


def test_run_applies_settings_and_resumes_from_checkpoint(spark, tmp_path, caplog):
    command = f"run high_temperature --input {tmp_path} --output {tmp_path}/out --set limit=20".split()
    records = make_telemetry_log(("1", 0, 19), ("1", 1, 20), ("1", 2, 21))
    write_tables(tmp_path, telemetry_log=records[:2])
    cli.main(command)
    write_tables(tmp_path, telemetry_log=records[2:])
    cli.main([*command, "--result", f"{tmp_path}/result"])

    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result"), "temperature") == [
        (20,),
        (21,),
    ]
    assert "high_temperature, batch 0: 2 records in, 1 out" in caplog.messages


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [([], "needs --output"), (["--output", "x", "--set", "limt=1"], "has no setting")],
)
def test_rejects_invalid_arguments_before_running_job(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", "high_temperature", "--input", "x", *arguments])
    assert complaint in capsys.readouterr().err
