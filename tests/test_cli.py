from datetime import date

import pytest

from feedgauge import cli
from tests.support import make_feed_action, list_data_files


def parse_command(command):
    return vars(cli.build_parser().parse_args(command.split()))


def test_scheduled_job_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        parse_command("daily_slices_load --source logs")
    assert "--run-date" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_job_runs_and_saves_result(spark, logs, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    source = logs(feed_actions=[make_feed_action(1, "2026-06-02")])
    cli.main(
        [
            "weekly_audience_flow",
            "--source",
            source,
            "--today",
            "2026-06-03",
            "--save",
            out,
        ]
    )
    assert spark.read.parquet(out).select("week_label", "wau").collect() == [
        ("01.06.2026", 1)
    ]


def test_saves_result_as_sorted_csv(spark, logs, out, monkeypatch, caplog):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    source = logs(feed_actions=[make_feed_action(1, "2026-06-02")])
    save_args = f"--save {out} --format csv --order-by dimension"
    cli.main(
        f"daily_slices_load --source {source} --run-date 2026-06-03 {save_args}".split()
    )
    lines = [
        line for file in list_data_files(out) for line in file.read_text().splitlines()
    ]
    assert [line.split(",")[1] for line in lines] == [
        "dimension",
        "age",
        "gender",
        "os",
    ]
    assert (
        "wrote partitions of" in caplog.text
        and "finished daily_slices_load" in caplog.text
    )
