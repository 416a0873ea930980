"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from reelstream import cli
from reelstream.commands import COMMANDS
from reelstream.operators.series import Grid
from reelstream.plans.monitoring.alerts import AlertThresholds
from reelstream.streaming.stream import StreamOptions, Until
from tests.comparing import data_folder


def parse_command_line(line):
    parsed_args = vars(cli.build_parser().parse_args(line.split()))
    return cli.build_command_kwargs(COMMANDS[parsed_args["command"]], parsed_args)


def test_options_are_merged_with_job_defaults():
    flags = "--until caught-up --cpu-pct 70 --step 1m"
    kwargs = parse_command_line(f"stream_alerts --source a --output b {flags}")
    assert kwargs["options"] == StreamOptions(until=Until.CAUGHT_UP)
    assert kwargs["limits"] == AlertThresholds(cpu_pct=70)
    assert kwargs["grid"] == Grid(step=timedelta(minutes=1))
    grid = parse_command_line("stream_io_rates --source a --output b --block 1h")[
        "grid"
    ]
    assert (grid.step, grid.block) == (timedelta(seconds=10), timedelta(hours=1))


@pytest.mark.parametrize(
    "line", ["movie_preview", "window_stats --tables a --over soon", "other"]
)
def test_exits_on_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse_command_line(line)


def test_result_is_printed_or_saved_as_parquet(spark, monkeypatch, tmp_path, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    argv = ["top_grossing_movies", "--tables", data_folder("sf0.001"), "--top", "3"]
    cli.main(argv)
    assert "profit" in capsys.readouterr().out
    cli.main([*argv, "--save", f"{tmp_path}/top"])
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3
