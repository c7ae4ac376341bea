import inspect
from dataclasses import replace

import pytest

from termwise import cli
from termwise.models.settings import FULL, MEMBER_A, MEMBER_C
from termwise.models.training import RunOptions
from termwise.operators.splits import Calendar
from termwise.streaming.arrivals import Inbox


def parse_job_arguments(command_line):
    return cli.build_job_kwargs(cli.build_parser().parse_args(command_line.split()))


def test_jobs_use_their_defaults_when_options_are_omitted():
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        parameters = inspect.signature(job).parameters
        required = [
            p for p in parameters if parameters[p].default is inspect.Parameter.empty
        ]
        argv = [name, *(f"--{option.replace('_', '-')}=7" for option in required[1:])]
        for parameter, value in cli.build_job_kwargs(parser.parse_args(argv)).items():
            provided = {"inbox": Inbox("7"), "term": 7}.get(parameter, "7")
            expected = (
                provided if parameter in required else parameters[parameter].default
            )
            assert value == expected, f"{name}: {parameter}"
        assert name in parser.format_help()


def test_parses_forecast_credits_options():
    job_kwargs = parse_job_arguments(
        "forecast_credits --data-dir in --output-dir out --members a c=2 --tune --no-save "
        "--budget full --n-trials 100 --last-train-term 20222 --valid-term 20231"
    )
    members = [MEMBER_A, replace(MEMBER_C, weight=2)]
    budget = replace(FULL, n_trials=100)
    assert job_kwargs == {
        "data_dir": "in",
        "output_dir": "out",
        "options": RunOptions(members, tune=True, save_model=False, budget=budget),
        "calendar": Calendar(20222, 20231),
    }


def test_rejects_unknown_ensemble_member(capsys):
    with pytest.raises(SystemExit):
        parse_job_arguments("tuning_trials --data-dir in --member z")
    assert "'z' is not one of a, b, c" in capsys.readouterr().err


def test_prints_or_saves_job_result(spark, small_dir, tmp_path, capsys):
    cli.main(["risk_distribution", "--data-dir", small_dir])
    assert "stable" in capsys.readouterr().out
    cli.main(
        [
            "risk_distribution",
            "--data-dir",
            small_dir,
            "--save-as",
            str(tmp_path / "bands"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "bands")).count() == 5
