"""Tests for the command-line interface. Customer data is synthetic."""

from decimal import Decimal
from fractions import Fraction

import pytest

from tests.building import read_lines, write_file
from tests.comparing import rows
from trailsift import cli
from trailsift.rules import GradingRules


def test_option_types_match_job_parameter_types():
    parse = cli.build_parser().parse_args
    args = parse(
        "predict-class-ranking --data-dir d --cohort 2014 --weights 1 -2.5".split()
    )
    assert (args.cohort, args.weights) == (2014, [1.0, -2.5])
    assert parse(
        "similar-urls --data-dir d --threshold 0.7".split()
    ).threshold == Fraction(7, 10)
    with pytest.raises(SystemExit):
        parse(["write-profiles", "--data-dir", "d"])


def test_config_object_has_one_option_per_field(spark, monkeypatch):
    def show_rules(spark, rules: GradingRules = GradingRules(pass_grade=70)):
        """Capture the rules passed by the CLI."""
        captured_rules.append(rules)
        return ""

    captured_rules = []
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    monkeypatch.setattr(cli, "jobs", lambda: {"show": show_rules})
    cli.main("show --suspect-grades 0 1 --choice-weight 0.5".split())
    assert captured_rules == [GradingRules(70, [0, 1], choice_weight=Decimal("0.5"))]


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in cli.jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert f"trailsift {command}" in capsys.readouterr().out


def test_job_writes_report_and_saves_result(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    input_path = write_file(tmp_path / "extract.txt", "1|Al|x|1995-01-01\n" * 2)
    path_args = [
        "--input-path",
        input_path,
        "--output-dir",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/t",
    ]
    cli.main(["write-frequent-customers", *path_args, "--min-count", "2"])
    assert read_lines(tmp_path / "out") == ["1\tAl\t2"]
    assert rows(spark.read.parquet(f"{tmp_path}/t")) == [(1, "Al", 2)]
