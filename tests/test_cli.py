"""The command line runs jobs, writes forecasts and validates delivery files."""

from demandcast.cli import JOBS, main


def test_list(capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_forecast_then_validate(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "pred")
    assert main(["forecast", sf0001, "--out", out, "--weeks", "4"]) == 0
    assert main(["validate", out, "--weeks", "4"]) == 0
    assert main(["validate", out, "--weeks", "3"]) == 1
    assert "step_range" in capsys.readouterr().out


def test_validate_missing_file(spark, tmp_path):
    assert main(["validate", str(tmp_path / "absent.csv")]) == 1
