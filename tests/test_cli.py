"""End-to-end tests for typical CLI workflows."""

import json
import shutil

import pytest

from starcast.cli import main
from tests.support import TINY_SETTINGS


@pytest.fixture
def run(spark, raw_folder, tmp_path, capsys):
    """Provide a CLI runner that expands @ to `tmp_path` and returns the captured output."""
    (tmp_path / "tiny.json").write_text(json.dumps(TINY_SETTINGS.to_json()))

    def run_command(command, status=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_single_command_and_staged_predictions_write_identical_output(run, tmp_path):
    assert "RMSE: " in run(
        "predict @raw @raw/pairs.csv @a.csv --single-file --settings @tiny.json"
    )
    assert "checkin.json" in run("load @raw @tables --strict")
    run("train @tables @model --settings @tiny.json")
    assert ">=4: 0" in run("score @tables @model @b.csv --single-file")
    stages_command = "stages @tables @work --settings @tiny.json"
    assert "Ran: features, model_a\n" in run(f"{stages_command} --stop-after model_a")
    assert "Ran: model_b, predictions" in run(stages_command)
    (staged_output,) = tmp_path.glob("work/predictions-*/csv/part-*")
    for filename in ("a.csv", "b.csv"):
        assert (tmp_path / filename).read_text() == staged_output.read_text()


def test_malformed_line_is_reported_or_quarantined(run, raw_folder):
    (raw_folder / "own.csv").write_text("header\nu1,b1,4\nu1,b1,five\n")
    command = "predict @raw @raw/pairs.csv @out --rename train.csv own.csv --settings @tiny.json"
    assert "train.csv, line 3: bad_number" in run(command, status=1)
    assert "Scored 6 pairs" in run(f"{command} --quarantine @bad --no-photos")


def test_store_supports_merge_retrain_and_rescore(run):
    run("load @raw @tables")
    run("init-store @tables @store")
    run("merge @raw @store monday")
    assert "serves yet" in run("rescore @store @out", status=1)
    assert "Serving: " in run("retrain @store first --settings @tiny.json")
    assert "Scored 6 pairs" in run("rescore @store @out")
