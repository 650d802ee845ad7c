"""End-to-end tests for the batch jobs, including simulated crashes and restarts."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from starcast.plans import queries
from starcast.plans.resumable import STAGES, ResumableRun
from starcast.sources.sql import (
    DELIVERED_BUSINESSES,
    DELIVERED_REQUESTS,
    DELIVERED_USERS,
)
from starcast.storage.journal import Journal
from tests.support import (
    TINY_SETTINGS,
    SimulatedCrash,
    stop_at,
    write_table,
)


def test_restart_reruns_only_incomplete_or_stale_stages(
    spark, awkward_tables, tmp_path
):
    data_dir = shutil.copytree(awkward_tables, tmp_path / "tables")
    work_dir = tmp_path / "work"
    run = ResumableRun(spark, str(data_dir), str(work_dir), TINY_SETTINGS)
    with stop_at(Journal, "add", call=4), pytest.raises(SimulatedCrash):
        run.start()
    with pytest.raises(FileNotFoundError):
        run.predictions()
    assert run.start() == ["predictions"]

    next(Path(run.predictions_csv()).glob("part-*")).write_text("cut off")
    assert run.start() == ["predictions"]

    run = replace(
        run,
        settings=replace(
            TINY_SETTINGS, model_b=replace(TINY_SETTINGS.model_b, rounds=1)
        ),
    )
    assert run.start() == ["model_b", "predictions"]

    write_table(data_dir / "photos.parquet", "photos", [("b1",)])
    assert run.start() == list(STAGES)
