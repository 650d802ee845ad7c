"""Tests for atomic, exactly-once commits to versioned tables and for shared scratch storage."""

from types import SimpleNamespace

import pytest

from starcast.session import create_local_df
from starcast.storage import scratch
from starcast.storage.journal import Journal


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "value bigint, key string")


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, {})
    for version in range(1, 19):
        journal.add({"number": version}, after=version - 1)
        assert journal.latest() == (version, {"number": version})


def test_journal_rejects_conflicting_commit(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        journal.add({"by": "second"}, after=0)
    assert journal.latest() == (1, {"by": "first"})


def test_scratch_data_is_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    paths = scratch.write_scratch_table(spark.range(3), "test").inputFiles()
    assert paths and all(checkpoint_dir in path for path in paths)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.ensure_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
