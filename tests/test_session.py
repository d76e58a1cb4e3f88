"""Test scratch directories, job journals and session config isolation."""

from unittest.mock import Mock

import pytest

from thermocline.session import scratch_folder
from thermocline.sources.datasets import load
from thermocline.sources.journal import Journal


def mock_cluster_session(checkpoint_dir):
    spark = Mock()
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session(None), "work")


def test_scratch_folder_uses_configured_checkpoint_dir():
    spark = mock_cluster_session("hdfs:///shared")
    scratch_folder(spark, "work")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_folders_are_never_reused(spark):
    first, second = (scratch_folder(spark, "work") for _ in range(2))
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_existing_and_new_journal_readers_see_latest_entry(spark, tmp_path):
    writer, reader = (Journal(spark, str(tmp_path)) for _ in range(2))
    assert reader.latest() is None
    for number in range(1, 20):
        writer.add({"number": number})
        assert (
            reader.latest()
            == Journal(spark, str(tmp_path)).latest()
            == {"number": number}
        )
    assert [entry["number"] for entry in reader.entries()] == list(range(1, 20))


def test_load_does_not_modify_session_config(spark, empty_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    before = session.conf.getAll
    load(session, empty_dir, "machines")
    assert session.conf.getAll == before
