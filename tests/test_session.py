from threading import Barrier
from unittest.mock import Mock

import pytest

from tillstream.session import (
    materialize,
    new_scratch_path,
    session_settings,
    get_shared_folder,
    run_concurrently,
    stream_id,
)


def session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_and_checkpoint_paths_use_shared_folder(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "test").startswith(f"{shared_folder}/test-")
    assert materialize(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder("yarn"))


def test_local_mode_falls_back_to_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    folder = get_shared_folder(session)
    assert folder.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_session_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.tillstream.unset": "x"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_actions_run_concurrently_inherit_stream_id_and_finish_when_one_fails(spark):
    barrier, stream_ids = Barrier(2, timeout=30), []

    def record_stream_id() -> None:
        barrier.wait()
        stream_ids.append(stream_id(spark))

    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "ours")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, [lambda: 1 / 0, record_stream_id, record_stream_id])
    finally:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert stream_ids == ["ours", "ours"]
    run_concurrently(spark, [])
