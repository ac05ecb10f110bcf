"""Test the shared directory, concurrent actions and staging."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from motorlake.errors import LakeError
from motorlake.session import (
    run_concurrently,
    finer_scans,
    get_shared_dir,
    new_work_path,
)


def cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session(None))
    session = cluster_session("hdfs:///shared")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_work_paths_are_unique_and_under_shared_dir(spark):
    first_path = new_work_path(spark, "trial")
    second_path = new_work_path(spark, "trial")
    assert first_path != second_path
    assert first_path.startswith(get_shared_dir(spark))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_staging_removes_only_its_own_directory(lake):
    with lake.staging() as other_staging:
        other_staging.write_text(other_staging.path("unfinished"), "of another run")
        for text in ("old", "new"):
            with lake.staging() as staging:
                staging.write_text(staging.path("note"), text)
                staging.write_text(staging.path("never published"), text)
                staging.publish("note", replace=True)
        remaining_files = [
            path for path in Path(lake.root).rglob("[!.]*") if path.is_file()
        ]
        assert sorted(path.read_text() for path in remaining_files) == [
            "new",
            "of another run",
            "old",
        ]
    assert Path(lake.path("note")).read_text() == "new"


def test_finer_scans_only_increases_min_partitions_and_restores_on_exit(spark):
    def get_min_partitions():
        return spark.conf.get("spark.sql.files.minPartitionNum", None)

    with finer_scans(spark, 50):
        with finer_scans(spark, 20):
            assert get_min_partitions() == "50"
        with pytest.raises(SystemExit), finer_scans(spark, 90):
            assert get_min_partitions() == "90"
            raise SystemExit
        assert get_min_partitions() == "50"
    assert get_min_partitions() is None
