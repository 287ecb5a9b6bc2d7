import os
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from evenkeel import execution


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (execution.new_scratch_path(spark, "trial") for _ in range(2))
    assert first != second
    assert os.path.dirname(first) == spark.conf.get("spark.checkpoint.dir")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.new_scratch_path(cluster_session, "trial")


def test_materialized_and_cached_results_are_released_on_exit(spark):
    with execution.frozen(spark.range(3)) as df, execution.cached(
        spark.range(4)
    ) as cached_df:
        path = df.inputFiles()[0].removeprefix("file://")
        assert (df.count(), cached_df.count(), os.path.exists(path)) == (3, 4, True)
    assert not os.path.exists(path)
    assert cached_df.storageLevel == StorageLevel.NONE


@pytest.mark.parametrize(("limit", "hinted"), [(10, True), (9, False)])
def test_keys_are_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, limit, hinted
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", limit)
    keys = execution.broadcast_if_small(spark.range(10))
    keys.explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == hinted
    assert keys.count() == 10


def test_session_default_is_temporary_and_does_not_override_explicit_config(spark):
    with execution.session_default(spark, "spark.sql.files.maxRecordsPerFile", 5):
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
    with execution.session_default(spark, "spark.sql.shuffle.partitions", 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
