from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from tests.support import collect_sorted_rows
from weirhouse.filesystem import FileSystem
from weirhouse.plans.concurrency import map_concurrently, run_concurrently
from weirhouse.plans.workspace import materialise, get_shared_dir, temporary_steps
from weirhouse.sources.jdbc import get_jdbc_url


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={"spark.master": "yarn", **conf}, sparkContext=context)


def test_cluster_mode_never_falls_back_to_local_disk_or_database():
    assert (
        get_shared_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))
    with pytest.raises(RuntimeError, match="all executors can reach"):
        get_jdbc_url(mock_cluster_session({}))


def test_materialise_writes_to_checkpoint_dir(spark):
    materialised_df = materialise(
        spark.range(3).select(current_timestamp().cast("string").alias("now"))
    )
    assert collect_sorted_rows(materialised_df) == collect_sorted_rows(materialised_df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


def test_materialise_does_not_modify_session_config(spark):
    session = spark.newSession()
    conf_before = session.conf.getAll
    materialise(session.range(1))
    assert session.conf.getAll == conf_before


def test_temporary_steps_cleans_up_only_files_created_in_its_scope(spark):
    def files_exist(df) -> bool:
        return all(FileSystem(spark, path).exists(path) for path in df.inputFiles())

    outer_df = materialise(spark.range(1))
    with temporary_steps():
        inner_dfs = map_concurrently(spark, materialise, [spark.range(1), outer_df])
        assert all(map(files_exist, inner_dfs))
    assert files_exist(outer_df) and not any(map(files_exist, inner_dfs))


def test_concurrent_actions_preserve_order_and_complete_before_raising(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]
