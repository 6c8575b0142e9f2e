"""Test upsert tables, atomic directory publishing and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from assayer.sources.folders import Folder
from assayer.sources.scratch import CHECKPOINT_DIR_SETTING, get_scratch_root
from assayer.sources.stored_table import UpsertTable
from tests.compare import assert_rows_equal


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, tmp_path):
    schema = "id int, text string, version int"
    table = UpsertTable(spark, str(tmp_path / "table"), schema, ("id",), ("version",))
    assert table.read().isEmpty()
    for values_sql in ("(1, 'new', 2), (2, 'only', 1)", "(1, 'old', 1), (1, 'new', 2)"):
        table.upsert(
            spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(id, text, version)")
        )
    table.compact_into(str(tmp_path / "compact"))
    for current_df in (table.read(), spark.read.parquet(str(tmp_path / "compact"))):
        assert_rows_equal(current_df, [(1, "new", 2), (2, "only", 1)])


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(3).write.parquet(path)
        raise OSError("made-up outage")

    folder = Folder(spark, str(tmp_path))
    with pytest.raises(OSError):
        folder.publish("part=1", write_then_fail)
    assert list(tmp_path.iterdir()) == []
    for num_rows in (5, 7):
        folder.publish("part=1", spark.range(num_rows).write.parquet)
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_retire_removes_only_directories_published_by_current_run(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    for name in ("theirs", "ours"):
        folder.publish(name, spark.range(1).write.parquet)
        folder.retire(name)
    assert folder.names() == ["theirs"]


def make_stub_session(master: str, conf: dict[str, str]):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {CHECKPOINT_DIR_SETTING: "hdfs:///shared"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_root(make_stub_session("yarn", {}))
    assert Path(get_scratch_root(make_stub_session("local[2]", {}))).is_dir()
