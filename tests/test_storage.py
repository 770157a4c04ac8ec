from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicdesk.storage.scratch import (
    materialize,
    materialized,
    release,
    get_checkpoint_folder,
)
from civicdesk.storage.versions import ConcurrentPublishError, Snapshot, publish_table
from tests.support import assert_same_rows, values

DDL = "k int, month string"


def latest(spark, root: Path) -> Snapshot:
    return Snapshot.latest(spark, str(root))


def test_tables_become_visible_atomically_on_publish(spark, tmp_path):
    draft = latest(spark, tmp_path).draft()
    draft.replace("a", values(spark, DDL, [(1, "x")]))
    draft.ensure_table("b", StructType.fromDDL(DDL))
    draft.ensure_table("a", StructType.fromDDL(DDL))
    assert latest(spark, tmp_path).tables == {}

    draft.publish()
    snapshot = latest(spark, tmp_path)
    assert_same_rows(snapshot.read("a"), [(1, "x")])
    assert snapshot.read("b").collect() == []
    assert snapshot.read("b").schema == StructType.fromDDL(DDL)


def test_replacing_table_preserves_files_for_existing_readers(spark, tmp_path):
    old_df = publish_table(values(spark, DDL, [(1, "x")]), "t", str(tmp_path))
    (old_part,) = latest(spark, tmp_path).parts("t")
    publish_table(old_df.withColumn("k", F.col("k") + 1), "t", str(tmp_path))
    assert_same_rows(old_df, [(1, "x")])
    assert_same_rows(latest(spark, tmp_path).read("t"), [(2, "x")])

    latest(spark, tmp_path).draft().replace("t", old_df)
    assert latest(spark, tmp_path).superseded_folders() == [old_part.path]


def test_second_concurrent_publish_is_rejected(spark, tmp_path):
    first = latest(spark, tmp_path).draft()
    second = latest(spark, tmp_path).draft()
    first.notes["by"] = "first"
    first.publish()
    with pytest.raises(ConcurrentPublishError):
        second.publish()
    assert latest(spark, tmp_path).notes == {"by": "first"}


def test_replace_keys_rewrites_only_affected_partitions(spark, tmp_path):
    rows = [(1, "a"), (2, "a"), (3, "b/ %"), (4, "c"), (5, None), (6, "d")]
    publish_table(values(spark, DDL, rows), "t", str(tmp_path), F.col("month"))
    before = latest(spark, tmp_path)

    draft = before.draft()
    upserts_df = values(spark, DDL, [(1, "c"), (7, "d")])
    draft.replace_keys(
        "t",
        values(spark, "k int", [(1,), (3,), (5,), (7,)]),
        upserts_df,
        F.col("month"),
    )
    after = draft.publish()
    assert_same_rows(
        after.read("t"), [(1, "c"), (2, "a"), (4, "c"), (6, "d"), (7, "d")]
    )
    assert {part.label for part in set(before.parts("t")) & set(after.parts("t"))} == {
        "c",
        "d",
    }


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with materialized(spark.range(3), spark) as scratch_df:
        data_file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists()
    assert not data_file.exists()


def test_only_scratch_tables_can_be_released(spark):
    scratch_df = materialize(spark.range(3))
    data_file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
    release(scratch_df)
    assert not data_file.exists()
    with pytest.raises(KeyError):
        release(spark.range(3))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
