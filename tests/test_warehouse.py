"""Tests for warehouse tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from ledgerlake.concurrency import run_concurrently
from ledgerlake.errors import MissingTableError
from ledgerlake.frames import create_literal_df
from ledgerlake.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tests.support import rows


@pytest.fixture
def table(lake):
    return lake.curated.table("t")


@pytest.fixture
def pairs(spark):
    return lambda *values: create_literal_df(spark, values, "k string, v int")


def test_replace_collects_metrics_on_write_and_preserves_column_order(table, pairs):
    table.replace(pairs(("old", 0)))
    snapshot_df = table.read()
    result = table.replace(
        pairs(("01", 1), ("02", 2)), ["k"], metrics={"sum": F.sum("v")}
    )
    assert result.stored and result.counts == {"rows": 2, "sum": 3}
    assert rows(table.read()) == [("01", 1), ("02", 2)]
    assert rows(snapshot_df) == [("old", 0)]


def test_empty_replace_creates_table_but_overwrites_only_if_allowed(table, pairs):
    assert table.replace(pairs(), ["k"]).stored
    assert table.read().columns == ["k", "v"] and table.read().isEmpty()
    table.replace(pairs(("a", 1)))
    assert not table.replace(pairs()).stored
    assert rows(table.read()) == [("a", 1)]
    assert table.replace(pairs(), allow_empty=True).stored
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="boom"):
        table.replace(
            spark.range(4).filter(assert_true(col("id") < 3, "boom").isNull())
        )
    assert rows(table.read()) == [("a", 1)]
    table.append(pairs(("b", 2)))
    assert rows(table.read()) == [("a", 1), ("b", 2)]
    assert [Path(folder).name for folder in table.obsolete_folders()] == ["_batch=2"]


def test_append_replaces_existing_rows_by_key(table, pairs):
    table.append(pairs(("a", 1), ("b", 1), ("c", 1)))
    table.append(
        pairs(("a", 2), ("c", 2)), replacing=pairs(("a", 0), ("b", 0)).select("k")
    )
    table.append(pairs(("b", 3)))
    assert rows(table.read()) == [("a", 2), ("b", 3), ("c", 1), ("c", 2)]


def test_named_batch_append_is_idempotent_after_compaction(table, pairs):
    table.append(pairs(("a", 1)), batch="day/1.x")
    table.append(pairs(("a", 1)).withColumn("w", lit("new")), batch="day/2")
    table.compact()
    table.append(pairs(("a", 1)), batch="day/1.x")
    assert rows(table.read()) == [("a", 1, "new"), ("a", 1, None)]
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "_batch=1",
        "_batch=2",
    ]


def test_replace_resets_batch_history(table, pairs):
    table.append(pairs(("a", 1)), batch="june")
    table.replace(pairs(("b", 1)))
    table.append(pairs(("a", 1)), batch="june")
    assert rows(table.read()) == [("a", 1), ("b", 1)]


def test_many_small_batches_are_compacted(table, pairs, monkeypatch):
    monkeypatch.setattr("ledgerlake.sources.warehouse.MAX_LIVE_FOLDERS", 2)
    for i in range(3):
        table.append(pairs(("a", i)))
    assert rows(table.read(), "v") == [(0,), (1,), (2,)]
    assert len(table.obsolete_folders()) == 3


def test_table_names_cannot_cause_path_traversal(lake, pairs):
    names = ["..", "../up", "a/b*{c}", "ação"]
    for name in names:
        lake.raw.table(name).append(pairs((name, 1)))
        assert Path(lake.raw.table(name).path).resolve().parent == Path(lake.raw.path)
        assert rows(lake.raw.read(name)) == [(name, 1)]
    assert sorted(lake.raw.names()) == names


def test_missing_table_error_includes_path(table):
    with pytest.raises(MissingTableError, match=table.path):
        table.read()


def test_scratch_scope_cleans_up_its_tables_across_threads(spark):
    unscoped_df = materialize(spark.range(3), "test")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "test")]
        )
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_large_rows_are_written_in_small_row_groups(spark):
    (file,) = materialize(
        spark.range(0, 100, 1, 1), "test", large_rows=True
    ).inputFiles()
    assert pq.ParquetFile(urlparse(file).path).num_row_groups == 4


def test_cluster_requires_shared_scratch_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")
