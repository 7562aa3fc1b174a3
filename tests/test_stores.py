"""Tests for the warehouse, catalog and database (an embedded in-memory Derby instance)."""

import shutil
import tempfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfmargin import scratch
from shelfmargin.operators.quality import find_primary_key_violations
from shelfmargin.session import run_concurrently, create_small_df
from shelfmargin.sources.database import DatabaseSettings, session_database
from shelfmargin.sources.files import FileSystem
from shelfmargin.sources.store import TableError, TableExistsError
from shelfmargin.sources.table_log import TableLayout
from shelfmargin.sources.warehouse import Warehouse
from tests.support import assert_same_rows, settings


@pytest.fixture
def database(spark):
    with session_database(spark) as db:
        yield db


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key long, text string")


def test_round_trip_preserves_values(spark, store):
    schema = (
        "id long, `a b` string, money decimal(15,4), x double, "
        "flag boolean, day date, at timestamp_ntz"
    )
    populated_row = (
        2**63 - 1,
        " é😀\n" * 9000,
        Decimal("-99999999999.9999"),
        0.1,
        True,
        date(2024, 2, 29),
        datetime(2024, 3, 31, 2, 30),
    )
    rows = [populated_row, populated_row, (-(2**63), "", *[None] * 5), (None,) * 7]
    store.create("odd name.1", create_small_df(spark, rows, schema))
    assert_same_rows(store.read("odd name.1").collect(), rows)


def test_create_append_and_replace(spark, store):
    store.create("t", make_key_value_df(spark, (1, "a")))
    with pytest.raises(TableExistsError):
        store.create("t", make_key_value_df(spark))
    store.append("t", make_key_value_df(spark, (2, "b")).select("text", "key"))
    store.append("t", make_key_value_df(spark, (3, "c")).select("key"))
    with pytest.raises(ValueError, match="extra"):
        store.append("t", make_key_value_df(spark).withColumn("extra", F.lit(1)))
    assert_same_rows(store.read("t").collect(), [(1, "a"), (2, "b"), (3, None)])
    store.replace("t", spark.range(0))
    assert (store.read("t").columns, store.read("t").count()) == (["id"], 0)


def test_failed_write_leaves_store_unchanged(spark, store):
    failing_df = spark.range(8, numPartitions=8).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    store.create("t", spark.range(2))
    for table, write in [
        ("t", store.replace),
        ("t", store.append),
        ("new", store.create),
    ]:
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(table, failing_df)
    assert sorted(store.read("t").collect()) == [(0,), (1,)]
    assert not store.exists("new")
    store.create("new", spark.range(3))
    assert store.read("new").count() == 3


def test_append_is_idempotent_per_load_id_across_instances(spark, warehouse):
    warehouse.append("t", make_key_value_df(spark, (1, "a"), (1, "a")), load="monday")
    reopened = Warehouse(spark, warehouse.root)
    reopened.append("t", make_key_value_df(spark, (1, "a"), (1, "a")), load="monday")
    reopened.append("t", make_key_value_df(spark, (2, "b")), load="tuesday")
    assert reopened.read("t").count() == 3
    assert reopened.read_since("t", 1).collect() == [(2, "b")]
    reopened.compact("t")
    with pytest.raises(TableError, match="rewritten"):
        reopened.read_since("t", 1)


def test_batch_appends_do_not_grow_commit_marker_or_list_directories(
    spark, warehouse, monkeypatch
):
    warehouse.append("t", spark.range(1, numPartitions=1), load=0)
    monkeypatch.setattr(FileSystem, "names_descending", None)
    for batch_id in (1, 2, 2, 3, 4):
        warehouse.append("t", spark.range(1, numPartitions=1), load=batch_id)
    assert (
        len(
            {
                path.stat().st_size
                for path in Path(warehouse.root).glob("t/*/_table.json")
            }
        )
        == 1
    )
    assert warehouse.read("t").count() == 5
    monkeypatch.undo()
    Path(warehouse.root, "t", "_newest").write_text("000")
    assert warehouse.read("t").count() == 5


def test_compaction_preserves_rows_and_load_ids(spark, warehouse):
    for load_id in "abc":
        warehouse.append("t", spark.range(4), load_id)
    warehouse.compact("t")
    warehouse.append("t", spark.range(4), "a")
    assert (warehouse.read("t").count(), len(warehouse.read("t").inputFiles())) == (
        12,
        1,
    )


def test_conflicting_concurrent_write_is_rejected(spark, warehouse, monkeypatch):
    original_parquet = DataFrameWriter.parquet

    def write_with_concurrent_append(writer, *args, **kwargs):
        monkeypatch.undo()
        original_parquet(writer, *args, **kwargs)
        warehouse.append("t", spark.range(5), "quick")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_append)
    with pytest.raises(TableError, match="meanwhile"):
        warehouse.append("t", spark.range(2), "slow")
    warehouse.append("t", spark.range(2), "slow")
    assert warehouse.read("t").count() == 7


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.create("t", spark.range(2))
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", snapshot_df.union(snapshot_df))
    assert (snapshot_df.count(), warehouse.read("t").count()) == (2, 4)


def test_table_names_cannot_escape_warehouse_root(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a [root]"))
    names = ["", "..", "../up", "A", "_a", "a", "~"]
    for name in names:
        warehouse.create(name, make_key_value_df(spark, (1, name)))
    assert warehouse.tables() == names
    assert [warehouse.read(name).first().text for name in names] == names
    assert [path.name for path in tmp_path.iterdir()] == ["a [root]"]


def test_merge_replaces_all_rows_for_key_without_rewriting_files(spark, warehouse):
    initial_rows = [(0, "a"), (3, "b"), (3, "b2"), (1, "c"), (2, "d"), (None, "e")]
    warehouse.create(
        "t", make_key_value_df(spark, *initial_rows), TableLayout("key % 3")
    )
    initial_files = set(warehouse.read("t").inputFiles())
    changes_df = make_key_value_df(
        spark, (3, "B"), (6, "new"), (6, "too"), (1, "gone"), (None, None)
    )
    warehouse.merge("t", changes_df, ["key"], delete=F.col("text") == "gone")
    expected = [(0, "a"), (3, "B"), (6, "new"), (6, "too"), (2, "d"), (None, None)]
    assert_same_rows(warehouse.read("t").collect(), expected)
    assert initial_files < set(warehouse.read("t").inputFiles())
    violations_df = find_primary_key_violations(warehouse.read("t"), ["key"])
    assert_same_rows(violations_df.collect(), [(6, 2), (None, 1)])
    with pytest.raises(TableError, match="compact"):
        warehouse.append("t", changes_df)


def test_changes_are_compacted_and_superseded_folders_can_be_deleted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("shelfmargin.sources.warehouse._MOST_CHANGE_FOLDERS", 2)
    expected = dict.fromkeys(range(4), "first")
    change_folder_counts = []
    warehouse.create("t", make_key_value_df(spark, *expected.items()))
    for key, text in [
        (0, None),
        (1, "a"),
        (1, "b"),
        (0, "back"),
        (7, "c"),
        (2, None),
        (3, "d"),
    ]:
        warehouse.merge(
            "t",
            make_key_value_df(spark, (key, text)),
            ["key"],
            delete=F.col("text").isNull(),
        )
        expected[key] = text
        for folder in warehouse.superseded("t"):
            shutil.rmtree(folder)
        assert_same_rows(
            warehouse.read("t").collect(), [row for row in expected.items() if row[1]]
        )
        change_folder_counts.append(len(warehouse.version("t").changes.folders))
    assert change_folder_counts == [1, 2, 1, 2, 1, 2, 0]
    assert len(list(Path(warehouse.root).glob("t/0*"))) == 1


def test_database_enforces_primary_key_and_preserves_existing_table(spark, database):
    database.replace(
        "t", make_key_value_df(spark, (1, "😀" * 5)), primary_key=["key"], text_length=5
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace(
            "t", make_key_value_df(spark, (2, "a"), (2, "b")), primary_key=["key"]
        )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute("""INSERT INTO "t" VALUES (1, 'again')""")
    assert database.read("t").collect() == [(1, "😀" * 5)]
    assert database.tables() == ["t"]


def test_rows_duplicated_by_task_retry_are_restaged(spark, database, monkeypatch):
    original_insert = database._insert
    insert_counts = iter([2, 1])

    def insert_with_duplicates(table, df):
        for _ in range(next(insert_counts)):
            original_insert(table, df)

    monkeypatch.setattr(database, "_insert", insert_with_duplicates)
    database.create("t", make_key_value_df(spark, (1, "a"), (1, "a")))
    assert database.read("t").count() == 2


def count_rows_per_partition(df):
    return sorted(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_skewed_table_is_read_in_balanced_primary_key_ranges(spark, database):
    df = spark.range(800).selectExpr(
        "if(id < 600, 5, id - 700) AS vendor", "-id AS brand"
    )
    database.replace("t", df, primary_key=["vendor", "brand"])
    assert count_rows_per_partition(database.read("t")) == [100] * 8
    assert_same_rows(database.read("t").collect(), df.collect())


def test_table_of_identical_strings_is_read_in_parallel(spark, database):
    database.create("t", spark.range(800).selectExpr("'same' AS text"))
    assert count_rows_per_partition(database.read("t")) == [100] * 8


def test_query_is_evaluated_once(spark, database):
    database.create("t", spark.range(100))
    database.execute("CREATE SEQUENCE evaluations AS BIGINT START WITH 0")
    df = database.query('SELECT "id", NEXT VALUE FOR evaluations AS "call" FROM "t"')
    assert (
        sorted(row.call for row in df.collect()) == list(range(100))
        and df.count() == 100
    )
    assert database.tables() == ["t"]


def test_connection_failure_raises_without_leaking_credentials(spark):
    # These are dummy credentials for the test.
    jdbc_options = {
        "url": "jdbc:unknown:db;password=made-up",
        "user": "nobody",
        "password": "made-up",
    }
    with settings(
        spark,
        {
            f"spark.shelfmargin.jdbc.{name}": value
            for name, value in jdbc_options.items()
        },
    ):
        assert "made-up" not in repr(DatabaseSettings.from_session(spark))
        with pytest.raises(ConnectionError) as exc_info, session_database(spark):
            pass
    assert "made-up" not in str(exc_info.value)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_local_mode_does_not_require_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert scratch.new_scratch_path(spark, "step").startswith(f"file://{tmp_path}/")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file(_=None):
        return scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()[0]

    fs = FileSystem(spark)
    unscoped_path = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file, range(2)),
        ]
        assert all(map(fs.exists, scoped_paths))
    assert (
        fs.exists(unscoped_path)
        and fs.exists(write_scratch_file())
        and not any(map(fs.exists, scoped_paths))
    )


def test_cluster_mode_requires_checkpoint_dir_and_jdbc_url():
    cluster_spark = Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_spark, "step")
    with pytest.raises(ConnectionError, match="jdbc.url"), session_database(
        cluster_spark
    ):
        pass
