import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from modelmill.operators.changes import ChangeFeed
from modelmill.session import checkpoint_folder
from modelmill.sources import tables
from modelmill.sources.frames import SchemaError, literal_frame
from modelmill.sources.inputs import read_source
from modelmill.sources.partitioning import partition_by_days
from tests.support import sort_rows, collect_sorted


def make_failing_df(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    return spark.range(0, 40, 1, 4).selectExpr(
        "if(id < 39, id, raise_error('stop')) as id"
    )


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers")
    with pytest.raises(PySparkException):
        table.create(make_failing_df(spark))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert collect_sorted(table.read()) == [(0,), (1,)]
    with pytest.raises(FileExistsError):
        table.create(spark.range(5))


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 as id"))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    (superseded_folder,) = table.superseded()
    assert all(superseded_folder in file for file in snapshot_df.inputFiles())


def test_upserts_match_reference_dict_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table = store.table("values")
    expected = {}
    rng = random.Random(4)
    for step in range(6):
        updates = {key: step for key in rng.sample([None, *range(5)], 3)}
        table.upsert(
            literal_frame(spark, updates.items(), "key int, value int").coalesce(1),
            ["key"],
        )
        expected |= updates
        assert collect_sorted(table.read()) == sort_rows(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_small_upserts_do_not_rewrite_large_table(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 1)
    table, row_count = store.table("values"), 100_000
    table.create(
        spark.range(row_count).selectExpr("id", "abs(hash(id)) + 0.5d as value")
    )
    original_files = set(table.read().inputFiles())
    for new_rows, retracted_ids in [
        ([(1, -1), (2, -1)], [1, 2, 3]),
        ([(2, -2)], [1, 2]),
        ([(3, -3), (4, -3)], [3, 4]),
    ]:
        updates_df = literal_frame(spark, new_rows, "id bigint, value double")
        store.table("values").upsert(
            updates_df,
            ["id"],
            retract=literal_frame(spark, zip(retracted_ids), "id bigint"),
        )
    assert collect_sorted(table.read().filter("id between 1 and 4")) == [
        (2, -2),
        (3, -3),
        (4, -3),
    ]
    assert table.read().count() == row_count - 1
    current_files = set(table.read().inputFiles())
    assert (
        original_files <= current_files
        and len({Path(file).parent for file in current_files}) == 3
    )


def test_appends_validate_schema_and_can_skip_existing_ids(spark, store):
    table = store.table("log")
    table.append_new(
        literal_frame(spark, [(1, "a"), (1, "a"), (3, "c")], "id int, value string"),
        "id",
    )
    table.append_new(
        literal_frame(spark, [("b", 2), ("c", 3)], "value string, id int"), "id"
    )
    table.append_new(literal_frame(spark, [], "id int, value string"), "id")
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, "c")]
    with pytest.raises(SchemaError):
        table.append(literal_frame(spark, [(4, 4)], "id int, value int"))


def test_partitioned_table_lookups_prune_partitions(spark, store, capsys, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 1)
    df = spark.range(40).selectExpr(
        "id", "date '2024-01-01' + int(nullif(id % 4, 0)) as day"
    )
    table = store.table("log", partition_by_days("day"))
    subset_df = df.filter("id < 2")
    table.append_new(df.filter("id > 0"), "id")
    assert collect_sorted(table.unseen(subset_df, "id")) == [(0, None)]
    for _ in range(2):
        store.table("log").upsert(subset_df, ["id", "day"])
    assert collect_sorted(table.read()) == collect_sorted(df) and collect_sorted(
        table.read_near(subset_df)
    ) == collect_sorted(df.filter("id % 4 < 2"))
    table.unseen(subset_df, "id").explain(mode="formatted")
    assert re.search(
        r"PartitionFilters: .*table_partition#\d+L IN \(.*19724",
        capsys.readouterr().out,
    )


def test_unowned_folder_is_not_removed(folder):
    (folder / "theirs").make()
    assert not (folder / "theirs").remove_if_own() and folder.names() == ["theirs"]


def test_conflicting_concurrent_write_is_rejected(spark, store, monkeypatch):
    slow_writer = store.table("numbers")
    original_write = tables.Table._write

    def write_after_concurrent_commit(*args):
        store.table("numbers").replace(spark.range(1))
        return original_write(slow_writer, *args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(5))
    assert collect_sorted(slow_writer.read()) == [(0,)]


def test_dataset_versions_are_numeric_immutable_and_atomic(spark, store):
    dataset = store.dataset("training")
    assert dataset.next_version() == "V_1"
    with pytest.raises(FileNotFoundError):
        dataset.read()
    dataset.write(spark.range(1), "V_9")
    assert dataset.write(spark.range(1, 2)) == "V_10"
    with pytest.raises(PySparkException):
        dataset.write(make_failing_df(spark))
    assert (dataset.versions(), collect_sorted(dataset.read())) == (
        ["V_9", "V_10"],
        [("V_10", 1)],
    )
    with pytest.raises(FileExistsError):
        dataset.write(spark.range(3), "V_9")
    with pytest.raises(SchemaError, match="label"):
        dataset.read(required=["id", "label"])


def test_write_many_creates_multiple_versions(spark, store):
    dataset = store.dataset("training")
    df = literal_frame(spark, [("V_1", 5)], "dataset_version string, id int")
    dataset.write_many(df, ["V_1", "V_2"])
    assert (
        collect_sorted(dataset.read("V_1")),
        collect_sorted(dataset.read("V_2")),
    ) == ([("V_1", 5)], [])
    with pytest.raises(FileExistsError):
        dataset.write_many(df, ["V_1"])


def test_register_entity_is_idempotent_and_rejects_conflicting_keys(store):
    store.register_entity("customer", ["id"])
    store.register_entity("customer", ["id"])
    assert store.entities() == {"customer": ["id"]}
    with pytest.raises(ValueError, match="registered with"):
        store.register_entity("customer", ["other"])


def test_table_names_do_not_allow_path_traversal(spark, store):
    table = store.table("../a b/*:ü")
    table.replace(spark.range(1))
    assert collect_sorted(table.read()) == [(0,)]
    assert (
        Path(table.folder.path).resolve().parent
        == Path(store.root.path, "tables").resolve()
    )
    with pytest.raises(ValueError, match="cannot name"):
        store.table("..")


def test_read_source_supports_catalog_tables(spark):
    spark.range(3).write.saveAsTable("default.three_rows")
    assert read_source(spark, "catalog:default", "three_rows").count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 2)])
def test_change_feed_merge_is_order_independent(spark, store, order):
    feed = ChangeFeed(["key"])
    table = store.table("profiles")
    initial_rows = [
        (1, 5, "stays"),
        (2, 5, "deleted"),
        (3, None, "undated"),
        (4, 5, "returns"),
    ]
    batches = [
        [(1, 4, "too old", 1, False), (2, 5, None, 2, True), (4, 6, None, 3, True)],
        [
            (2, 4, "too late", 4, False),
            (3, 0, None, 5, False),
            (5, 1, "first", 6, False),
        ],
        [(4, 7, "is back", 7, False), (5, 1, "second", 8, False)],
    ]
    schema = "key int, updated_at int, note string"
    table.create(feed.initial_state(literal_frame(spark, initial_rows, schema)))
    for index in order:
        feed.merge(
            table,
            literal_frame(
                spark, batches[index], f"{schema}, change_id bigint, is_deleted boolean"
            ),
        )
    assert collect_sorted(feed.live_rows(table.read())) == [
        (1, 5, "stays"),
        (3, 0, None),
        (4, 7, "is back"),
        (5, 1, "second"),
    ]
