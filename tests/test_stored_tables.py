"""Tests for batch commits, the per-snapshot writer, and incremental table updates."""

from __future__ import annotations

import pickle
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from shelfline.plans import brand_summary, catalog
from shelfline.plans.sql import INCREMENTAL_BRAND_SUMMARY
from shelfline.session import collect_bounded, get_shared_dir, new_work_dir
from shelfline.sinks import batches, parquet
from shelfline.sinks.batches import BatchStore, every_partition
from shelfline.sources.curated import scan_folders
from shelfline.sources.tables import read_staged
from shelfline.storage import Storage, get_executor_path
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows

SCHEMA = "part string, value int"


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "store [1]"))


def test_commit_is_idempotent_per_batch_key(spark, store):
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    assert store.commit({"t": df}, "2025/07 16")
    assert not store.commit({"t": df}, "2025/07 16")
    assert store.keys() == ["2025/07 16"]
    assert_rows_equal(BatchStore(spark, store.root).read("t"), [("a", 1)])


def test_log_file_is_never_overwritten(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    path = f"{tmp_path}/a b/entry"
    storage.create_text(path, "first")
    with pytest.raises(FileExistsError):
        storage.create_text(path, "second")
    assert (
        storage.read_text(path) == "first"
        and len(list((tmp_path / "a b").iterdir())) == 1
    )


def test_tidy_compacts_only_partitions_over_batch_limit(spark, store, monkeypatch):
    def sum_by_partition(df):
        return df.groupBy("part").agg(F.sum("value").cast("int").alias("value"))

    monkeypatch.setattr(batches, "MAX_LOOSE_BATCHES", 2)
    for partitions in ("ab", "ab", "a"):
        store.commit(
            {"t": spark.createDataFrame([(p, 1) for p in partitions], SCHEMA)},
            None,
            ["part"],
        )
    store.tidy("t", ["part"], sum_by_partition)
    assert_rows_equal(store.read("t"), [("a", 3), ("b", 1), ("b", 1)])


def test_commit_is_atomic_across_tables(spark, store):
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    with pytest.raises(Exception, match="lost"):
        store.commit(
            {"good": df, "bad": df.filter(F.raise_error("lost").isNull())}, "key"
        )
    assert not store.has("key")
    assert store.read("good", schema=SCHEMA).isEmpty()
    with pytest.raises(LookupError):
        store.read("good")


def test_merge_rewrites_only_affected_partitions(spark, store):
    def merge_sums(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("part")
            .agg(F.sum("value").cast("int").alias("value"))
        )

    partitions = ["007", "a/b=c%20 *", "한글", None]
    store.merge(
        "t",
        spark.createDataFrame([(part, 1) for part in partitions], SCHEMA),
        "part",
        merge_sums,
    )
    unaffected_folders = store.folders(
        "t", lambda partition: partition["part"] == "007"
    )
    store.merge(
        "t",
        spark.createDataFrame([(part, 10) for part in partitions[1:]], SCHEMA),
        "part",
        merge_sums,
    )
    assert_rows_equal(store.read("t"), zip(partitions, [1, 11, 11, 11]))
    assert set(unaffected_folders) < set(store.folders("t"))
    assert len(store.replaced_folders("t")) == 3


def test_compaction_preserves_rows_and_batch_keys(spark, store):
    for i in range(3):
        df = spark.createDataFrame([("a", i), ("b", i)], SCHEMA)
        store.commit({"t": df}, f"batch {i}", ["part"])
    rows_before = collect_rows(store.read("t"))
    store.compact("t", ["part"], lambda partition: partition["part"] == "a")
    assert len(store.folders("t")) == 4 and store.has("batch 0")
    assert_rows_equal(store.read("t"), rows_before)


def test_schema_evolves_when_later_batches_add_columns(spark, store):
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    store.commit({"t": df})
    store.commit({"t": df.withColumn("made.in", F.lit("KR"))})
    assert_rows_equal(store.read("t"), [("a", 1, None), ("a", 1, "KR")])
    store.commit({"t": df.limit(0)}, replace={"t": every_partition})
    assert store.read("t").isEmpty()


def test_append_routes_rows_to_folders_without_duplicates_on_task_retry(
    spark, tmp_path, monkeypatch
):
    df = spark.range(0, 25_000, 1, 2)
    folder_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("a b/"), F.col("id") % 7)
    )
    # Writing twice with the same run ID simulates a retry of every task.
    monkeypatch.setattr(parquet, "new_id", lambda: "run")
    for _ in range(2):
        assert parquet.append_to_folders(df, str(tmp_path), folder_col) == 25_000
    assert_rows_equal(
        scan_folders(spark, str(tmp_path), [""], "id bigint"),
        collect_rows(df.select("id", folder_col)),
    )


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    df = spark.range(0, 100, 1, 2).filter(
        F.assert_true(F.col("id") < 99, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        parquet.append_to_folders(df, str(tmp_path), F.lit("folder"))
    assert not list(tmp_path.rglob("part-*"))


def test_session_s3_endpoint_and_credentials_propagate_to_executors(spark):
    # The credentials and hosts are dummy values.
    s3_conf = {
        "fs.s3a.access.key": "general-key",
        "fs.s3a.bucket.lake.access.key": "lake-key",
        "fs.s3a.secret.key": "made-up-secret",
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.endpoint.region": "north-1",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    session = spark.newSession()
    for key, value in s3_conf.items():
        session.conf.set(key, value)
    executor_path = get_executor_path(session, "s3a://lake/out/")
    filesystem, base_path = pickle.loads(pickle.dumps(executor_path)).open()
    options = filesystem.__reduce__()[1][0]
    assert base_path == "lake/out" and "made-up-secret" not in repr(executor_path)
    assert (options["access_key"], options["secret_key"]) == (
        "lake-key",
        "made-up-secret",
    )
    assert (options["scheme"], options["endpoint_override"]) == (
        "http",
        "store.example:9000",
    )


def test_append_rejects_path_traversal_in_folder_name(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of"):
        parquet.append_to_folders(
            spark.range(1), str(tmp_path / "out"), F.lit("../elsewhere")
        )


def test_late_rows_do_not_overwrite_newer_catalog_values(spark, store):
    def upsert(*offers):
        rows = [
            ("pb", name, f"2025-06-{day} 00:00:00", price, price, 0)
            for name, day, price in offers
        ]
        schema = (
            "feed string, goodsname string, createdat string, saleprice int, originalprice int, "
            "issoldout int"
        )
        merged_df = catalog.upsert_catalog(store, spark.createDataFrame(rows, schema))
        return merged_df.select(
            "goodsname", "action", F.day("first_seen"), F.day("last_seen"), "saleprice"
        )

    upsert(("late", 20, 5), ("tie", 20, 5), ("newer", 20, 5), ("quiet", 20, 5))
    batch = [
        ("late", 10, 1),
        ("tie", 20, 1),
        ("newer", 21, 9),
        ("newer", 21, 8),
        ("new", 11, 1),
    ]
    expected = [
        ("late", "kept", 10, 20, 5),
        ("tie", "kept", 20, 20, 5),
        ("newer", "updated", 20, 21, 8),
        ("quiet", "kept", 20, 20, 5),
        ("new", "inserted", 11, 11, 1),
    ]
    assert_rows_equal(upsert(*batch), expected)
    assert_rows_equal(
        upsert(*batch), [(name, "kept", *rest) for name, _, *rest in expected]
    )


def test_brand_summary_is_independent_of_batch_boundaries_and_replays(
    spark, odd_dir, store
):
    products_df = read_staged(spark, odd_dir)
    bucket = F.pmod(F.xxhash64("goodsname", "saleprice"), 3)
    applied = [
        brand_summary.apply_batch(store, f"part {n}", products_df.filter(bucket == n))
        for n in (2, 0, 2, 1, 0)
    ]
    assert applied == [True, True, False, True, False]
    assert_matches_sql(
        store.read(brand_summary.SUMMARY_TABLE), INCREMENTAL_BRAND_SUMMARY, odd_dir
    )


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    first = new_work_dir(spark, "a")
    second = new_work_dir(spark, "a")
    assert first != second and first.startswith(get_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 5 rules"):
        collect_bounded(spark.range(6), "rules", 5)


def test_prepared_batch_is_visible_only_after_publish(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    batch, conflicting_batch = (store.prepare({"t": df}, "key") for _ in range(2))
    assert not store.has("key") and store.read("t", schema=SCHEMA).isEmpty()
    assert store.publish(batch) and not store.publish(conflicting_batch)
    assert not store.publish(store.prepare({"t": df}, "key"))
    assert store.read("t").count() == 1
