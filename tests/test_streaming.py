"""Tests for the streaming jobs under out-of-order input, restarts and micro-batch replays."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfline.config import FLAG_KIND, PRODUCT_KIND, FeedGroup
from shelfline.plans import results
from shelfline.sinks import batches
from shelfline.sinks.batches import BatchStore
from shelfline.sinks.layouts import DatedTables
from shelfline.sources import raw, tables
from shelfline.streaming import alerts, boards, ingest
from tests import brute_force as plain
from tests.compare import assert_rows_equal

NUM_DELIVERIES = 3


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "store"))


def remove_last_commit(store: BatchStore) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(store.root.removeprefix("file:"), "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def deliver_out_of_order(spark, tmp_path, store, start_query, *input_dfs) -> None:
    """Deliver rows out of event-time order, restarting the query for each delivery."""
    input_dirs = [str(tmp_path / f"input{i}") for i in range(len(input_dfs))]
    for delivery in range(NUM_DELIVERIES):
        for df, input_dir in zip(input_dfs, input_dirs):
            bucket = F.pmod(F.xxhash64(F.monotonically_increasing_id()), NUM_DELIVERIES)
            df.withColumn("turn", bucket).filter(F.col("turn") == delivery).drop(
                "turn"
            ).write.parquet(input_dir, "append")
        streams = (
            spark.readStream.schema(df.schema).parquet(path)
            for df, path in zip(input_dfs, input_dirs)
        )
        start_query(*streams).awaitTermination()
        if delivery == 1:
            remove_last_commit(store)


def load_timestamped_rows(data_dir: str, table: str) -> list[dict]:
    rows = (
        {**row, "time": plain.parse_timestamp(row["createdat"])}
        for row in plain.read_rows(data_dir, table)
    )
    return [row for row in rows if row["time"]]


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


@pytest.mark.parametrize("source", ["lake", "rows"])
def test_incoming_files_are_cleaned_exactly_once(spark, tmp_path, source):
    groups = [FeedGroup.standard("pb", "acme"), FeedGroup.standard("rank", "a,b")]
    root = tmp_path / "lake"
    output = DatedTables.in_lake(spark, str(tmp_path / "lake"))
    body = json.dumps([{"goodsName": "[x] a", "flagList": ["f"]}])
    # The third file is intentionally malformed.
    deliveries = [
        {
            "raw_data/pb/acme/a_20250716.json": body,
            "raw_data/pb/acme/old/b.json": body,
            "raw_data/pb/acme/c.json": "[{",
        },
        {
            "raw_data/non_pb/a,b/late_20250101.json": body,
            "raw_data/pb/other/d.json": body,
        },
        {},
    ]

    def start_query(files):
        if source == "lake":
            return ingest.start_file_ingestion(
                spark, str(root), groups, output, max_files=1
            )
        if files is not deliveries[0]:
            remove_last_commit(output.store)
        files_df = spark.createDataFrame(
            list(files.items()), "path string, body string"
        )
        files_df.write.mode("append").parquet(str(tmp_path / "arrivals"))
        stream = spark.readStream.schema(files_df.schema).parquet(
            str(tmp_path / "arrivals")
        )
        return ingest.start_cleaning(raw.filter_files_by_group(stream, groups), output)

    for files in deliveries:
        plain.write_files(root, files)
        start_query(files).awaitTermination()
    expected = [
        ("raw_data/pb/acme/a_20250716.json", "pb"),
        ("raw_data/non_pb/a,b/late_20250101.json", "rank"),
    ]
    assert_rows_equal(
        results.count_rows_by_kind(output.read_all(), ["source_path", "feed"]),
        [(*file, 1, 1, 0) for file in expected],
    )
    assert_rows_equal(
        output.files().filter("reason is not null").select("source_path", "body"),
        [("raw_data/pb/acme/c.json", "[{")],
    )


def test_redelivered_records_are_deduplicated(spark, odd_dir, tmp_path, store):
    start_query = partial(ingest.start_dropping_redeliveries, store=store)
    deliver_out_of_order(
        spark,
        tmp_path,
        store,
        start_query,
        tables.read_listings(spark, odd_dir, "rank"),
    )
    assert_rows_equal(
        ingest.read_first_deliveries(store),
        group_rows(plain.read_rows(odd_dir, "rank_listings"), *ingest.DEDUP_KEY),
    )


def test_hourly_volume_includes_all_late_records(spark, odd_dir, tmp_path, store):
    start_query = partial(boards.start_hourly_volume, store=store)
    deliver_out_of_order(
        spark,
        tmp_path,
        store,
        start_query,
        tables.read_listings(spark, odd_dir, "rank"),
    )
    rows = [
        {**row, "hour": row["time"].replace(minute=0, second=0)}
        for row in load_timestamped_rows(odd_dir, "rank_listings")
    ]
    expected = [
        (
            "rank",
            hour,
            len(group),
            sum(
                (row["landed_at"] - row["time"]).total_seconds() > 3600 for row in group
            ),
            sum(not row["saleprice"] for row in group),
            max(row["landed_at"] for row in group),
        )
        for (hour,), group in group_rows(rows, "hour").items()
    ]
    assert_rows_equal(boards.read_hourly_volume(store), expected)


def test_late_rows_do_not_overwrite_newer_rank_board_values(
    spark, odd_dir, tmp_path, store
):
    deliver_out_of_order(
        spark,
        tmp_path,
        store,
        partial(boards.start_rank_board, store=store),
        tables.read_staged(spark, odd_dir),
    )
    ranked_rows = [
        row
        for row in load_timestamped_rows(odd_dir, "staged_products")
        if row["feed"] == "rank" and (row["rank"] or 0) > 0
    ]
    expected = []
    for key, group in group_rows(ranked_rows, "source_group", "goodsname").items():
        latest = max(
            group, key=lambda row: (row["time"], -row["rank"], -row["saleprice"])
        )
        best = min((row["rank"], row["time"]) for row in group)
        expected.append(
            (*key, latest["time"], latest["rank"], latest["saleprice"], *best)
        )
    assert_rows_equal(boards.read_rank_board(store), expected)


def test_price_drops_are_independent_of_arrival_order(spark, odd_dir, tmp_path, store):
    deliver_out_of_order(
        spark,
        tmp_path,
        store,
        partial(alerts.start_price_drops, store=store),
        tables.read_staged(spark, odd_dir),
    )
    priced_rows = [
        row
        for row in load_timestamped_rows(odd_dir, "staged_products")
        if row["saleprice"] > 0
    ]
    expected = []
    for key, group in group_rows(priced_rows, "feed", "goodsname").items():
        history = sorted(
            (time, min(r["saleprice"] for r in rows))
            for (time,), rows in group_rows(group, "time").items()
        )
        for (prev_time, prev_price), (time, price) in zip(history, history[1:]):
            expected += [(*key, time, prev_time, prev_price, price)] * (
                5 * price <= 4 * prev_price
            )
    assert_rows_equal(alerts.read_price_drops(store), expected)


def test_late_row_retracts_alert_without_rewriting_older_partitions(
    spark, tmp_path, store
):
    def process_batch(*observations):
        rows = [
            ("pb", name, f"2025-06-{day} 12:00:00", price)
            for name, day, price in observations
        ]
        df = spark.createDataFrame(
            rows, "feed string, goodsname string, createdat string, saleprice int"
        )
        df.write.parquet(str(tmp_path / "input"), "append")
        alerts.start_price_drops(
            spark.readStream.schema(df.schema).parquet(str(tmp_path / "input")), store
        ).awaitTermination()
        return alerts.read_price_drops(store).select(
            "goodsname", F.day("previous_at"), F.day("createdat")
        )

    assert_rows_equal(
        process_batch(("a", 10, 100), ("a", 20, 80), ("b", 10, 100), ("b", 11, 50)),
        [("a", 10, 20), ("b", 10, 11)],
    )
    older_folders = store.folders(
        alerts.OBSERVATIONS, lambda partition: partition["day"] < "2025-06-15"
    )
    assert_rows_equal(
        process_batch(("a", 15, 90), ("b", 25, 40)), [("b", 10, 11), ("b", 11, 25)]
    )
    assert set(older_folders) < set(store.folders(alerts.OBSERVATIONS))
    assert_rows_equal(process_batch(("a", 15, 0)), [("b", 10, 11), ("b", 11, 25)])


def test_very_late_row_does_not_rewrite_other_products(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MAX_LOOSE_BATCHES", 2)
    schema = (
        "feed string, source_group string, goodsname string, createdat string, rank int, "
        "saleprice int"
    )
    input_dir = str(tmp_path / "input")
    board_store, drops_store = (
        BatchStore(spark, str(tmp_path / name)) for name in ("board", "drops")
    )
    state_tables = [
        (board_store, boards.RANK_BOARD),
        (drops_store, alerts.OBSERVATIONS),
        (drops_store, alerts.LATEST_PRICES),
    ]

    def process_batch(*observations) -> set[str]:
        """Run both queries on one batch and return the products for which rows were written."""
        batches_before = [
            {folder.split("/")[0] for folder in s.folders(table)}
            for s, table in state_tables
        ]
        rows = [
            ("rank", "food", name, f"{day} 12:00:00", *rest)
            for name, day, *rest in observations
        ]
        spark.createDataFrame(rows, schema).write.parquet(input_dir, "append")
        stream = spark.readStream.schema(schema).parquet(input_dir)
        boards.start_rank_board(stream, board_store).awaitTermination()
        alerts.start_price_drops(stream, drops_store).awaitTermination()
        return {
            row.goodsname
            for (store, table), old_batches in zip(state_tables, batches_before)
            for row in store.read(
                table,
                lambda partition: f"batch={partition['batch']}" not in old_batches,
            ).collect()
        }

    assert process_batch(("a", "2025-06-01", 5, 70), ("b", "2025-06-02", 6, 50)) == {
        "a",
        "b",
    }
    assert process_batch(("a", "2024-06-01", 1, 100)) == {"a"}
    assert_rows_equal(
        alerts.read_price_drops(drops_store).select("previous_price", "saleprice"),
        [(100, 70)],
    )

    # The third batch triggers compaction, which must not affect the results.
    process_batch(("a", "2025-01-01", 9, 80), ("b", "2025-06-03", 2, 40))
    assert (
        len(board_store.folders(boards.RANK_BOARD))
        == len(drops_store.folders(alerts.LATEST_PRICES))
        == 1
    )
    assert_rows_equal(
        boards.read_rank_board(board_store).select("rank", "best_rank"),
        [(5, 1), (2, 2)],
    )
    assert_rows_equal(
        alerts.read_price_drops(drops_store).select("previous_price", "saleprice"),
        [(100, 80), (50, 40)],
    )


def test_promoted_soldouts_join_is_independent_of_arrival_order(
    spark, odd_dir, tmp_path, store
):
    input_dfs = [
        tables.read_staged(spark, odd_dir, kind) for kind in (PRODUCT_KIND, FLAG_KIND)
    ]
    deliver_out_of_order(
        spark,
        tmp_path,
        store,
        partial(alerts.start_promoted_soldouts, store=store),
        *input_dfs,
    )
    sold_out = group_rows(
        [
            row
            for row in load_timestamped_rows(odd_dir, "staged_products")
            if row["issoldout"]
        ],
        "feed",
        "goodsname",
        "time",
    )
    flags = {
        (r["feed"], r["goodsname"], r["time"], (r["flagname"] or "").strip(" "))
        for r in load_timestamped_rows(odd_dir, "staged_flags")
    }
    assert_rows_equal(
        alerts.read_promoted_soldouts(store),
        [flag for flag in flags if flag[3] and flag[:3] in sold_out],
    )
