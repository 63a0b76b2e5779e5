"""Tests for incrementally loaded tables and the shared working directory."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cartwake import workspace
from cartwake.operators import skew
from cartwake.plans import sql
from cartwake.plans.merges import CustomerTable, EventTable
from cartwake.schemas import COUNT, TEXT, struct_of
from cartwake.session import settings
from cartwake.sources import tables
from cartwake.sources.keyed_table import KeyedTable
from cartwake.sources.storage import Storage
from tests.compare import assert_matches_sql
from tests.shop import (
    at,
    cart,
    customer,
    make_customers_df,
    make_events_df,
    collect_sorted_rows,
    work_measured,
)

KEY_VALUE_SCHEMA = struct_of(key=TEXT, value=COUNT)


def make_key_value_df(spark, values):
    return workspace.create_local_df(spark, list(values.items()), KEY_VALUE_SCHEMA)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def test_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2),
        {},
    )
    rng = random.Random(0)
    for load_index in range(7):
        affected_keys = rng.sample(["a", "b", "c", "", None], 3)
        old_values = {
            key: expected.pop(key) for key in affected_keys if key in expected
        }
        new_values = {key: rng.choice([0, 1, None]) for key in affected_keys[1:]}
        expected |= new_values
        table.replace(
            f"load-{load_index}",
            make_key_value_df(spark, old_values),
            make_key_value_df(spark, new_values),
        )
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            make_key_value_df(spark, expected)
        )

    def get_active_folders():
        return set(map(str, tmp_path.glob("version=*"))) - set(
            table.superseded_folders()
        )

    assert len(get_active_folders()) == 3
    table.compact()
    (compacted_folder,) = get_active_folders()
    assert collect_sorted_rows(
        spark.read.parquet(compacted_folder), "key", "value"
    ) == collect_sorted_rows(make_key_value_df(spark, expected))


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.append(
        "first", make_key_value_df(spark, {"same": 1, "changed": 1, "gone": 1})
    )
    table.replace(
        "second", table.read(), make_key_value_df(spark, {"same": 1, "changed": 2})
    )
    changes = collect_sorted_rows(table.changes("second"))
    assert changes == [("changed", 1, -1), ("changed", 2, 1), ("gone", 1, -1)]
    assert collect_sorted_rows(table.lookup(lambda rows: rows.where("value = 1"))) == [
        ("same", 1)
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.merge("first", make_key_value_df(spark, {None: 1}), add_up)

    def raise_storage_error(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(Storage, "make_marker", raise_storage_error)
        table.merge("second", make_key_value_df(spark, {None: 10}), add_up)
    assert collect_sorted_rows(table.read()) == [(None, 1)]
    for _ in range(2):
        table.merge("second", make_key_value_df(spark, {None: 10}), add_up)
    assert collect_sorted_rows(table.read()) == [(None, 11)]


def test_stale_writer_fails_without_overwriting_and_succeeds_on_retry(spark, tmp_path):
    writer_a, writer_b = [
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]) for _ in range(2)
    ]
    writer_a.merge("first", make_key_value_df(spark, {"a": 1}), add_up)
    writer_b.merge("second", make_key_value_df(spark, {"a": 10}), add_up)
    with pytest.raises(FileExistsError, match="again"):
        writer_a.merge("third", make_key_value_df(spark, {"a": 100}), add_up)
    writer_a.merge("third", make_key_value_df(spark, {"a": 100}), add_up)
    assert (
        collect_sorted_rows(writer_a.read())
        == collect_sorted_rows(writer_b.read())
        == [("a", 111)]
    )


def test_reopened_table_skips_uncommitted_loads_without_listing_history(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2)

    def record_listing(storage, folder):
        listed_folders.add(folder)
        return original_names(storage, folder)

    listed_folders = set()
    original_names = Storage.names
    monkeypatch.setattr(Storage, "names", record_listing)
    # Simulate log entries that are truncated or have no commit marker.
    for version, uncommitted_entry in [
        (1, ""),
        (2, "lost\n[[1,"),
        (4, "lost\n[[3, 2], [4, 1]]"),
    ]:
        Storage(spark, str(tmp_path)).write_note(
            f"{tmp_path}/log/{version}", uncommitted_entry
        )
        for _ in range(2):
            open_table().append(
                f"load{version}", make_key_value_df(spark, {str(version): version})
            )
    assert collect_sorted_rows(open_table().read(), "value") == [(1,), (2,), (4,)]
    assert open_table().superseded_folders() == [
        f"{tmp_path}/version={old_version}" for old_version in (1, 2)
    ]
    assert listed_folders == {
        f"{tmp_path}/loads/load{version}" for version in (1, 2, 4)
    }


def test_table_with_missing_log_is_not_treated_as_empty(spark, tmp_path):
    Storage(spark, str(tmp_path)).make_marker(f"{tmp_path}/loads/first/v1")
    with pytest.raises(FileNotFoundError, match="no log"):
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).append(
            "second", make_key_value_df(spark, {"a": 1})
        )


def make_loads_with_replay(rows, sequence_col):
    """Hash-partition rows into three loads regardless of date, and repeat one load."""
    return [
        rows.where(pmod(F.hash(sequence_col), lit(3)) == bucket)
        for bucket in (2, 0, 2, 1)
    ]


def test_customer_upsert_handles_out_of_order_and_replayed_loads(
    spark, odd_dir, tmp_path
):
    customers_df = tables.customers(spark, odd_dir)
    table = CustomerTable(spark, str(tmp_path))
    for load_df in make_loads_with_replay(customers_df, "record_seq"):
        table.merge(load_df)
    assert_matches_sql(table.read(), sql.CUSTOMER_MASTER_UPSERT, odd_dir)
    assert (
        collect_sorted_rows(table.rejected())
        == collect_sorted_rows(customers_df.where("user_id IS NULL"))
        != []
    )


def test_event_merge_handles_out_of_order_and_replayed_loads(spark, odd_dir, tmp_path):
    table = EventTable(spark, str(tmp_path))
    for load_df in make_loads_with_replay(tables.activity(spark, odd_dir), "event_seq"):
        table.merge(load_df)
    assert_matches_sql(table.read(), sql.ACTIVITY_DEDUP_MERGE, odd_dir)


def test_different_load_with_same_sequence_numbers_is_not_skipped(spark, tmp_path):
    table = CustomerTable(spark, str(tmp_path))
    table.merge(make_customers_df(spark, [customer("a", region="US"), customer("b")]))
    table.merge(
        make_customers_df(
            spark, [customer("a", region="EU", landed_at=at(1)), customer("c")]
        )
    )
    expected = [("a", "EU", 2), ("b", None, 1), ("c", None, 1)]
    assert collect_sorted_rows(table.read(), "user_id", "region", "records") == expected


def test_reprocessing_day_after_late_file_does_not_double_count(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    initial_events = [cart(0, "a"), cart(0, "b")]
    table.merge(make_events_df(spark, initial_events))
    table.merge(
        make_events_df(spark, [*initial_events, cart(0, "b"), cart(1e-6 / 60, "b")])
    )
    assert collect_sorted_rows(table.read(), "event_seq", "deliveries") == [
        (1, 1),
        (2, 2),
        (4, 1),
    ]


def test_unique_events_are_merged_and_read_without_shuffle(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    table = EventTable(spark, str(tmp_path))
    unique_events = [
        cart(0, "a", product_name=rng.randbytes(500).hex()) for _ in range(2000)
    ]
    events_df = make_events_df(
        spark, [*unique_events, unique_events[0], unique_events[-1]]
    )
    with work_measured(spark) as metrics:
        table.merge(events_df.where("event_seq <= 1000"))
        table.merge(events_df.where("event_seq > 1000"))
        actual = sorted(
            (row.event_seq, row.deliveries) for row in table.read().collect()
        )
    assert actual == [(1, 2), *[(seq, 1) for seq in range(2, 2000)], (2000, 2)]
    assert (
        0 < metrics.bytes < sum(len(row["product_name"]) for row in unique_events) / 4
    )


@pytest.mark.parametrize("words", [1, 1024])
def test_failure_between_delivery_and_event_commits_loses_no_data(
    spark, tmp_path, monkeypatch, words
):
    def fail_on_events_commit(storage, marker_path):
        if marker_path.startswith(f"{tmp_path}/events"):
            raise OSError("storage is gone")
        original_make_marker(storage, marker_path)

    monkeypatch.setattr(skew, "_SIEVE_WORDS", words)
    table = EventTable(spark, str(tmp_path))
    original_make_marker = Storage.make_marker
    events_df = make_events_df(spark, [cart(0, f"u{i % 60}") for i in range(80)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(Storage, "make_marker", fail_on_events_commit)
        table.merge(events_df.where("event_seq > 30"))
    table.merge(events_df.where("event_seq <= 35"))
    table.merge(events_df.where("event_seq > 30"))
    actual = sorted((row.event_seq, row.deliveries) for row in table.read().collect())
    assert actual == [(seq, 2 if seq <= 20 else 1) for seq in range(1, 61)]


def test_single_key_lookup_scans_small_fraction_of_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], cluster_by="key"
    )
    large_df = spark.range(1_000_000, numPartitions=2).selectExpr(
        "string(id) AS key", "id AS value"
    )
    table.append("first", large_df)
    pruning_predicate = table.near(make_key_value_df(spark, {"77": 0}))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.lookup(lambda rows: rows.where(pruning_predicate))
        assert ("77", 77) in result_df.collect()
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def mock_cluster_session(**conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = mock_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_folder_path(configured_session, "lake").startswith(
        "hdfs:///shared/cartwake/lake-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_cluster_session())


def test_cleanup_deletes_intermediate_data_and_keeps_stored_tables(spark):
    def exists(df):
        return Storage(spark, df.inputFiles()[0]).exists(df.inputFiles()[0])

    with workspace.temporary_steps(spark):
        intermediate_df = workspace.materialize(spark.range(3))
        result_df = workspace.stored(intermediate_df, "result")
        assert exists(intermediate_df)
    assert not exists(intermediate_df)
    assert result_df.count() == 3


def test_storing_table_preserves_other_files_in_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for row_count in (5, 2):
        assert (
            workspace.stored(spark.range(row_count), "list", str(tmp_path)).count()
            == row_count
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"
