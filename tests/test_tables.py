from pathlib import Path
from types import SimpleNamespace

import pytest

from factorloom.operators.lookups import create_local_df
from factorloom.plans.writes import append_newer, insert_missing
from factorloom.queries.sandbox import Sandbox
from factorloom.schemas import RAW, RAW_BY_RUN, SIGNALS
from factorloom.session import CHECKPOINT_DIR_KEY, make_scratch_path, get_shared_dir
from factorloom.sources.database import DatabaseTable, create_embedded_database
from factorloom.sources.tables import ConcurrentWriteError, ParquetTable
from tests.builders import INF, NAN, month, make_raw_df, make_raw_row
from tests.compare import assert_rows_equal

JAN_A, FEB_A, FEB_B, MAR_A = (
    make_raw_row(month(m), ticker)
    for m, ticker in ((1, "A"), (2, "A"), (2, "B"), (3, "A"))
)


@pytest.fixture(params=[True, False], ids=["partitioned", "unpartitioned"])
def parquet(new_table, request) -> ParquetTable:
    return new_table("raw", RAW, partitioned=request.param)


@pytest.fixture
def database(spark) -> DatabaseTable:
    return DatabaseTable(spark, create_embedded_database(spark), "raw_rows", RAW)


@pytest.fixture(params=["partitioned", "unpartitioned", "database"])
def table(new_table, database, request):
    return (
        database
        if request.param == "database"
        else new_table("raw", RAW, partitioned=request.param == "partitioned")
    )


def _list_table_files(table: ParquetTable) -> set[Path]:
    return {path for path in Path(table.path).rglob("*") if path.is_file()}


def test_missing_table_reads_as_empty_and_accepts_all_rows(spark, table):
    assert table.latest_date() is None
    assert (
        table.read().dtypes == make_raw_df(spark, []).dtypes and table.read().isEmpty()
    )
    assert append_newer(table, make_raw_df(spark, [JAN_A, FEB_B, MAR_A])) == 3
    assert table.latest_date() == month(3)


def test_append_newer_writes_only_rows_after_table_high_watermark(spark, table):
    table.append(make_raw_df(spark, [FEB_A]))
    incoming_df = make_raw_df(spark, [JAN_A, FEB_B, MAR_A])
    assert (append_newer(table, incoming_df), append_newer(table, incoming_df)) == (
        1,
        0,
    )
    assert_rows_equal(table.read(), [FEB_A, MAR_A])


def test_edge_case_values_round_trip_and_non_finite_values_become_null(spark, table):
    rows = [
        (month(1), " é😀 ", None, 1e308, 2**63 - 1, 5e-324, -1.0),
        (month(1), "x" * 40_000, "", None, -(2**63), 0.1 + 0.2, None),
        (month(1), "A", "'; --", 0.0, None, None, None),
        (month(1), "A ", "b", 1.0, 0, None, None),
    ]
    table.append(make_raw_df(spark, [*rows, (month(2), "N", None, NAN, 1, INF, -INF)]))
    assert set(map(tuple, table.read().collect())) == {
        *rows,
        (month(2), "N", None, None, 1, None, None),
    }


def test_replace_overwrites_all_rows(spark, table):
    table.append(make_raw_df(spark, [JAN_A, MAR_A]))
    assert table.replace(table.read().filter("month(trade_date) = 1")) == 1
    assert_rows_equal(table.read(), [JAN_A])
    assert table.replace(make_raw_df(spark, [])) == 0
    assert table.latest_date() is None


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(make_raw_df(spark, [JAN_A]))
    failing_expr = "IF(ticker = 'B', raise_error('lost'), volume) AS volume"
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(
            make_raw_df(spark, [FEB_A, FEB_B, MAR_A])
            .repartition(3)
            .selectExpr("* EXCEPT (volume)", failing_expr)
        )
    assert_rows_equal(table.read(), [JAN_A])


def test_uncommitted_write_is_not_visible_to_readers(spark, parquet, monkeypatch):
    parquet.append(make_raw_df(spark, [JAN_A]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("factorloom.sources.folders.Folder.create_text", lambda *_: 1 / 0)
        parquet.append(make_raw_df(spark, [FEB_A]))
    assert parquet.latest_date() == month(1) and len(parquet.unused_folders()) == 1
    assert append_newer(parquet, make_raw_df(spark, [FEB_A])) == 1
    assert_rows_equal(parquet.read(), [JAN_A, FEB_A])


def test_empty_append_is_a_no_op(spark, parquet):
    parquet.append(make_raw_df(spark, [JAN_A]), "first")
    files_before = _list_table_files(parquet)
    assert parquet.append(make_raw_df(spark, []), "second") == 0
    assert (_list_table_files(parquet), parquet.version(), parquet.labels()) == (
        files_before,
        1,
        ["first"],
    )


def test_replace_dates_preserves_other_dates_and_earlier_snapshots(spark, parquet):
    parquet.append(make_raw_df(spark, [JAN_A, FEB_A, MAR_A]))
    snapshot_df = parquet.read()
    files_before = _list_table_files(parquet)
    parquet.replace_dates(make_raw_df(spark, [FEB_B]), [month(2), month(3)])
    assert_rows_equal(parquet.read(), [JAN_A, FEB_B])
    assert_rows_equal(parquet.read([month(2), month(9)]), [FEB_B])
    assert_rows_equal(snapshot_df, [JAN_A, FEB_A, MAR_A])
    assert parquet.latest_date() == month(2) and files_before <= _list_table_files(
        parquet
    )
    assert len(parquet.unused_folders()) == (2 if parquet.partitioned else 1)


def test_small_scratch_table_rewrites_only_replaced_partition(spark, small_data_dir):
    raw_table = Sandbox(spark, small_data_dir).raw_copy()
    latest_df = raw_table.read([raw_table.latest_date()])
    raw_table.replace_dates(latest_df, [raw_table.latest_date()])
    assert_rows_equal(raw_table.written_since(1), latest_df)


def test_table_supports_partition_and_schema_evolution(spark, new_table):
    new_table("raw", RAW, partitioned=False).append(make_raw_df(spark, [JAN_A]))
    evolved_table = new_table("raw", RAW_BY_RUN)
    evolved_table.append(create_local_df(spark, [(*FEB_A, month(3, 3))], RAW_BY_RUN))
    assert_rows_equal(evolved_table.read(), [(*JAN_A, None), (*FEB_A, month(3, 3))])
    assert_rows_equal(evolved_table.written_since(1), [(*FEB_A, month(3, 3))])


def test_replace_overwrites_schema(spark, new_table):
    new_table("shared", RAW).append(make_raw_df(spark, [JAN_A]))
    signal = (month(2), "A", 0.5, 1, "BUY")
    new_table("shared", SIGNALS).replace(create_local_df(spark, [signal], SIGNALS))
    assert_rows_equal(new_table("shared", SIGNALS).read(), [signal])


def test_append_rejects_null_trade_date(spark, parquet):
    with pytest.raises(ValueError, match="without a trade_date"):
        parquet.append(make_raw_df(spark, [JAN_A, make_raw_row(None, "A")]))
    assert not _list_table_files(parquet)


def test_concurrent_write_fails_for_slower_writer(spark, new_table, monkeypatch):
    slow_writer = new_table("raw", RAW)
    fast_writer = new_table("raw", RAW)
    original_save = slow_writer._save

    def save_after_concurrent_commit(*args):
        fast_writer.append(make_raw_df(spark, [FEB_B]))
        return original_save(*args)

    monkeypatch.setattr(slow_writer, "_save", save_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(make_raw_df(spark, [FEB_A]))
    assert_rows_equal(fast_writer.read(), [FEB_B])


def test_insert_missing_does_not_update_existing_rows(spark, parquet):
    parquet.append(make_raw_df(spark, [FEB_A]))
    incoming_df = make_raw_df(spark, [JAN_A, make_raw_row(month(2), "A", 9.0), FEB_B])
    assert (
        insert_missing(parquet, incoming_df),
        insert_missing(parquet, incoming_df),
    ) == (2, 0)
    assert_rows_equal(parquet.read(), [JAN_A, FEB_A, FEB_B])


def test_task_retry_during_staging_does_not_duplicate_database_rows(
    spark, database, monkeypatch
):
    original_save = database._save
    pending_retries = [True]

    def save_with_one_retry(df, name, mode):
        original_save(df, name, mode)
        if pending_retries and pending_retries.pop():
            original_save(df.limit(1), name, "append")

    monkeypatch.setattr(database, "_save", save_with_one_retry)
    assert database.append(make_raw_df(spark, [JAN_A, FEB_A])) == 2
    assert_rows_equal(database.read(), [JAN_A, FEB_A])


def test_database_read_partitions_are_balanced_when_all_rows_share_a_date(
    spark, database
):
    database.append(
        make_raw_df(spark, [make_raw_row(month(1), f"T{i}") for i in range(800)])
    )
    partition_sizes = [
        row[1]
        for row in database.read()
        .selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    assert len(partition_sizes) == database.connections and max(partition_sizes) < 150


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert make_scratch_path(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY) + "/work-"
    )


def test_cluster_session_rejects_local_dir_fallback_and_embedded_database():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)
    with pytest.raises(RuntimeError, match="embedded database"):
        create_embedded_database(cluster_session)
