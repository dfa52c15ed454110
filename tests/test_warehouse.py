"""Tests for warehouse views, which are stored with the tables and reflect each load. Data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from paysieve.cli import main
from paysieve.plans import validation
from paysieve.plans.loading import DeliveryRejected
from paysieve.plans.warehouse import Warehouse, compute_daily_view_counts
from paysieve.schemas import APP_EVENTS, TABLE_SPECS
from paysieve.sources.csv_files import scan_table, table_path, write_csv
from tests.comparison import rows
from tests.traffic import traffic

CSV_FILES = {
    "users": "user_id,signup_at\n1,2026-01-01\n2,2026-01-01\n3,\n",
    "transactions": (
        "transaction_id,sender_user_id,receiver_user_id,amount,status,created_at\n"
        "a,1,2,5,pending,2026-01-02\na,1,2,5,completed,2026-01-03\nb,1,3,7,completed,2026-01-03\n"
    ),
    "app_events": (
        "event_id,user_id,event_type,event_ts\ne,1,login,2026-01-04\nf,4,login,2026-01-04\n"
    ),
}


def write_delivery(directory, **extra_lines):
    directory.mkdir()
    for name, content in CSV_FILES.items():
        (directory / f"{name}.csv").write_text(content + extra_lines.get(name, ""))
    return str(directory)


def test_views_are_published_once_and_reflect_each_accepted_load(
    spark, tmp_path, capsys
):
    warehouse_dir = tmp_path / "warehouse"
    writer = Warehouse(spark, str(warehouse_dir))
    reader = Warehouse(spark.newSession(), str(warehouse_dir))
    writer.load(write_delivery(tmp_path / "first"))
    writer.publish({"takings": "SELECT sum(amount) AS total FROM clean_transactions"})
    view_paths = sorted((warehouse_dir / "views").rglob("*"))
    assert rows(reader.sql("SELECT total FROM takings")) == [(5.0,)]

    extra_lines = {
        "users": "4,2026-01-02\n",
        "transactions": "c,4,1,10,failed,2026-01-03\n",
    }
    writer.load(write_delivery(tmp_path / "second", **extra_lines))
    with pytest.raises(DeliveryRejected):
        writer.load(write_delivery(tmp_path / "third", users="1,\n"))

    assert sorted((warehouse_dir / "views").rglob("*")) == view_paths
    assert rows(compute_daily_view_counts(reader)) == [
        ("clean_app_events", date(2026, 1, 4), 2, 2),
        ("clean_transactions", date(2026, 1, 3), 2, 2),
        ("clean_users", date(2026, 1, 1), 2, 2),
        ("clean_users", date(2026, 1, 2), 1, 1),
    ]
    assert main(["select", str(warehouse_dir), "SELECT total FROM takings"]) == 0
    assert "|15.0 " in capsys.readouterr().out

    single_day_df = reader.sql(
        "SELECT status FROM transactions WHERE day = DATE '2026-01-02'"
    )
    single_day_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out
    assert rows(single_day_df) == [("pending",)]


def test_gzip_delivery_matches_uncompressed_and_is_stored_as_zstd(spark, tmp_path):
    plain_dir = write_delivery(
        tmp_path / "plain", app_events='g,2,"two\nlines, ""quoted""",2026-01-05\n'
    )
    gzip_dir = tmp_path / "packed"
    for spec in TABLE_SPECS:
        write_csv(
            scan_table(spark, plain_dir, spec),
            table_path(str(gzip_dir), spec),
            gzip=True,
        )
    assert {part.suffix for part in gzip_dir.rglob("part-*")} == {".gz"}

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    expected = [rows(table) for table in warehouse.load(plain_dir)]
    assert [rows(table) for table in warehouse.load(str(gzip_dir))] == expected
    parquet_metadata = map(
        pq.read_metadata, tmp_path.glob("warehouse/load-*/**/part-*.parquet")
    )
    assert {
        metadata.row_group(0).column(0).compression for metadata in parquet_metadata
    } == {"ZSTD"}


def test_key_check_shuffles_hashes_and_flags_only_duplicates(spark):
    key_expr = "CASE WHEN id < 20002 THEN sha2(string(id % 20000), 512) END AS event_id"
    events_df = spark.range(20_005).selectExpr("id", key_expr)
    with traffic(spark) as io_metrics:
        duplicates = (
            validation.check_keys(events_df, APP_EVENTS, None)
            .filter("repeated_key")
            .collect()
        )
    assert sorted(row.id for row in duplicates) == [0, 1, 20_000, 20_001]
    assert 0 < io_metrics["shuffled_bytes"] < 30 * 20_000
