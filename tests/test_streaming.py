"""Tests for streaming jobs, including failure recovery and late-arriving data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast import schemas
from holdfast.errors import BadDataError
from holdfast.operators.staging import stage_orders
from holdfast.plans import incremental_sql, marts_sql, streams, streams_sql
from holdfast.sources import tables
from holdfast.sources.tables import Table
from holdfast.streaming import buckets, customers, revenue
from tests import samples
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import order

JOBS = {
    streams.stream_clean_orders: streams_sql.CLEAN_ORDERS,
    streams.stream_order_changes: incremental_sql.LATEST_CHANGES,
    streams.stream_order_payment_match: streams_sql.PAYMENT_STATUS,
    streams.stream_daily_kpis: marts_sql.DAILY_KPIS,
    streams.stream_rolling_revenue: streams_sql.ROLLING_REVENUE,
    streams.stream_seller_gmv: streams_sql.SELLER_GMV_BY_STATE,
    streams.stream_customer_rfm: streams_sql.CUSTOMER_TOTALS,
    streams.stream_churn_alerts: streams_sql.CHURN_ALERTS,
}


@pytest.fixture(scope="module")
def resumed(spark, odd_source, tmp_path_factory):
    """Fail each job just after it writes its second micro-batch, then restart it.

    Spark has not committed that batch to the checkpoint, so it replays it. Tables are also
    compacted as often as possible. Returns a mapping from each job to a future for its result.
    """
    original_publish = Table._publish
    roots_to_fail = set()

    def publish_then_fail(table, version, note=None):
        original_publish(table, version, note)
        root = table.path.removeprefix("file:").rsplit("/", 2)[0]
        if root in roots_to_fail and (note or {}).get("batch_id") == 1:
            roots_to_fail.discard(root)
            raise RuntimeError("stopped by the test")

    def fail_and_restart(job, root):
        roots_to_fail.add(root)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, odd_source, warehouse=root)
        return job(spark, odd_source, warehouse=root)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Table, "_publish", publish_then_fail)
        patch.setattr(tables, "MAX_PATCHES", 1)
        patch.setattr(tables, "MAX_FOLDERS", 1)
        roots = {job: str(tmp_path_factory.mktemp("stream")) for job in JOBS}
        return {
            job: pool.submit(fail_and_restart, job, root) for job, root in roots.items()
        }


@pytest.mark.parametrize("job", JOBS)
def test_failed_stream_resumes_without_data_loss_or_duplicates(
    resumed, odd_source, job
):
    assert_matches_sql(resumed[job].result(), JOBS[job], odd_source)


def test_quarantines_null_key_rows_and_restores_spark_conf(
    spark, odd_source, warehouse
):
    original_conf = spark.conf.getAll
    streams.stream_clean_orders(spark, odd_source, warehouse=warehouse.root)
    quarantined_df = warehouse.table("quarantine", "live_orders").read().drop("reason")
    null_key_sql = "FROM features_orders WHERE (order_id || cust_uid || order_purchase_timestamp) IS NULL"
    assert_matches_sql(quarantined_df, null_key_sql, odd_source)
    assert warehouse.table("live", "orders").note()["batch_id"] == 2
    assert spark.conf.getAll == original_conf


def test_rerun_reads_only_new_files_in_directory(spark, warehouse, tmp_path):
    input_dir = tmp_path / "features_orders.parquet"
    input_dir.mkdir()
    for file_indices in (range(1), range(1, 4)):
        for n in file_indices:
            arrow_table = samples.to_arrow_table(
                "features_orders", [order(f"o{n}", "A", "2018-01-01", 10)]
            )
            pq.write_table(arrow_table, input_dir / f"{n}.parquet")
        daily_kpis = streams.stream_daily_kpis(
            spark, str(tmp_path), warehouse=warehouse.root
        )
        assert_rows_equal(daily_kpis.select("orders"), [(file_indices.stop,)])


def test_single_file_directory_is_split_into_micro_batches(spark, warehouse, tmp_path):
    (tmp_path / "features_orders.parquet").mkdir()
    arrow_table = samples.to_arrow_table(
        "features_orders", [order(f"o{n}", "A", "2018-01-01") for n in range(48)]
    )
    pq.write_table(
        arrow_table, tmp_path / "features_orders.parquet" / "first day.parquet"
    )
    daily_kpis = streams.stream_daily_kpis(
        spark, str(tmp_path), warehouse=warehouse.root
    )
    assert_rows_equal(daily_kpis.select("orders"), [(48,)])
    assert warehouse.table("live", "daily_kpis").note()["batch_id"] == 2


def test_order_lookup_table_is_built_once(spark, odd_source, warehouse):
    for _ in range(2):
        streams.stream_seller_gmv(spark, odd_source, warehouse=warehouse.root)
    assert (
        warehouse.table("state", "features_orders_for_seller_gmv").version_number() == 1
    )


def test_pruning_filter_limits_rows_scanned_for_small_batch(spark, warehouse):
    orders = spark.range(200_000).selectExpr(
        "string(id) AS order_id", "'SP' AS cust_state"
    )
    table = warehouse.table("state", "destinations")
    lookup_df = table.replace(revenue.order_destinations(orders), rows_per_file=5000)
    batch_df = buckets.with_bucket(orders.limit(3), "order_id")
    pruned_df = lookup_df.filter(buckets.build_pruning_filter(batch_df))
    assert {"0", "1", "2"} <= {row.order_id for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 30_000


def test_overwritten_single_file_source_raises(spark, warehouse, tmp_path):
    source = samples.write_source(tmp_path / "source")
    streams.stream_daily_kpis(spark, source, warehouse=warehouse.root)
    samples.write_source(
        tmp_path / "source", features_orders=[order("o1", "A", "2018-01-01")]
    )
    with pytest.raises(BadDataError, match="has changed"):
        streams.stream_daily_kpis(spark, source, warehouse=warehouse.root)


def test_churn_alerts_update_with_event_time_and_late_arriving_orders(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    alerts, *state_tables = (
        warehouse.table("live", name) for name in ("alerts", "spells", "timers")
    )

    def process_order(row):
        pq.write_table(
            samples.to_arrow_table("features_orders", [row]),
            input_dir / f"{row['order_id']}.parquet",
        )
        order_stream = spark.readStream.schema(schemas.ORDERS).parquet(str(input_dir))
        writer = customers.churn_alerts(
            stage_orders(order_stream), alerts, *state_tables
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return alerts.read().select("cust_uid", "alert_day", "returned_day")

    assert_rows_equal(process_order(order("first", "A", "2018-01-01")), [])
    assert_rows_equal(
        process_order(order("moves the clock", None, "2018-04-01")),
        [("A", date(2018, 4, 1), None)],
    )
    assert_rows_equal(
        process_order(order("return", "A", "2018-05-01")),
        [("A", date(2018, 4, 1), date(2018, 5, 1))],
    )
    assert_rows_equal(
        process_order(order("late and closes the gap", "A", "2018-03-01")), []
    )
