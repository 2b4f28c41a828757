"""Multi-stage pipeline entry points. Each is safe to rerun after an interruption at any point."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import run_concurrently
from holdfast.errors import MissingInputError
from holdfast.operators import campaigns, value
from holdfast.operators.campaigns import DEFAULT_CAMPAIGN, Campaign
from holdfast.operators.features import LABEL
from holdfast.plans import exports
from holdfast.plans.campaigns import publish_policies
from holdfast.plans.incremental import apply_order_changes
from holdfast.plans.modelling import SNAPSHOT_PREDICTIONS, train_and_export
from holdfast.plans.refresh import (
    MART_INPUTS,
    MartRefresh,
    refresh_warehouse,
    start_refresh,
)
from holdfast.sources.csv_output import read_export
from holdfast.sources.extracts import read_extract
from holdfast.sources.ingest import ingest_directory
from holdfast.sources.landing import LandingZone
from holdfast.sources.staged import read_delivered_scores
from holdfast.sources.warehouse import Warehouse


def csv_folder_to_dashboards(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Restore the landing zone's files as a drop folder, and run ``drop_folder_to_dashboards``."""
    folder = LandingZone(spark, source).restore()
    return drop_folder_to_dashboards(spark, folder, warehouse=warehouse)


def drop_folder_to_dashboards(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load a folder of CSV extracts, rebuild all marts and write the five dashboard exports.

    Only the orders and items are required; other missing or failed files are reported without
    failing the job. Returns the regional export, read back from CSV.
    """
    store = Warehouse(spark, warehouse)
    for ingest_result in ingest_directory(store, folder):
        if ingest_result.table_name in MART_INPUTS and not ingest_result.is_available:
            raise MissingInputError(f"cannot build the marts: {ingest_result.problem}")
    refresh = MartRefresh(store)
    refresh.publish_staging_views()
    refresh.finish()
    exports.export_dashboards(store)
    geo_state = store.mart("geo_state").read()
    return read_export(
        spark, store.output_path(exports.GEO_STATE.path), geo_state.schema
    )


def nightly_run(spark: SparkSession, source: str, *, warehouse: str) -> DataFrame:
    """Merge the source's change feed into a warehouse, refresh it and export the dashboards.

    Each step is also a standalone command. Returns a summary of each export, read back from CSV.
    """
    store = Warehouse.open(spark, warehouse)
    apply_order_changes(store, read_extract(spark, source, "order_changes"))
    refresh_warehouse(spark, warehouse)
    return exports.export_dashboards(
        store, read_delivered_scores(spark, source, optional=True)
    )


def retention_full_run(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Build the snapshot, train the churn model, evaluate campaigns and export the customer list.

    The campaigns target the holdout customers, whom the model did not see during training. The job
    is idempotent because every stage overwrites its output and the split is deterministic. Returns
    the evaluated policies.
    """
    store = Warehouse(spark, warehouse)
    refresh = start_refresh(store, source, extracts=["features_orders"])
    refresh.build(["churn_snapshot", "rfm_scored"])
    snapshot = store.mart("churn_snapshot").read()
    rfm_scores = store.mart("rfm_scored").read()
    predictions = train_and_export(store, snapshot, LABEL, SNAPSHOT_PREDICTIONS)
    audience = campaigns.build_campaign_audience(predictions, snapshot)
    customer_list = value.rfm_customers(rfm_scores, snapshot, predictions)
    policies, *_ = run_concurrently(
        spark,
        lambda: publish_policies(store, audience, campaign),
        lambda: exports.CHURN_SNAPSHOT.write(store, snapshot),
        lambda: exports.RFM_CUSTOMERS.write(store, customer_list),
    )
    return policies
