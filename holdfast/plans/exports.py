"""Jobs that export the marts as sorted CSV for modelling and dashboards, and check the output."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.concurrency import map_concurrently
from holdfast.frames import require_columns, stack
from holdfast.functions.arithmetic import total
from holdfast.operators import value
from holdfast.operators.features import FEATURES, LABEL
from holdfast.plans.refresh import start_refresh
from holdfast.schemas import SCORES
from holdfast.sources.csv_input import read_csv_columns
from holdfast.sources.csv_output import export_csv, read_export
from holdfast.sources.staged import read_delivered_scores
from holdfast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Export:
    """Definition of a CSV export.

    ``path`` is relative to the output folder. ``control`` is the column summed for reconciliation.
    """

    path: str
    order_by: Sequence[str]
    control: str
    columns: Sequence[str]

    @property
    def file_name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def select_from(self, df: DataFrame) -> DataFrame:
        """Select the export's columns from ``df``, raising an error if any are missing."""
        require_columns(df.columns, self.columns, f"the table for {self.file_name}")
        return df.select(*self.columns)

    def write(
        self, warehouse: Warehouse, df: DataFrame, folder: str | None = None
    ) -> DataFrame:
        """Overwrite the export with ``df`` and return the rows read back from CSV."""
        df = self.select_from(df)
        path = f"{folder or warehouse.output_path()}/{self.path}"
        export_csv(df, path, self.order_by)
        return read_export(warehouse.spark, path, df.schema)


_SCORES = ("r", "f", "m", "rfm_sum")
RFM_SCORED = Export(
    "rfm_scored.csv",
    ["cust_uid"],
    "monetary",
    ["cust_uid", "recency_days", "frequency", "monetary", *_SCORES],
)
CLV_PROXY = Export(
    "clv_proxy.csv",
    ["cust_uid", "as_of_date"],
    "clv_90d",
    ["cust_uid", "as_of_date", "clv_90d"],
)
CHURN_FEATURES = Export(
    "churn_features.csv", ["cust_uid"], "monetary", ["cust_uid", *FEATURES]
)
CHURN_SNAPSHOT = Export(
    "churn_snapshot.csv",
    ["cust_uid"],
    "monetary",
    ["cust_uid", "snapshot_date", LABEL, *FEATURES],
)
ORDERS_DAILY = Export(
    "bi_exports/bi_orders_daily.csv",
    ["d"],
    "gmv",
    [
        "d",
        "orders",
        "gmv",
        "ontime_rate",
        "late_rate",
        "avg_review",
        "heavy_bulky_share",
    ],
)
SELLER_PARETO = Export(
    "bi_exports/bi_seller_pareto.csv",
    ["rank", "seller_id"],
    "gmv",
    ["seller_id", "state", "gmv", "rank", "cumulative_share"],
)
GEO_STATE = Export(
    "bi_exports/bi_geo_state.csv",
    ["state"],
    "cust_share",
    ["state", "cust_share", "seller_share", "gmv_share", "desert_index"],
)
REVIEW_SCORES = Export(
    "bi_exports/bi_law3_scores.csv",
    ["ontime_flag", "review_score"],
    "n",
    ["ontime_flag", "review_score", "n", "pct"],
)
RFM_CUSTOMERS = Export(
    "bi_exports/bi_rfm_customers.csv",
    ["cust_uid"],
    "rfm_sum",
    ["cust_uid", *_SCORES, "aov", "ontime_rate", "heavy_bulky_share", "churn_prob"],
)

# Exports written directly from a mart, keyed by mart name.
MODEL_EXPORTS = {
    "rfm_scored": RFM_SCORED,
    "clv_proxy": CLV_PROXY,
    "churn_features": CHURN_FEATURES,
    "churn_snapshot": CHURN_SNAPSHOT,
}
DASHBOARD_EXPORTS = {
    "bi_orders_daily": ORDERS_DAILY,
    "seller_pareto": SELLER_PARETO,
    "geo_state": GEO_STATE,
    "law3_scores": REVIEW_SCORES,
}

ExportData = tuple[Export, DataFrame]


def _write_exports(
    warehouse: Warehouse, datasets: Sequence[ExportData], folder: str | None = None
) -> list[ExportData]:
    """Write the exports and read them back. Nothing is written if any input lacks a column."""
    for export, df in datasets:
        export.select_from(df)

    def write_export(dataset: ExportData) -> ExportData:
        export, df = dataset
        return export, export.write(warehouse, df, folder)

    return map_concurrently(warehouse.spark, write_export, datasets)


def _read_mart_exports(
    warehouse: Warehouse, exports: dict[str, Export]
) -> list[ExportData]:
    return [(export, warehouse.mart(name).read()) for name, export in exports.items()]


def _build_dashboard_exports(
    warehouse: Warehouse, predictions: DataFrame | None
) -> list[ExportData]:
    rfm_scores = RFM_SCORED.select_from(warehouse.mart("rfm_scored").read())
    snapshot = CHURN_SNAPSHOT.select_from(warehouse.mart("churn_snapshot").read())
    customers = value.rfm_customers(rfm_scores, snapshot, predictions)
    return [
        *_read_mart_exports(warehouse, DASHBOARD_EXPORTS),
        (RFM_CUSTOMERS, customers),
    ]


def _export_summary_columns(export: Export, exported_df: DataFrame) -> list[Column]:
    """Return expressions for an export's file name, header, row count and null field count."""
    return [
        F.lit(export.file_name).alias("file_name"),
        F.lit(",".join(exported_df.columns)).alias("header_line"),
        F.count("*").alias("row_count"),
        sum(F.count_if(F.isnull(name)) for name in exported_df.columns).alias(
            "null_fields"
        ),
    ]


def _load_scores(
    spark: SparkSession, source: str | None, scores_path: str | None
) -> DataFrame | None:
    if scores_path:
        return read_csv_columns(spark, scores_path, SCORES, optional=True)
    return read_delivered_scores(spark, source, optional=True) if source else None


def export_model_marts(warehouse: Warehouse) -> DataFrame:
    """Export the four modelling marts and return a summary of each, read back from CSV."""
    row_position = F.struct("_metadata.file_name", F.monotonically_increasing_id())
    return stack(
        exported_df.withColumn("place", row_position).select(
            F.lit(export.file_name).alias("file_name"),
            F.lit(",".join(exported_df.columns)).alias("header_line"),
            F.count("*").alias("row_count"),
            F.min_by("cust_uid", "place").alias("first_cust_uid"),
            F.max_by("cust_uid", "place").alias("last_cust_uid"),
            total(export.control).alias("control_total"),
        )
        for export, exported_df in _write_exports(
            warehouse, _read_mart_exports(warehouse, MODEL_EXPORTS)
        )
    )


def export_dashboards(
    warehouse: Warehouse, predictions: DataFrame | None = None
) -> DataFrame:
    """Export the five dashboard datasets and return a summary of each, read back from CSV."""
    return stack(
        exported_df.select(
            *_export_summary_columns(export, exported_df),
            total(export.control).alias("control_total"),
        )
        for export, exported_df in _write_exports(
            warehouse, _build_dashboard_exports(warehouse, predictions)
        )
    )


def export_published_dashboards(
    spark: SparkSession,
    warehouse: str,
    *,
    scores_source: str | None = None,
    scores_path: str | None = None,
) -> DataFrame:
    """Write the five dashboard exports from the published marts without rebuilding them."""
    store = Warehouse.open(spark, warehouse)
    return export_dashboards(store, _load_scores(spark, scores_source, scores_path))


def export_published_marts(
    spark: SparkSession,
    warehouse: str,
    *,
    folder: str | None = None,
    scores_source: str | None = None,
    scores_path: str | None = None,
) -> DataFrame:
    """Write all nine exports from the published marts without rebuilding them.

    Files are written to ``folder``, which defaults to the warehouse's ``outputs``. Optional churn
    scores are read from a source folder or a CSV file. The recency and score totals in the result
    indicate which reference date and scoring method each export was built with.
    """
    store = Warehouse.open(spark, warehouse)
    dashboard_exports = _build_dashboard_exports(
        store, _load_scores(spark, scores_source, scores_path)
    )

    def sum_existing_columns(df: DataFrame, *columns: str) -> Column:
        return total(
            sum((F.col(c) for c in columns if c in df.columns), F.lit(0)), "bigint"
        )

    return stack(
        exported_df.select(
            *_export_summary_columns(export, exported_df),
            sum_existing_columns(exported_df, "recency_days").alias("recency_total"),
            sum_existing_columns(exported_df, "r", "f", "m").alias("score_total"),
        )
        for export, exported_df in _write_exports(
            store, _read_mart_exports(store, MODEL_EXPORTS) + dashboard_exports, folder
        )
    )


def export_model_csvs(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build the four modelling marts, export them to ``outputs`` and return a summary."""
    store = Warehouse(spark, warehouse)
    start_refresh(store, source, extracts=["features_orders"]).build(MODEL_EXPORTS)
    return export_model_marts(store)


def export_bi_csvs(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    scores_path: str | None = None,
) -> DataFrame:
    """Build the dashboard marts, export them to ``outputs/bi_exports`` and return a summary.

    Churn scores are read from the CSV file at ``scores_path`` (e.g. model predictions) if given,
    otherwise from the source. They are optional: without them the customer list has no churn
    probabilities.
    """
    store = Warehouse(spark, warehouse)
    refresh = start_refresh(
        store, source, extracts=["features_orders", "order_items_clean"]
    )
    refresh.build([*DASHBOARD_EXPORTS, "rfm_scored", "churn_snapshot"])
    return export_dashboards(store, _load_scores(spark, source, scores_path))
