"""Resumable full refresh of the staging views and all marts."""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.concurrency import map_concurrently
from holdfast.frames import stack
from holdfast.functions.arithmetic import total
from holdfast.functions.orders import CHURN_DAYS
from holdfast.operators import features, revenue, rfm, sellers, staging, value
from holdfast.plans.publishing import MARTS, OrderProfile, publish_mart
from holdfast.plans.staging import publish_staging_view
from holdfast.schemas import RAW_TABLES
from holdfast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each mart depends on the previous one in its chain. Chains are independent of each other.
_MART_DEPENDENCY_CHAINS = (
    ("seller_pareto", "geo_state"),
    ("rfm", "rfm_scored", "churn_features"),
    ("churn_snapshot",),
    ("bi_orders_daily", "daily_revenue"),
    ("clv_proxy",),
    ("law3_scores",),
)
# The marts depend only on these two raw tables.
MART_INPUTS = ("features_orders", "order_items_clean")


class MartRefresh:
    """A resumable rebuild of the ten marts from a warehouse's raw tables for one reference date.

    Each mart is published with a stamp identifying the refresh that built it. A refresh stays open
    until ``finish`` records it, so a restarted refresh skips marts that already have its stamp.
    Changing the settings or the raw tables produces a different stamp.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        ref_date: date | str | None = None,
        scoring: str = rfm.DEFAULT_SCORING,
    ):
        self.warehouse = warehouse
        self._scorer = rfm.get_scorer(scoring)
        self._orders = staging.stage_orders(warehouse.raw("features_orders").read())
        self._profile = OrderProfile.of(self._orders)
        self._as_of = rfm.parse_date(ref_date) or self._profile.latest_day
        self._summaries = warehouse.table("audit", "mart_refresh")
        self._stamp = {
            "refresh": self._summaries.version_number() + 1,
            "raw_versions": [
                warehouse.raw(name).version_number() for name in MART_INPUTS
            ],
            "as_of": str(self._as_of),
            "scoring": scoring,
        }

    def publish_staging_views(self) -> None:
        """Publish the staging view for each loaded raw table."""
        views = [
            view for view in staging.VIEWS if self.warehouse.raw(view.source).exists()
        ]
        publish = partial(publish_staging_view, self.warehouse)
        map_concurrently(self.warehouse.spark, publish, views)

    def build(self, marts: Collection[str] = tuple(MARTS)) -> list[str]:
        """Build the given marts and their dependencies if still pending; return the names built."""
        unknown = set(marts) - set(MARTS)
        if unknown:
            raise ValueError(f"there are no marts {sorted(unknown)}")
        chains = [
            [
                name
                for index, name in enumerate(chain)
                if set(marts).intersection(chain[index:])
            ]
            for chain in _MART_DEPENDENCY_CHAINS
        ]
        built_by_chain = map_concurrently(
            self.warehouse.spark, self._build_chain, chains
        )
        return [name for chain in built_by_chain for name in chain]

    def finish(self) -> DataFrame:
        """Build pending marts, then write and return each mart's row count and control total."""
        self.build()
        summary = stack(
            self._stored(name).select(
                F.lit(name).alias("mart"),
                F.count("*").alias("row_count"),
                total(mart.control).alias("control_total"),
            )
            for name, mart in MARTS.items()
        )
        return self._summaries.replace(summary.coalesce(1), self._stamp)

    def _build_chain(self, chain: Sequence[str]) -> list[str]:
        built_marts = []
        for name in chain:
            table = self.warehouse.mart(name)
            if table.note() == self._stamp:
                log.info("%s was already built by this refresh", name)
                table.register()
            else:
                mart_df = self._recipes()[name]()
                publish_mart(self.warehouse, name, mart_df, self._profile, self._stamp)
                built_marts.append(name)
        return built_marts

    def _stored(self, name: str) -> DataFrame:
        return self.warehouse.mart(name).read()

    def _items(self) -> DataFrame:
        return staging.stage_order_items(self.warehouse.raw("order_items_clean").read())

    def _recipes(self) -> dict[str, Callable[[], DataFrame]]:
        orders = self._orders
        as_of = self._as_of
        read_mart = self._stored
        snapshot_date = features.days_before(self._profile.latest_day, CHURN_DAYS)
        return {
            "rfm": lambda: rfm.rfm(orders, as_of),
            "rfm_scored": lambda: self._scorer(read_mart("rfm")),
            "churn_features": lambda: features.churn_features_from_scores(
                read_mart("rfm_scored"), orders, as_of
            ),
            "churn_snapshot": lambda: features.churn_snapshot(
                orders, snapshot_date=snapshot_date
            ),
            "clv_proxy": lambda: value.clv_proxy(orders),
            "bi_orders_daily": lambda: revenue.daily_kpis(orders),
            "daily_revenue": lambda: read_mart("bi_orders_daily").select(
                "d", "orders", "gmv"
            ),
            "seller_pareto": lambda: sellers.seller_pareto(self._items(), orders),
            "geo_state": lambda: sellers.geo_state(orders, read_mart("seller_pareto")),
            "law3_scores": lambda: revenue.review_distribution(orders),
        }


def start_refresh(
    warehouse: Warehouse,
    source: str,
    ref_date: date | str | None = None,
    scoring: str = rfm.DEFAULT_SCORING,
    extracts: Sequence[str] = tuple(RAW_TABLES),
) -> MartRefresh:
    """Attach the source extracts as raw tables, stage them, and start or resume a refresh."""
    spark = warehouse.spark
    map_concurrently(
        spark, lambda name: warehouse.attach_extract(source, name), extracts
    )
    refresh = MartRefresh(warehouse, ref_date, scoring)
    refresh.publish_staging_views()
    return refresh


def refresh_all_marts(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    ref_date: date | str | None = None,
    scoring: str = rfm.DEFAULT_SCORING,
) -> DataFrame:
    """Rebuild the staging views and all marts; return each mart's row count and control total."""
    return start_refresh(
        Warehouse(spark, warehouse), source, ref_date, scoring
    ).finish()


def refresh_warehouse(
    spark: SparkSession,
    warehouse: str,
    *,
    ref_date: date | str | None = None,
    scoring: str = rfm.DEFAULT_SCORING,
) -> DataFrame:
    """Like ``refresh_all_marts``, but use the warehouse's existing raw tables as input."""
    refresh = MartRefresh(Warehouse.open(spark, warehouse), ref_date, scoring)
    refresh.publish_staging_views()
    return refresh.finish()
