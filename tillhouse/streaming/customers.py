"""Incremental refresh of the customer table from sales transactions and their corrections."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import replaced_rows, written_rows
from tillhouse.operators.pruning import filter_by_keys
from tillhouse.plans import refined
from tillhouse.plans.regions import stored_regions
from tillhouse.schemas import INTEGER, STORED_TABLES, TRANSACTION, record
from tillhouse.session import cached
from tillhouse.sources.feeds import SALES_TX
from tillhouse.sources.tables import PartitionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.base import IncrementalRefresh
from tillhouse.streaming.current import (
    DEFAULT_NUM_BUCKETS,
    BucketPartitioner,
    DailyCurrentTable,
)

_CUSTOMERS_SCHEMA = record(STORED_TABLES["ref/ref_customers"], bucket=INTEGER)


class CustomerRefresh(IncrementalRefresh):
    """Maintains `ref/sales_tx_current` and `ref/customers_current`, the latter in `buckets` partitions.

    A customer's attributes are minimums, so a new order is simply folded into the stored row. A minimum cannot be
    taken back, so the customers of replaced versions are derived again from their current orders, which are
    looked up by customer. One who has none left disappears.
    """

    name = "customers"
    raw_table = SALES_TX.raw_table

    def __init__(
        self,
        warehouse: Warehouse,
        files_per_batch: int | None = None,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        super().__init__(warehouse, files_per_batch)
        self.transactions = DailyCurrentTable(
            warehouse,
            "ref/sales_tx_current",
            TRANSACTION,
            key="order_id",
            sorted_by="customer_id",
            time="order_ts",
        )
        self._customers = PartitionedTable(
            warehouse.root / "ref/customers_current",
            _CUSTOMERS_SCHEMA,
            "bucket",
            "customer_id",
        )
        self._buckets = BucketPartitioner(self._customers.location, buckets)

    def customers(self) -> DataFrame:
        return self._customers.read().drop("bucket")

    def apply_batch(self, batch_df: DataFrame, batch: str) -> None:
        with self.transactions.staged_merge(batch_df, batch) as merged_df:
            self.transactions.publish(merged_df)
            corrected_ids_df = replaced_rows(merged_df).select("customer_id").dropna()
            orders_df = union_all(
                [
                    written_rows(merged_df),
                    filter_by_keys(self.transactions.read(), corrected_ids_df),
                ]
            )
            orders_df = refined.with_region(
                orders_df, stored_regions(self.warehouse.root / "raw")
            )
            with cached(refined.customers(orders_df)) as updates_df:
                self._fold_in(
                    updates_df,
                    corrected_ids_df.selectExpr("string(customer_id) AS customer_id"),
                )

    def _fold_in(self, updates_df: DataFrame, corrected_ids_df: DataFrame) -> None:
        """Drop the existing rows for customers in `corrected_ids_df`, then merge in `updates_df`. Idempotent."""
        bucket_expr = self._buckets.of("customer_id")

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            retained_df = existing_df.join(corrected_ids_df, "customer_id", "left_anti")
            return refined.merge_customer_rows(
                union_all([retained_df, updates_df])
            ).withColumn("bucket", bucket_expr)

        affected_buckets = (
            union_all([updates_df, corrected_ids_df])
            .select(bucket_expr)
            .distinct()
            .collect()
        )
        self._customers.update(
            [bucket_id for (bucket_id,) in affected_buckets], merge_updates
        )
