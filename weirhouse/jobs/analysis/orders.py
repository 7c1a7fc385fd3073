"""Filter and aggregate food orders by attribute and time period."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, lower, struct, when

from weirhouse.operators.combine import join_skewed


@dataclass(frozen=True)
class OrderFilter:
    """Order search criteria. The two text conditions are combined with OR, and everything else with AND."""

    payment_methods: Sequence[str]
    excluded_status: str
    least_amount: int
    greatest_amount: int
    instructions_contain: str
    address_starts_with: str

    def run(self, orders_df: DataFrame, restaurants_df: DataFrame) -> DataFrame:
        """Return matching orders from restaurants that were ever active. Only the instructions match ignores case."""
        text_condition = lower("delivery_instructions").contains(
            self.instructions_contain.lower()
        )
        text_condition |= col("delivery_address").startswith(self.address_starts_with)
        active_ids_df = (
            restaurants_df.filter("is_active").select("restaurant_id").distinct()
        )
        filtered_df = (
            orders_df.filter(col("payment_method").isin(list(self.payment_methods)))
            .filter(col("order_status") != self.excluded_status)
            .filter(
                col("total_amount").between(self.least_amount, self.greatest_amount)
            )
            .filter(text_condition)
        )
        return join_skewed(filtered_df, active_ids_df, ["restaurant_id"], "left_semi")


def aggregate_by_filter(
    orders_df: DataFrame, filters: Mapping[str, Column]
) -> DataFrame:
    """Compute the order count and total amount for each named filter in a single pass. Filters may overlap."""
    agg_exprs = [
        struct(
            lit(name).alias("slice_name"),
            count_if(condition).alias("order_count"),
            F.sum(when(condition, col("total_amount")))
            .cast("decimal(18,2)")
            .alias("amount"),
        )
        for name, condition in filters.items()
    ]
    return orders_df.agg(array(*agg_exprs).alias("totals")).select(inline("totals"))
