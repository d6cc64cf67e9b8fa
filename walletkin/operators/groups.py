"""Add group-level aggregates to each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window

from walletkin.functions.aggregates import alias_columns
from walletkin.operators import joins


def with_group_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    max_group_size: float | None,
    **values: Column
) -> DataFrame:
    """Add aggregates computed over rows with the same non-null ``group_cols``.

    A window needs only one shuffle but processes each group in a single task, so it is used only if
    ``max_group_size`` guarantees that all groups are small enough. Otherwise the groups are aggregated
    with map-side combining and joined back, which lets AQE split skewed partitions.
    """
    if joins.fits_one_task(max_group_size):
        window = Window.partitionBy(*group_cols)
        return rows.withColumns(
            {name: agg_expr.over(window) for name, agg_expr in values.items()}
        )
    aggregates = rows.groupBy(*group_cols).agg(*alias_columns(values))
    return rows.join(
        joins.prepare_lookup_table(aggregates, max_group_size), list(group_cols)
    ).select(*rows.columns, *values)
