"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.runtime.workspace import materialize


def running_totals(
    rows: DataFrame, group: Sequence[str], order: Column, amounts: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<amount>`` and the group total ``total_<amount>``.

    ``order`` must be unique within a group, and the group columns must not be null.

    A plain window would process a whole group in one task. Instead, the rows are range-partitioned,
    and each partition's local sums are offset by the group's sums in other partitions. Only the first
    and last group of a partition can cross its boundaries, so the broadcast offsets have at most two
    rows per partition, regardless of data size.
    """
    # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
    partitioned_df = materialize(
        rows.repartitionByRange(*group, order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group, "_slice"]

    partition_sums = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(amount).alias(amount) for amount in amounts)
    )
    output_cols = {
        f"{prefix}_{amount}": amount
        for amount in amounts
        for prefix in ("running", "total")
    }
    offsets = (
        small_running_totals(partition_sums, group, F.col("_slice"), amounts)
        .withColumn("_slices", F.count("*").over(Window.partitionBy(*group)))
        .where(F.col("_slices") > 1)
        .select(
            *partition_keys,
            *(
                (F.col(name) - F.col(amount)).alias(f"_{name}")
                for name, amount in output_cols.items()
            ),
        )
    )
    return (
        small_running_totals(partitioned_df, partition_keys, order, amounts)
        .join(F.broadcast(offsets), partition_keys, "left")
        .select(
            *rows.columns,
            *(
                (F.col(name) + F.zeroifnull(f"_{name}")).alias(name)
                for name in output_cols
            ),
        )
    )


def small_running_totals(
    rows: DataFrame, group: Sequence[str], order: Column, amounts: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` with a plain window, for groups that are known to fit in one task."""
    window_spec = Window.partitionBy(*group).orderBy(order)
    window_frames = {
        "running": window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{prefix}_{amount}": F.sum(amount).over(frame)
            for amount in amounts
            for prefix, frame in window_frames.items()
        }
    )
