"""Running totals and maxima over ordered groups of any size.

A window function processes a whole group in one task. To avoid that, each group is split into
consecutive blocks. Each block is pre-aggregated, a window over these few partial aggregates gives
each block its starting value, and all blocks are then processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from adyield.functions.columns import ColumnLike, any_of
from adyield.sources.scratch import materialize

# An aggregate function that can merge its own partial results (e.g. sum or max), and its input.
RunningAggregate = tuple[Callable[[ColumnLike], Column], Column]

BLOCK_COLUMN = "block_no"


def assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Add ``BLOCK_COLUMN``, numbering range partitions that are evenly sized despite key skew.

    Partition bounds are sampled, which costs an extra pass over ``df``. The result is
    materialized so that every downstream read and every retry sees the same blocks.
    """
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id()))


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    folds: Mapping[str, RunningAggregate],
    block: Column | None = None,
) -> DataFrame:
    """Add a per-key running aggregate, including the current row, for each entry of ``folds``.

    Blocks come from :func:`assign_blocks`, unless ``block`` supplies block numbers, which must be
    non-decreasing along ``order``. Either way ``df`` is read twice, so materialize it first if it
    is expensive to compute.
    """
    blocks_df = (
        assign_blocks(df, keys, order)
        if block is None
        else df.withColumn(BLOCK_COLUMN, block)
    )
    inputs_df = blocks_df.withColumns(
        {name: value for name, (_, value) in folds.items()}
    )
    block_keys = [*keys, BLOCK_COLUMN]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        inputs_df.groupBy(*block_keys)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in folds.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_blocks)
                for name, (agg_fn, _) in folds.items()
            }
        )
        .filter(any_of(col(name).isNotNull() for name in folds))
    )
    # Seed each block with the aggregate of the preceding blocks, as an extra row that sorts first.
    running_window = (
        Window.partitionBy(F.hash(*block_keys), *block_keys)
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        inputs_df.withColumn("_is_row", lit(True))
        .unionByName(
            seed_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in folds.items()
            }
        )
        .filter("_is_row")
        .drop("_is_row", BLOCK_COLUMN)
    )
