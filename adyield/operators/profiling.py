"""Profile any DataFrame: its shape, missing values and summary statistics.

Columns that only record file order are excluded. NaN and infinite values count as missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from adyield.functions.columns import backticked
from adyield.operators.quantiles import exact_quantiles
from adyield.schemas import data_columns, order_columns
from adyield.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean_value", "stddev_value", "min_value", *QUARTILES, "max_value")

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_COUNT_TEMPLATES = {"value_count": "count({0})"}
_NUMERIC_STAT_TEMPLATES = {
    "mean_value": "avg({0})",
    "stddev_value": "stddev_samp({0})",
    "min_value": "min({0})",
    "max_value": "max({0})",
}


def _fields_by_position(table: DataFrame) -> dict[int, StructField]:
    return {
        position: table.schema[name]
        for position, name in enumerate(data_columns(table), 1)
    }


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _missing_as_null_sql(field: StructField) -> str:
    """Return a SQL expression for the column that replaces NaN and infinite values with null."""
    name = backticked(field.name)
    is_float = isinstance(field.dataType, (FloatType, DoubleType))
    return f"if(abs({name}) < double('inf'), {name}, NULL)" if is_float else name


def _aggregate_column_stats(
    table: DataFrame, common_stats: Mapping[str, str], numeric_stats: Mapping[str, str]
) -> DataFrame:
    """Compute one row of statistics per column in a single aggregation.

    Statistics are given as SQL templates. ``numeric_stats`` are null for non-numeric columns.
    """
    fields = _fields_by_position(table)

    def build_stats_sql(field: StructField) -> str:
        value = _missing_as_null_sql(field)
        exprs = [
            f"{sql.format(value)} AS {name}"
            for name, sql in (_COUNT_TEMPLATES | common_stats).items()
        ]
        for name, sql in numeric_stats.items():
            expr = (
                sql.format(f"double({value})") if _is_numeric(field) else "double(NULL)"
            )
            exprs.append(f"{expr} AS {name}")
        return f"struct({', '.join(exprs)})"

    def lookup_by_index(values: Iterable[str]) -> Column:
        return get(lit(list(values)), "index")

    stats_sql = ", ".join(map(build_stats_sql, fields.values()))
    return (
        table.selectExpr("count(*) AS row_count", f"array({stats_sql}) AS columns")
        .select("row_count", posexplode("columns").alias("index", "statistics"))
        .select(
            (col("index") + 1).alias("position"),
            lookup_by_index(field.name for field in fields.values()).alias(
                "column_name"
            ),
            lookup_by_index(f.dataType.simpleString() for f in fields.values()).alias(
                "data_type"
            ),
            "row_count",
            lit(len(fields)).alias("column_count"),
            (col("row_count") - col("statistics.value_count")).alias("missing_count"),
            "statistics.*",
        )
    )


def column_counts(table: DataFrame) -> DataFrame:
    """Return each column's position, type and counts of missing and non-missing values."""
    return _aggregate_column_stats(table, {}, {})


def profile(table: DataFrame) -> DataFrame:
    """Return :func:`column_counts` plus the mean, sample stddev, min, max and exact quartiles."""
    summary_df = materialize(
        _aggregate_column_stats(table, {}, _NUMERIC_STAT_TEMPLATES)
    )
    fields = _fields_by_position(table)

    def unpivot_columns(pending_df: DataFrame) -> DataFrame:
        positions = sorted({row["position"] for row in pending_df.collect()})
        stack_args = ", ".join(
            f"{pos}, double({_missing_as_null_sql(fields[pos])})" for pos in positions
        )
        stack_sql = f"stack({len(positions)}, {stack_args}) AS (position, value)"
        return table.selectExpr(stack_sql, "1 AS weight")

    base_cols = summary_df.drop(*_NUMERIC_STAT_TEMPLATES).columns
    if any(map(_is_numeric, fields.values())):
        quartiles_df = exact_quantiles(
            unpivot_columns, summary_df, ["position"], QUARTILES
        )
        summary_df = summary_df.join(quartiles_df, "position", "left")
    else:
        summary_df = summary_df.withColumns(
            dict.fromkeys(QUARTILES, lit(None).cast("double"))
        )
    return summary_df.select(*base_cols, *STATISTICS)


def describe(table: DataFrame) -> DataFrame:
    """Return :func:`profile` statistics for the numeric columns, without reading the others."""
    numeric_cols = [
        field.name
        for field in _fields_by_position(table).values()
        if _is_numeric(field)
    ]
    profile_df = profile(table.select(*map(backticked, numeric_cols or table.columns)))
    return profile_df.filter(col("column_name").isin(numeric_cols)).select(
        "column_name", "missing_count", "value_count", *STATISTICS
    )


def approximate_profile(table: DataFrame) -> DataFrame:
    """Compute exact missing counts and approximate distinct counts and quartiles in one pass."""
    hll_sql = f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_BITS})"
    distinct_stats = {"distinct_estimate": f"hll_sketch_estimate({hll_sql})"}
    percentile_sql = f"percentile_approx({{0}}, array{tuple(QUARTILES.values())}, {QUANTILE_ACCURACY})"
    quartile_stats = {
        name: f"get({percentile_sql}, {index})" for index, name in enumerate(QUARTILES)
    }
    summary_df = _aggregate_column_stats(table, distinct_stats, quartile_stats)
    return summary_df.select(
        "column_name", "missing_count", *distinct_stats, *quartile_stats
    )


def preview(table: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in file order, numbered in ``position``.

    Falls back to read order if the table has no file order columns.
    """
    order_cols = order_columns(table)
    if not order_cols:
        head_df = table.limit(num_rows).withColumn(
            "ingest_order", monotonically_increasing_id()
        )
        return preview(head_df, num_rows).drop("ingest_order")
    # Find the cutoff from the leading order column alone, so other columns are read only up to it.
    first_keys = table.select(order_cols[0]).orderBy(order_cols[0]).take(num_rows)
    head_df = (
        table.filter(col(order_cols[0]) <= first_keys[-1][0]) if first_keys else table
    )
    position = row_number().over(Window.orderBy(*order_cols))
    return (
        head_df.orderBy(*order_cols)
        .limit(num_rows)
        .select(position.alias("position"), "*")
    )
