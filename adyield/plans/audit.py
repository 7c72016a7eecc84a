"""Reconciliation of stored bronze totals against each gold table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnull, lit, when

from adyield.functions.columns import all_not_null, stack_rows
from adyield.functions.numbers import cents, total
from adyield.operators.cleaning import rejected_rows
from adyield.operators.joins import union_all
from adyield.operators.segments import SEGMENT_TABLES
from adyield.plans import bronze, gold, silver
from adyield.rules import DEFAULT_RULES, Rules
from adyield.sources.lake import Lake

_MEASURES = ("campaigns", "conversions", "spend", "revenue")
_PARTS = ("bronze", "removed", "unassigned", "gold")

# (gold table, measure, column name) for each audited column.
_AUDITED_COLUMNS = [
    (name, measure, column)
    for name, table in SEGMENT_TABLES.items()
    for column in table.measures
    if (measure := column.removeprefix("total_")) in _MEASURES
]


def _measure_in_hundredths(measure: str) -> Column:
    """Return a record's contribution to ``measure``, in hundredths."""
    return {
        "campaigns": all_not_null("user_id").cast("long") * 100,
        "conversions": col("conversion") * 100,
        "spend": cents("amount_spent"),
        "revenue": cents("conversion_value"),
    }[measure]


def _compute_totals(
    part: str, df: DataFrame, amounts: dict[tuple[str, str], Column]
) -> DataFrame:
    """Sum each amount in a single pass over ``df``, returning one row per table and measure."""
    sums_df = df.agg(array(*map(total, amounts.values())).alias("sums"))
    row_exprs = (
        (*map(lit, key), col("sums")[index]) for index, key in enumerate(amounts)
    )
    return sums_df.select(
        lit(part).alias("part"),
        stack_rows(*row_exprs).alias("table_name", "measure", "hundredths"),
    )


def reconcile(lake: Lake, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reconcile the latest bronze snapshot against the latest snapshot of each gold table.

    Each bronze total must equal the total of the rows rejected by cleaning, plus that of the silver
    rows with a null segment for the table, plus the table's own total. ``balanced`` is true only if
    they match to the cent. Stored data is not modified.
    """
    bronze_df = bronze.read(lake)
    amounts = {
        (name, measure): _measure_in_hundredths(measure)
        for name, measure, _ in _AUDITED_COLUMNS
    }
    unassigned_amounts = {
        key: when(isnull(SEGMENT_TABLES[key[0]].dimension), amount)
        for key, amount in amounts.items()
    }

    def compute_gold_totals(table: str) -> DataFrame:
        columns = {
            (name, measure): column
            for name, measure, column in _AUDITED_COLUMNS
            if name == table
        }
        gold_amounts = {
            key: (col(column) * 100).cast("long") for key, column in columns.items()
        }
        return _compute_totals("gold", gold.read(lake, table), gold_amounts)

    totals_df = union_all(
        [
            _compute_totals("bronze", bronze_df, amounts),
            _compute_totals("removed", rejected_rows(bronze_df, rules), amounts),
            _compute_totals("unassigned", silver.read(lake), unassigned_amounts),
            *map(compute_gold_totals, SEGMENT_TABLES),
        ]
    )
    sums = {
        part: total(when(col("part") == part, col("hundredths"))) for part in _PARTS
    }
    difference = sums["bronze"] - sums["removed"] - sums["unassigned"] - sums["gold"]
    return totals_df.groupBy("table_name", "measure").agg(
        *(
            (part_total / 100).alias(f"{part}_total")
            for part, part_total in sums.items()
        ),
        (difference / 100).alias("difference"),
        (difference == 0).alias("balanced"),
    )
