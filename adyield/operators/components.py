"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration draws a new pseudorandom node order. Every node takes the minimum of itself and its
neighbours as its representative, and nodes with the same representative merge. The graph shrinks by
a constant factor each time, so even a long chain needs only a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from adyield.operators.joins import join_skewed
from adyield.sources.scratch import materialize


def _follow(
    df: DataFrame, column: str, mapping_df: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, keeping unmapped nodes as is."""
    joined_df = join_skewed(
        df, mapping_df.toDF(column, "_target"), [column], [spread_by], "left"
    )
    return joined_df.withColumn(column, coalesce("_target", column)).select(*df.columns)


def _component_assignments(edges_df: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return struct(
            xxhash64(node, lit(iteration)).alias("draw"), col(node).alias("node")
        )

    min_endpoint = least(sort_key("a"), sort_key("b"))
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("to")
    )
    return endpoints_df.groupBy("node").agg(F.min("to")["node"].alias("component"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges_df`` must be a materialised two-column edge table.
    """
    edges_df = edges_df.toDF("a", "b")
    mappings = []
    while not (mappings and edges_df.isEmpty()):
        mapping_df = materialize(_component_assignments(edges_df, len(mappings)))
        mappings.append(mapping_df)
        contracted_df = _follow(
            _follow(edges_df, "a", mapping_df, "b"), "b", mapping_df, "a"
        ).filter("a <> b")
        canonical_df = contracted_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df = materialize(canonical_df.distinct())
    # Compose the mappings in reverse so that each large early table is joined only once.
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = materialize(_follow(mapping_df, "component", labels_df, "node"))
    return labels_df
