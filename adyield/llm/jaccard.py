"""Self-join documents on the Jaccard similarity of their word shingles.

Implements BayesLSH-Lite (Satuluri and Parthasarathy 2012). Texts that match in a MinHash band are
candidate pairs. Their signatures are compared incrementally, and a pair is pruned as soon as the
posterior probability of reaching the threshold falls below the tolerance. The remaining pairs are
verified on their full shingle sets, so there are no false positives. With the defaults, the false
negative rate is below 1e-5 for a pair exactly at the threshold, and below 1e-9 for one at 0.9.

Pairs are never materialized as rows. Identical texts are deduplicated into one node, and nodes with
a candidate are packed into bounded-size blocks that co-locate similar texts. Each task processes a
tile (two blocks that share an LSH bucket) and emits only a link count and a local root per node.
A large group of near-duplicates needs no internal tiles: the texts that are close enough to a
common centroid provably form a clique.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from adyield.llm import jaccard_tiles as tiles
from adyield.llm.jaccard_tiles import HASHES, TILE_KEYS, JoinSettings
from adyield.llm.tasks import (
    make_arrow_udf,
    join_lookup,
    map_texts,
    unique_column_name,
    utf8,
)
from adyield.operators.components import connected_components
from adyield.operators.joins import join_skewed
from adyield.operators.running import add_running_aggregates
from adyield.session import shuffle_partitions
from adyield.sources.scratch import materialize, materialize_result

_BLOCK_SHINGLES = 2**19
# Groups larger than this many blocks are searched for a clique around the centroid of a sample.
_LARGE_GROUP_BLOCKS = 4
_CENTROID_SAMPLE_SIZE = 15


def _text_key() -> Column:
    return unhex(md5(utf8("text")))


def _get_texts_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one ``text`` for each ``key`` in the materialized ``keys``."""
    keyed_docs = docs.select(_text_key().alias("key"), utf8("text").alias("text"))
    return join_lookup(keyed_docs, keys.select("key"), ["key"], "left_semi").distinct()


def _get_bucket_members(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with its minimum ``node`` as ``leader``."""
    band_bytes = 2 * settings.band_size
    band_hashes = (
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(HASHES // settings.band_size)
    )
    weight = greatest("shingles", lit(_BLOCK_SHINGLES // settings.block_texts)).alias(
        "weight"
    )
    node_buckets = nodes.select(
        "node", weight, explode(array(*band_hashes)).alias("bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter(col("leader") < col("last"))
        .drop("last")
    )
    return join_skewed(node_buckets, materialize(shared_buckets), ["bucket"], ["node"])


def _find_cliques(
    docs: DataFrame, nodes: DataFrame, node_leaders: DataFrame, settings: JoinSettings
) -> DataFrame | None:
    """Find nodes in large groups that are guaranteed to link to all others in their ``home``.

    ``home`` is a block range; cliques use negative block ids. The choice of centroid affects only
    performance, never which links are found.
    """
    num_blocks = ceil(F.sum("weight") / _BLOCK_SHINGLES).alias("blocks")
    large_groups = (
        node_leaders.groupBy("leader")
        .agg(num_blocks)
        .filter(col("blocks") > _LARGE_GROUP_BLOCKS)
    )
    if not large_groups.count():
        return None
    group_nodes = join_skewed(
        node_leaders, materialize(large_groups.drop("blocks")), ["leader"], ["node"]
    )
    group_nodes = materialize(group_nodes.join(nodes.select("node", "key"), "node"))
    texts = materialize(_get_texts_by_key(docs, group_nodes).join(group_nodes, "key"))

    def compute_centroid(sample: pa.Table) -> pa.Table:
        shingles = tiles.majority_shingles(sample["text"].combine_chunks(), settings)
        return pa.table({"leader": sample["leader"][:1], "centre": [shingles]})

    centroids = (
        texts.withColumn(
            "draw", row_number().over(Window.partitionBy("leader").orderBy("key"))
        )
        .filter(col("draw") <= _CENTROID_SAMPLE_SIZE)
        .groupBy("leader")
        .applyInArrow(compute_centroid, "leader long, centre binary")
    )
    is_near = make_arrow_udf(
        lambda *columns: tiles.is_near_centroid(*columns, settings), "boolean"
    )
    clique_nodes = materialize(
        join_skewed(texts, materialize(centroids), ["leader"], ["node"])
        .filter(is_near("text", "centre"))
        .select("node", "weight", md5("centre").alias("clique"))
    )
    first_block = -F.sum("blocks").over(Window.orderBy("clique"))
    block_range = struct(first_block.alias("first"), "blocks").alias("home")
    block_ranges = materialize(
        clique_nodes.groupBy("clique").agg(num_blocks).select("clique", block_range)
    )
    return join_skewed(clique_nodes, block_ranges, ["clique"], ["node"]).select(
        "node", "home"
    )


def _assign_tiles(
    docs: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Map each node in a shared bucket to its block range (``home``) and its candidates' (``homes``)."""
    members = materialize(_get_bucket_members(nodes, settings))
    node_leaders = materialize(
        members.groupBy("node", "weight").agg(F.min("leader").alias("leader"))
    )
    cliques = _find_cliques(docs, nodes, node_leaders, settings)
    non_clique_nodes = (
        node_leaders
        if cliques is None
        else node_leaders.join(cliques, "node", "left_anti")
    )
    running_weights = add_running_aggregates(
        non_clique_nodes, [], ["leader", "node"], {"filled": (F.sum, col("weight"))}
    )
    block = floor((col("filled") - col("weight")) / _BLOCK_SHINGLES)
    block_range = struct(
        block.alias("first"), lit(1).cast("long").alias("blocks")
    ).alias("home")
    block_ranges = running_weights.select("node", block_range)
    block_ranges = materialize(
        block_ranges if cliques is None else block_ranges.unionByName(cliques)
    )

    assigned_members = join_lookup(members, block_ranges, ["node"], "inner")
    bucket_ranges = materialize(
        assigned_members.groupBy("bucket").agg(collect_set("home").alias("homes"))
    )
    return (
        join_skewed(assigned_members, bucket_ranges, ["bucket"], ["node"])
        .groupBy("node", "home")
        .agg(array_distinct(flatten(collect_list("homes"))).alias("homes"))
    )


def _by_tile(rows: DataFrame) -> GroupedData:
    # Tiles are small but expensive to process, so their partitions must not be coalesced by size.
    return rows.repartition(shuffle_partitions(rows.sparkSession), *TILE_KEYS).groupBy(
        *TILE_KEYS
    )


def _find_links(docs: DataFrame, nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each linked ``node``, its document ``links`` count and its ``root``, per tile or clique."""
    assignments = materialize_result(
        docs.sparkSession, lambda: _assign_tiles(docs, nodes, settings)
    )
    assigned_nodes = join_lookup(nodes, assignments, ["node"], "inner")
    in_clique = col("home.first") < 0
    first_block = col("other.first")
    tile_rows = (
        assigned_nodes.withColumn("other", explode("homes"))
        .filter(~in_clique | (col("other") != col("home")))
        .withColumn(
            "block", col("home.first") + pmod(xxhash64("key"), col("home.blocks"))
        )
        .withColumn(
            "other",
            explode(sequence(first_block, first_block + col("other.blocks") - 1)),
        )
        .withColumns(
            dict(zip(TILE_KEYS, (least("block", "other"), greatest("block", "other"))))
        )
        .select(*TILE_KEYS, "block", "node", "key", "copies", "signature")
    )
    candidates = materialize(
        _by_tile(tile_rows).applyInArrow(
            lambda tile: tiles.prune_tile(tile, settings),
            "low_block long, high_block long, node long, key binary, copies long, seat long,"
            " partners binary",
        )
    )
    with_texts = _get_texts_by_key(docs, candidates).join(candidates, "key")
    verified_links = _by_tile(with_texts).applyInArrow(
        lambda tile: tiles.verify_tile(tile, settings),
        "node long, root long, links long",
    )
    if assignments.filter(in_clique).isEmpty():
        return verified_links
    clique_nodes = assigned_nodes.filter(in_clique).select("node", "copies", "home")
    clique_totals = clique_nodes.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    return verified_links.unionByName(
        join_skewed(
            clique_nodes, materialize(clique_totals), ["home"], ["node"]
        ).select("node", "root", (col("all") - col("copies")).alias("links"))
    )


def _cluster_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the class, link count and representative flag of each duplicated or linked text ``key``."""
    sketch = map_texts(
        lambda texts: tiles.compute_signatures(texts, settings),
        "shingles long, signature binary",
        "text",
    )
    doc_id = col("doc_id").cast("long").alias("doc_id")
    nodes = materialize(
        docs.select(doc_id, _text_key().alias("key"), sketch.alias("sketch"))
        .select("doc_id", "key", "sketch.*")
        .groupBy("key", "shingles", "signature")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = materialize_result(
        docs.sparkSession, lambda: _find_links(docs, nodes, settings)
    )
    components = connected_components(links.select("node", "root"))
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    texts = materialize(
        nodes.join(linked_nodes, "node", "left")
        .select(
            "key",
            "first_id",
            "copies",
            coalesce("component", "node").alias("component"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    precedence = struct(col("first_id").isNull(), "first_id", "key")
    classes = texts.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(precedence)["key"].alias("leading_key"),
    )
    is_representative = (col("key") == col("leading_key")).alias("leads")
    return join_skewed(texts, materialize(classes), ["component"], ["key"]).select(
        "key", "class_id", "class_size", "n_links", is_representative
    )


def assign_similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``n_links`` for each (``doc_id``, ``text``) row.

    Two rows are linked if their similarity is at least the threshold. A class is a connected
    component, identified by its minimum id; a row without links forms a singleton class.

    A text shorter than one shingle is linked to texts with the same words, and a text with no words
    only to its exact duplicates. Null text is treated as empty. Duplicate rows are linked like any
    identical texts, ids may be duplicated or null, and other columns are ignored.
    """
    classes = materialize_result(
        docs.sparkSession, lambda: _cluster_texts(docs, settings)
    )
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), _text_key().alias("key")
    )
    return join_skewed(keyed_docs, classes, ["key"], ["doc_id"], "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per class from :func:`assign_similarity_classes`.

    The row with the minimum id is kept. Ties are broken by text hash, and among rows with the same
    id and text, an arbitrary one is kept.
    """
    classes = materialize_result(
        docs.sparkSession, lambda: _cluster_texts(docs, settings)
    )
    key_col = unique_column_name(docs, "key")
    class_id_col = unique_column_name(docs, "class_id")
    keyed_docs = docs.withColumn(key_col, _text_key())
    singletons = join_lookup(
        keyed_docs, classes.select(col("key").alias(key_col)), [key_col], "left_anti"
    )
    representative_keys = (
        classes.filter("leads").select("key", "class_id").toDF(key_col, class_id_col)
    )
    representatives = (
        join_lookup(keyed_docs, representative_keys, [key_col], "inner")
        .filter(col("doc_id").eqNullSafe(col(class_id_col)))
        .drop(class_id_col)
        .dropDuplicates([key_col])
    )
    return singletons.unionByName(representatives).drop(key_col)
