"""Detection of competing ads based on audience overlap."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from adyield.functions.columns import all_not_null
from adyield.operators.components import connected_components
from adyield.operators.joins import join_skewed
from adyield.operators.similarity import find_similar_sets
from adyield.schemas import USER_AD_KEY
from adyield.session import shuffle_partitions
from adyield.sources.scratch import materialize, materialize_result

MIN_USERS = 20
MIN_OVERLAP = Fraction(1, 2)

_ADS_PER_SALT_BUCKET = 16


def _build_audience_tables(
    raw: DataFrame, min_users: int, min_overlap: Fraction
) -> tuple[DataFrame, ...]:
    """Materialize three tables: ads, distinct audiences and pairs of similar audiences.

    An audience is keyed by a 128-bit fingerprint of its users. Ads with identical user sets share
    an audience, so it is compared only once regardless of the number of ads.
    """
    viewers = materialize(
        raw.filter(all_not_null(*USER_AD_KEY)).select(*USER_AD_KEY).distinct()
    )
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), "user_id"))) for seed in (1, 2))
    ads = materialize(
        viewers.groupBy("ad_id")
        .agg(count("*").alias("users"), concat_ws("-", *hashes).alias("audience"))
        .filter(col("users") >= min_users)
    )
    by_audience = ads.groupBy("audience", "users")
    audiences = materialize(
        by_audience.agg(F.min("ad_id").alias("ad_id"), count("*").alias("ads"))
    )
    members = join_skewed(viewers, audiences, ["ad_id"], ["user_id"]).select(
        col("audience").alias("set_id"), col("user_id").alias("member")
    )
    similar_pairs = materialize_result(
        raw.sparkSession, lambda: find_similar_sets(members, min_overlap)
    )
    return ads, audiences, similar_pairs


def _expand_to_ad_pairs(audience_pairs: DataFrame, ads: DataFrame) -> DataFrame:
    """Expand each audience pair into the cross product of its ``small`` and ``large`` ads.

    Adaptive query execution does not anticipate the join fan-out, so the ``small`` side is salted,
    with the number of salt buckets scaled to the number of matching ``large`` ads.
    """
    num_partitions = shuffle_partitions(ads.sparkSession)
    num_buckets = least(
        ceil(count("*") / _ADS_PER_SALT_BUCKET), lit(8 * num_partitions)
    ).alias("lanes")

    def select_side(side: str) -> DataFrame:
        ad = struct("ad_id", "users")
        return ads.select(col("audience").alias(f"set_{side}"), ad.alias(side))

    bucket_counts = materialize(
        select_side("large").groupBy("set_large").agg(num_buckets)
    )
    pairs = materialize(
        join_skewed(audience_pairs, bucket_counts, ["set_large"], ["set_small"])
    )
    small = join_skewed(
        select_side("small"), pairs, ["set_small"], ["small"]
    ).withColumn("lane", pmod(xxhash64("small"), col("lanes")))
    large = join_skewed(
        select_side("large"), bucket_counts, ["set_large"], ["large"]
    ).withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    join_keys = ["set_large", "lane"]
    return (
        small.drop("lanes")
        .repartition(num_partitions, *join_keys)
        .join(large.hint("merge"), join_keys)
    )


def find_similar_ads(
    raw: DataFrame, min_users: int = MIN_USERS, min_overlap: Fraction = MIN_OVERLAP
) -> DataFrame:
    """Return ad pairs whose audiences have a Jaccard similarity of at least ``min_overlap``."""
    ads, audiences, similar_pairs = _build_audience_tables(raw, min_users, min_overlap)
    self_pairs = audiences.filter("ads > 1").select("audience", "audience", "users")
    ad_pairs = _expand_to_ad_pairs(
        similar_pairs.select("set_small", "set_large", "shared").union(self_pairs), ads
    )
    ad_a = least("small", "large")
    ad_b = greatest("small", "large")
    shared = col("shared")
    return ad_pairs.filter("set_small <> set_large OR small < large").select(
        ad_a["ad_id"].alias("ad_a"),
        ad_b["ad_id"].alias("ad_b"),
        ad_a["users"].alias("users_a"),
        ad_b["users"].alias("users_b"),
        shared.alias("shared_users"),
        (shared / (ad_a["users"] + ad_b["users"] - shared)).alias("overlap"),
    )


def find_competing_groups(
    raw: DataFrame, min_users: int = MIN_USERS, min_overlap: Fraction = MIN_OVERLAP
) -> DataFrame:
    """Group ads into connected components by audience similarity, keyed by the minimum ad ID."""
    ads, audiences, similar_pairs = _build_audience_tables(raw, min_users, min_overlap)
    edges = similar_pairs.select("set_small", "set_large")
    components = connected_components(edges).toDF("audience", "component")
    symmetric_edges = edges.union(edges.select("set_large", "set_small")).toDF(
        "audience", "other"
    )
    ad_counts = audiences.select(col("audience").alias("other"), "ads")
    neighbor_ad_counts = (
        join_skewed(symmetric_edges, ad_counts, ["other"], ["audience"])
        .groupBy("audience")
        .agg(F.sum("ads").alias("rival_ads"))
    )
    competing_audiences = materialize(
        audiences.join(components, "audience", "left")
        .join(neighbor_ad_counts, "audience", "left")
        .withColumn("component", coalesce("component", "audience"))
        .withColumn("links", col("ads") - 1 + zeroifnull("rival_ads"))
        .filter("links > 0")
    )
    groups = materialize(
        competing_audiences.groupBy("component").agg(
            F.min("ad_id").alias("group_id"), F.sum("ads").alias("group_size")
        )
    )
    membership = competing_audiences.select("audience", "links", "component")
    ad_components = join_skewed(ads, membership, ["audience"], ["ad_id"])
    return join_skewed(ad_components, groups, ["component"], ["ad_id"]).select(
        "ad_id", "users", "links", "group_id", "group_size"
    )
