"""Recommend ads that a user has not seen and is likely to click.

An ad's score is the user's interest in its category times its share of that category's clickers.
Interest is the category's share of the ads the user has seen, smoothed towards a global prior.

Within a category, the ranking is therefore the same for all users. Ads are ranked once per
category and once globally, with the ``shelf`` column identifying the ranking. A user's exact top N
are among the top unseen ads of the rankings in which they have seen an ad, which avoids a cross
join of users and ads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    lower,
    row_number,
    sequence,
    struct,
    trim,
    when,
    xxhash64,
)

from adyield.functions.columns import is_true, all_not_null
from adyield.functions.numbers import floor_div
from adyield.operators.joins import join_skewed
from adyield.operators.running import add_running_aggregates
from adyield.schemas import USER_AD_KEY
from adyield.session import estimate_task_count
from adyield.sources.scratch import materialize

# Smoothing weight: the global prior counts as this many ads in the user's own history.
_PRIOR_ADS = 3
_ALL_ADS = 0
_PAGE_SIZE = 1024


def _rank_ads_by_category(met: DataFrame) -> DataFrame:
    """Return each clicked ad's ``rank`` and ``share`` of clickers, per category and globally."""
    clicked_ads = (
        met.groupBy("ad_id", "category")
        .agg(F.count("*").alias("users"), count_if("clicked").alias("clickers"))
        .groupBy("ad_id")
        .agg(
            F.max(struct("users", "category"))["category"].alias("category"),
            F.sum("clickers").alias("clickers"),
        )
        .filter("clickers > 0")
    )
    ranking_id = explode(array(lit(_ALL_ADS), "category")).alias("shelf")
    entries = materialize(
        clicked_ads.select("ad_id", "clickers", ranking_id).filter(
            all_not_null("shelf")
        )
    )
    ranked = add_running_aggregates(
        entries,
        ["shelf"],
        [desc("clickers"), "ad_id"],
        {"rank": (F.sum, lit(1).cast("long"))},
    )
    totals = materialize(
        entries.groupBy("shelf").agg(F.sum("clickers").alias("all_clickers"))
    )
    return join_skewed(ranked, totals, ["shelf"], ["ad_id"]).select(
        "ad_id", "shelf", "rank", (col("clickers") / col("all_clickers")).alias("share")
    )


def _find_top_unseen_ranks(
    seen_ranks: DataFrame, count: int, page_size: int, num_partitions: int
) -> DataFrame:
    """Return the top ``count`` unseen ranks per user and ranking, as arrays in ``ranks``.

    Seen ranks are collected by page, so each array is bounded by ``page_size`` however many ads a
    user has seen. A page also covers the gap up to the next page containing a seen rank. Only the
    per-page counts are shuffled by user; the arrays are joined back for the few pages needed.
    """
    user_window = Window.partitionBy("user_id")
    ranking_window = Window.partitionBy("user_id", "shelf")
    page_window = ranking_window.orderBy("page")
    seen_on_page = col("on_page")
    seen_before = F.sum(seen_on_page).over(page_window) - seen_on_page
    start = when(seen_before == 0, 1).otherwise(col("page") * page_size + 1)
    end = least(
        col("start") + seen_on_page + col("wanted") - 1, col("next_page") * page_size
    )
    unseen_ranks = array_except(sequence("start", end), "seen")
    page_keys = ["user_id", "shelf", "page"]
    pages = materialize(
        seen_ranks.withColumn("page", floor_div(col("rank") - 1, page_size))
        .repartition(num_partitions, *page_keys)
        .groupBy(*page_keys)
        .agg(
            collect_list("rank").alias("seen"),
            F.count("*").alias("on_page"),
            bool_or("clicked").alias("clicked"),
        )
    )
    return (
        pages.drop("seen")
        .repartition(num_partitions, "user_id")
        .withColumns(
            {
                "clicked": bool_or("clicked").over(user_window),
                "all_met": F.sum(when(col("shelf") == _ALL_ADS, seen_on_page)).over(
                    user_window
                ),
                "met": F.sum(seen_on_page).over(ranking_window),
                "start": start,
                "wanted": count - (start - 1 - seen_before),
                "next_page": lead("page").over(page_window),
            }
        )
        .filter("clicked AND wanted > 0")
        .repartition(num_partitions, *page_keys)
        .join(
            pages.select(*page_keys, "seen").repartition(num_partitions, *page_keys),
            page_keys,
        )
        .select(
            "user_id",
            "shelf",
            "met",
            "all_met",
            F.slice(unseen_ranks, 1, col("wanted").cast("int")).alias("ranks"),
        )
    )


def _get_candidate_ads(
    unseen_ranks: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Look up the candidate ads at each user's unseen ranks.

    Nearly all users need the same few top ranks. Filtered to those, the rankings are usually small
    enough to broadcast, so a user's candidates need no further shuffle. Each row explodes into up
    to ``count`` candidates, so partitions are sized by output rows rather than input rows.
    """
    rank = explode("ranks").alias("rank")
    required_ads = rankings.join(
        unseen_ranks.select("shelf", rank).distinct(), ["shelf", "rank"], "left_semi"
    )
    num_partitions = estimate_task_count(
        unseen_ranks.sparkSession, unseen_ranks.count() * count
    )
    user_ranks = unseen_ranks.repartition(num_partitions, "user_id").select(
        "user_id", "shelf", "met", "all_met", rank
    )
    return join_skewed(
        user_ranks, materialize(required_ads), ["shelf", "rank"], ["user_id"]
    )


def recommend_ads(
    history: DataFrame, count: int = 10, page_size: int = _PAGE_SIZE
) -> DataFrame:
    """Return each user's top ``count`` unseen ads, considering only users and ads with clicks."""
    category = when(all_not_null("ad_category"), xxhash64(lower(trim("ad_category"))))
    clicked = bool_or(is_true(col("clicks") > 0))
    seen_ads = materialize(
        history.filter(all_not_null(*USER_AD_KEY))
        .groupBy(*USER_AD_KEY)
        .agg(clicked.alias("clicked"), F.max(category).alias("category"))
    )
    overall_share = F.max(when(col("shelf") == _ALL_ADS, col("share")))
    rankings = materialize(
        _rank_ads_by_category(seen_ads).withColumn(
            "overall_share", overall_share.over(Window.partitionBy("ad_id"))
        )
    )
    seen_ranks = join_skewed(seen_ads, rankings, ["ad_id"], ["user_id"])
    # An ad appears in at most two rankings: its category's and the global one.
    num_partitions = estimate_task_count(history.sparkSession, 2 * seen_ads.count())
    candidates = _get_candidate_ads(
        materialize(
            _find_top_unseen_ranks(seen_ranks, count, page_size, num_partitions)
        ),
        rankings,
        count,
    )
    category_score = when(
        col("shelf") != _ALL_ADS, col("met") * col("share")
    ).otherwise(0)
    score = (category_score + _PRIOR_ADS * col("overall_share")) / (
        col("all_met") + _PRIOR_ADS
    )
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), "ad_id")
    return (
        candidates.groupBy(*USER_AD_KEY)
        .agg(F.max(score).alias("score"))
        .select(
            "user_id",
            row_number().over(score_window).alias("position"),
            "ad_id",
            "score",
        )
        .filter(col("position") <= count)
    )
