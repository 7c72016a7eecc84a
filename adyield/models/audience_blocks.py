"""Block-partitioned user-ad interactions for fitting user propensities without reshuffling rows.

Rows are partitioned by user and packed into blocks once. In each iteration, a block receives the
lifts of only the ads it contains, fits its users' propensities, and returns one partial sum per ad.
Lifts and sums are exchanged as arrays, one per page of consecutive ad keys. Skewed users with too
many rows for one block are excluded and fitted with joins, which distribute their rows across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from adyield.functions.numbers import floor_div
from adyield.operators.joins import BucketedJoiner, oversized_key_condition, join_skewed
from adyield.session import task_rows, estimate_task_count
from adyield.sources.buckets import read_buckets, write_buckets
from adyield.sources.scratch import materialize, scratch_folder

_PAGE_ADS = 4096
# Multiplier on the per-task row limit, since a packed row takes only 16 bytes.
_PACKING = 4

_BLOCK_SCHEMA = (
    "block int, user_count long, pages array<struct<page: long, places: array<short>>>, "
    "user_clicks binary, row_users binary, row_ads binary, row_impressions binary"
)
_RESULT_SCHEMA = (
    "page long, places array<short>, exposures array<double>, propensities double"
)


def _packed(df: DataFrame, num_blocks: int) -> DataFrame:
    """Pack ``df`` into a bucketed table with one row per block.

    User and ad indices are local to each block, and ad indices follow the order of ``pages``.
    """
    page_type = pa.struct([("page", pa.int64()), ("places", pa.list_(pa.int16()))])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
            return
        table = pa.Table.from_batches(non_empty_batches)
        user_indices = (
            table["user_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        ad_keys, ad_indices = np.unique(table["ad"].to_numpy(), return_inverse=True)
        pages, page_starts = np.unique(ad_keys // _PAGE_ADS, return_index=True)
        offsets_in_page = np.split(
            (ad_keys % _PAGE_ADS).astype(np.int16), page_starts[1:]
        )
        yield pa.record_batch(
            {
                "block": non_empty_batches[0]["block"][:1],
                "user_count": [int(user_indices.max()) + 1],
                "pages": pa.array(
                    [list(zip(pages, offsets_in_page, strict=True))],
                    pa.list_(page_type),
                ),
                "user_clicks": [
                    np.bincount(user_indices, table["clicks"].to_numpy()).tobytes()
                ],
                "row_users": [user_indices.astype(np.int32).tobytes()],
                "row_ads": [ad_indices.astype(np.int32).tobytes()],
                "row_impressions": [
                    table["impressions"].to_numpy().astype(float).tobytes()
                ],
            }
        )

    spark = df.sparkSession
    partitioned = df.repartition(num_blocks, "user_id").withColumn(
        "block", spark_partition_id()
    )
    packed = partitioned.mapInArrow(pack_partition, _BLOCK_SCHEMA)
    path = f"{scratch_folder(spark, 'blocks')}/rows"
    write_buckets(packed, path, ["block"], num_blocks)
    return read_buckets(spark, path, packed.schema, ["block"], num_blocks)


class AudienceBlocks:
    """Block-partitioned ``impressions`` and ``clicks`` per ``user_id`` and ``ad_id``.

    Both ``rows`` and ``ads`` must be materialized. ``ads`` maps each ``ad_id`` to the surrogate key
    ``ad``, generated by ``monotonically_increasing_id``.
    """

    def __init__(
        self, rows: DataFrame, ads: DataFrame, click_rate: float, prior_clicks: int
    ):
        spark, row_count = rows.sparkSession, rows.count()
        self._click_rate = click_rate
        self._prior_clicks = prior_clicks
        is_skewed = oversized_key_condition(
            rows, ["user_id"], row_count, _PACKING * task_rows(spark)
        )
        rows = join_skewed(rows, ads.select("ad_id", "ad"), ["ad_id"], ["user_id"])
        rows = rows.drop("ad_id").fillna(0, ["impressions", "clicks"])
        self.user_count, self._crowded = 0, None
        if is_skewed is not None:
            self._crowded = materialize(rows.filter(is_skewed))
            self._crowded_by_ad = BucketedJoiner(
                self._crowded, ["ad"], spread_by=["user_id"]
            )
            self.user_count = self._crowded.select("user_id").distinct().count()
            rows = rows.filter(~is_skewed)
        self._block_count = estimate_task_count(spark, row_count // _PACKING)
        self._blocks = _packed(rows, self._block_count)
        self._routes = materialize(self._blocks.select("block", inline("pages")))
        self.user_count += self._blocks.agg(F.sum("user_count")).first()[0] or 0

    def exposures(self, lifts: DataFrame) -> DataFrame:
        """Fit user propensities given the ``lift`` of every ``ad``, and aggregate them by ad.

        ``exposure`` is the sum of the ad's impressions weighted by user propensity. Summing
        ``propensities`` over all ads gives the total propensity of all users.
        """
        partial_sums = self._of_blocks(lifts)
        if self._crowded is not None:
            partial_sums = partial_sums.unionByName(self._of_crowded_users(lifts))
        aggregates = (F.sum(name).alias(name) for name in ("exposure", "propensities"))
        return partial_sums.groupBy("ad").agg(*aggregates)

    def _of_blocks(self, lifts: DataFrame) -> DataFrame:
        rate, prior = self._click_rate, self._prior_clicks

        def fit_block(block: pa.Table, block_lifts: pa.Table) -> pa.Table:
            def unpack_column(name: str, dtype: type) -> np.ndarray:
                return np.frombuffer(block[name][0].as_buffer(), dtype)

            user_indices = unpack_column("row_users", np.int32)
            ad_indices = unpack_column("row_ads", np.int32)
            impressions = unpack_column("row_impressions", float)
            page_lifts = block_lifts.sort_by("page")["lifts"].combine_chunks()
            expected_clicks = (
                np.bincount(
                    user_indices,
                    impressions * page_lifts.flatten().to_numpy()[ad_indices],
                )
                * rate
            )
            propensities = (unpack_column("user_clicks", float) + prior) / (
                expected_clicks + prior
            )
            exposures = np.bincount(
                ad_indices, impressions * propensities[user_indices]
            )
            pages, offsets_in_page = block["pages"][0].values.flatten()
            return pa.table(
                {
                    "page": pages,
                    "places": offsets_in_page,
                    "exposures": pa.ListArray.from_arrays(
                        page_lifts.offsets, exposures
                    ),
                    "propensities": np.full(
                        len(pages), propensities.sum() / len(exposures)
                    ),
                }
            )

        pages = lifts.groupBy(floor_div("ad", _PAGE_ADS).alias("page")).agg(
            sort_array(collect_list(struct("ad", "lift")))["lift"].alias("lifts")
        )
        required_lifts = transform("places", lambda offset: col("lifts")[offset]).alias(
            "lifts"
        )
        routed_lifts = self._routes.join(pages, "page").select(
            "block", "page", required_lifts
        )
        return (
            self._blocks.groupBy("block")
            .cogroup(
                routed_lifts.repartition(self._block_count, "block").groupBy("block")
            )
            .applyInArrow(fit_block, _RESULT_SCHEMA)
            .repartition("page")
            .select("page", "propensities", inline(arrays_zip("places", "exposures")))
            .groupBy("page", "places")
            .agg(
                F.sum("exposures").alias("exposure"),
                F.sum("propensities").alias("propensities"),
            )
            .withColumn("ad", col("page") * _PAGE_ADS + col("places"))
            .drop("page", "places")
        )

    def _of_crowded_users(self, lifts: DataFrame) -> DataFrame:
        expected_clicks = F.sum(col("impressions") * col("lift")) * self._click_rate
        propensity = (F.sum("clicks") + self._prior_clicks) / (
            expected_clicks + self._prior_clicks
        )
        user_propensities = (
            self._crowded_by_ad.join(lifts)
            .groupBy("user_id")
            .agg(propensity.alias("propensity"), count("*").alias("ads"))
        )
        return self._crowded.join(broadcast(user_propensities), "user_id").select(
            "ad",
            (col("impressions") * col("propensity")).alias("exposure"),
            (col("propensity") / col("ads")).alias("propensities"),
        )
