"""Helpers for running vectorized code on executors over size-bounded slices of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, lit, make_valid_utf8

from adyield.functions.columns import ColumnLike, as_column
from adyield.llm.arrays import bounded_slices, counts_to_offsets
from adyield.operators.joins import fits_broadcast
from adyield.sources.files import Files
from adyield.sources.scratch import shared_folder

# Sized so that a slice fits in the CPU cache; intermediate arrays are a few dozen times larger.
SLICE_BYTES = 2**20
_ROW_BYTES = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parents[1]


@lru_cache(maxsize=1)
def _distribute_package(sc: SparkContext) -> None:
    spark = SparkSession.active()
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            # Omit timestamps so archives are identical and Spark accepts concurrent duplicates.
            entry = zipfile.ZipInfo(module.relative_to(_PACKAGE_DIR.parent).as_posix())
            zip_file.writestr(entry, module.read_bytes())
    files = Files(spark)
    folder = files.make_temporary_folder(shared_folder(spark), "adyield-code")
    files.publish_bytes(folder, "adyield-modules.zip", archive.getvalue())
    sc.addPyFile(files.qualified(f"{folder}/adyield-modules.zip"))


def prepare_workers() -> None:
    """Distribute this package to the executors and limit the Arrow batch size.

    Distribution is skipped when running from an archive, since executors already have it. An
    explicitly configured batch size is preserved. Spark's default is overridden because it would
    hold on the order of a hundred megabytes of text per task.
    """
    spark = SparkSession.active()
    if _PACKAGE_DIR.is_dir():
        _distribute_package(spark.sparkContext)
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))
    )


def utf8(text: ColumnLike) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit(""))).cast(
        "binary"
    )


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(
        counts_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES), size
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one Arrow array per argument."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    prepare_workers()
    return arrow_udf(apply_to_batch, return_type)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnLike
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts encoded with :func:`utf8`."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])

    prepare_workers()
    return arrow_udf(apply_to_slices, return_type)(utf8(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    prepare_workers()
    return df.mapInArrow(func, schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with a materialized lookup table, broadcasting it if small to avoid shuffling text."""
    return df.join(
        broadcast(lookup) if fits_broadcast(lookup) else lookup, list(keys), how
    )
