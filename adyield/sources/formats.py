"""Storage formats for the lake layers, with read and write options that preserve values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from adyield.functions.columns import quoted_col
from adyield.functions.csv_fields import null_if_missing

# Spark's defaults trim values, escape quotes with a backslash and truncate timestamps to milliseconds.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Unquoted empty fields are always read as null. Using a Unicode noncharacter in the nullValue
# sentinel stops Spark from also reading quoted empty strings as null.
_CSV_READ_OPTIONS = {
    **_CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\ufdd0null",
}

# Multiline CSV files are not splittable, so limit their size: each is read by a single task.
_CSV_MULTIPART_OPTIONS = {**_CSV_WRITE_OPTIONS, "maxRecordsPerFile": "500000"}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its read and write options."""

    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    has_missing_words: bool = False

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to ``path``, which must not already exist."""
        writer = df.write.format(self.source).options(**self.write_options)
        writer.partitionBy(*partition_by).save(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        df = (
            spark.read.format(self.source)
            .options(**self.read_options)
            .schema(schema)
            .load(path)
        )
        if not self.has_missing_words:
            return df
        string_columns = [
            column.name for column in schema if isinstance(column.dataType, StringType)
        ]
        return df.withColumns(
            {name: null_if_missing(quoted_col(name)) for name in string_columns}
        )


# "csv" reads markers such as N/A as null, as for exports; "verbatim-csv" keeps them as strings.
FORMATS = {
    "parquet": FileFormat("parquet"),
    "csv": FileFormat(
        "csv", _CSV_MULTIPART_OPTIONS, _CSV_READ_OPTIONS, has_missing_words=True
    ),
    "verbatim-csv": FileFormat("csv", _CSV_MULTIPART_OPTIONS, _CSV_READ_OPTIONS),
}
