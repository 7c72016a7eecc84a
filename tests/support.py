"""Helpers for building small test inputs and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adyield import queries
from adyield.operators.joins import BROADCAST_SETTING
from adyield.queries import crosscheck
from adyield.schemas import CORRECTIONS, INTERACTIONS, RAW
from adyield.session import session_settings

START_TIME = datetime(2025, 1, 6)

# A synthetic record that passes all validation; tests override the fields they exercise.
DEFAULT_RECORD = {
    "user_id": "U1",
    "ad_id": "A1",
    "age": 30,
    "gender": "F",
    "location": "Avenmark",
    "ad_category": "Food",
    "ad_platform": "Facebook",
    "ad_type": "Image",
    "impressions": 10,
    "clicks": 1,
    "conversion": 0,
    "day_of_week": "Monday",
    "device_type": "Mobile",
    "engagement_score": 0.5,
}


def make_timestamp(**offset):
    return START_TIME + timedelta(**offset)


def records(*overrides):
    """Build complete interaction records with sequential ``ingest_order`` unless overridden."""
    defaults = {
        "event_time": START_TIME,
        "received_at": START_TIME,
        "landing_url": None,
    }
    return [
        {"ingest_order": ingest_order, **DEFAULT_RECORD, **defaults, **override}
        for ingest_order, override in enumerate(overrides, start=1)
    ]


def make_correction_records(*overrides):
    defaults = {"issued_at": START_TIME, "change_type": "upsert", **DEFAULT_RECORD}
    return [
        {"correction_id": correction_id, **defaults, **override}
        for correction_id, override in enumerate(overrides, start=1)
    ]


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_interactions_df(spark, *overrides):
    return make_df(spark, records(*overrides), INTERACTIONS)


def corrections(spark, *overrides):
    return make_df(spark, make_correction_records(*overrides), CORRECTIONS)


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_csv_line(**overrides):
    return ",".join(str({**DEFAULT_RECORD, **overrides}[name]) for name in RAW.names)


def write_csv_export(path, *lines, header=",".join(RAW.names), end="\n"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(line + end for line in (header, *lines)).encode())


def disable_broadcast_and_coalescing(spark):
    """Return a context manager that disables broadcast joins and AQE partition coalescing."""
    settings = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


@contextmanager
def in_background(func, names):
    """Yield futures of ``func(name)`` keyed by name. Serial small queries leave most cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(func, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def run_queries(spark, names, data_dir, fetch):
    """Run the named queries and return completed futures, so each error fails only its own test."""
    registry = queries.get_queries()
    with in_background(
        lambda name: fetch(registry[name](spark, data_dir)), names
    ) as futures:
        wait(futures.values())
    return futures


def get_file_mtimes(directory):
    """Return each file's modification time, used to detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])


def assert_same_rows(actual, expected):
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(name, data_dir):
    """Run the reference query ``name`` in DuckDB and return a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(crosscheck.build_statement(name)).df()


def assert_matches_sql(df, name, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the reference query ``name``."""
    expected = pa.table(connect_duckdb(data_dir).sql(crosscheck.build_statement(name)))
    assert df.columns == expected.column_names
    actual_types = [
        str(field.type).split("<")[0] for field in to_arrow_schema(df.schema)
    ]
    assert actual_types == [str(field.type).split("<")[0] for field in expected.schema]
    assert_same_rows(df.collect(), (row.values() for row in expected.to_pylist()))
