"""Small synthetic input tables with far more data quality issues than real ones.

Low-cardinality ids and timestamps make duplicates, ties and boundary values common. Every nullable
column has frequent nulls, and the export lines are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

from pyspark.sql.types import StructType

from adyield.rules import CLICK_RATES
from adyield.schemas import CORRECTIONS, INTERACTIONS, RAW
from tests.support import write_parquet

CHOICES = {
    "age": [17, 18, 25, 26, 35, 36, 45, 46, 55, 56, 100, 101, 30, 40, 2**63 - 1],
    "gender": ["F", "f", "M", " F", "", "Other"],
    "location": [
        "USA",
        "usa",
        "port d'ambrelle",
        "zone 7b",
        "N/A",
        "",
        '"b", île',
        "x\r\ny",
    ],
    "ad_category": ["Food", "food", "Home, Garden", "", "None"],
    "ad_platform": [*CLICK_RATES, "facebook", " twitter ", "", "NA"],
    "ad_type": ["Image", "Video", "360° Video", "#1"],
    "impressions": [-1, 0, 1, 8, 32, 32, 40, 400, 400, 10**7],
    "clicks": [-3, 0, 0, 1, 1, 2, 3, 8, 33],
    "conversion": [-1, 0, 0, 0, 0, 1, 1, 3],
    "day_of_week": ["Monday", "Friday", "Sunday", "monday", "Holiday", ""],
    "device_type": [
        "Mobile",
        "mobile",
        "Desktop",
        "back\\slash",
        "\N{TELEVISION}",
        "\N{WATCH}",
    ],
    "engagement_score": [0.0, 0.125, 0.5, 0.4567891, 1.0, -0.1, 1.5, nan, inf, -inf],
}
EDGE_CASE_FIELDS = [
    *("", "NA", '"null"', '""', '"a,b"', '"a""b"', 'a"b', '"open', '"a"b', " x "),
    *(
        "26.0",
        "26.00",
        " +7 ",
        '"12"',
        "1e3",
        ".5",
        "0.",
        "1e999",
        "inf",
        "ten",
        " ",
        "0x1F",
        "1d",
    ),
    *("9223372036854775808", "-0", "007", "٣"),
]
EXTREME_TIMESTAMPS = [
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(9999, 12, 20),
]
HEADER = ",".join(RAW.names)
RUNS = [
    ("20250101_000000", datetime(2025, 3, 5)),
    ("20250302_020003", None),
    ("20250302_061544", datetime(2025, 3, 3)),
    ("late run/a=b%20", datetime(2025, 3, 5)),
    ("20250201_000000", datetime(2025, 2, 1)),
    ("29990101_000000", None),
]
SCHEMAS = {
    "export_lines": "file_name string, line_no long, line_text string",
    "snapshot_runs": "run_ts string, committed_at timestamp_ntz",
    "rate_cards": "rate_id long, ad_platform string, valid_from date, cpc_rate double",
    "lineitem": "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, "
    "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
    "l_returnflag string",
}


def _pick(rng, values, null_probability=0.06):
    return None if rng.random() < null_probability else rng.choice(values)


def _random_raw_record(rng, users=150, ads=24):
    ad = rng.randrange(ads)
    # Adjacent ads share most of their users, and one hot key accounts for a third of all rows.
    user = "hot" if rng.random() < 1 / 3 else f"U{(ad * 5 + rng.randrange(30)) % users}"
    ids = {
        "user_id": _pick(rng, [user] * 40 + [""], 0.03),
        "ad_id": _pick(rng, [f"A{ad}"], 0.03),
    }
    return ids | {name: _pick(rng, values) for name, values in CHOICES.items()}


def _random_timestamp(rng):
    day = rng.choice([0, 1, 2, 7, 7, 8, 14, 15, 21, 28, 29, 31])
    offset = timedelta(
        days=day, minutes=30 * rng.randrange(8), microseconds=rng.choice([0, 0, 1])
    )
    return datetime(2025, 3, 2) + offset


def _interactions(rng, count):
    for ingest_order in rng.sample(range(-count, 5 * count), count):
        event_time = _random_timestamp(rng)
        delay = timedelta(hours=rng.choice([-100, 0, 1, 24, 25, 900]))
        yield _random_raw_record(rng) | {
            "ingest_order": ingest_order,
            "event_time": _pick(rng, [event_time] * 200 + EXTREME_TIMESTAMPS),
            "received_at": event_time + delay,
            "landing_url": _pick(
                rng, ["", "a\nb", '\\"', " x ", "\r", "null", "u" * 9000]
            ),
        }


def _random_export_line(rng):
    record = _random_raw_record(rng, users=20, ads=5)
    values = ["" if record[name] is None else str(record[name]) for name in RAW.names]
    fields = [
        '"' + value.replace('"', '""') + '"' if "," in value else value
        for value in values
    ]
    if rng.random() < 0.4:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    line = ",".join(fields).replace("\r\n", " ")
    malformed_lines = [
        "",
        "  ",
        line[: rng.randrange(len(line))],
        line + ",",
        line * 2,
        HEADER,
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _generate_export_lines(rng, count):
    line_counts = {"b.csv": count, "a b+%41.csv": count // 2, "007": 9, "": 5, "_h": 0}
    for name, line_count in line_counts.items():
        yield {"file_name": name, "line_no": 1, "line_text": HEADER}
        for i in range(2, line_count + 2):
            yield {
                "file_name": name,
                "line_no": i * 997,
                "line_text": _random_export_line(rng),
            }


def _generate_tables(rng, count):
    run_ids = [run_ts for run_ts, _ in RUNS[:4]] + ["unlisted"]
    corrections = [
        _random_raw_record(rng)
        | {
            "correction_id": i,
            "issued_at": _random_timestamp(rng),
            "change_type": _pick(
                rng, ["upsert", "upsert", "upsert", "delete", "Upsert"]
            ),
        }
        for i in range(count // 8)
    ]
    return {
        "ad_interactions": list(_interactions(rng, count)),
        "export_lines": list(_generate_export_lines(rng, count // 5)),
        "ad_snapshots": [
            _random_raw_record(rng, 30, 6)
            | {"ingest_order": i, "run_ts": rng.choice(run_ids)}
            for i in range(count // 3)
        ],
        "snapshot_runs": [
            {"run_ts": run_ts, "committed_at": commit_ts} for run_ts, commit_ts in RUNS
        ],
        "ad_corrections": corrections + corrections[::5],
        "rate_cards": [
            {
                "rate_id": i,
                "ad_platform": _pick(rng, CHOICES["ad_platform"][:4]),
                "valid_from": _pick(
                    rng, [date(2025, 3, day) for day in (3, 9, 10, 20)]
                ),
                "cpc_rate": _pick(rng, [0.0, 0.125, 1.1, 2.675, -1.0, nan, inf]),
            }
            for i in range(40)
        ],
        "lineitem": [
            {
                "l_orderkey": 5 * 10**9 + i,
                "l_partkey": None,
                "l_suppkey": 7 if i == 0 else None,
                "l_linenumber": _pick(rng, [3]),
                "l_quantity": _pick(rng, [1.0, 2.0, nan, inf]),
                "l_extendedprice": rng.lognormvariate(0, 6),
                "l_discount": rng.gauss(0, 1),
                "l_tax": nan,
            }
            for i in range(count)
        ],
    }


def write_tables(output_dir, count=3000, seed=1):
    """Write all input tables to ``output_dir`` in random row order (empty if ``count`` is 0)."""
    rng = random.Random(seed)
    schemas = {name: StructType.fromDDL(ddl) for name, ddl in SCHEMAS.items()} | {
        "ad_interactions": INTERACTIONS,
        "ad_corrections": CORRECTIONS,
        "ad_snapshots": StructType(
            [*StructType.fromDDL("ingest_order long, run_ts string"), *RAW]
        ),
    }
    for name, rows in _generate_tables(rng, count).items():
        rng.shuffle(rows)
        write_parquet(
            output_dir / f"{name}.parquet", rows if count else [], schemas[name]
        )
    return output_dir
