import pytest

from adyield.cli import main
from adyield.plans import full_run, gold, silver
from adyield.schemas import INTERACTIONS
from tests.support import (
    make_csv_line,
    get_file_mtimes,
    make_interactions_df,
    records,
    collect_sorted_rows,
    write_csv_export,
    write_parquet,
)


@pytest.fixture
def export(spark, tmp_path):
    lines = (
        make_csv_line(conversion=1),
        make_csv_line(),
        make_csv_line(user_id="U2", ad_platform="Forum"),
    )
    write_csv_export(tmp_path / "landing/export.csv", *lines)
    return str(tmp_path / "landing")


def test_runs_pipeline_stages_individually(export, lake, database, caplog, capsys):
    root_args = ["--root", lake.root]
    assert main(["silver", *root_args]) == 1
    pricing_args = ["--rate", "Forum=4", "--conversion-value", "20"]
    assert main(["bronze", export, *root_args, *pricing_args]) == 0
    assert main(["silver", *root_args, "--quarantine"]) == 0
    assert main(["gold", *root_args]) == 0
    assert main(["catalog", *root_args, "--database", database]) == 0
    for expected in ["Platform breakdown", "removed_rows", "$5.72", "$20.00"]:
        assert expected in caplog.text
    assert "decimal(10,4)" in capsys.readouterr().out
    rejected_df = lake.read(silver.QUARANTINE_LAYER, silver.REJECTED_TABLE)
    assert collect_sorted_rows(rejected_df, "reason") == [("duplicate",)]

    statement = (
        f"SELECT ad_platform FROM {database}.platform_performance ORDER BY avg_roi DESC"
    )
    main(["catalog", *root_args, "--database", database, "--sql", statement])
    assert capsys.readouterr().out.split() == ["ad_platform", "Facebook", "Forum"]


def test_rerun_completes_timed_out_run(spark, export, lake, database, tmp_path):
    (tmp_path / "rules.json").write_text('{"default_click_rate": 3}')
    run_args = [
        "run",
        export,
        "--root",
        lake.root,
        "--database",
        database,
        "--stamp",
        "nightly",
    ]
    run_args += ["--rules", str(tmp_path / "rules.json")]
    assert main([*run_args, "--stop-after-minutes", "0"]) == 1
    assert lake.stamps("gold") == []
    assert main(run_args) == 0
    platform_df = spark.table(f"{database}.platform_performance")
    assert [
        float(row[0]) for row in collect_sorted_rows(platform_df, "total_spend")
    ] == [1.72, 3]


def test_profiles_csv_file(export, capsys):
    assert main(["profile", export]) == 0
    assert "3 age bigint 3 14 0 3 30.0" in " ".join(capsys.readouterr().out.split())


def test_stream_and_merge_commands(export, tmp_path, caplog):
    assert main(["stream", "bronze", export, "--root", str(tmp_path / "stream")]) == 0
    write_parquet(tmp_path / "delivery.parquet", records({}), INTERACTIONS)
    merge_args = ["merge", str(tmp_path / "delivery.parquet"), "--id", "monday"]
    assert main([*merge_args, "--root", str(tmp_path / "live")]) == 0
    assert "export.csv" in caplog.text and "inserted" in caplog.text


def test_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "The control totals of a bronze load." in capsys.readouterr().out
    output_path = str(tmp_path / "totals")
    assert (
        main(
            [
                "query",
                "ingest_totals",
                str(data_root / "sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 1


def test_results_are_not_truncated(spark, export, lake, database, tmp_path, capsys):
    common_args = ["--root", lake.root, "--database", database]
    assert main(["run", export, *common_args]) == 0
    query_args = [
        "catalog",
        *common_args,
        "--sql",
        "SELECT repeat('x', 90) AS text FROM range(2500)",
    ]
    assert main(query_args) == 0
    assert capsys.readouterr().out.split().count("x" * 90) == 2500
    assert main([*query_args, "--output", str(tmp_path / "answer")]) == 0
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 2500

    wide_path = str(tmp_path / "wide")
    spark.range(1).selectExpr(*(f"'a' AS column{n}" for n in range(150))).write.parquet(
        wide_path
    )
    assert main(["profile", wide_path, "--input-format", "parquet"]) == 0
    assert "column149" in capsys.readouterr().out


def test_audit_flags_only_the_stale_table(spark, lake, tmp_path, caplog):
    rows = [
        {},
        {},
        {"user_id": "U2", "gender": None, "conversion": 1},
        {"user_id": "U3", "age": 1},
    ]
    full_run.run(lake, make_interactions_df(spark, *rows), database=None)
    gold.publish(
        lake, silver.read(lake).filter("user_id = 'U1'"), tables=("device_performance",)
    )
    mtimes_before = get_file_mtimes(tmp_path / "lake")
    assert (
        main(["audit", "--root", lake.root, "--output", str(tmp_path / "audit")]) == 1
    )
    assert get_file_mtimes(tmp_path / "lake") == mtimes_before
    assert caplog.messages == ["device_performance does not balance"]
    audit_results = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(spark.read.parquet(str(tmp_path / "audit")))
    }
    assert len(audit_results) == 30
    assert audit_results["gender_performance", "spend"] == (
        6.88,
        3.44,
        1.72,
        1.72,
        0,
        True,
    )
    assert audit_results["device_performance", "revenue"] == (50, 0, 0, 0, 50, False)
