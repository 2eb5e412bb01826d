import pytest

from tests.samples import line, write_tables_with_defaults
from tests.support import collect_multiset
from tillhouse.cli import EXIT_REFUSED, main
from tillhouse.sources.store import TableStore


def test_report_reads_warehouse_published_by_migration(
    spark, tmp_path, out_dir, capsys
):
    input_dir = write_tables_with_defaults(
        tmp_path / "shop", [line(), line(ship_mode="Courier", sales="5")]
    )
    assert main(["migrate_warehouse", input_dir, "--out-dir", out_dir]) == 0
    assert "fact_order_sales" in capsys.readouterr().out

    report_path = str(tmp_path / "slice")
    slice_args = [
        "--by",
        "city",
        "--where",
        "ship_mode=Courier,Express",
        "quantity=1..3",
    ]
    main(
        [
            "sales_slice",
            input_dir,
            "--warehouse-dir",
            out_dir,
            *slice_args,
            "--parquet",
            report_path,
        ]
    )
    assert collect_multiset(spark.read.parquet(report_path), "city", "sales") == {
        ("Nembton", 5): 1
    }
    assert TableStore(spark, out_dir).version == 1


def test_rejected_migration_returns_dedicated_exit_code(
    spark, tmp_path, out_dir, capsys
):
    input_dir = write_tables_with_defaults(tmp_path, [line()], stg_customer_labels=[])
    assert main(["migrate_strict", input_dir, "--out-dir", out_dir]) == EXIT_REFUSED
    assert f"{out_dir}/violations" in capsys.readouterr().err


def test_dialect_option_controls_parsing_of_quoted_commas(spark, tmp_path, out_dir):
    (tmp_path / "people").mkdir()
    (tmp_path / "people" / "managers.csv").write_text('Header\n"Roe, Kim",Delta\n')
    for dialect, expected_count in {"plain": 0, "spreadsheet": 1}.items():
        main(
            ["csv_bulk_load", str(tmp_path), "--out-dir", out_dir, "--dialect", dialect]
        )
        assert TableStore(spark, out_dir).read("stg_people").count() == expected_count


def test_streaming_job_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        main(["stream_daily_sales", "inbox"])
    assert "--out-dir" in capsys.readouterr().err
