"""CSV loading tests. All malformed lines are synthetic."""

import csv
from collections import Counter
from datetime import timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.samples import NOON, make_csv_line, write_tables
from tests.support import assert_job_matches_sql, collect_multiset
from tillhouse.schema import STG_PEOPLE
from tillhouse.sources import jobs, sql
from tillhouse.sources.delimited import SPREADSHEET, Dialect, export_csv, parse_lines
from tillhouse.sources.extracts import read_lines


def write_file(path, lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(text + ending for text in ["\ufeffHeader", *lines]).encode()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.csv_bulk_load,
        jobs.load_orders_csv,
        jobs.load_quoted_csv,
        jobs.load_lookup_csv,
        jobs.load_rejects,
        jobs.redelivered_files,
    ],
)
def test_matches_sql(spark, data_dir, job):
    assert_job_matches_sql(spark, job, sql, data_dir)


def test_csv_files_and_parquet_archive_load_identically(spark, retail_dir, tmp_path):
    archive = (
        pq.read_table(f"{retail_dir}/export_lines.parquet")
        .sort_by("line_no")
        .to_pandas()
    )
    for (sheet, file_name), lines in archive.groupby(["sheet", "file_name"]).line_text:
        (tmp_path / sheet).mkdir(exist_ok=True)
        (tmp_path / sheet / file_name).write_bytes("".join(lines + "\n").encode())
    for job in (jobs.load_orders_csv, jobs.load_lookup_csv, jobs.load_rejects):
        assert collect_multiset(job(spark, str(tmp_path))) == collect_multiset(
            job(spark, retail_dir)
        )


def test_loads_valid_lines_and_reports_reject_location_and_reason(spark, tmp_path):
    lines = [
        make_csv_line(postal_code="05401"),
        "",
        make_csv_line(ship_date="2/30/2023", sales="$1"),
        make_csv_line(quantity=40000),
        make_csv_line(region="r" * 16),
        make_csv_line() + ",",
        "," * 20,
    ]
    write_file(tmp_path / "orders" / "north 1" / "a+b%20.csv", lines, ending="\r\n")

    loaded_df = jobs.load_orders_csv(spark, str(tmp_path))
    assert collect_multiset(
        loaded_df, "file_name", "line_no", "postal_code", "profit"
    ) == Counter(
        [("north 1/a+b%20.csv", 2, 5401, 2), ("north 1/a+b%20.csv", 8, None, None)]
    )
    rejects_df = jobs.load_rejects(spark, str(tmp_path))
    assert collect_multiset(
        rejects_df, "line_no", "field_count", "reason", "column_name"
    ) == Counter(
        [
            (3, 1, "field_count", None),
            (4, 21, "bad_date", "ship_date"),
            (5, 21, "bad_number", "quantity"),
            (6, 21, "too_long", "region"),
            (7, 22, "field_count", None),
        ]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    sizes = {"a.csv": 300, "b.csv": 5, "c.csv": 70}
    for name, size in sizes.items():
        write_file(
            tmp_path / "orders" / name,
            [make_csv_line(row_id=n) for n in range(2, size)],
        )
    loaded_df = jobs.load_orders_csv(spark, str(tmp_path))
    expected = Counter(
        (name, n, n) for name, size in sizes.items() for n in range(2, size)
    )
    assert collect_multiset(loaded_df, "file_name", "line_no", "row_id") == expected


@pytest.mark.parametrize("separator", [",", ";", "|", "\t"])
def test_spreadsheet_quoting(spark, separator):
    expected = {
        '"Roe_ Kim"_Delta': (f"Roe{separator} Kim", None),
        '"12"" rule"_Delta': ('12" rule', None),
        '12" rule_Delta': ('12" rule', None),
        "Kim_Delta": ("Kim", None),
        '""_""': (None, None),
        '"open_Delta': (None, "bad_quoting"),
        '"shut"early_Delta': (None, "bad_quoting"),
    }
    rows = [(text, 2, text.replace("_", separator)) for text in expected]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no long, line_text string"
    )
    parsed_rows = parse_lines(
        lines_df, STG_PEOPLE, Dialect(separator, quoted=True)
    ).collect()
    assert {
        row.file_name: (row.regional_manager, row.reason) for row in parsed_rows
    } == expected


def test_quoting_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_with_stdlib(text):
        try:
            return next(csv.reader([text], strict=True))
        except csv.Error:
            return None

    texts = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a",', repeat=length)
    ]
    lines_df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = dict(lines_df.select("text", SPREADSHEET.split(lines_df.text)).collect())
    assert actual == {text: parse_with_stdlib(text) for text in texts}


def test_csv_export_and_load_round_trip(spark, retail_dir, tmp_path, out_dir):
    lines_df = read_lines(spark, retail_dir)
    export_csv(lines_df, str(tmp_path / "orders"))
    jobs.load_quoted_csv(spark, str(tmp_path), out_dir)
    assert collect_multiset(read_lines(spark, out_dir)) == collect_multiset(lines_df)


def test_load_raises_when_directory_has_no_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.load_orders_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "name", ["_south.csv", ".south.csv", "a/b/_south.csv", "_south/a.csv"]
)
def test_load_raises_with_name_of_hidden_csv_file(spark, tmp_path, name):
    for allowed_name in ("north.csv", "_SUCCESS", ".east.csv.crc", ".west.csv.tmp"):
        write_file(tmp_path / "orders" / allowed_name, [make_csv_line()])
    assert collect_multiset(
        jobs.load_orders_csv(spark, str(tmp_path)), "file_name"
    ) == {("north.csv",): 1}
    write_file(tmp_path / "orders" / name, [make_csv_line()])
    with pytest.raises(ValueError, match="[_.]south"):
        jobs.load_orders_csv(spark, str(tmp_path))


def test_redelivered_files_treats_earliest_delivery_as_original(spark, tmp_path):
    files = [
        ("a", 2, "xy"),
        ("b", 1, "xy"),
        ("c", 1, "xy"),
        ("d", 0, "yx"),
        ("e", 0, "x"),
    ]
    archive = [
        {
            **{
                "file_name": file_name,
                "line_no": line_no,
                "sheet": "orders",
                "line_text": text,
            },
            "delivered_at": NOON + timedelta(day_offset),
        }
        for file_name, day_offset, lines in files
        for line_no, text in enumerate(lines, 1)
    ]
    duplicates_df = jobs.redelivered_files(
        spark, write_tables(tmp_path, export_lines=archive)
    )
    assert collect_multiset(duplicates_df) == Counter(
        [("a", "b", 2, "orders"), ("c", "b", 2, "orders")]
    )
