"""Input tables for the tests. All names, orders, files and log entries are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schema
from tillhouse.schema import Table

INPUT_TABLES = (
    *schema.SHEETS.values(),
    *(
        schema.NAME_CORRECTIONS,
        schema.EXPORT_LINES,
        schema.ORDER_CHANGES,
        schema.PRODUCT_EDITS,
    ),
    *(
        schema.CATALOG_TABLES,
        schema.ROLE_MEMBERS,
        schema.ACCESS_GRANTS,
        schema.ACCESS_LOG,
    ),
)

P1, P2 = "AAA-BB-10000001", "AAA-BB-10000002"
NOON = datetime(2025, 1, 10, 12)


def line(**changes) -> dict:
    """Build an order line from valid defaults, with ``changes`` applied as overrides."""
    defaults = (
        *(
            1,
            "SO-1",
            date(2023, 3, 1),
            date(2023, 3, 4),
            "Ground",
            "AL-1",
            "Ann Lee",
            "Trade",
        ),
        *(
            "Orvandia",
            "Nembton",
            "Prurnesh",
            5401,
            "Coastal",
            P1,
            "Home",
            "Tables",
            "Desk",
        ),
        *("10", 1, "0", "2"),
    )
    return {**dict(zip(schema.STG_ORDERS.columns, defaults)), **changes}


def make_change(change_id: int, change_type: str, minute: int = 0, **changes) -> dict:
    """Build a CDC record ``minute`` minutes after noon. Delete payloads default to ``row_id`` only."""
    changed_at = NOON + timedelta(minutes=minute)
    payload = {"row_id": 1, **changes} if change_type == "delete" else line(**changes)
    header = {"change_id": change_id, "change_type": change_type}
    return {**header, "changed_at": changed_at, "received_at": NOON, **payload}


def make_csv_line(**changes) -> str:
    return ",".join(
        "" if value is None else str(value) for value in line(**changes).values()
    )


def as_arrow(table: Table, rows: list) -> pa.Table:
    """Convert dict or tuple rows to an Arrow table, parsing money strings as decimals."""
    records = [
        dict(r) if isinstance(r, dict) else dict(zip(table.columns, r)) for r in rows
    ]
    for record in records:
        for field in table.fields:
            if field.type == schema.MONEY and record.get(field.name) is not None:
                record[field.name] = Decimal(record[field.name])
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_dataframe(spark: SparkSession, table: Table, rows: list) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows), table.schema)


def write_tables(data_dir: Path, **rows: list) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            as_arrow(table, rows.pop(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def write_tables_with_defaults(
    data_dir: Path, order_lines: list[dict], **rows: list
) -> str:
    """Call ``write_tables`` with a default regional manager and a default label per customer."""
    customer_ids = {
        row.get("customer_id") for row in order_lines + rows.get("order_changes", [])
    } - {None}
    rows.setdefault(
        "stg_customer_labels", [(key, None, None, "F") for key in sorted(customer_ids)]
    )
    rows.setdefault("stg_people", [("Kim Roe", "Coastal")])
    return write_tables(data_dir, stg_orders=order_lines, **rows)


_EDGE_CASE_AMOUNTS = [
    "0",
    "-2.345",
    "2.345",
    "1.001",
    "1.002",
    "0.0001",
    "98765432109876.5432",
]
_EDGE_CASE_VALUES = {
    "row_id": [7, -1, 2**62],
    "order_id": ["", "so-1", "SO-1 "],
    "order_date": [date(2019, 12, 31), date(2024, 2, 29), date(2025, 1, 1)],
    "ship_date": [date(2020, 1, 1), date(9999, 12, 31)],
    "ship_mode": ["ground", "Ground ", "", "Express"],
    "customer_id": ["c-1", "", "C-99"],
    "customer_name": [
        "Ann",
        " Ann Lee",
        "Ann  Lee ",
        "",
        "  ",
        "Zoë 𝒜ström",
        "Jo " + "n" * 26,
    ],
    "segment": ["TRADE", "Institution"],
    "country": ["", "orvandia"],
    "city": ["Port\u00a0 Yul", "port\tyul", "Port Yul", "\U0001f600", "～"],
    "state": ["Dulota"],
    "postal_code": [0, -5, 99999, 123456],
    "region": ["Nowhere", "coastal", "Border", ""],
    "product_id": [
        P1,
        "AAA-BB-11000001",
        "AAA-BB-1000000X",
        "77",
        "",
        P1 + "-SPECIAL-10000001",
    ],
    "category": ["Other", "home"],
    "subcategory": ["Misc", ""],
    "product_name": [
        "Item 1",
        "item 1",
        "Item 2",
        P1,
        "",
        'Rule 12", Oak',
        "Lamp",
        "Sofa",
    ],
    "sales": _EDGE_CASE_AMOUNTS,
    "quantity": [0, -3, 32767],
    "discount": ["0.125", "0.29", "-0.005", "1", "20", "21474836.475", "0.005"],
    "profit": _EDGE_CASE_AMOUNTS,
}

# Synthetic, deliberately corrupted CSV fields.
_EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "-",
        "+1",
        "1e3",
        "1.",
        ".5",
        "1.00001",
        "007",
        "-0",
        "32768",
        "2147483648",
        "٣",
    ),
    *(
        "$12.50",
        "#VALUE!",
        "9" * 16,
        "9" * 19,
        "2/30/2023",
        "2/29/2024",
        "02/03/2023",
        "2023-3-1",
    ),
    *(
        "0000-01-01",
        "x" * 20,
        "𝒜" * 20,
        "y" * 21,
        "z" * 3000,
        '"',
        '""',
        '"5"',
        '"a,b"',
        '"a""b"',
    ),
    *('"a"b', 'a"b', '"' + "q," * 1500 + '"', "a,b", "a\rb"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate random tables from low-cardinality values to force duplicates and key collisions."""
    rng = Random(seed)
    order_lines = _with_duplicates(
        rng, [_generate_edge_case_line(rng, i) for i in range(400)]
    )
    order_lines += [
        {**row, "row_id": 900 + i} for i, row in enumerate(order_lines[:10])
    ]
    order_lines += [
        {**row, "order_id": f"SO-{i}", "sales": "3"}
        for i, row in enumerate(order_lines[:30])
    ]
    return_flags = ["Yes", "Yes", "No", "YES", "Maybe", "yes", None]
    names = ["Ann", "ANN", "Bo", None]
    return {
        "stg_orders": order_lines,
        "stg_returns": [
            (rng.choice(return_flags), rng.choice(order_lines)["order_id"])
            for _ in range(120)
        ],
        "stg_people": [
            *(
                ("Kim Roe", "Coastal"),
                ("Lou Fay", "Delta"),
                (None, "Frontier"),
                ("Max Day", None),
            ),
            *(("Pat Orr", "Border"), ("Pat Orr", "Border"), (None, "Border")),
        ],
        "stg_customer_labels": [
            (key, rng.choice(names), None, rng.choice(["F", "M", "Unknown", None]))
            for key in [*(f"C-{n}" for n in range(8, 130)), "C-9", "C-10", "c-1", None]
        ],
        "name_corrections": [
            (i, f"C-{rng.randrange(30)}", rng.choice(names), rng.choice(names))
            for i in range(25)
        ],
        "order_changes": _generate_edge_case_changes(rng),
        "export_lines": _generate_edge_case_exports(rng),
        **_generate_edge_case_access_tables(rng),
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_edge_case_line(rng: Random, row_id: int) -> dict:
    order = rng.randrange(150)
    product = rng.randrange(1, 25)
    customer = order % 120
    order_date = date(2022, 11, 1) + timedelta(days=order * 5)
    row = line(
        row_id=row_id,
        order_id=f"SO-{order}",
        order_date=order_date,
        ship_date=order_date + timedelta(days=order % 7),
        customer_id=f"C-{customer}",
        customer_name=["Ann Lee", "Anne Lee", "Bo Ek", "Bo Êk", "Cy Orr"][customer % 5],
        postal_code=5400 + customer % 41,
        region=["Coastal", "Delta"][customer % 2],
        product_id=f"AAA-BB-{10000000 + product}",
        product_name=f"Item {product}",
        subcategory=["Tables", "Rugs"][product % 2],
        sales=str(rng.randrange(1, 6) * 10),
        discount=rng.choice(["0", "0.2"]),
    )
    for column, values in _EDGE_CASE_VALUES.items():
        if rng.random() < 0.05:
            row[column] = rng.choice([*values, None, None])
    return row


def _generate_edge_case_changes(rng: Random) -> list:
    """Generate CDC records with the same dirty values as the extract, but never a null ``row_id``."""
    changes = [
        make_change(
            i, change_type, rng.randrange(4), **_generate_edge_case_line(rng, i)
        )
        | {"row_id": rng.randrange(340, 440)}
        for i, change_type in enumerate(
            rng.choices(["insert", "update", "delete"], k=90)
        )
    ]
    return _with_duplicates(rng, [*changes, make_change(90, "update", row_id=7)])


def _generate_edge_case_exports(rng: Random) -> list:
    def make_fuzzed_line(fields: list[str]) -> str:
        if rng.random() < 0.6:
            fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
        return ",".join(fields) + rng.choice(["", "", "", "\r", "\r", "\r\r"])

    orders = [
        make_fuzzed_line(make_csv_line(**_generate_edge_case_line(rng, i)).split(","))
        for i in range(900)
    ]
    files = {
        "a b+c.csv": ("orders", [*orders[:500], "", "\r", "," * 20]),
        "_copy/é%20.csv": ("orders", orders[400:]),
        "short.csv": ("orders", orders[:9]),
        "short_again.csv": ("orders", orders[:9]),
        "short_reversed.csv": ("orders", orders[8::-1]),
        "header_only.csv": ("orders", []),
        "returns.csv": (
            "returns",
            ["", ",", *(make_fuzzed_line(["Yes", f"SO-{n}"]) for n in range(60))],
        ),
        "people.csv": ("people", ["Kim Roe,Coastal\r", "Lou Fay,Delta", "Max Day"]),
        "labels.csv": (
            "labels",
            [make_fuzzed_line([f"C-{n}", "Ann", "Lee", "F"]) for n in range(120)],
        ),
        "notes.csv": ("notes", ["of no known sheet"]),
    }
    return [
        (file_name, line_no, sheet, NOON, text)
        for file_name, (sheet, lines) in files.items()
        for line_no, text in enumerate(["\ufeffHeader", *lines], 1)
    ]


def _generate_edge_case_access_tables(rng: Random) -> dict[str, list]:
    roles = [f"role_{n}" for n in range(12)]
    users = [f"user_{n}" for n in range(8)]
    tables = ["dim_products", "dim_orders", "dropped", "*"]
    privileges = ["select", "update"]
    memberships = {*zip(roles, roles[1:]), (roles[5], roles[2]), (roles[11], users[0])}
    memberships |= {(rng.choice(roles), rng.choice(users[:6])) for _ in range(8)}
    grants = {
        tuple(map(rng.choice, (roles + users, tables, privileges))) for _ in range(24)
    }
    principals = [*users, roles[3], "USER_1"]

    def make_access_event(event_id: int) -> tuple:
        event_time = NOON + timedelta(
            days=rng.choice([0, 1, 30, 31]), minutes=rng.randrange(21)
        )
        delay = timedelta(hours=rng.choice([0, 0, 0, 24, 25, -24 * 29]))
        principal = rng.choice([*principals, None])
        table = rng.choice([*tables, None])
        return (
            event_id,
            event_time,
            event_time + delay,
            principal,
            table,
            rng.choice(privileges),
        )

    def make_product_edit(edit_id: int) -> tuple:
        new_name = rng.choice([f"Renamed {edit_id}", "n" * 255, "n" * 256, None])
        edited_at = NOON + timedelta(hours=rng.randrange(3))
        product = 10000000 + rng.randrange(30)
        return edit_id, edited_at, rng.choice(principals), f"AAA-BB-{product}", new_name

    return {
        "catalog_tables": [(table.name,) for table in schema.WAREHOUSE],
        "role_members": sorted(memberships),
        "access_grants": sorted(grants | {(roles[0], "dim_people", "delete")}),
        "access_log": _with_duplicates(rng, [make_access_event(i) for i in range(500)]),
        "product_edits": _with_duplicates(
            rng, [make_product_edit(i) for i in range(120)]
        ),
    }
