from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions import identifiers, money, parsing, text
from tillhouse.schema import DATE, MONEY, SMALLINT, Field


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], "x string")
    return dict(df.select("x", column_fn(F.col("x").cast(data_type))).collect())


def test_names_split_at_first_space(spark):
    expected = {
        "Ann Lee": ["Ann", "Lee"],
        "Ann van Lee": ["Ann", "van Lee"],
        "Ann-Lee": ["Ann-Lee", None],
        "Ann Lee  ": ["Ann", "Lee"],
        "Ann ": ["Ann", None],
        " Ann": ["", "Ann"],
        "Ann\u00a0Lee": ["Ann\u00a0Lee", None],
        None: [None, None],
    }
    assert (
        evaluate(spark, lambda x: F.array(*text.split_name(x).values()), expected)
        == expected
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "2.3449": Decimal("2.34"),
        "999999999999999.9999": None,
    }
    assert evaluate(spark, money.to_cents, expected, MONEY) == expected


def test_percentages_are_exact(spark):
    expected = {
        "0.29": 29,
        "0.125": 13,
        "-0.005": -1,
        "21474836.47": 2**31 - 1,
        "21474836.5": None,
    }
    assert evaluate(spark, money.to_percent, expected, MONEY) == expected


def test_renumbering_requires_numeric_suffix(spark):
    expected = {
        "AAA-BB-10000001": "AAA-BB-11000001",
        "AAA-BB-00000001": "AAA-BB-1000001",
        "AAA-BB-99000001": "AAA-BB-100000001",
        "AAA-BB-LONG-10000001": "AAA-BB-11000001",
        **dict.fromkeys(["AAA-BB-1000000X", "AAA-BB-1000001", "AAA-BB-1000000\n", ""]),
    }
    assert evaluate(spark, identifiers.renumbered, expected) == expected


@pytest.mark.parametrize(
    "field, accepted, refused",
    [
        (
            Field("n", SMALLINT),
            {"007": 7, "-32768": -32768},
            ["32768", "+1", " 1", "1.0", "٣"],
        ),
        (
            Field("n", MONEY),
            {"-1.2345": Decimal("-1.2345")},
            ["1.", ".5", "1e3", "9" * 16],
        ),
        (
            Field("d", DATE),
            {"2024-02-29": date(2024, 2, 29), "3/5/2023": date(2023, 3, 5)},
            [
                "2023-02-29",
                "2023-3-5",
                "13/1/2023",
                "3/5/23",
                "0000-01-01",
                "2023-03-05 ",
            ],
        ),
        (Field("t", max_length=2), {"𝒜𝒜": "𝒜𝒜", " ": " "}, ["abc", ""]),
    ],
)
def test_fields_are_parsed_strictly(spark, field, accepted, refused):
    expected = {**accepted, **dict.fromkeys(refused)}
    assert (
        evaluate(spark, lambda x: parsing.parse_field(x, field), expected) == expected
    )


def test_hashes_distinguish_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        ("~", "a"),
    ]
    fingerprint_cols = identifiers.fingerprint(["x", "y"]).values()
    hashed_df = spark.createDataFrame(pairs, "x string, y string").select(
        identifiers.guid(["x", "y"]), *fingerprint_cols
    )
    guids, first_halves, second_halves = zip(*hashed_df.collect())
    assert len({*guids, *first_halves, *second_halves}) == 3 * len(pairs)
    assert {tuple(map(len, guid.split("-"))) for guid in guids} == {(8, 4, 4, 4, 12)}
