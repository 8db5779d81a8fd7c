"""Unit tests for the column expressions."""

from datetime import date
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.functions.csv_text import csv_header, format_csv_line, csv_records
from lockstep.functions.dates import compact_day, iso_day, register_day
from lockstep.functions.headers import canonical_column_name, canonical_header
from lockstep.functions.note_prices import note_price
from lockstep.functions.numbers import (
    decimal_number,
    locale_number,
    format_plain_number,
)
from lockstep.functions.parties import (
    fi_is_side,
    fi_party,
    is_corporate,
    is_individual,
    us_party,
    us_side,
)
from lockstep.functions.sql import literal
from lockstep.functions.text import collapse_whitespace, strip
from lockstep.functions.urls import join_url, remove_dot_segments
from tests.support import collect_records

AUGUST_5 = date(2025, 8, 5)


def evaluate(spark, expression, inputs):
    result_df = spark.createDataFrame(pa.table({"x": list(inputs)})).selectExpr(
        f"{expression} AS y"
    )
    return [row["y"] for row in collect_records(result_df)]


def make_price_result(rule, avg_price, min_price=None, max_price=None):
    return {
        "price_rule": rule,
        "price_avg": avg_price,
        "price_min": min_price,
        "price_max": max_price,
    }


HEADERS = {
    " PUBLICATION\xa0 Date": "pub_date",
    "Publiceringsdatum": "pub_date",
    "PDMR": "buyer",
    "PERSON I LEDANDE STÄLLNING": "buyer",
    "Karaktär": "nature",
    "Transaktionstyp": "nature",
    "Volymsenhet": "unit",
    "ISIN": "isin",
    "Intrument type": "intrument type",
    "Venue \N{EN DASH} Code": "venue - code",
}

CASES = {
    "strip": (strip("x"), {"\t a  b\xa0\n": "a  b", "\N{EM SPACE}": "", None: None}),
    "squeeze": (collapse_whitespace("x"), {" a\xa0b \n c\t": "a b c", None: None}),
    "decimal_number": (
        decimal_number("x"),
        {" 5.10\xa0": 5.1, "-.5": -0.5, "+7.": 7.0, "1E3": 1000.0, "0": 0.0}
        | dict.fromkeys(
            [
                "NaN",
                "Infinity",
                "-1e999",
                "1d",
                "$5",
                "1,200",
                "0x10",
                "٣",
                ".",
                "",
                None,
            ]
        ),
    ),
    "locale_number": (
        locale_number("x"),
        {
            "1 234,56": 1234.56,
            "-3,5 SEK": -3.5,
            "1,234.56": 1.234,
            "1,000": 1.0,
            "ca 1\xa0200": 1200.0,
            "none": None,
        },
    ),
    "iso_day": (
        iso_day("x"),
        dict.fromkeys(["2025-08-05", " 2025-08-05T23:00", "2025-08-05-05:00"], AUGUST_5)
        | dict.fromkeys(
            ["2025-02-30", "2025-8-5", "0000-01-01", "05/08/2025", "", None]
        ),
    ),
    "register_day": (
        register_day("x"),
        dict.fromkeys(
            ["05/08/2025", "5/8/2025 10:00", "2025-8-5T10", "05-08-2025"], AUGUST_5
        )
        | dict.fromkeys(
            [
                "31/02/2025",
                "05/08/25",
                "05/08-2025",
                "2025/08/05",
                "2025-08-05Z",
                "",
                None,
            ]
        ),
    ),
    "compact_day": (compact_day("x"), {"20250805": AUGUST_5, "20251301": None}),
    "us_party": (us_party("x"), {" é  fund\xa0": "É  FUND", " ": "", None: "NAN"}),
    "us_side": (
        us_side("x"),
        {
            "P": "buy",
            " a": "buy",
            "C": "buy",
            "s": "sell",
            "F": "sell",
            "M": None,
            None: None,
        },
    ),
    "fi_party": (
        fi_party("' Eva Lind'", "x"),
        {"Yes": "EVA LIND / YES", " ": "EVA LIND / ", None: "EVA LIND"},
    ),
    "fi_is_side": (
        fi_is_side("x", "buy"),
        {"FÖRVÄRV": True, "Sale and köp": True, "Disposal": False, None: False},
    ),
    "name_classes": (
        f"array({is_corporate('x')}, {is_individual('x')})",
        dict.fromkeys(
            ["North Fund LP", "Acme Group", "DOE JANE Q", "X L.P.s", "Tool & Co."],
            [True, False],
        )
        | dict.fromkeys(
            ["Jane Doe", "Jane Q. Doe", "Blue Harbor", "Jane Q. Ann Doe"], [False, True]
        )
        | dict.fromkeys(
            ["DOE JANE", "Doe Jane Q", "Banco S.A.", "Éco Nord", "1 2 3", None],
            [False, False],
        ),
    ),
    "note_price": (
        note_price("x"),
        {
            "from $1,000.00 to $1,001.00": make_price_result(
                "range", 1000.5, 1000, 1001
            ),
            "weighted average price of $10.10, FROM\xa0$ 10\nTO 11": make_price_result(
                "range", 10.5, 10, 11
            ),
            "2 lots, Weighted\xa0average purchase price of $7.25": make_price_result(
                "weighted", 7.25
            ),
            "$1234.56": make_price_result("first_number", 123),
            "Rule 10b5-1": make_price_result("first_number", 10),
            "from" + " " * 50_000 + "a gift": make_price_result(None, None),
        },
    ),
    "canonical_header": (canonical_header("x"), HEADERS),
    "csv_records": (
        csv_records("x"),
        {
            '\N{BYTE ORDER MARK}a,"b,\r\n""c"""\r\n\r\n,\\\n': [
                ["a", 'b,\r\n"c"'],
                ["", "\\"],
            ],
            'a\rb,"open\n,': [["a\rb", "open\n,"]],
            '""\n': [[""]],
            '"' + '"",' * 100_000 + '"': [['",' * 100_000]],
            None: [],
        },
    ),
    "csv_header": (csv_header("x"), {'\n"a\n",b\r\nc': ["a\n", "b"], "\r\n": None}),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expression, cases = CASES[name]
    assert evaluate(spark, expression, cases) == list(cases.values())


def test_canonical_column_name_matches_header_normalization():
    assert {header: canonical_column_name(header) for header in HEADERS} == HEADERS


def test_literals_round_trip_through_sql_parser(spark):
    for value in [
        "it's",
        "a\\",
        r"\%\_\n",
        "${env:HOME}",
        "line\nbreak",
        0.1 + 0.2,
        1e-9,
    ]:
        assert evaluate(spark, literal(value), [0]) == [value]


def test_url_resolution_matches_urljoin(spark):
    base_url = "https://host.example/a/b/page.htm"
    hrefs = [
        "x.xml",
        "./x.xml",
        "../c/./X.XML",
        "../../../x.xml",
        "/c/../x.xml",
        "//other.example/x.xml",
        "..x/.y.xml",
    ]
    hrefs += ["http://other.example/x.xml", "?f=../x.xml", "#x.xml", "c/..?x.xml"]
    resolved = evaluate(
        spark, remove_dot_segments(join_url(literal(base_url), "x")), hrefs
    )
    assert resolved == [urljoin(base_url, href) for href in hrefs]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_plain_numbers_round_trip(spark, numbers):
    assert evaluate(spark, locale_number(format_plain_number("x")), numbers) == numbers


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\\r\n\N{BYTE ORDER MARK}'), min_size=2), min_size=30
    )
)
def test_csv_lines_round_trip(spark, records):
    assert evaluate(spark, csv_records(format_csv_line("x")), records) == [
        [record] for record in records
    ]
