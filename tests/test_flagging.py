"""Tests for the flagging operators, using cases small enough to verify by hand."""

import pytest

from lockstep.operators.flagging import (
    flag_fi,
    flag_fi_directional,
    flag_us,
    flag_us_directional,
)
from lockstep.options import FlagOptions
from lockstep.schemas import FLAG_COLUMNS
from lockstep.sources.tables import read_table
from tests.builders import fi_trade, us_trade
from tests.support import assert_same_rows, make_df, collect_records, values

UNFLAGGED = (False, 0, None, None)
# Each case pairs one group of buyer:code:price rows with the (flag, party count, span, relative span) expected on all.
US_CASES = {
    "absolute tolerance only": ("a:P:2.00 b:P:2.01", (True, 2, 0.01, 0.004988)),
    "percentage tolerance only": ("a:P:100.00 b:C:100.25", (True, 2, 0.25, 0.002497)),
    "one outlier": ("a:P:10 b:P:10 c:P:12", UNFLAGGED),
    "one party in two spellings": ("a:P:10 A:P:10", UNFLAGGED),
    "too few prices": ("a:P:10 b:P:", UNFLAGGED),
    "both prices from one party": ("a:P:10 a:P:10 b:P:", (True, 2, 0, 0)),
    "a sell inherits the flag": ("a:P:10 b:P:10 c:S:99", (True, 2, 0, 0)),
    "sells only": ("a:S:10 b:S:10", UNFLAGGED),
    "a missing buyer is a party": ("a:P:10 :P:10", (True, 2, 0, 0)),
    "doubles put this span above 0.02": ("a:P:1.00 b:P:1.02", UNFLAGGED),
    "doubles put this span below 0.02": (
        "a:P:5.00 b:P:5.02",
        (True, 2, 0.02, 0.003992),
    ),
    "zero median": ("a:A:0 b:A:0 c:A:0.01", (True, 3, 0.01, 0.01)),
    "negative median": ("a:P:-100 b:P:-100.25", (True, 2, 0.25, 0.002497)),
}
FLAG_METRICS = (
    "coordinated",
    "coordinated_buyers",
    "round(coord_span_abs, 6)",
    "round(coord_span_pct, 6)",
)


@pytest.fixture
def us_cases(spark):
    rows = [
        us_trade(*(field or None for field in row.split(":")), issuer=case)
        for case, (trades_spec, _) in US_CASES.items()
        for row in trades_spec.split()
    ]
    return make_df(spark, "us_trades", rows)


@pytest.fixture
def register(spark):
    rows = [
        fi_trade("Eva Lind", "Acquisition", "50,00", "Notification"),
        fi_trade("EVA LIND", "Acquisition", "50.00", "Revised"),
        fi_trade("Bo Ek", "FÖRVÄRV", "50,10"),
        fi_trade("Bo Ek", "Acquisition", "60,00", "History"),
        fi_trade("Kim Alm", "Disposal", "50,00"),
        fi_trade("Kim Alm", "Purchase", "50,00", currency="EUR"),
        fi_trade("Eva Lind", "Köp", "7,00", isin=None),
        fi_trade("Bo Ek", "Köp", "7,00", isin=None),
    ]
    return make_df(spark, "fi_trades", rows)


def flagged_ids(df, condition="coordinated"):
    return values(df.filter(condition), "row_id")


def test_us_cases(us_cases, group_size):
    expected = {(case, *flags) for case, (_, flags) in US_CASES.items()}
    assert set(values(flag_us(us_cases), "issuer", *FLAG_METRICS)) == expected


def test_us_null_keys_are_never_flagged(spark):
    rows = [
        us_trade(buyer, **overrides)
        for buyer in "ab"
        for overrides in ({"issuer": None}, {"filing_date": "soon"})
    ]
    assert (
        values(flag_us(make_df(spark, "us_trades", rows)), "coordinated") == [False] * 4
    )


def test_us_thresholds_and_date_basis_are_configurable(spark):
    df = make_df(
        spark,
        "us_trades",
        [us_trade("a"), us_trade("b", price="11", filing_date="2025-08-13")],
    )
    assert flagged_ids(flag_us(df, FlagOptions(abs_tol=1))) == []
    assert flagged_ids(flag_us(df, FlagOptions("transaction", abs_tol=1))) == [1, 2]
    assert flagged_ids(flag_us(df, FlagOptions("transaction", pct_tol=0.1))) == [1, 2]
    assert (
        flagged_ids(flag_us(df, FlagOptions("transaction", abs_tol=1, min_parties=3)))
        == []
    )


def test_us_trades_default_to_buys_without_transaction_code_column(us_cases):
    flagged = flag_us(us_cases.drop("transaction_code"))
    assert values(flagged.filter("issuer = 'sells only'"), "coordinated") == [True] * 2


def test_unknown_columns_pass_through_and_stale_flags_are_replaced(us_cases):
    df = us_cases.selectExpr(
        "'stale' AS coordinated", "*", "'x' AS party", "'y' AS `desk.note`"
    )
    flagged = flag_us(df)
    assert flagged.columns == [*df.columns, *FLAG_COLUMNS[1:]]
    assert set(values(flagged, "coordinated", "party", "`desk.note`")) == {
        (False, "x", "y"),
        (True, "x", "y"),
    }


def test_us_sides_are_flagged_independently(us_cases):
    def collect_flagged(direction):
        df = flag_us_directional(us_cases.filter("issuer LIKE '%sell%'"), direction)
        return values(df.filter("coordinated_buy"), "buyer"), values(
            df.filter("coordinated_sell"), "issuer"
        )

    assert collect_flagged("both") == (["a", "b"], ["sells only"] * 2)
    assert collect_flagged("buy") == (["a", "b"], [])
    assert collect_flagged("sell") == ([], ["sells only"] * 2)


def test_register_is_filtered_to_deduplicated_current_buys(register, group_size):
    flagged_metrics = (True, 2, 0.1, 0.001998)
    expected = [
        (2, *flagged_metrics),
        (3, *flagged_metrics),
        (6, *UNFLAGGED),
        (7, *UNFLAGGED),
        (8, *UNFLAGGED),
    ]
    assert values(flag_fi(register), "row_id", *FLAG_METRICS) == expected


def test_register_keep_history_and_prefer_revised_options(register):
    with_history = flag_fi(register, FlagOptions(keep_history=True))
    assert values(with_history, "row_id", "coordinated") == [
        (row_id, False) for row_id in (2, 3, 4, 6, 7, 8)
    ]
    assert flagged_ids(flag_fi(register, FlagOptions(prefer_revised=False))) == [1, 3]


def test_normalizes_swedish_abbreviated_and_duplicate_headers(register):
    headers = {
        "buyer": "PDMR",
        "issuer": " Emittent",
        "nature": "KARAKTÄR",
        "pub_date": "Publiceringsdatum",
    }
    flagged = flag_fi(
        register.withColumnsRenamed(headers).selectExpr("*", "string(row_id) AS Pris")
    )
    assert values(flagged.filter("coordinated"), "buyer", "`price (2)`") == [
        ("Bo Ek", "3"),
        ("EVA LIND", "2"),
    ]


def test_optional_register_columns_may_be_absent(register):
    df = register.filter("row_id > 6").select(
        "issuer", "nature", "pub_date", "buyer", "price"
    )
    flagged = flag_fi(df)
    assert flagged.columns == [*df.columns, *FLAG_COLUMNS]
    assert values(flagged, "coordinated") == [True, True]
    assert values(flag_fi(df.drop("buyer", "price")), "coordinated") == [False]


def test_excluded_register_rows_inherit_group_flags(register):
    flagged = flag_fi_directional(register)
    assert values(flagged, "row_id", "price") == values(register, "row_id", "price")
    assert flagged_ids(flagged, "coordinated_buy") == [1, 2, 3, 4]
    assert (
        flagged_ids(
            flag_fi_directional(register, "sell"), "coordinated_buy OR coordinated_sell"
        )
        == []
    )


@pytest.mark.parametrize(
    ("table", "flag"), [("us_trades", flag_us), ("fi_trades", flag_fi)]
)
def test_flagging_is_idempotent_and_order_independent(spark, odd_tables, table, flag):
    df = read_table(spark, odd_tables, table)
    assert_same_rows(
        collect_records(flag(flag(df.repartition(5, "price")))),
        collect_records(flag(df)),
    )


def test_validation_errors_name_missing_columns_and_invalid_options(us_cases, register):
    with pytest.raises(ValueError, match="lack the columns: filing_date, price"):
        flag_us(us_cases.drop("price", "filing_date"))
    with pytest.raises(ValueError, match="lack the columns: nature, tx_date"):
        flag_fi(register.drop("nature", "tx_date"), FlagOptions(by="transaction"))
    with pytest.raises(ValueError, match="direction"):
        flag_us_directional(us_cases, "sideways")
    for invalid_options in (
        {"by": "moon"},
        {"abs_tol": -1},
        {"pct_tol": float("nan")},
        {"min_parties": 0},
    ):
        with pytest.raises(ValueError, match=next(iter(invalid_options))):
            FlagOptions(**invalid_options)
