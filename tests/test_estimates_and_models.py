"""Tests that check approximate queries against their error bounds and evaluate models on held-out data."""

import math
from collections import Counter
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel

from lockstep.analytics.markets import combine_activity, aggregate_monthly_activity
from lockstep.cli import main
from lockstep.models.forecast import build_issuer_months
from lockstep.models.owner_types import score_owner_types
from lockstep.models.segments import FEATURES, segment_parties
from lockstep.operators.typed_trades import typed_us_trades
from lockstep.queries.catalog import QUERIES
from lockstep.sources.csv_folders import read_trades_csv
from tests.brute_force import group_rows, is_corporate
from tests.builders import document, form4, index_line, transaction, us_trade
from tests.support import (
    SQL,
    assert_same_rows,
    make_df,
    append_records,
    read_records,
    collect_records,
    run_sql,
    values,
)


def report(spark, output_dir):
    return collect_records(spark.read.parquet(str(output_dir / "report")))


@pytest.fixture
def scored_by_command(spark, tmp_path, monkeypatch):
    """Return a function that runs the score command using the model saved under tmp_path, with training disabled."""

    def score(kind, data_dir):
        with monkeypatch.context() as patch:
            patch.setattr(LogisticRegression, "fit", None)
            assert (
                main(
                    f"score {kind} --model {tmp_path}/model --data {data_dir} --output {tmp_path}/out".split()
                )
                == 0
            )
        return spark.read.parquet(f"{tmp_path}/out")

    return score


def auc(rows, score_col):
    positive_scores, negative_scores = (
        [row[score_col] for row in rows if row["happened"] == outcome]
        for outcome in (True, False)
    )
    return (
        float(np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1)
        / 2
    )


def test_small_activity_counts_are_exact(spark, odd_tables):
    expected = []
    for market, date_col in (("fi", "pub_day"), ("us", "filing_day")):
        rows = [
            row for row in run_sql(odd_tables, SQL[f"{market}_rows"]) if row[date_col]
        ]
        periods = group_rows(
            rows, lambda row, date_col=date_col: f"{row[date_col]:%Y-%m}"
        ) | {"all": rows}
        for period, trades in periods.items():
            party_count, issuer_count = (
                len({row[name] for row in trades} - {None})
                for name in ("party", "issuer")
            )
            expected.append((market, period, len(trades), party_count, issuer_count))
    actual = QUERIES["approx_active_parties"](spark, odd_tables)
    assert values(actual, *actual.columns) == sorted(expected)


def test_large_activity_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate_party_count(df):
        return values(
            combine_activity(aggregate_monthly_activity(df, df.limit(0))), "parties"
        )[0]

    df = spark.range(200_000).selectExpr(
        "string(id) AS party", "'x' AS issuer", "DATE'2025-01-01' + int(id % 90) AS day"
    )
    df = df.selectExpr("*", "day AS filing_day", "day AS pub_day")
    assert estimate_party_count(df) == pytest.approx(200_000, rel=0.03)
    assert estimate_party_count(df) == estimate_party_count(df.union(df).repartition(3))


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"])
def test_span_quantile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_records(QUERIES["approx_span_quantiles"](spark, data_dir))
    assert len(actual) == 12
    for market, rows in group_rows(actual, lambda row: row["market"]).items():
        groups = [
            row
            for row in run_sql(data_dir, SQL[f"{market}_group_stats"])
            if row.get("side") != "sell"
        ]
        spans = np.array(
            [
                row["span_pct"]
                for row in groups
                if min(row["parties"], row["priced_trades"]) >= 2
            ]
        )
        for row in rows:
            assert row["group_count"] == len(spans) and row["span_pct"] in spans
            lower_rank = (spans < row["span_pct"]).mean()
            upper_rank = (spans <= row["span_pct"]).mean()
            assert lower_rank - 0.01 <= row["percent"] / 100 <= upper_rank + 0.01


def test_owner_type_model_meets_rule_baseline_on_unseen_names(
    spark, larger_tables, tmp_path, scored_by_command
):
    rows = collect_records(
        QUERIES["owner_type_model"](spark, larger_tables, str(tmp_path))
    )
    predictions = {row["owner_name"]: row for row in rows}
    labels = [
        label
        for label in read_records(larger_tables, "owner_labels")
        if label["owner_type"]
    ]
    training_names = {
        label["owner_name"].strip()
        for label in labels
        if label["reviewed_on"] < date(2025, 3, 1)
    }
    assert {
        name for name, row in predictions.items() if row["in_training"]
    } == training_names

    held_out = [
        (name, label["owner_type"])
        for label in labels
        if (name := label["owner_name"].strip()) not in training_names
    ]
    accuracy = fmean(
        predictions[name]["predicted_type"] == owner_type
        for name, owner_type in held_out
    )
    rule_accuracy = fmean(
        is_corporate(name) == (owner_type == "entity") for name, owner_type in held_out
    )
    assert accuracy >= max(rule_accuracy, 0.93)
    assert list(report(spark, tmp_path)[0].values()) == pytest.approx(
        [len(held_out), accuracy, rule_accuracy]
    )

    names = spark.sql(
        "VALUES ('Zorvane Master Fund LLC'), ('Velmorek Iskily'), (',') AS names(owner_name)"
    )
    rescored = score_owner_types(
        LogisticRegressionModel.load(str(tmp_path / "model")), names
    )
    predicted_types = dict(values(rescored, "owner_name", "predicted_type"))
    assert (
        predicted_types["Zorvane Master Fund LLC"],
        predicted_types["Velmorek Iskily"],
    ) == ("entity", "person")
    cli_scores = values(
        scored_by_command("owner-types", larger_tables),
        "owner_name",
        "entity_probability",
    )
    assert cli_scores and all(
        predictions[name]["entity_probability"] == probability
        for name, probability in cli_scores
    )


def test_forecast_ranks_well_without_target_month_leakage(
    spark, larger_tables, tmp_path, scored_by_command
):
    rows = collect_records(
        QUERIES["us_coordination_forecast"](spark, larger_tables, str(tmp_path))
    )
    auc_by_predictor = {
        name: auc(rows, name) for name in ("probability", "prior_groups")
    }
    assert auc_by_predictor["probability"] >= auc_by_predictor["prior_groups"] - 0.05
    assert fmean(row["probability"] - row["happened"] for row in rows) == pytest.approx(
        0, abs=0.1
    )
    assert {
        row["predictor"]: row["auc"] for row in report(spark, tmp_path)
    } == pytest.approx(auc_by_predictor)
    assert_same_rows(
        collect_records(scored_by_command("forecast", larger_tables)), rows
    )

    target_month = rows[0]["target_month"]
    passing_groups = [
        group
        for group in run_sql(larger_tables, SQL["us_group_stats"])
        if "pass" in group["verdict"]
    ]
    prior_counts = Counter(
        group["issuer"]
        for group in passing_groups
        if group["filing_day"] < target_month
    )
    positive_issuers = {
        group["issuer"]
        for group in passing_groups
        if group["filing_day"] >= target_month
    }
    assert all(
        (row["prior_groups"], row["happened"])
        == (prior_counts[row["issuer"]], row["issuer"] in positive_issuers)
        for row in rows
    )

    trades = read_records(larger_tables, "us_trades")
    append_records(
        tmp_path,
        "us_trades",
        [
            (
                row | {"price": "1"}
                if str(row["filing_date"]) >= str(target_month)
                else row
            )
            for row in trades
        ],
    )
    perturbed_forecast = QUERIES["us_coordination_forecast"](spark, str(tmp_path))
    assert dict(values(perturbed_forecast, "issuer", "probability")) == {
        row["issuer"]: row["probability"] for row in rows
    }


def test_forecast_builds_training_rows_for_each_prior_month(spark):
    months = [date(2024 + i // 12, 1 + i % 12, 1) for i in range(18)]
    trades = [
        us_trade("a", filing_date=str(month), issuer="steady") for month in months
    ]
    trades += [
        us_trade(buyer, filing_date=str(months[i]), issuer="rare")
        for i in (2, 4)
        for buyer in "ab"
    ]
    df = build_issuer_months(typed_us_trades(make_df(spark, "us_trades", trades)))
    assert (
        values(df.filter("issuer = 'steady' AND NOT is_latest"), "target_month")
        == months[1:-1]
    )
    smoothed_recent_groups = "round(3 * exp(inputs[4]), 1)"
    rare_issuer_rows = values(
        df.filter("issuer = 'rare'"),
        "target_month",
        "prior_groups",
        "happened",
        smoothed_recent_groups,
    )
    assert rare_issuer_rows[:2] == [
        (months[3], 1, False, 1.5),
        (months[4], 1, True, 1.5),
    ]
    assert [recent_groups for *_, recent_groups in rare_issuer_rows[2:7]] == [
        2.5,
        1.5,
        1.5,
        0.5,
        0.5,
    ]


def test_segments_are_compact_deterministic_and_saved(spark, larger_tables, tmp_path):
    rows = collect_records(
        QUERIES["us_party_segments"](spark, larger_tables, str(tmp_path))
    )
    trade_counts = {
        profile["party"]: profile["trades"]
        for profile in run_sql(larger_tables, SQL["us_party_profiles"])
    }
    assert {
        row["party"]: round(math.expm1(row["activity"])) for row in rows
    } == trade_counts

    points = np.array([[row[name] for name in FEATURES] for row in rows])
    points /= points.std(axis=0)
    segments = np.array([row["segment"] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert dict(
        values(spark.read.parquet(str(tmp_path / "segments")), "segment", "parties")
    ) == Counter(segments)
    rerun = QUERIES["us_party_segments"](spark, larger_tables)
    assert dict(values(rerun, "party", "segment")) == {
        row["party"]: row["segment"] for row in rows
    }


def test_small_input_gets_one_segment_per_distinct_profile(spark):
    profiles = spark.sql(
        "VALUES ('a', 1), ('b', 1), ('c', 9) AS profiles(party, trades)"
    )
    profiles = profiles.selectExpr(
        "*", "1 AS buys", "0 AS sells", "0 AS buy_groups", "0 AS passing_groups"
    )
    assert values(segment_parties(profiles), "party", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_note_price_model_outperforms_rules_on_held_out_documents(
    spark, larger_tables, tmp_path, scored_by_command
):
    rows = collect_records(
        QUERIES["note_price_model"](spark, larger_tables, str(tmp_path))
    )
    outcomes = Counter()
    for row in rows:
        if row["held_out"] and (row["stated_price"] or 0) > 0:
            outcomes["transactions"] += 1
            for name in ("model", "rule"):
                if (price := row[f"{name}_price"]) is not None:
                    is_correct = abs(price - row["stated_price"]) <= max(
                        0.02, 0.003 * row["stated_price"]
                    )
                    outcomes[f"{name}_right" if is_correct else f"{name}_wrong"] += 1
                    is_large_error = (
                        abs(price - row["stated_price"]) > 0.05 * row["stated_price"]
                    )
                    outcomes[f"{name}_far_off"] += is_large_error and not is_correct
    assert outcomes["model_right"] > outcomes["rule_right"]
    assert outcomes["model_wrong"] < outcomes["rule_wrong"] / 2
    assert outcomes["model_far_off"] < outcomes["rule_far_off"] / 5
    assert Counter(report(spark, tmp_path)[0]) == outcomes
    predictions = [
        {name: value for name, value in row.items() if name != "held_out"}
        for row in rows
    ]
    assert_same_rows(
        collect_records(scored_by_command("note-prices", larger_tables)), predictions
    )


def test_ingest_with_note_model_uses_predicted_price_instead_of_first_number(
    spark, tmp_path
):
    def make_filing(number, stated_price, note):
        return form4(
            number,
            document(
                transactions=transaction(price=stated_price, cites=["F1"]),
                notes=[("F1", note)],
            ),
        )

    def ingest_prices(*cli_args):
        assert (
            main(
                [
                    *f"ingest-us --data {tmp_path} --output {tmp_path}/us".split(),
                    *cli_args,
                ]
            )
            == 0
        )
        return [
            price
            for _, price in values(
                read_trades_csv(spark, f"{tmp_path}/us"), "accession_url", "price"
            )
        ]

    note_template = "Under a Rule 10b5-1 plan, at ${} per share."
    unpriced_trade_notes = [
        note_template.format("7.25"),
        "Under a Rule 10b5-1 plan.",
        "At prices from $3 to $4.",
    ]
    responses = [
        make_filing(number, "", note)
        for number, note in enumerate(unpriced_trade_notes)
    ]
    append_records(
        tmp_path,
        "responses",
        responses
        + [
            make_filing(n, f"{n}.50", note_template.format(f"{n}.50"))
            for n in range(20, 60)
        ],
    )
    append_records(tmp_path, "index_lines", map(index_line, (0, 1, 2, 20)))
    QUERIES["note_price_model"](spark, str(tmp_path), str(tmp_path))
    assert ingest_prices() == ["10.0", "10.0", "3.5", "20.5"]
    assert ingest_prices("--note-model", f"{tmp_path}/model") == [
        "7.25",
        None,
        "3.5",
        "20.5",
    ]


@pytest.mark.parametrize(
    ("name", "in_range"),
    [
        ("owner_type_model", "entity_probability BETWEEN 0 AND 1"),
        ("us_coordination_forecast", "probability BETWEEN 0 AND 1"),
        ("note_price_model", "confidence BETWEEN 0 AND 1"),
        ("us_party_segments", "segment BETWEEN 0 AND 4"),
    ],
)
def test_model_outputs_are_in_range_for_edge_case_rows(
    spark, odd_tables, name, in_range
):
    assert set(values(QUERIES[name](spark, odd_tables), in_range)) == {True}
