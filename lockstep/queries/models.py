"""Queries that train the models, save them with an evaluation report, and return their predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lockstep.analytics.profiles import build_party_profiles
from lockstep.models import forecast, note_numbers, owner_types, segments
from lockstep.models.logistic import area_under_roc
from lockstep.queries.inputs import read_parsed_documents, read_typed_us_trades
from lockstep.sources.tables import read_table, write_table
from lockstep.sources.workspace import checkpointed, make_staging_path

# Labels from this day on are held out for the accuracy report.
_FIRST_TEST_DAY = date(2025, 3, 1)


def owner_type_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a person/entity classifier on labelled owner names, and score every known name."""
    output = output or make_staging_path(spark, "owner-types")
    labels = read_table(spark, data_dir, "owner_labels")
    prepared_labels = owner_types.prepare_labels(labels, _FIRST_TEST_DAY)
    model = owner_types.train_owner_types(prepared_labels, f"{output}/model")
    names = owner_types.distinct_owner_names(
        labels, prepared_labels, read_table(spark, data_dir, "us_trades")
    )
    predictions = checkpointed(owner_types.score_owner_types(model, names))
    write_table(
        owner_types.owner_type_accuracy(predictions, prepared_labels),
        f"{output}/report",
    )
    return predictions


def us_coordination_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Use historical trades to predict which US issuers have coordinated buying in the latest month."""
    output = output or make_staging_path(spark, "forecast")
    issuer_months = forecast.build_issuer_months(read_typed_us_trades(spark, data_dir))
    model = forecast.train_forecast(issuer_months, f"{output}/model")
    predictions = forecast.forecast(model, issuer_months)
    write_table(
        area_under_roc(predictions, "happened", ["probability", "prior_groups"]),
        f"{output}/report",
    )
    return predictions


def us_party_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment US insiders by behaviour, to separate frequent coordinated buyers from sellers and independent buyers."""
    party_segments = segments.segment_parties(
        build_party_profiles(read_typed_us_trades(spark, data_dir))
    )
    write_table(
        segments.segment_means(party_segments),
        f"{output or make_staging_path(spark, 'segments')}/segments",
    )
    return party_segments


def note_price_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model to identify the price in a transaction's notes, and compare it with rule-based extraction."""
    output = output or make_staging_path(spark, "note-prices")
    candidates = checkpointed(
        note_numbers.extract_price_candidates(read_parsed_documents(spark, data_dir))
    )
    model = note_numbers.train_note_prices(candidates, f"{output}/model")
    predictions = checkpointed(note_numbers.predict_note_prices(model, candidates))
    write_table(note_numbers.note_price_accuracy(predictions), f"{output}/report")
    return predictions
