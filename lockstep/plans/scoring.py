"""Batch inference on landed tables using a saved model."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.text import strip
from lockstep.models.forecast import forecast, build_issuer_months
from lockstep.models.note_numbers import predict_note_prices, extract_price_candidates
from lockstep.models.owner_types import score_owner_types
from lockstep.operators.ownership import extract_ownership, ownership_bodies
from lockstep.operators.typed_trades import typed_us_trades
from lockstep.options import require
from lockstep.sources.folders import FileSystem
from lockstep.sources.tables import read_table


def _predict_owner_types(
    model: LogisticRegressionModel, trades: DataFrame
) -> DataFrame:
    owner_names = (
        trades.selectExpr(f"{strip('buyer')} AS owner_name")
        .filter("owner_name != ''")
        .distinct()
    )
    return score_owner_types(model, owner_names)


def _predict_forecast(model: LogisticRegressionModel, trades: DataFrame) -> DataFrame:
    return forecast(model, build_issuer_months(typed_us_trades(trades)))


def _score_note_prices(
    model: LogisticRegressionModel, responses: DataFrame
) -> DataFrame:
    return predict_note_prices(
        model, extract_price_candidates(extract_ownership(ownership_bodies(responses)))
    ).drop("held_out")


# Maps each model type to its input table and scoring function.
SCORERS: dict[
    str, tuple[str, Callable[[LogisticRegressionModel, DataFrame], DataFrame]]
] = {
    "owner-types": ("us_trades", _predict_owner_types),
    "forecast": ("us_trades", _predict_forecast),
    "note-prices": ("responses", _score_note_prices),
}


def score_tables(
    spark: SparkSession, model_type: str, model_path: str, data_dir: str
) -> DataFrame:
    """Load the model that a training query saved to ``<output>/model`` and return its predictions."""
    require(
        FileSystem(spark, model_path).exists(f"{model_path}/metadata"),
        f"{model_path} holds no saved model",
    )
    table, score = SCORERS[model_type]
    return score(
        LogisticRegressionModel.load(model_path), read_table(spark, data_dir, table)
    )
