"""Forecast the monthly probability of coordinated buying for each US issuer from its history."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from lockstep.analytics.groups import us_days
from lockstep.functions.dates import month_start
from lockstep.functions.sql import aliased_exprs, literals, named_exprs
from lockstep.models.logistic import fit_logistic, add_prior_examples, with_probability
from lockstep.operators.coordination import with_verdicts
from lockstep.options import FlagOptions
from lockstep.sources.workspace import checkpointed

_COUNT_EXPRS = {
    "passing_days": "count_if(passes)",
    "multi_party_days": "count_if(parties > 1)",
    "buying_days": "count_if(parties > 0)",
    "filing_days": "count(*)",
}
_RECENT_MONTHS = 3


def build_issuer_months(
    typed_trades: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Build one row per issuer and target month: the latest filing month for scoring, earlier ones for training.

    ``inputs`` and ``prior_groups`` use only rows filed before the target month; the label ``happened`` comes
    from the target month itself. An issuer is included from the month after its first filing.
    """
    daily_counts = with_verdicts(us_days(typed_trades), "us", options)
    monthly_counts = checkpointed(
        daily_counts.groupBy(
            "issuer", *aliased_exprs(month=month_start("filing_day"))
        ).agg(*aliased_exprs(**_COUNT_EXPRS))
    )
    filing_months = sorted(
        row.month.isoformat()
        for row in monthly_counts.select("month").distinct().collect()
    )
    months_expr = f"cast(array({literals(filing_months)}) AS array<date>)"
    first_months = monthly_counts.groupBy("issuer").agg(
        *aliased_exprs(first_month="min(month)")
    )
    month_spine = first_months.selectExpr(
        "*", f"explode(filter({months_expr}, month -> month >= first_month)) AS month"
    )
    history_months = "greatest(months_between(month, first_month), 1)"

    def sum_prior_months(column: str, lookback: str = "UNBOUNDED") -> str:
        window_frame = f"ORDER BY 12 * year(month) + month(month) RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({column}) OVER (PARTITION BY issuer {window_frame}), 0)"

    feature_exprs = [
        f"ln(({sum_prior_months(name)} + 0.5D) / {history_months})"
        for name in _COUNT_EXPRS
    ]
    feature_exprs += [
        f"ln(({sum_prior_months(name, str(_RECENT_MONTHS))} + 0.5D) / {_RECENT_MONTHS})"
        for name in _COUNT_EXPRS
    ]
    issuer_months = month_spine.join(
        monthly_counts, ["issuer", "month"], "left"
    ).withColumns(
        named_exprs(
            prior_groups=sum_prior_months("passing_days"),
            happened="coalesce(passing_days, 0) > 0",
            inputs=f"array({', '.join(feature_exprs)}, ln({history_months}))",
            is_latest=f"month = array_max({months_expr})",
        )
    )
    columns = (
        "issuer",
        "month AS target_month",
        "prior_groups",
        "happened",
        "inputs",
        "is_latest",
    )
    return checkpointed(
        issuer_months.filter("month > first_month").selectExpr(*columns)
    )


def train_forecast(issuer_months: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit the model on all months before the latest and save it."""
    examples = issuer_months.filter("NOT is_latest").selectExpr(
        "inputs", "double(happened) AS label", "1D AS weight"
    )
    examples = add_prior_examples(
        examples, f"array_repeat(0D, {2 * len(_COUNT_EXPRS) + 1}) AS inputs"
    )
    return fit_logistic(
        _with_features(examples), path, penalty=0.01, iterations=30, standardize=True
    )


def forecast(model: LogisticRegressionModel, issuer_months: DataFrame) -> DataFrame:
    """Return each issuer's predicted probability and actual outcome for the latest month."""
    latest = issuer_months.filter("is_latest").selectExpr(
        "issuer", "target_month", "prior_groups", "happened", "inputs"
    )
    return with_probability(model, _with_features(latest), "probability")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs")).drop("inputs")
