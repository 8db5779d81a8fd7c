"""Shared helpers for training, scoring and evaluating logistic regression classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs
from lockstep.operators.frames import order_deterministically
from lockstep.sources.folders import publish

_HASHED_FEATURES = 1 << 15
# Floating-point sums across partitions vary slightly between runs; rounding keeps the results reproducible.
_PROBABILITY_DIGITS = 6


def hash_terms(df: DataFrame) -> DataFrame:
    """Replace the string array ``terms`` with the hashed vector ``features``."""
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(df).drop("terms")


def add_prior_examples(examples: DataFrame, empty_input_expr: str) -> DataFrame:
    """Add a half-weight example per label using `empty_input_expr`, so that even an empty training set can be fitted."""
    prior_examples = examples.sparkSession.sql(
        f"SELECT {empty_input_expr}, explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    return examples.unionByName(prior_examples)


def fit_logistic(
    examples: DataFrame,
    path: str,
    penalty: float,
    iterations: int,
    standardize: bool = False,
) -> LogisticRegressionModel:
    """Fit an L2-regularised model on the features, label and weight columns, and save it to `path`.

    Returns the model reloaded from `path`. The fitted instance references its training session, which Spark
    cannot serialise to the executors once that session has observed a write.
    """
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        maxIter=iterations,
        standardization=standardize,
    )
    model = estimator.fit(
        order_deterministically(examples.selectExpr("features", "label", "weight"))
    )
    publish(examples.sparkSession, path, model.save)
    return LogisticRegressionModel.load(path)


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Replace ``features`` with `output_col`, the predicted probability of the positive class."""
    scored = model.transform(df).withColumn(
        "probability", vector_to_array("probability")
    )
    passthrough_cols = [column for column in df.columns if column != "features"]
    return scored.selectExpr(
        *passthrough_cols,
        f"round(probability[1], {_PROBABILITY_DIGITS}) AS {output_col}",
    )


def area_under_roc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute the ROC AUC of each score column, counting ties as half; null if only one class is present.

    The AUC is computed from a histogram of the scores, so they should be counts or rounded probabilities.
    """
    stack_args = ", ".join(f"'{name}', double({name})" for name in score_cols)
    negatives_below = (
        "sum(misses) OVER (PARTITION BY predictor ORDER BY score) - misses / 2"
    )
    return (
        df.selectExpr(
            label_col, f"stack({len(score_cols)}, {stack_args}) AS (predictor, score)"
        )
        .groupBy("predictor", "score")
        .agg(
            *aliased_exprs(
                hits=f"count_if({label_col})", misses=f"count_if(NOT {label_col})"
            )
        )
        .selectExpr("*", f"{negatives_below} AS outranked")
        .groupBy("predictor")
        .agg(
            *aliased_exprs(
                auc="try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses))"
            )
        )
    )
