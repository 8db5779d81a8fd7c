"""Classify owners as persons or entities with a model trained on labelled names."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from lockstep.functions.parties import is_corporate
from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.functions.text import strip
from lockstep.models.logistic import (
    fit_logistic,
    hash_terms,
    add_prior_examples,
    with_probability,
)
from lockstep.operators.frames import with_column_once
from lockstep.operators.skew import lookup

# Labelled names have inconsistent casing, so all terms are case-insensitive.
_WORDS = r"regexp_extract_all(lower(replace(owner_name, '.')), r'(?U)[^\s,]+', 0)"
_TERMS = f"""concat(
    words,
    transform(words, word -> concat('ends ', right(word, 2))),
    transform(words, word -> concat('ends ', right(word, 3))),
    transform(words, word -> concat('length ', least(length(word), 4))),
    array(
        concat('first ends ', coalesce(right(get(words, 0), 3), '')),
        concat('words ', least(size(words), 5)),
        concat('company word ', {is_corporate("lower(owner_name)")})
    )
)"""


def prepare_labels(labels: DataFrame, cutoff: date) -> DataFrame:
    """Keep 'person' and 'entity' labels, trim their names, and flag those reviewed before `cutoff` for training."""
    return labels.filter("owner_type IN ('person', 'entity')").selectExpr(
        f"{strip('owner_name')} AS owner_name",
        "owner_type",
        f"reviewed_on < DATE'{cutoff.isoformat()}' AS for_training",
    )


def train_owner_types(prepared_labels: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit the model on the training labels and save it. Duplicate and conflicting labels are all included."""
    label_counts = (
        prepared_labels.filter("for_training")
        .groupBy("owner_name", "owner_type")
        .count()
    )
    weighted_labels = label_counts.selectExpr(
        "owner_name",
        "double(owner_type = 'entity') AS label",
        "double(count) AS weight",
    )
    examples = _with_terms(weighted_labels).drop("owner_name")
    return fit_logistic(
        hash_terms(add_prior_examples(examples, "array('') AS terms")),
        path,
        penalty=0.003,
        iterations=20,
    )


def score_owner_types(model: LogisticRegressionModel, names: DataFrame) -> DataFrame:
    """Add ``entity_probability`` and ``predicted_type`` for each ``owner_name``."""
    scored = with_probability(
        model, hash_terms(_with_terms(names)), "entity_probability"
    )
    return scored.withColumns(
        named_exprs(predicted_type="if(entity_probability >= 0.5, 'entity', 'person')")
    )


def distinct_owner_names(
    labels: DataFrame, prepared_labels: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return the distinct trimmed names across all labels and buyers, flagging those in the training set."""
    raw_names = labels.selectExpr("owner_name").union(trades.selectExpr("buyer"))
    return (
        raw_names.selectExpr(
            f"{strip('owner_name')} AS owner_name", "false AS for_training"
        )
        .unionByName(prepared_labels.drop("owner_type"))
        .filter("owner_name != ''")
        .groupBy("owner_name")
        .agg(*aliased_exprs(in_training="bool_or(for_training)"))
    )


def owner_type_accuracy(
    predictions: DataFrame, prepared_labels: DataFrame
) -> DataFrame:
    """Compute the accuracy of the model and the rule-based baseline on labels for names outside the training set."""
    return lookup(
        prepared_labels, predictions.filter("NOT in_training"), ["owner_name"]
    ).selectExpr(
        "count(*) AS test_labels",
        "avg(int(predicted_type = owner_type)) AS model_accuracy",
        f"avg(int({is_corporate('owner_name')} = (owner_type = 'entity'))) AS rule_accuracy",
    )


def _with_terms(names: DataFrame) -> DataFrame:
    return (
        with_column_once(names, "words", _WORDS)
        .withColumns(named_exprs(terms=_TERMS))
        .drop("words")
    )
