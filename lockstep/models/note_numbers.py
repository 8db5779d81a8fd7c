"""Predict which number in a transaction's notes is its share price.

Every number and range in the cited footnotes and remarks is a candidate, with its token shape and
surrounding tokens as features. Transactions that also have a stated price provide the training labels.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from lockstep.functions.note_prices import has_price
from lockstep.functions.numbers import decimal_number
from lockstep.functions.sql import aliased_exprs, exprs, literal, named_exprs
from lockstep.functions.text import collapse_whitespace, substitute
from lockstep.models.logistic import (
    fit_logistic,
    hash_terms,
    add_prior_examples,
    with_probability,
)
from lockstep.operators.coordination import price_tolerance
from lockstep.operators.frames import with_column_once
from lockstep.operators.ownership import (
    CITED_NOTES,
    explode_transactions,
    impute_note_prices,
)
from lockstep.options import FlagOptions

_TRANSACTION_COLUMNS = (
    "xml_url",
    "transaction_no",
    "held_out",
    "stated_price",
    "rule_price",
)
# One fold is held out. Splitting by document keeps notes from leaking between the training and test sets.
_FOLDS = 5
# A range midpoint or filing-wide price only approximates the stated price. It gets partial credit in
# training, so it is selected as a fallback but ranks below candidates that tend to match exactly.
_NEAR_MISS_THRESHOLD = 0.02
_NEAR_MISS_CREDIT = 0.75
# Above this relative error, a price is treated as an unrelated number rather than an estimate of the stated price.
_LARGE_ERROR_THRESHOLD = 0.05

_DIGITS = "[0-9]++(?:,[0-9]{3})*+"
_NUMBER = rf"{_DIGITS}(?:\.[0-9]++)?"
_DOLLARS = rf"(?:\$ ?)?{_NUMBER}"
_TOKEN = rf"{_DOLLARS}(?: ?to ?{_DOLLARS})?|\p{{L}}+|\S"
# The n-grams used as features, as token offsets from the candidate.
_CONTEXT_OFFSETS = ((0,), (-1,), (1,), (-2,), (2,), (-2, -1), (1, 2), (-1, 0, 1))


def _matches_stated_price(price: str) -> str:
    return f"(abs({price} - stated_price) <= {price_tolerance('stated_price', FlagOptions())})"


def extract_price_candidates(
    documents: DataFrame, condition: str = "true"
) -> DataFrame:
    """Return one row per candidate for each transaction matching `condition`. A range's ``value`` is its midpoint."""
    transactions = impute_note_prices(
        explode_transactions(documents), wanted="true"
    ).filter(condition)
    transactions = transactions.withColumns(
        named_exprs(
            held_out=f"pmod(xxhash64(xml_url), {_FOLDS}) = 0",
            stated_price=decimal_number("transaction.price"),
            rule_price="price_avg",
        )
    )
    notes_expr = f"array_append({CITED_NOTES}, remarks)"
    notes = transactions.selectExpr(
        *_TRANSACTION_COLUMNS, f"posexplode({notes_expr}) AS (note_no, note)"
    ).filter(has_price("note"))
    notes = with_column_once(
        notes,
        "tokens",
        f"regexp_extract_all(lower({collapse_whitespace('note')}), {literal(_TOKEN)}, 0)",
    )
    notes = with_column_once(
        notes,
        "shapes",
        f"transform(tokens, token -> {substitute('token', _DIGITS, '9')})",
    )

    candidate_struct = f"struct(position, token, array({', '.join(map(_context_term, _CONTEXT_OFFSETS))}) AS terms)"
    candidate_array = f"array_compact(transform(tokens, (token, position) -> if({has_price('token')}, {candidate_struct}, NULL)))"
    candidates = notes.selectExpr(
        *_TRANSACTION_COLUMNS,
        "note_no",
        f"inline({candidate_array}) AS (position, token, terms)",
    )
    bounds = f"regexp_extract_all(replace(token, ','), {literal(_NUMBER)}, 0)"
    midpoint = (
        f"(double(element_at({bounds}, 1)) + double(element_at({bounds}, -1))) / 2"
    )
    return candidates.selectExpr("* EXCEPT (token)", f"{midpoint} AS value")


def _context_term(offsets: tuple[int, ...]) -> str:
    context_shapes = ", ".join(
        f"coalesce(get(shapes, position + {offset}), '')" for offset in offsets
    )
    return f"concat_ws(' ', '{offsets}', {context_shapes})"


def train_note_prices(candidates: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit the model on transactions with a stated price, excluding held-out documents, and save it."""
    is_near_miss = (
        f"abs(value - stated_price) <= {literal(_NEAR_MISS_THRESHOLD)} * stated_price"
    )
    credit = f"CASE WHEN {_matches_stated_price('value')} THEN 1 WHEN {is_near_miss} THEN {literal(_NEAR_MISS_CREDIT)} ELSE 0 END"
    examples = (
        candidates.filter("stated_price > 0 AND NOT held_out")
        .groupBy("terms")
        .agg(*aliased_exprs(credit=f"sum({credit})", seen="count(*)"))
        .selectExpr(
            "terms", "stack(2, 1D, credit, 0D, seen - credit) AS (label, weight)"
        )
    )
    return fit_logistic(
        hash_terms(add_prior_examples(examples, "array('') AS terms")),
        path,
        penalty=0.001,
        iterations=20,
    )


def predict_note_prices(
    model: LogisticRegressionModel, candidates: DataFrame
) -> DataFrame:
    """Return each transaction's top-scoring candidate as ``model_price``, or null if its confidence is below 0.5."""
    best_candidate_expr = "max(struct(confidence, -note_no AS earlier_note, -position AS earlier, value)) AS best"
    return (
        with_probability(model, hash_terms(candidates), "confidence")
        .groupBy(*_TRANSACTION_COLUMNS)
        .agg(*exprs(best_candidate_expr))
        .selectExpr(
            *_TRANSACTION_COLUMNS,
            "if(best.confidence >= 0.5, best.value, NULL) AS model_price",
            "best.confidence",
        )
    )


def predict_missing_prices(documents: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to predict missing prices that would otherwise be imputed from a note's first number."""
    candidates = extract_price_candidates(
        documents, "transaction.price IS NULL AND price_rule = 'first_number'"
    )
    predictions = predict_note_prices(
        LogisticRegressionModel.load(model_path), candidates
    )
    return predictions.select("xml_url", "transaction_no", "model_price", "confidence")


def note_price_accuracy(predictions: DataFrame) -> DataFrame:
    """Count correct and incorrect prices from the model and the rule-based baseline on the held-out documents.

    Many notes give only a range, so incorrect prices that are more than 5% off are also counted as ``far_off``.
    """
    count_exprs = []
    for predictor in ("model", "rule"):
        is_correct = _matches_stated_price(f"{predictor}_price")
        count_exprs += [
            f"count_if({is_correct}) AS {predictor}_right",
            f"count_if(NOT {is_correct}) AS {predictor}_wrong",
        ]
        is_large_error = f"abs({predictor}_price - stated_price) > {literal(_LARGE_ERROR_THRESHOLD)} * stated_price"
        count_exprs.append(
            f"count_if(NOT {is_correct} AND {is_large_error}) AS {predictor}_far_off"
        )
    return predictions.filter("held_out AND stated_price > 0").selectExpr(
        "count(*) AS transactions", *count_exprs
    )
