"""Parse ownership XML into nested documents and flatten them to one row per transaction and owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.note_prices import has_price, note_price
from lockstep.functions.ownership_xml import parse_ownership
from lockstep.functions.parties import is_corporate, is_individual
from lockstep.functions.sql import literals, named_exprs
from lockstep.operators.filing_documents import IS_OWNERSHIP_XML
from lockstep.operators.frames import with_column_once
from lockstep.options import FilingOptions

_NOTE_COLUMNS = ("price_rule", "price_avg", "price_min", "price_max")
# The text of each footnote that a transaction cites, in citation order; null for an unknown id.
CITED_NOTES = "transform(transaction.footnote_ids, id -> footnotes[id])"


def ownership_bodies(responses: DataFrame) -> DataFrame:
    """Return the xml_url and body of every response that looks like an ownership document."""
    return responses.filter(IS_OWNERSHIP_XML).selectExpr("url AS xml_url", "body")


def extract_ownership(
    bodies: DataFrame, options: FilingOptions = FilingOptions()
) -> DataFrame:
    """Replace each body with its parsed issuer, owners, transactions and footnotes.

    Malformed documents do not fail the job; they have well_formed set to false and null fields.
    Only they retain the raw body, as malformed_text, so they can be quarantined.
    """
    # The generator blocks predicate pushdown, so each document is parsed once regardless of downstream filters.
    parsed = bodies.select("*", F.inline_outer(F.array(parse_ownership("body"))))
    is_ten_percent = f"array_contains(array({literals(options.true_values)}), lower(owner.ten_percent)) <=> true"
    return parsed.withColumns(
        named_exprs(
            owner_ciks="owners.cik",
            owners=f"transform(owners, owner -> struct(owner.name AS name, {is_ten_percent} AS is_ten_percent_owner))",
            malformed_text="if(well_formed, NULL, body)",
        )
    ).drop("body")


def malformed_documents(documents: DataFrame) -> DataFrame:
    """Return the URL and body of each document that could not be parsed."""
    return documents.filter("NOT well_formed").selectExpr(
        "xml_url", "malformed_text AS body"
    )


def extract_note_prices(df: DataFrame, text_column: str) -> DataFrame:
    """Add price_rule, price_avg, price_min and price_max, extracted from a free-text column."""
    parsed = with_column_once(df, "_note", note_price(text_column))
    return parsed.withColumns(
        named_exprs(**{name: f"_note.{name}" for name in _NOTE_COLUMNS})
    ).drop("_note")


def document_footnotes(documents: DataFrame) -> DataFrame:
    """Return one row per document and footnote id."""
    return documents.selectExpr(
        "xml_url", "explode(footnotes) AS (footnote_id, note_text)"
    )


def explode_transactions(documents: DataFrame) -> DataFrame:
    """Return one row per non-derivative transaction, as the struct ``transaction``, numbered from 1."""
    exploded = documents.selectExpr(
        "* EXCEPT (transactions)",
        "posexplode(transactions) AS (transaction_no, transaction)",
    )
    return exploded.withColumns(named_exprs(transaction_no="transaction_no + 1"))


def impute_note_prices(
    transactions: DataFrame, wanted: str = "transaction.price IS NULL"
) -> DataFrame:
    """Add the note price and its origin to transactions matching `wanted`, by default those with no price.

    Uses the first cited footnote that contains a price, falling back to the document's remarks.
    """
    first_price_note = f"get(filter({CITED_NOTES}, note -> {has_price('note')}), 0)"
    with_footnote = transactions.withColumns(
        named_exprs(_text=f"if({wanted}, {first_price_note}, NULL)")
    )
    with_price_text = with_footnote.withColumns(
        named_exprs(
            origin="if(_text IS NULL, 'remarks', 'footnote')",
            _text=f"if({wanted}, coalesce(_text, remarks), NULL)",
        )
    )
    return extract_note_prices(with_price_text, "_text").drop("_text")


def expand_owner_transactions(
    documents: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per document, transaction and owner, with `passthrough_columns` first.

    Every owner in a joint filing reports the whole transaction, so shares are repeated rather than split.
    """
    transactions = impute_note_prices(explode_transactions(documents))
    return transactions.selectExpr(
        "*", "posexplode(owners) AS (position, owner)"
    ).selectExpr(
        *passthrough_columns,
        "xml_url",
        "transaction_no",
        "position + 1 AS owner_no",
        "issuer",
        "ticker",
        "period_of_report",
        "owner.name AS owner_name",
        "owner.is_ten_percent_owner",
        "transaction.code AS transaction_code",
        "transaction.date AS transaction_date",
        "transaction.shares",
        "transaction.price AS stated_price",
        "price_avg AS price_avg_from_note",
        "price_min AS price_min_from_note",
        "price_max AS price_max_from_note",
    )


def classify_owner_names(df: DataFrame, name_column: str) -> DataFrame:
    """Add is_corporate and is_individual; both may be false."""
    return df.withColumns(
        named_exprs(
            is_corporate=is_corporate(name_column),
            is_individual=is_individual(name_column),
        )
    )
