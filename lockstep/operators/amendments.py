"""Link Form 4 amendments to the filings they correct, so that a corrected trade is counted once.

An amendment does not reference its original filing and may restate any of its transaction lines. Lines are
compared on trade date, code, shares and price. Filings are deduplicated across index dates and folders.
"""

from pyspark.sql import DataFrame

from lockstep.functions.dates import iso_day
from lockstep.functions.line_pairing import assign_slots
from lockstep.functions.numbers import decimal_number
from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.functions.text import normalize_text
from lockstep.functions.urls import accession_number
from lockstep.operators.ownership import explode_transactions, impute_note_prices
from lockstep.operators.skew import lookup
from lockstep.operators.us_trades import ParsedFilings, project_us_trades
from lockstep.schemas import US_TRADE_COLUMNS
from lockstep.sources.workspace import checkpointed, staged

_LINE_FIELDS = {
    "trade_date": iso_day("coalesce(transaction.date, period_of_report)"),
    "code": "transaction.code",
    "shares": decimal_number("transaction.shares"),
    "price": f"coalesce({decimal_number('transaction.price')}, price_avg)",
}
_MATCHING_FIELD_COUNT = " + ".join(
    f"int(line.{name} <=> other.{name})" for name in _LINE_FIELDS
)
# Each line scores the number of fields it shares with the candidate's most similar line.
# A single matching field is treated as coincidence and scores 0.
_MATCH_SCORE = f"""aggregate(lines, 0L, (score, line) ->
    score + coalesce(nullif(array_max(transform(candidate.lines, other -> {_MATCHING_FIELD_COUNT})), 1), 0)
)"""
_BEST_MATCH = "max(struct(score, candidate.listed_on, candidate.accession))"
_LISTED_NO_LATER = "candidate.listed_on <= listed_on"
_LISTED_BEFORE = "(candidate.listed_on, candidate.accession) < (listed_on, accession)"


def link_amendments(filings: ParsedFilings) -> DataFrame:
    """Return one row per amendment with its ``original_accession`` and match ``score``, both null if unmatched.

    Candidates are the originals listed no later than the amendment with the same issuer and owner CIKs, and
    the same report period unless either is missing. The highest score is selected, with ties going to the
    latest filing.
    """
    summaries = _summarize_filings(filings)
    amendments = summaries.filter("is_amendment")
    matches = _best_matches(amendments, summaries.filter("NOT is_amendment"))
    return amendments.join(matches, "accession", "left").selectExpr(
        "accession",
        "listed_on",
        "xml_url",
        "best.accession AS original_accession",
        "best.score",
    )


def apply_amendments(filings: ParsedFilings) -> DataFrame:
    """Return the current transactions after all amendments, unfiltered, with one row per transaction and owner.

    Each amendment is linked to an original as in `link_amendments`, falling back to names where CIKs are missing.
    An amendment that matches no original joins the chain of the most similar earlier amendment. A chain is applied
    in listing order: each amendment's lines are matched one to one with the current lines and upserted, so matched
    lines are replaced and unmatched lines are added.

    ``amends`` is the first filing in an amendment's chain, or null if none was found. ``replaces`` is the
    filing that contains the first version of a restated line.
    """
    id_fallbacks = named_exprs(
        issuer_id="coalesce(issuer_id, issuer_name)",
        owner_ids="coalesce(owner_ids, owner_names)",
    )
    summaries = _summarize_filings(filings).withColumns(id_fallbacks)
    versions = checkpointed(
        _line_versions(summaries, _resolve_amendment_chains(summaries))
    )
    history = versions.groupBy("base", "slot").agg(
        *aliased_exprs(first="min(version).accession", latest="max(version)")
    )
    current = lookup(versions, history, ["base", "slot"]).filter("version = latest")

    transactions = current.join(
        filings.owner_transactions(), ["accession_url", "transaction_no"]
    )
    leading_cols = ("accession", "transaction_no", "owner_no", "form_type")
    trades = project_us_trades(
        transactions, *leading_cols, "amends", "nullif(first, accession) AS replaces"
    )
    return trades.select(*leading_cols, "amends", "replaces", *US_TRADE_COLUMNS)


def _resolve_amendment_chains(summaries: DataFrame) -> DataFrame:
    """Return each linked amendment's accession, with the root filing of its chain as ``amends``."""
    amendments = summaries.filter("is_amendment")
    original_matches = checkpointed(
        _best_matches(amendments, summaries.filter("NOT is_amendment"))
    )
    amendment_matches = _best_matches(
        amendments.join(original_matches, "accession", "anti"),
        amendments,
        _LISTED_BEFORE,
    )
    links = staged(
        original_matches.union(amendment_matches).selectExpr(
            "accession", "best.accession AS amends"
        )
    )
    # Pointer jumping: every link points to an earlier filing, and each iteration halves the distance to the root.
    while True:
        next_hops = lookup(
            links,
            links.selectExpr("accession AS amends", "amends AS further"),
            ["amends"],
            "left",
        )
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return links
        links = staged(
            next_hops.selectExpr("accession", "coalesce(further, amends) AS amends")
        )


def _line_versions(summaries: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per line of every filing. Versions of the same line share a ``base`` filing and a ``slot``.

    Only filings in amendment chains are processed in Python. A chain must be applied sequentially, so its
    filings stream through a single task.
    """
    chain_members = links.union(
        links.selectExpr("amends", "NULL").distinct()
    ).selectExpr("*", "true AS is_chained")
    filings = summaries.join(chain_members, "accession", "left").selectExpr(
        *(
            "accession",
            "accession_url",
            "form_type",
            "date_filed",
            "amends",
            "coalesce(amends, accession) AS base",
        ),
        *(
            "struct(amends IS NOT NULL AS is_later, listed_on, accession) AS version",
            "is_chained",
            "lines",
        ),
    )
    positional_slots = "transform(lines, (line, place) -> place) AS slots"
    standalone = filings.filter("is_chained IS NULL").selectExpr(
        "* EXCEPT (lines)", positional_slots
    )
    chained = (
        filings.filter("is_chained")
        .repartition("base")
        .sortWithinPartitions("base", "version")
    )
    with_slots = standalone.union(
        chained.mapInArrow(assign_slots, standalone.schema.simpleString())
    )
    lines = with_slots.selectExpr(
        "* EXCEPT (slots, is_chained)", "posexplode(slots) AS (place, slot)"
    )
    return lines.withColumns(named_exprs(transaction_no="place + 1"))


def _summarize_filings(filings: ParsedFilings) -> DataFrame:
    """Return one row per filing with a well-formed document: its listing date, filers, report period and lines."""
    accession = aliased_exprs(accession=accession_number("accession_url"))
    listings = filings.entries.groupBy(*accession).agg(
        *aliased_exprs(
            listed_on="min(index_date)",
            date_filed="min(struct(date_filed IS NULL, index_date, date_filed)).date_filed",
            form_type="max(form_type)",
            is_amendment="bool_or(form_type != '4')",
        )
    )
    valid_docs = filings.documents.filter("well_formed")
    first_folder_expr = "min(struct(xml_url, accession_url)).accession_url"
    first_folders = valid_docs.groupBy(*accession).agg(
        *aliased_exprs(accession_url=first_folder_expr)
    )

    def sorted_set_or_null(array_expr: str) -> str:
        return (
            f"nullif(array_sort(array_distinct(array_compact({array_expr}))), array())"
        )

    normalized_names = f"transform(owners.name, name -> {normalize_text('name')})"
    headers = valid_docs.selectExpr(
        *("accession_url", "xml_url", "period_of_report", "issuer_cik AS issuer_id"),
        f"{normalize_text('issuer')} AS issuer_name",
        f"{sorted_set_or_null('owner_ciks')} AS owner_ids",
        f"{sorted_set_or_null(normalized_names)} AS owner_names",
    )
    line_fields = ", ".join(f"{expr} AS {name}" for name, expr in _LINE_FIELDS.items())
    lines = impute_note_prices(explode_transactions(valid_docs)).groupBy(
        "accession_url"
    )
    lines = lines.agg(
        *aliased_exprs(
            lines=f"sort_array(collect_list(struct(transaction_no, struct({line_fields}) AS line))).line"
        )
    )
    summaries = (
        first_folders.join(listings, "accession")
        .join(headers, "accession_url")
        .join(lines, "accession_url", "left")
    )
    return checkpointed(summaries)


def _best_matches(
    amendments: DataFrame, candidates: DataFrame, condition: str = _LISTED_NO_LATER
) -> DataFrame:
    """Return each amendment's ``best`` match (score, listed_on, accession) among candidates that meet `condition`.

    Amendments with no similar candidate are omitted.
    """
    join_keys = ["issuer_id", "owner_ids", "period_key"]
    # A null period matches any period. These keys express that as an equi-join that yields each pair exactly once.
    period_key = "concat('period ', period_of_report)"
    amendment_keys = f"explode(if(period_of_report IS NULL, array('any'), array({period_key}, 'missing'))) AS period_key"
    candidate_keys = (
        f"explode(array(coalesce({period_key}, 'missing'), 'any')) AS period_key"
    )
    candidates = candidates.selectExpr(
        *join_keys[:2],
        candidate_keys,
        "struct(listed_on, accession, lines) AS candidate",
    )
    pairs = lookup(
        amendments.selectExpr("*", amendment_keys), candidates, join_keys
    ).filter(condition)
    return (
        pairs.withColumns(named_exprs(score=_MATCH_SCORE))
        .filter("score > 0")
        .groupBy("accession")
        .agg(*aliased_exprs(best=_BEST_MATCH))
    )
