"""Point-in-time backtest of the daily US job, using only the data available on each run date.

Responses can arrive weeks after a filing is indexed, while each run looks back only a few index dates. The job
therefore misses some coordinated groups and flags others before their outlier trade has arrived.

Runs are evaluated together rather than sequentially. Each document is parsed once, and the run date is an extra
key in both the document selection joins and the aggregation that evaluates the groups.
"""

from datetime import date

from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.functions.urls import index_page_url
from lockstep.operators import filing_documents as documents
from lockstep.operators.catalogue import ScannedCatalogue
from lockstep.operators.filing_index import index_entries
from lockstep.operators.flagging import us_buying_groups
from lockstep.operators.recency import MAX_LOOKBACK_DAYS
from lockstep.operators.skew import lookup
from lockstep.operators.trade_filters import filter_owner_transactions
from lockstep.operators.us_trades import ParsedFilings, project_us_trades
from lockstep.options import FilingOptions, FlagOptions, require
from lockstep.sources.workspace import staged

# Sentinel date for the hindsight run, which sorts after every daily run and covers all index dates.
_HINDSIGHT_RUN_DATE = f"DATE'{date.max}'"


def replay_daily_runs(
    index_lines_df: DataFrame,
    responses_df: DataFrame,
    days: int = 3,
    filing_options: FilingOptions = FilingOptions(),
    flag_options: FlagOptions = FlagOptions(),
    max_lookback: int = MAX_LOOKBACK_DAYS,
) -> DataFrame:
    """Return one row per (issuer, day) buy group flagged by a daily run or by the full-data hindsight run.

    One stateless run is simulated per index date. It ingests the latest `days` index dates using the responses
    fetched by the end of that UTC day. ``verdict`` is "missed" if no daily run flags the group, "false_alarm"
    if the hindsight run does not, and "caught" otherwise. ``first_parties`` is the group's party count in the
    first of its ``passing_runs``.
    """
    require(min(days, max_lookback) >= 1, "days and max_lookback must be at least 1")
    entries_df = index_entries(index_lines_df, filing_options).selectExpr(
        "index_date", "date_filed", "accession_url"
    )
    entries_df = staged(
        lookup(
            entries_df,
            staged(_map_index_dates_to_runs(index_lines_df, days, max_lookback)),
            ["index_date"],
        )
    )
    catalogue = ScannedCatalogue(responses_df, filing_options)

    candidates_df = lookup(
        entries_df.select("accession_url", "run").distinct(),
        _get_candidate_documents(catalogue),
        ["accession_url"],
    )
    selected_df = candidates_df.filter("landed_on <= run").groupBy(
        "accession_url", "run"
    )
    selected_df = selected_df.agg(
        *aliased_exprs(best="min(struct(preference, xml_url, version))")
    )
    selected_df = staged(
        selected_df.select("accession_url", "run", "best.xml_url", "best.version")
    )
    filings = ParsedFilings.assembled(
        entries_df,
        selected_df,
        catalogue.parsed(selected_df.drop("run").distinct()),
        filing_options,
    )

    transactions_df = filter_owner_transactions(
        filings.owner_transactions(), filing_options
    )
    joined_df = lookup(
        lookup(entries_df, selected_df, ["accession_url", "run"]),
        transactions_df,
        ["accession_url", "xml_url"],
    )
    return _verdicts(
        us_buying_groups(
            project_us_trades(joined_df, "run"), flag_options, scope=["run"]
        )
    )


def _map_index_dates_to_runs(
    index_lines_df: DataFrame, days: int, max_lookback: int
) -> DataFrame:
    """Map each available index_date to every ``run`` that ingests it."""
    index_dates_df = index_lines_df.filter("line != ''").select("index_date").distinct()
    candidate_runs_df = index_dates_df.selectExpr(
        "index_date", f"explode(sequence(0, {max_lookback - 1})) AS age"
    )
    candidate_runs_df = candidate_runs_df.selectExpr(
        "index_date", "date_add(index_date, age) AS run"
    )
    in_lookback_df = candidate_runs_df.join(
        index_dates_df.selectExpr("index_date AS run"), "run"
    )
    ranked_df = in_lookback_df.withColumns(
        named_exprs(
            recency="row_number() OVER (PARTITION BY run ORDER BY index_date DESC)"
        )
    )
    latest_df = ranked_df.filter(f"recency <= {days}").drop("recency")
    return latest_df.unionByName(
        index_dates_df.selectExpr("index_date", f"{_HINDSIGHT_RUN_DATE} AS run")
    )


def _get_candidate_documents(catalogue: ScannedCatalogue) -> DataFrame:
    """Return each filing's candidate documents, with the date (``landed_on``) each and any linking page were available."""
    urls_df = catalogue.all_addresses
    links_df = documents.filing_links(urls_df).withColumns(
        named_exprs(url=index_page_url("accession_url"))
    )
    links_df = lookup(
        links_df, urls_df.selectExpr("url", "fetched_at AS linked_at"), ["url"]
    )
    linked_df = documents.linked_candidates(
        links_df, documents.ownership_urls(urls_df, "version"), "version", "linked_at"
    )
    linked_df = linked_df.withColumns(
        named_exprs(fetched_at="greatest(fetched_at, linked_at)")
    ).drop("linked_at")
    candidates_df = documents.standard_name_candidates(urls_df, "version").unionByName(
        linked_df
    )
    return candidates_df.withColumns(named_exprs(landed_on=documents.FETCH_DAY))


def _verdicts(groups_df: DataFrame) -> DataFrame:
    daily_run_filter = f"FILTER (WHERE run < {_HINDSIGHT_RUN_DATE})"
    summary_df = groups_df.groupBy("issuer", "day").agg(
        *aliased_exprs(
            passing_runs=f"count(*) {daily_run_filter}",
            first_run=f"min(run) {daily_run_filter}",
            last_run=f"max(run) {daily_run_filter}",
            first_parties=f"min_by(parties, run) {daily_run_filter}",
            hindsight_parties=f"max(if(run = {_HINDSIGHT_RUN_DATE}, parties, 0))",
        )
    )
    verdict = "CASE WHEN passing_runs = 0 THEN 'missed' WHEN hindsight_parties = 0 THEN 'false_alarm' ELSE 'caught' END"
    return summary_df.withColumns(named_exprs(verdict=verdict))
