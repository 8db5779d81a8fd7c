"""Resolve each listed filing to its document among the landed responses.

Response bodies are reduced to narrow metadata rows, and only that metadata is joined to select the document.
"""

from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame, GroupedData

from lockstep.functions.dates import to_utc_date
from lockstep.functions.sql import aliased_exprs, literal, literals, named_exprs
from lockstep.functions.text import extract
from lockstep.functions.urls import (
    INDEX_PAGE_SUFFIX,
    index_page_url,
    join_url,
    remove_dot_segments,
)
from lockstep.operators.frames import with_column_once
from lockstep.operators.skew import lookup
from lockstep.sources.workspace import checkpointed, staged

IS_USABLE_XML = "(status = 200 AND contains(lower(content_type), 'xml') AND body != '')"
IS_OWNERSHIP_XML = f"({IS_USABLE_XML} AND contains(body, '<ownershipDocument'))"
# A timeout has a null status. The other transient failures are throttling and server errors.
IS_TRANSIENT_ERROR = "(status IS NULL OR status IN (429, 500, 502, 503, 504))"

# Standard filenames of a filing's document, in order of preference. Index page links rank below them.
_STANDARD_FILENAMES = ("form4.xml", "primary_doc.xml")

_IS_INDEX_PAGE = f"(status = 200 AND endswith(url, '{INDEX_PAGE_SUFFIX}'))"
_XML_HREFS = "regexp_extract_all(body, " + literal(r'(?i)href="([^"]+\.xml)"') + ", 1)"

# The response metadata that document selection uses instead of the body.
RESPONSE_METADATA_COLUMNS = (
    "url",
    "fetched_at",
    f"{IS_USABLE_XML} AS is_usable",
    f"{IS_OWNERSHIP_XML} AS is_ownership",
    f"if({_IS_INDEX_PAGE}, {_XML_HREFS}, NULL) AS hrefs",
)
FETCH_DAY = to_utc_date("fetched_at")
# Beyond this many time ranges, evaluating the filter costs more than the pruning saves.
_MAX_FETCH_RANGES = 16


def _parent_url(url: str) -> str:
    return extract(url, "(?s)^(.*)/")


def group_by_url(rows: DataFrame, url: str) -> GroupedData:
    """Group by a URL column. The key starts with a hash because the URLs' common prefix makes them slow to sort."""
    return rows.groupBy(*aliased_exprs(_hash=f"xxhash64({url})"), url)


def extract_response_metadata(responses: DataFrame) -> DataFrame:
    """Return the metadata of usable XML responses and index pages, without their bodies."""
    return responses.filter(
        f"status = 200 AND ({IS_USABLE_XML} OR {_IS_INDEX_PAGE})"
    ).selectExpr(*RESPONSE_METADATA_COLUMNS)


def filter_to_filing_folders(metadata: DataFrame, filings: DataFrame) -> DataFrame:
    """Filter metadata to the files located directly in the given filings' folders."""
    with_folder = metadata.withColumns(named_exprs(accession_url=_parent_url("url")))
    return lookup(with_folder, filings, ["accession_url"], "semi").drop("accession_url")


def extract_xml_links(metadata: DataFrame) -> DataFrame:
    """Return one row per XML link on each index page, numbered in page order and resolved to an absolute URL."""
    links = metadata.filter(f"endswith(url, '{INDEX_PAGE_SUFFIX}')").selectExpr(
        "url AS index_url", "posexplode(hrefs) AS (position, href)"
    )
    absolute_url = join_url("index_url", "href")
    links = links.selectExpr(
        "index_url", "position + 1 AS link_no", "href", f"{absolute_url} AS joined"
    )
    return with_column_once(links, "xml_url", remove_dot_segments("joined")).drop(
        "joined"
    )


def filing_links(metadata: DataFrame) -> DataFrame:
    """Return the XML links on each filing's own index page, keyed by accession_url."""
    links = extract_xml_links(
        metadata.filter(f"url = {index_page_url(_parent_url('url'))}")
    )
    return links.selectExpr(
        f"{_parent_url('index_url')} AS accession_url", "link_no", "xml_url"
    )


def standard_name_candidates(metadata: DataFrame, *carried: str) -> DataFrame:
    """Return usable responses with a standard filename, regardless of content. A lower preference ranks first."""
    filename = "substring_index(url, '/', -1)"
    return metadata.filter(
        f"is_usable AND {filename} IN ({literals(_STANDARD_FILENAMES)})"
    ).selectExpr(
        f"{_parent_url('url')} AS accession_url",
        f"int(array_position(array({literals(_STANDARD_FILENAMES)}), {filename})) AS preference",
        "url AS xml_url",
        f"substring_index({filename}, '.', 1) AS found_by",
        "fetched_at",
        *carried,
    )


def ownership_urls(metadata: DataFrame, *carried: str) -> DataFrame:
    """Return the URL and fetch time of each landed ownership document."""
    return metadata.filter("is_ownership").selectExpr(
        "url AS xml_url", "fetched_at", *carried
    )


def linked_candidates(
    links: DataFrame, addresses: DataFrame, *carried: str
) -> DataFrame:
    """Return the links that point to an ownership document. Site-wide links make a single URL a hot join key."""
    return lookup(links, addresses, ["xml_url"]).selectExpr(
        "accession_url",
        f"{len(_STANDARD_FILENAMES)} + link_no AS preference",
        "xml_url",
        "'index_page' AS found_by",
        "fetched_at",
        *carried,
    )


def select_best_candidates(filings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the preferred candidate and the listing count for each listed filing that has a candidate."""
    choice_expr = f"struct(preference, {', '.join(candidates.drop('accession_url', 'preference').columns)}) AS choice"
    listings = filings.selectExpr("accession_url", "true AS listed")
    combined = candidates.selectExpr("accession_url", choice_expr).unionByName(
        listings, allowMissingColumns=True
    )
    return (
        group_by_url(combined, "accession_url")
        .agg(*aliased_exprs(choice="min(choice)", listings="count(listed)"))
        .filter("listings > 0 AND choice IS NOT NULL")
        .selectExpr("accession_url", "choice.*", "listings")
    )


def lookup_response_metadata(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the `extract_response_metadata` rows for the URLs in the ``url`` column of `urls`.

    A first scan finds their fetch times without reading bodies. Only those time ranges are then read in full.
    """
    metadata = extract_response_metadata(
        filter_by_fetch_ranges(responses, lookup(responses, urls, ["url"], "semi"))
    )
    # Spark would push a semi-join below the metadata projection, which would shuffle the bodies.
    return metadata.join(urls.distinct(), "url")


def filter_by_fetch_ranges(responses: DataFrame, reference: DataFrame) -> DataFrame:
    """Filter responses to the fetch time ranges of `reference`, using a predicate that is pushed down to the scan."""
    return responses.filter(fetch_range_predicate(reference))


def fetch_range_predicate(rows: DataFrame) -> str:
    """Build a predicate on fetched_at that covers all of the rows with a small number of ranges.

    The ranges are split only at the widest gaps between fetch days, so a late refetch does not pull in the
    entire period before it.
    """
    daily_bounds = rows.groupBy(*aliased_exprs(day=FETCH_DAY))
    daily_bounds = daily_bounds.agg(
        *aliased_exprs(
            first="unix_micros(min(fetched_at))", last="unix_micros(max(fetched_at))"
        )
    )
    if not (spans := sorted(daily_bounds.drop("day").collect())):
        return "false"
    gaps = sorted(
        ((span.last, next_span.first) for span, next_span in pairwise(spans)),
        key=lambda gap: gap[0] - gap[1],
    )
    endpoints = sorted(
        chain([spans[0].first, spans[-1].last], *gaps[: _MAX_FETCH_RANGES - 1])
    )
    ranges = (
        f"fetched_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        for start, end in batched(endpoints, 2)
    )
    return " OR ".join(ranges)


def resolve_documents(filings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per listed filing that has a document, with its xml_url, how it was found and its fetch time.

    The cost scales with the filings rather than the archive. Only their standard URLs and index pages are read,
    followed by the linked files of filings that have no document under a standard filename.
    """
    filings = staged(filings.select("accession_url"))
    url_exprs = [
        f"concat(accession_url, '/{filename}')" for filename in _STANDARD_FILENAMES
    ] + [index_page_url("accession_url")]
    urls = filings.selectExpr(f"explode(array({', '.join(url_exprs)})) AS url")
    metadata = checkpointed(lookup_response_metadata(responses, urls))
    standard_candidates = standard_name_candidates(metadata)

    links = staged(
        filing_links(metadata).join(standard_candidates, "accession_url", "anti")
    )
    targets = lookup_response_metadata(responses, links.selectExpr("xml_url AS url"))
    return select_best_candidates(
        filings,
        standard_candidates.unionByName(
            linked_candidates(links, ownership_urls(targets))
        ),
    )


def resolve_all_documents(filings: DataFrame, responses: DataFrame) -> DataFrame:
    """Like `resolve_documents`, for filings that cover most of the archive. Scans it once and shuffles no bodies."""
    metadata = checkpointed(extract_response_metadata(responses))
    linked = linked_candidates(filing_links(metadata), ownership_urls(metadata))
    return select_best_candidates(
        filings, standard_name_candidates(metadata).unionByName(linked)
    )


def mark_landed(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Add a ``landed`` flag indicating whether each link has a response, regardless of status."""
    joined = lookup(
        links,
        responses.selectExpr("url AS xml_url", "true AS landed"),
        ["xml_url"],
        "left",
    )
    return joined.withColumns(named_exprs(landed="landed IS NOT NULL"))
