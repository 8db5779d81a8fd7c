"""Catalogues of everything ingestion needs from the archive of landed responses.

A catalogue holds a narrow table of URL metadata ("addresses"), used to select each filing's document, and the
parsed ownership documents. Both come from a single scan of the response bodies, before any shuffle. A job that
covers most of the archive builds a temporary catalogue. A recurring job persists one and refreshes it incrementally.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.dates import period_label
from lockstep.functions.sql import aliased_exprs
from lockstep.functions.urls import filing_folder, filing_year
from lockstep.operators import filing_documents as documents
from lockstep.operators.ownership import extract_ownership
from lockstep.operators.skew import lookup
from lockstep.operators.sparse_join import exceeds_broadcast_limit, matching_rows
from lockstep.options import FilingOptions
from lockstep.sources.store import TableStore, partitions_of
from lockstep.sources.workspace import observe_metrics, staged, stage_and_count

log = logging.getLogger(__name__)

_ADDRESS_COLUMNS = (
    "url",
    "fetched_at",
    "version",
    "is_usable",
    "is_ownership",
    "hrefs",
)
_LINKS_TO_ANOTHER_FILING = f"{filing_folder('xml_url')} != accession_url"

# The partition values of a set of rows, if the caller knows them. With None, the rows are scanned to find them.
KnownPartitions = Collection[str] | None


@dataclass(frozen=True)
class _FolderCandidates:
    """Document candidates from filing folders: files with a standard name, and links from the index pages."""

    usual: DataFrame
    links: DataFrame
    linked_years: list[str]
    links_to_other_filings: int


class Catalogue(ABC):
    """URL metadata and parsed documents of an archive. ``version`` distinguishes a response from its replacements."""

    @abstractmethod
    def addresses(
        self, wanted: DataFrame, url: str, years: KnownPartitions = None
    ) -> DataFrame:
        """Return metadata for at least the responses at or under the URLs in the `url` column of `wanted`.

        See `extract_response_metadata` for the metadata columns.
        """

    @abstractmethod
    def _own_addresses(self, filings: DataFrame, years: KnownPartitions) -> DataFrame:
        """Return metadata for at least the files in the filings' folders, in a form that is cheap to reread."""

    @abstractmethod
    def _documents(
        self, resolved: DataFrame, periods: KnownPartitions = None
    ) -> DataFrame:
        """Return parsed documents keyed by xml_url and version, including at least those in `resolved`."""

    def resolve(self, filings: DataFrame) -> DataFrame:
        """Return the document's xml_url, fetched_at and version for each accession_url that has a document."""
        return self._chosen(filings, self._offers(filings))

    def parsed(self, resolved: DataFrame, periods: KnownPartitions = None) -> DataFrame:
        """Return the parsed documents selected by `resolve`, once for each accession_url that resolved to them."""
        wanted = resolved.select("accession_url", "xml_url", "version")
        matched = lookup(
            wanted, self._documents(resolved, periods), ["xml_url", "version"]
        )
        return staged(matched.drop("version", "fetched_at"))

    def _offers(
        self, filings: DataFrame, years: KnownPartitions = None
    ) -> _FolderCandidates:
        folder_metadata = self._own_addresses(filings, years)
        links, observation = observe_metrics(
            lookup(
                documents.filing_links(folder_metadata),
                filings,
                ["accession_url"],
                "semi",
            ),
            linked_years=f"collect_set({filing_year('xml_url')})",
            links_to_other_filings=f"count_if({_LINKS_TO_ANOTHER_FILING})",
        )
        links = staged(links)
        return _FolderCandidates(
            documents.standard_name_candidates(folder_metadata, "version"),
            links,
            **observation.get,
        )

    def _chosen(
        self, filings: DataFrame, folder_candidates: _FolderCandidates
    ) -> DataFrame:
        targets = documents.ownership_urls(
            self.addresses(
                folder_candidates.links, "xml_url", folder_candidates.linked_years
            ),
            "version",
        )
        candidates = folder_candidates.usual.unionByName(
            documents.linked_candidates(folder_candidates.links, targets, "version")
        )
        resolved = documents.select_best_candidates(filings, candidates)
        return resolved.select("accession_url", "xml_url", "fetched_at", "version")


class ScannedCatalogue(Catalogue):
    """A temporary catalogue staged in the workspace, built in a single pass over the responses."""

    def __init__(
        self,
        responses: DataFrame,
        options: FilingOptions = FilingOptions(),
        version: str = "0L",
    ) -> None:
        body = f"if({documents.IS_OWNERSHIP_XML}, body, NULL) AS body"
        projected = responses.selectExpr(
            *documents.RESPONSE_METADATA_COLUMNS, f"{version} AS version", body
        )
        rows = staged(extract_ownership(projected, options))
        self.all_addresses = rows.select(*_ADDRESS_COLUMNS)
        self.all_documents = (
            rows.filter("is_ownership")
            .drop(*_ADDRESS_COLUMNS[3:])
            .withColumnRenamed("url", "xml_url")
        )

    def addresses(
        self, wanted: DataFrame, url: str, years: KnownPartitions = None
    ) -> DataFrame:
        return self.all_addresses

    def _own_addresses(self, filings: DataFrame, years: KnownPartitions) -> DataFrame:
        return self.all_addresses

    def _documents(
        self, resolved: DataFrame, periods: KnownPartitions = None
    ) -> DataFrame:
        return self.all_documents


class StoredCatalogue(Catalogue):
    """A persistent catalogue in the `TableStore` at `path`. Lookups read selected partitions, never the archive.

    "addresses" is partitioned by the year in the accession number, and "documents" by the `period` of the fetch.
    There are few partitions, so rows are not repartitioned by them: that would leave most cores with no file to read.
    With `trust_fetch_times`, a response is considered unchanged if its status and fetched_at are unchanged, so
    change detection does not read response bodies.

    Attributes:
        fetched_in: SQL expression that derives a resolved document's partition from its fetched_at.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str = "month",
        trust_fetch_times: bool = False,
    ) -> None:
        self._store = TableStore(spark, path)
        self._store.pin(period=period)
        self._version = f"xxhash64(fetched_at, status{'' if trust_fetch_times else ', content_type, body'})"
        self.fetched_in = period_label(documents.FETCH_DAY, period)

    def refresh(
        self,
        responses: DataFrame,
        options: FilingOptions = FilingOptions(),
        rebuild: bool = False,
    ) -> None:
        """Upsert new and changed responses in a single commit.

        A refetch may overwrite its row or be appended; if a URL has several rows, the latest is used. A
        response removed from the archive stays in the catalogue unless `rebuild` is set.
        """
        store = self._store
        store.pin(true_values=options.true_values)
        if rebuild or not store.version:
            scanned = ScannedCatalogue(responses, options, self._version)
            self._replace_addresses(_latest_per_url(scanned.all_addresses))
            store.replace(
                "documents", scanned.all_documents, self.fetched_in, rebalance=False
            )
        else:
            landed = _latest_per_url(
                responses.selectExpr("url", "fetched_at", f"{self._version} AS version")
            )
            changed, count = stage_and_count(
                lookup(landed, store.read("addresses"), ["url", "version"], "anti")
            )
            log.info("%d responses are new or replaced", count)
            if not count:
                return
            changed_responses = matching_rows(
                documents.filter_by_fetch_ranges(responses, changed), changed, ["url"]
            )
            self._merge(ScannedCatalogue(changed_responses, options, self._version))
        store.commit()

    def refresh_for(
        self,
        filings: DataFrame,
        responses: DataFrame,
        options: FilingOptions = FilingOptions(),
        rebuild: bool = False,
        years: KnownPartitions = None,
    ) -> DataFrame:
        """Like `refresh`, but read bodies only from the fetch time ranges that these filings depend on.

        Those ranges cover the responses in the filings' folders or outside any filing folder. A file in another
        filing's folder is read separately, once an index page is found to link to it. Returns the same result as
        a subsequent `resolve`, reusing the links found during the refresh.
        """
        fetch_times = responses.selectExpr(
            "fetched_at", f"coalesce({filing_folder('url')}, '') AS accession_url"
        )
        folders = filings.select("accession_url").union(
            filings.sparkSession.sql("SELECT ''")
        )
        range_predicate = documents.fetch_range_predicate(
            lookup(fetch_times, folders, ["accession_url"], "semi")
        )
        self.refresh(responses.filter(range_predicate), options, rebuild)

        folder_candidates = self._offers(filings, years)
        fallback_links = lookup(
            folder_candidates.links, folder_candidates.usual, ["accession_url"], "anti"
        )
        linked = lookup(
            responses, fallback_links.selectExpr("xml_url AS url"), ["url"], "semi"
        )
        # Only a link into another filing's folder can point outside the time ranges that were just read.
        if (
            not folder_candidates.links_to_other_filings
            or linked.filter(f"NOT ({range_predicate})").isEmpty()
        ):
            return self._chosen(filings, folder_candidates)
        self.refresh(staged(documents.filter_by_fetch_ranges(linked, linked)), options)
        return self.resolve(filings)

    def addresses(
        self, wanted: DataFrame, url: str, years: KnownPartitions = None
    ) -> DataFrame:
        return self._store.read(
            "addresses",
            partitions_of(wanted, filing_year(url)) if years is None else years,
        )

    def _own_addresses(self, filings: DataFrame, years: KnownPartitions) -> DataFrame:
        addresses = self.addresses(filings, "accession_url", years)
        if exceeds_broadcast_limit(filings.select("accession_url")):
            return addresses
        # Spark broadcasts stored filings that it knows to be small, which avoids shuffling the rest of the year.
        return staged(documents.filter_to_filing_folders(addresses, filings))

    def _documents(
        self, resolved: DataFrame, periods: KnownPartitions = None
    ) -> DataFrame:
        return self._store.read(
            "documents",
            partitions_of(resolved, self.fetched_in) if periods is None else periods,
        )

    def _replace_addresses(
        self, rows: DataFrame, years: Collection[str] | None = None
    ) -> None:
        """Overwrite "addresses", clustering documents within each file so that candidate scans skip other responses."""
        cluster_cols = ("is_usable", "is_ownership")
        self._store.replace(
            "addresses",
            rows,
            filing_year("url"),
            years,
            rebalance=False,
            cluster_by=cluster_cols,
        )

    def _merge(self, updates: ScannedCatalogue) -> None:
        """Upsert addresses and append new documents. Superseded documents are removed on partition compaction."""
        store = self._store
        year_expr = filing_year("url")
        join_keys = ["xml_url", "version"]
        years = partitions_of(updates.all_addresses, year_expr)
        unchanged = lookup(
            store.read("addresses", years), updates.all_addresses, ["url"], "anti"
        )
        self._replace_addresses(
            unchanged.unionByName(_latest_per_url(updates.all_addresses)), years
        )
        new_documents = lookup(
            updates.all_documents,
            self._documents(updates.all_documents),
            join_keys,
            "anti",
        )
        store.append("documents", new_documents, self.fetched_in, rebalance=False)
        current = store.read("addresses").selectExpr("url AS xml_url", "version")
        store.compact(
            "documents", lambda rows, period: lookup(rows, current, join_keys, "semi")
        )


def _latest_per_url(rows: DataFrame) -> DataFrame:
    """Deduplicate narrow metadata rows by url, keeping the most recently fetched."""
    latest = f"max_by(struct({', '.join(rows.drop('url').columns)}), struct(fetched_at, version))"
    return (
        documents.group_by_url(rows, "url")
        .agg(*aliased_exprs(latest=latest))
        .select("url", "latest.*")
    )
