"""Build the US trade table from index lines and landed responses."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from lockstep.functions.dates import iso_day
from lockstep.functions.numbers import decimal_number
from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.models.note_numbers import predict_missing_prices
from lockstep.operators.catalogue import Catalogue, ScannedCatalogue
from lockstep.operators.filing_documents import (
    filter_by_fetch_ranges,
    resolve_documents,
)
from lockstep.operators.filing_index import index_entries
from lockstep.operators.frames import union_batches
from lockstep.operators.ownership import (
    expand_owner_transactions,
    extract_ownership,
    malformed_documents,
    ownership_bodies,
)
from lockstep.operators.skew import lookup
from lockstep.operators.trade_filters import filter_owner_transactions, funnel_steps
from lockstep.options import FilingOptions
from lockstep.sources.workspace import checkpointed, staged


def project_us_trades(transactions: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns` and the twelve typed trade columns from owner-transactions joined to index entries."""
    return transactions.selectExpr(
        *passthrough_columns,
        "owner_name AS buyer",
        "issuer",
        "ticker",
        f"{iso_day('coalesce(transaction_date, period_of_report)')} AS trade_date",
        "date_filed AS filing_date",
        f"coalesce({decimal_number('stated_price')}, price_avg_from_note) AS price",
        "nullif(price_min_from_note, 0) AS price_min_from_note",
        "nullif(price_max_from_note, 0) AS price_max_from_note",
        f"{decimal_number('shares')} AS shares",
        "transaction_code",
        "accession_url",
        "xml_url",
    )


def listed_filings(
    index_lines: DataFrame, options: FilingOptions = FilingOptions()
) -> DataFrame:
    """Return the Form 4 index entries with only the columns needed to build trades."""
    return index_entries(index_lines, options).selectExpr(
        "index_date", "form_type", "date_filed", "accession_url"
    )


def parse_selected_documents(
    selected: DataFrame, responses: DataFrame, options: FilingOptions = FilingOptions()
) -> DataFrame:
    """Parse only the selected documents, once per accession_url that resolves to them."""
    document_urls = selected.selectExpr("accession_url", "xml_url")
    return extract_ownership(
        lookup(
            ownership_bodies(filter_by_fetch_ranges(responses, selected)),
            document_urls,
            ["xml_url"],
        ),
        options,
    )


@dataclass(frozen=True)
class ParsedFilings:
    """Index entries and their documents, parsed once and reused by all downstream outputs."""

    entries: DataFrame
    chosen: DataFrame
    documents: DataFrame
    options: FilingOptions
    learned: DataFrame | None

    @classmethod
    def of(
        cls,
        index_lines: DataFrame,
        responses: DataFrame,
        options: FilingOptions = FilingOptions(),
    ) -> Self:
        """Resolve and parse only the listed documents. Use when the index lines cover a small part of the archive."""
        entries = listed_filings(index_lines, options)
        # Staging provides size statistics, so a small document list is broadcast and response bodies are not shuffled.
        selected = staged(
            resolve_documents(entries, responses).selectExpr(
                "accession_url", "xml_url", "fetched_at"
            )
        )
        return cls.assembled(
            entries,
            selected,
            checkpointed(parse_selected_documents(selected, responses, options)),
            options,
        )

    @classmethod
    def of_all(
        cls,
        index_lines: DataFrame,
        responses: DataFrame,
        options: FilingOptions = FilingOptions(),
    ) -> Self:
        """Parse filings in one scan without shuffling response bodies. Use when the index lines cover most of the archive."""
        return cls.in_catalogue(
            index_lines, ScannedCatalogue(responses, options), options
        )

    @classmethod
    def in_catalogue(
        cls, index_lines: DataFrame, catalogue: Catalogue, options: FilingOptions
    ) -> Self:
        """Load parsed filings from a catalogue without reading the archive."""
        entries = staged(listed_filings(index_lines, options))
        selected = staged(catalogue.resolve(entries))
        return cls.assembled(entries, selected, catalogue.parsed(selected), options)

    @classmethod
    def assembled(
        cls,
        entries: DataFrame,
        selected: DataFrame,
        documents: DataFrame,
        options: FilingOptions,
    ) -> Self:
        """Build an instance from resolved and parsed documents, predicting missing prices if a note model is set."""
        predictions = (
            checkpointed(predict_missing_prices(documents, options.note_model))
            if options.note_model
            else None
        )
        return cls(entries, selected, documents, options, predictions)

    def owner_transactions(self) -> DataFrame:
        """Return the unfiltered owner-transactions of every parsed filing, once per accession_url."""
        transactions = expand_owner_transactions(self.documents, "accession_url")
        if self.learned is None:
            return transactions
        price_override = named_exprs(
            price_avg_from_note="if(confidence IS NULL, price_avg_from_note, model_price)"
        )
        return (
            transactions.join(self.learned, ["xml_url", "transaction_no"], "left")
            .withColumns(price_override)
            .select(transactions.columns)
        )

    def trades(self) -> DataFrame:
        """Return one row per index entry, transaction and owner after filtering. Duplicate entries yield duplicate rows."""
        filtered = filter_owner_transactions(self.owner_transactions(), self.options)
        return project_us_trades(
            lookup(self.entries, filtered, ["accession_url"]), "index_date"
        )

    def malformed(self) -> DataFrame:
        """Return the selected documents that are not well-formed XML."""
        return malformed_documents(self.documents)

    def funnel(self, index_lines: DataFrame) -> DataFrame:
        """Count listed and resolved filings, scanned rows and rows passing each filter, per index date and in total."""
        steps = funnel_steps(self.options)
        step_flags = self.owner_transactions().select(
            "accession_url", *aliased_exprs(**steps)
        )
        filing_counts = (
            union_batches(
                self.chosen.selectExpr("accession_url", "true AS resolved"), step_flags
            )
            .groupBy("accession_url")
            .agg(
                *aliased_exprs(
                    **{name: f"count_if({name})" for name in ["resolved", *steps]}
                )
            )
        )
        entry_counts = lookup(
            self.entries.selectExpr("*", "1 AS filings"),
            filing_counts,
            ["accession_url"],
            "left",
        )
        with_all_dates = union_batches(
            entry_counts, index_lines.selectExpr("index_date")
        )
        # Emit the total row even when the input is empty.
        total_row = index_lines.sparkSession.sql("SELECT 'total' AS index_day")
        return (
            union_batches(
                with_all_dates.selectExpr(
                    "*", "explode(array(string(index_date), 'total')) AS index_day"
                ),
                total_row,
            )
            .groupBy("index_day")
            .agg(
                *aliased_exprs(
                    **{
                        name: f"coalesce(sum({name}), 0)"
                        for name in ["filings", "resolved", *steps]
                    }
                )
            )
        )

    def daily_counts(self) -> DataFrame:
        """Return only the scanned and kept funnel counts, for index dates that have transactions."""
        transactions = self.owner_transactions().select(
            "accession_url", *aliased_exprs(is_kept=funnel_steps(self.options)["kept"])
        )
        joined = lookup(self.entries, transactions, ["accession_url"])
        return joined.groupBy("index_date").agg(
            *aliased_exprs(scanned="count(*)", kept="count_if(is_kept)")
        )
