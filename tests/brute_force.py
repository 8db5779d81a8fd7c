"""Brute-force reference implementations of queries that SQL cannot express, using standard library parsers."""

import copy
import csv
import gzip
import io
import math
import operator
import re
import statistics
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache, cached_property
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from lockstep.schemas import FI_TRADE_COLUMNS, FLAG_COLUMNS, US_TRADE_COLUMNS
from tests.support import SQL, read_records, run_sql

ALL_CODES = set("PCASDF")
MONEY_PATTERN = r"\s*\$?\s*([0-9]{1,3}(?:,[0-9]{3})*(?:\.[0-9]+)?)"
INDEX_ENTRY_PATTERN = r"(4(?:/\w+)?)\s{2,}(.+?)\s{2,}(\d{7,10})\s{2,}(\d{8})\s{2,}(edgar/data/\d+/\d{10}-\d\d-\d{6}\.txt)\s*"
COMPANY_WORDS = set(
    "inc corporation corp ltd plc ag nv gmbh holding holdings group co lp llc llp".split()
)
# Maps the register's English and Swedish headers to canonical column names.
CSV_ALIASES = {
    "publication date": "pub_date",
    "publiceringsdatum": "pub_date",
    "transaction date": "tx_date",
    "transaktionsdatum": "tx_date",
    "emittent": "issuer",
    "person discharging managerial responsibilities": "buyer",
    "person i ledande ställning": "buyer",
    "pdmr": "buyer",
    "closely associated": "associated",
    "närstående": "associated",
    "nature of transaction": "nature",
    "karaktär": "nature",
    "transaktionstyp": "nature",
    "instrument name": "instrument",
    "instrumentnamn": "instrument",
    "instrument type": "instrument_type",
    "instrumenttyp": "instrument_type",
    "volym": "volume",
    "volymsenhet": "unit",
    "pris": "price",
    "valuta": "currency",
}


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def select_columns(row, *names):
    return {name: row[name] for name in names}


def parse_day(text, *formats):
    for date_format in formats:
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def parse_us_date(text):
    match = re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(text).strip())
    return match and parse_day(match[0], "%Y-%m-%d")


def parse_fi_date(text):
    return parse_day(
        re.split(r"[\sT]", str(text).strip())[0], "%d/%m/%Y", "%Y-%m-%d", "%d-%m-%Y"
    )


def parse_us_number(text):
    match = re.fullmatch(
        r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", str(text).strip()
    )
    return float(match[0]) if match and math.isfinite(float(match[0])) else None


def parse_fi_number(text):
    match = re.search(r"-?[0-9]+([.,][0-9]+)?", re.sub("[ \xa0]", "", text or ""))
    return match and float(match[0].replace(",", "."))


def fi_party(row):
    names = [row["buyer"] or "", *([row["associated"]] if row["associated"] else [])]
    return " / ".join(name.strip().upper() for name in names)


def status_rank(row):
    return {"revised": 2, "notification": 1}.get(
        (row["status"] or "").strip().lower(), 0
    )


def normalize_header(header):
    name = re.sub("[\N{EN DASH}\N{EM DASH}]", "-", " ".join(header.split()).lower())
    return CSV_ALIASES.get(name, name)


def note_price(text):
    rules = {
        "range": rf"from{MONEY_PATTERN}\s*to{MONEY_PATTERN}",
        "weighted": rf"weighted average (?:purchase )?price\s*of{MONEY_PATTERN}",
        "first_number": MONEY_PATTERN,
    }
    for rule, pattern in rules.items():
        if match := re.search(pattern, text.replace("\xa0", " "), re.IGNORECASE):
            numbers = [float(number.replace(",", "")) for number in match.groups()]
            low, high = numbers if rule == "range" else (None, None)
            return {
                "price_rule": rule,
                "price_avg": sum(numbers) / len(numbers),
                "price_min": low,
                "price_max": high,
            }
    return dict.fromkeys(["price_rule", "price_avg", "price_min", "price_max"])


def is_corporate(name):
    has_company_word = COMPANY_WORDS & set(re.findall(r"\w+", name.lower()))
    has_dotted_form = re.search(r"\b(s\.a|l\.p|l\.l\.c)\.\w", name.lower())
    return bool(
        has_company_word or has_dotted_form or (name.isupper() and name.split()[2:])
    )


def is_individual(name):
    words = name.split()
    if words[1:] and re.fullmatch(r"[A-Z]\.", words[1]):
        del words[1]
    return (
        len(words) in (2, 3)
        and all(re.fullmatch("[A-Z][a-z]+", word) for word in words)
        and not is_corporate(name)
    )


def compute_flags(parties, prices, scale_fn, basis):
    prices = [price for price in prices if price is not None]
    flags = (False, 0, None, None)
    if min(len(set(parties)), len(prices)) >= 2:
        span = max(prices) - min(prices)
        scale = scale_fn(statistics.median(prices))
        if span <= max(0.02, 0.003 * scale):
            flags = (True, len(set(parties)), span, span / (scale or 1))
    return dict(zip(FLAG_COLUMNS, (*flags, basis), strict=True))


def flag_us(rows, all_buys=False):
    flagged = []
    for key, group in group_rows(
        rows, lambda row: (row["issuer"], parse_us_date(row["filing_date"]))
    ).items():
        buys = [
            row
            for row in group
            if all_buys or (row["transaction_code"] or "").strip().upper() in set("PAC")
        ]
        parties = [
            "NAN" if row["buyer"] is None else row["buyer"].strip().upper()
            for row in buys
            if None not in key
        ]
        flags = compute_flags(
            parties,
            [parse_us_number(row["price"]) for row in buys],
            abs,
            "issuer-filing-date",
        )
        flagged += [row | flags for row in group]
    return flagged


def fi_trade(row):
    text_fields = (
        row[name] for name in ("issuer", "currency", "isin", "tx_date", "instrument")
    )
    return (
        parse_fi_date(row["pub_date"]),
        *text_fields,
        fi_party(row),
        parse_fi_number(row["price"]),
        parse_fi_number(row["volume"]),
    )


def with_parsed_numbers(row):
    return row | {
        "price": parse_fi_number(row["price"]),
        "volume": parse_fi_number(row["volume"]),
    }


def flag_fi(rows):
    buys = [
        row
        for row in rows
        if re.search("acquisition|purchase|förvärv|köp", (row["nature"] or "").lower())
    ]
    current_buys = [row for row in buys if (row["status"] or "").lower() != "history"]
    deduplicated = [
        max(duplicates, key=status_rank)
        for duplicates in group_rows(current_buys, fi_trade).values()
    ]
    flagged = []
    for key, group in group_rows(deduplicated, lambda row: fi_trade(row)[:4]).items():
        parties = [fi_party(row) for row in group if None not in key]
        flags = compute_flags(
            parties,
            [parse_fi_number(row["price"]) for row in group],
            lambda median: max(median, 1e-9),
            "issuer-date",
        )
        flagged += [with_parsed_numbers(row) | flags for row in group]
    return flagged


def with_sides(row, buy_flags, sell_flags):
    columns = {}
    for side, flags in (("sell", sell_flags), ("buy", buy_flags)):
        is_coordinated = flags and flags["coordinated"]
        values = (
            [flags[name] for name in FLAG_COLUMNS]
            if is_coordinated
            else [False, 0, None, None, ""]
        )
        column_template = "coordinated_{0} coordinated_{0}_parties coord_{0}_span_abs coord_{0}_span_pct coord_{0}_basis"
        columns |= dict(
            zip(
                [*column_template.format(side).split(), *FLAG_COLUMNS],
                values * 2,
                strict=True,
            )
        )
    return row | columns


def find_elements(node, path):
    elements = [node]
    for tag in path.split("/"):
        elements = [
            child
            for parent in elements
            for child in parent.childNodes
            if child.nodeName == tag
        ]
    return elements


def whole_text(node):
    return (
        node.data
        if isinstance(node, minidom.Text)
        else "".join(map(whole_text, node.childNodes))
    )


def field(node, path):
    return next(
        (whole_text(element).strip() or None for element in find_elements(node, path)),
        None,
    )


def parse_document(body):
    try:
        root = minidom.parseString(body).documentElement
    except ExpatError:
        return None
    owners = [
        {
            "name": field(owner, "reportingOwnerId/rptOwnerName"),
            "is_ten_percent_owner": str(
                field(owner, "reportingOwnerRelationship/isTenPercentOwner")
            ).lower()
            == "true",
        }
        for owner in find_elements(root, "reportingOwner")
    ]
    transactions = [
        {
            "code": field(node, "transactionCoding/transactionCode"),
            "date": field(node, "transactionDate/value"),
            "shares": field(node, "transactionAmounts/transactionShares/value"),
            "price": field(node, "transactionAmounts/transactionPricePerShare/value"),
            "footnote_ids": [
                note_ref.getAttribute("id")
                for note_ref in node.getElementsByTagName("footnoteId")
                if note_ref.attributes
            ],
        }
        for node in find_elements(root, "nonDerivativeTable/nonDerivativeTransaction")
    ]
    notes = {
        note.getAttribute("id"): whole_text(note).strip()
        for note in find_elements(root, "footnotes/footnote")
    }
    notes.pop("", None)
    owner_ciks = {
        field(owner, "reportingOwnerId/rptOwnerCik")
        for owner in find_elements(root, "reportingOwner")
    }
    return {
        "issuer": field(root, "issuer/issuerName"),
        "ticker": field(root, "issuer/issuerTradingSymbol"),
        "period_of_report": field(root, "periodOfReport"),
        "remarks": field(root, "remarks"),
        "filers": (field(root, "issuer/issuerCik"), owner_ciks - {None} or None),
        "owners": owners,
        "transactions": transactions,
        "notes": notes,
    }


def price_from_notes(document, transaction):
    texts = [
        ("footnote", document["notes"].get(note_id, ""))
        for note_id in transaction["footnote_ids"]
    ]
    candidates = [
        note_price(text) | {"origin": origin}
        for origin, text in [*texts, ("remarks", document["remarks"] or "")]
    ]
    return next((price for price in candidates if price["price_rule"]), candidates[-1])


def to_typed_trade(row):
    return {
        **select_columns(
            row, "issuer", "ticker", "transaction_code", "accession_url", "xml_url"
        ),
        **{
            "buyer": row["owner_name"],
            "filing_date": row["date_filed"],
            "shares": parse_us_number(row["shares"]),
        },
        "trade_date": parse_us_date(row["transaction_date"] or row["period_of_report"]),
        "price": parse_us_number(row["stated_price"] or row["price_avg_from_note"]),
        **{
            name: row[name] or None
            for name in ("price_min_from_note", "price_max_from_note")
        },
    }


def amendment_score(amendment, candidate):
    periods = {amendment["period_of_report"], candidate["period_of_report"]} - {None}
    is_related = (
        None not in amendment["filers"]
        and amendment["filers"] == candidate["filers"]
        and len(periods) < 2
    )
    if not is_related or candidate["listed_on"] > amendment["listed_on"]:
        return 0
    match_counts = [
        [
            sum(map(operator.eq, line, candidate_line))
            for candidate_line in candidate["lines"]
        ]
        for line in amendment["lines"]
    ]
    return sum(max(counts) for counts in match_counts if max(counts, default=0) > 1)


class TableCollector(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.in_cell = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.tables[-1][-1].append("")
        self.in_cell = tag in ("td", "th") or (self.in_cell and tag != "tr")

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "th", "tr", "table")

    def handle_data(self, data):
        if self.in_cell:
            self.tables[-1][-1][-1] += data


def parse_result_rows(html):
    collector = TableCollector()
    collector.feed(html or "")
    collector.close()
    for table in filter(None, collector.tables):
        header, *body = [[" ".join(cell.split()) for cell in row] for row in table]
        if any(cell.lower().startswith("publication date") for cell in header):
            names = [
                normalize_header(cell.lower().replace("intrument", "instrument"))
                for cell in header
            ]
            rows = [
                align_to_columns(names, cells, FI_TRADE_COLUMNS)
                for cells in body
                if cells
            ]
            for row in rows:
                for name in ("price", "volume"):
                    if row[name] and not row[name].strip("0123456789,.-"):
                        row[name] = row[name].replace(",", "")
            return rows
    return []


def align_to_columns(names, cells, columns):
    first_value_by_name = dict(reversed(list(zip(names, cells, strict=False))))
    return {name: first_value_by_name.get(name) or None for name in columns}


class FilingQueries:
    """Reference queries over index lines and responses."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.lines = read_records(data_dir, "index_lines")
        self.entries = run_sql(data_dir, SQL["index_filings"])
        self.responses = {
            row["url"]: row for row in read_records(data_dir, "responses")
        }
        self.usable = {
            url: row["body"]
            for url, row in self.responses.items()
            if row["status"] == 200
            and "xml" in (row["content_type"] or "").lower()
            and row["body"]
        }
        self.parsed = {
            url: parse_document(body)
            for url, body in self.usable.items()
            if "<ownershipDocument" in body
        }
        self.documents = {
            url: document for url, document in self.parsed.items() if document
        }
        self.chosen = {
            row["accession_url"]: row["xml_url"] for row in self.filing_documents()
        }

    def index_files_read(self):
        for file in read_records(self.data_dir, "index_files"):
            content = file["content"] or b""
            try:
                text = (
                    gzip.decompress(content)
                    if content.startswith(b"\x1f\x8b")
                    else content
                ).decode("latin-1")
            except (OSError, EOFError, zlib.error):
                continue
            index_date = parse_day(
                file["file_name"].removesuffix(".gz"), "form.%Y%m%d.idx"
            )
            for line_no, line in enumerate(text.split("\n"), 1):
                if match := re.fullmatch(INDEX_ENTRY_PATTERN, line):
                    fields = {
                        "form_type": match[1],
                        "company_name": match[2].strip(),
                        "cik": match[3],
                    }
                    fields |= {
                        "date_filed": parse_day(match[4], "%Y%m%d"),
                        "txt_path": match[5],
                    }
                    yield {
                        "file_id": file["file_id"],
                        "line_no": line_no,
                        "index_date": index_date,
                        **fields,
                    }

    def index_page_links(self):
        for url, page in self.responses.items():
            if page["status"] == 200 and url.endswith("-index.htm"):
                for link_no, href in enumerate(
                    re.findall(r'(?i)href="([^"]+\.xml)"', page["body"] or ""), 1
                ):
                    link = {
                        "index_url": url,
                        "link_no": link_no,
                        "href": href,
                        "xml_url": urljoin(url, href),
                    }
                    yield link | {"landed": link["xml_url"] in self.responses}

    def filing_documents(self):
        links_by_index_url = group_rows(
            self.index_page_links(), lambda link: link["index_url"]
        )
        listing_counts = Counter(
            (row["accession_url"], row["index_url"]) for row in self.entries
        )
        for (accession_url, index_url), listing_count in listing_counts.items():
            candidates = [
                (f"{accession_url}/{name}.xml", name)
                for name in ("form4", "primary_doc")
            ]
            candidates += [
                (link["xml_url"], "index_page")
                for link in links_by_index_url[index_url]
                if link["xml_url"] in self.parsed
            ]
            for url, found_by in [
                candidate for candidate in candidates if candidate[0] in self.usable
            ][:1]:
                yield {
                    "accession_url": accession_url,
                    "xml_url": url,
                    "found_by": found_by,
                    "listings": listing_count,
                }

    def stream_filing_documents(self):
        for row in self.filing_documents():
            yield select_columns(
                row, "accession_url", "xml_url", "found_by"
            ) | select_columns(self.responses[row["xml_url"]], "fetched_at")

    def ownership_documents(self):
        columns = (
            "issuer",
            "ticker",
            "period_of_report",
            "remarks",
            "owners",
            "transactions",
        )
        for url, document in self.parsed.items():
            yield {
                "xml_url": url,
                "well_formed": bool(document),
                **select_columns(document or dict.fromkeys(columns), *columns),
            }

    def footnote_prices(self):
        for url, document in self.documents.items():
            for note_id, text in document["notes"].items():
                yield {
                    "xml_url": url,
                    "footnote_id": note_id,
                    "note_text": text,
                    **note_price(text),
                }

    def owner_transactions(self):
        for url, document in self.documents.items():
            for transaction_no, transaction in enumerate(document["transactions"], 1):
                note_price = (
                    {}
                    if transaction["price"]
                    else price_from_notes(document, transaction)
                )
                for owner_no, owner in enumerate(document["owners"], 1):
                    yield {
                        **{
                            "xml_url": url,
                            "transaction_no": transaction_no,
                            "owner_no": owner_no,
                        },
                        **select_columns(
                            document, "issuer", "ticker", "period_of_report"
                        ),
                        **{
                            "owner_name": owner["name"],
                            "is_ten_percent_owner": owner["is_ten_percent_owner"],
                        },
                        **{
                            "transaction_code": transaction["code"],
                            "transaction_date": transaction["date"],
                        },
                        **{
                            "shares": transaction["shares"],
                            "stated_price": transaction["price"],
                        },
                        **{
                            f"{name}_from_note": note_price.get(name)
                            for name in ("price_avg", "price_min", "price_max")
                        },
                    }

    def owner_name_classes(self):
        name_counts = Counter(
            owner["name"]
            for document in self.documents.values()
            for owner in document["owners"]
        )
        for name in filter(None, name_counts):
            classification = {
                "is_corporate": is_corporate(name),
                "is_individual": is_individual(name),
            }
            yield {"owner_name": name, "mentions": name_counts[name], **classification}

    def note_price_audit(self):
        errors = defaultdict(list)
        for document in self.documents.values():
            for transaction in document["transactions"]:
                stated_price, note_price = parse_us_number(
                    transaction["price"]
                ) or 0, price_from_notes(document, transaction)
                if stated_price > 0 and note_price["price_rule"]:
                    errors[note_price["origin"], note_price["price_rule"]].append(
                        (abs(note_price["price_avg"] - stated_price), stated_price)
                    )
        for (origin, rule), samples in errors.items():
            yield {
                **{"origin": origin, "price_rule": rule, "transactions": len(samples)},
                "within_tolerance": sum(
                    error <= 0.02 or error <= 0.003 * stated_price
                    for error, stated_price in samples
                ),
                "median_relative_error": statistics.median(
                    error / stated_price for error, stated_price in samples
                ),
            }

    def filings_to_refetch(self):
        for accession_url, entries in group_rows(
            self.entries, lambda entry: entry["accession_url"]
        ).items():
            url = self.chosen.get(accession_url)
            if url not in self.documents:
                statuses = [
                    row["status"]
                    for row in self.responses.values()
                    if row["url"].startswith(accession_url + "/")
                ]
                reasons = {
                    "not_fetched": not statuses,
                    "unresolved": not url,
                    "other_document": url not in self.parsed,
                }
                yield {
                    "accession_url": accession_url,
                    "reason": next(
                        (reason for reason, applies in reasons.items() if applies),
                        "malformed",
                    ),
                    "response_count": len(statuses),
                    "transient_error": bool(
                        set(statuses) & {None, 429, 500, 502, 503, 504}
                    ),
                    "first_listed": min(entry["index_date"] for entry in entries),
                }

    @cached_property
    def _scanned(self):
        transactions_by_url = group_rows(
            self.owner_transactions(), lambda row: row["xml_url"]
        )
        return [
            entry | row
            for entry in self.entries
            for row in transactions_by_url[self.chosen.get(entry["accession_url"])]
        ]

    def _stages(self, codes, strict):
        predicates = {
            "after_ticker": lambda row: not strict
            or re.fullmatch(r"[^.]{1,6}", row["ticker"] or ""),
            "after_ten_percent": lambda row: not strict or row["is_ten_percent_owner"],
            "after_individuals": lambda row: not is_individual(row["owner_name"] or ""),
            "kept": lambda row: row["transaction_code"] in codes,
        }
        stages = {"scanned": (rows := self._scanned)}
        for name, predicate in predicates.items():
            stages[name] = rows = list(filter(predicate, rows))
        return stages

    def stream_us_ingest(self, codes=("P", "C"), strict=True):
        return [
            select_columns(row, "index_date") | to_typed_trade(row)
            for row in self._stages(codes, strict)["kept"]
        ]

    def us_amendment_links(self):
        def extract_match_fields(document, trade):
            price = (
                parse_us_number(trade["price"])
                if trade["price"]
                else price_from_notes(document, trade)["price_avg"]
            )
            trade_date = parse_us_date(trade["date"] or document["period_of_report"])
            return trade_date, trade["code"], parse_us_number(trade["shares"]), price

        filings = defaultdict(list)
        for accession, entries in group_rows(
            self.entries, lambda entry: entry["accession_url"][-20:]
        ).items():
            if (
                urls := {self.chosen.get(entry["accession_url"]) for entry in entries}
                & self.documents.keys()
            ):
                document = self.documents[min(urls)]
                metadata = {"accession": accession, "xml_url": min(urls)}
                metadata["listed_on"] = min(entry["index_date"] for entry in entries)
                metadata["lines"] = [
                    extract_match_fields(document, trade)
                    for trade in document["transactions"]
                ]
                filings[any(entry["form_type"] != "4" for entry in entries)].append(
                    document | metadata
                )
        for amendment in filings[True]:
            scored = [
                (amendment_score(amendment, row), row["listed_on"], row["accession"])
                for row in filings[False]
            ]
            score, _, original_accession = max(
                (match for match in scored if match[0]), default=(None, None, None)
            )
            best_match = {"original_accession": original_accession, "score": score}
            yield select_columns(
                amendment, "accession", "listed_on", "xml_url"
            ) | best_match

    def us_ingest_backfill(self):
        return self.stream_us_ingest(ALL_CODES, strict=False)

    def us_ingest_latest_days(self, codes=("P", "C"), strict=True):
        cutoff_date = max(line["index_date"] for line in self.lines) - timedelta(
            days=14
        )
        days = sorted(
            {
                line["index_date"]
                for line in self.lines
                if line["line"] and line["index_date"] > cutoff_date
            }
        )
        rows = self.stream_us_ingest(codes, strict)
        return [
            select_columns(row, *US_TRADE_COLUMNS)
            for row in rows
            if row["index_date"] in days[-3:]
        ]

    def _passing_groups(self, days, as_of_date):
        snapshot = copy.copy(self)
        vars(snapshot).pop("_scanned", None)
        fetched_urls = {
            url
            for url, row in self.responses.items()
            if row["fetched_at"].date() <= as_of_date
        }
        for name in ("responses", "usable", "parsed", "documents"):
            setattr(
                snapshot,
                name,
                {
                    url: value
                    for url, value in getattr(self, name).items()
                    if url in fetched_urls
                },
            )
        snapshot.chosen = {
            row["accession_url"]: row["xml_url"] for row in snapshot.filing_documents()
        }
        flagged = flag_us(
            [
                row
                for row in snapshot.stream_us_ingest(ALL_CODES)
                if row["index_date"] in days
            ]
        )
        return {
            (row["issuer"], row["filing_date"]): row["coordinated_buyers"]
            for row in flagged
            if row["coordinated"]
        }

    def us_daily_run_replay(self):
        days = sorted({row["index_date"] for row in self.lines if row["line"]})
        days_by_run = {
            run_date: [day for day in days if 0 <= (run_date - day).days < 14][-3:]
            for run_date in days
        }
        groups_by_run = {
            run_date: self._passing_groups(days_by_run[run_date], run_date)
            for run_date in days
        }
        hindsight_groups = self._passing_groups(days, datetime.max.date())
        for group_key in set(hindsight_groups).union(*groups_by_run.values()):
            passing_runs = [
                run_date for run_date in days if group_key in groups_by_run[run_date]
            ]
            yield dict(zip(("issuer", "filing_date"), group_key)) | {
                "passing_runs": len(passing_runs),
                "first_run": min(passing_runs, default=None),
                "last_run": max(passing_runs, default=None),
                "first_parties": (
                    groups_by_run[passing_runs[0]][group_key] if passing_runs else None
                ),
                "hindsight_parties": hindsight_groups.get(group_key, 0),
                "verdict": (
                    "missed"
                    if not passing_runs
                    else "caught" if group_key in hindsight_groups else "false_alarm"
                ),
            }

    def us_filings_to_flags(self):
        return flag_us(self.us_ingest_latest_days(ALL_CODES))

    def us_filings_to_directional_flags(self):
        rows = self.us_ingest_latest_days(ALL_CODES, strict=False)
        rows_by_side = group_rows(rows, lambda row: row["transaction_code"] in "PAC")
        yield from (with_sides(row, row, None) for row in flag_us(rows_by_side[True]))
        yield from (
            with_sides(row, None, row)
            for row in flag_us(rows_by_side[False], all_buys=True)
        )

    def us_ingest_funnel(self):
        resolved = [
            entry for entry in self.entries if entry["accession_url"] in self.chosen
        ]
        stages = {
            "filings": self.entries,
            "resolved": resolved,
            **self._stages(("P", "C"), strict=True),
        }
        yield {"index_day": "total"} | {
            name: len(rows) for name, rows in stages.items()
        }
        for day in {line["index_date"] for line in self.lines}:
            counts = {
                name: sum(row["index_date"] == day for row in rows)
                for name, rows in stages.items()
            }
            yield {"index_day": day.isoformat(), **counts}

    def ingest_both_markets(self):
        fi_rows = Register(self.data_dir).fi_ingest_latest_days()
        for market, rows, date_column in (
            ("us", self.us_ingest_latest_days(), "filing_date"),
            ("fi", fi_rows, "pub_date"),
        ):
            days = {row[date_column] for row in rows} - {None}
            counts = {
                "rows_written": len(rows),
                "issuers": len({row["issuer"] for row in rows} - {None}),
            }
            yield {
                "market": market,
                **counts,
                "first_day": min(days),
                "last_day": max(days),
            }


class Register:
    """Reference queries over crawled register pages."""

    def __init__(self, data_dir):
        self.pages = {
            (page["crawl_id"], page["page"]): page
            for page in read_records(data_dir, "register_pages")
        }
        self.rows = {
            key: [
                select_columns(page, "crawl_id", "page") | {"row_no": row_no, **row}
                for row_no, row in enumerate(parse_result_rows(page["html"]), 1)
            ]
            for key, page in sorted(self.pages.items())
        }

    def register_page_rows(self):
        return [row for rows in self.rows.values() for row in rows]

    def register_page_spans(self):
        for (crawl_id, page), rows in self.rows.items():
            days = [day for row in rows if (day := parse_fi_date(row["pub_date"]))]
            yield {
                **{
                    "crawl_id": crawl_id,
                    "page": page,
                    "row_count": len(rows),
                    "undated_rows": len(rows) - len(days),
                },
                **{
                    "min_date": min(days, default=None),
                    "max_date": max(days, default=None),
                },
                "reachable": 1 <= page <= 40
                and all(
                    self.rows.get((crawl_id, page_no)) for page_no in range(1, page + 1)
                ),
            }

    def fi_ingest_latest_days(self, days=3, start=1):
        latest_rows = []
        for crawl_id in {crawl_id for crawl_id, _ in self.rows}:
            pages = [
                self.rows.get((crawl_id, page), []) for page in range(start, start + 40)
            ] + [[]]
            rows = [
                row | {"pub_date": parse_fi_date(row["pub_date"])}
                for page in pages[: pages.index([])]
                for row in page
            ]
            latest_days = sorted({row["pub_date"] for row in rows} - {None})[-days:]
            latest_rows += [row for row in rows if row["pub_date"] in latest_days]
        return latest_rows

    def fi_ingest_issuer_search(self):
        return [
            row
            for row in self.fi_ingest_latest_days(days=5)
            if re.search("(?i)skog|stål", row["issuer"] or "")
        ]

    def fi_ingest_resume(self):
        return self.fi_ingest_latest_days(start=3)

    def fi_pages_to_flags(self):
        rows_by_crawl = group_rows(
            self.fi_ingest_latest_days(), lambda row: row["crawl_id"]
        )
        return [row for rows in rows_by_crawl.values() for row in flag_fi(rows)]

    def fi_issuer_search_to_sell_flags(self):
        for rows in group_rows(
            self.fi_ingest_issuer_search(),
            lambda row: (row["crawl_id"], fi_trade(row)[:4]),
        ).values():
            sells = [
                row
                for row in rows
                if re.search(
                    "sale|disposal|försälj|avyttr", (row["nature"] or "").lower()
                )
            ]
            flagged_sells = flag_fi([row | {"nature": "purchase"} for row in sells])
            yield from (
                with_sides(
                    row, None, row in sells and flagged_sells and flagged_sells[0]
                )
                for row in rows
            )

    def stream_fi_ingest(self):
        for row, *_ in group_rows(
            self.register_page_rows(), lambda row: tuple(map(row.get, FI_TRADE_COLUMNS))
        ).values():
            yield select_columns(row, *FI_TRADE_COLUMNS) | {
                "pub_day": parse_fi_date(row["pub_date"])
            }

    def fi_register_upsert(self):
        def get_fetched_at(row):
            return self.pages[row["crawl_id"], row["page"]]["fetched_at"]

        for rows in group_rows(
            self.register_page_rows(), lambda row: (*fi_trade(row), row["nature"])
        ).values():
            latest = with_parsed_numbers(
                max(rows, key=lambda row: (get_fetched_at(row), status_rank(row)))
            )
            yield {
                **select_columns(
                    latest,
                    "crawl_id",
                    "page",
                    "row_no",
                    "issuer",
                    "tx_date",
                    "nature",
                    "price",
                    "volume",
                ),
                **select_columns(latest, "currency", "isin", "instrument", "status"),
                **{
                    "pub_day": parse_fi_date(latest["pub_date"]),
                    "party": fi_party(latest),
                },
                **{
                    "first_seen_at": min(map(get_fetched_at, rows)),
                    "last_seen_at": max(map(get_fetched_at, rows)),
                },
                "crawls": len({row["crawl_id"] for row in rows}),
            }


class CsvFileQueries:
    """Reference queries over user-supplied CSV files."""

    def __init__(self, data_dir):
        self.files = [
            self._checked(file)
            for file in read_records(data_dir, "trade_files")
            if file["market"] in ("us", "fi")
        ]

    @staticmethod
    def _checked(file):
        reader = csv.reader(
            io.StringIO(
                (file["content"] or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
            )
        )
        header, *records = [record for record in reader if record] or [[]]
        is_us = file["market"] == "us"
        names = header if is_us else [normalize_header(cell) for cell in header]
        required_columns = (
            "buyer filing_date issuer price trade_date"
            if is_us
            else "issuer nature pub_date"
        ).split()
        report = {
            **{"column_count": len(header), "record_count": len(records)},
            "short_records": sum(len(record) < len(header) for record in records),
            "long_records": sum(len(record) > len(header) for record in records),
            "missing_columns": [name for name in required_columns if name not in names],
        }
        verdict = (
            "rejected" if report["missing_columns"] or report["long_records"] else "ok"
        )
        report["verdict"] = verdict if records else "header_only" if header else "empty"
        return file | {
            "header": header,
            "names": names,
            "records": records,
            "report": report,
        }

    def _usable(self, market):
        return [
            file
            for file in self.files
            if file["market"] == market and file["report"]["verdict"] == "ok"
        ]

    @staticmethod
    def _records(file, columns):
        return [
            {
                "file_id": file["file_id"],
                "record_no": record_no,
                **align_to_columns(file["names"], record, columns),
            }
            for record_no, record in enumerate(file["records"], 1)
        ]

    def _combined(self, market, columns):
        for file in self._usable(market):
            names = file["names"]
            extra_indices = [
                index
                for index, name in enumerate(names)
                if name not in columns or name in names[:index]
            ]
            for row, record in zip(
                self._records(file, columns), file["records"], strict=True
            ):
                cells = dict(enumerate(record))
                yield row | {
                    "other_columns": [
                        {"name": names[index], "value": cells.get(index) or None}
                        for index in extra_indices
                    ]
                }

    def csv_schema_check(self):
        return [
            select_columns(file, "file_id", "market") | file["report"]
            for file in self.files
        ]

    def fi_header_map(self):
        for file in self.files:
            for index, name in enumerate(
                file["names"] if file["market"] == "fi" else []
            ):
                header_cell = {
                    "file_id": file["file_id"],
                    "column_no": index + 1,
                    "header": file["header"][index],
                }
                yield header_cell | {
                    "canonical": name,
                    "shadowed": name in file["names"][:index],
                }

    def us_csv_read(self):
        return self._combined("us", US_TRADE_COLUMNS)

    def fi_csv_read(self):
        return self._combined("fi", FI_TRADE_COLUMNS)

    def us_flag_files_in_place(self):
        for file in self._usable("us"):
            yield from flag_us(
                self._records(file, US_TRADE_COLUMNS),
                "transaction_code" not in file["names"],
            )

    def fi_flag_files(self):
        for file in self._usable("fi"):
            missing_columns = {"currency", "isin"} - set(file["names"])
            rows = [
                row | dict.fromkeys(missing_columns, "any")
                for row in self._records(file, FI_TRADE_COLUMNS)
            ]
            yield from (row | dict.fromkeys(missing_columns) for row in flag_fi(rows))


class WatchQueries:
    """Reference queries for saved searches, written in Python because SQL cannot skip invalid regex patterns."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def fi_watch_alerts(self):
        passing_groups = [
            group
            for group in run_sql(self.data_dir, SQL["fi_group_stats"])
            if "pass" in group["verdict"]
        ]
        for watch in read_records(self.data_dir, "issuer_watches"):
            try:
                pattern = re.compile(watch["issuer_pattern"] or "", re.IGNORECASE)
            except re.error:
                continue
            for issuer, groups in group_rows(
                passing_groups, lambda group: group["issuer"]
            ).items():
                if pattern.search(issuer):
                    side_counts = Counter(group["side"] for group in groups)
                    counts = {
                        "buy_groups": side_counts["buy"],
                        "sell_groups": side_counts["sell"],
                    }
                    last_day = max(group["pub_day"] for group in groups)
                    yield select_columns(watch, "watch_id", "desk") | {
                        "issuer": issuer,
                        "last_day": last_day,
                        **counts,
                    }


REFERENCE_CLASS_BY_QUERY = {
    name: family
    for family in (FilingQueries, Register, CsvFileQueries, WatchQueries)
    for name in vars(family)
    if name[0] != "_"
}


@cache
def _load_reference(family, data_dir):
    return family(data_dir)


def compute_expected_rows(query_name, data_dir):
    """Return a query's expected rows from its reference SQL, falling back to the Python implementation."""
    if query_name in SQL:
        return run_sql(data_dir, SQL[query_name])
    return list(
        getattr(
            _load_reference(REFERENCE_CLASS_BY_QUERY[query_name], data_dir), query_name
        )()
    )
