"""Test data builders for the landing tables. All names, filings and pages are synthetic."""

import csv
import io
import zlib
from datetime import date

from lockstep.options import ARCHIVE_URL
from tests.support import LANDED_AT

DAY = date(2025, 8, 12)
PAGE_HEADERS = (
    "Publication date",
    "Issuer",
    "Person discharging managerial responsibilities",
)


def us_trade(buyer="a", code="P", price="10", **overrides):
    return {
        "buyer": buyer,
        "issuer": "Alder Mining Inc",
        "transaction_code": code,
        "price": price,
        "shares": "100",
        "trade_date": "2025-08-11",
        "filing_date": "2025-08-12",
        "accession_url": filing_folder_url(1),
        "loaded_at": LANDED_AT,
        **overrides,
    }


def fi_trade(
    buyer="Eva Lind", nature="Acquisition", price="50,00", status=None, **overrides
):
    return {
        "buyer": buyer,
        "issuer": "Björk Skog AB",
        "nature": nature,
        "price": price,
        "status": status,
        "volume": "1 000",
        "pub_date": "12/08/2025",
        "tx_date": "11/08/2025",
        "currency": "SEK",
        "isin": "ZZ01",
        "loaded_at": LANDED_AT,
        **overrides,
    }


def filing_folder_url(number, cik=1000001):
    return f"{ARCHIVE_URL}edgar/data/{cik}/0000000001-25-{number:06}"


def index_line(number, day=DAY, form="4", cik=1000001):
    path = filing_folder_url(number, cik).removeprefix(ARCHIVE_URL)
    return {
        "index_date": day,
        "line": f"{form:12}ALDER  MINING INC    {cik}     {day:%Y%m%d}    {path}.txt  ",
    }


def response(url, body, status=200, content_type="text/xml"):
    return {
        "url": url,
        "status": status,
        "content_type": content_type,
        "body": body,
        "fetched_at": LANDED_AT,
    }


def index_page(number, *hrefs):
    links = "".join(f'<a href="{href}">file</a>' for href in hrefs)
    return response(
        f"{filing_folder_url(number)}/0000000001-25-{number:06}-index.htm",
        links,
        content_type="text/html",
    )


def owner(name="North Fund LP", is_ten_percent_owner="true"):
    return f"""<reportingOwner>
        <reportingOwnerId>
            <rptOwnerCik>{zlib.crc32(name.encode()) if name.strip() else ""}</rptOwnerCik>
            <rptOwnerName>{name}</rptOwnerName>
        </reportingOwnerId>
        <reportingOwnerRelationship><isTenPercentOwner>{is_ten_percent_owner}</isTenPercentOwner></reportingOwnerRelationship>
    </reportingOwner>"""


def transaction(code="P", price="10.00", shares="500", day="2025-08-11", cites=()):
    footnote_refs = "".join(f'<footnoteId id="{note_id}"/>' for note_id in cites)
    return f"""<nonDerivativeTransaction>
        <transactionDate><value>{day}</value></transactionDate>
        <transactionCoding><transactionCode>{code}</transactionCode></transactionCoding>
        <transactionAmounts>
            <transactionShares><value>{shares}</value></transactionShares>
            <transactionPricePerShare><value>{price}</value>{footnote_refs}</transactionPricePerShare>
        </transactionAmounts>
    </nonDerivativeTransaction>"""


def document(
    owners=owner(),
    transactions=transaction(),
    ticker="ALDR",
    notes=(),
    remarks="",
    period="2025-08-08",
):
    footnotes = "".join(
        f'<footnote id="{note_id}">{text}</footnote>' for note_id, text in notes
    )
    return f"""<ownershipDocument>
        <periodOfReport>{period}</periodOfReport>
        <issuer>
            <issuerCik>1000001</issuerCik>
            <issuerName> Alder &amp; Co </issuerName><issuerTradingSymbol>{ticker}</issuerTradingSymbol>
        </issuer>
        {owners}
        <nonDerivativeTable>{transactions}</nonDerivativeTable>
        <footnotes>{footnotes}</footnotes>
        <remarks>{remarks}</remarks>
    </ownershipDocument>"""


def form4(number, body=document(), cik=1000001):
    return response(f"{filing_folder_url(number, cik)}/form4.xml", body)


def html_table(rows, headers=PAGE_HEADERS):
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "\n".join(
        "<tr>" + "".join(f"<td>{cell or ''}</td>" for cell in row) + "</tr>"
        for row in rows
    )
    return f"<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"


def page(number, html, crawl_id=1, fetched_at=LANDED_AT):
    return {
        "crawl_id": crawl_id,
        "page": number,
        "html": html,
        "fetched_at": fetched_at,
    }


def csv_text(*records, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def trade_file(market, content):
    return {"market": market, "file_name": f"{market}.csv", "content": content}
