"""Small edge-case tables with nulls, duplicates and malformed records. All data, including corruption, is synthetic."""

import gzip
from datetime import date, timedelta
from pathlib import Path
from random import Random

from lockstep.schemas import FI_CSV_HEADERS, US_TRADE_COLUMNS
from tests import builders as make
from tests.support import LANDED_AT, append_records

NAMES = [
    "Ek Fund Partners LP",
    " ek fund partners lp\xa0",
    "Ek Fund Partners LP.",
    "Åsa Öhr",
    'A "B", C\\',
    "😀 𝒜 Co",
]
NAMES += ["Bo", "Ivy", "Ivy Ivy", "nan", " ", "", None]
NOTES = [
    "from $10.00 to\xa0$1,010.50",
    "2 lots at a <b>Weighted\xa0Average</b> purchase price of $ 7.25",
    "<![CDATA[Cost & fees: $1234.56]]>",
    "from 0 to 3",
    "A gift.",
    "No digits here. " * 2000 + "&#36;9",
    " ",
]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all nine edge-case tables to ``data_dir``."""
    rng = Random(7)
    lines, responses = _generate_filings(rng)
    tables = {
        "us_trades": _add_duplicates(rng, [_generate_us_trade(rng) for _ in range(400)])
        + _make_unrelated_buys(),
        "fi_trades": _add_duplicates(
            rng, [_generate_fi_trade(rng) for _ in range(400)]
        ),
        "index_lines": _add_duplicates(rng, lines),
        "index_files": _make_index_files(lines),
        "responses": responses,
        "register_pages": _add_duplicates(rng, _generate_pages(rng)),
        "trade_files": _files(rng),
        "owner_labels": [
            {
                "owner_name": name or "",
                "owner_type": rng.choice(["person", "entity", None]),
                "reviewed_on": day,
            }
            for name in NAMES
            for day in (date(2024, 5, 1), date(2025, 4, 1))
        ],
        "issuer_watches": [
            {"desk": "desk", "issuer_pattern": pattern}
            for pattern in (
                "STÅL",
                "STÅL",
                r"\(publ\)$",
                "^b.ö|'",
                "ab (",
                "[a",
                "${x}",
                "none",
                "",
                None,
            )
        ],
    }
    for table_name, records in tables.items():
        append_records(data_dir, table_name, records)


def _choose_typical_or_edge_case(
    rng: Random, typical_values: list, edge_cases: list
) -> object:
    return rng.choice(typical_values if rng.random() < 0.85 else edge_cases)


def _add_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    return records + rng.sample(records, len(records) // 6)


def _make_unrelated_buys() -> list[dict]:
    """Build buys for parties that, unlike all the other generated parties, never file jointly."""
    rng = Random(8)
    return [
        _generate_us_trade(rng)
        | {
            "buyer": f"Lone Buyer {i % 2}",
            "accession_url": make.filing_folder_url(5000 + i),
        }
        for i in range(30)
    ]


def _generate_us_trade(rng: Random) -> dict:
    dates = [
        "2025-06-30",
        "2025-07-01",
        "2025-07-06",
        "2025-07-21",
        "2025-08-04",
        "2025-08-10",
        "2025-08-12",
    ]
    edge_case_dates = [
        " 2025-07-01T17:05",
        "2025-07-06-05:00",
        "2025-02-30",
        "2025-7-1",
        "",
        None,
    ]
    return make.us_trade(
        rng.choice(NAMES),
        _choose_typical_or_edge_case(rng, list("PPACSF"), [" p\t", "d", "M", "", None]),
        _choose_typical_or_edge_case(
            rng,
            ["10.00", "10.01", "10.02", " 10.03", "1.003e1"],
            [
                "10.030045",
                "10.05",
                "1000",
                "0",
                "-10",
                "NaN",
                "1e999",
                "$5",
                "5,1",
                "1d",
                "",
                None,
            ],
        ),
        issuer=_choose_typical_or_edge_case(
            rng, ["Alder", "Birch", "Cedar"], ["ALDER ", "Old\r\nCedar", " ", "", None]
        ),
        ticker=_choose_typical_or_edge_case(
            rng, ["NONE", "n/a", "NA", "", None], [None] * 12 + ["CDR", " cdr"]
        ),
        shares=_choose_typical_or_edge_case(
            rng, ["100", "2.5"], ["0", "-1", "1,200", None]
        ),
        trade_date=_choose_typical_or_edge_case(
            rng, dates, [*edge_case_dates, "2052-01-01"]
        ),
        filing_date=_choose_typical_or_edge_case(rng, dates, edge_case_dates),
        accession_url=make.filing_folder_url(rng.randrange(5000)),
        loaded_at=LANDED_AT
        + timedelta(hours=rng.choice([-1020, -900, -500, -130, -12, 0, 11.9, 36])),
    )


def _generate_fi_trade(rng: Random) -> dict:
    dates = [
        "05/08/2025",
        "2025-08-05",
        "8/5/2025",
        "31-07-2025",
        "2025-8-1 09:30",
        "11/08/2025",
    ]
    edge_case_dates = [
        "31/02/2025",
        "05/08-2025",
        "05/08/25",
        "2025-08-05x",
        "\xa02025-08-05T09",
        "",
        None,
    ]
    return make.fi_trade(
        rng.choice(NAMES),
        _choose_typical_or_edge_case(
            rng, ["Acquisition", "FÖRVÄRV", "Avyttring"], ["Sale and KÖP", "Gift", None]
        ),
        _choose_typical_or_edge_case(
            rng,
            ["50,00", "50.00", "50,1 SEK"],
            ["1\xa0234,5", "1,234.5", "-3", "0", "0,00001", "none", None],
        ),
        rng.choice(
            [
                "Current",
                "Notification",
                "Revised",
                " revised",
                "History",
                "HISTORY",
                "History ",
                None,
            ]
        ),
        issuer=_choose_typical_or_edge_case(
            rng, ["Björk Skog AB", "Ek Stål AB (publ)"], ["", None]
        ),
        associated=_choose_typical_or_edge_case(rng, [None], ["Yes", " ", ""]),
        volume=_choose_typical_or_edge_case(
            rng, ["1 000"], ["1000", "25,000,000", "0", None]
        ),
        pub_date=_choose_typical_or_edge_case(rng, dates, edge_case_dates),
        tx_date=_choose_typical_or_edge_case(rng, dates[:3], edge_case_dates),
        currency=_choose_typical_or_edge_case(rng, ["SEK"], ["EUR", None]),
        isin=_choose_typical_or_edge_case(rng, ["ZZ01"], ["", None]),
        details=_choose_typical_or_edge_case(rng, [None], ['a "b",\r\nc ', "NA"]),
    )


def _generate_filings(rng: Random) -> tuple[list[dict], list[dict]]:
    dates = [make.DAY - timedelta(days=days_ago) for days_ago in (1, 3, 4, 13, 14, 45)]
    valid_line = make.index_line(1)["line"]
    edge_case_lines = [
        " " + valid_line,
        valid_line[:50],
        " ".join(valid_line.split()),
        valid_line.replace("0812", "0231"),
        "4",
        "Form Type",
    ]
    lines = [{"index_date": dates[0], "line": line} for line in edge_case_lines]
    lines += [
        {"index_date": make.DAY, "line": None},
        {"index_date": make.DAY - timedelta(days=2), "line": ""},
    ]
    responses = [make.response("https://filings.example/feed.xml", "<feed/>")]
    for filing_no in range(1, 90):
        form = _choose_typical_or_edge_case(rng, ["4", "4/A"], ["424B2", "40-F"])
        cik = _choose_typical_or_edge_case(rng, [1000001], [100004])
        lines.append(make.index_line(filing_no, rng.choice(dates), form, cik))
        hrefs = [
            "/feed.xml",
            "gone.xml",
            "./a/../b.XML",
            f"../{make.filing_folder_url(filing_no)[-20:]}/sub/c.xml",
            "x.txt",
        ]
        responses.append(
            make.index_page(filing_no, *rng.sample(hrefs, 4))
            | {"status": _choose_typical_or_edge_case(rng, [200], [503])}
        )
        for file_name in rng.sample(
            ["form4.xml", "primary_doc.xml", "b.XML", "sub/c.xml"], rng.randrange(4)
        ):
            status = _choose_typical_or_edge_case(rng, [200], [404, 429, None])
            content_type = _choose_typical_or_edge_case(
                rng, ["Application/XML"], ["text/html", None]
            )
            responses.append(
                make.response(
                    f"{make.filing_folder_url(filing_no)}/{file_name}",
                    _generate_document(rng),
                    status,
                    content_type,
                )
            )
    return [*lines, make.index_line(99, dates[1])], responses


def _generate_document(rng: Random) -> str | None:
    names = [
        "North Fund LP",
        "Jane Q. Doe",
        "DOE JANE",
        "DOE JANE Q",
        "Banco S.A.",
        "Éco Nord",
        "Acme Group",
        " ",
    ]
    owners = [
        make.owner(
            name, _choose_typical_or_edge_case(rng, ["true", " TRUE"], ["1", ""])
        )
        for name in rng.sample(names, 3)
    ]
    transactions = [
        make.transaction(
            _choose_typical_or_edge_case(rng, list("PCS"), ["p", "M", ""]),
            rng.choice(["10.00", "10.01", "7.26", "", " ", "0", "n/a"]),
            day=_choose_typical_or_edge_case(rng, ["2025-08-11-05:00"], ["", "soon"]),
            cites=rng.choices(["F1", "F2", "F9"], k=2),
        )
        for _ in range(rng.randrange(4))
    ]
    body = make.document(
        "".join(owners[: rng.randrange(4)]),
        "".join(transactions),
        _choose_typical_or_edge_case(rng, ["ALDR", "N/A"], ["AB.C", "ABCDEFG", ""]),
        [(rng.choice(["F1", "F2", ""]), text) for text in rng.sample(NOTES, 3)],
        rng.choice(["", "See 10b5-1."]),
    )
    return _choose_typical_or_edge_case(
        rng,
        [body],
        [
            body[:200],
            body + "<more/>",
            body.replace("&amp;", "&"),
            "<exhibit/>",
            "",
            None,
        ],
    )


def _make_index_files(lines: list[dict]) -> list[dict]:
    raw_bytes = (
        "\r\n".join(line["line"] or "" for line in lines)
        .replace("ALDER", "ÅLDER\x85X")
        .encode("latin-1")
    )
    compressed = gzip.compress(raw_bytes)
    contents = [raw_bytes, compressed, compressed[:-9], b"\x1f\x8b", b"\x1f", b"", None]
    file_names = [
        "form.20250811.idx",
        "form.20250812.idx.gz",
        "form.20250231.idx",
        "notes.txt",
    ]
    return [
        {"file_name": file_name, "content": content}
        for file_name in file_names
        for content in contents
    ]


def _generate_register_records(
    rng: Random, num_rows: int
) -> tuple[list[str], list[list]]:
    headers = FI_CSV_HEADERS | rng.choice(
        [{}, {"price": " PRIS ", "instrument_type": "Intrument\xa0type"}]
    )
    columns = rng.sample(sorted(headers), rng.choice([13, 16, 16]))
    records = [
        [*map(_generate_fi_trade(rng).get, columns), "1"][
            : _choose_typical_or_edge_case(rng, [17], [4, 12])
        ]
        for _ in range(num_rows)
    ]
    return [
        *map(headers.get, columns),
        rng.choice(["Pris", "Note\N{EM DASH}Desk"]),
    ], _add_duplicates(rng, records)


def _generate_pages(rng: Random) -> list[dict]:
    unrelated_html = "<!-- <table><tr><th>Publication date --><table><tr><th>Order<tr><td>Publication date</table>"
    tables = [
        make.html_table(*reversed(_generate_register_records(rng, 12)))
        for _ in range(8)
    ]
    pages = []
    for crawl_id, num_pages in enumerate([44, 6, 6, 6, 6, 1]):
        for page_no in range(1, num_pages + 1):
            html = (
                unrelated_html
                + rng.choice(tables).replace("ö", "&ouml;").replace("å", "&#229;")
                + unrelated_html
            )
            html = html.replace("<td>B", '<TD class="a>b"> <a href="/x">B</a>').replace(
                " AB", "&nbsp;\n AB"
            )
            maybe_invalid_html = _choose_typical_or_edge_case(
                rng, [html], [None, "<p>1 < 2</p>", make.html_table([])]
            )
            fetched_at = LANDED_AT - timedelta(days=crawl_id // 2 * 2)
            pages.append(
                make.page(
                    page_no,
                    maybe_invalid_html if crawl_id else html,
                    crawl_id,
                    fetched_at,
                )
            )
    return [page for page in pages if (page["crawl_id"], page["page"]) != (2, 2)]


def _files(rng: Random) -> list[dict]:
    header = ",".join(US_TRADE_COLUMNS)
    contents = [
        None,
        "",
        "\r\n\n",
        "\N{BYTE ORDER MARK}",
        header,
        f'\n{header}\n\n"a"b,c"d,"open\n,',
        "a,,b\n1,2,3,4",
    ]
    files = [
        make.trade_file(market, content)
        for market in ("us", "fi", "no")
        for content in contents
    ]
    for _ in range(12):
        columns = [
            *rng.sample(US_TRADE_COLUMNS, rng.choice([11, 12])),
            *rng.choices(["coordinated", "price"], k=2),
        ]
        us_rows = [
            columns,
            *(
                [*map(_generate_us_trade(rng).get, columns)][
                    : _choose_typical_or_edge_case(rng, [14], [5])
                ]
                for _ in range(40)
            ),
        ]
        fi_header, fi_rows = _generate_register_records(rng, 40)
        files.append(
            make.trade_file(
                "us", "\N{BYTE ORDER MARK}" + make.csv_text(*us_rows, line_end="\r\n")
            )
        )
        files.append(make.trade_file("fi", make.csv_text(fi_header, *fi_rows)))
    return files
