"""Tests for amendment handling, using synthetic filings with hand-computed expected results."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from lockstep.functions.line_pairing import FilingLineState, match_restated_lines
from lockstep.operators.amendments import apply_amendments, link_amendments
from lockstep.operators.us_trades import ParsedFilings
from lockstep.queries.catalog import QUERIES
from tests import builders as make
from tests.brute_force import compute_expected_rows, group_rows
from tests.support import make_df, collect_records

# Each case lists one owner's filings, a day apart, as a form type followed by "code price shares [date]" lines.
# Expected output rows are zero-based (filing, line, filing containing the line's first version) tuples.
CASES = {
    "changed price and shares": (
        [
            ("4", "P 2.6 100", "P 2.655 1405.25", "P 2.7 300"),
            ("4/A", "P 2.6 100", "P 2.66 1405", "P 2.7 300"),
        ],
        [(1, 0, 0), (1, 1, 0), (1, 2, 0)],
    ),
    "filled blank": (
        [("4", "P 6.81 -", "P 7 50"), ("4/A", "P 6.8068 1168", "P 7 50")],
        [(1, 0, 0), (1, 1, 0)],
    ),
    "changed day": (
        [("4", "P 5 10 2025-08-01"), ("4/A", "P 5 10 2025-08-04")],
        [(1, 0, 0)],
    ),
    "changed code": (
        [("4", "P 5 10", "S 6 20"), ("4/A", "A 5 10")],
        [(0, 1, None), (1, 0, 0)],
    ),
    "added line": (
        [("4", "P 5 10"), ("4/A", "P 5 10", "P 6 20")],
        [(1, 0, 0), (1, 1, None)],
    ),
    "added line corrected later": (
        [("4", "P 5 10"), ("4/A", "P 5 10", "S 6 20"), ("4/A", "P 5 10", "S 6.5 20")],
        [(2, 0, 0), (2, 1, 1)],
    ),
    "second of two added lines corrected": (
        [
            ("4", "P 5 100"),
            ("4/A", "P 5 100", "P 6 200", "P 7 300"),
            ("4/A", "P 5 100", "P 7.01 300"),
        ],
        [(1, 1, None), (2, 0, 0), (2, 1, 1)],
    ),
    "first of two added lines corrected": (
        [
            ("4", "P 5 100"),
            ("4/A", "P 5 100", "P 7 300", "P 6 200"),
            ("4/A", "P 7.01 300", "P 5 100"),
        ],
        [(1, 2, None), (2, 0, 1), (2, 1, 0)],
    ),
    "only an added line corrected, twice": (
        [
            ("4", "P 5 10"),
            ("4/A", "P 5 10", "S 6 20 2025-08-01"),
            ("4/A", "S 6.5 21 2025-08-01"),
            ("4/A", "D 6.5 21 2025-08-04"),
        ],
        [(1, 0, 0), (3, 0, 1)],
    ),
    "a line that drifts from its first version": (
        [
            ("4", "P 5 10", "G 0 1"),
            ("4/A", "P 6 11", "G 0 1"),
            ("4/A", "A 6 11", "G 0 1"),
        ],
        [(2, 0, 0), (2, 1, 0)],
    ),
    "unrelated trade at the same price": (
        [("4", "P 5 10"), ("4", "P 5 999"), ("4/A", "P 5.1 10"), ("4", "P 5 10")],
        [(1, 0, None), (2, 0, 0), (3, 0, None)],
    ),
    "only some lines restated": (
        [
            ("4", "P 10 100", "P 10 100", "P 11 200", "P 12 300"),
            ("4/A", "P 10.5 100", "P 12 333", "P 13 400"),
            ("4/A", "P 10.6 100"),
        ],
        [(0, 1, None), (0, 2, None), (1, 1, 0), (1, 2, None), (2, 0, 0)],
    ),
    "lines in another order": (
        [("4", "P 1 10", "P 2 20"), ("4/A", "P 2 20", "P 1.1 10")],
        [(1, 0, 0), (1, 1, 0)],
    ),
    "equal originals": (
        [("4", "P 5 10"), ("4", "P 5 10"), ("4/A", "P 5 11")],
        [(0, 0, None), (2, 0, 1)],
    ),
    "original never listed": ([("4/A", "P 5 10"), ("4/A", "P 5 11")], [(1, 0, 0)]),
    "nothing alike": (
        [("4", "P 5 10"), ("4/A", "S 6 20")],
        [(0, 0, None), (1, 0, None)],
    ),
}


def make_filing_body(owner_name, *lines, **header):
    transactions = "".join(
        make.transaction(*(value.strip("-") for value in line.split()))
        for line in lines
    )
    return make.document(make.owner(owner_name), transactions, **header)


def parsed(spark, index_lines, responses):
    return ParsedFilings.of(
        make_df(spark, "index_lines", index_lines),
        make_df(spark, "responses", responses),
    )


def get_filing_position(accession):
    return accession and int(accession[-1])


@pytest.fixture(scope="module")
def current(spark):
    index_lines, responses = [], []
    for case_idx, (name, (filings, _)) in enumerate(CASES.items()):
        for filing_idx, (form, *trades) in enumerate(filings):
            # Every filing is listed twice, under the issuer and under its owner.
            for cik in (1000001, 1000002):
                index_lines.append(
                    make.index_line(
                        10 * case_idx + filing_idx,
                        make.DAY + timedelta(days=filing_idx),
                        form,
                        cik,
                    )
                )
                responses.append(
                    make.form4(
                        10 * case_idx + filing_idx, make_filing_body(name, *trades), cik
                    )
                )
    return group_rows(
        collect_records(apply_amendments(parsed(spark, index_lines, responses))),
        lambda row: row["buyer"],
    )


@pytest.mark.parametrize("name", CASES)
def test_each_trade_appears_once_after_amendments(current, name):
    rows = current[name]
    actual = [
        (
            get_filing_position(row["accession"]),
            row["transaction_no"] - 1,
            get_filing_position(row["replaces"]),
        )
        for row in rows
    ]
    assert sorted(actual) == CASES[name][1]


def test_indexed_line_matching_equals_brute_force():
    def match_brute_force(lines, prior_lines):
        matches = {}
        for num_equal_fields in (4, 3, 2):
            for i in (i for i in range(len(lines)) if i not in matches):
                prev_idx = max(
                    (matched_idx for matched_idx in matches if matched_idx < i),
                    default=-1,
                )
                next_idx = min(
                    (matched_idx for matched_idx in matches if matched_idx > i),
                    default=None,
                )
                low, high = matches.get(prev_idx, -1), matches.get(
                    next_idx, len(prior_lines)
                )
                unmatched = set(
                    range(low + 1, high)
                    if num_equal_fields == 2
                    else range(len(prior_lines))
                ) - set(matches.values())
                if candidates := [
                    j
                    for j in unmatched
                    if sum(a == b for a, b in zip(lines[i], prior_lines[j]))
                    == num_equal_fields
                ]:
                    matches[i] = min(
                        (abs(j - low - (i - prev_idx)), j) for j in candidates
                    )[1]
        return matches

    rng = Random(1)
    for _ in range(2000):
        filing_pair = [
            [tuple(rng.choices([None, 1, 2], k=4)) for _ in range(rng.randrange(9))]
            for _ in range(2)
        ]
        assert match_restated_lines(*filing_pair) == match_brute_force(*filing_pair)


def test_chain_of_large_amendments_does_not_drop_or_duplicate_lines():
    rng = Random(1)
    state = FilingLineState()
    line_id_by_trade = {}
    for version in range(8):
        trades = sorted(rng.sample(range(20_000), 5000))
        line_ids = state.amend(
            [(trade, "P", trade, trade + version / 100) for trade in trades]
        )
        assert [
            line_id_by_trade.setdefault(trade, line_id)
            for trade, line_id in zip(trades, line_ids)
        ] == line_ids
    assert len(set(line_id_by_trade.values())) == len(line_id_by_trade)


def test_amends_is_null_when_amendment_has_no_original(current):
    assert [row["amends"] for row in current["nothing alike"]] == [None, None]
    assert [get_filing_position(row["amends"]) for row in current["added line"]] == [
        0,
        0,
    ]


def test_links_require_same_owners_and_no_conflicting_period(spark):
    filings = [
        ("4", make_filing_body("North", "P 5 10", "S 6 20")),
        ("4", make_filing_body("South", "P 5 10", period="")),
        ("4/A", make_filing_body("North", "P 5 10", "S 7 21", "G 0 1")),
        ("4/A", make_filing_body("North", "P 5 10", period="2025-08-09")),
        ("4/A", make_filing_body("North", "P 5 11", period="")),
        ("4/A", make_filing_body("South", "P 5 10")),
        ("4/A", make_filing_body("West", "P 5 10")),
        ("4/A", make_filing_body("North")),
    ]
    index_lines = [
        make.index_line(filing_no, form=form)
        for filing_no, (form, _) in enumerate(filings)
    ]
    responses = [
        make.form4(filing_no, body) for filing_no, (_, body) in enumerate(filings)
    ]
    links = collect_records(link_amendments(parsed(spark, index_lines, responses)))
    actual = {
        get_filing_position(row["accession"]): (
            get_filing_position(row["original_accession"]),
            row["score"],
        )
        for row in links
    }
    assert actual == {
        2: (0, 6),
        3: (None, None),
        4: (0, 3),
        5: (1, 4),
        6: (None, None),
        7: (None, None),
    }


@pytest.mark.parametrize("tables", ["larger_tables", "odd_tables"])
def test_only_superseded_lines_are_dropped(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_records(QUERIES["us_apply_amendments"](spark, data_dir))
    assert (
        max(
            Counter(
                (row["accession"], row["transaction_no"], row["owner_no"])
                for row in rows
            ).values()
        )
        == 1
    )

    links = {
        link["accession"]: link["original_accession"]
        for link in compute_expected_rows("us_amendment_links", data_dir)
    }
    assert all(links.get(row["accession"]) in (None, row["amends"]) for row in rows)
    affected_accessions = {*links, *links.values(), *(row["amends"] for row in rows)}
    line_counts = Counter(
        row["xml_url"] for row in compute_expected_rows("owner_transactions", data_dir)
    )
    listed_accessions = {
        row["accession_url"][-20:]
        for row in compute_expected_rows("filing_documents", data_dir)
        if line_counts[row["xml_url"]]
    }
    unaffected_counts = Counter(
        (row["accession"], row["xml_url"])
        for row in rows
        if row["accession"] not in affected_accessions
    )
    assert {
        accession for accession, _ in unaffected_counts
    } == listed_accessions - affected_accessions
    assert all(
        count == line_counts[url] for (_, url), count in unaffected_counts.items()
    )
