"""Tests for HTML entity decoding, including that only the entities are sent to the Python UDF."""

import html
import re
import tracemalloc
from html.entities import html5
from random import Random

import pyarrow as pa
import pytest

from lockstep.functions.decoders import _unescape, decode_entities
from lockstep.plans import fi_ingest
from lockstep.queries.catalog import QUERIES
from tests import builders as make
from tests.support import append_records, collect_records, values


def test_decode_entities_matches_html_unescape(spark):
    # Synthetic data: complete, truncated and invalid entities in random order.
    fragments = [
        *"&&&#;; \t\n\r\f<xXå😀",
        "amp",
        "not",
        "in",
        "aring",
        "65",
        "0",
        "128",
        "D800",
        "110000",
        "a" * 31,
    ]
    rng = Random(1)
    texts = [
        None,
        "",
        "&amp;lt;",
        "&" + "😀" * 40,
        "".join(f"&{name}" for name in html5),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    df = spark.createDataFrame(pa.table({"text": texts})).select(
        decode_entities("text").alias("decoded")
    )
    assert [row["decoded"] for row in collect_records(df)] == [
        text and html.unescape(text) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["fi_issuer_search_to_sell_flags", "fi_ingest_latest_days"]
)
def test_python_udf_receives_only_extracted_entities(
    spark, tmp_path, calls_of, plan_of, name
):
    table = make.html_table([("12/08/2025", "Skog &amp; St&aring;l AB", "Eva Lind")])
    append_records(tmp_path, "register_pages", [make.page(1, table)])
    write_calls = calls_of(fi_ingest, "write_trades_csv")
    assert values(QUERIES[name](spark, str(tmp_path)), "issuer") == ["Skog & Stål AB"]
    assert re.findall(r"ArrowEvalPython \[\w+\((\w+)", plan_of(write_calls[0])) == [
        "regexp_extract_all"
    ]


@pytest.mark.parametrize("distinct", [64, 300_000])
def test_entity_batch_is_not_materialized_as_python_objects(distinct):
    # Synthetic data: pages of 600 characters, each encoded as an entity.
    entities = [f"&#{1040 + i % distinct};" for i in range(300_000)]
    pages = [
        None,
        [],
        *(entities[start : start + 600] for start in range(0, len(entities), 600)),
        None,
    ]
    batch = pa.array(pages)
    tracemalloc.start()
    try:
        decoded = _unescape.func(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded.to_pylist() == [
        [html.unescape(entity) for entity in page or ()] for page in pages
    ]
    assert peak_bytes < 4 << 20


@pytest.mark.parametrize("texts", [[None], ["", None, "Skog AB"]])
def test_batch_without_entities_is_unchanged(spark, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    assert [
        row["decoded"]
        for row in collect_records(df.select(decode_entities("text").alias("decoded")))
    ] == texts
