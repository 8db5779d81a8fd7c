"""Test document builders. All words and languages are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Syllables and stop words for each synthetic language.
LANGUAGES = {
    "aa": ("ka lo mi ta ru ne so vi".split(), "ja on ei se".split()),
    "bb": ("sch ber ung gen eit ach wol för".split(), "der und zu im".split()),
    "cc": ("да ни ко ра ве му ст лю".split(), "и в не на".split()),
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "1234 ?!",
    "a b\x0bc\x1cd 😀 İ\x00",
    "x" * 30_000,
    "echo " * 3000,
]


def generate_text(seed, num_words=80, lang="aa"):
    rng, (syllables, stop_words) = Random(f"{lang} {seed}"), LANGUAGES[lang]
    tokens = (
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )
    return " ".join(tokens)


def replace_words(text, *positions):
    """Replace the words at the given positions with tokens unique to this edit."""
    edit_id = "-".join(map(str, positions))
    return " ".join(
        f"{i}of{edit_id}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_doc_records(texts, **columns):
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def documents(spark, records):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), DOCUMENTS_SCHEMA)
    ).repartition(3)


def write_corpus(data_dir, records, labels=()):
    """Write the documents and labels tables that the queries read, and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def with_conflicting_columns(df, column_names):
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*",
        *(
            f"'own' AS {name}"
            for name in [*column_names.split(), "aside_0", "`a.b``c`"]
        ),
    )
