"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from emberlog.llm.batches import arrow_schema

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne pi qua ro su té vi wo xa zü".split()


def generate_text(seed, num_words):
    """Generate sentence-like text with exactly `num_words` synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words
    ).capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "?!",
    "one",
    "İstanbul ΟΔΟΣ.Β straße K 😀 漢字 é ́ a b c\u0085 d\x00e\x1cf",
    "x" * 30_000,
    generate_text("long", 90_000),
]


def make_document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def documents(texts, first_id=0, **columns):
    return [
        make_document(doc_id, text, **columns)
        for doc_id, text in enumerate(texts, first_id)
    ]


def edge_case_documents():
    """Return documents covering edge case texts, an all-null row, a null ID, a duplicate row and one ID with two texts."""
    duplicate_doc = make_document(9100, generate_text("repeated", 40), lang=None)
    return [
        *documents(EDGE_CASE_TEXTS, 9000),
        dict.fromkeys(duplicate_doc),
        make_document(None, generate_text("no id", 30), source=None),
        duplicate_doc,
        duplicate_doc,
        make_document(-9101, generate_text("first", 25), source=""),
        make_document(-9101, generate_text("second", 25)),
    ]


def write_corpus(data_dir, **tables):
    """Write each table as three Parquet files. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::3], arrow_schema(schema)
            )
            pq.write_table(
                arrow_table, data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(data_dir)


def frame(spark, rows, table_name="documents"):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table_name]))
    )


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with the operator's own, plus one whose name requires quoting."""
    return df.select(
        "*",
        *[
            lit("kept").alias(name)
            for name in (*column_names, "_fields", "row", "key", "a.b `c")
        ],
    )
