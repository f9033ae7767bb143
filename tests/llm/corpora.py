"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

import duckdb

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "xa": ["ka", "ti", "mo", "ru", "sen", "la", "pi", "no", "ve", "dor", "mi", "tak"],
    "xb": [
        "öz",
        "grü",
        "sch",
        "bä",
        "ung",
        "ß",
        "erd",
        "wö",
        "lich",
        "tz",
        "ach",
        "ei",
    ],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "12345 678",
    "naïve 𝔘 🙂 text\x00here\r\nend",
]


def random_words(seed, length, lang="xa"):
    """Generate a reproducible list of random words that differs for each seed."""
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(length)
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, lang="xa"):
    """Create a documents DataFrame from ``(doc_id, text or word list[, lang])`` tuples."""
    records = []
    for doc_id, text, *lang_override in rows:
        text = " ".join(text) if isinstance(text, list) else text
        records.append(
            (
                doc_id,
                text,
                lang_override[0] if lang_override else lang,
                "web",
                len(text or ""),
            )
        )
    return spark.createDataFrame(
        spark.sparkContext.parallelize(records, 2), DOCUMENTS_SCHEMA
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def run_reference_sql(data_dir, statement):
    """Run a DuckDB statement on the documents in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return sorted(connection.execute(statement).fetchall())
