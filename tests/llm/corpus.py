"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ta ke mi so ra nu bel dor fin gas hut lep mon pir sal ven ing ter con pro".split(),
    "bb": "zö kü schä pfe grä wux tzi ßen ück jäh".split(),
    "cc": "ба во ги ду же зы ки ло мя ню".split(),
}
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()}
    ),
}
# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "row_key _key _of _finding _record _found _group _band _duplicate _source _rate _draw _copies "
    "_start _salt _salts owner hash pivot label size words lines rate band row start"
).split()


def generate_words(seed, n_words: int, lang: str = "aa") -> list[str]:
    """Generate seeded random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]


def text(seed, n_words: int, lang: str = "aa") -> str:
    return " ".join(generate_words(seed, n_words, lang))


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples of its leading columns. The remaining columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name: str, rows):
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(3)


def documents(spark, rows):
    return table(spark, "documents", rows)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(df) -> list:
    """Collect the rows, asserting that the columns from ``with_conflicting_columns`` are unchanged."""
    rows = df.collect()
    assert set(CONFLICTING_COLUMNS) <= set(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def lower(value: str | None) -> str:
    return (value or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def tokenise_normalised(value: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(value))


def word_ngrams(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
