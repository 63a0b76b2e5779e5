"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwake.workspace import create_local_df

_SYLLABLES = "ba be di do fa gu ha ki lo ma ne no pa ri sa su ta te vo ze ké ñu".split()

TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two\twords\n",
    "ÉCOLE école Straße\xa0x y",
    "nul\x00byte 😀 漢字かな é",
    "x" * 5000,
]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate text from random pseudo-words, in which short words repeat most often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at ``positions`` in ``text`` with ``word``."""
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


def insert_words(
    text: str, extra_words: Sequence[str], seed: int, count: int = 4
) -> str:
    """Insert ``count`` samples from ``extra_words`` at random positions in ``text``."""
    rng, words = random.Random(seed), text.split()
    for word in rng.choices(extra_words, k=count):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return create_local_df(spark, list(rows), StructType.fromDDL(schema_ddl))


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a labels DataFrame from ``(doc_id, label)`` pairs."""
    return table(spark, "doc_id long, label int", rows)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
