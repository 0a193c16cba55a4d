"""Small synthetic corpora and related test helpers."""

from __future__ import annotations

import os
import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.llm.jobs import PIECE_MODEL_FILE
from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "score ids spans matches n_lines n_words fingerprint host rule key line document token row label a.b".split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only; return an empty string for None."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def generate_text(
    seed: int, num_words: int = 60, syllables: str = "ba ko ri tu me sa lo ni ve du"
) -> str:
    """Generate sentences of random synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, num_words, 9)
    )


EDGE_CASE_DOCS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "ÉCOLE École école İ ß 😀 𠀀\u00a0x\u2028y\x1cz\x00 ▁"),
    (905, generate_text(905, 30_000)),
    (906, "x" * 20_000),
    (907, generate_text(907)),
    (907, generate_text(907)),
    (907, generate_text(908)),
    (None, generate_text(909)),
    (None, None),
    (-(2**63), "One"),
    (2**63 - 1, "two words"),
]


def make_documents_df(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and every column in ``CLASHING_COLUMNS``."""
    return add_clashing_columns(make_df(spark, "doc_id bigint, text string", docs))


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CLASHING_COLUMNS``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet and return its path; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Tuples in the order that :func:`tests.support.rows` gives."""
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def sentencepiece_model_path() -> str:
    """Return the path to the public SentencePiece model."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
