"""Synthetic documents and reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Hashable, Iterable
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carepanel.llm.corpus import SCHEMAS
from carepanel.llm.exchange import settle

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    action best block bucket copies digest document form found holders host kept label length offset output path
    quality row row_key rule score share size spans stretch target term text_hash token total_before weight
    windows words
""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo zé ßü"
) -> str:
    """Generate a text of ``n_words`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ID, text and optional language and source, with extra columns to catch name collisions."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, SCHEMAS["documents"]).coalesce(2)
    )


def connect_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def capture_intermediate_tables(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> list[DataFrame]:
    """Patch the module's ``settle`` and return a list that collects every intermediate table it writes."""
    tables = []
    monkeypatch.setattr(
        module, "settle", lambda df: tables.append(settle(df)) or tables[-1]
    )
    return tables


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
