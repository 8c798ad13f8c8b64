"""Builders and assertions for small test corpora. All generated text is synthetic."""

import random
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedtide.sources.tables import table_path
from tests.support import sort_records, rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# The operators' intermediate and output column names, plus two names that need quoting.
CONFLICTING_COLUMNS = """
    doc key size one turn data row count words start shingle digest node spans removed kept curve SHARD slot target
    copies named pii language pool draw held_out keep given_0 axis_0 _range a.b c`d
""".split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu".split(),
    "bb": "sch ber ung eit ach pfl öst".split(),
    "cc": "до ре ми фа соль ля си".split(),
}


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("given").alias(name) for name in CONFLICTING_COLUMNS))


def assert_no_python_udfs_or_cross_joins(df: DataFrame, capsys) -> None:
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )


def assert_equals_sql(result: DataFrame, sql: str, data_path: str) -> None:
    """Assert that ``result`` is non-empty and matches the DuckDB query on the columns the query returns."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_path, name)}')"
        )
    expected = connection.sql(sql)
    actual = rows(result, *expected.columns)
    assert actual
    assert actual == [
        pytest.approx(row, rel=1e-9) for row in sort_records(expected.fetchall())
    ]
