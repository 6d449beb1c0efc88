"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

FUNCTION_WORDS = "the of and to in a is that for it".split()
SYLLABLES = "ba ke lo mi nu pra sé tor vü".split()
CONTENT_WORDS = [
    "".join(parts) for n in (2, 3, 4) for parts in product(SYLLABLES, repeat=n)
]
# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "!!! ???", "İK😀\x00 ſ é", "a " * 40]


def words(rng: random.Random, num_words: int) -> list[str]:
    vocabularies = rng.choices([FUNCTION_WORDS, CONTENT_WORDS], [1, 2], k=num_words)
    return [rng.choice(vocabulary) for vocabulary in vocabularies]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words in sentences of up to ten words."""
    lengths = (min(10, num_words - start) for start in range(0, num_words, 10))
    return " ".join(
        " ".join(words(rng, length)).capitalize() + "." for length in lengths
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(2)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame with one document per text and ``doc_id`` starting at 0."""
    rows = [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)]
    return create_df(
        spark, "doc_id long, text string, lang string, source string", rows
    )


def collect_sorted(df: DataFrame) -> list:
    """Collect rows sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])
