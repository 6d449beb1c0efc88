"""Schemas and reader for the Parquet tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored schema, including any columns not listed in ``SCHEMAS``."""
    if name not in SCHEMAS:
        raise ValueError(f"a corpus has no table {name!r}; it has {', '.join(SCHEMAS)}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
