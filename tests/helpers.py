"""Test helpers for collecting and comparing query results."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from tallyhouse import sql_specs
from tallyhouse.sources import schemas

# Forces large-data query plans on small inputs: shuffle joins and no partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict by unique key, using a tuple for a composite key."""
    rows = df.collect()
    keys = [
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        )
        for row in rows
    ]
    assert len(set(keys)) == len(keys)
    return dict(zip(keys, rows))


def run_sql(folder, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def run_sql_spec(folder, name: str, query: str = "FROM spec") -> list[tuple]:
    """Run ``query`` with the named SQL spec available as the CTE ``spec`` and return its rows."""
    return run_sql(folder, f"WITH spec AS ({sql_specs.build_query(name)}) {query}")[1]


def assert_same_rows(actual, expected) -> None:
    """Assert rows are equal, ignoring order. Floats use a tolerance; other values must be exact."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_float_keys = [
            (0, value, "") if isinstance(value, (int, Decimal)) else (1, 0, str(value))
            for value in row
            if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(map(_to_tuples, rows), key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8)
    return one == other
