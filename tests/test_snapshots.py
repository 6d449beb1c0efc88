from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import literal_table
from tallyhouse.sources.snapshots import PublishConflictError, SnapshotError
from tests.helpers import collect_sorted_rows


def publish(store, **tables):
    pending = store.rebuild()
    for name, df in tables.items():
        pending.write(name, df)
    return pending.publish()


def test_writes_are_not_visible_before_publish(spark, store):
    store.rebuild().write("numbers", spark.range(3))
    assert store.current().version == 0
    with pytest.raises(SnapshotError, match="numbers"):
        store.current().read("numbers")


def test_rebuild_replaces_all_tables_with_snapshot_isolation(spark, store):
    previous_df = publish(store, numbers=spark.range(2), extra=spark.range(1)).read(
        "numbers"
    )
    publish(store, numbers=spark.range(5))
    assert list(store.current().tables) == ["numbers"]
    assert (previous_df.count(), store.current().read("numbers").count()) == (2, 5)


def test_second_concurrent_writer_raises_publish_conflict(store):
    first, second = store.rebuild(), store.rebuild()
    first.publish(winner="first")
    with pytest.raises(PublishConflictError):
        second.publish(winner="second")
    assert store.current().notes == {"winner": "first"}


def test_merge_rewrites_only_affected_partitions(spark, store):
    def sum_by_key(existing_df, updates_df):
        return existing_df.union(updates_df).groupBy("key").agg(F.sum("n").alias("n"))

    def merge_and_publish(values):
        pending = store.update()
        pending.merge(
            "sums", spark.sql(f"VALUES {values} t(key, n)"), F.col("key"), sum_by_key
        )
        return pending.publish()

    before = merge_and_publish("('a', 1), ('b', 2)")
    after = merge_and_publish("('b', 3), ('c', 4)")
    assert collect_sorted_rows(after.read("sums")) == [("a", 1), ("b", 5), ("c", 4)]
    assert after.paths("sums", ["a"]) == before.paths("sums", ["a"])
    assert collect_sorted_rows(store.at(1).read("sums")) == [("a", 1), ("b", 2)]
    assert store.obsolete(keep=1) == []


def test_replaced_and_abandoned_tables_become_obsolete(spark, store):
    replaced = publish(store, numbers=spark.range(1))
    abandoned = store.rebuild()
    abandoned.write("numbers", spark.range(2))
    publish(store, numbers=spark.range(3))
    store.rebuild().write("numbers", spark.range(4))
    assert store.obsolete() == abandoned.paths("numbers")
    assert store.obsolete(keep=1) == replaced.paths("numbers") + abandoned.paths(
        "numbers"
    )


def test_replace_with_empty_dataframe_clears_partition(spark, store):
    df = spark.sql("VALUES ('a'), ('b') t(key)")
    first = store.update()
    first.append("keys", df, F.col("key"))
    first.publish()
    second = store.update()
    second.replace("keys", df.limit(0), F.col("key"), ["a"])
    assert collect_sorted_rows(second.publish().read("keys")) == [("b",)]


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, store):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "a\r\nb",
        "\\",
        '"',
        "#x",
        "Zoë 😀",
    ]
    df = literal_table(
        spark,
        (
            {"text": text, "share": None if text else 1 / 3, "amount": "-0.10"}
            for text in texts
        ),
        "text string, share double, amount decimal(38,2)",
    )
    assert collect_sorted_rows(
        store.rebuild().write("texts", df, "csv")
    ) == collect_sorted_rows(df)
