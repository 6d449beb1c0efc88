"""Test every operator on nulls, duplicates, a very long text, column conflicts and empty input."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.main_text import extract_main_text, train_extractor
from tallyhouse.llm.mixing import add_token_counts_and_topics, mix_corpus
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.quality import assess_quality, build_language_references
from tallyhouse.llm.repeated_passages import remove_repeats
from tallyhouse.llm.secret_scan import common_words, find_secrets
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, create_df

DUPLICATE_TEXT = generate_prose(random.Random(1), 100)
# The insult and the token at the end of this text are synthetic test data.
LONG_TEXT = (
    generate_prose(random.Random(2), 100_000)
    + " You idiot! token=k7Zpq2Lmx All rights reserved."
)
CONFLICTING_COLUMNS = (
    "words id hash key start end row found data length window label _input0 a.b".split()
)
ROWS = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
    (20, LONG_TEXT, "xx", "web"),
    (21, DUPLICATE_TEXT, "xx", "web"),
    (21, DUPLICATE_TEXT, "xx", "web"),
    (22, "one text", "xx", None),
    (22, "and another text", None, "web"),
    (None, "without an id", "xx", "web"),
    (None, None, None, None),
]


def make_labels(docs):
    return docs.select("doc_id", (F.col("doc_id") == 20).cast("int").alias("toxic"))


def make_benchmark(docs):
    return docs.select(
        F.lit(1).alias("item_id"), F.lit("all rights reserved").alias("text")
    )


# Test case name -> (operator, one of its output columns, check on output rows keyed by doc_id).
OPERATORS = {
    "secrets": (
        lambda docs: find_secrets(docs, common_words(docs)),
        "secrets",
        lambda by_id: by_id[20].masked_text.endswith("[SECRET] All rights reserved."),
    ),
    "mixing": (
        lambda docs: mix_corpus(add_token_counts_and_topics(docs)),
        "probability",
        lambda by_id: all(0 <= row.probability <= 1 for row in by_id.values()),
    ),
    "toxicity": (
        lambda docs: score_toxicity(docs, train_toxicity(docs, make_labels(docs))),
        "score",
        lambda by_id: by_id[20].toxic and by_id[0].score == by_id[1].score < 0.5,
    ),
    "main text": (
        lambda docs: extract_main_text(docs, train_extractor(docs, id_col="doc_id")),
        "n_chars",
        lambda by_id: by_id[20].text == LONG_TEXT
        and by_id[0].text == by_id[1].text == "",
    ),
    "quality": (
        lambda docs: assess_quality(docs, build_language_references(docs)),
        "kept",
        lambda by_id: by_id[20].n_words == 100_006 and by_id[0].base_failed,
    ),
    "near duplicates": (
        find_near_duplicates,
        "class_id",
        lambda by_id: (by_id[1].class_id, by_id[21].class_size, by_id[None].class_id)
        == (0, 1, None),
    ),
    "licenses": (
        scan_licenses,
        "labels",
        lambda by_id: by_id[20].labels == ["all-rights-reserved"],
    ),
    "repeats": (
        remove_repeats,
        "n_bytes",
        lambda by_id: by_id[20].kept_bytes == LONG_TEXT.encode()
        and by_id[21].kept_bytes == b"",
    ),
    "decontamination": (
        lambda docs: find_contamination(docs, make_benchmark(docs)),
        "n_hit",
        lambda by_id: (by_id[20].n_hit, by_id[21].n_words, by_id[0].contaminated)
        == (3, 100, False),
    ),
    "tokens": (
        count_tokens,
        "n_tokens",
        lambda by_id: by_id[20].n_tokens > 100_000 > by_id[0].n_tokens,
    ),
}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_unrelated_columns(spark, name, rows):
    operator, output_col, check_output = OPERATORS[name]
    docs = create_df(
        spark, "doc_id long, text string, lang string, source string", rows
    )
    docs = docs.withColumns(
        {column: F.lit("mine") for column in [*CONFLICTING_COLUMNS, output_col.upper()]}
    )
    result_df = operator(docs.withColumn("html", F.col("text")))
    assert [column for column in result_df.columns if column.lower() == output_col] == [
        output_col
    ]

    result_rows = result_df.collect()
    assert sorted(str(row.doc_id) for row in result_rows) == sorted(
        str(row[0]) for row in rows
    )
    assert all(
        row[column] == "mine" != row[output_col]
        for row in result_rows
        for column in CONFLICTING_COLUMNS
    )
    assert not rows or check_output({row.doc_id: row for row in result_rows})


@pytest.mark.parametrize(
    "report",
    [queries.quality_verdicts, queries.license_labels, queries.benchmark_overlap],
)
def test_plan_avoids_python_execution_and_cross_joins(spark, sample_data, report):
    plan = get_executed_plan(report(spark, str(sample_data / "sf0.001")))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
