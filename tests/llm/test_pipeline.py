"""Tests for the corpus pipeline. The insult, benchmark item and password are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tallyhouse.llm.tables import SCHEMAS, read_table
from tallyhouse.session import materialize
from tests.llm.corpus import generate_prose, create_df


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_tables(**tables):
        for name, schema in SCHEMAS.items():
            extra_columns = ", score string, class_id string, secrets string, sampled string, n_hit string"
            df = create_df(
                spark,
                schema + extra_columns * (name == "documents"),
                tables.get(name, []),
            )
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_applies_and_preserves_clean_documents(spark, corpus_of):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 200) for _ in range(60)]
    benchmark_text = generate_prose(rng, 20)
    long_text = generate_prose(rng, 900)
    texts = [
        *enumerate(clean_texts),
        (100, f"{generate_prose(rng, 100)} You are a worthless idiot!"),
        (101, clean_texts[0]),
        (102, clean_texts[1] + " Two more."),
        (2, clean_texts[2]),
        (103, f"{generate_prose(rng, 50)} {benchmark_text}"),
        (104, f"{benchmark_text} {long_text}"),
        (105, "Log in with password=k7Zpq2Lmx today."),
        (106, None),
        (107, ""),
        (None, clean_texts[3]),
    ]
    rows = [
        (
            doc_id,
            text,
            rng.choice(["xx", None]),
            rng.choice("ab"),
            len(text or ""),
            *["mine"] * 5,
        )
        for doc_id, text in texts
    ]
    data_dir = corpus_of(documents=rows, benchmark=[(1, benchmark_text)])
    docs = input_df = read_table(spark, data_dir, "documents")

    dropped_ids, ids_before = {}, [doc_id for doc_id, _ in texts]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        ids_after = [row.doc_id for row in docs.collect()]
        dropped_ids[name], ids_before = {
            i for i in ids_before if ids_after.count(i) < ids_before.count(i)
        }, ids_after
    assert list(dropped_ids.values()) == [{100}, {2, 101, 102, 107}, {103}, set()]
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert [rows_by_id[doc_id].text for doc_id in range(60)] == clean_texts
    assert [rows_by_id[doc_id].text for doc_id in (104, 105, 106)] == [
        long_text,
        "Log in with password=[SECRET] today.",
        None,
    ]
    assert all(
        row[4:] == (len(row.text or ""), *["mine"] * 5) for row in rows_by_id.values()
    )

    sampled_rows = corpus_pipeline.sample_mixture(spark, docs, data_dir).collect()
    assert 15 < len(sampled_rows) < 50
    assert all(
        row[: len(input_df.columns)] == tuple(rows_by_id[row.doc_id])
        for row in sampled_rows
    )


def test_empty_corpus_returns_empty_mixture(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of()).isEmpty()
