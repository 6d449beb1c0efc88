"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes a session, the previous stage's output, and the corpus directory containing the
labels and benchmark. Its result is materialized to Parquet, which truncates the query plan and
limits recomputation after an executor loss to part of one stage. All stages preserve their input
columns, including extra ones, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.frames import restore_columns, stash_columns
from tallyhouse.llm.mixing import add_token_counts_and_topics, mix_corpus
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import training_labels
from tallyhouse.llm.secret_scan import common_words, mask_secrets
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.5. Null and empty texts are non-toxic; duplicates are kept."""
    model = train_toxicity(docs, training_labels(spark, sf_dir))
    scored = score_toxicity(stash_columns(docs, text=F.col("text")), model)
    return restore_columns(scored.filter(~F.col("toxic")), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null and empty texts form a single group. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and strip matching passages from the rest.

    Other texts, including null and empty ones, are unchanged. ``n_chars`` is recomputed.
    """
    return _update_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. All rows are kept, including those with null text."""
    return _update_char_counts(mask_secrets(docs, common_words(docs)))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    Null counts as its own category in each. Adds ``n_tokens``, ``topic`` and each document's
    sampling ``probability``.
    """
    input_df = stash_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "lang", "source")}
    )
    sampled = mix_corpus(add_token_counts_and_topics(input_df)).filter("sampled")
    return restore_columns(sampled, docs, "n_tokens", "topic", "probability")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_text),
    ("secrets", hide_secrets),
    ("mixing", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mixture."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
