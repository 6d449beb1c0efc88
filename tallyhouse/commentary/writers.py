"""Commentary writers and the Spark configuration that selects one.

All writer output is strictly parsed and validated before it reaches readers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.commentary import model_calls
from tallyhouse.commentary.model_calls import ChatModel, WriterConfigurationError
from tallyhouse.commentary.template import build_template_commentary
from tallyhouse.session import shuffle_partitions

# Pickle the model client by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(model_calls)

WRITER_CONFIG_KEY = "spark.tallyhouse.writer"


class Writer(Protocol):
    def reply_to(self, packets: DataFrame, instructions: str) -> DataFrame:
        """Generate replies for review packets, which include their ``material`` as a JSON string.

        Returns ``draft_id``, ``packet_id``, ``drafted_at``, ``writer``, ``reply_text`` and
        ``writer_error``, which is set if the call failed.
        """


@dataclass(frozen=True)
class ModelWriter:
    """Calls ``model(instructions, material)`` once per packet.

    A failed call yields a null reply and the exception type. Configuration errors fail the job.
    """

    model: Callable[[str, str], str]
    name: str
    calls_per_task: int = 4

    def reply_to(self, packets: DataFrame, instructions: str) -> DataFrame:
        model = self.model
        calls_per_task = self.calls_per_task

        def call_model(material: str) -> tuple[str | None, str | None]:
            try:
                return model(instructions, material), None
            except WriterConfigurationError:
                raise
            except Exception as error:
                return None, type(error).__name__

        def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with ThreadPoolExecutor(calls_per_task) as pool:
                for batch in batches:
                    results = list(pool.map(call_model, batch["material"]))
                    batch_replies = pd.DataFrame(
                        results, columns=["reply_text", "writer_error"]
                    )
                    yield batch_replies.assign(packet_id=batch["packet_id"].to_numpy())

        replies = (
            packets.select("packet_id", "material")
            # Model latency dominates, so spread even a small input over many tasks.
            .repartition(
                shuffle_partitions(packets.sparkSession), "packet_id"
            ).mapInPandas(
                process_batches,
                "reply_text string, writer_error string, packet_id bigint",
            )
        )
        return _with_writer_metadata(replies, self.name)


class TemplateWriter:
    """Generates template text with valid citations, for dry runs or when no model is available."""

    def reply_to(self, packets: DataFrame, instructions: str) -> DataFrame:
        reply = F.to_json(build_template_commentary()).alias("reply_text")
        no_error = F.lit(None).cast("string").alias("writer_error")
        return _with_writer_metadata(
            packets.select("packet_id", reply, no_error), "template"
        )


@dataclass(frozen=True)
class RecordedWriter:
    """Replays deduplicated ``writer_replies``, matched to packets by the join key ``on``."""

    replies: DataFrame
    on: str = "packet_id"

    def reply_to(self, packets: DataFrame, instructions: str) -> DataFrame:
        packet_keys = packets.select("packet_id", F.col(self.on).alias("_asked"))
        recorded = self.replies.withColumn("_asked", F.col(self.on)).drop("packet_id")
        return (
            recorded.dropDuplicates(["reply_id"])
            .join(packet_keys, "_asked")
            .selectExpr(
                "reply_id AS draft_id",
                "packet_id",
                "received_at AS drafted_at",
                "writer",
                "reply_text",
                "string(null) AS writer_error",
            )
        )


def get_configured_writer(
    spark: SparkSession,
    default: str = "template",
    recorded: Callable[[], Writer] | None = None,
) -> Writer:
    """Return the writer set in ``spark.tallyhouse.writer``: ``template``, ``chat`` or ``recorded``.

    ``chat`` requires ``.url`` and ``.model`` under that prefix; ``.keyVariable`` is optional.
    ``recorded`` is only available if the job supplies a factory for it.
    """
    writer_type = spark.conf.get(WRITER_CONFIG_KEY, default)
    if writer_type == "template":
        return TemplateWriter()
    if writer_type == "recorded" and recorded:
        return recorded()
    if writer_type != "chat":
        raise WriterConfigurationError(f"this job has no writer {writer_type!r}")
    url, model_name, key_variable = (
        spark.conf.get(f"{WRITER_CONFIG_KEY}.{key}", None)
        for key in ("url", "model", "keyVariable")
    )
    if not (url and model_name):
        raise WriterConfigurationError(
            f"the chat writer needs {WRITER_CONFIG_KEY}.url and {WRITER_CONFIG_KEY}.model"
        )
    return create_chat_writer(url, model_name, key_variable)


def create_chat_writer(
    url: str, model_name: str, key_variable: str | None = None
) -> Writer:
    if not url.startswith(("https://", "http://")):
        raise WriterConfigurationError(f"{url!r} is no web address")
    return ModelWriter(ChatModel(url, model_name, key_variable), model_name)


def _with_writer_metadata(replies: DataFrame, name: str) -> DataFrame:
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    metadata = {
        "draft_id": F.xxhash64("packet_id", now),
        "drafted_at": now,
        "writer": F.lit(name),
    }
    return replies.withColumns(metadata)
