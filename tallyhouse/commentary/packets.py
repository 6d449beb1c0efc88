"""Review packets: the issues, evidence and control totals given to a commentary writer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import last_per_key
from tallyhouse.functions.numeric import totals_reconcile
from tallyhouse.functions.text import display_value
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.reconciliation import LAYER_TOTALS

# Draft validation is expensive, so drafts with a skewed packet key are split across small tasks.
DRAFTS_PER_TASK = 2_000


def join_packet_fields(
    drafts: DataFrame, packets: DataFrame, fields: dict[str, Column]
) -> DataFrame:
    """Left join each draft to its packet's ``period`` and ``fields``; null if there is no match."""
    lookup_df = packets.withColumns(fields).select("packet_id", "period", *fields)
    return join_lookup(drafts, lookup_df, "packet_id", rows_per_task=DRAFTS_PER_TASK)


def with_trust_flags(packets: DataFrame) -> DataFrame:
    """Add control and reconciliation flags, marking a packet ``trusted`` if both pass.

    The check fails closed: missing values count as failures.
    """

    def is_unreconciled(control_total: Column) -> Column:
        source, fact, mart = (control_total[name] for name in LAYER_TOTALS)
        return (source + fact + mart).isNull() | ~totals_reconcile(source, fact, mart)

    failed_totals = F.filter("totals", is_unreconciled)
    controls_passed = F.expr(
        "array_size(failed_controls) <=> 0 AND marts_present IS TRUE"
    )
    reconciled = F.array_size(failed_totals).eqNullSafe(0)
    return packets.withColumns(
        {
            "failed_control_count": F.size("failed_controls"),
            "controls_passed": controls_passed,
            "checked_measures": F.size("totals"),
            "failed_measures": F.array_compact(failed_totals["measure"]),
            "reconciled": reconciled,
            "trusted": controls_passed & reconciled,
        }
    )


def check_packet_trust(packets: DataFrame) -> DataFrame:
    """Check whether each packet's data can be trusted for commentary."""
    content_cols = [
        name for name in packets.columns if name not in ("packet_id", "period")
    ]
    return with_trust_flags(packets).drop(*content_cols)


def extract_entities(packets: DataFrame) -> DataFrame:
    """Return the distinct entities in each packet.

    Attributes come from the entity's last issue, falling back to its last evidence item.
    """

    def build_mention(item: Column, entity_type: Column, origin: str) -> Column:
        return F.struct(
            item["entity_id"].alias("entity_id"),
            entity_type.alias("entity_type"),
            item["entity_name"].alias("entity_name"),
            F.lit(origin).alias("origin"),
        )

    def get_id_prefix(item: Column) -> Column:
        return F.substring_index(item["entity_id"], "_", 1)

    mentions = F.concat(
        F.transform(
            "evidence",
            lambda item: build_mention(item, get_id_prefix(item), "evidence"),
        ),
        F.transform(
            "issues", lambda item: build_mention(item, item["entity_type"], "issue")
        ),
    )
    type_col = F.col("entity_type")
    capitalised = F.concat(
        F.upper(F.left(type_col, F.lit(1))), F.lower(F.substr(type_col, F.lit(2)))
    )
    return packets.select(
        "packet_id", F.inline(last_per_key(mentions, "entity_id"))
    ).withColumn(
        "entity_type",
        F.when(F.col("origin") == "evidence", capitalised).otherwise(type_col),
    )


def format_evidence(packets: DataFrame) -> DataFrame:
    """Return one row per evidence item, with its 1-based position and display value."""
    return packets.select(
        "packet_id", F.posexplode("evidence").alias("offset", "item")
    ).select(
        "packet_id",
        (F.col("offset") + 1).alias("item_no"),
        "item.evidence_id",
        display_value("item.value", "item.unit").alias("display_value"),
    )
