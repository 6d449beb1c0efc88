"""Builders for small test input tables. All names, figures and text are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources import schemas

CATEGORIES = {
    "Fees": "Revenue",
    "Hosting": "COGS",
    "Software": "OpEx",
    "Revaluation": "Other",
}
DEPARTMENTS = [
    {"department": "Sales", "department_key": 1, "functional_group": "Commercial"},
    {
        "department": "Engineering",
        "department_key": 2,
        "functional_group": "Technology",
    },
]
PRODUCTS = [
    {
        "product_id": "P1",
        "product_key": 1,
        "product_name": "Core",
        "revenue_stream": "Recurring",
    },
    {
        "product_id": "P2",
        "product_key": 2,
        "product_name": "Care & Co",
        "revenue_stream": "Care",
    },
]

_id_counter = count(1)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted ones are empty, except the two lookup tables."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"departments": DEPARTMENTS, "product_catalog": PRODUCTS, **tables}
    for name, schema in schemas.TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def posting(
    period, account, amount, customer_id=None, product_id=None, **other
) -> dict:
    return {
        "transaction_id": f"T{next(_id_counter):07d}",
        "transaction_date": date(2024, 1, 1),
        "period": period,
        "account": account,
        "account_category": CATEGORIES.get(account, "OpEx"),
        "department": "Engineering",
        "customer_id": customer_id,
        "product_id": product_id,
        "amount": to_decimal(amount),
        "recorded_at": datetime(2024, 1, 1),
        **other,
    }


def plan_line(
    period, account, amount, customer_id=None, product_id=None, **other
) -> dict:
    return {
        "period": period,
        "account": account,
        "department": "Engineering",
        "customer_id": customer_id,
        "product_id": product_id,
        "forecast_amount": to_decimal(amount),
        "scenario_version": "Forecast",
        **other,
    }


def revision(revision_id, day, period, amount, withdrawn=False, **other) -> dict:
    metadata = {"revision_id": revision_id, "submitted_at": datetime(2024, 1, day)}
    return {
        **plan_line(period, "Fees", amount),
        **metadata,
        "withdrawn": withdrawn,
        **other,
    }


def customer(customer_id, region="West", segment="Growth", **other) -> dict:
    identifiers = {"customer_id": customer_id, "customer_name": f"Firm {customer_id}"}
    return {**identifiers, "segment": segment, "region": region, **other}


def opportunity(period, amount, customer_id, probability=0.5, **other) -> dict:
    return {
        "opportunity_id": f"O{next(_id_counter):07d}",
        "customer_id": customer_id,
        "created_date": date(2023, 8, 1),
        "expected_close_date": date.fromisoformat(f"{period}-15"),
        "stage": "Quoted",
        "pipeline_amount": to_decimal(amount),
        "probability": to_decimal(probability),
        "product_id": "P1",
        "region": "West",
        **other,
    }


def kpi(period, customer_id, **other) -> dict:
    return {
        "period": period,
        "record_type": "Customer",
        "customer_id": customer_id,
        **other,
    }


def delivery(file_id, extract_name, *lines) -> list[dict]:
    """Build the rows of a delivered file: a header followed by the given lines."""
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "extract_name": extract_name,
            "line_text": text,
        }
        for line_no, text in enumerate(["header", *lines], start=1)
    ]


def unit_issue(
    issue_id, issue_type="Margin Deterioration", severity="Medium", **other
) -> dict:
    return {
        "unit_id": 1,
        "issue_id": issue_id,
        "period": "2025-12",
        "issue_type": issue_type,
        "entity_type": "Region",
        "entity_name": "West",
        "metric": "Share",
        "actual_value": 1.0,
        "threshold": 1.0,
        "severity": severity,
        **other,
    }


def make_packet_issue(issue_id="I-1", severity="High", **other) -> dict:
    entity = {
        "entity_id": "REGION_WEST",
        "entity_type": "Region",
        "entity_name": "West",
    }
    return {
        "issue_id": issue_id,
        "issue_type": "Margin",
        "severity": severity,
        **entity,
        **other,
    }


def make_evidence_item(
    evidence_id="REVENUE", value=1_250_000, unit="currency", **other
) -> dict:
    metric = {
        "evidence_id": evidence_id,
        "metric": "Revenue",
        "value": to_decimal(value),
        "unit": unit,
    }
    return {**metric, "entity_id": "COMPANY_ALL", "entity_name": "All", **other}


def make_control_total(source=5, fact=5, mart=5, measure="Actuals") -> dict:
    totals = {
        "source_total": to_decimal(source),
        "fact_total": to_decimal(fact),
        "mart_total": to_decimal(mart),
    }
    return {"measure": measure, **totals}


def packet(packet_id=1, **other) -> dict:
    """Build a trusted packet with one issue."""
    return {
        "packet_id": packet_id,
        "period": "2025-12",
        "marts_present": True,
        "failed_controls": [],
        "totals": [make_control_total()],
        "issues": [make_packet_issue()],
        "evidence": [make_evidence_item()],
        **other,
    }


def make_insight(**other) -> dict:
    return {
        "insight_id": "AI-1",
        "title": "Margin needs review",
        "priority": "high",
        "category": "margin",
        "summary": "The margin is outside its agreed band.",
        "issue_ids": ["I-1"],
        "evidence_ids": ["REVENUE"],
        "entity_ids": ["REGION_WEST"],
        "business_implication": "Profit may stay below plan.",
        "recommended_follow_up": ["Review the discounts."],
        **other,
    }


def draft(draft_id=1, packet_id=1, **other) -> dict:
    """Build a draft that passes every validation check against :func:`packet`."""
    return {
        "draft_id": draft_id,
        "packet_id": packet_id,
        "drafted_at": datetime(2026, 1, 5, 23, 30),
        "writer": "test-writer",
        "executive_summary": "Margin is the main concern of Q4.",
        "top_insights": [make_insight()],
        "known_facts": ["REVENUE"],
        "unresolved_questions": [],
        "recommended_actions": ["Name an owner."],
        "confidence_notes": ["Based on the packet alone."],
        **other,
    }


def reply_text(**other) -> str:
    """Serialize the commentary fields of a :func:`draft` as a writer's JSON reply."""
    draft_row = draft(**other)
    return json.dumps({name: draft_row[name] for name in schemas.COMMENTARY.names})


def make_reply(reply_id, text, **other) -> dict:
    context = {"packet_id": 1, "subject": "unit", "period": "2025-12"}
    metadata = {"received_at": datetime(2026, 1, 5), "writer": "test-writer"}
    return {"reply_id": reply_id, "reply_text": text, **context, **metadata, **other}


def make_audited_extracts(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Convert the five extracts to the input format of an audited company."""
    id_cols = {"crm_customers": "customer_id", "crm_opportunities": "opportunity_id"}
    return {
        "audited_erp_transactions": tables["erp_transactions"],
        "audited_epm_plan": tables["epm_plan"],
        "audited_records": [
            {
                **row,
                "extract_name": name,
                "record_id": row.get(id_cols.get(name), f"K{n}"),
            }
            for name in schemas.COMBINED_TABLES
            for n, row in enumerate(tables[name])
        ],
    }
