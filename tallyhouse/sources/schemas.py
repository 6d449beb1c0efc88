"""Declared schemas of all inputs. Types are never inferred from the data.

Revenue is positive and costs are negative. Timestamps are timezone-naive and represent UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_AMOUNT = DecimalType(18, 2)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_PLAN_LINE_FIELDS = {
    "period": _STRING,
    "account": _STRING,
    "department": _STRING,
    "customer_id": _STRING,
    "product_id": _STRING,
    "forecast_amount": _AMOUNT,
    "scenario_version": _STRING,
}

_CONTROL_TOTAL = _build_schema(
    measure=_STRING, source_total=_AMOUNT, fact_total=_AMOUNT, mart_total=_AMOUNT
)
_PACKET_ISSUE = _build_schema(
    issue_id=_STRING,
    issue_type=_STRING,
    severity=_STRING,
    entity_id=_STRING,
    entity_type=_STRING,
    entity_name=_STRING,
)
_PACKET_EVIDENCE = _build_schema(
    evidence_id=_STRING,
    metric=_STRING,
    value=DecimalType(18, 6),
    unit=_STRING,
    entity_id=_STRING,
    entity_name=_STRING,
)
INSIGHT = _build_schema(
    insight_id=_STRING,
    title=_STRING,
    priority=_STRING,
    category=_STRING,
    summary=_STRING,
    issue_ids=_STRING_ARRAY,
    evidence_ids=_STRING_ARRAY,
    entity_ids=_STRING_ARRAY,
    business_implication=_STRING,
    recommended_follow_up=_STRING_ARRAY,
)
_COMMENTARY_FIELDS = {
    "executive_summary": _STRING,
    "top_insights": ArrayType(INSIGHT),
    "known_facts": _STRING_ARRAY,
    "unresolved_questions": _STRING_ARRAY,
    "recommended_actions": _STRING_ARRAY,
    "confidence_notes": _STRING_ARRAY,
}

# Schema of a commentary writer's response to one review packet.
COMMENTARY = _build_schema(**_COMMENTARY_FIELDS)

TABLE_SCHEMAS = {
    "erp_transactions": _build_schema(
        transaction_id=_STRING,
        transaction_date=DateType(),
        period=_STRING,
        account=_STRING,
        account_category=_STRING,
        department=_STRING,
        customer_id=_STRING,
        product_id=_STRING,
        vendor=_STRING,
        amount=_AMOUNT,
        recorded_at=TimestampNTZType(),
    ),
    "epm_plan": _build_schema(**_PLAN_LINE_FIELDS),
    "crm_customers": _build_schema(
        customer_id=_STRING,
        customer_name=_STRING,
        segment=_STRING,
        region=_STRING,
        industry=_STRING,
        account_owner=_STRING,
        contract_start=DateType(),
        contract_end=DateType(),
        status=_STRING,
    ),
    "crm_opportunities": _build_schema(
        opportunity_id=_STRING,
        customer_id=_STRING,
        created_date=DateType(),
        expected_close_date=DateType(),
        stage=_STRING,
        pipeline_amount=_AMOUNT,
        probability=DecimalType(6, 4),
        product_id=_STRING,
        region=_STRING,
    ),
    "operational_kpis": _build_schema(
        period=_STRING,
        record_type=_STRING,
        customer_id=_STRING,
        department=_STRING,
        active_users=IntegerType(),
        support_tickets=IntegerType(),
        implementation_hours=IntegerType(),
        usage_metric=_AMOUNT,
        headcount=IntegerType(),
    ),
    "product_catalog": _build_schema(
        product_id=_STRING,
        product_key=LongType(),
        product_name=_STRING,
        revenue_stream=_STRING,
    ),
    "departments": _build_schema(
        department=_STRING, department_key=LongType(), functional_group=_STRING
    ),
    "plan_revisions": _build_schema(
        revision_id=LongType(),
        submitted_at=TimestampNTZType(),
        **_PLAN_LINE_FIELDS,
        withdrawn=BooleanType(),
    ),
    "extract_lines": _build_schema(
        file_id=LongType(),
        line_no=IntegerType(),
        extract_name=_STRING,
        line_text=_STRING,
    ),
    "unit_issues": _build_schema(
        unit_id=LongType(),
        issue_id=_STRING,
        period=_STRING,
        issue_type=_STRING,
        entity_type=_STRING,
        entity_name=_STRING,
        metric=_STRING,
        actual_value=DoubleType(),
        threshold=DoubleType(),
        severity=_STRING,
        supporting_metric=_STRING,
        status=_STRING,
    ),
    "review_packets": _build_schema(
        packet_id=LongType(),
        period=_STRING,
        marts_present=BooleanType(),
        failed_controls=_STRING_ARRAY,
        totals=ArrayType(_CONTROL_TOTAL),
        issues=ArrayType(_PACKET_ISSUE),
        evidence=ArrayType(_PACKET_EVIDENCE),
    ),
    "commentary_drafts": _build_schema(
        draft_id=LongType(),
        packet_id=LongType(),
        drafted_at=TimestampNTZType(),
        writer=_STRING,
        **_COMMENTARY_FIELDS,
    ),
    "writer_replies": _build_schema(
        reply_id=LongType(),
        packet_id=LongType(),
        subject=_STRING,
        period=_STRING,
        received_at=TimestampNTZType(),
        writer=_STRING,
        reply_text=_STRING,
    ),
}

# An audited company delivers ledger and plan as usual, and these three extracts in one table.
COMBINED_TABLES = ("crm_customers", "crm_opportunities", "operational_kpis")
TABLE_SCHEMAS |= {
    "audited_erp_transactions": TABLE_SCHEMAS["erp_transactions"],
    "audited_epm_plan": TABLE_SCHEMAS["epm_plan"],
    "audited_records": _build_schema(
        record_id=_STRING,
        extract_name=_STRING,
        **{
            field.name: field.dataType
            for name in COMBINED_TABLES
            for field in TABLE_SCHEMAS[name]
            if field.name != "opportunity_id"
        },
    ),
}

# Schemas of the five source-system CSV extracts, before the ledger adds recorded_at.
EXTRACT_SCHEMAS = {
    name: StructType(
        [field for field in TABLE_SCHEMAS[name] if field.name != "recorded_at"]
    )
    for name in (
        "erp_transactions",
        "epm_plan",
        "crm_customers",
        "crm_opportunities",
        "operational_kpis",
    )
}
