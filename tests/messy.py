"""Generate random input tables covering the edge cases that the schemas allow.

Values are drawn from small sets, so ties, zero sums, duplicates and boundary values are common.
All data, including the malformed CSV lines, is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tallyhouse.settings import DEFAULTS
from tallyhouse.sources import schemas
from tests import builders as make

CUSTOMERS = ["CUST1"] * 8 + [f"CUST{n}" for n in range(2, 15)] + ["", "é", "￮", "😀"]
REGIONS = ["West", "West", "west", "Weiß Land", None]
ACCOUNTS = (
    ["Fees"] * 5 + ["Hosting"] * 2 + ["Software"] * 3 + ["Revaluation", "It's \\ ${x}"]
)
AMOUNTS = [None, 0, 100, 100, -100, 250, -1000, -1050, 0.01, -20_000, 1_000_000]
COMMENTARY_TEXTS = [
    "Margins held up well in Q4 for Tier-2 accounts.",
    "Margins held up well over the recent months.",
    "Growth in FY25 was softer than the plan assumed.",
    "Costs rose DUE TO hosting, or so it seems.",
    "It was scaled to plan, and 𝐀caused nothing at all.",
    "A drop of ٣ points was seen,\ncaused by churn.",
    "😀" * 5,
    "",
    None,
]
CSV_FIELDS = {
    "string": [
        "CUST1",
        "CUST2",
        "NEW1",
        "new",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        " x ",
        "#é\\",
        "",
    ],
    "date": ["2024-02-29", '"2025-01-01"', "1500-03-01", "", '""'],
    "integer": ["1", "-0", "007", "2147483647", ""],
    "decimal": ["1", "-12.5", "0099.99", '"3.10"', ""],
}
BAD_CSV_FIELDS = [
    'a"b',
    '"a"b',
    '"',
    "a,b",
    "2023-02-29",
    "1e3",
    " 1",
    "1.",
    "1.23456",
    "9" * 17,
]


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    return {
        "crm_customers": [
            generator.customer(customer_id) for customer_id in sorted(set(CUSTOMERS))
        ],
        "erp_transactions": generator.with_repeats(generator.posting, 900),
        "epm_plan": generator.with_repeats(generator.plan_line, 700),
        "crm_opportunities": generator.with_repeats(generator.opportunity, 300),
        "operational_kpis": generator.with_repeats(generator.kpi, 500),
        "plan_revisions": generator.with_repeats(generator.revision, 400),
        "extract_lines": [
            line for file_id in range(12) for line in generator.delivery(file_id)
        ],
        "unit_issues": generator.with_repeats(generator.unit_issue, 400),
        "review_packets": [generator.packet(packet_id) for packet_id in range(40)],
        "commentary_drafts": generator.with_repeats(generator.draft, 300),
    }


class _MessyDataGenerator(Random):
    def with_repeats(self, make_row, size):
        rows = [make_row(index) for index in range(size)]
        rows += self.choices(rows, k=size // 10) + [rows[0]] * (size // 2)
        self.shuffle(rows)
        return rows

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.9 else self.choice(edge_cases)

    def some(self, make_item, max_items=3):
        return [
            self.mostly(make_item(), None) for _ in range(self.randint(0, max_items))
        ]

    def period(self):
        month = self.choice(DEFAULTS.calendar.periods)
        return self.mostly(month, "2024-13", "2024/07", "", "2026-01")

    def moment(self):
        base_timestamp = self.pick(
            datetime(2024, 3, 2), datetime(2025, 7, 1), datetime(2025, 10, 6)
        )
        return base_timestamp + timedelta(microseconds=self.randint(-1, 1))

    def references(self):
        is_corporate = self.random() < 0.3
        department = self.pick("Engineering", "Engineering", "Sales")
        return {
            "department": self.mostly(department, "sales", None),
            "customer_id": (
                None if is_corporate else self.mostly(self.choice(CUSTOMERS), "CUST1 ")
            ),
            "product_id": (
                None if is_corporate else self.mostly(self.pick("P1", "P2"), "P9", None)
            ),
        }

    def customer(self, customer_id):
        customer_name = self.pick("Twin", ' Padded, "Quoted" ', "Zoë\nand Co", "")
        segment = self.pick("Growth", "a=b", None)
        return make.customer(
            customer_id, self.choice(REGIONS), segment, customer_name=customer_name
        )

    def posting(self, _):
        row = make.posting(self.period(), self.choice(ACCOUNTS), self.choice(AMOUNTS))
        if row["account"] == "Hosting":
            row["account_category"] = self.mostly("COGS", "Revenue")
        vendor = self.pick("Acme", "ACME", None)
        return {
            **row,
            **self.references(),
            "vendor": vendor,
            "recorded_at": self.moment(),
        }

    def plan_line(self, _):
        account = self.mostly(self.choice(ACCOUNTS), "Never Posted")
        version = self.mostly(
            self.pick("Forecast", "Forecast", "Budget"), "forecast", "Actuals"
        )
        row = make.plan_line(
            self.period(), account, self.choice(AMOUNTS), scenario_version=version
        )
        return {**row, **self.references()}

    def revision(self, index):
        submission_fields = {
            "revision_id": 7 * index - 99,
            "submitted_at": self.moment(),
        }
        row = {
            **self.plan_line(index),
            **submission_fields,
            "withdrawn": self.random() < 0.2,
        }
        return {
            **row,
            "period": self.mostly(self.pick("2024-04", "2025-12"), row["period"]),
        }

    def opportunity(self, _):
        foreign_keys = self.references()
        return make.opportunity(
            self.mostly(self.choice(DEFAULTS.calendar.periods), "2026-01"),
            self.choice(AMOUNTS),
            foreign_keys["customer_id"],
            self.mostly(0.5, None, -0.1234, 2),
            created_date=self.pick(
                date(2023, 7, 31), *[date(2023, 8, 1), date(2025, 12, 31)] * 4
            ),
            product_id=foreign_keys["product_id"],
            stage=self.pick("Quoted", "Scoping"),
            region=self.choice(REGIONS),
        )

    def kpi(self, _):
        foreign_keys = self.references()
        count_columns = (
            "active_users",
            "support_tickets",
            "implementation_hours",
            "headcount",
        )
        return make.kpi(
            self.period(),
            foreign_keys["customer_id"],
            record_type=self.mostly("Customer", "Department", "customer"),
            department=foreign_keys["department"],
            usage_metric=make.to_decimal(self.choice(AMOUNTS)),
            **{
                name: self.mostly(self.randint(0, 9), None, -3, 2**31 - 1)
                for name in count_columns
            },
        )

    def delivery(self, file_id):
        extract = [*schemas.EXTRACT_SCHEMAS, "payroll"][file_id % 6]
        schema = schemas.EXTRACT_SCHEMAS.get(
            extract, schemas.EXTRACT_SCHEMAS["epm_plan"]
        )

        def make_csv_line():
            fields = [
                self.choice(CSV_FIELDS[field.dataType.typeName()]) for field in schema
            ]
            if self.random() < 0.4:
                fields[self.randrange(len(fields))] = self.choice(BAD_CSV_FIELDS)
            return self.mostly(",".join(fields), "", ",".join(schema.names))

        return make.delivery(file_id, extract, *(make_csv_line() for _ in range(60)))

    def unit_issue(self, index):
        issue_types = [
            "Structural OpEx Overrun",
            "Customer Profitability Deterioration",
        ]
        issue_types += [
            "Pipeline Coverage Weakness",
            *(f"Other {self.randrange(20)}" for _ in range(2)),
        ]
        supporting_metric = f"{self.pick(0, 4, '007', '9' * 30)} material months, Revenue rank {index % 14}"
        return make.unit_issue(
            self.pick(f"CUST{index}", f"ISS-CUST-é{index}", f"-straße {index}-"),
            self.choice(issue_types),
            self.mostly(self.pick("High", "Medium", "Low"), "high", None),
            unit_id=self.pick(1, 1, 1, 2, 3, index),
            period=self.mostly("2025-11", "2025-10"),
            entity_type=self.pick("Customer", "Company", "Department / Account"),
            entity_name=self.pick(" Weiß & Co ", "日本"),
            metric=self.pick(
                "Forecast Variance", "Coverage (bps)", "Coverage", "coverage"
            ),
            actual_value=self.mostly(
                self.pick(0.5, -12_345.25), None, float("nan"), 1e308
            ),
            threshold=self.mostly(self.pick(0.75, -10_000.0), None, 0.0, float("-inf")),
            supporting_metric=self.mostly(
                supporting_metric, supporting_metric.upper(), None
            ),
        )

    def id_of(self, prefix):
        return self.mostly(
            f"{prefix}{self.randint(1, 3)}", None, "", "lower case", "_X"
        )

    def packet(self, packet_id):
        def make_issue():
            severity = self.mostly(self.pick("High", "Medium", "Low"), "high", None)
            entity_fields = {
                "entity_id": self.id_of("REGION_"),
                "entity_name": self.pick("A", "B", None),
            }
            return make.make_packet_issue(self.id_of("I-"), severity, **entity_fields)

        def make_evidence():
            value = self.pick(
                None, 0, -0.0004, 0.125, 2.5, 999.5, -1250, 999_950, 987_654_321_098
            )
            unit = self.pick(
                "currency", "currency", "percentage", "basis_points", "ratio", None
            )
            entity_fields = {
                "entity_id": self.id_of("REGION_"),
                "entity_name": self.pick("C", "D", None),
            }
            return make.make_evidence_item(
                self.id_of("E"), value, unit, **entity_fields
            )

        def make_total():
            source_total = self.pick(5, 5, 5.01, 5.02, None)
            return make.make_control_total(source_total, measure=self.pick("A", None))

        if packet_id % 4 == 0:
            return make.packet(packet_id)
        return make.packet(
            packet_id,
            marts_present=self.mostly(True, False),
            failed_controls=self.mostly([], [None], ["a", "a"]),
            totals=self.some(make_total, 2),
            issues=self.some(make_issue, 5),
            evidence=self.some(make_evidence, 8),
        )

    def draft(self, draft_id):
        def mutate(record):
            mutated = {}
            for name, value in record.items():
                if name.endswith("_ids") or name == "known_facts":
                    prefix = {"issue_ids": "I-", "entity_ids": "REGION_"}.get(name, "E")
                    replacement = self.some(lambda: self.id_of(prefix), 7)
                elif name == "priority":
                    replacement = self.pick("medium", "low", "High")
                elif name == "insight_id":
                    replacement = self.pick("AI-2", "AI-3", "AI-", "AI-1\n")
                elif isinstance(value, list):
                    replacement = self.some(lambda: self.choice(COMMENTARY_TEXTS), 5)
                else:
                    replacement = (
                        self.choice(COMMENTARY_TEXTS)
                        if isinstance(value, str)
                        else value
                    )
                replacement = (
                    self.mostly(replacement, None)
                    if isinstance(value, (str, list))
                    else replacement
                )
                mutated[name] = replacement if self.random() < mutation_rate else value
            return mutated

        mutation_rate = self.pick(0.03, 0.1, 0.7)
        row = mutate(make.draft(draft_id, self.randrange(44), drafted_at=self.moment()))
        return {
            **row,
            "top_insights": self.mostly(
                self.some(lambda: mutate(make.make_insight())), None
            ),
        }
