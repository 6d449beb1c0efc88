"""Two years of synthetic data that pass every control and trigger every issue rule in Dec 2025.

In 2025 margins fall (most sharply for CUST01), West is over-forecast, the sales pipeline shrinks,
and Engineering consistently overspends on software.
"""

from __future__ import annotations

from tallyhouse.settings import Calendar
from tests.builders import customer, kpi, opportunity, plan_line, posting

SPECIAL_CHARS_NAME = ' Zoë "Z", Ltd. '


def tables() -> dict[str, list[dict]]:
    customers = [
        customer(f"CUST{n:02d}", "West" if n % 2 else "East") for n in range(1, 13)
    ]
    customers[0]["customer_name"] = SPECIAL_CHARS_NAME
    postings = []
    plan_lines = []
    opportunities = []
    kpis = []
    for period in Calendar("2024-01", "2025-12").periods:
        is_2025 = period >= "2025"
        for customer_no, customer_row in enumerate(customers, start=1):
            keys = (customer_row["customer_id"], "P1" if customer_no % 3 else "P2")
            revenue = (13 - customer_no) * (1_100 if is_2025 else 1_000)
            cost_percent = 30 if not is_2025 else 60 if customer_no == 1 else 33
            forecast = revenue * (
                2 if is_2025 and customer_row["region"] == "West" else 1
            )
            postings.append(posting(period, "Fees", revenue, *keys))
            postings.append(
                posting(period, "Hosting", -revenue * cost_percent // 100, *keys)
            )
            plan_lines.append(plan_line(period, "Fees", forecast, *keys))
            plan_lines.append(
                plan_line(period, "Fees", revenue, *keys, scenario_version="Budget")
            )
            kpis.append(
                kpi(
                    period,
                    keys[0],
                    support_tickets=customer_no,
                    implementation_hours=100,
                )
            )
        postings.append(posting(period, "Software", -50_000))
        plan_lines.append(
            plan_line(period, "Software", -20_000 if is_2025 else -50_000)
        )
        opportunities.append(
            opportunity(period, 20_000 if is_2025 else 200_000, "CUST01")
        )
        opportunities.append(opportunity(period, 20_000, "CUST02", region="East"))
    return {
        "crm_customers": customers,
        "erp_transactions": postings,
        "epm_plan": plan_lines,
        "crm_opportunities": opportunities,
        "operational_kpis": kpis,
    }
