"""Finance-owned settings, configurable without code changes: calendar, thresholds and scenarios."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

_PERIOD = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def month_number(period: str) -> int:
    """Convert a ``YYYY-MM`` period to the number of months since January of year 0."""
    if not _PERIOD.fullmatch(period):
        raise ValueError(f"{period!r} is not a month written YYYY-MM")
    return int(period[:4]) * 12 + int(period[5:]) - 1


def shift_period(period: str, months: int) -> str:
    """Shift ``period`` forward by ``months``, or backward if ``months`` is negative."""
    year, month = divmod(month_number(period) + months, 12)
    return f"{year:04d}-{month + 1:02d}"


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of accounting months to report on."""

    first: str = "2023-08"
    last: str = "2025-12"

    def __post_init__(self) -> None:
        if month_number(self.first) > month_number(self.last):
            raise ValueError(
                f"the calendar starts at {self.first}, after its end {self.last}"
            )

    @property
    def periods(self) -> list[str]:
        num_months = month_number(self.last) - month_number(self.first) + 1
        return [shift_period(self.first, offset) for offset in range(num_months)]

    @property
    def first_january(self) -> str:
        """The January in which trend reports start; earlier months are only used for lookback."""
        return shift_period(self.first, -month_number(self.first) % 12)

    @property
    def last_year(self) -> int:
        return int(self.last[:4])


@dataclass(frozen=True)
class Thresholds:
    """Management thresholds for segments, classifications and issues. Percentages are fractions."""

    revenue_variance_pct: float = 0.05
    margin_drop_bps: float = 200
    min_forecast_accuracy: float = 0.85
    min_coverage: float = 0.75
    max_top_10_share: float = 0.25
    customer_margin_drop_bps: float = 500
    customer_low_growth_pct: float = 0.05
    customer_trend_bps: float = 100
    opex_variance_pct: float = 0.05
    opex_variance_amount: float = 10_000
    opex_persistence_months: float = 4


@dataclass(frozen=True)
class Scenario:
    """What-if growth and margin changes, as fractions, applied to the latest year's actuals."""

    scenario_name: str
    display_order: int
    revenue_growth: float
    margin_change: float
    expense_growth: float


STANDARD_SCENARIOS = (
    Scenario("Base", 1, revenue_growth=0.05, margin_change=0.0, expense_growth=0.04),
    Scenario(
        "Upside", 2, revenue_growth=0.10, margin_change=0.015, expense_growth=0.03
    ),
    Scenario(
        "Downside", 3, revenue_growth=-0.02, margin_change=-0.02, expense_growth=0.06
    ),
)


@dataclass(frozen=True)
class Settings:
    """The complete configuration for a run.

    ``focus_region`` is the region whose figures are included in the evidence package.
    ``known_overrun`` is an expense line known to be in structural overrun; a control fails if
    it is no longer classified as such.
    """

    calendar: Calendar = Calendar()
    thresholds: Thresholds = Thresholds()
    scenarios: tuple[Scenario, ...] = STANDARD_SCENARIOS
    focus_region: str = "West"
    known_overrun: str = "Engineering / Software"

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse a JSON object matching this class's fields, using defaults for omitted keys."""
        config = json.loads(text)
        config["calendar"] = Calendar(**config.get("calendar", {}))
        config["thresholds"] = Thresholds(**config.get("thresholds", {}))
        if "scenarios" in config:
            config["scenarios"] = tuple(
                Scenario(**scenario) for scenario in config["scenarios"]
            )
        return cls(**config)

    def scenario(self, name: str) -> Scenario:
        return {scenario.scenario_name: scenario for scenario in self.scenarios}[name]


DEFAULTS = Settings()
