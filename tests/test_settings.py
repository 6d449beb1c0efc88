from __future__ import annotations

import json
from dataclasses import asdict

import pytest

from tallyhouse.settings import DEFAULTS, Calendar, Settings, shift_period


def test_calendar_lists_every_month_across_years():
    assert Calendar("2023-11", "2024-02").periods == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    assert shift_period("2024-01", -13) == "2022-12"


@pytest.mark.parametrize(
    "first, january", [("2023-08", "2024-01"), ("2024-01", "2024-01")]
)
def test_calendar_returns_first_january_in_range(first, january):
    assert Calendar(first, "2025-12").first_january == january


@pytest.mark.parametrize("first", ["2024-13", "2025-1", "2024/07", "2026-01"])
def test_calendar_rejects_invalid_bounds(first):
    with pytest.raises(ValueError):
        Calendar(first, "2025-12")


def test_json_overrides_only_specified_settings():
    settings = Settings.from_json(
        '{"thresholds": {"min_coverage": 0.5}, "focus_region": "East"}'
    )
    assert (settings.thresholds.min_coverage, settings.focus_region) == (0.5, "East")
    assert settings.thresholds.margin_drop_bps == 200
    assert Settings.from_json(json.dumps(asdict(DEFAULTS))) == DEFAULTS


def test_unknown_setting_raises_type_error():
    with pytest.raises(TypeError):
        Settings.from_json('{"thresholds": {"min_covrage": 0.5}}')
