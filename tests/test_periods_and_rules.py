from datetime import date

import pytest

from aftercast import Period, Rules, SplitRule
from aftercast.periods import resolve_month


def test_resolve_month_defaults_to_previous_month():
    assert resolve_month(today=date(2026, 1, 31)) == date(2025, 12, 1)
    assert (
        resolve_month("2026-06") == resolve_month(date(2026, 6, 17)) == date(2026, 6, 1)
    )


@pytest.mark.parametrize("text", ["2026-13", "06-2026", "2026-06-01", ""])
def test_resolve_month_rejects_invalid_strings(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        resolve_month(text)


def test_trailing_window_ends_at_anchor_month():
    assert Period.trailing("2026-01", 2).months == [date(2025, 12, 1), date(2026, 1, 1)]
    assert Period.trailing("2026-01", 1).months == [date(2026, 1, 1)]
    with pytest.raises(ValueError, match="at least 1 month"):
        Period.trailing("2026-01", 0)


def test_period_contains_every_day_of_its_months(build):
    days = [
        date(2026, 5, 31),
        date(2026, 6, 1),
        date(2026, 6, 30),
        date(2026, 7, 1),
        None,
    ]
    df = build.frame("day date", [(day,) for day in days])
    assert [
        row.day for row in df.filter(Period.month("2026-06").contains("day")).collect()
    ] == days[1:3]


def test_rules_are_parsed_from_dict():
    split_config = {
        "bu": "D1",
        "product": "SET",
        "groups_by_location": {"NORTH": "DESKS"},
    }
    rules = Rules.from_dict(
        {"region": "EMEA", "splits": [split_config], "bu_order": ["D1"]}
    )
    assert rules == Rules(
        region="EMEA", splits=(SplitRule(**split_config),), bu_order=("D1",)
    )


def test_rules_reject_non_uppercase_values_and_duplicate_splits():
    split_rule = SplitRule("D1", "SET", {"NORTH": "DESKS"})
    with pytest.raises(ValueError, match="upper case"):
        Rules(region="Americas")
    with pytest.raises(ValueError, match="upper case"):
        SplitRule("D1", "SET", {"NORTH": "Desks"})
    with pytest.raises(ValueError, match="only one split"):
        Rules(splits=(split_rule, split_rule))
