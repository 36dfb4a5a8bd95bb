import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aftercast.functions import dates, metrics, text
from tests.support import NAN, NBSP

# Python also strips four control characters that Unicode does not classify as whitespace.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def evaluate(build, column, values, data_type="string"):
    df = build.frame(f"n int, value {data_type}", list(enumerate(values)))
    return [result for _, result in sorted(df.select("n", column).collect())]


def check(build, column, cases, data_type="string"):
    assert dict(zip(cases, evaluate(build, column, list(cases), data_type))) == cases


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(WHITE_SPACE + "aZ0~\xe9\xdf\x00\N{SNOWMAN}", max_size=6), min_size=60
    )
)
def test_text_normalization_matches_python(build, values):
    stripped = [value.strip(WHITE_SPACE) for value in values]
    assert evaluate(build, text.strip("value"), values) == stripped
    assert evaluate(build, text.clean_key("value"), values) == [
        value.upper() for value in stripped
    ]


def test_clean_key_strips_only_leading_and_trailing_whitespace(build):
    padded = [
        template.format(c) for c in WHITE_SPACE for template in ("{0}a{0}b", "a{0}b{0}")
    ]
    expected = [f"A{c}B" for c in WHITE_SPACE for _ in range(2)]
    assert evaluate(build, text.clean_key("value"), padded) == expected


def test_null_and_empty_keys_stay_distinct_but_both_are_blank(build):
    check(build, text.clean_key("value"), {None: None, "": "", NBSP: "", "007": "007"})
    check(
        build, text.is_blank("value"), {None: True, "": True, "\t": True, " x": False}
    )


def test_legacy_bu_names_are_recoded_ignoring_case_and_padding(build):
    column = text.clean_bu_key("value", {"Division": "D200"})
    check(
        build,
        column,
        {" division": "D200", "d100": "D100", "Divisions": "DIVISIONS", None: None},
    )


def test_parse_number_accepts_only_plain_decimals(build):
    valid_cases = {
        "5": 5.0,
        f" -1.5{NBSP}": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1.5E+02": 150.0,
    }
    invalid_inputs = [
        "1,200",
        "$5",
        "(5)",
        "NaN",
        "Infinity",
        "5d",
        "0x10",
        "1e",
        "-",
        ".",
        "",
        None,
    ]
    check(
        build, text.parse_number("value"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_date_accepts_only_valid_iso_dates(build):
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "\t2026-06-15 23:59:59 ": date(2026, 6, 15),
    }
    invalid_inputs = [
        "2026-02-30",
        "2026-6-1",
        "2026-06",
        "2026-06-01T00:00:00",
        "2026-06-01 24:00:00",
    ]
    check(
        build,
        dates.parse_date("value"),
        valid_cases | dict.fromkeys([*invalid_inputs, "0000-01-01", "", None]),
    )


def test_parse_fiscal_year_uses_first_match_or_default(build):
    cases = {
        "FY27": 2027,
        "xfy2512": 2025,
        "FY2 FY24 FY23": 2024,
        "Plan": 2030,
        None: 2030,
    }
    check(build, dates.parse_fiscal_year("value", 2030), cases)


def test_parse_month_name(build):
    cases = {
        " jan": 1,
        "DEC": 12,
        "Qtr1": 0,
        "June": 0,
        "Jan,Feb": 0,
        "": 0,
        None: None,
    }
    check(build, dates.parse_month_name("value"), cases)


def test_missing_amounts_count_as_zero(build):
    assert evaluate(
        build, metrics.zero_if_missing("value"), [None, NAN, -2.0], "double"
    ) == [0, 0, -2]


def test_safe_divide_returns_null_for_zero_denominator_and_never_negative_zero(build):
    df = build.frame(
        "top double, bottom double", [(1.0, 0.0), (1.0, -0.0), (0.0, -0.34)]
    )
    by_zero, by_negative_zero, zero_quotient = (
        row[0] for row in df.select(metrics.safe_divide("top", "bottom")).collect()
    )
    assert by_zero is None and by_negative_zero is None
    assert math.copysign(1, zero_quotient) == 1


@pytest.mark.parametrize(
    ("goal", "expected"),
    [
        ("nearest_one", ["Tie", "Marketing", "Tie", ""]),
        ("lowest", ["Stats Model", "Stats Model", "Tie", ""]),
        ("highest", ["Marketing", "Marketing", "Tie", ""]),
    ],
)
def test_winner(build, goal, expected):
    df = build.frame(
        "s double, m double", [(0.5, 1.5), (0.2, 0.9), (2.0, 2.0), (None, 1.0)]
    )
    assert [
        row[0] for row in df.select(metrics.winner("s", "m", goal)).collect()
    ] == expected
