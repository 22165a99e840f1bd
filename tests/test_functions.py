"""Test the parsing, calendar and formatting functions against fixed examples and their Python equivalents."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from taktline.functions.dates import (
    detect_date_format,
    to_epoch_seconds,
    parse_mixed_timestamp,
    parse_strict_date,
    from_epoch_seconds,
)
from taktline.functions.formatting import (
    count_text,
    day_label,
    hours_text,
    percent_text,
)
from taktline.functions.numbers import comma_number, number, to_rounded_hours
from taktline.functions.text import (
    WHITE_SPACE,
    compacted,
    folded,
    quote_literal,
    squeezed,
    trimmed,
)
from taktline.functions.workdays import (
    business_day_number,
    subtract_business_days,
    is_business_day,
    week_start,
)
from tests.messy_plant import NO_BREAK, WIDE, ZERO_WIDTH
from tests.support import collect_rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on a list of values, exposed as column ``x``."""

    def apply(expression, values):
        return [
            value
            for (value,) in collect_rows(
                spark.createDataFrame(pa.table({"x": list(values)})).select(expression)
            )
        ]

    return apply


@pytest.fixture
def assert_maps(evaluate):
    def check(expression, cases):
        assert dict(zip(cases, evaluate(expression, cases), strict=True)) == cases

    return check


def test_whitespace_handling_matches_python_strip(evaluate):
    characters = [chr(code_point) for code_point in range(0x3100)]
    padded = [f"{character}7{character}" for character in characters]
    assert set(WHITE_SPACE) == {
        character for character in characters if character.isspace()
    }
    assert evaluate(trimmed("x"), padded) == [text.strip() for text in padded]
    assert evaluate(number("x") == 7, padded) == [
        character.isspace() for character in characters
    ]


@pytest.mark.parametrize(
    ("tidy", "expected"),
    [
        (trimmed, f"ñ {NO_BREAK}1{ZERO_WIDTH}"),
        (squeezed, f"ñ{NO_BREAK}1{ZERO_WIDTH}"),
        (folded, f"Ñ{NO_BREAK}1{ZERO_WIDTH}"),
        (compacted, "Ñ1"),
    ],
)
def test_text_normalization_levels(assert_maps, tidy, expected):
    assert_maps(
        tidy("x"), {f"\t ñ {NO_BREAK}1{ZERO_WIDTH}{WIDE}": expected, " ": "", None: ""}
    )


def test_quote_literal_round_trips_through_sql(spark):
    text = "it's \\n \\' \"a\"\n${spark.app.name}"
    assert spark.range(1).selectExpr(quote_literal(text)).first()[0] == text


def test_number_parsing(assert_maps):
    valid = {
        "12": 12,
        "+40": 40,
        ".5": 0.5,
        "7.": 7,
        "1e3": 1000,
        " -2.5E-1\n": -0.25,
        "1" + "0" * 30: 1e30,
    }
    invalid = [
        None,
        "",
        "n/a",
        "nan",
        "Infinity",
        "12d",
        "1f",
        "1_000",
        "1,5",
        "0x10",
        "1e999",
        "-1e999",
        "٣",
        ".",
        "1 2",
    ]
    assert_maps(number("x"), valid | dict.fromkeys(invalid, 0))


def test_decimal_comma_parsing(assert_maps):
    assert_maps(
        comma_number("x"),
        {"1,5": 1.5, "1.5": 1.5, ",5": 0.5, "1.234,5": 0, "1,2,3": 0, None: 0},
    )


def test_hour_rounding_matches_numpy(evaluate):
    seconds = np.arange(-10.0, 86_401.0)
    assert (
        evaluate(to_rounded_hours("x"), seconds)
        == np.where(seconds > 0, (seconds / 3600).round(2), 0).tolist()
    )


def test_strict_date_parsing(assert_maps):
    valid = {"5/1/2024": date(2024, 1, 5), f"{NO_BREAK}29/02/2024 ": date(2024, 2, 29)}
    invalid = [
        None,
        "",
        "31/02/2024",
        "29/2/2023",
        "05/01/24",
        "05/01/2024 08:00",
        "2024-01-05",
        "1/25/2024",
        "1/1/0000",
    ]
    assert_maps(parse_strict_date("x"), valid | dict.fromkeys(invalid))


def test_mixed_timestamp_parsing_prefers_day_first(assert_maps):
    cases = {
        "05/01/2024": ("d/M/yyyy", datetime(2024, 1, 5)),
        "1/25/2024 7:05": ("M/d/yyyy", datetime(2024, 1, 25, 7, 5)),
        "2024-1-5 23:59:59": ("yyyy-M-d", datetime(2024, 1, 5, 23, 59, 59)),
        "5-1-2024": ("d-M-yyyy", datetime(2024, 1, 5)),
        "5/1/99": ("d/M/yy", datetime(2099, 1, 5)),
        # This time falls in a DST gap in the session time zone.
        "10/3/2024 2:30": ("d/M/yyyy", datetime(2024, 3, 10, 2, 30)),
    }
    cases |= dict.fromkeys(
        [None, "5/1/2024 24:00", "5/1/2024 8:5", "5/1/2024T8:00", "1/25/24", "now"],
        (None, None),
    )
    assert_maps(
        detect_date_format("x"),
        {text: date_format for text, (date_format, _) in cases.items()},
    )
    assert_maps(
        parse_mixed_timestamp("x"),
        {text: timestamp for text, (_, timestamp) in cases.items()},
    )


def test_date_formats_are_configurable(assert_maps):
    assert_maps(
        parse_mixed_timestamp("x", ["yyyy.M.d"]),
        {"2024.1.5 8:00": datetime(2024, 1, 5, 8), "2024-1-5": None},
    )
    with pytest.raises(ValueError, match="date form"):
        parse_mixed_timestamp("x", ["dd/MM/yyyy"])


def test_epoch_seconds_use_wall_clock_time(assert_maps):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
    ]
    epoch_seconds = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(seconds=1) for ts in timestamps
    }
    assert_maps(
        to_epoch_seconds("to_timestamp_ntz(x)"),
        {str(ts): seconds for ts, seconds in epoch_seconds.items()},
    )
    assert_maps(
        from_epoch_seconds("x"), {seconds: ts for ts, seconds in epoch_seconds.items()}
    )


def test_business_calendar_matches_numpy(evaluate):
    days = [
        start + timedelta(days=offset)
        for start in (date(1969, 12, 20), date(2024, 1, 1))
        for offset in range(25)
    ]
    assert evaluate(is_business_day("x"), days) == np.is_busday(days).tolist()
    assert evaluate(week_start("x"), days) == [
        day - timedelta(days=day.weekday()) for day in days
    ]
    day_numbers = evaluate(business_day_number("x"), days)
    assert (
        np.busday_offset("1970-01-05", day_numbers).tolist()
        == np.busday_offset(days, 0, roll="backward").tolist()
    )
    for n_days in (0, 1, 7):
        expected = np.busday_offset(days, -n_days, roll="backward").tolist()
        assert evaluate(subtract_business_days("x", str(n_days)), days) == expected


def test_number_formatting_matches_python(evaluate):
    rng = random.Random(1)
    values = [step / 1000 for step in range(-3000, 30_000)] + [
        rng.uniform(-1e7, 1e7) for _ in range(2000)
    ]
    values += [
        rng.uniform(-10, 10) * 10.0**power
        for power in [*range(10, 20)] * 30 + [*range(20, 305)]
    ]
    values += [1e23, 2.0**53, 2.0**63, 1e15 + 0.125, 1e12 + 0.999, 1e12 - 0.001]
    assert evaluate(hours_text("x"), values) == [f"{value:.2f}" for value in values]
    assert evaluate(percent_text("x"), values) == [
        f"{value * 100:.2f}%" for value in values
    ]
    assert evaluate(count_text("x"), values) == [str(round(value)) for value in values]


def test_number_formatting_handles_zeros_and_nulls(evaluate):
    values = [-0.0, -0.00001, None]
    assert evaluate(hours_text("x"), values) == ["0.00", "-0.00", None]
    assert evaluate(percent_text("x"), values) == ["0.00%", "-0.00%", None]
    assert evaluate(count_text("x"), values) == ["0", "0", None]


def test_day_labels(assert_maps):
    assert_maps(
        day_label("x"), {date(2024, 1, 5): "5/01 (V)", date(2023, 12, 27): "27/12 (X)"}
    )
