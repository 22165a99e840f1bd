"""Test the audit and analysis jobs on small synthetic datasets, with hand-computed results for edge cases."""

from datetime import date, datetime

import pytest

from taktline.plans.catalog import JOBS
from taktline.sources.tabs import TABS
from tests.support import assert_rows_equal, collect_rows, write_input_tables


def jan_date(day: int) -> date:
    """Return the given day of January 2024. January 1 is a Monday."""
    return date(2024, 1, day)


def lot(
    day: int,
    qty: int,
    machine: str = "B 1",
    part: str = "P1",
    net_s: int = 3600,
    process_s: int = 3600,
) -> tuple:
    """Build a lot row. With the default times and a default :func:`standard`, its OEE is ``qty`` percent."""
    return f"{day}/1/2024", machine, part, str(qty), str(net_s), str(process_s)


def stop(
    started_at: str,
    duration_s: float,
    reason: str = "",
    machine: str = "B 1",
    part: str = "P1",
) -> tuple:
    day, time = started_at.split()
    return f"{day}/1/2024 {time}", machine, part, str(duration_s), reason


def standard(
    machine: str = "B 1",
    part: str = "P1",
    name: str = "Codo",
    gph: str = "100",
    mul: str = "1",
) -> tuple:
    return machine, part, name, gph, mul, "1"


def entry(
    day: int, qty: float, rejects: float = 0, name: str = "Codo", **extra_fields: str
) -> dict:
    counts = {"log_qty": str(qty), "log_rejects": str(rejects)}
    return {
        "day_text": f"{day}/1/2024",
        "machine": "INYECTORA 2",
        "part_name": name,
        **counts,
        **extra_fields,
    }


def make_ingested_row(tab: str, values: tuple, *loaded_at_parts: int) -> dict:
    return dict(zip(TABS[tab].field_names, values, strict=False)) | {
        "loaded_at": datetime(2024, 1, *loaded_at_parts)
    }


BASE_TABLES = {
    "roster": [
        *((f"B {n}", "B", n) for n in range(1, 9)),
        ("INY 2", "INYECCION", 9),
        ("H1", "H1", 10),
    ],
    "machine_aliases": [("INYECTORA 2", "INY 2")],
    "standards": [
        *map(standard, [*(f"B {n}" for n in range(1, 8)), "H1", "INY 2"]),
        standard("INY 2", "P2"),
    ],
}

EXAMPLES = {
    # Duplicate and overlapping stops count once. The stop spanning midnight makes Jan 4 downtime exceed idle time.
    "unexplained_downtime": (
        {
            "lots": [
                lot(2, 1, process_s=4800),
                lot(3, 1, process_s=4600),
                lot(4, 1, process_s=3700),
                lot(5, 1),
            ],
            "stops": [
                *[stop("2 9:00", 600)] * 2,
                stop("3 9:00", 120),
                stop("3 9:01", 130),
                stop("3 23:59", 360),
            ],
        },
        [
            ("B1", jan_date(2), 1200, 600, 600, 0, 0.5),
            ("B1", jan_date(3), 1000, 250, 750, 0, 0.25),
            ("B1", jan_date(4), 100, 300, 0, 200, 1),
            ("B1", jan_date(5), 0, 0, 0, 0, None),
        ],
    ),
    "log_counter_mismatches": (
        {
            "injection_log": [
                entry(2, 40, 3, shots="10", cavities="4", log_qty_real="37"),
                entry(2, 400, 3, shots="10", cavities="4", log_qty_real="37"),
                entry(2, 40, 3, shots="10"),
            ]
        },
        [
            (2, jan_date(2), "INY 2", "shots_times_cavities", 40, 400, 360),
            (2, jan_date(2), "INY 2", "pieces_less_rejects", 397, 37, -360),
        ],
    ),
    "downtime_lost_output": (
        {
            "standards": [standard(mul="2")],
            "stops": [
                stop("2 9:00", 1800, "Luz"),
                stop("2 9:00", 900, "LUZ", "B 2"),
                stop("2 9:00", -5, "Luz"),
            ],
        },
        [("P1", "LUZ", 2, 0.75, 0.25, 100)],
    ),
    # The top two reasons reach exactly the 80% Pareto cutoff, so the third is not flagged as vital.
    "downtime_pareto": (
        {
            "stops": [
                *(
                    stop("2 9:00", *args)
                    for args in [
                        (1080, "a"),
                        (1080, "A"),
                        (720, "C"),
                        (720, "B"),
                        (0, "D"),
                    ]
                ),
                stop("2 9:00", 3600, machine="X"),
                stop("2 9:00", 23_400, "E"),
            ]
        },
        [
            ("B", "A", 2, 0.6, 1, 0.6, 0.6, True),
            ("B", "B", 1, 0.2, 2, 0.2, 0.8, True),
            ("B", "C", 1, 0.2, 3, 0.2, 1.0, False),
            ("unlisted", "", 1, 1.0, 1, 1.0, 1.0, True),
        ],
    ),
    "downtime_by_clock_hour": (
        {"stops": [stop("2 23:59", 60), stop("2 23:59", 60.5, machine="b2")]},
        [
            ("B", datetime(2024, 1, 2, 23), 120, 2, 2, 2),
            ("B", datetime(2024, 1, 3), 1, 1, 0, 1),
        ],
    ),
    # Three failures lasting 900, 300 and 2400 seconds, with gaps of 1 and 24 hours between their start times.
    "machine_reliability": (
        {
            "lots": [lot(2, 1, net_s=21_600), lot(2, 1, "B 2")],
            "stops": [
                *(
                    stop("2 8:00", 900),
                    stop("2 8:00", 400),
                    stop("2 8:30", 299),
                    stop("2 9:00", 300),
                ),
                stop("3 9:00", 2400),
            ],
        },
        [("B1", 6, 3, 2, 1 / 3, 2 / 3, 12.5), ("B2", 1, 0, None, None, None, None)],
    ),
    "orphan_downtime": (
        {
            "lots": [lot(2, 1), lot(2, 0, "B 2")],
            "stops": [
                stop("2 9:00", 10, machine="b1", part="p 1"),
                *(stop("2 9:00", duration_s, part="P2") for duration_s in (20, -5)),
                stop("3 9:00", 30),
                stop("2 9:00", 40, machine="B 2"),
            ],
        },
        [
            (jan_date(2), "B1", "P2", 2, 15, "other_part"),
            (jan_date(3), "B1", "P1", 1, 30, "no_production"),
            (jan_date(2), "B2", "P1", 1, 40, "unknown_machine"),
        ],
    ),
    # Saturday is excluded. Subtotals are aggregated from the underlying rows, not by averaging group averages.
    "family_week_rollup": (
        {
            "lots": [
                lot(4, 10),
                lot(5, 20),
                lot(6, 99),
                lot(8, 60),
                lot(8, 180, "H1", process_s=7200),
            ]
        },
        [
            ("family_week", "B", jan_date(1), 2, 1, 30, 2, 0, 1, 0.15, 0.15),
            ("family_week", "B", jan_date(8), 1, 1, 60, 1, 0, 1, 0.6, 0.6),
            ("family_week", "H1", jan_date(8), 1, 1, 180, 1, 0, 0.5, 0.9, 0.9),
            ("family", "B", None, 3, 1, 90, 3, 0, 1, 0.3, 0.2),
            ("family", "H1", None, 1, 1, 180, 1, 0, 0.5, 0.9, 0.9),
            ("week", None, jan_date(1), 2, 1, 30, 2, 0, 1, 0.15, 0.15),
            ("week", None, jan_date(8), 2, 2, 240, 2, 0, 2 / 3, 0.75, 0.75),
            ("total", None, None, 4, 2, 270, 4, 0, 0.8, 0.45, 0.4),
        ],
    ),
    # The window ending on Friday, Jan 5 includes Jan 1; the window ending on Monday, Jan 8 does not.
    "rolling_five_day_oee": (
        {"lots": [lot(1, 10), lot(5, 30), lot(8, 50), lot(19, 70)]},
        [
            ("B 1", jan_date(1), 0.1, 1, 0.1, 10, None),
            ("B 1", jan_date(5), 0.3, 2, 0.2, 40, None),
            ("B 1", jan_date(8), 0.5, 2, 0.4, 80, 0.1),
            ("B 1", jan_date(19), 0.7, 1, 0.7, 70, 0.5),
        ],
    ),
    # An OEE of exactly 60% ends a streak; idle days and a high-OEE Saturday do not.
    "low_oee_streaks": (
        {
            "lots": [
                *(
                    lot(*args)
                    for args in [
                        (1, 10),
                        (5, 20),
                        (6, 99),
                        (9, 30),
                        (10, 60),
                        (11, 59),
                        (12, 59),
                    ]
                ),
                *(lot(day, 99, "B 8") for day in (1, 2, 3)),
            ]
        },
        [
            ("B 1", jan_date(1), jan_date(9), 3, 0.2, 0.1, False),
            ("B 8", jan_date(1), jan_date(3), 3, 0, 0, True),
        ],
    ),
    # B 7 (too few production days) and B 8 (no standard) are excluded. B 1 and B 2 tie for the last rank.
    "worst_machines_per_family": (
        {
            "lots": [
                *(
                    lot(day, qty, f"B {n}")
                    for n, qty in enumerate([50, 50, 40, 30, 20, 10], 1)
                    for day in (1, 2, 3)
                ),
                *(lot(day, 1, "B 7") for day in (4, 5, 8)),
                *(lot(day, 1, "B 8") for day in (1, 2, 3)),
            ]
        },
        [
            ("B", jan_date(1), rank, f"B {n}", 3, rank / 10, 1, rank / 10)
            for rank, n in enumerate([6, 5, 4, 3, 1], 1)
        ],
    ),
    # Ten hours of process time are capped at nine.
    "oee_loss_waterfall": (
        {
            "lots": [
                lot(6, 450, "B 1", "P1", 21_600, 36_000),
                lot(8, 5, part="P9"),
                lot(8, 5, "B 8"),
                lot(8, 5, "B1"),
            ]
        },
        [
            ("B 1", jan_date(1), 9, 6, 4.5, 3, 1.5, 1, 0.5),
            ("B 8", jan_date(1), 0, 0, 0, 0, 0, 1, None),
        ],
    ),
    # On Jan 2 two part codes share a name: the report double-counts the 80 pieces, but quality counts them once.
    "oee_with_real_quality": (
        {
            "lots": [lot(2, 1, "INY 2"), lot(2, 1, "INY 2", "P2"), lot(3, 1, "INY 2")],
            "injection_log": [entry(2, 80, 20), entry(3, 50, 60), entry(4, 0, 5)],
        },
        [
            ("INY 2", jan_date(2), 20, 80, 0.75, 0.8, 0.6),
            ("INY 2", jan_date(3), 60, 50, 0, 0.5, 0),
            ("INY 2", jan_date(4), 5, 0, 1, 0, 0),
        ],
    ),
    # The cutoff is inclusive: a row loaded at exactly 17:00 is not late.
    "late_data_restatements": (
        {
            "lots": [
                make_ingested_row("lots", lot(2, 50), 2, 17),
                make_ingested_row("lots", lot(3, 50), 3, 17, 0, 1),
                *(
                    make_ingested_row("lots", lot(4, qty), day)
                    for qty, day in [(50, 4), (30, 9)]
                ),
            ]
        },
        [
            ("B 1", jan_date(3), "added", 50, 1, 0, 0.5, None, None, None, None),
            ("B 1", jan_date(4), "revised", 80, 2, 0, 0.4, 50, 1, 0, 0.5),
        ],
    ),
    # A standard is effective from its load date, the later row wins a tie, and an invalid standard has no fallback.
    "facts_with_standard_in_force": (
        {
            "lots": [lot(day, 50) for day in (2, 3, 4, 5)],
            "standards": [
                make_ingested_row("standards", standard(gph=gph), *loaded_at_parts)
                for gph, loaded_at_parts in [
                    ("100", (3, 23)),
                    ("400", (4,)),
                    ("200", (4,)),
                    ("0", (5,)),
                ]
            ],
        },
        [
            (jan_date(2), "B 1", "P1", 1, None, 0.5, None),
            (jan_date(3), "B 1", "P1", 1, 1, 0.5, 0.5),
            (jan_date(4), "B 1", "P1", 1, 3, 0.5, 0.25),
            (jan_date(5), "B 1", "P1", 1, 4, 0.5, None),
        ],
    ),
    # A difference of exactly 10% is within tolerance.
    "log_sensor_reconciliation": (
        {
            "lots": [
                *(lot(day, 100, "INY 2") for day in (2, 3, 4)),
                lot(3, 100, "INY 2", "P2"),
                lot(2, 9),
            ],
            "injection_log": [entry(2, 110), entry(3, 179), entry(5, 7)],
        },
        [
            ("2024-01-02_INY2_Codo", jan_date(2), 110, 100, 1, 10, "agree", 0),
            ("2024-01-03_INY2_Codo", jan_date(3), 179, 200, 2, -21, "differ", 179),
            ("2024-01-04_INY2_Codo", jan_date(4), None, 100, 1, None, "sensor_only", 0),
            ("2024-01-05_INY2_Codo", jan_date(5), 7, None, 0, None, "log_only", 0),
        ],
    ),
    # The baseline reject rate is 40/400 for Codo and 0 for Tapa. An entry with more rejects than pieces is excluded.
    "operator_scorecard": (
        {
            "injection_log": [
                entry(2, 100, 25, operator_id="op 1"),
                entry(3, 150, 0, "Tapa", operator_id="OP1"),
                entry(3, 10, 11, operator_id="OP1"),
                entry(2, 300, 15, "CODO", operator_id="OP2"),
                entry(2, 50, 0, "Tapa"),
            ]
        },
        [
            ("OP1", 2, 2, 1, 250, 25, 0.1, 10, 2.5),
            ("OP2", 1, 1, 1, 300, 15, 0.05, 30, 0.5),
            ("", 1, 1, 1, 50, 0, 0, 0, None),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path_factory, side_by_side, name):
    def check_example(name):
        tables, expected = EXAMPLES[name]
        input_dir = write_input_tables(
            tmp_path_factory.mktemp(name), **BASE_TABLES | tables
        )
        assert_rows_equal(collect_rows(JOBS[name](spark, input_dir)), expected)

    side_by_side(check_example)
