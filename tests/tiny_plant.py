"""Small synthetic plant dataset with hand-computed results. The report runs at 17:00 on Tuesday, 30 January 2024."""

from datetime import datetime

from taktline.sources.defaults import DEFAULT_ALIASES, default_roster_rows

TABLES = {
    "lots": [
        ("29/01/2024", "B 1", "P1", "600", "10800", "14400"),
        ("29/01/2024", " B 1 ", "P1", "480", "10800", "14400"),
        ("29/01/2024", "B 1", "P1", "0", "3600", "3600"),
        ("31/02/2024", "B 1", "P1", "100", "3600", "3600"),
        ("27/01/2024", "B 1", "P1", "100", "3600", "3600"),
        ("30/01/2024", "AC 1", "P2", "1005", "36000", "40000"),
        ("30/01/2024", "AC 2", "P1", "100", "3600", "3600"),
        ("30/01/2024", "AC 2", "P9", "100", "3600", "3600"),
        ("30/01/2024", "H1", "P 1", "50", "3600", "7200"),
        ("30/01/2024", "H1", "p1", "50", "3600", "7200"),
        ("30/01/2024", "INY 2", "C7", "999", "18000", "22500"),
        ("30/01/2024", "INY 3", "C1", "10", "3600", "3600"),
        ("30/01/2024", "INY 3", "C2", "10", "3600", "3600"),
    ],
    "stops": [
        ("29/01/2024 08:00:00", "B 1", "P1", "1800", "Ajuste"),
        ("2024-01-29 10:00:00", "b1", "p 1", "900", "Material"),
        ("29/01/2024 11:00", "B 1", "P1", "23400", "Apagada"),
        ("30/01/2024 09:00", "B 1", "P1", "600", "Limpieza"),
        ("30/01/2024 09:00", "H1", "P1", "3600", "Ajuste"),
        ("30/01/2024 09:00", "INY 2", "C7", "450", "Molde"),
    ],
    "standards": [
        ("B 1", "P1", "Base", "100", "2", "1"),
        ("b1", "p1", "Duplicada", "999", "9", "1"),
        ("AC 1", "P2", "Aro", "100,5", "1", "1"),
        ("AC 2", "P1", "Base", "100", "1", "1"),
        ("H1", "P1", "Base", "50", "1", "1"),
        ("INY 2", "C7", "Tapa Roja", "100", "4", "1"),
        ("INY 3", "C1", "Codo", "100", "1", "1"),
        ("INY 3", "C2", "Codo", "100", "1", "1"),
    ],
    "injection_log": [
        ("30/01/2024", "INYECTORA 2", "Tapa Roja", "10", "", "", "1000", "", "op9"),
        ("30/01/2024", "INYECTORA 2", "TapaRoja", "5", "", "", "500", "", "op1"),
        ("30/01/2024", "INY 2", "Tapa Roja", "0", "", "", "300", "", "op9"),
        ("29/01/2024", "INYECTORA 2", "Tapa Roja", "0", "", "", "200", "", "op1"),
        ("30/01/2024", "INYECTORA 3", "Codo", "0", "", "", "90", "", "op2"),
    ],
    "roster": default_roster_rows(),
    "machine_aliases": list(DEFAULT_ALIASES.items()),
    "report_runs": [(1, datetime(2024, 1, 30, 20)), (2, datetime(2024, 1, 2, 20))],
}

_IDLE_CELL = "0.00% 0.00% 100.00% 0.00% 0 - - - -"
UNKNOWN_CELL = "- - - - - - - - -"

# Expected values of the nine metrics for Monday and Tuesday. All other roster machines have no input data.
EXPECTED_TWO_DAY_REPORT = {
    # Monday's log entry has no matching sensor data. On Tuesday, 450 s rounds down to 0.12 h.
    "INY 2": (
        "0.00% 0.00% 100.00% 0.00% 0 200 0.00 0.00 9.00",
        "72.00% 80.00% 100.00% 90.00% 0 1800 5.00 0.12 3.88",
    ),
    # Two part codes share a name, so the 90 logged pieces are double-counted.
    "INY 3": (_IDLE_CELL, "90.00% 100.00% 100.00% 90.00% 0 180 2.00 0.00 7.00"),
    # Tuesday's stop has no matching lot, so it is excluded from the report.
    "B 1": ("67.50% 75.00% 100.00% 90.00% 0 1080 6.00 0.75 2.25", _IDLE_CELL),
    # Process time is capped, net time is not.
    "AC 1": (_IDLE_CELL, "111.11% 111.11% 100.00% 100.00% 0 1005 10.00 0.00 -1.00"),
    # A part without a standard halves both mean rates.
    "AC 2": (_IDLE_CELL, "400.00% 100.00% 100.00% 400.00% 0 200 2.00 0.00 7.00"),
    # Both spellings of the part code match the one-hour stop, so its downtime is double-counted.
    "H1": (_IDLE_CELL, "50.00% 50.00% 100.00% 100.00% 0 100 2.00 2.00 5.00"),
}
