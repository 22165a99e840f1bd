"""Synthetic, deliberately dirty data for a small plant that exercises the edge cases of every rule.

Names have low cardinality so that keys collide, and timestamps cluster around midnight and the 17:00
cutoff. The stops are skewed: one machine and one group of duplicates each account for a large share.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa

from taktline.sources.tabs import TABS
from tests.support import make_arrow_table

NO_BREAK = "\xa0"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"

ROSTER = [
    ("INY 2", "INYECCION", -70_000),
    ("INY 3", "INYECCION", 4),
    ("INY3", "INYECCION", 5),
    ("INY2", "B", 6),
    ("B 1", "B", 9),
    ("B1", "AC", 65_535),
    ("AC 1", "AC", 65_536),
    ("AC 10", "AC", 300_000),
    ("A_B", "007", 300_001),
    ("", "Línea a/b=c", 2**40),
    ("Never", "", 2**40 + 1),
]
ALIASES = [
    ("INYECTORA 2", "INY 2"),
    ("INYECTORA 3", "INY 3"),
    ("INY 9", "INYECTORA 2"),
    ("Vieja", "B 1"),
]
RUN_TIMES = [
    datetime(2023, 10, 2, 20),
    datetime(2024, 1, 8, 19, 59, 59),
    datetime(2024, 1, 8, 20),
    datetime(2024, 1, 8, 20),
    datetime(2024, 1, 14, 22),
    datetime(2024, 1, 23, 2, 30),
    datetime(2024, 1, 29, 20, 0, 0, 1),
]

_MACHINES = ["B 1"] * 6 + ["INY 2"] * 5 + ["INY 3", "AC 1", "AC 10"] * 2
_MACHINES += ["INY2", "INY3", "B1", "b 1", f"B{NO_BREAK}1", "A", "A_B", "", None]
_LOG_MACHINES = ["INYECTORA 2"] * 5 + [
    "INYECTORA 3",
    "INY 3",
    "INY3",
    "INY2",
    "inyectora 2",
    "INY 9",
    "Vieja",
    None,
]
_PART_CODES = (
    ["P1"] * 6
    + ["P2", "CÑ-1"] * 2
    + ["p 1", "cñ-1", f"P{ZERO_WIDTH}1", "05", "5", "B_C", "C", "", None]
)
_LONG_PART_NAME = "Conjunto de válvula con resorte y arandela de bronce, medida 3/4"
_PART_NAMES = (
    ["Tapa Roja"] * 4
    + ["Codo"] * 3
    + ["TapaRoja", "Piñón 😀", "P1", _LONG_PART_NAME, "", None]
)
_TYPOS = [
    "TAPA ROJA",
    "Tpa Rojo",
    "Cod",
    "Pinon 😀",
    "x",
    "Codos largos",
    _LONG_PART_NAME.replace("ula", "la", 1) + "s",
]
_REASONS = ["Ajuste"] * 4 + ["Material"] * 3
_REASONS += [
    "ajuste",
    "AJUSTE",
    "ajuste__2",
    'Alarma "E.41", `eje`',
    "a\\b'c",
    "",
    None,
]
_MALFORMED_NUMBERS = [
    "",
    None,
    "nan",
    "Infinity",
    "12d",
    "1_000",
    "1,5",
    "1.234,5",
    "0x10",
    "1e999",
    "٣",
    "1 2",
    ".",
    "-0",
]
_EDGE_CASE_NUMBERS = [
    "+40",
    ".5",
    "7.",
    "1e3",
    "2.5E+2",
    "-30",
    "0",
    "000000000000000012",
]
_EDGE_CASE_DATES = [
    "",
    None,
    "31/02/2024",
    "29/2/2024",
    "1/1/0000",
    "5/1/1024",
    "9/1/3024",
    "2024/01/05",
    "5/1/2024 ",
]
_EDGE_CASE_TIMES = [
    "5/1/2024 24:00",
    "5/1/2024 8:60",
    "5/1/2024  8:00",
    "5/1/2024T8:00",
]
_EDGE_CASE_TIMES += ["10/3/2024 2:30", "31/12/1969 23:50"]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def padded(self, text: str | None) -> str | None:
        if text is None or not self.chance(0.15):
            return text
        padding = [" ", "\t", "\n", "\r\n", "\r", "\x1f", "\x85", NO_BREAK, WIDE, ""]
        return self.pick(padding) + text + self.pick([*padding, ZERO_WIDTH])

    def number(self, *values: float) -> str | None:
        return (
            self.pick(_MALFORMED_NUMBERS + _EDGE_CASE_NUMBERS)
            if self.chance(0.1)
            else str(self.pick(values))
        )

    def day(self) -> date:
        return date(2024, 1, 1) + timedelta(days=self.random.randrange(31))

    def mixed_date(self, day: date) -> str:
        default = f"{day.day}/{day.month}/{day.year}"
        alternatives = [
            f"{day:{date_format}}"
            for date_format in ("%d/%m/%Y", "%F", "%d-%m-%Y", "%d/%m/%y", "%m/%d/%Y")
        ]
        return self.pick([default] * 5 + alternatives)

    def arrival(self, day: date) -> datetime:
        cutoff = datetime(day.year, day.month, day.day, 17)
        delays = [timedelta(hours=-3)] * 4 + [
            timedelta(),
            timedelta(microseconds=1),
            timedelta(hours=7),
        ]
        return cutoff + self.pick(
            [*delays, timedelta(days=self.random.randrange(-2, 15))]
        )

    def lot(self) -> tuple[list, datetime]:
        day = self.day()
        date_cell = (
            self.pick(_EDGE_CASE_DATES + [self.mixed_date(day)])
            if self.chance(0.08)
            else f"{day:%d/%m/%Y}"
        )
        measures = [
            self.number(*range(20, 400, 7)),
            self.number(1800, 3600, 5400.5),
            self.number(3600, 7200, 20000),
        ]
        measures += [self.number(0, 15, 300) for _ in range(4)]
        return [
            date_cell,
            self.pick(_MACHINES),
            self.pick(_PART_CODES),
            *measures,
        ], self.arrival(day)

    def stop(self) -> tuple[list, datetime]:
        day = (
            self.day() if self.chance(0.6) else date(2024, 1, self.pick([7, 8, 9, 29]))
        )
        hour = self.pick([0, 0, 0, 5, 9, 9, 14, 19, 23, 23, 23])
        time_suffix = f" {hour}:{self.pick([0, 1, 5, 10, 30, 50, 55, 56, 59]):02d}"
        timestamp_cell = self.mixed_date(day) + self.pick(
            [time_suffix] * 3 + [time_suffix + ":01", time_suffix + ":59", ""]
        )
        if self.chance(0.05):
            timestamp_cell = self.pick(_EDGE_CASE_DATES + _EDGE_CASE_TIMES)
        seconds = self.number(
            0.5, 18, 29.5, 30, 60, 240, 299.5, 300, 450, 1962, 3600, 23399.5, 23400
        )
        return [
            timestamp_cell,
            self.pick(_MACHINES),
            self.pick(_PART_CODES),
            seconds,
            self.pick(_REASONS),
        ], self.arrival(day)

    def standard(self) -> tuple[list, datetime]:
        rates = [
            self.number(100, 100, "100,5", 250),
            self.number(1, 2, "2,0", 3),
            self.number(1),
        ]
        loaded_at = self.arrival(self.day() if self.chance(0.7) else date(2023, 12, 1))
        return [
            self.pick(_MACHINES),
            self.pick(_PART_CODES),
            self.pick(_PART_NAMES),
            *rates,
        ], loaded_at

    def entry(self) -> tuple[list, datetime]:
        day = self.day()
        date_cell = (
            self.pick(_EDGE_CASE_DATES + _EDGE_CASE_TIMES)
            if self.chance(0.08)
            else self.mixed_date(day)
        )
        counters = [self.number(0, 3, 20, 900), self.number(100), self.number(1, 4)]
        counters += [self.number(90, 400.5), self.number(80)]
        operator_and_shift = [
            self.pick(["op1", "op2", "OP 2", "a|b", "", None]),
            self.pick(["Mañana", "Tarde", "", None]),
        ]
        notes = self.pick(
            [
                None,
                None,
                "",
                'dijo "no", y\nparó',
                "c:\\tmp\\",
                '\\"',
                "#1",
                "nan",
                "\\N",
                "x\0y",
                '""',
            ]
        )
        machine_and_part = [
            self.pick(_LOG_MACHINES),
            self.pick(_PART_NAMES * 2 + _TYPOS),
        ]
        return [
            date_cell,
            *machine_and_part,
            *counters,
            *operator_and_shift,
            notes,
        ], self.arrival(day)

    def rows(self, tab: str, count: int) -> list[tuple[list, datetime]]:
        make_row = {
            "lots": self.lot,
            "stops": self.stop,
            "standards": self.standard,
            "injection_log": self.entry,
        }[tab]
        return [
            ([self.padded(cell) for cell in cells], loaded_at)
            for cells, loaded_at in (make_row() for _ in range(count))
        ]

    def tab(self, name: str, count: int, hot_key_row: list) -> pa.Table:
        fields = TABS[name].field_names
        rows = self.rows(name, count) + [
            ([None] * len(fields), self.arrival(self.day()))
        ]
        rows += [
            (cells, self.arrival(self.day()))
            for cells, _ in self.random.sample(rows, count // 20)
        ]
        rows += [
            (hot_key_row, self.arrival(date(2024, 1, 8))) for _ in range(count // 4)
        ]
        row_seqs = self.random.sample(range(-50, 1_000_000), len(rows))
        return make_arrow_table(
            name,
            (
                {
                    "row_seq": row_seq,
                    **dict(zip(fields, cells, strict=False)),
                    "loaded_at": loaded_at,
                }
                for row_seq, (cells, loaded_at) in zip(row_seqs, rows, strict=True)
            ),
        )

    def sheet(self, sheet_id: int, tab: str) -> list[tuple]:
        headers = [field.header for field in TABS[tab].fields]
        header_variants = {
            "Máquina": "MÁQUINA",
            "MÁQUINA": f" maquina{NO_BREAK}",
            "Cantidad de Segundos": "DURACIÓN (SEGUNDOS)",
        }
        headers = [
            header_variants.get(header, header) if self.chance(0.5) else header
            for header in headers
        ]
        if self.chance(0.4):
            corrupt_index = self.random.randrange(len(headers))
            headers[corrupt_index] = self.pick(
                [None, "", headers[corrupt_index] + " ", headers[corrupt_index].lower()]
            )
        headers.append(self.pick(["Cantidad de avisos", "MÁQUINA", "Pieza", None]))
        headers.append(["parada_Ajuste", "parada_", "TURNO"][sheet_id % 3])
        headers.append(["parada_Ajuste", "N.º lote"][sheet_id // 4 % 2])
        column_order = [
            *self.random.sample(range(len(headers) - 2), len(headers) - 2),
            -2,
            -1,
        ]
        grid = [headers] + [
            [*cells, "4", cells[-2], cells[-1]] for cells, _ in self.rows(tab, 25)
        ]
        lines = [[line[index] for index in column_order] for line in grid]
        lines += [[], lines[1][:3], lines[2]]
        return [
            (sheet_id, line_no, cells) for line_no, cells in enumerate(lines, start=1)
        ]


def generate_messy_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all input tables, keyed by name. The output is deterministic for a given seed."""
    generator = _MessyDataGenerator(seed)
    sheets = list(enumerate(list(TABS) * 5, start=1))
    lines = [
        line for sheet_id, tab in sheets for line in generator.sheet(sheet_id, tab)
    ]
    # Edge cases: an unknown tab (90), a sheet missing from `sheets` (91), a missing header row (92) and an empty sheet (93).
    lines += (
        generator.sheet(90, "lots")
        + generator.sheet(91, "stops")
        + generator.sheet(92, "lots")[1:]
    )
    sheets += [(90, "orders"), (92, "lots"), (93, "stops")]
    return {
        "lots": generator.tab(
            "lots", 700, ["8/1/2024", "B 1", "P1", "10", "360", "400"]
        ),
        "stops": generator.tab(
            "stops", 1500, ["8/1/2024 9:00", "B 1", "P2", "500", "Ajuste"]
        ),
        "standards": generator.tab(
            "standards", 120, ["B 1", "P1", "Codo", "100", "1", "1"]
        ),
        "injection_log": generator.tab(
            "injection_log",
            400,
            ["8/1/2024", "INYECTORA 2", "Codo", "1", "9", "1", "9"],
        ),
        "roster": make_arrow_table("roster", ROSTER),
        "machine_aliases": make_arrow_table("machine_aliases", ALIASES),
        "report_runs": make_arrow_table(
            "report_runs", [(2**33 - 7 * n, time) for n, time in enumerate(RUN_TIMES)]
        ),
        "sheets": make_arrow_table("sheets", sheets),
        "sheet_lines": make_arrow_table("sheet_lines", lines),
    }
