"""Schemas of the four spreadsheet tabs: their fields, source headers and required columns."""

from dataclasses import dataclass
from enum import Enum, auto


class HeaderMatch(Enum):
    """Strategy for matching a sheet header to a field."""

    EXACT = auto()
    IGNORING_CASE = auto()
    CONTAINING = auto()


@dataclass(frozen=True)
class Field:
    """A string column of a tab.

    ``variants`` lists alternative headers (in order of preference for ``HeaderMatch.EXACT``) or, for
    ``HeaderMatch.CONTAINING``, lowercase keywords, at least one of which must appear in the header.
    """

    name: str
    header: str
    required: bool = False
    match: HeaderMatch = HeaderMatch.EXACT
    variants: tuple[str, ...] = ()


@dataclass(frozen=True)
class Tab:
    """A spreadsheet tab and its fields. The stored table also has ``row_seq`` and ``loaded_at`` columns."""

    name: str
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_names(self) -> list[str]:
        return [field.name for field in self.fields if field.required]


LOTS = Tab(
    "lots",
    (
        Field("day_text", "Fecha Inicio", required=True),
        Field("machine", "Maquina", required=True),
        Field("part_code", "Pieza", required=True),
        Field("qty", "Cantidad Real", required=True),
        Field("net_s", "Tiempo Neto", required=True),
        Field("process_s", "Tiempo de Proceso"),
        Field("planned_stops", "Paradas Planificadas"),
        Field("unplanned_stops", "Paradas No Planificadas"),
        Field("short_stops", "Paradas Cortas"),
        Field("setup", "Setup Real"),
    ),
)

STOPS = Tab(
    "stops",
    (
        Field("started", "Inicio", required=True),
        Field("machine", "Nombre Maquina", required=True),
        Field("part_code", "Receta", required=True),
        Field(
            "stop_s",
            "Cantidad de Segundos",
            required=True,
            match=HeaderMatch.CONTAINING,
            variants=("segundo", "cantidad"),
        ),
        Field("reason", "Descripcion Mensaje"),
    ),
)

STANDARDS = Tab(
    "standards",
    (
        Field("machine", "Máquina", required=True, variants=("MÁQUINA",)),
        Field("part_code", "CodigodePieza", required=True),
        Field("part_name", "Pieza", required=True),
        Field("gph", "GPH", required=True),
        Field("mul", "MUL", required=True),
        Field("divisor", "DIV", required=True),
    ),
)

INJECTION_LOG = Tab(
    "injection_log",
    (
        Field("day_text", "FECHA", required=True),
        Field(
            "machine",
            "MÁQUINA",
            required=True,
            match=HeaderMatch.IGNORING_CASE,
            variants=("MAQUINA",),
        ),
        Field("part_name", "PIEZA", required=True),
        Field("log_rejects", "CANT. NO CONFORMES"),
        Field("shots", "CANT. DE GOLPES INYECCIÓN"),
        Field("cavities", "CANT. BOCAS"),
        Field("log_qty", "CANT. SUB DIARIA"),
        Field("log_qty_real", "CANT SUB DIARIA REAL"),
        Field("operator_id", "ID OPERARIO"),
        Field("shift", "TURNO"),
        Field("notes", "NOTAS"),
    ),
)

TABS = {tab.name: tab for tab in (LOTS, STOPS, STANDARDS, INJECTION_LOG)}

# Numeric fields.
LOT_MEASURES = (
    "qty",
    "net_s",
    "process_s",
    "planned_stops",
    "unplanned_stops",
    "short_stops",
    "setup",
)
STANDARD_RATES = ("gph", "mul", "divisor")
LOG_COUNTERS = ("log_rejects", "shots", "cavities", "log_qty", "log_qty_real")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks the required column(s): {', '.join(missing)}")
        self.missing = missing
