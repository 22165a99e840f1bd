"""The default roster and machine aliases used to seed a new input folder."""

from pyspark.sql import SparkSession

from taktline.sources.tables import table_path, table_schema

# The reported machines by family, in report order.
DEFAULT_ROSTER = {
    "INYECCION": ("INY 2", "INY 3", "INY 4", "INY 5"),
    "B": ("B 1", "B 2", "B 3", "B 4", "B 5"),
    "AC": ("AC 1", "AC 2", "AC 3", "AC 4", "AC 7", "AC 10", "AC 11"),
    "H1": ("H1",),
    "Extrusora": ("Extrusora",),
}

# Maps the log's names for the five injection machines to their canonical names.
DEFAULT_ALIASES = {f"INYECTORA {number}": f"INY {number}" for number in range(1, 6)}


def default_roster_rows() -> list[tuple[str, str, int]]:
    """Return the default roster as (machine, family, position) tuples."""
    machines = [
        (machine, family)
        for family, members in DEFAULT_ROSTER.items()
        for machine in members
    ]
    return [
        (machine, family, position)
        for position, (machine, family) in enumerate(machines, start=1)
    ]


def write_default_tables(spark: SparkSession, folder: str) -> None:
    """Write the default roster and aliases to an input folder, skipping tables that already exist."""
    for name, rows in {
        "roster": default_roster_rows(),
        "machine_aliases": list(DEFAULT_ALIASES.items()),
    }.items():
        df = spark.createDataFrame(rows, table_schema(name))
        df.write.mode("ignore").parquet(table_path(folder, name))
