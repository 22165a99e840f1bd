"""Write, export and unpivot the published wide fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, lit, posexplode

from taktline.functions.text import quote_identifier
from taktline.sources.exports import CSV_DIALECT


def write_fact_snapshot(wide_facts: DataFrame, path: str) -> None:
    """Create or fully overwrite the snapshot. Each file is sorted by day so readers can skip old days."""
    wide_facts.sortWithinPartitions("day").write.mode("overwrite").parquet(path)


def export_fact_snapshot(snapshot: DataFrame, path: str) -> None:
    """Create or fully overwrite a CSV export of the stored snapshot, for use in spreadsheets."""
    snapshot.write.mode("overwrite").options(header=True, **CSV_DIALECT).csv(path)


def unpivot_reason_columns(snapshot: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot a stored snapshot's reason columns to long format, keeping ``id_columns`` and only positive values.

    ``reason`` comes from the column metadata, since column names may have a suffix.
    """
    reason_fields = [field for field in snapshot.schema if "reason" in field.metadata]
    reason_hours = array(
        *(quote_identifier(field.name) for field in reason_fields)
    ).cast("array<double>")
    reasons = lit([field.metadata["reason"] for field in reason_fields]).cast(
        "array<string>"
    )
    return (
        snapshot.select(
            *id_columns, posexplode(reason_hours).alias("position", "reason_h")
        )
        .filter("reason_h > 0")
        .select(*id_columns, get(reasons, "position").alias("reason"), "reason_h")
    )
