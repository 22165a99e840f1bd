"""Join keys for the source tables. Each of the three applies its own text normalization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from taktline.functions.text import compacted, folded, quote_literal, squeezed


def with_production_key(df: DataFrame, part: str = "part_code") -> DataFrame:
    """Add the join key for lots and stops, along with its components ``machine_key`` and ``part_key``.

    The key ignores case and ASCII spaces, and is null when ``day`` is null.
    """
    return join_production_key(
        df.withColumns({"machine_key": folded("machine"), "part_key": folded(part)})
    )


def join_production_key(df: DataFrame) -> DataFrame:
    """Add ``production_key`` by concatenating the existing ``day``, ``machine_key`` and ``part_key`` columns."""
    return df.withColumn(
        "production_key", expr("concat(string(day), '_', machine_key, '_', part_key)")
    )


def with_standard_key(
    df: DataFrame, separator: str = "", part: str = "part_code"
) -> DataFrame:
    """Add the join key from a machine and part to its standard, ignoring case and invisible whitespace."""
    raw_key_sql = f"concat(coalesce(machine, ''), {quote_literal(separator)}, coalesce({part}, ''))"
    return df.withColumn("standard_key", compacted(raw_key_sql))


def with_injection_key(df: DataFrame, day: str = "day") -> DataFrame:
    """Add the join key that matches log entries to sensor facts by day, machine and part name.

    The key ignores ASCII spaces but is case-sensitive. It is null when the day or ``part_name`` is null.
    """
    key = concat_ws(
        "_", expr(f"string({day})"), squeezed("machine"), squeezed("part_name")
    )
    return df.withColumn(
        "injection_key", when(expr(f"{day} IS NOT NULL AND part_name IS NOT NULL"), key)
    )
