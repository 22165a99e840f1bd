"""Read and write the published report sheets as Parquet or CSV. Files and their rows are ordered by ``row_no``."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from taktline.sources.exports import CSV_DIALECT

SHEET_FORMATS = {"parquet": {}, "csv": {**CSV_DIALECT, "header": True}}


def _create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .format(file_format)
        .options(**SHEET_FORMATS[file_format])
    )


def write_family_reports(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Create or overwrite ``<path>/family=<name>`` for each family in ``df``, leaving other partitions untouched."""
    writer = _create_writer(df.orderBy("family", "row_no"), file_format)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("family").save(path)


def write_weekly_summary(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Create or fully overwrite the weekly summary."""
    _create_writer(df.orderBy("row_no"), file_format).save(path)


def read_sheets(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read stored sheets, restoring the empty strings that CSV cells and partition values read back as null."""
    stored_df = (
        spark.read.format(file_format)
        .options(**SHEET_FORMATS[file_format])
        .schema(schema)
        .load(path)
    )
    return stored_df.selectExpr(*schema.names).fillna("")
