"""Streaming jobs for lots and log entries: validation, facts, the live OEE board and log consolidation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import cached, materialize
from taktline.incremental.facts import FactStore
from taktline.incremental.tables import PartitionedTable
from taktline.operators.cleaning import (
    validate_lots,
    parse_and_filter_log_entries,
    parse_and_filter_lots,
    parse_and_filter_stops,
)
from taktline.operators.facts import production_facts
from taktline.operators.injection import (
    consolidate_summaries,
    merge_operator_summaries,
    summarize_by_operator,
    with_operator_text,
)
from taktline.operators.lots import (
    FACT_GRAIN,
    OEE_MEASURES,
    aggregate_lots,
    merge_lot_totals,
)
from taktline.operators.oee import (
    keep_business_days,
    compute_machine_day_metrics,
    union_fact_sources,
)
from taktline.sinks.quarantine import STORE_COLUMN, route_by_status, with_raw_cells
from taktline.sources.tabs import LOT_MEASURES, LOTS
from taktline.streaming.running import merge_into, start


def start_lot_intake(
    lots: DataFrame,
    output: str,
    interval: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Validate incoming lots and append each to the typed table or the quarantine in ``<output>/lots``.

    The file sink commits both stores atomically, exactly once. Read them from that root folder, which
    contains the sink's commit log.
    """
    routed_df = route_by_status(validate_lots(with_raw_cells(lots, LOTS), config), LOTS)
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy(STORE_COLUMN)
        .option("path", f"{output}/lots")
    )
    return start(writer, output, interval)


def start_facts(
    lots: DataFrame,
    stops: DataFrame,
    standards: DataFrame,
    output: str,
    interval: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Update the :class:`FactStore` in ``output`` from independent streams of raw lots and stops.

    The streams are unioned into one query, so the store has a single writer and one sequence of batch IDs.
    """
    store, standards = FactStore(lots.sparkSession, output, config), materialize(
        standards
    )
    valid_lots = parse_and_filter_lots(lots, config).selectExpr(
        "true AS is_lot", *FACT_GRAIN, *LOT_MEASURES
    )
    valid_stops = parse_and_filter_stops(stops, config).selectExpr(
        "false AS is_lot", "day", "production_key", "stop_s"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            store.merge_batch(
                batch_id,
                batch_df.filter("is_lot"),
                batch_df.filter("NOT is_lot"),
                standards,
            )

    combined_df = valid_lots.unionByName(valid_stops, allowMissingColumns=True)
    return start(combined_df.writeStream.foreachBatch(merge_batch), output, interval)


def get_oee_board_table(
    spark: SparkSession, output: str, config: PlantConfig = DEFAULT_CONFIG
) -> PartitionedTable:
    """Return the table maintained by :func:`start_oee_board`."""
    schema = """machine string, day date, n_lots bigint, n_spellings bigint, output_qty double,
                net_h double, availability double, performance double, oee double"""
    return PartitionedTable(spark, f"{output}/board", schema, "machine", config=config)


def start_oee_board(
    lots: DataFrame,
    standards: DataFrame,
    roster: DataFrame,
    output: str,
    interval: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Incrementally update the OEE of sensor-reported machines as raw lots arrive."""
    standards = materialize(standards)

    def compute_metrics(lot_totals: DataFrame) -> DataFrame:
        counts = lot_totals.groupBy("machine", "day").agg(
            F.sum("n_lots").alias("n_lots"), count("*").alias("n_spellings")
        )
        sources = union_fact_sources(
            production_facts(lot_totals, None, standards, config)
        )
        return compute_machine_day_metrics(sources, roster, config).join(
            counts, ["machine", "day"]
        )

    valid_lots = keep_business_days(parse_and_filter_lots(lots, config)).select(
        *FACT_GRAIN, *OEE_MEASURES
    )
    state_table = get_oee_board_table(lots.sparkSession, output, config).backed_by(
        aggregate_lots(valid_lots).schema.toDDL(), compute_metrics
    )
    return start(
        valid_lots.writeStream.foreachBatch(
            merge_into(state_table, aggregate_lots, merge_lot_totals)
        ),
        output,
        interval,
    )


def get_consolidated_log_table(
    spark: SparkSession, output: str, config: PlantConfig = DEFAULT_CONFIG
) -> PartitionedTable:
    """Return the table maintained by :func:`start_log_consolidation`."""
    schema = """injection_key string, day date, machine string, part_name string, shift string,
                notes string, n_entries bigint, log_rejects double, shots double, cavities double,
                log_qty double, log_qty_real double, operator_ids string"""
    return PartitionedTable(
        spark, f"{output}/log", schema, "injection_key", config=config
    )


def start_log_consolidation(
    log: DataFrame,
    aliases: DataFrame,
    output: str,
    interval: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Incrementally consolidate raw log entries in sheet order, regardless of arrival order."""
    config.require_same_day_log_keys()

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        return summarize_by_operator(
            parse_and_filter_log_entries(batch_df, aliases, config)
        )

    def consolidate(summaries: DataFrame) -> DataFrame:
        return with_operator_text(consolidate_summaries(summaries))

    state_table = get_consolidated_log_table(
        log.sparkSession, output, config
    ).backed_by(summarize_batch(log).schema.toDDL(), consolidate)
    return start(
        log.writeStream.foreachBatch(
            merge_into(state_table, summarize_batch, merge_operator_summaries)
        ),
        output,
        interval,
    )
