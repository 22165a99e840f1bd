"""Helpers for starting streaming queries and merging micro-batches into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taktline.execution import cached
from taktline.incremental.tables import MergedTable

type Step = Callable[[DataFrame], DataFrame]


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``1 minute``), or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def merge_into(
    table: MergedTable, aggregate: Step, combine: Step
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that upserts into ``table``, maintaining the combined result of all batches.

    ``aggregate`` reduces a micro-batch to rows with the table's schema, and ``combine`` merges rows that share a key.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate(batch_df)) as updates_df:
            table.merge(
                updates_df,
                lambda existing_df: combine(
                    existing_df.union(updates_df.select(*existing_df.columns))
                ),
                batch_id,
            )

    return merge_batch
