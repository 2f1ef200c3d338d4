"""Open and close batches in the batches table.

Each batch stores the IDs of the messages that started and stopped it, so jobs that read the same
commands at different times resolve a stop to the same batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, nvl2, when

from cellarscope.functions.brewing import PHASES
from cellarscope.operators.keyed import union_all, with_surrogate_ids
from cellarscope.operators.ordered import Following
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import ACTIVE, DONE, is_active
from cellarscope.plans.chat.inbox import along_messages, message_number
from cellarscope.sources.catalog import Catalog
from cellarscope.sources.schemas import BATCHES
from cellarscope.sources.sensors import PILL_ID

# Batches without a start message sort before every command.
_SENTINEL_MESSAGE_ORDER = -1


def apply_starts_and_stops(
    catalog: Catalog, starts: DataFrame | None, stops: DataFrame, label: str
) -> None:
    """Apply start and stop commands in message order and upsert the affected batches.

    ``starts`` contains ``message_id`` and any columns of the new batch; ``stops`` contains
    ``message_id`` and the pill ID. Each message creates at most one batch.
    """
    table = catalog.table(BATCHES)
    existing_batches = table.read()
    batches = existing_batches.filter(is_active()).withColumn("is_stored", lit(True))
    if starts is not None:
        new_batches = starts.select(
            *(
                name
                for name in starts.columns
                if name in existing_batches.columns and name != "started_by"
            ),
            col("message_id").alias("started_by"),
            lit(ACTIVE).alias("status"),
            lit(PHASES[0]).alias("current_phase"),
        ).join(existing_batches, "started_by", "left_anti")
        batches = union_all(
            [
                batches,
                with_surrogate_ids(
                    new_batches, "batch_id", existing_batches, ["started_by"]
                ),
            ]
        )
    table.upsert(
        apply_stops(batches, stops).filter(isnull("is_stored") | ~is_active()), label
    )


def apply_stops(batches: DataFrame, stops: DataFrame) -> DataFrame:
    """Close each active batch at its pill's first stop after the start, setting ``stopped_by``."""
    start_number = coalesce(message_number("started_by"), lit(_SENTINEL_MESSAGE_ORDER))
    numbered_batches = batches.withColumn("number", when(is_active(), start_number))
    start_events = numbered_batches.select(PILL_ID, "number").dropna().distinct()
    stop_events = stops.select(
        PILL_ID, message_number().alias("number"), "message_id"
    ).dropna()
    timeline = along_messages(
        union_all([start_events, stop_events]), stop=Following("message_id")
    )
    next_stops = timeline.filter(isnull("message_id"))
    updates = {
        "status": nvl2("stop", lit(DONE), "status"),
        "stopped_by": coalesce("stop", "stopped_by"),
    }
    return (
        lookup_join(numbered_batches, next_stops, [PILL_ID, "number"])
        .withColumns(updates)
        .select(*batches.columns)
    )
