"""Process all slash commands and button presses in a single job, in message order.

The standalone chat jobs each handle one request type. In this job, a status or set-temperature
command sees a batch opened by a preceding start, and does not see one closed by a preceding stop.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from cellarscope.functions.text import (
    format_template,
    or_dash,
    to_stored_text,
    truncate_text,
)
from cellarscope.operators.keyed import union_all
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.chat import orders, slash_commands
from cellarscope.plans.chat.inbox import LIST_RECIPES, START, STATUS, STOP, option
from cellarscope.plans.chat.lifecycle import apply_starts_and_stops
from cellarscope.plans.chat.status import build_status_reports
from cellarscope.plans.chat.stop_summary import build_stop_reports
from cellarscope.plans.recipes.search import build_recipe_reports
from cellarscope.session import run_in_parallel
from cellarscope.sources import outbox
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import TableSpec
from cellarscope.sources.sensors import CONTROLLER_ID, PILL_ID
from cellarscope.sources.table import apply_with_journal

DECISIONS = TableSpec(
    "desk_decisions",
    ("message_id",),
    slash_commands.LIFECYCLE_OUTCOMES.columns,
    added="""command string, verdict string, changed_by string, new_value string, remark string,
    search string""",
)
ANSWERS = TableSpec(
    "desk_answers",
    ("message_id",),
    """message_id string, outcome string, battery_percent double, low_battery boolean,
    device_id string, old_target_c double, new_target_c double, content string""",
    added="received_at timestamp",
)


def chat_interaction_desk(spark: SparkSession, source: Source) -> DataFrame:
    """Process new slash commands and button presses, and return all responses to date.

    Starts and stops batches, logs temperature orders, and queues one outbox response per request,
    including rejected ones. Use this job instead of the standalone jobs for the same requests.
    """
    catalog = Catalog.of(spark, source)
    journal = catalog.table(DECISIONS)
    answers_table = catalog.table(ANSWERS)

    def compute_decisions() -> DataFrame:
        commands = slash_commands.resolve_commands(
            catalog,
            verdict=slash_commands.verdict(),
            changed_by="author",
            new_value=option("target"),
            remark=to_stored_text(option("remark")),
            search=option("search"),
        )
        presses = orders.button_presses(catalog).withColumnsRenamed(
            {"batch_id": "stored_batch_id", "changed_at": "received_at"}
        )
        return union_all(
            [
                _resolve_outcomes(catalog, journal.unseen(commands)),
                journal.unseen(presses),
            ]
        )

    def apply_decisions(decisions: DataFrame, label: str) -> None:
        apply_starts_and_stops(
            catalog,
            _filter_by_outcome(decisions, "started"),
            _filter_by_outcome(decisions, "stopped"),
            label,
        )
        if not answers_table.has_write(label):
            answers_table.append(_execute_commands(catalog, decisions), label)
        outbox.queue(
            catalog,
            "command_answer",
            answers_table.written(label),
            "message_id",
            "received_at",
        )

    apply_with_journal(journal, compute_decisions, apply_decisions)
    return answers_table.read().select(*ANSWERS.column_names)


def _filter_by_outcome(
    requests: DataFrame, outcome: str, command: str | None = None
) -> DataFrame:
    filtered = requests.filter(col("outcome") == outcome)
    return filtered.filter(col("command") == command) if command else filtered


def _resolve_outcomes(catalog: Catalog, commands: DataFrame) -> DataFrame:
    """Resolve each command's outcome and the batch and controller it applies to."""
    command = col("command")
    active_batch = col("holder")
    is_lifecycle_command = command.isin(START, STOP)
    outcome = (
        when(col("verdict") != "ok", "invalid")
        .when(is_lifecycle_command, col("outcome"))
        .when(command == LIST_RECIPES, "answered")
        .when(active_batch.isNull(), "no_batch")
        .when(command == STATUS, "answered")
        .when(active_batch[CONTROLLER_ID].isNull(), "no_controller")
        .otherwise(orders.LOGGED)
    )
    batch_columns = {
        name: when(is_lifecycle_command, col(name)).otherwise(active_batch[name])
        for name in ("stored_batch_id", CONTROLLER_ID)
    }
    lifecycle_outcomes = slash_commands.with_outcomes(commands, catalog.batches)
    return lifecycle_outcomes.withColumns({"outcome": outcome, **batch_columns})


def _execute_commands(catalog: Catalog, decisions: DataFrame) -> DataFrame:
    """Log orders and build responses. Newly started batches must already have their IDs."""
    started_batches = catalog.batches.select("started_by", "batch_id").dropna()
    requests = materialize(
        lookup_join(decisions, started_batches, "started_by")
        .withColumn("batch_id", coalesce("batch_id", "stored_batch_id"))
        .withColumn("changed_at", col("received_at"))
    )
    status_requests = _filter_by_outcome(requests, "answered", STATUS).select(
        "message_id",
        "batch_id",
        PILL_ID,
        CONTROLLER_ID,
        col("received_at").alias("cutoff"),
    )
    # Log the orders first, because a stopped batch's summary counts them.
    placed_orders = _place_orders(catalog, _filter_by_outcome(requests, orders.LOGGED))
    details = run_in_parallel(
        lambda: slash_commands.get_battery_levels(
            catalog, _filter_by_outcome(requests, "started")
        ),
        lambda: build_status_reports(catalog, status_requests),
        lambda: build_stop_reports(catalog, _filter_by_outcome(requests, "stopped")),
        lambda: build_recipe_reports(
            catalog, _filter_by_outcome(requests, "answered", LIST_RECIPES)
        ),
    )
    content = coalesce(
        "report", _format_rejection(), slash_commands.answer(), orders.answer()
    )
    enriched_requests = requests.join(
        union_all([placed_orders, *details]), "message_id", "left"
    )
    return enriched_requests.withColumn("content", truncate_text(content))


def _place_orders(catalog: Catalog, accepted_requests: DataFrame) -> DataFrame:
    placed_orders = materialize(orders.with_targets(catalog, accepted_requests))
    orders.log_orders(catalog, placed_orders)
    return placed_orders.select(
        "message_id", "device_id", "old_target_c", "new_target_c"
    )


def _format_rejection() -> Column:
    verdict = col("verdict")
    unknown_command_message = format_template(
        "There is no command {name}.", name=or_dash("command")
    )
    return when(verdict == "unknown_command", unknown_command_message).when(
        verdict == "bad_number",
        format_template("The target {new_value} is not a number."),
    )
