"""Validate slash commands, resolve their options, and apply batch starts and stops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, nvl2, struct, when

from cellarscope.functions.clock import parse_local_datetime
from cellarscope.functions.columns import ColumnOrName, is_true
from cellarscope.functions.text import (
    parse_decimal,
    format_template,
    format_fixed,
    lines,
    normalize_name,
    truncate_text,
)
from cellarscope.operators.asof import Events, as_of_join
from cellarscope.operators.ordered import Previous
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import is_active
from cellarscope.plans.chat import inbox
from cellarscope.plans.chat.inbox import SET_TEMP, START, STOP, option
from cellarscope.plans.chat.lifecycle import apply_starts_and_stops
from cellarscope.plans.health.pairing import PAIRED, get_pairings
from cellarscope.sources import outbox
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import TableSpec
from cellarscope.sources.sensors import CONTROLLER_ID, PILL, PILL_ID
from cellarscope.sources.table import apply_with_journal

# A pill is sealed in the vessel for the whole batch and cannot be charged there.
LOW_BATTERY_PERCENT = 30
BATTERY_COLUMNS = ("battery_percent", "low_battery")

CHECKED_COMMANDS = TableSpec(
    "checked_commands",
    ("message_id",),
    """message_id string, command string, verdict string, option_name string,
    options array<struct<name: string, value: string, focused: boolean>>, decision string""",
)
LIFECYCLE_OUTCOMES = TableSpec(
    "lifecycle_outcomes",
    ("message_id",),
    f"""message_id string, outcome string, {PILL_ID} string, stored_batch_id bigint,
    started_by string, received_at timestamp, pill string, missing string, {CONTROLLER_ID} string,
    start_date timestamp, beer_name string, recipe_id string, recipe_match string""",
)


def validate_slash_commands(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each command and write accepted and rejected ones to separate partitions."""
    catalog = Catalog.of(spark, source)
    invalid_option = when(col("verdict") == "bad_number", "target")
    validated = (
        inbox.deliveries(catalog, "command", command="command", options="options")
        .withColumn("verdict", verdict())
        .withColumn("option_name", coalesce(inbox.missing_option(), invalid_option))
        .withColumn(
            "decision", when(col("verdict") == "ok", "accepted").otherwise("rejected")
        )
    )
    written = catalog.table(CHECKED_COMMANDS).replace(
        validated, folders_by=["decision"]
    )
    return written.select("message_id", "command", "verdict", "option_name")


def resolve_start_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each start command's pill, paired controller, recipe, start date and battery level.

    An unknown recipe or a low battery is reported but never blocks a start.
    """
    catalog = Catalog.of(spark, source)
    requests = materialize(resolve_commands(catalog, START))
    return with_battery(catalog, requests).select(
        "message_id",
        PILL_ID,
        col(CONTROLLER_ID).alias("controller_device_id"),
        "recipe_id",
        "recipe_match",
        "start_date",
        "battery_percent",
        "low_battery",
    )


def slash_batch_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Apply new start and stop commands in order, rejecting starts on a pill with an active batch.

    Updates the batches table and queues a response to each command. Returns all outcomes to date.
    """
    catalog = Catalog.of(spark, source)
    journal = catalog.table(LIFECYCLE_OUTCOMES)

    def apply_outcomes(outcomes: DataFrame, label: str) -> None:
        starts = outcomes.filter(col("outcome") == "started")
        stops = outcomes.filter(col("outcome") == "stopped")
        apply_starts_and_stops(catalog, starts, stops, label)
        responses = outcomes.join(
            get_battery_levels(catalog, starts), "message_id", "left"
        )
        responses = responses.withColumn("content", truncate_text(answer()))
        outbox.queue(catalog, "command_answer", responses, "message_id", "received_at")

    def compute_outcomes() -> DataFrame:
        commands = journal.unseen(resolve_commands(catalog, START, STOP))
        return with_outcomes(commands, catalog.batches)

    apply_with_journal(journal, compute_outcomes, apply_outcomes)
    return journal.read().select(
        "message_id", "outcome", PILL_ID, "stored_batch_id", "started_by"
    )


def verdict() -> Column:
    """Return a command's first validation error, or ``ok`` if it is valid."""
    command = col("command")
    return (
        when(~is_true(command.isin(*inbox.REQUIRED_OPTIONS)), "unknown_command")
        .when(inbox.missing_option().isNotNull(), "missing_option")
        .when(
            (command == SET_TEMP) & parse_decimal(option("target")).isNull(),
            "bad_number",
        )
        .otherwise("ok")
    )


def with_battery(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Add the pill's ``BATTERY_COLUMNS`` as of the time each request was received."""
    readings = Events(catalog.pill_readings.dropna(subset=["battery_percent"]))
    requests_with_battery = as_of_join(
        requests,
        PILL_ID,
        "received_at",
        readings,
        battery_percent=Previous("battery_percent"),
    )
    is_low = is_true(col("battery_percent") < LOW_BATTERY_PERCENT)
    return requests_with_battery.withColumn("low_battery", is_low)


def get_battery_levels(catalog: Catalog, starts: DataFrame) -> DataFrame:
    """Return ``BATTERY_COLUMNS`` for each start command, keyed by ``message_id``."""
    return with_battery(catalog, starts).select("message_id", *BATTERY_COLUMNS)


def resolve_commands(
    catalog: Catalog, *command_names: str, **extra_columns: ColumnOrName
) -> DataFrame:
    """Return the named slash commands (all by default) with devices, recipe and date resolved."""
    commands = inbox.deliveries(
        catalog,
        "command",
        col("command").isin(*command_names) if command_names else None,
        command="command",
        received_at="received_at",
        missing=inbox.missing_option(),
        pill=option("pill"),
        beer_name=option("beer"),
        date=option("date"),
        recipe=normalize_name(option("recipe")),
        **extra_columns,
    )
    pairings = get_pairings(catalog).filter(col("pairing") == PAIRED)
    commands_with_devices = lookup_join(
        inbox.with_named_device(catalog, commands, PILL),
        pairings.select("device_id", "paired_device_id").toDF(PILL_ID, CONTROLLER_ID),
        PILL_ID,
    )
    recipes = catalog.recipes.groupBy(normalize_name("name").alias("recipe")).agg(
        F.min("recipe_id").alias("recipe_id")
    )
    recipe_match = (
        when(isnull("recipe"), "not_given")
        .when(isnull("recipe_id"), "not_found")
        .otherwise("matched")
    )
    return lookup_join(commands_with_devices, recipes, "recipe").withColumns(
        {
            "recipe_match": recipe_match,
            "start_date": coalesce(parse_local_datetime("date"), "received_at"),
        }
    )


def with_outcomes(commands: DataFrame, batches: DataFrame) -> DataFrame:
    """Add the ``outcome`` of starts and stops, and the active batch for each command's pill.

    A pill is in use after any valid start and free after any stop, regardless of outcome, so its
    state before a command depends only on its previous start or stop. ``started_by`` identifies a
    batch opened by one of these commands. If a pill has several stored active batches,
    ``stored_batch_id`` is the oldest and ``holder`` contains the newest. ``holder`` also contains
    the batch's controller, whether the batch is stored or newly started.
    """
    batch_struct = struct(col("batch_id").alias("stored_batch_id"), CONTROLLER_ID)
    active_by_pill = (
        batches.filter(is_active())
        .groupBy(PILL_ID)
        .agg(
            F.min("batch_id").alias("stored_batch_id"),
            F.max(batch_struct).alias("holder"),
        )
    )
    keyed_commands = commands.withColumns(
        {
            PILL_ID: when(isnull("missing"), col(PILL_ID)),
            "number": inbox.message_number(),
        }
    )
    command = col("command")
    has_pill = col(PILL_ID).isNotNull()
    previous_command = Previous(command, among=has_pill & command.isin(START, STOP))
    ordered = inbox.along_messages(
        materialize(lookup_join(keyed_commands, active_by_pill, PILL_ID)),
        previous=previous_command,
    )
    is_in_use = coalesce(col("previous") == START, col("stored_batch_id").isNotNull())
    outcome = (
        when(col("missing").isNotNull(), "invalid")
        .when(~has_pill, "unknown_pill")
        .when(command == START, when(is_in_use, "already_active").otherwise("started"))
        .when(command == STOP, when(is_in_use, "stopped").otherwise("not_active"))
    )
    previous_start = Previous(
        struct("message_id", CONTROLLER_ID), among=col("outcome") == "started"
    )
    started_batch = struct(
        lit(None).cast("long").alias("stored_batch_id"), f"opener.{CONTROLLER_ID}"
    )
    return inbox.along_messages(
        ordered.withColumn("outcome", outcome), opener=previous_start
    ).withColumns(
        {
            "stored_batch_id": when(
                is_in_use & isnull("opener"), col("stored_batch_id")
            ),
            "started_by": when(is_in_use, col("opener.message_id")),
            "holder": when(is_in_use, nvl2("opener", started_batch, "holder")),
        }
    )


def answer() -> Column:
    """Format a start or stop response from its outcome and ``BATTERY_COLUMNS``; null otherwise."""
    batch = coalesce(
        format_template("batch {stored_batch_id}"),
        format_template("the batch of message {started_by}"),
    )
    battery_message = format_template(
        "The battery is at {percent}%.", percent=format_fixed("battery_percent", 0)
    )
    return inbox.by_outcome(
        invalid=format_template("The option {missing} is missing."),
        unknown_pill=format_template("No pill is called {pill}."),
        already_active=format_template(
            "Pill {pill} is still in {batch}. Stop that first.", batch=batch
        ),
        # User-supplied names go last so that a very long name cannot cause a warning to be truncated.
        started=lines(
            nvl2(
                "battery_percent",
                battery_message,
                lit("The battery level is not known."),
            ),
            when(
                col("low_battery"),
                "Warning: low battery. Charge the pill before sealing.",
            ),
            when(isnull(CONTROLLER_ID), "The pill is not paired with a controller."),
            when(col("recipe_match") == "matched", "The recipe was found."),
            when(col("recipe_match") == "not_found", "The recipe was not found."),
            format_template('Now following "{beer_name}" with pill {pill}.'),
        ),
        stopped=format_template("Stopped {batch} on pill {pill}.", batch=batch),
        not_active=format_template("Pill {pill} has no active batch."),
    )
