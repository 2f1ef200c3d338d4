"""Parse and apply plain-text chat commands, e.g. ``!ferment start pill=Bob beer="Pale Ale"``."""

import warnings
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
    when,
)

from cellarscope.functions.clock import DefaultTimeWarning, parse_local_datetime
from cellarscope.functions.columns import alias_columns
from cellarscope.functions.text import (
    format_template,
    non_empty,
    or_dash,
    truncate_text,
)
from cellarscope.plans.chat.inbox import (
    deliveries,
    message_number,
    message_number_at,
    sent_at,
    with_named_device,
)
from cellarscope.plans.chat.lifecycle import apply_starts_and_stops
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources import outbox
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.schemas import TableSpec
from cellarscope.sources.sensors import CONTROLLER, CONTROLLER_ID, PILL, PILL_ID
from cellarscope.sources.table import Table, apply_with_journal

# Command syntax: a single line, with arguments written as key=word or key="any text".
COMMAND_PATTERN = r"(?i)\A!ferment\s+(start|stop)\s++([^\n\r\u2028\u2029]*)\z"
ARGUMENT_PATTERN = r'(\w+)=(?:"([^"]*)"|(\S+))'
TRIM_PATTERN = r"\A\s+|(?<!\s)\s+\z"

# Polling starts here, with a warning, if no cursor is stored or provided.
DEFAULT_POLL_FROM = DEFAULT_AS_OF - timedelta(days=5)
CURSOR_KEY = "last_message_id"

BOT_STATE = TableSpec("bot_state", ("key",), "key string, value string")
POLLED_MESSAGES = TableSpec(
    "polled_messages",
    ("message_id",),
    f"""message_id string, received_at timestamp, action string, pill string, {PILL_ID} string,
    {CONTROLLER_ID} string, start_date timestamp, beer_name string""",
)


def parse_text_commands(spark: SparkSession, source: Source) -> DataFrame:
    """Extract text commands from chat messages, with their arguments and send time.

    A missing or invalid date defaults to the time the message was received.
    """
    messages = _parse_messages(Catalog.of(spark, source))
    return messages.dropna(subset=["action"]).select(
        "message_id",
        "action",
        "pill",
        "controller",
        "beer",
        "start_date",
        sent_at().alias("sent_at"),
    )


def text_command_intake(
    spark: SparkSession, source: Source, first_cursor: int | None = None
) -> DataFrame:
    """Apply the text commands after the stored cursor, confirm each, and advance the cursor.

    Start commands are not validated: they open a batch even if the pill is in use or unknown.
    Returns all batches after the update, identified by their start message or else their stored ID.
    """
    catalog = Catalog.of(spark, source)
    state_table = catalog.table(BOT_STATE)

    def poll_messages() -> DataFrame:
        is_unread = message_number() > message_number(
            lit(_read_cursor(state_table, first_cursor))
        )
        messages = _parse_messages(catalog, is_unread).withColumn(
            "beer_name", non_empty("beer")
        )
        return with_named_device(
            catalog, with_named_device(catalog, messages, PILL), CONTROLLER
        )

    def apply_commands(messages: DataFrame, label: str) -> None:
        starts, stops = (
            messages.filter(col("action") == action) for action in ("start", "stop")
        )
        apply_starts_and_stops(catalog, starts, stops, label)
        confirmations = messages.dropna(subset=["action"]).withColumn(
            "content", _format_confirmation()
        )
        outbox.queue(
            catalog, "command_answer", confirmations, "message_id", "received_at"
        )
        next_cursor = F.max(message_number()).alias("value")
        state_table.upsert(
            messages.groupBy(lit(CURSOR_KEY).alias("key")).agg(next_cursor), label
        )

    apply_with_journal(catalog.table(POLLED_MESSAGES), poll_messages, apply_commands)
    has_start_message = col("started_by").isNotNull()
    return catalog.batches.select(
        when(has_start_message, "message").otherwise("stored").alias("origin"),
        when(has_start_message, col("started_by").try_cast("long"))
        .otherwise(col("batch_id"))
        .alias("origin_id"),
        PILL_ID,
        CONTROLLER_ID,
        "start_date",
        "beer_name",
        "status",
    )


def _read_cursor(state_table: Table, first_cursor: int | None) -> str:
    cursor_row = (
        None
        if state_table.is_new()
        else state_table.read().filter(col("key") == CURSOR_KEY).first()
    )
    if cursor_row:
        return cursor_row["value"]
    if first_cursor is None:
        warning_message = (
            f"no first_cursor was given, so chat before {DEFAULT_POLL_FROM} is skipped"
        )
        warnings.warn(warning_message, DefaultTimeWarning)
        return str(message_number_at(DEFAULT_POLL_FROM))
    return str(first_cursor)


def _parse_messages(catalog: Catalog, predicate: Column | None = None) -> DataFrame:
    """Parse each message into an action and arguments; ``action`` is null for non-commands."""

    def extract_argument(key: str) -> Column:
        matches = F.filter("arguments", lambda argument: argument.startswith(f"{key}="))
        last_match = try_element_at(matches, lit(-1))
        return concat(
            regexp_extract(last_match, ARGUMENT_PATTERN, 2),
            regexp_extract(last_match, ARGUMENT_PATTERN, 3),
        )

    trimmed_text = regexp_replace("content", TRIM_PATTERN, "")
    # Anchor matches to the start of a word so the search stays linear on very long words.
    arguments = regexp_extract_all(
        regexp_extract("text", COMMAND_PATTERN, 2),
        lit(rf"(?<!\w){ARGUMENT_PATTERN}"),
        0,
    )
    parsed_start_date = parse_local_datetime(extract_argument("date"), r"\s+")
    return (
        deliveries(
            catalog, "message", predicate, received_at="received_at", text=trimmed_text
        )
        .withColumn("arguments", arguments)
        .select(
            "message_id",
            "received_at",
            non_empty(lower(regexp_extract("text", COMMAND_PATTERN, 1))).alias(
                "action"
            ),
            *alias_columns(
                {key: extract_argument(key) for key in ("pill", "controller", "beer")}
            ),
            coalesce(parsed_start_date, "received_at").alias("start_date"),
        )
    )


def _format_confirmation() -> Column:
    template_args = {"pill": or_dash("pill"), "beer": or_dash("beer_name")}
    start_message = format_template(
        'Now following "{beer}" with pill {pill}.', **template_args
    )
    stop_message = format_template(
        "Pill {pill} has no active batch any more.", **template_args
    )
    unknown_pill_message = format_template(
        "No pill is called {pill}; nothing was stopped.", **template_args
    )
    is_start = col("action") == "start"
    return truncate_text(
        when(is_start, start_message)
        .when(isnull(PILL_ID), unknown_pill_message)
        .otherwise(stop_message)
    )
