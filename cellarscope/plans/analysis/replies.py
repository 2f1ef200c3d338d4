"""Parse language model replies into verdicts, with fallbacks for malformed output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    nullif,
    regexp_extract,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from cellarscope.functions.columns import is_true, alias_columns
from cellarscope.functions.json_values import (
    ANY,
    BOOLEAN,
    TEXT,
    as_text,
    conform_to_schema,
    json_number,
    object_schema,
    with_json,
)
from cellarscope.functions.text import format_template, or_dash
from cellarscope.operators.keyed import last_per_key
from cellarscope.operators.sizing import lookup_join, repartition_if_small
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import TableSpec

# The ``caller`` values of the replies that the jobs process.
SCHEDULED = "cron"
REPLAYED = "backtest"
ON_REQUEST = "status"

TIMELINE_FIELDS = ("phase", "from", "to", "summary")

# Schema of the JSON object that the model is prompted to return.
VERDICT_SCHEMA = object_schema(
    phase=TEXT,
    reasoning=TEXT,
    approaching_transition=BOOLEAN,
    next_phase=TEXT,
    prep_actions=ArrayType(TEXT),
    recommended_pill_temp_c=ANY,
    phase_timeline=ArrayType(object_schema(**dict.fromkeys(TIMELINE_FIELDS, ANY))),
    batch_ready_to_package=BOOLEAN,
)

JSON_OBJECT_PATTERN = r"(?s)\A[^{]*+(\{.*\})"
PHASE_FIELD_PATTERN = r'"phase"\s*:\s*"([^"]*)"'

JSON = "json"
PATTERN = "pattern"
PREVIOUS = "previous"

DAMAGED_REPLIES = TableSpec(
    "damaged_replies",
    ("reply_id",),
    """reply_id bigint, batch_id bigint, analysis_time timestamp, stop_reason string,
    parse_path string, raw_text string""",
)


def parse_model_replies(spark: SparkSession, source: Source) -> DataFrame:
    """Return a validated verdict for every reply and quarantine the raw text of malformed ones.

    If no phase can be extracted, the batch's current phase is used.
    """
    catalog = Catalog.of(spark, source)
    quarantine = catalog.table(DAMAGED_REPLIES)
    output_columns = (
        "reply_id",
        "parse_path",
        "detected_phase",
        "reasoning",
        "next_phase",
        "approaching",
        "ready_to_package",
    )
    parsed = materialize(
        lookup_join(parse_replies(catalog.model_replies), catalog.batches, "batch_id")
        .withColumn("detected_phase", coalesce("phase", "current_phase"))
        .select(*dict.fromkeys([*output_columns, *quarantine.schema.names]))
    )
    quarantine.append(quarantine.unseen(parsed.filter(col("parse_path") != JSON)))
    return parsed.select(*output_columns)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace each reply's ``content`` with the parsed verdict columns.

    The model's JSON may be truncated or wrapped in prose or code fences. ``parse_path`` records
    whether the JSON between the outermost braces was valid, only a ``phase`` could be extracted by
    regex, or neither. All other fields require valid JSON. Two inconsistencies are flagged and
    overridden: a next phase equal to the current one, and readiness to package outside a cold
    crash.
    """
    text = get(F.filter("content", lambda block: block["type"] == "text"), 0)["text"]
    texts = (
        repartition_if_small(replies, "reply_id")
        .withColumn("text", text)
        .drop("content")
    )
    documents = with_json(
        texts, "document", regexp_extract("text", JSON_OBJECT_PATTERN, 1)
    )
    has_phase = conform_to_schema("document", object_schema(phase=TEXT))[
        "phase"
    ].isNotNull()
    documents = documents.withColumn("document", when(has_phase, col("document")))

    verdict = conform_to_schema("document", VERDICT_SCHEMA)
    is_valid_json = col("document").isNotNull()
    regex_phase = when(
        col("text").rlike(PHASE_FIELD_PATTERN),
        regexp_extract("text", PHASE_FIELD_PATTERN, 1),
    )
    next_phase = nullif(verdict["next_phase"], verdict["phase"])
    parse_path = (
        when(is_valid_json, JSON)
        .when(regex_phase.isNotNull(), PATTERN)
        .otherwise(PREVIOUS)
    )
    raw_approaching = verdict["approaching_transition"]
    raw_ready = verdict["batch_ready_to_package"]
    is_cold_crash = verdict["phase"] == "cold_crash"
    fields = {
        "parse_path": parse_path,
        "raw_text": when(~is_valid_json, col("text")),
        "phase": coalesce(verdict["phase"], regex_phase),
        "reasoning": verdict["reasoning"],
        "next_phase": next_phase,
        "repeats_phase": is_true(verdict["next_phase"] == verdict["phase"]),
        "approaching": is_true(raw_approaching) & next_phase.isNotNull(),
        "ready_to_package": is_true(raw_ready & is_cold_crash),
        "ready_too_early": is_true(raw_ready & ~is_cold_crash),
        "goal_c": json_number(verdict["recommended_pill_temp_c"]),
        "prep_actions": when(raw_approaching, array_compact(verdict["prep_actions"])),
        "timeline": transform(verdict["phase_timeline"], _format_timeline_entry),
    }
    return documents.select(
        *(name for name in texts.columns if name != "text"), *alias_columns(fields)
    )


def parse_verdicts(replies: DataFrame) -> DataFrame:
    """Parse replies and keep only those with valid JSON."""
    return parse_replies(replies).filter(col("parse_path") == JSON)


def keep_latest_attempts(replies: DataFrame) -> DataFrame:
    """Deduplicate retries, keeping the latest reply per batch and analysis time."""
    batch_replies = replies.dropna(subset=["batch_id"])
    return last_per_key(batch_replies, ["batch_id", "analysis_time"], ["reply_id"])


def _format_timeline_entry(entry: Column) -> Column:
    values = {name: or_dash(as_text(entry[name])) for name in TIMELINE_FIELDS}
    return format_template("• {phase}: {from} - {to} | {summary}", **values)
