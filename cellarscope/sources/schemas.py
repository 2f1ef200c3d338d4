"""Declared schemas and keys of the input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, key columns and DDL schema.

    ``added`` declares columns that are populated only by jobs and are optional in input files.
    ``daily_by`` names the timestamp column whose local date is used to partition writes.
    """

    name: str
    keys: tuple[str, ...]
    columns: str
    added: str = ""
    daily_by: str = ""

    @property
    def schema(self) -> str:
        return f"{self.columns}, {self.added}" if self.added else self.columns

    @cached_property
    def column_names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    @property
    def id_column(self) -> str:
        """The name of the row ID column, which is always the first column."""
        return self.column_names[0]


DEVICES = TableSpec(
    "devices",
    ("device_id",),
    """device_id string, device_name string, device_type string, last_synced_at timestamp,
    raw_data string""",
)

RECIPES = TableSpec(
    "recipes",
    ("recipe_id",),
    """recipe_id string, name string, style_name string, og double, fg double, yeast_name string,
    fermentation_temp_c double, last_synced_at timestamp, raw_data string""",
)

YEASTS = TableSpec(
    "yeasts",
    ("yeast_id",),
    """yeast_id string, name string, laboratory string, product_id string, min_temp_c double,
    max_temp_c double, attenuation double, min_attenuation double, max_attenuation double,
    flocculation string, best_for string, last_synced_at timestamp, raw_data string""",
)

BATCHES = TableSpec(
    "batches",
    ("batch_id",),
    """batch_id bigint, pill_device_id string, temp_controller_device_id string,
    start_date timestamp, target_fg double, beer_name string, current_phase string,
    last_alert_at timestamp, status string, prep_alerted_for_phase string,
    last_prep_alert_at timestamp, recipe_id string""",
    added="""started_by string, stopped_by string, last_verdict_at timestamp,
    origin struct<current_phase: string, last_alert_at: timestamp,
        prep_alerted_for_phase: string, last_prep_alert_at: timestamp>,
    caught_up struct<replies: bigint, phase_changes: bigint, prep_alerts: bigint>""",
)

PILL_READINGS = TableSpec(
    "pill_readings",
    ("device_id", "time_utc"),
    """id bigint, device_id string, time_utc timestamp, temperature_c double, gravity_sg double,
    gravity_velocity_sg_per_day double, battery_percent double, rssi_dbm double,
    paired_temp_controller string, fetched_at timestamp""",
    daily_by="time_utc",
)

CONTROLLER_READINGS = TableSpec(
    "temp_controller_readings",
    ("device_id", "time_utc"),
    """id bigint, device_id string, time_utc timestamp, temperature_c double,
    target_temperature_c double, rssi_dbm double, fetched_at timestamp""",
    daily_by="time_utc",
)

PHASE_LOG = TableSpec(
    "phase_log",
    ("log_id",),
    """log_id bigint, batch_id bigint, checked_at timestamp, detected_phase string,
    ai_reasoning string""",
    added="""gravity_sg double, temperature_c double, gravity_velocity double,
    controller_temp_c double, target_temperature_c double, abv_percent double""",
)

CONTROL_LOG = TableSpec(
    "control_log",
    ("log_id",),
    """log_id bigint, device_id string, action string, old_value string, new_value string,
    changed_by string, remark string, changed_at timestamp""",
    added="message_id string",
)

API_RESPONSES = TableSpec(
    "api_responses",
    ("response_id",),
    "response_id bigint, endpoint string, batch_id bigint, fetched_at timestamp, body string",
)

MODEL_REPLIES = TableSpec(
    "model_replies",
    ("reply_id",),
    """reply_id bigint, batch_id bigint, caller string, analysis_time timestamp,
    stop_reason string, content array<struct<type: string, text: string>>""",
)

CHAT_INBOX = TableSpec(
    "chat_inbox",
    ("message_id",),
    """message_id string, kind string, received_at timestamp, author string, content string,
    command string, options array<struct<name: string, value: string, focused: boolean>>,
    custom_id string""",
)

ERROR_EVENTS = TableSpec(
    "error_events",
    ("event_id",),
    """event_id bigint, failed_at timestamp, workflow struct<name: string>,
    execution struct<id: string, mode: string, url: string, last_node_executed: string,
        error: struct<message: string, node: struct<name: string>>>""",
)

STORED_TABLES = (
    DEVICES,
    RECIPES,
    YEASTS,
    BATCHES,
    PILL_READINGS,
    CONTROLLER_READINGS,
    PHASE_LOG,
    CONTROL_LOG,
)
FEEDS = (API_RESPONSES, MODEL_REPLIES, CHAT_INBOX, ERROR_EVENTS)
INPUT_TABLES = STORED_TABLES + FEEDS
