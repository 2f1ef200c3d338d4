"""Classify each active batch's phase with a language model, falling back to fixed rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cellarscope.functions.clock import timestamp_literal
from cellarscope.plans.analysis.model_calls import Model, call_model
from cellarscope.plans.analysis.prompts import build_analysis_prompts
from cellarscope.plans.analysis.replies import (
    SCHEDULED,
    keep_latest_attempts,
    parse_replies,
)
from cellarscope.plans.analysis.rule_judge import compute_rule_verdicts
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.catalog import Catalog, Source

VERDICT_COLUMNS = (
    "phase",
    "next_phase",
    "approaching",
    "ready_to_package",
    "goal_c",
    "prep_actions",
    "timeline",
    "reasoning",
)


def model_phase_verdicts(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    model: Model | None = None,
) -> DataFrame:
    """Return each active batch's phase, upcoming transition, timeline and advice.

    The library does not include a model. If none is provided, or a reply has no phase, the
    rule-based verdict is used. ``judged_by`` records the source of each verdict.
    """
    catalog = Catalog.of(spark, source)
    verdict_struct = struct(*VERDICT_COLUMNS)
    verdicts = compute_rule_verdicts(catalog, as_of).select(
        "batch_id", verdict_struct.alias("by_rules")
    )
    if model is None:
        verdicts = verdicts.withColumn("by_model", lit(None))
    else:
        call_model(
            catalog, model, build_analysis_prompts(spark, catalog, as_of), SCHEDULED
        )
        replies = get_run_replies(catalog, as_of).dropna(subset=["phase"])
        model_verdicts = replies.select("batch_id", verdict_struct.alias("by_model"))
        verdicts = verdicts.join(model_verdicts, "batch_id", "left")
    return verdicts.select(
        "batch_id",
        timestamp_literal(as_of).alias("analysis_time"),
        when(isnull("by_model"), "rules").otherwise("model").alias("judged_by"),
        inline(array(coalesce("by_model", "by_rules"))),
    ).withColumnsRenamed(
        {"phase": "detected_phase", "goal_c": "recommended_pill_temp_c"}
    )


def get_run_replies(catalog: Catalog, as_of: datetime) -> DataFrame:
    """Parse and return each batch's latest reply for the scheduled run at ``as_of``."""
    matches_run = (col("caller") == SCHEDULED) & (
        col("analysis_time") == timestamp_literal(as_of)
    )
    return parse_replies(
        keep_latest_attempts(catalog.model_replies.filter(matches_run))
    )
