"""Quality metrics for the language model. Run these jobs after changing the model or its prompt."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cellarscope.functions.brewing import PHASES, phase_number
from cellarscope.functions.clock import local_day
from cellarscope.plans.analysis.backtest import get_replayed_verdicts
from cellarscope.plans.analysis.replies import JSON, PATTERN, PREVIOUS, parse_replies
from cellarscope.plans.batches import PROBE_KEY
from cellarscope.plans.phases.rules import phase_rules
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.catalog import Catalog, Source

MAX_TOKENS_STOP_REASON = "max_tokens"


def model_reply_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid replies, malformed replies and validation failures per caller and local day.

    Fallbacks and validation rules hide model failures from brewers, so this audit reports them.
    """
    parse_path = col("parse_path")
    metrics = {
        "whole": parse_path == JSON,
        "salvaged": parse_path == PATTERN,
        "unreadable": parse_path == PREVIOUS,
        "cut_off": col("stop_reason") == MAX_TOKENS_STOP_REASON,
        "unknown_phase": ~col("phase").isin(*PHASES),
        "repeats_phase": col("repeats_phase"),
        "ready_too_early": col("ready_too_early"),
    }
    return (
        parse_replies(Catalog.of(spark, source).model_replies)
        .groupBy("caller", local_day("analysis_time").alias("local_day"))
        .agg(
            count("*").alias("replies"),
            *(count_if(condition).alias(name) for name, condition in metrics.items()),
        )
    )


def backtest_agreement(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a confusion matrix of model versus rule-based phases, counted in replayed days.

    ``steps_ahead`` is 0 when they agree and positive when the model reports a later phase.
    ``share`` is the fraction of all days with that model phase. Days without a usable verdict are
    excluded.
    """
    catalog = Catalog.of(spark, source)
    rule_phases = phase_rules(spark, catalog, as_of).withColumnRenamed(
        "phase", "rule_phase"
    )
    model_phase_total = F.sum("days").over(Window.partitionBy("model_phase"))
    return (
        get_replayed_verdicts(catalog)
        .filter(col("phase").isin(*PHASES))
        .join(rule_phases, PROBE_KEY)
        .groupBy(col("phase").alias("model_phase"), "rule_phase")
        .agg(count("*").alias("days"))
        .withColumn(
            "steps_ahead", phase_number("model_phase") - phase_number("rule_phase")
        )
        .withColumn("share", col("days") / model_phase_total)
    )
