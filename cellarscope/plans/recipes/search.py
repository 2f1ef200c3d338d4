"""Handle recipe searches from chat. Search texts are deduplicated before lookup."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    nvl,
    row_number,
    when,
)

from cellarscope.functions.clock import day_label
from cellarscope.functions.text import format_template, lines
from cellarscope.operators.keyed import collect_in_order
from cellarscope.operators.ordered import RunningSum, with_running_aggregates
from cellarscope.operators.search import substring_join, with_sort_index
from cellarscope.operators.sizing import with_join_hint, lookup_join
from cellarscope.plans.chat.inbox import (
    LIST_RECIPES,
    deliveries,
    option,
    slash_commands,
)
from cellarscope.settings import GROUP_ROWS
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize

# Maximum number of suggestions that the chat service displays.
MAX_SUGGESTIONS = 25


def recipe_autocomplete(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first 25 recipes whose names contain each autocomplete request's search text."""
    catalog = Catalog.of(spark, source)
    focused_value = get(F.filter("options", lambda entry: entry["focused"]), 0)["value"]
    requests = deliveries(
        catalog, "autocomplete", search_text=_normalize_search_text(focused_value)
    )
    suggestions = _get_top_matches(catalog, requests, MAX_SUGGESTIONS)
    request_suggestions = requests.join(
        with_join_hint(suggestions, copies=MAX_SUGGESTIONS), "search_text"
    )
    return request_suggestions.select("message_id", "position", "recipe_id", "name")


def build_recipe_reports(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Build a ``report`` of ``search`` matches per ``message_id``, truncated to fit one message."""
    searches = requests.select(
        "message_id", _normalize_search_text(col("search")).alias("search_text")
    )
    truncation_notice = "…and more. Narrow the search to see them."
    report_line = when(col("position") > MAX_SUGGESTIONS, truncation_notice).otherwise(
        format_template("• {name}")
    )
    reports = (
        _get_top_matches(catalog, searches, MAX_SUGGESTIONS + 1)
        .groupBy("search_text")
        .agg(lines(collect_in_order(["position"], report_line)).alias("found"))
    )
    request_reports = searches.join(
        with_join_hint(reports, copies=MAX_SUGGESTIONS), "search_text", "left"
    )
    return request_reports.select(
        "message_id", nvl("found", lit("No recipe matches.")).alias("report")
    )


def recipe_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return all matching recipes per list command search text, ranked alphabetically.

    ``last_synced`` indicates the freshness of each list.
    """
    catalog = Catalog.of(spark, source)
    searches = (
        slash_commands(
            catalog,
            [LIST_RECIPES],
            search_text=_normalize_search_text(option("search")),
        )
        .groupBy("search_text")
        .agg(count("*").alias("requests"))
    )
    recipes = with_sort_index(
        _get_searchable_recipes(catalog), "place", ["folded", "recipe_id"]
    )
    matches = materialize(
        substring_join(searches, "search_text", recipes, "folded", "place")
    )
    aggregates = {"ahead": RunningSum(lit(1))}
    ranked = with_running_aggregates(
        matches, ["search_text"], col("place"), aggregates, width=GROUP_ROWS.get(spark)
    )
    freshness = matches.groupBy("search_text").agg(
        day_label(F.max("last_synced_at")).alias("last_synced")
    )
    return lookup_join(ranked, freshness, "search_text").select(
        "search_text",
        "recipe_id",
        (col("ahead") + 1).alias("position"),
        "name",
        "style_name",
        "requests",
        "last_synced",
    )


def _get_top_matches(catalog: Catalog, requests: DataFrame, limit: int) -> DataFrame:
    search_texts = requests.select("search_text").distinct()
    matches = substring_join(
        search_texts,
        "search_text",
        _get_searchable_recipes(catalog),
        "folded",
        "recipe_id",
    )
    # Spark applies the rank limit per partition before the shuffle, so no task receives all
    # matches for a search text.
    position = row_number().over(
        Window.partitionBy("search_text").orderBy("folded", "recipe_id")
    )
    ranked = matches.select(
        "search_text", position.alias("position"), "recipe_id", "name"
    )
    return ranked.filter(col("position") <= limit)


def _normalize_search_text(search_text: Column) -> Column:
    return lower(coalesce(search_text, lit("")))


def _get_searchable_recipes(catalog: Catalog) -> DataFrame:
    lowercase_name = lower("name").alias("folded")
    return catalog.recipes.select(
        "recipe_id", "name", lowercase_name, "style_name", "last_synced_at"
    )
