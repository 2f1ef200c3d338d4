"""Constraint checks for the stored tables, since Parquet does not enforce constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cellarscope.functions.columns import count_or_zero, is_true, alias_columns
from cellarscope.operators.keyed import union_all
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import is_active
from cellarscope.plans.health.audits import table_row_counts
from cellarscope.sources import schemas
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import STORED_TABLES, TableSpec
from cellarscope.sources.sensors import CONTROLLER_ID, PILL_ID, SENSORS

# Non-nullable columns, in addition to each table's id.
REQUIRED_COLUMNS = {
    schemas.DEVICES: ("device_name", "device_type"),
    schemas.RECIPES: ("name",),
    schemas.YEASTS: ("name",),
    schemas.BATCHES: ("start_date",),
    schemas.PILL_READINGS: ("time_utc",),
    schemas.CONTROLLER_READINGS: ("time_utc",),
    schemas.CONTROL_LOG: ("action",),
}

# Each table's foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    schemas.BATCHES: {
        PILL_ID: schemas.DEVICES,
        CONTROLLER_ID: schemas.DEVICES,
        "recipe_id": schemas.RECIPES,
    },
    schemas.PILL_READINGS: {"device_id": schemas.DEVICES},
    schemas.CONTROLLER_READINGS: {"device_id": schemas.DEVICES},
    schemas.PHASE_LOG: {"batch_id": schemas.BATCHES},
    schemas.CONTROL_LOG: {"device_id": schemas.DEVICES},
}

RULE_KEY = ["kind", "table_name", "column_name"]

# ``rows`` exceeds 1 only for duplicate id violations.
VIOLATIONS = TableSpec(
    "constraint_violations",
    (*RULE_KEY, "row_id"),
    "kind string, table_name string, column_name string, row_id string, rows bigint",
)

# Maps each of a table's rules, keyed by (kind, column), to the predicate for violating rows.
ViolationConditions = dict[tuple[str, str], Column]


def constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check unique, not-null, foreign key and value rules; write violations and return counts."""
    catalog = Catalog.of(spark, source)
    rules, violation_dfs = [], []
    for spec in STORED_TABLES:
        for df, conditions in (
            _check_unique_ids(catalog, spec),
            _build_row_checks(catalog, spec),
        ):
            rules += [_build_rule_struct(spec, *rule) for rule in conditions]
            violation_dfs.append(_find_violations(spec, df, conditions))
    violations = catalog.table(VIOLATIONS).replace(
        union_all(violation_dfs).hint("rebalance")
    )

    table_rules = F.filter(
        array(*rules), lambda rule: rule["table_name"] == col("table_name")
    )
    return (
        table_row_counts(spark, catalog)
        .select(inline(table_rules), col("row_count").alias("checked"))
        .join(
            violations.groupBy(*RULE_KEY).agg(F.sum("rows").alias("violations")),
            RULE_KEY,
            "left",
        )
        .withColumn("violations", count_or_zero("violations"))
    )


def _check_unique_ids(
    catalog: Catalog, spec: TableSpec
) -> tuple[DataFrame, ViolationConditions]:
    duplicates = _find_duplicate_keys(catalog.read(spec), [spec.id_column])
    return duplicates, {("unique", spec.id_column): lit(True)}


def _build_row_checks(
    catalog: Catalog, spec: TableSpec
) -> tuple[DataFrame, ViolationConditions]:
    """Return the table with lookup flags, and conditions to check row-level rules in one pass."""
    df = base_df = catalog.read(spec)
    required = (spec.id_column, *REQUIRED_COLUMNS.get(spec, ()))
    conditions = {("not_null", name): isnull(name) for name in required}

    def add_match_flag(keys: DataFrame) -> Column:
        nonlocal df
        flag = f"_found_{len(conditions)}"
        df = lookup_join(df, keys.withColumn(flag, lit(True)), keys.columns)
        return is_true(flag)

    def add_duplicate_flag(candidates: DataFrame, key_columns: list[str]) -> Column:
        # Duplicates are rare. Materializing them exposes their small size, so the join can
        # broadcast them instead of shuffling the table.
        return add_match_flag(
            materialize(
                _find_duplicate_keys(candidates, key_columns).select(*key_columns)
            )
        )

    for name, parent in FOREIGN_KEYS.get(spec, {}).items():
        parent_ids = (
            catalog.read(parent).select(col(parent.id_column).alias(name)).distinct()
        )
        conditions["linked", name] = isnull(name)
        conditions["refers", name] = isnotnull(name) & ~add_match_flag(parent_ids)
    if spec is schemas.DEVICES:
        is_allowed = col("device_type").isin(
            *(sensor.device_type for sensor in SENSORS)
        )
        conditions["allowed", "device_type"] = ~is_true(is_allowed)
    elif spec is schemas.BATCHES:
        has_shared_pill = add_duplicate_flag(base_df.filter(is_active()), [PILL_ID])
        conditions["one_active", PILL_ID] = is_active() & has_shared_pill
    elif any(spec is sensor.readings for sensor in SENSORS):
        conditions["unique", "time_utc"] = add_duplicate_flag(base_df, list(spec.keys))
    return df.withColumn("rows", lit(1)), conditions


def _find_duplicate_keys(df: DataFrame, key_columns: list[str]) -> DataFrame:
    counts = (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(count("*").alias("rows"))
    )
    return counts.filter(col("rows") > 1)


def _build_rule_struct(spec: TableSpec, kind: str, column_name: str) -> Column:
    values = map(lit, (kind, spec.name, column_name))
    return struct(*alias_columns(dict(zip(RULE_KEY, values, strict=True))))


def _find_violations(
    spec: TableSpec, df: DataFrame, conditions: ViolationConditions
) -> DataFrame:
    violated_rules = [
        when(condition, _build_rule_struct(spec, *rule))
        for rule, condition in conditions.items()
    ]
    return (
        df.filter(coalesce(*violated_rules).isNotNull())
        .select(
            inline(array(*violated_rules)),
            col(spec.id_column).cast("string").alias("row_id"),
            col("rows").cast("long"),
        )
        .dropna(subset=["kind"])
    )
