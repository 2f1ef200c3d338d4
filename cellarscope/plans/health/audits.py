"""Row count and schema conformance audits for the stored tables."""

from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from cellarscope.functions.columns import alias_columns
from cellarscope.operators.keyed import union_all
from cellarscope.operators.sizing import lookup_join
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.schemas import STORED_TABLES, TableSpec


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact row count of each stored table."""
    catalog = Catalog.of(spark, source)
    return union_all(
        catalog.read(spec).select(
            lit(spec.name).alias("table_name"), count("*").alias("row_count")
        )
        for spec in STORED_TABLES
    )


def stored_schema_conformance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the stored tables' files with their declared schemas, column by column.

    Reading with a declared schema silently fills missing columns with nulls, so this audit is what
    catches a missed migration. ``status`` is ``ok``, ``missing``, ``retyped``, ``extra`` or
    ``no_table``, and ``uncastable`` counts the values that cannot be cast to the declared type.
    Counts cover the table's current rows, including those written by jobs.
    """
    catalog = Catalog.of(spark, source)
    return union_all(_check_conformance(catalog, spec) for spec in STORED_TABLES)


def _check_conformance(catalog: Catalog, spec: TableSpec) -> DataFrame:
    spark = catalog.spark
    exists = catalog.has_input(spec)
    input_df = (
        spark.read.option("mergeSchema", True).parquet(catalog.input_path(spec))
        if exists
        else spark.range(0).drop("id")
    )
    declared_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(spec.columns)
    }
    actual_types = dict(input_df.dtypes)

    def get_status(name: str) -> str:
        if name not in actual_types:
            return "missing" if exists else "no_table"
        if name not in declared_types:
            return "extra"
        return "ok" if actual_types[name] == declared_types[name] else "retyped"

    column_names = list(declared_types | actual_types)

    def select_non_null_flags(df: DataFrame) -> DataFrame:
        """Flag whether each value is non-null before and after casting to its declared type."""
        values = [
            col(f"`{name}`") if name in df.columns else lit(None)
            for name in column_names
        ]
        casts = (
            (
                value.try_cast(declared_types[name])
                if get_status(name) == "retyped"
                else value
            )
            for name, value in zip(column_names, values, strict=True)
        )
        non_null, castable = (
            array(*map(isnotnull, columns)) for columns in (values, casts)
        )
        return df.select(non_null.alias("known"), castable.alias("kept"))

    writes = catalog.writes(spec)
    if writes.is_new():
        flags = select_non_null_flags(input_df)
    else:
        written_df = writes.read()
        if all(get_status(key) == "ok" for key in spec.keys):
            input_df = lookup_join(input_df, written_df, spec.keys, "left_anti")
        flags = select_non_null_flags(input_df).union(select_non_null_flags(written_df))

    def summarize_column(index: int, name: str) -> Column:
        is_non_null = col("known")[index]
        is_castable = col("kept")[index]
        fields = {
            "table_name": lit(spec.name),
            "column_name": lit(name),
            "status": lit(get_status(name)),
            "declared_type": lit(declared_types.get(name)).cast("string"),
            "found_type": lit(actual_types.get(name)).cast("string"),
            "row_count": count("*"),
            "null_count": count_if(~is_non_null),
            "uncastable": count_if(is_non_null & ~is_castable),
        }
        return struct(*alias_columns(fields))

    summaries = array(*starmap(summarize_column, enumerate(column_names)))
    return flags.agg(summaries.alias("findings")).select(inline("findings"))
