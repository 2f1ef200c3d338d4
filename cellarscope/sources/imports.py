"""Populate a data directory from existing table dumps and saved API responses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, when, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from cellarscope.sources.catalog import Catalog
from cellarscope.sources.payloads import NULL_LITERALS
from cellarscope.sources.schemas import API_RESPONSES, INPUT_TABLES, TableSpec

# CSV dialect of SQL database dumps: quotes are doubled, and only an unquoted empty field is null.
_CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\0", "mode": "FAILFAST"}

# Responses are saved under <endpoint>/, or <endpoint>/<batch id>/ for telemetry.
_RESPONSE_PATH_PATTERN = r"([^/]+?)(?:/(\d+))?/[^/]+\z"


def import_csv(
    catalog: Catalog, spec: TableSpec, path: str, multi_line: bool = False
) -> None:
    """Create an input table from CSV files with a header. Missing columns are filled with null.

    The import fails if a value cannot be cast to its column type. ``multi_line`` allows line
    breaks inside values, but makes files unsplittable, so each is read by a single task.
    """
    raw_df = catalog.spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(path)

    def cast_column(field: StructField) -> Column:
        value = col(field.name) if field.name in raw_df.columns else lit(None)
        if field.dataType != StringType():
            value = when(~value.isin(*NULL_LITERALS), value)
        return value.cast(field.dataType).alias(field.name)

    typed_df = raw_df.select(*map(cast_column, StructType.fromDDL(spec.schema)))
    typed_df.write.parquet(catalog.input_path(spec))


def import_json_lines(catalog: Catalog, spec: TableSpec, path: str) -> None:
    """Create an input table from JSON Lines files. Useful for feeds with nested schemas."""
    df = catalog.spark.read.json(path, spec.schema, mode="FAILFAST")
    df.write.parquet(catalog.input_path(spec))


def import_responses(catalog: Catalog, directory: str) -> None:
    """Append a directory's response files to ``api_responses``, skipping those already imported.

    Bodies are stored unchanged, even if malformed. ``fetched_at`` is the file's modification time.
    """
    files = catalog.spark.read.text(directory, wholetext=True, recursiveFileLookup=True)
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    responses = files.select(
        xxhash64(path, modified_at).alias("response_id"),
        regexp_extract(path, _RESPONSE_PATH_PATTERN, 1).alias("endpoint"),
        regexp_extract(path, _RESPONSE_PATH_PATTERN, 2)
        .try_cast("long")
        .alias("batch_id"),
        modified_at.alias("fetched_at"),
        col("value").alias("body"),
    )
    catalog.refresh()
    if catalog.has_input(API_RESPONSES):
        new_responses = responses.join(
            catalog.api_responses, ["response_id", "fetched_at"], "left_anti"
        )
        responses = new_responses.select(*responses.columns)
    responses.write.parquet(catalog.input_path(API_RESPONSES), mode="append")
    catalog.refresh()


def create_missing_tables(catalog: Catalog) -> None:
    """Create an empty table for each input table missing from the data directory."""
    for spec in INPUT_TABLES:
        if not catalog.has_input(spec):
            catalog.spark.createDataFrame([], spec.columns).write.parquet(
                catalog.input_path(spec)
            )
