"""Table catalog for jobs: read-only input files overlaid with writes from earlier jobs."""

import re
from collections.abc import Mapping
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from cellarscope.session import configure_session
from cellarscope.sources import schemas
from cellarscope.sources.files import Folder, new_scratch_path
from cellarscope.sources.schemas import TableSpec
from cellarscope.sources.table import Table


def _table_property(spec: TableSpec) -> property:
    return property(
        lambda catalog: catalog.read(spec), doc=f"The current rows of {spec.name}."
    )


class Catalog:
    """Provides access to input tables in ``data_dir`` and output tables in ``warehouse``.

    ``data_dir`` is read-only to jobs and contains one Parquet file or directory per table, named
    ``<table>.parquet``. Jobs that share a warehouse see each other's writes and can resume after a
    restart. Without a warehouse, writes go to a new directory under ``spark.checkpoint.dir``.
    """

    devices = _table_property(schemas.DEVICES)
    recipes = _table_property(schemas.RECIPES)
    yeasts = _table_property(schemas.YEASTS)
    batches = _table_property(schemas.BATCHES)
    pill_readings = _table_property(schemas.PILL_READINGS)
    controller_readings = _table_property(schemas.CONTROLLER_READINGS)
    phase_log = _table_property(schemas.PHASE_LOG)
    control_log = _table_property(schemas.CONTROL_LOG)
    api_responses = _table_property(schemas.API_RESPONSES)
    model_replies = _table_property(schemas.MODEL_REPLIES)
    chat_inbox = _table_property(schemas.CHAT_INBOX)
    error_events = _table_property(schemas.ERROR_EVENTS)

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse: str | None = None
    ):
        self.spark = configure_session(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self._warehouse = str(warehouse).rstrip("/") if warehouse else None
        self._inputs: dict[TableSpec, DataFrame] = {}
        self._excerpts: Mapping[TableSpec, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Catalog":
        """Refresh and return the given catalog, or create one from a data directory path."""
        catalog = source if isinstance(source, cls) else cls(spark, source)
        catalog.refresh()
        return catalog

    def refresh(self) -> None:
        """Pick up new input files. Each table's file listing is cached between refreshes."""
        self._inputs = {}

    @property
    def warehouse(self) -> str:
        if self._warehouse is None:
            self._warehouse = new_scratch_path(self.spark, "warehouse")
        return self._warehouse

    def input_path(self, spec: TableSpec) -> str:
        """Return the path to a table's input files."""
        return f"{self.data_dir}/{spec.name}.parquet"

    def has_input(self, spec: TableSpec) -> bool:
        """Return whether the table exists in the data directory."""
        return Folder(self.spark, self.data_dir).holds(f"{spec.name}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a table's current rows."""
        if spec in self._excerpts:
            return self._excerpts[spec]
        if self._warehouse is None and spec in schemas.INPUT_TABLES:
            return self._input(spec)
        return self.table(spec).read()

    def with_excerpts(self, overrides: Mapping[TableSpec, DataFrame]) -> "Catalog":
        """Return a catalog view that reads the given DataFrames instead of the full tables."""
        view = copy(self)
        view._excerpts = overrides
        return view

    def table(self, spec: TableSpec) -> Table:
        """Return a writable warehouse table."""
        seed = self._input(spec) if spec in schemas.INPUT_TABLES else None
        return Table(self.spark, f"{self.warehouse}/{spec.name}", spec, seed)

    def writes(self, spec: TableSpec) -> Table:
        """Return a table with only the rows written by jobs, excluding its input files."""
        return Table(self.spark, f"{self.warehouse}/{spec.name}", spec)

    def stream(
        self, spec: TableSpec, files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read a table's input files and currently committed appends as a stream."""
        if not self.has_input(spec):
            raise FileNotFoundError(self.input_path(spec))

        def read_file_stream(
            directory: str, names: list[str], **options: bool
        ) -> DataFrame:
            reader = self.spark.readStream.schema(spec.columns).options(**options)
            if files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", files_per_trigger)
            # Use a glob so that each name can be a file, a directory or a missing path.
            escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
            return reader.parquet(f"{escaped_dir}/{{{','.join(names)}}}")

        table = self.writes(spec)
        append_names = [write.name for write in table.appends()] or ["none"]
        append_stream = read_file_stream(
            table.path, append_names, recursiveFileLookup=True
        )
        return read_file_stream(self.data_dir, [f"{spec.name}.parquet"]).union(
            append_stream
        )

    def _input(self, spec: TableSpec) -> DataFrame:
        inputs = self._inputs
        if spec not in inputs:
            inputs[spec] = self.spark.read.schema(spec.schema).parquet(
                self.input_path(spec)
            )
        return inputs[spec]


# The source argument of every job: a data directory, or a catalog that also specifies a warehouse.
Source = str | Catalog
