"""Tests for table writes and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, input_file_name, regexp_extract

from cellarscope.sources.files import materialize, new_scratch_path, temporary_stages
from cellarscope.sources.schemas import PILL_READINGS, TableSpec
from cellarscope.sources.table import Table
from tests.tables import ago

SPEC = TableSpec("things", ("key",), "key int, value string")


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(list(values.items()), SPEC.schema)


@pytest.fixture
def table(spark, tmp_path, rows):
    return Table(
        spark,
        str(tmp_path / "things"),
        SPEC,
        seed=rows({1: "seed", 2: "seed", None: "keyless"}),
    )


def read_as_dict(table: Table) -> dict:
    records = table.read().collect()
    assert len(records) == len(dict(records))
    return dict(records)


def test_last_write_wins_and_deleted_keys_can_be_reinserted(table, rows):
    table.append(rows({3: "appended"}))
    table.upsert(rows({1: None, 4: "new"}), replacing=rows({1: "", 2: "", 3: ""}))
    assert read_as_dict(table) == {1: None, 4: "new", None: "keyless"}
    table.append(rows({2: "back"}))
    table.upsert(rows({4: "newer"}))
    expected = {1: None, 2: "back", 4: "newer", None: "keyless"}
    assert read_as_dict(table) == expected
    table.compact()
    assert read_as_dict(table) == expected
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 1


def test_labelled_write_is_idempotent(table, rows):
    table.append(rows({3: "first try"}), "job")
    table.upsert(rows({1: "changed"}))
    table.compact()
    assert dict(table.append(rows({3: "second try"}), "job").collect()) == {
        3: "first try"
    }
    assert read_as_dict(table)[3] == "first try"


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows({5: "complete"}))
    failing_df = rows({6: "six", 7: "seven"}).filter(
        assert_true(col("key") == 6).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "job")
    assert read_as_dict(table) == {5: "complete"}
    table.replace(rows({6: "six"}), "job")
    assert read_as_dict(table) == {6: "six"}


def test_readings_stay_partitioned_by_day_after_upsert_and_compaction(spark, tmp_path):
    def make_readings(temperatures: dict):
        records = [("p", ago(hours), value) for hours, value in temperatures.items()]
        return spark.createDataFrame(
            records, ["device_id", "time_utc", "temperature_c"]
        )

    table = Table(spark, str(tmp_path / "readings"), PILL_READINGS)
    assert (
        table.append(make_readings({0: 1.0, 12: 2.0, 12.5: 3.0})).columns
        == table.schema.names
    )
    table.upsert(make_readings({12: 4.0, 240: 5.0}))
    for _ in range(2):
        partition_day = regexp_extract(
            input_file_name(), "local_day=2025-([0-9-]+)/", 1
        )
        raw_df = spark.read.parquet(*table.read().inputFiles()).filter(
            "temperature_c != 2"
        )
        day_by_temperature = dict(
            raw_df.select("temperature_c", partition_day).collect()
        )
        assert day_by_temperature == {
            1.0: "04-07",
            4.0: "04-07",
            3.0: "04-06",
            5.0: "03-28",
        }
        assert sorted(row.temperature_c for row in table.read().collect()) == sorted(
            day_by_temperature
        )
        table.compact()


def test_temporary_stages_deletes_only_files_created_in_scope(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(name.removeprefix("file:")) for name in df.inputFiles()]

    existing_paths = get_input_paths(materialize(spark.range(3)))
    with temporary_stages(spark):
        temp_paths = get_input_paths(materialize(spark.range(3)))
        assert temp_paths and all(path.exists() for path in temp_paths)
    assert not any(path.exists() for path in temp_paths)
    assert all(path.exists() for path in existing_paths)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    scratch_path = new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"}), "x"
    )
    assert scratch_path.startswith("hdfs://shared/cellarscope/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
