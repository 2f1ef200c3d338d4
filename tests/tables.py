"""Build small input tables. All names, messages and replies in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.schemas import INPUT_TABLES

NOW = DEFAULT_AS_OF


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Append one Parquet file to each named table.

    Other input tables are created empty if they do not exist. Missing IDs are generated,
    and other missing columns are null.
    """
    assert set(rows) <= {spec.name for spec in INPUT_TABLES}
    for spec in INPUT_TABLES:
        table_dir = folder / f"{spec.name}.parquet"
        if table_dir.exists() and spec.name not in rows:
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        schema = to_arrow_schema(StructType.fromDDL(spec.columns))
        table_rows = rows.get(spec.name, [])
        assert all(set(row) <= set(schema.names) for row in table_rows)
        rows_with_ids = [
            {spec.id_column: part_index * 100_000 + n, **row}
            for n, row in enumerate(table_rows, 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows_with_ids, schema),
            table_dir / f"part-{part_index:03d}.parquet",
        )
    return str(folder)


def ago(hours: float = 0, minutes: float = 0) -> datetime:
    return NOW - timedelta(hours=hours, minutes=minutes)


def make_device(
    device_id: str, name: str, device_type: str = "pill", **raw_data
) -> dict:
    return {
        "device_id": device_id,
        "device_name": name,
        "device_type": device_type,
        "raw_data": json.dumps(raw_data),
    }


def make_batch(
    batch_id: int, start: datetime, pill="p", controller="c", **more
) -> dict:
    return {
        "batch_id": batch_id,
        "start_date": start,
        "pill_device_id": pill,
        "temp_controller_device_id": controller,
        "status": "active",
        "current_phase": "lag",
        **more,
    }


def make_pill_reading(
    at: datetime, temp: float | None = 20.0, gravity: float | None = 1.05, **more
) -> dict:
    return {
        "device_id": "p",
        "time_utc": at,
        "temperature_c": temp,
        "gravity_sg": gravity,
        **more,
    }


def make_controller_reading(
    at: datetime, temp: float | None = 18.0, target: float | None = 18.0, **more
) -> dict:
    return {
        "device_id": "c",
        "time_utc": at,
        "temperature_c": temp,
        "target_temperature_c": target,
        **more,
    }


def order(
    at: datetime | None, old: str | None = "18", new: str | None = "21", **more
) -> dict:
    action = "set_target_temperature"
    return {
        "device_id": "c",
        "action": action,
        "changed_at": at,
        "old_value": old,
        "new_value": new,
        **more,
    }


def make_api_response(
    endpoint: str, body, at: datetime = NOW, batch_id: int | None = 1
) -> dict:
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    return {"endpoint": endpoint, "batch_id": batch_id, "fetched_at": at, "body": text}


def make_model_reply(
    batch_id: int | None, at: datetime, reply, caller: str = "cron"
) -> dict:
    text = reply if reply is None or isinstance(reply, str) else json.dumps(reply)
    content = [
        {"type": "thinking", "text": '{"phase": "unspoken"}'},
        {"type": "text", "text": text},
    ]
    return {
        "batch_id": batch_id,
        "caller": caller,
        "analysis_time": at,
        "content": content,
    }
