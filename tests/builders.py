"""Builders for small test inputs. Rows are dicts with dates, timestamps and amounts as strings."""

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand

from duebook.schemas import SOURCE_SCHEMAS, to_ddl

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(12,6)": (pa.decimal128(12, 6), Decimal),
    "decimal(18,2)": (pa.decimal128(18, 2), Decimal),
    "decimal(28,2)": (pa.decimal128(28, 2), Decimal),
    "array<string>": (pa.list_(pa.string()), list),
}


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema; omitted columns are null."""
    assert all(row.keys() <= SOURCE_SCHEMAS[table_name].keys() for row in rows)
    columns = {}
    for column, data_type in SOURCE_SCHEMAS[table_name].items():
        arrow_type, convert = _TYPES[data_type]
        values = [
            None if row.get(column) is None else convert(row[column]) for row in rows
        ]
        columns[column] = pa.array(values, arrow_type)
    return pa.table(columns)


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), to_ddl(SOURCE_SCHEMAS[table_name])
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def payment(customerid: int | None, inv_age: int | None = 10, **values: object) -> dict:
    """Build a payment row, defaulting to 100 USD on 30-day terms."""
    return {
        "payment_id": 1,
        "customerid": customerid,
        "inv_age": inv_age,
        "term_days": 30,
        "transaction_amount_in_usd": "100.00",
        "payment_date": "2024-01-15",
        "entered_at": "2024-01-15 12:00:00",
        **values,
    }


def invoice(
    record_number: int, as_of_date: str, due: str | None = "100", **values: object
) -> dict:
    """Build an invoice extract row with ``due`` outstanding, defaulting to customer 1 and USD."""
    return {
        "record_number": record_number,
        "as_of_date": as_of_date,
        "when_modified": f"{as_of_date} 12:00:00",
        "customer_id": 1,
        "base_currency": "USD",
        "total_due_base": due,
        **values,
    }


def to_json_lines(*values: object) -> str:
    """Serialize values as JSON Lines; strings are included verbatim."""
    return "".join(
        f"{value if isinstance(value, str) else json.dumps(value)}\n"
        for value in values
    )


def make_staged_file(
    path: str, *lines: object, modified: str = "2024-01-01 00:00:00"
) -> dict:
    return {
        "file_path": path,
        "last_modified": modified,
        "content": to_json_lines(*lines),
    }


def inject_task_failure(rows: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error in any task that evaluates its rows."""
    return rows.repartition(2).filter(
        assert_true(rand() > 1, "made-up failure").isNull()
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class StageBuilder:
    """A staging folder that tests upload files to."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self.folder = folder
        self.path = str(folder)

    def upload(
        self, name: str, *lines: object, modified: str = "2024-01-01 00:00:00"
    ) -> Path:
        file = self.folder / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(to_json_lines(*lines).encode())
        since_epoch = datetime.fromisoformat(modified) - datetime(1970, 1, 1)
        os.utime(file, ns=(1000 * (since_epoch // timedelta(microseconds=1)),) * 2)
        return file
