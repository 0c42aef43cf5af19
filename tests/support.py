"""Helpers for writing small input datasets and comparing job output with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
DAY = pa.date32()
AMOUNT = pa.float64()
PROPERTY_COLUMNS = {"timestamp": LONG, "itemid": LONG, "property": TEXT, "value": TEXT}
INPUT_TABLES = {
    "raw_events": {
        "timestamp": LONG,
        "visitorid": LONG,
        "event": TEXT,
        "itemid": LONG,
        "transactionid": LONG,
    },
    "event_lines": {
        "file_name": TEXT,
        "line_no": LONG,
        "delivered_on": DAY,
        "line": TEXT,
    },
    "raw_properties": PROPERTY_COLUMNS,
    "property_updates": PROPERTY_COLUMNS,
    "raw_categories": {"categoryid": LONG, "parentid": LONG},
    "product_mapping": {
        "category_id": LONG,
        "category_name": TEXT,
        "item_id": LONG,
        "item_name": TEXT,
    },
    "daily_ledger": {
        "itemid": LONG,
        "date": DAY,
        "categoryid": LONG,
        "sales": AMOUNT,
        "forecast": AMOUNT,
    },
}

# Base date (a Monday) for day offsets in hand-written test rows.
FIRST_DAY = dt.date(2025, 1, 6)


def day(number: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=number)


def millis(days: int = 0, hours: int = 0, minutes: int = 0, ms: int = 0) -> int:
    epoch_days = (day(days) - dt.date(1970, 1, 1)).days
    return ((epoch_days * 24 + hours) * 60 + minutes) * 60_000 + ms


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(INPUT_TABLES[table])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_inputs(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all seven input tables to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES | tables:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_csv_exports(data_dir: str, folder: Path) -> str:
    """Split each of the three raw exports into two CSV files and return the path of a config file pointing to them."""
    folder.mkdir(parents=True, exist_ok=True)
    config_lines = ["[clean]"]
    for source in ("events", "properties", "categories"):
        table = pq.read_table(f"{data_dir}/raw_{source}.parquet")
        pyarrow.csv.write_csv(table[: len(table) // 2], folder / f"raw_{source}_0.csv")
        pyarrow.csv.write_csv(table[len(table) // 2 :], folder / f"raw_{source}_1.csv")
        config_lines.append(f'{source}_csv = "raw_{source}_*.csv"')
    (folder / "config.toml").write_text("\n".join(config_lines))
    return str(folder / "config.toml")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert all(
                map(_is_close, actual_row, expected_row)
            ), f"{actual_row}, expected {expected_row}"


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so that rounding error does not affect the order."""
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(
        *[
            column.cast(_normalize_type(column.type)).to_pylist()
            for column in table.columns
        ]
    )
    return sorted(
        rows,
        key=lambda row: [(0,) if row[i] is None else (1, row[i]) for i in sort_columns],
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
