"""Helpers for writing small input tables and comparing results with expected rows."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from afterdesk.schemas import COLUMN_TYPES
from afterdesk.sql_specs import build_spec_query

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp. The date defaults to 2023-03-05 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2023-03-05 {text}")


def build_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. Omitted columns are null unless required."""
    schema = pa.schema(
        {name: ARROW_TYPES[type_] for name, type_ in COLUMN_TYPES[table].items()}
    )
    arrival_time = at("2023-03-06 03:00")
    rows_with_defaults = [
        {
            "src_order": row_number,
            "file_id": row_number,
            "file_name": f"file {row_number}",
        }
        | {"exported_at": arrival_time, "uploaded_at": arrival_time}
        | dict(row)
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in COLUMN_TYPES:
        pq.write_table(
            build_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def query(data_dir: str, sql: str, condition: str = "true") -> pa.Table:
    """Run SQL in DuckDB over ``data_dir``, filtering the daily exports by ``condition``."""
    with duckdb.connect() as connection:
        for table, columns in COLUMN_TYPES.items():
            relation = connection.read_parquet(f"{data_dir}/{table}.parquet")
            (
                relation.filter(condition) if "exported_at" in columns else relation
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_sql_spec(data_dir: str, name: str, condition: str = "true") -> list[dict]:
    """Run the SQL spec ``name`` and return its rows as dicts."""
    return query(data_dir, build_spec_query(name), condition).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _sort_key(values: Iterable) -> list:
    return [
        (v is not None, float(f"{v:.7g}") if isinstance(v, float) else v)
        for v in values
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert the rows are equal as multisets, matching columns by name with float tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sorted(row))
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"
