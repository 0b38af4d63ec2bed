"""Helpers for running the reference SQL of each query in DuckDB."""

import importlib
import importlib.util

import duckdb
import pyarrow as pa

from threadpulse.queries.catalog import Query
from threadpulse.sources.tables import SCHEMAS


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{query.__name__.upper()}_SQL", None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()
