"""Test helpers for accessing sample tables and comparing results."""

import os
import uuid
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regiocast.sources.tables import SCHEMAS, table_path, table_schema


def sample_dir(name):
    """Return a sample dataset's path; ``odd`` has extra nulls, duplicate rows and duplicate keys."""
    folder = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not folder.exists():
        pytest.skip("this copy of the sample data has no odd tables")
    return str(folder)


@cache
def run_sql(statement, data_dir):
    """The result of DuckDB SQL over the source tables in a folder, as an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if Path(table_path(data_dir, table_name)).exists():
                connection.sql(
                    f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual_df, expected, tolerance=1e-9):
    """Assert that a DataFrame matches an Arrow table or a list of tuples, ignoring row order."""
    actual = actual_df.toArrow()
    if not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        schema = pa.schema(zip(actual.column_names, actual.schema.types))
        expected = pa.Table.from_pylist(records, schema)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    pd.testing.assert_frame_equal(
        actual.to_pandas(), expected.to_pandas(), rtol=tolerance, atol=tolerance * 1e-3
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]


def write_rows(path, table_name, rows):
    """Write dict rows to a Parquet file with a source table's schema; missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(table_schema(table_name)))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_sources(folder, **tables):
    """Make a data folder with the given source tables, and return its path."""
    for table_name, rows in tables.items():
        write_rows(table_path(str(folder), table_name), table_name, rows)
    return str(folder)


def column_values(df, column_name, *order_by):
    """Collect a column's values into a list, sorted by the ``order_by`` columns."""
    return [row[column_name] for row in df.orderBy(*order_by).collect()]


def count_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
