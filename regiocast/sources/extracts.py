"""Read tables landed as extracts, often one per period, with schema drift between them.

An extract is a file or a folder of files, and its extension determines the format: ``.parquet``,
``.csv`` with a header and semicolons, commas or tabs, or ``.json`` and ``.jsonl`` where each line
is a record or a page of records under ``value``. Text formats may be gzipped. They are validated
and staged as Parquet in the shared folder in a single pass, so later steps benefit from column
pruning and predicate pushdown.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StringType, StructField, StructType

from regiocast.functions.sql import quote
from regiocast.functions.text import normalize_name
from regiocast.operators.columns import (
    nan_to_null,
    find_duplicate_names,
    with_sql_columns,
    union_tables,
)
from regiocast.runtime import run_concurrently, create_scratch_folder
from regiocast.sources.delimited import read_csv

_SEPARATORS = ";,\t"
_CORRUPT_RECORD_COLUMN = "_broken_record"
# Spark error conditions that indicate bad input files rather than a cluster failure.
_FILE_ERROR_REASONS = {
    "PATH_NOT_FOUND": "it does not exist",
    "UNABLE_TO_INFER_SCHEMA": "it has no records",
    "FAILED_READ_FILE": "a file is damaged, or has another header than the rest",
    "CANNOT_MERGE_SCHEMAS": "its files disagree on a type",
    "COLUMN_ALREADY_EXISTS": "two fields have the same name",
}


class Extract(NamedTuple):
    """The path of an extract and, optionally, the period that all its rows belong to."""

    path: str
    period: int | None = None


class UnreadableExtractError(ValueError):
    """Raised when ``extract`` cannot be read in full; ``reason`` describes the cause."""

    def __init__(self, extract: Extract, reason: str) -> None:
        super().__init__(f"The extract {extract.path} is unreadable: {reason}")
        self.extract, self.reason = extract, reason


def read_extracts(
    spark: SparkSession,
    extracts: Sequence[Extract],
    period_col: str,
    renames: Mapping[str, str] | None = None,
    types: Mapping[str, str] | None = None,
    on_unreadable: Callable[[UnreadableExtractError], None] | None = None,
) -> DataFrame:
    """Read each extract, normalise its column names, add its period and union the results.

    Args:
        period_col: the column to store the period in. Filtering on it prunes the other extracts.
        renames: new names for raw columns that were renamed or differ only in their number.
        types: data types of the known columns. In text formats, a value that cannot be cast makes
            the extract unreadable; blanks and ``.`` are missing values, and a comma may be the
            decimal separator. Any other column is a measure if all its values are numeric.
        on_unreadable: callback for each unreadable extract, which is then skipped entirely. If
            omitted, the first unreadable extract raises an error.
    """

    def try_read(extract: Extract) -> DataFrame | UnreadableExtractError:
        try:
            df = _read_extract(spark, extract, renames or {}, types or {})
        except UnreadableExtractError as extract_error:
            return extract_error
        except (PySparkException, Py4JJavaError) as error:
            for condition, reason in _FILE_ERROR_REASONS.items():
                if f"[{condition}" in str(error):
                    return UnreadableExtractError(extract, reason)
            raise
        if extract.period is not None:
            return df.withColumn(period_col, lit(extract.period))
        if period_col in (types or ()) and period_col not in df.columns:
            return UnreadableExtractError(
                extract, f"neither its name nor a field gives {period_col}"
            )
        return df

    dfs = []
    for result in run_concurrently(
        spark, [partial(try_read, extract) for extract in extracts]
    ):
        if isinstance(result, DataFrame):
            dfs.append(result)
        elif on_unreadable:
            on_unreadable(result)
        else:
            raise result
    if not dfs:
        raise FileNotFoundError(
            f"No extract could be read of {[extract.path for extract in extracts]}"
        )
    return nan_to_null(union_tables(dfs))


def _read_extract(
    spark: SparkSession,
    extract: Extract,
    renames: Mapping[str, str],
    types: Mapping[str, str],
) -> DataFrame:
    extension = extract.path.lower().removesuffix(".gz").rpartition(".")[2]
    if extension not in _READERS:
        raise UnreadableExtractError(
            extract, f"its name ends in none of {', '.join(_READERS)}"
        )
    raw_df = _READERS[extension](spark, extract)
    # Normalising strips underscores, so map known columns back to their declared names.
    known_names = {
        normalize_name(name, {}): name for name in (*types, _CORRUPT_RECORD_COLUMN)
    }
    names = [
        known_names.get(name := normalize_name(raw_name, renames), name)
        for raw_name in raw_df.columns
    ]
    if duplicates := find_duplicate_names(names):
        raise UnreadableExtractError(
            extract, f"several fields would be named {', '.join(duplicates)}"
        )
    return (
        raw_df.toDF(*names)
        if extension == "parquet"
        else _cast_and_validate(raw_df.toDF(*names), extract, types)
    )


def _read_parquet(spark: SparkSession, extract: Extract) -> DataFrame:
    # Schema merging reads every file's footer, which detects truncated files.
    return spark.read.parquet(extract.path, mergeSchema=True)


def _read_delimited(spark: SparkSession, extract: Extract) -> DataFrame:
    first_line = (
        spark.read.text(extract.path).where("_metadata.file_block_start = 0").first()
    )
    if not (header := first_line and first_line.value.lstrip("\N{BYTE ORDER MARK}")):
        raise UnreadableExtractError(extract, "it has no header")
    separator = max(_SEPARATORS, key=header.count)
    names = [*next(csv.reader([header], delimiter=separator)), _CORRUPT_RECORD_COLUMN]
    schema = StructType([StructField(name, StringType()) for name in names])
    return read_csv(
        spark,
        extract.path,
        schema,
        separator,
        line_end=None,
        broken_as=_CORRUPT_RECORD_COLUMN,
    )


def _read_json_lines(spark: SparkSession, extract: Extract) -> DataFrame:
    raw_df = spark.read.json(
        extract.path,
        primitivesAsString=True,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    if _CORRUPT_RECORD_COLUMN in raw_df.columns:
        raise UnreadableExtractError(extract, "a record is not complete JSON")
    if not raw_df.columns:
        raise UnreadableExtractError(extract, "it has no records")
    is_paginated = dict(raw_df.dtypes).get("value", "").startswith("array<struct")
    records_df = raw_df.select(inline("value")) if is_paginated else raw_df
    return records_df.withColumn(_CORRUPT_RECORD_COLUMN, lit(None))


_READERS = {
    "parquet": _read_parquet,
    "csv": _read_delimited,
    "json": _read_json_lines,
    "jsonl": _read_json_lines,
}


def _cast_and_validate(
    raw_df: DataFrame, extract: Extract, types: Mapping[str, str]
) -> DataFrame:
    """Cast and stage string columns, counting corrupt records and failed casts during the write."""
    spark = raw_df.sparkSession
    names = raw_df.drop(_CORRUPT_RECORD_COLUMN).columns
    casts = {}
    error_conditions = {_CORRUPT_RECORD_COLUMN: f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL"}
    for name in names:
        string_expr = f"string({quote(name)})"
        data_type = types.get(name, "double")
        normalized_expr = (
            f"replace({string_expr}, ',', '.')"
            if data_type == "double"
            else string_expr
        )
        casts[name] = f"try_cast({normalized_expr} AS {data_type})"
        error_conditions[name] = (
            f"{casts[name]} IS NULL AND trim({string_expr}) NOT IN ('', '.')"
        )

    error_counts = Observation()
    staging_folder = create_scratch_folder(spark, "extract")
    count_exprs = [
        F.expr(f"sum(int({condition})) AS {quote(name)}")
        for name, condition in error_conditions.items()
    ]
    declared_casts = {name: expr for name, expr in casts.items() if name in types}
    typed_df = with_sql_columns(
        raw_df.observe(error_counts, *count_exprs), declared_casts
    ).drop(_CORRUPT_RECORD_COLUMN)
    typed_df.write.parquet(staging_folder.path, mode="append")

    type_errors = [
        f"{name} is not {types[name]}"
        for name in declared_casts
        if error_counts.get[name]
    ]
    if error_counts.get[_CORRUPT_RECORD_COLUMN] or type_errors:
        staging_folder.discard()
        corrupt_reason = f"{error_counts.get[_CORRUPT_RECORD_COLUMN]} of its records do not fit the header"
        raise UnreadableExtractError(
            extract,
            (
                corrupt_reason
                if error_counts.get[_CORRUPT_RECORD_COLUMN]
                else "; ".join(type_errors)
            ),
        )
    measure_casts = {
        name: casts[name]
        for name in names
        if name not in types and not error_counts.get[name]
    }
    return with_sql_columns(
        spark.read.schema(typed_df.schema).parquet(staging_folder.path), measure_casts
    )
