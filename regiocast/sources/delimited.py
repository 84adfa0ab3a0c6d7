"""Parse delimited files landed as one string value each, and read and write CSV folders.

A cell may be double-quoted. Inside quotes, separators and line breaks are literal and a doubled
quote is an escaped quote; a backslash is never an escape character. Spark's ``from_csv`` pads short
records and accepts unclosed quotes, so landed files are parsed with regexes, which can reject both.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from regiocast.functions.text import matches
from regiocast.operators.columns import nan_to_null

_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_CELL = '"(?:[^"]++|"")*+"'
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def split_cells(record: Column, separator: str) -> Column:
    """Split a record into cells, keeping their quotes; return null if a quote is unclosed."""
    terminated_record = concat(record, lit(separator))
    cell_regex = lit(f"({_cell_pattern(separator)}){re.escape(separator)}")
    return when(
        matches(record, _record_pattern(separator)),
        regexp_extract_all(terminated_record, cell_regex, 1),
    )


def cell_text(cell: Column) -> Column:
    """Return the unquoted value of a cell, or null if it is empty."""
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def parse_body_lines(
    files_df: DataFrame, content_col: str, separator: str
) -> DataFrame:
    """Explode non-empty lines after the header into ``line_no`` (1-based), ``line`` and ``cells``."""
    lines_df = files_df.select(
        "*", posexplode(split(content_col, r"\r?\n")).alias("line_no", "line")
    )
    return (
        lines_df.where((col("line_no") > 0) & (col("line") != ""))
        .withColumns(
            {
                "line_no": col("line_no") + 1,
                "cells": split_cells(col("line"), separator),
            }
        )
        .drop(content_col)
    )


def parse_first_records(
    files_df: DataFrame, content_col: str, separator: str
) -> DataFrame:
    """Replace each file's content with the ``header`` names and the ``cells`` of its first record.

    ``problem`` holds the reason a file has no valid record, and is null otherwise.
    """
    record_regex = _record_pattern(separator)
    first_record_regex = rf"\A{_BYTE_ORDER_MARK}?+({record_regex})(?:\r?\n)++(?!\z)({record_regex})(?:\r?\n|\z)"
    extracted_df = files_df.withColumns(
        {
            "header": regexp_extract(content_col, first_record_regex, 1),
            "cells": regexp_extract(content_col, first_record_regex, 2),
        }
    )
    parsed_df = extracted_df.withColumns(
        {
            "_found": col("header") != "",
            "header": transform(split_cells(col("header"), separator), cell_text),
            "cells": split_cells(col("cells"), separator),
        }
    )
    parse_error = (
        when(isnull("_found"), "no content")
        .when(~col("_found"), "no complete record")
        .when(size("header") != size("cells"), "record does not fit the header")
    )
    return parsed_df.withColumn("problem", parse_error).drop(content_col, "_found")


def get_cell_by_name(name: str) -> Column:
    """Look up a value by header name in :func:`parse_first_records` output; null if absent."""
    position = array_position("header", name).cast("int")
    return cell_text(get("cells", position - 1))


def write_csv(df: DataFrame, path: str, separator: str = ",", **options: str) -> None:
    """Write a new folder of CSV files, each with a header, that round-trips via :func:`read_csv`.

    Null and NaN are written as unquoted empty cells, and empty strings as a pair of quotes.
    ``options``, such as ``compression``, are passed to Spark's writer.
    """
    writer = nan_to_null(df).write.options(**options)
    writer.csv(path, sep=separator, lineSep="\n", **_LOSSLESS_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    separator: str = ",",
    line_end: str | None = "\n",
    broken_as: str | None = None,
) -> DataFrame:
    """Read CSV files with a header, failing on a header or row that does not match ``schema``.

    If ``line_end`` is None, it is detected per file and line breaks inside cells become LF. If
    ``broken_as`` names a string column of the schema, corrupt records are stored there instead of
    failing the read.
    """
    # Spark reads an unquoted empty cell as nullValue. That sentinel must not occur in the data, and
    # must not be empty, or quoted empty cells would become null as well.
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        lineSep=line_end,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="PERMISSIVE" if broken_as else "FAILFAST",
        columnNameOfCorruptRecord=broken_as,
        **_LOSSLESS_CSV_OPTIONS,
    )


def _cell_pattern(separator: str) -> str:
    return rf'(?>{_QUOTED_CELL}|(?!")(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+)'


def _record_pattern(separator: str) -> str:
    cell = _cell_pattern(separator)
    return f"{cell}(?:{re.escape(separator)}{cell})*+"
