"""Inferring column types from their values, and casting columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from regiocast.functions.numbers import PLAIN_DECIMAL, parse_as
from regiocast.functions.sql import quote
from regiocast.functions.text import strip
from regiocast.operators.columns import (
    columns_of_type,
    nan_to_null_exprs,
    require_columns,
    with_sql_columns,
)
from regiocast.operators.reshape import melt, aggregate_per_column

# The signed integer types below bigint, with their widths in bits.
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


def audit_numeric_text(df: DataFrame) -> DataFrame:
    """Count null, numeric and invalid values per string column, and flag convertible columns."""
    string_columns = columns_of_type(df, StringType)
    audit_exprs = []
    for name in string_columns:
        text = col(quote(name))
        number = parse_as(text, PLAIN_DECIMAL, "double")
        invalid_text = when(number.isNull(), text)
        audit_expr = struct(
            count_if(text.isNull()).alias("n_null"),
            count(number).alias("n_numeric"),
            count(invalid_text).alias("n_bad"),
            F.min(invalid_text).alias("first_bad"),
            F.sum(number).alias("numeric_sum"),
            (count(invalid_text) == 0).alias("convertible"),
        )
        audit_exprs.append(audit_expr.alias(name))
    # Aggregate before melting: a string min grouped by column would make Spark sort every value.
    stripped_df = df.select(
        *[strip(quote(name)).alias(name) for name in string_columns]
    )
    return melt(stripped_df.agg(*audit_exprs), string_columns).select(
        "column_name", "value.*"
    )


def cast_text_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to double. Non-numeric text fails the job, naming column and value."""
    require_columns(df, columns)
    cast_exprs = {}
    for name in columns:
        text = strip(quote(name))
        error_message = format_string("Column %s is not numeric: '%s'", lit(name), text)
        number = coalesce(
            parse_as(text, PLAIN_DECIMAL, "double"), raise_error(error_message)
        )
        cast_exprs[name] = when(text.isNotNull(), number)
    return df.withColumns(cast_exprs)


def audit_downcasts(df: DataFrame) -> DataFrame:
    """Report each numeric column's ``narrow_type``, range, and count of values a cast changes."""
    integer_columns = columns_of_type(df, IntegralType)
    value = col("value").cast("double")
    aggregates = [
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        count_if(value - value.cast("float") != 0).alias("n_changed"),
    ]
    numeric_columns = columns_of_type(df, IntegralType, FloatType, DoubleType)
    is_integer = col("column_name").isin(integer_columns)
    narrow_type = when(~is_integer, "float")
    for type_name, bits in _INTEGER_BITS.items():
        bound = 2 ** (bits - 1)
        in_range = (col("min_value") >= -bound) & (col("max_value") < bound)
        narrow_type = narrow_type.when(isnull("min_value") | in_range, type_name)
    return aggregate_per_column(df, numeric_columns, aggregates).select(
        "column_name",
        narrow_type.otherwise("bigint").alias("narrow_type"),
        "min_value",
        "max_value",
        when(is_integer, 0).otherwise(col("n_changed")).alias("n_changed"),
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; NaN becomes null."""
    exprs = nan_to_null_exprs(df, list(types))
    return with_sql_columns(
        df,
        {
            name: f"CAST({exprs[name]} AS {data_type})"
            for name, data_type in types.items()
        },
    )
