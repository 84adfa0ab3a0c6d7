"""Parse raw statistics API responses: JSON objects with the records in a ``value`` array.

Field names include numbers that change from year to year, so records are parsed as maps and
columns are extracted by normalised name. All parsing runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    octet_length,
    posexplode_outer,
    sort_array,
    transform,
    transform_keys,
    transform_values,
    when,
)

from regiocast.functions.numbers import DECIMAL, parse_as
from regiocast.functions.text import normalize_name_column, strip

RECORD_KEYS = ("page_id", "record_no", "jaar")
SKIPPED_STATUSES = ("missing", "malformed", "collision")
# Placeholders that the API returns for unknown or suppressed values.
NULL_MARKERS = (".", "")
OTHER_FIELDS = "other_fields"

_PAGE_SCHEMA_WITH_SENTINEL = (
    "array<struct<value: array<map<string, string>>, _seal: int>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class BadPageError(ValueError):
    """Raised when a page cannot be parsed and skipping is not allowed."""


@dataclass(frozen=True)
class PageLayout:
    """The expected fields of a yearly table.

    Attributes:
        texts: normalised names of the text fields.
        measures: normalised names of the numeric fields.
        renames: name overrides for raw fields that were renamed or differ only in their number.
    """

    texts: Sequence[str] = ()
    measures: Sequence[str] = ()
    renames: Mapping[str, str] = field(default_factory=dict)


def parse_pages(pages_df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Parse ``body``, replacing it with ``status``, ``n_records``, ``clashing_name``, ``records``.

    The status is ``missing`` (null body), ``malformed``, ``collision`` (two fields of a record
    normalise to the same name), ``empty`` or ``ok``. For the first three, ``records`` is null.
    """
    # from_json ignores trailing content after the first value. To detect it, wrap the body in an
    # array ending in a sentinel, which is the second element only if the body is exactly one value.
    sentinel = octet_length("body")
    wrapped_body = concat(lit("["), "body", lit(',{"_seal":'), sentinel, lit("}]"))
    parsed_df = pages_df.withColumn(
        "_parsed",
        from_json(wrapped_body, _PAGE_SCHEMA_WITH_SENTINEL, _STRICT_JSON_OPTIONS),
    )
    records = get("_parsed", 0)["value"]
    is_single_value = get("_parsed", 1)["_seal"] == sentinel
    is_well_formed = is_single_value & forall(
        records, lambda record: record.isNotNull()
    )
    checked_df = parsed_df.withColumn(
        "records", when(is_well_formed, records)
    ).withColumns(
        {
            "n_records": array_size("records"),
            "clashing_name": _find_first_name_collision(col("records"), renames),
        }
    )
    status = (
        when(isnull("body"), "missing")
        .when(isnull("n_records"), "malformed")
        .when(isnotnull("clashing_name"), "collision")
        .when(col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    valid_records = when(isnull("clashing_name"), col("records"))
    return checked_df.withColumns({"status": status, "records": valid_records}).drop(
        "body", "_parsed"
    )


def skipped_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid pages and the reason each was skipped."""
    skipped_df = parsed_df.where(col("status").isin(*SKIPPED_STATUSES))
    return skipped_df.select("page_id", "jaar", "status", "clashing_name")


def validate_pages(parsed_df: DataFrame) -> None:
    """Raise :class:`BadPageError` for the first invalid page, if there is one."""
    bad_page = skipped_pages(parsed_df).orderBy("page_id").first()
    if bad_page is not None:
        detail = (
            f" on {bad_page.clashing_name}"
            if bad_page.clashing_name is not None
            else ""
        )
        raise BadPageError(
            f"Page {bad_page.page_id} of {bad_page.jaar} is unreadable: {bad_page.status}{detail}"
        )


def profile_fields(parsed_df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Count total, null and text values per year and ``raw_name``, and add its ``column_name``.

    Records with no fields are counted under a null name.
    """
    fields_df = _records(parsed_df).select(
        "jaar", explode_outer("record").alias("raw_name", "value")
    )
    is_text = parse_measure(col("value")).isNull() & ~strip("value").isin(*NULL_MARKERS)
    profile_df = fields_df.groupBy("jaar", "raw_name").agg(
        count("*").alias("n_records"),
        count_if(isnull("value")).alias("n_null"),
        count_if(is_text).alias("n_text"),
    )
    return profile_df.withColumn(
        "column_name", normalize_name_column(col("raw_name"), renames)
    )


def page_records(
    parsed_df: DataFrame, layout: PageLayout, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per valid record, with page ID, ``record_no``, year and layout fields.

    Fields not in the layout are kept as stripped text in the ``other_fields`` map, so schema drift
    loses no data, however many fields are added or however late they appear. ``carry`` lists
    additional page columns to pass through.
    """
    normalized_record = transform_keys(
        "record", lambda raw_name, _: normalize_name_column(raw_name, layout.renames)
    )
    record = col("record")
    field_exprs = {name: strip(record[name]) for name in layout.texts}
    field_exprs |= {name: parse_measure(record[name]) for name in layout.measures}
    other_fields = map_filter(record, lambda name, _: ~name.isin(list(field_exprs)))
    columns = [expr.alias(name) for name, expr in field_exprs.items()]
    columns.append(
        transform_values(other_fields, lambda _, text: strip(text)).alias(OTHER_FIELDS)
    )
    records_df = _records(parsed_df, carry).withColumn("record", normalized_record)
    return records_df.select(*RECORD_KEYS, *carry, *columns)


def parse_measure(text: Column) -> Column:
    """Parse an optionally padded numeric string as a double, or return null if it is invalid."""
    return parse_as(strip(text), DECIMAL, "double")


def _find_first_name_collision(records: Column, renames: Mapping[str, str]) -> Column:
    """Return the alphabetically first normalised name that is duplicated within a record.

    Identical field lists are checked only once.
    """

    def normalize_and_sort(raw_names: Column) -> Column:
        return sort_array(
            transform(
                raw_names, lambda raw_name: normalize_name_column(raw_name, renames)
            )
        )

    def find_duplicates(sorted_names: Column) -> Column:
        return F.filter(sorted_names, lambda name, i: name == get(sorted_names, i + 1))

    field_lists = array_distinct(transform(records, lambda record: map_keys(record)))
    return array_min(
        flatten(transform(transform(field_lists, normalize_and_sort), find_duplicates))
    )


def _records(parsed_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    # An outer explode stops Spark from inferring a filter that would parse each page again.
    explode_expr = posexplode_outer("records").alias("at", "record")
    exploded_df = parsed_df.select("page_id", "jaar", *carry, explode_expr)
    return exploded_df.where(isnotnull("at")).withColumn("record_no", col("at") + 1)
