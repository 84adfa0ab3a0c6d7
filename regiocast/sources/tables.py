"""The source tables and their schemas.

A table is ``<name>.parquet`` in the data folder, or else raw extracts under the published column
names: one such as ``<name>.csv``, or a folder ``<name>`` of them in any mix of formats. One that is
named like ``2019.json`` holds that year. In the folder, ``renames.json`` can map raw names that
normalising alone would get wrong.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from regiocast import vocabulary
from regiocast.functions.regions import is_level
from regiocast.functions.sql import quote, quote_all
from regiocast.functions.text import strip
from regiocast.operators.columns import columns_of_type, require_columns
from regiocast.sources.extracts import Extract, UnreadableExtractError, read_extracts
from regiocast.sources.files import Location

SCHEMAS: dict[str, dict[str, str]] = {
    "care_use": {
        "id": "bigint",
        "jaar": "int",
        "codering": "string",
        "gemeentenaam": "string",
        "perioden": "string",
        "typemaatwerkarrangement": "string",
        "clienten": "double",
        "clientenper1000inwoners": "double",
        "gepubliceerd_op": "timestamp_ntz",
    },
    "key_figures": {
        "id": "bigint",
        "jaar": "int",
        "codering": "string",
        "gemeentenaam": "string",
        **dict.fromkeys(vocabulary.REGION_TEXT_COLUMNS, "string"),
        **dict.fromkeys(vocabulary.MEASURES, "double"),
    },
    "households": {
        "postcode": "string",
        "perioden": "string",
        "geslacht": "string",
        "positieinhethuishouden": "string",
        "bevolking": "double",
    },
    "population": {
        "popid": "bigint",
        "popregios": "string",
        "popperioden": "string",
        **dict.fromkeys(vocabulary.POPULATION_MEASURES, "double"),
        **dict.fromkeys(vocabulary.POPULATION_TEXT_COLUMNS, "string"),
    },
    "levies": {
        "regios": "string",
        "perioden": "string",
        "gemeentelijkeheffingenvanaf": "string",
        "gemeentelijkeheffingeneuroinwoner": "double",
        "gemeentelijkeheffingenin1000euro": "double",
    },
    "municipalities": {
        "code1gemeente": "string",
        "naam2gemeente": "string",
        "naam9corop": "string",
        "naam33provincies": "string",
    },
    "household_forecast": {
        "regioindeling": "string",
        "perioden": "string",
        "prognoseinterval": "string",
        "samenstellingvanhethuishouden": "string",
        "particulierehuishoudens": "double",
    },
    "population_forecast": {
        "regioindeling": "string",
        "perioden": "string",
        "bevolkingaanheteindvandeperiode": "double",
    },
    "boundaries": {"wk_code": "string", "jaar": "int", "geometrie": "binary"},
    "source_pages": {
        "page_id": "bigint",
        "jaar": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "csv_exports": {"file_id": "bigint", "file_name": "string", "content": "string"},
    "run_logs": {
        "log_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "content": "string",
    },
}

SKIPPED_SCHEMA = "source string, jaar int, path string, reason string"

_RENAMES_FILE = "renames.json"

logger = logging.getLogger(__name__)


class SkippedExtract(NamedTuple):
    """A skipped extract of a source table, with its year if known."""

    source: str
    year: int | None
    path: str
    reason: str


class DataFolder:
    """The source tables in a folder, each opened and checked once however often it is read.

    An unreadable extract is an error that names it. With ``skip_unreadable`` it is left out whole
    instead, with a warning, and listed in ``skipped``.
    """

    def __init__(self, path: str, skip_unreadable: bool = False) -> None:
        self.path = path
        self.skip_unreadable = skip_unreadable
        self.skipped: list[SkippedExtract] = []
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: threading.Lock() for name in SCHEMAS}

    @classmethod
    def of(cls, data_dir: Sources) -> DataFolder:
        return data_dir if isinstance(data_dir, cls) else cls(data_dir)

    @property
    def settings(self) -> dict[str, object]:
        """The run log settings for a result derived from the tables opened so far."""
        skipped = [extract._asdict() for extract in self.skipped]
        return {
            "data_dir": self.path,
            "skip_unreadable": self.skip_unreadable,
            "skipped": skipped,
        }

    def open(self, spark: SparkSession, name: str) -> DataFrame:
        """Return a source table with all of its stored columns."""
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._read(spark, name)
            return self._opened[name]

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        root = Location(spark, self.path)
        parquet_location = Location(spark, table_path(self.path, name))
        if parquet_location.exists():
            return spark.read.parquet(parquet_location.path)
        entries = [
            child for child in root.children() if child.name.startswith(f"{name}.")
        ]
        entries += [
            child for child in (root / name).children() if child.name != _RENAMES_FILE
        ]
        if not entries:
            return spark.read.parquet(parquet_location.path)
        path_stems = [(entry.path, entry.name.partition(".")[0]) for entry in entries]
        extracts = [
            Extract(path, int(stem) if stem.isdigit() else None)
            for path, stem in path_stems
        ]
        renames_file = root / name / _RENAMES_FILE
        renames = json.loads(renames_file.read_text()) if renames_file.exists() else {}
        on_unreadable = partial(self._skip, name) if self.skip_unreadable else None
        return read_extracts(
            spark, extracts, vocabulary.YEAR, renames, SCHEMAS[name], on_unreadable
        )

    def _skip(self, name: str, error: UnreadableExtractError) -> None:
        logger.warning("%s; going on without it", error)
        path, year = error.extract
        self.skipped.append(SkippedExtract(name, year, path, error.reason))


# The location of the source tables: a directory path or a configured DataFolder.
Sources = str | DataFolder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_schema(name: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def read_table(
    spark: SparkSession,
    data_dir: Sources,
    name: str,
    columns: Sequence[str] | None = None,
    *,
    keep_nan: bool = False,
    unlisted: bool = False,
) -> DataFrame:
    """Read a source table or selected ``columns``, cast to the declared types, with NaN as null.

    The stored columns are validated first, because Parquet reads a missing column as all null.
    Use ``keep_nan`` for exact copies, and for steps that treat NaN as missing themselves.
    ``unlisted`` also includes every numeric column not declared in the schema, as a measure.
    """
    column_types = SCHEMAS[name]
    source_df = DataFolder.of(data_dir).open(spark, name)
    if unlisted:
        column_types = column_types | dict.fromkeys(
            find_undeclared_measures(source_df, name), "double"
        )
    require_columns(source_df, columns or column_types, f"Source table {name}")
    projection = []
    for column in columns or column_types:
        expr = f"CAST({quote(column)} AS {column_types[column]})"
        if column_types[column] == "double" and not keep_nan:
            expr = f"nanvl({expr}, NULL)"
        projection.append(f"{expr} AS {quote(column)}")
    return source_df.selectExpr(*projection)


def find_undeclared_measures(df: DataFrame, name: str) -> list[str]:
    """Return the numeric columns of ``df`` that are not in the schema of source table ``name``."""
    numeric_columns = columns_of_type(df, NumericType)
    return [
        column
        for column in numeric_columns
        if column not in (*SCHEMAS[name], vocabulary.YEAR)
    ]


def read_panel(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    *,
    keep_nan: bool = False,
) -> DataFrame:
    """Read the published region code, year and ``columns`` from the key figures of all regions."""
    selected_columns = [*vocabulary.PUBLISHED_PANEL.keys, *columns]
    return read_table(
        spark, data_dir, "key_figures", selected_columns, keep_nan=keep_nan
    )


def read_level(spark: SparkSession, data_dir: Sources, level: str) -> DataFrame:
    """Read one region level's key figures, stripping the code and name and excluding targets."""
    region_code = strip(vocabulary.PUBLISHED_CODE)
    regions_df = read_table(spark, data_dir, "key_figures", unlisted=True).where(
        is_level(region_code, level)
    )
    return regions_df.select(
        region_code.alias(vocabulary.REGION_CODE),
        vocabulary.YEAR,
        strip(vocabulary.MUNICIPALITY_NAME).alias(vocabulary.MUNICIPALITY_NAME),
        *vocabulary.POSTCODE_TEXT_COLUMNS,
        *vocabulary.KEY_FIGURES,
        *quote_all(find_undeclared_measures(regions_df, "key_figures")),
    )
