"""Incrementally loaded Parquet tables that stay readable when a write fails partway.

Every write goes to a new subfolder and becomes visible only once it is committed under its version
number. Nothing is overwritten or deleted; if two writers commit the same version, the later fails.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error, struct
from pyspark.sql.types import StructType

from regiocast.functions.sql import quote_all
from regiocast.operators.filters import get_latest_per_key
from regiocast.sources.files import Location

EARLIER = "earlier"

# Partition by a copy of the period column, so the data files keep all columns in their order.
_PARTITION_COLUMN = "stored_period"
# A layer is compacted once the newer layers together exceed this multiple of its size.
_LAYER_GROWTH_FACTOR = 3

# A subfolder holding rows of one period, and its size in bytes.
_Layer = tuple[str, int]


@dataclass(frozen=True)
class _StoredTable:
    folder: Location
    schema: StructType | str

    def _commit(self, version: int) -> Location:
        return self.folder / f"commits/{version:010d}"

    def _scan(self, subfolders: Iterable[str]) -> DataFrame:
        paths = [(self.folder / name).path for name in subfolders]
        return self.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class BatchTable(_StoredTable):
    """An append-only table of numbered batches. Retrying a batch is idempotent."""

    def read(self) -> DataFrame:
        """Read all committed batches, which are stored under a single folder."""
        return self._scan(["commits"] if (self.folder / "commits").exists() else [])

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless it is already committed."""
        if not self._commit(batch_id).exists():
            staging_folder = self.folder.unique_child("rows-")
            df.write.parquet(staging_folder.path)
            staging_folder.publish_as(self._commit(batch_id))


@dataclass(frozen=True)
class _LayeredTable(_StoredTable, ABC):
    """A merge-on-read table partitioned by ``period``, such as a year, with a few layers each.

    Each batch is written as a new layer, so write cost scales with the batch rather than the
    table. Once newer layers outgrow an older one they are compacted with it, which keeps the
    number of layers logarithmic.
    """

    period: str

    def read(self) -> DataFrame:
        """Return a snapshot of the table, one row per key. Later writes do not affect it."""
        partitions = self._layers().values()
        compacted_df = self._scan(
            layers[0][0] for layers in partitions if len(layers) == 1
        )
        paths_to_merge = [
            path for layers in partitions if len(layers) > 1 for path, _ in layers
        ]
        return (
            compacted_df.unionByName(self._combine(self._scan(paths_to_merge)))
            if paths_to_merge
            else compacted_df
        )

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Reduce to one row per key. Must be associative, as it is applied incrementally."""

    def _n_commits(self) -> int:
        """Count commits by binary search instead of listing; versions are consecutive from 0."""
        upper_bound = 1
        while self._commit(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not self._commit(version).exists(),
        )

    def _layers(self) -> dict[str, list[_Layer]]:
        n_commits = self._n_commits()
        return json.loads(self._commit(n_commits - 1).read_text()) if n_commits else {}

    def _merge(self, df: DataFrame, version: int) -> list[int]:
        manifest = self._layers()
        new_layers = self._write(df)
        paths_to_compact = []
        for period, layer in new_layers.items():
            layers = [*manifest.get(period, []), layer]
            compaction_start = _find_compaction_start([size for _, size in layers])
            manifest[period] = layers[:compaction_start]
            paths_to_compact += [path for path, _ in layers[compaction_start:]]
        if paths_to_compact:
            for period, compacted_layer in self._write(
                self._scan(paths_to_compact)
            ).items():
                manifest[period].append(compacted_layer)
        self._commit(version).write_text(json.dumps(manifest))
        return sorted(map(int, new_layers))

    def _write(self, df: DataFrame) -> dict[str, _Layer]:
        """Write one row per key to a new folder, and return the new layer for each period."""
        folder = self.folder.unique_child("rows-")
        period = coalesce(
            self.period, raise_error(f"A row to store has no {self.period}")
        )
        combined_df = self._combine(df).withColumn(_PARTITION_COLUMN, period)
        combined_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder.path)
        return {
            partition.name.partition("=")[2]: (
                f"{folder.name}/{partition.name}",
                partition.size(),
            )
            for partition in folder.children()
        }


@dataclass(frozen=True)
class KeyedTable(_LayeredTable):
    """A table of the latest row per key by ``newest_by``. ``keys`` must include the period."""

    keys: Sequence[str]
    newest_by: Sequence[str]

    def upsert(self, updates_df: DataFrame) -> list[int]:
        """Upsert rows and return their periods. Idempotent and independent of arrival order."""
        return self._merge(updates_df, self._n_commits())

    def revise(self, updates_df: DataFrame) -> DataFrame:
        """Upsert and return the new table with each key's previous row in ``earlier``, null if new.

        No join is needed: one aggregation over the old and new layers yields both rows, and an
        unchanged partition with a single layer is not shuffled at all.
        """
        previous_manifest = self._layers()
        self.upsert(updates_df)
        unchanged_paths, old_paths, new_paths = [], [], []
        for period, layers in self._layers().items():
            existing_paths = [path for path, _ in previous_manifest.get(period, [])]
            added_paths = [path for path, _ in layers if path not in existing_paths]
            (
                old_paths if added_paths or len(existing_paths) > 1 else unchanged_paths
            ).extend(existing_paths)
            new_paths += added_paths
        existing_df = self._scan(old_paths).withColumn(EARLIER, lit(True))
        unioned_df = existing_df.unionByName(
            self._scan(new_paths), allowMissingColumns=True
        )
        revised_df = get_latest_per_key(
            unioned_df, self.keys, self.newest_by, among=EARLIER
        )
        current_row = struct(*quote_all(revised_df.schema[EARLIER].dataType.names))
        return revised_df.unionByName(
            self._scan(unchanged_paths).withColumn(EARLIER, current_row)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.newest_by)


@dataclass(frozen=True)
class TotalsTable(_LayeredTable):
    """A table of running totals; ``add_up`` aggregates subtotals to one row per key."""

    add_up: Callable[[DataFrame], DataFrame]

    def append(self, subtotals_df: DataFrame, batch_id: int) -> None:
        """Add the next batch to the totals, unless it is already committed."""
        next_batch_id = self._n_commits()
        if batch_id > next_batch_id:
            raise ValueError(f"Batch {batch_id} came before batch {next_batch_id}")
        if batch_id == next_batch_id:
            self._merge(subtotals_df, batch_id)

    def _combine(self, df: DataFrame) -> DataFrame:
        return self.add_up(df)


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first layer due for compaction, or ``len(sizes)`` if none is."""
    eligible_indices = (
        i
        for i, size in enumerate(sizes)
        if sum(sizes[i + 1 :]) > _LAYER_GROWTH_FACTOR * size
    )
    return next(eligible_indices, len(sizes))
