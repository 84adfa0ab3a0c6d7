"""Splitting labelled rows into a test set and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from regiocast.functions.draws import key_random_int


@dataclass(frozen=True)
class TrainTestSplit:
    """Assigns about ``test_parts`` of every ``parts`` rows to the test set, the rest to folds."""

    parts: int = 10
    test_parts: int = 3
    folds: int = 10
    side_seed: int = 42
    fold_seed: int = 43

    @classmethod
    def of(cls, test_share: float, seed: int, folds: int) -> TrainTestSplit:
        """Create a split that holds out ``test_share`` using ``seed``; folds use ``seed + 1``."""
        if not 0 <= test_share < 1 or folds < 2:
            raise ValueError(
                "A split needs a test share from 0 to under 1, and two folds at least"
            )
        fraction = Decimal(str(round(test_share, 6)))
        n_buckets = 10 ** max(-fraction.as_tuple().exponent, 1)
        return cls(n_buckets, int(fraction * n_buckets), folds, seed, seed + 1)

    def assign(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``is_test`` and, for training rows, ``fold``.

        Both are deterministic in the row's ``keys``. Pass only the entity key to keep all of an
        entity's periods together.
        """
        is_test = key_random_int(self.side_seed, keys) % self.parts < self.test_parts
        fold = (key_random_int(self.fold_seed, keys) % self.folds).cast("int")
        flagged_df = df.withColumn("is_test", is_test)
        return flagged_df.withColumn("fold", when(~col("is_test"), fold))
