"""Mix data sources to target weights by upsampling and downsampling their documents.

Document sizes are summed per source and a budget is allocated by weight. Each source's sampling
rate is its target size divided by its actual size. Sources stay in a DataFrame throughout, so this
scales to high cardinalities such as one source per crawled host. Uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from regiocast.functions.sql import quote_all
from regiocast.llm.tables import select_document_texts, stored, deduplicate_documents
from regiocast.operators.joins import join_lookup
from regiocast.operators.ordering import add_global_row_number

# Broadcast the rates table up to this size to avoid shuffling document text. Larger tables use a
# shuffle join, where adaptive query execution splits skewed sources across tasks.
MAX_BROADCAST_BYTES = 32 << 20

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RATE_BYTES = 64
_RANDOM_BITS = 53


@dataclass(frozen=True)
class MixtureBudget:
    """The mixture's size as a ``share`` of the total input size, and the maximum sampling rate."""

    share: float = 1.0
    max_rate: float = 3.0

    def __post_init__(self) -> None:
        if not (0 <= self.share < math.inf and 0 < self.max_rate < math.inf):
            raise ValueError(
                "A budget needs a finite share from 0 and a finite max_rate above 0"
            )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    Attributes:
        sizes: one row per ``doc_id``, with its ``source`` and ``size``.
        rates: one row per ``source``, with its ``source_size``, ``target`` and sampling ``rate``
            (``target / source_size``). A source of size 0 has rate 0.
        seed: determines which documents get an extra copy when the rate is fractional.
    """

    sizes: DataFrame
    rates: DataFrame
    seed: int = 0

    def draw(self, documents: DataFrame) -> DataFrame:
        """Emit each document floor(rate) times, plus once more with probability ``rate % 1``.

        Sampling uses a hash of the seed and document ID, so it is deterministic across reruns and
        task retries, and increasing a rate only adds copies. Input columns are preserved and a
        zero-based ``copy`` index is added, replacing any existing column of that name. Documents
        whose source is not in the plan are dropped.
        """
        deduplicated = deduplicate_documents(documents.drop("copy"))
        keyed = deduplicated.select(
            struct(*quote_all(deduplicated.columns)).alias("row"), _source_column()
        )
        with_rates = join_lookup(
            keyed, self.rates.select("source", "rate"), ["source"], null_safe=True
        )
        doc_hash = xxhash64(lit(self.seed).cast("long"), col("row.doc_id").cast("long"))
        uniform = shiftrightunsigned(doc_hash, 64 - _RANDOM_BITS) / float(
            1 << _RANDOM_BITS
        )
        n_copies = (floor("rate") + (uniform < col("rate") % 1).cast("int")).cast("int")
        copy_indices = when(n_copies > 0, sequence(lit(0), n_copies - 1))
        sampled = with_rates.select("row.*", explode(copy_indices).alias("copy"))
        return sampled.select(*quote_all(documents.drop("copy").columns), "copy")

    def report(self) -> DataFrame:
        """Return each document's size, source statistics and total sampled size (``taken``)."""
        sampled_sizes = (
            self.draw(self.sizes).groupBy("doc_id").agg(F.sum("size").alias("taken"))
        )
        with_rates = join_lookup(self.sizes, self.rates, ["source"], null_safe=True)
        return with_rates.join(sampled_sizes, "doc_id", "left").fillna(0, "taken")


def measure_documents(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each ``doc_id`` with its ``source`` and ``size`` (word count by default).

    Pass a token count column as ``size`` to mix by tokens. A null text or size counts as 0, long
    text is not truncated, and null sources are grouped as one source. Rows with a null ID are
    dropped, duplicate IDs are deduplicated by keeping the maximum text, and other columns are
    ignored.
    """
    if size is None:
        texts = select_document_texts(documents, _source_column())
        size = regexp_count("text", lit(_WORD_PATTERN))
    else:
        texts = select_document_texts(documents, _source_column(), size.alias("size"))
        size = col("size")
    clamped_size = greatest(size.cast("long"), lit(0))
    return stored(
        texts.select("doc_id", "source", clamped_size.alias("size")), "mix-sizes"
    )


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    budget: MixtureBudget = MixtureBudget(),
    seed: int = 0,
) -> Mixture:
    """Allocate ``budget`` across the sources in ``sizes`` using ``weights`` (source, weight).

    Each target is capped at ``max_rate`` times the source's size. The excess is redistributed to
    the other sources by weight until the budget is fully allocated or every source is capped.
    Sources without a positive, finite weight get a target of 0, and multiple weights for one source
    are summed. Documents with identical text are counted separately. Empty input produces an empty
    mixture.
    """
    weight = col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < math.inf))
    sources = join_lookup(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        valid_weights.groupBy(_source_column()).agg(F.sum(weight).alias("weight")),
        ["source"],
        null_safe=True,
    )
    sources = stored(sources.fillna(0.0, "weight"), "mix-sources")
    row_bytes = coalesce(octet_length("source"), lit(0)) + _RATE_BYTES
    total_size, n_bytes = (
        n or 0 for n in sources.agg(F.sum("source_size"), F.sum(row_bytes)).first()
    )

    limit = budget.max_rate * col("source_size")
    target = least(
        limit,
        _solve_size_per_weight(sources, limit, budget.share * total_size)
        * col("weight"),
    )
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(budget.max_rate))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    return Mixture(
        sizes, broadcast(rates) if n_bytes <= MAX_BROADCAST_BYTES else rates, seed
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: MixtureBudget = MixtureBudget(),
    seed: int = 0,
) -> DataFrame:
    """Plan a mixture of ``documents`` by word count and return the sampled rows."""
    return plan_mixture(measure_documents(documents), weights, budget, seed).draw(
        documents
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = stored(documents.select(_source_column()).distinct(), "mix-names")
    numbered = add_global_row_number(sources, [asc_nulls_last("source")])
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit([*map(float, cycle)])[weight_index].alias("weight")
    )


def _solve_size_per_weight(sources: DataFrame, limit: Column, budget: float) -> float:
    """Solve for the size per unit weight at which targets, capped at ``limit``, sum to ``budget``.

    Each iteration redistributes the budget left over by the capped sources (water-filling). This is
    Newton's method on a concave function, so it converges in a few iterations regardless of how
    many sources reach their cap.
    """
    estimate = 0.0
    while True:
        is_uncapped = estimate * col("weight") < limit
        capped_size, uncapped_weight = (
            sources.where("weight > 0")
            .agg(
                F.sum(when(~is_uncapped, limit)),
                F.sum(when(is_uncapped, col("weight"))),
            )
            .first()
        )
        next_estimate = (
            (budget - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else estimate
        )
        if next_estimate <= estimate * (1 + 1e-14):
            return estimate
        estimate = next_estimate


def _source_column() -> Column:
    return col("source").cast("string").alias("source")
