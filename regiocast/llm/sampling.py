"""The bounded sample of labelled texts on which a classifier is fitted."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from regiocast.llm.tables import stored
from regiocast.runtime import create_small_dataframe


@dataclass(frozen=True)
class SampleLimits:
    """The most documents, and the most bytes of their texts, that a fit may hold in memory."""

    documents: int = 8_000
    text_bytes: int = 32 << 20


def sample_training_data(
    texts: DataFrame, labels: DataFrame, bound: SampleLimits
) -> pa.Table:
    """Whole rows of ``texts`` with their ``label``, as evenly spread over the labels as can be.

    A text's hash is its random draw, so its copies count once and the sample does not depend on
    partitioning. Documents with a null label are not drawn; with several, the greatest counts.
    """
    labels = (
        labels.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    draws = texts.select("doc_id", xxhash64("text").alias("draw"), octet_length("text"))
    draws = stored(
        draws.toDF("doc_id", "draw", "size").join(labels, "doc_id"), "sample-draws"
    )
    # Stored, the class sizes are known to be few, so the draws are never shuffled by their label.
    class_sizes = stored(draws.groupBy("label").count(), "sample-classes")
    place_in_class = (col("draw") / 2.0**64 + 0.5) * col("count")
    drawn = (
        draws.join(class_sizes, "label")
        .withColumn("place", place_in_class)
        .where(col("place") < bound.documents)
        .groupBy("place", "label", "size")
        .agg(F.min("doc_id"))
        .orderBy("place", "label")
        .limit(bound.documents)
    )
    chosen, room = {}, bound.text_bytes
    for _, label, size, doc_id in drawn.collect():
        if size <= room:
            chosen[doc_id], room = label, room - size

    places = create_small_dataframe(
        texts.sparkSession, enumerate(chosen), "place long, doc_id long"
    )
    sample = texts.join(broadcast(places), "doc_id").toArrow().sort_by("place")
    return sample.drop_columns("place").append_column(
        "label", pa.array(chosen.values())
    )
