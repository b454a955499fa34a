"""Shared classifier utilities: bounded sampling of labelled texts, an optimiser, and scoring."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.llm import arrays, frames
from storeloss.session import ship_package, task_slots


@dataclass(frozen=True)
class SampleLimits:
    """Maximum ``rows`` and ``text_bytes`` of a training sample, split evenly between the labels."""

    rows: int
    text_bytes: int


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> DataFrame:
    """Materialize a seeded stratified sample of full texts with ``draw``, ``label`` and ``weight``.

    ``docs`` has ``id`` and ``text``, and ``labels`` has ``id`` and ``label``. Weights have mean 1
    and restore the class distribution of all labelled documents. Null ids, labels other than 0 and
    1, ids with conflicting labels, and blank texts are excluded. Examples are deduplicated.
    """
    valid_labels_df = (
        labels.select("id", F.col("label").cast("double"))
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    labelled_df = frames.materialize(
        valid_labels_df.join(docs.select("id").distinct(), "id").select(
            "id",
            F.col("label").cast("int"),
            F.xxhash64(F.lit(seed), "id").alias("draw"),
        )
    )
    negative_df, positive_df = (
        labelled_df.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(limits.rows // 2)
        for label in (0, 1)
    )
    candidates_df = frames.materialize(
        docs.join(F.broadcast(negative_df.union(positive_df)), "id")
        .filter(F.col("text").rlike(r"(?U)\S"))
        .groupBy("label", "text")
        .agg(F.min(F.xxhash64("draw", "text")).alias("draw"))
        .withColumn("size", F.octet_length("text"))
        .filter(F.col("size") <= limits.text_bytes // 2)
    )
    label_counts = dict(labelled_df.groupBy("label").count().collect())
    draws_by_label = {}
    for label in label_counts:
        class_df = candidates_df.filter(F.col("label") == label).select("draw", "size")
        ranked = class_df.orderBy("draw").limit(limits.rows // 2).toArrow()
        if draws := ranked["draw"].filter(
            np.cumsum(ranked["size"]) <= limits.text_bytes // 2
        ):
            draws_by_label[label] = draws.to_pylist()

    weight = F.when(F.lit(False), 0.0)
    for label, draws in draws_by_label.items():
        class_prior = label_counts[label] / sum(map(label_counts.get, draws_by_label))
        is_sampled = (F.col("label") == label) & (F.col("draw") <= draws[-1])
        weight = weight.when(
            is_sampled,
            class_prior * sum(map(len, draws_by_label.values())) / len(draws),
        )
    sample_df = (
        candidates_df.drop("size")
        .withColumn("weight", weight)
        .filter("weight IS NOT NULL")
    )
    return frames.materialize(
        sample_df.repartition(task_slots(docs.sparkSession), "draw")
    )


def scoring_column(
    score_fn: Callable[[pa.Array], np.ndarray], text_column: str
) -> Column:
    """Apply ``score_fn`` as an Arrow UDF. Only the text column is passed to Python."""
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = arrays.split_batches_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.zeros(0), *(score_fn(batch["text"]) for batch in batches)]
            )
        )

    # Prevent the optimiser from copying the UDF into a filter, which would score every text twice.
    return score_texts.asNondeterministic()(frames.sanitize_text(text_column))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba 2015) that updates named arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.steps = weights, 0
        self.moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
            )
