"""A quality classifier using attention-based multiple-instance learning (Ilse et al. 2018).

A document is a bag of passages, and only the bag has a label. A small network encodes each passage,
gated attention weights the encodings, and their weighted sum is scored. The model thereby learns
which passages determine a document's quality, regardless of its length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.defaults import SEED
from storeloss.llm import arrays, frames
from storeloss.llm.frames import Batches
from storeloss.llm.passages import NUM_FEATURES, extract_passage_features
from storeloss.llm.training import (
    Adam,
    SampleLimits,
    sample_labelled_documents,
    scoring_column,
    sigmoid,
)

_BAGS_PER_STEP = 64


class _ForwardPass(NamedTuple):
    """Activations from one forward pass: four per-passage arrays and two per-bag arrays."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted network. Its size is fixed by its hyperparameters, at roughly 10,000 weights."""

    weights: dict[str, np.ndarray]
    passage_words: int

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or blank.

        Long texts are not truncated. Identical texts get identical scores.
        """
        return scoring_column(self.score_texts, text_column)

    def filter(
        self, docs: DataFrame, min_score: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``min_score``, preserving all columns."""
        scored = docs.select(
            frames.row_struct(), self.score(text_column).alias("score")
        )
        return scored.filter(F.col("score") >= min_score).select("row.*")

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Compute :meth:`score` for an in-memory array of texts."""
        features, bag_sizes = extract_passage_features(texts, self.passage_words)
        scores = np.zeros(len(texts))
        scores[bag_sizes > 0] = sigmoid(
            self.run(features, bag_sizes[bag_sizes > 0]).logits.astype(np.float64)
        )
        return scores

    def run(self, features: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        """Run a forward pass on consecutive, non-empty bags of ``bag_sizes`` passages."""
        w = self.weights
        bag_starts = arrays.counts_to_offsets(bag_sizes)[:-1]
        bag_ids = arrays.counts_to_run_ids(bag_sizes)
        encoded = np.tanh(features @ w["encoder"] + w["encoder_bias"])
        signal = np.tanh(encoded @ w["signal"])
        gate = sigmoid(encoded @ w["gate"])
        attention_logits = (signal * gate) @ w["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return _ForwardPass(
            encoded, signal, gate, attention, pooled, pooled @ w["output"] + w["bias"]
        )

    def gradients(
        self,
        features: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        loss_weights: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the summed per-bag cross-entropy, weighted by ``loss_weights``."""
        w = self.weights
        bag_ids = arrays.counts_to_run_ids(bag_sizes)
        encoded, signal, gate, attention, pooled, logits = self.run(features, bag_sizes)
        grad_logits = (sigmoid(logits) - labels) * loss_weights
        grad_passage_logits = grad_logits[bag_ids] * attention
        grad_attention_logits = grad_passage_logits * (
            (encoded - pooled[bag_ids]) @ w["output"]
        )
        grad_gated_signal = grad_attention_logits[:, None] * w["attention"]
        grad_signal = grad_gated_signal * gate * (1 - signal**2)
        grad_gate = grad_gated_signal * signal * gate * (1 - gate)
        grad_encoded = (
            grad_passage_logits[:, None] * w["output"]
            + grad_signal @ w["signal"].T
            + grad_gate @ w["gate"].T
        )
        grad_encoded *= 1 - encoded**2
        return {
            "encoder": features.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "signal": encoded.T @ grad_signal,
            "gate": encoded.T @ grad_gate,
            "attention": grad_attention_logits @ (signal * gate),
            "output": grad_logits @ pooled,
            "bias": grad_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityClassifier:
    """Trains a :class:`QualityModel` on a sample of labeled documents, bounded by ``sample``.

    Rows with a null ID, blank text or no 0/1 label are ignored, and duplicate examples count once.
    With no training examples, every non-blank text scores 0.5.
    """

    sample: SampleLimits = SampleLimits(rows=4_000, text_bytes=16 << 20)
    passage_words: int = 48
    units: int = 32
    attention_units: int = 16
    steps: int = 600
    learning_rate: float = 0.02
    weight_decay: float = 1e-4
    seed: int = SEED
    id_column: str = "doc_id"
    text_column: str = "text"
    label_column: str = "quality"

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit a model on the texts in ``docs`` that have a matching row in ``labels``."""
        texts = docs.select(
            F.col(self.id_column).alias("id"), frames.sanitize_text(self.text_column)
        )
        labels = labels.select(self.id_column, self.label_column).toDF("id", "label")
        bags = self._bags(
            sample_labelled_documents(texts, labels, self.sample, self.seed)
        )
        rng = np.random.default_rng(self.seed)
        model = QualityModel(self._initial_weights(rng), self.passage_words)
        if bags.num_rows:
            self._train(model, bags, rng)
        return model

    def _bags(self, sample: DataFrame) -> pa.Table:
        def extract_features(batches: Batches) -> Batches:
            for batch in arrays.split_batches_by_text_size(batches):
                features, bag_sizes = extract_passage_features(
                    batch["text"], self.passage_words
                )
                bag_features = arrays.to_list_array(
                    features.ravel(), bag_sizes * NUM_FEATURES
                )
                bags = batch.drop_columns("text").append_column(
                    "passages", bag_features
                )
                yield bags.filter(bag_sizes > 0)

        examples = sample.select("draw", "label", "weight", "text")
        schema = "draw long, label int, weight double, passages array<float>"
        return frames.map_batches(examples, extract_features, schema).toArrow()

    def _initial_weights(self, rng: np.random.Generator) -> dict[str, np.ndarray]:
        random_init_shapes = {
            "encoder": (NUM_FEATURES, self.units),
            "signal": (self.units, self.attention_units),
            "gate": (self.units, self.attention_units),
            "attention": (self.attention_units,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in random_init_shapes.items()
        }
        zero_init_sizes = {"encoder_bias": self.units, "output": self.units, "bias": 1}
        weights |= {name: np.zeros(size) for name, size in zero_init_sizes.items()}
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def _train(
        self, model: QualityModel, bags: pa.Table, rng: np.random.Generator
    ) -> None:
        bag_features = [
            bag.values.to_numpy().reshape(-1, NUM_FEATURES) for bag in bags["passages"]
        ]
        bag_sizes = np.array([len(bag) for bag in bag_features])
        labels, sample_weights = (
            bags[name].to_numpy().astype(np.float32) for name in ("label", "weight")
        )
        sorted_indices = np.lexsort((labels, bags["draw"].to_numpy()))
        optimizer = Adam(model.weights)
        for step in range(self.steps):
            batch_indices = rng.choice(
                sorted_indices, min(_BAGS_PER_STEP, len(bag_sizes)), replace=False
            )
            features = np.concatenate([bag_features[index] for index in batch_indices])
            loss_weights = sample_weights[batch_indices] / len(batch_indices)
            gradients = model.gradients(
                features, bag_sizes[batch_indices], labels[batch_indices], loss_weights
            )
            for name in ("encoder", "signal", "gate", "output"):
                gradients[name] += self.weight_decay * model.weights[name]
            optimizer.step(gradients, self.learning_rate * (1 - step / self.steps))
