"""A toxicity classifier with counterfactual logit pairing (Garg et al. 2019).

Toxic text often mentions identity groups, so a standard classifier learns to treat identity terms
as toxic. Here every labelled sentence with an identity term is paired with copies that mention
another group, and training penalises logit differences within each pair. This forces the model to
rely on other words.

The model is a sparse logistic regression on binary unigram, stem and bigram features. Weights are
non-negative, so non-toxic words cannot offset toxic ones. Mild length normalisation compensates for
long texts matching more features by chance.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.defaults import SEED
from storeloss.llm import arrays, frames
from storeloss.llm.frames import Batches
from storeloss.llm.training import (
    Adam,
    SampleLimits,
    sample_labelled_documents,
    scoring_column,
    sigmoid,
)

# Terms within a group can be swapped without changing a sentence's toxicity.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "homosexual",
        "heterosexual",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "turkish",
        "polish",
        "german",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (3, 4, 5, 7)
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"

# Critical value of the G-test at p = 0.01.
_MIN_G_STATISTIC = 6.63


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hashes of the selected ``features``, their ``weights`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that a text is toxic. Null or blank texts get the minimum score.

        Texts are never truncated, and identical texts get identical scores.
        """
        return scoring_column(self.score_texts, text_column)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Compute :meth:`score` for in-memory texts."""
        raw_scores = _Presence.of(texts, self.features).times(self.weights)
        return sigmoid(
            raw_scores * _length_norm(pc.binary_length(texts).to_numpy()) + self.bias
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Trains a :class:`ToxicityModel` on labelled documents, sampled within the ``sample`` limits.

    ``fairness`` weights the mean squared logit difference over at most ``max_pairs`` counterfactual
    sentence pairs from the sample; 0 gives a standard classifier. Feature selection keeps up to
    ``max_features`` features most strongly associated with toxic texts, and ``penalty`` is their L1
    and L2 regularisation strength. Each step drops a ``dropout`` fraction of the features to
    prevent co-adaptation.

    Rows with a null id, blank text or no 0/1 label are ignored, and examples are deduplicated. With
    no training examples, every text scores 0.5.
    """

    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=48 << 20)
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    fairness: float = 1.0
    max_pairs: int = 50_000
    max_features: int = 4_096
    penalty: float = 0.4
    dropout: float = 0.3
    steps: int = 300
    learning_rate: float = 0.3
    seed: int = SEED
    id_column: str = "doc_id"
    text_column: str = "text"
    label_column: str = "toxic"

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit on the texts of ``docs`` that have a row in ``labels``."""
        texts_df = docs.select(
            F.col(self.id_column).alias("id"), frames.sanitize_text(self.text_column)
        )
        labels = labels.select(self.id_column, self.label_column).toDF("id", "label")
        sample_df = sample_labelled_documents(texts_df, labels, self.sample, self.seed)
        features, log_odds = _select_features(sample_df, self.max_features)
        examples = _encoded(
            sample_df.withColumn("size", F.octet_length("text")), features, "text"
        )
        pairs = _encoded(self.counterfactuals(sample_df), features, "text", "swapped")
        weights, bias = self._train(examples, pairs, log_odds)
        return ToxicityModel(features[weights > 0], weights[weights > 0], bias)

    def counterfactuals(self, texts: DataFrame) -> DataFrame:
        """Pair sentences containing an identity term (``text``) with their ``swapped`` variants."""
        swaps = [
            {"term": term.lower(), "other": other.lower()}
            for group in self.identity_terms
            for term in group
            for other in group
            if other != term
        ]
        swaps = pa.Table.from_pylist(
            swaps, pa.schema({"term": pa.string(), "other": pa.string()})
        )
        terms = "|".join(map(re.escape, swaps["term"].unique().to_pylist()))
        matched_terms = F.array_distinct(
            F.regexp_extract_all("text", F.lit(rf"(?U)\b({terms})\b"))
        )
        term_pattern = F.concat(F.lit(r"(?U)\b\Q"), "term", F.lit(r"\E\b"))
        return (
            texts.select(
                F.explode(F.split(F.lower("text"), _SENTENCE_END_PATTERN)).alias("text")
            )
            .select("text", F.explode(matched_terms).alias("term"))
            .join(F.broadcast(texts.sparkSession.createDataFrame(swaps)), "term")
            .select(
                "text",
                F.regexp_replace("text", term_pattern, F.col("other")).alias("swapped"),
            )
            .withColumn("draw", F.xxhash64(F.lit(self.seed), "text", "swapped"))
            .orderBy("draw")
            .limit(self.max_pairs)
        )

    def _train(
        self, examples: pa.Table, pairs: pa.Table, log_odds: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Minimise cross-entropy, logit pairing loss and regularisation with projected Adam."""
        feature_matrix = _Presence.listed(examples["text"])
        original = _Presence.listed(pairs["text"])
        swapped = _Presence.listed(pairs["swapped"])
        labels = examples["label"].to_numpy()
        num_rows = max(examples.num_rows, 1)
        sample_weights = examples["weight"].to_numpy() / num_rows
        # Features that also occur in non-toxic texts are regularised more strongly.
        penalties = self.penalty / num_rows / log_odds**2
        length_norm = _length_norm(examples["size"].to_numpy())
        rng = np.random.default_rng(self.seed)
        weights = np.zeros(len(log_odds))
        bias = np.zeros(1)
        optimiser = Adam({"weights": weights, "bias": bias})
        for step in range(self.steps):
            inputs = feature_matrix.thinned(self.dropout, rng)
            errors = (
                sigmoid(inputs.times(weights) * length_norm + bias) - labels
            ) * sample_weights
            logit_diffs = original.times(weights) - swapped.times(weights)
            pair_grad = 2 * self.fairness * logit_diffs / max(len(logit_diffs), 1)
            gradient = inputs.spread(errors * length_norm, len(weights)) + penalties * (
                1 + 2 * weights
            )
            gradient += original.spread(pair_grad, len(weights)) - swapped.spread(
                pair_grad, len(weights)
            )
            learning_rate = self.learning_rate * (1 - step / self.steps)
            optimiser.step(
                {"weights": gradient, "bias": errors.sum(keepdims=True)}, learning_rate
            )
            np.maximum(weights, 0, out=weights)
        return weights, float(bias[0])


@dataclass(frozen=True)
class _Presence:
    """A sparse binary document-feature matrix with ``size`` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, features: np.ndarray) -> "_Presence":
        coords = []
        for rows, codes, hashes in _iter_feature_occurrences(texts):
            columns = (
                pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()[codes]
            )
            coords.append(rows[columns >= 0] << 32 | columns[columns >= 0])
        coords = np.unique(np.concatenate(coords))
        return cls(len(texts), coords >> 32, coords & 0xFFFFFFFF)

    @classmethod
    def listed(cls, index_lists: pa.ChunkedArray) -> "_Presence":
        index_lists = index_lists.combine_chunks()
        rows = arrays.counts_to_run_ids(index_lists.value_lengths().to_numpy())
        return cls(len(index_lists), rows, index_lists.flatten().to_numpy())

    def thinned(self, dropout: float, rng: np.random.Generator) -> "_Presence":
        keep_mask = rng.random(len(self.rows)) >= dropout
        return _Presence(self.size, self.rows[keep_mask], self.columns[keep_mask])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.size)

    def spread(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(self.columns, row_values[self.rows], num_features)


def _length_norm(text_bytes: np.ndarray) -> np.ndarray:
    return (1 + text_bytes / 600) ** -0.25


def _iter_feature_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, codes, hashes)`` for each feature type.

    Text ``rows[i]`` contains the feature ``hashes[codes[i]]``.
    """
    words = arrays.Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[\pP\pS]+", " ")
    )
    rows = arrays.counts_to_run_ids(words.counts)
    hashes = arrays.hash_strings(words.vocabulary)
    yield rows, words.codes, hashes.view(np.int64)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        stem_hashes = arrays.hash_strings(stems.dictionary) + np.uint64(length)
        yield rows, words.codes, stem_hashes.view(np.int64)[stems.indices.to_numpy()]
    bigram_ends = np.flatnonzero(~arrays.run_start_mask(rows))
    bigram_hashes = (
        arrays.mix64(hashes)[words.codes[bigram_ends - 1]]
        + hashes[words.codes[bigram_ends]]
    )
    yield rows[bigram_ends], np.arange(len(bigram_ends)), bigram_hashes.view(np.int64)


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top toxic features by G-test and return their hashes and log odds ratios."""

    def count_features(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_text_size(batches):
            labels = batch["label"].to_numpy()
            for rows, codes, hashes in _iter_feature_occurrences(batch["text"]):
                features, feature_idx = np.unique(hashes, return_inverse=True)
                coords = np.sort(rows << 32 | feature_idx[codes])
                coords = coords[arrays.run_start_mask(coords)]
                bins = 2 * (coords & 0xFFFFFFFF) + labels[coords >> 32]
                non_toxic, toxic = (
                    np.bincount(bins, minlength=2 * len(features)).reshape(-1, 2).T
                )
                yield pa.record_batch(
                    {"feature": features, "toxic": toxic, "harmless": non_toxic}
                )

    label_counts = {0: 0, 1: 0} | dict(sample.groupBy("label").count().collect())
    toxic = F.col("toxic")
    non_toxic = F.col("harmless")
    toxic_absent = label_counts[1] - toxic
    non_toxic_absent = label_counts[0] - non_toxic
    g_statistic = 2 * (
        _log_likelihood(toxic, non_toxic)
        + _log_likelihood(toxic_absent, non_toxic_absent)
        - _log_likelihood(F.lit(label_counts[1]), F.lit(label_counts[0]))
    )
    odds_ratio = (
        (toxic + 0.5)
        * (non_toxic_absent + 0.5)
        / (non_toxic + 0.5)
        / (toxic_absent + 0.5)
    )
    selected = (
        frames.map_batches(
            sample, count_features, "feature long, toxic long, harmless long"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
        .select(
            "feature",
            g_statistic.alias("evidence"),
            F.log(odds_ratio).alias("log_odds"),
        )
        .filter((F.col("log_odds") > 1) & (F.col("evidence") >= _MIN_G_STATISTIC))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return selected["feature"].to_numpy(), selected["log_odds"].to_numpy()


def _log_likelihood(positives: Column, negatives: Column) -> Column:
    """Return the maximum Bernoulli log-likelihood for the given positive and negative counts."""
    return sum(
        F.when(n > 0, n * F.log(n / (positives + negatives))).otherwise(0)
        for n in (positives, negatives)
    )


def _encoded(texts: DataFrame, features: np.ndarray, *columns: str) -> pa.Table:
    """Encode text columns as feature indices and collect the bounded input, sorted by ``draw``."""

    @F.arrow_udf("array<long>")
    def encode_features(strings: pa.Array) -> pa.Array:
        batches = arrays.split_batches_by_text_size(
            [pa.record_batch({"text": strings})]
        )
        matrices = (_Presence.of(batch["text"], features) for batch in batches)
        return pa.concat_arrays(
            [
                arrays.to_list_array(m.columns, np.bincount(m.rows, minlength=m.size))
                for m in matrices
            ]
        )

    return (
        texts.withColumns({name: encode_features(name) for name in columns})
        .toArrow()
        .sort_by("draw")
    )
