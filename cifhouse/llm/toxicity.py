"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

FTRL (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013) uses per-feature learning rates, and
its L1 penalty leaves nearly all weights at exactly zero. Features are binary and scaled by their log-count ratio
between the classes (Wang and Manning, 2012), so that a few discriminative words stand out among thousands of
others.

Labelled texts are hash-partitioned into shards of bounded size, each shard is fitted in one task, and Spark averages
the weights. The nonzero weights are broadcast for scoring, so the corpus is never shuffled.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifhouse.llm import blocks
from cifhouse.llm.arrays import find, list_sums, is_run_start, parent_indices
from cifhouse.llm.columns import valid_text
from cifhouse.llm.words import WHITE_SPACE, hash_ngrams, hash_slices, split_words
from cifhouse.operators.grouping import aggregate
from cifhouse.runtime.scratch import Scratch

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Feature id of the bias term, which is present in every text.
_BIAS = -1
# The bias has no log-count ratio, so scale it like a discriminative word to let it learn as fast.
_BIAS_SCALE = 5.0
# Additive smoothing for the ratios: a pseudocount of texts per feature, with the overall class distribution.
_PRIOR_TEXTS = 10
_FILTER_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class FtrlSettings:
    """Feature extraction settings and training hyperparameters.

    Attributes:
        grams: Feature types as (number of words, stride) pairs. A stride of 1 gives n-grams, and a larger one
            gives skip-grams. Words are lowercased and exclude ASCII punctuation.
        stem_bytes: Length in bytes of the word prefix added as a feature, which inflected forms share.
        hash_bits: Number of bits in a feature hash, at most 32. Bounds the model size.
        alpha: Learning rate scale.
        beta: Learning rate smoothing, which damps a feature's first updates.
        l1: The L1 penalty.
        l2: The L2 penalty.
        epochs: Number of passes over each shard's examples.
        max_examples: Maximum number of labelled ids to train on, sampled by hash. The sample is broadcast.
        shard_bytes: Target bytes of text per shard.
    """

    grams: tuple[tuple[int, int], ...] = ((1, 1), (2, 1), (2, 2))
    stem_bytes: int = 5
    hash_bits: int = 28
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 6
    max_examples: int = 200_000
    shard_bytes: int = 16 << 20


DEFAULT_SETTINGS = FtrlSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: hashed `features` in ascending order, their nonzero `weights`, and the `bias`."""

    settings: FtrlSettings
    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    documents: DataFrame, labels: DataFrame, settings: FtrlSettings = DEFAULT_SETTINGS
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Null ids and labels are ignored, an id with both labels counts as toxic, and (text, label) pairs are
    deduplicated. With no training examples, the model gives every text the same low score.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    labels_by_id = aggregate(valid_labels, ["doc_id"], "max(int(toxic)) AS label")
    sample = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        settings.max_examples
    )
    texts = documents.select("doc_id", F.nvl(valid_text(), F.lit("")).alias("text"))

    def fit(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        features, weights = _fit_shard(
            shard["text"], shard["label"].to_numpy(), settings
        )
        return pa.table({"feature": features, "weight": weights * len(shard)})

    with Scratch(documents.sparkSession, "examples") as scratch:
        labelled = (
            texts.join(F.broadcast(scratch.store(sample)), "doc_id")
            .select("text", "label")
            .distinct()
        )
        examples, metrics = scratch.store_measured(
            labelled,
            "count(*) AS rows",
            f"sum(octet_length(text) + {blocks.ROW_BYTES}L) AS bytes",
        )
        if not metrics["rows"]:
            return ToxicityModel(
                settings, np.empty(0, np.int64), np.empty(0), -_BIAS_SCALE
            )
        shard_expr = f"pmod(xxhash64(text), {math.ceil(metrics['bytes'] / settings.shard_bytes)}) AS shard"
        shard_weights = (
            examples.selectExpr("*", shard_expr)
            .groupBy("shard")
            .applyInArrow(fit, "feature long, weight double")
        )
        mean_weights = aggregate(
            shard_weights,
            ["feature"],
            f"float(sum(weight) / {metrics['rows']}) AS weight",
        ).toArrow()
    features, weights = (
        column.to_numpy() for column in mean_weights.sort_by("feature").columns
    )
    is_bias = features == _BIAS
    return ToxicityModel(
        settings, features[~is_bias], weights[~is_bias], float(weights[is_bias].sum())
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the predicted probability from 0 to 1 that the whole text is toxic.

    Returns one row per input row. The score depends only on the text, so identical texts tie. A null text is treated
    as empty and scored from the bias alone.
    """
    return documents.withColumn("score", _predict_probability(documents, model))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, without adding a `score` column."""
    return documents.filter(_predict_probability(documents, model) < threshold)


def _predict_probability(documents: DataFrame, model: ToxicityModel) -> Column:
    settings, bias = model.settings, model.bias
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        features, weights = broadcast_model.value
        # Nearly all of a text's features have zero weight, so prefilter on the low hash bits to avoid searching for them.
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[features & _FILTER_MASK] = True
        logits = np.full(len(texts), bias)
        for rows in blocks.iter_slices(texts):
            text_features, offsets = _extract_features(texts[rows], settings, prefilter)
            matched_idx, weight_idx = find(text_features, features)
            logits[rows] += list_sums(
                weights[weight_idx], np.searchsorted(matched_idx, offsets)
            )
        return pa.array(np.exp(-np.logaddexp(0, -logits)))

    return probability(valid_text())


def _extract_features(
    texts: pa.Array, settings: FtrlSettings, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct features and the per-text offsets. `prefilter` selects features by their low bits."""
    words = split_words(pc.utf8_lower(texts), _SEPARATORS)
    hashes = words.hashes()
    stems = ~hash_slices(
        words.data,
        words.starts,
        np.minimum(words.ends, words.starts + settings.stem_bytes),
    )
    feature_groups = [(stems, words.offsets)]
    for length, stride in settings.grams:
        starts, offsets = words.run_starts((length - 1) * stride + 1)
        feature_groups.append((hash_ngrams(hashes, length, stride)[starts], offsets))
    shift = 64 - settings.hash_bits
    keys = np.concatenate(
        [
            parent_indices(offsets) << 32 | (grams >> shift).view(np.int64)
            for grams, offsets in feature_groups
        ]
    )
    keys = np.sort(keys if prefilter is None else keys[prefilter[keys & _FILTER_MASK]])
    keys = keys[is_run_start(keys)]
    return keys.astype(np.uint32), np.searchsorted(
        keys >> 32, np.arange(len(texts) + 1)
    )


def _fit_shard(
    texts: pa.ChunkedArray, labels: np.ndarray, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one shard and return its nonzero weights as (features, weights). Features in only one text are dropped."""
    feature_batches = [
        _extract_features(texts[rows], settings) for rows in blocks.iter_slices(texts)
    ]
    sorted_features = np.sort(
        np.concatenate([features for features, _ in feature_batches])
    )
    repeated = sorted_features[~is_run_start(sorted_features)]
    vocab = repeated[is_run_start(repeated)]
    examples = []
    for features, offsets in feature_batches:
        matched_idx, vocab_idx = find(features, vocab)
        examples += [
            np.append(indices, len(vocab))
            for indices in np.split(
                vocab_idx, np.searchsorted(matched_idx, offsets[1:-1])
            )
        ]

    doc_freqs = np.zeros((2, len(vocab) + 1))
    for example, label in zip(examples, labels, strict=True):
        doc_freqs[label, example] += 1
    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    log_clean, log_toxic = np.log(doc_freqs / class_priors[:, None] + _PRIOR_TEXTS)
    scales = np.append(np.abs(log_toxic - log_clean)[:-1], _BIAS_SCALE)
    weights = scales * fit_ftrl(examples, scales, labels, settings)
    return np.append(vocab.astype(np.int64), _BIAS)[weights != 0], weights[weights != 0]


def fit_ftrl(
    examples: list[np.ndarray],
    feature_values: np.ndarray,
    labels: np.ndarray,
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit logistic regression weights with FTRL-proximal.

    Each example is an array of feature indices, and a feature has the same value in every example that contains it.
    As in the paper, `z` accumulates the adjusted gradients and `n` the squared gradients.
    """
    z = np.zeros(len(feature_values))
    n = np.zeros(len(feature_values))

    def compute_weights(z_i: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z_i.clip(-settings.l1, settings.l1) - z_i) / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(examples)):
            indices = examples[row]
            z_i, n_i, x_i = z[indices], n[indices], feature_values[indices]
            sqrt_n = np.sqrt(n_i)
            weights = compute_weights(z_i, sqrt_n)
            gradient = (
                0.5 + 0.5 * math.tanh(0.5 * (weights @ x_i)) - labels[row]
            ) * x_i
            n[indices] = n_i = n_i + gradient**2
            z[indices] = (
                z_i + gradient - (np.sqrt(n_i) - sqrt_n) / settings.alpha * weights
            )
    return compute_weights(z, np.sqrt(n))
