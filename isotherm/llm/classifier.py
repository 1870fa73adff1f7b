"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). A
model is fit independently on each block of labelled texts and the weights are averaged (Mann et
al., "Efficient Large-Scale Distributed Training of Conditional Maximum Entropy Models", 2009). This
uses every labelled example while collecting and broadcasting only a fixed-size weight vector.

Features are n-grams of both words and word shapes. Shapes generalize to out-of-vocabulary words,
such as an unseen word that is in all caps or repeated.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.blocks import BlockedCorpus
from isotherm.llm.words import (
    TokenizedTexts,
    iter_chunks,
    splitmix64_finalize,
    text_bytes,
)

_INTERCEPT = 0
# Map letters, digits and non-ASCII bytes to a character class; leave punctuation unchanged.
_CHARACTER_CLASSES = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of one to `max_n` words, hashed into `2 ** bits` columns."""

    max_n: int = 2
    bits: int = 20

    def of(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a CSR matrix with one row per text, as row offsets, column indices and values.

        Each value is the square root of the n-gram's relative frequency in the text, so neither
        long texts nor frequent words dominate. Every row includes the intercept.
        """
        words = TokenizedTexts.of(texts)
        row_starts = np.arange(len(texts) + 1) << self.bits
        flat_indices = [row_starts[:-1] + _INTERCEPT]
        for token_hashes in (words.hashes, _hash_word_shapes(words)):
            for n in range(1, self.max_n + 1):
                ngram_starts, ngram_hashes = words.ngrams(n, token_hashes)
                columns = np.maximum(
                    ngram_hashes >> (64 - self.bits), _INTERCEPT + 1
                ).view(np.int64)
                flat_indices.append(row_starts[words.owners[ngram_starts]] + columns)
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        values = np.sqrt(
            counts / np.maximum(words.counts, 1)[flat_indices >> self.bits]
        )
        offsets = np.searchsorted(flat_indices, row_starts)
        values[offsets[:-1]] = 1.0
        return offsets, flat_indices & ((1 << self.bits) - 1), values


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights that minimize cumulative loss plus regularization."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    features: HashedNgramFeatures
    weights: np.ndarray

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the predicted probability of label 1, based only on the full text in `text_col`.

        Null or empty text is scored by the intercept alone, and identical texts get the same score.
        """
        features = self.features
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def compute_margins(texts: pa.Array) -> np.ndarray:
            offsets, columns, values = features.of(texts)
            return np.add.reduceat(
                broadcast_weights.value[columns] * values, offsets[:-1]
            )

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    np.concatenate([[], *map(compute_margins, iter_chunks(texts))])
                )
            )

        return quality(text_bytes(text_col))


def train_classifier(
    examples_df: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train on all rows of `doc_id`, `text` and `label` whose label is 0 or 1.

    The ID is only used to assign rows to blocks and may be null or duplicated; rows are not
    deduplicated. The model is independent of row order and partitioning. Other columns are
    ignored. With no examples, all weights are zero and every text scores 0.5.
    """
    labelled_df = examples_df.filter(F.col("label").isin(0, 1))
    block_weights_df = BlockedCorpus.of(labelled_df, "label").apply(
        lambda block: _fit_block(block, features, ftrl),
        "column long, weight double, rows long",
    )
    # Sum as decimals so the result does not depend on aggregation order.
    weighted_sum = F.sum(
        (F.col("weight") * F.col("rows")).cast("decimal(28, 10)")
    ).cast("double")
    sums = block_weights_df.groupBy("column").agg(weighted_sum, F.sum("rows")).toArrow()
    columns, totals, row_counts = (column.to_numpy() for column in sums.columns)
    weights = np.zeros(1 << features.bits)
    weights[columns] = totals / row_counts[columns == _INTERCEPT]
    return QualityModel(features, weights)


def _fit_block(
    block: pa.Table, features: HashedNgramFeatures, ftrl: FtrlParams
) -> pa.Table:
    """Fit one block with FTRL and return the intercept and nonzero weights."""
    offsets, all_columns, all_values = features.of(block["text"])
    labels = block["label"].to_numpy()
    z, grad_sq_sum = np.zeros((2, 1 << features.bits))
    rng = np.random.default_rng(0)
    for _ in range(ftrl.epochs):
        for row in rng.permutation(len(block)):
            row_slice = slice(offsets[row], offsets[row + 1])
            columns = all_columns[row_slice]
            values = all_values[row_slice]
            old_z = z[columns]
            old_grad_sq_sum = grad_sq_sum[columns]
            weights = ftrl.weights(old_z, old_grad_sq_sum)
            gradient = (_sigmoid((weights * values).sum()) - labels[row]) * values
            new_grad_sq_sum = old_grad_sq_sum + gradient**2
            sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(old_grad_sq_sum)) / ftrl.alpha
            z[columns], grad_sq_sum[columns] = (
                old_z + gradient - sigma * weights,
                new_grad_sq_sum,
            )
    weights = ftrl.weights(z, grad_sq_sum)
    active_columns = np.union1d(np.flatnonzero(weights), [_INTERCEPT])
    row_counts = np.full(len(active_columns), len(block))
    return pa.table(
        {
            "column": active_columns,
            "weight": weights[active_columns],
            "rows": row_counts,
        }
    )


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's first and last character classes and whether it repeats the previous word."""
    char_classes = np.frombuffer(words.data.translate(_CHARACTER_CLASSES), np.uint8)
    shapes = (
        char_classes[words.starts].astype(np.uint64) << 8 | char_classes[words.ends - 1]
    )
    shapes <<= 1
    shapes[1:] |= (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return splitmix64_finalize(shapes)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
