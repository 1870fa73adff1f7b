"""Length-based batching with bucket boundaries that minimize padding.

Every sequence is padded to the upper boundary of its bucket. The length histogram has at most
`max_length` entries regardless of corpus size, so the optimal boundaries are computed exactly with
dynamic programming. Each bucket is then split into batches that fit the token budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.steps import doc_id, materialize, with_prefix_sum
from isotherm.llm.words import word_count

# Number of leading hash bits used to split each bucket into independently sorted slots.
_SLOT_BITS = 12


def pack_by_length(
    docs: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    length: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Pack all tokens in `docs` into batches of at most `batch_tokens`, including padding.

    `length` is a document's token count and defaults to its word count plus one EOS token. Returns
    one row per sequence: `doc_id`, the `piece` index, its `first_token` offset in the document,
    `n_tokens`, `bucket`, `padded_length`, `batch_id` and `batch_row`. `seed` randomizes the order
    within each bucket, and only the last batch of a bucket may be partial.

    Documents longer than `max_length` are split, not truncated. Null or empty text counts as just
    the EOS token, and a null, zero or negative `length` produces one empty sequence. Duplicate rows
    and rows with a null id each get their own batch position. Other columns are ignored, and empty
    input returns no rows.
    """
    if n_buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "there must be a bucket, and a batch must hold a sequence of max_length"
        )
    sequences = materialize(
        _split_into_sequences(
            docs, word_count() + 1 if length is None else length, max_length
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    batch_sizes = [batch_tokens // max(boundary, 1) for boundary in boundaries]
    batch_counts = [
        math.ceil(
            sum(n for seq_length, n in histogram.items() if low < seq_length <= high)
            / batch_size
        )
        for (low, high), batch_size in zip(pairwise([-1, *boundaries]), batch_sizes)
    ]

    bucket = F.size(
        F.filter(
            _long_array_literal(boundaries),
            lambda boundary: boundary < F.col("n_tokens"),
        )
    )
    row_hash = F.xxhash64(F.lit(seed), *sequences.columns)
    slot = F.shiftright(row_hash, 64 - _SLOT_BITS)
    order_by = [row_hash, *sequences.columns]
    bucketed = sequences.withColumn("bucket", bucket)
    ranked = with_prefix_sum(bucketed, F.lit(1), F.col("bucket"), slot, order_by)
    padded_length, batch_size, first_batch_id = (
        _long_array_literal(values)[F.col("bucket")]
        for values in (boundaries, batch_sizes, [0, *accumulate(batch_counts)])
    )
    return ranked.select(
        *bucketed.columns,
        padded_length.alias("padded_length"),
        (first_batch_id + F.floor(F.col("before") / batch_size)).alias("batch_id"),
        (F.col("before") % batch_size).alias("batch_row"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending upper boundaries of at most `n_buckets` buckets, minimizing padding."""
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)], dtype=float)
    # min_cost[k, j] is the minimum padded size of the j shortest lengths in k buckets, and
    # best_split[k - 1, j] is how many of those lengths fall below the last bucket in that solution.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    best_split = np.zeros((n_buckets, len(lengths) + 1), int)
    for end, boundary in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + (cum_counts[end] - cum_counts[:end]) * boundary
        min_cost[1:, end], best_split[:, end] = costs.min(axis=1), costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for splits in best_split[::-1]:
        boundaries.append(lengths[end - 1])
        end = splits[end]
    return boundaries[::-1]


def _split_into_sequences(
    docs: DataFrame, length: Column, max_length: int
) -> DataFrame:
    doc_lengths = docs.select(
        doc_id(), F.greatest(length.cast("long"), F.lit(0)).alias("length")
    )
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(max_length)
    )
    exploded = doc_lengths.select(
        "doc_id", "length", F.posexplode(offsets).alias("piece", "first_token")
    )
    n_tokens = F.least(F.col("length") - F.col("first_token"), F.lit(max_length))
    return exploded.select("doc_id", "piece", "first_token", n_tokens.alias("n_tokens"))


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")
