"""Exact substring deduplication with a count-min sketch prefilter.

Most windows in a corpus are unique. The sketch filters these out at a cost of four bytes each, and
only the remaining candidates are grouped by a 128-bit text fingerprint. The sketch never
undercounts, so no duplicate is missed, and a false positive just ends up in a singleton group.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from isotherm.llm.blocks import (
    BlockedCorpus,
    flatten_column,
    to_list_array,
    build_shard_messages,
    build_replies,
    shard_count,
)
from isotherm.llm.countmin import CountMin
from isotherm.llm.steps import materialize
from isotherm.llm.words import TokenizedTexts
from isotherm.operators.frames import union_by_name

_CANDIDATE_SCHEMA = (
    "shard long, high array<long>, low array<long>, doc_id array<long>, block long"
)
_RESOLUTION_SCHEMA = "shard long, earliest array<boolean>, block long"
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, stop: long>>, text binary"
)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove words covered by an n-gram of `window` words that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start position. Duplicates are detected in the
    original text, before any removal. For every row, returns `doc_id`, `n_words`, `n_removed`, the
    `removed` spans (zero-based word indices, `stop` exclusive) and the remaining words as `text`,
    joined by single spaces.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Rows with
    the same id are ordered by text, and among duplicate rows one keeps its words. Null ids sort
    last, in a deterministic order. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = BlockedCorpus.of(docs)
    passes = _DedupPasses(window, CountMin(shard_count(blocks.n_bytes), ceiling=2))
    estimates = materialize(passes.sketch.merge(blocks, passes.window_hashes))
    candidates = blocks.apply_with(estimates, passes.claim, _CANDIDATE_SCHEMA)
    resolutions = candidates.groupBy("shard").applyInArrow(
        _resolve_candidates, _RESOLUTION_SCHEMA
    )
    cleaned = blocks.apply_with(
        union_by_name(estimates, resolutions), passes.clean, _CLEANED_SCHEMA
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


@dataclass(frozen=True)
class _CandidateWindows:
    """A block's windows flagged as possible duplicates by the sketch, identified by start index.

    `leaders` holds the first occurrence of each distinct window in the block, sorted by `shards`.
    """

    starts: np.ndarray
    leaders: np.ndarray
    fingerprints: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class _DedupPasses:
    """Per-block logic for each deduplication pass over the corpus."""

    window: int
    sketch: CountMin

    def window_hashes(self, block: pa.Table) -> np.ndarray:
        return TokenizedTexts.of(block["text"]).ngrams(self.window)[1]

    def claim(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Emit each candidate fingerprint with the first `doc_id` in the block that contains it."""
        words = TokenizedTexts.of(block["text"])
        candidates = self._suspects(words, estimates)
        doc_ids = pc.fill_null(block["doc_id"], np.iinfo(np.int64).max).to_numpy()
        high, low = candidates.fingerprints.T
        first_doc_ids = doc_ids[words.owners[candidates.leaders]]
        return build_shard_messages(
            candidates.shards, block, high=high, low=low, doc_id=first_doc_ids
        )

    def clean(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Remove all candidate windows except each one's first occurrence in the corpus."""
        words = TokenizedTexts.of(block["text"])
        candidates = self._suspects(words, replies)
        span_ends = np.zeros(len(words.starts), np.int64)
        span_ends[candidates.starts] = candidates.starts + self.window
        span_ends[candidates.leaders[flatten_column(replies, "earliest")]] = 0
        is_duplicate = np.maximum.accumulate(span_ends) > np.arange(len(span_ends))
        cleaned_text, offsets = words.spaced(~is_duplicate)
        texts = [
            cleaned_text[start:stop][:-1]
            for start, stop in pairwise(offsets[words.bounds].tolist())
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(
                    words.owners[is_duplicate], minlength=len(block)
                ),
                "removed": _covered_spans(words, is_duplicate),
                "text": pa.array(texts, pa.binary()),
            }
        )

    def _suspects(
        self, words: TokenizedTexts, estimates: pa.Table
    ) -> _CandidateWindows:
        starts, hashes = words.ngrams(self.window)
        starts = starts[self.sketch.estimates(hashes, estimates) > 1]
        text, offsets = words.spaced(np.ones(len(words.starts), bool))
        spans = zip(offsets[starts].data, offsets[starts + self.window].data)
        digests = np.fromiter(
            (xxh3_128_digest(text[a:b]) for a, b in spans), "V16", len(starts)
        )
        fingerprints = digests.view("<i8").reshape(-1, 2)
        first_indices = _argmin_by_fingerprint(*fingerprints.T)
        # A candidate is four times the size of a sketch entry, and every window may be a duplicate.
        shards = fingerprints[first_indices, 0] % (2 * self.sketch.slices)
        order = np.argsort(shards, kind="stable")
        return _CandidateWindows(
            starts,
            starts[first_indices[order]],
            fingerprints[first_indices[order]],
            shards[order],
        )


def _resolve_candidates(claims: pa.Table) -> pa.Table:
    """Group a shard's candidates by fingerprint and flag the earliest occurrence in each group."""
    claims = claims.sort_by("block")
    high, low, doc_ids = (
        flatten_column(claims, name) for name in ("high", "low", "doc_id")
    )
    is_earliest = np.zeros(len(doc_ids), bool)
    is_earliest[_argmin_by_fingerprint(high, low, doc_ids)] = True
    return build_replies(claims, "doc_id", earliest=is_earliest)


def _argmin_by_fingerprint(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the first index with the minimum `sort_keys` for each distinct fingerprint."""
    order = np.lexsort((*sort_keys, low, high))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    return order[is_group_start]


def _covered_spans(words: TokenizedTexts, mask: np.ndarray) -> pa.ListArray:
    """Return each text's contiguous spans of masked words, with indices relative to that text."""
    continues_span = mask[:-1] & mask[1:] & (words.owners[:-1] == words.owners[1:])
    first_indices = np.flatnonzero(mask & ~np.append(False, continues_span))
    last_indices = np.flatnonzero(mask & ~np.append(continues_span, False))
    doc_offsets = words.bounds[words.owners[first_indices]]
    spans = pa.StructArray.from_arrays(
        [first_indices - doc_offsets, last_indices + 1 - doc_offsets], ["start", "stop"]
    )
    return to_list_array(spans, np.searchsorted(first_indices, words.bounds))
