"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).

1. Count shingles with a count-min sketch. Shingles that occur once cannot be in any overlap and
   are pruned, as are documents with too few shared shingles. Identical sets are deduplicated.
2. Partition the sets into groups of bounded size by MinHash, which co-locates similar sets. Each
   group stores the union of its shingles and a member-by-shingle bitmap.
3. Apply prefix filtering: two similar sets must share one of their rarest shingles (Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only those rows of the matrix
   are joined to find candidate group pairs, so boilerplate text generates no candidates.
4. Verify the candidates. A query's overlap with a group's union is an upper bound on its overlap
   with any member. Exact overlaps are computed only for queries whose bound meets the threshold.

Partitioning affects only how much is pruned, never the result. Each comparison returns a row per
member with its link count and a spanning edge, so document pairs are never materialized.
Shingles are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from isotherm.llm.blocks import BlockedCorpus, flatten_column, shard_count
from isotherm.llm.countmin import CountMin
from isotherm.llm.steps import doc_id, row_key, materialize
from isotherm.llm.words import TokenizedTexts
from isotherm.operators.components import find_connected_components
from isotherm.operators.lookup import lookup_join, temp_column_name

GROUP_SETS = 256
GROUP_SHINGLES = 1 << 16

_LONG_LIST_TYPE = pa.list_(pa.int64())
# All but the first three fields are null for documents that cannot have a near duplicate.
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "set_id": pa.binary(),
        "bucket": pa.int64(),
        "shared": _LONG_LIST_TYPE,
    }
)
_GROUP_SCHEMA = (
    "set_ids array<binary>, sizes array<long>, copies array<long>, union array<long>, "
    "bits binary, probes array<long>, indexed array<long>"
)


def link_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose `n`-word shingle sets have a Jaccard similarity of at least `percent`.

    Returns a row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of other rows it is directly linked to).

    Texts are ASCII-lowercased and read in full. A text with fewer than `n` words is one shingle,
    and null or empty texts have no links. Repeated rows are linked to each other. Rows with a null
    or duplicate id are linked by text as usual, and `component_id` is null only if no member of the
    component has an id. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, n, percent).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `link_near_duplicates` component.

    Null ids sort last. If several rows tie, exactly one is kept.
    """
    linked = _assign_components(docs, n, percent).where(F.col("n_links") > 0)
    join_key = F.struct("doc_id", "text_hash").alias("key")
    canonical_flags = materialize(linked.select(join_key, "leads").distinct())
    lookup_col = temp_column_name()
    flagged = lookup_join(docs, row_key(), canonical_flags, lookup_col)
    canonical_docs = flagged.where(F.col(lookup_col)["leads"]).dropDuplicates(
        [lookup_col]
    )
    return flagged.where(F.isnull(lookup_col)).union(canonical_docs).drop(lookup_col)


def _assign_components(docs: DataFrame, n: int, percent: int) -> DataFrame:
    if n < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and percent must be above 0 and at most 100"
        )
    blocks = BlockedCorpus.of(
        docs.select(doc_id(), "text", row_key()["text_hash"].alias("hash")), "hash"
    )
    join = _SimilarityJoin(n, percent, CountMin(shard_count(blocks.n_bytes)))
    estimates = join.sketch.merge(
        blocks, lambda block: np.concatenate(join.shingle_sets(block))
    )
    profiles = materialize(
        blocks.apply_with(estimates, join.profile, from_arrow_schema(_PROFILE_SCHEMA))
    )

    candidates = profiles.where(F.isnotnull("set_id"))
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    sets = materialize(
        candidates.groupBy("set_id", "bucket", "n_shingles").agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("least"),
            F.first("shared").alias("shared"),
        )
    )
    group_pairs = _build_group_pairs(_build_groups(sets, join))
    edges = materialize(
        group_pairs.mapInArrow(join.compare, "set_id binary, root binary, links long")
    )

    components = materialize(
        _resolve_set_components(sets.select("set_id", "copies", "least"), edges)
    )
    assigned = lookup_join(
        profiles, F.col("set_id"), components, "class", spread_by=F.col("doc_id")
    )
    return assigned.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("class.leader.doc_id", "doc_id").alias("component_id"),
        F.zeroifnull("class.n_links").alias("n_links"),
        (F.col("class.leader") == sort_key).alias("leads"),
    )


def _build_groups(sets: DataFrame, join: _SimilarityJoin) -> DataFrame:
    """Build one row per group, splitting buckets that have too many sets or shingles."""
    n_parts = F.ceil(
        F.greatest(F.count("*") / GROUP_SETS, F.sum("n_shingles") / GROUP_SHINGLES)
    )
    buckets = sets.groupBy(F.col("bucket").alias("key")).agg(n_parts.alias("parts"))
    oversized_buckets = materialize(buckets.where(F.col("parts") > 1))
    joined = lookup_join(
        sets, F.col("bucket"), oversized_buckets, "crowded", spread_by=F.col("set_id")
    )
    part = F.pmod(F.xxhash64("set_id"), F.coalesce("crowded.parts", F.lit(1))).alias(
        "part"
    )
    members = joined.select("bucket", part, "set_id", "n_shingles", "copies", "shared")
    groups = members.groupBy("bucket", "part").applyInArrow(
        lambda rows: join.group(rows), _GROUP_SCHEMA
    )
    return materialize(groups.withColumn("group_id", F.monotonically_increasing_id()))


def _build_group_pairs(groups: DataFrame) -> DataFrame:
    """Build candidate (`queries`, `target`) group pairs. A null `target` means self-comparison."""
    probes = groups.select(
        F.col("group_id").alias("asking"), F.explode("probes").alias("token")
    )
    inverted_index = groups.select(
        F.col("group_id").alias("asked"), F.explode("indexed").alias("token")
    )
    candidates = (
        probes.join(inverted_index.hint("merge"), "token")
        .where(F.col("asking") != F.col("asked"))
        .select(
            F.least("asking", "asked").alias("a"),
            F.greatest("asking", "asked").alias("b"),
        )
        .distinct()
    )
    payload = F.struct("set_ids", "sizes", "copies", "union", "bits")
    queries = groups.select(F.col("group_id").alias("a"), payload.alias("queries"))
    targets = groups.select(F.col("group_id").alias("b"), payload.alias("target"))
    cross_pairs = candidates.join(queries.hint("merge"), "a").join(
        targets.hint("merge"), "b"
    )
    self_pairs = queries.where(F.size("queries.sizes") > 1).select("queries")
    return cross_pairs.select("queries", "target").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _resolve_set_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each linked set (`key`) to its canonical row (`leader`) and per-document `n_links`."""
    roots = find_connected_components(edges.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    members = sets.join(link_counts, "set_id", "left").join(roots, "set_id", "left")
    members = materialize(
        members.select(
            F.col("set_id").alias("key"),
            F.coalesce("root", "set_id").alias("root"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            "least",
        ).where(F.col("n_links") > 0)
    )
    canonical = members.groupBy(F.col("root").alias("key")).agg(
        F.min("least").alias("leader")
    )
    joined = lookup_join(
        members,
        F.col("root"),
        materialize(canonical),
        "component",
        spread_by=F.col("key"),
    )
    return joined.select("key", "component.leader", "n_links")


@dataclass(frozen=True)
class _SimilarityJoin:
    """Executor-side join steps, each applied to a document block, a group or a pair of groups."""

    n: int
    percent: int
    sketch: CountMin

    def shingle_sets(self, block: pa.Table) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each document."""
        words = TokenizedTexts.of(block["text"], fold_case=True)
        starts, hashes = words.ngrams(self.n)
        sets = [
            _sorted_unique(hashes[a:b])
            for a, b in pairwise(np.searchsorted(starts, words.bounds))
        ]
        for short_doc_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.n)
        ):
            word_hashes = words.hashes[
                words.bounds[short_doc_idx] : words.bounds[short_doc_idx + 1]
            ]
            sets[short_doc_idx] = np.array(
                [xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
            )
        return sets

    def profile(self, block: pa.Table, merged_sketch: pa.Table) -> pa.Table:
        """Return each document's set size and, unless pruned, its shared shingles, rarest first."""
        sets = self.shingle_sets(block)
        sizes = [len(shingles) for shingles in sets]
        estimates = np.split(
            self.sketch.estimates(np.concatenate(sets), merged_sketch), np.cumsum(sizes)
        )
        set_columns = zip(*map(self._describe, sets, estimates))
        return pa.table(
            [block["doc_id"], block["hash"], sizes, *set_columns],
            schema=_PROFILE_SCHEMA,
        )

    def _describe(self, shingles: np.ndarray, counts: np.ndarray) -> tuple:
        n_shared = np.count_nonzero(counts > 1)
        if not n_shared or 100 * n_shared < self.percent * len(shingles):
            return None, None, None
        order = np.argsort(counts, kind="stable")[-n_shared:]
        shared = shingles[order].view(np.int64)
        counts = counts[order]
        # Exclude frequency outliers (edits and boilerplate) from the MinHash. Sets of very
        # different sizes go to different buckets, which bounds the size of a group's bitmap.
        median_count = int(counts[n_shared // 2])
        typical_shingles = shared[
            (counts > median_count / 2) & (counts < median_count * 2.0)
        ]
        bucket = int(typical_shingles.min()) ^ len(shingles).bit_length()
        return xxh3_128_digest(shingles.tobytes()), bucket, shared

    def group(self, members: pa.Table) -> pa.Table:
        """Build a group's shingle union, membership bitmap, and probe and index prefixes.

        For two linked sets, the overlap covers at least `percent` of the larger set and a fraction
        `2 * percent / (100 + percent)` of the smaller. Its rarest shingle sorts before the rest of
        the overlap, so it must be in the `probes` prefix of one and `indexed` prefix of the other.
        """
        tokens = flatten_column(members, "shared")
        sizes = members["n_shingles"].to_numpy()
        lengths = members["shared"].combine_chunks().value_lengths().to_numpy()
        member_indices = np.repeat(np.arange(len(members)), lengths)
        union, columns = np.unique(tokens, return_inverse=True)
        bitmap = np.zeros((len(members), len(union)), bool)
        bitmap[member_indices, columns] = True
        suffix_lengths = np.cumsum(lengths)[member_indices] - np.arange(len(tokens))
        thresholds = self.percent * sizes[member_indices]
        return pa.table(
            {
                "set_ids": [members["set_id"].to_pylist()],
                "sizes": [sizes],
                "copies": [members["copies"].to_numpy()],
                "union": [union],
                "bits": [np.packbits(bitmap).tobytes()],
                "probes": [_sorted_unique(tokens[100 * suffix_lengths >= thresholds])],
                "indexed": [
                    _sorted_unique(
                        tokens[(100 + self.percent) * suffix_lengths >= 2 * thresholds]
                    )
                ],
            }
        )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare group pairs, yielding a local component root and link count per linked set."""
        for batch in batches:
            results = []
            for query_row, target_row in zip(batch["queries"], batch["target"]):
                queries = _Group.of(query_row)
                target = _Group.of(target_row) if target_row.is_valid else queries
                adjacency = self._linked(queries, target)
                if adjacency is not None:
                    results.extend(_summarize_links(adjacency, queries, target))
            if results:
                yield pa.concat_batches(results)

    def _linked(self, queries: _Group, target: _Group) -> np.ndarray | None:
        """Return the query-by-member adjacency matrix, or None if the bound prunes the group."""
        _, query_cols, target_cols = np.intersect1d(
            queries.union, target.union, True, return_indices=True
        )
        query_bitmap = queries.members_with(query_cols)
        upper_bounds = query_bitmap.sum(axis=1)
        is_candidate = 100 * upper_bounds >= self.percent * np.maximum(
            queries.sizes, target.sizes.min()
        )
        if not is_candidate.any():
            return None
        overlaps = np.zeros((len(queries.sizes), len(target.sizes)), np.int64)
        overlaps[is_candidate] = (
            query_bitmap[is_candidate].astype(float)
            @ target.members_with(target_cols).T
        )
        union_sizes = queries.sizes[:, None] + target.sizes - overlaps
        return 100 * overlaps >= self.percent * union_sizes


@dataclass(frozen=True)
class _Group:
    """One output row of `_build_groups`, as arrays."""

    set_ids: pa.Array
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> _Group:
        arrays = (row[name].values.to_numpy() for name in ("sizes", "copies", "union"))
        return cls(
            row["set_ids"].values,
            *arrays,
            np.frombuffer(row["bits"].as_buffer(), np.uint8),
        )

    def members_with(self, columns: np.ndarray) -> np.ndarray:
        """Unpack the membership bitmap and select `columns`, given as indices into `union`."""
        shape = len(self.sizes), len(self.union)
        return np.unpackbits(self.bits, count=shape[0] * shape[1]).reshape(shape)[
            :, columns
        ]


def _summarize_links(
    adjacency: np.ndarray, queries: _Group, target: _Group
) -> Iterator[pa.RecordBatch]:
    """Reduce `adjacency` to a row per linked set, with its component's first query as the root."""
    n_queries = len(queries.sizes)
    query_roots = np.arange(n_queries)
    prev_roots = None
    while not np.array_equal(query_roots, prev_roots):
        target_roots = np.where(adjacency, query_roots[:, None], n_queries).min(axis=0)
        query_roots, prev_roots = (
            np.minimum(
                query_roots[query_roots],
                np.where(adjacency, target_roots, n_queries).min(axis=1),
            ),
            query_roots,
        )

    if target is queries:
        sides = [
            (
                queries,
                query_roots,
                adjacency @ queries.copies - adjacency.diagonal() * queries.copies,
            )
        ]
    else:
        sides = [
            (queries, query_roots, adjacency @ target.copies),
            (target, target_roots, queries.copies @ adjacency),
        ]
    for group, roots, link_counts in sides:
        rows = np.flatnonzero(link_counts)
        set_ids = group.set_ids.take(rows)
        root_ids = queries.set_ids.take(roots[rows])
        yield pa.record_batch(
            {"set_id": set_ids, "root": root_ids, "links": link_counts[rows]}
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. `np.unique` hashes first and is several times slower at this size."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
