"""Language-model scoring with a word-level probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). A context is the last few tokens
before a position. It becomes a state of the tree if it is frequent enough and its next-token
distribution diverges from that of its shorter suffix. A token is scored in the state of its longest
retained suffix, which backs off to shorter suffixes for rarely seen tokens.

Every context is counted and evaluated, so the number of states grows with the corpus. States are
stored in a DataFrame as *branches*: a root context and all longer contexts ending in it, sharded by
the root's hash. A context so frequent that its branch would overflow a shard belongs to the *trunk*
instead, and its children become branch roots. Only the few trunk states are broadcast; their
next-token counts are sharded by token. The partitioning does not affect scores.

Tokens are 64-bit hashes of words with A-Z lowercased, plus one end token per text. When shuffled to
a branch, the most frequent tokens are dictionary-encoded in two bytes and the rest sent in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm import blocks
from isotherm.llm.blocks import (
    BlockedCorpus,
    to_binary_arrays,
    pack_shard_messages,
    unpack_column,
)
from isotherm.llm.steps import materialize
from isotherm.llm.words import (
    TokenizedTexts,
    iter_chunks,
    extend,
    splitmix64_finalize,
    text_bytes,
)

_ROOT = 0
# The end token of one text also serves as the start context of the next.
_END_TOKEN = np.uint64(1)
_NO_TOKEN = np.uint64(0)
# Tokens with their contexts are several times the size of the text, so they are shuffled in rounds,
# each of which releases its shuffle files. Training is split by shard, and scoring by block.
_TRAINING_ROUNDS = 3
_SCORING_ROUNDS = 8
_BRANCH_ARRAYS = ("contexts", "backoffs", "pairs", "chances")
_TOP_ARRAYS = ("top", "total", "parent", "needed", "owner", "token", "count")
# Dtypes of the message arrays that do not hold uint64 hashes.
_ARRAY_DTYPES = {
    **dict.fromkeys(("state", "parent", "owner", "weight"), np.int32),
    **dict.fromkeys(("count", "total"), np.int64),
    **dict.fromkeys(("value", "backoffs", "chances"), np.float64),
    **dict.fromkeys(("listed", "needed"), np.bool_),
}
_REPLY_SCHEMA = "shard long, value binary, listed binary, block long"
_HINT_BITS = 18
# Escape code for tokens that are not in the codebook.
_RARE_TOKEN_CODE = np.iinfo(np.uint16).max
# Text is tokenized in chunks small enough for their arrays to fit in the CPU cache.
_PIECE_BYTES = 256 * 1024


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing parameters for a suffix tree.

    A context has at most `max_depth` tokens and must precede at least `min_share` of all tokens.
    Its explicit successors are the tokens that followed it at least `min_count` times, with each
    count reduced by `discount`. It is retained if its total log-likelihood gain over its parent
    exceeds `min_gain` nats per explicit successor.

    By default there is no minimum share, so pruning depends only on divergence. A context seen
    fewer than `min_count` times has no explicit successors and therefore cannot diverge.
    """

    max_depth: int = 4
    min_share: float = 0.0
    min_count: int = 2
    discount: float = 0.9
    min_gain: float = 2.0


class _HashIndex:
    """Index of distinct hashes, bucketed by their low bits with a fallback index for collisions."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._mask = (1 << (3 * len(keys)).bit_length()) - 1
        buckets = keys.view(np.int64) & self._mask
        indices = np.arange(len(keys), dtype=np.int32)
        self._table = np.full(self._mask + 1, -1, np.int32)
        self._table[buckets] = indices
        collisions = np.flatnonzero(self._table.take(buckets) != indices)
        self._displaced = np.append(collisions, -1)
        self._index = pd.Index(keys[collisions])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or -1 if it is missing."""
        indices = self._table.take(hashes.view(np.int64) & self._mask).astype(np.int64)
        if len(self._keys):
            collisions = np.flatnonzero(
                (self._keys.take(indices) != hashes) & (indices >= 0)
            )
            indices[collisions] = self._displaced[
                self._index.get_indexer(hashes[collisions])
            ]
        return indices


@dataclass(frozen=True)
class _StateTokenPairs:
    """The distinct (state, token) pairs in a token sequence, sorted by shard.

    `levels` holds, per context length, the positions that reach a state and their pair indices.
    """

    shards: np.ndarray
    states: np.ndarray
    tokens: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _TrunkTraversal:
    """The result of matching the context of each token position against the trunk.

    `reached` holds, per context length starting at 1, the positions in an active state and those
    states. `parents` holds each position's deepest active state, and `tops` its branch root, the
    first context outside the trunk. `depths` holds that context's length, or 0 if there is none.
    """

    tokens: np.ndarray
    reached: list[tuple[np.ndarray, np.ndarray]]
    parents: np.ndarray
    tops: np.ndarray
    depths: np.ndarray

    def columns(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Return the paths at `positions`: branch root (`top`), preceding tokens and next `token`."""
        return {"top": self.tops[positions], **self.spelled(positions, self.tokens)}

    def spelled(
        self, positions: np.ndarray, symbols: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Encode the path tokens as `symbols`, which must preserve `_END_TOKEN` and `_NO_TOKEN`."""
        max_depth = len(self.reached)
        depths = self.depths[positions]
        columns = {"token": symbols[positions]}
        starts = positions - depths
        preceding = symbols[starts]
        can_extend = np.ones(len(positions), bool)
        for offset, name in enumerate(_preceding_token_columns(max_depth), 1):
            can_extend &= (depths <= max_depth - offset) & (
                preceding != int(_END_TOKEN)
            )
            columns[name] = preceding = np.roll(symbols, offset)[starts] * can_extend
        return columns


@dataclass(frozen=True)
class _BranchPaths:
    """The paths from the trunk into branches for a token sequence, sorted by shard.

    `sent` holds representative positions: `places[i]` has the same path as `sent[numbers[i]]`.
    """

    shards: np.ndarray
    sent: np.ndarray
    places: np.ndarray
    numbers: np.ndarray


@dataclass(frozen=True)
class _BranchLevel:
    """A shard's contexts at one depth below the trunk. `owners` maps successors to contexts."""

    keys: np.ndarray
    parents: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    retained: np.ndarray
    owners: np.ndarray
    successors: dict[str, np.ndarray]


@dataclass(frozen=True)
class _TrunkStates:
    """Trunk arrays indexed by state id, where 0 is the empty context and `active` is suffix-closed.

    A frequent word's pairs are salted across shards in proportion to its frequency. `salts` holds
    that shard count at the state whose context is that single word. `coded` maps codes to tokens.
    """

    keys: np.ndarray
    parents: np.ndarray
    salts: np.ndarray
    active: np.ndarray
    n_shards: int
    max_depth: int
    coded: np.ndarray = field(default_factory=lambda: np.array([_NO_TOKEN, _END_TOKEN]))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def _codes(self) -> _HashIndex:
        return _HashIndex(self.coded)

    @cached_property
    def _hints(self) -> np.ndarray:
        """A bitmap of the key prefixes in the trunk, used as a prefilter to skip most lookups."""
        return (
            np.bincount(_leading_bits(self.keys, _HINT_BITS), minlength=1 << _HINT_BITS)
            > 0
        )

    def walk(self, tokens: np.ndarray) -> _TrunkTraversal:
        roots = splitmix64_finalize(np.roll(tokens, 1))
        parents = np.full(len(tokens), _ROOT, np.int32)
        depths = np.full(len(tokens), min(self.max_depth, 1), np.int16)
        reached = []
        positions = np.flatnonzero(self._hints[_leading_bits(roots, _HINT_BITS)])
        keys = np.zeros(len(positions), np.uint64)
        for depth in range(self.max_depth):
            positions, _, keys = _extend_contexts(tokens, positions, keys, depth)
            states = self._index.get_indexer(keys)
            roots[positions], depths[positions] = keys, np.where(
                states < 0, depth + 1, 0
            )
            active = (states > _ROOT) & self.active[states]
            positions, keys = positions[active], keys[active]
            parents[positions] = states[active]
            reached.append((positions, states[active]))
        return _TrunkTraversal(tokens, reached, parents, roots, depths)

    def pairs(self, traversal: _TrunkTraversal) -> _StateTokenPairs:
        codes, vocabulary = pd.factorize(traversal.tokens)
        distinct = [np.arange(len(vocabulary)) << 32]
        levels = [(np.arange(len(codes)), codes)]
        for positions, states in traversal.reached:
            pair_ids, level_pairs = pd.factorize(codes[positions] << 32 | states)
            levels.append((positions, pair_ids + sum(map(len, distinct))))
            distinct.append(level_pairs)
        return self._by_shard(vocabulary, np.concatenate(distinct), levels)

    def pairs_of(self, states: np.ndarray, tokens: np.ndarray) -> _StateTokenPairs:
        """Deduplicate the given (state, token) pairs and return them as a single level."""
        codes, vocabulary = pd.factorize(tokens)
        pair_ids, distinct = pd.factorize(codes << 32 | states)
        return self._by_shard(vocabulary, distinct, [(np.arange(len(codes)), pair_ids)])

    def paths(
        self, traversal: _TrunkTraversal, round_number: int | None = None
    ) -> _BranchPaths:
        """Return the paths into all branches, or into those of one training round (1-based).

        The first `n_shards` shards belong to the trunk, followed by `n_shards` per round. Paths are
        deduplicated for skewed shards, which would receive more than twice their share of the text.
        """
        n_slots = self.n_shards * _TRAINING_ROUNDS
        prefixes = _leading_bits(traversal.tops, 32)
        selected = traversal.depths > 0
        if round_number is not None:
            selected &= prefixes * _TRAINING_ROUNDS >> 32 == round_number - 1
        positions = np.flatnonzero(selected)
        # A key's upper 32 bits determine its shard, so this sorts by shard and then by branch.
        prefixes, positions = _sort_pairs(prefixes[positions], positions)
        slots = prefixes * n_slots >> 32

        sizes = np.diff(np.searchsorted(slots, np.arange(n_slots + 1)))
        skewed = np.flatnonzero(
            np.repeat(sizes > 2 * len(traversal.tokens) / n_slots, sizes)
        )
        path_ids, unique_rows = _factorize(
            reduce(extend, traversal.columns(positions[skewed]).values())
        )
        is_sent = np.ones(len(positions), bool)
        is_sent[skewed] = unique_rows[path_ids] == np.arange(len(skewed))
        ranks = np.cumsum(is_sent) - 1
        ranks[skewed] = ranks[skewed[unique_rows[path_ids]]]
        return _BranchPaths(
            self.n_shards + slots[is_sent], positions[is_sent], positions, ranks
        )

    def path_parcels(
        self,
        traversal: _TrunkTraversal,
        paths: _BranchPaths,
        **extra_arrays: np.ndarray,
    ) -> pa.Table:
        """Pack the representative paths into one message per shard, for `path_tokens` to decode."""
        columns = traversal.spelled(
            paths.sent, self._codes.find(traversal.tokens).astype(np.uint16)
        )
        shard_starts = np.flatnonzero(np.diff(paths.shards, prepend=-1))
        bounds = np.append(shard_starts, len(paths.sent))
        starts = paths.sent - traversal.depths[paths.sent]
        packed = to_binary_arrays(
            _cast_arrays({"top": traversal.tops[paths.sent]}) | columns, bounds
        )
        for offset, (name, codes) in enumerate(columns.items()):
            rare = np.flatnonzero(codes == _RARE_TOKEN_CODE)
            tokens = traversal.tokens[
                starts[rare] - offset if offset else paths.sent[rare]
            ]
            packed |= to_binary_arrays(
                {f"rare_{name}": tokens}, np.searchsorted(rare, bounds)
            )
        packed |= to_binary_arrays(_cast_arrays(extra_arrays), bounds)
        return pa.table({"shard": paths.shards[shard_starts], **packed})

    def path_tokens(self, messages: pa.Table, name: str) -> np.ndarray:
        codes = unpack_column(messages, name, np.uint16)
        tokens = self.coded.take(codes, mode="clip")
        tokens[np.flatnonzero(codes == _RARE_TOKEN_CODE)] = _unpack_array(
            messages, f"rare_{name}"
        )
        return tokens

    def _by_shard(
        self, vocabulary: np.ndarray, packed_pairs: np.ndarray, levels: list
    ) -> _StateTokenPairs:
        """Sort pairs by shard. Each has a word id in its upper 32 bits and a state in the lower."""
        word_ids = packed_pairs >> 32
        states = packed_pairs.astype(np.int32)
        word_states = self._index.get_indexer(splitmix64_finalize(vocabulary))
        salts = np.where(word_states > _ROOT, self.salts[word_states], 1)
        base_shards = (vocabulary % np.uint64(self.n_shards)).view(np.int64)
        shards = (base_shards[word_ids] + states % salts[word_ids]) % self.n_shards
        shards, order = _sort_pairs(shards, np.arange(len(shards)))
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        reindexed_levels = [
            (positions, ranks[pair_ids]) for positions, pair_ids in levels
        ]
        return _StateTokenPairs(
            shards, states[order], vocabulary[word_ids[order]], reindexed_levels
        )


@dataclass(frozen=True)
class SuffixTree:
    """A trained model. `successors` holds the `count` of each `token` after each trunk `state`.

    `branches` holds the other retained `contexts` as hashes with their `backoffs`, and hashed
    (context, token) `pairs` with their probabilities (`chances`). Rows of both are packed messages.
    """

    states: _TrunkStates
    totals: np.ndarray
    backoffs: np.ndarray
    successors: DataFrame
    branches: DataFrame
    vocabulary_size: int
    discount: float

    @property
    def train_tokens(self) -> int:
        return int(self.totals[_ROOT])

    @property
    def n_states(self) -> int:
        (n_bytes,) = self.branches.agg(
            F.zeroifnull(F.sum(F.octet_length("contexts")))
        ).first()
        return int(self.states.active.sum()) + n_bytes // self.states.keys.itemsize

    def score(self, docs: DataFrame, file: Column | None = None) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities for each row's text.

        `score` uses the full tree, and `base_score` only its root: add-one smoothing over the
        training tokens and one unknown token. Texts are not truncated, and a null or empty text is
        just its end token. Rows are scored independently, so ids may be null or duplicated. Other
        columns are ignored, and empty input returns no rows.

        If `docs` is read directly from files, pass `_metadata.file_path` as `file` so that each
        scoring round opens only its own subset of the files.
        """
        parts = BlockedCorpus.in_parts(docs, _SCORING_ROUNDS, file)
        trunk_bc = docs.sparkSession.sparkContext.broadcast(
            (self.states, self.totals, self.backoffs)
        )
        root_total = self.train_tokens + self.vocabulary_size + 1
        discount = self.discount
        n_shards = self.states.n_shards
        max_depth = self.states.max_depth

        def build_requests(block: pa.Table) -> pa.Table:
            states = trunk_bc.value[0]
            traversal = states.walk(_tokenize(block["text"])[0])
            pairs = states.pairs(traversal)
            paths = states.paths(traversal)
            trunk_requests = _pack_messages(
                pairs.shards, state=pairs.states, token=pairs.tokens
            )
            branch_requests = states.path_parcels(traversal, paths)
            requests = pa.concat_tables(
                [branch_requests, trunk_requests], promote_options="default"
            )
            return requests.append_column(
                "block", pa.repeat(block["block"][0], len(requests))
            )

        def handle_requests(
            key: tuple[pa.Scalar, ...], requests: pa.Table, model_shard: pa.Table
        ) -> pa.Table:
            if key[0].as_py() < n_shards:
                return _look_up_pairs(requests, model_shard, "count")
            return _score_branch_paths(requests, model_shard, trunk_bc.value[0])

        def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            states, totals, backoffs = trunk_bc.value
            tokens, doc_starts = _tokenize(block["text"])
            traversal = states.walk(tokens)
            pairs = states.pairs(traversal)
            paths = states.paths(traversal)
            counts, factors = np.split(
                _unpack_array(replies, "value"), [len(pairs.states)]
            )
            is_explicit = _unpack_array(replies, "listed")[len(pairs.states) :]
            (_, root_pair_ids), *deeper_levels = pairs.levels
            base_probs = (counts[root_pair_ids] + 1) / root_total
            probs = base_probs.copy()
            for positions, pair_ids in deeper_levels:
                count = counts[pair_ids]
                state = pairs.states[pair_ids]
                discounted = (count - discount) / totals[state]
                fallback = backoffs[state] * probs[positions]
                probs[positions] = np.where(count > 0, discounted, fallback)
            trunk_factors = np.where(is_explicit[paths.numbers], 1, probs[paths.places])
            probs[paths.places] = factors[paths.numbers] * trunk_factors
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": np.diff(doc_starts, append=len(tokens)),
                    "n_known": np.add.reduceat(
                        counts[root_pair_ids] > 0, doc_starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(np.log10(base_probs), doc_starts),
                    "score": np.add.reduceat(np.log10(probs), doc_starts),
                }
            )

        # Replicate each shard to spread the load when the corpus is larger than the training text.
        n_replicas = max(
            round(blocks.shard_count(sum(part.n_bytes for part in parts)) / n_shards), 1
        )
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        model_shards = self.successors.unionByName(
            self.branches, allowMissingColumns=True
        )
        model_shards = model_shards.withColumn("lane", replica_ids)

        def score_round(part: BlockedCorpus) -> DataFrame:
            requests = part.apply(
                build_requests,
                f"{_message_schema(*_path_columns(max_depth), 'state')}, block long",
            )
            # Cogroup keys match only if they have the same types on both sides.
            requests = requests.withColumn(
                "lane", (F.col("block") % n_replicas).cast("int")
            )
            replies = (
                requests.groupBy("shard", "lane")
                .cogroup(model_shards.groupBy("shard", "lane"))
                .applyInArrow(handle_requests, _REPLY_SCHEMA)
            )
            return part.apply_with(
                replies,
                score_block,
                "doc_id long, n_tokens long, n_known long, base_score double, score double",
            )

        return reduce(
            DataFrame.union, (materialize(score_round(part)) for part in parts)
        )


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Train a tree from exact counts over the `text` column of `docs`; no other column is read.

    Duplicate rows are each counted, and null text is treated as empty. A tree trained on no rows
    has only the unknown token and scores every text as 0.
    """
    if not 0 < settings.discount < settings.min_count or settings.min_share < 0:
        raise ValueError(
            "min_share must be 0 or more, and the discount between 0 and min_count"
        )
    n_bytes = blocks.corpus_bytes(docs)
    # Coalesce small files, since map-side aggregation is more effective with more text per task.
    texts = docs.select(text_bytes().alias("text")).coalesce(
        blocks.block_count(n_bytes)
    )
    states = _find_trunk_states(texts, settings.max_depth, blocks.shard_count(n_bytes))
    counts = materialize(_count_successors(texts, states, settings.min_count))

    rare_total = F.sum(F.when(F.isnull("token"), F.col("count")).otherwise(0))
    sums = counts.groupBy("state").agg(F.sum("count"), F.count("token"), rare_total)
    totals, n_explicit, rare_totals = _index_by_state(sums, len(states.keys))
    vocabulary_size = int(n_explicit[_ROOT])
    successors = counts.where(F.isnotnull("token"))
    probs = _compute_trunk_probabilities(
        successors, states.parents, totals, vocabulary_size, settings.discount
    )
    explicit_mass, parent_mass, gains = _index_by_state(
        _compare_with_parents(probs), len(states.keys)
    )
    backoffs = (1 - explicit_mass) / (1 - parent_mass)
    gains += rare_totals * np.log(backoffs)
    min_total = float(settings.min_share * totals[_ROOT])
    retained = (totals >= min_total) & (gains > settings.min_gain * n_explicit)

    states = replace(states, coded=_build_token_codebook(successors, totals[_ROOT]))
    branch_shards = _grow_branches(texts, states, settings, min_total)
    trunk = materialize(_pack_by_shard(probs))
    roots = materialize(
        _prune_branch_roots(branch_shards, trunk, states, settings, min_total)
    )
    branches = branch_shards.select("shard", *_BRANCH_ARRAYS).unionByName(
        roots.drop("parents")
    )
    retained[roots.select(F.explode("parents")).distinct().toArrow()[0].to_numpy()] = (
        True
    )
    retained[_ROOT] = True
    for _ in range(settings.max_depth):
        retained[states.parents[retained]] = True

    successors = materialize(_filter_successors(trunk, retained))
    states = replace(states, active=retained)
    return SuffixTree(
        states,
        totals,
        backoffs,
        successors,
        branches,
        vocabulary_size,
        settings.discount,
    )


def _find_trunk_states(texts: DataFrame, max_depth: int, n_shards: int) -> _TrunkStates:
    """Find all contexts with a shard's share of the tokens, and some with at least half of it.

    Each chunk reports only contexts that exceed half that share locally. Unreported counts then sum
    to at most half the share overall, so the reported counts must make up the other half.
    """
    half_share = 0.5 / (n_shards * _TRAINING_ROUNDS)

    def count_frequent_contexts(tokens: np.ndarray) -> Iterator[pa.Table]:
        yield pa.table({"key": [0], "parent": [0], "count": [len(tokens)]})
        positions = np.arange(len(tokens))
        keys = np.zeros_like(tokens)
        for depth in range(max_depth):
            positions, parent_keys, keys = _extend_contexts(
                tokens, positions, keys, depth
            )
            # A key can be frequent only if its prefix is, and prefixes are cheaper to count.
            prefixes = _leading_bits(keys, 16)
            candidates = np.flatnonzero(
                (np.bincount(prefixes) > half_share * len(tokens))[prefixes]
            )
            positions = positions[candidates]
            parent_keys = parent_keys[candidates]
            keys = keys[candidates]
            key_ids, distinct = pd.factorize(keys)
            counts = np.bincount(key_ids)
            parents = np.empty_like(distinct)
            parents[key_ids] = parent_keys
            frequent = counts > half_share * len(tokens)
            key = distinct[frequent].view(np.int64)
            parent = parents[frequent].view(np.int64)
            yield pa.table({"key": key, "parent": parent, "count": counts[frequent]})
            positions = positions[frequent[key_ids]]
            keys = keys[frequent[key_ids]]

    chunk_counts = _map_chunks(
        texts, count_frequent_contexts, "key long, parent long, count long"
    )
    merged_counts = materialize(
        chunk_counts.groupBy("key").agg(F.min("parent"), F.sum("count").alias("count"))
    )
    (n_tokens,) = merged_counts.agg(F.greatest(F.max("count"), F.lit(1))).first()
    heavy_hitters = merged_counts.where(
        (F.col("key") != 0) & (F.col("count") >= half_share * n_tokens)
    )
    keys, parents, counts = (
        np.append(0, column.to_numpy())
        for column in heavy_hitters.toArrow().sort_by("key").columns
    )
    salts = np.maximum(np.ceil(counts / n_tokens * n_shards), 1).astype(np.int64)
    parents = pd.Index(keys).get_indexer(parents)
    active = np.ones(len(keys), bool)
    return _TrunkStates(
        keys.view(np.uint64), parents, salts, active, n_shards, max_depth
    )


def _count_successors(
    texts: DataFrame, states: _TrunkStates, min_count: int
) -> DataFrame:
    """Count each `token` after each `state`. Below the root, rare tokens are summed under null."""
    states_bc = texts.sparkSession.sparkContext.broadcast(states)

    def count_pairs(tokens: np.ndarray) -> Iterator[pa.Table]:
        pairs = states_bc.value.pairs(states_bc.value.walk(tokens))
        counts = np.bincount(np.concatenate([pair_ids for _, pair_ids in pairs.levels]))
        yield _pack_messages(
            pairs.shards, state=pairs.states, token=pairs.tokens, weight=counts
        )

    def merge_counts(messages: pa.Table) -> pa.Table:
        codes, vocabulary = pd.factorize(
            _unpack_array(messages, "token").view(np.int64)
        )
        pair_ids, distinct = pd.factorize(
            codes << 32 | _unpack_array(messages, "state")
        )
        counts = np.bincount(pair_ids, _unpack_array(messages, "weight")).astype(
            np.int64
        )
        state = distinct.astype(np.int32)
        is_explicit = (counts >= min_count) | (state == _ROOT)
        rare_totals = np.bincount(state[~is_explicit], counts[~is_explicit]).astype(
            np.int64
        )
        states_with_rare = np.flatnonzero(rare_totals).astype(np.int32)
        tokens = [
            vocabulary[distinct[is_explicit] >> 32],
            pa.nulls(len(states_with_rare), pa.int64()),
        ]
        merged = {
            "state": np.append(state[is_explicit], states_with_rare),
            "token": pa.chunked_array(tokens, pa.int64()),
            "count": np.append(counts[is_explicit], rare_totals[states_with_rare]),
        }
        return pa.table(
            {"shard": pa.repeat(messages["shard"][0], len(merged["state"])), **merged}
        )

    chunk_counts = _map_chunks(
        texts, count_pairs, _message_schema("state", "token", "weight")
    )
    schema = "shard long, state int, token long, count long"
    return chunk_counts.groupBy("shard").applyInArrow(merge_counts, schema)


def _build_token_codebook(successors: DataFrame, n_tokens: float) -> np.ndarray:
    """Return the special tokens, which are their own codes, then the most frequent words that fit."""
    words = successors.where(
        (F.col("state") == _ROOT) & ~F.col("token").between(0, int(_END_TOKEN))
    )
    # At most a million words can pass this threshold, regardless of vocabulary size.
    frequent = words.where(F.col("count") >= float(n_tokens) / 1e6)
    top_words = (
        frequent.orderBy(F.desc("count"), "token")
        .limit(_RARE_TOKEN_CODE - 2)
        .select("token")
    )
    return np.append(
        [_NO_TOKEN, _END_TOKEN], top_words.toArrow()[0].to_numpy().view(np.uint64)
    )


def _compute_trunk_probabilities(
    successors: DataFrame,
    parents: np.ndarray,
    totals: np.ndarray,
    vocabulary_size: int,
    discount: float,
) -> DataFrame:
    """Add each state's `parent` to `successors`, along with P(token | state) as `value`."""
    tree = pa.table(
        {"state": np.arange(len(parents)), "parent": parents, "total": totals}
    )
    count, total = F.col("count"), F.col("total")
    root_prob = F.when(
        F.col("state") == _ROOT, (count + 1) / (total + vocabulary_size + 1)
    )
    joined = successors.join(
        F.broadcast(successors.sparkSession.createDataFrame(tree)), "state"
    )
    return joined.withColumn("value", root_prob.otherwise((count - discount) / total))


def _compare_with_parents(probs: DataFrame) -> DataFrame:
    """Sum probability, parent probability and gain in nats over each state's explicit successors."""
    parent_probs = probs.selectExpr("state AS parent", "token", "value AS inherited")
    prob = F.col("value")
    parent_prob = F.col("inherited")
    gain = F.sum(F.col("count") * F.log(prob / parent_prob)).alias("gain")
    return (
        probs.where(F.col("state") != _ROOT)
        .join(parent_probs.hint("merge"), ["parent", "token"])
        .groupBy("state")
        .agg(F.sum(prob).alias("own"), F.sum(parent_prob).alias("inherited"), gain)
    )


def _grow_branches(
    texts: DataFrame, states: _TrunkStates, settings: TreeSettings, min_total: float
) -> DataFrame:
    """Build one message of branches per shard, with roots separate since they depend on the trunk.

    Each root (`top`) has a `total`, a `parent` in the trunk, and a `needed` flag set if a child is
    retained. Each explicit successor `token` of a root has a `count` and the root's index as `owner`.
    """
    states_bc = texts.sparkSession.sparkContext.broadcast(states)

    def count_paths(round_number: int, tokens: np.ndarray) -> Iterator[pa.Table]:
        traversal = states_bc.value.walk(tokens)
        paths = states_bc.value.paths(traversal, round_number)
        parents = traversal.parents[paths.sent]
        weights = np.bincount(paths.numbers)
        yield states_bc.value.path_parcels(
            traversal, paths, parent=parents, weight=weights
        )

    def build_shard(messages: pa.Table) -> pa.Table:
        roots, *_ = levels = list(
            _evaluate_levels(messages, states_bc.value, settings, min_total)
        )
        for level, parent_level in pairwise(reversed(levels)):
            parent_level.retained[level.parents[level.retained]] = True
        level_arrays = [
            _branch_arrays(level, level.retained & (level is not roots))
            for level in levels
        ]
        arrays = [
            *map(np.concatenate, zip(*level_arrays)),
            roots.keys,
            roots.totals,
            roots.parents,
            roots.retained,
        ]
        arrays += [roots.owners, roots.successors["token"], roots.successors["count"]]
        return _pack_single_message(
            messages, **dict(zip(_BRANCH_ARRAYS + _TOP_ARRAYS, arrays))
        )

    path_schema = _message_schema(
        *_path_columns(settings.max_depth), "parent", "weight"
    )
    schema = _message_schema(*_BRANCH_ARRAYS, *_TOP_ARRAYS)
    rounds = (
        _map_chunks(texts, partial(count_paths, n + 1), path_schema)
        for n in range(_TRAINING_ROUNDS)
    )
    branch_shards = (
        materialize(paths.groupBy("shard").applyInArrow(build_shard, schema))
        for paths in rounds
    )
    return reduce(DataFrame.union, branch_shards)


def _evaluate_levels(
    messages: pa.Table, trunk: _TrunkStates, settings: TreeSettings, min_total: float
) -> Iterator[_BranchLevel]:
    """Count the contexts on a shard's paths and test all but the roots against their parents.

    A token never follows a context more often than it follows that context's suffix. A context's
    explicit successors are thus a subset of its parent's, and if it has none, neither it nor any
    descendant can diverge.
    """
    keys, weights, parents = (
        _unpack_array(messages, name) for name in ("top", "weight", "parent")
    )
    tokens = trunk.path_tokens(messages, "token")
    rows = candidates = np.arange(len(keys))
    parent_probs = np.full(len(keys), np.nan)
    for name in [*_preceding_token_columns(settings.max_depth), None]:
        pair_ids, pair_rows = _factorize(
            extend(keys[candidates], tokens[rows[candidates]])
        )
        counts = np.bincount(pair_ids, weights[rows[candidates]]).astype(np.int64)
        is_explicit = counts >= settings.min_count
        pair_rows = candidates[pair_rows[is_explicit]]
        context_ids, context_rows = _factorize(keys[pair_rows])
        context_rows = pair_rows[context_rows]

        states = _HashIndex(keys[context_rows]).find(keys)
        totals = np.bincount(states + 1, weights[rows])[1:].astype(np.int64)
        successors = {
            "token": tokens[rows[pair_rows]],
            "count": counts[is_explicit],
            "above": parent_probs[pair_rows],
        }
        level = _judge(
            keys[context_rows],
            parents[context_rows],
            totals,
            context_ids,
            successors,
            settings,
            min_total,
        )
        yield level

        if name:
            pair_probs = np.zeros(len(counts))
            probs = np.zeros(len(keys))
            pair_probs[is_explicit] = level.successors["value"]
            probs[candidates] = pair_probs[pair_ids]
            preceding = trunk.path_tokens(messages, name)[rows]
            extendable = np.flatnonzero((preceding != _NO_TOKEN) & (states >= 0))
            rows = rows[extendable]
            keys = extend(keys[extendable], preceding[extendable])
            parents = states[extendable]
            parent_probs = probs[extendable]
            candidates = np.flatnonzero(parent_probs > 0)


def _judge(
    keys: np.ndarray,
    parents: np.ndarray,
    totals: np.ndarray,
    context_ids: np.ndarray,
    successors: dict[str, np.ndarray],
    settings: TreeSettings,
    min_total: float,
) -> _BranchLevel:
    """Mark the contexts to retain, using each successor's `count` and parent probability (`above`)."""
    counts = successors["count"]
    parent_probs = successors["above"]
    probs = (counts - settings.discount) / totals[context_ids]
    sum_by_state = partial(np.bincount, context_ids, minlength=len(totals))
    backoffs = (1 - sum_by_state(probs)) / (1 - sum_by_state(parent_probs))
    gains = (totals - sum_by_state(counts)) * np.log(backoffs)
    gains += sum_by_state(counts * np.log(probs / parent_probs))
    retained = (totals >= min_total) & (gains > settings.min_gain * sum_by_state())
    return _BranchLevel(
        keys,
        parents,
        totals,
        backoffs,
        retained,
        context_ids,
        {**successors, "value": probs},
    )


def _branch_arrays(level: _BranchLevel, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the `_BRANCH_ARRAYS` for the contexts selected by `mask`."""
    rows = np.flatnonzero(mask[level.owners])
    pairs = extend(level.keys[level.owners[rows]], level.successors["token"][rows])
    return (
        level.keys[mask],
        level.backoffs[mask],
        pairs,
        level.successors["value"][rows],
    )


def _prune_branch_roots(
    branch_shards: DataFrame,
    trunk: DataFrame,
    states: _TrunkStates,
    settings: TreeSettings,
    min_total: float,
) -> DataFrame:
    """Return each shard's branch roots that diverge or have a retained child, with their `parents`.

    Each shard looks up its tokens' probabilities in the trunk, as a text block does in scoring.
    """
    states_bc = branch_shards.sparkSession.sparkContext.broadcast(states)

    def get_parent_pairs(roots: pa.Table) -> _StateTokenPairs:
        parents = _unpack_array(roots, "parent")[_unpack_array(roots, "owner")]
        return states_bc.value.pairs_of(parents, _unpack_array(roots, "token"))

    def build_requests(roots: pa.Table) -> pa.Table:
        pairs = get_parent_pairs(roots)
        messages = _pack_messages(pairs.shards, state=pairs.states, token=pairs.tokens)
        return messages.append_column(
            "block", pa.repeat(roots["shard"][0], len(messages))
        )

    def prune_roots(roots: pa.Table, replies: pa.Table) -> pa.Table:
        keys, totals, parents, has_retained_child, context_ids, tokens, counts = (
            _unpack_array(roots, name) for name in _TOP_ARRAYS
        )
        ((_, pair_ids),) = get_parent_pairs(roots).levels
        parent_probs = _unpack_array(replies.sort_by("shard"), "value")[pair_ids]
        successors = {"token": tokens, "count": counts, "above": parent_probs}
        level = _judge(
            keys, parents, totals, context_ids, successors, settings, min_total
        )
        retained = level.retained | has_retained_child
        message = _pack_single_message(
            roots, **dict(zip(_BRANCH_ARRAYS, _branch_arrays(level, retained)))
        )
        return message.append_column(
            "parents", pa.array([np.unique(parents[retained])])
        )

    by_shard = branch_shards.select("shard", *_TOP_ARRAYS).groupBy("shard")
    trunk_requests = by_shard.applyInArrow(
        build_requests, f"{_message_schema('state', 'token')}, block long"
    )
    replies = (
        trunk_requests.groupBy("shard")
        .cogroup(trunk.drop("count").groupBy("shard"))
        .applyInArrow(
            lambda requests, model_shard: _look_up_pairs(
                requests, model_shard, "value"
            ),
            _REPLY_SCHEMA,
        )
    )
    schema = f"{_message_schema(*_BRANCH_ARRAYS)}, parents array<int>"
    return by_shard.cogroup(replies.groupBy("block")).applyInArrow(prune_roots, schema)


def _index_by_state(sums: DataFrame, n_states: int) -> np.ndarray:
    """Collect the columns after `state` as dense rows indexed by state, zero-filling missing ones."""
    states, *columns = (
        column.to_numpy() for column in materialize(sums).toArrow().columns
    )
    dense = np.zeros((len(columns), n_states))
    dense[:, states] = columns
    return dense


def _pack_by_shard(probs: DataFrame) -> DataFrame:
    """Pack each shard into one row of arrays, since every scoring round shuffles them again."""
    names = ("state", "token", "count", "value")

    def pack(rows: pa.Table) -> pa.Table:
        return _pack_single_message(
            rows, **{name: rows[name].to_numpy() for name in names}
        )

    return (
        probs.select("shard", *names)
        .groupBy("shard")
        .applyInArrow(pack, _message_schema(*names))
    )


def _filter_successors(trunk: DataFrame, retained: np.ndarray) -> DataFrame:
    """Filter the messages in `trunk` down to the counts of the `retained` states."""
    names = ("state", "token", "count")

    def filter_shard(model_shard: pa.Table) -> pa.Table:
        mask = retained[_unpack_array(model_shard, "state")]
        return _pack_single_message(
            model_shard,
            **{name: _unpack_array(model_shard, name)[mask] for name in names},
        )

    return (
        trunk.select("shard", *names)
        .groupBy("shard")
        .applyInArrow(filter_shard, _message_schema(*names))
    )


def _look_up_pairs(requests: pa.Table, model_shard: pa.Table, name: str) -> pa.Table:
    """Look up each requested (state, token) pair in the array `name`, returning zero if missing."""
    codes, vocabulary = pd.factorize(_unpack_array(model_shard, "token"))
    pairs = pd.Index(codes << 32 | _unpack_array(model_shard, "state"))
    word_ids = _HashIndex(vocabulary).find(_unpack_array(requests, "token"))
    rows = pairs.get_indexer(word_ids << 32 | _unpack_array(requests, "state"))
    values = np.append(_unpack_array(model_shard, name), 0)[rows]
    return _pack_replies(requests, "token", value=values, listed=rows >= 0)


def _score_branch_paths(
    requests: pa.Table, model_shard: pa.Table, trunk: _TrunkStates
) -> pa.Table:
    """Return each path's probability if its token is an explicit successor, else its backoff."""
    state_index, pair_index = (
        _HashIndex(_unpack_array(model_shard, name)) for name in ("contexts", "pairs")
    )
    backoffs = _unpack_array(model_shard, "backoffs")
    probs = _unpack_array(model_shard, "chances")

    keys = _unpack_array(requests, "top")
    tokens = trunk.path_tokens(requests, "token")
    rows = np.arange(len(keys))
    factors = np.ones(len(keys))
    is_explicit = np.zeros(len(keys), bool)
    for name in [*_preceding_token_columns(trunk.max_depth), None]:
        state = state_index.find(keys)
        matched = np.flatnonzero(state >= 0)
        rows, keys = rows[matched], keys[matched]
        factors[rows] *= backoffs[state[matched]]
        pair = pair_index.find(extend(keys, tokens[rows]))
        matched = np.flatnonzero(pair >= 0)
        factors[rows[matched]], is_explicit[rows[matched]] = probs[pair[matched]], True
        if name:
            preceding = trunk.path_tokens(requests, name)[rows]
            rows = rows[preceding != _NO_TOKEN]
            keys = extend(keys, preceding)[preceding != _NO_TOKEN]
    return _pack_replies(requests, "top", value=factors, listed=is_explicit)


def _preceding_token_columns(max_depth: int) -> list[str]:
    """Return the column names for the tokens before a path's branch root, nearest first."""
    return [f"older_{offset}" for offset in range(1, max_depth)]


def _path_columns(max_depth: int) -> list[str]:
    encoded_columns = ["token", *_preceding_token_columns(max_depth)]
    return ["top", *encoded_columns, *(f"rare_{name}" for name in encoded_columns)]


def _message_schema(*array_names: str) -> str:
    return ", ".join(["shard long", *(f"{name} binary" for name in array_names)])


def _cast_arrays(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {
        name: np.asarray(array, _ARRAY_DTYPES.get(name, np.uint64))
        for name, array in arrays.items()
    }


def _unpack_array(messages: pa.Table, name: str) -> np.ndarray:
    blocks.prepare_worker()
    return unpack_column(messages, name, _ARRAY_DTYPES.get(name, np.uint64))


def _pack_messages(shards: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    return pack_shard_messages(shards, **_cast_arrays(arrays))


def _pack_single_message(shard_rows: pa.Table, **arrays: np.ndarray) -> pa.Table:
    """Pack `arrays`, which may differ in length, into one row for the shard of `shard_rows`."""
    packed = {name: [array.tobytes()] for name, array in _cast_arrays(arrays).items()}
    return pa.table({"shard": shard_rows["shard"][:1], **packed})


def _pack_replies(
    requests: pa.Table, hash_column: str, **arrays: np.ndarray
) -> pa.Table:
    """Split `arrays`, which are aligned with `hash_column`, into one reply per request message."""
    sizes = pc.binary_length(requests[hash_column]).to_numpy() // _END_TOKEN.itemsize
    packed = to_binary_arrays(
        _cast_arrays(arrays), np.cumulative_sum(sizes, include_initial=True)
    )
    return pa.table({"shard": requests["shard"], **packed, "block": requests["block"]})


def _leading_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> 64 - bits).view(np.int64)


def _sort_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of 32-bit numbers as single integers, which is much faster than `argsort`."""
    packed = (major << 32 | minor).view(np.uint64)
    packed.sort()
    return _leading_bits(packed, 32), packed.view(np.int64) & 0xFFFFFFFF


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes in order of first appearance, and one representative index per code."""
    codes, distinct = pd.factorize(values)
    unique_rows = np.empty(len(distinct), np.int64)
    unique_rows[codes] = np.arange(len(values))
    return codes, unique_rows


def _map_chunks(
    texts: DataFrame, function: Callable[[np.ndarray], Iterator[pa.Table]], schema: str
) -> DataFrame:
    """Apply `function` to the tokens of each chunk without shuffling the text."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                for table in function(_tokenize(chunk)[0]):
                    yield from table.to_batches()

    return texts.mapInArrow(process_batches, schema)


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the start offset of each text."""
    blocks.prepare_worker()
    tokens, counts = [np.empty(0, np.uint64)], [[0]]
    for chunk in iter_chunks(texts, _PIECE_BYTES):
        words = TokenizedTexts.of(chunk, fold_case=True)
        tokens.append(np.insert(words.hashes, words.bounds[1:], _END_TOKEN))
        counts.append(words.counts + 1)
    return np.concatenate(tokens), np.cumsum(np.concatenate(counts))[:-1]


def _extend_contexts(
    tokens: np.ndarray, positions: np.ndarray, keys: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend `depth`-token contexts by one where possible; return positions, old and new keys."""
    if depth:
        inside_text = tokens[positions - depth] != _END_TOKEN
        positions = positions[inside_text]
        keys = keys[inside_text]
    return positions, keys, extend(keys, tokens[positions - depth - 1])
