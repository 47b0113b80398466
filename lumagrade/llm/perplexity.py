"""Score documents with a distributed Kneser-Ney language model and reject those with high perplexity.

Counts are sharded by the last two words of their context, so all orders of an n-gram are co-located.
Each block of documents sends its n-grams to each shard as one compressed request row. The shard joins
them with its counts and returns a cost (negative log-likelihood) per document, and the responses are
summed per block. The document text is never shuffled. Hot shards are replicated to mitigate skew.

Every task has the unigram probabilities of the most frequent words. A rare word's probability is stored
in the shard where that word is the context, so its cost is attributed to the following n-gram.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    percentile,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lumagrade.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)
from lumagrade.llm.corpus import (
    Batches,
    get_columns,
    prepare_keyed_texts,
    map_batches,
    map_blocks,
    stored,
)
from lumagrade.llm.kneser_ney import (
    LanguageModel,
    Vocabulary,
    UnigramModel,
    iter_ngram_orders,
    train_language_model,
)
from lumagrade.llm.messages import group_indices_by_shard, pack, iter_rows, unpack
from lumagrade.operators.joins import lookup_join
from lumagrade.runtime import task_count

# A message holds n-gram counts of order ``level``, a block's n-grams, or the block's row metadata (``roster``).
_MESSAGE_SCHEMA = "shard long, copy long, level long, block long, grams binary, counts binary, roster binary"
_REQUEST, _ROSTER = 0, -1
_MODEL_ROWS_PER_MESSAGE_SET = 32
_REQUESTS_PER_COUNT = 8
# Large corpora are scored in up to this many passes, to limit the shuffle data on disk at any one time.
_MAX_PASSES = 5
# Cap the shard count for small models so that messages stay large. Replicas occupy the remaining tasks.
_SHARDS_FOR_PARALLELISM = 256
# Fixed-point units per nat. Integer costs make the total independent of summation order.
_COST_SCALE = 1 << 20
# Bins per nat of log perplexity. Binning bounds the size of the histograms used for exact quantiles.
_QUANTILE_STEPS = 200
_SHORT_TEXT_WORDS = 16
# Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def classify_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    trusted_quantile: float = 0.99,
    margin: float = 2.0,
    pooled_weight: float = 2.0,
    held_out_percent: int = 10,
    order: int = 3,
    vocabulary_size: int = 1 << 16,
) -> DataFrame:
    """Train on the ``trusted`` texts and classify documents against a perplexity threshold for their ``lang``.

    Thresholds are calibrated only on held-out trusted texts, so low-quality input cannot affect them.
    The *cutoff* is ``margin`` times the ``trusted_quantile`` of the held-out perplexities. Short texts have
    higher variance, so an *allowance* is added: the same quantile of the total cost above the cutoff, in nats,
    of the ``short_reference_text`` samples. Each language's cutoff and allowance are weighted averages of its
    own estimate (weighted by its text count) and the pooled estimate (weighted by ``pooled_weight``).
    A language with no held-out texts therefore gets the pooled estimate.

    Returns one row per input row, with ``doc_id``, ``row_key``, ``lang``, ``n_words``, ``perplexity``, the
    ``threshold`` for its language and length, and ``kept``.

    Texts that are null or have no words get a null perplexity and are rejected; long texts are not truncated.
    A null ``lang`` is treated as a separate language, and the threshold is inclusive. Duplicate texts are each
    classified, but count once in a quantile. IDs do not affect the result. If there are no held-out texts, the
    threshold is infinite. Other columns are ignored, and empty input produces empty output.
    """
    is_held_out = (
        pmod(xxhash64(col("text").cast("string")), lit(100)) < held_out_percent
    )
    model = train_language_model(trusted.where(~is_held_out), order, vocabulary_size)
    columns = [
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "string(lang) AS lang",
    ]
    reference_df = trusted.where(is_held_out).selectExpr(
        *columns, "explode(array('whole', 'short')) AS yardstick"
    )
    text = when(col("yardstick") == "short", short_reference_text()).otherwise(
        col("text")
    )
    combined_df = docs.selectExpr(*columns, "string(NULL) AS yardstick").union(
        reference_df.withColumn("text", text)
    )
    combined_df = combined_df.withColumn("text_key", xxhash64("text"))
    scored_df = stored(
        perplexities(combined_df, model, carried=("lang", "yardstick", "text_key"))
    )

    scored_df = scored_df.withColumn("language", array("lang"))
    thresholds_df = stored(
        _calibrate_thresholds(
            scored_df.where("yardstick IS NOT NULL"), trusted_quantile, margin
        )
    )
    pooled = thresholds_df.where("size(language) = 0").first() or {
        "log_cut": math.inf,
        "allowance": 0.0,
    }

    def shrink_toward_pooled(name: str) -> Column:
        mean = (col("n_texts") * col(name) + pooled_weight * pooled[name]) / (
            col("n_texts") + pooled_weight
        )
        return coalesce(mean, lit(pooled[name]))

    threshold = exp(
        shrink_toward_pooled("log_cut")
        + shrink_toward_pooled("allowance") / (col("n_words") + 1)
    )
    is_kept = coalesce(col("perplexity") <= threshold, lit(False)).alias("kept")
    joined_df = lookup_join(
        scored_df.where("yardstick IS NULL"), thresholds_df, "language", "left"
    )
    return joined_df.select(
        "doc_id",
        "row_key",
        "lang",
        "n_words",
        "perplexity",
        threshold.alias("threshold"),
        is_kept,
    )


def short_reference_text() -> Column:
    """Build a short calibration sample from the last few words of ``text`` plus an out-of-vocabulary token."""
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    key = xxhash64(lit("yardstick"), "text")
    length = pmod(key, lit(_SHORT_TEXT_WORDS)).cast("int") + 1
    return concat_ws(
        " ",
        F.slice(words, greatest(size(words) - length, lit(0)) + 1, length),
        F.hex(key),
    )


def _calibrate_thresholds(
    reference_df: DataFrame, quantile: float, margin: float
) -> DataFrame:
    """Compute ``n_texts``, ``log_cut`` and ``allowance`` per ``language`` (``[lang]``, or ``[]`` when pooled)."""
    group_key = explode(array("language", array())).alias("language")
    nats = (ceil(log("perplexity") * _QUANTILE_STEPS) / _QUANTILE_STEPS).alias("nats")
    texts_df = (
        reference_df.where("n_words > 0")
        .select("yardstick", group_key, "text_key", "n_words", nats)
        .distinct()
    )
    log_cutoff = (percentile("nats", quantile) + math.log(margin)).alias("log_cut")
    cutoff_df = (
        texts_df.where("yardstick = 'whole'")
        .groupBy("language")
        .agg(count("*").alias("n_texts"), log_cutoff)
    )
    excess_cost = ceil(
        greatest(lit(0.0), (col("nats") - col("log_cut")) * (col("n_words") + 1))
    )
    short_df = lookup_join(texts_df.where("yardstick = 'short'"), cutoff_df, "language")
    return short_df.groupBy(*cutoff_df.columns).agg(
        percentile(excess_cost, quantile).alias("allowance")
    )


def perplexities(
    docs: DataFrame,
    model: LanguageModel,
    carried: tuple[str, ...] = (),
    shard_size: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, the ``carried`` columns, ``n_words`` and ``perplexity`` for each row.

    Perplexity is null for texts with no words. Each task holds about ``shard_size`` n-gram counts at a time.
    """
    n_tasks = task_count(docs.sparkSession)
    n_shards = max(min(n_tasks, _SHARDS_FOR_PARALLELISM), model.n_counts // shard_size)
    join = _CountJoin(model.vocabulary, model.word_chances, model.discounts, n_shards)
    texts_df = prepare_keyed_texts(docs, *carried)

    def round_robin_partition(index_expr: str, salt: str) -> Column:
        """Map consecutive indices to consecutive partitions, avoiding the uneven spread of hash partitioning."""
        return expr(f"int(pmod(({index_expr}) + hash({salt}), {n_tasks}))")

    loads = np.zeros(n_shards)
    block_loads_df = map_blocks(
        texts_df.select("text"), join.load, "shard long, n long"
    )
    for shard, n in block_loads_df.groupBy("shard").sum("n").collect():
        loads[shard] = n
    n_replicas = 1 + (
        loads // np.clip(2 * loads.mean(), 1, _REQUESTS_PER_COUNT * shard_size)
    ).astype(np.int64)

    # Sorting keeps block boundaries deterministic across task retries and groups similar texts into a block.
    indexed_df = texts_df.sortWithinPartitions(*carried, "row_key").withColumn(
        "place", monotonically_increasing_id()
    )
    schema = (
        StructType(texts_df.drop("text").schema.fields)
        .add("n_words", "long")
        .add("cost", "long")
    )

    def compute_pass_costs(shard_range: range) -> DataFrame:
        """Return every row with the total cost of its n-grams that fall in ``shard_range``."""
        requests_df = map_blocks(
            indexed_df,
            partial(join.requests, n_replicas, shard_range),
            _MESSAGE_SCHEMA,
            scale=4,
        )
        counts_df = map_batches(
            model.counts, partial(join.counts, n_replicas, shard_range), _MESSAGE_SCHEMA
        )
        if n_replicas.mean() > 2:
            # Repartition first, or the few tasks that read the model would write all of its replicas.
            counts_df = counts_df.repartition(n_tasks, "shard", "grams")
        replicated_df = counts_df.withColumn(
            "copy", explode(sequence(lit(0), col("copy") - 1))
        )
        shards_df = requests_df.union(replicated_df).repartitionById(
            n_tasks, round_robin_partition("shard", "copy")
        )
        counts_first_df = shards_df.sortWithinPartitions("shard", "copy", desc("level"))
        responses_df = map_batches(
            counts_first_df, join.answers, "block long, costs binary, roster binary"
        )
        # A block ID holds the partition ID in its high bits and the index of its first row in its low bits.
        blocks_df = responses_df.repartitionById(
            n_tasks, round_robin_partition("block >> 33", f"block % {1 << 33}")
        )
        return map_batches(
            blocks_df.sortWithinPartitions("block"), _aggregate_responses, schema
        )

    n_passes = min(
        _MAX_PASSES, 1 + int(loads.sum()) // (_REQUESTS_PER_COUNT * shard_size)
    )
    pass_offsets = find_run_offsets(
        (loads.cumsum() - loads / 2) * n_passes // (loads.sum() + 1)
    ).tolist()
    costs_df = _sum_pass_costs(
        [
            compute_pass_costs(range(*shard_bounds))
            for shard_bounds in pairwise(pass_offsets)
        ]
    )
    perplexity = when(
        col("n_words") > 0, exp(col("cost") / (col("n_words") + 1) / _COST_SCALE)
    )
    return costs_df.withColumn("perplexity", perplexity).drop("cost")


def _sum_pass_costs(pass_dfs: list[DataFrame]) -> DataFrame:
    """Run the passes sequentially and sum each row's cost across them."""
    if len(pass_dfs) == 1:
        return pass_dfs[0]
    first_df, *other_dfs = (
        df.withColumn("document", struct("doc_id", "row_key")) for df in pass_dfs
    )
    costs_df = reduce(
        DataFrame.union,
        (stored(df.select("document", "cost")).distinct() for df in other_dfs),
    )
    joined_df = lookup_join(
        stored(first_df),
        costs_df.groupBy("document").agg(F.sum("cost").alias("other_costs")),
        "document",
    )
    return joined_df.withColumn("cost", col("cost") + col("other_costs")).drop(
        "document", "other_costs"
    )


@dataclass
class _CountJoin:
    """Stages of the sharded n-gram count join, plus the small part of the model sent to every task."""

    vocabulary: Vocabulary
    word_chances: UnigramModel
    discounts: dict[int, np.ndarray]
    n_shards: int

    def load(self, block: pa.RecordBatch) -> dict:
        """Count the n-grams that a block will request from each shard."""
        windows, positions, _ = self.vocabulary.grams(block["text"], self._order)
        loads = np.bincount(self._shards(windows)[positions])
        return {"shard": np.flatnonzero(loads), "n": loads[loads > 0]}

    def requests(
        self, n_replicas: np.ndarray, shard_range: range, block: pa.RecordBatch
    ) -> dict:
        """Build a block's row metadata message and its requests to the shards in ``shard_range``."""
        windows, positions, n_grams = self.vocabulary.grams(block["text"], self._order)
        block_id = block["place"][0].as_py()
        metadata = block.drop_columns(["text", "place"]).append_column(
            "n_words", pa.array(n_grams - 1)
        )
        messages = [
            (_ROSTER, block_id, _ROSTER, block_id, None, None, _serialise(metadata))
        ]

        rows = sizes_to_segment_ids(n_grams)
        replica_ids = (mix64(np.array([block_id])) >> 1).view(np.int64) % n_replicas
        for shard, indices in _group_requested_by_shard(
            self._shards(windows)[positions], shard_range
        ):
            offsets = find_run_offsets(rows[indices])
            packed_counts = _pack_per_row(rows[indices[offsets[:-1]]], np.diff(offsets))
            grams = self.vocabulary.pack(
                np.stack([words[positions[indices]] for words in windows]),
                in_order=False,
            )
            messages.append(
                (
                    shard,
                    replica_ids[shard],
                    _REQUEST,
                    block_id,
                    grams,
                    packed_counts,
                    None,
                )
            )
        return dict(
            zip(
                ("shard", "copy", "level", "block", "grams", "counts", "roster"),
                zip(*messages),
            )
        )

    def counts(
        self, n_replicas: np.ndarray, shard_range: range, batches: Batches
    ) -> Iterator[dict]:
        """Yield the n-gram counts for each shard in ``shard_range``, along with its replica count."""
        for rows in batched(iter_rows(batches), _MODEL_ROWS_PER_MESSAGE_SET):
            parts = [
                (
                    self.vocabulary.unpack(row["grams"], self._order),
                    unpack(row["counts"]),
                )
                for row in rows
            ]
            for grams, counts in iter_ngram_orders(*map(np.hstack, zip(*parts))):
                shards, positions = self._destinations(grams)
                if len(grams) == 2:
                    # A bigram that ends in a rare word also includes that word's continuation count.
                    sizes = np.diff(find_run_offsets(grams[1]))
                    counts = np.stack(
                        [counts, np.repeat(sizes, sizes) * (grams[1] < 0)]
                    )
                messages = []
                for shard, indices in _group_requested_by_shard(shards, shard_range):
                    packed_grams = self.vocabulary.pack(
                        grams.take(positions[indices], axis=1)
                    )
                    packed_counts = pack(
                        counts.take(positions[indices], axis=-1).ravel()
                    )
                    messages.append(
                        (
                            shard,
                            n_replicas[shard],
                            len(grams),
                            packed_grams,
                            packed_counts,
                        )
                    )
                if messages:
                    yield dict(
                        zip(
                            ("shard", "copy", "level", "grams", "counts"),
                            zip(*messages),
                        )
                    )

    def answers(self, batches: Batches) -> Iterator[dict]:
        """Join each shard's counts with the requests sorted after them, and pass row metadata through."""
        for _, shard_messages in groupby(
            iter_rows(batches), itemgetter("shard", "copy")
        ):
            tables, rare_words = {}, []
            for level, messages in groupby(shard_messages, itemgetter("level")):
                if level == _ROSTER:
                    for message in messages:
                        yield {
                            "block": [message["block"]],
                            "roster": [message["roster"]],
                        }
                elif level == _REQUEST:
                    unigrams = _UnigramTable(self.word_chances, rare_words)
                    for message in messages:
                        grams = self.vocabulary.unpack(
                            message["grams"], self._order, in_order=False
                        )
                        rows, n_grams = _unpack_per_row(message["counts"])
                        packed_costs = _pack_per_row(
                            rows,
                            sum_segments(
                                _compute_ngram_costs(grams, unigrams, tables),
                                sizes_to_offsets(n_grams),
                            ),
                        )
                        yield {"block": [message["block"]], "costs": [packed_costs]}
                else:
                    grams, counts = map(np.hstack, zip(*map(self._counted, messages)))
                    if level > 1:
                        tables[level] = _NgramTable(
                            grams, counts[0], self.discounts[level]
                        )
                    if level <= 2:
                        rare_words.append(
                            np.stack([grams[-1], counts[-1]]).compress(
                                grams[-1] < 0, axis=1
                            )
                        )

    def _counted(self, message: dict) -> tuple[np.ndarray, np.ndarray]:
        grams = self.vocabulary.unpack(message["grams"], message["level"])
        return grams, unpack(message["counts"]).reshape(-1, grams.shape[1])

    def _destinations(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return target shards and count indices. Unigrams and bigrams go to every shard of their first word."""
        if len(grams) > 2:
            return self._shards(grams), np.arange(grams.shape[1])
        fanouts = self._widths.take(grams[0], mode="clip")
        return concat_ranges(
            _hash_words_for_sharding(grams[0]), fanouts
        ) % self.n_shards, sizes_to_segment_ids(fanouts)

    def _shards(self, grams: np.ndarray) -> np.ndarray:
        hashes = _hash_words_for_sharding(grams[-2])
        if len(grams) > 2:
            hashes += _hash_words_for_sharding(grams[-3]) % self._widths.take(
                grams[-2], mode="clip"
            )
        # In NumPy, floor division by a scalar is several times faster than modulo.
        return hashes - hashes // self.n_shards * self.n_shards

    @property
    def _order(self) -> int:
        return max(self.discounts)

    @cached_property
    def _widths(self) -> np.ndarray:
        """Shard fan-out for the contexts ending in each word, targeting a quarter of the mean load per shard."""
        return (
            np.ceil(4 * self.n_shards * self.vocabulary.shares)
            .clip(1, self.n_shards)
            .astype(np.uint32)
        )


class _UnigramTable:
    """Unigram probabilities for in-vocabulary words and for the rare words whose counts a shard received."""

    def __init__(self, model: UnigramModel, rare_words: list[np.ndarray]):
        words, counts = np.hstack([np.empty((2, 0), np.int64), *rare_words])
        is_first = ~pd.Index(words).duplicated()
        self._rare = pd.Index(words[is_first])
        # The last entry is the fallback for unseen words.
        self._of_rare = model.of(np.append(counts[is_first], 0))
        self._of_numbered = model.of(model.counts)

    def of(self, words: np.ndarray) -> np.ndarray:
        probs = self._of_numbered.take(words, mode="clip")
        rare_indices = np.flatnonzero(words < 0)
        probs[rare_indices] = self._of_rare[self._rare.get_indexer(words[rare_indices])]
        return probs


class _NgramTable:
    """Discounted n-gram probabilities and context backoff weights for one order within a shard."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        context_keys, keys = _hash_ngram_keys(grams)
        context_ids, unique_contexts = pd.factorize(context_keys)
        applied_discounts = discounts[np.minimum(counts, 3)]
        totals = np.bincount(context_ids, counts)
        self._grams = pd.Index(keys)
        self._contexts = pd.Index(unique_contexts)
        # The last entries are the fallbacks for unseen n-grams and contexts.
        self._own = np.append((counts - applied_discounts) / totals[context_ids], 0)
        self._weights = np.append(
            np.bincount(context_ids, applied_discounts) / totals, 1
        )

    def interpolate(
        self, grams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        context_keys, keys = _hash_ngram_keys(grams)
        weights = self._weights[self._contexts.get_indexer(context_keys)]
        return self._own[self._grams.get_indexer(keys)] + weights * lower_order_probs


def _compute_ngram_costs(
    grams: np.ndarray, unigrams: _UnigramTable, tables: dict[int, _NgramTable]
) -> np.ndarray:
    """Compute fixed-point costs, deferring each rare word's unigram probability to the following n-gram.

    A shard lacks that probability only if it never saw the word in this context, in which case it cancels out.
    """
    probs = unigram_probs = unigrams.of(grams[-1])
    for level in sorted(tables):
        probs = tables[level].interpolate(grams[-level:], probs)
    rare_indices = np.flatnonzero(grams[-1] < 0)
    rare_context_indices = np.flatnonzero(grams[-2] < 0)
    probs[rare_indices] /= unigram_probs[rare_indices]
    probs[rare_context_indices] *= unigrams.of(grams[-2][rare_context_indices])
    return np.rint(-np.log(probs) * _COST_SCALE).astype(np.int64)


def _hash_ngram_keys(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each n-gram's context and of the full n-gram."""
    context_keys = reduce(
        lambda key, words: mix64(key).view(np.int64) + words, grams[:-1]
    )
    return context_keys, mix64(context_keys).view(np.int64) + grams[-1]


def _hash_words_for_sharding(words: np.ndarray) -> np.ndarray:
    return words.astype(np.uint32) * _HASH_MULTIPLIER >> 2


def _group_requested_by_shard(
    shards: np.ndarray, shard_range: range
) -> Iterator[tuple[int, np.ndarray]]:
    positions = np.flatnonzero(
        (shards >= shard_range.start) & (shards < shard_range.stop)
    )
    return (
        (shard, positions[indices])
        for shard, indices in group_indices_by_shard(shards[positions])
    )


def _aggregate_responses(batches: Batches) -> Iterator[dict]:
    for _, responses in groupby(iter_rows(batches), itemgetter("block")):
        partial_costs = []
        for response in responses:
            if response["roster"] is None:
                partial_costs.append(_unpack_per_row(response["costs"]))
            else:
                metadata = pa.ipc.open_stream(response["roster"]).read_next_batch()
        totals = np.zeros(len(metadata), np.int64)
        for rows, costs in partial_costs:
            totals[rows] += costs
        yield get_columns(metadata) | {"cost": totals}


def _pack_per_row(rows: np.ndarray, values: np.ndarray) -> bytes:
    return pack(np.append(np.diff(rows, prepend=0), values))


def _unpack_per_row(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    row_deltas, values = unpack(packed).reshape(2, -1)
    return np.cumsum(row_deltas), values


def _serialise(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
