"""Train a word-level interpolated modified Kneser-Ney model (Chen and Goodman, 1998). Counts stay in a DataFrame.

In-vocabulary words are encoded as ids, and rare words as their hash with the sign bit set. N-grams are
stored in arrays of shape (order, number of n-grams), with the final word in the last row.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline

from lumagrade.llm.arrays import (
    TextBuffer,
    WordSpans,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)
from lumagrade.llm.corpus import (
    Batches,
    prepare_keyed_texts,
    map_batches,
    map_blocks,
    stored,
)
from lumagrade.llm.messages import group_indices_by_shard, pack, iter_rows, unpack
from lumagrade.runtime import task_count

_RARE_ID = 0
_BOUNDARY_ID = 1
_N_RESERVED = 2
_SIGN_BIT = np.int64(-(1 << 63))
_MAX_VOCABULARY = 1 << 21
_NGRAMS_PER_ROW = 1 << 14
# Bytes of text to tokenize at a time, so the working set fits in the CPU cache.
_CACHED_BYTES = 1 << 18
_N_SLOTS = 1 << 17
_SIZES = struct.Struct("<II")
# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass
class Vocabulary:
    """Hashes and counts of the most frequent words, plus the number of distinct rare words and the total word count."""

    hashes: np.ndarray
    counts: np.ndarray
    n_rare: int
    total: int

    def __len__(self) -> int:
        return _N_RESERVED + len(self.hashes)

    @property
    def shares(self) -> np.ndarray:
        """Relative frequencies in the training corpus, indexed by word id."""
        return np.append(np.zeros(_N_RESERVED), self.counts / max(1, self.total))

    def grams(
        self, texts: pa.Array, order: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all sliding windows over the padded texts, the valid windows' indices, and their count per text.

        A window is valid if it ends at a word or at the end of a text.
        """
        slices = pairwise(
            find_run_offsets(TextBuffer(texts).bounds[:-1] // _CACHED_BYTES)
        )
        padded, lengths = map(
            np.concatenate,
            zip(*(self._padded(texts[start:stop], order) for start, stop in slices)),
        )
        return (
            sliding_window_view(padded, order).T,
            concat_ranges(sizes_to_offsets(lengths + order)[:-1], lengths + 1),
            lengths + 1,
        )

    def pack(self, ngrams: np.ndarray, in_order: bool = True) -> bytes:
        """Serialize n-grams as bit-packed integers, delta-encoded if ``in_order``. Dictionary-encode rare words."""
        codes = np.zeros(ngrams.shape[1], np.int64)
        for position, word_ids in enumerate(ngrams):
            codes |= np.maximum(word_ids, _RARE_ID) << position * self._bits
        rare_indices, rare_hashes = pd.factorize(
            ngrams.take(np.flatnonzero(ngrams < 0))
        )
        parts = pack(np.diff(codes, prepend=0) if in_order else codes), pack(
            np.diff(rare_indices, prepend=0)
        )
        return b"".join(
            [_SIZES.pack(*map(len, parts)), *parts, rare_hashes.astype("<i8").tobytes()]
        )

    def unpack(self, packed: bytes, order: int, in_order: bool = True) -> np.ndarray:
        """Deserialize n-grams written by ``pack``."""
        codes_start, indices_start, hashes_start = _SIZES.size + sizes_to_offsets(
            _SIZES.unpack_from(packed)
        )
        codes = (
            np.cumsum(unpack(packed[codes_start:indices_start]))
            if in_order
            else unpack(packed[codes_start:indices_start])
        )
        ngrams = codes >> self._bits * np.arange(order)[:, None] & (1 << self._bits) - 1
        rare_hashes = np.frombuffer(packed[hashes_start:], "<i8")
        ngrams.put(
            np.flatnonzero(ngrams == _RARE_ID),
            rare_hashes[np.cumsum(unpack(packed[indices_start:hashes_start]))],
        )
        return ngrams

    def _padded(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans(texts)
        lengths = np.diff(words.bounds)
        hashes = words.values.view(np.int64)
        offsets = sizes_to_offsets(lengths + order)
        padded = np.full(offsets[-1], _BOUNDARY_ID)
        ranks = self._ranks(hashes)
        padded[concat_ranges(offsets[:-1] + order - 1, lengths)] = np.where(
            ranks < 0, hashes | _SIGN_BIT, ranks + _N_RESERVED
        )
        return padded, lengths

    def _ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's frequency rank, or -1 if it is rare. Only cache misses search the full index."""
        cached_hashes, cached_ranks = self._slots
        slots = hashes & _N_SLOTS - 1
        ranks = cached_ranks.take(slots)
        misses = np.flatnonzero(cached_hashes.take(slots) != hashes)
        ranks[misses] = self._index.get_indexer(hashes.take(misses))
        return ranks

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Direct-mapped cache of hashes and ranks, indexed by the low bits of the hash.

        Each slot holds the most frequent word that maps to it, or a placeholder with rank -1.
        """
        cached_hashes = np.arange(_N_SLOTS)
        cached_ranks = np.full(_N_SLOTS, -1, np.int32)
        slots, top_ranks = np.unique(self.hashes & _N_SLOTS - 1, return_index=True)
        cached_hashes[slots], cached_ranks[slots] = self.hashes[top_ranks], top_ranks
        return cached_hashes, cached_ranks

    @property
    def _bits(self) -> int:
        return (len(self) - 1).bit_length()

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


@dataclass
class UnigramModel:
    """Unigram distribution interpolated with the uniform distribution. Stores counts for in-vocabulary words only."""

    counts: np.ndarray
    discounts: np.ndarray
    total: int
    unseen: float

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for the given continuation counts (numbers of distinct preceding words)."""
        return (counts - self.discounts[np.minimum(counts, 3)]) / max(
            1, self.total
        ) + self.unseen


@dataclass
class LanguageModel:
    """A trained Kneser-Ney model.

    Each row of ``counts`` holds packed highest-order ``grams`` and their ``counts``; see ``iter_ngram_orders``.
    """

    vocabulary: Vocabulary
    word_chances: UnigramModel
    discounts: dict[int, np.ndarray]
    counts: DataFrame
    n_counts: int


def train_language_model(
    train_df: DataFrame,
    order: int = 3,
    vocabulary_size: int = 1 << 16,
    shard_size: int = 1_000_000,
) -> LanguageModel:
    """Train an n-gram model on all texts in ``train_df``. Words are split on ASCII whitespace and not normalized.

    Each text is treated as one sentence, and texts without words are skipped. The model covers every word, but only
    the ``vocabulary_size`` most frequent are collected to the driver and given compact ids, which saves space
    without affecting probabilities. Each task aggregates about ``shard_size`` n-grams at a time.
    """
    if order < 2 or not _N_RESERVED <= vocabulary_size <= min(
        _MAX_VOCABULARY, 1 << 63 // order
    ):
        raise ValueError(
            "order must be 2 or more, and an n-gram of the vocabulary must fit in 63 bits"
        )
    texts_df = prepare_keyed_texts(train_df).select("text")
    vocabulary = _build_vocabulary(texts_df, vocabulary_size - _N_RESERVED)
    n_tasks = task_count(train_df.sparkSession)
    n_shards = max(n_tasks, vocabulary.total // shard_size)
    schema = "shard int, grams binary, counts binary"
    partial_counts_df = map_blocks(
        texts_df, partial(_count_ngrams, vocabulary, order, n_shards), schema, scale=4
    )
    sharded_df = partial_counts_df.repartitionById(
        n_tasks, col("shard") % n_tasks
    ).sortWithinPartitions("shard")
    schema = "grams binary, counts binary, level long, place array<long>, n array<long>"
    merged_df = stored(
        map_batches(
            sharded_df, partial(_merge_counts, vocabulary, order, shard_size), schema
        )
    )

    stats_df = (
        merged_df.select("level", inline(arrays_zip("place", "n")))
        .groupBy("level", "place")
        .sum("n")
    )
    levels, indices, sums = (column.to_numpy() for column in stats_df.toArrow().columns)
    stats = np.zeros((order + 1, max(len(vocabulary), 6)), np.int64)
    stats[levels, indices] = sums
    discounts = {
        level: _estimate_discounts(*stats[level, 1:5].tolist())
        for level in range(2, order + 1)
    }
    n_words = len(vocabulary) + vocabulary.n_rare
    unigram_model = _build_unigram_model(
        stats[0, : len(vocabulary)], stats[1, :6], n_words
    )
    counts_df = merged_df.where("grams IS NOT NULL").select("grams", "counts")
    return LanguageModel(
        vocabulary, unigram_model, discounts, counts_df, int(stats[1:, 1:].sum())
    )


def iter_ngram_orders(ngrams: np.ndarray, counts: np.ndarray) -> Iterator[NgramCounts]:
    """Yield the highest-order n-grams and counts, then each lower order's suffixes and continuation counts.

    The input must consist of complete model rows. Unigrams come last and include only rare words, because
    an in-vocabulary word's predecessors are spread over many rows.
    """
    while len(ngrams) > 1:
        yield ngrams, counts
        offsets = find_run_offsets(*ngrams[1:])
        ngrams = ngrams[1:].take(offsets[:-1], axis=1)
        counts = np.diff(offsets)
    yield ngrams[:, ngrams[0] < 0], counts[ngrams[0] < 0]


def _build_vocabulary(texts_df: DataFrame, max_words: int) -> Vocabulary:
    """Build a vocabulary of the ``max_words`` most frequent words.

    A histogram of word counts, roughly sqrt(corpus size) rows, gives a minimum count that avoids sorting every word.
    """
    word_counts_df = stored(
        map_blocks(texts_df, _count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    n_distinct, total, min_count = 0, 0, 1
    for count, n_words in sorted(
        word_counts_df.groupBy("n").count().collect(), reverse=True
    ):
        min_count = count if n_distinct < max_words else min_count
        n_distinct += n_words
        total += count * n_words
    top_words = (
        word_counts_df.where(col("n") >= min_count)
        .orderBy(desc("n"), "word")
        .limit(max_words)
        .toArrow()
    )
    return Vocabulary(
        top_words["word"].to_numpy(),
        top_words["n"].to_numpy(),
        n_distinct - len(top_words),
        total,
    )


def _count_words(block: pa.RecordBatch) -> dict:
    word_hashes, counts = np.unique(WordSpans(block["text"]).values, return_counts=True)
    return {"word": word_hashes.view(np.int64), "n": counts}


def _count_ngrams(
    vocabulary: Vocabulary, order: int, n_shards: int, block: pa.RecordBatch
) -> dict:
    windows, positions, ngrams_per_text = vocabulary.grams(block["text"], order)
    positions = positions[np.repeat(ngrams_per_text > 1, ngrams_per_text)]
    ngrams, counts = _sum_ngram_counts(
        [(windows[:, positions], np.ones_like(positions))]
    )
    indices_by_shard = dict(group_indices_by_shard(_hash_suffixes(ngrams) % n_shards))
    return {
        "shard": list(indices_by_shard),
        "grams": [
            vocabulary.pack(ngrams.take(indices, axis=1))
            for indices in indices_by_shard.values()
        ],
        "counts": [pack(counts[indices]) for indices in indices_by_shard.values()],
    }


def _merge_counts(
    vocabulary: Vocabulary, order: int, shard_size: int, batches: Batches
) -> Iterator[dict]:
    """Merge each shard's partial counts, then yield its model rows and count-of-counts statistics per order.

    Level 0 rows hold the continuation counts of in-vocabulary words.
    """
    for _, shard_rows in groupby(iter_rows(batches), itemgetter("shard")):
        partial_counts, n_pending = [], 0
        for row in shard_rows:
            partial_counts.append(
                (vocabulary.unpack(row["grams"], order), unpack(row["counts"]))
            )
            n_pending += len(partial_counts[-1][1])
            if n_pending > max(2 * shard_size, len(partial_counts[0][1])):
                partial_counts = [_sum_ngram_counts(partial_counts)]
                n_pending = 0
        ngrams, counts = _sum_ngram_counts(partial_counts)
        group_offsets = find_run_offsets(_hash_suffixes(ngrams))
        for start, stop in pairwise(
            group_offsets[find_run_offsets(group_offsets[:-1] // _NGRAMS_PER_ROW)]
        ):
            yield {
                "grams": [vocabulary.pack(ngrams[:, start:stop])],
                "counts": [pack(counts[start:stop])],
            }
        for suffixes, suffix_counts in iter_ngram_orders(ngrams, counts):
            yield {
                "level": [len(suffixes)],
                "place": [np.arange(6)],
                "n": [_count_of_counts(suffix_counts)],
            }
            if len(suffixes) == 2:
                word_ids, continuation_counts = np.unique(
                    suffixes[1, suffixes[1] > 0], return_counts=True
                )
                yield {"level": [0], "place": [word_ids], "n": [continuation_counts]}


def _sum_ngram_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    """Sum the counts per distinct n-gram. The result is sorted by last word, then second-to-last, and so on."""
    ngrams, counts = map(np.hstack, zip(*partial_counts))
    sort_indices = np.lexsort(ngrams)
    ngrams = ngrams.take(sort_indices, axis=1)
    offsets = find_run_offsets(*ngrams)
    return ngrams.take(offsets[:-1], axis=1), sum_segments(
        counts[sort_indices], offsets
    )


def _hash_suffixes(ngrams: np.ndarray) -> np.ndarray:
    """Hash the last word if it is rare, otherwise the last two. N-grams with the same hash share a model row."""
    return mix64(
        mix64(ngrams[-1]).view(np.int64) + np.where(ngrams[-1] < 0, 0, ngrams[-2])
    )


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the sum of the counts, followed by the number of counts equal to 1, 2, 3, 4 and 5+."""
    return np.append(counts.sum(), np.bincount(np.minimum(counts, 5), minlength=6)[1:])


def _estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams seen exactly 1, 2, 3 and 4 times."""
    if n1 and n2 and n3 and n4:
        y = n1 / (n1 + 2 * n2)
        discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        if min(discounts) > 0:
            return np.array([0, *discounts])
    return np.array(_FALLBACK_DISCOUNTS)


def _build_unigram_model(
    counts: np.ndarray, rare_count_of_counts: np.ndarray, n_words: int
) -> UnigramModel:
    total, *count_of_counts = (_count_of_counts(counts) + rare_count_of_counts).tolist()
    discounts = _estimate_discounts(*count_of_counts[:4])
    total_discount = discounts[[1, 2, 3, 3, 3]] @ count_of_counts
    return UnigramModel(
        counts, discounts, total, (total_discount / total if total else 1) / n_words
    )
