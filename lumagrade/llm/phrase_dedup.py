"""Remove passages duplicated from an earlier document, using one Aho-Corasick automaton per shard."""

import string
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    when,
)

from lumagrade.llm.arrays import WordSpans, sizes_to_offsets, concat_ranges
from lumagrade.llm.fragments import WindowSearch, map_span_gaps, with_removed_spans

# The automaton scans a state's transitions linearly, so word IDs are encoded in a small alphabet.
_LETTER_BITS = 6


def remove_repeated_phrases(
    docs: DataFrame, length: int = 13, shard_size: int = 1024
) -> DataFrame:
    """Remove every sequence of ``length`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared on the original input, without normalisation. Every
    document is scanned, and each fragment is routed to the only automaton that can match its phrases.
    Adds three columns, replacing any with the same name: ``spans`` (the maximal runs of removed words),
    ``n_words`` and ``kept_text`` (the remaining words with their whitespace preserved).

    Null text is treated as empty. Texts with fewer than ``length`` words are unchanged, and long texts are
    searched in full. Rows that share an ID, including duplicate rows, are not deduplicated against each
    other. Null IDs sort last. Empty input produces empty output.
    """

    def join_word_slice(words: Column, start: Column, end: Column) -> Column:
        return array_join(
            F.slice(words, start + 1, coalesce(end, size(words)) - start), ""
        )

    spans_df = with_removed_spans(
        docs, _RepeatedPhraseSearch(length, max(1, length // 2), shard_size)
    )
    text = expr("coalesce(cast(text AS string), '')")
    words_with_whitespace = regexp_extract_all(text, lit(r"\S+\s*"), 0)
    deduped = rtrim(
        array_join(map_span_gaps(words_with_whitespace, join_word_slice), ""),
        lit(string.whitespace),
    )
    n_words = regexp_count(text, lit(r"\S+")).cast("long")
    return spans_df.withColumns(
        {
            "n_words": n_words,
            "kept_text": when(size("spans") > 0, deduped).otherwise(text),
        }
    )


class _RepeatedPhraseSearch(WindowSearch):
    units = WordSpans
    within_documents = False

    def label(
        self,
        fragments: pa.Array,
        units: WordSpans,
        starts: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Build an automaton from the shard's confirmed duplicate phrases and label each match by its phrase."""
        word_ids = units.numbers()
        labels = np.arange(len(word_ids))
        phrase_starts = self._confirmed(
            word_ids, *self._distinct_windows(fragments, units, doc_ids)
        )
        if len(phrase_starts):
            encoded, width = _encode_word_ids(word_ids)
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for start in phrase_starts.tolist():
                automaton.add_word(
                    encoded[start * width : (start + self.length) * width], start
                )
            automaton.make_automaton()
            match_ends, match_ids = (
                np.fromiter(chain.from_iterable(automaton.iter(encoded)), np.int64)
                .reshape(-1, 2)
                .T
            )
            labels[match_ends // width - self.length + 1] = match_ids
        return labels[starts]

    def removed(self, labels: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        min_doc_ids = np.full(labels.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, labels, doc_ids)
        return doc_ids > min_doc_ids[labels]

    def _distinct_windows(
        self, fragments: pa.Array, units: WordSpans, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Deduplicate fragments and return each window's start, document ID and cross-document duplicate flag."""
        n_windows = np.diff(units.bounds) - self.length + 1
        fragment_doc_ids = doc_ids[sizes_to_offsets(n_windows)[:-1]]
        fragment_ids = fragments.dictionary_encode().indices.to_numpy()
        first_indices = np.unique(fragment_ids, return_index=True)[1]
        is_shared = (
            np.bincount(
                fragment_ids,
                fragment_doc_ids != fragment_doc_ids[first_indices][fragment_ids],
            )
            > 0
        )
        sizes = n_windows[first_indices]
        return (
            concat_ranges(units.bounds[first_indices], sizes),
            np.repeat(fragment_doc_ids[first_indices], sizes),
            np.repeat(is_shared, sizes),
        )

    def _confirmed(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        doc_ids: np.ndarray,
        is_shared: np.ndarray,
    ) -> np.ndarray:
        """Return one start offset for each phrase that occurs verbatim in more than one document."""
        windows = sliding_window_view(word_ids, self.length)[starts]
        key_type = pa.binary(self.length * word_ids.itemsize)
        keys = pa.Array.from_buffers(
            key_type, len(starts), [None, pa.py_buffer(windows.ravel())]
        )
        phrase_ids = keys.dictionary_encode().indices.to_numpy()
        representatives = np.empty(phrase_ids.max() + 1, np.int64)
        representatives[phrase_ids] = np.arange(len(phrase_ids))
        is_duplicate = is_shared | (doc_ids != doc_ids[representatives[phrase_ids]])
        return starts[
            representatives[np.flatnonzero(np.bincount(phrase_ids[is_duplicate]))]
        ]


def _encode_word_ids(word_ids: np.ndarray) -> tuple[str, int]:
    """Encode word IDs as fixed-width character codes. Each code's first character is offset to mark a word start."""
    width = max(1, -(-int(word_ids.max()).bit_length() // _LETTER_BITS))
    char_codes = (word_ids[:, None] >> _LETTER_BITS * np.arange(width)) % (
        1 << _LETTER_BITS
    ) + 1
    char_codes[:, 0] += 1 << _LETTER_BITS
    return char_codes.astype(np.uint8).tobytes().decode("latin-1"), width
