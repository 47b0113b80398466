"""Cache tokenizer output so each word is encoded only once. Words are keyed by their bytes, never by a hash alone."""

from collections.abc import Callable, Sequence
from itertools import batched, repeat

import numpy as np
import pyarrow as pa

from lumagrade.llm.arrays import sizes_to_offsets, concat_ranges

# The concatenated token ids of several texts, and the offsets that delimit each text.
EncodedTexts = tuple[np.ndarray, np.ndarray]

_MAX_WORDS = 1 << 19
_MAX_IDS = 1 << 23
_WORDS_PER_CALL = 256


class WordCache:
    """Cache of each encoder's token ids for recently seen words. The cache is cleared when it is full."""

    def __init__(self, *encoders: Callable[[Sequence[bytes]], EncodedTexts]):
        self._encoders = encoders
        self._empty()

    def encode(self, words: pa.Array) -> list[EncodedTexts]:
        """Return the token ids and offsets of ``words`` for each encoder."""
        if len(self._numbers) > _MAX_WORDS or any(
            len(ids) > _MAX_IDS for ids, _ in self._known
        ):
            self._empty()
        dict_array = words.dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, unique_words, repeat(-1)),
            np.int64,
            len(unique_words),
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = self._learn(unique_words[misses].tolist())
        dict_indices = dict_array.indices.to_numpy()
        encoded = []
        for ids, offsets in self._known:
            starts = offsets.take(cache_indices)
            sizes = (offsets.take(cache_indices + 1) - starts).take(dict_indices)
            encoded.append(
                (
                    ids.take(concat_ranges(starts.take(dict_indices), sizes)),
                    sizes_to_offsets(sizes),
                )
            )
        return encoded

    def _learn(self, words: list[bytes]) -> range:
        cache_indices = range(len(self._numbers), len(self._numbers) + len(words))
        self._numbers.update(zip(words, cache_indices))
        self._known = [
            concat_encoded([cached, *map(encode, batched(words, _WORDS_PER_CALL))])
            for cached, encode in zip(self._known, self._encoders)
        ]
        return cache_indices

    def _empty(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._known = [(np.empty(0, "<u4"), sizes_to_offsets([]))] * len(self._encoders)


def concat_encoded(batches: Sequence[EncodedTexts]) -> EncodedTexts:
    """Concatenate batches of encoded texts in order and recompute the offsets."""
    ids, offsets = zip(*batches)
    return np.concatenate(ids), sizes_to_offsets(
        np.concatenate(list(map(np.diff, offsets)))
    )
