"""Count greedy WordPiece tokens in linear time without materializing them (LinMaxMatch; Song et al., 2021)."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame

from lumagrade.llm.corpus import Batches, prepare_keyed_texts, map_batches
from lumagrade.llm.vocabularies import PieceVocabulary

_WORD_START, _WITHIN_WORD, _DEAD_END = 0, 1, -1
_WORD_CACHE_SIZE = 1 << 18


class PieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links.

    When the next byte has no transition, greedy matching emits some pieces and resumes from the
    remaining suffix. Each state stores the number of pieces emitted (failure pops) and the state
    for that suffix (failure link), so matching never backtracks.
    """

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        pieces = {(_WORD_START, piece) for piece in initial_pieces} | {
            (_WITHIN_WORD, piece) for piece in continuation_pieces if piece
        }
        prefixes = {
            (root, piece[:end])
            for root, piece in pieces
            for end in range(1, len(piece) + 1)
        }
        states = {(_WORD_START, b""): _WORD_START, (_WITHIN_WORD, b""): _WITHIN_WORD}
        self._edges: dict[int, int] = {}
        self._links = [
            _WITHIN_WORD if (_WORD_START, b"") in pieces else _DEAD_END,
            _DEAD_END,
        ]
        self._pops = [1, 0]
        # Failure links point into the continuation trie, so build it first, in breadth-first order.
        for root, prefix in sorted(
            prefixes, key=lambda entry: (entry[0] == _WORD_START, len(entry[1]))
        ):
            parent = states[root, prefix[:-1]]
            states[root, prefix] = self._edges[parent << 8 | prefix[-1]] = len(
                self._links
            )
            if (root, prefix) in pieces:
                link, pops = _WITHIN_WORD, 1
            else:
                link, pops = self._follow(
                    self._links[parent], self._pops[parent], prefix[-1:]
                )
            self._links.append(link)
            self._pops.append(pops)

    @classmethod
    def from_word_pieces(cls, path: str | Path) -> Self:
        """Build from a WordPiece vocabulary file with one piece per line, where ``##`` marks continuation pieces."""
        lines = Path(path).read_bytes().split()
        initial_pieces = [line for line in lines if not line.startswith(b"##")]
        return cls(
            initial_pieces, [line[2:] for line in lines if line.startswith(b"##")]
        )

    @classmethod
    def from_sentence_pieces(cls, vocabulary: PieceVocabulary) -> Self:
        """Build from a SentencePiece vocabulary.

        Pieces with a leading space are word-initial. All others, and all single bytes, are continuation pieces.
        """
        pieces = list(compress(vocabulary.spellings, vocabulary.ordinary))
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith(b" ")]
        continuation_pieces = [piece for piece in pieces if not piece.startswith(b" ")]
        return cls(
            initial_pieces, continuation_pieces + [bytes([byte]) for byte in range(256)]
        )

    def count(self, word: bytes) -> int:
        """Return the word's piece count under longest-match-first, or 0 if it cannot be tokenized."""
        state, n_pieces = self._follow(_WORD_START, 0, word)
        while state not in (_WITHIN_WORD, _DEAD_END):
            state, n_pieces = self._links[state], n_pieces + self._pops[state]
        return n_pieces if state == _WITHIN_WORD else 0

    def _follow(self, state: int, n_pieces: int, data: bytes) -> tuple[int, int]:
        get_transition = self._edges.get
        for byte in data:
            while (next_state := get_transition(state << 8 | byte)) is None:
                if state == _DEAD_END:
                    return _DEAD_END, 0
                state, n_pieces = self._links[state], n_pieces + self._pops[state]
            state = next_state
        return state, n_pieces


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Words are split on ASCII whitespace, with no normalization or length limit. A word that cannot be tokenized
    counts as one unknown token. Null or empty texts get zero counts. Rows are counted independently, so
    duplicates and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """

    def count_batches(batches: Batches) -> Iterator[dict]:
        count_pieces = lru_cache(_WORD_CACHE_SIZE)(automaton.count)

        def count_text(text: bytes) -> tuple[int, int, int]:
            counts = list(map(count_pieces, text.split()))
            return len(counts), sum(counts) + counts.count(0), counts.count(0)

        for batch in batches:
            rows = [count_text(text.as_py() or b"") for text in batch["text"]]
            yield {"doc_id": batch["doc_id"]} | dict(
                zip(("n_words", "n_tokens", "n_unknown"), zip(*rows))
            )

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_batches(prepare_keyed_texts(docs).drop("row_key"), count_batches, schema)
