"""Load vocabulary files for pretrained tokenizers. The files are only needed on the driver."""

import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import sentencepiece
from tokenizers import Tokenizer


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary with each id's bytes, log probability and whether it is a regular text piece.

    ``byte_ids`` holds the ids of the 256 byte-fallback pieces.
    """

    spellings: list[bytes]
    log_chances: np.ndarray
    ordinary: np.ndarray
    byte_ids: np.ndarray


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def read_piece_vocabulary(path: str | Path) -> PieceVocabulary:
    """Read a SentencePiece model that has byte fallback.

    Unigram scores are already log probabilities. BPE scores are integers that only rank the pieces,
    so they are converted to log probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
    if not all(map(model.is_byte, byte_ids.tolist())):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")
    ids = range(len(model))
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    is_regular = np.array(
        [not any(is_special(id_) for is_special in special_checks) for id_ in ids]
    )

    scores = np.array([model.get_score(id_) for id_ in ids])
    if (scores == np.rint(scores)).all():
        ranks = np.arange(1, is_regular.sum() + 1)
        scores[is_regular] = -np.log(ranks * (1 / ranks).sum())
    scores[~is_regular] = scores[is_regular].min()
    return PieceVocabulary(_get_piece_bytes(model), scores, is_regular, byte_ids)


def _get_piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    def id_to_bytes(id_: int) -> bytes:
        if model.is_control(id_) or model.is_unknown(id_) or model.is_unused(id_):
            return b""
        piece = model.id_to_piece(id_)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )

    return list(map(id_to_bytes, range(len(model))))


class TokenizerAdapter(ABC):
    """A tokenizer and its id-to-bytes mapping. Each task loads the tokenizer from its serialized definition."""

    def __init__(self, definition: bytes, token_bytes: list[bytes]):
        self._definition = definition
        self.spellings = token_bytes
        self.sizes = np.array(list(map(len, token_bytes)))

    @abstractmethod
    def encode(self, text: str) -> list[int]:
        """Encode a space-prefixed text as token ids, without adding special tokens."""

    def exact_ids(self, text: bytes) -> np.ndarray:
        """Encode a space-prefixed text, returning an empty array if the ids do not decode to the original bytes."""
        ids = self.encode(text.decode(errors="replace"))
        return np.array(
            ids if b"".join(map(self.spellings.__getitem__, ids)) == text else [], "<u4"
        )


def read_tokenizer(path: str | Path) -> TokenizerAdapter:
    """Read a byte-level ``tokenizers`` file if the path ends in ``.json``, otherwise a SentencePiece model."""
    return (
        _ByteLevelAdapter if Path(path).suffix == ".json" else _SentencePieceAdapter
    )(Path(path).read_bytes())


class _ByteLevelAdapter(TokenizerAdapter):
    def __init__(self, definition: bytes):
        # Printable non-space Latin-1 characters map to their own byte. Other bytes use code points from 256 upward.
        printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        remapped = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(256 + n): byte for n, byte in enumerate(remapped)
        }
        vocab = Tokenizer.from_buffer(definition).get_vocab()
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, id_ in vocab.items():
            token_bytes[id_] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        super().__init__(definition, token_bytes)

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _SentencePieceAdapter(TokenizerAdapter):
    def __init__(self, definition: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        super().__init__(definition, _get_piece_bytes(model))
        self._adds_space = self.spellings[model.encode("a")[0]].startswith(b" ")

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text[1:] if self._adds_space else text)

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._definition)
