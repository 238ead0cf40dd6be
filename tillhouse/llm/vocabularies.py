"""Loaders for public tokenizer files. Files are read on the driver and sent to tasks as bytes."""

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

from tillhouse.llm.ragged import Ragged

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenisation regex expected by the byte-level BPE rank files. Whitespace is consumed in chunks, which gives the
# same matches: one character at a time, a million-character run overflows the stack of tiktoken's regex engine.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1000}(?=\s\s))*\s+(?!\S)|\s+"""


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


class TiktokenVocabulary:
    """Byte-level BPE from a ``.tiktoken`` file. Fallback tokens are those that are not valid UTF-8 on their own."""

    def __init__(self, content: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.token_bytes = np.zeros(self._encoding.n_vocab, np.int32)
        self.is_fallback = np.zeros(self._encoding.n_vocab, bool)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
            self.is_fallback[rank] = token.decode(errors="ignore").encode() != token

    def encode(self, texts: list[str]) -> Ragged:
        return Ragged.from_lists(list(map(self._encoding.encode_ordinary, texts)))

    def encode_words(self, words: list[str]) -> Ragged:
        """Encode each word as it appears in running text, with a leading space."""
        return self.encode([" " + word for word in words])


class SentencePieceVocabulary:
    """Vocabulary from a SentencePiece ``.model`` file. Fallback tokens are single bytes and the unknown piece."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        piece_ids = range(len(self._model))
        self.is_fallback = np.array(
            [
                self._model.is_byte(piece_id) or self._model.is_unknown(piece_id)
                for piece_id in piece_ids
            ]
        )

    def encode_words(self, words: list[str]) -> Ragged:
        """Encode each word as it appears in running text, with a leading space."""
        return Ragged.from_lists(self._model.encode(words, num_threads=1))


@lru_cache(maxsize=2)
def load_vocabulary(
    suffix: str, content: bytes
) -> TiktokenVocabulary | SentencePieceVocabulary:
    """Load a vocabulary from a file's suffix and content. Cached so each Python worker reuses it across tasks."""
    return {".tiktoken": TiktokenVocabulary, ".model": SentencePieceVocabulary}[suffix](
        content
    )
