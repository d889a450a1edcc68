"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.errors import PySparkValueError

#: How the vocabulary's pre-tokenizer splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: A text that holds this string gets the id of the special token there.
END_OF_TEXT = "<|endoftext|>"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the vocabulary file in the folder TOKENIZER_DIR names."""
    if path:
        return path
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise PySparkValueError("give a tokenizer file or set TOKENIZER_DIR to its folder")
    return os.path.join(folder, RANK_FILE)


def byte_encoding(path: str) -> tuple[tiktoken.Encoding, dict[bytes, int]]:
    """The encoding of a vocabulary file, and the id of every token but the special one, which follows them."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)}), ranks


class TextEncoder:
    """Encodes texts to arrays of token ids."""

    def __init__(self, path: str):
        self._encoding, _ = byte_encoding(path)
        #: Ids are below this number.
        self.size = self._encoding.max_token_value + 1
        #: The smallest type that holds every id.
        self.id_type = np.min_scalar_type(self._encoding.max_token_value)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Number of token ids of each text."""
        return np.fromiter((len(self.encode(text)) for text in texts), np.int64, len(texts))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file; tasks that follow reuse it."""
    return TextEncoder(path)
