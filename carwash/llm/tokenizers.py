"""Two public tokenizers as functions from texts to ids, with the bytes of every
token, so that their tokens can be laid over the same text.

Vocabulary files are read where they are needed, once in each process, so every
executor must find them under the given path.
"""

from __future__ import annotations

import functools
import json

import pyarrow as pa
import sentencepiece
import tiktoken

#: How a text is cut before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves
    and the other bytes as the letters from U+0100 on, in order."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Byte-level BPE from a JSON file whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_of_letter()
        special = {t["content"] for t in content["added_tokens"] if t["special"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        pieces = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            pieces[i] = token
        self.pieces = pa.array(pieces, pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text with a space put before it."""
        return [self._encoding.encode_ordinary(" " + t) if t else [] for t in texts]


class PieceTokens:
    """BPE over characters from a sentencepiece model, which puts the space itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = pa.array([self._bytes(i) for i in range(self._model.get_piece_size())], pa.binary())

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@functools.cache
def byte_tokens(path: str) -> ByteTokens:
    return ByteTokens(path)


@functools.cache
def piece_tokens(path: str) -> PieceTokens:
    return PieceTokens(path)
