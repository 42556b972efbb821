"""Tokenizers that also expose the byte representation of each token."""

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from dwellmap.llm.batches import lengths_to_offsets
from dwellmap.llm.token_ids import BatchEncoder, decode_byte_level_token

# SentencePiece's marker for a space.
_SPACE_MARK = "▁"


class TokenSequences(NamedTuple):
    """Concatenated token ``ids`` of multiple texts or windows, with the ``offsets`` that delimit them."""

    ids: np.ndarray
    offsets: np.ndarray


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(texts, 0, 0, " ")


class SpellingTokenizer:
    """Encodes text with a prefix space and no special tokens, treating their strings as ordinary text.

    Accepts a byte-level ``tokenizers`` definition (``.json``) or a SentencePiece model, which adds the
    prefix space itself. The file is loaded on construction and its contents are serialized with the object.
    """

    def __init__(self, path: str | Path) -> None:
        if Path(path).suffix == ".json":
            self._encoder = BatchEncoder(path, plain_specials=True)
            config = json.loads(Path(path).read_text(encoding="utf-8"))
            id_to_bytes = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            vocab_items = config["model"]["vocab"].items()
            id_to_bytes |= {
                token_id: decode_byte_level_token(token)
                for token, token_id in vocab_items
                if token_id not in id_to_bytes
            }
        else:
            self._encoder = SentencePieceProcessor(model_file=str(path))
            id_to_bytes = {
                token_id: self._piece_bytes(token_id)
                for token_id in range(len(self._encoder))
            }
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.n_bytes = np.array([len(token) for token in token_bytes], np.int32)
        self.starts_with_space = np.array(
            [token.startswith(b" ") for token in token_bytes]
        )

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._encoder.id_to_piece(token_id)
        if self._encoder.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARK, " ").encode()

    def encode(self, texts: pa.Array) -> TokenSequences:
        """Tokenize non-null texts without truncation."""
        if isinstance(self._encoder, BatchEncoder):
            ids, offsets = self._encoder.encode(_prepend_space(texts))
            return TokenSequences(ids.astype(np.int32), offsets)
        sequences = self._encoder.encode_as_numpy(texts.to_pylist(), num_threads=1)
        return TokenSequences(
            np.concatenate(sequences),
            lengths_to_offsets([len(seq) for seq in sequences]),
        )

    def spells(self, tokens: TokenSequences, texts: pa.Array) -> np.ndarray:
        """Check whether each text round-trips: its tokens decode to exactly that text with a prefix space."""
        token_bytes = self._spellings.take(tokens.ids)
        byte_offsets = pa.py_buffer(
            lengths_to_offsets(self.n_bytes[tokens.ids])[tokens.offsets]
        )
        decoded = pa.Array.from_buffers(
            token_bytes.type, len(texts), [None, byte_offsets, token_bytes.buffers()[2]]
        )
        return pc.equal(decoded, _prepend_space(texts).cast(token_bytes.type)).to_numpy(
            zero_copy_only=False
        )
