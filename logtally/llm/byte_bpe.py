"""Encode whole texts to byte-level BPE identifiers, and decode them again.

The vocabulary is a rank file (base64 bytes and rank per line). It is written out as a
``sentencepiece`` BPE model: each token becomes a piece of printable characters,
one per byte, scored by its negative rank, so the library's best-score merges are
the vocabulary's lowest-rank merges, and no text normalisation takes place.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from logtally.llm.pretokens import TextValues, byte_letters
from logtally.llm.texts import map_texts
from logtally.sources.tables import read_table


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank of every line of a rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model whose piece ``i + 1`` is the ``i``-th token by rank.

    Piece 0 is the unknown piece that the format requires; every byte has a piece,
    so no text ever needs it. Ranks stay below 2**24 and are exact as scores.
    """
    if any(bytes([b]) not in ranks for b in range(256)) or max(ranks.values()) >= 1 << 24:
        raise ValueError("the vocabulary must hold every single byte, with ranks below 2**24")
    letters = byte_letters()
    unknown, bpe = 2, 2
    pieces = [_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))]
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        text = "".join(letters[b] for b in token).encode()
        pieces.append(_field(1, _field(1, text) + _field(2, -float(rank))))
    trainer = _field(3, bpe)
    as_it_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, as_it_is)


class ByteBpe:
    """Encoder and decoder over one serialised model; ids are the vocabulary's ranks."""

    def __init__(self, model: bytes, ids: np.ndarray):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = ids
        self.letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(self.letters)}
        pieces = map(self.processor.id_to_piece, range(1, len(ids) + 1))
        self.tokens = {
            int(i): bytes(map(byte_of.__getitem__, piece)) for i, piece in zip(ids, pieces, strict=True)
        }
        self.encode = TextValues(self._encode_piece, b"".join)

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one pre-token as little-endian unsigned 32-bit numbers."""
        found = self.processor.encode("".join([self.letters[b] for b in piece.encode()]))
        return self.ids[np.array(found, dtype=np.int64) - 1].tobytes()

    def decode(self, encoded: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(encoded, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(model: bytes, ids: bytes) -> ByteBpe:
    """Kept by the worker process from one task to the next."""
    return ByteBpe(model, np.frombuffer(ids, "<u4"))


def byte_bpe_round_trip(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text and decode the identifiers again.

    Returns ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    numbers), ``decoded_sha256`` (of the decoded bytes) and ``lossless`` (decoded bytes equal
    the text's) per document. ``vocabulary`` is a rank file, read once by the driver.
    Strings that look like special tokens are ordinary text. A null or empty text has no
    tokens; repeated rows are each encoded; an empty table gives an empty result.
    """
    ranks = read_ranks(vocabulary)
    model, ids = sentencepiece_model(ranks), np.array(sorted(ranks.values()), dtype="<u4").tobytes()

    def prepare():
        codec = _codec(model, ids)

        def of_text(data: bytes) -> tuple:
            encoded = codec.encode(data.decode())
            decoded = codec.decode(encoded)
            return (
                len(encoded) // 4,
                hashlib.sha256(encoded).hexdigest(),
                hashlib.sha256(decoded).hexdigest(),
                decoded == data,
            )

        return of_text

    outputs = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string", "lossless": "boolean"}
    return map_texts(docs, outputs, prepare, id_column, text_column)


def byte_bpe_round_trip_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return byte_bpe_round_trip(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
