"""Byte-level byte-pair encoding and decoding of text columns.

The vocabulary is a file of ranked byte strings. It is serialised as a sentencepiece BPE model:
every byte becomes one printable character, a piece scores its negative rank, so the best merge is
always the one of lowest rank, and text is not normalised. Each match of the split pattern is
encoded on its own; decoding maps ids back to byte strings.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.sources import read_table

SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Encodings of pre-tokens that a Python worker remembers at most.
REMEMBERED = 200_000
#: Characters that are encoded, or tokens that are decoded, together.
CHUNK = 250_000

_BYTE_TO_CHAR = dict(zip(range(256), (
    chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b else chr(0x0100 + b) for b in range(256))))


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (``base64 rank`` a line), in the order of their ranks."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """A field of a protocol buffer: text or message, float, or whole number."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def _characters(piece: bytes) -> str:
    return "".join(map(_BYTE_TO_CHAR.__getitem__, piece))


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the places in ``pieces``."""
    normal, unknown, bpe = 1, 2, 2
    entries = [_field(1, _field(1, _characters(piece).encode()) + _field(2, -float(rank)) + _field(3, normal))
               for rank, piece in enumerate(pieces)]
    entries.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(entries)) + _field(40, len(pieces))
    no_change = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(entries) + _field(2, trainer) + _field(3, no_change)


class Encoder:
    """Encodes texts with one vocabulary, remembering the pre-tokens it has met."""

    def __init__(self, pieces: list[bytes]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
        self.whole = {_characters(piece): np.int32(rank).tobytes() for rank, piece in enumerate(pieces)}
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}  # ids as packed 32-bit numbers, a fraction of the size of a tuple

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. A pre-token that is itself a piece is that piece, merged or not."""
        parts = [self.split.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*parts) - self.known.keys())
        mapped = [_characters(part.encode()) for part in new]
        merged = self.model.encode(mapped, num_threads=1)
        self.known.update((part, self.whole.get(m) or np.array(ids, np.int32).tobytes()) for part, m, ids in zip(new, mapped, merged))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, each)), np.int32) for each in parts]


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, about ``CHUNK`` characters at a time; null as the empty text."""
    chunk: list[str] = []
    size = 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@lru_cache(maxsize=2)
def _encoder(pieces: tuple[bytes, ...]) -> Encoder:
    return Encoder(list(pieces))


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The pieces of a rank file for all executors; without a path, the multilingual file of the
    folder that ``TOKENIZER_DIR`` names. A vocabulary has a fixed size, whatever the corpus."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return spark.sparkContext.broadcast(tuple(read_ranks(path)))


def id_batches(batches: Iterator[pa.Array], pieces: tuple[bytes, ...]) -> Iterator[pa.Array]:
    """The ids of all texts in order, handed on by chunks, so the ids of a whole batch are never held."""
    encoder = _encoder(pieces)
    for batch in batches:
        for chunk in _chunks(batch):
            ids = encoder.encode(chunk)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def byte_batches(batches: Iterator[pa.Array], pieces: tuple[bytes, ...]) -> Iterator[pa.Array]:
    """The bytes of all lists of ids in order, handed on by chunks."""
    for batch in batches:
        found, size = [], 0
        for value in batch:
            ids = value.values.to_numpy().tolist() if value.is_valid else None
            found.append(None if ids is None else b"".join(map(pieces.__getitem__, ids)))
            size += len(ids or ())
            if size >= CHUNK:
                yield pa.array(found, pa.binary())
                found, size = [], 0
        if found:
            yield pa.array(found, pa.binary())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """The token ids of a text column as ``array<int>``; null encodes like the empty text."""
    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from id_batches(batches, vocabulary.value)

    return ids_of(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The bytes that token ids stand for; cast to string for text. Null stays null."""
    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from byte_batches(batches, vocabulary.value)

    return bytes_of(ids)


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """For every document, its number of tokens and digests of the ids and of the decoded bytes."""
    pieces = share_vocabulary(spark, vocabulary)
    docs = read_table(spark, root, "documents").select("doc_id", encode(F.col("text"), pieces).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), pieces), 256).alias("decoded_sha256"))
