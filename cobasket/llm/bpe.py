"""Byte-level BPE encoding and decoding with reuse of repeated passages.

Texts are cut where a rolling hash of the last bytes says so, so that a passage
shared by many documents is cut in the same places in each of them. A chunk is
encoded once and its tokens are reused for later documents of the same task.

Tokens at a join of two chunks would be wrong, as a word may span it. A space
between two plain characters always starts a new token, whatever surrounds it.
So each chunk is encoded only between its first and its last such point, where
its tokens are sure to agree with those of the whole text, and what lies around
a join, from one agreement point to the next, is encoded anew.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

#: Splits text into words before merging; the usual pattern of byte-level BPE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A chunk has 2 ** CHUNK_BITS bytes on average.
CHUNK_BITS = 10
#: Chunks kept for reuse by one task, in bytes of text.
REUSE_BYTES = 16 << 20
#: A new number for each byte value, for the rolling hash.
BYTE_HASH = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)

#: A space between two characters that aren't white space. Of those beyond ASCII, blocks of
#: UTF-8 without any white space count.
AGREEMENT = rb"(?:[A-Za-z0-9.,]|[\xC3-\xDF][\x80-\xBF]|[\xE0\xE4-\xED][\x80-\xBF]{2}) (?=[A-Za-z0-9\xC3-\xDF\xE0\xE4-\xED])"
FIRST_AGREEMENT = re.compile(AGREEMENT)
LAST_AGREEMENT = re.compile(rb".*" + AGREEMENT, re.DOTALL)

#: White space that is too long for the look-ahead of SPLIT_PATTERN.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ranks, and special tokens, of a byte-level BPE file in JSON.

    Raises ValueError if ids don't follow the order of the merges, as ranks must.
    """
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    # Bytes that don't print stand in the file as the code points from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    vocab = data["model"]["vocab"]
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
    merged = [vocab[a + b] for a, b in pairs]
    if data["normalizer"] or merged != sorted(merged):
        raise ValueError(f"{path} isn't plain byte-level BPE with ids in merge order")
    return ranks, special


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``, fixed by the 32 bytes before each."""
    h = BYTE_HASH[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    ends = np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    return [*ends[ends < len(data)].tolist(), len(data)]


class Encoder:
    """Encodes texts one after the other, reusing the chunks they share."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]) -> None:
        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.ranks = ranks
        self.special = tuple(special)
        self.known: dict[bytes, np.ndarray] = {}
        self.room = REUSE_BYTES

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """Merges a text as one piece. Few tasks need it, and it takes as much memory as ``bpe``."""
        return tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def _tokens(self, data: bytes) -> np.ndarray:
        text, start, parts = data.decode("utf-8"), 0, []
        for space in LONG_SPACE.finditer(text):
            # All but the last character is one piece, as is white space before a special token or the end.
            end = space.end() - (space.end() < len(text) and not text.startswith(self.special, space.end()))
            parts.append(self.bpe.encode_to_numpy(text[start : space.start()], allowed_special="all"))
            parts.append(self.whole.encode_to_numpy(text[space.start() : end], disallowed_special=()))
            start = end
        last = self.bpe.encode_to_numpy(text[start:], allowed_special="all")
        return np.concatenate([*parts, last]) if parts else last

    def _reused(self, data: bytes) -> np.ndarray:
        found = self.known.get(data)
        if found is None:
            found = self._tokens(data)
            self.room -= len(data)
            if self.room < 0:
                self.known, self.room = {}, REUSE_BYTES
            self.known[data] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text, the same as without chunks."""
        data = text.encode("utf-8")
        if not data:
            return np.empty(0, np.uint32)
        parts, start, pending = [], 0, 0
        for end in chunk_ends(data):
            chunk = data[start:end]
            first, last = FIRST_AGREEMENT.search(chunk), LAST_AGREEMENT.match(chunk)
            if first and last and first.end() < last.end():
                left, right = start + first.end() - 1, start + last.end() - 1
                parts.append(self._tokens(data[pending:left]))
                parts.append(self._reused(data[left:right]))
                pending = right
            start = end
        parts.append(self._tokens(data[pending:]))
        return np.concatenate(parts)


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the token ids of each whole text as little-endian 32-bit numbers.

    ``path`` is a byte-level BPE file in the JSON form of the tokenizers library,
    read by the driver only. A null text has no tokens. Special tokens written out
    in a text become their ids; none are added. An existing column ``ids`` is replaced.
    """
    ranks, special = vocabulary(path)
    docs = docs.drop("ids")
    schema = StructType([*docs.schema.fields, StructField("ids", BinaryType())])
    at = docs.columns.index(text)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, special)
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "").astype("<u4").tobytes() for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], schema.names)

    return docs.mapInArrow(encoded, schema)


def decode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``decoded``, the text that the numbers in ``ids`` stand for.

    Special tokens are written out. Null ``ids`` give an empty text; bytes that
    aren't UTF-8 become replacement characters.
    """
    ranks, special = vocabulary(path)
    docs = docs.drop("decoded")
    schema = StructType([*docs.schema.fields, StructField("decoded", StringType())])
    at = docs.columns.index("ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Encoder(ranks, special).bpe
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(i.as_py() or b"", "<u4").tolist()) for i in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return docs.mapInArrow(decoded, schema)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(encoded: DataFrame, path: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the text decoded from them."""
    ids = F.col("ids")
    return decode_documents(encoded, path).select(
        "doc_id",
        (F.octet_length(ids) / 4).cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of the ``documents`` table in ``folder``, encoded and decoded again."""
    path = tokenizer_path()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return token_digests(encode_documents(docs, path).drop("text"), path)
