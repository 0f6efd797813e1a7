"""Byte-level BPE token ids of whole texts, and the texts back from the ids.

A vocabulary of byte strings with merge ranks is written out as a SentencePiece BPE model: every byte
becomes one character, every entry a piece scored by its negative rank, and the text is not normalised
further. Merging the best-scored pair first is then the same as merging the lowest rank first. Texts
are cut by the split pattern; each cut piece is encoded alone, and an entry of the vocabulary is taken
as it is. Ids are packed as little-endian unsigned 32-bit integers, the usual layout of training files.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from feedlens.llm.text_parts import PART, part_groups

# The split pattern published with this family of vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHARACTERS = [chr(0x100 + b) for b in range(256)]  # stand for the bytes; none is blank or a control
HELD = 50_000_000  # bytes of encoded words that a worker remembers


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a file with a base64 entry and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(rank) for entry, rank in (line.split() for line in lines if line.strip())}


def _characters(data: bytes) -> str:
    return "".join(map(CHARACTERS.__getitem__, data))


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model in which the piece with index i is the i-th entry by rank.

    Ranks must run from 0 without gaps, so that indexes are ids; the model's own unknown piece comes last.
    """
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    model = sentencepiece_model_pb2.ModelProto()
    for entry, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=_characters(entry), score=-rank)
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    plain = model.normalizer_spec
    plain.name, plain.add_dummy_prefix, plain.remove_extra_whitespaces, plain.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


class ByteCodec:
    """Encodes and decodes texts with a serialised model of ``piece_model``."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT)
        byte = {c: b for b, c in enumerate(CHARACTERS)}
        self.entries = [bytes(map(byte.__getitem__, self.pieces.id_to_piece(i))) for i in range(self.pieces.vocab_size() - 1)]
        self.whole = {entry: i.to_bytes(4, "little") for i, entry in enumerate(self.entries)}
        self.known, self.held = {}, 0

    def _learn(self, words: set[str]) -> None:
        """Put the packed ids of ``words`` into ``known``."""
        data = {word: word.encode() for word in words}
        self.held += sum(map(len, data.values())) + 100 * len(data)
        merged = [word for word in words if data[word] not in self.whole]
        self.known.update((word, self.whole[d]) for word, d in data.items() if d in self.whole)
        ids = self.pieces.encode([_characters(data[word]) for word in merged], num_threads=1)
        self.known.update((word, array("I", i).tobytes()) for word, i in zip(merged, ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        packed = [[] for _ in texts]
        for group in part_groups(texts):
            words = [self.split.findall(part) for _, part in group]
            if new := set(chain.from_iterable(words)).difference(self.known):
                self._learn(new)
            for (row, _), some in zip(group, words):
                packed[row].append(b"".join(map(self.known.__getitem__, some)))
            if self.held > HELD:
                self.known, self.held = {}, 0
        return list(map(b"".join, packed))

    def decode(self, packed: bytes) -> bytes:
        ids = array("I", packed)
        return b"".join(b"".join(map(self.entries.__getitem__, ids[i : i + PART])) for i in range(0, len(ids), PART))


@lru_cache(maxsize=2)
def _codec(model: bytes) -> ByteCodec:
    return ByteCodec(model)


class Tokenizer:
    """The vocabulary of a rank file as column functions. The file is read once, where the job starts."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        self.model = spark.sparkContext.broadcast(piece_model(read_ranks(ranks_path)))

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text; those of a null or empty text are empty."""
        model = self.model

        @F.arrow_udf(T.BinaryType())
        def packed(texts: pa.Array) -> pa.Array:
            return pa.array(_codec(model.value).encode([t or "" for t in texts.to_pylist()]), pa.binary())

        return packed(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed token ids stand for; null ids give null."""
        model = self.model

        @F.arrow_udf(T.BinaryType())
        def data(ids: pa.Array) -> pa.Array:
            codec = _codec(model.value)
            return pa.array([codec.decode(i.as_py()) if i.is_valid else None for i in ids], pa.binary())

        return data(ids)


def document_tokens(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the bytes decoded from them.

    The rank file is by default that for many languages in the folder TOKENIZER_DIR. Rows that repeat
    are all returned.
    """
    tokenizer = Tokenizer(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return docs.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
