"""SentencePiece encoding and decoding through a table of distinct chunks.

A piece of the vocabulary never has a white-space marker after another character
and never holds a line feed, so no piece can span the start of a marked word or
a line break.  A text therefore falls into chunks that are segmented
independently.  Every task keeps a table from chunk to packed ids, segments each
distinct chunk once, and joins the ids of a text back together by position.

Token ids are packed as little-endian unsigned 32-bit integers, the layout that
training readers map into memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.corpus import TEXTS_AT_ONCE, read_documents

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
CHUNK = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
MAX_MODEL_BYTES = 64 << 20


class ChunkTable:
    """Packed ids of the chunks seen so far.  It is emptied when it holds ``max_chunks``,
    which bounds a task's memory and changes no result."""

    def __init__(self, model: bytes, max_chunks: int = 400_000):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.max_chunks = max_chunks
        self.ids: dict[str, bytes] = {}
        self.anchor = len(self.pieces.encode("\n"))
        vocabulary = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in vocabulary):
            raise ValueError("this vocabulary has pieces that span words; chunks can't be encoded alone")

    def encode(self, text: str) -> bytes:
        chunks = CHUNK.findall(self.pieces.normalize(text))
        new = [c for c in dict.fromkeys(chunks) if c not in self.ids]
        if len(self.ids) + len(new) > self.max_chunks:
            self.ids.clear()
            new = list(dict.fromkeys(chunks))
        # A line feed in front keeps the library from adding its own marker to the chunk.
        for chunk, ids in zip(new, self.pieces.encode(["\n" + c for c in new], num_threads=1)):
            self.ids[chunk] = np.array(ids[self.anchor:], "<u4").tobytes()
        return b"".join(map(self.ids.__getitem__, chunks))

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Packed ids of whole texts with begin and end ids, few texts at a time, so that a task never holds those of a whole batch."""
        first, last = (np.array([i], "<u4").tobytes() for i in (self.pieces.bos_id(), self.pieces.eos_id()))
        for texts in batches:
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                few = texts.slice(start, TEXTS_AT_ONCE).to_pylist()
                yield pa.array([first + self.encode(t or "") + last for t in few], pa.binary())


def read_model(path: str) -> bytes:
    """The model file, read on the driver; its size is checked because every task gets a copy."""
    if os.path.getsize(path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the packed ids of each whole text, with begin and end ids.

    A NULL text counts as empty and gives just those two ids.  A column already
    called ``into`` is replaced; all other columns and repeated rows pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return ChunkTable(shared.value).encode_batches(batches)

    return docs.withColumn(into, encode(F.col(text)))


def decode_ids(docs: DataFrame, model: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that packed ids stand for; NULL ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for packed in batches:
            yield pd.Series([pieces.decode(np.frombuffer(p or b"", "<u4").tolist()) for p in packed], dtype=object)

    return docs.withColumn(into, decode(F.col(ids)))


def token_count(packed: Column) -> Column:
    return (F.octet_length(packed) / 4).cast("long")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report the token count and both digests."""
    model = read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = encode_texts(read_documents(spark, tables_dir, "doc_id", "text"), model)
    decoded = decode_ids(encoded.drop("text"), model)
    return decoded.select("doc_id", token_count(F.col("token_ids")).alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
