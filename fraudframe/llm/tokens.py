"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudframe.llm.arrow import map_batches

BYTE_BPE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# White space so long that the fast encoder's pattern search runs out of steps.
LONG_SPACE = re.compile(r"\s{100000}")
# How byte-level BPE vocabularies of this kind split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str = BYTE_BPE, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts with the vocabulary of a rank file.

    Texts with very long white space go to the slower tokenizer in the ``.json``
    file beside it, which has the same vocabulary and gives the same ids.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self.patient_path = os.path.splitext(path)[0] + ".json"

    @cached_property
    def patient(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.patient_path)

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids; none for null. An end-of-text mark in the text is one id."""
        if text and LONG_SPACE.search(text):
            return array("I", self.patient.encode(text, add_special_tokens=False).ids).tobytes()
        if text and END_OF_TEXT in text:
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self.encoding.encode_ordinary(text or "")).tobytes()


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_bytes: int = 4) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text), in pieces of at most ``capacity``.

    A document is its ids followed by ``end_id``; null and empty texts have
    that one id. Longer documents are cut so that only the first piece can be
    shorter than ``capacity``. Returns doc_id, piece, start, length and
    ``ids``, the piece's little-endian unsigned ids of ``id_bytes`` bytes each:
    2 halve what is stored and shuffled, for vocabularies of up to 65,536 ids.
    """
    encoders: list[TextEncoder] = []  # one for each Python worker, made there
    end = np.array([end_id], dtype=f"<u{id_bytes}").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not encoders:
            encoders.append(TextEncoder(tokenizer))
            if encoders[0].encoding.n_vocab > 256**id_bytes:
                raise ValueError(f"ids of this vocabulary do not fit into {id_bytes} bytes")
        rows, pieces, starts, ids = [], [], [], []
        for row, found in enumerate(map(encoders[0].encode, batch.column("text").to_pylist())):
            if id_bytes != 4:
                found = np.frombuffer(found, "<u4").astype(f"<u{id_bytes}").tobytes()
            found += end
            total = len(found) // id_bytes
            first = total % capacity or capacity
            edges = [0, *range(first, total + 1, capacity)]
            for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                rows.append(row)
                pieces.append(piece)
                starts.append(start)
                ids.append(found[id_bytes * start : id_bytes * stop])
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()), pa.array([len(x) // id_bytes for x in ids], pa.int64()), pa.array(ids, pa.binary()),
            ],
            names=["doc_id", "piece", "start", "length", "ids"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select("doc_id", "text"), cut, schema)


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The other columns of ``docs`` and, in place of ``text``, its ``tokens`` with the end id."""
    encoders: list[TextEncoder] = []

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not encoders:
            encoders.append(TextEncoder(tokenizer))
        sizes = [len(x) // 4 + 1 for x in map(encoders[0].encode, batch.column("text").to_pylist())]
        kept = [c for c in batch.schema.names if c != "text"]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(sizes, pa.int64())], names=[*kept, "tokens"]
        )

    return map_batches(docs, count, docs.drop("text").schema.add("tokens", "long"))
