"""SentencePiece encoding and decoding through a table of distinct marked words.

A vocabulary whose pieces never continue past a white-space marker segments
every marked word on its own.  So each distinct marked word of a block is
segmented and decoded once, and the ids and texts are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sheaf.llm.texts import ChunkTable, id_and_text, read_file, text_blocks, worker_object

MARK = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")


class PieceCodec:
    """Encodes and decodes lists of marked words (white space, then other characters)."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(len(self.processor)))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("this model has pieces that cross a white-space marker; encode whole texts instead")
        self.blank = np.array([self.processor.piece_to_id(MARK)], np.int32).tobytes()
        self.table = ChunkTable(self._encode)

    def _encode(self, words: list[str]) -> list[tuple[bytes, str]]:
        """Ids as int32 bytes, and the decoded text with its first marker as a space."""
        ids = self.processor.encode([word[1:] for word in words], num_threads=1)
        texts = self.processor.decode(ids, num_threads=1)
        return [
            (np.array(i, np.int32).tobytes(), f" {text}") if len(word) > 1 else (self.blank, " ")
            for word, i, text in zip(words, ids, texts, strict=True)
        ]

    def __call__(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        split = [_MARKED_WORD.findall(f" {text.replace(MARK, ' ')}") if text else [] for text in texts]
        code = self.table.codes(split)
        ids, decoded = [], []
        for words in split:
            codes = list(map(code, words))
            ids.append(b"".join([c[0] for c in codes]))
            decoded.append("".join([c[1] for c in codes])[1:])
        return ids, decoded


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids array<int>, decoded string`` of every row of ``docs``.

    ``ids`` are the library's for the whole text, without begin or end ids, and
    ``decoded`` is what it decodes them to.  Null and empty texts give no ids
    and an empty string.  Repeated rows and rows without an id are encoded too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(model_file))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_object(("pieces", hash(shared.value)), lambda: PieceCodec(shared.value))
        for batch in batches:
            for part, texts in text_blocks(batch):
                ids, decoded = codec(texts)
                ends = np.cumsum([0, *map(len, ids)]) // 4
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return id_and_text(docs).mapInArrow(encode, "doc_id bigint, ids array<int>, decoded string")
