"""SentencePiece encoding and decoding through a table of distinct marked words.

When no piece of a model crosses a white-space marker, a text's pieces are those of its
marked words in turn. Each task splits its texts at the markers, segments each distinct
marked word once (`word_table`) and joins the ids back by position; decoding joins the
words' decoded texts the same way. No shuffle: documents are encoded where they are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from provmaster.llm.corpus import small_batches, with_text
from provmaster.llm.word_table import marked_word_pieces

_MARKED = re.compile(" +[^ ]*")
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())),
                     ("decoded", pa.string())])


def _marked_words(text: str) -> list[str]:
    """The words of a text, each without the one marker before it."""
    if not text:
        return []
    text = text.replace("▁", " ")
    if "  " in text or text[0] == " ":
        return [m[1:] for m in _MARKED.findall(" " + text)]
    return text.split(" ")


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode whole texts with a SentencePiece model file and decode the ids again.

    Returns doc_id, ids (array of int, without begin or end ids) and decoded (what the ids
    decode to), equal to the library's own encode and decode. Null and empty texts give no
    ids. Rows without an id are left out; repeated rows are encoded each. Every executor
    must find the model at `model_path`.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = marked_word_pieces(model_path)
        for batch in small_batches(batches):
            ends, ids, decoded = [0], [], []
            for text in batch.column("text").to_pylist():
                found = [table[w] for w in _marked_words(text)]
                ids.append(b"".join([f[0] for f in found]))
                ends.append(ends[-1] + len(ids[-1]) // 4)
                decoded.append("".join([f[1] for f in found])[1:])
            values = pa.Array.from_buffers(pa.int32(), ends[-1],
                                           [None, pa.py_buffer(b"".join(ids))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(decoded, pa.string())], schema=_SCHEMA)

    return with_text(docs, id_col, text_col).mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")
