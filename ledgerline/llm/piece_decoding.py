"""Texts from the ids of SentencePiece pieces."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


@lru_cache(maxsize=2)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def decoded(rows: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """`rows` with `text_col`, the text that the pieces in `ids_col` (an array of int) spell.

    No ids give an empty text, and null gives null, as does an array that holds a null. Ids that the
    model doesn't have raise an error. A column of `rows` named `text_col` is replaced. Repeated rows
    stay, and an empty table gives no rows."""
    own = rows.drop(text_col)
    place = own.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _processor(model_path)
        for batch in batches:
            ids = batch.column(place).to_pylist()
            whole = [x is not None and None not in x for x in ids]
            texts = iter(pieces.decode([x for x, ok in zip(ids, whole) if ok] or [[]]))
            found = pa.array([next(texts) if ok else None for ok in whole], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, text_col])

    return own.mapInArrow(run, StructType([*own.schema, StructField(text_col, StringType())]))
