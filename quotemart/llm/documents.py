"""What the operators on documents share: column choice, batches, and the held-out fold."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only doc_id and text, so that other columns of ``docs`` can have any name."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no model learns from; so does one without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def slices(batches: Iterable[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``, as texts vary much in length; a longer text comes alone."""
    for batch in batches:
        n, at = batch.num_rows, 0
        step = max(1, int(n * most_bytes / max(1, batch.nbytes)))
        while at < n:
            part = batch.slice(at, step)
            while part.num_rows > 1 and part.nbytes > 4 * most_bytes:
                part = part.slice(0, part.num_rows // 2)
            yield part
            at += part.num_rows
