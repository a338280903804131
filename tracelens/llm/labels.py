"""The part of labelled documents that models may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, by a checksum of the id, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
