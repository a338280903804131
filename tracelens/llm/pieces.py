"""Documents as SentencePiece ids and back."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.piece_transducer import PieceTransducer
from tracelens.llm.storage import read_table
from tracelens.llm.words import text_slices

MODEL = "piece_bpe_32k.model"

_TRANSDUCERS: dict[int, PieceTransducer] = {}


def _transducer(model_file: bytes) -> PieceTransducer:
    """One transducer per Python worker, so that later tasks find its words remembered."""
    key = hash(model_file)
    if key not in _TRANSDUCERS:
        _TRANSDUCERS[key] = PieceTransducer(model_file)
    return _TRANSDUCERS[key]


ENCODED = pa.struct([("pieces", pa.list_(pa.int32())), ("exact", pa.bool_())])


def encoded(spark: SparkSession, text: Column, model: str) -> Column:
    """A struct of each text's ``pieces``, its ids under the model file at path ``model``, and ``exact``.

    ``exact`` tells whether decoding the ids gives the same text. A NULL text has
    NULL pieces, an empty one none; both are exact.
    """
    shared = spark.sparkContext.broadcast(Path(model).read_bytes())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The worker may still hold free memory from tasks of other operators.
        pa.default_memory_pool().release_unused()
        transducer = _transducer(shared.value)
        # Each slice is handed on at once: a batch of long texts may be many slices.
        for batch in batches:
            start = 0
            for part in text_slices(batch):
                valid = batch.slice(start, len(part)).is_valid()
                start += len(part)
                texts = part.to_pylist()
                rows = [transducer.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                exact = [transducer.decode(ids.tolist()) == t for ids, t in zip(rows, texts)]
                pieces = pa.ListArray.from_arrays(ends, np.concatenate(rows))
                yield pa.StructArray.from_arrays([pc.if_else(valid, pieces, None), pa.array(exact)], fields=list(ENCODED))

    return F.arrow_udf(encode, "pieces array<int>, exact boolean").asNondeterministic()(text)


def decoded(spark: SparkSession, ids: Column, model: str) -> Column:
    """The text of each array of piece ids; NULL stays NULL.

    Decoding returns the encoded text exactly, except that U+2581, which stands
    for a space in pieces, comes back as a space.
    """
    shared = spark.sparkContext.broadcast(Path(model).read_bytes())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(shared.value)
        for rows in batches:
            yield pa.array((transducer.decode(r.values.to_pylist()) if r.is_valid else None for r in rows), pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding gives its text back."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = documents.select("doc_id", encoded(spark, F.col("text"), model).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("bigint").alias("n_pieces"), "pieces", "exact")
