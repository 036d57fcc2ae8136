"""Running per-document work over whole texts in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text handled at once by a task; a longer single text is still handled whole.
BLOCK_BYTES = 4_000_000

Work = Callable[[list, list[str]], dict]


def map_texts(documents: DataFrame, work: Work, schema: str, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """Apply ``work(ids, texts) -> columns`` to every document, block by block.

    A NULL text counts as empty and a NULL id stays NULL. Only the two named columns are
    read, so other columns of the input never clash with those of the result.
    """
    picked = documents.select(F.col(id_column).cast("long").alias("id"),
                              F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    target = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            columns = work(block.column("id").to_pylist(), block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[field.name], field.type) for field in target], schema=target)

    return picked.mapInArrow(run, schema)


def in_blocks(batches: Iterator[pa.RecordBatch], text_column: str = "text"
              ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one block stay near ``BLOCK_BYTES``."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(
            zero_copy_only=False)
        block = np.cumsum(lengths) // BLOCK_BYTES
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))
    # The worker process lives on; what the batches took must not stay with it.
    pa.default_memory_pool().release_unused()


def _arrow_schema(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(),
             "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(),
             "array<double>": pa.list_(pa.float64()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in
                      (field.split() for field in schema.split(", "))])
