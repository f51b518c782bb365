"""Intermediate tables in the shared folder, and batch helpers for map functions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from airgrain.session import table_path, workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    whole plan before this point.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """The stored table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``max_bytes`` of text, one row at least.

    Batches are counted in rows, so a batch of very long texts would otherwise
    be expanded to Python objects all at once.
    """
    for batch in batches:
        start, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for i, length in enumerate(lengths):
            if i > start and size + length > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length
        if start < len(lengths):
            yield batch.slice(start)
