"""Intermediate Parquet tables in the shared folder. Unlike checkpoints, they are compressed and columnar."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripdemand.session import get_fixed_partition_count
from tripdemand.sources import files
from tripdemand.workspace import generate_temp_path, get_shared_folder

Store = Callable[[DataFrame], DataFrame]

# Rows may be wide, and both the writer and the reader hold a whole row group in memory.
ROW_GROUP_BYTES = 16 << 20

DOCUMENTS_PER_FILE = 20_000

# Above this multiple of the target file count, creating the files costs more than an extra shuffle.
_TOO_MANY_FILES = 10


def write_table(df: DataFrame, path: str, replacing_own: bool = False) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Set ``replacing_own`` to overwrite a table the caller just wrote."""
    writer = df.write.mode("overwrite" if replacing_own else "error")
    writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a temporary table that is retained as long as downstream results may read it."""
    return write_table(df, generate_temp_path(df.sparkSession, purpose))


def compact_partitions(df: DataFrame, document_count: int) -> DataFrame:
    """Repartition a shuffled ``df`` to suit ``document_count`` if it would otherwise produce many small files."""
    spark = df.sparkSession
    file_count = max(
        spark.sparkContext.defaultParallelism, document_count // DOCUMENTS_PER_FILE
    )
    return (
        df.repartition(file_count)
        if get_fixed_partition_count(spark) > _TOO_MANY_FILES * file_count
        else df
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with files.staging_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda df: write_table(df, f"{folder}/table-{next(table_ids)}")
