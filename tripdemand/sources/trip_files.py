"""Read raw trip files whose columns, name casing and types may vary by vendor or year."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tripdemand.functions.columns import alias_columns, quoted
from tripdemand.operators.raw_columns import EXPECTED_TYPES, try_cast_column
from tripdemand.schemas import ROW_ID, STRING, schema
from tripdemand.session import configure
from tripdemand.sources import files

_SOURCE_DESCRIPTION = "raw trip files"


def read_trips(
    spark: SparkSession, pattern: str, with_row_id: bool = False
) -> DataFrame:
    """Read raw meter records with the union of all files' columns, filling missing columns with null.

    Column names are matched case-insensitively. A column keeps its stored type if that is the same in all files.
    Otherwise it is cast to its expected type, or to string if none is defined.

    ``row_id`` is a hash of the file path relative to the input root, the file size and the row index. It
    distinguishes duplicate rows and is independent of input location and partitioning, so it serves as the
    key for deterministic sampling on any cluster.
    """
    root = files.root_folder(
        spark, files.require_path(spark, pattern, _SOURCE_DESCRIPTION)
    )
    merged_df = _try_read_merged(spark, [pattern])
    dfs = (
        [merged_df]
        if merged_df is not None
        else read_schema_groups(spark, list_trip_files(spark, pattern), root)
    )
    extra_columns = (
        {ROW_ID: _row_id(files.uri_without_scheme(spark, root))} if with_row_id else {}
    )
    return align_and_union(dfs, resolve_common_types(dfs), extra_columns)


def list_trip_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the data files matching ``pattern``."""
    df = spark.read.schema(schema(any_column=STRING)).parquet(
        files.require_path(spark, pattern, _SOURCE_DESCRIPTION)
    )
    return sorted(map(unquote, df.inputFiles()))


def read_schema_groups(
    spark: SparkSession, paths: Sequence[str], root: str
) -> list[DataFrame]:
    """Return one DataFrame per group of files with compatible schemas, based on their Parquet footers.

    Spark merges the footers in parallel. A file list with type conflicts is bisected until each part can be merged.
    """

    def split_by_schema(
        group_paths: Sequence[str],
    ) -> Iterator[tuple[StructType, Sequence[str]]]:
        if (merged_df := _try_read_merged(spark, group_paths)) is not None:
            yield merged_df.schema, group_paths
        else:
            yield from split_by_schema(group_paths[: len(group_paths) // 2])
            yield from split_by_schema(group_paths[len(group_paths) // 2 :])

    paths_by_schema = defaultdict(list)
    for group_schema, group_paths in split_by_schema(
        [files.escape_glob(path) for path in paths]
    ):
        paths_by_schema[group_schema] += group_paths
    return [
        spark.read.schema(group_schema).option("basePath", root).parquet(*group_paths)
        for group_schema, group_paths in paths_by_schema.items()
    ]


def get_stored_types(dfs: Sequence[DataFrame]) -> dict[str, set[DataType]]:
    """Map each lowercase column name to the set of types it is stored as."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name.lower()].add(field.dataType)
    return dict(types_by_column)


def resolve_common_types(dfs: Sequence[DataFrame]) -> dict[str, DataType]:
    """Map each column name, in its first-seen casing, to a common type for all DataFrames."""
    original_names = {name.lower(): name for df in reversed(dfs) for name in df.columns}
    return {
        original_names[name]: (
            data_types.pop()
            if len(data_types) == 1
            else EXPECTED_TYPES.get(name, STRING)
        )
        for name, data_types in get_stored_types(dfs).items()
    }


def align_and_union(
    dfs: Sequence[DataFrame],
    types: Mapping[str, DataType],
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    """Align DataFrames to ``types`` and union them, appending ``extra_columns``, which may reference ``_metadata``."""

    def align_schema(df: DataFrame) -> DataFrame:
        fields = {field.name.lower(): field for field in df.schema}

        def align_column(name: str, data_type: DataType) -> Column:
            if (field := fields.get(name.lower())) is None:
                return F.lit(None).cast(data_type)
            return (
                quoted(field.name)
                if field.dataType == data_type
                else try_cast_column(field, data_type)
            )

        return df.select(
            *(
                align_column(name, data_type).alias(name)
                for name, data_type in types.items()
            ),
            *alias_columns(extra_columns),
        )

    return reduce(DataFrame.union, map(align_schema, dfs))


def _try_read_merged(spark: SparkSession, patterns: Sequence[str]) -> DataFrame | None:
    """Read the files with schema merging, or return None if their column types conflict."""
    try:
        return configure(spark).read.option("mergeSchema", True).parquet(*patterns)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise


def _row_id(root: str) -> Column:
    path = F.col("_metadata.file_path")
    relative_path = F.substr(path, F.instr(path, root) + len(root))
    return F.xxhash64(relative_path, "_metadata.file_size", "_metadata.row_index")
