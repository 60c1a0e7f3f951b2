"""Loading raw trip files of any layout into one typed table."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Container, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.functions.times import MONTH_FORMAT
from tripdemand.operators.cleaning import is_clean
from tripdemand.operators.raw_columns import PICKUP_TIME
from tripdemand.schemas import TRIP_SCHEMA
from tripdemand.session import run_concurrently
from tripdemand.settings import CLEANING_RULES, CleaningRules
from tripdemand.sources import files, trip_files

log = logging.getLogger(__name__)

SOURCE = "source"
MONTH = "pickup_month"
IS_CLEAN = "is_clean"

_STANDARD_TYPES = {field.name: field.dataType for field in TRIP_SCHEMA}


def ingest_trips(
    spark: SparkSession,
    raw_path: str,
    output: str,
    rules: CleaningRules = CLEANING_RULES,
) -> DataFrame:
    """Overwrite ``output`` with all trips, partitioned by ``pickup_month``, and return the written table.

    All rows and columns are preserved. Standard columns are cast to their expected types, extra columns keep theirs,
    and all names are lowercased. ``source`` is the name of the file's parent directory and ``is_clean`` flags trips
    that pass ``rules``. An input column that collides with an added column is renamed to ``raw_<name>``. Each
    source's differences from the standard schema are logged and written to ``_sources.json``.
    """
    sources = _read_layouts_by_source(spark, raw_path)
    common_types = trip_files.resolve_common_types(
        [df for dfs in sources.values() for df in dfs]
    )
    target_types = _STANDARD_TYPES | {
        name.lower(): common_types[name]
        for name in sorted(common_types, key=str.lower)
        if name.lower() not in _STANDARD_TYPES
    }
    renames = {
        name: _make_unique_name(name, target_types)
        for name in (SOURCE, MONTH, IS_CLEAN)
    }
    source_dfs = (
        trip_files.align_and_union(dfs, target_types, {})
        .withColumnsRenamed(renames)
        .select(F.lit(name).alias(SOURCE), "*")
        for name, dfs in sources.items()
    )
    derived_columns = {
        IS_CLEAN: is_clean(rules),
        MONTH: F.date_format(PICKUP_TIME, MONTH_FORMAT),
    }
    trips = reduce(DataFrame.union, source_dfs).withColumns(derived_columns)

    with files.own_output(spark, output):
        trips.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(MONTH).parquet(output)
    output_df = spark.read.schema(trips.schema).parquet(output)

    row_counts = dict(output_df.groupBy(SOURCE).count().collect())
    report = {
        name: {"rows": row_counts.get(name, 0), **_diff_schemas(dfs)}
        for name, dfs in sources.items()
    }
    files.write_json(spark, f"{output}/_sources.json", report)
    for name, summary in report.items():
        log.info("Loaded source %s into %s: %s", name, output, summary)
    return output_df


def _read_layouts_by_source(
    spark: SparkSession, raw_path: str
) -> dict[str, list[DataFrame]]:
    paths_by_source = defaultdict(list)
    for path in trip_files.list_trip_files(spark, raw_path):
        paths_by_source[path.split("/")[-2]].append(path)
    if not paths_by_source:
        raise FileNotFoundError(f"No raw trip files found at {raw_path}")
    root = files.root_folder(spark, raw_path)
    schema_groups = run_concurrently(
        spark,
        lambda paths: trip_files.read_schema_groups(spark, paths, root),
        paths_by_source.values(),
    )
    return dict(zip(paths_by_source, schema_groups, strict=True))


def _make_unique_name(name: str, existing_names: Container[str]) -> str:
    return (
        _make_unique_name(f"raw_{name}", existing_names)
        if name in existing_names
        else name
    )


def _diff_schemas(dfs: Sequence[DataFrame]) -> dict[str, Any]:
    """Return a source's missing columns, extra columns and type mismatches relative to the standard schema."""
    stored_types = trip_files.get_stored_types(dfs)
    mismatches = {
        name: stored_types.get(name, set()) - {dtype}
        for name, dtype in _STANDARD_TYPES.items()
    }
    return {
        "missing": [name for name in _STANDARD_TYPES if name not in stored_types],
        "extra": sorted(name for name in stored_types if name not in _STANDARD_TYPES),
        "differently_typed": {
            name: sorted(dtype.simpleString() for dtype in dtypes)
            for name, dtypes in mismatches.items()
            if dtypes
        },
    }
