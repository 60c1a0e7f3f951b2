"""Data quality profiling for any table. Each report scans its input once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tripdemand.functions import sketches
from tripdemand.functions.columns import (
    explode_rows,
    alias_columns,
    quoted,
    make_struct,
)
from tripdemand.functions.numbers import finite_or_null, is_finite, rounded_ratio
from tripdemand.operators.literals import fill_missing_keys, create_literal_table
from tripdemand.operators.quantiles import QUARTILES, Distribution
from tripdemand.schemas import INT, STRING, schema

_ORDERED_AS_TEXT = (StringType, DateType, TimestampType, TimestampNTZType)

_SUMMARY_TYPE = """struct<
    position: int,
    non_null_count: bigint,
    distinct_sketch: binary,
    numbers: struct<size: bigint, low: double, high: double, mean: double, variance: double, sketch: binary>,
    text: struct<low: string, high: string>
>"""


def _null_percentage() -> Column:
    return rounded_ratio(F.col("null_count") * 100.0, F.col("total_rows"), 2).alias(
        "null_percentage"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Count nulls per column, in descending order. NaN and empty strings do not count as null."""
    totals = df.agg(
        F.count("*").alias("total_rows"),
        F.array(*(F.count(quoted(name)) for name in df.columns)).alias("filled"),
    )
    null_counts = totals.select(
        explode_rows(
            {
                "column_name": F.lit(name),
                "total_rows": F.col("total_rows"),
                "null_count": F.col("total_rows") - F.col("filled")[index],
            }
            for index, name in enumerate(df.columns)
        )
    )
    return rank_nulls(null_counts)


def rank_nulls(profile: DataFrame) -> DataFrame:
    """Build the :func:`null_profile` report from precomputed null counts, such as a :func:`column_profile`."""
    # The unpartitioned window only processes one row per column.
    rank = F.rank().over(Window.orderBy(F.desc("null_count")))
    ranked = profile.select(
        "column_name",
        "total_rows",
        "null_count",
        _null_percentage(),
        rank.alias("null_rank"),
    )
    return ranked.orderBy("null_rank", "column_name")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate (total minus distinct) row counts."""
    row_counts = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))
    total = F.coalesce(F.sum("_copies"), F.lit(0))
    distinct = F.count("*")
    return row_counts.agg(
        total.alias("total_rows"),
        distinct.alias("distinct_rows"),
        (total - distinct).alias("duplicate_count"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: data type, null count, approximate distinct count and type-specific statistics.

    Numeric columns report min, max, approximate quartiles, mean and sample standard deviation over finite values.
    String, date and timestamp columns report their min and max as strings.
    """
    column_metadata = _build_column_metadata(df.sparkSession, df.schema)
    summaries = _merge_summaries(_compute_partial_summaries(df))
    return (
        fill_missing_keys(
            column_metadata,
            summaries,
            "position",
            "total_rows",
            "non_null_count",
            "distinct_count_approx",
        )
        .withColumn("null_count", F.col("total_rows") - F.col("non_null_count"))
        .select(
            "column_name",
            "data_type",
            "total_rows",
            "non_null_count",
            "null_count",
            _null_percentage(),
            "distinct_count_approx",
            "min_value",
            *(
                F.col("quartiles")[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            "max_value",
            "mean",
            "stddev",
            "min_text",
            "max_text",
        )
    )


def _build_column_metadata(
    spark: SparkSession, fields: Iterable[StructField]
) -> DataFrame:
    """Build one metadata row per field, so reports also include columns that have no values."""
    metadata_rows = [
        (position, field.name, field.dataType.simpleString())
        for position, field in enumerate(fields)
    ]
    return create_literal_table(
        spark, metadata_rows, schema(position=INT, column_name=STRING, data_type=STRING)
    )


def _compute_partial_summaries(df: DataFrame) -> DataFrame:
    """Compute one row of mergeable statistics per task group and column ``position``.

    Sketch aggregates evaluate their arguments without codegen, so the inputs are projected first.
    """
    projections, summaries = {}, []
    for position, field in enumerate(df.schema):
        value = quoted(field.name)
        hash_column = f"hash_{position}"
        value_column = f"value_{position}"
        is_numeric = isinstance(field.dataType, NumericType)
        projections[hash_column] = sketches.hash_or_null(
            value if isinstance(field.dataType, AtomicType) else value.cast("string")
        )
        projections[value_column] = (
            finite_or_null(value.cast("double")) if is_numeric else value
        )
        summary = make_struct(
            position=F.lit(position),
            non_null_count=F.count(hash_column),
            distinct_sketch=F.hll_sketch_agg(hash_column),
            numbers=_numeric_summary(value_column) if is_numeric else F.lit(None),
            text=(
                _text_summary(value_column)
                if isinstance(field.dataType, _ORDERED_AS_TEXT)
                else F.lit(None)
            ),
        )
        summaries.append(summary.cast(_SUMMARY_TYPE))
    return (
        df.select(sketches.task_group(), *alias_columns(projections))
        .groupBy("task_group")
        .agg(F.count("*").alias("total_rows"), F.array(*summaries).alias("summaries"))
        .select("total_rows", F.inline("summaries"))
    )


def _numeric_summary(column: str) -> Column:
    agg_funcs = (F.count, F.min, F.max, F.avg, F.var_pop, sketches.quantile_sketch)
    return F.struct(*(agg_func(column) for agg_func in agg_funcs))


def _text_summary(column: str) -> Column:
    return F.struct(F.min(column), F.max(column))


def _merge_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per column, combining the variance within and between task groups."""
    count = F.col("numbers.size")
    mean = F.col("numbers.mean")
    column_window = Window.partitionBy("position")
    sum_of_squares = count * (
        F.col("numbers.variance") + (mean - F.col("overall_mean")) ** 2
    )
    return (
        partial_summaries.withColumn(
            "overall_mean",
            F.try_divide(
                F.sum(count * mean).over(column_window),
                F.sum(count).over(column_window),
            ),
        )
        .groupBy("position")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("non_null_count").alias("non_null_count"),
            sketches.estimate_distinct_count("distinct_sketch").alias(
                "distinct_count_approx"
            ),
            F.min("numbers.low").alias("min_value"),
            sketches.merge_quantile_sketches(
                "numbers.sketch", QUARTILES.values()
            ).alias("quartiles"),
            F.max("numbers.high").alias("max_value"),
            F.first("overall_mean").alias("mean"),
            F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(count) - 1)).alias(
                "stddev"
            ),
            F.min("text.low").alias("min_text"),
            F.max("text.high").alias("max_text"),
        )
    )


def exact_quartiles(df: DataFrame) -> DataFrame:
    """Compute the exact count, distinct count and quartiles of the finite values in each numeric column."""
    numeric_fields = [
        field for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_fields:
        raise ValueError("The table has no numeric column")
    numeric_array = F.array(
        *(quoted(field.name).cast("double") for field in numeric_fields)
    )
    finite_values = df.select(
        F.posexplode(numeric_array).alias("position", "value")
    ).filter(is_finite(F.col("value")))
    distribution = Distribution.of(finite_values, "value", ["position"])
    counts = distribution.counts.groupBy("position").agg(
        F.sum("frequency").alias("value_count"), F.count("*").alias("distinct_count")
    )
    column_stats = counts.join(distribution.quantiles(QUARTILES), "position")
    column_metadata = _build_column_metadata(df.sparkSession, numeric_fields)
    return fill_missing_keys(
        column_metadata, column_stats, "position", "value_count", "distinct_count"
    ).drop("position", "data_type")
