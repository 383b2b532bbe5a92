"""Load records with missing fields, applying the schema's default values.

As in a database insert, only an absent field takes its default. An explicit null stays null.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    from_json,
    inline,
    json_object_keys,
    lit,
    struct,
    trim,
    when,
)

from tallyhouse.functions.times import AS_OF, timestamp_ntz_literal
from tallyhouse.operators.joins import union_all
from tallyhouse.schema import INT, NOW, TABLES, Field, Table
from tallyhouse.sources import files
from tallyhouse.sources.tables import Tables


def _default_value(field: Field, as_of: datetime) -> Column:
    return (
        timestamp_ntz_literal(as_of)
        if field.default is NOW
        else lit(field.default).cast(field.type)
    )


def apply_defaults(df: DataFrame, table: str, as_of: datetime = AS_OF) -> DataFrame:
    """Select the columns of ``table`` from ``df``, filling missing columns with their defaults."""
    existing_columns = set(df.columns)
    return df.select(
        *[
            (
                field.name
                if field.name in existing_columns
                else _default_value(field, as_of).alias(field.name)
            )
            for field in TABLES[table].fields
        ]
    )


def downcast_to_int(df: DataFrame, column: str) -> DataFrame:
    """Cast a computed quantity to its declared 32-bit type, unless any value would overflow."""
    fits_in_int = df.where(
        col(column).isNotNull() & col(column).try_cast(INT).isNull()
    ).isEmpty()
    return df.withColumn(column, col(column).cast(INT)) if fits_in_int else df


def _parse_json_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each line into a ``sent`` struct, plus ``keys`` to distinguish null from absent."""
    return lines.where(trim("value") != "").select(
        from_json("value", table.struct, {"mode": "FAILFAST"}).alias("sent"),
        json_object_keys("value").alias("keys"),
    )


def _value_or_default(field: Field, as_of: datetime) -> Column:
    value = col("sent")[field.name]
    if field.default is None:
        return value
    return when(array_contains("keys", field.name), value).otherwise(
        _default_value(field, as_of)
    )


def load_feed(lines: DataFrame, table: str, as_of: datetime = AS_OF) -> DataFrame:
    """Parse one JSON object per ``value`` into rows of ``table``. Malformed lines raise an error."""
    table_definition = TABLES[table]
    return _parse_json_lines(lines, table_definition).select(
        *[
            _value_or_default(field, as_of).alias(field.name)
            for field in table_definition.fields
        ]
    )


def open_feeds(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> Tables:
    """Open the JSON Lines feeds at ``<folder>/<table>.json`` as a source for any job."""
    return Tables(
        lambda name: load_feed(spark.read.text(f"{folder}/{name}.json"), name, as_of),
        lambda name: files.exists(spark, f"{folder}/{name}.json"),
    )


def defaulted_fields(
    feeds: Mapping[str, DataFrame], as_of: datetime = AS_OF
) -> DataFrame:
    """Report the loaded value of every absent or null field that has a default.

    ``loaded_value`` is the default cast to a string if the field was absent, and null if the feed
    contained an explicit null.
    """
    reports = []
    for name, lines in feeds.items():
        field_structs = [
            when(
                col("sent")[field.name].isNull(),
                struct(
                    lit(field.name).alias("column_name"),
                    _value_or_default(field, as_of)
                    .cast("string")
                    .alias("loaded_value"),
                ),
            )
            for field in TABLES[name].fields
            if field.default is not None
        ]
        if field_structs:
            reports.append(
                _parse_json_lines(lines, TABLES[name]).select(
                    lit(name).alias("table_name"),
                    col("sent.id").alias("row_id"),
                    inline(array_compact(array(*field_structs))),
                )
            )
    return union_all(reports)
