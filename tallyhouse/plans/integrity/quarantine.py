"""Validated loading of raw extracts, quarantining rows that violate schema constraints.

Validation runs on the narrow key columns and produces a small set of rejected ids. The full
rows are then moved only once, to either the clean table or the quarantine table.
"""

from collections.abc import Iterator
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.numbers import coalesce_zero, sum_if
from tallyhouse.functions.times import JSON_TIME_FORMAT
from tallyhouse.operators.joins import split_by_bloom_filter, union_all
from tallyhouse.plans.integrity.audits import (
    find_rule_violations,
    constraint_violation_conditions,
    find_orphaned_keys,
    is_too_long,
    find_duplicate_ids,
    row_identifier_columns,
    find_unique_key_violations,
)
from tallyhouse.plans.integrity.deletes import ids_for_table, exclude_rows
from tallyhouse.schema import LEDGER, TABLES, Table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store, replace
from tallyhouse.sources.tables import (
    Source,
    Tables,
    open_tables,
    table_change,
    mark_ids_unique,
)

QUARANTINE = "quarantine"
REASONS = ("repeated", "invalid", "orphan", "duplicate")


def _tables_by_dependency_level() -> Iterator[list[Table]]:
    """Yield the tables in topological levels, each depending only on earlier levels."""
    sorter = TopologicalSorter(
        {
            name: {key.parent for key in table.foreign_keys()}
            for name, table in TABLES.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [TABLES[name] for name in sorted(ready)]
        sorter.done(*ready)


def _find_invalid_rows(df: DataFrame, table: Table) -> DataFrame:
    length_rules = {
        f"length:{f.name}": is_too_long(f) for f in table.fields if f.max_length
    }
    violations = find_rule_violations(
        df, constraint_violation_conditions(table) | length_rules
    )
    return violations.select(
        *row_identifier_columns(table.name), "rule", lit(True).alias("is_invalid")
    )


def _find_invalid_or_orphaned_rows(
    raw: Tables, level: list[Table], accepted: Tables
) -> DataFrame:
    """Return rows that violate a row-level constraint or reference a parent not in ``accepted``."""
    violations = [_find_invalid_rows(raw[table.name], table) for table in level]
    if any(table.foreign_keys() for table in level):
        rule = concat(lit("foreign_key:"), "column_name").alias("rule")
        violations.append(
            find_orphaned_keys(raw, level, accepted).select(
                "table_name", "row_id", rule
            )
        )
    return (
        union_all(violations)
        .groupBy("table_name", "row_id")
        .agg(
            when(bool_or("is_invalid"), "invalid").otherwise("orphan").alias("reason"),
            sort_array(collect_set("rule")).alias("rules"),
        )
    )


def _find_duplicate_key_rows(valid_rows: DataFrame, table: Table) -> DataFrame:
    return (
        find_unique_key_violations(valid_rows, table)
        .where(col("id") > col("first_id"))
        .select(
            *row_identifier_columns(table.name),
            lit("duplicate").alias("reason"),
            lit(["unique_key"]).alias("rules"),
        )
        .distinct()
    )


def find_rejected_rows(raw: Tables) -> DataFrame:
    """Return the rejection ``reason`` and violated ``rules`` for each id that cannot be loaded.

    Parent tables are validated before their children, so rejections cascade to all descendants.
    """
    rejections, accepted = [], raw
    for level in _tables_by_dependency_level():
        rejections = [
            materialize(
                union_all(
                    [*rejections, _find_invalid_or_orphaned_rows(raw, level, accepted)]
                )
            )
        ]
        accepted = exclude_rows(raw, *rejections)
        if duplicates := [
            _find_duplicate_key_rows(accepted[t.name], t) for t in level if t.unique_key
        ]:
            rejections = [materialize(union_all(rejections + duplicates))]
            accepted = exclude_rows(raw, *rejections)
    return rejections[0]


def _reject_duplicate_ids(raw: Tables) -> DataFrame:
    return find_duplicate_ids(raw).select(
        "table_name",
        "row_id",
        lit("repeated").alias("reason"),
        lit(["primary_key"]).alias("rules"),
        (col("occurrences") - 1).alias("row_count"),
    )


def row_as_json(table: Table) -> Column:
    """Serialize a row to a JSON ``record`` column, preserving nulls and microsecond precision."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": JSON_TIME_FORMAT}
    return to_json(struct(*table.columns), options).alias("record")


def _build_quarantine_records(raw: Tables, rejections: DataFrame) -> DataFrame:
    """Attach the full row as JSON to each rejection. Extra copies are counted, not listed."""
    return union_all(
        raw[name]
        .join(ids_for_table(rejections, name), "id")
        .select(
            *row_identifier_columns(name),
            "reason",
            "rules",
            "row_count",
            row_as_json(table),
        )
        for name, table in TABLES.items()
    ).distinct()


def _build_load_summary(raw: Tables, store: Store) -> DataFrame:
    """Count the input rows per table, and the loaded and quarantined rows actually in the store."""

    def label_rows(df: DataFrame, table_name: str, reason: str) -> DataFrame:
        labels = {"table_name": table_name, "reason": reason, "row_count": 1}
        return df.select(
            *[lit(value).alias(column) for column, value in labels.items()]
        )

    counts = union_all(
        [
            # Include every table name so that empty tables still get a summary row.
            store.spark.tvf.explode(lit(list(TABLES))).toDF("table_name"),
            *[label_rows(raw[name], name, "read") for name in TABLES],
            *[label_rows(store.read(name), name, "loaded") for name in TABLES],
            store.read(QUARANTINE).select("table_name", "reason", "row_count"),
        ]
    )
    return counts.groupBy("table_name").agg(
        *[
            coalesce_zero(sum_if(col("reason") == reason, col("row_count"))).alias(
                f"{reason}_rows"
            )
            for reason in ("read", *REASONS, "loaded")
        ]
    )


def load_tables_with_quarantine(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Load raw extracts into clean tables and quarantine each rejected row with its reason.

    The first matching reason applies: *repeated* (an extra copy of a row), *invalid* (violates a
    row-level constraint), *orphan* (its parent was not loaded) or *duplicate* (shares a unique key
    with a lower id). All eleven tables and the quarantine are written in one commit to the
    ``target`` store, which any other job can use as its source. Returns row counts per table.
    """
    raw = open_tables(spark, source)
    store = Store(spark, target)
    rejected_ids = find_rejected_rows(raw)
    duplicate_ids = materialize(_reject_duplicate_ids(raw))
    rejections = union_all(
        [rejected_ids.withColumn("row_count", lit(1)), duplicate_ids]
    )
    # Most movements are neither rejected nor duplicated, so they skip the join and deduplication.
    valid_movements, suspect_movements = split_by_bloom_filter(
        raw.ledger, ids_for_table(rejections, LEDGER), ["id"]
    )
    tables_to_check = raw.replacing(**{LEDGER: materialize(suspect_movements)})
    accepted = exclude_rows(tables_to_check, rejected_ids)
    # Deduplicate only the tables that contain duplicates, to avoid unnecessary shuffles.
    tables_with_duplicates = duplicate_ids.agg(collect_set("table_name")).first()[0]
    clean_tables = {
        name: (
            accepted[name].distinct()
            if name in tables_with_duplicates
            else accepted[name]
        )
        for name in TABLES
    }
    clean_tables[LEDGER] = mark_ids_unique(
        clean_tables[LEDGER].unionByName(valid_movements)
    )
    outputs = clean_tables | {
        QUARANTINE: _build_quarantine_records(tables_to_check, rejections)
    }
    changes = {name: table_change(replace, name, df) for name, df in outputs.items()}
    store.commit(changes, **raw.retiring(*TABLES))
    return _build_load_summary(raw, store)
