"""Audits for rows that violate the constraints declared in ``tallyhouse.schema``.

Audits filter before deduplicating, so only the violations need to be deduplicated.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
)

from tallyhouse.functions.arrays import any_of, collect_matching_labels
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.schema import TABLES, Field, Table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, Tables, open_tables

# Record pairs that must belong to the same tenant, as (table, rule, first key, second key). Each
# key is the foreign key that references the record, or None for the row itself.
SAME_TENANT_RULES = (
    ("products", "product_category", None, "category_id"),
    ("product_bundles", "bundle_component", "bundle_id", "component_id"),
    ("product_suppliers", "product_supplier", "product_id", "supplier_id"),
    ("inventory", "product_warehouse", "product_id", "warehouse_id"),
    ("purchase_orders", "order_supplier", None, "supplier_id"),
    ("purchase_orders", "order_warehouse", None, "warehouse_id"),
    ("purchase_order_items", "order_product", "po_id", "product_id"),
)


def row_identifier_columns(table_name: str) -> list[Column]:
    """Return ``table_name`` and ``row_id``, the leading columns of every audit result."""
    return [lit(table_name).alias("table_name"), col("id").alias("row_id")]


def constraint_violation_conditions(table: Table) -> dict[str, Column]:
    """Return the violation predicate for each NOT NULL and CHECK constraint. Nulls pass checks."""
    return {
        **{
            f"not_null:{f.name}": col(f.name).isNull()
            for f in table.fields
            if f.required
        },
        **{
            f"check:{f.name}": col(f.name) < f.minimum
            for f in table.fields
            if f.minimum is not None
        },
        **{f"check:{name}": ~expr(condition) for name, condition in table.checks},
    }


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each input row once per ``rule`` that it violates.

    Most rows are valid, so they are filtered out before the array of violated rules is built.
    A plain filter supports code generation and lets the scan skip row groups by their statistics.
    """
    return df.where(any_of(rules.values())).withColumn(
        "rule", explode(collect_matching_labels(rules))
    )


def is_too_long(field: Field) -> Column:
    return length(field.name) > field.max_length


def find_duplicate_ids(tables: Tables) -> DataFrame:
    """Return the ids that occur more than once in their table, with their ``occurrences``."""
    ids = union_all(
        tables[name].select(*row_identifier_columns(name)) for name in TABLES
    )
    counts = ids.groupBy("table_name", "row_id").agg(count("*").alias("occurrences"))
    return counts.where(col("occurrences") > 1)


def find_unique_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that share a unique key, with the key's ``occurrences`` and ``first_id``.

    Keys containing a null are never reported, because nulls do not match in the join.
    """
    key_columns = list(table.unique_key)
    duplicate_keys = (
        df.groupBy(*key_columns)
        .agg(
            count("*").alias("occurrences"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(col("first_id") < col("last_id"))
    )
    return lookup(df.select("id", *key_columns), duplicate_keys, key_columns).select(
        "id", "occurrences", "first_id"
    )


def find_referencing_rows(
    df: DataFrame, table_name: str, foreign_key: Field, parents: DataFrame
) -> DataFrame:
    """Return rows whose ``foreign_key`` references ``parents``, with the parent's other columns."""
    references = df.select(
        *row_identifier_columns(table_name),
        lit(foreign_key.name).alias("column_name"),
        lit(foreign_key.parent).alias("parent_table"),
        col(foreign_key.name).alias("parent_id"),
    )
    return references.join(parents.withColumnRenamed("id", "parent_id"), "parent_id")


def find_orphaned_keys(
    tables: Tables, child_tables: Iterable[Table], parents: Tables
) -> DataFrame:
    """Return the foreign keys in ``child_tables`` that have no matching row in ``parents``.

    Only distinct key values are shuffled and checked against their parent table. The few missing
    values are then joined back to the child rows. Duplicate input rows are not deduplicated.
    """
    foreign_keys = [
        (table.name, key) for table in child_tables for key in table.foreign_keys()
    ]

    def find_missing_ids(parent: str) -> DataFrame:
        key_dfs = (
            tables[name].select(key.name)
            for name, key in foreign_keys
            if key.parent == parent
        )
        referenced_ids = union_all(df.toDF("id") for df in key_dfs).dropna().distinct()
        # Use a left join, because Spark would push an anti-join below the deduplication.
        joined = referenced_ids.join(
            parents[parent].select("id", lit(1).alias("found")), "id", "left"
        )
        return joined.where(col("found").isNull()).select(
            "id", lit(parent).alias("parent")
        )

    missing_ids = materialize(
        union_all(
            map(find_missing_ids, sorted({key.parent for _, key in foreign_keys}))
        )
    )
    return union_all(
        find_referencing_rows(
            tables[name],
            name,
            key,
            missing_ids.where(col("parent") == key.parent)[["id"]],
        )
        for name, key in foreign_keys
    )


def audit_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Report rows that violate a NOT NULL or CHECK constraint."""
    tables = open_tables(spark, source)
    return union_all(
        find_rule_violations(
            tables[name], constraint_violation_conditions(table)
        ).select(*row_identifier_columns(name), "rule")
        for name, table in TABLES.items()
    ).distinct()


def audit_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Report strings that exceed their column's maximum length, measured in code points.

    Numeric columns need no bounds check, since they are read with their declared types.
    """
    tables = open_tables(spark, source)
    violations = []
    for name, table in TABLES.items():
        bounded_fields = [field for field in table.fields if field.max_length]
        length_structs = [
            struct(
                lit(field.name).alias("column_name"),
                length(field.name).alias("actual_length"),
                lit(field.max_length).alias("max_length"),
            )
            for field in bounded_fields
        ]
        if bounded_fields:
            invalid_rows = tables[name].where(any_of(map(is_too_long, bounded_fields)))
            violations.append(
                invalid_rows.select(
                    *row_identifier_columns(name), inline(array(*length_structs))
                )
            )
    return (
        union_all(violations).where(col("actual_length") > col("max_length")).distinct()
    )


def audit_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate primary keys and rows that violate a unique key."""
    tables = open_tables(spark, source)
    unique_key_violations = union_all(
        find_unique_key_violations(tables[name], table).select(
            *row_identifier_columns(name), "occurrences", "first_id"
        )
        for name, table in TABLES.items()
        if table.unique_key
    )
    violations_by_rule = {
        "primary_key": find_duplicate_ids(tables).withColumn("first_id", col("row_id")),
        "unique_key": unique_key_violations,
    }
    return union_all(
        df.select(
            "table_name", "row_id", lit(rule).alias("rule"), "occurrences", "first_id"
        )
        for rule, df in violations_by_rule.items()
    )


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report foreign keys with no matching row in their parent table. Null keys are ignored."""
    tables = open_tables(spark, source)
    return (
        find_orphaned_keys(tables, TABLES.values(), parents=tables)
        .withColumnRenamed("parent_id", "missing_id")
        .select("table_name", "row_id", "column_name", "parent_table", "missing_id")
        .distinct()
    )


def audit_tenant_isolation(spark: SparkSession, source: Source) -> DataFrame:
    """Report rows with cross-tenant references, which no schema constraint prevents."""
    tables = open_tables(spark, source)

    def with_tenant(
        df: DataFrame, table_name: str, foreign_key: str | None, output_col: str
    ) -> DataFrame:
        if foreign_key is None:
            return df.withColumn(output_col, col("company_id"))
        parents = tables[TABLES[table_name].field(foreign_key).parent]
        return df.join(
            parents.select("id", "company_id").toDF(foreign_key, output_col),
            foreign_key,
        )

    return union_all(
        tables[table_name]
        .transform(with_tenant, table_name, first_key, "first_tenant")
        .transform(with_tenant, table_name, second_key, "second_tenant")
        .where(col("first_tenant") != col("second_tenant"))
        .select(
            *row_identifier_columns(table_name),
            lit(rule).alias("rule"),
            col("first_tenant").alias("company_id"),
            col("second_tenant").alias("other_company_id"),
        )
        for table_name, rule, first_key, second_key in SAME_TENANT_RULES
    )
