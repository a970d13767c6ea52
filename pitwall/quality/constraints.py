"""Checks for key constraints that a database would enforce but file-based tables do not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import union_all
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import STORED_TABLES, Table


def check_constraints(warehouse: Warehouse) -> DataFrame:
    """Count the rows (`bad_rows`) that violate each constraint declared on each table.

    The natural key rules are 'required' and 'unique'. Each foreign key rule is named after its
    column.
    """
    key_checks = [
        _check_natural_key(warehouse, table)
        for table in STORED_TABLES
        if table.natural_key
    ]
    return union_all([*key_checks, _check_foreign_keys(warehouse)]).fillna(0)


def _check_natural_key(warehouse: Warehouse, table: Table) -> DataFrame:
    has_null_key = " OR ".join(f"{name} IS NULL" for name in table.natural_key)
    missing_required = " OR ".join(
        [has_null_key, *(f"{name} IS NULL" for name in table.also_required)]
    )
    return (
        warehouse.read(table)
        .groupBy(*table.natural_key)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(f"count_if({missing_required}) AS incomplete"),
        )
        .selectExpr(
            "sum(copies) AS checked_rows",
            "sum(incomplete) AS required",
            f"sum(if({has_null_key}, 0, copies - 1)) AS unique",
        )
        .unpivot("checked_rows", None, "rule", "bad_rows")
        .selectExpr(f"'{table.name}' AS table_name", "rule", "checked_rows", "bad_rows")
    )


def _check_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Check all foreign keys in one join, after aggregating each to its distinct values."""
    foreign_keys = [
        (table, *fk) for table in STORED_TABLES for fk in table.parents.items()
    ]
    parent_indexes = {
        parent: STORED_TABLES.index(parent) for _, _, parent in foreign_keys
    }
    references = union_all(
        warehouse.read(table).selectExpr(
            f"{index} AS rule_number",
            f"{parent_indexes[parent]} AS parent",
            f"{column} AS id",
        )
        for index, (table, column, parent) in enumerate(foreign_keys)
    )
    parent_ids = union_all(
        warehouse.read(table).selectExpr(f"{index} AS parent", f"{table.id} AS id")
        for table, index in parent_indexes.items()
    )
    violation_counts = (
        references.groupBy("rule_number", "parent", "id")
        .count()
        .join(parent_ids.withColumn("known", F.lit(True)), ["parent", "id"], "left")
        .groupBy("rule_number")
        .agg(
            F.expr("sum(count) AS checked_rows"),
            F.expr("sum(if(id IS NULL OR known, 0, count)) AS bad_rows"),
        )
    )
    values_sql = ", ".join(
        f"({index}, '{table.name}', '{column}')"
        for index, (table, column, _) in enumerate(foreign_keys)
    )
    all_rules = warehouse.spark.sql(
        f"VALUES {values_sql} AS rules(rule_number, table_name, rule)"
    )
    return all_rules.join(violation_counts, "rule_number", "left").drop("rule_number")
