"""Auditing of each role's effective table privileges. Enforcement is left to the platform."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.graph import transitive_closure


def resolve_inherited_roles(role_edges_df: DataFrame) -> DataFrame:
    """Return every `inherited_role` of each `role_name`, including itself, with the shortest path length as `depth`."""
    closure_df = transitive_closure(
        role_edges_df.selectExpr("parent_role AS source", "child_role AS target")
    )
    return closure_df.selectExpr(
        "source AS role_name", "target AS inherited_role", "depth"
    )


def resolve_table_privileges(
    role_edges_df: DataFrame, grants_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Return each role's effective table privileges from direct and inherited grants.

    A grant on all tables in a layer covers those that existed at grant time, and a grant on future tables
    covers those created later. `has_usage` indicates whether the role can access the table at all, which
    requires USAGE on both the database and the table's layer.
    """
    inheritable_grants_df = grants_df.withColumnRenamed("role_name", "inherited_role")
    effective_grants_df = grants_df.unionByName(
        resolve_inherited_roles(role_edges_df)
        .join(inheritable_grants_df, "inherited_role")
        .select(*grants_df.columns)
    )

    # Within each group, the latest ALL_TABLES grant and the earliest FUTURE_TABLES grant subsume the others.
    grant_bounds_df = effective_grants_df.groupBy(
        "role_name", "layer", "privilege"
    ).agg(
        expr("max(granted_seq) FILTER (WHERE scope = 'ALL_TABLES') AS covers_until"),
        expr("min(granted_seq) FILTER (WHERE scope = 'FUTURE_TABLES') AS covers_after"),
    )
    usage_by_role = effective_grants_df.filter("privilege = 'USAGE'").groupBy(
        "role_name"
    )
    usage_by_role = usage_by_role.agg(
        expr("bool_or(scope = 'DATABASE') AS uses_database"),
        expr("collect_set(layer) FILTER (WHERE scope = 'SCHEMA') AS used_layers"),
    )
    table_grants_df = grant_bounds_df.join(tables_df, "layer").filter(
        "created_seq <= covers_until OR created_seq > covers_after"
    )
    return table_grants_df.join(usage_by_role, "role_name", "left").selectExpr(
        "role_name",
        "layer",
        "table_name",
        "privilege",
        "(uses_database AND array_contains(used_layers, layer)) IS TRUE AS has_usage",
    )
