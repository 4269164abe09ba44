"""Tenant registry lookups, filters and aggregations."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tidelog.functions.expressions import is_true, coalesce_zero
from tidelog.operators.joins import lookup_join, materialize_keys, union_by_name
from tidelog.schemas import TENANT_KEY


class UnregisteredTenants(NamedTuple):
    """The unregistered `tenants` in a set of tables, usable instead of the registry for those tables.

    The list is usually small enough to broadcast, so rows can be checked without a shuffle.
    """

    tenants: DataFrame


Registry = DataFrame | UnregisteredTenants


def filter_by_tenant(rows: DataFrame, appid: str, dbname: str) -> DataFrame:
    """Keep the rows that belong to the given tenant."""
    return rows.filter((col("appid") == appid) & (col("dbname") == dbname))


def filter_registered(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep the rows whose tenant is in the registry."""
    return lookup_join(rows, registry.select(TENANT_KEY), TENANT_KEY, "left_semi")


def semi_join_tenants(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter `table` to the tenants that appear in `rows`."""
    return lookup_join(
        table, rows.select(TENANT_KEY).distinct(), TENANT_KEY, "left_semi"
    )


def resolve_tenants(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the tenant's `endpoint` and a `registered` flag. A registered tenant may have no endpoint."""
    tenant_lookup = registry.select(
        *TENANT_KEY, "endpoint", lit(True).alias("registered")
    )
    return lookup_join(rows, tenant_lookup, TENANT_KEY).withColumn(
        "registered", is_true("registered")
    )


def find_unregistered_tenants(
    tenants: DataFrame, registry: DataFrame
) -> UnregisteredTenants:
    """Return the tenants missing from the registry. `tenants` must already be distinct."""
    unregistered = resolve_tenants(tenants, registry).filter("NOT registered")
    return UnregisteredTenants(
        materialize_keys(unregistered.select(*TENANT_KEY, "registered"))
    )


def mark_registered(rows: DataFrame, registry: Registry) -> DataFrame:
    """Add a `registered` flag indicating whether each row's tenant is in the registry."""
    if not isinstance(registry, UnregisteredTenants):
        return resolve_tenants(rows, registry).drop("endpoint")
    has_tenant_key = isnotnull("appid") & isnotnull("dbname")
    joined = lookup_join(rows, registry.tenants, TENANT_KEY)
    return joined.withColumn("registered", coalesce("registered", has_tenant_key))


def sum_counts_per_tenant(registry: DataFrame, *count_tables: DataFrame) -> DataFrame:
    """Sum the tables' count columns for every registered tenant, defaulting to 0."""
    count_columns = [
        name
        for table in count_tables
        for name in table.columns
        if name not in TENANT_KEY
    ]
    combined = union_by_name(
        [registry.select(*TENANT_KEY, lit(True).alias("registered")), *count_tables]
    )
    totals = [coalesce_zero(F.sum(name)).alias(name) for name in count_columns]
    summary = combined.groupBy(TENANT_KEY).agg(
        F.max("registered").alias("registered"), *totals
    )
    return summary.filter("registered").drop("registered")
