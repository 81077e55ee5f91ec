"""Product hierarchies flattened to product-to-group rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens import config


def product_groups(members: DataFrame, scopes: DataFrame, defs: DataFrame,
                   scope: str = config.HIERARCHY_SCOPE, owner: str = config.HIERARCHY_OWNER,
                   prefix: str = config.HIERARCHY_PREFIX) -> DataFrame:
    """Current hierarchy: members of the reporting scope's groups owned by ``owner``.

    Members match scopes on (group, scope) and definitions on group. The
    group name must start with ``prefix`` (case-sensitive) and is
    upper-cased. Bag semantics: a repeated member row or definition gives a
    repeated output row. The filters reject NULLs, so both joins are inner.
    """
    s = scopes.filter(F.col("scope_type") == scope).select("group_code", "scope_id")
    d = (defs.filter((F.col("owner") == owner) & F.col("group_name").startswith(prefix))
             .select("group_code", "group_name"))
    return (members.select("product_id", "group_code", "scope_id")
                   .join(s, ["group_code", "scope_id"], "inner")
                   .join(d, "group_code", "inner")
                   .select("product_id", F.upper("group_name").alias("product_group")))


def legacy_product_groups(members: DataFrame, groups: DataFrame,
                          hierarchy: str = config.LEGACY_HIERARCHY,
                          category: str = config.LEGACY_CATEGORY,
                          prefix: str = config.HIERARCHY_PREFIX) -> DataFrame:
    """Previous hierarchy: members and groups matched on (group, hierarchy).

    Keeps one hierarchy, one report category (exact) and group names starting
    with ``prefix`` (case-sensitive); the name is upper-cased.
    """
    m = members.filter(F.col("hierarchy") == hierarchy).select("product_id", "group_code", "hierarchy")
    g = (groups.filter((F.col("category") == category) & F.col("group_name").startswith(prefix))
               .select("group_code", "hierarchy", "group_name"))
    return (m.join(g, ["group_code", "hierarchy"], "inner")
             .select("product_id", F.upper("group_name").alias("product_group")))
