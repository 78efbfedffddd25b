"""Profile fragments: merging into unified profiles, dedupe, versions, upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stitchlake.functions.paths import resolve

# Unified profile attributes and the fragment paths they come from.
PROFILE_ATTRIBUTES = (
    ("first_name", "person.first_name"),
    ("last_name", "person.last_name"),
    ("birth_date", "person.birth_date"),
    ("gender", "person.gender"),
    ("email", "contact.email"),
    ("phone", "contact.phone"),
    ("city", "home.city"),
    ("country_code", "home.country_code"),
    ("postal_code", "home.postal_code"),
    ("loyalty_tier", "loyalty.tier"),
    ("loyalty_points", "loyalty.points"),
    ("email_consent", "consents.email_marketing"),
)


def newest_non_null(value: Column, order: Column) -> Column:
    """Value of the row with the largest ``order`` among rows where the value is not null.

    ``max_by`` skips rows whose ordering is null, so nulls never win; it is a
    partial aggregate, so hot keys are reduced map-side before the shuffle.
    """
    return F.max_by(value, F.when(value.isNotNull(), order))


def merge_timestamp(fragments: DataFrame, attributes=PROFILE_ATTRIBUTES, key: str = "crm_id") -> DataFrame:
    """One row per key: each attribute from the newest (ts, dataset_id, fragment_id) fragment having it."""
    order = F.struct("ts", "dataset_id", "fragment_id")
    aggs = [newest_non_null(resolve(fragments.schema, path)[0], order).alias(name) for name, path in attributes]
    return (
        fragments.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*aggs, F.count(F.lit(1)).alias("n_fragments"), F.max("ts").alias("last_updated"))
    )


def merge_precedence(fragments: DataFrame, ranks: DataFrame, attributes=PROFILE_ATTRIBUTES, key: str = "crm_id") -> DataFrame:
    """Dataset-precedence merge: smallest rank first, then newest ts, dataset_id, fragment_id.

    ``ranks`` is (dataset_id, precedence); datasets without one rank after all
    ranked datasets. It holds one row per dataset; adaptive execution broadcasts
    it when its measured size is small.
    """
    unranked = 2**31
    ranked = fragments.filter(F.col(key).isNotNull()).join(
        ranks.select("dataset_id", F.col("precedence").alias("_rank")), "dataset_id", "left"
    )
    order = F.struct(
        (-F.coalesce(F.col("_rank").cast("bigint"), F.lit(unranked))).alias("r"),
        F.col("ts"),
        F.col("dataset_id"),
        F.col("fragment_id"),
    )
    aggs = [newest_non_null(resolve(ranked.schema, path)[0], order).alias(name) for name, path in attributes]
    return ranked.groupBy(key).agg(*aggs, F.count(F.lit(1)).alias("n_fragments"), F.max("ts").alias("last_updated"))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key in the given order (explicit, unique tiebreak expected)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Row with the largest ``order_cols`` per key, as an aggregate (partial, skew-safe).

    ``max_by(struct(*), struct(order))`` avoids sorting a hot key's rows in one task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order_cols)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def earliest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order_cols)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def upsert(stored: DataFrame | None, changes: DataFrame, attributes, key: str = "crm_id") -> DataFrame:
    """Partial-row update: per attribute, a non-null change replaces the stored value when its
    (ts, dataset_id, fragment_id) order is larger. Order-independent and idempotent.

    ``stored`` carries, per attribute, the value and its ``<name>__ord`` struct.
    """
    order = F.struct("ts", "dataset_id", "fragment_id")
    batch = changes.filter(F.col(key).isNotNull()).select(
        key,
        *[
            F.struct(
                F.when(resolve(changes.schema, path)[0].isNotNull(), order).alias("o"),
                resolve(changes.schema, path)[0].alias("v"),
            ).alias(name)
            for name, path in attributes
        ],
        F.col("ts").alias("last_updated"),
    )
    if stored is not None:
        batch = stored.select(key, *[name for name, _ in attributes], "last_updated").unionByName(batch)
    aggs = [F.max_by(F.col(name), F.col(name)["o"]).alias(name) for name, _ in attributes]
    merged = batch.groupBy(key).agg(*aggs, F.max("last_updated").alias("last_updated"))
    # an attribute never set keeps an empty (null-order) slot
    return merged.select(
        key,
        *[F.coalesce(F.col(name), F.struct(F.lit(None).cast(batch.schema[name].dataType["o"].dataType).alias("o"),
                                           F.lit(None).cast(batch.schema[name].dataType["v"].dataType).alias("v"))).alias(name)
          for name, _ in attributes],
        "last_updated",
    )


def upsert_values(state: DataFrame, attributes, key: str = "crm_id") -> DataFrame:
    return state.select(key, *[F.col(name)["v"].alias(name) for name, _ in attributes], "last_updated")


def identity_map(fragments: DataFrame, key: str = "crm_id") -> DataFrame:
    """Per (key, namespace): sorted distinct ids and the newest primary id."""
    entries = fragments.filter(F.col(key).isNotNull()).select(
        key, "ts", "fragment_id", F.explode("identities").alias("e")
    )
    return entries.groupBy(key, F.col("e.namespace").alias("namespace")).agg(
        F.array_sort(F.collect_set(F.col("e.id"))).alias("ids"),
        F.max_by(F.col("e.id"), F.when(F.col("e.is_primary"), F.struct("ts", "fragment_id"))).alias("primary_id"),
    )
