"""Audience (segment) evaluation and membership operators.

Audience definitions are a small configuration table: each has attribute
conditions on profile paths, an optional event condition (event type, minimum
count, lookback days) and include/exclude references to other audiences.
Evaluation is one pass: profile attributes and per-audience event counts are
computed as columns of one row per customer, every audience becomes a boolean
column (dependencies first), and members are exploded from one array column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stitchlake.functions.paths import resolve
from stitchlake.operators.profiles import newest_non_null


@dataclass
class Audience:
    audience_id: str
    status: str = "active"
    evaluation: str = "batch"
    ttl_days: int | None = None
    conditions: list = field(default_factory=list)  # (path, op, value)
    event_type: str | None = None
    min_events: int | None = None
    lookback_days: int | None = None
    include: list = field(default_factory=list)
    exclude: list = field(default_factory=list)


def load_audiences(definitions: DataFrame) -> list[Audience]:
    """Read the (fixed-size) definition table into configuration objects."""
    out = []
    for r in definitions.orderBy("audience_id").collect():
        out.append(
            Audience(
                audience_id=r["audience_id"],
                status=r["status"],
                evaluation=r["evaluation"],
                ttl_days=r["ttl_days"],
                conditions=[(c["path"], c["op"], c["value"]) for c in (r["conditions"] or [])],
                event_type=r["event_type"],
                min_events=r["min_events"],
                lookback_days=r["lookback_days"],
                include=list(r["include_audiences"] or []),
                exclude=list(r["exclude_audiences"] or []),
            )
        )
    return out


def _attr_name(path: str) -> str:
    return "a__" + path.replace(".", "__")


def _event_name(aud: Audience) -> str:
    return "n__" + aud.audience_id


def crm_events(events: DataFrame) -> DataFrame:
    """(crm_id, event_id, event_type, ts) for every CRMID entry of every event."""
    return events.select(
        "event_id", "event_type", "ts",
        F.explode(F.filter("identities", lambda x: x["namespace"] == "CRMID")).alias("_e"),
    ).select(F.col("_e.id").alias("crm_id"), "event_id", "event_type", "ts")


def customer_features(fragments: DataFrame, events: DataFrame, audiences: list[Audience], as_of) -> DataFrame:
    """One row per customer (non-null crm_id of fragments) with merged condition attributes
    and, per event audience, the distinct qualifying event count."""
    paths = sorted({p for a in audiences for p, _, _ in a.conditions})
    order = F.struct("ts", "dataset_id", "fragment_id")
    attr_aggs = [newest_non_null(resolve(fragments.schema, p)[0], order).alias(_attr_name(p)) for p in paths]
    profiles = fragments.filter(F.col("crm_id").isNotNull()).groupBy("crm_id").agg(
        F.count(F.lit(1)).alias("_n"), *attr_aggs
    ).drop("_n")
    event_auds = [a for a in audiences if a.event_type is not None]
    if not event_auds:
        return profiles
    as_of_ts = F.lit(as_of).cast("timestamp")
    longest = max(int(a.lookback_days or 0) for a in event_auds)
    types = sorted({a.event_type for a in event_auds})
    ev = crm_events(
        events.filter(
            F.col("event_type").isin(types)
            & (F.col("ts") < as_of_ts)
            & (F.col("ts") >= as_of_ts - F.make_interval(days=F.lit(longest)))
        )
    )
    # distinct qualifying events per audience in two plain aggregates: one flag per audience for each
    # (customer, event), then the flags summed per customer; count_distinct per audience would copy
    # every event row once per audience before the shuffle
    qualifies = {
        _event_name(a): (F.col("event_type") == a.event_type)
        & (F.col("ts") >= as_of_ts - F.make_interval(days=F.lit(int(a.lookback_days or 0))))
        for a in event_auds
    }
    per_event = ev.filter(F.col("event_id").isNotNull()).groupBy("crm_id", "event_id").agg(
        *[F.max(cond.cast("int")).alias(name) for name, cond in qualifies.items()]
    )
    per_customer = per_event.groupBy("crm_id").agg(
        *[F.sum(F.col(name)).cast("bigint").alias(name) for name in qualifies]
    )
    joined = profiles.join(per_customer, "crm_id", "left")
    return joined.fillna(0, subset=[_event_name(a) for a in event_auds])


def _condition(path: str, op: str, value: str) -> Column:
    attr = F.col(_attr_name(path))
    if op == "=":
        cond = attr.cast("string") == F.lit(value)
    elif op == "in":
        cond = attr.cast("string").isin([v for v in value.split(",")])
    elif op == ">=":
        cond = attr.cast("string").try_cast("double") >= F.lit(float(value))
    else:
        raise ValueError(f"unknown condition operator {op!r}")
    return F.coalesce(cond, F.lit(False))


def with_memberships(features: DataFrame, audiences: list[Audience]) -> tuple[DataFrame, dict[str, Column]]:
    """``features`` with a boolean column per audience, and the column of each audience.

    An audience's column comes after those it refers to, so a reference is a column and not a copy of
    its condition. A reference to an unknown audience, or one closing a cycle, is false; an
    audience on a cycle has a condition of its own for each way that leads there.
    """
    by_id = {a.audience_id: a for a in audiences}
    columns: dict[str, Column] = {}

    def build(aid: str, stack: tuple) -> tuple[Column, bool]:
        """The condition, and whether it holds wherever the audience is referred to."""
        nonlocal features
        if aid in columns:
            return columns[aid], True
        if aid not in by_id:
            return F.lit(False), True
        if aid in stack:
            return F.lit(False), False
        a, cond, whole = by_id[aid], F.lit(True), True
        for p, op, v in a.conditions:
            cond = cond & _condition(p, op, v)
        if a.event_type is not None:
            n = F.col(_event_name(a))
            cond = cond & ((n == 0) if int(a.min_events or 0) == 0 else (n >= int(a.min_events)))
        for refs, member in ((a.include, True), (a.exclude, False)):
            for ref in refs:
                found, known = build(ref, stack + (aid,))
                cond, whole = cond & (found if member else ~found), whole and known
        if whole or not stack:
            name = f"in__{aid}"
            features = features.withColumn(name, cond)
            columns[aid] = F.col(f"`{name}`")
            if not whole:  # holds for this audience itself, not for references that start elsewhere on the cycle
                own[aid] = columns.pop(aid)
                return own[aid], False
            return columns[aid], True
        return cond, False

    own: dict[str, Column] = {}
    for a in audiences:
        build(a.audience_id, ())
    return features, columns | own


def evaluate(fragments: DataFrame, events: DataFrame, audiences: list[Audience], as_of,
             chosen: list[str] | None = None) -> DataFrame:
    """Members (audience_id, crm_id, status='realized') of the active audiences, or of those chosen
    among them, all evaluated in one pass. An unknown audience has no members."""
    active = [a.audience_id for a in audiences if a.status == "active"]
    chosen = active if chosen is None else [a for a in chosen if a in active]
    features = customer_features(fragments, events, audiences, as_of)
    features, cols = with_memberships(features, audiences)
    members = F.array_compact(F.array(*[F.when(cols[aid], F.lit(aid)) for aid in chosen])) if chosen else F.array().cast("array<string>")
    return features.select(
        F.explode(members).alias("audience_id"), "crm_id"
    ).withColumn("status", F.lit("realized"))


def transitions(prev: DataFrame, now: DataFrame, audiences: list[Audience], days_between: float) -> DataFrame:
    """Membership changes between two evaluations: entered, stayed, exited.

    Exited rows of an audience with a ttl are dropped when more than ttl days passed.
    """
    p = prev.select("audience_id", "crm_id", F.lit(True).alias("_prev"))
    n = now.select("audience_id", "crm_id", F.lit(True).alias("_now"))
    both = p.join(n, ["audience_id", "crm_id"], "full")
    expired = [a.audience_id for a in audiences if a.ttl_days is not None and days_between > a.ttl_days]
    out = both.select(
        "audience_id",
        "crm_id",
        F.when(F.col("_now").isNotNull(), "realized").otherwise("exited").alias("status"),
        F.when(F.col("_prev").isNull(), "entered").when(F.col("_now").isNull(), "exited").otherwise("stayed").alias("change"),
    )
    if expired:
        out = out.filter(~((F.col("change") == "exited") & F.col("audience_id").isin(expired)))
    return out


def compose(members: DataFrame, include: list[str], intersect: list[str], exclude: list[str]) -> DataFrame:
    """(include union) ∩ every intersect audience − any exclude audience, as one aggregate per customer."""
    include, intersect, exclude = sorted(set(include)), sorted(set(intersect)), sorted(set(exclude))
    flags = members.groupBy("crm_id").agg(
        F.max(F.col("audience_id").isin(include)).alias("_inc"),
        *[F.max(F.col("audience_id") == a).alias(f"_int{i}") for i, a in enumerate(intersect)],
        F.max(F.col("audience_id").isin(exclude) if exclude else F.lit(False)).alias("_exc"),
    )
    cond = F.col("_inc") & ~F.col("_exc")
    for i in range(len(intersect)):
        cond = cond & F.col(f"_int{i}")
    return flags.filter(cond).select("crm_id")


def stable_bucket(key: Column, salt: str, buckets: int = 10000) -> Column:
    """Deterministic bucket in [0, buckets) from the key and a salt (same on every run and machine)."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), key)), 1, 12), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets))


def split(members: DataFrame, weights: dict[str, float], salt: str) -> DataFrame:
    """Stable random groups by percentage weights (names in the given order)."""
    b = stable_bucket(F.col("crm_id"), salt)
    expr = None
    upper = 0.0
    names = list(weights)
    for i, name in enumerate(names):
        upper += weights[name] * 100
        bound = 10000 if i == len(names) - 1 else int(round(upper))
        expr = (F.when(b < bound, F.lit(name)) if expr is None else expr.when(b < bound, F.lit(name)))
    return members.select("crm_id", expr.alias("split"))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))


def external_audience(lines: DataFrame, start, end) -> DataFrame:
    """Membership from an externally built audience file.

    ``lines`` has (identity, ts, delete). Lines with ts in [start, end) count;
    per identity the newest counted line decides (at equal ts a delete line wins);
    identities whose deciding line is not a delete are members, with last_seen = its ts.
    """
    counted = lines.filter((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")))
    last = counted.groupBy("identity").agg(
        F.max_by(F.struct("ts", "delete"), F.struct("ts", F.coalesce("delete", F.lit(False)))).alias("_l")
    )
    return last.filter(~F.coalesce(F.col("_l.delete"), F.lit(False))).select("identity", F.col("_l.ts").alias("last_seen"))
