"""Ingestion batch operators: replacement chains, mapper errors, ordering specs, property filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stitchlake.session import storage_root


def normalized_status(col: str = "status") -> Column:
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def _doubled(steps: DataFrame, most: int) -> DataFrame:
    """Walks ``(node, at, before, hops)`` extended to their ends, each round by the length reached so far.

    A walk that runs into a cycle has no end; it is on the cycle after ``most`` steps or more.
    """
    walks, length = steps.checkpoint(), 1
    while length <= most:
        ahead = walks.select(F.col("node").alias("at"), F.col("at").alias("at2"), F.col("before").alias("before2"), F.col("hops").alias("hops2"))
        walks = walks.join(ahead, "at").select("node", F.col("at2").alias("at"), F.coalesce("before2", "before").alias("before"),
                                               (F.col("hops") + F.col("hops2")).alias("hops"), (F.col("hops2") > 0).alias("moved")).checkpoint()
        length *= 2
        if not walks.filter("moved").limit(1).count():
            break
    return walks.select("node", "at", "before", "hops")


def follow_successors(batches: DataFrame) -> DataFrame:
    """(batch_id, active_batch_id, hops) by walking each batch's successor chain.

    The walk ends at a batch without successor, or whose successor is not in the
    table, or at the first batch seen twice (a cycle). When that last batch is a
    consolidation and the chain has more than one batch, the one before it is active.
    Walks double their length each round, so the number of joins grows with the logarithm of
    the longest chain, and every round is a reliable checkpoint.
    """
    storage_root(batches.sparkSession)
    links = batches.groupBy("batch_id").agg(F.max("successor_id").alias("successor_id"), F.max("replay_reason").alias("reason")).checkpoint()
    known = links.select(F.col("batch_id").alias("next"))
    after = links.join(known, F.col("successor_id") == F.col("next"), "left").select(F.col("batch_id").alias("node"), "next")
    count = links.count()

    def steps(df: DataFrame) -> DataFrame:
        return df.select("node", F.coalesce("next", "node").alias("at"), F.when(F.col("next").isNotNull(), F.col("node")).alias("before"),
                         F.col("next").isNotNull().cast("int").alias("hops"))

    walks = _doubled(steps(after), count)
    ends = after.filter("next IS NULL").select(F.col("node").alias("at"))
    finished = walks.join(ends, "at", "left_semi").select("node", "at", "before", "hops")
    endless = walks.join(ends, "at", "left_anti")
    if endless.limit(1).count():
        cycle = endless.select(F.col("at").alias("node")).distinct()
        on_cycle = after.join(cycle, "node", "left_semi").checkpoint()
        # the cycle's smallest batch names it: walk on, keeping the smallest batch passed
        lap, length = on_cycle.select("node", F.col("next").alias("at"), F.col("node").alias("low")), 1
        while length <= count:
            ahead = lap.select(F.col("node").alias("at"), F.col("at").alias("at2"), F.col("low").alias("low2"))
            lap = lap.join(ahead, "at").select("node", F.col("at2").alias("at"), F.least("low", "low2").alias("low")).checkpoint()
            length *= 2
        sizes = lap.groupBy("low").agg(F.count("*").cast("int").alias("size"))
        entry = (lap.join(sizes, "low").select(F.col("node").alias("at"), "size")
                 .join(on_cycle.select(F.col("next").alias("at"), F.col("node").alias("behind")), "at"))
        stop = after.join(endless.select("node"), "node", "left_semi").join(cycle.withColumn("stop", F.lit(True)), "node", "left")
        to_cycle = _doubled(steps(stop.select("node", F.when(F.col("stop").isNull(), F.col("next")).alias("next"))), count)
        finished = finished.unionByName(to_cycle.join(entry, "at").select("node", "at", F.col("behind").alias("before"),
                                                                          (F.col("hops") + F.col("size")).alias("hops")))
    last = finished.join(links.select(F.col("batch_id").alias("at"), "reason"), "at")
    back = F.coalesce(F.col("reason") == "consolidation", F.lit(False)) & (F.col("hops") > 0)
    return last.select(F.col("node").alias("batch_id"), F.when(back, F.col("before")).otherwise(F.col("at")).alias("active_batch_id"),
                       (F.col("hops") - back.cast("int")).cast("int").alias("hops"))


def _between(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def mapper_errors(batches: DataFrame) -> DataFrame:
    """One row per (batch, mapper error code), the last occurrence in list order winning,
    with the parts of its description."""
    has_dpmap = F.exists("errors", lambda e: F.coalesce(e["code"].contains("DPMAP"), F.lit(False)))
    errs = batches.filter(has_dpmap).select("batch_id", "dataset_id", F.posexplode("errors").alias("pos", "e"))
    errs = errs.filter(F.col("e.code").contains("MAPPER"))
    last = errs.groupBy("batch_id", F.col("e.code").alias("code")).agg(
        F.max_by(F.struct("dataset_id", "e"), F.col("pos")).alias("w")
    )
    d = F.col("w.e.description")
    return last.select(
        "batch_id",
        "code",
        F.col("w.dataset_id").alias("dataset_id"),
        F.col("w.e.record_count").alias("record_count"),
        _between(d, r"destination path (.*?)\. ").alias("destination_path"),
        _between(d, r"expected data type was: ([A-Z]+), ").alias("expected_type"),
        _between(d, r"actual data type was: ([A-Z]+)\. ").alias("actual_type"),
        _between(d, r"sourceField: (.*?) destinationField").alias("source_field"),
        _between(d, r"destinationField: (.*)$").alias("destination_field"),
    )


def parse_order(spec: str) -> list[tuple[str, bool]]:
    """Order spec to (column, ascending) pairs: 'desc:a', '-a', '+a', 'asc:a,b'."""
    spec = spec.strip()
    asc = True
    if spec.startswith("desc:"):
        asc, spec = False, spec[5:]
    elif spec.startswith("asc:"):
        spec = spec[4:]
    elif spec.startswith("-"):
        asc, spec = False, spec[1:]
    elif spec.startswith("+"):
        spec = spec[1:]
    return [(c.strip(), asc) for c in spec.split(",") if c.strip()]


def order_columns(spec: str, tiebreak: str | None = None) -> list[Column]:
    cols = [F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last() for c, a in parse_order(spec)]
    if tiebreak and tiebreak not in [c for c, _ in parse_order(spec)]:
        cols.append(F.col(tiebreak).asc())
    return cols


def page(df: DataFrame, spec: str, start: int, limit: int, tiebreak: str) -> DataFrame:
    """Rows start .. start+limit-1 in spec order, with their 0-based position."""
    order = order_columns(spec, tiebreak)
    rows = df.orderBy(*order).offset(start).limit(limit)
    # the window runs over at most ``limit`` rows
    return rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1 + start).cast("bigint"))


_OPS = {
    ">": lambda c, v: c > v,
    "<": lambda c, v: c < v,
    ">=": lambda c, v: c >= v,
    "<=": lambda c, v: c <= v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def where_props(df: DataFrame, conditions: list[tuple[str, str, object]]) -> DataFrame:
    """All conditions must hold; a list with '==' means any of them; '~' is text contains; null fails."""
    cond = F.lit(True)
    for field, op, value in conditions:
        c = F.col(field)
        if op == "~":
            term = F.coalesce(c.cast("string").contains(str(value)), F.lit(False))
        elif op == "==" and isinstance(value, (list, tuple, set)):
            term = F.coalesce(c.isin(list(value)), F.lit(False))
        elif op in _OPS:
            term = F.coalesce(_OPS[op](c, F.lit(value)), F.lit(False))
        else:
            raise ValueError(f"unknown operator {op!r}")
        cond = cond & term
    return df.filter(cond)
