"""Column expressions over identity lists ``array<struct<namespace, id, is_primary, auth_state>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_id(identities: str | Column, namespace: str) -> Column:
    """Id of the first entry of ``namespace`` in the list, null when there is none."""
    arr = F.col(identities) if isinstance(identities, str) else identities
    return F.get(F.filter(arr, lambda x: x["namespace"] == F.lit(namespace)), 0)["id"]


def node(namespace: str | Column, ident: str | Column) -> Column:
    """Graph node text ``namespace:id``, exact (no case folding)."""
    ns = F.col(namespace) if isinstance(namespace, str) else namespace
    i = F.col(ident) if isinstance(ident, str) else ident
    return F.concat(ns, F.lit(":"), i)


def xid(namespace: str | Column, ident: str | Column) -> Column:
    """Stable key of an identity: lower-case hex SHA-256 of ``namespace:id`` in UTF-8."""
    return F.sha2(node(namespace, ident), 256)


def normalize_email(email: str | Column) -> Column:
    e = F.col(email) if isinstance(email, str) else email
    return F.lower(F.trim(e))


def match_value(namespace: Column, value: Column) -> Column:
    """Key used to compare identity values: Email ignores case, the rest is exact."""
    return F.when(namespace == F.lit("Email"), F.lower(value)).otherwise(value)


def sha256_or_null(text: Column) -> Column:
    return F.when(text.isNotNull(), F.sha2(text, 256))


def remove_primary(identities: str | Column, namespace: str | None = None, ident: str | None = None) -> Column:
    """Clear the primary flag of the entries of ``namespace`` and/or ``ident``; with neither, of every entry.

    Order and other fields of the list stay as they are.
    """
    arr = F.col(identities) if isinstance(identities, str) else identities

    def chosen(x: Column) -> Column:
        cond = F.lit(True)
        if namespace is not None:
            cond = cond & (x["namespace"] == F.lit(namespace))
        if ident is not None:
            cond = cond & (x["id"] == F.lit(ident))
        return cond

    return F.transform(arr, lambda x: F.when(chosen(x), x.withField("is_primary", F.lit(False))).otherwise(x))


def primary_namespace(identities: str | Column) -> Column:
    """Namespace of the single entry flagged primary; null when none or several are flagged."""
    arr = F.col(identities) if isinstance(identities, str) else identities
    flagged = F.filter(arr, lambda x: F.coalesce(x["is_primary"], F.lit(False)))
    return F.when(F.size(flagged) == 1, flagged[0]["namespace"])
