"""Receipt key repair and validation.

A receipt key is the store id, a pipe and the coupon number ("17|60001328").
Coupon numbers run per store, so the same coupon appears at several stores and
the prefix is what keeps receipts apart. Delivered keys often carry a wrong or
zero-padded store prefix; repair replaces everything before the first pipe with
the line's own store id and keeps the rest untouched (later pipes included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def key_is_wellformed(key: Column) -> Column:
    """True when the key is present and holds the separator (never null)."""
    return F.coalesce(F.instr(key, SEPARATOR) > 0, F.lit(False))


def violation_reason(key: Column) -> Column:
    """'null' or 'sem_separador' for a malformed key, null for a good one."""
    return (F.when(key.isNull(), F.lit("null"))
            .when(F.instr(key, SEPARATOR) == 0, F.lit("sem_separador")))


def repaired_key(store: Column, key: Column) -> Column:
    """Store id as plain decimal text, then the key from its first pipe on.

    A null store leaves the key as it is. Null for a malformed key, which must
    be quarantined instead. Repair is idempotent and never changes the text
    after the first pipe.
    """
    tail = F.substr(key, F.instr(key, SEPARATOR))
    fixed = F.when(store.isNull(), key).otherwise(F.concat(store.cast("string"), tail))
    return F.when(key_is_wellformed(key), fixed)
