"""Set and basket signatures of a visit.

A visit's drug basket is the set of (drug, total quantity) pairs, and its
diagnosis set the distinct codes.  Both are built as sorted arrays, so two
visits have equal signatures exactly when the arrays are equal: line order,
split lines and repeated codes do not matter, and nothing is truncated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import keep_registered
from wardline.operators.spread import together as gathered

VISIT_KEYS = ("hn", "vn", "vstdate")


def item_totals(lines: DataFrame, register: DataFrame, keys: Sequence[str] = VISIT_KEYS,
                item: str = "icode", qty: str = "qty", together: bool = False) -> DataFrame:
    """Total quantity per visit and registered item.

    Lines need a patient and an item listed in ``register``.  ``total_qty`` is
    the sum of the non-NULL quantities (NULL when every line's is NULL, 0 kept);
    ``n_lines`` counts the lines, repeated identical rows each counting.
    Partial aggregation collapses repeated lines before the shuffle, so a hot
    item or visit does not land whole on one task.  With ``together`` a visit's
    lines move to one task first, and ``basket_signature`` needs no further shuffle.
    """
    taken = keep_registered(lines.where(F.col(keys[0]).isNotNull()), register, item)
    if together:
        taken = gathered(taken, keys, lines.count())
    return taken.groupBy(*keys, item).agg(
        F.sum(qty).alias("total_qty"), F.count(F.lit(1)).alias("n_lines")
    )


def basket_signature(totals: DataFrame, keys: Sequence[str] = VISIT_KEYS,
                     item: str = "icode", qty: str = "total_qty") -> DataFrame:
    """Drug basket per visit: ``items`` sorted by item code, plus ``basket_text``.

    Items whose total is NULL drop out; a visit left with none has a NULL
    basket (never an empty array, which would compare equal to another).
    ``basket_text`` writes the entries ``icode:qty`` joined by ``|``.
    """
    entry = F.when(F.col(qty).isNotNull(),
                   F.struct(F.col(item).alias("icode"), F.col(qty).cast("long").alias("qty")))
    grouped = totals.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_items"))
    items = F.when(F.size("_items") > 0, F.col("_items"))
    text = F.array_join(
        F.transform(items, lambda e: F.concat(e["icode"], F.lit(":"), e["qty"].cast("string"))), "|"
    )
    return grouped.select(*keys, items.alias("items"), text.alias("basket_text"))


def set_signature(df: DataFrame, key: str = "vn", col: str = "icd10") -> DataFrame:
    """Distinct non-NULL codes per key, sorted in code-point order.

    Codes are exact text: case, spaces and dots are kept.  ``dx_text`` joins
    the codes with ``', '`` and ``n_codes`` is their number.  Keys with no
    non-NULL code have no row.
    """
    sets = df.where(F.col(col).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_set(col)).alias("codes")
    )
    return sets.select(key, "codes", F.array_join("codes", ", ").alias("dx_text"),
                       F.size("codes").alias("n_codes"))
