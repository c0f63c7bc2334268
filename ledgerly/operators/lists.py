"""Packed-list operators: explode id lists, look up names, build labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerly.functions.columns import id_list


def explode_ids(df: DataFrame, list_col: str, id_col: str, keep: list[str] | None = None,
                with_position: bool = False, once: bool = False) -> DataFrame:
    """One row per id in a packed list column ('1, 4'); empty markers give no rows.

    ``once`` takes an id only once from a list that repeats it.
    """
    keep = keep or []
    if once:
        return df.select(*keep, F.explode(F.array_distinct(id_list(list_col))).alias(id_col))
    if with_position:
        return df.select(*keep, F.posexplode(id_list(list_col)).alias("_pos", id_col))
    return df.select(*keep, F.explode(id_list(list_col)).alias(id_col))


def name_lists(df: DataFrame, list_col: str, names: DataFrame, id_col: str, name_col: str,
               out_col: str, sep: str = ", ", unknown: str = "") -> DataFrame:
    """For each distinct text of ``list_col``, the names of its ids joined by ``sep`` in list order.

    Works on the distinct list texts, so the explode and the name join see
    one row per distinct list, however many rows carry it.  An id without a
    name appears as ``unknown`` and the id.  Returns (``list_col``, ``out_col``); empty lists are
    absent.
    """
    texts = df.select(list_col).filter(F.col(list_col).isNotNull()).distinct()
    items = explode_ids(texts, list_col, id_col, keep=[list_col], with_position=True)
    named = items.join(names.select(id_col, name_col), id_col, "left").withColumn(
        name_col, F.coalesce(name_col, F.concat(F.lit(unknown), F.col(id_col).cast("string"))))
    return named.groupBy(list_col).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", name_col))),
                                 lambda s: s[name_col]), sep).alias(out_col))
