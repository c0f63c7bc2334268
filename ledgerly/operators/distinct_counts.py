"""Exact distinct counts that can be added up: the ids of each period are kept as bitmaps.

A count of different customers per month can't be added up to one per year, but the
months' bitmaps can be merged.  One bitmap covers 32,768 neighbouring ids in 4 KB, so it suits ids that are
given out in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_bitmaps(df: DataFrame, id_col: str, by: Sequence[str]) -> DataFrame:
    """The different values of ``id_col`` in each group ``by``, as rows of ``bucket`` (a range of ids) and ``ids`` (its bitmap).

    Ids are reduced to one each before they are brought together by range, so neither repeated ids nor a large group
    load one task.  Rows without an id are ignored.
    """
    places = df.filter(F.col(id_col).isNotNull()).select(*by, F.bitmap_bucket_number(id_col).alias("bucket"), F.bitmap_bit_position(id_col).alias("bit"))
    return (places.distinct().repartition(*by, "bucket")
            .groupBy(*by, "bucket").agg(F.bitmap_construct_agg("bit").alias("ids")))


def count_ids(bitmaps: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """How many different ids the bitmaps of each group ``by`` hold together."""
    merged = bitmaps.groupBy(*by, "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
    return merged.groupBy(*by).agg(F.sum(F.bitmap_count("ids")).alias(name))
