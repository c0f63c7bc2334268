"""Mixing sources to target weights: every document is repeated a Poisson-distributed number of times, then all are shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerly.llm.shared import broadcast_if_small, read_table, stored, whole_text

# Without given weights, a source's share of the mix grows as its size to this power: large sources
# lead, small ones are repeated more.
SIZE_POWER = 0.7
SEED = 17
# exp(-rate) is exact enough up to here; the counts of a higher rate are sums over equal parts of it.
RATE_PER_DRAW = 500.0


def poisson_counts(uniform: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """The smallest count at which the Poisson distribution function of ``rate`` exceeds each uniform number."""
    counts = np.zeros(len(rate), dtype=np.int64)
    chance = np.exp(-rate)
    reached = chance.copy()
    open_ = np.flatnonzero((reached <= uniform) & (rate > 0))
    while len(open_):
        counts[open_] += 1
        chance[open_] *= rate[open_] / counts[open_]
        reached[open_] += chance[open_]
        # Beyond the mean a vanishing chance ends the search: rounding may keep the sum under 1.
        open_ = open_[(reached[open_] <= uniform[open_]) & ((chance[open_] > 1e-18) | (counts[open_] < rate[open_]))]
    return counts


@F.pandas_udf(LongType())
def repetitions(key: pd.Series, rate: pd.Series) -> pd.Series:
    """How often a document with this 64-bit hash appears at a mean of ``rate`` times."""
    keys, rates = key.to_numpy().astype(np.int64).view(np.uint64), rate.to_numpy(dtype=np.float64)
    total = np.zeros(len(keys), dtype=np.int64)
    draws = np.maximum(1, np.ceil(rates / RATE_PER_DRAW))
    for draw in range(int(draws.max(initial=0))):
        mixed = (keys ^ np.uint64(draw)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        total += poisson_counts((mixed >> np.uint64(11)) * 2.0**-53, np.where(draw < draws, rates / draws, 0.0))
    return pd.Series(total)


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """``source`` and ``rate``, the mean number of times that each of its documents appears in the mix.

    A source's size is its number of characters.  The mix is as large as its
    sources together, and ``weights`` give each source's share of it in any unit.
    """
    sizes = stored(docs.groupBy("source").agg(F.sum(F.char_length(whole_text())).alias("size")), "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(SIZE_POWER)))
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "named string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    whole = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") * F.lit(float(whole["size"] or 0)) / F.lit(float(whole["weight"] or 1))
    return weighted.select("source", F.when(F.col("size") > 0, share / F.col("size")).otherwise(1.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` repeated and shuffled so that each source has its share of the text.

    How often a document appears follows from its ``doc_id``, its source's rate
    and ``seed`` alone, so a lost task gives the same rows again.  Copies are
    dealt to partitions and ordered there by a hash, however large their source.

    Uses ``doc_id``, ``source`` and ``text``; all columns of ``docs`` are
    returned as they are.  Rows without a source form one source (key ``None`` in
    ``weights``), and those without text appear once on average if their source
    has no text at all.  Rows that repeat a ``doc_id`` appear equally often.
    Sources missing from ``weights`` don't appear.  An empty table stays empty.
    """
    rates = broadcast_if_small(source_rates(docs, weights).select(F.col("source").alias("named"), "rate"))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("own_source"), F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    counted = rows.join(rates, F.col("own_source").eqNullSafe(F.col("named"))).withColumn("times", repetitions("key", "rate"))
    copies = counted.where("times > 0").select("row", "key", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))).alias("copy"))
    placed = copies.select("row", F.xxhash64("key", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources repeated more often, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))
