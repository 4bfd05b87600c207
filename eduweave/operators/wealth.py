"""Household asset scores, wealth quintiles and the person-household join.

Quintiles come from a score histogram, not from a sort: asset scores take 13
values, so each household source reduces to at most 13 (score, count) rows.
Running sums over that tiny table give every score's rank, and a broadcast
join takes the quintile back to the households. No window ever spans the
households of a source, so a census-sized source spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eduweave.functions.numeric import as_number

# The twelve household asset questions (1 owns, 2 does not, 9 unknown).
ASSET_COLUMNS = [
    "hwl_assets_tv", "hwl_assets_fridge", "hwl_assets_estove", "hwl_assets_washm",
    "hwl_assets_comp", "hwl_assets_ac", "hwl_assets_microw", "hwl_assets_geyser",
    "hwl_assets_paytv", "hwl_assets_vac", "hwl_assets_dishw", "hwl_assets_freezer",
]
N_QUINTILES = 5


def asset_score_expr(columns: list[str], types: dict | None = None) -> Column:
    """Number of asset columns equal to 1; other codes and nulls count 0."""
    types = types or {}
    terms = [F.when(as_number(F.col(c), types.get(c)) == 1, 1).otherwise(0) for c in columns]
    if not terms:
        return F.lit(None).cast("int")
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def asset_score(households: DataFrame) -> DataFrame:
    """Households with ``asset_score``: how many of the asset questions present answer 1."""
    present = [c for c in ASSET_COLUMNS if c in households.columns]
    types = {f.name: f.dataType for f in households.schema.fields}
    return households.withColumn("asset_score", asset_score_expr(present, types))


def quintile_of_rank(rank_below: Column, n: Column) -> Column:
    """Quintile of a row with ``rank_below`` rows strictly below it among ``n``.

    It is 1 plus the number of k in 1..4 with rank_below > floor(k(n-1)/5).
    This equals interpolated, right-closed quintile bins wherever the four
    edges are distinct; tied edges leave a quintile empty instead of failing,
    and equal scores always share a quintile.
    """
    q = F.lit(1)
    for k in range(1, N_QUINTILES):
        edge = F.floor(F.lit(k) * (n - 1) / F.lit(N_QUINTILES))
        q = q + F.when(rank_below > edge, 1).otherwise(0)
    return q.cast("int")


def score_quintiles(scored: DataFrame, key: str = "source_file") -> DataFrame:
    """Per ``key`` and score: the quintile of that score, from the score histogram."""
    hist = scored.groupBy(key, "asset_score").agg(F.count("*").alias("_n_score"))
    by_score = Window.partitionBy(key).orderBy("asset_score")
    below = F.sum("_n_score").over(by_score.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("_n_score").over(Window.partitionBy(key))
    return hist.select(key, "asset_score",
                       quintile_of_rank(F.coalesce(below, F.lit(0)), total).alias("wealth_q"))


def wealth_quintile(households: DataFrame, key: str = "source_file",
                    table_of_scores: DataFrame | None = None) -> DataFrame:
    """Households with ``asset_score`` and an unweighted ``wealth_q`` within each ``key``.

    All rows count, repeated household numbers included. ``table_of_scores``
    may pass a precomputed (key, asset_score, wealth_q) table.
    """
    scored = asset_score(households)
    table = table_of_scores if table_of_scores is not None else score_quintiles(scored, key)
    return scored.join(table, [key, "asset_score"], "left")


def approx_wealth_quintile(households: DataFrame, key: str = "source_file") -> DataFrame:
    """Household wealth quintiles for census-sized sources.

    Scores take 13 values, so a source's histogram gives its edges without
    sorting or sketching households, and with no rank error.
    """
    return wealth_quintile(households, key)


def household_quintiles(households: DataFrame, key: str = "source_file",
                        table_of_scores: DataFrame | None = None) -> DataFrame:
    """One row per (source, household number) with the lowest quintile among its rows."""
    q = wealth_quintile(households, key, table_of_scores)
    return q.groupBy(key, "uqnr").agg(F.min("wealth_q").alias("wealth_q"))


def household_source(person_source: Column) -> Column:
    """The household file of a person file: 'person' replaced by 'hhold' in its path."""
    return F.replace(person_source, F.lit("person"), F.lit("hhold"))


def household_join(persons: DataFrame, households: DataFrame,
                   hh_source: Column | None = None) -> DataFrame:
    """Persons with their household's ``wealth_q`` (null when the household is not found).

    ``hh_source`` names each person's household source; by default it is the
    person source with 'person' replaced by 'hhold'. This is a shuffle join on
    (source, household number): households grow with the data and are never
    broadcast.
    """
    hq = household_quintiles(households).withColumnRenamed("source_file", "_hh_source")
    src = hh_source if hh_source is not None else household_source(F.col("source_file"))
    left = persons.withColumn("_hh_source", src)
    return left.join(hq, ["_hh_source", "uqnr"], "left").drop("_hh_source")


def household_match_rate(joined: DataFrame, by: str = "source_file") -> DataFrame:
    """Per person source: persons, persons with a quintile and their ratio."""
    return (joined.groupBy(by)
            .agg(F.count(F.col("wealth_q")).alias("n_matched"), F.count("*").alias("n_persons"))
            .withColumn("match_rate", F.col("n_matched") / F.col("n_persons")))
