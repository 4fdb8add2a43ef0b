"""Which artists listeners found, year by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import arg_best, whole_minutes
from earshot.operators.review import LISTENER, pair_minutes


def yearly_discoveries(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Per group and year: artists heard, those heard for the first time, their minutes and the favourite among them.

    Reads plays with an artist whose timestamp parses. An artist is new in the
    group's first year with such a play. Plays are folded to one row per
    artist and year first; only those rows are compared.
    """
    heard = pair_minutes(plays, by).groupBy(*by, "year", "artist_name").agg(F.sum("ms").alias("ms"))
    first = F.min("year").over(Window.partitionBy(*by, "artist_name"))
    new = F.col("year") == F.col("first")
    best = F.min(F.when(new, arg_best(whole_minutes("ms"), F.col("artist_name"))))
    return heard.withColumn("first", first).groupBy(*by, "year").agg(
        F.count("*").alias("artists"), F.count_if(new).alias("new_artists"),
        F.coalesce(whole_minutes(F.sum(F.when(new, F.col("ms")))), F.lit(0)).cast("bigint").alias("new_minutes"),
        best["key0"].alias("top_new_artist"))
