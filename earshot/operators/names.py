"""One spelling for each artist, and names for plays that lack them."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = ["track_name", "artist_name", "album_name"]
#: Unicode's white space.
_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def caseless(name: str) -> str:
    """The same text for names that differ in case, white space or Unicode form only."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return re.sub(_SPACE, " ", folded).strip(" ")


def _spellings(plays: DataFrame) -> DataFrame:
    """(artist_name, spelling) of every stored spelling that isn't its artist's most frequent one."""
    found = plays.filter("artist_name is not null").groupBy("artist_name").agg(F.count("*").alias("n"), F.min("play_id").alias("first"))
    same = F.pandas_udf(lambda names: pd.Series([caseless(n) for n in names], dtype=object), "string")
    keyed = found.withColumn("artist", same("artist_name"))
    best = keyed.groupBy("artist").agg(F.min(F.struct(-F.col("n"), "first", F.col("artist_name").alias("spelling"))).alias("best"))
    return keyed.join(best, "artist").select("artist_name", F.col("best.spelling").alias("spelling")).filter("artist_name <> spelling")


def unify_names(plays: DataFrame) -> DataFrame:
    """`plays` with one spelling per artist, and with names where all three were missing.

    Every artist gets the most frequent spelling as it is stored. A play
    without any name takes all three from the plays of its track: the most
    frequent combination. In ties the smallest play_id decides. Other columns
    stay. Only distinct spellings leave the JVM, and only plays without names
    are joined by track.
    """
    spelled = plays.join(_spellings(plays), "artist_name", "left")
    spelled = spelled.withColumn("artist_name", F.coalesce("spelling", "artist_name")).select(plays.columns)
    nameless = F.coalesce(*NAMES).isNull()
    missing = spelled.filter(nameless)
    named = spelled.filter(~nameless).join(missing.select("track_uri").distinct(), "track_uri", "left_semi")
    counted = named.groupBy("track_uri", *NAMES).agg(F.count("*").alias("n"), F.min("play_id").alias("first"))
    best = counted.groupBy("track_uri").agg(F.min(F.struct(-F.col("n"), "first", *NAMES)).alias("best"))
    filled = missing.drop(*NAMES).join(best, "track_uri", "left").select("*", *(F.col(f"best.{c}").alias(c) for c in NAMES))
    return spelled.filter(~nameless).unionByName(filled.select(plays.columns))
