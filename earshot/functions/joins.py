"""Joins in which few rows of a large side find a partner."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from earshot.functions.settings import session_settings

#: Spark plans a runtime Bloom filter by itself only where the large side exceeds 10 GB.
#: The filter never takes more than 8 MB, so the other side may have any size.
_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
}


@contextmanager
def bloom_filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Actions in this block drop most rows without a partner before a join's exchange.

    Spark reads the keys of the side that has a filter of its own into a Bloom
    filter and applies that to the scan of the other side. The settings of the
    session are as before afterwards.
    """
    with session_settings(spark, _SETTINGS):
        yield
