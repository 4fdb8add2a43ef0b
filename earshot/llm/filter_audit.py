"""What each text filter removes, in every order in which the filters can run.

Every document falls into one cell of a tensor with an axis of two places,
pass and fail, for each filter. Spark counts the documents of each part of
the corpus by cell. What a step of an order keeps or removes is then a
contraction of its part's tensor: each axis picks pass, fail or both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.workspace import run_folder

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at nothing but the text.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of
    the characters are capitals A-Z; D: holds a character of #$%&*|.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _steps(names: str) -> tuple[list[tuple[str, int]], np.ndarray, np.ndarray, np.ndarray]:
    """Each order's steps with the places that kept, removed and unique failures pick on every axis."""
    steps, kept, removed, alone = [], [], [], []
    for order in permutations(names):
        for step, name in enumerate(order):
            before, later = order[:step], order[step + 1:]
            steps.append(("".join(order), step + 1))
            kept.append([ALL if x in later else PASS for x in names])
            removed.append([PASS if x in before else FAIL if x == name else ALL for x in names])
            alone.append([FAIL if x == name else PASS for x in names])
    return steps, np.array(kept), np.array(removed), np.array(alone)


def contract(cells: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Sums of (parts, 2, ..., 2, measures) over the places that each step picks: (parts, steps, measures)."""
    axes = "abcdefgh"[:picks.shape[1]]
    return np.einsum(f"p{axes}m," + ",".join(f"s{x}" for x in axes) + "->psm", cells, *np.moveaxis(picks, 1, 0), optimize="greedy")


def _orders(names: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, kept, removed, alone = _steps(names)
        current = np.array([names.index(order[step - 1]) for order, step in steps])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                cells, counts = np.zeros((some.num_rows, 2 ** len(names), 3), np.int64), some.column("cells")
                part = np.repeat(np.arange(some.num_rows), np.diff(counts.offsets.to_numpy()))
                cell, *measures = (counts.flatten().field(k).to_numpy() for k in ("cell", "n", "good", "toxic"))
                cells[part, cell] = np.stack(measures, 1)
                cells = cells.reshape(some.num_rows, *[2] * len(names), 3)
                lost, only = contract(cells, removed), contract(cells[..., :1], alone)[..., 0]
                fails = contract(cells[..., :1], np.array([[FAIL if x == y else ALL for x in names] for y in names]))[..., 0]
                over = np.stack([lost[:, current == k, 0].sum(1) for k in range(len(names))], 1)
                columns = [contract(cells[..., :1], kept)[..., 0], lost[..., 0], fails[:, current] - lost[..., 0], only, lost[..., 1], lost[..., 2], over[:, current]]
                yield pa.RecordBatch.from_arrays([
                    some.column("part").take(pa.array(np.repeat(np.arange(some.num_rows), len(steps)))),
                    pa.array([order for order, _ in steps] * some.num_rows), pa.array([step for _, step in steps] * some.num_rows, pa.int32()),
                    *(pa.array(c.ravel()) for c in columns),
                ], names=[c.split()[0] for c in SCHEMA.split(", ")])
    return run


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the five filters and step, with what the step does.

    `docs` has doc_id, text and the column `part`; `labels` has doc_id, quality
    and toxic. To the filters of `text_filters` comes E: the text equals, byte
    by byte, that of a document with a smaller id anywhere in the table. Rows
    without an id count as last; of rows that repeat both id and text, one
    counts as the original. A null text is empty, a null part the empty
    string. A document labelled more than once is good or toxic if any of its
    labels says so. Other columns don't matter; without documents there are
    no rows.

    Columns, all counts of documents within the part: kept after the step;
    removed by it; redundant, failing its filter but removed earlier;
    unique_fails, failing its filter alone; good_lost and toxic_lost, removed
    here with that label; shapley, removed by this filter summed over all orders.
    """
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 2 ** (4 - k)).otherwise(0) for k, fails in enumerate(text_filters(text).values())]
    seen = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       sum(bits[1:], bits[0]).cast("int").alias("cell"))
    marks = labels.groupBy("doc_id").agg(F.coalesce(F.max((F.col("quality") == 1).cast("long")), F.lit(0)).alias("good"),
                                         F.coalesce(F.max((F.col("toxic") == 1).cast("long")), F.lit(0)).alias("toxic"))
    seen.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).write.parquet(path)
    seen = spark.read.parquet(path)
    # All rows of a text fail E but its first. Counting all as failing and moving the
    # first ones over needs no exchange of copies, however many there are.
    first = seen.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "part", "cell", "good", "toxic")).alias("x"))
    measures = [F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("good")).alias("good"), F.sum(F.col("sign") * F.col("toxic")).alias("toxic")]
    first = first.select("x.part", "x.cell", "x.good", "x.toxic")
    moves = [seen.select("part", (F.col("cell") + 1).alias("cell"), "good", "toxic", F.lit(1).alias("sign")),
             first.select("part", (F.col("cell") + 1).alias("cell"), "good", "toxic", F.lit(-1).alias("sign")),
             first.select("part", "cell", "good", "toxic", F.lit(1).alias("sign"))]
    cells = moves[0].unionByName(moves[1]).unionByName(moves[2]).groupBy("part", "cell").agg(*measures)
    return cells.groupBy("part").agg(F.collect_list(F.struct("cell", "n", "good", "toxic")).alias("cells")).mapInArrow(_orders("ABCDE"), SCHEMA)
