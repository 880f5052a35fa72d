"""Hard negatives for contrastive training: rows of another label that are nearly as
close to an anchor as its best positives.

All scores of one anchor are never held together.  Scores travel as sort keys
(anchor, descending score, id).  Each task reads its anchors in that order as a stream:
a positive opens a window of accepted scores below its own, and the next negatives that
fall into it are emitted.

Anchors meet all rows in blocks.  A block only passes on what can still count: its best
positives, and then, once an anchor's windows are known, the first negatives of each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.rdd import portable_hash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import new_location

_AT_ONCE = 128  # anchors scored together against a block
_PACKED = "ids binary, labels binary, vectors binary, bounds binary"
_POSITIVE, _NEGATIVE = 0, 1


class Block:
    """Rows in order of their ids, as arrays.  ``bounds`` holds the scores of positives."""

    def __init__(self, row) -> None:
        self.ids, self.labels = (np.frombuffer(row[name], dtype=np.int64) for name in ("ids", "labels"))
        self.vectors = np.frombuffer(row["vectors"], dtype=np.int64).reshape(len(self.ids), -1)
        self.bounds = np.frombuffer(row["bounds"], dtype=np.int64).reshape(len(self.ids), -1)


def _padded(lists: pd.Series, fill: int = 0) -> np.ndarray:
    out = np.full((len(lists), max(map(len, lists), default=0)), fill, dtype=np.int64)
    for row, values in zip(out, lists):
        row[: len(values)] = values
    return out


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            batch = batch.sort_values("id")
            columns = [batch["id"].to_numpy(np.int64), batch["label"].to_numpy(np.int64), _padded(batch["vector"])]
            columns.append(_padded(batch["bounds"], np.iinfo(np.int64).min))
            yield pd.DataFrame([[column.tobytes() for column in columns]], columns=["ids", "labels", "vectors", "bounds"])


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; missing components count as zero."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = [max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) for x in (a, b)]
    if largest[0] * largest[1] * width < 1 << 53:  # doubles hold every partial sum exactly
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def first_places(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, of equal ones the first."""
    if len(scores) <= count:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - count)[len(scores) - count]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: count - len(above)]])


def _meet(rows: RDD, anchors: RDD, compare: Callable[[Block, Block], Iterable]) -> RDD:
    """``compare`` of every block of anchors with every block of rows.

    Each block of rows gets a number of its own, and the anchors are sent to all of
    them.  Sorting puts the rows before the anchors, so one block of each is held at a time.
    """
    count = rows.count()
    if not count:
        return rows.context.emptyRDD()
    numbered = rows.zipWithIndex().map(lambda pair: ((pair[1], 0), pair[0].asDict()))
    sent = anchors.flatMap(lambda block: (((number, 1), block.asDict()) for number in range(count)))

    def met(records: Iterator) -> Iterator:
        held = None
        for (_, kind), row in records:
            if kind == 0:
                held = Block(row)
            else:
                yield from compare(Block(row), held)

    together = numbered.union(sent)
    return together.repartitionAndSortWithinPartitions(count, lambda key: key[0]).mapPartitions(met)


def mine(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its closest ``positives`` of the same label, the first
    ``negatives`` of another label whose score lies between the two percentages of the
    positive's score.

    Scores are inner products of the components times ``scale``, rounded down to whole
    numbers; they must fit 64 bits.  Higher ones come first and equal ones by id.
    ``anchors`` has the ids to search for, from among the rows.  Rows without id, label or
    vector, or with a null, infinite or NaN component, take no part.  Of rows with one id the one
    with the smallest label and vector counts.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    bad = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    usable = rows.select(rows[key].alias("id"), rows[label].cast("long").alias("label"), rows[vector].alias("vector"))
    usable = usable.filter("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").filter(~F.exists("vector", bad))
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)))
    one = whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def stored(df: DataFrame, name: str) -> DataFrame:
        location = new_location(spark, name)
        df.write.parquet(location)
        return spark.read.schema(df.schema).parquet(location)

    vectors = stored(one, "whole_vectors")
    packed = lambda df: df.select("id", "label", "vector", "bounds").mapInPandas(_pack, _PACKED)
    no_bounds = F.array().cast("array<long>").alias("bounds")
    blocks = stored(packed(vectors.select("*", no_bounds)), "vector_blocks").rdd
    asked = vectors.join(anchors.select(anchors[key].alias("id")).distinct(), "id", "left_semi")

    def best_positives(asking: Block, block: Block) -> Iterator:
        for value in np.unique(asking.labels):
            ours, theirs = np.flatnonzero(asking.labels == value), np.flatnonzero(block.labels == value)
            for start in range(0, len(ours), _AT_ONCE):
                some = ours[start : start + _AT_ONCE]
                scores = inner_products(asking.vectors[some], block.vectors[theirs])
                for anchor, row in zip(asking.ids[some], scores):
                    others = np.flatnonzero(block.ids[theirs] != anchor)
                    best = others[first_places(row[others], positives)]
                    if len(best):
                        yield int(anchor), [(-int(row[i]), int(block.ids[theirs[i]])) for i in best]

    together = _meet(blocks, packed(asked.select("*", no_bounds)).rdd, best_positives).reduceByKey(
        lambda a, b: nsmallest(positives, a + b)
    )
    flat = together.flatMap(lambda pair: ((pair[0], -score, id) for score, id in pair[1]))
    chosen = stored(spark.createDataFrame(flat, "anchor long, score long, positive long"), "positives")

    def first_negatives(asking: Block, block: Block) -> Iterator:
        for start in range(0, len(asking.ids), _AT_ONCE):
            some = slice(start, start + _AT_ONCE)
            scores = inner_products(asking.vectors[some], block.vectors)
            for anchor, mark, bounds, row in zip(asking.ids[some], asking.labels[some], asking.bounds[some], scores):
                others = np.flatnonzero(block.labels != mark)
                row, found = row[others], set()
                for bound in map(int, np.unique(bounds)):
                    if bound >= 0:  # below zero no score fits
                        low, high = -(-least_percent * bound // 100), most_percent * bound // 100
                        fitting = np.flatnonzero((row >= low) & (row <= high))
                        found.update(fitting[first_places(row[fitting], negatives)].tolist())
                for i in found:
                    yield (int(anchor), -int(row[i]), _NEGATIVE, int(block.ids[others[i]])), None

    bounds = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("bounds"))
    candidates = _meet(blocks, packed(asked.join(bounds, "id")).rdd, first_negatives)
    opening = chosen.rdd.map(lambda row: ((row.anchor, -row.score, _POSITIVE, row.positive), None))

    def windows(records: Iterator) -> Iterator:
        """Negatives of each positive, from keys in order; a window closes when it is full."""
        current, opened = None, []
        for (anchor, negated, kind, id), _ in records:
            if anchor != current:
                current, opened = anchor, []
            if kind == _POSITIVE:
                opened.append([-negated, id, 0])
                continue
            for window in opened:
                score, positive, rank = window
                if rank < negatives and least_percent * score <= -100 * negated <= most_percent * score:
                    window[2] += 1
                    yield anchor, positive, window[2], id, score, -negated

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = opening.union(candidates).repartitionAndSortWithinPartitions(partitions, lambda key: portable_hash(key[0]))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame(ordered.mapPartitions(windows), schema)
