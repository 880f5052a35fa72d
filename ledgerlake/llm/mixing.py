"""Mixing sources to target weights by balanced sampling.

Every source has a target number of words.  A document is taken a whole number
of times for sure and once more with a probability, so that the expected words
of its source equal the target.  The cube method turns these probabilities into
decisions: they move along directions that leave the sums of words and of
documents unchanged until each is 0 or 1.  Only a few documents per block stay
undecided; they move on to the next round, and a handful per source is settled
at the very end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import new_location

BLOCK = 4096  # documents decided together in one task
_EDGE = 1e-9


def word_count(text: str | Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    content = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_count(content, F.lit(r"[^ \t-\r]+")).cast("long")


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """``total`` split by weight, no part above ``most`` times its size.

    What a full part cannot take is shared again among the others by weight.
    Parts of size 0 get nothing.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = total
    while open_:
        scale = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * scale >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * scale
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def source_targets(
    sized: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source its size and target, from a table of ``source`` and ``size``.

    Sources in order of their code points, null last, take their weights from
    ``cycle``.  The table of sources is small and is handled as one list.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(rows, key=lambda row: (row.source is None, row.source or ""))
    sizes = [int(row["size"] or 0) for row in rows]
    targets = share_out(sizes, [cycle[i % len(cycle)] for i in range(len(rows))], share * sum(sizes), most)
    data = [(row.source, size, target) for row, size, target in zip(rows, sizes, targets)]
    return sized.sparkSession.createDataFrame(data, "source string, source_size long, target double")


def flight(chance: np.ndarray, balance: np.ndarray) -> np.ndarray:
    """Move chances towards 0 or 1 while ``balance.T @ chance`` stays the same.

    ``balance`` has one column per sum to keep.  Few units at a time take part,
    one more than there are sums, so each step needs only the null space of a
    tiny matrix.  At most as many units as sums stay undecided.
    """
    chance = chance.astype(float).copy()
    waiting = [i for i, p in enumerate(chance) if _EDGE < p < 1 - _EDGE][::-1]
    active: list[int] = []
    width = balance.shape[1] + 1
    while True:
        while waiting and len(active) < width:
            active.append(waiting.pop())
        if len(active) < width:
            return chance
        direction = _null_direction(balance[active].T)
        p = chance[active]
        with np.errstate(divide="ignore", invalid="ignore"):
            ahead = np.where(direction > 0, (1 - p) / direction, np.where(direction < 0, -p / direction, np.inf)).min()
            back = np.where(direction > 0, p / direction, np.where(direction < 0, (p - 1) / direction, np.inf)).min()
        # The shorter move keeps the sample closest to the given chances.
        p = np.clip(p + direction * (ahead if ahead <= back else -back), 0.0, 1.0)
        p[p < _EDGE], p[p > 1 - _EDGE] = 0.0, 1.0
        chance[active] = p
        active = [i for i, value in zip(active, p) if 0.0 < value < 1.0]


def _null_direction(rows: np.ndarray) -> np.ndarray:
    """A direction that the two sums do not notice: the cross product."""
    direction = np.cross(rows[0], rows[1])
    if np.abs(direction).max() > _EDGE:
        return direction / np.abs(direction).max()
    return np.linalg.svd(rows)[2][-1]


def landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last few units one by one, largest first, each time choosing
    what keeps the words taken closest to the words expected."""
    decided, owed = np.zeros(len(chance)), 0.0
    for i in np.argsort(-size, kind="stable"):
        owed += chance[i] * size[i]
        if 2 * owed >= size[i] > 0:
            decided[i], owed = 1.0, owed - size[i]
    return decided


def decide_block(block: pd.DataFrame, last: bool) -> pd.DataFrame:
    """One block with its chances moved to 0 or 1; when ``last``, all of them.

    Long documents go first, so that the few left at the end are short."""
    block = block.sort_values(["size", "order", "unit"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    size = block["size"].to_numpy(dtype=float)
    chance = flight(block["chance"].to_numpy(), np.column_stack([size / max(size.max(), 1.0), np.ones(len(size))]))
    if last:
        loose = (chance > 0) & (chance < 1)
        chance[loose] = landing(chance[loose], size[loose])
    return block.assign(chance=chance)[["unit", "source", "size", "chance"]]


def _blocks(block: pd.DataFrame) -> pd.DataFrame:
    return decide_block(block, last=False)


def _final_blocks(block: pd.DataFrame) -> pd.DataFrame:
    return decide_block(block, last=True)


def balanced_sample(units: DataFrame) -> DataFrame:
    """Decide every row of ``unit``, ``source``, ``size`` and ``chance``: the same
    rows with a chance of 0 or 1.

    Per source the sums of ``size`` and of rows stay close to their expectation.
    Blocks are cut by a hash of ``unit``, so a large source spreads over many
    tasks and reruns agree.
    """
    spark, schema = units.sparkSession, "unit long, source string, size long, chance double"
    left, result, last = units.select("unit", "source", "size", "chance"), None, False
    while not last:
        counts = left.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).collect()
        last = max((row.blocks for row in counts), default=0) <= 1
        blocks = spark.createDataFrame([(row.source, row.blocks) for row in counts], "name string, blocks long")
        decided = (
            left.join(F.broadcast(blocks), left["source"].eqNullSafe(blocks["name"]))
            .withColumn("order", F.xxhash64("unit"))
            .groupBy("source", F.pmod("order", "blocks").alias("block"))
            .applyInPandas(_final_blocks if last else _blocks, schema)
        )
        location = new_location(spark, "balanced_sample")
        decided.write.parquet(location)
        decided = spark.read.parquet(location)
        settled = decided.filter("chance IN (0, 1)")
        result = settled if result is None else result.unionByName(settled)
        left = decided.filter("chance NOT IN (0, 1)")
    return result


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **rules: object) -> DataFrame:
    """One row per document: ``key``, ``size``, ``source_size``, ``target`` and
    ``taken``, the words the mix takes with repeats counted.

    ``rules`` go to :func:`source_targets`.  A null text has size 0 and is never
    taken; null sources form a source of their own.
    """
    sized = docs.select(docs[key].cast("long").alias("unit"), docs[source].alias("source"), word_count(docs[text]).alias("size"))
    location = new_location(docs.sparkSession, "document_sizes")
    sized.write.parquet(location)
    sized = docs.sparkSession.read.parquet(location)
    targets = source_targets(sized, **rules).withColumnRenamed("source", "name")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("sure", F.floor(ratio + _EDGE)).withColumn("chance", F.greatest(ratio - F.col("sure"), F.lit(0.0)))
    units = sized.join(F.broadcast(targets), sized["source"].eqNullSafe(targets["name"]))
    decided = balanced_sample(units).withColumnRenamed("chance", "extra")
    return decided.join(F.broadcast(targets), decided["source"].eqNullSafe(targets["name"])).select(
        F.col("unit").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("sure") + F.col("extra").cast("long"))).alias("taken"),
        (F.col("sure") + F.col("extra").cast("long")).alias("copies"),
    )


def apply_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **rules: object) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, with all
    of their columns.  Rows that share a key get their decisions in order of size."""
    by_key = Window.partitionBy("mix_unit").orderBy("mix_size")
    taken = mix(docs, key, text, source, **rules).select(F.col(key).alias("mix_unit"), F.col("size").alias("mix_size"), "copies")
    taken = taken.select("mix_unit", "copies", F.row_number().over(by_key).alias("nth"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[key].cast("long").alias("mix_unit"), word_count(docs[text]).alias("mix_size"))
    rows = rows.select("row", F.col("mix_unit").alias("own"), F.row_number().over(by_key).alias("place"))
    matched = rows.join(taken, rows["own"].eqNullSafe(taken["mix_unit"]) & (F.col("place") == F.col("nth")))
    copies = F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1).cast("long"), "copies")).otherwise(F.array().cast("array<long>")))
    return matched.select("row", copies.alias("copy")).select("row.*")
