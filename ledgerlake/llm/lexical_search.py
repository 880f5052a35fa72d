"""Ranked search for words: the best documents for each of many queries.

Documents are reduced to the terms that occur in any query.  Each task keeps its documents
in trees: terms ordered from frequent to rare spell a path, so documents with the same
frequent terms share a branch.  A node knows, for each term, the most often any document below it has
it, and the least length among them.  That bounds every score below the node, so a search goes
down the most promising branches first and leaves out those that cannot reach its best
documents so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import new_location, spread

TERMS = 4096  # terms that are searched for together
_CELLS = 1 << 22  # documents times terms in one tree
_LEAF = 64  # documents below which a branch is not divided
_MERGED = 64  # parts of an item's results that are reduced side by side
# Digits, letters and everything beyond ASCII make up terms; capital letters become small ones.
_TO_TERMS = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TO_TERMS).split()


def saturation(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences add, before the term's weight; falls with ``length``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


class DocumentTree:
    """Documents by their terms in order; every node is a range of neighbours.

    ``counts`` has a row of term frequencies for each document.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> None:
        paths = [np.flatnonzero(row).tolist() for row in counts]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        paths = [paths[i] for i in order]
        self.ids, self.lengths, self.counts = ids[order], lengths[order], counts[order]
        self.children: list[list[int]] = []
        self.ranges: list[tuple[int, int]] = []
        parents, waiting = [], [(0, len(order), 0, -1)]
        while waiting:
            low, high, depth, parent = waiting.pop()
            node = len(self.ranges)
            self.ranges.append((low, high))
            self.children.append([])
            parents.append(parent)
            if parent >= 0:
                self.children[parent].append(node)
            if high - low <= _LEAF or paths[low] == paths[high - 1]:
                continue
            # The first and last path are the least alike, so they tell where the branch divides.
            while paths[low][depth : depth + 1] == paths[high - 1][depth : depth + 1]:
                depth += 1
            start = run = low  # small neighbours stay together
            for at in range(low + 1, high + 1):
                if at == high or paths[at][depth : depth + 1] != paths[at - 1][depth : depth + 1]:
                    if run > start and at - start > _LEAF:
                        waiting.append((start, run, depth, node))
                        start = run
                    run = at
            waiting.append((start, high, depth, node))
        self.most = np.zeros((len(self.ranges), counts.shape[1]), dtype=counts.dtype)
        self.least = np.full(len(self.ranges), np.iinfo(np.int64).max)
        for node in range(len(self.ranges) - 1, -1, -1):
            low, high = self.ranges[node]
            if not self.children[node]:
                self.most[node] = self.counts[low:high].max(axis=0)
                self.least[node] = self.lengths[low:high].min()
            if parents[node] >= 0:
                above = parents[node]
                np.maximum(self.most[above], self.most[node], out=self.most[above])
                self.least[above] = min(self.least[above], self.least[node])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best`` pairs of negated score and id, after the documents of this tree."""
        bounds = saturation(self.most[:, terms].astype(np.int64), self.least[:, None]) @ weights
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if not bounds[node] or len(best) == k and bounds[node] < -best[-1][0]:
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.ranges[node]
            scores = saturation(self.counts[low:high, terms].astype(np.int64), self.lengths[low:high, None]) @ weights
            least = max(1, -best[-1][0]) if len(best) == k else 1
            found = np.flatnonzero(scores >= least)
            best = sorted(best + list(zip((-scores[found]).tolist(), self.ids[low:high][found].tolist())))[:k]
        return best


def _item_blocks(items: Iterator) -> Iterator[dict[int, Counter]]:
    """Items with their terms, a few thousand different terms at a time."""
    block, known = {}, set()
    for item in items:
        counts = Counter(terms_of(item["text"]))
        if block and len(known | counts.keys()) > TERMS:
            yield block
            block, known = {}, set()
        block[item["id"]] = counts
        known |= counts.keys()
    if known:
        yield block


def rank(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each item: ``rank`` from 1, document id and ``score``.

    A term's weight falls with the number of documents that have it; its occurrences count
    less and less, the more so in long documents.  A term that an item repeats counts as often.
    Equal scores are ranked by document id.  Documents without id count in the statistics
    but are not returned; documents with a repeated id are ranked one by one.  Null and empty texts have no terms.
    Items without id are left out; of items with one id the one with the smallest text counts.
    """
    spark = docs.sparkSession
    one = items.filter(items[item_key].isNotNull()).groupBy(items[item_key].alias("id")).agg(F.min(items[text]).alias("text"))
    found, schema = [], "item long, doc long, score long"
    for block in _item_blocks(one.toLocalIterator()):
        found.append(new_location(spark, "ranked_parts"))
        _search(docs.select(docs[doc_key].alias("doc"), docs[text].alias("text")), block, k).write.parquet(found[-1])
    best = spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
    for group in (["item", F.pmod(F.xxhash64("doc"), F.lit(_MERGED))], ["item"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_key), "rank", F.col("doc").alias(doc_key), "score")


def _search(docs: DataFrame, items: dict[int, Counter], k: int) -> DataFrame:
    """The best documents of each task for ``items``; their terms fit into every task."""
    spark = docs.sparkSession
    number = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some, lengths, terms, counts = batch[start : start + 256], [], [], []
                for text in some["text"]:
                    words = terms_of(text)
                    found = Counter(filter(number.__contains__, words))
                    lengths.append(len(words))
                    terms.append([number[term] for term in found])
                    counts.append(list(found.values()))
                yield pd.DataFrame({"doc": some["doc"], "n": lengths, "terms": terms, "counts": counts})

    location, schema = new_location(spark, "term_counts"), "doc long, n long, terms array<int>, counts array<int>"
    # Ids travel as text, since pandas would round long ones beside nulls.
    rows = docs.select(F.col("doc").cast("string").alias("doc"), "text").mapInPandas(count_terms, schema.replace("doc long", "doc string"))
    rows.filter("n > 0").withColumn("doc", F.col("doc").cast("long")).write.parquet(location)
    vectors = spark.read.schema(schema).parquet(location)
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    having = {row.term: row.n for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    by_frequency = sorted(having, key=lambda term: (-having[term], term))
    place = np.zeros(len(number), dtype=np.int64)
    place[by_frequency] = np.arange(len(by_frequency))
    weight = np.array([int(1000 * log((2 * n_docs + 2) / (2 * having[term] + 1))) for term in by_frequency], dtype=np.int64)
    asked = {}
    for item, counts in items.items():
        known = [(place[number[term]], times) for term, times in counts.items() if number[term] in having]
        if known:
            terms, times = np.array(known, dtype=np.int64).T
            asked[item] = terms, weight[terms] * times

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list] = {item: [] for item in asked}
        size = max(_LEAF, _CELLS // max(1, len(by_frequency)))
        for batch in batches:
            for start in range(0, len(batch), size):
                some = batch[start : start + size]
                counts = np.zeros((len(some), len(by_frequency)), dtype=np.uint32)
                sizes = some["terms"].map(len).to_numpy()
                owner = np.repeat(np.arange(len(some)), sizes)
                counts[owner, place[np.concatenate(some["terms"].to_list())]] = np.concatenate(some["counts"].to_list())
                tree = DocumentTree(some["doc"].to_numpy(np.int64), some["m"].to_numpy(np.int64), counts)
                for item, (terms, weights) in asked.items():
                    best[item] = tree.search(terms, weights, best[item], k)
        rows = [(item, doc, -negated) for item, found in best.items() for negated, doc in found]
        yield pd.DataFrame(rows, columns=["item", "doc", "score"])

    relative = F.expr(f"25 + (75 * n * {n_docs}L) div {n_terms or 1}L").alias("m")
    searched = spread(vectors.filter("doc IS NOT NULL AND size(terms) > 0")).select("doc", relative, "terms", "counts")
    return searched.mapInPandas(search, "item long, doc long, score long")
