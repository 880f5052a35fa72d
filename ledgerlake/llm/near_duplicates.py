"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents with the same shingle set are one *class* and are compared once.
Similar classes are put into groups of bounded size, and a token-group matrix
holds which shingles occur anywhere in a group.  A class can only be similar to
a member of a group if it shares enough of its shingles with the union of the
group.  That bound is checked by counting, and only the groups that pass are
opened and compared member by member.

The matrix needs only a part of each set.  With shingles ordered from rare to
frequent, two sets with a Jaccard similarity of at least ``t`` share ``k``
shingles already among the first ``n - ceil(t * n) + k`` of both.  So text that
very many documents share does not lead to comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.working_tables import WorkingTables

SHARED = 3  # shingles that must be shared among the first ones
GROUP = 256  # classes in a group, and in a batch of classes compared with it
FREQUENT_SHINGLES = 200_000  # known to be frequent; bounds what is sent to the tasks
_MEMO = 100_000  # words whose hashes a task remembers; about 13 MB
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def shingle_hasher(width: int) -> Callable[[str | None], np.ndarray]:
    """A function from text to its sorted set of shingle hashes (64 bits).

    A to Z are lower-cased; words are separated by ASCII white space.  A text of
    fewer than ``width`` words has one shingle, an empty text none.
    """
    memo: dict[bytes, int] = {}

    def word_hash(word: bytes) -> int:
        value = memo.get(word)
        if value is None:
            if len(memo) >= _MEMO:
                memo.clear()
            value = memo[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(words) < width:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], dtype=np.uint64)
        hashes = np.fromiter(map(word_hash, words), dtype=np.uint64, count=len(words))
        mixed = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for i in range(width):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * _A + hashes[i : i + len(mixed)] * _B
        return np.unique((mixed ^ (mixed >> np.uint64(32))) * _C)

    return shingles


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def frequency_ranks(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """0 for shingles that are not known to be frequent, else their frequency.

    ``frequent`` holds sorted hashes in its first row and frequencies in its second."""
    if not frequent.shape[1] or not len(shingles):
        return np.zeros(len(shingles), dtype=np.int64)
    at = np.minimum(np.searchsorted(frequent[0], shingles), frequent.shape[1] - 1)
    return np.where(frequent[0][at] == shingles, frequent[1][at].astype(np.int64), 0)


def first_shingles(shingles: np.ndarray, ranks: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The part of a set that enters the matrix, rare shingles first, and the
    shingle that names its group.

    That is the smallest frequent one of the part, or else the smallest of the
    set.  Edited copies of one text nearly all agree on it, since their edits are
    rare shingles, while documents that only share a passage do not."""
    need = -(-percent * len(shingles) // 100)
    first = np.lexsort((shingles, ranks))[: len(shingles) - need + SHARED]
    frequent = shingles[first][ranks[first] > 0]
    name = frequent.min() if len(frequent) else shingles[0]
    return shingles[first], int(name.view(np.int64))


def link_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set it is connected to by links."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], (np.cumsum(count > 1) - 1)[column[common]]
    shared = np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096  # columns at a time keep the dense part small
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[low:high], column[low:high] - start] = 1.0
        shared += part @ part.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        lower = np.where(linked, root[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``width``-word shingles.  ``component_id`` is the smallest key that
    links reach, the document's own included.  Null and empty texts have no
    shingles and no links.  Repeated rows and keys stay separate rows.  Rows with
    a null key take part; a component of such rows alone has a null id.
    """
    tables = WorkingTables(docs.sparkSession)
    rows = docs.select(docs[key].alias("doc"), docs[text].alias("text"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = shingle_hasher(width)
        for batch in batches:
            sets = [shingles(value) for value in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc": batch["doc"],
                    "n_shingles": [len(s) for s in sets],
                    "class": pd.array([_set_key(s) if len(s) else None for s in sets], dtype="Int64"),
                }
            )

    kind = rows.schema["doc"].dataType.simpleString()
    documents = tables.store(rows.mapInPandas(index, f"doc {kind}, n_shingles long, class long"), "shingle_classes")
    classes = documents.filter("class IS NOT NULL").groupBy("class").agg(F.min("doc").alias("first"))
    links = tables.store(_links(rows, classes, tables, width, percent), "similar_classes")
    tables.drop("compared_classes")
    roots = connected_components(links).withColumnRenamed("node", "class")
    placed = tables.store(classes.join(roots, "class", "left").select("class", "first", F.coalesce("root", "class").alias("root")), "class_roots")
    lowest = placed.groupBy("root").agg(F.min("first").alias("component"))
    components = placed.join(lowest, "root").select("class", "component")
    return documents.join(components, "class", "left").select(
        F.col("doc").alias(key),
        "n_shingles",
        F.when(F.col("class").isNull(), F.col("doc")).otherwise(F.col("component")).alias("component_id"),
    )


def repeated_values(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur more than once in all arrays together, sorted, and how often.

    Empties ``held``, and sorts in place, so that all values are in memory twice at most."""
    values = np.concatenate(held)
    held.clear()
    values.sort()
    repeated, again = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
    return repeated, again + 1


def _frequent(rows: DataFrame, width: int) -> np.ndarray:
    """Hashes of the most frequent shingles, sorted, over their frequencies.

    Only shingles that occur twice within a few million of a task count, which
    keeps what is exchanged small.  This decides only the order of shingles, never
    the result."""

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = shingle_hasher(width)
        held, size = [], 0

        def count() -> pd.DataFrame:
            values, counts = repeated_values(held)
            return pd.DataFrame({"shingle": _signed(values), "n": counts})

        for batch in batches:
            for value in batch["text"]:
                held.append(shingles(value))
                size += len(held[-1])
                if size > 4_000_000:
                    yield count()
                    size = 0
        if held:
            yield count()

    counts = rows.select("text").mapInPandas(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.filter("n > 8").orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas()
    hashes = top["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return np.stack([hashes[order], top["n"].to_numpy(dtype=np.int64).view(np.uint64)[order]])


def _links(rows: DataFrame, classes: DataFrame, tables: WorkingTables, width: int, percent: int) -> DataFrame:
    """Links ``a``-``b`` between classes that connect everything similar."""
    spark = rows.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent(rows, width))

    def first_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = shingle_hasher(width)
        for batch in batches:
            sets = {_set_key(s): s for s in map(shingles, batch["text"]) if len(s)}
            parts = [first_shingles(s, frequency_ranks(s, frequent.value), percent) for s in sets.values()]
            yield pd.DataFrame(
                {
                    "class": pd.Series(list(sets), dtype="int64"),
                    "n": pd.Series([len(s) for s in sets.values()], dtype="int64"),
                    "low": pd.Series([name for _, name in parts], dtype="int64"),
                    "shingles": [_signed(part) for part, _ in parts],
                }
            )

    schema = "class long, n long, low long, shingles array<long>"
    first = tables.store(rows.select("text").mapInPandas(first_parts, schema), "first_shingles")
    # Most shingles occur in one class only and cannot lead to another.  They are dealt out
    # once, to find that, and go no further.
    holders = Window.partitionBy("shingle")
    shared = (
        first.select(F.explode("shingles").alias("shingle"), "class")
        .select("shingle", "class", F.min("class").over(holders).alias("a"), F.max("class").over(holders).alias("b"))
        .filter("a != b")
        .select("shingle", "class")
        .distinct()
    )
    shared = tables.store(shared, "shared_shingles")

    # Classes that agree on this shingle are likely similar; large groups are cut.
    members = first.select("class", "n", "low").join(shared.select("class"), "class", "left_semi").dropDuplicates(["class"])
    cuts = members.groupBy("low").agg(F.ceil(F.count("*") / GROUP).alias("cuts"))
    members = tables.store(
        members.join(cuts, "low").select("class", "n", F.xxhash64("low", F.pmod(F.xxhash64("class"), "cuts")).alias("group")),
        "shingle_groups",
    )
    tables.drop("first_shingles")
    placed = shared.join(members, "class")
    matrix = placed.groupBy("shingle", "group").agg(
        F.count("*").alias("members"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    # The bound: enough shared shingles with the union of a group of fitting lengths.
    fits = (100 * F.col("most") >= percent * F.col("n")) & (percent * F.col("least") <= 100 * F.col("n"))
    needed = F.least(F.lit(SHARED), F.ceil(percent * F.col("n") / 100))
    queries = (
        placed.withColumnRenamed("group", "own")
        .join(matrix, "shingle")
        .filter(fits & ((F.col("group") != F.col("own")) | (F.col("members") > 1)))
        .groupBy("class", "n", "group")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= needed)
        .select("class", "group")
    )
    queries = tables.store(queries, "opened_groups")
    tables.drop("shared_shingles")
    batches = queries.groupBy("group").agg(F.ceil(F.count("*") / GROUP).alias("batches"))
    asked = queries.join(batches, "group").select("class", "group", F.pmod(F.xxhash64("class"), "batches").alias("batch"))
    opened = members.select("class", "group").join(batches, "group")
    opened = opened.select("class", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("batches") - 1)).alias("batch"))
    compared = tables.store(asked.union(opened).distinct(), "compared_classes")
    tables.drop("shingle_groups", "opened_groups")

    # Only texts of classes that are compared are read again and moved.
    wanted = compared.select("class").distinct().join(classes, "class").select(F.col("first").alias("wanted")).distinct()

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = shingle_hasher(width)
        for batch in batches:
            sets = [s for s in map(shingles, batch["text"]) if len(s)]
            yield pd.DataFrame({"class": [_set_key(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    sets = (
        rows.join(wanted, rows["doc"].eqNullSafe(wanted["wanted"]), "left_semi")
        .select("text")
        .mapInPandas(with_sets, "class long, shingles binary")
        .dropDuplicates(["class"])
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("class").reset_index(drop=True)
        root = link_within([np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]], percent)
        linked = root != np.arange(len(root))
        names = group["class"].to_numpy()
        return pd.DataFrame({"a": names[linked], "b": names[root[linked]]})

    return compared.join(sets, "class").groupBy("group", "batch").applyInPandas(compare, "a long, b long")
