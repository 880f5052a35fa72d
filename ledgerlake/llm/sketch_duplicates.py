"""Near-duplicate documents by SetSketch registers.

Every document gets a sketch of its word shingles: each register holds the smallest of
exponentially distributed hash values, as a truncated exponent.  The larger of two registers is
that of the union, so sketches can be merged, and registers of similar sets are mostly equal.

Documents that agree on a whole band of registers are candidates.  How similar two of them are is
first estimated from all registers, by likelihood and with the exact set sizes; only pairs that may
well be similar enough are compared on their full sets.

A family of edited copies would give pairs by the square of its size.  So each candidate is
first compared with the most popular document of its band, which in a family is the text that the others come
from.  What is still apart within a band after that is compared in batches.

With a similarity of 0.85 two documents miss each other in all bands once in two
million times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.near_duplicates import link_within, shingle_hasher
from ledgerlake.sources.tables import new_location

BAND, BANDS = 7, 36  # registers in a band, and bands
REGISTERS = BAND * BANDS
BASE = 1.085  # a register grows by one when the smallest value shrinks by this factor
OFFSET = 40  # the register of a smallest value of 1; leaves room for sets of up to 40 million shingles
BATCH = 256  # documents of one band that are compared together
DOUBT = 12.5  # log-likelihood that an estimate may fall short by; five standard deviations
_CACHED = 256  # shingles hashed together; their hashes fit into a core's cache
_PART = 1024  # documents of one band whose sketches are compared in one task
_BUNDLE = 8192  # documents of many small bands that share a task
_RANDOM = np.random.default_rng(20_231)
_FACTORS = _RANDOM.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_SIMILARITIES = np.linspace(0, 1, 41)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes, one byte each."""
    values = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    hashes = np.empty((min(len(values), _CACHED), REGISTERS), dtype=np.uint32)
    for start in range(0, len(values), _CACHED):
        some = values[start : start + _CACHED]
        part = np.multiply(some[:, None], _FACTORS, out=hashes[: len(some)])
        np.add(part, _SHIFTS, out=part)
        np.minimum(least, part.min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + OFFSET, 0, 255).astype(np.uint8)


def may_be_similar(
    above: np.ndarray, below: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, percent: int
) -> np.ndarray:
    """Whether pairs of sets may have a Jaccard similarity of ``percent``.

    ``above`` and ``below`` count the registers in which the first sketch is larger and
    smaller.  The similarity of greatest likelihood is sought on a grid; a pair passes if it is high enough
    or not much more likely than ``percent``.
    """
    share_a = (sizes_a / (sizes_a + sizes_b))[:, None]
    share_b = 1 - share_a

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        # Shares of all shingles that only one of the sets has.
        only_a, only_b = (
            np.maximum(1e-9, mine - other * similarity) for mine, other in ((share_a, share_b), (share_b, share_a))
        )
        larger, smaller = (-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE) for x in (only_a, only_b))
        equal = np.maximum(1e-9, 1 - larger - smaller)
        same = REGISTERS - above - below
        return above[:, None] * np.log(larger) + below[:, None] * np.log(smaller) + same[:, None] * np.log(equal)

    grid = likelihood(_SIMILARITIES)
    return (_SIMILARITIES[grid.argmax(axis=1)] * 100 >= percent) | (
        grid.max(axis=1) - likelihood(np.array([percent / 100]))[:, 0] <= DOUBT
    )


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
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("doc"), docs[text].alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        location = new_location(spark, name)
        df.write.parquet(location)
        return spark.read.schema(df.schema).parquet(location)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = shingle_hasher(width)
        for batch in batches:
            sets = [shingles(value) for value in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc": batch["doc"],
                    "n_shingles": [len(s) for s in sets],
                    "class": pd.array([_set_name(s) if len(s) else None for s in sets], dtype="Int64"),
                    "sketch": [sketch(s).tobytes() if len(s) else None for s in sets],
                }
            )

    kind = rows.schema["doc"].dataType.simpleString()
    documents = stored(rows.mapInPandas(describe, f"doc {kind}, n_shingles long, class long, sketch binary"), "sketches")
    # Documents with the same set are one class and are compared once.
    classes = documents.filter("class IS NOT NULL").groupBy("class").agg(
        F.min("doc").alias("first"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
    )
    classes = stored(classes, "sketched_classes")
    roots = connected_components(_links(rows, classes, stored, width, percent)).withColumnRenamed("node", "class")
    placed = classes.join(roots, "class", "left").select("class", "first", F.coalesce("root", "class").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component"))
    components = placed.join(lowest, "root").select("class", "component")
    return documents.join(components, "class", "left").select(
        F.col("doc").alias(key),
        "n_shingles",
        F.when(F.col("class").isNull(), F.col("doc")).otherwise(F.col("component")).alias("component_id"),
    )


def _set_name(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _band_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A hash of every band; its lowest six bits are the position of the band."""
    for batch in batches:
        keys = [
            (xxhash.xxh3_64_intdigest(registers[band * BAND : (band + 1) * BAND], seed=band) >> 6 << 6 | band) - (1 << 63)
            for registers in batch["sketch"]
            for band in range(BANDS)
        ]
        yield pd.DataFrame({"band": keys, "class": np.repeat(batch["class"].to_numpy(), BANDS)})


def _homes(opened: DataFrame, centres: DataFrame) -> DataFrame:
    """``class`` and its ``home``, a group of about ``BATCH`` documents that are likely similar.

    Documents belong to the most popular one that they share a band with.  A family of edited copies mostly
    agrees on it, so the whole family has few homes, whichever bands its members have left.
    """
    top = F.max(F.struct("weight", "centre"))["centre"]
    settled = opened.join(centres, "band").groupBy("class").agg(top.alias("centre"))
    cuts = settled.groupBy("centre").agg(F.ceil(F.count("*") / BATCH).alias("cuts"))
    return settled.join(cuts, "centre").select("class", F.xxhash64("centre", F.pmod(F.xxhash64("class"), "cuts")).alias("home"))


def _links(rows: DataFrame, classes: DataFrame, stored: Callable, width: int, percent: int) -> DataFrame:
    """Links ``a``-``b`` between classes that connect everything similar."""
    keys = stored(classes.select("class", "sketch").mapInPandas(_band_keys, "band long, class long"), "bands")
    sizes = keys.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    shared = stored(keys.join(sizes, "band"), "shared_bands")
    popular = shared.groupBy("class").agg(F.sum("size").alias("popularity"))
    members = stored(shared.join(popular, "class"), "popular_bands")
    most_popular = members.groupBy("band").agg(F.max(F.struct("popularity", "class")).alias("top"))
    centres = stored(most_popular.select("band", F.col("top.popularity").alias("weight"), F.col("top.class").alias("centre")), "band_centres")
    around = members.join(centres, "band").filter("class != centre").select(F.col("class").alias("a"), F.col("centre").alias("b"))

    fitting = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    side = lambda name: classes.select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    sketched = around.distinct().join(side("a"), "a").join(side("b"), "b").filter(fitting)

    def promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), dtype=np.uint8).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
                passes = may_be_similar(
                    (a > b).sum(axis=1), (a < b).sum(axis=1), batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), percent
                )
                yield batch.loc[passes, ["a", "b"]]

    pairs = stored(sketched.mapInPandas(promising, "a long, b long"), "promising_pairs")

    def sets_of(wanted: DataFrame) -> DataFrame:
        """``class`` and its ``shingles``, from texts read again for the wanted classes only."""

        def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shingles = shingle_hasher(width)
            for batch in batches:
                for start in range(0, len(batch), 256):
                    sets = [s for s in map(shingles, batch["text"][start : start + 256]) if len(s)]
                    yield pd.DataFrame({"class": [_set_name(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

        first = classes.join(wanted, "class", "left_semi").select(F.col("first").alias("wanted"))
        texts = rows.join(first, rows["doc"].eqNullSafe(first["wanted"]), "left_semi").select("text")
        return texts.mapInPandas(with_sets, "class long, shingles array<long>").dropDuplicates(["class"])

    sets = stored(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()), "compared_sets")
    full = lambda name: sets.select(F.col("class").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    similar = 100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)
    links = stored(pairs.join(full("a"), "a").join(full("b"), "b").filter(similar).select("a", "b"), "central_links")

    # Bands whose members are not all connected yet.
    roots = connected_components(links).withColumnRenamed("node", "class")
    placed = stored(shared.join(roots, "class", "left").select("band", "class", "size", F.coalesce("root", "class").alias("root")), "placed_bands")
    apart = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    opened = stored(placed.join(apart.select("band"), "band", "left_semi"), "open_bands")
    homes = stored(_homes(opened, centres), "homes")
    bundles = opened.count() // _BUNDLE + 1
    parts = F.ceil(F.col("size") / _PART)
    asked = (
        opened.join(classes.select("class", "n", "sketch"), "class")
        .join(homes, "class")
        .withColumn("part", F.pmod(F.xxhash64("class"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("meeting", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")))
        .withColumn("bundle", F.when(F.col("size") > _PART, F.col("meeting")).otherwise(F.pmod("meeting", F.lit(bundles))))
        .select("bundle", "meeting", F.col("class").alias("name"), "root", "n", "sketch", "home", F.col("band").bitwiseAND(63).alias("place"), "part", (F.col("part") == F.col("other")).alias("same"))
    )
    expected = percent / 100
    most_unequal = REGISTERS * (1 - expected + 5 * np.sqrt(expected * (1 - expected) / REGISTERS))

    def still_promising(group: pd.DataFrame) -> pd.DataFrame:
        """Documents with a promising partner in another component, by the two homes of such a pair."""
        group = group.sort_values("meeting")
        registers = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint8).reshape(-1, REGISTERS)
        meetings, names, roots, sizes, homes, places, parts, same = (
            group[c].to_numpy() for c in ("meeting", "name", "root", "n", "home", "place", "part", "same")
        )
        found = [np.zeros((0, 3), dtype=np.int64)]
        for step in range(1, len(group)):
            met = np.flatnonzero(meetings[step:] == meetings[:-step])
            if not len(met):
                break
            a, b = met, met + step
            # Two parts of a large band meet without comparing either with itself again.
            new = (roots[a] != roots[b]) & ((parts[a] != parts[b]) | same[a])
            new &= 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
            a, b = a[new], b[new]
            equal = registers[a] == registers[b]
            # Pairs that share several bands are judged in the first of them only.
            first = equal.reshape(-1, BANDS, BAND).all(axis=2).argmax(axis=1) == places[a]
            close = first & (REGISTERS - equal.sum(axis=1) <= most_unequal)
            a, b = a[close], b[close]
            above, below = (registers[a] > registers[b]).sum(axis=1), (registers[a] < registers[b]).sum(axis=1)
            passes = may_be_similar(above, below, sizes[a], sizes[b], percent)
            a, b = a[passes], b[passes]
            low, high = np.minimum(homes[a], homes[b]), np.maximum(homes[a], homes[b])
            found += [np.stack([low, high, names[side]], axis=1) for side in (a, b)]
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["low", "high", "class"])

    asked = asked.groupBy("bundle").applyInPandas(still_promising, "low long, high long, class long")
    left = stored(asked.distinct(), "left_apart")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("class").reset_index(drop=True)
        root = link_within([np.asarray(s).view(np.uint64) for s in group["shingles"]], percent)
        linked, names = root != np.arange(len(root)), group["class"].to_numpy()
        return pd.DataFrame({"a": names[linked], "b": names[root[linked]]})

    rest = left.join(sets_of(left.select("class").distinct()), "class").groupBy("low", "high").applyInPandas(compare, "a long, b long")
    return links.union(rest)
