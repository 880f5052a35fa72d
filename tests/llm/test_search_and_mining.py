"""Sketched duplicates, lexical search and hard negatives against brute force.

All texts and vectors here are made up for the tests.
"""

import random
import re
from collections import Counter
from math import floor, inf, log, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import hard_negatives, lexical_search, sketch_duplicates
from ledgerlake.sources.tables import new_location
from tests.llm.test_text_operators import DOCS, ODD_TEXTS, _components, _documents, _near_copies

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _family(size, words=300, edits=12, seed=4):
    """Copies of one text with edits of their own, so that many are closer to it than to each other."""
    dice = random.Random(seed)
    text = [f"w{i}" for i in range(words)]
    copies = [list(text) for _ in range(size)]
    for copy in copies:
        for _ in range(dice.randint(0, edits)):
            copy[dice.randrange(words)] = f"x{dice.random()}"
    return [" ".join(copy) for copy in copies]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_sketched_duplicates_equal_brute_force(spark, width, percent):
    texts = _near_copies() + ODD_TEXTS + _family(60)
    found = sketch_duplicates.near_duplicates(_documents(spark, texts), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == dict(enumerate(_components(texts, width, percent)))


def test_a_family_of_copies_is_compared_in_few_groups(spark, monkeypatch):
    places = {}

    def remembered(spark, name):
        places[name] = new_location(spark, name)
        return places[name]

    monkeypatch.setattr(sketch_duplicates, "new_location", remembered)
    texts = _family(200, edits=30)
    assert sketch_duplicates.near_duplicates(_documents(spark, texts), width=3, percent=85).count() == len(texts)
    # All 200 fit into one batch, so hardly any text has to be compared in several groups.
    assert 0 < spark.read.parquet(places["left_apart"]).count() <= 2 * len(texts)


def test_sketched_duplicates_of_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d", None, None, ""), (5, "a b c d", None, None, ""), (None, "a b c d", None, None, ""), (7, "A b C d", None, None, ""), (None, "q", None, None, "")]
    found = sketch_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), width=3, percent=85).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == [
        ("5", 2, 5), ("5", 2, 5), ("7", 2, 5), ("None", 1, None), ("None", 2, 5),
    ]
    assert sketch_duplicates.near_duplicates(_documents(spark, [])).count() == 0


def test_band_keys_hold_their_position():
    sketches = pd.DataFrame({"class": [1, 2], "sketch": [bytes(sketch_duplicates.REGISTERS), bytes([255]) * sketch_duplicates.REGISTERS]})
    keys = next(sketch_duplicates._band_keys(iter([sketches])))["band"].to_numpy()
    assert (keys & 63).tolist() == 2 * list(range(sketch_duplicates.BANDS)) and len(set(keys)) == len(keys)


def test_registers_of_a_union_and_their_agreement():
    dice = np.random.default_rng(5)
    values = dice.integers(0, 1 << 63, 3000).astype(np.uint64)
    one, other = values[:2000], values[300:2300]  # 1700 of 2300 are shared
    a, b = sketch_duplicates.sketch(one), sketch_duplicates.sketch(other)
    assert (np.maximum(a, b) == sketch_duplicates.sketch(values[:2300])).all()
    assert abs((a == b).mean() - 1700 / 2300) < 0.12
    sizes, count = np.array([2000]), lambda x: np.array([x.sum()])
    passes = lambda percent: sketch_duplicates.may_be_similar(count(a > b), count(a < b), sizes, sizes, percent)[0]
    assert passes(70) and not passes(95)


def _ranked(docs, items, k=10):
    """Every document scored for every item."""
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    counts = [(doc, Counter(TERM.findall(lower(text)))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    having = Counter(term for _, c in counts for term in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            length = 25 + 75 * sum(c.values()) * n_docs // n_terms if n_terms else 0
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in TERM.findall(lower(text)) if c[t]
            )
            if score and doc is not None:
                scores.append((-score, doc))
        rows += [(item, place, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_lexical_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS", 40)  # several blocks of items
    monkeypatch.setattr(lexical_search, "_CELLS", 8000)  # several trees in a task
    dice = random.Random(2)
    words = [f"t{int(dice.paretovariate(0.6)) % 90}" for _ in range(4000)] + ["É½", "Ab9", "x-y"]
    texts = [" ".join(dice.choices(words, k=dice.randint(1, 60))) for _ in range(900)]
    docs = [*enumerate(texts + texts[:40] + ODD_TEXTS), (None, "t1 t2"), (3, "t1 t1 t5")]
    items = [(i, " ".join(dice.choices(words, k=dice.randint(1, 12)))) for i in range(30)] + [(90, None), (91, ""), (92, "t1 t1 T1"), (93, "unknown")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clashing")).withColumn("doc", F.lit(1))
    asked = spark.createDataFrame([*items, (92, "t1 t1 T1"), (None, "t1")], "item_id long, text string")
    found = lexical_search.rank(frame, asked).collect()
    assert sorted(map(tuple, found)) == _ranked(docs, items)


def test_lexical_search_of_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    item = spark.createDataFrame([(1, "a")], no_items.schema)
    assert lexical_search.rank(no_docs, item).count() == 0
    assert lexical_search.rank(_documents(spark, ["a"]), no_items).count() == 0


def _mined(rows, anchors):
    whole = []
    for id, label, vector in rows:
        if None not in (id, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            whole.append((id, label, [floor(256 * x) for x in vector]))
    found = []
    for anchor, label, vector in whole:
        if anchor in anchors:
            others = sorted((-sum(a * b for a, b in zip(vector, v)), id, mark) for id, mark, v in whole if id != anchor)
            for score, positive, _ in [o for o in others if o[2] == label][:5]:
                fits = [o for o in others if o[2] != label and 50 * -score <= 100 * -o[0] <= 95 * -score][:3]
                found += [(anchor, positive, place, id, -score, -negative) for place, (negative, id, _) in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_equal_sorting_everything(spark):
    dice = random.Random(3)
    vectors = [[round(dice.gauss(0.5, 1), 1) for _ in range(4)] for _ in range(150)]
    rows = [(i, dice.randrange(3), v) for i, v in enumerate(vectors + vectors[:60] + [[2.0, 2.0, 2.0, 2.0]] * 30)]
    rows += [(900, None, [1.0] * 4), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0]), (903, 1, [nan] * 4), (904, 1, [inf] * 4), (905, 1, [0.0] * 4), (None, 1, [1.0] * 4), (906, 1, [-1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("clashing"))
    anchors = [*range(0, 240, 7), 901, 905, 906]
    asked = spark.createDataFrame([(a,) for a in anchors + anchors[:3]], "vec_id long")
    found = hard_negatives.mine(table.repartition(5).union(table.filter("vec_id < 20")), asked).collect()
    assert sorted(map(tuple, found)) == _mined(rows, set(anchors))
    assert hard_negatives.mine(table.limit(0), asked).count() == 0


def test_products_too_large_for_doubles_stay_exact():
    a, b = np.array([[3_000_000_019, 7]]), np.array([[3_000_000_001, 1]])
    assert hard_negatives.inner_products(a, b)[0, 0] == 3_000_000_019 * 3_000_000_001 + 7
