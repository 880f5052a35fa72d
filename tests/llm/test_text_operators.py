"""The text operators against brute force, exact round trips and held-out rows.

All texts here are made up for the tests.
"""

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import ann, bpe, dialogue, host_reputation, html_text, language_id, lexicon, mixing
from ledgerlake.llm import near_duplicates, quality_rules, queries, toxicity
from ledgerlake.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, lang string, source string, quality string"
ODD_TEXTS = [None, "", " \n\t", "one", "two words", "a\x1cb c", "ΟΔΟΣ ΣΑΣ", "x<|endoftext|>y", "word " * 30_000, "👍🏽 日本語 é½²"]


def _documents(spark, texts, lang="en"):
    rows = [(i, text, lang, "s", "clashing column") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _near_copies(seed=1):
    dice = random.Random(seed)
    words = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    texts = []
    for _ in range(12):
        text = dice.choices(words, k=dice.randint(5, 120))
        for _ in range(dice.randint(1, 9)):
            copy = list(text)
            for _ in range(dice.randint(0, 4)):
                copy[dice.randrange(len(copy))] = dice.choice(words)
            texts.append(" ".join(copy))
    return texts + texts[:3] + ["A b C", "a B c"]


def _components(texts, width, percent):
    """Smallest position reachable by links, comparing all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in product(range(len(texts)), repeat=2):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    texts = _near_copies() + ODD_TEXTS
    found = near_duplicates.near_duplicates(_documents(spark, texts), width=width, percent=percent).collect()
    expected = _components(texts, width, percent)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == dict(enumerate(expected))


def test_repeated_values_take_little_memory():
    dice = np.random.default_rng(8)
    held = [dice.integers(0, 1 << 20, 1000).astype(np.uint64) for _ in range(1000)]
    values, counts = np.unique(np.concatenate(held), return_counts=True)
    size = sum(part.nbytes for part in held)
    tracemalloc.start()
    found = near_duplicates.repeated_values(held)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found[0] == values[counts > 1]).all() and (found[1] == counts[counts > 1]).all()
    assert not held and peak < 3 * size


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(_documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select((F.col("id") * 7 % 200).alias("a"), ((F.col("id") + 1) * 7 % 200).alias("b"))
    assert {row.root for row in connected_components(links).collect()} == {0}


def test_quality_counts_equal_brute_force(spark):
    texts = ODD_TEXTS + ["a b c a b c a b c", "x\ny\nx\n\n\nx # $ |", "p q r s p q r t p q"]
    for row in quality_rules.assess(_documents(spark, texts)).collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        symbols = sum(text.count(sign) for sign in "#*$%&|<>")
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert tuple(row.quality)[:5] == expected
        assert row.quality.base_failed and not row.quality.kept
    assert quality_rules.assess(_documents(spark, [])).count() == 0


def test_quality_keeps_labelled_good_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = queries.document_quality(spark, sf001).join(labels, "doc_id").filter("NOT base_failed")
    rows = judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {row.quality: row.kept for row in rows}
    assert kept[1] == 1.0 and kept[0] < 0.1


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = queries.document_languages(spark, sf001).filter("held_out").join(docs, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(spark):
    docs = _documents(spark, ODD_TEXTS)
    for model in ({}, language_id.train_dictionaries(docs)):
        found = docs.select("text", language_id.identify("text", model).alias("l")).collect()
        for row in found:
            assert 0 <= row.l.score <= 1
            assert (row.l.lang == "und") == (not model or not any(map(str.isalpha, row.text or "")))


def test_language_of_long_texts(spark):
    dice = random.Random(4)
    words = {lang: ["".join(dice.choices(signs, k=dice.randint(2, 9))) for _ in range(3000)] for lang, signs in (("x", "abcdefghij"), ("y", "fghijklmno"))}
    write = lambda lang, n: " ".join(dice.choices(words[lang], k=n))
    samples = [(i, write(lang, 150), lang, "s", "") for i, lang in enumerate("xy" * 200)]
    model = language_id.train_dictionaries(spark.createDataFrame(samples, DOCS))
    texts = _documents(spark, [write("x", 700_000), write("y", 20_000) + " " + write("x", 200_000)])
    found = texts.select(language_id.identify("text", model).alias("l")).collect()
    assert [(row.l.lang, row.l.reliable) for row in found] == [("x", True)] * 2


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = queries.document_toxicity(spark, sf001).filter("held_out").join(labels, "doc_id")
    rate = {row.toxic: row.rate for row in held.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rate[1] > 0.5 and rate[0] < 0.06


def test_toxicity_of_odd_texts(spark):
    docs = _documents(spark, ODD_TEXTS)
    model = toxicity.train(docs, docs.select("doc_id", F.lit(None).alias("toxic")))
    scores = [row[0] for row in docs.select(toxicity.toxicity("text", model)).collect()]
    assert all(0 <= score < 0.7 for score in scores)


def test_encoding_equals_the_tokenizers_library(spark):
    docs = _documents(spark, ODD_TEXTS + _near_copies() + ["<|STARTOFTEXT|> it's WE'LL 12½", "İ ẛ̣ a̸ ß ŉ"])
    codec = bpe.BpeCodec(docs, queries.default_vocabulary(), lexicon_words=40)
    library = Tokenizer.from_file(queries.default_vocabulary())
    rows = docs.select("text", codec.encode("text").alias("ids")).withColumn("decoded", codec.decode("ids")).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_round_trip(tmp_path):
    entries = {f"{a}{b}ing".encode(): (i, i + 1) for i, (a, b) in enumerate(product("abcde", repeat=2))} | {b"a": (), b"": (7,)}
    lexicon.write_lexicon(entries, str(tmp_path / "words"))
    stored = lexicon.Lexicon(str(tmp_path / "words"))
    assert {word: tuple(np.frombuffer(stored.get(word), dtype=np.uint32)) for word in entries} == entries
    assert stored.get(b"aa") is None and stored.get(b"aaings") is None


def test_targets_stop_at_twice_the_size():
    assert mixing.share_out([10, 100, 100, 0], [3, 1, 2, 3], 300, 2.0) == pytest.approx([20, 93.3333, 186.6667, 0], abs=1e-3)


def test_mix_meets_its_targets(spark):
    dice = random.Random(3)
    rows = [(i, "w " * dice.randint(0, 300), "en", dice.choice(["a", "b", "c", None]), "") for i in range(9000)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS)).cache()
    assert mixed.filter("taken > 2 * size OR taken < 0").count() == 0 and mixed.count() == len(rows)
    for row in mixed.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.002)
    copies = mixing.apply_mix(spark.createDataFrame(rows, DOCS))
    assert copies.columns == ["doc_id", "text", "lang", "source", "quality"]
    assert copies.count() == mixed.agg(F.sum("copies")).first()[0]


def test_flight_keeps_both_sums():
    dice = np.random.default_rng(5)
    chance, size = dice.random(500), dice.integers(1, 1000, 500).astype(float)
    balance = np.column_stack([size / size.max(), np.ones(500)])
    moved = mixing.flight(chance, balance)
    assert np.allclose(balance.T @ moved, balance.T @ chance)
    assert ((moved > 0) & (moved < 1)).sum() <= 2


def test_main_text_leaves_out_surroundings():
    page = """<html><head><title>t</title><script>var x = "</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies to serve you better today.</div>
    <article><h1>A &amp; B</h1><p>First paragraph of the text,<br>with a <b>bold</b> word &eacute;.<p>Short.
    <div id="comments"><p>A reader says something long enough to look like text.</p></div></article>
    <aside><p>Read also this other long and interesting article.</p></aside><footer>&copy; us</footer></body></html>"""
    assert html_text.extract(page) == "A & B\nFirst paragraph of the text, with a bold word é.\nShort."
    assert [html_text.extract(odd) for odd in (None, "", "<p", "<>", "plain  text")] == ["", "", "", "<>", "plain text"]


def test_main_text_of_a_page_without_article_keeps_headings_and_lists():
    long = "Sentence of a made-up page. " * 18
    items = ["One", "Two", "Three", "Four", "Five", "Six"]
    table = "<table><thead><tr><th>Key</th></tr></thead><tbody><tr><td>Value</td></tr></tbody></table>"
    page = f"""<html><body><div><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></div>
    <div><h1>Title</h1><p>{long}</p><p>{long}</p><p>{long}</p><ul>{"".join(f"<li>{item}</li>" for item in items)}</ul>
    <blockquote>Quote</blockquote>{table}<p>{long}</p></div></body></html>"""
    text = long.strip()
    assert html_text.extract(page).split("\n") == ["Title", text, text, text, *items, "Quote", "Key", "Value", text]


def test_main_text_survives_class_names_about_the_page():
    text = "A made-up sentence that is long enough to count. " * 3
    for opening in ('<div class="content has-sidebar">', '<article class="post comments-open">', '<div id="main" class="no-menu">'):
        page = f'<body><div class="sidebar-left">Other things</div>{opening}<h1>Title</h1><p>{text}</p></body>'
        assert html_text.extract(page) == "Title\n" + text.strip()


def test_main_text_of_plain_sections_drops_only_menus():
    # The menu and the linked paragraph both consist of links; their ratio of text to tags tells them apart.
    long = ("A made-up sentence that is long enough to count. " * 12).strip()
    menu = "".join(f'<li><a href="/{n}">Topic {n}</a></li>' for n in range(8))
    page = f"""<body><div><ul>{menu}</ul></div><section><h1>Title</h1></section><section><p>{long}</p><p>{long}</p></section>
    <div><p><a href="/more">{long}</a></p></div><section><ul><li>First tip</li><li>Second tip</li></ul></section>
    <section><p>{long}</p></section><section><p>The end.</p></section></body>"""
    assert html_text.extract(page).split("\n") == ["Title", long, long, long, "First tip", "Second tip", long, "The end."]


def test_every_participant_becomes_the_assistant(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 2, "bo", "hello"), (1, 1, "ann", "hi <|end|>"), (1, 3, None, None), (None, 1, "x", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(row.conv_id, row.speaker): row for row in dialogue.perspectives(turns).collect()}
    assert set(found) == {(1, "ann"), (1, "bo"), (1, "unknown"), (None, "x")}
    bo = found[1, "bo"]
    assert [bo.text[part.start : part.end] for part in bo.learn] == ["hello<|end|>\n"]
    assert "<|user name=ann|>\nhi < |end|><|end|>\n" in bo.text and bo.text.startswith("<|system|>\nBe kind")


def test_every_part_of_a_long_dialogue_has_all_participants(spark):
    # Made-up turns: ann speaks once, and the third part holds a system message only.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "hi"), *((1, n, "bo", f"line {n}") for n in range(2, 500)), (1, 600, "system", "Be brief")]
    rows += [(1, None, "bo", "some time"), (2, 0, "system", "Nobody came")]
    found = dialogue.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    text = {(row.part, row.speaker): row.text for row in found}
    assert len(found) == 8 and set(text) == set(product((-1, 0, 1, 2), ("ann", "bo")))
    kind, brief = "<|system|>\nBe kind<|end|>\n", "<|system|>\nBe brief<|end|>\n"
    assert text[1, "ann"] == kind + "".join(f"<|user name=bo|>\nline {n}<|end|>\n" for n in range(256, 500))
    assert text[0, "bo"].startswith(kind + "<|user name=ann|>\nhi<|end|>\n<|assistant|>\nline 2<") and text[0, "bo"].count(kind) == 1
    assert text[2, "ann"] == text[2, "bo"] == kind + brief
    assert text[-1, "bo"] == kind + brief + "<|assistant|>\nsome time<|end|>\n"
    learned = {(row.part, row.speaker): [row.text[place.start : place.end] for place in row.learn] for row in found}
    assert learned[1, "ann"] == [] and learned[1, "bo"] == [f"line {n}<|end|>\n" for n in range(256, 500)]


def test_urls_are_judged_by_rule_then_reputation(spark):
    seen = [("http://Bad.test.com/a", False)] * 60 + [("http://good.other.com/b", True)] * 60 + [(None, True), ("http://x.com", None)]
    outcomes = spark.createDataFrame(seen, "url string, good boolean")
    urls = ["http://bad.test.com/z?q#f", "https://bad.test.com/ok/1", "http://good.other.com", "no scheme", None, "ftp://a.new/x#y", "://h?/p"]
    pages = spark.createDataFrame([(url, "clash") for url in urls], "url string, host string")
    rules = [host_reputation.Rule("com/", False), host_reputation.Rule("test.com/ok", True)]
    judged = {row.url: (row.host, row.path, row.rule, row.verdict) for row in host_reputation.judge_urls(pages, outcomes, rules[1:]).collect()}
    assert judged == {
        urls[0]: ("bad.test.com", "/z", None, "block"),
        urls[1]: ("bad.test.com", "/ok/1", "test.com/ok", "allow"),
        urls[2]: ("good.other.com", "", None, "allow"),
        urls[3]: ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        urls[5]: ("a.new", "/x", None, "allow"),
        urls[6]: ("h", "", None, "allow"),
    }
    assert host_reputation.judge_urls(pages, outcomes.limit(0), rules).filter("verdict = 'block'").count() == 1


def test_reputation_keeps_to_registered_domains(spark, tmp_path):
    seen = [("http://bad.co.in/a", False)] * 60 + [("http://fine.co.in", True)] * 60 + [("http://10.0.0.7/", False)] * 60
    seen += [("http://bad.city.kawa.jp", False)] * 60 + [("http://other.city.kawa.jp", True)] * 60
    outcomes = spark.createDataFrame(seen, "url string, good boolean")
    urls = {"http://new.co.in/": "allow", "http://shop.bad.co.in:80/x": "block", "http://me:pw@bad.co.in.": "block"}
    urls |= {"http://10.0.0.7:8080": "block", "http://11.0.0.7": "allow"}
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    assert {row.url: row.verdict for row in host_reputation.judge_urls(pages, outcomes, [host_reputation.Rule("none/", True)]).collect()} == urls
    (tmp_path / "suffixes.txt").write_text("// made up for this test\njp\n*.kawa.jp\n!city.kawa.jp\nco.in\n")
    suffixes = host_reputation.read_suffixes(spark, str(tmp_path / "suffixes.txt"))
    hosts = ["a.b.x.kawa.jp", "a.city.kawa.jp", "shop.bad.co.in", "example.jp", "jp", "1.2.3.4"]
    levels = host_reputation._levels(F.col("host"), suffixes)
    rows = spark.createDataFrame([(host,) for host in hosts], "host string").select(levels["suffix"], levels["domain"]).collect()
    assert [tuple(row) for row in rows] == [
        ("x.kawa.jp", "b.x.kawa.jp"), ("jp", "kawa.jp"), ("co.in", "bad.co.in"), ("jp", "example.jp"), ("jp", "jp"), ("1.2.3.4", "1.2.3.4")
    ]


def test_nearest_vectors_against_brute_force(spark):
    dice = np.random.default_rng(2)
    vectors = dice.normal(size=(8, 12))[dice.integers(0, 8, 3000)] + 0.5 * dice.normal(size=(3000, 12))
    vectors[7] = vectors[3]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12), (None, [1.0] * 12), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in ann.nearest(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
        assert row.score == pytest.approx(np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]))
    assert len(found) == 60 and all(len(ids) == 10 for ids in found.values())
    hits = 0
    for query, ids in found.items():
        distance = np.linalg.norm(vectors - vectors[query], axis=1)
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(ids))
    assert hits >= 0.9 * 600
    assert ann.nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_vectors_far_from_the_origin(spark, monkeypatch):
    monkeypatch.setattr(ann, "BLOCK", 50)  # several blocks in each partition, and more partitions than usual
    dice = np.random.default_rng(4)
    vectors = 1e6 + dice.normal(size=(1200, 6))
    vectors[:400] = vectors[0]  # a third of all rows are copies, so ids decide
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in ann.nearest(table, table.filter("vec_id % 20 = 0").unionByName(table.filter("vec_id = 20"))).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    assert found[0] == list(range(1, 11)) and found[20] == list(range(10))
    hits = 0
    for query in range(400, 1200, 20):
        distance = np.linalg.norm(vectors - vectors[query], axis=1)
        distance[query] = np.inf
        hits += len(set(np.argsort(distance, kind="stable")[:10]) & set(found[query]))
    assert hits >= 0.9 * 400


def test_far_off_vectors_find_as_many_neighbours_as_others(spark):
    dice = np.random.default_rng(2)
    vectors = 20 * dice.normal(size=(5, 12))[dice.integers(0, 5, 160)] + 0.5 * dice.normal(size=(160, 12))
    vectors[:4] = 100 * dice.normal(size=12) + dice.normal(size=(4, 12))
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in ann.nearest(table, table).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    assert len(found) == 160 and all(len(ids) == 10 for ids in found.values())
    for query in range(4):
        distance = np.linalg.norm(vectors - vectors[query], axis=1)
        distance[query] = np.inf
        assert found[query] == np.argsort(distance)[:10].tolist()
