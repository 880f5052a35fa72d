"""Quality rules for documents, as DataFrame expressions only.

Two kinds of rule decide.  Base rules count words and repetition.  The
divergence rule compares two histograms of a document, its character classes
and its common short words, with those of every language in the corpus by
Jensen-Shannon distance.  A document that is far from every language, such as
a table dump or text full of signs, is rejected.

Texts are read once.  The counts and the short words are kept in a working table
in shared storage; the language histograms and the distances come from there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import new_location

SPACES = r"[ \t-\r]+"
CLASSES = ("upper", "symbol", "mark")
MIN_WORDS = 50
MAX_DISTANCE = 0.303
SHORT_WORD = 4  # characters; mostly function words


@dataclass(frozen=True)
class LanguageReference:
    """Shares of the character classes and of the common words of a language."""

    classes: dict[str, float]
    words: dict[str, float]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def measure(docs: DataFrame, columns: list[str], text: str = "text", lang: str | None = "lang") -> DataFrame:
    """One row per document: its ``columns`` as ``row``, its language, its counts
    and its short words in order.  A null text counts as empty."""
    content = F.coalesce(docs[text], F.lit(""))
    split = docs.select(
        F.struct(*(docs[name] for name in columns)).alias("row"),
        (docs[lang] if lang else F.lit(None)).cast("string").alias("lang"),
        F.filter(F.split(content, SPACES), lambda word: word != "").alias("words"),
        F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.length(content).alias("chars"),
        F.regexp_count(content, F.lit(r"\p{Lu}")).alias("upper"),
        F.regexp_count(content, F.lit(r"[#*$%&|<>]")).alias("symbol"),
        F.regexp_count(content, F.lit(r"[^\p{L}\s#*$%&|<>]")).alias("mark"),
    )
    hashed = split.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    hashes = F.col("hashes")
    windows = F.slice(
        F.transform(hashes, lambda word, i: F.xxhash64(word, F.get(hashes, i + 1), F.get(hashes, i + 2))),
        F.lit(1),
        F.greatest(F.size(hashes) - 2, F.lit(0)),
    )
    return hashed.select(
        "row",
        "lang",
        "chars",
        *CLASSES,
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda total, word: total + F.length(word)).alias("word_chars"),
        F.col("symbol").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _let(windows, _repeated_words).cast("long").alias("n_repeat_words"),
        F.filter("words", lambda word: F.length(word) <= SHORT_WORD).alias("short_words"),
    )


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once.

    Equal windows become neighbours by sorting; each repeated window then adds
    the words up to the start of the next one, three at most.
    """

    def starts(ordered: Column) -> Column:
        same = lambda at, item: F.coalesce(F.get(ordered, at)["window"] == item["window"], F.lit(False))
        repeated = F.filter(ordered, lambda item, at: same(at - 1, item) | same(at + 1, item))
        return F.sort_array(F.transform(repeated, lambda item: item["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - start, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    ordered = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), _let(_let(ordered, starts), covered)
    ).otherwise(F.lit(0))


def language_references(measured: DataFrame, words_per_language: int = 24) -> list[LanguageReference]:
    """Histograms of every language over all of its documents.

    Documents without a language or text add nothing.  The result has one small
    entry per language tag.
    """
    tagged = measured.filter("lang IS NOT NULL AND n_words > 0")
    totals = tagged.groupBy("lang").agg(*(F.sum(name).alias(name) for name in (*CLASSES, "chars", "n_words"))).collect()
    common = (
        tagged.select("lang", F.explode("short_words").alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
        .filter(F.col("place") <= words_per_language)
        .collect()
    )
    return [
        LanguageReference(
            {name: row[name] / row.chars for name in CLASSES},
            {x.word: x["count"] / row.n_words for x in common if x.lang == row.lang},
        )
        for row in sorted(totals, key=lambda row: row.lang)
    ]


def _bin(p: Column, q: Column) -> Column:
    """One bin's part of twice the Jensen-Shannon divergence, in bits."""
    part = lambda share: F.when(share > 0, share * F.log2(2 * share / (p + q))).otherwise(0.0)
    return part(p) + part(q)


def _class_divergence(reference: LanguageReference) -> Column:
    shares = [(F.col(name) / F.greatest("chars", F.lit(1)), F.lit(reference.classes[name])) for name in CLASSES]
    rest = F.greatest(1 - sum((p for p, _ in shares), F.lit(0.0)), F.lit(0.0))
    shares.append((rest, F.lit(max(0.0, 1 - sum(reference.classes.values())))))
    return sum((_bin(p, q) for p, q in shares), F.lit(0.0)) / 2


def _word_divergence(reference: LanguageReference) -> Column:
    """Over the document's common words in ``found``, with their shares.  Words
    of the reference that the document lacks add their whole share."""
    weights = F.create_map(*(F.lit(x) for pair in reference.words.items() for x in pair)) if reference.words else None
    share_of = (lambda word: F.coalesce(F.try_element_at(weights, word), F.lit(0.0))) if weights is not None else (
        lambda word: F.lit(0.0)
    )
    seen = F.aggregate(
        "found", F.lit(0.0), lambda total, item: _let(share_of(item["word"]), lambda q: total + _bin(item["share"], q) - q)
    )
    q_other = F.lit(1 - sum(reference.words.values()))
    return (seen + _bin(F.col("other"), q_other) + 1 - q_other) / 2


def assess(
    docs: DataFrame,
    text: str = "text",
    lang: str | None = "lang",
    into: str = "quality",
    columns: list[str] | None = None,
    min_words: int = MIN_WORDS,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """``columns`` of ``docs``, all by default, and a struct column that holds the
    counts and the verdict.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` (words inside
    three-word windows that occur more than once), ``base_failed``, ``distance``
    and ``kept``.  A null text counts as empty and fails.  Base rules ask for
    ``min_words`` words, at most half of them in repeated windows; this length
    also guards the histograms.  Where no document has a language, only the base
    rules decide.  An existing column named ``into`` is replaced; all others pass
    through, and repeated rows stay.
    """
    location = new_location(docs.sparkSession, "document_measures")
    kept_columns = [name for name in columns or docs.columns if name != into]
    measure(docs, kept_columns, text, lang).write.parquet(location)
    measured = docs.sparkSession.read.parquet(location)
    references = language_references(measured)
    names = sorted({word for reference in references for word in reference.words})
    total = F.greatest("n_words", F.lit(1)).cast("double")

    def shares(known: Column) -> Column:
        count = lambda word: F.size(F.filter(known, lambda other: other == word))
        return F.transform(
            F.array_distinct(known), lambda word: F.struct(word.alias("word"), (count(word) / total).alias("share"))
        )

    found = measured.withColumn("found", _let(F.filter("short_words", lambda word: word.isin(names)), shares)).withColumn(
        "other", 1 - F.aggregate("found", F.lit(0.0), lambda sum_, item: sum_ + item["share"])
    )
    distances = [
        F.sqrt(F.greatest((_class_divergence(reference) + _word_divergence(reference)) / 2, F.lit(0.0)))
        for reference in references
    ]
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = found.select(
        "row",
        *counts,
        failed.alias("base_failed"),
        (F.array_min(F.array(*distances)) if distances else F.lit(0.0)).alias("distance"),
    )
    kept = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    return judged.select("row.*", F.struct(*counts, "base_failed", "distance", kept.alias("kept")).alias(into))
