"""Language identification by compression.

Every language gets a zstandard dictionary made of raw sample text.  A document
is compressed with each dictionary, piece by piece, and the language whose
dictionary gives the smallest sum wins.  A narrow margin marks the answer as
unsure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.compression import DictionaryCoder, letters

UNDETERMINED = "und"
RESULT = "lang string, score double, reliable boolean"

# Negative levels leave literals as they are, so that differences in length
# come from matches with the dictionary alone.
LEVEL = -3

# A long text would push the dictionary out of zstandard's tables, and only its
# beginning would count.  So each piece of this many bytes meets it afresh.
PIECE = 8000


def train_dictionaries(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    documents_per_language: int = 200,
    chars_per_document: int = 1000,
) -> dict[str, bytes]:
    """Sample text per language, at most ``documents_per_language *
    chars_per_document`` characters each.

    The documents are picked by a hash of ``key``, and so is the place in a longer text
    that its sample is taken from.  The sample is spread over the table and over whole
    texts, and is the same on every run.  Rows with a null language or no text
    teach nothing.  An empty table gives an empty model.
    """
    starts = F.greatest(F.length(text) - chars_per_document, F.lit(0)) + 1
    sample_of = F.substring(text, F.pmod(F.xxhash64(key, F.lit("start")), starts) + 1, F.lit(chars_per_document))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "sample")
    sample = (
        labelled.select(
            F.col(key).alias("key"), F.col(lang).alias("lang"), sample_of.alias("sample")
        )
        .filter(F.col("lang").isNotNull() & F.col("sample").rlike(r"\p{L}"))
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= documents_per_language)
        .orderBy("lang", "place")
        .select("lang", "sample")
    )
    dictionaries: dict[str, bytes] = {}
    for row in sample.collect():
        dictionaries[row.lang] = dictionaries.get(row.lang, b"") + letters(row.sample)
    return dictionaries


def identify(text: str | Column, dictionaries: dict[str, bytes], min_margin: float = 0.002) -> Column:
    """A struct of ``lang``, ``score`` and ``reliable`` for each text.

    ``lang`` is ``und`` with score 0 where the text is null or has no letter,
    or where no language was learned.  ``score`` runs from 0 to 1 and compares
    the winner with all other languages.  ``reliable`` is false for ``und`` and
    where the runner-up needs less than ``min_margin`` of the winner's length
    more.  Ties go to the language that sorts first.  Whole texts are compared.
    """
    names = sorted(dictionaries)
    contents = [dictionaries[name] for name in names]

    @F.pandas_udf(RESULT)
    def by_length(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = [DictionaryCoder(content, level=LEVEL) for content in contents]

        def length(coder: DictionaryCoder, content: bytes) -> int:
            return sum(coder.length(content[at : at + PIECE]) for at in range(0, len(content), PIECE))

        def judge(value: str | None) -> tuple[str, float, bool]:
            if not coders or not value or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, False
            content = letters(value)
            lengths = np.array([length(coder, content) for coder in coders], dtype=float)
            best = int(lengths.argmin())
            behind = np.delete(lengths, best) - lengths[best]
            score = 1.0 / (1.0 + float(np.exp(-behind / 4.0).sum()))
            return names[best], score, bool(len(behind) == 0 or behind.min() > min_margin * lengths[best])

        for batch in batches:
            yield pd.DataFrame([judge(value) for value in batch], columns=["lang", "score", "reliable"])

    return by_length(text)
