"""Encoding text into the ids of a byte-pair vocabulary, and back.

White space separates the words of a text, and no token crosses it, so words
can be encoded one by one.  Frequent words of the corpus come with their ids from
a lexicon (see :mod:`ledgerlake.llm.lexicon`).  All other words are merged by the
rules of the vocabulary, with the same result.

The vocabulary file is the JSON format of the ``tokenizers`` library, of the kind
that lower-cases text, drops white space and marks the end of a word.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.lexicon import Lexicon, write_lexicon

_MEMO = 400_000  # words a process remembers
_PORTION = 4_000_000  # characters that are encoded together
_SHORT = 48  # bytes of a piece that is merged side by side with others
_ROWS = 50_000  # pieces merged side by side
_BITS = 24  # of a symbol's number
_SYMBOL = (1 << _BITS) - 1
_NO_MERGE = 1 << 60
# White space by Unicode; Python's own splitting also takes the separators 1C to 1F.
_SPACE = regex.compile(r"[\t-\r \x85\p{Z}]+")
_PYTHON_ONLY = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, the others in order from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class Vocabulary:
    """Merge rules and tokens of a vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        ids: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {token["content"]: token["id"] for token in stored["added_tokens"]}
        names = {number: token for token, number in {**ids, **self.special}.items()}
        self.names = [names.get(number, "") for number in range(max(names) + 1)]
        # Symbols are token ids; symbols that are no tokens get the numbers above.
        symbols, end = dict(ids), model["end_of_word_suffix"]

        def symbol(name: str) -> int:
            return symbols.setdefault(name, len(self.names) + len(symbols))

        letters = byte_letters()
        self._inner = np.array([symbol(letter) for letter in letters])
        self._last = np.array([symbol(letter + end) for letter in letters])
        # Pairs of symbols, packed into one number and sorted, with rank and merged symbol.
        merges = sorted(
            (symbol(left) << _BITS | symbol(right), rank << _BITS | symbol(left + right))
            for rank, (left, right) in enumerate(model["merges"])
        )
        self._pairs, self._merges = np.array([*merges, (_NO_MERGE, _NO_MERGE)]).T.copy()
        self._pieces = regex.compile(stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of texts without white space as packed 32-bit numbers, by the merge
        rules alone.  The words are merged side by side, one merge of each at a time."""
        parts = [self._special.split(word) if self._special else [word] for word in words]
        pieces = [[self._split(part) for part in of_word] for of_word in parts]
        ids: dict[str | int, bytes] = {number: np.uint32(number).tobytes() for number in self.special.values()}
        different = [piece for piece in dict.fromkeys(chain.from_iterable(chain.from_iterable(pieces))) if piece not in ids]
        contents = [piece.encode("utf-8", "replace") for piece in different]
        for kind, merge in ((True, self._merge_short), (False, self._merge_long)):
            chosen = [at for at, content in enumerate(contents) if (len(content) <= _SHORT) == kind]
            ids.update(zip((different[at] for at in chosen), merge([contents[at] for at in chosen])))
        return [b"".join(map(ids.__getitem__, chain.from_iterable(of_word))) for of_word in pieces]

    def _split(self, part: str) -> list[str] | list[int]:
        """The pieces of a part that merge on their own, or the id of a special token."""
        if part in self.special:
            return [self.special[part]]
        # Letter by letter, as the final form of sigma depends on its neighbours.
        return self._pieces.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and result of merging neighbours; padding (-1) never merges."""
        pairs = np.where((left < 0) | (right < 0), -1, left << _BITS | right)
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._merges[at], _NO_MERGE)

    def _packed(self, symbols: np.ndarray) -> bytes:
        return symbols[(symbols >= 0) & (symbols < len(self.names))].astype(np.uint32).tobytes()

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Merge pieces as rows of a matrix, padded with -1."""
        found: list[bytes] = []
        for start in range(0, len(pieces), _ROWS):
            some = pieces[start : start + _ROWS]
            lengths = np.array([len(piece) for piece in some])
            symbols = np.full((len(some), lengths.max() + 1), -1)
            filled = np.arange(symbols.shape[1]) < lengths[:, None]
            content = np.frombuffer(b"".join(some), dtype=np.uint8)
            symbols[filled] = self._inner[content]
            symbols[np.arange(len(some)), lengths - 1] = self._last[content[lengths.cumsum() - 1]]
            done = np.full_like(symbols, -1)
            rows, merges = np.arange(len(some)), self._find(symbols[:, :-1], symbols[:, 1:])
            while len(rows):
                at = merges.argmin(axis=1)
                best = merges[np.arange(len(rows)), at]
                ready = best == _NO_MERGE
                done[rows[ready], : symbols.shape[1]] = symbols[ready]
                rows, symbols, merges, at, best = (x[~ready] for x in (rows, symbols, merges, at, best))
                # Every row loses one symbol, so the matrix stays a rectangle.
                line, column = np.arange(len(rows)), np.arange(symbols.shape[1])
                symbols[line, at] = best & _SYMBOL
                symbols = symbols[column != at[:, None] + 1].reshape(len(rows), len(column) - 1)
                merges = merges[column[:-1] != at[:, None]].reshape(len(rows), len(column) - 2)
                merges[line, at] = self._find(symbols[line, at], symbols[line, at + 1])
                line, at = line[at > 0], at[at > 0]
                merges[line, at - 1] = self._find(symbols[line, at - 1], symbols[line, at])
            valid = (done >= 0) & (done < len(self.names))
            ends = [0, *(valid.sum(axis=1).cumsum() * 4).tolist()]
            packed = self._packed(done)
            found += [packed[a:b] for a, b in zip(ends, ends[1:])]
        return found

    def _merge_long(self, pieces: list[bytes]) -> list[bytes]:
        """Merge one piece after the other, all places of a pair at once."""
        found = []
        for piece in pieces:
            content = np.frombuffer(piece, dtype=np.uint8)
            symbols = np.append(self._inner[content[:-1]], self._last[content[-1]])
            while len(symbols) > 1 and (best := (merges := self._find(symbols[:-1], symbols[1:])).min()) < _NO_MERGE:
                places = np.flatnonzero(merges == best)
                # Of places in a row, as in "aaaa", every second one merges.
                run = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, places, 0))
                places = places[(places - run) % 2 == 0]
                symbols[places] = best & _SYMBOL
                symbols = np.delete(symbols, places + 1)
            found.append(self._packed(symbols))
        return found


class _Encoder:
    """Encodes texts with a vocabulary, a lexicon and the words seen before."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self._vocabulary, self._lexicon = vocabulary, lexicon
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [_SPACE.split(text) if _PYTHON_ONLY.search(text) else text.split() for text in texts]
        if len(self._known) > _MEMO:
            self._known.clear()
        unseen = []
        for word in set(chain.from_iterable(split)).difference(self._known):
            ids = self._lexicon.get(word.encode("utf-8", "replace"))
            if ids is None:
                unseen.append(word)
            else:
                self._known[word] = ids
        self._known.update(zip(unseen, self._vocabulary.encode(unseen)))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


def _portions(batch: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in lists of a few million characters."""
    held, size = [], 0
    for value in batch:
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size > _PORTION:
            yield held
            held, size = [], 0
    if held:
        yield held


class BpeCodec:
    """Encodes and decodes columns with one vocabulary and a corpus lexicon."""

    def __init__(self, docs: DataFrame, vocabulary_path: str, text: str = "text", lexicon_words: int = 50_000) -> None:
        """Count the words of all ``docs`` and compile the ``lexicon_words`` most
        frequent ones.  Any corpus gives the same ids; a fitting one is faster."""
        context = docs.sparkSession.sparkContext
        words = F.explode(F.split(F.col(text), r"[ \t-\r]+")).alias("word")
        counts = docs.select(words).filter("word != ''").groupBy("word").count()
        frequent = counts.orderBy(F.desc("count"), "word").limit(lexicon_words).collect()
        vocabulary = Vocabulary(vocabulary_path)
        known = [row.word for row in frequent if not _SPACE.search(row.word)]
        entries = {
            word.encode(): tuple(np.frombuffer(ids, dtype=np.uint32).tolist())
            for word, ids in zip(known, vocabulary.encode(known))
        }
        self._names = context.broadcast(vocabulary.names)
        self._lexicon = f"lexicon-{uuid.uuid4().hex}"
        self._vocabulary = f"vocabulary-{uuid.uuid4().hex}"
        # Spark copies these files to every executor, also to later ones.
        folder = tempfile.mkdtemp(prefix="ledgerlake-")
        write_lexicon(entries, os.path.join(folder, self._lexicon))
        with open(vocabulary_path, "rb") as source, open(os.path.join(folder, self._vocabulary), "wb") as target:
            target.write(source.read())
        context.addFile(os.path.join(folder, self._lexicon))
        context.addFile(os.path.join(folder, self._vocabulary))

    def encode(self, text: str | Column) -> Column:
        """Token ids of each whole text as ``array<int>``; empty for null."""
        lexicon, vocabulary = self._lexicon, self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(Vocabulary(SparkFiles.get(vocabulary)), Lexicon(SparkFiles.get(lexicon)))
            for batch in batches:
                parts = [ids for texts in _portions(batch) for ids in encoder.encode(texts)]
                ends = np.cumsum([0, *(len(part) // 4 for part in parts)])
                ids = pa.array(np.frombuffer(b"".join(parts), dtype=np.int32))
                yield pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), ids)

        # Marked so that Spark encodes once, also where the ids are used several times.
        return encode.asNondeterministic()(text)

    def decode(self, ids: str | Column) -> Column:
        """The tokens of each id sequence joined by spaces, which is how a
        vocabulary without a decoder reads; empty for null."""
        names = self._names

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens, space = pa.array(names.value, pa.large_string()), pa.scalar(" ", pa.large_string())
            for batch in batches:
                parts = pa.ListArray.from_arrays(batch.offsets, tokens.take(batch.values))
                yield pc.binary_join(parts, space).cast(pa.string())

        return decode(F.coalesce(ids, F.array().cast("array<int>")))
