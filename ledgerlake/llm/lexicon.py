"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words share prefixes and suffixes as paths of one automaton.  Numbers along a
path add up to the position of the word, which leads to its output: a sequence
of token ids.  Every process of a machine maps the same file, so the lexicon is
in memory once.
"""

from __future__ import annotations

import mmap
import struct
from itertools import accumulate

_HEADER = "<4Q"  # states, start state, arcs, words


def _minimal_states(words: list[bytes]) -> tuple[list[tuple], int]:
    """States ``(final, ((byte, target), ...))`` of the smallest automaton for
    sorted different words, children before parents, and the start state."""
    states: list[tuple] = []
    known: dict[tuple, int] = {}

    def close(node: list) -> int:
        state = (node[0], tuple(node[1]))
        number = known.get(state)
        if number is None:
            number = known[state] = len(states)
            states.append(state)
        return number

    path: list[list] = [[False, []]]  # open states along the latest word
    latest = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(latest)) and word[shared] == latest[shared]:
            shared += 1
        while len(path) > shared + 1:
            closed = close(path.pop())
            path[-1][1].append((latest[len(path) - 1], closed))
        path += [[False, []] for _ in range(len(word) - shared)]
        path[-1][0] = True
        latest = word
    while len(path) > 1:
        closed = close(path.pop())
        path[-1][1].append((latest[len(path) - 1], closed))
    return states, close(path[0])


def write_lexicon(entries: dict[bytes, tuple[int, ...]], path: str) -> None:
    """Store words with their token ids."""
    words = sorted(entries)
    states, start = _minimal_states(words)
    below = [0] * len(states)  # words that end in or after a state
    first, labels, targets, skips = [0], bytearray(), [], []
    for number, (final, arcs) in enumerate(states):
        count = int(final)
        for byte, target in arcs:
            labels.append(byte)
            targets.append(target)
            skips.append(count)
            count += below[target]
        below[number] = count
        first.append(len(labels))
    ends = list(accumulate((len(entries[word]) for word in words), initial=0))
    ids = [token for word in words for token in entries[word]]
    finals = bytes(final for final, _ in states)
    numbers = [*first, *targets, *skips, *ends, *ids]
    with open(path, "wb") as file:
        file.write(struct.pack(_HEADER, len(states), start, len(labels), len(words)))
        file.write(struct.pack(f"<{len(numbers)}I", *numbers))
        file.write(finals + labels)


class Lexicon:
    """Read access to a stored lexicon."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self._file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, self._start, arcs, words = struct.unpack_from(_HEADER, self._file)
        sizes = (states + 1, arcs, arcs, words + 1)
        starts = list(accumulate(sizes, initial=0))
        self._finals = len(self._file) - states - arcs
        numbers = memoryview(self._file)[struct.calcsize(_HEADER) : self._finals].cast("I")
        self._first, self._targets, self._skips, self._ends = (numbers[a : a + n] for a, n in zip(starts, sizes))
        self._ids = numbers[starts[-1] :]
        self._labels = self._finals + states

    def get(self, word: bytes) -> bytes | None:
        """The token ids of a word as packed 32-bit numbers; None if it is not stored."""
        state, position = self._start, 0
        first, labels, find = self._first, self._labels, self._file.find
        for at in range(len(word)):
            arc = find(word[at : at + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            position += self._skips[arc]
            state = self._targets[arc]
        if not self._file[self._finals + state]:
            return None
        return self._ids[self._ends[position] : self._ends[position + 1]].tobytes()
