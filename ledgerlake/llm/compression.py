"""Comparing texts by how well zstandard compresses them after a dictionary of
known content.

Bytes of a text that also occur in the dictionary cost little, so the
dictionary that gives the shortest result is the most similar to the text.
"""

from __future__ import annotations

import zstandard

# Compressed first in every call and present in every dictionary.  It makes
# sure that zstandard emits a compressed block, so that even texts of a few
# bytes get comparable lengths.
LEAD = b"0123456789 9876543210 "

_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """The text in lower case with ASCII digits, signs and white space turned
    into single spaces; empty for null."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()
    return b" " + b" ".join(words) + b" " if words else b""


class DictionaryCoder:
    """Measures texts against one raw-content dictionary."""

    def __init__(self, content: bytes, **parameters: int) -> None:
        settings = zstandard.ZstdCompressionParameters.from_level(
            parameters.pop("level", 0), write_content_size=0, write_checksum=0, write_dict_id=0, **parameters
        )
        dictionary = zstandard.ZstdCompressionDict(LEAD + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        self._compress = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

    def length(self, content: bytes) -> int:
        """Compressed size of the content in bytes."""
        return len(self._compress(LEAD + content))
