"""Token ids of whole texts with a word-wise tokenizer, fast where words repeat.

For tokenizers that lower-case words, drop white space and never join across it, such
as ``word_bpe_49k.json``. A text then is a row of white-space separated parts, each
with fixed ids. A Python worker looks up the parts it has met before.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

WORD_TOKENIZER = "word_bpe_49k.json"
#: A Python worker holds what it keeps, some 160 bytes a part, for as long as it lives.
PARTS_KEPT = 300_000
ID_BYTES = 4
#: Below this code point, letters need no normal form and have one lower case, but for the dotted capital I.
_LATIN_END, _DOTTED_I = 0x250, "İ"


def word_tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def _is_plain(part: str) -> bool:
    """Letters only, none of which changes into more than a letter in lower case."""
    return part.isalpha() and (part.isascii() or max(part) < chr(_LATIN_END) and _DOTTED_I not in part)


class _Letters(dict):
    """How the tokenizer spells each character: one sign per UTF-8 byte."""

    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = spelt = self.spell.pre_tokenize_str(chr(code))[0][0]
        return spelt


class WordTokenizer(dict):
    """Maps a part of a text to its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _Letters()

    def __missing__(self, part: str) -> bytes:
        if len(part) > 1 and part[-1] in ".,":
            stem = part[:-1]
            if _is_plain(stem):
                return self[stem] + self[part[-1]]
        if _is_plain(part):
            word = part.lower()
            ids = [token.id for token in self.model.tokenize(word if word.isascii() else word.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        self[part] = found = np.array(ids, dtype="<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, the same as the tokenizer's own."""
        if len(self) > PARTS_KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which later tasks use again."""
    return WordTokenizer(path)
