"""Encoding with a vocabulary file of the ``tokenizers`` library, one pre-token at a time.

Byte-pair merges never cross the pieces that a tokenizer's split pattern makes, so a piece has
the same ids wherever it stands. Texts repeat most pieces, which makes a look-up much cheaper
than merging. The look-up is only used for texts of plain Latin characters, where Python's and
the library's character classes agree; any other text, and one that names a special token, goes
to the library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

#: A character outside plain Latin text. The raised digits and fractions count as such, because
#: Python takes them for word characters.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7E¡-¬®-±´-¸º»¿-ɏ‘’“”–—…€]")


def is_unusual(text: str) -> bool:
    """True if ``text`` must go to the library whole."""
    return "<|" in text or UNUSUAL.search(text) is not None


#: Strings remembered by one worker; the memory is emptied when full, which changes no result.
REMEMBERED = 400_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer at ``path``, read once per process, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


#: Byte-level vocabularies write printable bytes as themselves and the rest as characters from
#: U+0100 on, in order.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def merge(tokenizer: Tokenizer, piece: str) -> list:
    """Tokens of one pre-token, merged by the library's model without its text handling."""
    return tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LETTERS))


class Remembered(dict):
    """String -> ``find(string)``, found when first asked for and then remembered."""

    def __init__(self, find: Callable[[str], object]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> object:
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.find(key)
        return value
