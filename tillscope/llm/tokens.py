"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import re
import sys
import unicodedata
from array import array

#: Words remembered by a Python worker since it last put its memory aside; those put aside before are forgotten then.
MAX_WORDS = 350_000
_PLAIN_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


def _ends_in_letter(word: str) -> bool:
    """Whether the word still ends in a letter once tokenizers have normalised it; some letters come apart into letter and mark."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word[-1]).lower()[-1].isalpha())


class WordTokens(dict):
    """Little-endian 32-bit token ids by word, for tokenizers that never join text across white space.

    Looking words up is an order of magnitude faster than encoding running
    text. Special tokens are recognised in texts, and none are added.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.aside: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        #: Whether the tokenizer ignores case and sets final marks apart; then a plain word is encoded once for all its forms.
        self.plain = ids("Words.") == ids("words") + ids(".") and ids("Words,") == ids("words") + ids(",")

    def __missing__(self, word: str) -> bytes:
        ids = self.aside.get(word)
        if ids is None and self.plain and word[-1:] in (".", ",") and _ends_in_letter(word[:-1]):
            ids = self[word[:-1]] + self[word[-1]]
        elif ids is None and self.plain and word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif ids is None:
            tokens = array("I", self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids)
            if sys.byteorder == "big":
                tokens.byteswap()
            ids = tokens.tobytes()
        if len(self) >= MAX_WORDS:
            # Frequent words come back from aside, so only rare ones are encoded again.
            self.aside = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, four bytes each; null counts as empty."""
        text = text or ""
        # str.split also splits at the separators, which tokenizers do not take for white space.
        words = _PLAIN_SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


_LOADED: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """The tokenizer at ``path``, loaded once in each process."""
    if path not in _LOADED:
        _LOADED[path] = WordTokens(path)
    return _LOADED[path]
