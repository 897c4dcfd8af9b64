"""Token ids of whole texts with a tokenizer file, for use inside tasks.

Splitting, normalising and merging are done by the ``tokenizers`` library, once
for each distinct stretch of text between white space.  Natural text repeats
its words, so most of a text is looked up and not encoded again.
"""

from __future__ import annotations

import os
import re

from tokenizers import Tokenizer

#: What the tokenizers' patterns take as white space.
SPACE = r"\t-\r \x85\xa0  -     　"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = f"[{_LETTERS}]+(?=[{SPACE}.,;:!?|]|$)|[^{SPACE}]+"
#: Stretches of text, with the white space before them or without.  A stretch
#: ends before white space, or between a letter and common punctuation.  No
#: token crosses such a border: the tokenizers' patterns attach white space to
#: what follows it, and never join letters with punctuation.
WITH_SPACE = re.compile(f"[{SPACE}]*(?:{_WORD})|[{SPACE}]+")
WITHOUT_SPACE = re.compile(_WORD)
_ONE_WORD = re.compile(f" ?[{_LETTERS}]+").fullmatch
#: Stretches remembered in each of two generations; bounds memory, not results.
REMEMBERED = 300_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """A bounded memo: ``compute`` runs for keys that neither generation has."""

    def __init__(self, compute) -> None:
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Encodes texts to packed little-endian ids of ``width`` bytes each.

    Equals ``encode(text, add_special_tokens=False)`` of the library for
    tokenizers that split at white space and between letters and punctuation.
    """

    def __init__(self, path: str, width: int = 4) -> None:
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        self.width = width
        self._normalizer, self._splitter, self._model = library.normalizer, library.pre_tokenizer, library.model
        self._special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self._at_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._bytes = [i.to_bytes(width, "little") for i in range(library.get_vocab_size())]
        self._find = (WITH_SPACE if self._parts(" ") else WITHOUT_SPACE).findall
        letters = [c for c in map(chr, range(0x41, 0x100)) if re.match(f"[{_LETTERS}]", c)]
        # Letters are normalised and spelled out one by one, as the library does it.
        self._spelling = {ord(c): self._parts(c)[0] for c in letters} | {0x20: self._parts(" a")[0][:-1]}
        self._words = Remembered(self._merge)
        self._stretches = Remembered(self._encode)

    def _parts(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [part for part, _ in self._splitter.pre_tokenize_str(text)]

    def _merge(self, word: str) -> bytes:
        return b"".join([self._bytes[t.id] for t in self._model.tokenize(word)])

    def _encode(self, stretch: str) -> bytes:
        if _ONE_WORD(stretch):
            return self._words[stretch.translate(self._spelling)]
        if self._at_special is None or not self._at_special.search(stretch):
            return b"".join([self._words[p] for p in self._parts(stretch)])
        return b"".join(
            self._bytes[self._special[p]] if p in self._special else self._encode(p)
            for p in self._at_special.split(stretch)
            if p
        )

    def __call__(self, text: str | None) -> bytes:
        """The packed ids of ``text``; null gives none."""
        return b"".join(map(self._stretches.__getitem__, self._find(text))) if text else b""


_ENCODERS: dict[tuple[str, int], Encoder] = {}


def encoder(path: str, width: int = 4) -> Encoder:
    """The encoder of a file, one for each Python worker."""
    key = (path, width)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(path, width)
    return _ENCODERS[key]
