"""Token ids of words, as a tokenizer file's own library gives them.

Words between single spaces are encoded once per process and looked up after
that. Plain words go straight to the tokenizer's model, which is much faster than
its whole chain of steps; all others go through the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from operator import add

from tokenizers import Tokenizer

MAX_WORDS = 900_000

# Letters that normalising changes in case at most; words of them are never split.
SMALL = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
LETTERS = SMALL + SMALL.upper() + "ßÿ"
# ASCII signs other than the apostrophe, which can belong to a word's ending.
SIGNS = r"!-&(-@\[-`{-~"
# Such letters and signs, with single line breaks between them: always split where one kind ends.
SIMPLE = re.compile(f" ?[{LETTERS}{SIGNS}]+(?:\n[{LETTERS}{SIGNS}]+)*").fullmatch
PLAIN = re.compile(f" ?[{LETTERS}]+").fullmatch
PARTS = re.compile(f" ?[{LETTERS}]+| ?[{SIGNS}\n]+").findall


def byte_signs() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Visible characters stand for themselves; the others are numbered from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(others)}


BYTE_SIGNS = byte_signs()


class WordTokens(dict):
    """What ``value`` makes of each word's ids; values of adjoining pieces must add up.

    ``spaced`` keeps the space before a word, for tokenizers that put it into the
    word's first token. Their texts can't be cut at a space beside other white
    space, and no text can be cut within a special token; the library encodes
    such texts whole.
    """

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list[int]], object], spaced: bool, known: dict | None = None):
        super().__init__(known or {})
        self.known, self.tokenizer, self.value = known or {}, tokenizer, value
        self.runs: dict[str, object] = {}
        self.space = " " if spaced else ""
        self.model, self.caseless = tokenizer.model, self._ids(LETTERS) == self._ids(LETTERS.lower())
        self.direct = all(self._encoded(w) == self._modelled(w) for w in (self.space + LETTERS, self.space + "a", SMALL))
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encoded(self, text: str) -> object:
        return self.value(self._ids(text))

    def _modelled(self, word: str) -> object:
        """The value of a word of plain letters, from the byte-level model alone."""
        if self.caseless:
            word = word.lower()
        if self.space or not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return self.value([t.id for t in self.model.tokenize(word)])

    def _signs(self, run: str) -> object:
        """The value of a run of signs and line breaks between letters."""
        value = self.runs.get(run)
        if value is None:
            value = self.runs[run] = self._encoded(run)
        return value

    def __missing__(self, word: str) -> object:
        if len(self) + len(self.runs) >= MAX_WORDS:
            self.clear()
            self.runs.clear()
            self.update(self.known)
        if self.direct and PLAIN(word):
            value = self._modelled(word)
        elif self.space and (not (bare := word.removeprefix(" ")) or bare[0].isspace() or bare[-1].isspace()):
            raise SpaceRun
        elif self.direct and SIMPLE(word):
            value = reduce(add, [self[p] if PLAIN(p) else self._signs(p) for p in PARTS(word)])
        else:
            value = self._encoded(word)
        self[word] = value
        return value

    def of(self, texts: Iterable[str]) -> Iterator[list[object]]:
        """For each text, the values of its words, or of the whole text as one."""
        for text in texts:
            first, *rest = text.split(" ")
            try:
                if any(s in text for s in self.special):
                    raise SpaceRun
                yield [self[first], *[self[" " + w] for w in rest]] if self.space else [self[w] for w in (first, *rest)]
            except SpaceRun:
                yield [self._encoded(text)]


class SpaceRun(Exception):
    """A text can't be cut at its single spaces."""


@lru_cache(maxsize=2)
def load_tokenizer(data: bytes) -> Tokenizer:
    """A tokenizer from its file's content, single-threaded, as Spark runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
