"""Byte-pair encoding as a finite-state transducer, and streaming decoding.

Byte-pair encoding merges the best-ranked pair again and again, which needs the
whole piece. It can be read left to right instead: a token sequence is the
encoding of its bytes exactly when every two neighbours are, on their own,
encoded as themselves. Every prefix of a piece then has one valid last token,
so a transducer can follow all tokens that may still be open and emit a token
as soon as all of them agree on it. Its states are built when a text first
needs them and kept for later texts.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator

import regex

# How the rank files' vocabulary cuts a text before encoding each piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Moves and remembered words per process; beyond these the tables start anew.
MAX_MOVES = 400_000
MAX_PAIRS = 400_000
MAX_WORDS = 600_000

# An open token: tokens decided but not emitted, the token before, and the bytes
# read of this one, as a place in the tree of all tokens.
Thread = tuple[tuple[int, ...], int, int]
START: tuple[Thread, ...] = (((), -1, 0),)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The ranks of a rank file: one base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class Transducer:
    """Encodes pieces of bytes by ``ranks``, in time linear in their length."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        # The tree of tokens: a place and the next byte lead to a place; 0 is the root.
        self.tree: dict[int, int] = {}
        self.token_at, self.goes_on = [-1], bytearray(1)
        for token, rank in ranks.items():
            place = 0
            for byte in token:
                self.goes_on[place] = 1
                step = place << 8 | byte
                place = self.tree.get(step, 0)
                if not place:
                    place = self.tree[step] = len(self.token_at)
                    self.token_at.append(-1)
                    self.goes_on.append(0)
            self.token_at[place] = rank
        self._restart()

    def _restart(self) -> None:
        self.states = [START]
        self.numbers = {START: 0}
        # A state and the next byte lead to a state and the tokens to emit.
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merged(self, piece: bytes) -> list[int]:
        """The encoding by repeated merging, for pieces as short as two tokens."""
        rank_of, never = self.ranks.get, len(self.ranks)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranked = [rank_of(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranked and (best := min(ranked)) < never:
            i = ranked.index(best)
            parts[i] += parts.pop(i + 1)
            del ranked[i]
            if i:
                ranked[i - 1] = rank_of(parts[i - 1] + parts[i], never)
            if i < len(ranked):
                ranked[i] = rank_of(parts[i] + parts[i + 1], never)
        return [self.ranks[p] for p in parts]

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: start of the piece) in an encoding."""
        known = self.pairs.get((before, token))
        if known is None:
            pair = [token] if before < 0 else [before, token]
            known = self.merged(b"".join([self.tokens[t] for t in pair])) == pair
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            self.pairs[before, token] = known
        return known

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens to emit, added to the tables."""
        threads: list[Thread] = []
        for decided, before, place in self.states[state]:
            place = self.tree.get(place << 8 | byte)
            if place is None:
                continue
            if self.goes_on[place]:
                threads.append((decided, before, place))
            token = self.token_at[place]
            if token >= 0 and self.fits(before, token):
                threads.append(((*decided, token), token, 0))
        first, shared = threads[0][0], 0
        if first:
            # Sorted, the first and the last differ as early as any two.
            least, most = min(t[0] for t in threads), max(t[0] for t in threads)
            while shared < len(least) and least[shared] == most[shared]:
                shared += 1
            if shared:
                threads = [(decided[shared:], before, place) for decided, before, place in threads]
        after = tuple(threads)
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
        move = self.moves[state << 8 | byte] = number, first[:shared]
        return move

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        if len(self.moves) > MAX_MOVES:
            self._restart()
        ids: list[int] = []
        state, known = 0, self.moves.get
        for byte in piece:
            state, emitted = known(state << 8 | byte) or self._move(state, byte)
            if emitted:
                ids += emitted
        for decided, _, place in self.states[state]:
            if not place:
                ids += decided
                break
        return ids


class _SpaceRun(Exception):
    """A space beside other white space, where a text must not be cut at single spaces."""


class TextEncoder(dict):
    """Encodes whole texts; remembers the packed ids of words it has met.

    A single space between two visible characters always starts a new piece, so
    texts are cut there and each word is looked up with the space before it.
    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.pieces = regex.compile(pattern).findall

    def _packed(self, text: str) -> bytes:
        ids = array("I")
        for piece in self.pieces(text):
            ids.extend(self.transducer.encode(piece.encode()))
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        bare = word.removeprefix(" ")
        if not bare or bare[0].isspace() or bare[-1].isspace():
            raise _SpaceRun
        if len(self) >= MAX_WORDS:
            self.clear()
        # A mark after a letter is a piece of its own, so the word may be known without it.
        marked = word[-1] in ".," and word[-2:-1].isalpha()
        packed = self[word] = self[word[:-1]] + self._packed(word[-1]) if marked else self._packed(word)
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of ``text``; no special tokens."""
        first, *rest = text.split(" ")
        try:
            return b"".join([self[first], *[self[" " + word] for word in rest]])
        except _SpaceRun:
            return self._packed(text)


class StreamDecoder:
    """Turns a stream of token ids into text, holding back characters that are not complete.

    Tokens can end within a character. The UTF-8 state machine keeps the bytes
    read so far and releases a character with its last byte; bytes that can't
    belong to any character become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def finish(self) -> str:
        return self.machine.decode(b"", final=True)


def decode_stream(tokens: dict[int, bytes], packed: bytes, step: int = 4096) -> Iterator[str]:
    """The text of packed ids, in chunks of ``step`` tokens."""
    decoder, view = StreamDecoder(tokens), memoryview(packed).cast("I")
    for at in range(0, len(view), step):
        yield decoder.feed(view[at : at + step])
    yield decoder.finish()
