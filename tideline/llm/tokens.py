"""Fast exact encoding with the tokenizers library.

Both vocabularies split a text into short pieces before they merge anything.
Texts in Latin letters are split here in the same way.  Corpora repeat most of
their pieces, so the encoder keeps the ids of those it has seen and sends only
new ones to the library's merges.  Other texts are split at blanks, which no piece
crosses, and their words are kept likewise.  The ids equal those of encoding the
whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

# Pieces whose ids one task process keeps, half of them since they were last used.
KEPT_PIECES = 500_000
# Of other texts: words, and parts of words.
KEPT_WORDS = 150_000

# Letters and digits whose lower case and composition don't depend on what is
# around them, and characters among which there is no white space.
_PLAIN = "0-9A-Za-zÀ-ÖØ-öø-ÿ"
_INK = "!-~¡-ᙿ"
_BLANK = re.compile(f"[ ](?=[{_INK}])")
_SPACES = re.compile("[ \t\n\r\f\v]+")
_PARTS = re.compile(f"(?<=[{_PLAIN}])(?=[.,;:!?|])|(?<=[{_INK}])(?=\n[{_INK}])|(?<=[{_INK}]\n)(?=[{_INK}])")
_LETTERS = re.compile(f"[{_PLAIN}]+")
# How either vocabulary splits texts that hold no other characters than these:
# ASCII, Latin letters, and common signs that are neither letters nor numbers.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_OTHER = re.compile(f"[^\t-\r -~{_LATIN}¡-©«-¬®-±´¶-¸»¿×÷‐-‧]")
_WITH_BLANKS = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{_LATIN}]+| ?[0-9]+| ?[^\\s{_LATIN}0-9]+|\\s+(?!\\S)|\\s+")
_WITHOUT_BLANKS = re.compile(f"'(?:[stmd]|re|ve|ll)|[{_LATIN}]+|[0-9]|[^\\s{_LATIN}0-9]+")
# One piece for either vocabulary, which the merges can take as it is.
_PIECE = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies spell a byte as a visible character: itself
    where it is one in Latin-1, else the next character from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + k for k, b in enumerate(hidden)}


_SPELLED = _byte_letters()

# A character that texts hardly ever hold; parts with it are encoded alone.
_MARK = "\x01"

_encoders: dict[tuple[str, bool], Encoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str, drops_space: bool) -> Encoder:
    """The encoder of this process for a vocabulary file."""
    key = (path, drops_space)
    if key not in _encoders:
        _encoders[key] = Encoder(path, drops_space)
    return _encoders[key]


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``drops_space``: the vocabulary ignores white space altogether; otherwise a
    blank belongs to the piece that follows it.  Names of special tokens in a
    text are ordinary text.
    """

    def __init__(self, path: str, drops_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.drops_space = drops_space
        self.mark = self._encode(_MARK)[0]
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # pieces used again move back; the others go
        self.kept: dict[str, bytes] = {}  # by word, without the blank before it
        self.parts: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of many parts; one call takes hundreds, with a mark between them."""
        out: list[bytes] = []
        line = 0 if self.drops_space else 4  # bytes of a line end's id
        for k in range(0, len(parts), 500):
            ids = self._encode("".join(f"{p}\n{_MARK}\n" for p in parts[k : k + 500]))
            ends, raw, a = (4 * np.flatnonzero(ids == self.mark)).tolist(), ids.tobytes(), 0
            for b in ends:
                out.append(raw[a : b - line])
                a = b + 4 + line
        return out

    def _merged(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids."""
        merge = self.tokenizer.model.tokenize
        for p in pieces:
            if p.isascii() and p.isprintable():  # only a blank is spelled otherwise
                spelled = p.replace(" ", "Ġ")
            else:
                spelled = p.encode().decode("latin-1").translate(_SPELLED)
            yield p, array("I", [t.id for t in merge(spelled)]).tobytes()

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words not seen before, put together from those of their parts."""
        parts = {w: _PARTS.split(w if self.drops_space else " " + w) for w in words}
        if self.drops_space:
            parts = {w: [p.lower() if _LETTERS.fullmatch(p) else p for p in x] for w, x in parts.items()}
        seen = self.parts
        new = {p for x in parts.values() for p in x if p not in seen}
        if len(seen) + len(new) > KEPT_WORDS:
            seen.clear()
            new = {p for x in parts.values() for p in x}
        words = [p for p in new if _PIECE.fullmatch(p)]
        seen.update(self._merged(words))
        new.difference_update(words)
        odd = [p for p in new if _MARK in p or p[-1:].isspace()]
        plain = list(new.difference(odd))
        seen.update(zip(plain, self._encode_parts(plain)))
        seen.update((p, self._encode(p).tobytes()) for p in odd)
        return {w: b"".join([seen[p] for p in x]) for w, x in parts.items()}

    def encode(self, text: str) -> bytes:
        """The ids of one text, four bytes each."""
        if _OTHER.search(text):
            return self._encode_words(text)
        found = _WITHOUT_BLANKS.findall(text.lower()) if self.drops_space else _WITH_BLANKS.findall(text)
        new = set(found).difference(self.pieces)
        if new:
            if len(self.pieces) + len(new) > KEPT_PIECES // 2:
                self.older, self.pieces, new = self.pieces, {}, set(found)
            again = {p: self.older[p] for p in new if p in self.older}
            self.pieces.update(again)
            self.pieces.update(self._merged(new.difference(again)))
        return b"".join(map(self.pieces.__getitem__, found))

    def _encode_words(self, text: str) -> bytes:
        if self.drops_space:
            head, words = b"", _SPACES.split(text)
        else:
            first, *words = _BLANK.split(text)
            head = self._encode(first).tobytes()
        kept = self.kept
        new = {w for w in words if w not in kept}
        if new:
            if len(kept) + len(new) > KEPT_WORDS:
                kept.clear()
                new = set(words)
            kept.update(self._learn(new))
        return head + b"".join(map(kept.__getitem__, words))
