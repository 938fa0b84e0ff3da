"""Token ids of whole texts, encoding each distinct piece of text once.

A byte-level tokenizer never joins characters across a single space between
two words, so a text is cut there and the ids of each piece are remembered by
the worker process.  The ids equal those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

CACHED_PIECES = 400_000
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: A word of Western European letters, perhaps with a full stop or comma: the
#: tokenizer's own splitting rule parts these in the same way.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON, to be sent to the executors; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + i for i, byte in enumerate(others)}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer_json: str):
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.letters = _byte_letters()
        self.space = self._spell(" ")
        cut_at_spaces = {"type": "Split", "pattern": {"String": self.space}, "behavior": "MergedWithNext", "invert": False}
        self.words = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"pre_tokenizer": cut_at_spaces, "added_tokens": []}))
        vocabulary = self.whole.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[number for token, number in vocabulary.items() if token.startswith(self.space)]] = True
        self.marks = {mark: self._ids([mark])[0] for mark in ".,"} | {"": b""}
        self.pieces: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _spell(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.letters)

    def _ids_of_parts(self, tokenizer: Tokenizer, text: str) -> list[bytes]:
        """Ids of each part of ``text`` that starts with a space and has no other."""
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        starts = (4 * np.flatnonzero(self.opens[ids])).tolist()
        data = ids.tobytes()
        return [data[start:end] for start, end in zip(starts, [*starts[1:], len(data)], strict=True)]

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of ``new`` pieces, each with a space before it."""
        known, plain, other, spaced = self.pieces, {}, [], []
        for piece in new:
            if match := _PLAIN.fullmatch(piece):
                word, mark = match.groups()
                if mark and word in known:
                    known[piece] = known[word] + self.marks[mark]
                else:
                    plain[word] = plain.get(word, "") + mark
            else:
                (spaced if " " in piece else other).append(piece)
        if plain:
            spelled = "".join([self.space + (word if word.isascii() else self._spell(word)) for word in plain])
            for (word, marks), ids in zip(plain.items(), self._ids_of_parts(self.words, spelled), strict=True):
                known[word] = ids
                for mark in marks:
                    known[word + mark] = ids + self.marks[mark]
        if other:
            known.update(zip(other, self._ids_of_parts(self.whole, " " + " ".join(other)), strict=True))
        known.update(zip(spaced, self._ids([" " + piece for piece in spaced]), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null text has none."""
        if len(self.pieces) > CACHED_PIECES:
            # Frequent pieces were met early.
            self.pieces = dict(islice(self.pieces.items(), CACHED_PIECES // 2))
        ids = self.pieces
        texts = [text or "" for text in texts]
        cut = [text.split(" ") for text in texts]
        firsts = [pieces.pop(0) for pieces in cut]
        new = set(chain.from_iterable(cut)).difference(ids)
        if open_ends := {piece for piece in new if piece != piece.strip() or not piece}:
            for i, pieces in enumerate(cut):
                if not open_ends.isdisjoint(pieces):
                    firsts[i], *cut[i] = _BETWEEN_WORDS.split(texts[i])
            new = set(chain.from_iterable(cut)).difference(ids)
        self._learn(list(new))
        return [first + b"".join(map(ids.__getitem__, pieces)) for first, pieces in zip(self._ids(firsts), cut, strict=True)]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each tokenizer and worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json)
