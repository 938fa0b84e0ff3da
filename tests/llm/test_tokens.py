"""Token ids of whole texts against the tokenizers library."""

from __future__ import annotations

import random
from array import array

from gridcast.llm import tokens

#: Made up for the test: letters, marks, spaces and control characters that may meet in a text.
FRAGMENTS = [*"a.,'! \n\t1_é日\x00\x85", "Ab", " ", "  ", "'s", "Ġ", "<|endoftext|>", "\r\n", "　", "​"]


def test_ids_equal_those_of_the_library_with_a_full_memory(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 50)
    encoder = tokens.Encoder(tokens.read_tokenizer())
    chosen = random.Random(1)
    texts = ["".join(chosen.choices(FRAGMENTS, k=chosen.randrange(25))) for _ in range(5000)]
    wanted = [array("I", e.ids).tobytes() for e in encoder.whole.encode_batch_fast(texts, add_special_tokens=False)]
    found = [ids for first in range(0, len(texts), 100) for ids in encoder.encode(texts[first : first + 100])]
    assert found == wanted


def test_pieces_met_early_stay_in_a_full_memory(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 4)
    encoder = tokens.Encoder(tokens.read_tokenizer())
    encoder.encode(["the lap"])
    encoder.encode(["the tyre wears as rain falls"])
    encoder.encode(["the end"])
    assert "lap" in encoder.pieces and "falls" not in encoder.pieces
