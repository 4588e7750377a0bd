"""The vocabulary of a SentencePiece model and the pieces of text that encode independently."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

SPACE = "▁"  # SentencePiece writes a space as this character
CACHE_ENTRIES = 250_000  # chunks remembered per Python worker before the memory is emptied

LONGEST_KNOWN = 64  # characters of the longest chunk that is remembered
PUNCTUATION = ".,;:!?#$%&*|"

_SPACE_RUNS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str) -> bytes:
    """The bytes of a model file, small enough to travel with the tasks."""
    return Path(path).read_bytes()


@lru_cache(maxsize=4)
def load_processor(model: bytes):
    """The library's processor for a model, loaded once per Python worker."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


class PieceVocabulary:
    """Pieces, scores and ids of a SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        self.processor = load_processor(model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        for i in range(self.processor.vocab_size()):
            piece = self.processor.id_to_piece(i)
            if self.processor.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif self.processor.is_unused(i):
                raise ValueError(f"unused pieces are not supported: {piece!r}")
            elif not (self.processor.is_control(i) or self.processor.is_unknown(i)):
                self.ids[piece] = i
                self.scores[piece] = self.processor.get_score(i)
        if not all(self.byte_ids):
            raise ValueError("the model has no byte pieces to fall back to")
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that go on after a space or hold a line break are not supported")

        self._neighbours = {a + b for p in self.ids for a, b in zip(p, p[1:])}

    def stem(self, chunk: str) -> str:
        """The chunk without its closing punctuation, if no piece can span the two; else the whole chunk."""
        stem = chunk.rstrip(PUNCTUATION)
        return stem if stem and chunk[len(stem) - 1 : len(stem) + 1] not in self._neighbours else chunk

    def automaton(self, values: dict[str, tuple]):
        """An Aho-Corasick automaton that finds every piece in a text and gives its value."""
        import ahocorasick

        found = ahocorasick.Automaton()
        for piece, value in values.items():
            found.add_word(piece, value)
        found.make_automaton()
        return found

    def chunks(self, text: str) -> list[str]:
        """The normalised text, cut where no piece can span: before spaces and around line breaks."""
        text = self.processor.normalize(text)
        if SPACE * 2 in text or " " in text:
            return _SPACE_RUNS.findall(text)
        return [c for c in text.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ") if c]
