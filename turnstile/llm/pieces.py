"""The pieces of a SentencePiece model as a unigram vocabulary, and texts cut into units that no piece crosses."""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass

# Spaces with the word that follows them, or a line feed.
_UNITS = re.compile(r" +[^ \n]*|[^ \n]+|\n")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and log probabilities. A space is a plain space here, not its stand-in.

    A character without a piece is spelled in the 256 byte pieces from ``first_byte`` on.
    ``tails`` holds the ends of all pieces: what isn't among them ends no longer piece either.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    first_byte: int
    byte_score: float
    longest: int
    tails: frozenset[str]

    def table(self) -> dict[int, bytes]:
        """What each id stands for."""
        return {self.first_byte + b: bytes([b]) for b in range(256)} | {i: p.encode() for p, i in self.ids.items()}


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a model with byte pieces; the default is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.

    Merge-based models rank their pieces instead of weighing them, so the probability of a piece
    is taken as inverse to its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    normal = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = sorted(normal, key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / (r + 10) for r in range(len(ranked))))
    names = {i: model.id_to_piece(i).replace("▁", " ") for i in normal}
    scores = {names[i]: -math.log(r + 10) - total for r, i in enumerate(ranked)}
    return Vocabulary({p: i for i, p in names.items()}, scores, model.piece_to_id("<0x00>"), -math.log(len(ranked) + 10) - total, max(map(len, scores)), frozenset(p[i:] for p in scores for i in range(len(p))))


def units(text: str) -> list[str]:
    """A text in parts that put together give it back."""
    return _UNITS.findall(text)
