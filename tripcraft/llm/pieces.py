"""Subword pieces read from a vocabulary file, in a form tasks can share."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np

SPACE = "▁"  # stands for a space inside pieces
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Pieces:
    """Pieces of text with their ids and scores, and the ids that stand for single bytes."""

    text: tuple[str, ...]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray


def model_path(path: str | None = None) -> str:
    """``path``, or the default model in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def read_pieces(path: str) -> Pieces:
    """Pieces of a SentencePiece model with byte pieces.

    Unigram models score pieces by log probability.  Merge models only rank them;
    their ranks become log probabilities by Zipf's law, ``-log(rank + 2)``.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    byte_ids = np.full(256, -1, dtype=np.int32)
    for i in every:
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
    if (byte_ids < 0).any():
        raise ValueError(f"{path} has no piece for some bytes, so some texts could not be encoded")
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if np.array_equal(scores, np.round(scores)):  # ranks: 0, -1, -2, ...
        scores = -np.log(scores.max() - scores + 2)
    return Pieces(tuple(model.id_to_piece(i) for i in plain), np.array(plain, dtype=np.int32), scores, byte_ids)
