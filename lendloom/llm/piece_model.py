"""The vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_DUMMY_PREFIX = 3
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_UNIGRAM, _BPE = 1, 2


def _read_varint(stream: Iterator[int], byte: int) -> int:
    return (
        byte if byte < 0x80 else byte & 0x7F | _read_varint(stream, next(stream)) << 7
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    Needed because ``sentencepiece`` has no getters for these settings.
    """
    stream = iter(message)
    for first_byte in stream:
        number, wire_type = divmod(_read_varint(stream, first_byte), 8)
        size = {1: 8, 5: 4}.get(wire_type) or _read_varint(stream, next(stream))
        yield number, bytes(next(stream) for _ in range(size)) if wire_type else size


@dataclass(frozen=True)
class PieceModel:
    """``pieces``, ``ids`` and ``scores`` list the normal pieces in descending score order.

    ``byte_ids`` maps bytes to their fallback piece ids; it is empty without byte fallback.
    """

    processor: SentencePieceProcessor
    pieces: list[str]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    merges_pairs: bool
    adds_space: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE or unigram model. Raises ``ValueError`` for unsupported features."""
        content = Path(path).read_bytes()
        fields = list(_fields(content))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_types = np.array(
            [
                dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
                for n, value in fields
                if n == _PIECE
            ]
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or np.isin(piece_types, (_USER_DEFINED, _UNUSED)).any()
        ):
            raise ValueError(
                "the model must be BPE or unigram, without user-defined pieces"
            )
        processor = SentencePieceProcessor(model_proto=content)
        ids = np.flatnonzero(piece_types == _NORMAL)
        scores = np.array(processor.get_score(ids.tolist()))
        order = np.argsort(-scores, kind="stable")
        pieces = processor.id_to_piece(ids[order].tolist())
        if trainer.get(_SPACE_AS_SUFFIX) or any(
            SPACE in piece.lstrip(SPACE) for piece in pieces
        ):
            raise ValueError(
                "only models whose pieces have spaces at their start are supported"
            )
        byte_pieces = (
            [f"<0x{byte:02X}>" for byte in range(256)] if _BYTE in piece_types else []
        )
        byte_ids = np.array(
            [processor.piece_to_id(piece) for piece in byte_pieces], np.int32
        )
        adds_space = bool(normalizer.get(_DUMMY_PREFIX, 1))
        is_bpe = model_type == _BPE
        return cls(
            processor, pieces, ids[order], scores[order], byte_ids, is_bpe, adds_space
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        surfaces = [b""] * self.processor.get_piece_size()
        unk_id = self.processor.unk_id()
        surfaces[unk_id] = self.processor.decode([unk_id]).encode()
        for piece, piece_id in zip(self.pieces, self.ids):
            surfaces[piece_id] = piece.replace(SPACE, " ").encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        return surfaces
