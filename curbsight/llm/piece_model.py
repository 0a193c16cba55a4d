"""Load the vocabulary from a SentencePiece BPE model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

SPACE_SYMBOL = "▁"

# Piece types, model type and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """Pieces, merge scores and piece types, indexed by id. ``dummy_prefix`` prepends a space to each text."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    begin_id: int = 1
    end_id: int = 2
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a local model file. Raise ``ValueError`` if its tokenization cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        types = [entry.get(_TYPE, NORMAL) for entry in entries]
        pieces = [entry[_TEXT].decode() for entry in entries]
        normal_pieces = {
            piece for piece, piece_type in zip(pieces, types) if piece_type == NORMAL
        }
        requirements = {
            "be of the merge type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "fall back to bytes": trainer.get(_BYTE_FALLBACK),
            "mark spaces before words": not trainer.get(_SPACE_AS_SUFFIX)
            and normalizer.get(_ESCAPE_SPACES, 1),
            "not normalise text": not normalizer.get(_CHARACTER_MAP)
            and not normalizer.get(_SQUEEZE_SPACES, 1),
            "have no user-defined or unused pieces": set(types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "build its pieces from pieces": set("".join(normal_pieces))
            <= normal_pieces - {" "},
            "have begin and end pieces": max(
                trainer.get(_BEGIN_ID, 1), trainer.get(_END_ID, 2)
            )
            < len(entries),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model in {path} must {' and '.join(unmet)}")
        return cls(
            pieces=pieces,
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            types=types,
            begin_id=trainer.get(_BEGIN_ID, cls.begin_id),
            end_id=trainer.get(_END_ID, cls.end_id),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, cls.dummy_prefix)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, cls.unknown_surface.encode()
            ).decode(),
        )

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.types[piece_id] == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as integers, other values as bytes."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        yield number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
