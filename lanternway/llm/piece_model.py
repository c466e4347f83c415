"""Parse SentencePiece model files."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Piece types and field numbers of the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE = 3
UNKNOWN_SURFACE = 44
BEGIN_PIECE = 46
END_PIECE = 47
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. Pieces are stored with plain spaces instead of `SPACE_MARK`."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and identity normalization; reject any other kind.

    The file is read only on the driver.
    """
    model_proto = _fields(Path(path).read_bytes())
    trainer_spec, normalizer_spec = (
        _parse_singular_fields(model_proto[field_number][0])
        for field_number in (TRAINER, NORMALIZER)
    )
    ids = {}
    scores = {}
    byte_ids = {}
    control_ids = {}
    surfaces = []
    for piece_id, piece in enumerate(map(_parse_singular_fields, model_proto[PIECES])):
        piece_type = piece.get(PIECE_TYPE, NORMAL)
        raw_text = piece[PIECE_TEXT]
        if piece_type == NORMAL:
            surface = raw_text.decode().replace(SPACE_MARK, " ")
            ids[surface] = piece_id
            (scores[surface],) = struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))
            surfaces.append(surface.encode())
        elif piece_type == BYTE:
            byte_value = int(raw_text.strip(b"<>"), 16)
            byte_ids[byte_value] = piece_id
            surfaces.append(bytes([byte_value]))
        elif piece_type == CONTROL:
            control_ids[raw_text] = piece_id
            surfaces.append(b"")
        elif piece_type == UNKNOWN:
            surfaces.append(trainer_spec.get(UNKNOWN_SURFACE, " ⁇ ".encode()))
        else:
            raise ValueError(
                f"{path}: user-defined and unused pieces are not supported"
            )

    requirements = {
        "BPE merges": trainer_spec.get(MODEL_TYPE) == BPE_MODEL_TYPE,
        "byte fallback": len(byte_ids) == 256,
        "identity normalization": not normalizer_spec.get(CHARACTER_MAP),
        "preserved white space": not normalizer_spec.get(SQUEEZE_SPACES, True),
        "a space before each text": normalizer_spec.get(DUMMY_PREFIX, True),
        "pieces that stay within a word": not any(
            " " in piece.lstrip(" ") for piece in ids
        ),
        "a piece for each character of its pieces": set("".join(ids)) <= ids.keys(),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{path}: the model lacks {', '.join(missing)}")
    return PieceModel(
        ids=ids,
        scores=scores,
        byte_ids=[byte_ids[byte_value] for byte_value in range(256)],
        surfaces=surfaces,
        begin_id=control_ids[trainer_spec.get(BEGIN_PIECE, b"<s>")],
        end_id=control_ids[trainer_spec.get(END_PIECE, b"</s>")],
    )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
