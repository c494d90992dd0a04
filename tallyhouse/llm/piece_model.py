"""Read the vocabulary and the settings of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

from tallyhouse.llm.respelling import parse_character_map

# The symbol that SentencePiece uses to escape spaces.
SPACE_MARK = "▁"

# Protobuf enum values for the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in order.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """The text (with spaces unescaped), merge score and type of each piece, indexed by token id.

    Normalisation first applies ``character_map``, if present. If ``squeeze_spaces`` is set, it
    then collapses repeated spaces and strips leading and trailing ones.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    leading_space: bool = True
    unknown_text: str = " ⁇ "
    squeeze_spaces: bool = False
    character_map: bytes = b""


def read_piece_model(content: bytes) -> PieceModel:
    """Parse a serialised model, raising ``ValueError`` if its token ids cannot be reproduced.

    The model must use BPE, have no unused pieces, and put the space marker before each word.
    """
    fields = list(_iter_protobuf_fields(content))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECE
    ]
    trainer, normaliser, denormaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
    squeeze_spaces = bool(normaliser.get(_SQUEEZE_SPACES, True))
    character_map = normaliser.get(_CHARACTER_MAP, b"")
    unsupported_features = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "has unused pieces": UNUSED in kinds,
        "has pieces with unmarked spaces": any(
            b" " in piece[_TEXT] for piece in pieces
        ),
        "both squeezes and makes runs of spaces": squeeze_spaces
        and b"  " in parse_character_map(character_map)[1],
        "respells decoded text": denormaliser.get(_CHARACTER_MAP),
        "does not mark spaces": not normaliser.get(_MARK_SPACES, True),
    }
    if errors := [
        reason for reason, applies in unsupported_features.items() if applies
    ]:
        raise ValueError(f"This SentencePiece model {', '.join(errors)}")
    return PieceModel(
        [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
        kinds,
        bool(normaliser.get(_DUMMY_PREFIX, True)),
        trainer.get(_UNKNOWN_TEXT, PieceModel.unknown_text.encode()).decode(),
        squeeze_spaces,
        character_map,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs, with varints as ints and all other values as bytes."""
    stream = BytesIO(message)

    def read_varint() -> int:
        [byte] = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            yield number, stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
