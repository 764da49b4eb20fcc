"""Reading a SentencePiece model file of the merge (BPE) type."""

import posixpath
import struct
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import SparkSession

from botsieve.folders import Folder

# Piece types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """BPE vocabulary indexed by token id, with space markers replaced by plain spaces.

    Pieces with higher scores are merged first.
    """

    pieces: list[str]
    scores: list[float]
    types: list[int]
    adds_space: bool
    unknown_surface: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a model from any Spark-accessible storage. Executors do not need access to the file."""
        folder, filename = posixpath.split(path)
        return cls.parse(Folder(spark, folder or ".").read_bytes(filename))

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model, rejecting any whose encoding cannot be reproduced exactly.

        Only BPE models with byte fallback and no text normalization are supported.
        """
        model = _Message(content)
        trainer = model.child(_TRAINER)
        normalizer = model.child(_NORMALIZER)
        pieces = [_Message(piece) for piece in model.fields[_PIECES]]
        types = [piece.get(_PIECE_TYPE, NORMAL) for piece in pieces]
        unsupported_features = {
            "is not of the merge type": trainer.get(_MODEL_TYPE, None)
            != _BPE_MODEL_TYPE,
            "has no byte fallback": types.count(BYTE) != 256,
            "has user-defined or unused pieces": USER_DEFINED in types
            or UNUSED in types,
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX, False),
            "normalises characters": normalizer.get(_CHARACTER_MAP, b""),
            "rewrites decoded text": model.child(_DENORMALIZER).get(
                _CHARACTER_MAP, b""
            ),
            "removes spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
        }
        if errors := [
            message
            for message, is_present in unsupported_features.items()
            if is_present
        ]:
            raise ValueError(f"unsupported model: it {' and '.join(errors)}")
        return cls(
            [
                piece.get(_PIECE_TEXT, b"").decode().replace(SPACE_MARK, " ")
                for piece in pieces
            ],
            [
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ],
            types,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            trainer.get(_UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()),
        )

    def ids_of(self, piece_type: int) -> dict[str, int]:
        return {
            self.pieces[piece_id]: piece_id
            for piece_id, type_ in enumerate(self.types)
            if type_ == piece_type
        }

    def byte_ids(self) -> list[int]:
        ids = self.ids_of(BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]


class _Message:
    """Protobuf fields keyed by field number. Varints are decoded; other values stay raw bytes."""

    def __init__(self, content: bytes):
        self.fields = defaultdict(list)
        offset = 0
        while offset < len(content):
            tag, offset = _read_varint(content, offset)
            if tag & 7 == 0:
                value, offset = _read_varint(content, offset)
            else:
                size, offset = (
                    _read_varint(content, offset)
                    if tag & 7 == 2
                    else (4 if tag & 4 else 8, offset)
                )
                value = content[offset : offset + size]
                offset = offset + size
            self.fields[tag >> 3].append(value)

    def get(self, field_number: int, default):
        return self.fields.get(field_number, [default])[-1]

    def child(self, field_number: int) -> "_Message":
        return _Message(self.get(field_number, b""))


def _read_varint(content: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(content[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model")
