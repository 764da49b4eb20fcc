"""SentencePiece encoding and decoding as column functions, matching the library's token ids.

The encoder does not apply BPE merges to the whole text. A sequence of pieces is the BPE encoding of
its text if and only if re-encoding each adjacent pair from its characters yields the same pair. The
encoder therefore greedily picks the longest piece compatible with the previous one, and backtracks
when there is none.
"""

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from botsieve.llm.tokens import iter_chunk_slices, lengths_to_offsets

_WORD_CACHE_SIZE = 2**18
_PAIR_CACHE_SIZE = 2**17
_NO_MERGE_SCORE = float("-inf")
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text as token ids, without BOS or EOS. Null or empty text yields an empty array."""

    @F.arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return Encoder(model).encode_batches(batches)

    return encode_pieces(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array yields an empty string.

    Control ids produce no output, and each invalid UTF-8 byte is replaced with U+FFFD. Null and
    out-of-vocabulary ids decode as the unknown piece.
    """

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(model).decode, batches)

    return decode_pieces(ids)


def round_trip(text: Column, model: PieceModel) -> Column:
    """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in Encoder(model).encode_batches(batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    return encode_and_decode(text)


class Encoder:
    """Per-task BPE encoder with LRU caches for encoded words and pair compatibility checks."""

    def __init__(self, model: PieceModel):
        self._ids = model.ids_of(NORMAL)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._byte_ids = model.byte_ids()
        self._prefix = " " * model.adds_space
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self._ids:
            if len(piece) > 1:
                self._matcher.add_word(piece)
        self._matcher.make_automaton()
        self._split = re.compile(_build_pretokenizer_pattern(self._ids)).findall

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._fits)

        @lru_cache(_WORD_CACHE_SIZE)
        def encode_word(word: str) -> bytes:
            ids = array("i")
            for piece in self._backtrack(word, is_compatible):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            return ids.tobytes()

        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts):
                word_lists = map(self._words, texts[chunk_slice].to_pylist())
                packed = [b"".join(map(encode_word, words)) for words in word_lists]
                offsets = lengths_to_offsets(
                    [len(id_bytes) // 4 for id_bytes in packed]
                )
                yield pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(packed), np.int32)
                )

    def _words(self, text: str | None) -> list[str]:
        return self._split(self._prefix + text.replace(SPACE_MARK, " ")) if text else []

    def _backtrack(self, word: str, is_compatible) -> list[str]:
        """Split a word into pieces. Any single character is allowed, even if out of vocabulary."""
        # Bit n of length_masks[pos] is set while the n-character piece starting at pos is untried.
        length_masks = [0b10] * len(word)
        for last_pos, length in self._matcher.iter(word):
            length_masks[last_pos + 1 - length] |= 1 << length
        # Only one valid sequence ends at each position, so failed positions never need a retry.
        failed = bytearray(len(word) // 8 + 1)
        pieces, pos = [""], 0
        while pos < len(word):
            if not length_masks[pos]:
                failed[pos >> 3] |= 1 << (pos & 7)
                pos -= len(pieces.pop())
                continue
            longest = length_masks[pos].bit_length() - 1
            length_masks[pos] ^= 1 << longest
            end = pos + longest
            if not failed[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece := word[pos:end]
            ):
                pieces.append(piece)
                pos = end
        return pieces[1:]

    def _fits(self, left: str, right: str) -> bool:
        """Check that BPE merging (highest score first, leftmost on ties) reproduces this pair."""
        parts = list(left + right)
        get_score = self._scores.get
        merge_scores = [get_score(a + b, _NO_MERGE_SCORE) for a, b in pairwise(parts)]
        while merge_scores and (best_score := max(merge_scores)) > _NO_MERGE_SCORE:
            i = merge_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(
                    parts[i - 1] + parts[i], _NO_MERGE_SCORE
                )
            if i < len(merge_scores):
                merge_scores[i] = get_score(parts[i] + parts[i + 1], _NO_MERGE_SCORE)
        return parts == ([left, right] if left else [right])


class Decoder:
    """Vectorized decoder that looks up and concatenates the bytes for a whole batch of ids."""

    def __init__(self, model: PieceModel):
        surfaces = [
            {CONTROL: b"", UNKNOWN: model.unknown_surface}.get(
                piece_type, piece.encode()
            )
            for piece, piece_type in zip(model.pieces, model.types, strict=True)
        ]
        self._drops_space = [
            model.adds_space and piece[:1] == " " for piece in model.pieces
        ]
        for byte, piece_id in enumerate(model.byte_ids()):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array(model.types) == CONTROL
        self._unknown = model.types.index(UNKNOWN)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        # A UTF-8 sequence cannot span a control id or a text boundary, so split into runs at both.
        bounds = np.union1d(offsets, np.flatnonzero(self._is_control[ids]))
        runs = pc.binary_join(
            pa.ListArray.from_arrays(bounds, self._surfaces.take(ids)), b""
        )
        runs = list(map(_decode_utf8, runs.to_pylist()))
        texts = []
        for start, end in pairwise(np.searchsorted(bounds, offsets)):
            content_ids = (
                i for i in ids[bounds[start] : bounds[end]] if not self._is_control[i]
            )
            prefix_length = self._drops_space[next(content_ids, self._unknown)]
            texts.append("".join(runs[start:end])[prefix_length:])
        return pa.array(texts, pa.string())


def _build_pretokenizer_pattern(pieces: Iterable[str]) -> str:
    """Build a regex that splits text where no piece can span, so parts encode independently."""
    stripped_pieces = [piece.lstrip(" ") for piece in pieces]
    if any(" " in piece for piece in stripped_pieces):
        return "(?s).+"
    # Transitive closure of the characters that share a piece with an ASCII letter.
    letters, previous_size = set(ascii_letters), 0
    while previous_size < len(letters):
        previous_size = len(letters)
        letters.update(
            *(piece for piece in stripped_pieces if not letters.isdisjoint(piece))
        )
    char_class = re.escape("".join(sorted(letters)))
    return f" *+(?:[{char_class}]+|[^ {char_class}]+)| +"


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", raw.decode(errors="surrogateescape")
        )
