"""Splitting and hashing Arrow batches of text inside tasks, a few megabytes at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 2 * 2**20
_HASH_BASE = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """The tokens of several texts: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """For each token, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> Tokens:
    """Words are the unchanged runs of anything but ASCII white space."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[lists.offsets.to_numpy()]
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_terms(texts: pa.Array) -> Tokens:
    """Terms are the runs of letters, marks and digits, in lower case."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut between texts, so that a task's memory follows its longest text and not its batch."""
    chunk = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(cuts))


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches by the size of their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words that looks random; the constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``hashes[start:end]`` as a sequence, from prefix sums. An empty one gives 0."""
    rising = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    falling = np.cumprod(
        np.full(len(hashes) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefixes = np.cumulative_sum(hashes * rising, include_initial=True)
    return splitmix64((prefixes[ends] - prefixes[starts]) * falling[starts])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands among the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)
