"""NumPy views of Arrow string and list arrays, represented as a flat values array plus segment offsets."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This byte never occurs in valid UTF-8, so it is safe to use as a delimiter between texts.
BOUNDARY_BYTE = 0xFF
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def find_sorted_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> pa.Array:
    """Return the index of each query value in `sorted_keys`, or null if it is not found."""
    indices = np.searchsorted(sorted_keys, queries)
    return pa.array(
        indices, mask=np.searchsorted(sorted_keys, queries, "right") == indices
    )


def make_list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def character_positions(data: np.ndarray, byte_positions: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_positions - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_positions
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points and their offsets. The input must not contain nulls."""
    code_points = np.frombuffer(
        to_utf8(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def slices(values: pa.Array, sizes: np.ndarray, max_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized value gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(values):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield values[start:end]
        start = end


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    return slices(texts, pc.binary_length(texts).to_numpy(), max_bytes)


def byte_class_mask(pattern: bytes) -> np.ndarray:
    """Return a 256-entry boolean mask of the bytes that match a character class such as `[a-z]`."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, word_byte_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the bytes inside words and of the offsets where a word or text starts or ends."""
    in_word = (
        (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        if word_byte_mask is None
        else word_byte_mask[data]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return in_word, is_boundary


def word_counts(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = to_utf8(texts)
    in_word, is_boundary = _find_word_boundaries(data, offsets)
    return np.diff(np.searchsorted(np.flatnonzero(is_boundary[:-1] & in_word), offsets))


@dataclass(frozen=True)
class Words:
    """Tokenized, dictionary-encoded texts. Per-word features can be computed once on `vocabulary`."""

    vocabulary: pa.Array
    # For each word in text order: its vocabulary index and its byte range in `to_utf8(texts)`.
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Offsets of each text's words in the arrays above.
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: np.ndarray | None = None) -> "Words":
        """Tokenize texts into runs of the bytes in a `byte_class_mask`. By default, split on ASCII whitespace."""
        data, offsets = to_utf8(texts)
        in_word, is_boundary = _find_word_boundaries(data, offsets, word_byte_mask)
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        encoded = from_utf8(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes. Words must be non-empty."""
    data, offsets = to_utf8(words)
    positions = concat_ranges(np.ones(len(words), np.int64), np.diff(offsets)).view(
        np.uint64
    )
    return mix64(np.add.reduceat(mix64(positions << 8 | data), offsets[:-1]))


def hash_character_ngrams(
    words: pa.Array, lengths: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word, padded with a space at both ends, into `2 ** bits` buckets.

    Returns a matrix with one row per n-gram length and one column per start position, and each word's column offsets.
    An n-gram that would extend past the end of its word is assigned to the padding bucket `2 ** bits`.
    """
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    rows = []
    for length in range(1, max(lengths) + 1):
        shifted = code_points[length - 1 :]
        hashes[: len(shifted)] += shifted
        hashes *= GOLDEN_RATIO_64
        if length in lengths:
            rows.append(
                np.where(
                    remaining_chars >= length,
                    (hashes >> (64 - bits)).astype(np.int32),
                    1 << bits,
                )
            )
    return np.stack(rows), offsets
