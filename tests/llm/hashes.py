"""Scalar reference implementations of the hash functions used by the corpus operators."""

import xxhash

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def _mix64(value: int) -> int:
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def word_hash(word: str) -> int:
    return _mix64(
        sum(
            _mix64(position * 256 + byte)
            for position, byte in enumerate(word.encode(), 1)
        )
        % 2**64
    )


def ngram_buckets(word: str, lengths: tuple[int, ...], bits: int) -> list[int]:
    ngrams = (
        f" {word} "[i : i + length]
        for length in lengths
        for i in range(len(word) + 3 - length)
    )
    hashes = (
        sum(
            ord(char) * GOLDEN_RATIO_64**power
            for power, char in enumerate(ngram[::-1], 1)
        )
        for ngram in ngrams
    )
    return [ngram_hash % 2**64 >> 64 - bits for ngram_hash in hashes]


def spark_xxhash64(*parts: bytes) -> int:
    """Compute Spark's `xxhash64` over the given byte-encoded values."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def int_to_bytes(value: int) -> bytes:
    return value.to_bytes(4, "little", signed=True)


def long_to_bytes(value: int) -> bytes:
    return value.to_bytes(8, "little", signed=True)
