"""Task-local LSH forest operations (Bawa et al., 2005): shingling, MinHash signatures and neighbour search.

Each tree sorts the documents by their MinHash signature, starting at a different offset. The leading labels are hashed
into a `root` (the LSH bucket), and the following labels form a `path` with one byte per label.
"""

import hashlib
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm import arrays
from tillhouse.llm.arrays import GOLDEN_RATIO_64, Words, mix64
from tillhouse.llm.tiles import union_pairs

PATH_LABELS = 8
# Shingles per chunk when computing signatures, sized to fit in the CPU cache.
CACHED_SHINGLES = 1 << 16
# Distinct shingles per matrix product when computing intersection sizes.
MATRIX_COLUMNS = 2048
# Minimum bits per shingle in a parity bitmap. The bitmap width is rounded up to a power of two.
BITS_PER_SHINGLE = 2
# Documents per batch when screening a tile; each batch is compared against all other documents.
SCREENED_ROWS = 256


def _pairwise_intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes. Only the off-diagonal entries are meaningful."""
    # Shingle ids are assigned in order of first appearance, so each chunk of ids touches only a few sets.
    shingle_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    shared_indices = np.flatnonzero(is_shared[shingle_ids])
    shared_indices = shared_indices[np.argsort(shingle_ids[shared_indices])]
    set_ids = arrays.owners(arrays.lengths_to_offsets(sets.value_lengths().to_numpy()))[
        shared_indices
    ]
    chunk_ids, columns = np.divmod(
        np.cumsum(is_shared)[shingle_ids[shared_indices]], MATRIX_COLUMNS
    )
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
    for chunk_set_ids, chunk_columns in zip(
        np.split(set_ids, split_points), np.split(columns, split_points)
    ):
        rows, row_indices = np.unique(chunk_set_ids, return_inverse=True)
        incidence = np.zeros((len(rows), MATRIX_COLUMNS), np.float32)
        incidence[row_indices, chunk_columns] = 1
        overlaps[np.ix_(rows, rows)] += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def parity_bitmaps(sets: pa.Array) -> pa.Array:
    """Return a parity bitmap for each set, in which every shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. XORing the
    two halves of a bitmap gives the same set's bitmap at half the width.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    widths = 1 << np.ceil(np.log2(np.maximum(BITS_PER_SHINGLE * sizes, 8))).astype(
        np.int64
    )
    offsets = arrays.lengths_to_offsets(widths)
    bit_indices = np.repeat(offsets[:-1], sizes) + (
        sets.flatten().to_numpy() & np.repeat(widths - 1, sizes)
    )
    bits = np.packbits(np.bincount(bit_indices, minlength=offsets[-1]) & 1)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(sets),
        [None, pa.py_buffer(offsets // 8), pa.py_buffer(bits)],
    )


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that matches documents whose word shingles have a Jaccard similarity of at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 32
    # Maximum documents per leaf. Larger subtrees are split on the next label.
    leaf_size: int = 4
    # Maximum false negative rate: the probability that two documents exactly at the threshold share no root.
    max_miss: float = 1e-5

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or self.shingle_words < 1
            or self.leaf_size < 2
        ):
            raise ValueError(
                "min_percent must be 1 to 100, shingle_words at least 1 and leaf_size at least 2."
            )
        if self.root_labels < 1:
            raise ValueError(
                f"{self.trees} trees are too few to find {self.min_percent}% similarity reliably."
            )

    @property
    def root_labels(self) -> int:
        """The maximum prefix length that keeps the false negative rate within `max_miss`."""
        return int(
            math.log(
                1 - self.max_miss ** (1 / self.trees), min(self.min_percent, 90) / 100
            )
        )

    def is_linked(self, overlap, size_sum):
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return (100 + self.min_percent) * overlap >= self.min_percent * size_sum

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad each text so that shingles never span two texts and a short text still gets one full shingle.
        padded = np.insert(
            arrays.hash_words(words.vocabulary)[words.ids],
            np.repeat(words.offsets[1:], padding),
            0,
        )
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            hashes = hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(hashes)]
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - padding, lengths > 0)
        hashes = mix64(
            hashes[
                arrays.concat_ranges(
                    words.offsets[:-1] + padding * np.arange(len(texts)), counts
                )
            ]
        ).view(np.int64)
        offsets = arrays.lengths_to_offsets(counts)
        for start, end in itertools.pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.diff(hashes, prepend=0, append=0) != 0
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return hashes[unique_indices], np.searchsorted(unique_indices, offsets)

    def _signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature, using multiplication by odd constants as the permutations."""
        multipliers = (
            mix64(
                np.arange(1, self.trees * self.root_labels + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        signatures = np.full((len(multipliers), len(offsets) - 1), 2**32 - 1, np.uint32)
        values = hashes.astype(np.uint32) | 1
        set_ids = arrays.owners(offsets)
        for start in range(0, len(values), CACHED_SHINGLES):
            chunk = slice(start, start + CACHED_SHINGLES)
            set_starts = np.flatnonzero(np.diff(set_ids[chunk], prepend=-1))
            min_hashes = [
                np.minimum.reduceat(values[chunk] * multiplier, set_starts)
                for multiplier in multipliers
            ]
            chunk_set_ids = set_ids[chunk][set_starts]
            signatures[:, chunk_set_ids] = np.minimum(
                signatures[:, chunk_set_ids], min_hashes
            )
        return signatures.T

    def sketch(self, texts: pa.Array) -> dict[str, object]:
        """Return each text's shingle count, shingle set digest, and `(root, path)` key in every tree."""
        hashes, offsets = self.shingle_sets(texts)
        digests = [
            hashlib.sha256(shingles).digest()[:16]
            for shingles in np.split(hashes, offsets[1:-1])
        ]
        num_hashes = self.trees * self.root_labels
        labels = mix64(
            self._signatures(hashes, offsets)
            | np.arange(num_hashes, dtype=np.uint64) << 32
        )
        roots = labels.reshape(-1, self.root_labels).sum(axis=1)
        path_indices = (
            np.arange(1, self.trees + 1)[:, None] * self.root_labels
            + np.arange(PATH_LABELS)
        ) % num_hashes
        paths = (
            np.ascontiguousarray(labels.astype(np.uint8)[:, path_indices])
            .view(">i8")
            .ravel()
        )
        tree_keys = arrays.make_struct_array(
            root=roots.view(np.int64), path=paths.astype(np.int64)
        )
        return {
            "size": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "places": arrays.make_list_array(
                tree_keys, np.arange(len(texts) + 1) * self.trees
            ),
        }

    def neighbours(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Find candidate neighbours in a batch of `(node, size, root, path)` entries sorted by root and path.

        An entry's `depth` is the number of path labels needed to reach its leaf. Its `neighbours` are the other entries
        in that leaf and the adjacent entry with the longest `common` prefix, excluding any whose size rules out a
        match. It is `crowded` if its bucket may hold further entries, because the bucket was split or may extend beyond
        this batch. Entries that are not crowded and have no neighbours are dropped.
        """
        roots, paths, sizes = (
            entries[column].to_numpy() for column in ("root", "path", "size")
        )
        labels = paths.astype(">i8").view(np.uint8).reshape(-1, PATH_LABELS)
        leaf_size = self.leaf_size
        adjacent_lcp = np.where(
            roots[1:] == roots[:-1],
            (labels[1:] == labels[:-1]).cumprod(axis=1).sum(axis=1),
            -1,
        )
        windows = sliding_window_view(
            np.pad(adjacent_lcp, leaf_size, constant_values=-1), 2 * leaf_size
        )
        depth = (
            sliding_window_view(windows, leaf_size, axis=1).min(axis=2).max(axis=1) + 1
        )

        steps = np.concatenate(
            [-np.arange(1, leaf_size + 1), np.arange(1, leaf_size + 1)]
        )
        prefix_lengths = np.hstack(
            [
                np.minimum.accumulate(side, axis=1)
                for side in (windows[:, leaf_size - 1 :: -1], windows[:, leaf_size:])
            ]
        )
        max_prefix = prefix_lengths.max(axis=1)
        is_nearest = (abs(steps) == 1) & (
            prefix_lengths >= np.maximum(max_prefix, 0)[:, None]
        )
        src, step_indices = np.nonzero((prefix_lengths >= depth[:, None]) | is_nearest)
        dst = src + steps[step_indices]
        is_candidate = 100 * np.minimum(
            sizes[src], sizes[dst]
        ) >= self.min_percent * np.maximum(sizes[src], sizes[dst])
        offsets = np.searchsorted(src[is_candidate], np.arange(len(roots) + 1))

        is_crowded = (depth > 0) | (roots == roots[0]) | (roots == roots[-1])
        columns = {
            "node": entries["node"],
            "root": roots,
            "depth": depth,
            "common": max_prefix,
            "crowded": is_crowded,
        }
        columns["neighbours"] = arrays.make_list_array(
            entries["node"].take(dst[is_candidate]), offsets
        )
        return pa.record_batch(columns).filter(is_crowded | (np.diff(offsets) > 0))

    def screen(self, tile: pa.RecordBatch) -> pa.Table:
        """Keep the `(component, size, bitmap)` rows whose bitmaps allow a match with another component in the tile."""
        sizes = tile["size"].to_numpy()
        widths = pc.binary_length(tile["bitmap"]).to_numpy()
        bitmaps = [
            np.frombuffer(bitmap, np.uint8) for bitmap in tile["bitmap"].to_pylist()
        ]
        components = np.unique(
            np.column_stack(tile["component"].flatten()), axis=0, return_inverse=True
        )[1]
        keep_mask = np.zeros(len(tile), bool)
        for width in np.unique(widths):
            rows = np.flatnonzero(
                (widths >= width)
                & (self.min_percent * sizes <= 100 * sizes[widths == width].max())
            )
            folded = [
                np.bitwise_xor.reduce(bitmaps[row].reshape(-1, width)) for row in rows
            ]
            signs = 1 - 2 * np.unpackbits(folded, axis=1).astype(np.float32)
            probes = np.flatnonzero(widths[rows] == width)
            for batch in np.split(
                probes, range(SCREENED_ROWS, len(probes), SCREENED_ROWS)
            ):
                distances = (8 * width - signs[batch] @ signs.T) / 2
                size_sums = sizes[rows[batch], None] + sizes[rows]
                is_candidate = self.is_linked((size_sums - distances) / 2, size_sums)
                is_candidate &= components[rows[batch], None] != components[rows]
                keep_mask[rows[batch]] |= is_candidate.any(axis=1)
                keep_mask[rows] |= is_candidate.any(axis=0)
        return pa.table(tile.drop_columns(["size", "bitmap"]).filter(keep_mask))

    def connect(self, tile: pa.RecordBatch) -> pa.Table:
        """Return edges from each component (`high`) to the lowest one (`low`) it reaches through matches in the tile.

        The tile has columns `(component, shingles)`.
        """
        tile = tile.take(
            np.lexsort(
                [field.to_numpy() for field in reversed(tile["component"].flatten())]
            )
        )
        sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
        roots = np.arange(len(tile))
        adjacency = self.is_linked(
            _pairwise_intersection_sizes(tile["shingles"]), sizes[:, None] + sizes
        )
        union_pairs(roots, *np.nonzero(np.triu(adjacency, 1)))
        merged_rows = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {
                "high": tile["component"].take(merged_rows),
                "low": tile["component"].take(roots[merged_rows]),
            }
        )
