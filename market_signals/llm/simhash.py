"""Near-duplicate detection by SimHash fingerprints and a self-join of their binary trie.

The join traverses pairs of trie nodes top-down, tracks the Hamming distance between their paths,
and prunes a pair as soon as it exceeds ``max_distance``. To parallelise the traversal, the trie is
partitioned by ``max_distance + 1`` disjoint bit masks: two matching fingerprints agree on at least
one mask and so share one of its subtries. Oversized subtries are partitioned again. Identical
fingerprints share one leaf, and tasks emit a star graph per component instead of all pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_signals.llm.components import connected_components
from market_signals.llm.joins import skew_safe_join, without
from market_signals.llm.texts import select_id_and_text
from market_signals.session import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Maximum number of leaves in a subtrie processed by a single task.
MAX_LEAVES = 1 << 15

_FINGERPRINT_BITS = 64
_SEED = 42


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint``, ``component_id`` and ``kept`` per row.

    Fingerprints match within a Hamming distance of ``max_distance``. Each connected component is
    identified by its smallest ``doc_id``, which is the one kept. Null and blank texts have
    fingerprint zero and match like any other. Duplicate rows get identical results. Rows with a
    null ``doc_id`` are dropped, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    leaves = fingerprints.groupBy("bits").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    leaves = materialize(leaves, "trie-leaves")
    roots = connected_components(
        build_similarity_edges(leaves.drop("copies"), max_distance, max_leaves)
    )
    duplicate_roots = (
        leaves.join(roots, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("bits", "coalesce(root, node) AS root")
    )
    return skew_safe_join(
        fingerprints, duplicate_roots, "bits", "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(root, doc_id) = doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all its columns.

    Rows that share a ``doc_id`` are kept or dropped together.
    """
    groups = find_near_duplicates(documents, shingle_words, max_distance)
    return without(documents, groups.filter("NOT kept"))


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``bits``, the bitwise majority of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle.
    """

    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = b"".join(fingerprint_text(text.as_py()) for text in batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "bits": np.frombuffer(packed, "i8")}
            )

    texts = select_id_and_text(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    return texts.mapInArrow(fingerprint_batches, "doc_id BIGINT, bits BIGINT")


def build_similarity_edges(
    leaves: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Build ``node`` to ``other`` edges that yield the same components as all matching pairs.

    ``leaves`` must have distinct ``bits``, each with its representative ``node``.
    """
    if not 0 <= max_distance <= math.log2(max_leaves):
        raise ValueError(
            "The distance must lie between 0 and the logarithm of max_leaves"
        )

    def build_subtrie_edges(subtrie):
        subtrie = subtrie.sort_by("node")
        nodes = subtrie["node"].to_numpy()
        pairs = find_close_pairs(
            subtrie["bits"].to_numpy().view(np.uint64), max_distance
        )
        roots = nodes[_find_component_roots(len(nodes), *pairs)]
        return pa.table({"node": nodes[roots != nodes], "other": roots[roots != nodes]})

    subtries = _partition_into_subtries(leaves, max_distance, max_leaves).groupBy(
        "mask", "path"
    )
    return subtries.applyInArrow(build_subtrie_edges, "node BIGINT, other BIGINT")


def find_close_pairs(
    leaves: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of distinct 64-bit values that differ in at most ``max_distance`` bits."""
    order = np.argsort(leaves)
    left = right = np.zeros(1, np.int32)
    distances = np.zeros(1, np.int8)
    parents = np.zeros(1, np.uint64)
    for shift in reversed(range(_FINGERPRINT_BITS)):
        prefixes = leaves[order] >> shift
        nodes = prefixes[np.append(True, prefixes[1:] != prefixes[:-1])]
        children = np.full((len(parents), 2), -1, np.int32)
        children[np.searchsorted(parents, nodes >> 1), nodes & 1] = np.arange(
            len(nodes)
        )
        left = children[:, [0, 0, 1, 1]].take(left, axis=0).ravel()
        right = children[:, [0, 1, 0, 1]].take(right, axis=0).ravel()
        distances = (distances[:, None] + np.int8([0, 1, 1, 0])).ravel()
        valid = np.flatnonzero(
            (left >= 0) & (left <= right) & (distances <= max_distance)
        )
        left = left[valid]
        right = right[valid]
        distances = distances[valid]
        parents = nodes
    return order[left[distances > 0]], order[right[distances > 0]]


def _partition_into_subtries(
    leaves: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Assign leaves to subtries, each keyed by a bit ``mask`` and the masked bits (``path``)."""
    oversized = leaves.selectExpr("*", "0L AS mask")
    largest_size = leaves.count()
    # The first pass targets subtries well below the limit. Any that still exceed it are dense
    # clusters, which can only be split by using all the remaining bits.
    width = max(2, (8 * largest_size // max_leaves).bit_length())
    masks, finished = {0}, []
    while largest_size or not finished:
        child_masks = {
            mask: _extend_mask(mask, max_distance + 1, width) for mask in masks
        }
        map_entries = ", ".join(
            f"{_to_long_literal(mask)}, array({', '.join(map(_to_long_literal, children))})"
            for mask, children in child_masks.items()
        )
        partitioned = oversized.selectExpr(
            "bits", "node", f"explode(map({map_entries})[mask]) AS mask"
        )
        partitioned = partitioned.selectExpr(
            "*", "struct(mask, bits & mask AS path) AS subtrie"
        )
        oversized_counts = (
            partitioned.groupBy("subtrie").count().filter(F.col("count") > max_leaves)
        )
        largest_size = oversized_counts.agg(F.max("count")).first()[0] or 0
        if largest_size:
            with_counts = materialize(
                skew_safe_join(
                    partitioned, oversized_counts, "subtrie", "bits", "left"
                ),
                "subtries",
            )
            oversized = with_counts.filter("count IS NOT NULL")
            partitioned = with_counts.filter("count IS NULL")
        finished.append(partitioned.select("subtrie.*", "bits", "node"))
        masks, width = set().union(*child_masks.values()), _FINGERPRINT_BITS
    return reduce(DataFrame.unionByName, finished)


def _extend_mask(mask: int, n_masks: int, width: int) -> list[int]:
    """Return ``n_masks`` extensions of a mask, each adding a disjoint set of up to ``width`` bits."""
    free_bits = [
        1 << bit for bit in reversed(range(_FINGERPRINT_BITS)) if not mask >> bit & 1
    ]
    return [mask | sum(free_bits[offset::n_masks][:width]) for offset in range(n_masks)]


def _to_long_literal(bits: int) -> str:
    return f"{np.uint64(bits).astype(np.int64)}L"


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
