"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering of candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm.batches import group_starts, map_columns, whole_groups
from tributary.llm.components import connected_components
from tributary.session import reliable
from tributary.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: each bit is the majority of that bit over the hashes of its word shingles.

    Words are split at ASCII white space and only A-Z are lower-cased.  A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[:-1]]
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], HASH_SEED)
                       for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:], strict=False)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column`` and the signed 64-bit ``fingerprint`` of every whole text."""
    def make():
        return lambda keys, texts: (keys, np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()],
                                                   np.uint64).view(np.int64))

    kind = docs.schema[id_column].dataType.simpleString()
    return map_columns(docs.select(id_column, text_column), f"`{id_column}` {kind}, fingerprint long", make)


class Ring:
    """The bits of a fingerprint as a ring of segments, one more than the distance allowed.

    If two fingerprints differ in at most ``distance`` bits, then from some segment on every chain of
    ``n`` consecutive segments differs in at most its share ``n * distance / segments`` of them.
    """

    def __init__(self, distance: int) -> None:
        self.distance, self.size = distance, distance + 1
        edges = [round(i * BITS / self.size) for i in range(self.size + 1)]
        self.segments = [[1 << bit for bit in range(a, b)] for a, b in zip(edges, edges[1:], strict=False)]
        self.masks = np.array([sum(s) for s in self.segments], np.uint64)

    def share(self, length: int) -> int:
        return length * self.distance // self.size

    def parts(self, start: int, length: int) -> list[int]:
        """Masks under which fingerprints agree if the last segment of the chain is within its share."""
        last = self.segments[(start + length - 1) % self.size]
        return [sum(last) - sum(gone) for gone in combinations(last, min(self.share(length), len(last)))]

    def keys(self, values: np.ndarray) -> np.ndarray:
        """For each fingerprint the keys of its chains of two segments, a row for each fingerprint."""
        found = []
        for start in range(self.size):
            for part in self.parts(start, min(2, self.size)):
                mask = np.uint64(int(self.masks[start]) | part)
                # Multiplying by an odd number mixes the key; the mask's own number keeps masks apart.
                found.append((values & mask) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(len(found) * 0x632BE59BD9B4E019 % 2**64))
        return np.stack(found, axis=1)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pairs are within the distance: chains first, the full count for what they leave."""
        differ = np.atleast_1d(a ^ b)
        counts = [np.bitwise_count(differ & m).astype(np.int8) for m in self.masks]
        passes = np.zeros(differ.shape, bool)
        for start in range(self.size):
            total, alive = np.zeros(differ.shape, np.int8), np.ones(differ.shape, bool)
            for length in range(1, self.size):
                total = total + counts[(start + length - 1) % self.size]
                alive &= total <= self.share(length)
            passes |= alive
        passes[passes] = np.bitwise_count(differ[passes]) <= self.distance
        return passes

    def forest(self, values: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links that join each group of near fingerprints: one for each member but the first, never all pairs.

        Members leave as soon as they are linked, so a group of copies takes few passes.
        """
        left = np.arange(len(values))
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                at = queue.pop()
                hit = self.near(values[left], values[at])
                yield from ((int(at), int(x)) for x in left[hit])
                queue.extend(left[hit])
                left = left[~hit]


def links_of_buckets(ring: Ring):
    """A function over batches sorted by ``bucket`` that yields the links within each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in whole_groups(batches):
            yield linked(*columns)

    def linked(bucket: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        prints = prints.view(np.uint64)
        starts = group_starts(bucket)
        sizes, starts = np.diff(starts), starts[:-1]
        pairs = starts[sizes == 2]
        pairs = pairs[ring.near(prints[pairs], prints[pairs + 1])] if len(pairs) else pairs
        a, b = [ids[pairs]], [ids[pairs + 1]] if len(pairs) else [ids[pairs]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            found = np.array(list(ring.forest(prints[start:start + size])), np.int64).reshape(-1, 2) + start
            a.append(ids[found[:, 0]])
            b.append(ids[found[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every document: ``id_column``, ``fingerprint`` and ``component_id``.

    Two documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over such links, a document's own included.

    Equal fingerprints count once, however many documents share them.  Each distinct fingerprint goes
    to buckets in which it meets all fingerprints that agree on the first two segments of a chain, and
    a bucket yields links that connect its near members rather than all their pairs.  Texts without
    words (null, empty) share fingerprint 0.  Repeated rows get equal results, and rows without an id
    get the component of their equal fingerprint, null if there is none.  Ids must be whole numbers.
    """
    ring = Ring(max_distance)
    prints = reliable(fingerprints(docs, shingle_words, id_column, text_column)
                      .withColumnRenamed(id_column, "id"))
    distinct = reliable(prints.groupBy("fingerprint").agg(F.min("id").cast("long").alias("first")))

    def make():
        def apply(values, first):
            keys = ring.keys(values.to_numpy(zero_copy_only=False).view(np.uint64))
            n = keys.shape[1]
            return keys.ravel().view(np.int64), np.repeat(values.to_numpy(), n), np.repeat(first.to_numpy(), n)

        return apply

    buckets = map_columns(distinct.where("first is not null").select("fingerprint", "first"),
                          "bucket long, fingerprint long, first long", make, 1 << 17)
    links = (buckets.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(links_of_buckets(ring), "a long, b long"))
    groups = (distinct.join(connected_components(links), F.col("first") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return (prints.join(groups, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
