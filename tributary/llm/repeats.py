"""Long byte strings that occur more than once in a corpus, found by suffix sorting, and their removal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tributary.llm.batches import group_starts, map_columns, whole_groups
from tributary.session import reliable
from tributary.sources.tables import read_table

MIN_BYTES = 400
GRAM = 32  # bytes of an anchor
BLOCK_BYTES = 1 << 20  # strings sorted together; one anchor's strings are never split
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def anchored_pieces(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of the pieces whose strings of ``length`` bytes have one anchor in common.

    The anchor of a string is the GRAM with the smallest hash in it, the leftmost of equals.  Equal
    strings have equal anchors at equal places, wherever they lie, so it is enough to compare pieces
    with the same anchor.  Every string of ``length`` bytes lies in exactly one piece.
    """
    grams = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    for power, factor in enumerate(MIX):
        step = 1 << power
        grams = grams[:-step] * np.uint64(factor) + grams[step:]
        grams ^= grams >> np.uint64(32)
    place_bits = max(1, int(len(grams)).bit_length())
    lowest = (grams >> np.uint64(place_bits) << np.uint64(place_bits)) | np.arange(len(grams), dtype=np.uint64)
    span, reach = length - GRAM + 1, 1
    while 2 * reach <= span:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), 2 * reach
    if span > reach:
        lowest = np.minimum(lowest[:reach - span], lowest[span - reach:])
    anchor = (lowest & np.uint64((1 << place_bits) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return grams[anchor[first]].view(np.int64), first, np.append(first[1:], len(anchor)) + length - 1


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the rotations of ``text`` (values up to 256) in the order of at least their first ``depth`` values."""
    size, known = len(text), 6
    rank = np.zeros(size, np.int64)
    for i in range(known):
        rank = rank * 257 + np.roll(text, -i)
    order = np.argsort(rank)
    ranked = rank[order]
    opens = np.append(True, ranked[1:] != ranked[:-1])
    rank[order] = np.maximum.accumulate(np.where(opens, np.arange(size), 0))
    while known < depth:
        # Only suffixes that still tie with a neighbour need another look; a rank is the place of its first.
        tied = np.flatnonzero(~(opens & np.append(opens[1:], True)))
        if not len(tied):
            break
        starts = order[tied]
        ahead = starts + known
        ahead[ahead >= size] -= size
        key = rank[starts] * size + rank[ahead]
        sorting = np.argsort(key)
        key, starts = key[sorting], starts[sorting]
        order[tied] = starts
        opens[tied] = np.append(True, key[1:] != key[:-1])
        rank[starts] = np.maximum.accumulate(np.where(opens[tied], tied, 0))
        known *= 2
    return order


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of some ranges, ends included, and the range each is of."""
    sizes = last - first + 1
    which = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(which)) - (np.cumsum(sizes) - sizes)[which] + first[which], which


def repeated_starts(parts: list[bytes], length: int) -> np.ndarray:
    """Whether a string of ``length`` bytes that starts here also starts elsewhere, over all parts end to end.

    The Burrows-Wheeler transform of the text stands for all its strings: those that begin with one
    word are an interval of the sorted suffixes.  Putting each letter that occurs before a word in
    front of it gives the intervals of all words a letter longer.  Where such an interval ends, the
    common prefix of the two suffixes is settled, so common prefixes come out by increasing length.
    After words of ``length - 1`` letters the search stops: neighbours not yet told apart share more.
    """
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    text[ends] = 0
    size = len(text)
    order = suffix_order(text, length)
    before = text[order - 1]
    by_letter = np.argsort(before.astype(np.uint16), kind="stable")
    step = np.empty(size, np.int64)  # the suffix that starts one letter earlier
    step[by_letter] = np.arange(size)
    same = before[by_letter[1:]] == before[by_letter[:-1]]
    later, earlier = np.full(size, size), np.full(size, -1)  # next and last place of the same letter
    later[by_letter[:-1][same]] = by_letter[1:][same]
    earlier[by_letter[1:][same]] = by_letter[:-1][same]
    told_apart = np.zeros(size + 1, bool)
    told_apart[[0, size]] = True
    first, last = np.array([0]), np.array([size - 1])
    for _ in range(length):
        place, which = ranges(first, last)
        lows = np.sort(step[place[earlier[place] < first[which]]])
        highs = np.sort(step[place[later[place] > last[which]]])
        new = ~told_apart[highs + 1]
        # The end of the whole text is known from the start, but words at the very end still go on.
        new |= (highs == size - 1)
        told_apart[highs + 1] = True
        first, last = lows[new], highs[new]
        if not len(first):
            break
    shared = ~told_apart[:size]
    found = np.zeros(size, bool)
    found[order[shared]] = True
    found[order[np.flatnonzero(shared) - 1]] = True
    room = np.repeat(ends, [len(p) + 1 for p in parts]) - np.arange(size)
    return found & (room >= length)


def runs_of(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches covered by strings of ``length`` at sorted ``starts``."""
    opens = np.append(True, np.diff(starts) > length)[:len(starts)]
    closes = np.append(opens[1:], True)[:len(starts)]
    return starts[opens], starts[closes] + length


def compare_pieces(length: int):
    """A function over batches sorted by anchor that yields the repeated stretches of each piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, content, data in whole_groups(batches):
            bounds, held, begin = group_starts(anchor), 0, 0
            sizes = np.array([len(d) for d in data], np.int64)
            for a, b in zip(bounds, bounds[1:], strict=False):
                held += int(sizes[a:b].sum())
                if held >= BLOCK_BYTES or b == len(anchor):
                    yield block(anchor[begin:b], content[begin:b], data[begin:b].tolist())
                    begin, held = b, 0

    def block(anchor: np.ndarray, content: np.ndarray, parts: list[bytes]) -> pa.RecordBatch:
        found = np.flatnonzero(repeated_starts(parts, length))
        base = np.cumsum([0, *[len(p) + 1 for p in parts]])
        begins, stops = runs_of(found, length)
        part = np.searchsorted(base, begins, side="right") - 1
        columns = anchor[part], content[part], begins - base[part], stops - base[part]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["anchor", "content", "low", "high"])

    return run


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``id`` and ``spans``: stretches of bytes (low, high) of each text that are covered by strings of
    ``min_bytes`` bytes which also start elsewhere, in the same text or another.  Texts without one are left out.

    Texts are cut into pieces by anchors.  Equal pieces count once: with two copies all their strings
    repeat.  Only different pieces with one anchor are compared, in blocks of bounded size unless a
    single anchor has more.
    """
    def make_pieces():
        def apply(ids, texts):
            out: list[list[np.ndarray]] = [[] for _ in range(5)]
            for row, text in zip(ids.to_pylist(), texts.to_pylist(), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                anchors, low, high = anchored_pieces(data, min_bytes)
                content = np.array([xxh3_64_intdigest(data[a:b]) for a, b in zip(low.tolist(), high.tolist(), strict=True)], np.uint64)
                for column, values in zip(out, (anchors, content.view(np.int64), np.full(len(low), row), low, high), strict=True):
                    column.append(values)
            return [np.concatenate(c) if c else [] for c in out]

        return apply

    long_texts = docs.where((F.octet_length(text_column) >= min_bytes) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = reliable(map_columns(long_texts, "anchor long, content long, id long, low int, high int", make_pieces))
    contents = pieces.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "low", "high")).alias("one"))
    anchors = (contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("copies").alias("copies"))
               .where("copies > 1"))
    # An anchor seen once has nothing to compare; one with a single content needs no comparison.
    contents = reliable(contents.join(anchors.select("anchor", "contents"), "anchor"))
    wanted = (contents.where("contents > 1").groupBy(F.col("one.id").alias("id"))
              .agg(F.collect_list(F.struct("anchor", "content", "one.low", "one.high")).alias("parts")))

    def make_parts():
        def apply(texts, parts):
            rows = [(p["anchor"], p["content"], data[p["low"]:p["high"]])
                    for data, wanted in ((t.encode("utf-8", "surrogatepass"), w) for t, w in
                                         zip(texts.to_pylist(), parts.to_pylist(), strict=True)) for p in wanted]
            return list(zip(*rows, strict=True)) if rows else [[]] * 3

        return apply

    parts = map_columns(long_texts.join(wanted, "id").select("text", "parts"),
                        "anchor long, content long, data binary", make_parts)
    compared = (parts.repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(compare_pieces(min_bytes), "anchor long, content long, low long, high long"))
    copied = contents.where("copies > 1").select(
        "anchor", "content", F.lit(0).cast("long").alias("low"), (F.col("one.high") - F.col("one.low")).cast("long").alias("high"))
    single = contents.where("copies = 1").select("anchor", "content")
    repeated = copied.unionByName(compared.join(single, ["anchor", "content"], "left_semi"))
    return (pieces.withColumnRenamed("low", "at").drop("high").join(repeated, ["anchor", "content"])
            .groupBy("id").agg(F.collect_list(F.struct((F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))).alias("spans")))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Every text without the bytes that repeated strings of ``min_bytes`` bytes cover.

    Returns ``id_column``, ``n_bytes`` of the text, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept``, the other bytes end to end.  All copies of a string go, the first included, as
    judged on the input.  Null and empty texts keep nothing and lose nothing.  Ids must be unique whole
    numbers; rows without an id keep their text.
    """
    def make():
        def apply(ids, texts, spans):
            out: list[list] = [[], [], [], []]
            for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
                data, kept, at, removed, runs = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in found or []):
                    if low > at or not runs:
                        kept.append(data[at:low])
                        runs += 1
                        at = low
                    removed += max(0, high - at)
                    at = max(at, high)
                kept.append(data[at:])
                for column, value in zip(out, (len(data), removed, runs, b"".join(kept)), strict=True):
                    column.append(value)
            return [ids, *out]

        return apply

    spans = repeated_spans(docs, min_bytes, id_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    return map_columns(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(spans, "id", "left"),
                       f"`{id_column}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary", make)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages: sizes and a digest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       (F.col("n_removed") > 0).alias("has_repeats"))
