"""Benchmark questions in a corpus, also where their numbers, names and units have been replaced."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm.batches import map_columns
from tributary.sources.tables import read_table

WINDOW = 5  # words of a template window
MIN_LITERALS = 2  # words in a window that are not placeholders; with fewer, only equal values tell the question
NEAR = 4  # words by which places of one occurrence may differ when it is looked at closely
MIN_SIMILARITY = 0.8
MIN_CONSISTENCY = 0.8
UNITS = frozenset("""
    mm cm dm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    mg g kg t lb lbs oz gram grams kilogram kilograms ton tons tonne tonnes pound pounds ounce ounces
    ml cl l liter liters litre litres gallon gallons cup cups
    ms s min h sec second seconds minute minutes hour hours day days week weeks month months year years
    percent pct dollar dollars cent cents euro euros usd eur gbp kmh mph kwh w kw mw v a hz khz mhz ghz
    degree degrees celsius fahrenheit""".split())
TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[.!?\n]")
STOPS = frozenset(".!?\n")
LITERAL, CAPITAL, NUMBER, UNIT, STOP = range(5)
# The placeholders' own hashes, by type.
SLOTS = {CAPITAL: 0x9AE16A3B2F90404F, NUMBER: 0xC949C7DEDF2B5C6D, UNIT: 0xB492B66FBE98F273}
MIX = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 24
MAX_CACHED_TOKENS = 400_000


class Tokens(dict):
    """Numbers tokens and keeps the type and the hash of each."""

    def __init__(self) -> None:
        self.kinds, self.hashes = [], []

    def __missing__(self, token: str) -> int:
        self[token] = number = len(self)
        lower = token.lower()
        self.kinds.append(STOP if token in STOPS else NUMBER if token[0].isdigit() else UNIT if lower in UNITS
                          else CAPITAL if token[0].isupper() and not token.isupper() else LITERAL)
        self.hashes.append(xxh64_intdigest(lower.encode("utf-8", "surrogatepass")))
        return number


class Windows(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    slots: list[np.ndarray]  # for each place in a window, whether its word is a slot


def template_windows(kind: np.ndarray, hashes: np.ndarray, lengths: list[int] | None) -> list[Windows]:
    """The windows of a text, for each of ``lengths``; without them, a text shorter than a window is one window.

    A number is a slot, a unit is one right after a number, and a capitalised word is a name, hence a
    slot, unless it opens a sentence.  Windows with too few other words are hashed with their own values
    and have no slots.  A window shorter than usual stands for a whole question, so its first word opens a sentence.
    """
    before = np.append(STOP, kind[:-1])[:len(kind)]
    slot = (kind == NUMBER) | ((kind == UNIT) & (before == NUMBER)) | ((kind == CAPITAL) & (before != STOP))
    templates = hashes.copy()
    for which, value in SLOTS.items():
        templates[slot & (kind == which)] = value
    words = kind != STOP
    slot, number, values, templates = slot[words], (kind == NUMBER)[words], hashes[words], templates[words]
    found = []
    for length in lengths or [min(WINDOW, len(values))]:
        count = len(values) - length + 1
        if not length or count < 1:
            continue
        slots = [slot[i:i + count] for i in range(length)]
        parts = [templates[i:i + count] for i in range(length)]
        if length < WINDOW:
            slots[0], parts[0] = number[:count], np.where(number, templates, values)[:count]
        windows, literals = np.zeros(count, np.uint64), np.zeros(count, np.int64)
        for is_slot, part in zip(slots, parts, strict=True):
            windows = windows * MIX + part
            literals += ~is_slot
        few = np.flatnonzero(literals < min(MIN_LITERALS, length))
        if len(few):
            exact = np.ones(len(few), np.uint64)
            for i in range(length):
                exact = exact * MIX + values[few + i]
            windows[few] = exact
            slots = [is_slot & (literals >= min(MIN_LITERALS, length)) for is_slot in slots]
        found.append(Windows(windows ^ windows >> np.uint64(29), np.arange(count), slots))
    return found


def find_windows(df: DataFrame, id_column: str, text_column: str, wanted: bytes | None = None,
                 lengths: list[int] | None = None) -> DataFrame:
    """Template windows of every text: id, hash, start, words of the whole text, and slot values in order.

    ``lengths`` are those of the windows.  ``wanted`` is a bitmap over the leading bits of a hash; windows whose bit is not set are left out.
    """
    def make() -> Callable[..., list]:
        known = Tokens()
        bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted, np.uint8), bitorder="little").view(bool)

        def apply(ids, texts):
            nonlocal known
            if len(known) > MAX_CACHED_TOKENS:
                known = Tokens()
            out: list[list] = [[], [], [], [], []]
            split = [TOKEN.findall(t) if t else [] for t in texts.to_pylist()]
            numbers = [np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens)) for tokens in split]
            kinds, hashes = np.array(known.kinds, np.int8), np.array(known.hashes, np.uint64)
            for key, tokens, number in zip(ids.to_pylist(), split, numbers, strict=True):
                words = None
                for windows, starts, slots in template_windows(kinds[number], hashes[number], lengths):
                    if bits is not None:
                        starts = starts[bits[(windows >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]]
                    if len(starts) and words is None:
                        words = [t for t in tokens if t not in STOPS]
                    for window, start in zip(windows[starts].view(np.int64).tolist(), starts.tolist(), strict=True):
                        values = [words[start + i].lower() for i, is_slot in enumerate(slots) if is_slot[start]]
                        for column, value in zip(out, (key, window, start, len(words), values), strict=True):
                            column.append(value)
            return out

        return apply

    kind = df.schema[id_column].dataType.simpleString()
    return map_columns(df.select(id_column, text_column),
                       f"id {kind}, window long, start int, words int, slots array<string>", make)


def window_filter(windows: DataFrame) -> bytes:
    """Bitmap of the leading hash bits of all windows: 2 MB, however many windows there are."""
    lead = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    parts = (windows.select(lead.alias("lead")).groupBy(F.shiftright("lead", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("lead").bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect())
    bitmap = bytearray(1 << (FILTER_BITS - 3))
    for part, bits in parts:
        bitmap[part << 12:(part + 1) << 12] = bits
    return bytes(bitmap)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
               min_consistency: float = MIN_CONSISTENCY, id_column: str = "doc_id", text_column: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, one row for each pair of document and item.

    ``similarity`` is the share of the item's words that lie in template windows the document has too.
    ``consistency`` is the share of slot values that stand for one value throughout: a question asked
    again with other numbers replaces each of them alike.  ``changed_slots`` counts the replaced ones.
    Pairs below either bound are left out.

    A document may hold an item several times with other values each time, so the bounds are tested for each
    place where the item would begin, in overlapping ranges of places as replaced names differ in length.
    Parts of an item scattered over a long text therefore do not count as the item.  The row describes the best place.  An item shorter than a window is found
    wherever its few words stand.

    Null and empty texts match nothing.  Repeated rows give one
    row for each pair, and rows without an id are left out.
    """
    items = find_windows(benchmark.where(F.col(item_id).isNotNull()), item_id, item_text).distinct()
    short = [r.words for r in items.where(F.col("words") < WINDOW).select("words").distinct().collect()]
    found = find_windows(docs.where(F.col(id_column).isNotNull()), id_column, text_column, window_filter(items), [WINDOW, *short])
    pairs = F.arrays_zip(F.col("i.slots").alias("asked"), F.col("d.slots").alias("held"))
    span = F.sequence(F.col("at"), F.least(F.col("at") + WINDOW, F.col("words")) - 1)
    begin, words = F.col("d.start") - F.col("i.start"), F.col("i.words")
    places = [F.floor((begin + shift) / width) for width in (words, F.lit(NEAR)) for shift in (F.lit(0), width / 2)]
    occurrences = F.array(*(F.struct(F.lit(n).alias("range"), place.cast("long").alias("place")) for n, place in enumerate(places)))
    matched = (found.alias("d").join(items.alias("i"), "window")
               .select(F.col("d.id").alias(id_column), F.col("i.id").alias(item_id), F.col("i.start").alias("at"),
                       words.alias("words"), pairs.alias("pairs"), F.explode(occurrences).alias("occurrence"))
               .groupBy(id_column, item_id, "occurrence")
               .agg(F.max("words").alias("words"), F.collect_set(span).alias("spans"), F.collect_set("pairs").alias("pairs")))
    slots = F.array_distinct(F.flatten("pairs"))
    scored = matched.withColumn("slots", slots).select(
        id_column, item_id, (F.size(F.array_distinct(F.flatten("spans"))) / F.col("words")).alias("similarity"),
        F.when(F.size("slots") == 0, 1.0).otherwise(
            F.size(F.array_distinct("slots.asked")) / F.size("slots")).alias("consistency"),
        F.size(F.filter("slots", lambda s: s["asked"] != s["held"])).alias("changed_slots"))
    best = F.max(F.struct("similarity", "consistency", (-F.col("changed_slots")).alias("kept"))).alias("best")
    return (scored.where((F.col("similarity") >= min_similarity) & (F.col("consistency") >= min_consistency))
            .groupBy(id_column, item_id).agg(best)
            .select(id_column, item_id, "best.similarity", "best.consistency", (-F.col("best.kept")).alias("changed_slots")))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
