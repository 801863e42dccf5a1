"""Packing of token sequences: as few training sequences of fixed length as the documents allow."""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from functools import cache, lru_cache
from itertools import islice
from string import punctuation

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm.batches import map_columns
from tributary.llm.sentencepiece import Numbered, Ragged
from tributary.session import new_run_dir
from tributary.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
TEXT_BYTES = 1 << 20
# Token ids of distinct words remembered in a task before the memory is cleared.
MAX_CACHED_IDS = 4_000_000
# Byte-level vocabularies write these bytes as characters of their own, in order from U+0100 on.
HIDDEN_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
SHOWN = {b: 256 + i for i, b in enumerate(HIDDEN_BYTES)}


class Plan:
    """Where the pieces of each length go, for any number of documents.

    Lengths are whole numbers up to the capacity, so the counts of the lengths say all about a corpus
    that its packing needs.  Copies of one length are numbered; a row (length, first, last, copies,
    sequence, offset) places those from ``first`` to ``last``, ``copies`` to a sequence, side by side
    from ``offset`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY) -> None:
        self.capacity, self.left = capacity, {w: n for w, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)
        self.sequences, self.rows = 0, []

    def place(self, length: int, copies: int, bins: int, sequence: int, offset: int) -> None:
        first = self.used[length]
        self.used[length] = last = first + copies * bins
        self.rows.append((length, first, last, copies, sequence, offset))
        self.left[length] -= copies * bins
        if not self.left[length]:
            del self.left[length]
            self.lengths.remove(length)

    def smallest(self, without: int, n: int) -> list[int]:
        """The ``n`` shortest pieces left beside one of length ``without``."""
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(n - len(found), self.left[length] - (length == without))
            if len(found) == n:
                break
        return found

    def best_pair(self, room: int) -> int:
        """The largest sum of two pieces within ``room``; taking too many of one length only makes it larger."""
        return max((a + self.lengths[i - 1] for a in self.lengths if (i := bisect_right(self.lengths, room - a))), default=0)

    def partner(self, length: int) -> int | None:
        """The piece that dominates all other company of a piece of this length: 0 for none, None if unknown.

        A set dominates another if each of its pieces can stand in for a part of the other.  So a partner
        that fills the rest is best, and so is the longest that fits when two others cannot
        fit beside it or never reach its length.
        """
        room = self.capacity - length
        near = self.smallest(length, 3)
        if not near or near[0] > room:
            return 0
        longest = self.lengths[bisect_right(self.lengths, room) - 1]
        if longest == length and self.left[length] == 1:
            longest = self.lengths[self.lengths.index(longest) - 1]
        if longest == room or len(near) < 2 or near[0] + near[1] > room:
            return longest
        if (len(near) < 3 or sum(near) > room) and self.best_pair(room) <= longest:
            return longest
        return None

    def reduce(self) -> None:
        """Fix every set that provably dominates, until none is found; the fewest sequences stay within reach."""
        before = None
        while before != self.sequences:
            before = self.sequences
            for length in reversed(self.lengths.copy()):
                while length in self.left and (other := self.partner(length)) is not None:
                    if other == length:
                        bins = self.left[length] // 2
                        self.place(length, 2, bins, self.sequences, 0)
                    else:
                        bins = min(self.left[length], self.left[other]) if other else self.left[length]
                        self.place(length, 1, bins, self.sequences, 0)
                        if other:
                            self.place(other, 1, bins, self.sequences, length)
                    self.sequences += bins

    def best_fit(self) -> None:
        """Put what is left, longest first, where it leaves the least room; equal sequences are filled together."""
        open_ones: dict[int, list[tuple[int, int]]] = {}
        rooms: list[int] = []

        def add(room: int, sequence: int, bins: int) -> None:
            if bins and room:
                if room not in open_ones:
                    insort(rooms, room)
                open_ones.setdefault(room, []).append((sequence, bins))

        for length in reversed(self.lengths.copy()):
            while length in self.left:
                at = bisect_right(rooms, length - 1)
                room = rooms[at] if at < len(rooms) else self.capacity
                fit = room // length
                if at < len(rooms):
                    sequence, bins = open_ones[room].pop()
                    if not open_ones[room]:
                        del open_ones[room], rooms[at]
                else:
                    sequence, bins = self.sequences, -(-self.left[length] // fit)
                    self.sequences += bins
                full = min(bins, self.left[length] // fit)
                rest = self.left[length] - full * fit if full < bins else 0
                if full:
                    self.place(length, fit, full, sequence, self.capacity - room)
                if rest:
                    self.place(length, rest, 1, sequence + full, self.capacity - room)
                add(room - fit * length, sequence, full)
                add(room - rest * length, sequence + full, min(1, rest))
                add(room, sequence + full + (rest > 0), bins - full - (rest > 0))


@cache
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_word(tokenizer: Tokenizer):
    """A function from one word to its token ids; letters with ASCII punctuation behind them go straight to the merges."""
    model = tokenizer.model

    def whole(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    ending = lru_cache(10_000)(whole)

    def encode(word: str) -> list[int]:
        letters = word.rstrip(punctuation)
        if len(word) > 100 or not letters.isalpha() or not (letters.isascii() or max(letters) < "\u0130"):
            return whole(word)
        lower = letters.lower()
        if not lower.isascii():
            lower = lower.encode().decode("latin-1").translate(SHOWN)
        ids = [token.id for token in model.tokenize(lower)]
        return ids + ending(word[len(letters):]) if len(letters) < len(word) else ids

    return encode


def word_encoder(path: str, end_id: int):
    """A function from texts to their token ids, each text closed by ``end_id``.

    The tokenizer must ignore case and drop white space, as those with marked word ends do.  The ids of a
    text are then those of its words; each distinct word is encoded once as long as it is remembered.
    """
    tokenizer = load_tokenizer(path)
    encode_one, probe = encode_word(tokenizer), "Été  a\nWord!"
    if tokenizer.encode(probe, add_special_tokens=False).ids != [i for w in probe.split() for i in encode_one(w)]:
        raise ValueError("the tokenizer does not encode word by word")
    end = [np.array([end_id], "<u4"), np.empty(0, "<u4")]
    known, ids = Numbered({None: 0, "": 1}), Ragged(end)

    def encode(texts: list[str | None]) -> list[np.ndarray]:
        nonlocal known, ids
        if len(ids.values) > MAX_CACHED_IDS:
            known, ids = Numbered({None: 0, "": 1}), Ragged(end)
        old, words, sizes = len(known), [], []
        for text in texts:
            found = (text or "").replace("\n", " ").split(" ")
            words += found
            words.append(None)
            sizes.append(len(found) + 1)
        numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        if len(known) > old:
            ids.extend([np.array(encode_one(word), "<u4") for word in islice(known, old, None)])
        values, lengths = ids.take(numbers)
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *sizes])]
        return [values[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    return encode


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """The token ids of every document in pieces of at most ``capacity``, numbered by length within each task."""
    def make():
        encode = word_encoder(tokenizer_path, end_id)
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)

        def apply(keys, texts):
            rows = []
            for key, ids in zip(keys.to_pylist(), encode(texts.to_pylist()), strict=True):
                for start in range(0, len(ids), capacity):
                    part = ids[start:start + capacity]
                    rows.append((key, start // capacity, start, len(part), part.tobytes(), task, seen[len(part)]))
                    seen[len(part)] += 1
            return list(zip(*rows, strict=True))

        return apply

    kind = docs.schema[id_column].dataType.simpleString()
    return map_columns(docs.select(id_column, text_column), f"`{id_column}` {kind}, piece int, start long, length long, ids binary, "
                       "block int, number long", make, TEXT_BYTES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's token ids and their place in sequences of at most ``capacity`` tokens.

    Returns ``id_column``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``.  Only documents
    above the capacity are cut.  The pieces of a sequence lie side by side from offset 0.

    The token ids are written once.  Only the count of each length, at most ``capacity`` numbers, goes to
    the driver, where the plan is made; each piece then looks up its place by length and number.  The plan's
    size depends on the capacity alone, so it is broadcast.  The numbers that each task's pieces begin with are
    written too: their size is then known, and Spark broadcasts them or, if they are many, shuffles.

    A null text counts as empty and holds the end id alone.  Repeated rows are packed each, rows without
    an id too; other columns are left out.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "packing")
    (cut_documents(docs, tokenizer_path, capacity, end_id, id_column, text_column)
     .write.option("compression", "zstd").parquet(f"{folder}/pieces"))
    pieces = spark.read.parquet(f"{folder}/pieces")
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")
    (pieces.groupBy("length", "block").agg(F.count("*").alias("n")).withColumn("before", earlier)
     .write.parquet(f"{folder}/blocks"))
    in_blocks = spark.read.parquet(f"{folder}/blocks")
    plan = Plan({r.length: r.n for r in in_blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    plan.reduce()
    plan.best_fit()
    places = spark.createDataFrame(plan.rows, "length long, first long, last long, copies long, sequence long, begin long")
    placed = (pieces.join(in_blocks.drop("n"), ["length", "block"])
              .withColumn("number", F.col("before") + F.col("number"))
              .join(F.broadcast(places), "length").where("number >= first and number < last"))
    return placed.select(id_column, "piece", "start", "length", "ids",
                         F.expr("sequence + (number - first) div copies").alias("sequence_id"),
                         F.expr("begin + (number - first) % copies * length").alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document of the corpus goes in the training sequences, with a checksum of its token ids."""
    placed = pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return placed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
