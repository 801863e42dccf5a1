"""How far the vocabulary of each source of a corpus differs from the other sources and from its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.batches import group_starts, slices, whole_groups
from tributary.session import reliable
from tributary.sources.tables import read_table

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Entries of a block (a term of one source) before it is written as a run.
BLOCK_ENTRIES = 300_000
TEXT_BYTES = 1 << 20
PAIRS = 1 << 18

# Terms are runs of ASCII letters and characters beyond ASCII; in UTF-8 these are bytes from 0x80 on.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists that stay small however long it is."""
    data = text.encode("utf-8", "surrogatepass").translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + TEXT_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of (lang, source, text) rows, gathered in memory and put out as term-sorted runs.

    An entry holds the occurrences of a term in a source and the documents with it.  Each source also
    has an entry for the empty term, so that it is known even without terms.
    """
    block: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def run() -> pa.RecordBatch:
        entries = sorted((term, lang, source, counts[term], n) for (lang, source), (counts, docs) in block.items()
                         for term, n in docs.items())
        block.clear()
        term, lang, source, count, n = zip(*entries, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(term, pa.binary()).cast(pa.string()), pa.array(source), pa.array(count), pa.array(n)],
            names=["lang", "term", "source", "count", "docs"])

    for batch in slices(batches, TEXT_BYTES):
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts, docs = block.setdefault((lang, source), (Counter(), Counter()))
            seen = {b""}
            for terms in terms_of(text):
                counts.update(terms)
                seen.update(terms)
            docs.update(seen)
        if sum(len(docs) for _, docs in block.values()) > BLOCK_ENTRIES:
            yield run()
    if block:
        yield run()


def merge_runs(min_docs: int):
    """A function over the entries of a shard, in order of language, term and source, that adds up equal ones.

    The shard's sort has merged the runs.  Terms in fewer than ``min_docs`` documents of their language go.
    """
    def starts(table: pa.Table, columns: list[str]) -> np.ndarray:
        change = np.zeros(len(table) - 1, bool)
        for name in columns:
            column = table.column(name).combine_chunks()
            change |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.append(0, np.flatnonzero(change) + 1)

    def add_up(table: pa.Table) -> pa.Table:
        first = starts(table, ["lang", "term", "source"])
        sums = {n: np.add.reduceat(table.column(n).to_numpy(), first) for n in ("count", "docs")}
        table = table.take(pa.array(first))
        return pa.table({n: sums.get(n, table.column(n)) for n in table.column_names})

    def kept(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        first = starts(table, ["lang", "term"])
        sizes = np.diff(np.append(first, len(table)))
        docs, total = (np.add.reduceat(table.column(n).to_numpy(), first) for n in ("docs", "count"))
        stays = (docs >= min_docs) | pc.equal(table.column("term"), "").to_numpy()[first]
        out = table.drop(["docs"]).append_column("total", pa.array(np.repeat(total, sizes)))
        yield from out.filter(pa.array(np.repeat(stays, sizes))).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = add_up(table if held is None else pa.concat_tables([held, table]))
            last = int(starts(table, ["lang", "term"])[-1])
            yield from kept(table[:last])
            held = table[last:]
        if held is not None:
            yield from kept(held)

    return run


def difference(p: np.ndarray | Column, q: np.ndarray | Column) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def correct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For two sources with a common term: what their difference has beyond the three cases where one lacks it.

    Rows (lang, term, group, p, absent) come sorted by term.  The sums of each pair of groups are put out
    for every ``PAIRS`` pairs of entries, so no task holds all pairs.
    """
    for lang, term, group, p, absent in whole_groups(batches, 2):
        ends = group_starts(lang, term)
        partners = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(group)) - 1
        done = np.append(0, np.cumsum(partners))
        start = 0
        while start < len(group):
            end = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS, "right")) - 1)
            times = partners[start:end]
            a = np.repeat(np.arange(start, end), times)
            b = a + 1 + np.arange(len(a)) - np.repeat(done[start:end] - done[start], times)
            value = (difference(p[a], p[b]) - difference(p[a], absent[b])
                     - difference(absent[a], p[b]) + difference(absent[a], absent[b]))
            names, index = np.unique(group[start:int(b[-1]) + 1] if len(b) else group[:0], return_inverse=True)
            keys, where = np.unique(index[a - start] * len(names) + index[b - start], return_inverse=True)
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, where, value)
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[keys // len(names)]), pa.array(names[keys % len(names)]), pa.array(sums)],
                    names=["a", "b", "value"])
            start = end


def share(count: Column | str, words: str, terms: str) -> Column:
    """The smoothed share of a term, in billionths and at least 1; whole-number arithmetic throughout."""
    return F.expr(f"1 + ({SCALE}BD * cast({count} + 2 as decimal(20, 0))) div ({words} + 2 * {terms})")


def gap(p: str, q: str) -> Column:
    """The difference that a term with shares ``p`` and ``q`` adds, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, text_column: str = "text") -> DataFrame:
    """Differences of every source of every language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` names each other source of the language, the most different first; part ``term`` names the
    terms that mark the source most against its whole language, up to ``top_terms``.  Ties go by name.
    Terms are runs of letters, A-Z lower-cased, in at least ``min_docs`` documents of their language.  A term
    with count ``c`` has the share ``p = 1 + floor(10**9 * (c + 2) / (words + 2 * terms))`` in a source, also
    if it never occurs there, and adds ``floor((p - q)**2 / (p + q))``.

    The texts are read once.  Most terms are absent from most sources, so a pair's value starts from all
    terms absent, changes for what each side has alone, and is corrected only for terms that both have.

    Null languages, sources and texts count as empty; sources without terms take part; repeated rows count
    each time.  Columns besides the three are left out.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source", text_column)))
    entry = "lang string, term string, source string, count long"
    runs = texts.mapInArrow(index_blocks, f"{entry}, docs long")
    entries = reliable(runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
                       .mapInArrow(merge_runs(min_docs), f"{entry}, total long"))

    terms = entries.where("term <> ''")
    words = terms.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    languages = (terms.groupBy("lang").agg(F.sum("count").alias("lang_words"), F.count_distinct("term").alias("terms")))
    groups = reliable(entries.where("term = ''").select("lang", "source").join(words, ["lang", "source"], "left")
                      .join(languages, "lang", "left").fillna(0).withColumn("group", F.monotonically_increasing_id())
                      .withColumn("absent", F.when(F.col("terms") > 0, share("0", "words", "nullif(terms, 0)"))))
    rated = (terms.join(groups, ["lang", "source"])
             .select("lang", "source", "term", "group", "absent", share("count", "words", "terms").alias("p"),
                     share("total", "lang_words", "terms").alias("q")))

    others = groups.select("lang", F.col("group").alias("b"), F.col("absent").alias("other"))
    start = (groups.join(others, "lang").where("group <> b")
             .select(F.col("group").alias("a"), "b", F.coalesce(F.col("terms") * gap("absent", "other"), F.lit(0)).alias("value")))
    alone = (rated.groupBy("lang", "group", "absent", "p").agg(F.count("*").alias("n")).join(others, "lang").where("group <> b")
             .groupBy(F.col("group").alias("a"), "b").agg(F.sum(F.col("n") * (gap("p", "other") - gap("absent", "other"))).alias("value")))
    both = (rated.select("lang", "term", "group", "p", "absent").repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(correct_pairs, "a long, b long, value long").groupBy("a", "b").agg(F.sum("value").alias("value")))
    one_way = alone.unionByName(both)
    names = groups.select("lang", "source", "group")
    pairs = (start.unionByName(one_way).unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
             .groupBy("a", "b").agg(F.sum("value").alias("value"))
             .join(names.withColumnRenamed("group", "a"), "a")
             .join(names.select(F.col("source").alias("item"), F.col("group").alias("b")), "b"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = rated.where("p > q").select("lang", "source", F.col("term").alias("item"), gap("p", "q").alias("value"))
    parts = [("pair", pairs.withColumn("rank", F.row_number().over(order))),
             ("term", marking.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))]
    first, second = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts)
    return first.unionByName(second)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of every language in the corpus differ in their words."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
