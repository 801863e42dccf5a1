"""Vocabulary differences of sources against a direct sum over all terms.  The texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from tributary.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, min_docs):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source, terms = lang or "", source or "", TERM.findall((text or "").translate(LOWER))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept) + 2 * len(kept)
            p[s] = {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}
        for s in groups.keys() - {None}:
            def value(other, terms):
                return sum((p[s][t] - p[other][t])**2 // (p[s][t] + p[other][t]) for t in terms)

            pairs = [(-value(o, kept), o.encode()) for o in groups.keys() - {None, s}]
            marks = [(-value(None, [t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            out |= {(lang, s, part, item.decode(), -v, i) for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:10]))
                    for i, (v, item) in enumerate(found, 1)}
    return out


def test_differences_equal_a_direct_sum(spark, monkeypatch):
    rng = random.Random(4)
    words = ["".join(rng.choice(["ka", "LO", "é", "ü", "mi", "😀"]) for _ in range(rng.randint(1, 3))) for _ in range(80)]
    rows = [(rng.choice(["en", "en", "de", None]), f"s{rng.randint(0, 5)}",
             rng.choice([" ", ", ", "-1"]).join(rng.choices(words[i % 7:], k=rng.randint(0, 60)))) for i in range(300)]
    rows += [("en", None, None), ("fr", "alone", ""), ("fr", "other", "12 ."), rows[0], rows[0], ("en", "long", "ka mi " * 400_000)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(5)
    want = expected(rows, 10)
    found = [tuple(r) for r in divergence.audit_sources(table).collect()]
    assert len(found) == len(want) and set(found) == want
    assert divergence.audit_sources(table.limit(0)).count() == 0


def test_small_blocks_and_few_pairs_at_a_time(monkeypatch):
    import pyarrow as pa
    rows = [("en", f"s{i % 4}", f"a{'b' * (i % 3)} c d") for i in range(40)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + 10], strict=True)], names=["lang", "source", "text"])
               for i in range(0, 40, 10)]
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", 3)
    runs = list(divergence.index_blocks(iter(batches)))
    assert len(runs) == 4 and all(r.column("term").to_pylist() == sorted(r.column("term").to_pylist()) for r in runs)
    entries = sorted(e for r in runs for e in zip(*(c.to_pylist() for c in r.columns), strict=True))
    shard = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries[i:i + 7], strict=True)], names=runs[0].schema.names)
             for i in range(0, len(entries), 7)]
    merged = {tuple(c[i].as_py() for c in b.columns) for b in divergence.merge_runs(10)(iter(shard)) for i in range(b.num_rows)}
    assert ("en", "c", "s1", 10, 40) in merged and ("en", "", "s0", 0, 0) in merged and len(merged) == 4 * 6
    groups = [[("en", t, g, 10 * g + k, g + 1) for k, t in enumerate("xyz") for g in range(5)]]
    batch = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*g, strict=True)], names=list("ltgpa")) for g in groups]

    def sums():
        total = Counter()
        for found in divergence.correct_pairs(iter(batch)):
            total.update({(a, b): v for a, b, v in zip(*(c.to_pylist() for c in found.columns), strict=True)})
        return total

    want = sums()
    monkeypatch.setattr(divergence, "PAIRS", 3)
    assert sums() == want and len(want) <= 10
