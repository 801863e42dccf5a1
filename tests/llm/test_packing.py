"""Packing against exact packings of small instances, and token ids against the tokenizer's own."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tributary.llm.packing import Plan, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(pieces, capacity):
    """The least number of bins, by trying every bin for every piece."""
    pieces, best = sorted(pieces, reverse=True), len(pieces)

    def put(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(pieces):
            best = len(bins)
            return
        for room in {b for b in bins if b >= pieces[i]}:
            rest = list(bins)
            rest[rest.index(room)] -= pieces[i]
            put(i + 1, rest)
        put(i + 1, [*bins, capacity - pieces[i]])

    put(0, [])
    return best


def check(plan, counts):
    taken, numbers = defaultdict(list), Counter()
    for length, first, last, copies, sequence, offset in plan.rows:
        assert first == numbers[length]
        numbers[length] = last
        for n in range(last - first):
            taken[sequence + n // copies].append((offset + n % copies * length, length))
    assert numbers == Counter(counts) and sorted(taken) == list(range(plan.sequences))
    for spans in taken.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= plan.capacity


def test_fixed_sets_keep_the_fewest_sequences_within_reach():
    rng = random.Random(2)
    for trial in range(400):
        pieces = [rng.randint(1 if trial % 2 else 4, 20) for _ in range(rng.randint(1, 9))]
        plan = Plan(Counter(pieces), 20)
        plan.reduce()
        rest = [w for w, n in plan.left.items() for _ in range(n)]
        assert plan.sequences + fewest(rest, 20) == fewest(pieces, 20)
        plan.best_fit()
        check(plan, Counter(pieces))
        assert plan.sequences <= fewest(pieces, 20) + 1


def test_large_counts_are_packed_tightly():
    rng = np.random.default_rng(0)
    counts = Counter(np.minimum(4096, rng.lognormal(6, 1.2, 200_000).astype(int) + 1).tolist())
    plan = Plan(counts)
    plan.reduce()
    plan.best_fit()
    check(plan, counts)
    assert plan.sequences <= -(-sum(w * n for w, n in counts.items()) // 4096) * 1.001 + 1
    assert Plan({4000: 10**12}).reduce() is None


def test_packed_documents(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["Hello", "don't", "été", "é", "́a", "12a", "  ", "\n\t", "\x1c", "\x85", "<|endoftext|>", "ΑΣ", "😀!?", "it's"])
                      for _ in range(rng.randint(0, 40))) for _ in range(60)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (70, None), (71, ""), (72, "long text " * 5_000), (73, "a" * 30_000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, length int, block int").repartition(4)
    found = sorted(pack_documents(docs, PATH, 100).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.start))
    tokenizer, want = Tokenizer.from_file(PATH), Counter()
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.update((key, i // 100, i, np.array(ids[i:i + 100], "<u4").tobytes()) for i in range(0, len(ids), 100))
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in found) == want
    spans = defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) // 4
        spans[r.sequence_id].append((r.offset, r.length))
    for parts in spans.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))]).tolist()
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 100
    assert len(spans) <= sum(r.length for r in found) / 100 + 3
    assert pack_documents(docs.limit(0), PATH).count() == 0
