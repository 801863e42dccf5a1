"""Language of whole documents by a bidirectional gated recurrent network over their bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.batches import map_columns
from tributary.sources.tables import read_table

UNKNOWN = "und"
WINDOW = 64  # bytes read in one go; the network starts afresh in each window
HIDDEN = 8  # cells for each direction
TRAINING_TEXTS = 800  # about so many texts of each language
WINDOWS_PER_TEXT = 12
STEPS, BATCH, RATE = 200, 256, 0.03
CHUNK = 2048  # windows labelled together


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one from each end, and a softmax over the languages at every byte.

    Arrays with a leading axis of two hold the forward and the backward direction.
    """

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        random, cells = np.random.default_rng(seed), HIDDEN
        self.languages = languages
        self.weights = {
            "input": random.normal(0, 0.3, (2, 256, 3 * cells)),
            "state": random.normal(0, 0.3, (2, cells, 3 * cells)),
            "output": random.normal(0, 0.3, (2, cells, len(languages))),
            "bias": np.zeros(len(languages)),
        }
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def states(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """State of both directions after each byte: (2, bytes, windows, cells), both in reading order."""
        both = np.stack([windows.T, windows.T[::-1]]).astype(np.intp)
        cells, steps = HIDDEN, both.shape[1]
        state = np.zeros((2, len(windows), cells), np.float32)
        out = np.empty((2, steps, len(windows), cells), np.float32)
        weights = self.weights["input"]
        for t in range(steps):
            given = np.stack([weights[0].take(both[0, t], axis=0), weights[1].take(both[1, t], axis=0)])
            fed = state @ self.weights["state"]
            gates = sigmoid(given[..., :2 * cells] + fed[..., :2 * cells])
            keep, reset = gates[..., :cells], gates[..., cells:]
            new = np.tanh(given[..., 2 * cells:] + reset * fed[..., 2 * cells:])
            if trace is not None:
                trace.append((state, keep, reset, new, fed[..., 2 * cells:]))
            state = new + keep * (state - new)
            out[:, t] = state
        out[1] = out[1, ::-1].copy()
        return out

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte: (bytes, windows, languages)."""
        scores = states[0] @ self.weights["output"][0] + states[1] @ self.weights["output"][1] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def gradients(self, windows: np.ndarray, real: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all real bytes, by backpropagation through time."""
        trace: list = []
        states = self.states(windows, trace)
        error = self.label(states)
        error[:, np.arange(len(windows)), language] -= 1
        error *= real.T[..., None] / max(real.sum(), 1)
        flat = error.reshape(-1, error.shape[-1])
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        grads["bias"] = flat.sum(axis=0)
        grads["output"] = np.stack([s.reshape(len(flat), -1).T @ flat for s in states])
        from_above = np.stack([error @ w.T for w in self.weights["output"]])
        from_above[1] = from_above[1, ::-1].copy()
        back, recurrent = np.zeros_like(trace[0][0]), self.weights["state"].transpose(0, 2, 1)
        arrived = np.empty((2, len(trace), *back.shape[1:-1], 3 * HIDDEN), back.dtype)
        for t in range(len(trace) - 1, -1, -1):
            state, keep, reset, new, fed = trace[t]
            back = back + from_above[:, t]
            d_new = back * (1 - keep) * (1 - new * new)
            d_keep = back * (state - new) * keep * (1 - keep)
            d_reset = d_new * fed * reset * (1 - reset)
            given = np.concatenate([d_keep, d_reset, d_new], axis=-1)
            inner = np.concatenate([d_keep, d_reset, d_new * reset], axis=-1)
            arrived[:, t] = given
            grads["state"] += state.transpose(0, 2, 1) @ inner
            back = back * keep + inner @ recurrent
        for way, read in enumerate((windows.T, windows.T[::-1])):
            order = np.argsort(read.ravel(), kind="stable")
            values, starts = np.unique(read.ravel()[order], return_index=True)
            grads["input"][way, values] = np.add.reduceat(arrived[way].reshape(len(order), -1)[order], starts)
        return grads

    def fit(self, windows: np.ndarray, language: np.ndarray, seed: int = 0) -> ByteNetwork:
        """Adam steps on random windows, every language drawn equally often."""
        random = np.random.default_rng(seed)
        rows = [np.flatnonzero(language == k) for k in range(len(self.languages))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, STEPS + 1):
            chosen = np.concatenate([random.choice(r, max(1, BATCH // len(rows))) for r in rows])
            grads = self.gradients(windows[chosen], windows[chosen] > 0, language[chosen])
            rate = RATE * (1 - 0.9 * step / STEPS)
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text."""
        windows, counts = windows_of(texts)
        sums = np.zeros((len(windows), len(self.languages)), np.float32)
        for start in range(0, len(windows), CHUNK):
            part = windows[start:start + CHUNK]
            labels = self.label(self.states(part))
            sums[start:start + CHUNK] = np.einsum("tnl,nt->nl", labels, (part > 0).astype(np.float32))
        total = np.add.reduceat(sums.astype(np.float64), np.cumsum([0, *counts[:-1]]), axis=0)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """All texts cut into windows, filled up with zero bytes, and the number of windows of each text."""
    counts = [max(1, -(-len(t) // WINDOW)) for t in texts]
    filled = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), counts


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          lang_column: str = "lang") -> ByteNetwork | None:
    """Fit a network on a bounded sample: about ``TRAINING_TEXTS`` texts of each language, up to
    ``WINDOWS_PER_TEXT`` windows spread over each.  None if no row has both a text and a language.

    The sample follows a hash of the id, so it does not change with the order or number of files.
    """
    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    shares = {r[0]: TRAINING_TEXTS / r[1] for r in known.groupBy(lang_column).count().collect()}
    if not shares:
        return None
    chance = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    share = F.element_at(F.create_map(*[F.lit(x) for kv in shares.items() for x in kv]), F.col(lang_column))

    def make():
        def apply(languages, texts):
            found = []
            for language, text in zip(languages.to_pylist(), texts.to_pylist(), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                starts = np.linspace(0, max(0, len(data) - WINDOW), WINDOWS_PER_TEXT).astype(int)
                found += [(language, data[s:s + WINDOW]) for s in sorted(set(starts.tolist())) if data]
            return [f[0] for f in found], [f[1] for f in found]

        return apply

    sample = map_columns(known.where(chance < share).select(lang_column, text_column),
                         "language string, bytes binary", make).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["language", "bytes"])
    languages, codes = np.unique(sample["language"].to_numpy(str), return_inverse=True)
    windows, _ = windows_of([bytes(b) for b in sample["bytes"]])
    return ByteNetwork(languages.tolist()).fit(windows, codes)


def identify(docs: DataFrame, network: ByteNetwork | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's label probability it holds.

    A text that is null or has no letter gets ``und`` and score 0, and so do all texts without a
    network.  Every byte of the text counts.  Columns with the names of the new ones are replaced.
    """
    def make():
        def apply(rows, texts):
            texts = texts.to_pylist()
            labels, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if network else []
            if lettered:
                shares = network.pool([texts[i].encode("utf-8", "surrogatepass") for i in lettered])
                for i, best, share in zip(lettered, shares.argmax(axis=1), shares.max(axis=1), strict=True):
                    labels[i], scores[i] = network.languages[best], min(1.0, float(share))
            return rows, labels, scores

        return apply

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    kind = docs.select(row.alias("row")).schema["row"].dataType.simpleString()
    return (map_columns(docs.select(row.alias("row"), F.col(text_column).alias("text")),
                        f"row {kind}, lang_pred string, score double", make)
            .select("row.*", "lang_pred", "score"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id: one in four."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    network = train(docs.where(~F.coalesce(held_out(), F.lit(False))))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), network).drop("text")
