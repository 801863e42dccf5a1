"""Toxicity of documents by a chain of linear classifiers, one for each category."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.batches import map_columns
from tributary.sources.tables import read_table

# Terms that split an overall toxic label into categories, for tables that have only the overall one.
CATEGORY_TERMS = {
    "insult": ["idiot", "moron", "loser", "clown", "scum"],
    "contempt": ["stupid", "pathetic", "worthless", "trash", "disgusting"],
}
TRAINING_TEXTS = 12_000
FOLDS = 3
# A word counts as a feature if its share among labelled and other texts differs by so many standard errors.
MIN_SIGNAL = 5.0
MIN_TEXTS = 5
STEM = 5
WORD = re.compile(r"\w+")


def words(text: str | None) -> set[str]:
    """The words of a text, and the beginnings of the longer ones, which their compounds and endings share."""
    found = set(WORD.findall(text.lower())) if text else set()
    return found | {w[:STEM] + "*" for w in found if len(w) > STEM}


class Features:
    """The vocabulary words each text holds, as index pairs, and a few full columns, the first all ones."""

    def __init__(self, text: np.ndarray, word: np.ndarray, n_words: int, columns: np.ndarray) -> None:
        self.text, self.word, self.n_words, self.columns = text, word, n_words, columns

    def times(self, weights: np.ndarray) -> np.ndarray:
        """A weighted sum for each text."""
        return (np.bincount(self.text, weights[self.word], len(self.columns))
                + self.columns @ weights[self.n_words:])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """A sum over the texts for each feature."""
        return np.append(np.bincount(self.word, values[self.text], self.n_words), values @ self.columns)

    def rows(self, chosen: np.ndarray) -> Features:
        inside = chosen[self.text]
        return Features((np.cumsum(chosen) - 1)[self.text[inside]], self.word[inside], self.n_words, self.columns[chosen])

    def with_column(self, column: np.ndarray) -> Features:
        return Features(self.text, self.word, self.n_words, np.column_stack([self.columns, column]))


def solve(x: Features, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps, each found by conjugate gradients; the intercept has no penalty."""
    weights = np.zeros(x.n_words + x.columns.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[x.n_words] = 1e-6
    for _ in range(steps):
        p = predict(x, weights)
        spread = p * (1 - p)
        rest = x.transposed_times(labels - p) - penalty * weights
        # Features hold values from 0 to 1, so this bounds the diagonal of the curvature.
        scale = 1 / (x.transposed_times(spread) + penalty)
        change, way = np.zeros(len(weights)), scale * rest
        size = first = rest @ way
        for _ in range(50):
            if size <= 1e-4 * first or size < 1e-12:
                break
            curved = x.transposed_times(spread * x.times(way)) + penalty * way
            length = size / (way @ curved)
            change += length * way
            rest -= length * curved
            size, before = rest @ (scale * rest), size
            way = scale * rest + size / before * way
        weights += change
        if np.abs(change).max() < 1e-3:
            break
    return weights


def predict(x: Features, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.times(weights), -30, 30)))


class ClassifierChain:
    """Linear models over the words a text holds; each also sees the probabilities of the earlier categories.

    In training those probabilities come from models that have not seen the text (out of fold), so a
    later model learns how far to trust them on new texts.
    """

    def __init__(self, categories: list[str], vocabulary: list[str]) -> None:
        self.categories, self.vocabulary, self.models = categories, {w: i for i, w in enumerate(vocabulary)}, []

    def features(self, texts: list[set[str]]) -> Features:
        held = [[self.vocabulary[w] for w in t & self.vocabulary.keys()] for t in texts]
        return Features(np.repeat(np.arange(len(texts)), [len(h) for h in held]),
                        np.array([w for h in held for w in h], np.int64), len(self.vocabulary), np.ones((len(texts), 1)))

    def fit(self, texts: list[set[str]], labels: np.ndarray, fold: np.ndarray) -> ClassifierChain:
        """``labels`` has a column of zeros and ones for each category, ``fold`` a number for each text."""
        seen = self.features(texts)
        for label in labels.T:
            unseen = np.empty(len(texts))
            for part in range(FOLDS):
                inside = fold != part
                if not inside.all():
                    unseen[~inside] = predict(seen.rows(~inside), solve(seen.rows(inside), label[inside]))
            self.models.append(solve(seen, label))
            seen = seen.with_column(unseen)
        return self

    def probabilities(self, texts: list[set[str]]) -> np.ndarray:
        """A column for each category."""
        seen = self.features(texts)
        for model in self.models:
            seen = seen.with_column(predict(seen, model))
        return seen.columns[:, 1:]


def telling_words(texts: DataFrame, categories: int) -> list[str]:
    """Words whose share of texts differs clearly between a category and the rest, in alphabetical order.

    ``texts`` has ``words``, which starts with an empty word, and ``labels``, a zero or one for each category.
    Spark counts the words, so only the telling ones come to the driver.
    """
    counts = (texts.select(F.explode("words").alias("word"), "labels").groupBy("word")
              .agg(F.count(F.lit(1)).alias("total"),
                   *[F.sum(F.col("labels")[i]).alias(f"within_{i}") for i in range(categories)])).persist()
    # The empty word is in every text, so its counts are the numbers of texts.
    everywhere = counts.where("word = ''").first()
    telling = F.lit(False)
    for i in range(categories if everywhere else 0):
        n, inside = everywhere.total, everywhere[f"within_{i}"]
        if 0 < inside < n:
            within, share = F.col(f"within_{i}"), F.col("total") / n
            error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-12)) * (1 / inside + 1 / (n - inside)))
            telling |= (within / inside - (F.col("total") - within) / (n - inside)) / error >= MIN_SIGNAL
    found = counts.where(telling & (F.col("total") >= MIN_TEXTS) & (F.col("word") != "")).select("word").collect()
    counts.unpersist()
    return sorted(r.word for r in found)


def train(docs: DataFrame, labels: DataFrame, flag: str = "toxic", id_column: str = "doc_id",
          text_column: str = "text") -> ClassifierChain:
    """Fit a chain on about ``TRAINING_TEXTS`` labelled texts, chosen by a hash of their id.

    The categories are those of CATEGORY_TERMS, true for texts that are flagged and hold one of the
    terms, and then the flag itself.  Copies of a text count once, as flagged if one of them is.
    Rows with a null label or text are left out.  Without any
    labelled text the chain gives every text probability one half.
    """
    labelled = labels.where(F.col(id_column).isNotNull() & F.col(flag).isNotNull())
    share = TRAINING_TEXTS / max(labelled.count(), 1)
    chance = F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    # The sample has a fixed bound, so it can go to every task.
    chosen = F.broadcast(labelled.where(chance < share).select(id_column, F.col(flag).cast("int").alias("label")))

    sample = (docs.where(F.col(text_column).isNotNull()).select(id_column, text_column).join(chosen, id_column)
              .groupBy(text_column).agg(F.min(F.crc32(F.col(id_column).cast("string").cast("binary"))).alias("fold"),
                                        F.max("label").alias("label"))
              .select("fold", "label", text_column))

    def labelled_words(kept: frozenset[str] | None = None) -> DataFrame:
        """Fold, labels and words of each text of the sample: all words after an empty one, or those ``kept``."""
        def make():
            def apply(ids, flags, texts):
                held = [words(t) for t in texts.to_pylist()]
                marks = [[int(flag and not found.isdisjoint(terms)) for terms in CATEGORY_TERMS.values()] + [flag]
                         for flag, found in zip(flags.to_pylist(), held, strict=True)]
                return ids, marks, [["", *found] if kept is None else sorted(found & kept) for found in held]

            return apply

        return map_columns(sample, "fold long, labels array<int>, words array<string>", make)

    chain = ClassifierChain([*CATEGORY_TERMS, flag], telling_words(labelled_words(), len(CATEGORY_TERMS) + 1))
    rows = sorted(labelled_words(frozenset(chain.vocabulary)).collect())
    return chain.fit([set(r.words) for r in rows],
                     np.array([r.labels for r in rows], float).reshape(-1, len(chain.categories)),
                     np.array([r.fold % FOLDS for r in rows]))


def score_toxicity(docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``id_column``, a probability for each category (``p_`` and its name) and ``is_toxic``.

    ``is_toxic`` says whether the last category, the overall one, reaches ``threshold``.  The whole
    text counts; null and empty texts have no words and get the base rate.  Repeated rows get equal results.
    """
    names = [f"p_{c}" for c in chain.categories]

    def make():
        def apply(ids, texts):
            found = chain.probabilities([words(t) for t in texts.to_pylist()])
            return [ids, *found.T]

        return apply

    kind = docs.schema[id_column].dataType.simpleString()
    return (map_columns(docs.select(id_column, text_column),
                        f"`{id_column}` {kind}, " + ", ".join(f"`{n}` double" for n in names), make)
            .withColumn("is_toxic", F.col(names[-1]) >= threshold))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(docs, train(docs, read_table(spark, tables_dir, "labels")))
