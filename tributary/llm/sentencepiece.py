"""Byte-pair encoding and decoding with SentencePiece models, by merge rounds over whole batches."""

from __future__ import annotations

import os
import re
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tributary.llm.batches import map_columns
from tributary.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Distinct words remembered per task before the memory is cleared.
MAX_CACHED_WORDS = 400_000
NO_PAIR = np.iinfo(np.int64).max
# Ids, spelling and positions take about forty times the text while a slice of it is encoded.
TEXT_BYTES = 1 << 20


class Ragged:
    """Arrays of different lengths, stored end to end."""

    def __init__(self, arrays: list[np.ndarray]) -> None:
        self.values, self.lengths = np.concatenate(arrays), np.array([len(a) for a in arrays], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def extend(self, arrays: list[np.ndarray]) -> None:
        more = Ragged(arrays)
        self.starts = np.append(self.starts, more.starts + len(self.values))
        self.lengths = np.append(self.lengths, more.lengths)
        self.values = np.append(self.values, more.values)

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen arrays end to end, and their lengths."""
        lengths = self.lengths[which]
        shift = self.starts[which] - (np.cumsum(lengths) - lengths)
        return self.values[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


class PieceModel:
    """The merge table of a SentencePiece BPE model, and encoding by rounds of merges.

    All words of a batch lie in one flat symbol array.  Each round finds the best-scored adjacent
    pair of every word, merges it from the left in all words at once and closes the gaps.  Words
    without a pair leave the array, and the rounds end when none is left.
    """

    def __init__(self, path: str) -> None:
        lib = SentencePieceProcessor(model_file=path)
        size = lib.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(size)]
        self.bos, self.eos = lib.bos_id(), lib.eos_id()
        normal = [i for i in range(size)
                  if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        ids = {pieces[i]: i for i in normal}
        byte_ids = np.zeros(256, np.uint32)
        decoded = {i: pieces[i].replace(SPACE, " ").encode() for i in normal}
        for i in range(size):
            if lib.is_byte(i):
                value = int(pieces[i][3:5], 16)
                byte_ids[value] = i
                decoded[i] = bytes([value])
        # The bytes each piece decodes to, end to end; begin and end decode to nothing.
        self.spelling = Ragged([np.frombuffer(decoded.get(i, b""), np.uint8) for i in range(size)])

        # Characters that no piece stands for alone still take part in merges, as symbols of their own.
        symbols = dict(ids)
        for char in sorted({c for p in ids for c in p} - set(ids)):
            symbols[char] = size + len(symbols) - len(ids)
        self.n_symbols = size + len(symbols) - len(ids) + 1
        score = {ids[p]: lib.get_score(ids[p]) for p in ids}
        order = {s: rank for rank, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs, unsafe = {}, set()
        for piece, merged in ids.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    pairs[symbols[left] * self.n_symbols + symbols[right]] = merged
                unsafe.update(ids[part] for part in (left, right)
                              if part in ids and score[ids[part]] <= score[merged])
        keys = np.array(sorted(pairs), np.int64)
        self.pair_keys = np.append(keys, np.iinfo(np.int64).max)
        self.pair_piece = np.append([pairs[k] for k in keys.tolist()], 0).astype(np.int64)
        self.pair_rank = np.array([order[score[p]] for p in self.pair_piece[:-1].tolist()] + [0], np.int64)
        # Ranks of merges after which a better one may open up next to them: only the leftmost goes first.
        self.unsafe_rank = np.zeros(len(order), bool)
        self.unsafe_rank[[order[score[p]] for p in unsafe]] = True
        self.char_symbol = np.full(0x110000, self.n_symbols - 1, np.int32)
        for text, symbol in symbols.items():
            if len(text) == 1:
                self.char_symbol[ord(text)] = symbol
        self.size, self.byte_ids = size, byte_ids
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("the model has pieces that reach across a space")
        alone = "" if any("\n" in p for p in ids) else "\n"
        # Pieces never reach across the start of a space, so a text is encoded word by word.
        self.words = re.compile(f" +[^ {alone}]*|[^ {alone}]+" + ("|\n" if alone else ""))

    def rate(self, symbol: np.ndarray, follows: np.ndarray,
             where: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Rank and table row of the pair that starts at each position; ``follows``: the next symbol is of its word."""
        right = np.append(symbol[1:], 0)[where]
        key = np.where(follows, symbol[where] * self.n_symbols + right, -1)
        row = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[row] == key, self.pair_rank[row], NO_PAIR), row

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """The piece ids of each word, spaces standing for themselves."""
        chars = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.char_symbol[chars].astype(np.int64)
        at = np.arange(len(chars))
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, ...]] = []
        rank, pair = self.rate(symbol, np.append(word[:-1] == word[1:], False))
        while len(symbol):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, start)
            best = np.repeat(lowest, np.diff(np.append(start, len(word))))
            hit = np.flatnonzero(rank == best)
            hit = hit[best[hit] != NO_PAIR]
            keep = best != NO_PAIR
            if not keep.all():
                done.append((at[~keep], word[~keep], symbol[~keep]))
            # Of overlapping pairs in a row (a a a) every second one merges, the first included.
            index = np.arange(len(hit))
            first = np.append(True, np.diff(hit) != 1)[:len(hit)]
            hit = hit[(index - np.maximum.accumulate(np.where(first, index, 0))) % 2 == 0]
            leads = np.append(True, np.diff(word[hit]) != 0)[:len(hit)]
            hit = hit[leads | ~self.unsafe_rank[rank[hit]]]
            symbol[hit] = self.pair_piece[pair[hit]]
            keep[hit + 1] = False
            merged = np.zeros(len(symbol), bool)
            merged[hit] = True
            symbol, at, word, rank, pair, merged = (x[keep] for x in (symbol, at, word, rank, pair, merged))
            # Only pairs that hold a merged symbol have changed.
            merged[:-1] |= merged[1:]
            changed = np.flatnonzero(merged)
            follows = np.zeros(len(changed), bool)
            inner = changed + 1 < len(word)
            follows[inner] = word[changed[inner]] == word[changed[inner] + 1]
            rank[changed], pair[changed] = self.rate(symbol, follows, changed)
        if not done:
            return [np.empty(0, np.uint32) for _ in words]
        at, word, symbol = (np.concatenate(c) for c in zip(*done, strict=True))
        order = np.argsort(at, kind="stable")
        word, at, symbol = word[order], at[order], symbol[order]
        single = np.flatnonzero(symbol >= self.size)
        if len(single):  # characters without a piece fall back to their bytes
            spelled = [self.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in chars[at[single]].tolist()]
            times = np.ones(len(symbol), np.int64)
            times[single] = [len(s) for s in spelled]
            into = np.repeat(symbol >= self.size, times)
            word, symbol = np.repeat(word, times), np.repeat(symbol, times)
            symbol[into] = np.concatenate(spelled)
        ends = np.searchsorted(word, np.arange(len(words) + 1))
        symbol = symbol.astype("<u4")
        return [symbol[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


class Numbered(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str | None) -> int:
        self[word] = number = len(self)
        return number


def encoder(path: str):
    """A function from texts to (ids with begin and end as packed little-endian integers, decoded text)."""
    model = PieceModel(path)
    ends = [np.array([model.bos], "<u4"), np.array([model.eos], "<u4")]
    known, pieces = Numbered({"": 0, None: 1}), Ragged(ends)

    def encode(texts):
        nonlocal known, pieces
        if len(known) > MAX_CACHED_WORDS:
            known, pieces = Numbered({"": 0, None: 1}), Ragged(ends)
        old, flat, n_words = len(known), [], []
        for text in texts.to_pylist():
            before = len(flat)
            flat.append("")
            if text:
                flat += model.words.findall(" " + text.replace(SPACE, " "))
            flat.append(None)
            n_words.append(len(flat) - before)
        numbers = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
        if len(known) > old:
            pieces.extend(model.merge(list(islice(known, old, None))))
        ids, n_ids = pieces.take(numbers)
        spelled, n_bytes = model.spelling.take(ids)
        id_ends = np.append(0, np.cumsum(n_ids))[np.cumsum([0, *n_words])]
        byte_ends = np.append(0, np.cumsum(n_bytes))[id_ends]
        ids, spelled = ids.tobytes(), spelled.tobytes()
        # The first byte is the space that encoding puts before a text.
        return ([ids[4 * a:4 * b] for a, b in pairwise(id_ends.tolist())],
                [spelled[a + 1:b].decode("utf-8", "replace") for a, b in pairwise(byte_ends.tolist())])

    return encode


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Piece ids and decoded text of every whole text.

    Returns ``id_column``, ``n_tokens``, ``ids`` (begin and end ids included, packed as little-endian
    unsigned 32-bit integers) and ``decoded``, the text those ids spell.  A null or empty text has the
    begin and end ids alone.  Repeated rows are encoded each; other columns are left out, so their
    names cannot clash.  The model file must be readable under ``model_path`` on every executor.
    """
    def make():
        encode = encoder(model_path)

        def apply(keys, texts):
            ids, back = encode(texts)
            return keys, [len(x) // 4 for x in ids], ids, back

        return apply

    kind = docs.schema[id_column].dataType.simpleString()
    return map_columns(docs.select(id_column, text_column),
                       f"`{id_column}` {kind}, n_tokens long, ids binary, decoded string", make, TEXT_BYTES)


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of ids and decoded text, of every document: proof of a stable encoding."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), default_model())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))
