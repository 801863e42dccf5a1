"""Text expressions: masking banned words, UTF-8 decoding, literal counting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_word(text: Column, word: Column) -> Column:
    """Replace every non-overlapping occurrence of ``word``, scanned left to
    right, by one ``*`` per code point of the word.  Literal and case-sensitive."""
    return F.replace(text, word, F.repeat(F.lit("*"), F.char_length(word)))


def censor_text(text: Column, words: Column) -> Column:
    """Apply an ordered array of words to ``text`` one after another.

    Each word works on the result of the previous one.  A null text stays
    null; an empty array leaves the text unchanged.
    """
    return F.aggregate(words, text, lambda acc, w: mask_word(acc, w))


def censor_text_with(text: Column, entries: Column, in_force=None) -> Column:
    """Like :func:`censor_text` over an array of ``struct(.., word, first_seq, stars)``
    entries, keeping only entries for which ``in_force(entry)`` holds; ``stars``
    is the word's mask, one ``*`` per code point."""
    kept = F.filter(entries, in_force) if in_force is not None else entries
    return F.aggregate(kept, text, lambda acc, e: F.replace(acc, e["word"], e["stars"]))


def shared_beginnings(words: Iterable[str], most: int, longest: int = 32) -> dict[str, list[str]]:
    """``words`` by a beginning of each: one that more than ``most`` words share is carried on, up to ``longest`` characters."""
    found, left = {}, [("", list(words))]
    while left:
        start, group = left.pop()
        if start and (len(group) <= most or len(start) == longest):
            found[start] = group
            continue
        longer = defaultdict(list)
        for word in group:
            longer[word[:len(start) + 1]].append(word)
        if start in longer:  # a word that ends here while others go on
            found[start] = longer.pop(start)
        left += longer.items()
    return found


def longest_at_each_place(words: Iterable[str]) -> str:
    """A regular expression that finds, at each place of a text, the longest of ``words`` that starts there.

    It is group 1, and matches may overlap.  The words are written as a tree of their characters, so a place is
    not tried against every word; they should be short, as the tree is as deep as the longest is long.  The
    expression is kept short too, as Spark compares all of it for every text.
    """
    tree = {}
    for word in words:
        node = tree
        for char in word:
            node = node.setdefault(char, {})
        node[""] = {}

    def literal(char: str) -> str:
        return char if char.isalnum() else f"\\x{{{ord(char):x}}}"

    def written(node: dict) -> str:
        ends = [char for char in sorted(node) if char and node[char].keys() == {""}]
        goes_on = [char for char in sorted(node) if char and char not in ends]
        ways = [literal(char) + written(node[char]) for char in goes_on]
        if len(ways) > 6:  # a glance at the range of characters spares most of the ways
            ways = [f"(?=[{literal(goes_on[at])}-{literal(goes_on[at:at + 6][-1])}])(?:{'|'.join(ways[at:at + 6])})"
                    for at in range(0, len(ways), 6)]
        if ends:
            ways.append(f"[{''.join(map(literal, ends))}]")
        if "" in node:
            return f"(?:{'|'.join(ways)})?" if ways else ""
        return ways[0] if len(ways) == 1 else f"(?:{'|'.join(ways)})"

    return f"(?=({written(tree)}))" if tree else "(?!)()"


def count_occurrences(text: Column, word: Column) -> Column:
    """Non-overlapping occurrences of ``word`` in ``text``, counted left to right."""
    masked = F.replace(text, word, F.lit(""))
    return F.floor((F.char_length(text) - F.char_length(masked)) / F.char_length(word)).cast("long")


def decode_utf8(col: Column, empty_as_null: bool = False) -> Column:
    """Bytes read as UTF-8 text; null when not valid UTF-8.

    ``empty_as_null`` turns empty input into null, as wanted for record keys.
    """
    text = F.try_validate_utf8(col.cast("string"))
    if empty_as_null:
        text = F.when(F.length(col) == 0, F.lit(None).cast("string")).otherwise(text)
    return text


def filled(col: Column) -> Column:
    """True when a string column is non-null with at least one character."""
    return F.coalesce(F.length(col) >= 1, F.lit(False))
