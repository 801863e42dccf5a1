"""Chat moderation: validation, block lists, the banned-word dictionary and masking.

Rules are joined to messages, never looked up per row.  Block rules stay a
table of (user, blocked_user) pairs, so Catalyst and adaptive execution pick
the join strategy and split skewed pairs.  The banned-word dictionary is one
global, ordered list; a size check decides whether it travels to the tasks
as one value or is matched against the texts with an equi-join.  Either way a
text meets only the words that share their first characters with it.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import censor_text_with, count_occurrences, filled, longest_at_each_place, shared_beginnings
from tributary.operators.evaluation import spread

CHAT_FIELDS = ("sender", "receiver", "text")

# The inline dictionary travels to every task; beyond this many bytes of
# words the join-based path is used instead.
INLINE_DICTIONARY_MAX_BYTES = 1 << 20
INLINE_DICTIONARY_MAX_WORDS = 50_000


# ---------------------------------------------------------------- validation

def validate_chat(chat: DataFrame) -> DataFrame:
    """Accept a message when sender, receiver and text all have length >= 1.

    White space is content, so ``' '`` passes.  ``failed`` names the failing
    fields in the order sender, receiver, text.
    """
    failed = F.array_compact(F.array(*[
        F.when(~filled(F.col(c)), F.lit(c)) for c in CHAT_FIELDS]))
    return chat.select("seq", (F.size(failed) == 0).alias("accepted"), failed.alias("failed"))


def is_valid_chat() -> Column:
    return filled(F.col("sender")) & filled(F.col("receiver")) & filled(F.col("text"))


def valid_messages(chat: DataFrame) -> DataFrame:
    return chat.where(is_valid_chat())


# ---------------------------------------------------------------- block rules

def block_pairs(blocks: DataFrame) -> DataFrame:
    """Distinct directed pairs with the first ``seq`` each was seen at.

    Repeats collapse in the map-side partial aggregate before the shuffle.
    Null names never match a message, so they are dropped here.
    """
    return (blocks.where(F.col("user").isNotNull() & F.col("blocked_user").isNotNull())
            .groupBy("user", "blocked_user").agg(F.min("seq").alias("first_seq")))


def _block_condition(chat: DataFrame, pairs: DataFrame, asof: bool) -> Column:
    cond = (chat["receiver"] == pairs["user"]) & (chat["sender"] == pairs["blocked_user"])
    if asof:
        cond = cond & (pairs["first_seq"] < chat["seq"])
    return cond


def drop_blocked(chat: DataFrame, blocks: DataFrame, asof: bool = False) -> DataFrame:
    """Messages whose receiver has not blocked their sender.

    Directional and exact.  With ``asof`` a block counts only for messages
    with a larger ``seq`` than the pair's first block.
    """
    pairs = block_pairs(blocks)
    return chat.join(pairs, _block_condition(chat, pairs, asof), "left_anti")


def blocked_messages(chat: DataFrame, blocks: DataFrame, asof: bool = False) -> DataFrame:
    """Messages dropped by a block: one row per message however often the pair was blocked."""
    pairs = block_pairs(blocks)
    return chat.join(pairs, _block_condition(chat, pairs, asof), "left_semi")


def build_blocklists(blocks: DataFrame) -> DataFrame:
    """Per user: sorted distinct blocked users and the first seq of any of the user's rows."""
    return (blocks.where(F.col("user").isNotNull())
            .groupBy("user")
            .agg(F.sort_array(F.collect_set("blocked_user")).alias("blocked"),
                 F.min("seq").alias("first_seq")))


# ---------------------------------------------------------------- dictionary

def build_banned_words(words: DataFrame) -> DataFrame:
    """Distinct non-empty words as stored, with first seq and number of rows."""
    return (words.where(filled(F.col("word")))
            .groupBy("word")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("times")))


def _entry(word: Column, first_seq: Column) -> Column:
    # Ascending struct order gives: longest first (by code points), then binary order.
    # The mask is built once per word here instead of once per word and text.
    return F.struct((-F.char_length(word)).alias("neg_len"), word.alias("word"),
                    first_seq.alias("first_seq"), F.repeat(F.lit("*"), F.char_length(word)).alias("stars"))


# A word is matched to texts on its first ANCHOR code points (all of them
# when shorter): the longer the anchor, the fewer words share it, so a large
# dictionary gives each text few candidates.
ANCHOR = 4
# An inline dictionary is matched on beginnings that at most so many words share.
WORDS_A_BEGINNING = 4
# Lists that the words of an inline dictionary are dealt to, so that few beginnings share one.
SLOTS = 1 << 14


def _grams(text: Column) -> Column:
    """Distinct substrings of 1 to ANCHOR code points of ``text``, plus '' for star words."""
    return F.array_distinct(F.concat(F.array(F.lit("")), *[
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), 1) for size in range(1, ANCHOR + 1)]))


def _word_gram(word: Column) -> Column:
    # Masking only ever writes '*', so a word without '*' can match only where
    # its first code points already stood in the original text.  Words
    # containing '*' may appear after masking and are tried on every text.
    return F.when(F.instr(word, "*") > 0, F.lit("")).otherwise(F.regexp_extract(word, f"(?s)^.{{1,{ANCHOR}}}", 0))


def _slot(gram: Column) -> Column:
    return F.pmod(F.hash(gram), F.lit(SLOTS))


@dataclass(frozen=True)
class Dictionary:
    """The distinct banned words with their first seq, plus how to apply them."""

    words: DataFrame          # word, first_seq
    inline: bool

    def slots(self, near: list[tuple[str, bytes, int]]) -> Column:
        """``near``, words with their first seq by a beginning, as SLOTS lists by the hash of the beginning."""
        spark, word = self.words.sparkSession, F.col("word").cast("string")
        lists = (spark.createDataFrame(near, "beginning string, word binary, first_seq long")
                 .groupBy(_slot(F.col("beginning")).alias("slot"))
                 .agg(F.collect_list(_entry(word, F.col("first_seq"))).alias("entries")))
        every = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
        ordered = F.sort_array(F.collect_list(F.struct("slot", F.coalesce("entries", F.array()).alias("entries"))))
        return every.join(lists, "slot", "left").agg(ordered["entries"]).scalar()

    def held_by(self, msgs: DataFrame, asof: bool = False) -> DataFrame:
        """``msgs`` with ``_words``, the entries of the words that ``text`` holds, in the order of masking.

        The time for a text grows with its length and not with the number of words.  With ``asof``, only words
        in force at its ``seq`` count.  Words that contain ``*`` may appear by masking others, so they always
        come along.  A word may come twice.
        """
        text = F.col("text")
        # As bytes too, since text that is not valid UTF-8 would come back changed.
        rows = {bytes(raw): (word, first_seq) for word, raw, first_seq in
                self.words.select("word", F.col("word").cast("binary"), "first_seq").collect()}
        by_text = defaultdict(list)
        for raw, (word, first_seq) in rows.items():
            by_text[word].append((raw, first_seq))
        beginnings = shared_beginnings([word for word in by_text if "*" not in word], WORDS_A_BEGINNING)
        # Only the longest beginning is found at a place, so it leads to the words of the shorter ones as well.
        near = [(start, *row) for start in beginnings for size in range(1, len(start) + 1)
                for word in beginnings.get(start[:size], ()) for row in by_text[word]]
        starred = [("", *row) for word in by_text if "*" in word for row in by_text[word]]
        slots = F.transform(F.regexp_extract_all(text, F.lit(longest_at_each_place(beginnings)), 1), _slot)
        if starred:
            slots = F.concat(slots, F.array(_slot(F.lit(""))))
        entries = F.flatten(F.transform(F.array_distinct(slots), lambda slot: F.get(F.col("_slots"), slot)))
        held = F.filter(entries, lambda e: F.contains(text, e["word"]) | F.contains(e["word"], F.lit("*"))
                        if starred else F.contains(text, e["word"]))
        if asof:
            held = F.filter(held, lambda e: e["first_seq"] < F.col("seq"))
        return (msgs.withColumn("_slots", self.slots(near + starred))
                .withColumn("_words", F.sort_array(held)).drop("_slots"))


def banned_dictionary(words: DataFrame, max_bytes: int = INLINE_DICTIONARY_MAX_BYTES,
                      max_words: int = INLINE_DICTIONARY_MAX_WORDS) -> Dictionary:
    """Distinct non-empty words with first seq, and whether they are small enough to inline.

    The size check reads one aggregate row; the dictionary itself never
    passes through the driver unless it is under the bound.
    """
    dictionary = (words.where(filled(F.col("word")))
                  .groupBy("word").agg(F.min("seq").alias("first_seq")))
    stats = dictionary.agg(F.count(F.lit(1)).alias("n"),
                           F.coalesce(F.sum(F.octet_length("word")), F.lit(0)).alias("b")).first()
    inline = stats["n"] <= max_words and stats["b"] <= max_bytes
    return Dictionary(dictionary, inline)


def _candidates(msgs: DataFrame, dictionary: Dictionary, asof: bool) -> DataFrame:
    """(seq, ordered candidate words) by an equi-join on text grams; exact superset of matches."""
    grams = msgs.select("seq", F.explode(_grams(F.col("text"))).alias("gram"))
    words = dictionary.words.select("word", "first_seq", _word_gram(F.col("word")).alias("gram"))
    cand = grams.join(words, "gram")
    if asof:
        cand = cand.where(F.col("first_seq") < F.col("seq"))
    return cand.groupBy("seq").agg(
        F.sort_array(F.collect_list(_entry(F.col("word"), F.col("first_seq")))).alias("_words"))


def censor(msgs: DataFrame, dictionary: Dictionary, asof: bool = False,
           out_col: str = "text", only: Column | None = None) -> DataFrame:
    """Mask ``text`` of every row with the dictionary (in force at its ``seq`` when ``asof``).

    With ``only``, rows failing that condition get a null ``out_col`` and
    cost no masking work.
    """
    if dictionary.inline:
        masked = censor_text_with(F.col("text"), F.col("_words"))
        return (dictionary.held_by(msgs, asof)
                .withColumn(out_col, masked if only is None else F.when(only, masked)).drop("_words"))
    todo = msgs.where(F.col("text").isNotNull())
    if only is not None:
        todo = todo.where(only)
    cand = _candidates(todo, dictionary, asof)
    joined = msgs.join(cand, "seq", "left")
    # Masking only writes '*', so a word without '*' that is absent from the
    # original text can never match; such candidates are dropped up front.
    present = F.filter(F.coalesce(F.col("_words"), F.array()),
                       lambda e: (F.instr(F.col("text"), e["word"]) > 0) | (F.instr(e["word"], "*") > 0))
    masked = censor_text_with(F.col("text"), present)
    if only is not None:
        masked = F.when(only, masked)
    return joined.withColumn(out_col, masked).drop("_words")


def word_matches(msgs: DataFrame, dictionary: Dictionary) -> DataFrame:
    """(seq, word, occurrences) for every dictionary word found in a message's text."""
    if dictionary.inline:
        pairs = (dictionary.held_by(msgs.select("seq", "text"))
                 # Outer, as a plain explode first filters on the size and so searches each text again.
                 .select("seq", "text", F.explode_outer(F.array_distinct("_words.word")).alias("word")))
    else:
        cand = _candidates(msgs.where(F.col("text").isNotNull()), dictionary, False)
        pairs = (msgs.select("seq", "text").join(cand, "seq")
                 .select("seq", "text", F.explode("_words").alias("e"))
                 .select("seq", "text", F.col("e.word").alias("word")))
    return (pairs.where(F.instr(F.col("text"), F.col("word")) > 0)
            .select("seq", "word", count_occurrences(F.col("text"), F.col("word")).alias("occurrences")))


def censor_messages(chat: DataFrame, words: DataFrame) -> DataFrame:
    """Every message masked with the words in force when it arrived; ``masked`` flags changes."""
    out = censor(spread(chat.select("seq", "text")), banned_dictionary(words), asof=True,
                 out_col="masked_text")
    return out.select("seq", F.col("masked_text").alias("text"),
                      F.coalesce(F.col("masked_text") != F.col("text"), F.lit(False)).alias("masked"))


# ---------------------------------------------------------------- the pipeline

def moderate(chat: DataFrame, blocks: DataFrame, words: DataFrame, asof: bool = False) -> DataFrame:
    """Deliverable messages: valid, not blocked, text masked.

    The block check runs before masking, so masking only touches messages
    that will be delivered.  With ``asof`` every rule applies only to
    messages with a larger ``seq`` than the rule's first appearance.
    """
    msgs = valid_messages(spread(chat.select("seq", "sender", "receiver", "text")))
    kept = drop_blocked(msgs, blocks, asof=asof)
    return censor(kept, banned_dictionary(words), asof=asof).select("seq", "sender", "receiver", "text")


def moderation_outcomes(chat: DataFrame, blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Every message with its outcome under snapshot rules.

    Columns: the chat columns, ``outcome`` (invalid, blocked or delivered),
    ``delivered_text`` (masked text for delivered rows) and ``masked``.
    One left join marks blocked pairs, so the table is read once.
    """
    pairs = block_pairs(blocks).select(F.col("user").alias("_u"), F.col("blocked_user").alias("_b"),
                                       F.lit(True).alias("_blocked"))
    chat = spread(chat)
    marked = chat.join(pairs, (chat["receiver"] == pairs["_u"]) & (chat["sender"] == pairs["_b"]), "left")
    outcome = (F.when(~is_valid_chat(), F.lit("invalid"))
               .when(F.col("_blocked"), F.lit("blocked"))
               .otherwise(F.lit("delivered")))
    marked = marked.withColumn("outcome", outcome).drop("_u", "_b", "_blocked")
    delivered = F.col("outcome") == "delivered"
    out = censor(marked, banned_dictionary(words), out_col="delivered_text", only=delivered)
    return out.withColumn("masked", F.coalesce(F.col("delivered_text") != F.col("text"), F.lit(False)))
