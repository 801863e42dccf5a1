"""Moderation with many banned words: the time for a message does not grow with their number.

The messages and words are made up for these tests.
"""

import datetime as dt
import re
import time

import pytest

from tributary.functions.text import longest_at_each_place, shared_beginnings
from tributary.operators.moderation import banned_dictionary, censor
from tributary.plans import chat, moderation
from tributary.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 3, 1, 12)
WORDS, MESSAGES = 40_000, 5_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("many-words"))
    rows = {
        "word_events": [(i, f"weed{i:05}", DAY) for i in range(WORDS)],
        "block_events": [(WORDS, "bo", "cy", DAY)],
        "chat_messages": [(WORDS + 1 + i, "ada", "bo", f"pull weed{i:05} and leave the roses by the wall alone", DAY)
                          for i in range(MESSAGES)],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, rows", [
    (moderation.censor_messages, MESSAGES),
    (moderation.recheck_delivered_messages, 0),
    (moderation.moderate_chat, MESSAGES),
    (chat.banned_word_hits, WORDS),
    (moderation.moderate_chat_asof, MESSAGES),
    (chat.moderation_daily_stats, 1),
    (moderation.moderation_outcomes, MESSAGES),
    (moderation.render_moderation_log, MESSAGES),
])
def test_many_banned_words(spark, tables, job, rows):
    start = time.monotonic()
    assert len(job(spark, tables).collect()) == rows
    assert time.monotonic() - start < 20


def test_words_within_words(spark):
    words = ["a", "ab", "abcd", "bc", "b**", "\U0001f600x", "(.", "é", "q" * 40, "q" * 32 + "r"]
    texts = ["abcd abc ab", "xbcd b**", "\U0001f600\U0001f600x (.) été", "q" * 45, "q" * 33 + "r", "nothing", "b" + "a" * 2, ""]
    masked = []
    for text in texts:
        for word in sorted(words, key=lambda word: (-len(word), word.encode())):
            text = text.replace(word, "*" * len(word))
        masked.append(text)
    dictionary = banned_dictionary(spark.createDataFrame(list(enumerate(words)), "seq long, word string"))
    rows = censor(spark.createDataFrame(list(enumerate(texts)), "seq long, text string"), dictionary).orderBy("seq").collect()
    assert [row["text"] for row in rows] == masked


def test_words_by_their_beginnings():
    words = ["ab", "abc", "abd", "abde", "x", "yy"]
    assert shared_beginnings(words, 2) == {"ab": ["ab"], "abc": ["abc"], "abd": ["abd", "abde"], "x": ["x"], "y": ["yy"]}
    assert shared_beginnings(["a" * 40, "a" * 41], 1, 32) == {"a" * 32: ["a" * 40, "a" * 41]}


def test_search_for_many_words_stays_short():
    beginnings = shared_beginnings([f"weed{i:05}" for i in range(WORDS)], 16)
    pattern = longest_at_each_place(beginnings)
    assert re.findall(pattern, "pull weed01234 and weed9") == ["weed0123"]
    assert len(pattern.encode()) < WORDS
