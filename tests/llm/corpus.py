"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row variant size digest start cut spans statistics block slot lot token ids canonical count"
    " score n_words offset"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_words(rng, count, vocabulary_size=5000):
    return [f"w{rng.randrange(vocabulary_size)}" for _ in range(count)]


def mutate_words(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(
            rng, rng.randrange(1, 3), 10**9
        )
    return words


def edge_case_texts():
    """Return (doc_id, text) pairs with nulls, empty and long texts, Unicode and duplicates."""
    rng = random.Random(0)
    long_text, duplicate_text, other_text = (
        " ".join(random_words(rng, count)) for count in (40_000, 80, 80)
    )
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\v\f\r"),
        (9003, "one"),
        (9004, "ONE"),
        (9005, "Één\u00a0woord 日本語 🙂\x1c\x00"),
        (9006, "één\u00a0woord 日本語 🙂\x1c\x00"),
        (9007, long_text),
        (9008, f"{long_text} and a few more"),
        (9009, "x" * 100_000),
        (9010, "x" * 99_999 + "y"),
        (9011, "again " * 500),
        (9012, "\tagain\n" * 120),
        (9013, duplicate_text),
        (9013, duplicate_text),
        (9014, duplicate_text),
        (9014, other_text),
        (9015, other_text),
        (None, duplicate_text),
        (None, None),
        (-5, "below zero"),
    ]


def documents(spark, pairs, partitions=3):
    rows = [(doc_id, text, None, None, text and len(text)) for doc_id, text in pairs]
    rows = [(*row[:4], row[4] or 0) for row in rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))
