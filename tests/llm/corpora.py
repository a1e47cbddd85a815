"""Synthetic texts and helpers for testing the corpus operators."""

import os
import random

from tillcast.sources.tables import create_local_dataframe

SYLLABLES = "ka lo mi ren tu sha vo pel di an gré ñu os ber it zu fa ne".split()

# Made-up insults.
INSULTS = ["blorgface", "snivelwit", "dungbrain", "quaggot"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul STRASSE straße",
    "no\u00a0break\u2003em\u0085next\x1cunit\x00nul",
    "日本語のテキスト、空白なし。🙂🙂 👩\u200d👩\u200d👧",
    "it's we'll THEY'RE 12345 3.14 <|endoftext|>  two  spaces \n\n\n tail   ",
    "...!!!???",
]


def generate_text(seed, num_words):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def insert_words(text, seed, new_words):
    """Insert words into the text at random positions."""
    rng, words = random.Random(seed), text.split()
    for word in new_words:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def make_documents(spark, texts, partitions=3):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(partitions)


def collect_sorted_by_id(df):
    """Collect the rows sorted by ID, which must be the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def min_reachable_nodes(num_nodes, edges):
    """For each node in ``range(num_nodes)``, return the smallest node in its connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted([labels[left], labels[right]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
