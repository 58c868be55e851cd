"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from ledgerkit.session import local_frame

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "an ber ch de en fo gu hi is jo ka le mé no or pa qui ra st tu ul ve wa yo zü".split()
# Column names that operators use themselves, plus one that needs quoting.
CLASHING_NAMES = (
    "id class label key row host document bucket turn span lines words kept score flagged n_tokens "
    "n_words token_ids pii_spans candidate value features content payload point left a.b"
).split()


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(num_words, seed, line_words=20):
    """Generate ``num_words`` words of text, with one sentence per line."""
    sampled_words = words(num_words, seed)
    lines = (
        sampled_words[start : start + line_words]
        for start in range(0, num_words, line_words)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c \n",
    "one",
    "日本語のテキスト 😀 naïve café\x00\x01 ﻿İstanbul",
    "a" * 30_000,
    "x\n" * 5_000,
    generate_prose(60_000, "very long"),
    generate_prose(40, "repeated"),
]


def documents(spark, texts, sources=None):
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, (text, source) in enumerate(
            zip(texts, sources or ["web"] * len(texts))
        )
    ]
    return local_frame(spark, rows, DOCUMENT_COLUMNS).coalesce(2)


def with_clashing_columns(df):
    names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns({name: F.lit("mine") for name in names})


def collect_sorted_by_id(df, id_column="doc_id"):
    """Collect the rows as dictionaries, sorted by id with nulls last."""
    return df.toArrow().sort_by(id_column).to_pylist()


def assert_other_columns_preserved(rows, *output_columns):
    for row in rows:
        assert all(
            row[name] == "mine" for name in CLASHING_NAMES if name not in output_columns
        )
        assert all(row[name] != "mine" for name in output_columns)


def label_connected_components(num_nodes, edges):
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        old, new = max(labels[src], labels[dst]), min(labels[src], labels[dst])
        labels = (
            [new if label == old else label for label in labels]
            if old != new
            else labels
        )
    return labels
