"""Helpers for building small test corpora. All text and vectors are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq

from holdfast.frames import create_small_dataframe

_SYLLABLES = "ba do fi gu ka le mo ni pé ra su to vi we zö".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key node other version edits score kept count ids digest queue cell block".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n\n",
    "x",
    "İ ẞ ǅ Σας",
    "你好，世界。",
    "a\u00a0 b\u2003\u2003c \x1c d\x00",
]


def generate_text(seed, num_words):
    """Generate random text in which repeated word sequences are very unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema).repartition(3)
    )


def embeddings(spark, rows):
    records = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v, label)
        for vec_id, v, label in rows
    ]
    return documents(spark, records, "vec_id long, embedding array<double>, label int")


def stored(source, table_name):
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
