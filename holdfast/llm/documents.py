"""Document table conventions and helpers shared by the text operators.

A table needs an integer ``doc_id`` and a string ``text``. Both are nullable, duplicate rows are
allowed, and other columns may have any name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Operators that rewrite text treat rows with the same id and text as one document.
DOCUMENT_KEY = ["doc_id", "version"]


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def version() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return F.hash("text").alias("version")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only the document id and the sanitized text."""
    return docs.select(doc_id(), sanitized_text())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``body``, evaluating it once per row.

    If inlined into a higher-order function's lambda, it would be evaluated once per element.
    """
    return F.transform(F.array(value), body)[0]


def apply_edits(
    docs: DataFrame,
    edits: DataFrame,
    rewrite: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Return every row of ``docs`` with the columns that ``rewrite(text, edits)`` adds or replaces.

    ``edits`` has at most one row per ``DOCUMENT_KEY`` and an ``edits`` column, which is null for
    unmatched documents after the join. A shuffle hash join on the edits avoids sorting the texts.
    """
    keyed_docs = docs.select(
        F.struct(doc_id(), version()).alias("key"), F.struct("*").alias("row")
    )
    keyed_edits = edits.select(F.struct(*DOCUMENT_KEY).alias("key"), "edits")
    joined_df = keyed_docs.join(keyed_edits.hint("shuffle_hash"), "key", "left")
    updates = rewrite(F.col("row.text").cast("string"), F.col("edits"))
    columns = {
        name: updates.pop(name.lower(), F.col("row")[name]) for name in docs.columns
    }
    return joined_df.select(
        *(value.alias(name) for name, value in (columns | updates).items())
    )
