"""Removing blocks of lines that occur more than once in a corpus, with built-in functions only.

A rolling hash over the hashes of the last few lines decides where a chunk begins. The decision
depends on nearby content alone, so a block is cut alike wherever it stands in a document.

Near the edges of a block, the cuts also depend on the lines around it. What the repeated chunks
leave is therefore compared in runs that start at every line, which finds short blocks and the ends
of long ones.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import DOCUMENT_KEY, apply_edits, doc_id, let, version
from holdfast.operators.joins import prepare_join_keys, look_up
from holdfast.sources.scratch import materialize

_START = "place.first_line"
_END = "place.first_line + place.n_lines"
_LINE_NUMBERS_SQL = "sequence(first_line, first_line + n_lines - 1)"


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """For each line, a polynomial in the 32-bit hashes of the ``window`` lines that end with it."""
    rolling = hashes
    for lag in range(1, window):
        padded = F.concat(F.array_repeat(F.lit(0).cast("long"), lag), hashes)
        earlier = F.slice(padded, 1, F.size(hashes))
        rolling = F.zip_with(
            rolling, earlier, lambda a, b: F.pmod(a * 48_271 + b, F.lit(2**31 - 1))
        )
    return rolling


def _chunk_starts(
    lines: Column, window: int, min_lines: int, mean_lines: int
) -> Column:
    """The numbers, from 1, of the lines that begin a chunk of at least ``min_lines`` lines."""

    def mark(rolling: Column, index: Column) -> Column:
        chosen = F.pmod(rolling, F.lit(mean_lines - min_lines + 1)) == 0
        fits = index <= F.size(lines) - min_lines
        return F.when((index == 0) | (chosen & fits), "|").otherwise("-")

    hashes = F.transform(lines, lambda line: F.hash(line).cast("long"))
    marks = F.array_join(
        F.transform(let(hashes, lambda h: _rolling_hashes(h, window)), mark), ""
    )
    # Read from left to right, each start cancels those that follow it too closely.
    spaced = F.regexp_replace(
        marks, rf"\|.{{{min_lines - 1}}}", "|" + "-" * (min_lines - 1)
    )
    numbers = F.transform(
        F.split(spaced, ""), lambda sign, index: F.when(sign == "|", index + 1)
    )
    return F.array_compact(numbers)


def _non_blank_line_numbers(lines: Column) -> Column:
    """The numbers, from 1, of the lines that are not blank."""
    numbers = F.transform(
        lines, lambda line, index: F.when(line.rlike(r"\S"), index + 1)
    )
    return F.array_compact(numbers)


def _block_boundary(lines: Column, filled: Column, rank: Column) -> Column:
    """Where a block begins that starts at the filled line of this rank, or else the text's end.

    Blank lines thus belong to the filled line before them, and leading ones to the first.
    """
    number = F.coalesce(F.try_element_at(filled, rank), F.size(lines) + 1)
    return F.when(rank == 1, 1).otherwise(number)


def _join_lines(lines: Column, first: Column, last: Column) -> Column:
    # Unlike ``slice``, this does not copy all of the document's lines for each block.
    own = F.transform(
        F.sequence(first, last), lambda number: F.element_at(lines, number)
    )
    return F.array_join(own, "\n")


def _block_struct(first: Column, end: Column, content: Column) -> Column:
    count = (end - first).alias("n_lines")
    return F.struct(first.alias("first_line"), count, content.alias("content"))


def _extract_blocks(
    docs: DataFrame, min_lines: int, cut: Callable[[Column, Column], Column]
) -> DataFrame:
    """The blocks that ``cut(lines, filled)`` makes of each text with ``min_lines`` filled lines."""

    def blocks(lines: Column) -> Column:
        return let(
            _non_blank_line_numbers(lines),
            lambda f: F.when(F.size(f) >= min_lines, cut(lines, f)),
        )

    all_blocks = let(_split_lines(F.col("text").cast("string")), blocks)
    # The key is taken first. Beside the generator, the whole text would be hashed for each block.
    return (
        docs.select(doc_id(), version(), "text")
        .select(*DOCUMENT_KEY, F.inline_outer(all_blocks))
        .filter("content IS NOT NULL")
        .select(
            F.xxhash64("content").alias("fingerprint"),
            F.struct(*DOCUMENT_KEY, "first_line", "n_lines").alias("place"),
            "content",
        )
    )


def extract_line_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2, mean_lines: int = 3
) -> DataFrame:
    """Chunks of at least ``min_lines`` lines that are not blank. They cover any text with as many.

    Each has its ``content``, a ``fingerprint`` of it, and a ``place`` by which chunks sort in
    corpus order: the document, ``first_line`` and ``n_lines``.
    """
    if window < 1 or not 1 <= min_lines <= mean_lines:
        raise ValueError("need window >= 1 and 1 <= min_lines <= mean_lines")

    def chunks(lines: Column, filled: Column) -> Column:
        def chunk(start: Column, following: Column) -> Column:
            first = _block_boundary(lines, filled, start)
            end = _block_boundary(lines, filled, following)
            return _block_struct(first, end, _join_lines(lines, first, end - 1))

        filled_lines = F.transform(filled, lambda number: F.element_at(lines, number))
        starts = let(
            filled_lines, lambda own: _chunk_starts(own, window, min_lines, mean_lines)
        )
        return let(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), chunk))

    return _extract_blocks(docs, min_lines, chunks)


def _extract_line_windows(docs: DataFrame, min_lines: int) -> DataFrame:
    """Every ``min_lines`` consecutive filled lines, with the columns of ``line_chunks``.

    The blank lines around a run are part of its place, but not of the content that is compared.
    """

    def runs(lines: Column, filled: Column) -> Column:
        def run(start: Column) -> Column:
            following = start + min_lines
            first = F.element_at(filled, start)
            last = F.element_at(filled, following - 1)
            edges = _block_boundary(lines, filled, start), _block_boundary(
                lines, filled, following
            )
            return _block_struct(*edges, _join_lines(lines, first, last))

        return F.transform(F.sequence(F.lit(1), F.size(filled) - min_lines + 1), run)

    return _extract_blocks(docs, min_lines, runs)


def _corpus_position(line: str) -> Column:
    """A line in the document of ``place``, as a value that sorts in corpus order."""
    return F.struct(
        *(f"place.{name}" for name in DOCUMENT_KEY), F.expr(line).alias("line")
    )


def _exclude_covered_blocks(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """The blocks that do not lie wholly within one of the places."""
    covered = places.select(
        F.struct("*").alias("place"), F.explode(F.expr(_LINE_NUMBERS_SQL)).alias("n")
    )
    covered = covered.select(
        _corpus_position("n").alias("covered"), F.expr(_END).alias("covered_end")
    )
    within = (_corpus_position(_START) == F.col("covered")) & (
        F.expr(_END) <= F.col("covered_end")
    )
    return blocks.join(covered, within, "left_anti")


def find_duplicate_blocks(
    blocks: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """The places of the blocks whose bytes equal those of a block that ends before they begin.

    Fingerprints only narrow the search. Copies are counted by partial aggregation and then looked
    up, so a block that fills a third of the corpus is spread over tasks like any other. Blocks
    within the place of a ``known`` copy are left out: they are neither new nor first of their kind.
    """
    repeated = (
        blocks.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    suspects = blocks.join(prepare_join_keys(repeated), "fingerprint", "left_semi")
    suspects = materialize(
        suspects if known is None else _exclude_covered_blocks(suspects, known)
    )
    firsts = suspects.groupBy("content").agg(
        F.min(_corpus_position(_END)).alias("first_end")
    )
    is_later = _corpus_position(_START) >= F.col("first_end")
    return look_up(suspects, firsts, "content").filter(is_later).select("place.*")


def _remove_lines(text: Column, removed: Column) -> dict[str, Column]:
    def remaining(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(1), F.size(lines)), removed)
        return F.array_join(
            F.transform(numbers, lambda number: F.element_at(lines, number)), "\n"
        )

    return {
        "text": F.when(removed.isNull(), text).otherwise(
            let(_split_lines(text), remaining)
        ),
        "n_removed_lines": F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
    }


def remove_repeated_line_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2, mean_lines: int = 3
) -> DataFrame:
    """Every row of ``docs`` with repeated blocks cut from ``text``, and ``n_removed_lines``.

    Lines end at a line feed. A block has ``min_lines`` or more lines that are not blank, and blank
    lines go with the line before them. Every block that stands at an earlier place is cut, in order
    of id; a null id counts as smallest. A single repeated line is no block and stays, as do null
    and empty texts. A document that is all copies ends up empty. Rows that agree in id and text are
    one document and get the same result. Other columns pass through, unless named like the added
    one.
    """
    chunks = materialize(
        find_duplicate_blocks(extract_line_chunks(docs, window, min_lines, mean_lines))
    )
    edits = (
        chunks.unionByName(
            find_duplicate_blocks(_extract_line_windows(docs, min_lines), known=chunks)
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.array_distinct(F.flatten(F.collect_set(F.expr(_LINE_NUMBERS_SQL)))).alias(
                "edits"
            )
        )
    )
    return apply_edits(docs, edits, _remove_lines)
