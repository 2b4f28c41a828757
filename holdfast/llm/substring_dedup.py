"""Deduplicate passages across a corpus using content-defined chunking.

A gear hash over the last 16 bytes determines chunk boundaries (Xia et al., "FastCDC", 2016). An
insertion therefore shifts only nearby boundaries, and the rest of a duplicate passage yields the
same chunks as the original. Only chunk digests and positions are shuffled to find duplicates.

A chunk is only a few words long, so it is likely to recur by chance in a large corpus. Consecutive
chunks are therefore hashed together, in chains of at least the minimum passage length. This ensures
that any removed text appears verbatim at an earlier position, regardless of corpus size.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm import batches
from holdfast.llm.documents import DOCUMENT_KEY, apply_edits, doc_id, let, version
from holdfast.llm.words import get_bytes_and_offsets, splitmix64, sorted_distinct

_HASH_BITS = 16
GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# A cut point requires these hash bits to be 0. Most fall after whitespace, keeping words intact,
# while the strict mask still splits text without spaces. Chunks of prose average about 28 bytes.
_WORD_START_MASK = 0xC000
_CHARACTER_MASK = 0xFF00
_MULTIBYTE_CHARACTER_MASK = 0xE000
_MIN_CHUNK_BYTES = 8
# A window of this size with no mask match is split at its minimum hash. Must be a power of two.
_MAX_UNCUT_BYTES = 64


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, using window doubling."""
    hashes, window = GEAR_TABLE[data], 1
    while window < _HASH_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _find_window_minima(ranks: np.ndarray) -> np.ndarray:
    """Return positions with the minimum rank in any ``_MAX_UNCUT_BYTES`` window, including ties."""
    minima = ranks.copy()
    widths = [1 << bit for bit in range(_MAX_UNCUT_BYTES.bit_length() - 1)]
    for width in widths:
        minima[:-width] = np.minimum(minima[:-width], minima[width:])
    for width in widths:
        minima[width:] = np.maximum(minima[width:], minima[:-width])
    return np.flatnonzero(ranks == minima)


def _enforce_min_chunk_size(cut_points: np.ndarray) -> np.ndarray:
    """Keep only cut points at least ``_MIN_CHUNK_BYTES`` after the previous retained one."""
    keep_mask = np.append(np.diff(cut_points, prepend=0) >= _MIN_CHUNK_BYTES, True)
    # Each retained cut point determines the next. Pointer jumping resolves dense runs in few steps.
    successors = np.append(
        np.searchsorted(cut_points, cut_points + _MIN_CHUNK_BYTES), len(cut_points)
    )
    while not keep_mask[reachable := successors[keep_mask]].all():
        keep_mask[reachable], successors = True, successors[successors]
    return cut_points[keep_mask[:-1]]


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all chunks in concatenated texts, never splitting a character.

    Repetitive text has few distinct hashes, and possibly none that match a mask. It is then split
    at the minimum hash, so every chunk is shorter than ``_MAX_UNCUT_BYTES + _MIN_CHUNK_BYTES``.
    """
    hashes = gear_hashes(data)[:-1]
    prev_bytes = data[:-1]
    next_bytes = data[1:]
    is_char_boundary = next_bytes & 0xC0 != 0x80
    is_candidate = (prev_bytes <= ord(" ")) & (hashes & _WORD_START_MASK == 0)
    is_candidate |= (next_bytes >= 0xE0) & (hashes & _MULTIBYTE_CHARACTER_MASK == 0)
    is_candidate |= is_char_boundary & (hashes & _CHARACTER_MASK == 0)
    ranks = np.zeros(len(data) + 1, np.int32)
    ineligible_rank = np.int32(1 << _HASH_BITS)
    ranks[1:-1] = np.where(
        is_candidate, -1, np.where(is_char_boundary, hashes, ineligible_rank)
    )
    # Near the start of a text, the rolling hash still includes bytes from the previous text.
    ranks.put(offsets[:, None] + np.arange(_HASH_BITS), ineligible_rank, mode="clip")
    ranks[offsets] = -1
    cut_points = _find_window_minima(ranks)
    cut_points = cut_points[
        cut_points - offsets[np.searchsorted(offsets, cut_points, "right") - 1]
        >= _HASH_BITS
    ]
    return sorted_distinct(
        np.concatenate([_enforce_min_chunk_size(cut_points), offsets])
    )


def find_chunk_chains(
    bounds: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start and end offsets of the chains in concatenated texts, in ascending order.

    A chain is the shortest run of chunks in one text that spans at least ``min_bytes``. One starts
    at every chunk, and one ends at the end of the text, so a fully duplicated text is fully removed.
    """
    chunk_indices = np.arange(len(bounds) - 1)
    text_ends = np.searchsorted(bounds, offsets[1:])
    start_indices = np.append(
        chunk_indices, np.searchsorted(bounds, offsets[1:] - min_bytes, "right") - 1
    )
    end_indices = np.append(np.searchsorted(bounds, bounds[:-1] + min_bytes), text_ends)
    in_same_text = np.searchsorted(
        text_ends, start_indices, "right"
    ) == np.searchsorted(text_ends, end_indices)
    chain_keys = sorted_distinct(
        (start_indices * len(bounds) + end_indices)[in_same_text & (start_indices >= 0)]
    )
    return bounds[chain_keys // len(bounds)], bounds[chain_keys % len(bounds)]


def _hash_chains(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    chains = (
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chains), np.uint64).view(np.int64)


def _extract_slice_chains(batch: pa.RecordBatch, min_bytes: int) -> batches.Columns:
    """Extract a batch's chains, flagging duplicates of an earlier chain in the batch as ``seen``."""
    sort_keys = [(name, "ascending") for name in DOCUMENT_KEY]
    keys = pa.table(batch.select(DOCUMENT_KEY)).append_column(
        "row", [np.arange(len(batch))]
    )
    distinct_keys = keys.group_by(DOCUMENT_KEY, use_threads=False).aggregate(
        [("row", "min")]
    )
    batch = batch.take(distinct_keys.sort_by(sort_keys)["row_min"].combine_chunks())
    data, offsets = get_bytes_and_offsets(batch["text"])
    starts, ends = find_chunk_chains(
        find_chunk_boundaries(data, offsets), offsets, min_bytes
    )
    digests = _hash_chains(data.tobytes(), starts, ends)
    digest_codes = pa.array(digests).dictionary_encode().indices.to_numpy()
    parent_indices = np.searchsorted(offsets, starts, "right") - 1
    return {
        "doc_id": batch["doc_id"].take(parent_indices),
        "version": batch["version"].take(parent_indices),
        "start": starts - offsets[parent_indices],
        "length": ends - starts,
        "digest": digests,
        "seen": np.diff(np.maximum.accumulate(digest_codes), prepend=-1) == 0,
    }


def _find_duplicate_chains(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return chains with the same digest and length as an earlier chain.

    To avoid skew, only a chain's first occurrence in each batch is shuffled by digest. The rest
    are salted by document key and offset.
    """
    texts = docs.filter("text IS NOT NULL").select(
        doc_id(), version(), F.col("text").cast("binary")
    )
    schema = (
        "doc_id long, version int, start int, length int, digest long, seen boolean"
    )
    chains = batches.map_text_batches(
        texts, lambda batch: _extract_slice_chains(batch, min_bytes), schema
    )
    salt = F.xxhash64(*DOCUMENT_KEY, "start")
    salted = chains.withColumn(
        "digest", F.when(F.col("seen"), salt).otherwise(F.col("digest"))
    )
    digest_window = Window.partitionBy("digest", "length", "seen").orderBy(
        F.asc_nulls_last("doc_id"), "version", "start"
    )
    return salted.withColumn("copy", F.rank().over(digest_window)).filter(
        "seen OR copy > 1"
    )


def find_duplicate_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return the merged spans covered by duplicate chains, as ``start`` and ``end``.

    Offsets are zero-based UTF-8 bytes, and ``end`` is exclusive.
    """
    if min_bytes < 1:
        raise ValueError("need min_bytes >= 1")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "length")
    end = F.col("start") + F.col("length")
    return (
        _find_duplicate_chains(docs, min_bytes)
        .withColumn("after_gap", F.col("start") > F.lag(end).over(doc_window))
        .withColumn("stretch", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(F.min("start").alias("start"), F.max(end).alias("end"))
        .drop("stretch")
    )


def _remove_spans(text: Column, spans: Column) -> dict[str, Column]:
    def concat_remaining_text(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(data)))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "")

    removed_spans = F.coalesce(spans, F.array())
    return {
        "text": F.when(spans.isNull(), text).otherwise(
            let(text.cast("binary"), concat_remaining_text)
        ),
        "removed_spans": removed_spans,
        "n_removed_bytes": F.aggregate(
            removed_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    }


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping every row of ``docs``.

    Adds ``removed_spans`` and ``n_removed_bytes``. The first occurrence in the document with the
    smallest id is kept; null ids sort last. Only whole chunks are removed, so a few words may remain
    at either end of a duplicate. Duplicates shorter than ``min_bytes``, mostly common phrases, are
    kept. Null and empty texts are unchanged. Rows with the same id and text count as one document
    and get the same result. Other columns pass through unless their names match the added columns.
    """
    spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    edits = (
        find_duplicate_spans(docs, min_bytes)
        .groupBy(*DOCUMENT_KEY)
        .agg(spans.alias("edits"))
    )
    return apply_edits(docs, edits, _remove_spans)
