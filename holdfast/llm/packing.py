"""Pack a corpus into training sequences, each with a configurable mixture of sources.

Texts are tokenised once and materialized. The layout is then computed from token counts alone, with
each task filling a range of consecutive sequences. Token ids are shuffled only once, to be sliced.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.frames import join_null_safe, create_small_dataframe
from holdfast.llm import batches
from holdfast.llm.documents import doc_id, sanitized_text
from holdfast.llm.mixture import WeightedRoundRobin
from holdfast.llm.vocabulary import WordCache, read_tokenizer
from holdfast.llm.words import get_bytes_and_offsets, to_binary_array, split_words
from holdfast.operators.ranking import Ordering, with_running_totals
from holdfast.sources.scratch import materialize

_WEIGHT_UNITS = 10**12
_WORDS_PER_CALL = 256
_SPACING_PROBE = " One  two,\tthree's\n\n4 5. "
_PIECE_FIELDS = ["start", "length", "sequence_id", "offset"]


class _Encoder:
    """Wrapper for any ``tokenizers`` model, with no truncation, padding or added special tokens.

    If the model splits on whitespace and discards it, encodings are cached per distinct word.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache = WordCache()
        per_word_ids = [
            token_id for word in _SPACING_PROBE.split() for token_id in self._ids(word)
        ]
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._word_by_word = bool(word_suffix) and per_word_ids == self._ids(
            _SPACING_PROBE
        )
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        offsets = batches.lengths_to_offsets(np.concatenate(lengths))
        return batches.build_list_array(offsets, np.array(ids, np.int32))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by the end id, serialized as ``id_type`` values."""
        if self._word_by_word:
            ids = self._cache.encode(*split_words(texts), self._encode_words)
        else:
            ids = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        lengths = ids.value_lengths().to_numpy()
        terminated_ids = np.insert(
            ids.flatten().to_numpy(), np.cumsum(lengths), self._end_id
        )
        return to_binary_array(
            terminated_ids.astype(self.id_type), batches.lengths_to_offsets(lengths + 1)
        )


def _tokenise(docs: DataFrame, encoder: _Encoder) -> DataFrame:
    """Tokenise and materialize every row, with ``ids``, ``doc_tokens`` and a unique ``row`` key."""
    shared_encoder = batches.share(docs.sparkSession, encoder)

    def encode_batch(batch: pa.RecordBatch) -> batches.Columns:
        ids = shared_encoder.value.encode(batch["text"])
        return {"doc_id": batch["doc_id"], "source": batch["source"], "ids": ids}

    texts = docs.select(doc_id(), F.col("source").cast("string"), sanitized_text())
    return materialize(
        batches.map_text_batches(
            texts, encode_batch, "doc_id long, source string, ids binary"
        )
        .withColumn("doc_tokens", F.expr(f"length(ids) div {encoder.id_type.itemsize}"))
        .withColumn("row", F.monotonically_increasing_id())
    )


def _seeded_random_order(seed: int) -> Ordering:
    return [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "doc_tokens", "row"]


def _with_progress(df: DataFrame, seed: int) -> DataFrame:
    """Add ``progress``, the fraction of its source's tokens emitted when a row is scheduled.

    Sorting by it advances sources that share a queue at the same rate, to within one document.
    Per-source jitter keeps sources with few documents from all being scheduled at the same point.
    """
    jitter = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**20)) / 2**20
    emitted_tokens = F.col("doc_tokens_through") - jitter * F.col("doc_tokens")
    running_totals = with_running_totals(
        df, _seeded_random_order(seed), ["doc_tokens"], within=["source"]
    )
    return running_totals.select(
        *df.columns, (emitted_tokens / F.col("doc_tokens_total")).alias("progress")
    )


def _assign_queues(
    token_counts: DataFrame,
    shares: Mapping[str, float],
    window_size: int,
    max_queues: int,
    seed: int,
) -> tuple[DataFrame, WeightedRoundRobin]:
    """Return the rows with ``queue`` and ``progress`` added, and a scheduler for those queues."""
    source_totals = token_counts.groupBy("source").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    configured_first = F.coalesce(
        F.col("source").isin(list(shares)), F.lit(False)
    ).desc()
    sizes = dict(
        source_totals.orderBy(configured_first, F.desc("tokens"), "source").take(
            max_queues
        )
    )
    overflow_key = object()
    sizes[overflow_key] = (token_counts.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        sizes.values()
    )

    remaining_share = 1 - sum(shares.values())
    remaining_tokens = max(
        1, sum(size for source, size in sizes.items() if source not in shares)
    )
    weights = {
        source: max(
            1,
            round(
                _WEIGHT_UNITS
                * shares.get(source, remaining_share * size / remaining_tokens)
            ),
        )
        for source, size in sizes.items()
    }
    queue_order = sorted(
        sizes, key=lambda source: Fraction(sizes[source], weights[source])
    )
    dedicated_queues = [
        (source, queue)
        for queue, source in enumerate(queue_order)
        if source is not overflow_key
    ]
    queue_lookup = create_small_dataframe(
        token_counts.sparkSession, dedicated_queues, "source string, queue int"
    )
    joined = join_null_safe(token_counts, F.broadcast(queue_lookup), ["source"], "left")
    scheduler = WeightedRoundRobin(
        [sizes[s] for s in queue_order], [weights[s] for s in queue_order], window_size
    )
    queued_docs = joined.filter("queue IS NOT NULL").withColumn("progress", F.lit(0.0))
    if sizes[overflow_key]:
        overflow_docs = joined.filter("queue IS NULL").fillna(
            {"queue": queue_order.index(overflow_key)}
        )
        queued_docs = queued_docs.unionByName(_with_progress(overflow_docs, seed))
    return queued_docs, scheduler


def _compute_piece_layout(
    queued_docs: DataFrame,
    scheduler: WeightedRoundRobin,
    seed: int,
    windows_per_task: int,
) -> DataFrame:
    """Compute the pieces of each ``row``, sorting queues by ``progress`` and then a seeded hash."""
    order = ["progress", *_seeded_random_order(seed)]
    token_ranges = with_running_totals(
        queued_docs, order, ["doc_tokens"], within=["queue"]
    ).selectExpr(
        "row",
        "queue",
        "doc_tokens_through - doc_tokens AS head",
        "doc_tokens_through AS tail",
    )

    def assign_tasks(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
        for batch in partition:
            queues, heads, tails = (
                batch[name].to_pylist() for name in ("queue", "head", "tail")
            )
            first_tasks = (
                np.array(list(map(scheduler.window_of, queues, heads)))
                // windows_per_task
            )
            last_windows = np.array(
                [scheduler.window_of(q, t - 1) for q, t in zip(queues, tails)]
            )
            task_counts = last_windows // windows_per_task - first_tasks + 1
            exploded = batch.take(batches.lengths_to_parent_indices(task_counts))
            columns = dict(zip(exploded.column_names, exploded.columns))
            yield columns | {"task": batches.concat_ranges(first_tasks, task_counts)}

    def fill_windows(group: pa.Table) -> batches.Columns:
        docs_by_queue = defaultdict(list)
        for document in group.sort_by("head").to_pylist():
            docs_by_queue[document["queue"]].append(document)
        first_window = group["task"][0].as_py() * windows_per_task
        windows = range(
            first_window, min(first_window + windows_per_task, scheduler.window_count)
        )
        pieces = []
        for window_id, offset, queue, position, length in scheduler.turns(windows):
            documents = docs_by_queue[queue]
            end = position + length
            doc_index = bisect_right(
                documents, position, key=lambda document: document["tail"]
            )
            while position < end:
                document = documents[doc_index]
                piece_length = min(end, document["tail"]) - position
                start = position - document["head"]
                pieces.append((document["row"], start, piece_length, window_id, offset))
                position = position + piece_length
                offset = offset + piece_length
                doc_index = doc_index + 1
        return dict(
            zip(["row", *_PIECE_FIELDS], np.array(pieces, np.int64).reshape(-1, 5).T)
        )

    task_assignments = batches.map_partitions(
        token_ranges,
        assign_tasks,
        "row long, queue int, head long, tail long, task long",
    )
    schema = "row long, start long, length long, sequence_id long, offset long"
    return batches.map_groups(task_assignments, ["task"], fill_windows, schema)


def _slice_token_ids(
    tokens: DataFrame, layout: DataFrame, id_type: np.dtype
) -> DataFrame:
    """Attach token ids to each piece. Sorted by start, a row's pieces cover its ids exactly."""

    def slice_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for batch in batches.iter_text_slices(partition, "ids"):
            parent_indices = batches.lengths_to_parent_indices(
                pc.list_value_length(batch["pieces"]).to_numpy()
            )
            columns = {
                name: batch[name].take(parent_indices)
                for name in ("doc_id", "source", "doc_tokens")
            }
            columns |= zip(_PIECE_FIELDS, batch["pieces"].flatten().flatten())
            ids = get_bytes_and_offsets(batch["ids"])[0].view(id_type).astype("<u4")
            offsets = batches.lengths_to_offsets(columns["length"].to_numpy())
            yield columns | {"ids": to_binary_array(ids, offsets)}

    pieces = F.sort_array(F.collect_list(F.struct(*_PIECE_FIELDS))).alias("pieces")
    return batches.map_partitions(
        tokens.join(layout.groupBy("row").agg(pieces), "row"),
        slice_partition,
        "doc_id long, source string, doc_tokens long, start long, length long, "
        "sequence_id long, offset long, ids binary",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
    max_queues: int = 256,
    sequences_per_task: int = 256,
) -> DataFrame:
    """Pack documents and return one row per piece. Every sequence except the last is full.

    A piece has ``doc_id``, ``source``, ``doc_tokens``, its ``start`` and ``length`` in the
    document, its ``sequence_id`` and ``offset`` in the sequence, and its ``ids`` as little-endian
    uint32 values. Every document ends with ``end_id``, and every token is in exactly one piece.

    ``shares`` maps sources to their fraction of each sequence. Unlisted sources split the remainder
    in proportion to size, so by default each sequence matches the corpus distribution. When a
    source is exhausted, its share is redistributed. Up to ``max_queues`` sources get a dedicated
    queue: those in ``shares`` first, then the largest. The rest share an overflow queue, which
    preserves their proportions to within about one document.

    A null source is treated as a separate source, and a null or empty text encodes to just
    ``end_id``. Duplicate rows and null ids are packed normally, and other columns are ignored.
    """
    shares = dict(shares or {})
    if min(sequence_length, sequences_per_task) < 1 or len(shares) > max_queues:
        raise ValueError("sizes must be positive, and every named source needs a queue")
    if min(shares.values(), default=1) <= 0 or round(sum(shares.values()), 9) > 1:
        raise ValueError("shares must be positive and add up to at most 1")
    encoder = _Encoder(read_tokenizer(docs.sparkSession, tokenizer_file), end_id)
    tokens = _tokenise(docs, encoder)
    queued_docs, scheduler = _assign_queues(
        tokens.drop("ids"), shares, sequence_length, max_queues, seed
    )
    return _slice_token_ids(
        tokens,
        _compute_piece_layout(queued_docs, scheduler, seed, sequences_per_task),
        encoder.id_type,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``ids`` and the ``piece_offsets`` where attention resets."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )
