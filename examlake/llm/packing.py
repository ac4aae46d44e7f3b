"""Pack documents into training sequences that each match the target source mixture.

Each source is treated as a token queue. A document's offset in its queue determines its windows, so
token ids are shuffled only once, into equal-sized shards, regardless of source or document size.
"""

from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from examlake.llm.arrays import iter_chunk_slices
from examlake.llm.documents import sum_by_source, text_or_empty
from examlake.llm.round_robin import WeightedRoundRobin
from examlake.llm.tokens import TokenEncoder
from examlake.operators.joins import join_lookup
from examlake.shipping import register_module_by_value
from examlake.workspace import checkpoint_with_metrics, scratch_table

register_module_by_value(__name__)

_TEXT_BYTES_PER_CHUNK = 8 * 1024 * 1024
_DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "place": pa.int64(),
    "doc_tokens": pa.int64(),
}
_TOKENIZED_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, "task": pa.int32(), "ids": pa.binary()}
)
_SHARDED_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, "shard": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)
_PIECE_TYPE = pa.struct(
    {
        **_DOCUMENT_FIELDS,
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    end_id: int = 2,
    pad_id: int = 0,
    windows_per_shard: int = 64,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``window`` tokens.

    Returns one row per sequence: ``sequence_id`` (zero-based), ``n_tokens``, ``input_ids`` and ``pieces``.

    Each sequence mixes sources according to ``weights``, which default to the corpus proportions. When a
    source is exhausted, its share is redistributed, so every token is packed exactly once. Only the last
    sequence can be short; it is padded to ``window`` unless its length is a power of two.

    ``input_ids`` holds little-endian uint32 token ids. Each piece maps ``length`` tokens, beginning at
    ``start`` in a document, to ``offset`` in the sequence. ``doc_tokens`` is the document's token count,
    including the trailing ``end_id``. Input order is preserved within each source. Every row is packed,
    even with null or empty text, a null source or a duplicate id; ``source`` and ``place`` (the offset
    in that source's queue) distinguish duplicate rows.
    """
    sc = docs.sparkSession.sparkContext
    encoder = TokenEncoder(tokenizer_path, end_id)
    texts = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        text_or_empty().alias("text"),
    )
    tokenize = partial(_tokenize_batches, encoder=sc.broadcast(encoder))
    tokenized = scratch_table(
        texts.mapInArrow(tokenize, from_arrow_schema(_TOKENIZED_SCHEMA))
    )

    # Aggregate first so the window function sees one row per source and task, not per document.
    task_totals = tokenized.groupBy("source", "task").agg(
        F.sum("doc_tokens").alias("n")
    )
    task_offset = F.sum("n").over(Window.partitionBy("source").orderBy("task")) - col(
        "n"
    )
    task_totals = checkpoint_with_metrics(task_totals.withColumn("ahead", task_offset))
    queued = join_lookup(tokenized, task_totals, ["source", "task"])
    queued = queued.withColumn("place", col("ahead") + col("place")).select(
        *_DOCUMENT_FIELDS, "ids"
    )

    sizes = sum_by_source(task_totals.frame, "n")
    source_weights = sizes if weights is None else weights
    scheduler = WeightedRoundRobin(
        list(sizes.values()),
        [source_weights.get(source, 0) for source in sizes],
        window,
    )
    layout = sc.broadcast(
        _ShardLayout(
            scheduler, list(sizes), windows_per_shard, window, pad_id, encoder.dtype
        )
    )
    return (
        queued.mapInArrow(
            lambda batches: layout.value.cut(batches),
            from_arrow_schema(_SHARDED_SCHEMA),
        )
        .groupBy("shard")
        .applyInArrow(
            lambda parts: layout.value.fill(parts), from_arrow_schema(_SEQUENCE_SCHEMA)
        )
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and record its task-local token offset within its source."""
    tokens_by_source = Counter()
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _TEXT_BYTES_PER_CHUNK):
            docs = batch[chunk]
            ids = encoder.value.encode(docs["text"])
            lengths = (
                pc.binary_length(ids).to_numpy() // encoder.value.dtype.itemsize
            ).tolist()
            offsets = []
            for source, length in zip(docs["source"].to_pylist(), lengths):
                offsets.append(tokens_by_source[source])
                tokens_by_source[source] += length
            columns = [
                docs["doc_id"],
                docs["source"],
                offsets,
                lengths,
                [partition_id] * len(docs),
                ids,
            ]
            yield pa.record_batch(columns, schema=_TOKENIZED_SCHEMA)


class _ShardLayout:
    """Groups consecutive windows into shards, each packed by a single task."""

    def __init__(
        self,
        scheduler: WeightedRoundRobin,
        sources: list,
        n_windows: int,
        window: int,
        pad_id: int,
        dtype: np.dtype,
    ):
        self._turns = scheduler
        self._sources = sources
        self._n_windows = n_windows
        self._window = window
        self._pad_id = pad_id
        self._dtype = dtype

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each document at the shard boundaries of its source's queue."""
        queue_by_source = {source: queue for queue, source in enumerate(self._sources)}
        shards = range(self._turns.n_windows // self._n_windows + 1)
        itemsize = self._dtype.itemsize

        @lru_cache(maxsize=min(4096, 4_000_000 // max(len(queue_by_source), 1)))
        def get_shard_offsets(shard: int) -> np.ndarray:
            return self._turns.served_before(shard * self._n_windows)

        def split_document(doc: dict) -> Iterator[dict]:
            queue, start = queue_by_source[doc["source"]], 0
            while start < doc["doc_tokens"]:
                shard = (
                    bisect_right(
                        shards,
                        doc["place"] + start,
                        key=lambda i: get_shard_offsets(i)[queue],
                    )
                    - 1
                )
                end = int(get_shard_offsets(shard + 1)[queue]) - doc["place"]
                yield {
                    **doc,
                    "shard": shard,
                    "start": start,
                    "ids": doc["ids"][start * itemsize : end * itemsize],
                }
                start = end

        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"]):
                parts = [
                    part
                    for doc in batch[chunk].to_pylist()
                    for part in split_document(doc)
                ]
                yield pa.RecordBatch.from_pylist(parts, _SHARDED_SCHEMA)

    def fill(self, parts: pa.Table) -> pa.Table:
        """Pack one shard's sequences, resuming the round-robin with the deficits left by earlier shards."""
        queues = defaultdict(deque)
        for part in parts.sort_by("place").to_pylist():
            doc_fields = tuple(part[name] for name in _DOCUMENT_FIELDS)
            queues[part["source"]].append(
                (doc_fields, part["start"], np.frombuffer(part["ids"], self._dtype))
            )
        first_window = parts["shard"][0].as_py() * self._n_windows
        windows = zip(
            range(first_window, first_window + self._n_windows),
            self._turns.shares_from(first_window),
        )
        sequences = [
            {"sequence_id": sequence_id, **self._serve(queues, quotas)}
            for sequence_id, quotas in windows
        ]
        return pa.Table.from_pylist(sequences, _SEQUENCE_SCHEMA)

    def _serve(self, queues: Mapping[str | None, deque], quotas: np.ndarray) -> dict:
        sequence = np.full(self._window, self._pad_id, "<u4")
        pieces = []
        offset = 0
        for source_index in np.flatnonzero(quotas).tolist():
            queue = queues[self._sources[source_index]]
            quota_end = offset + int(quotas[source_index])
            while offset < quota_end:
                doc_fields, start, ids = queue.popleft()
                length = min(len(ids), quota_end - offset)
                if length < len(ids):
                    queue.appendleft((doc_fields, start + length, ids[length:]))
                sequence[offset : offset + length] = ids[:length]
                pieces.append((*doc_fields, start, length, offset))
                offset += length
        input_ids = sequence[:offset] if offset.bit_count() == 1 else sequence
        return {"n_tokens": offset, "input_ids": input_ids.tobytes(), "pieces": pieces}
