"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

All training n-grams are counted, without pruning. Tasks compute partial counts, which are shuffled
into shards of bounded size, each of which builds its own part of the filter. A model of up to
``BROADCAST_BYTES`` is broadcast, so scoring needs no shuffle. A larger model stays sharded, and each
text chunk's distinct n-grams are shuffled to the shards for lookup. Both strategies give the same scores.

Tokens are ASCII-lowercased words, with one end token after each text.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero
from tillwise.llm.arrays import (
    to_binary_array,
    extend_ngram_hashes,
    to_list_array,
    lengths_to_offsets,
    positions_in_sequences,
    starts_run,
    from_binary_array,
)
from tillwise.llm.batches import (
    Batches,
    map_batches,
    map_text_chunks,
    sanitize_text,
    iter_chunk_slices,
    split_batches_by_key,
)
from tillwise.llm.bloom import (
    LogFrequencyFilter,
    dequantize_counts,
    build_filter_bits,
    assign_shards,
    truncate_keys,
)
from tillwise.llm.words import Words, hash_strings
from tillwise.session import get_shuffle_partitions, temporary_settings
from tillwise.sources.scratch import write_scratch_table, working_tables

BROADCAST_BYTES = 128 * 1024 * 1024
TEXT_BYTES_PER_SHARD = 32 * 1024 * 1024
# Number of n-gram occurrences a task buffers before emitting partial counts.
PENDING_GRAMS = 4_000_000
# Maximum interpolation weight of a history against the next lower order, and the count that gives half that weight.
HISTORY_WEIGHT = 0.7
HALF_WEIGHT_COUNT = 10

_END = hash_strings(pa.array(["\n"]))
# Roles of the rows shuffled to a shard: shard data, word lookup request, or higher-order n-gram lookup request.
_SHARD, _WORDS, _GRAMS = range(3)
# Spark's default batch size assumes thousands of small rows, but each chunk or shard is a single large row.
_FOR_LARGE_ROWS = {"spark.sql.parquet.columnarReaderBatchSize": 4}
# Per-shard arrays: filter bits, and sorted word hashes with their exact counts. Most counts fit in a byte.
_SHARD_ARRAYS = {
    "bits": np.uint8,
    "rare_words": np.uint64,
    "rare_counts": np.uint8,
    "frequent_words": np.uint64,
    "frequent_counts": np.int64,
}
_MOST_IF_RARE = np.iinfo(np.uint8).max
_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class ModelStats:
    """A model's n-gram order and its total and distinct training token counts."""

    order: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` has one row per non-empty shard, with its filter bits and exact unigram counts."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    totals: ModelStats


def train_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Count every row's n-grams of up to ``order`` tokens. A null text contributes only its end token."""
    texts = docs.select(sanitize_text().alias("text"))
    n_bytes = texts.agg(sum_or_zero(F.octet_length("text"))).first()[0]
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_shards = max(math.ceil(n_bytes * order / TEXT_BYTES_PER_SHARD), 1)

    def count_ngrams(batches: Batches) -> Batches:
        pending: list[_TokenizedChunk] = []
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                pending.append(_TokenizedChunk(batch["text"][chunk_slice], order))
                if (
                    sum(len(tokens.entries) for tokens in pending) * order
                    >= PENDING_GRAMS
                ):
                    yield from _compute_partial_counts(pending, n_shards)
                    pending = []
        if pending:
            yield from _compute_partial_counts(pending, n_shards)

    partial_counts = map_batches(
        texts, count_ngrams, "shard int, are_words boolean, keys binary, counts binary"
    )
    schema = "shard int, n_tokens bigint, n_distinct bigint, " + ", ".join(
        f"{name} binary" for name in _SHARD_ARRAYS
    )
    by_shard = partial_counts.repartitionById(
        min(n_shards, n_partitions), "shard"
    ).groupBy("shard")
    shards = write_scratch_table(by_shard.applyInArrow(_build_shard, schema))
    shard_bytes = sum(map(F.length, _SHARD_ARRAYS))
    n_bytes, *totals = shards.agg(
        *map(sum_or_zero, (shard_bytes, "n_tokens", "n_distinct"))
    ).first()
    return LanguageModel(shards, n_shards, n_bytes, ModelStats(order, *totals))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of scores per input row, even for null or duplicate ids. Null texts are treated as empty.

    ``score`` is the text's log10 probability under the model, which interpolates each n-gram's conditional
    frequency with the lower-order probability, down to add-one smoothed unigrams. ``base_score`` uses only
    add-one unigrams with exact counts. Of the ``n_tokens`` tokens, ``n_known`` were seen in training.
    A model trained on an empty corpus assigns every token probability 1.
    """
    if model.n_bytes > BROADCAST_BYTES:
        return _score_by_shuffle(docs, model)
    totals = model.totals
    shards = model.shards.orderBy("shard").toLocalIterator()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _ShardedCounts(shards, model.n_shards)
    )

    def score_chunk(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        tokens = _TokenizedChunk(texts, totals.order)
        counts = broadcast_counts.value
        keys, inverse = np.unique(
            np.append(tokens.words, tokens.grams()), return_inverse=True
        )
        return tokens.scores(
            ids, counts.filter.levels(keys)[inverse], counts.exact(tokens.words), totals
        )

    return map_text_chunks(docs, score_chunk, _SCORES)


class _TokenizedChunk:
    """A chunk's tokens, stored as indices (``entries``) into hashed ``words``, and its higher-order n-gram hashes.

    An end token also precedes each text and serves as the history of its first word.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = Words.of(pc.ascii_lower(texts))
        self.counts = words.counts + 1
        self.words = np.append(hash_strings(words.vocabulary), _END)
        self.entries = np.insert(
            words.entries, np.cumsum(words.counts), len(words.vocabulary)
        )
        positions = positions_in_sequences(self.counts)
        token_hashes = ngrams = np.append(_END, self.words[self.entries])
        # For each order from 2 up: the index of each n-gram's last token, and the n-gram's hash.
        self.longer: list[tuple[np.ndarray, np.ndarray]] = []
        for length in range(2, order + 1):
            ngrams = extend_ngram_hashes(np.roll(ngrams, 1), token_hashes)
            ends = np.flatnonzero(positions >= length - 2)
            self.longer.append((ends, ngrams[ends + 1]))

    def grams(self) -> np.ndarray:
        return np.concatenate([self.words[:0], *(ngrams for _, ngrams in self.longer)])

    def scores(
        self,
        ids: pa.Array,
        levels: np.ndarray,
        exact_counts: np.ndarray,
        totals: ModelStats,
    ) -> pa.RecordBatch:
        """Score each text from the filter's ``levels`` (words first, then n-grams) and the words' ``exact_counts``."""
        sizes = [len(self.words), *(len(ends) for ends, _ in self.longer)]
        word_counts, *ngram_counts = np.split(
            dequantize_counts(levels), np.cumsum(sizes)[:-1]
        )
        # A false positive on a frequent word would bias nearly every score, so its exact level overrides the filter.
        word_counts = np.where(
            exact_counts > _MOST_IF_RARE,
            dequantize_counts(np.frexp(exact_counts)[1]),
            word_counts,
        )
        add_one_total = totals.n_tokens + totals.n_distinct + 1
        lower_order_counts = np.minimum(word_counts, totals.n_tokens)[self.entries]
        probabilities = (lower_order_counts + 1) / add_one_total
        for (ends, _), counts in zip(self.longer, ngram_counts):
            # Index -1 wraps to the chunk's final end token, equivalent to the one preceding the first text.
            history_counts = lower_order_counts[ends - 1]
            # An n-gram cannot be more frequent than its prefix or suffix; clamping corrects most false positives.
            counts = np.minimum(
                counts, np.minimum(history_counts, lower_order_counts[ends])
            )
            weights = HISTORY_WEIGHT / (history_counts + HALF_WEIGHT_COUNT)
            probabilities[ends] = (
                weights * counts + (1 - weights * history_counts) * probabilities[ends]
            )
            lower_order_counts[ends] = counts

        starts = np.cumsum(self.counts) - self.counts
        return pa.record_batch(
            {
                "doc_id": ids,
                "n_tokens": self.counts,
                "n_known": np.add.reduceat(
                    (exact_counts > 0)[self.entries], starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    np.log10((exact_counts + 1) / add_one_total)[self.entries], starts
                ),
                "score": np.add.reduceat(np.log10(probabilities), starts),
            }
        )


class _ShardedCounts:
    """In-memory count lookup over either all ``n_shards`` model shards in order or a single shard."""

    def __init__(self, shards: Iterable[Mapping], n_shards: int = 1):
        buffers = {name: bytearray() for name in _SHARD_ARRAYS}
        sizes = np.zeros(n_shards, np.int64)
        for shard in shards:
            sizes[shard["shard"] % n_shards] = len(shard["bits"])
            for name, buffer in buffers.items():
                buffer.extend(shard[name])
        bits, *word_arrays = (
            np.frombuffer(buffers[name], dtype) for name, dtype in _SHARD_ARRAYS.items()
        )
        self.filter = LogFrequencyFilter(bits, lengths_to_offsets(sizes))
        self._word_tables = [
            (words, counts)
            for words, counts in (word_arrays[:2], word_arrays[2:])
            if len(words)
        ]

    def exact(self, words: np.ndarray) -> np.ndarray:
        exact_counts = np.zeros(len(words), np.int64)
        for vocabulary, counts in self._word_tables:
            indices = np.minimum(
                np.searchsorted(vocabulary, words), len(vocabulary) - 1
            )
            exact_counts += counts[indices] * (vocabulary[indices] == words)
        return exact_counts


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(starts_run(keys))
    return keys[group_starts], np.add.reduceat(
        counts[order], group_starts, dtype=np.int64
    )


def _group_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with its slice of each column as a binary value. ``shard_ids`` must be sorted."""
    group_starts = np.flatnonzero(starts_run(shard_ids))
    offsets = np.append(group_starts, len(shard_ids))
    blobs = {name: to_binary_array(array, offsets) for name, array in columns.items()}
    return pa.record_batch(
        {"shard": pa.array(shard_ids[group_starts], pa.int32()), **blobs}
    )


def _compute_partial_counts(chunks: list[_TokenizedChunk], n_shards: int) -> Batches:
    words = [chunk.words[chunk.entries] for chunk in chunks]
    for are_words, occurrences in (
        (True, words),
        (False, [chunk.grams() for chunk in chunks]),
    ):
        keys, counts = np.unique(np.concatenate(occurrences), return_counts=True)
        rows = _group_by_shard(
            assign_shards(keys, n_shards), keys=keys, counts=counts.astype(np.uint32)
        )
        yield rows.add_column(1, "are_words", pa.repeat(are_words, len(rows)))


def _build_shard(parts: pa.Table) -> pa.Table:
    def merge_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _sum_by_key(
            from_binary_array(rows["keys"], np.uint64)[0],
            from_binary_array(rows["counts"], np.uint32)[0],
        )

    words, counts = merge_counts(parts.filter(parts["are_words"]))
    is_rare = counts <= _MOST_IF_RARE
    arrays = (
        build_filter_bits(*merge_counts(parts)),
        words[is_rare],
        counts[is_rare],
        words[~is_rare],
        counts[~is_rare],
    )
    blobs = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_SHARD_ARRAYS.items(), arrays)
    }
    return pa.table(
        {
            "shard": parts["shard"][:1],
            "n_tokens": [int(counts.sum())],
            "n_distinct": [len(words)],
            **blobs,
        }
    )


def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling lookups to the shards. Keys are deduplicated per chunk to avoid hot-key skew."""
    totals, n_shards = model.totals, model.n_shards

    def pack_chunk(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        offsets = np.array([0, len(ids)])
        return pa.record_batch(
            {"ids": to_list_array(ids, offsets), "texts": to_list_array(texts, offsets)}
        )

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_id, texts in zip(batch["slab"].to_pylist(), batch["texts"]):
                yield from _build_lookup_requests(
                    _TokenizedChunk(texts.values, totals.order), chunk_id, n_shards
                )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = _TokenizedChunk(chunk["texts"][0].values, totals.order)
        responses = responses.sort_by([("role", "ascending"), ("shard", "ascending")])
        words, word_inverse = np.unique(tokens.words, return_inverse=True)
        _, ngram_inverse = np.unique(tokens.grams(), return_inverse=True)
        levels = from_binary_array(responses["levels"], np.uint8)[0][
            np.append(word_inverse, len(words) + ngram_inverse)
        ]
        exact_counts = from_binary_array(responses["exact"], np.int64)[0][word_inverse]
        return pa.table(
            tokens.scores(chunk["ids"][0].values, levels, exact_counts, totals)
        )

    shard_ids = docs.sparkSession.range(n_shards).select(
        F.col("id").cast("int").alias("shard")
    )
    blob_columns = (F.coalesce(name, F.lit(b"")).alias(name) for name in _SHARD_ARRAYS)
    shards = shard_ids.join(model.shards, "shard", "left").select(
        "shard", F.lit(_SHARD).alias("role"), *blob_columns
    )
    with working_tables(docs.sparkSession) as write_table, temporary_settings(
        docs.sparkSession, _FOR_LARGE_ROWS
    ):
        rows = map_text_chunks(
            docs, pack_chunk, "ids array<bigint>, texts array<string>"
        )
        chunks = write_table(rows.withColumn("slab", F.monotonically_increasing_id()))
        requests = map_batches(
            chunks.select("slab", "texts"),
            build_requests,
            "shard int, keys binary, role int, slab bigint",
        )
        colocated = (
            shards.unionByName(requests, allowMissingColumns=True)
            .repartitionById(
                min(n_shards, get_shuffle_partitions(docs.sparkSession)), "shard"
            )
            .sortWithinPartitions("shard", "role")
        )
        responses = write_table(
            map_batches(
                colocated,
                _serve_lookup_requests,
                "slab bigint, role int, shard int, levels binary, exact binary",
            )
        )
        return write_scratch_table(
            chunks.groupBy("slab")
            .cogroup(responses.groupBy("slab"))
            .applyInArrow(score_chunk, _SCORES)
        )


def _build_lookup_requests(
    tokens: _TokenizedChunk, chunk_id: int, n_shards: int
) -> Batches:
    """Yield a chunk's sorted distinct keys by shard. Exact counts need 64-bit keys; the filter needs only 32 bits."""
    for role, keys in (
        (_WORDS, np.sort(tokens.words)),
        (_GRAMS, np.sort(tokens.grams())),
    ):
        keys = keys[starts_run(keys)]
        rows = _group_by_shard(
            assign_shards(keys, n_shards),
            keys=keys if role == _WORDS else truncate_keys(keys),
        )
        rows = rows.append_column(
            "role", pa.repeat(pa.scalar(role, pa.int32()), len(rows))
        )
        yield rows.append_column("slab", pa.repeat(chunk_id, len(rows)))


def _serve_lookup_requests(batches: Batches) -> Batches:
    """Stream lookup responses in small batches. Each shard's data row must precede its requests."""
    counts = None
    for (_, role), rows in split_batches_by_key(batches, "shard", "role"):
        if role == _SHARD:
            counts = _ShardedCounts(rows.to_pylist())
            continue
        for requests in (
            rows[chunk_slice] for chunk_slice in iter_chunk_slices(rows["keys"])
        ):
            keys, offsets = from_binary_array(
                requests["keys"], np.uint64 if role == _WORDS else np.uint32
            )
            exact_counts = (
                to_binary_array(counts.exact(keys), offsets)
                if role == _WORDS
                else pa.repeat(b"", len(requests))
            )
            levels = to_binary_array(counts.filter.levels(keys), offsets)
            request_metadata = requests.select(["slab", "role", "shard"])
            yield request_metadata.append_column("levels", levels).append_column(
                "exact", exact_counts
            )
