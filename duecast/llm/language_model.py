"""Score documents with a hierarchical Pitman-Yor n-gram model trained on the corpus itself.

Every context is a Chinese restaurant whose dishes are the tokens that follow it. Each of its tables
is a customer of the restaurant of the next shorter context, and the empty context draws from the
uniform distribution (Teh, 2006). Seating arrangements are sampled by blocked Gibbs sweeps, and a
token's probability is its predictive probability averaged over the sweeps after the burn-in.

The model is never pruned or collected on one machine. Three kinds of blocks exchange messages:

- a *chunk* of documents sends its distinct n-grams and receives their probabilities;
- a *shard* holds the (restaurant, dish) cells of a subset of dishes at all levels, and resamples
  their table counts. The cells of a frequent dish are salted across several shards;
- an *aggregator* sums the customer and table counts of a subset of restaurants and dishes across
  the shards.

A block sends one value per key, even for hot keys, and blocks grow in number rather than size.
Within a sweep, shards do not see each other's updates, and a restaurant's dish probabilities are
sampled independently rather than jointly. Tokens are identified by a 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from duecast.llm.documents import DOC_KEY, DOC_KEY_DDL, join_results, doc_key_columns
from duecast.llm.franchise import SamplerConfig, predict_ngrams
from duecast.llm.messages import (
    FAN_OUT,
    MESSAGES_DDL,
    Inbox,
    MessageStore,
    Router,
    make_state_message,
    process_messages,
)
from duecast.llm.tables import materialise
from duecast.llm.words import (
    LOWER_CASE,
    TokenisedTexts,
    combine_hashes,
    mix64,
    concat_ranges,
    run_starts,
    slice_by_bytes,
)
from duecast.sources.scratch import release_materialized

SHARD_TOKENS = 1_500_000
UNIGRAM_SMOOTHING = 0.1
_CHUNK_BYTES = 6 << 20
# Chunk ids reserved per task. Prime, so that chunks distribute evenly over any number of tasks.
_CHUNKS_PER_TASK = 2**31 - 1
_SAMPLE_EVERY = 16
_MAX_FREQUENT_TOKENS = 1 << 20
_PARTS_PER_SHARD = 16
_START = np.uint64(2**64 - 1)
_END = np.uint64(2**64 - 2)
_SCORES_DDL = (
    f"{DOC_KEY_DDL}, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    train_filter: Column | None = None,
    sampler: SamplerConfig = SamplerConfig(),
    shard_tokens: int = SHARD_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where `train_filter` is true (all by default), and score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased and an end token is appended, so a null
    or empty text has one token. All unseen tokens share one extra vocabulary entry. Texts are never
    truncated. Duplicate rows each count towards training. With no training data, every score is 0.
    Scores are deterministic for the same rows and settings.

    Adds `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (the text's log10
    probability), `perplexity`, and `base_score` (an add-0.1 smoothed unigram baseline).
    `shard_tokens` controls per-task memory use, and `fan_out` is passed to the message `Router`.
    """
    is_training = (
        lit(True) if train_filter is None else coalesce(train_filter, lit(False))
    )
    texts_df = docs.select(*doc_key_columns(), is_training.alias("learn"), "text")
    layout = _plan_shard_layout(texts_df, shard_tokens)
    route = Router(layout.n_shards, fan_out)
    chunk_fn = partial(_chunk_documents, layout, route, sampler.order)
    chunks = MessageStore(texts_df.mapInArrow(chunk_fn, MESSAGES_DDL), route)
    predictions, n_tokens, n_types = predict_ngrams(chunks, sampler)
    aggregate_fn = partial(_aggregate_scores, n_tokens, n_types)
    sums_df = process_messages(
        aggregate_fn,
        _SCORES_DDL,
        chunks.kept("occurrences"),
        predictions.sent("predictions"),
    )
    scores_df = materialise(sums_df.dropDuplicates(DOC_KEY))
    chunks.discard("occurrences")
    predictions.discard("predictions")
    derived_columns = {
        "train_tokens": lit(n_tokens).cast("long"),
        "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
    }
    return join_results(docs, scores_df.withColumns(derived_columns))


@dataclass(frozen=True)
class _ShardLayout:
    """Partitioning of n-grams into shards, estimated from a fixed-rate sample of the documents.

    Attributes:
        frequent: Tokens with a relative frequency above 1/`_MAX_FREQUENT_TOKENS`, most common
            first. They are encoded as their index in this list, which is much smaller than a hash.
        parts: The number of salt buckets for each frequent token, then a final 1 for all others.
    """

    n_shards: int
    frequent: np.ndarray
    parts: np.ndarray

    def encode(self, tokens: np.ndarray) -> np.ndarray:
        indices = pd.Index(self.frequent).get_indexer(tokens)
        return np.where(indices >= 0, indices.astype(np.uint64), tokens)

    def shards(self, tokens: np.ndarray, previous_tokens: np.ndarray) -> np.ndarray:
        """Return the shard id of each encoded token, salted by the preceding token."""
        salt = (
            mix64(previous_tokens) % self.parts[np.minimum(tokens, len(self.frequent))]
        )
        return (combine_hashes(tokens, salt) % self.n_shards).astype(np.int64)


def _plan_shard_layout(texts_df: DataFrame, shard_tokens: int) -> _ShardLayout:
    sample_df = texts_df.where(pmod("doc_hash", lit(_SAMPLE_EVERY)) == 0).select("text")
    partial_counts_df = sample_df.mapInArrow(_count_tokens, "token long, n long")
    counts_df = materialise(
        partial_counts_df.groupBy("token").agg((F.sum("n") * _SAMPLE_EVERY).alias("n"))
    )
    total = counts_df.agg(F.sum("n")).first()[0] or 0
    frequent = counts_df.where(
        col("n") > max(total // _MAX_FREQUENT_TOKENS, _SAMPLE_EVERY)
    ).toArrow()
    release_materialized(counts_df)
    frequent = frequent.sort_by([("n", "descending"), ("token", "ascending")])
    salt_buckets = (
        np.append(frequent["n"].to_numpy() * _PARTS_PER_SHARD // shard_tokens, 0) + 1
    )
    tokens = frequent["token"].to_numpy().view(np.uint64)
    return _ShardLayout(
        total // shard_tokens + 1, tokens, salt_buckets.astype(np.uint64)
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the token count of each text, including end tokens."""
    words = TokenisedTexts(texts, LOWER_CASE)
    return np.insert(words.hashes(), words.offsets[1:], _END), words.counts + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _CHUNK_BYTES):
            tokens, n = np.unique(
                _hash_tokens(batch["text"][rows])[0], return_counts=True
            )
            yield pa.record_batch({"token": tokens.view(np.int64), "n": n})


def _chunk_documents(
    layout: _ShardLayout, route: Router, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], _CHUNK_BYTES)
    )
    for chunk_id, chunk in enumerate(
        chunks, TaskContext.get().partitionId() * _CHUNKS_PER_TASK
    ):
        yield from _emit_ngrams(layout, route, order, chunk_id, chunk)


def _emit_ngrams(
    layout: _ShardLayout,
    route: Router,
    order: int,
    chunk_id: int,
    chunk: pa.RecordBatch,
) -> list[pa.RecordBatch]:
    """Emit the distinct n-grams, last token first, and record which texts contain each one."""
    tokens, counts = _hash_tokens(chunk["text"])
    ids, codes = pd.factorize(layout.encode(np.append(tokens, _START)), sort=True)
    ids, start_id = ids[:-1], ids[-1]
    positions = concat_ranges(np.zeros_like(counts), counts)
    history = [
        np.where(positions >= lag, np.roll(ids, lag), start_id) for lag in range(order)
    ]
    shard_ids = layout.shards(codes[history[0]], codes[history[1]])

    key = shard_ids
    for column in history:
        if (int(key.max()) + 1) * len(codes) >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(codes) + column
    sort_order = np.argsort(key)
    starts = run_starts(key[sort_order])
    doc_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[sort_order]
    is_training = chunk["learn"].to_numpy(zero_copy_only=False)
    train_counts = np.add.reduceat(is_training[doc_indices], starts, dtype=np.int32)
    occurrences = np.diff(starts, append=len(key)).astype(np.int32)
    unique_indices = sort_order[starts]
    ngrams = [codes[column[unique_indices]] for column in history]
    return [
        route.send(
            "ngrams", chunk_id, shard_ids[unique_indices], train_counts, *ngrams
        ),
        make_state_message(
            "occurrences",
            chunk_id,
            *[chunk[c].to_numpy() for c in DOC_KEY],
            occurrences,
            doc_indices,
        ),
    ]


def _aggregate_scores(n_tokens: int, n_types: int, inbox: Inbox) -> pa.Table:
    *doc_keys, occurrences, doc_indices = inbox.read("occurrences")
    probabilities, token_counts = inbox.read("predictions")
    unigram_probs = (token_counts + UNIGRAM_SMOOTHING) / (
        n_tokens + UNIGRAM_SMOOTHING * (n_types + 1)
    )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, np.repeat(values, occurrences))

    return pa.table(
        {
            **dict(zip(DOC_KEY, doc_keys)),
            "n_tokens": np.bincount(doc_indices),
            "n_known": sum_by_document(token_counts > 0).astype(np.int64),
            "base_score": sum_by_document(np.log10(unigram_probs)),
            "score": sum_by_document(np.log10(probabilities, dtype=float)),
        }
    )
