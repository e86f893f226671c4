"""Distributed Gibbs sampling of a Chinese restaurant franchise; see `language_model`.

Each sweep takes two shuffles: shards send their counts to the aggregators and receive the global
totals. The totals include each restaurant's new-table rate, an auxiliary gamma variable that makes
its dishes conditionally independent. Every sweep is materialised, so losing an executor costs at
most one sweep.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from duecast.llm.messages import (
    Inbox,
    MessageStore,
    Router,
    exchange_messages,
    make_state_message,
    process_messages,
    relay_messages,
)
from duecast.llm.seating import sample_table_counts
from duecast.llm.words import combine_hashes, mix64

_SHARDS_PER_AGGREGATOR = 3
_DISH = -1
_EMPTY_CONTEXT_HASH = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class SamplerConfig:
    """Model priors and Markov chain settings.

    Attributes:
        discounts, strengths: One value per context length, starting at 0. The number of values is
            the n-gram order.
        burn_in: Number of sweeps before the first sample.
        samples: Number of sweeps whose predictive probabilities are averaged.
    """

    discounts: tuple[float, ...] = (0.6, 0.85)
    strengths: tuple[float, ...] = (100.0, 100.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 42

    def __post_init__(self):
        if self.order < 2 or len(self.strengths) != self.order:
            raise ValueError(
                "give a discount and a strength for each of at least two levels"
            )
        if not all(0 < d < 1 for d in self.discounts) or min(self.strengths) <= 0:
            raise ValueError(
                "discounts must lie between 0 and 1, and strengths above 0"
            )
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("need burn_in >= 0 and samples >= 1")

    @property
    def order(self) -> int:
        return len(self.discounts)


def predict_ngrams(
    chunks: MessageStore, sampler: SamplerConfig
) -> tuple[MessageStore, int, int]:
    """Fit the model on the `ngrams` messages of `chunks` and predict each n-gram's probability.

    Each message holds training counts (0 for an n-gram that is only scored) and tokens. The
    messages are discarded once read.

    Returns a store of `predictions` messages with each n-gram's probability and its last token's
    training count, followed by the number of training tokens and the vocabulary size.
    """
    route = chunks.route
    shards = MessageStore(
        exchange_messages(partial(_init_shard, sampler, route), chunks.sent("ngrams")),
        route,
    )
    chunks.discard("ngrams")
    aggregators = MessageStore(
        exchange_messages(partial(_init_aggregator, route), shards.sent("keys")), route
    )
    shards.discard("keys")
    sizes_df = process_messages(
        _read_corpus_size, "n long, v long", aggregators.kept("size")
    )
    n_tokens, n_types = (n or 0 for n in sizes_df.agg(F.sum("n"), F.sum("v")).first())

    state = shards
    last_sweep = sampler.burn_in + sampler.samples
    for sweep in range(last_sweep + 1):
        aggregate_fn = partial(_aggregate_counts, sampler, route, sweep)
        totals = relay_messages(
            route,
            "totals",
            exchange_messages(
                aggregate_fn, aggregators.kept("index"), state.sent("counts")
            ),
        )
        inputs = (
            shards.kept("cells"),
            state.kept("seating"),
            aggregators.sent("dishes"),
            totals,
        )
        if sweep < last_sweep:
            outputs = exchange_messages(
                partial(_resample_tables, sampler, route, n_types, sweep), *inputs
            )
        else:
            predict_fn = partial(_emit_predictions, sampler, route, n_types)
            outputs = exchange_messages(predict_fn, *inputs, shards.kept("requests"))
        previous_state = state
        state = MessageStore(outputs, route)
        previous_state.discard("seating", "counts")
    shards.discard("cells", "requests")
    aggregators.discard("index", "dishes", "size")
    return state, n_tokens, n_types


class _ShardStructure:
    """Static structure of a shard. A slot is a restaurant or dish whose global totals it needs.

    Attributes:
        tallies: The aggregator id of each slot.
        dishes: The slot of each dish, in the order of the empty context's cells.
        observed: The training count of each cell of the longest contexts.
        restaurants, parents: Per level, each cell's restaurant slot and its parent cell.
    """

    def __init__(self, aggregator_ids, dishes, observed, *levels):
        self.tallies = aggregator_ids
        self.dishes = dishes
        self.observed = observed
        self.restaurants = levels[0::2]
        self.parents = levels[1::2]

    def customers(self, level: int, tables: list[np.ndarray]) -> np.ndarray:
        """Return local customer counts per cell: observed tokens, or the child level's tables."""
        if level == len(self.parents) - 1:
            return self.observed
        return _sums(
            self.parents[level + 1], tables[level + 1], len(self.parents[level])
        )

    def report(
        self, route: Router, shard_id: int, tables: list[np.ndarray]
    ) -> pa.RecordBatch:
        customers = [self.customers(level, tables) for level in range(len(tables))]
        slots = np.concatenate([self.dishes, *self.restaurants])
        counts = [
            np.concatenate([by_level[0], *by_level]) for by_level in (customers, tables)
        ]
        return route.send(
            "counts",
            shard_id,
            self.tallies,
            *[_sums(slots, values) for values in counts]
        )


class _ShardState:
    """A shard's cells and seating arrangement, with the corresponding global totals."""

    def __init__(self, sampler: SamplerConfig, n_types: int, inbox: Inbox):
        self.sampler = sampler
        self.cells = _ShardStructure(*inbox.read("cells"))
        self.summed, *self.tables = inbox.read("seating")
        self.seen, self.owned = (
            values[self.cells.dishes] for values in inbox.read("dishes")
        )
        self.all_customers, self.all_tables, self.rates = inbox.read("totals")
        self.uniform = np.array([1 / (n_types + 1)])

    def posterior(
        self, level: int, parent_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's weight and its restaurant's total, given the parent probabilities."""
        cells = self.cells
        discount = self.sampler.discounts[level]
        strength = self.sampler.strengths[level]
        restaurants = cells.restaurants[level]
        if level == 0:
            discounted_counts = (
                self.all_customers[cells.dishes]
                - discount * self.all_tables[cells.dishes]
            )
        else:
            discounted_counts = (
                cells.customers(level, self.tables) - discount * self.tables[level]
            )
        new_table_weight = (strength + discount * self.all_tables)[restaurants]
        total_weight = (strength + self.all_customers)[restaurants]
        return (
            discounted_counts + new_table_weight * parent_probs[cells.parents[level]],
            total_weight,
        )

    def predictive(self) -> np.ndarray:
        """Return the probability of each n-gram under the current seating arrangement."""
        probabilities = self.uniform
        for level in range(self.sampler.order):
            probabilities = np.divide(*self.posterior(level, probabilities))
        return probabilities.astype(np.float32)

    def sweep(self, rng: np.random.Generator) -> None:
        """Sample the parent dish probabilities top-down, then resample table counts bottom-up."""
        cells, sampled_probs = self.cells, [self.uniform]
        for level in range(self.sampler.order - 1):
            weight, total_weight = self.posterior(level, sampled_probs[-1])
            sampled_probs.append(
                rng.beta(
                    np.maximum(weight, 1e-9), np.maximum(total_weight - weight, 1e-9)
                )
            )
        remote_customers = self.all_customers[cells.dishes] - cells.customers(
            0, self.tables
        )
        for level in reversed(range(self.sampler.order)):
            customers = cells.customers(level, self.tables)
            if level == 0:
                customers = (customers + remote_customers) * self.owned
            rates = (
                self.rates[cells.restaurants[level]]
                * sampled_probs[level][cells.parents[level]]
            )
            discount = self.sampler.discounts[level]
            self.tables[level] = sample_table_counts(customers, rates, discount, rng)


def _sums(indices: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _init_shard(
    sampler: SamplerConfig, route: Router, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    """Merge the chunks' n-grams into cells and initialise their table counts with a power law."""
    chunk_ids, train_counts, last_tokens, *context_columns = inbox.read_with_senders(
        "ngrams"
    )
    cell_ids, dishes = pd.factorize(last_tokens, sort=True)
    contexts = [np.full(len(dishes), _EMPTY_CONTEXT_HASH)]
    parents = [np.zeros(len(dishes), np.int32)]
    for column in context_columns:
        ids, tokens = pd.factorize(column, sort=True)
        pairs, cell_ids = np.unique(cell_ids * len(tokens) + ids, return_inverse=True)
        parents.append((pairs // len(tokens)).astype(np.int32))
        contexts.append(
            combine_hashes(contexts[-1][parents[-1]], tokens[pairs % len(tokens)])
        )

    keys_by_level = [mix64(dishes), *contexts]
    slots, keys = pd.factorize(np.concatenate(keys_by_level), sort=True)
    slots = np.split(
        slots.astype(np.int32),
        np.cumsum([len(level_keys) for level_keys in keys_by_level[:-1]]),
    )
    levels = np.empty(len(keys), np.int8)
    for level, level_slots in enumerate(slots, _DISH):
        levels[level_slots] = level
    n_aggregators = route.n_blocks // _SHARDS_PER_AGGREGATOR + 1
    aggregator_ids = ((keys >> 32) * n_aggregators >> 32).astype(np.int32)
    structure = [aggregator_ids, slots[0], _sums(cell_ids, train_counts)]
    structure += [array for level in zip(slots[1:], parents) for array in level]
    cells = _ShardStructure(*structure)

    tables = [None] * sampler.order
    token_counts = cells.observed
    for level in reversed(range(sampler.order)):
        expected_tables = cells.customers(level, tables) ** sampler.discounts[level]
        tables[level] = expected_tables.astype(np.int64)
        token_counts = (
            _sums(parents[level], token_counts)
            if level
            else _sums(cells.dishes, token_counts, len(keys))
        )

    shard_id = inbox.block
    yield make_state_message("cells", shard_id, *structure)
    yield make_state_message(
        "requests", shard_id, chunk_ids, np.diff(cell_ids, prepend=0).astype(np.int32)
    )
    yield make_state_message("seating", shard_id, np.zeros(1, np.float32), *tables)
    yield route.send("keys", shard_id, aggregator_ids, keys, levels, token_counts)
    yield cells.report(route, shard_id, tables)


def _init_aggregator(route: Router, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Index the shards' slots by key, once. The first shard with a dish owns it at the top level."""
    shard_ids, keys, levels, token_counts = inbox.read_with_senders("keys")
    _, first_indices, index = np.unique(keys, return_index=True, return_inverse=True)
    token_counts = _sums(index, token_counts)
    is_owner = (levels == _DISH) & (first_indices[index] == np.arange(len(index)))
    yield make_state_message(
        "index",
        inbox.block,
        np.diff(index, prepend=0).astype(np.int32),
        levels[first_indices],
    )
    yield make_state_message(
        "size",
        inbox.block,
        np.array([token_counts.sum()]),
        np.array([np.count_nonzero(token_counts)]),
    )
    yield route.send("dishes", inbox.block, shard_ids, token_counts[index], is_owner)


def _read_corpus_size(inbox: Inbox) -> pa.Table:
    return pa.table(inbox.read("size"), ["n", "v"])


def _aggregate_counts(
    sampler: SamplerConfig, route: Router, sweep: int, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    index_deltas, levels = inbox.read("index")
    index = np.cumsum(index_deltas)
    shard_ids, *counts = inbox.read_with_senders("counts")
    customers, tables = (_sums(index, values) for values in counts)
    discount = np.take(sampler.discounts, levels)
    strength = np.take(sampler.strengths, levels)
    rng = np.random.default_rng([sampler.seed, sweep, inbox.block, 1])
    rates = rng.gamma(strength / discount + tables, discount).astype(np.float32)
    # A single customer always occupies exactly one table, so its rate need not be sent.
    needs_rate = (counts[0] > 1) & (levels[index] != _DISH) | (levels[index] == 0)
    yield route.send(
        "totals",
        inbox.block,
        shard_ids,
        customers[index],
        tables[index],
        rates[index] * needs_rate,
    )


def _resample_tables(
    sampler: SamplerConfig, route: Router, n_types: int, sweep: int, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    shard = _ShardState(sampler, n_types, inbox)
    prob_sums = (
        shard.summed + shard.predictive() if sweep > sampler.burn_in else shard.summed
    )
    shard.sweep(np.random.default_rng([sampler.seed, sweep, inbox.block, 2]))
    yield make_state_message("seating", inbox.block, prob_sums, *shard.tables)
    yield shard.cells.report(route, inbox.block, shard.tables)


def _emit_predictions(
    sampler: SamplerConfig, route: Router, n_types: int, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    shard = _ShardState(sampler, n_types, inbox)
    mean_probs = (shard.summed + shard.predictive()) / sampler.samples
    token_counts = shard.seen
    for parents in shard.cells.parents[1:]:
        token_counts = token_counts[parents]
    chunk_ids, cell_deltas = inbox.read("requests")
    cell_ids = np.cumsum(cell_deltas)
    yield route.send(
        "predictions",
        inbox.block,
        chunk_ids,
        mean_probs[cell_ids],
        token_counts[cell_ids],
    )
