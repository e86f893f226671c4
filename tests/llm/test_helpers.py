"""Tests for tokenisation, span merging, message routing and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.functions.expressions import create_small_dataframe
from duecast.llm.components import EDGES_DDL, connected_components
from duecast.llm.messages import Inbox, Router
from duecast.llm.spans import merge_spans
from duecast.llm.words import (
    CASE_SENSITIVE,
    RollingHash,
    TokenisedTexts,
    slice_by_bytes,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text("aB \n\té\x00", max_size=30)
        | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_tokens_match_whitespace_split_and_hashes_do_not_collide(texts):
    words = TokenisedTexts(pa.array(texts, pa.string()), CASE_SENSITIVE)
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.spaced()[0] == b"".join(word + b" " for word in expected)
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte():
    texts = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(TokenisedTexts(pa.array(texts), CASE_SENSITIVE).hashes())) == 100


def test_rolling_hash_depends_on_word_order_but_not_offset():
    words = TokenisedTexts(pa.array(["a b c b a b c"]), CASE_SENSITIVE)
    hashes = RollingHash(words.hashes()).hashes(np.arange(5), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["abc", None, "x" * 50, "de", "fg"])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 3), slice(3, 5)]


def test_merges_adjacent_and_overlapping_spans():
    assert merge_spans([(9, 1), (0, 3), (1, 1), (3, 2), (7, 1)]) == [
        (0, 5),
        (7, 1),
        (9, 1),
    ]


def test_messages_round_trip_in_sender_order():
    uints = np.array([2**64 - 1, 0, 7], np.uint64)
    floats = np.array([0.5, -1, 0], np.float32)
    second_batch = Router(10).send("m", 9, np.array([4, 4]), uints[1:], floats[1:])
    first_batch = Router(10).send("m", 2, np.array([4]), uints[:1], floats[:1])
    senders, *columns = Inbox(
        pa.Table.from_batches([second_batch, first_batch])
    ).read_with_senders("m")
    assert senders.tolist() == [2, 9, 9]
    np.testing.assert_array_equal(columns[0], uints, strict=True)
    np.testing.assert_array_equal(columns[1], floats, strict=True)


def test_multi_hop_routing_limits_fan_out_and_preserves_payloads():
    router = Router(n_blocks=50, fan_out=4)
    receivers = np.repeat(np.arange(50), 2)

    def build_inboxes(batches):
        assert max(map(len, batches)) <= 4
        messages = pa.Table.from_batches(batches)
        blocks = messages["receiver"].to_numpy()
        return [Inbox(messages.filter(blocks == block)) for block in np.unique(blocks)]

    sent = [
        router.send("m", block, receivers, block * 100 + np.arange(100))
        for block in range(60)
    ]
    for hop in (1, 2):
        sent = [
            router.forward(hop, "m", inbox.block, inbox.read("m"))
            for inbox in build_inboxes(sent)
        ]
    assert [inbox.block for inbox in build_inboxes(sent)] == list(range(50))
    for inbox in build_inboxes(sent):
        expected = [
            (sender, sender * 100 + 2 * inbox.block + i)
            for sender in range(60)
            for i in (0, 1)
        ]
        assert list(zip(*inbox.read_with_senders("m"))) == expected


def test_connected_components_of_long_path_star_and_single_edge(spark, spread_out):
    path = random.Random(1).sample(range(-300, 300), 200)
    edges = [
        *zip(path, path[1:]),
        *[(2000, leaf) for leaf in range(1000, 1200)],
        (5001, 5000),
    ]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], EDGES_DDL
    )
    expected = dict.fromkeys(path, min(path)) | dict.fromkeys(
        [2000, *range(1000, 1200)], 1000
    )
    assert dict(connected_components(edges_df).collect()) == expected | {
        5000: 5000,
        5001: 5000,
    }
