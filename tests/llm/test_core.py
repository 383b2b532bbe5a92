"""Test the array helpers and network flow algorithms against naive reference implementations."""

import random
from itertools import product

import numpy as np
import pyarrow as pa

from tallyhouse.llm.core.blocks import split_batches_by_size
from tallyhouse.llm.core.flow import FlowNetwork
from tallyhouse.llm.core.hashing import iter_anchor_runs, split_words
from tallyhouse.llm.core.ragged import group_hashes, merge_spans
from tests.llm.texts import EDGE_CASE_TEXTS, words_of


def test_word_hashes_match_only_for_equal_words():
    similar_words = [
        "a",
        "a\0",
        "12345678abcdefgh",
        "abcdefgh12345678",
        *("x" * n for n in range(7, 26)),
    ]
    texts = [
        "left out",
        *EDGE_CASE_TEXTS,
        *similar_words,
        " ".join(similar_words).upper(),
    ]
    words = split_words(pa.array(texts).slice(1))
    expected = [word for text in texts[1:] for word in words_of(text)]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts[1:]]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_group_hashes_distinguishes_low_bits():
    hashes = np.random.default_rng(0).integers(0, 40, 500).astype(
        np.uint64
    ) + np.uint64(2**63)
    order, group_starts = group_hashes(hashes)
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert hashes[order[group_starts]].tolist() == sorted(set(hashes.tolist()))


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([7, 0, 1, 5]), np.array([9, 5, 2, 6]))
    assert (starts.tolist(), ends.tolist()) == ([0, 7], [6, 9])


def test_anchor_runs_cover_each_window_once_with_consistent_offsets():
    values = np.random.default_rng(0).integers(0, 3, 70_000).astype(np.uint64)
    bounds = np.array([0, 5, 5, 13, 65_530, 70_000])
    window = 8
    anchor_offsets = {}
    seen_starts = []
    for runs in iter_anchor_runs(values, bounds, window, choices=5):
        for start, end, anchor in zip(*(array.tolist() for array in runs)):
            for window_start in range(start, end - window + 1):
                content = values[window_start : window_start + window].tobytes()
                assert (
                    anchor_offsets.setdefault(content, anchor - window_start)
                    == anchor - window_start
                )
                seen_starts.append(window_start)
    assert seen_starts == [5, *range(13, 65_523), *range(65_530, 69_993)]


def test_split_batches_limits_block_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["x" * 50] * 40 + ["y" * 5000, None] + ["z"] * 9})
    blocks = list(split_batches_by_size([batch, batch.slice(0, 0)], 500))
    assert pa.Table.from_batches(blocks).to_pylist() == batch.to_pylist()
    assert max(map(len, blocks)) <= 10


def test_minimum_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(60):
        network = FlowNetwork(6)
        arcs = [(*rng.sample(range(8), 2), rng.randint(0, 9)) for _ in range(20)]
        for arc in arcs:
            network.add_arc(*arc)
        cut_costs = {
            sides[:6]: sum(
                capacity for tail, head, capacity in arcs if sides[tail] > sides[head]
            )
            for sides in product(*[(False, True)] * 6, [True], [False])
        }
        assert cut_costs[tuple(network.minimum_cut())] == min(cut_costs.values())


def test_min_cost_flow_reroutes_greedy_assignment():
    network = FlowNetwork(4)
    for left, right in ((0, 2), (1, 3)):
        network.add_arc(network.source, left, 1)
        network.add_arc(right, network.sink, 1)
    costs = {(0, 2): 1, (0, 3): 2, (1, 2): 2, (1, 3): 9}
    arcs = [network.add_arc(*endpoints, 1, cost) for endpoints, cost in costs.items()]
    network.send_at_least_cost()
    assert [network.flow(arc) for arc in arcs] == [0, 1, 1, 0]
