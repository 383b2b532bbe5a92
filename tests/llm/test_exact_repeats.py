"""Test index-based exact repeat removal against a brute-force count of all byte windows."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from tallyhouse.llm import exact_repeats
from tallyhouse.llm.exact_repeats import remove_exact_repeats
from tallyhouse.llm.run_length_index import RunLengthIndex
from tests.llm.texts import (
    RandomTextGenerator,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
)


def brute_force_remove_repeats(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + min_bytes]
        for text in texts
        for pos in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - min_bytes + 1):
            if counts[text[pos : pos + min_bytes]] > 1:
                removed_mask[pos : pos + min_bytes] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.item)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), spans


def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes():
    rng = RandomTextGenerator(0)
    strings = [bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 25))) for _ in range(12)]
    strings += [strings[0], b"a" * 20]
    suffixes = {
        (n, pos): text[pos:]
        for n, text in enumerate(strings)
        for pos in range(len(text))
    }
    index = RunLengthIndex(b"".join(strings), np.cumsum([0, *map(len, strings)]))
    actual = {
        (n, pos): length
        for batch in index.matching_statistics()
        for n, pos, length in zip(*batch)
    }
    assert actual == {
        key: max(
            len(commonprefix([suffix, other]))
            for other_key, other in suffixes.items()
            if other_key != key
        )
        for key, suffix in suffixes.items()
    }


def test_matches_brute_force(spark, small_blocks):
    rng = RandomTextGenerator(1)
    passage = rng.prose(200)
    ascii_text = rng.prose(400).replace("ö", "o")
    texts = [passage, *(rng.edited(passage, 2) for _ in range(15))]
    texts += [
        f"{rng.prose(30)} {passage[start:][:450]} {rng.prose(30)}" for start in range(9)
    ]
    # Repeats of 399 and 400 bytes, plus 400 bytes that only repeat across a document boundary.
    texts += [
        f"1{ascii_text[:399]}1",
        f"2{ascii_text[:399]}2",
        f"3{ascii_text[500:900]}3",
        ascii_text[500:900],
    ]
    texts += [ascii_text[1000:1200], ascii_text[1200:1400], ascii_text[1000:1400]]
    texts += ["z" * 400, "y" * 401, "héllo " * 300, rng.prose(60) * 2]
    rows = with_edge_case_rows([*texts, rng.prose(9000) + passage])
    result_df = remove_exact_repeats(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_remove_repeats(rows, 400)
    )


def test_splits_skewed_anchors_to_fit_size_limit(spark, small_blocks, monkeypatch):
    monkeypatch.setattr(exact_repeats, "CROWDED_BYTES", 150)
    monkeypatch.setattr(exact_repeats, "SHARD_BYTES", 2000)
    rng = RandomTextGenerator(2)
    shared_text = rng.prose(3)

    def generate_noise():
        return "".join(rng.choices("ab", k=14))

    rows = list(
        enumerate(generate_noise() + shared_text + generate_noise() for _ in range(200))
    )
    result_df = remove_exact_repeats(make_documents_df(spark, rows), min_bytes=40)
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_remove_repeats(rows, 40)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input(spark, rows):
    assert collect_sorted_rows(
        remove_exact_repeats(make_documents_df(spark, rows))
    ) == list(brute_force_remove_repeats(rows, 400))
