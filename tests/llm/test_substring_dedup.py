"""Test that duplicate paragraphs and passages are removed, keeping the first occurrence."""

import pytest

from tallyhouse.llm.substring_dedup import Banding, remove_repeated_passages
from tests.llm.texts import (
    RandomTextGenerator,
    are_similar,
    connected_components,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    shingle_set,
    with_edge_case_rows,
    words_of,
)


def brute_force_remaining_words(rows, min_words):
    """Yield each row's words after deduplication, comparing all paragraphs and word windows."""
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    paragraphs = []
    windows = {}
    removed_positions = [set() for _ in rows]
    for row_index, (_, text) in enumerate(rows):
        words, start = words_of(text), 0
        for line in map(words_of, (text or "").split("\n")):
            if len(line) >= min_words:
                paragraphs.append(
                    (
                        (ranks[row_index], start),
                        row_index,
                        len(line),
                        shingle_set(line, 5),
                    )
                )
            start += len(line)
        for start in range(len(words) - min_words + 1):
            windows.setdefault(tuple(words[start : start + min_words]), []).append(
                (row_index, start)
            )
    shingle_sets = [paragraph[-1] for paragraph in paragraphs]
    adjacency = [
        [i for i, other in enumerate(shingle_sets) if are_similar(shingles, other, 80)]
        for shingles in shingle_sets
    ]
    for (location, row_index, length, _), component in zip(
        paragraphs, connected_components(adjacency)
    ):
        if location > min(paragraphs[i][0] for i in component):
            removed_positions[row_index].update(
                range(location[1], location[1] + length)
            )
    for occurrences in windows.values():
        min_rank = min(ranks[row_index] for row_index, _ in occurrences)
        for row_index, start in occurrences:
            if ranks[row_index] > min_rank:
                removed_positions[row_index].update(range(start, start + min_words))
    for (doc_id, text), removed in zip(rows, removed_positions):
        yield doc_id, [
            word for pos, word in enumerate(words_of(text)) if pos not in removed
        ]


def test_matches_brute_force(spark, small_blocks):
    rng = RandomTextGenerator(0)
    shared_passages = [rng.prose(count) for count in (49, 50, 51, 70, 120, 200)]

    def generate_paragraph():
        passage = rng.choice(shared_passages)
        return rng.choice(
            [
                rng.prose(rng.randint(0, 90)),
                passage,
                rng.edited(passage, rng.randint(1, 5)),
                f"{rng.prose(40)} {passage} {rng.prose(40)}",
                passage.replace(" ", "\n", 20),
            ]
        )

    texts = ["\n".join(generate_paragraph() for _ in range(3)) for _ in range(60)]
    rows = with_edge_case_rows(
        [*texts, f"{rng.prose(70_000)} {shared_passages[3]}", "la " * 300, "LA " * 60]
    )
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    actual = sort_rows(
        (doc_id, words_of(text))
        for doc_id, text in collect_sorted_rows(deduplicated_df)
    )
    assert actual == sort_rows(brute_force_remaining_words(rows, 50))


def test_skewed_lsh_bands_match_brute_force(spark, crowded_groups):
    rng = RandomTextGenerator(2)
    original = rng.prose(60)
    rows = list(
        enumerate(rng.edited(original, rng.choice([0, 1, 1, 2])) for _ in range(120))
    )
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    actual = sort_rows(
        (doc_id, words_of(text))
        for doc_id, text in collect_sorted_rows(deduplicated_df)
    )
    assert actual == sort_rows(brute_force_remaining_words(rows, 50))
    assert len(crowded_groups) == 2


def test_removal_preserves_line_structure_and_columns(spark):
    passage, suffix, infix = map(RandomTextGenerator(1).prose, (60, 30, 30))
    passage_size = len(passage.encode())
    cases = [
        (f" First\n\n{passage} \n", f" First\n\n{passage} \n", []),
        (f"Über {passage} {suffix}", f"Über {suffix}", [6]),
        (f"head\n{passage}\ntail\n", "head\ntail\n", [5]),
        (
            f"{passage} {infix} {passage}\n",
            infix,
            [0, passage_size + len(infix.encode()) + 2],
        ),
        (passage, "", [0]),
        (passage, "", [0]),
        (None, None, []),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert sorted(deduplicated_df.columns) == sorted(docs_df.columns)
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "text", "removed", "block")
    ) == [
        (
            doc_id,
            text,
            [{"start": start, "end": start + passage_size} for start in starts],
            "block",
        )
        for doc_id, (_, text, starts) in enumerate(cases)
    ]


@pytest.mark.parametrize("similarity, recall", [(0.8, 0.999), (0.5, 0.99), (1.0, 1.0)])
def test_tuned_banding_meets_target_recall(similarity, recall):
    num_bands, rows_per_band = Banding.tuned(similarity, recall)
    assert (
        1 - (1 - similarity**rows_per_band) ** num_bands >= recall
        and num_bands * rows_per_band <= 128
    )


def test_empty_input(spark):
    assert (
        collect_sorted_rows(remove_repeated_passages(make_documents_df(spark, [])))
        == []
    )
