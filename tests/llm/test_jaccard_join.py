"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import pytest

from tallyhouse.llm.core import set_groups
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.texts import (
    CLASHING_COLUMNS,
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
from tests.support import make_df


def brute_force_jaccard_join(rows, shingle_size, percent):
    shingle_sets = [shingle_set(words_of(text), shingle_size) for _, text in rows]
    adjacency = [
        [
            j
            for j, other in enumerate(shingle_sets)
            if i != j and are_similar(shingles, other, percent)
        ]
        for i, shingles in enumerate(shingle_sets)
    ]
    for (doc_id, _), shingles, neighbours, component in zip(
        rows, shingle_sets, adjacency, connected_components(adjacency)
    ):
        min_doc_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, len(neighbours)


def corpus():
    rng = RandomTextGenerator(0)
    original, long_text, chained_text, footer = (
        rng.prose(n) for n in (120, 40_000, 100, 30)
    )
    texts = [original] * 20 + [
        rng.edited(original, rng.randint(1, 4)) for _ in range(60)
    ]
    for _ in range(25):
        chained_text = rng.edited(chained_text, 1)
        texts.append(chained_text)
    # Prefixes of a single text, including pairs exactly at the similarity thresholds.
    texts += [" ".join(footer.split()[:count]) for count in range(1, 30)]
    texts += [f"{rng.prose(rng.randint(0, 9))} {footer}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(40)]
    texts += [
        long_text,
        rng.edited(long_text, 100),
        original.upper().replace(" ", "\n\t"),
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize("size, percent, group_sets", [(3, 90, 256), (5, 80, 4)])
def test_matches_brute_force(
    spark, small_blocks, monkeypatch, size, percent, group_sets
):
    monkeypatch.setattr(set_groups, "GROUP_SETS", group_sets)
    rows = corpus()
    joined_df = jaccard_join(make_documents_df(spark, rows), size, percent)
    assert collect_sorted_rows(joined_df) == sort_rows(
        brute_force_jaccard_join(rows, size, percent)
    )


def test_skewed_keys_preserve_connected_components(spark, small_blocks, crowded_groups):
    rows = corpus()
    joined_df = jaccard_join(make_documents_df(spark, rows), count_links=False)
    assert collect_sorted_rows(joined_df) == sort_rows(
        row[:3] for row in brute_force_jaccard_join(rows, 5, 80)
    )
    assert len(crowded_groups) == 2


def test_finds_match_between_small_groups_under_skewed_key(spark, crowded_groups):
    # All sets have key 0. The first three share a label, which makes them the leading group.
    # Only the last two are similar.
    token_sets = [[0, token] for token in range(1, 7)] + [
        [0, *range(10, end)] for end in (19, 20)
    ]
    rows = [
        (set_id, tokens, [0], len(token_sets), max(set_id, 2))
        for set_id, tokens in enumerate(token_sets)
    ]
    sets_df = set_groups.materialize_sets(
        make_df(spark, f"number long, {set_groups.SET_SCHEMA}", rows)
    )
    clustered_df = set_groups.cluster_sets(sets_df, 80, sets_df["number"])
    assert collect_sorted_rows(clustered_df.select("number", "first")) == [
        (n, min(n, 6)) for n in range(8)
    ]


def test_group_comparisons_scale_linearly_with_cluster_size(spark, crowded_groups):
    rng = RandomTextGenerator(2)
    original = rng.prose(150)
    near_duplicates = [rng.edited(original, 1) for _ in range(400)]
    below_threshold_text = f"{' '.join(original.split()[:130])} {rng.prose(20)}"
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, enumerate([*near_duplicates, below_threshold_text]))
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [(0,), (400,)]
    num_groups, num_comparisons = map(sum, zip(*crowded_groups))
    assert num_groups > 150 and num_comparisons < 3 * num_groups


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = RandomTextGenerator(1)
    text, other_text = rng.prose(100), rng.prose(100)
    expected_rows = [(2, text), (4, other_text), (5, None), (5, None), (6, "")]
    duplicate_rows = [(2, text), (3, rng.edited(text, 1)), (None, other_text)]
    docs_df = make_documents_df(spark, duplicate_rows + expected_rows)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, *CLASHING_COLUMNS) for row in expected_rows
    )


@pytest.mark.parametrize("operator", [jaccard_join, drop_near_duplicates])
def test_empty_input(spark, operator):
    assert collect_sorted_rows(operator(make_documents_df(spark, []))) == []
