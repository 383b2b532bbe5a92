"""Test that seed-based matching finds every overlap found by a brute-force sliding window."""

from itertools import combinations

import pytest

from tallyhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tallyhouse.operators import joins
from tests.llm.texts import (
    CLASHING_COLUMNS,
    RandomTextGenerator,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
)
from tests.support import make_df


def make_benchmark_df(spark, *texts):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def overlaps(text, item):
    doc_words = dict(enumerate((text or "").split()))
    item_words = (item or "").split()
    for offset in range(-len(item_words), len(doc_words) * (len(item_words) >= 7)):
        matches = [
            doc_words.get(i) == word for i, word in enumerate(item_words, offset)
        ]
        if any(
            sum(matches[i : i + 13]) >= min(11, len(item_words))
            for i in range(len(item_words))
        ):
            return True
    return False


def test_flag_contaminated_matches_brute_force(spark, small_blocks):
    generator = RandomTextGenerator(0)
    items = [generator.prose(num_words) for num_words in (6, 7, 10, 12, 13, 20, 40)]
    texts = [
        f"{generator.prose(generator.randint(0, 9))} {generator.edited(item, num_edits)} {generator.prose(num_edits)}"
        for item in items * 4
        for num_edits in range(0, min(len(item.split()), 12), 1 + len(item) // 200)
    ]
    rows = with_edge_case_rows(
        [items[-1], *texts, *(generator.prose(50) for _ in range(9))]
    )
    benchmark = make_benchmark_df(spark, *items, items[1], None, "")
    flagged = flag_contaminated(make_documents_df(spark, rows), benchmark)
    assert collect_sorted_rows(flagged.select("doc_id", "contaminated")) == sort_rows(
        (doc_id, any(overlaps(text, item) for item in items)) for doc_id, text in rows
    )


def test_tolerates_two_substitutions_at_any_position_but_not_three(spark):
    item = RandomTextGenerator(1).words(13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            len(positions),
            " ".join(
                "other" if i in positions else word for i, word in enumerate(item)
            ),
        )
        for positions in substitutions
    ]
    clean_docs = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, " ".join(item))
    )
    assert collect_sorted_rows(clean_docs) == sort_rows(
        (*row, *CLASHING_COLUMNS) for row in rows if row[0] == 3
    )


def test_find_overlaps_ignores_case_and_punctuation(spark):
    generator = RandomTextGenerator(2)
    item = f"Straße {generator.prose(19)}"
    reformatted_item = "“" + item.upper().replace(" ", "!! —\n") + "”"
    docs = make_documents_df(
        spark,
        [(7, f"{generator.prose(100_000)} {reformatted_item} {generator.prose(5)}")],
    )
    result = find_overlaps(
        docs, make_benchmark_df(spark, generator.prose(30), item)
    ).drop("text_hash")
    assert collect_sorted_rows(result) == [(7, 1, 100_000, 100_019)]


def test_common_phrase_uses_tiled_join(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    generator = RandomTextGenerator(4)
    phrase = generator.prose(13)
    benchmark = make_benchmark_df(spark, *(f"{phrase} item{i}" for i in range(12)))
    docs = make_documents_df(spark, [(i, f"text{i} {phrase}") for i in range(20)])
    result = find_overlaps(docs, benchmark).drop("text_hash")
    assert collect_sorted_rows(result) == sort_rows(
        (doc_id, item_id, 1, 13) for doc_id in range(20) for item_id in range(12)
    )
    result.explain()
    assert "_tile" in capsys.readouterr().out


def test_empty_tables(spark):
    text = RandomTextGenerator(3).prose(30)
    assert (
        collect_sorted_rows(
            flag_contaminated(
                make_documents_df(spark, []), make_benchmark_df(spark, text)
            )
        )
        == []
    )
    flagged = flag_contaminated(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark)
    )
    assert collect_sorted_rows(flagged) == [(1, False, 0, 0, None)]


def test_rejects_seed_too_long_for_window():
    with pytest.raises(ValueError, match="must fit"):
        OverlapConfig(window=8, substitutions=2, seed_words=7).masks()
