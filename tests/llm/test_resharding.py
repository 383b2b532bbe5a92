"""Test that resharding preserves all rows, balances shard sizes and minimizes data movement."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import resharding
from tallyhouse.llm.resharding import (
    balanced_shards,
    plan_transfers,
    read_shards,
    reshard,
)
from tests.llm.texts import (
    RandomTextGenerator,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
)
from tests.support import collect_records


def cross_shard_transfers(transfers):
    return [transfer for transfer in transfers if transfer.old != transfer.new]


def test_transfers_only_excess_bytes_and_prefers_same_zone():
    transfers = plan_transfers(
        {0: 17, 1: 13, 2: 4, 3: 5, 4: 1}, [10] * 4, lambda shard: shard % 2
    )
    assert (
        sum(transfer.size for transfer in cross_shard_transfers(transfers)) == 7 + 3 + 1
    )
    assert (
        sum(
            transfer.size for transfer in transfers if (transfer.old - transfer.new) % 2
        )
        == 2
    )
    assert [
        sum(transfer.size for transfer in transfers if transfer.new == n)
        for n in range(4)
    ] == [10] * 4


@pytest.mark.parametrize(
    "limit", [resharding.MAX_LISTING_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_edge_case_rows_yield_balanced_shards_with_contiguous_slots(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(resharding, "MAX_LISTING_BYTES", limit)
    rng = RandomTextGenerator(0)
    rows = with_edge_case_rows([rng.prose(rng.randint(0, 60)) for _ in range(400)])
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assignments = collect_records(balanced_shards(spark, str(tmp_path), shards=7))
    assert sort_rows((row["doc_id"], row["size"]) for row in assignments) == sort_rows(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in rows
    )
    shards = [
        [row for row in assignments if row["shard"] == shard] for shard in range(7)
    ]
    assert all(
        sorted(row["slot"] for row in shard) == list(range(len(shard)))
        for shard in shards
    )
    shard_sizes = [sum(row["size"] for row in shard) for shard in shards]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * max(
        row["size"] for row in assignments
    )


def test_rewrites_only_files_with_moved_rows(spark, tmp_path):
    source_dir = tmp_path / "a corpus 100%"
    source_dir.mkdir()
    for name, doc_ids in {
        "a[1]": range(10),
        "b": range(10, 14),
        "c": range(14, 30),
    }.items():
        column_names = (
            "text",
            "path",
            "shard",
            "slot",
            "rows",
            "new_shard",
            "_metadata",
        )
        table = pa.table(
            {"doc_id": doc_ids, **dict.fromkeys(column_names, ["same"] * len(doc_ids))}
        )
        pq.write_table(table, source_dir / f"{name}.parquet")
    even_dir = str(tmp_path / "even")
    uneven_dir = str(tmp_path / "uneven")

    assert cross_shard_transfers(
        reshard(spark, str(source_dir), even_dir, [1, 1, 1])
    ) == [(2, 1, 6 * 20)]
    reused_files = [
        path
        for path in read_shards(spark, even_dir).inputFiles()
        if "/even/" not in path
    ]
    assert len(reused_files) == 2
    assert cross_shard_transfers(reshard(spark, even_dir, uneven_dir, [2, 1])) == [
        (2, 0, 10 * 20)
    ]
    assignments = collect_sorted_rows(
        read_shards(spark, uneven_dir).select("doc_id", "shard", "new_shard")
    )
    assert sorted(row[0] for row in assignments) == list(range(30))
    assert Counter(row[1:] for row in assignments) == {(0, "same"): 20, (1, "same"): 10}


def test_oversized_row_and_empty_input(spark, tmp_path):
    for name, rows in {"long": [(1, "x" * 2_000_000), (2, "y")], "empty": []}.items():
        make_documents_df(spark, rows).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        assignments_df = balanced_shards(spark, str(tmp_path / name), shards=3).select(
            "doc_id"
        )
        assert collect_sorted_rows(assignments_df) == [row[:1] for row in rows]
