from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from citeloom.llm.queries import shard_assignment
from citeloom.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.texts import documents, read_sample_rows
from tests.support import rows_of, sample_folder

REGIONS = {
    "east": {"a": {0: 1, 1: 3}, "b": {2: 2, 3: 0}},
    "west": {"a": {4: 1, 5: 1}},
    "north": {"a": {6: 2}},
}


def moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    counts_df = (
        spark.range(30_000)
        .groupBy(old_tree.shard_of("id"), new_tree.shard_of("id"))
        .count()
    )
    return Counter(
        {
            (old_shard, new_shard): count
            for old_shard, new_shard, count in counts_df.collect()
            if old_shard != new_shard
        }
    )


def assert_contiguous_positions(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(50_000).groupBy(ShardTree(REGIONS).shard_of("id")).count().collect()
    )
    assert counts == pytest.approx(
        {0: 5_000, 1: 15_000, 2: 10_000, 4: 5_000, 5: 5_000, 6: 10_000}, rel=0.05
    )


def test_increasing_shard_weight_moves_rows_only_into_its_subtrees(spark):
    reweighted_regions = REGIONS | {"east": {"a": {0: 1, 1: 3}, "b": {2: 5, 3: 0}}}
    move_counts = moves(spark, ShardTree(REGIONS), ShardTree(reweighted_regions))
    assert move_counts and all(
        new_shard == 2 or (old_shard >= 4 and new_shard < 2)
        for old_shard, new_shard in move_counts
    )


def test_adding_shard_in_new_region_moves_only_its_share_of_rows(spark):
    move_counts = moves(spark, ShardTree.filled(24), ShardTree.filled(25))
    assert {new_shard for _, new_shard in move_counts} == {
        24
    } and move_counts.total() == pytest.approx(30_000 / 25, rel=0.1)


def test_slots_are_contiguous_with_skewed_key(spark, either_size):
    rows = [(i, "same" if i % 3 else str(i)) for i in range(300)] + [
        (None, None),
        (1, "same"),
    ] * 2
    assigned_rows = assign_shards(
        documents(spark, rows), ShardTree.filled(5), key="text"
    ).collect()
    assert (
        len(assigned_rows) == len(rows)
        and len({row.shard for row in assigned_rows if row.text == "same"}) == 1
    )
    assert_contiguous_positions((row.shard, row.slot) for row in assigned_rows)


def test_written_shards_are_sorted_by_slot(spark, as_if_large, tmp_path):
    docs_df = documents(spark, [(i, str(i)) for i in range(200)])
    write_shards(assign_shards(docs_df, ShardTree.filled(2)), str(tmp_path / "shards"))
    files_by_shard = [
        sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for shard in range(2)
    ]
    slots_by_shard = [
        [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for files in files_by_shard
    ]
    assert (
        all(slots == list(range(len(slots))) for slots in slots_by_shard)
        and sum(map(len, slots_by_shard)) == 200
    )


@pytest.mark.parametrize(
    "regions", [{}, {"r": {"a": {0: -1, 1: 2}}}, {"r": {"a": {0: 1}, "b": {0: 1}}}]
)
def test_rejects_invalid_shard_trees(regions):
    with pytest.raises(ValueError):
        ShardTree(regions)


def test_shard_assignment_on_sample_data(spark):
    result_df = shard_assignment(spark, sample_folder("sf0.01"))
    input_rows = sorted(
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    )
    rows = rows_of(result_df)
    assert [row[:4] for row in rows] == [
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in input_rows
    ]
    assert {row[4] for row in rows} == set(range(24)) and all(
        row[6] in (row[4], 24) for row in rows
    )
    assert_contiguous_positions(row[4:6] for row in rows)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
