import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from stintwise.llm import queries
from stintwise.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, collect_sorted_rows, table


def check_shards_and_get_sizes(spark, rows, n_shards):
    """Assert the sharding invariants that hold for any input and return the sorted shard sizes."""
    assigned_rows = assign_shards(table(spark, rows), n_shards).collect()
    assert sort_rows((row.doc_id, row.text) for row in assigned_rows) == sort_rows(rows)
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in assigned_rows:
        assert (row.size, row.digest) == (len((row.text or "").encode()) + 8, "extra")
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    assert sorted(shard_sizes) == list(range(min(n_shards, len(shards_by_text))))
    return sorted(shard_sizes.values())


def compute_minimax_shard_size(rows, n_shards, leading_texts=()):
    """Minimize the largest shard size by dynamic programming over all contiguous partitions."""
    group_sizes = Counter()
    for _, text in rows:
        group_sizes[
            text not in leading_texts, hashlib.sha256(text.encode()).digest()
        ] += (len(text) + 8)
    prefix_sums = np.array(
        [0, *accumulate(size for _, size in sorted(group_sizes.items()))]
    )
    best_sizes = prefix_sums
    for _ in range(n_shards - 1):
        candidates = (
            np.maximum(best_sizes[: i + 1], end - prefix_sums[: i + 1])
            for i, end in enumerate(prefix_sums)
        )
        best_sizes = np.array([max_sizes.min() for max_sizes in candidates])
    return best_sizes[-1]


@pytest.mark.parametrize(("count", "shards"), [(60, 5), (9000, 7), (10, 1)])
def test_minimizes_largest_shard_size(spark, count, shards):
    rng = random.Random(count)
    rows = [
        (n, f"{rng.randrange(count)}" * rng.choice([1, 1, 30])) for n in range(count)
    ]
    assert check_shards_and_get_sizes(spark, rows, shards)[
        -1
    ] == compute_minimax_shard_size(rows, shards)


@pytest.mark.parametrize("copies", [20, 40])
def test_boundaries_are_optimal_with_group_below_or_above_mean_shard_size(
    spark, copies
):
    rows = [(n, "same" if n < copies else f"{n:04d}") for n in range(120 + copies)]
    leading_texts = ["same"] * (5 * copies >= len(rows))
    assert check_shards_and_get_sizes(spark, rows, 5)[-1] == compute_minimax_shard_size(
        rows, 5, leading_texts
    )


def test_slightly_oversized_group_shares_shard_with_adjacent_group_when_optimal(spark):
    def generate_hash_ordered_texts(*lengths):
        rng = random.Random(1)
        while True:
            texts = [
                f"{rng.randrange(100):02d}".ljust(length, "x") for length in lengths
            ]
            if texts == sorted(
                texts, key=lambda text: hashlib.sha256(text.encode()).digest()
            ):
                return texts

    large_text = "y" * 102
    rows = list(enumerate([large_text, *generate_hash_ordered_texts(2, 52, 52, 82)]))
    assert compute_minimax_shard_size(rows, 3, [large_text]) == 120
    assert check_shards_and_get_sizes(spark, rows, 3) == [90, 120, 120]


def test_skewed_group_leaves_other_shards_balanced(spark):
    rows = [(n, "same" if n % 3 == 0 else f"{n:04d}") for n in range(1500)]
    assert check_shards_and_get_sizes(spark, rows, 11) == [1200] * 10 + [6000]


def test_no_shard_is_empty_when_another_can_be_split(spark):
    assert check_shards_and_get_sizes(
        spark, [(n, f"{n:02d}") for n in range(25)], 24
    ) == [10] * 23 + [20]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_with_fewer_groups_than_shards(spark, rows):
    assert len(check_shards_and_get_sizes(spark, rows, 24)) == len(
        {text or "" for _, text in rows}
    )


@pytest.mark.parametrize("count", [30, 0])
def test_writes_one_sorted_file_per_shard_slot_range(spark, tmp_path, count):
    documents_df = table(spark, [(n, f"{n:02d}") for n in range(count)])
    write_shards(documents_df, 3, str(tmp_path / "shards"), rows_per_file=6)
    files = sorted(tmp_path.glob("shards/shard=*/slot_range=*/*.parquet"))
    slots = [
        [row.slot for row in spark.read.parquet(str(file)).collect()] for file in files
    ]
    assert slots == [list(range(6)), list(range(6, 10))] * (count // 10)


def test_sample_data_shards_are_balanced_with_valid_checksums(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    texts_by_id = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    shard_sizes = Counter()
    for row in queries.balanced_shards(spark, sample_dir).collect():
        assert row.text_crc32 == zlib.crc32(texts_by_id.pop(row.doc_id).encode())
        shard_sizes[row.shard] += row.size
    assert not texts_by_id
    assert max(shard_sizes.values()) < 1.1 * shard_sizes.total() / 24
