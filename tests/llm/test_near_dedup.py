import random
import re
from itertools import combinations

import pytest

from stintwise.llm import queries, tiles
from stintwise.llm.components import connected_components
from stintwise.llm.hamming_join import HammingIndex, find_hamming_edges
from stintwise.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from stintwise.llm.stages import StagingWorkspace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)
from tests.usage import usage_of

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def find_connected_components(items, has_edge):
    """Return, for each item, the indices of all items in its connected component."""
    components = [{node} for node in range(len(items))]
    for i, j in combinations(range(len(items)), 2):
        if components[i] is not components[j] and has_edge(items[i], items[j]):
            merged = components[i] | components[j]
            for node in merged:
                components[node] = merged
    return components


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets = []
    for _, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = find_connected_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    component_ids = [min(rows[i][0] for i in component) for component in components]
    return sort_rows(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def test_components_match_brute_force_with_tiling(spark):
    base_text = generate_text(10, 200)
    edit_chain = [generate_text(11, 200)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 4))
    unique_words = [f"w{i}" for i in range(22)]
    texts = [
        *(replace_random_words(base_text, seed, seed % 9) for seed in range(90)),
        *edit_chain,
        base_text.upper().replace(" ", "\t\n"),
        # Sharing 17 of 20 shingles exactly meets the threshold; 11 of 13 falls below it.
        *(" ".join(unique_words[:n_words]) for n_words in (22, 19, 15, 13)),
        *("a", "A", "a b", "a  B", "a b c", "é", "É", "a\xa0b"),
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    result_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(3, 0.85), block_rows=8
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == brute_force(rows, 3, 85)


def test_pages_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    texts = [
        f"{generate_text(0, 170)} {generate_text(n, 22 + n % 5)}" for n in range(1, 201)
    ]
    rows = list(
        enumerate([*texts, *(replace_random_words(text, 0, 2) for text in texts[:20])])
    )
    original_in_tiles = tiles._in_tiles
    large_payload_counts = []

    def in_tiles_spy(df, ahead):
        large_payload_counts.append(df.where("length(payload) > 256").count())
        return original_in_tiles(df, ahead)

    monkeypatch.setattr(tiles, "_in_tiles", in_tiles_spy)
    result_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(3, 0.85), block_rows=16
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == brute_force(rows, 3, 85)
    assert result_df.where("kept").count() == len(texts)
    assert len(rows) < sum(large_payload_counts) < 3 * len(rows)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    documents_df = table(
        spark, [*EDGE_CASE_ROWS, (9, replace_random_words(generate_text(3, 120), 0, 1))]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - {(None, generate_text(2, 90))}
    )


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).count() == 0


def test_hamming_join_finds_all_pairs_within_max_distance(spark):
    index = HammingIndex(chunks=4, chunk_symbols=3)
    rng = random.Random(0)
    signatures = []
    for _ in range(60):
        signatures.append(bytearray(rng.randbytes(index.symbols)))
        signatures.append(signatures[-1].copy())
        for position in rng.sample(
            range(index.symbols), index.max_distance + rng.randint(0, 1)
        ):
            signatures[-1][position] ^= 0x81
    nodes_df = spark.createDataFrame(
        enumerate(signatures), "node long, signature binary"
    )
    with StagingWorkspace(spark) as workspace:
        actual = collect_sorted_rows(
            connected_components(
                find_hamming_edges(nodes_df, index, workspace), workspace
            ),
            "*",
        )
    components = find_connected_components(
        signatures, lambda a, b: sum(map(int.__ne__, a, b)) <= index.max_distance
    )
    assert actual == sort_rows(
        (node, min(component))
        for node, component in enumerate(components)
        if len(component) > 1
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 110)),
        (300, 300),
    ]
    with StagingWorkspace(spark) as workspace:
        components_df = connected_components(
            spark.createDataFrame(edges, "node long, other long"), workspace
        )
        components = dict(components_df.collect())
    assert components == dict.fromkeys(path, 0) | dict.fromkeys(
        [200, *range(100, 110)], 100
    )


def test_rejects_similarity_threshold_too_low_for_index():
    with pytest.raises(ValueError, match="similarity"):
        SimilarityConfig(similarity=0.3)


def test_sample_data_matches_brute_force(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_copies(spark, sample_dir), *COLUMNS
    ) == brute_force(rows, 3, 85)


def test_avoids_broadcasts_and_preserves_session_config(spark):
    documents_df = table(spark, [(1, generate_text(1, 99)), (2, generate_text(1, 100))])
    original_conf = spark.conf.getAll
    with usage_of(spark) as usage:
        find_near_duplicates(documents_df, SimilarityConfig(3, 0.85))
    assert usage.plans
    assert not any("BroadcastExchange" in plan for plan in usage.plans)
    for key in ("autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold"):
        assert spark.conf.get(f"spark.sql.{key}", None) == original_conf.get(
            f"spark.sql.{key}"
        )
