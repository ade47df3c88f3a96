from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from citeloom.llm.jaccard_join import JaccardJoin
from citeloom.llm.queries import near_duplicate_components
from citeloom.sources.literals import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    tokenize_lowercase_words,
    generate_text,
    read_sample_rows,
)
from tests.support import get_executed_plan, rows_of, sample_folder


def shingles(text, width):
    words = tokenize_lowercase_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def brute_force_pairs(rows, width, threshold_pct):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def brute_force_components(rows, width, threshold_pct):
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in brute_force_pairs(rows, width, threshold_pct):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return sort_rows(
        (doc_id, len(shingles(text, width)), min(components[doc_id]))
        for doc_id, text in rows
    )


def make_near_duplicate_rows():
    """Build near-duplicate clusters straddling the thresholds, a transitive chain, and short or low-vocabulary texts."""
    texts = [*EDGE_CASE_TEXTS * 2, "ONE", "Two words", "two\nWORDS", "two words more"]
    texts += [
        apply_random_edits(generate_text(cluster, 30 + 25 * cluster), seed, seed % 5)
        for cluster in range(5)
        for seed in range(25)
    ]
    chain_words = generate_text(99, 200).split()
    texts += [" ".join(chain_words[start : start + 70]) for start in range(0, 120, 4)]
    texts += [generate_text(seed, 40, vocabulary=2) for seed in range(30)]
    return [(i * 89 % 401 - 20, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "percent", "max_matches"), [(4, 85, 6), (2, 50, 12), (5, 100, 1)]
)
def test_components_match_brute_force(spark, width, percent, max_matches):
    rows = make_near_duplicate_rows()
    result_df = JaccardJoin(width, percent / 100, max_matches).components(
        documents(spark, rows)
    )
    assert rows_of(result_df) == brute_force_components(rows, width, percent)


def test_pairs_expanded_by_members_match_brute_force(spark, as_if_large):
    rows = make_near_duplicate_rows()
    pairs_df, members_df = JaccardJoin(5, 0.8).pairs(documents(spark, rows))
    ids_by_representative = defaultdict(list)
    for doc_id, _, representative in rows_of(members_df):
        ids_by_representative[representative].append(doc_id)
    actual_pairs = {
        pair for ids in ids_by_representative.values() for pair in combinations(ids, 2)
    }
    text_by_id = dict(rows)
    for left, right, similarity in pairs_df.collect():
        left_set = shingles(text_by_id[left], 5)
        right_set = shingles(text_by_id[right], 5)
        assert left < right and similarity == len(left_set & right_set) / len(
            left_set | right_set
        )
        actual_pairs |= {
            (min(a, b), max(a, b))
            for a in ids_by_representative[left]
            for b in ids_by_representative[right]
        }
    assert actual_pairs == brute_force_pairs(rows, 5, 80)


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = generate_text(5, 21).split()
    duplicate_rows = [
        (3, " ".join(words[:20])),
        (4, " ".join(words[:17])),
        (9, " ".join(words[:20])),
    ]
    unmatched_rows = [
        (None, duplicate_rows[0][1]),
        (1, None),
        (2, ""),
        (5, " ".join(words[4:])),
    ]
    deduped_df = JaccardJoin(1, 0.85).one_per_component(
        documents(spark, duplicate_rows * 2 + unmatched_rows)
    )
    assert rows_of(deduped_df) == sort_rows([duplicate_rows[0], *unmatched_rows])
    plan = get_executed_plan(deduped_df)
    assert (
        "Exchange" not in plan[plan.index("Join") : plan.index("Window")]
    ), "the texts should be shuffled once"


def test_large_cluster_verifies_about_one_candidate_pair_per_member(spark, monkeypatch):
    base_words = generate_text(1, 400).split()
    candidate_counts = []
    original_verify = JaccardJoin._verified
    rows = [
        (i, " ".join([*base_words[:i], "changed", *base_words[i + 1 :]]))
        for i in range(400)
    ]

    def count_and_verify(join, candidates, ranked):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates, ranked)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert {
        row.component_id
        for row in JaccardJoin().components(documents(spark, rows)).collect()
    } == {0}
    assert sum(candidate_counts) < 3 * len(rows)


def test_prefix_extends_only_while_posting_lists_are_short(spark):
    shared_shingles = list(range(90))
    rows = [
        (1, 100, 10, shared_shingles, [1] * 90),
        (2, 100, 10, shared_shingles, [1] * 12 + [10**6] * 78),
    ]
    ranked_df = create_local_df(
        spark,
        rows,
        "set_id long, size long, own long, shared array<long>, others array<long>",
    )
    prefixes_df = JaccardJoin(threshold=0.8, max_matches=4)._with_prefixes(ranked_df)
    assert rows_of(prefixes_df.selectExpr("set_id", "matches", "size(prefix)")) == [
        (1, 4, 14),
        (2, 2, 12),
    ]


def test_near_duplicate_components_on_sample_data(spark):
    expected = brute_force_components(
        read_sample_rows("documents", "doc_id", "text"), 4, 85
    )
    assert (
        rows_of(near_duplicate_components(spark, sample_folder("sf0.01"))) == expected
    )
