from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from citeloom.llm.mixing import Curriculum, schedules_by_name, round_robin_schedules
from citeloom.llm.queries import CURRICULUM, source_mix
from tests.llm.texts import documents, generate_text, read_sample_rows, tokenize_words
from tests.support import get_executed_plan, rows_of, sample_folder


def create_documents_with_source(spark, rows):
    return documents(spark, rows, ", source string")


def expected_capped_targets(source_sizes):
    """Allocate 150% of the total word count using round-robin weights 5, 2, 1, capping each source at twice its size."""
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(rows, placements):
    """Assert that each source's sampled word count is within half its largest document of the target.

    ``placements`` has one (source, size, source_size, target, sampled words) per input row (doc_id, text, source).
    """
    source_sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = defaultdict(int)
    for _, text, source in rows:
        source_sizes[source] += len(tokenize_words(text))
    targets = expected_capped_targets(source_sizes)
    assert len(placements) == len(rows)
    for source, size, source_size, target, n_words in placements:
        assert source_size == source_sizes[source] and target == pytest.approx(
            targets[source]
        )
        assert n_words in (0, size, 2 * size)
        sampled_words[source] += n_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in source_sizes
    )


def test_edge_case_sources_meet_targets(spark, either_size):
    sources = ["hot"] * 6 + [None, "", "=", "Z", "a", "￿", "😀", "src10", "src2"]
    rows = [
        (i, generate_text(i, i % 17), sources[i % len(sources)]) for i in range(600)
    ]
    rows += [
        *rows[:30],
        (None, "no id", "a"),
        (None, None, None),
        (700, None, "wordless"),
        (701, "a b", "tiny"),
    ]
    placements_df = CURRICULUM.place(create_documents_with_source(spark, rows))
    word_counts_df = placements_df.selectExpr(
        "source", "size", "source_size", "target", "size * size(positions)"
    )
    assert_meets_targets(rows, word_counts_df.collect())


def test_source_proportions_follow_schedules_throughout_training(spark):
    rows = [(i, "five words in each one", "ab"[i % 2]) for i in range(2_000)] + [
        (-1, "left out", "c")
    ]
    mix = (
        Curriculum(schedules_by_name({"a": (1, 0), "b": (0, 0.5, 1)}))
        .mix(create_documents_with_source(spark, rows))
        .collect()
    )
    assert [row.position for row in mix] == sorted(row.position for row in mix) and len(
        mix
    ) == 2_000
    for decile in range(10):
        decile_rows = mix[200 * decile : 200 * (decile + 1)]
        assert sum(row.source == "b" for row in decile_rows) == pytest.approx(
            20 * decile + 10, abs=2
        )
        assert decile_rows[100].position == pytest.approx(decile / 10 + 0.05, abs=0.002)


def test_source_is_not_sampled_at_zero_weight_and_epochs_do_not_overlap(spark):
    rows = [(i, "two words", "a") for i in range(50)]
    mix = (
        Curriculum(round_robin_schedules((1, 0, 0, 1)), volume=2)
        .mix(create_documents_with_source(spark, rows))
        .collect()
    )
    assert [row.epoch for row in mix] == [0] * 50 + [1] * 50 and mix[
        49
    ].position < 1 / 3 < 2 / 3 < mix[50].position


def test_enforces_max_epochs_when_target_volume_is_unreachable(spark):
    rows = [(i, "two words", "ab"[i % 2]) for i in range(10)]
    assert (
        Curriculum(round_robin_schedules((1,), (9,)), volume=10, max_epochs=3)
        .mix(create_documents_with_source(spark, rows))
        .count()
        == 30
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = create_documents_with_source(
        spark, [(i, generate_text(i, 1 + i % 9), "abc"[i % 3]) for i in range(200)]
    )
    baseline = rows_of(Curriculum(round_robin_schedules((3, 1), (1,))).mix(docs_df))
    configure("spark.sql.shuffle.partitions", 19)
    assert (
        rows_of(
            Curriculum(round_robin_schedules((3, 1), (1,))).mix(docs_df.repartition(7))
        )
        == baseline
    )
    assert (
        rows_of(Curriculum(round_robin_schedules((3, 1), (1,)), seed=1).mix(docs_df))
        != baseline
    )


def test_source_mix_on_sample_data_avoids_python_udfs_and_text_shuffle(spark):
    rows = read_sample_rows("documents", "doc_id", "text", "source")
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    result_df = source_mix(spark, sample_folder("sf0.01"))
    assert_meets_targets(
        rows, [(source_by_id[row.doc_id], *row[1:5]) for row in result_df.collect()]
    )
    plan = get_executed_plan(result_df)
    assert (
        not re.search("Python|Arrow|Pandas", plan)
        and "text#" not in plan[: plan.index("Exchange hashpartitioning")]
    )
