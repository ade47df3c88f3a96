"""Multinomial naive Bayes with the model stored as a sparse table, so vocabulary size and label count are unbounded.

A label's score is its log prior, plus its baseline log-likelihood for an unseen word times the document's number
of in-vocabulary words, plus a bonus for each word seen with that label in training. Only the bonuses depend on
both word and label, and only non-zero bonuses are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    posexplode_outer,
    rint,
    struct,
)

from citeloom.operators.joins import SkewJoin, skew_join
from citeloom.sources.scratch import save, save_with_count

_UNITS_PER_NAT = 1_000_000


def classify(documents: DataFrame, smoothing: float = 0.3) -> DataFrame:
    """Train on the labelled subset of materialized documents (id, words, label) and predict (id, label) for all.

    A document with no in-vocabulary words gets the most frequent label. If no documents are labelled, all
    predictions are null. Scores are summed as fixed-point integers, so the result does not depend on row order.
    """
    documents = documents.toDF("id", "words", "label")
    labelled = documents.filter("label IS NOT NULL")
    frequencies = save(
        labelled.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    vocabulary_size = max(frequencies.select("word").distinct().count(), 1)
    word_count = coalesce(F.sum(array_size("words")), lit(0))
    label_stats = labelled.groupBy("label").agg(
        _fixed_point_log(count("*")).alias("prior"),
        _fixed_point_log(smoothing / (word_count + smoothing * vocabulary_size)).alias(
            "base"
        ),
    )
    labels, label_count = save_with_count(
        label_stats.orderBy("label").withColumn("code", monotonically_increasing_id())
    )
    if not label_count:
        return documents.select("id", "label")

    entry = struct(
        "code",
        "prior",
        "base",
        _fixed_point_log(1 + col("count") / smoothing).alias("bonus"),
    )
    model = save(
        skew_join(frequencies, labels, "label")
        .groupBy("word")
        .agg(collect_list(entry).alias("entries"))
    )
    words = documents.select("id", explode_outer("words").alias("word"))
    word_entries = SkewJoin(words, "word").join(words, model, "left").repartition("id")
    # Count only a word's first entry so that each in-vocabulary occurrence is counted once.
    score_terms = (
        word_entries.select("id", posexplode_outer("entries").alias("at", "entry"))
        .groupBy("id", "entry.code", "entry.prior", "entry.base")
        .agg(F.sum("entry.bonus").alias("bonus"), expr("count_if(at = 0) AS words"))
        .withColumn("known", expr("sum(words) OVER (PARTITION BY id)"))
    )
    best = score_terms.groupBy("id", "known").agg(
        expr("max(struct(prior + known * base + bonus AS score, code)) AS best")
    )
    predictions = save(
        best.selectExpr(
            "id", f"greatest(best, {_best_baseline_label(labels)}).code AS code"
        )
    )
    return skew_join(predictions, labels.select("code", "label"), "code").select(
        "id", "label"
    )


def _fixed_point_log(ratio: Column) -> Column:
    return rint(log(ratio) * _UNITS_PER_NAT).cast("bigint")


def _best_baseline_label(labels: DataFrame) -> str:
    """Build a SQL expression for the best (score, code) without bonuses, given a document's ``known`` word count.

    Only labels on the Pareto front of (prior, base) can be the best. Priors are derived from document counts, so
    n labelled documents yield at most sqrt(2n) distinct priors, which bounds the rows collected to the driver.
    """
    best_per_prior = labels.groupBy("prior").agg(F.max(struct("base", "code")))
    pareto_front: list[tuple[int, int, int]] = []
    for prior, (base, code) in sorted(best_per_prior.collect(), reverse=True):
        if not pareto_front or base > pareto_front[-1][1]:
            pareto_front.append((prior, base, code))
    literals = ", ".join(
        f"array({prior}L, {base}L, {code}L)" for prior, base, code in pareto_front
    )
    return f"array_max(transform(array({literals}), term -> struct(term[0] + known * term[1] AS score, term[2] AS code)))"
