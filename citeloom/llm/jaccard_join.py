"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Shingles are sorted globally by ascending frequency. Two sets that share at least ``a`` shingles then share at
least ``m`` within their first ``size - a + m``. The classic prefix filter uses ``m = 1``. Here each set extends
its prefix as long as that costs less than the verifications it is estimated to save, and a pair is verified
only if it has the corresponding number of matches (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). The extra shingles only prune candidates; they never generate any.

Three optimisations keep the work proportional to the corpus without introducing false negatives:

* Identical sets are deduplicated before the join and represented by their lowest doc_id.
* A set is pruned if it has more shingles unique to it than a similar set could be missing.
  Counting a hash-based sample of all shingles is enough to prove this for most documents.
* For connected components, each set is first verified against its best candidate. Sets that match the same hub
  form a cluster (``family``) and are not paired, so a large near-duplicate cluster costs one check per member.

Shingles are compared by 64-bit hashes, whole sets by 128-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from citeloom.llm import arrays
from citeloom.llm.batches import map_chunks
from citeloom.llm.frames import (
    KEY,
    select_keyed_text,
    deduplicate_by_key,
    checkpoint_step,
    temp_column_name,
    text_version,
    join_doc_results,
)
from citeloom.llm.words import Words
from citeloom.operators.graphs import connected_components
from citeloom.operators.joins import SkewJoin, join_many_to_many, skew_join
from citeloom.sources.files import ManagedFolder
from citeloom.sources.scratch import scratch_folder

# Multiplier on the minimum shingle sampling rate needed to prove that a set is isolated.
SKETCH_MARGIN = 1.75

_SKETCH_SCHEMA = (
    "doc_id long, version int, size long, fingerprint binary, witnesses array<long>"
)


class SimilarPairs(NamedTuple):
    """``pairs`` (left_id, right_id, similarity) holds similar representatives, with the smaller id on the left.

    ``members`` (doc_id, n_shingles, representative_id) maps each row to the lowest doc_id with the same shingle set.
    """

    pairs: DataFrame
    members: DataFrame


class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Matching is ASCII case-insensitive. A text shorter than a shingle forms a single shingle. Null texts and texts
    without words have an empty set and never match; neither do rows with a null id. Rows that share an id are each
    compared on their own text. Texts are never truncated. ``max_matches`` affects only performance.
    """

    def __init__(
        self, shingle_words: int = 5, threshold: float = 0.8, max_matches: int = 6
    ):
        if not 0 < threshold <= 1 or min(shingle_words, max_matches) < 1:
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words and max_matches positive"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.max_matches = max_matches

    def components(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles and component_id (the lowest id in the connected component) for every row."""
        return self._components(docs).drop("version")

    def one_per_component(self, docs: DataFrame) -> DataFrame:
        """Keep the lowest-id document of each component and all unmatched documents. Duplicate rows are kept once."""
        duplicate_keys = (
            self._components(docs)
            .filter("doc_id > component_id")
            .select(*KEY)
            .distinct()
        )
        is_first_col = temp_column_name(docs, "is_first")
        flagged = join_doc_results(
            docs,
            duplicate_keys,
            lambda match: struct(match.isNull().alias(is_first_col)),
            once=True,
        )
        return flagged.filter(col(is_first_col)).drop(is_first_col)

    def pairs(self, docs: DataFrame) -> SimilarPairs:
        """Return all similar pairs of distinct sets. Unlike components, the output is quadratic in cluster size."""
        with scratch_folder(docs.sparkSession, "jaccard") as folder:
            sketches, sets, ranked = self._prepare(docs, folder)
            edges = self._links_between(
                ranked.withColumn("family", col("set_id")), ranked, folder
            )
            for side in ("a", "b"):
                edges = edges.join(
                    sets.selectExpr(f"set_id AS {side}", f"doc_id AS doc_{side}"), side
                )
            pairs = edges.selectExpr(
                "least(doc_a, doc_b) left_id",
                "greatest(doc_a, doc_b) right_id",
                "similarity",
            )
            members = _map_sets_to_documents(
                sketches, sets.selectExpr("fingerprint", "doc_id AS representative_id")
            )
            return SimilarPairs(
                checkpoint_step(pairs), checkpoint_step(members.drop("version"))
            )

    def _components(self, docs: DataFrame) -> DataFrame:
        with scratch_folder(docs.sparkSession, "jaccard") as folder:
            sketches, sets, ranked = self._prepare(docs, folder)
            hubs = self._verified(
                _select_best_candidates(ranked, folder), ranked
            ).selectExpr("a AS set_id", "b AS hub")
            hubs = checkpoint_step(hubs, folder)

            def assign_clusters(df: DataFrame) -> DataFrame:
                return df.join(hubs, "set_id", "left").withColumn(
                    "family", coalesce("hub", "set_id")
                )

            cluster_edges = self._links_between(
                assign_clusters(ranked), ranked, folder
            ).select("family_a", "family_b")
            merged_clusters = connected_components(cluster_edges).toDF(
                "family", "merged"
            )
            labelled = assign_clusters(sets).join(merged_clusters, "family", "left")
            labelled = checkpoint_step(
                labelled.selectExpr(
                    "fingerprint", "doc_id", "nvl(merged, family) AS label"
                ),
                folder,
            )
            component_ids = checkpoint_step(
                labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")),
                folder,
            )
            set_components = skew_join(labelled, component_ids, "label").select(
                "fingerprint", "component_id"
            )
            return checkpoint_step(_map_sets_to_documents(sketches, set_components))

    def _prepare(
        self, docs: DataFrame, folder: ManagedFolder
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return per-row sketches, the distinct sets, and the frequency-ranked shingles of sets that may match."""
        sample_rate = min(1.0, SKETCH_MARGIN * float(1 - self.threshold))
        sketch_fn = partial(
            _build_sketches, width=self.shingle_words, witness_share=sample_rate
        )
        keyed_docs = docs.select(
            "text", col("doc_id").cast("long"), text_version().alias("version")
        )
        sketches = map_chunks(keyed_docs, sketch_fn, _SKETCH_SCHEMA).withColumn(
            "set_id", monotonically_increasing_id()
        )
        sketches = checkpoint_step(sketches, folder)
        sets = checkpoint_step(
            self._distinct_sets(sketches.filter("size > 0 AND doc_id IS NOT NULL")),
            folder,
        )

        texts = deduplicate_by_key(select_keyed_text(docs), KEY, col("doc_id")).join(
            sets.filter("NOT isolated"), list(KEY)
        )
        shingle_fn = partial(_shingle_lists, width=self.shingle_words)
        shingles = map_chunks(
            texts.select("text", "set_id"),
            shingle_fn,
            "set_id long, size long, shingles array<long>",
        )
        ranked = _sort_shingles_by_frequency(checkpoint_step(shingles, folder), folder)
        return sketches, sets, checkpoint_step(self._with_prefixes(ranked), folder)

    def _distinct_sets(self, sketches: DataFrame) -> DataFrame:
        """Keep the lowest-key row of each set, flagged ``isolated`` if its sampled shingles rule out any match."""
        by_shingle = sketches.select(
            "set_id", explode("witnesses").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("set_id").alias("set_id"), F.count("*").alias("holders")
        ).filter("holders = 1")
        unique_counts = unique_shingles.groupBy("set_id").agg(F.count("*").alias("own"))
        representatives = sketches.groupBy("fingerprint").agg(
            F.min(struct(*KEY, "set_id", "size")).alias("row")
        )
        sets_with_counts = representatives.select("fingerprint", "row.*").join(
            unique_counts, "set_id", "left"
        )
        return sets_with_counts.withColumn(
            "isolated", expr(f"nvl(own, 0) > {self._may_lack}")
        ).drop("own")

    def _with_prefixes(self, ranked: DataFrame) -> DataFrame:
        """Choose the number of ``matches`` each set requires, and slice that ``prefix`` from its shared shingles.

        Each posting list entry of the shortest prefix is a potential candidate and costs a prefix comparison.
        A candidate that passes costs a full set comparison. It accounts for ``matches`` entries in the posting
        lists of the extended prefix, which gives an estimate of how many candidates pass.
        """
        min_prefix_length = f"int({self._may_lack} + 1 - own)"
        entries_expr = f"""transform(sequence(0, {self.max_matches - 1}),
            extra -> aggregate(slice(others, 1, {min_prefix_length} + extra), 0L, (total, list) -> total + list))"""
        cost_expr = f"entries[0] * ({min_prefix_length} + extra) + size * least(entries[0], listed / (extra + 1))"
        min_cost_expr = f"array_min(transform(entries, (listed, extra) -> struct({cost_expr} AS cost, extra + 1 AS matches)))"
        return (
            ranked.filter(f"own <= {self._may_lack}")
            .withColumn("entries", expr(entries_expr))
            .withColumn(
                "matches",
                expr(f"int(least({min_cost_expr}.matches, size - {self._may_lack}))"),
            )
            .withColumn(
                "prefix", expr(f"slice(shared, 1, {min_prefix_length} + matches - 1)")
            )
            .drop("others", "entries")
        )

    def _links_between(
        self, clustered_sets: DataFrame, ranked: DataFrame, folder: ManagedFolder
    ) -> DataFrame:
        """Find all similar pairs of sets that belong to different clusters.

        In each shingle's posting list, only sets outside the largest cluster probe for matches.
        """
        postings = _prefix_postings(clustered_sets, "family").filter(
            f"place <= {self._may_lack}"
        )
        cluster_counts = postings.groupBy("shingle", "family").agg(
            F.count("*").alias("sets"), F.min("size").alias("size")
        )
        shingle_stats = cluster_counts.groupBy("shingle").agg(
            expr("max(struct(sets, family)).family AS largest"),
            F.min("size").alias("least_size"),
            F.count("*").alias("families"),
        )
        cross_cluster_postings = _join_shingle_stats(
            postings, shingle_stats.filter("families > 1"), folder
        )
        viable_postings = cross_cluster_postings.filter(
            f"size - place >= {self._overlap_needed('size', 'least_size')}"
        )
        entry_expr = "struct(set_id, family, size, place, family != largest AS outside)"
        entries = checkpoint_step(
            viable_postings.selectExpr("shingle", f"{entry_expr} AS b"), folder
        )

        joined = join_many_to_many(
            entries.filter("b.outside").withColumnRenamed("b", "a"), entries, "shingle"
        ).filter(
            f"""(NOT b.outside OR a.family < b.family)
                AND least(a.size - a.place, b.size - b.place) >= {self._overlap_needed("a.size", "b.size")}"""
        )
        ordered_pairs = joined.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        candidates = ordered_pairs.selectExpr(
            "a.set_id AS a",
            "b.set_id AS b",
            "a.family AS family_a",
            "b.family AS family_b",
        )
        return self._verified(
            self._with_enough_matches(candidates.distinct(), ranked), ranked
        )

    def _with_enough_matches(
        self, candidates: DataFrame, ranked: DataFrame
    ) -> DataFrame:
        """Keep candidates (a, b) whose extended prefixes overlap by at least the smaller of their ``matches``."""
        with_prefixes = _join_pair_columns(candidates, ranked, "prefix", "matches")
        filtered = with_prefixes.filter(
            "size(array_intersect(prefix_a, prefix_b)) >= least(matches_a, matches_b)"
        )
        return filtered.select(*candidates.columns)

    def _verified(self, candidates: DataFrame, ranked: DataFrame) -> DataFrame:
        """Keep candidates (a, b) that meet the threshold, and add their exact ``similarity``."""
        candidates = _join_pair_columns(candidates, ranked, "size", "shared")
        with_overlap = candidates.withColumn(
            "overlap", F.size(array_intersect("shared_a", "shared_b"))
        )
        similar_pairs = with_overlap.filter(
            f"overlap >= {self._overlap_needed('size_a', 'size_b')}"
        )
        return similar_pairs.withColumn(
            "similarity", expr("overlap / (size_a + size_b - overlap)")
        )

    @property
    def _may_lack(self) -> str:
        """SQL expression for the maximum number of a set's shingles that a similar set can be missing."""
        return f"(size * {self.threshold.denominator - self.threshold.numerator} div {self.threshold.denominator})"

    def _overlap_needed(self, size: str, other_size: str) -> str:
        """Return a SQL expression for the minimum overlap at which sets of these sizes meet the threshold."""
        numerator = self.threshold.numerator
        denominator = self.threshold.numerator + self.threshold.denominator
        return f"((({size} + {other_size}) * {numerator} + {denominator - 1}) div {denominator})"


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and their offsets."""
    words = Words(texts, lower=True)
    starts = words.window_starts(width)
    hashes = words.window_hashes(width)[starts]
    text_indices = words.texts[starts]
    for count in np.unique(words.counts[(words.counts > 0) & (words.counts < width)]):
        short_indices = np.flatnonzero(words.counts == count)
        hashes = np.append(
            hashes, words.window_hashes(count)[words.offsets[short_indices]]
        )
        text_indices = np.append(text_indices, short_indices)
    hash_order = np.argsort(hashes)
    order = hash_order[
        np.argsort(
            text_indices[hash_order].astype(np.min_scalar_type(len(texts))),
            kind="stable",
        )
    ]
    order = order[arrays.change_mask(hashes[order], text_indices[order])]
    return hashes[order], arrays.lengths_to_offsets(
        np.bincount(text_indices[order], minlength=len(texts))
    )


def _build_sketches(chunk: pa.RecordBatch, width: int, witness_share: float) -> dict:
    """Compute each set's size and fingerprint, and sample shingles in the lowest ``witness_share`` of the hash range."""
    hashes, offsets = _shingle_sets(chunk["text"], width)
    fingerprint_parts = [
        arrays.run_sums(values, offsets, np.uint64)
        for values in (hashes, arrays.mix64(hashes))
    ]
    is_sampled = hashes >> 32 < round(witness_share * 2**32)
    return {name: chunk[name] for name in KEY} | {
        "size": np.diff(offsets),
        "fingerprint": arrays.binary_column(
            np.column_stack(fingerprint_parts), 16 * np.arange(len(offsets))
        ),
        "witnesses": arrays.list_column(
            hashes[is_sampled].view(np.int64),
            arrays.lengths_to_offsets(is_sampled)[offsets],
        ),
    }


def _shingle_lists(chunk: pa.RecordBatch, width: int) -> dict:
    hashes, offsets = _shingle_sets(chunk["text"], width)
    shingles = arrays.list_column(hashes.view(np.int64), offsets)
    return {"set_id": chunk["set_id"], "size": np.diff(offsets), "shingles": shingles}


def _join_shingle_stats(
    df: DataFrame, shingle_stats: DataFrame, folder: ManagedFolder
) -> DataFrame:
    """Join per-shingle statistics that are too large to broadcast, splitting frequent shingles to handle skew."""
    return SkewJoin(df, "shingle").join(
        df, checkpoint_step(shingle_stats, folder), bulky=True
    )


def _sort_shingles_by_frequency(sets: DataFrame, folder: ManagedFolder) -> DataFrame:
    """Sort each set's ``shared`` shingles by frequency in other sets (``others``); only count unique ones (``own``)."""
    exploded = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = (
        exploded.groupBy("shingle")
        .agg(expr("count(*) - 1 AS others"))
        .filter("others > 0")
    )
    by_set = _join_shingle_stats(exploded, frequencies, folder).groupBy(
        "set_id", "size"
    )
    ordered = by_set.agg(
        sort_array(collect_list(struct("others", "shingle"))).alias("items")
    )
    return ordered.selectExpr(
        "set_id",
        "size",
        "size - size(items) AS own",
        "items.shingle AS shared",
        "items.others",
    )


def _prefix_postings(ranked: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode prefixes into one row per shared shingle, with its position (``place``) in the full sorted set."""
    entries = ranked.select(
        "set_id",
        "size",
        "own",
        "matches",
        *extra_columns,
        posexplode("prefix").alias("at", "shingle"),
    )
    return entries.withColumn("place", col("own") + col("at"))


def _join_pair_columns(
    candidates: DataFrame, ranked: DataFrame, *columns: str
) -> DataFrame:
    """Join the given columns for both sets in each pair, suffixed with ``_a`` and ``_b``."""
    for side in ("a", "b"):
        side_df = ranked.selectExpr(
            f"set_id AS {side}", *(f"{name} AS {name}_{side}" for name in columns)
        )
        candidates = candidates.join(side_df, side)
    return candidates


def _select_best_candidates(ranked: DataFrame, folder: ManagedFolder) -> DataFrame:
    """Select at most one candidate pair (a, b) per set.

    Each prefix shingle votes for a hub: the set in its posting list with the lowest fraction of unique
    shingles. Each set is paired with the hub that gets the most votes from its prefix.
    """
    postings = _prefix_postings(ranked)
    shingle_hubs = postings.groupBy("shingle").agg(
        expr("min(struct(own / size AS oddness, set_id, matches)) AS hub")
    )
    votes = _join_shingle_stats(postings, shingle_hubs, folder).filter(
        "set_id != hub.set_id"
    )
    eligible_hubs = (
        votes.groupBy("set_id", "matches", "hub")
        .count()
        .filter("count >= least(matches, hub.matches)")
    )
    return eligible_hubs.groupBy(col("set_id").alias("a")).agg(
        expr("min(struct(-count, hub)).hub.set_id AS b")
    )


def _map_sets_to_documents(sketches: DataFrame, set_mapping: DataFrame) -> DataFrame:
    """Map each row to the id in the second column of ``set_mapping``, or to its own id if excluded from the join."""
    id_col = set_mapping.columns[1]
    joined = skew_join(
        sketches.select(*KEY, "size", "fingerprint"),
        set_mapping,
        "fingerprint",
        how="left",
    )
    return joined.selectExpr(
        *KEY,
        "size AS n_shingles",
        f"nvl2(doc_id, nvl({id_col}, doc_id), NULL) AS {id_col}",
    )
