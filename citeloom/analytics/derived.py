"""Datasets derived from a catalog for downstream analysis: a subcorpus extract and deduplicated works."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, lower, trim

from citeloom import settings
from citeloom.functions.text import normalize_identifier
from citeloom.model import TABLES
from citeloom.operators.graphs import connected_components
from citeloom.operators.joins import KeySet, SkewJoin, rows_matching, skew_join
from citeloom.session import run_concurrently
from citeloom.sources.corpus import Corpus, Ids
from citeloom.sources.scratch import save, scratch_path
from citeloom.sources.warehouse import Warehouse

EXTRACTED_CHILD_TABLES = (
    "works_authorships",
    "works_referenced_works",
    "works_topics",
    "works_primary_locations",
    "works_open_access",
)


def extract_subcorpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    authors: Ids | None = None,
    institutions: Ids | None = None,
) -> DataFrame:
    """Write the works of the given authors and institutions to ``output`` and return row counts per table and id.

    The extract includes those works' child rows, all their authors and the ``works`` rows they cite, copied
    unchanged into pinned tables. If neither ``authors`` nor ``institutions`` is given, the requested ids are used.
    """
    corpus = Corpus(spark, data_dir)
    if authors is not None or institutions is not None:
        authors, institutions = (
            () if ids is None else ids for ids in (authors, institutions)
        )

    def get_work_ids(kind: str, ids: Ids | None) -> DataFrame:
        authorship_keys = corpus.ordered_by("works_authorships", f"{kind}_id").select(
            "work_id", f"{kind}_id"
        )
        return rows_matching(
            authorship_keys, f"{kind}_id", corpus.requested_ids(kind, ids)
        ).select("work_id")

    seeds = KeySet(
        save(
            get_work_ids("author", authors)
            .union(get_work_ids("institution", institutions))
            .distinct()
        )
    )
    tables = {
        name: rows_matching(corpus.warehouse.read(name), "work_id", seeds)
        for name in EXTRACTED_CHILD_TABLES
    }
    authorships = tables["works_authorships"]
    references = tables["works_referenced_works"]
    work_ids = authorships.select("work_id").union(
        references.select("referenced_work_id")
    )
    tables["works"] = rows_matching(corpus.warehouse.read("works"), "id", work_ids)
    tables["authors"] = rows_matching(
        corpus.warehouse.read("authors"), "id", authorships.select("author_id")
    )

    extract = _publish(corpus, output, tables)
    keys = [
        extract.read(name).selectExpr(
            f"'{name}' table_name", f"{TABLES[name].key} entity_id"
        )
        for name in tables
    ]
    return (
        reduce(DataFrame.union, keys)
        .groupBy("table_name", "entity_id")
        .agg(count("*").alias("row_count"))
    )


def merge_duplicate_works(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map duplicate works to the minimum id in their group and count the works citing each merged work.

    Works are duplicates if they share a DOI, or both a title and an author set. Matching is transitive.
    Writes the id mapping ``merged_works`` and the remapped ``works_referenced_works`` to ``output``.
    """
    corpus = Corpus(spark, data_dir)
    dedup_keys = save(_build_dedup_keys(corpus))
    key_stats = dedup_keys.groupBy("mark").agg(
        F.min("work_id").alias("least_id"), count("*").alias("holders")
    )
    duplicate_edges = skew_join(
        dedup_keys, save(key_stats.filter("holders > 1")), "mark"
    ).select("work_id", "least_id")
    members = connected_components(duplicate_edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("merged_id"), count("*").alias("group_size")
    )
    id_map = save(
        skew_join(members, groups, "component").selectExpr(
            "node AS work_id", "merged_id", "group_size"
        )
    )

    references = edges = corpus.table("works_referenced_works")
    for id_col in references.columns:
        joined = SkewJoin(references, id_col).join(
            edges, id_map.selectExpr(f"work_id AS {id_col}", "merged_id"), "left"
        )
        edges = joined.withColumn(id_col, coalesce("merged_id", id_col)).select(
            *references.columns
        )
    ids = (
        corpus.table("works")
        .selectExpr("id AS work_id")
        .distinct()
        .join(id_map, "work_id", "left")
    )
    tables = {
        "merged_works": ids.selectExpr(
            "work_id",
            "nvl(merged_id, work_id) merged_id",
            "nvl(group_size, 1) group_size",
        ),
        "works_referenced_works": edges.filter(
            "work_id != referenced_work_id"
        ).distinct(),
    }

    warehouse = _publish(corpus, output, tables)
    citation_counts = (
        warehouse.read("works_referenced_works")
        .groupBy(col("referenced_work_id").alias("merged_id"))
        .count()
    )
    with_counts = warehouse.read("merged_works").join(
        citation_counts, "merged_id", "left"
    )
    return with_counts.selectExpr(
        "work_id", "merged_id", "group_size", "nvl(count, 0) AS citing_works"
    )


def _build_dedup_keys(corpus: Corpus) -> DataFrame:
    """Build up to two deduplication keys per work: its DOI, and its title plus a 128-bit hash of its author set."""
    doi = normalize_identifier(col("doi"), settings.DOI_PREFIX.get(corpus.spark))
    works = corpus.works("doi", "title").select(
        "work_id", doi.alias("doi"), trim(lower("title")).alias("title")
    )
    authorships = (
        corpus.table("works_authorships").select("work_id", "author_id").distinct()
    )
    hash_sums = [
        expr(f"string(sum(CAST(xxhash64({seed}, author_id) AS decimal(38, 0))))")
        for seed in range(2)
    ]
    author_set_hashes = authorships.groupBy("work_id").agg(
        concat_ws(" ", *hash_sums).alias("team")
    )
    dedup_keys_sql = "explode(array(concat('doi ', doi), concat(team, ' ', nullif(title, '')))) AS mark"
    return (
        works.join(author_set_hashes, "work_id", "left")
        .selectExpr("work_id", dedup_keys_sql)
        .dropna()
    )


def _publish(
    corpus: Corpus, output: str | None, tables: Mapping[str, DataFrame]
) -> Warehouse:
    target = Warehouse(corpus.spark, output or scratch_path(corpus.spark, "tables"))
    if target.root == corpus.warehouse.root:
        raise ValueError("the output would replace the tables that it is derived from")
    with target.draft() as draft:
        draft.pinned.update(tables)
        run_concurrently(
            corpus.spark,
            [partial(draft.write, name, df) for name, df in tables.items()],
        )
    return target
