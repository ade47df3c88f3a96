"""Queries that rank an author's collaborators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
)

from citeloom.operators.joins import (
    KeySet,
    SkewJoin,
    join_many_to_many,
    rows_matching,
    skew_join,
)
from citeloom.operators.ordering import with_row_number
from citeloom.operators.sizing import materialize_for_reuse
from citeloom.sources.corpus import Corpus
from citeloom.sources.scratch import save

DEFAULT_AUTHOR = "A9000000001"
COLLABORATOR_TABLES = ("works", "authors", "works_authorships")


def coauthor_counts(
    spark: SparkSession, data_dir: str, author_id: str = DEFAULT_AUTHOR
) -> DataFrame:
    """Rank one author's collaborators by the number of distinct titles they share.

    Collaborators with the same name are merged, as are works with the same title. Each table is filtered to
    the author's neighbourhood before the join; on sorted tables this reads only a few row groups.
    """
    corpus = Corpus(spark, data_dir)
    corpus.register_views(*COLLABORATOR_TABLES)
    works, authors, authorships = map(corpus.table, COLLABORATOR_TABLES)
    is_author = col("author_id") == corpus.full_id(author_id)

    work_ids = KeySet(
        corpus.ordered_by("works_authorships", "author_id")
        .filter(is_author)
        .select("work_id")
    )
    other_authorships = authorships.filter(~is_author).select("work_id", "author_id")
    coauthorships = materialize_for_reuse(
        rows_matching(other_authorships, "work_id", work_ids).distinct()
    )
    titles = (
        rows_matching(works.select("id", "title"), "id", work_ids)
        .distinct()
        .toDF("work_id", "title")
    )
    names = rows_matching(
        authors.select("id", "display_name"), "id", coauthorships.select("author_id")
    ).distinct()

    with_titles = SkewJoin(coauthorships, "work_id").join(coauthorships, titles)
    with_names = SkewJoin(coauthorships, "author_id").join(
        with_titles, names.toDF("author_id", "collaborator")
    )
    counts = with_names.groupBy("collaborator").agg(
        count_distinct("title").alias("paper_count")
    )
    return with_row_number(counts, *_collaborator_sort_order()).select(
        "position", "collaborator", "paper_count"
    )


def coauthor_top200(spark: SparkSession, data_dir: str, top: int = 200) -> DataFrame:
    """Return the ``top`` collaborator names with the most shared authorships for each requested author.

    Unlike :func:`coauthor_counts`, this counts (work, co-author) pairs and ignores titles.

    An author's largest team (the authors of one work) is never expanded into pairs. A name that occurs only
    in that team can qualify only if it is among the team's top names, so the candidates are those names plus
    the names in the author's other teams. Each is then looked up in the largest team. The result is exact.
    """
    name_counts, members = _get_requested_author_teams(Corpus(spark, data_dir))
    # Keep one extra name, since the author's own name may be excluded.
    top_names = _top_n_per_key("work_id", name_counts, top + 1).selectExpr(
        "work_id", "collaborator", "0L AS paper_count"
    )
    candidates = (
        join_many_to_many(name_counts, members.filter("work_id != largest"), "work_id")
        .unionByName(
            skew_join(members.filter("work_id = largest"), top_names, "work_id")
        )
        .groupBy("author_id", "own_name", "largest", "collaborator")
        .agg(F.sum("paper_count").alias("elsewhere"), F.max("works").alias("works"))
    )
    team_lookup = name_counts.toDF("team", "name", "in_largest")
    counts = candidates.join(
        team_lookup, expr("team = largest AND name <=> collaborator"), "left"
    ).withColumn(
        "paper_count",
        expr(
            "elsewhere + coalesce(in_largest, 0) - if(collaborator <=> own_name, works, 0)"
        ),
    )
    ranked = _top_n_per_key("author_id", counts.filter("paper_count > 0"), top)
    return ranked.select("author_id", "position", "collaborator", "paper_count")


def _get_requested_author_teams(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Return author counts by name for the requested authors' works, and those authors' own authorships.

    Each authorship includes the author's name, work count and the id of their work with the largest team.
    """
    key_cols = ("work_id", "author_id")
    requested_ids = KeySet(corpus.requested_ids("author"))
    author_works = rows_matching(
        corpus.ordered_by("works_authorships", "author_id").select(*key_cols),
        "author_id",
        requested_ids,
    )
    authorships = rows_matching(
        corpus.table("works_authorships").select(*key_cols),
        "work_id",
        author_works.select("work_id"),
    )
    authorships = materialize_for_reuse(authorships.distinct())
    names = corpus.top(
        "authors", "display_name", among=authorships.select("author_id")
    ).toDF("author_id", "own_name")
    with_names = save(skew_join(authorships, names, "author_id", how="left"))

    members = rows_matching(with_names, "author_id", requested_ids)
    with_team_size = SkewJoin(with_names, "work_id").join(
        members, with_names.groupBy("work_id").count()
    )
    author_stats = with_team_size.groupBy("author_id").agg(
        count("*").alias("works"),
        expr("max(struct(count, work_id)).work_id AS largest"),
    )
    name_counts = (
        with_names.groupBy("work_id", "own_name")
        .count()
        .toDF("work_id", "collaborator", "paper_count")
    )
    return materialize_for_reuse(name_counts), materialize_for_reuse(
        SkewJoin(with_names, "author_id").join(members, author_stats)
    )


def _top_n_per_key(key: str, counts: DataFrame, top: int) -> DataFrame:
    # Spark also applies the limit before the shuffle, so no single task ranks all the names for a key.
    position = row_number().over(
        Window.partitionBy(key).orderBy(*_collaborator_sort_order())
    )
    return counts.withColumn("position", position).filter(col("position") <= top)


def _collaborator_sort_order() -> list[Column]:
    return [desc("paper_count"), asc_nulls_last("collaborator")]
