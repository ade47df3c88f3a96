"""Index of works by normalized DOI and PMID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from citeloom import settings
from citeloom.functions.text import normalize_identifier
from citeloom.plans.layout import TableLayout
from citeloom.sources.corpus import Corpus
from citeloom.sources.scratch import save, scratch_folder

IDENTIFIER_INDEX_TABLE = "works_ids_by_key"
PREFIXES = {"doi": settings.DOI_PREFIX, "pmid": settings.PMID_PREFIX}


def normalized_lookup_key(spark: SparkSession) -> Column:
    """Build the ``key`` column by normalizing the identifier in ``wanted`` according to its ``kind``."""
    keys_by_kind = {
        kind: normalize_identifier(col("wanted"), prefix.get(spark))
        for kind, prefix in PREFIXES.items()
    }
    return coalesce(
        *(when(col("kind") == kind, key) for kind, key in keys_by_kind.items())
    ).alias("key")


def read_titles_and_identifiers(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Return the latest works (id, title) and their identifiers (work_id, kind, key).

    Identifiers are read from the stored index if it is up to date.
    """
    if IDENTIFIER_INDEX_TABLE in corpus.warehouse and corpus.warehouse.notes.get(
        IDENTIFIER_INDEX_TABLE
    ) == _index_dependencies(corpus):
        return *corpus.latest({"works": ["title"]}), corpus.warehouse.read(
            IDENTIFIER_INDEX_TABLE
        )
    works_df, ids_df = corpus.latest({"works": ["title"], "works_ids": list(PREFIXES)})
    unpivoted_df = ids_df.unpivot("work_id", list(PREFIXES), "kind", "wanted")
    return (
        works_df,
        unpivoted_df.select(
            "work_id", "kind", normalized_lookup_key(corpus.spark)
        ).dropna(),
    )


def write_identifier_index(spark: SparkSession, folder: str) -> None:
    """Write the identifiers sorted by key to enable data skipping. The index is valid until the works change."""
    corpus = Corpus(spark, folder)
    with scratch_folder(
        spark, "identifiers"
    ) as scratch, corpus.warehouse.draft() as draft:
        TableLayout(("key", "kind")).write(
            draft,
            IDENTIFIER_INDEX_TABLE,
            save(read_titles_and_identifiers(corpus)[1], scratch),
        )
        draft.notes[IDENTIFIER_INDEX_TABLE] = _index_dependencies(corpus)


def _index_dependencies(corpus: Corpus) -> list[str]:
    return [
        corpus.latest_version("works_ids"),
        *(prefix.get(corpus.spark) for prefix in PREFIXES.values()),
    ]
