"""Remove duplicate runs of lines, such as notices and copied paragraphs.

Only the hashes of sliding line windows are shuffled to find each window's first occurrence. That is a ``min``
with map-side partial aggregation, so a window that appears in every document costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    count,
    expr,
    lit,
    nvl,
    sequence,
    split,
    struct,
    transform,
)

from citeloom.llm.frames import (
    KEY,
    select_keyed_text,
    checkpoint_step,
    temp_column_name,
    with_struct_fields,
    join_doc_results,
)
from citeloom.operators.joins import skew_join
from citeloom.sources.scratch import scratch_folder

_PADDING = " \t\v\f\r"
_DIGEST_COLUMNS = ("digest_high", "digest_low")


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of ``window`` consecutive lines that occurs earlier, ordered by doc_id and line number.

    Lines are split on line feeds and trimmed for comparison. Blank lines are ignored, and removed only inside a
    duplicate window. Windows are taken from the original input and compared by 128-bit hashes. Every row is
    returned, with the remaining ``text``, ``n_lines`` before removal, and ``n_removed_lines``.

    A null text has no lines and stays null; a text shorter than one window is unchanged. Rows with a null id
    are unchanged and do not affect other rows. Identical rows get the same result, and different texts with
    the same id are ordered by hash. Texts are never truncated.
    """
    if window < 1:
        raise ValueError("window must be positive")
    with scratch_folder(docs.sparkSession, "lines") as folder:
        windows = checkpoint_step(
            _hash_line_windows(select_keyed_text(docs), window), folder
        )
        window_stats = windows.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("place").alias("earliest"), count("*").alias("occurrences")
        )
        repeated_windows = checkpoint_step(
            window_stats.filter("occurrences > 1").drop("occurrences"), folder
        )
        duplicates = (
            skew_join(windows, repeated_windows, *_DIGEST_COLUMNS)
            .filter("place > earliest")
            .select("place.*", "last")
        )
        removed_col = (
            "array_distinct(flatten(collect_set(sequence(first, last)))) AS covered"
        )
        lines_to_remove = checkpoint_step(
            duplicates.groupBy(*KEY).agg(expr(removed_col))
        )

    # Store the lines in a column so the text is split once per document rather than once per line lookup.
    lines_col, removed_col, retained_col = (
        temp_column_name(docs, label) for label in ("lines", "covered", "kept")
    )
    annotated = join_doc_results(
        docs, lines_to_remove, lambda match: struct(match["covered"].alias(removed_col))
    )
    annotated = annotated.withColumn(lines_col, split("text", "\n"))
    annotated = annotated.withColumn(
        retained_col,
        array_except(sequence(lit(0), array_size(lines_col) - 1), removed_col),
    )
    deduplicated_text = array_join(
        transform(retained_col, lambda index: col(lines_col)[index]), "\n"
    )
    result = struct(
        coalesce(deduplicated_text, "text").alias("text"),
        nvl(array_size(lines_col), lit(0)).cast("long").alias("n_lines"),
        nvl(array_size(lines_col) - array_size(retained_col), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )
    return with_struct_fields(annotated, result).drop(
        lines_col, removed_col, retained_col
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window with its digest, ``place`` (document key and first line) and ``last`` line number."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            index.alias("number"), btrim(line, lit(_PADDING)).alias("body")
        ),
    )
    non_blank_lines = docs.select(
        *KEY, F.filter(numbered_lines, lambda line: line["body"] != "").alias("lines")
    )
    line_exprs = ", ".join(f"lines[at + {offset}].body" for offset in range(window))
    digest_exprs = ", ".join(
        f"xxhash64({seed}, {line_exprs}) AS {name}"
        for seed, name in enumerate(_DIGEST_COLUMNS)
    )
    location_expr = f"struct({', '.join(KEY)}, line.number AS first) AS place"
    return non_blank_lines.selectExpr(
        f"""inline(transform(
            slice(lines, 1, greatest(size(lines) - {window - 1}, 0)),
            (line, at) -> struct({digest_exprs}, {location_expr}, lines[at + {window - 1}].number AS last)))"""
    )
