"""Remove passages that already occur in an earlier document, using seed-and-extend matching.

1. *Winnow.* In each window of ``min_words`` words, select the short n-gram with the minimum hash as an anchor.
   Identical windows select identical anchors, and only about one word in five starts an anchor.
2. *Seed.* Shuffle the anchors without their text. The earliest occurrence of a repeated anchor is the leader and
   the rest are followers. Followers are joined only to their leader, avoiding an all-pairs join on common passages.
3. *Extend.* Extend each match word by word in both directions, across the windows that selected the anchor.
4. *Match remaining windows.* Followers may share a window that their leader lacks. The few windows left unmatched
   after extension are therefore compared with each other, which makes the result exact.
5. *Merge.* Merge overlapping or adjacent matches of at least ``min_words`` into maximal repeats and remove them.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, inline, lag, lead, struct

from citeloom.llm import arrays
from citeloom.llm.batches import map_chunks, map_rows
from citeloom.llm.frames import (
    KEY,
    select_keyed_text,
    deduplicate_by_key,
    checkpoint_step,
    join_doc_results,
)
from citeloom.llm.words import Words
from citeloom.operators.joins import skew_join
from citeloom.sources.files import ManagedFolder
from citeloom.sources.scratch import scratch_folder

_OCCURRENCE_SCHEMA = (
    "meeting long, doc_id long, version int, at int, followed boolean, follows boolean"
)
_SEED_SCHEMA = "anchor long, doc_id long, version int, at int, before array<long>, after array<long>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 5
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Returns every row with the remaining ``text``, ``n_words`` (before removal), ``n_removed`` and ``repeats``
    (maximal removed ranges as zero-based word indices, end exclusive). Whitespace following a removed range is
    also removed; all other whitespace is preserved. Repeats are detected on the original input, and repeats
    within a single document are kept. ``anchor_words`` affects only performance.

    A null text has no words and stays null. Rows with a null id are excluded from matching and left unchanged.
    Rows that share an id are processed independently and are not deduplicated against each other. Texts are
    never truncated.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("min_words and anchor_words must be positive")

    def remove_matches(result: Column) -> Column:
        return map_rows(
            _remove_repeats, _RESULT_SCHEMA, "text", result["matches"].alias("matches")
        )

    return join_doc_results(
        docs,
        _find_matches(select_keyed_text(docs), min_words, min(anchor_words, min_words)),
        remove_matches,
    )


def _find_matches(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return each document's ``matches`` (start, end) with earlier documents, omitting documents that have none."""
    params = {"min_words": min_words, "anchor_words": anchor_words}
    with scratch_folder(docs.sparkSession, "repeats") as folder:
        roles = checkpoint_step(
            _assign_anchor_roles(
                map_chunks(
                    docs,
                    partial(_find_anchor_occurrences, **params),
                    _OCCURRENCE_SCHEMA,
                )
            ),
            folder,
        )
        deduped = deduplicate_by_key(docs, KEY, col("doc_id"))

        def build_seeds(role: str) -> DataFrame:
            anchors = roles.select(*KEY, col(role).alias("wanted")).filter(
                "size(wanted) > 0"
            )
            return map_chunks(
                deduped.join(anchors, list(KEY)).select("text", *KEY, "wanted"),
                partial(_seeds, **params),
                _SEED_SCHEMA,
            )

        extended = checkpoint_step(
            _extend_matches(
                build_seeds("following"),
                build_seeds("leading"),
                min_words,
                anchor_words,
            ),
            folder,
        )
        leader_matches = extended.filter(
            f"is_later AND end - start >= {min_words}"
        ).select(*KEY, "start", "end")
        matches = leader_matches.union(
            _match_remaining_windows(extended, min_words, folder)
        )
        return checkpoint_step(
            matches.groupBy(*KEY).agg(
                collect_set(struct("start", "end")).alias("matches")
            )
        )


class _Anchors:
    """A chunk's anchors, selected by winnowing, with the number of words their windows span on either side."""

    def __init__(self, chunk: pa.RecordBatch, min_words: int, anchor_words: int):
        self.words = words = Words(chunk["text"])
        hashes = words.window_hashes(anchor_words)
        window_starts = words.window_starts(min_words)
        n_ngrams = min_words - anchor_words + 1
        min_offsets = np.lib.stride_tricks.sliding_window_view(
            np.pad(hashes, (0, n_ngrams)), n_ngrams
        ).argmin(axis=1)
        anchor_starts = window_starts + min_offsets[window_starts]
        first_indices = np.flatnonzero(arrays.change_mask(anchor_starts))
        last_window_starts = (
            window_starts[first_indices]
            + np.diff(first_indices, append=len(anchor_starts))
            - 1
        )
        self.starts = anchor_starts[first_indices]
        self.hashes = hashes[self.starts]
        self.texts = words.texts[self.starts]
        self.reach_before = self.starts - window_starts[first_indices]
        self.reach_after = last_window_starts + min_words - (self.starts + anchor_words)
        self.places = {name: chunk[name].to_numpy()[self.texts] for name in KEY}
        self.places["at"] = self.starts - words.offsets[self.texts]


def _find_anchor_occurrences(
    chunk: pa.RecordBatch, min_words: int, anchor_words: int
) -> dict:
    """Return all anchor occurrences in a chunk. Only the earliest of each anchor is compared across chunks.

    The others are already known to be followers, so their shuffle keys are salted to avoid skew.
    """
    anchors = _Anchors(chunk, min_words, anchor_words)
    order = np.lexsort(
        (anchors.places["version"], anchors.places["doc_id"], anchors.hashes)
    )
    hashes = anchors.hashes[order]
    locations = {name: values[order] for name, values in anchors.places.items()}
    is_follower = ~arrays.change_mask(hashes)
    salted_keys = arrays.mix64(
        hashes + locations["doc_id"].view(np.uint64)
    ) + order.view(np.uint64)
    shuffle_keys = np.where(is_follower, salted_keys, hashes).view(np.int64)
    return locations | {
        "meeting": shuffle_keys,
        "follows": is_follower,
        "followed": np.roll(is_follower, -1),
    }


def _assign_anchor_roles(occurrences: DataFrame) -> DataFrame:
    """Collect the positions of each document's repeated anchors by role: ``leading`` or ``following``."""
    window_spec = Window.partitionBy("meeting").orderBy(*KEY, "at")
    flagged = occurrences.withColumns(
        {
            "follows": col("follows") | lag("at").over(window_spec).isNotNull(),
            "followed": col("followed") | lead("at").over(window_spec).isNotNull(),
        }
    )
    return (
        flagged.filter("follows OR followed")
        .groupBy(*KEY)
        .agg(
            expr("collect_set(at) FILTER (WHERE NOT follows) AS leading"),
            expr("collect_set(at) FILTER (WHERE follows) AS following"),
        )
    )


def _seeds(chunk: pa.RecordBatch, min_words: int, anchor_words: int) -> dict:
    """Return the requested anchors with the hashes of the words ``before`` and ``after`` them, nearest first."""
    anchors = _Anchors(chunk, min_words, anchor_words)
    words, positions = anchors.words, chunk["wanted"]
    starts = (
        np.repeat(words.offsets[:-1], arrays.list_lengths(positions))
        + positions.flatten().to_numpy()
    )
    anchor_indices = np.searchsorted(anchors.starts, starts)

    def get_context_hashes(
        nearest_words: np.ndarray, direction: int, lengths: np.ndarray
    ) -> pa.Array:
        seed_indices, distance = arrays.expand_runs(lengths)
        hashes = words.hashes[nearest_words[seed_indices] + direction * distance]
        return arrays.list_column(
            hashes.view(np.int64), arrays.lengths_to_offsets(lengths)
        )

    return {name: values[anchor_indices] for name, values in anchors.places.items()} | {
        "anchor": anchors.hashes[anchor_indices].view(np.int64),
        "before": get_context_hashes(
            starts - 1, -1, anchors.reach_before[anchor_indices]
        ),
        "after": get_context_hashes(
            starts + anchor_words, 1, anchors.reach_after[anchor_indices]
        ),
    }


def _extend_matches(
    followers: DataFrame, leaders: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return each follower's extended match (start, end) with its leader, and its unmatched windows as ``open``."""
    context_words = min_words - anchor_words

    def common_prefix_length(side: str) -> str:
        is_equal = f"zip_with({side}, leader.{side}, (ours, theirs) -> ours <=> theirs)"
        return f"int(array_position(array_append({is_equal}, false), false) - 1)"

    joined = followers.join(
        leaders.select("anchor", struct("doc_id", "before", "after").alias("leader")),
        "anchor",
    )
    matched = joined.selectExpr(
        "*",
        f"at - {common_prefix_length('before')} AS start",
        f"at + {anchor_words} + {common_prefix_length('after')} AS end",
    )
    # Each window is identified by `lead`, the number of its words that precede the anchor.
    unmatched = f"""filter(
        sequence({context_words} - size(after), size(before)), lead -> at - lead < start OR at - lead + {min_words} > end)"""
    content_hash = f"xxhash64(lead, slice(before, 1, lead), slice(after, 1, {context_words} - lead))"
    return matched.selectExpr(
        *KEY,
        "start",
        "end",
        "doc_id > leader.doc_id AS is_later",
        f"transform({unmatched}, lead -> struct(anchor, {content_hash} AS content, at - lead AS start)) AS open",
    )


def _match_remaining_windows(
    extended: DataFrame, min_words: int, folder: ManagedFolder
) -> DataFrame:
    """Return the unmatched windows that also occur in an earlier document.

    A window missing from the leader is unmatched wherever it occurs, so only these windows need to be compared.
    """
    windows = extended.select(*KEY, inline("open"))
    id_ranges = windows.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_windows = skew_join(
        windows,
        checkpoint_step(id_ranges.filter("first < last"), folder),
        "anchor",
        "content",
    )
    return shared_windows.filter("doc_id > first").selectExpr(
        *KEY, "start", f"start + {min_words} AS end"
    )


def _remove_repeats(chunk: pa.RecordBatch) -> dict:
    """Merge each document's matches into maximal repeats and remove them from its text."""
    words = Words(chunk["text"])
    matches = chunk["matches"]
    base_offsets = np.repeat(words.offsets[:-1], arrays.list_lengths(matches))
    starts, ends = (
        base_offsets + bound.to_numpy() for bound in matches.flatten().flatten()
    )
    is_removed = arrays.range_mask(starts, ends, len(words))

    boundaries = np.flatnonzero(arrays.change_mask(is_removed, words.texts))
    is_repeat = is_removed[boundaries]
    starts, ends = (
        boundaries[is_repeat],
        np.append(boundaries, len(words))[1:][is_repeat],
    )
    row_idx = words.texts[starts]
    repeat_offsets = np.searchsorted(starts, words.offsets)

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.byte_offsets[row_idx + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    output_offsets = (
        words.byte_offsets
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[repeat_offsets]
    )
    remaining_text = arrays.binary_column(words.data[keep_mask], output_offsets).view(
        pa.string()
    )

    repeats = pa.StructArray.from_arrays(
        [bound - words.offsets[row_idx] for bound in (starts, ends)], ["start", "end"]
    )
    return {
        "text": pc.if_else(chunk["text"].is_valid(), remaining_text, None),
        "n_words": words.counts,
        "n_removed": arrays.run_sums(ends - starts, repeat_offsets),
        "repeats": arrays.list_column(repeats, repeat_offsets),
    }
