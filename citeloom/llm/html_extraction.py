"""Extract the main text of web pages in two passes over their blocks, without a shuffle.

The first pass classifies each block independently by length, link density and stop word density. The second
labels the remaining undecided blocks, most of them short, from the nearest classified block on either side.
The approach follows Pomikálek, "Removing boilerplate and duplicate content from web corpora"
(2011). Both passes see every block not marked up as boilerplate. Article or main markup favours keeping the
undecided blocks inside it, and never penalises content elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from citeloom.llm.batches import map_rows
from citeloom.llm.frames import with_struct_fields
from citeloom.llm.html_blocks import (
    ELSEWHERE,
    HEADINGS,
    IN_ARTICLE,
    Block,
    extract_text_blocks,
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the their they this to
    was we were which will with you
    au avec ce dans de des du elle en est et il la le les mais ne nous on ou par pas plus pour que qui se son sont
    sur un une vous
    als auch auf aus bei das dem den der des die ein eine er es für im in ist mit nach nicht sich sie sind und von
    war wie wird zu
    al como con de del el en es la las lo los más no o para pero por que se su sus un una y ya
    """.split())

# Comment section headings in the same languages, with an optional comment count.
COMMENTS_HEADING = re.compile(
    r"(\d+ )?(reader )?(?:comments?|replies|responses|commentaires?|kommentare?|comentarios?)( ?\(\d+\))?:?"
    r"|(leave a (?:comment|reply)|laisser un commentaire|kommentar schreiben|deja un comentario)",
    re.IGNORECASE,
)

# Elements that need not contain full sentences, and sentence terminators in the most common scripts.
SHORT_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li pre td th".split()
)
SENTENCE_END = re.compile(r"""[.!?…]["'”’»)]?(?: |$)|[。！？।؟۔]""")


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; link density is per character, stop word density per word."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.6
    low_stop_density: float = 0.1
    high_stop_density: float = 0.25
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        """Return the main text in page order, one block per line."""
        blocks = list(_drop_comment_sections(extract_text_blocks(html)))
        content_regions = self._telling_marks(
            blocks, labels := list(map(self._judge, blocks))
        )
        labels = _classify_by_neighbours(
            blocks, self._excuse(blocks, labels, content_regions), content_regions
        )
        return "\n".join(
            block.text for block, is_content in zip(blocks, labels) if is_content
        )

    def _telling_marks(
        self, blocks: Sequence[Block], labels: Sequence[bool | None]
    ) -> set[int]:
        """Return the content regions: the highest-confidence one, the longest one, and any with content blocks."""
        lengths: Counter[int] = Counter()
        for block in blocks:
            if not self._is_links(block):
                lengths[block.region] += len(block.text)
        content_regions = {
            block.region for block, label in zip(blocks, labels) if label
        }
        return content_regions | {
            max(lengths, default=ELSEWHERE),
            max(lengths, key=lengths.get, default=ELSEWHERE),
        }

    def _excuse(
        self,
        blocks: Sequence[Block],
        labels: Sequence[bool | None],
        content_regions: set[int],
    ) -> list[bool | None]:
        """Reset first-pass labels to undecided where low stop word density does not indicate boilerplate.

        This applies to blocks with the same parent and tag as a content block. In an article or main content region,
        it also covers tables, code, sentences in other languages, and all blocks if most of the text lacks stop words.
        """
        content_keys = {
            (block.parent, block.tag) for block, label in zip(blocks, labels) if label
        }
        lengths: Counter[tuple[int, bool | None]] = Counter()
        for block, label in zip(blocks, labels):
            if not self._is_links(block):
                lengths[block.region, label] += len(block.text)

        def is_exempt(block: Block) -> bool:
            if self._is_links(block):
                return False
            if (block.parent, block.tag) in content_keys:
                return True
            if block.region == ELSEWHERE or block.region not in content_regions:
                return False
            is_mostly_rejected = (
                lengths[block.region, False] > lengths[block.region, True]
            )
            return (
                is_mostly_rejected
                or block.tag in SHORT_TEXT_TAGS
                or bool(SENTENCE_END.search(block.text))
            )

        return [
            None if not label and is_exempt(block) else label
            for block, label in zip(blocks, labels)
        ]

    def _judge(self, block: Block) -> bool | None:
        """Classify a block as content (True), boilerplate (False) or undecided without context (None)."""
        if self._is_links(block):
            return False
        if len(block.text) < self.short_length:
            return None
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_density >= (
            self.low_stop_density
            if len(block.text) >= self.long_length
            else self.high_stop_density
        ):
            return True
        return False if stop_density < self.low_stop_density else None

    def _is_links(self, block: Block) -> bool:
        threshold = (
            self.max_link_density
            if block.region == ELSEWHERE
            else self.max_link_density_in_article
        )
        return block.link_density > threshold


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the main ``text`` extracted from each page's ``html``, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Null or empty pages, and pages without main text, yield an empty string. Malformed markup is parsed best-effort
    and invalid UTF-8 is replaced with U+FFFD. Each row, including duplicates, is processed independently and in full.
    """

    def extract_batch(chunk: pa.RecordBatch) -> dict:
        texts = [rules.main_text(html or "") for html in chunk["html"].to_pylist()]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return with_struct_fields(
        pages,
        map_rows(
            extract_batch,
            "text string, n_chars long",
            make_valid_utf8("html").alias("html"),
        ),
    )


def _drop_comment_sections(blocks: Iterable[Block]) -> Iterator[Block]:
    """Drop each comment section, from its heading up to the next heading of the same or a higher level.

    An ``h1`` never starts a comment section. Neither does a bare "Comments" in an article, where it may be the topic.
    """
    comment_heading_tag = None
    for block in blocks:
        if block.tag in HEADINGS and (
            comment_heading_tag is None or block.tag <= comment_heading_tag
        ):
            match = block.tag != "h1" and COMMENTS_HEADING.fullmatch(block.text)
            comment_heading_tag = (
                block.tag
                if match and (block.region != IN_ARTICLE or any(match.groups()))
                else None
            )
        if comment_heading_tag is None:
            yield block


def _classify_by_neighbours(
    blocks: Sequence[Block], labels: Sequence[bool | None], content_regions: set[int]
) -> list[bool]:
    """Label each run of undecided blocks from the classified blocks before and after it.

    If both neighbours agree, the run takes their label. The boundary of an article or main content region counts as
    content for runs inside it. For other runs, the page boundary counts only if all blocks outside those regions are
    undecided and hold main text. If the neighbours disagree, a run inside such a region is kept; other runs keep only
    siblings of the content block and headings that precede it.
    """
    resolved = list(labels)
    in_region = [
        block.region != ELSEWHERE and block.region in content_regions
        for block in blocks
    ]
    boundary_label = ELSEWHERE in content_regions and all(
        is_in_region or label is None for is_in_region, label in zip(in_region, labels)
    )
    for (label, is_in_region), run in groupby(
        range(len(blocks)), lambda i: (labels[i], in_region[i])
    ):
        if label is not None:
            continue
        run = list(run)
        adjacent_indices = (run[0] - 1, run[-1] + 1)
        neighbours = [
            i if 0 <= i < len(blocks) and in_region[i] == is_in_region else None
            for i in adjacent_indices
        ]
        prev_label, next_label = (
            is_in_region or boundary_label if i is None else labels[i]
            for i in neighbours
        )
        content_parents = {
            blocks[i].parent for i in neighbours if i is not None and labels[i]
        }
        for i in run:
            if prev_label == next_label:
                resolved[i] = prev_label
            else:
                resolved[i] = (
                    is_in_region
                    or blocks[i].parent in content_parents
                    or (next_label and blocks[i].tag in HEADINGS)
                )
    return resolved
