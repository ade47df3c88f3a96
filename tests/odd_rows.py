"""Generate a small dataset of mostly dirty data. All records and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

from tests.support import PREFIX, to_archive_rows, snapshot_path, write_folder

WORK_IDS = [f"{PREFIX}W{number}" for number in range(1, 31)]
AUTHOR_IDS = [
    f"{PREFIX}A9000000001",
    *(f"{PREFIX}A{number}" for number in range(1, 16)),
]
TOPICS, CONCEPTS, INSTITUTIONS, PUBLISHERS, SOURCES = (
    [f"{PREFIX}{letter}{number}" for number in range(1, 9)] for letter in "TCIPS"
)

# U+FF5E sorts before U+1D6FC by code point, but after it in UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    "Ada ",
    "é",
    "é",
    "～",
    "\U0001d6fc",
    'a "b"\nc',
    "null",
]
NUMBERS = [None, 0, 0, 1, 5, 5, 3.7, -2.5, "12", "x", True, "true", 2**40, [1]]
FLAGS = [None, True, True, False, 1, "0", "true", "yes", 2]
YEARS = [None, 2020, 2020, 2021, 2021, 2022, 2023]
DATES = [
    None,
    "",
    "2024",
    "2024-02-29",
    "2023-02-29",
    "2024-12-31T10:00:00",
    "2025-01-02",
    "0000-01-01",
    "2024-1-5",
]
DOIS = [
    None,
    "",
    "https://doi.example/",
    "https://doi.example/10.1/AB",
    "HTTPS://DOI.EXAMPLE/10.1/ab",
    "10.1/É",
]
INVERTED_INDEXES = [
    None,
    {},
    {"the": [0, 2], "cat": [1]},
    {"b": [7, 7], "\U0001d6fc": [7], "a b": [-1], "none": []},
    {"a": [1.5]},
    {"a": [None]},
    {"a": None},
    {"a": ["1"]},
    {"length": 1, "index": {"a": [0]}},
    [{"a": [0]}],
    '{"a": [0]}',
]
MALFORMED_LINES = [
    "",
    " \t\r",
    "null",
    "[]",
    '[{"id": "x"}]',
    '{"id": "x"',
    '{"id": "x"} tail',
    "{}",
    '{"id": ""}',
    "?",
]


class _RecordGenerator(random.Random):
    def hot(self, values: list):
        """Simulate data skew: return the first value with probability 1/3, otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def link(self, ids: list[str], **extra_fields):
        return self.odd(
            {"id": self.hot([*ids, None, "", f"{PREFIX}unknown"]), **extra_fields}
        )

    def odd(self, value):
        return (
            value
            if self.random() < 0.85
            else self.choice([None, {}, [], "text", 7, {"other": None}])
        )

    def several(self, make_item, max_items: int = 4):
        return self.odd([make_item() for _ in range(self.randint(0, max_items))])

    def location(self):
        source = self.link(SOURCES)
        return self.odd(
            {
                "source": source,
                "is_oa": self.choice(FLAGS),
                "pdf_url": self.choice(TEXTS),
                "license": 4,
            }
        )

    def year_count(self):
        return self.odd(
            {"year": self.choice([*YEARS, "2021"]), "works_count": self.choice(NUMBERS)}
        )

    def record(self, ids: list[str], **fields) -> dict:
        external_ids = {
            "mag": self.choice(NUMBERS),
            "doi": self.hot(DOIS[::-1]),
            "pmid": self.choice([7, "7", None]),
        }
        return {
            "id": self.hot(ids),
            "display_name": self.choice([*TEXTS, 12]),
            "cited_by_count": self.choice(NUMBERS),
            "works_count": self.choice(NUMBERS),
            "updated_date": self.choice(DATES),
            "ids": self.odd(
                external_ids
                | {"issn": self.choice([None, ["1", None], "1"]), "umls_cui": ["C1"]}
            ),
            "counts_by_year": self.several(self.year_count),
            **fields,
        }

    def work(self) -> dict:
        def make_authorship():
            institutions = self.several(lambda: self.link(INSTITUTIONS), 2)
            return self.odd(
                {
                    "author": self.link(AUTHOR_IDS),
                    "author_position": "first",
                    "institutions": institutions,
                }
            )

        def make_mesh_heading():
            fields = {
                "descriptor_name": self.choice(TEXTS),
                "qualifier_ui": self.choice([None, "", "Q1", "Q2"]),
            }
            descriptor = self.choice(["D1", "D2", "", None])
            return self.odd(
                fields
                | {"descriptor_ui": descriptor, "is_major_topic": self.choice(FLAGS)}
            )

        pages = {
            key: self.choice(["7", 12, "e17", "1234567890", "3\n", None])
            for key in ("first_page", "last_page")
        }
        return self.record(
            WORK_IDS[10:],
            title=self.choice(TEXTS),
            publication_year=self.choice(YEARS),
            is_retracted=self.choice(FLAGS),
            abstract_inverted_index=self.choice(INVERTED_INDEXES),
            authorships=self.several(make_authorship),
            primary_location=self.location(),
            best_oa_location=self.location(),
            locations=self.several(self.location),
            biblio=self.odd(
                pages
                | {
                    "volume": self.choice([12, "12", "012", ""]),
                    "issue": self.choice([None, "1"]),
                }
            ),
            open_access=self.odd(
                {
                    "is_oa": self.choice(FLAGS),
                    "oa_status": self.choice([None, "gold", "closed"]),
                }
            ),
            topics=self.several(
                lambda: self.link(
                    TOPICS, score=self.choice([0.5, "0.25", 1, None, "x", 1e60])
                )
            ),
            concepts=self.several(lambda: self.link(CONCEPTS, score=0.1)),
            funders=self.several(
                lambda: self.link(PUBLISHERS, display_name=self.choice(TEXTS))
            ),
            mesh=self.several(make_mesh_heading),
            referenced_works=self.several(lambda: self.hot([*WORK_IDS, None, ""]), 8),
            related_works=self.several(lambda: self.hot([*WORK_IDS[10:], None, ""]), 6),
        )

    def records_by_entity(self) -> dict:
        def make_names():
            return self.choice([None, [], ["é", None], "alone", [1]])

        def make_topic_level():
            return self.link(CONCEPTS[:3], display_name=self.choice(TEXTS))

        def make_links(ids: list[str]):
            return self.several(
                lambda: self.link(ids, score=2.5, relationship="child"), 2
            )

        return {
            "works": self.work,
            "authors": lambda: self.record(
                AUTHOR_IDS[::-1],
                display_name_alternatives=make_names(),
                last_known_institution=self.link(INSTITUTIONS),
            ),
            "topics": lambda: self.record(
                TOPICS,
                subfield=make_topic_level(),
                field=make_topic_level(),
                domain=make_topic_level(),
                keywords=make_names(),
                siblings=self.choice([make_names(), [{"id": "b", "a": 1}]]),
                updated=self.choice(DATES),
            ),
            "concepts": lambda: self.record(
                CONCEPTS,
                level=self.choice(NUMBERS),
                ancestors=make_links(CONCEPTS),
                related_concepts=make_links(CONCEPTS),
            ),
            "institutions": lambda: self.record(
                INSTITUTIONS,
                country_code=self.choice(["FR", "CA", "ca", "", None]),
                geo=self.odd({"latitude": self.choice(NUMBERS), "geonames_city_id": 9}),
                associated_institutions=make_links(INSTITUTIONS),
                associated_insitutions=make_links(INSTITUTIONS),
            ),
            "publishers": lambda: self.record(
                PUBLISHERS,
                parent_publisher=self.choice(
                    [self.link(PUBLISHERS), self.choice(PUBLISHERS), ""]
                ),
            ),
            "sources": lambda: self.record(
                SOURCES, issn=make_names(), is_oa=self.choice(FLAGS)
            ),
        }

    def file(self, make_record) -> list[str]:
        lines = [
            json.dumps(make_record(), ensure_ascii=self.random() < 0.5)
            for _ in range(14)
        ]
        lines[0] = lines[0][:-1] + ', "display_name": "the later key"}\r'
        return self.sample(lines + lines[:2] + self.sample(MALFORMED_LINES, 4), 20)

    def loaded_tables(self) -> dict[str, list]:
        def make_serialized_index():
            return self.choice(
                [
                    None,
                    "null",
                    "{",
                    '{"a": [0]} tail',
                    *map(json.dumps, INVERTED_INDEXES),
                ]
            )

        works = [
            {
                "id": self.hot(WORK_IDS[:24]),
                "doi": self.choice(DOIS),
                "title": self.choice(TEXTS),
                "publication_year": self.choice([*YEARS, 2**31 - 1]),
                "publication_date": self.choice(DATES),
                "cited_by_count": self.choice([None, 0, 0, 3, 3, 2**31 - 1]),
                "is_retracted": self.choice([None, True, False]),
                "abstract_inverted_index": make_serialized_index(),
            }
            for _ in range(60)
        ]
        authors = [
            {
                "id": self.hot(AUTHOR_IDS[1:12]),
                "display_name": self.choice(TEXTS),
                "display_name_alternatives": self.choice(
                    ["null", "[]", '["a", null, 1]', "{}", '["a"', '"a"']
                ),
                "last_known_institution": self.choice([*INSTITUTIONS, None, ""]),
                "updated_date": self.choice(DATES),
            }
            for _ in range(30)
        ]
        positions = ["first", "First", "last", None]
        booleans = [None, True, False]
        institutions = [*INSTITUTIONS, None, "", "elsewhere"]
        tables = {
            "works": works,
            "authors": authors,
            "works_authorships": [
                (
                    self.hot(WORK_IDS),
                    self.choice(positions),
                    self.hot(AUTHOR_IDS),
                    self.hot(institutions),
                    self.choice(TEXTS),
                )
                for _ in range(110)
            ]
            + [
                ("apart", None, "", None, None),
                ("apart", None, "loner", None, None),
                ("", None, "hermit", "", ""),
            ],
            "works_referenced_works": [
                (self.hot(WORK_IDS[::-1]), self.hot([*WORK_IDS, ""]))
                for _ in range(500)
            ]
            + [("loop", "loop")],
            "works_topics": [
                (
                    self.choice(WORK_IDS),
                    self.hot([*TOPICS, ""]),
                    self.choice([None, 0.5, 0.5, 0.9]),
                )
                for _ in range(70)
            ],
            "works_primary_locations": [
                (
                    self.choice(WORK_IDS),
                    self.hot([*SOURCES, ""]),
                    None,
                    self.choice(TEXTS),
                )
                for _ in range(40)
            ],
            "works_open_access": [
                (
                    self.choice(WORK_IDS),
                    self.choice(booleans),
                    self.choice([None, "gold"]),
                    None,
                    self.choice(booleans),
                )
                for _ in range(40)
            ],
        }
        tables["works_funders"] = [
            (row[0], row[3] or "", row[4]) for row in tables["works_authorships"]
        ]
        return {name: rows + rows[:5] for name, rows in tables.items()}

    def requests(self) -> list[tuple]:
        ids_by_kind = {
            "work": WORK_IDS[:8],
            "author": AUTHOR_IDS,
            "concept": CONCEPTS,
            "institution": INSTITUTIONS,
            "publisher": PUBLISHERS,
            "source": SOURCES,
            "doi": [*DOIS[:0:-1], "10.1/Ab", "10.1/é"],
            "pmid": ["7", "HTTPS://PMID.EXAMPLE/7"],
            None: WORK_IDS,
        }
        lookup_requests = [
            (kind, self.choice([lookup_id, lookup_id.removeprefix(PREFIX)]))
            for kind, ids in ids_by_kind.items()
            for lookup_id in [self.hot(ids) for _ in range(10)]
        ]
        lookup_requests += [
            (kind, lookup_id)
            for kind in ids_by_kind
            for lookup_id in (None, "", " W1", "w1", "W999")
        ]
        return [
            (request_id, *request) for request_id, request in enumerate(lookup_requests)
        ]


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    """Write a dataset with an unchanged, modified, added and removed file per entity, plus unrelated and empty files."""
    generator = _RecordGenerator(seed)
    old_mtime = datetime(2025, 2, 1)
    new_mtime = datetime(2025, 3, 1)
    archives = {"snapshot_lines": {}, "catalog_lines": {}, "retired_lines": {}}
    listings = [
        (snapshot_path("works", 9), 20, new_mtime, "current"),
        ("data/works/manifest", 1, new_mtime, "current"),
    ]
    for entity, make_record in generator.records_by_entity().items():
        paths = [snapshot_path(entity, day) for day in (1, 2, 3)] + [
            f"data/{entity}/late [a]+%20 b/x*y.gz"
        ]
        unchanged, modified, added, removed = generator.sample(paths, 4)
        current_files = archives[
            "snapshot_lines" if entity in ("works", "authors") else "catalog_lines"
        ]
        unrelated_paths = [
            f"data/{entity}/0.gz",
            f"old/{unchanged}",
            f"{unchanged}.part",
            f"data/{entity}x/a/0.gz",
        ]
        current_files |= {
            path: generator.file(make_record)
            for path in (unchanged, modified, added, *unrelated_paths)
        }
        archives["retired_lines"] |= {
            modified: generator.file(make_record) + current_files[modified][-6:],
            removed: generator.file(make_record),
        }
        listings += [
            (path, 100, old_mtime, "previous")
            for path in (unchanged, modified, removed)
        ]
        listings += [(path, 100, new_mtime, "current") for path in (modified, added)]
        listings.append((unchanged, 100, old_mtime, "current"))
    archive_rows = {
        name: [
            (path, 3 * line_number, line)
            for path, line_number, line in to_archive_rows(files)
        ]
        for name, files in archives.items()
    }
    shuffled_rows = {
        name: generator.sample(rows, len(rows)) for name, rows in archive_rows.items()
    }
    return write_folder(
        folder,
        snapshot_files=listings,
        lookup_requests=generator.requests(),
        **shuffled_rows,
        **generator.loaded_tables(),
    )
