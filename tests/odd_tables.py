"""Small edge-case tables with frequent nulls, duplicates, ties and malformed text.

All names and all the deliberately corrupted CSV, JSON and XML are synthetic test data.
"""

import json
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from kindred.sources.dataset import TABLE_SCHEMAS
from tests.helpers import DUMP_HEADER, make_dump_line, payload, write_parquet

EDGE_CASE_NAMES = [
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "007",
    "a, b",
    'say "hi"',
    "zoë",
    "～",
    "😀",
    "None",
]
NAMES = [*EDGE_CASE_NAMES, *(f"user{number}" for number in range(28))]
TITLES = list(range(1, 41))
SCORES = [*range(1, 11), 7, 8, 8, 9, 10, 0, 0, -1, 85]
STATUSES = [2, 2, 2, 2, 1, 1, 4, 99]
MONDAY = datetime(2024, 3, 11, tzinfo=UTC)

OVERFLOW_INTEGER = "9" * 20
EDGE_CASE_CELLS = [
    "",
    " 7",
    "7 ",
    "+7",
    "007",
    "7.5",
    "oops",
    '"7"',
    "-3",
    "300",
    "2147483648",
    OVERFLOW_INTEGER,
]
SHORT_LINES = [
    "",
    "   ",
    "ann",
    "ann,1,2,a,b,7",
    "ann,1,2,a,b,7,2",
    '"a,b,c",1,2,a,b,7',
    ",,,,,,",
]
EDGE_CASE_TAGS = [
    "",
    "fun",
    '"a,b"',
    '"so ""good"""',
    f'"one\n{make_dump_line("ghost", 1, 9)}\ntwo"',
    "x,y,z",
]
EDGE_CASE_NUMBERS = [
    "7.9",
    "-7.9",
    "1e1",
    '"7"',
    '" 8 "',
    '"7.9"',
    "true",
    "null",
    "300",
    "[7]",
    OVERFLOW_INTEGER,
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "{}",
    payload("ann", 1, 7, 2)[:-9],
    payload("ann", 1, 7, 2) * 2,
    payload("ann", 1, 7, 2) + "]",
    payload("ann", 1, 7, 2).replace('"', "'"),
    payload("ann", 1, 7, 2).replace("score", "Score"),
    payload("ann", 1, 7, 2).replace("user_name", "user"),
    payload("ann", 1, 7, 2).replace("7", "07"),
    f"[{payload('ann', 1, 7, 2)}]",
]

DAY_FOLDERS = {
    "24-03-04": True,
    "24-3-4": True,
    "24-03-10": True,
    "24-3-9": True,
    "24-03-05": False,
    "24-02-30": True,
    "2024-03-05": True,
    "replay": False,
}
UNRELATED_FILES = ["Anime-events.1", "notes"]
LANDED_FILES = [
    "anime-events.9",
    "anime-events.10",
    "anime-events.11.tmp",
    *UNRELATED_FILES,
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every table to Parquet with its rows in random order."""
    generator = EdgeCaseRowGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", rows, schema)


class EdgeCaseRowGenerator(Random):
    """Random edge-case row generator with one method per table in ``TABLE_SCHEMAS``."""

    def maybe[T](self, values: list[T]) -> T | None:
        return None if self.random() < 0.04 else self.choice(values)

    def event(self) -> tuple:
        """Return a random event from a small key space, so duplicate keys are common."""
        names, titles = (
            (NAMES[:5], TITLES[:4]) if self.random() < 0.5 else (NAMES, TITLES)
        )
        return tuple(map(self.maybe, ([*names, "newcomer"], titles, SCORES, STATUSES)))

    def payload(self) -> str:
        random_value = self.random()
        if random_value < 0.08:
            return self.choice(MALFORMED_PAYLOADS)
        if random_value < 0.2:
            fields = list(self.event())
            fields[self.randint(1, 3)] = "?"
            return payload(*fields).replace('"?"', self.choice(EDGE_CASE_NUMBERS))
        if random_value < 0.25:
            extended = {"app": {"score": 0}} | json.loads(
                payload(12345, *self.event()[1:])
            )
            return f"  {json.dumps(extended)} "
        return json.dumps(
            json.loads(payload(*self.event())), ensure_ascii=random_value < 0.6
        )

    def completed_list(self) -> Iterator[tuple]:
        for name in [*NAMES, None]:
            titles = [title for title in TITLES if self.random() < 2.8 / (title + 2)]
            for title in [
                *titles,
                *self.choices(titles or TITLES, k=2),
                self.maybe(TITLES),
            ]:
                yield name, title, self.maybe(SCORES)
        for step in range(8):
            yield from (
                (f"chain{step}", 100 + step + offset, 8) for offset in range(12)
            )
        for tied_user in ("twin a", "twin b", "twin c"):
            yield from ((tied_user, title, 1 + title % 10) for title in TITLES[:10])
        yield from [
            ("zeros", 1, 0),
            ("zeros", 900, 0),
            ("loner", 901, 5),
            ("scoreless", 1, None),
        ]

    def my_completed_list(self) -> list[tuple]:
        scores = [
            (title, 1 + title * 7 % 10) for title in (1, 2, 3, 4, 5, 6, 8, 10, 12, 999)
        ]
        return [*scores, (1, 8), (2, 3), (7, 0), (9, None), (None, 5)]

    def my_list_lines(self) -> Iterator[tuple]:
        lines = [
            "1,9",
            "2,4",
            "2,8",
            "2,",
            "3,0",
            "",
            " ",
            "4",
            '"5","7"',
            "6, 7",
            ",6",
            "8,6,x",
        ]
        return enumerate(["anime_id,my_score", *lines], 1)

    def profile_scores(self) -> list[tuple]:
        entries = [
            (self.randint(1, 4), self.maybe(TITLES[:20]), self.maybe(SCORES))
            for _ in range(60)
        ]
        entries += [
            (5, 1, 7),
            (6, 1, 0),
            (6, 2, 0),
            (7, 998, 9),
            (7, 999, 9),
            (8, None, 3),
        ]
        return [(row_no * 3, *entry) for row_no, entry in enumerate(entries)]

    def list_entries(self) -> Iterator[tuple]:
        dates = [
            "0000-00-00",
            "2019-00-00",
            "2020-02-30",
            "2020-1-5",
            "2020-01-05",
            "2020-03-01",
        ]
        tags = [None, "", "Fun, fun ,,sad", "Été,\nété\t", "a  b", "x,y,z,w,v,u"]
        events = [self.event() for _ in range(700)]
        events += [("bot", 1 + index % 12, 10, 2) for index in range(350)]
        events += [("moody", title, 1 + 9 * (title % 2), 2) for title in TITLES[:11]]
        for index, (name, title, score, status) in enumerate(events):
            date_range = self.maybe(dates), self.maybe(dates)
            updated_at = self.maybe([0, 5, 5, 6, 7, 1_700_000_000])
            yield 2 * index, name, title, 1, *date_range, score, status, 0, 0, updated_at, self.choice(
                tags
            )

    def user_scores(self) -> Iterator[tuple]:
        dates = [date(2024, 2, day) for day in (1, 15, 16, 22, 23, 25, 29)]
        for index in range(900):
            yield index * 1_000, self.choice(dates), *self.event()
        yield -5, date(2024, 2, 20), None, None, None, None

    def dump_lines(self) -> Iterator[tuple]:
        for file_name in ("lists-10.csv", "lists-9.csv", "lists-9.csv.1"):
            lines = list(SHORT_LINES)
            for _ in range(150):
                name, *numeric_fields = (
                    "" if cell is None else cell for cell in self.event()
                )
                if self.random() < 0.2:
                    numeric_fields[self.randrange(3)] = self.choice(EDGE_CASE_CELLS)
                name = name if name.isalnum() else '"' + name.replace('"', '""') + '"'
                lines.append(
                    make_dump_line(name, *numeric_fields, self.choice(EDGE_CASE_TAGS))
                )
            self.shuffle(lines)
            yield from (
                (file_name, *line) for line in enumerate([DUMP_HEADER, *lines], 1)
            )
        yield "header-only.csv", 1, DUMP_HEADER

    def topic_messages(self) -> Iterator[tuple]:
        sent_messages = []
        for index in range(600):
            arrived_at = MONDAY + timedelta(minutes=30 * self.randrange(150))
            if index % 10 or not sent_messages:
                lag = timedelta(minutes=self.choice([0, 0, 30, -30, 4_320]))
                jitter = timedelta(microseconds=self.choice([0, 0, 1]))
                key = self.maybe([f"key{index}", "reused"])
                text = self.maybe([self.payload()])
                sent_messages.append(
                    (key, text, self.maybe([arrived_at - lag + jitter]))
                )
            key, text, sent_at = (
                sent_messages[-1] if index % 10 else self.choice(sent_messages)
            )
            topic = "other-events" if index % 40 == 7 else "anime-events"
            yield key, text, topic, self.randrange(
                3
            ), 50 + index * 400, sent_at, arrived_at

    def landed_lines(self) -> Iterator[tuple]:
        for day_key in [*DAY_FOLDERS, "24-03-06"]:
            for file_name in LANDED_FILES:
                yield from (
                    (day_key, file_name, line_no, self.payload())
                    for line_no in range(1, 16)
                )
        yield "24-03-07", "notes", 1, self.payload()

    def day_folders(self) -> list[tuple]:
        return [*DAY_FOLDERS.items(), ("24-01-31", True), ("24-03-08\n", True)]

    def profile_exports(self) -> Iterator[tuple]:
        for export_id in range(60):
            entries = "".join(self.entry() for _ in range(self.randrange(8)))
            document = f'<?xml version="1.0" encoding="UTF-8"?>\n<list>{entries}</list>'
            text = self.maybe(
                [document] * 6 + [document[:-4], document + "<more/>", ""]
            )
            yield export_id, self.maybe(NAMES[:16]), MONDAY + timedelta(
                self.randrange(3)
            ), text

    def entry(self) -> str:
        status_labels = ["Completed"] * 6 + ["completed", " Completed", ""]
        children = [
            f"<series_animedb_id>{self.choice([1, 2, 3, 3, ' 4 ', 'x', ''])}</series_animedb_id>",
            f"<my_score>{self.choice([*SCORES, '', '7.5'])}</my_score>",
            f"<my_status>{self.choice(status_labels)}</my_status>",
            self.choice(
                [
                    *[""] * 4,
                    "<my_score>3</my_score>",
                    "<MY_SCORE>1</MY_SCORE>",
                    "<note><![CDATA[<my_score>2</my_score>]]></note>",
                    "<related><anime><my_score>2</my_score></anime></related>",
                ]
            ),
        ]
        return f"<anime>{''.join(child for child in children if self.random() < 0.95)}</anime>"
