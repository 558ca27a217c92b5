"""Small edge-case tables with nulls, duplicates, ties and unusual names.

All data is synthetic, including the deliberately corrupt text and records.
"""

import random
import string
import struct
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termtally.sources.tables import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_COMMON_WORDS = "river the stone and bridge été мост harbour harbours harbor arbours lantern lanterns".split()
_RARE_WORDS = [
    a + b + c
    for a in "bdgk"
    for b in ("al", "or", "ümb", "eline")
    for c in "aeioustnmxyz"
]
_EDGE_CASE_TEXTS = [
    "",
    " \t ",
    "The RIVER, the river; the River's bend!",
    "2024 -500 +7 3.14 1st ١٢٣ - + ox",
    "aaa------bbb stone_wall didn't it's",
    'one,two: 1: three,4 "quoted" back\\slash ${spark.master}',
    "no\N{NO-BREAK SPACE}break ver\vtical form\ffeed line\N{LINE SEPARATOR}separator end",
    "a😀 ab😀 😀😀😀 cafe\N{COMBINING ACUTE ACCENT} bro\N{REPLACEMENT CHARACTER}ken ｚｚｚ",
    "MIRA\t[aside] <i>“Curly” quotes’s</i> -- &amp; https://example.org/x 12",
    "echo echo echo echo",
    "in\rside one\nrow\r\nonly",
    f"{'x' * 300} {'x' * 300} {'x' * 299}y {'x' * 299}y {'x' * 301} {'x' * 301}",
]
_EDGE_CASE_FILE_NAMES = [
    None,
    "",
    "-.txt",
    "all",
    "all.txt",
    "a-b.txt",
    "ab.txt",
    "mytxt-1.txt",
    "x.txt.txt",
    "UPPER.TXT",
    "a b+c%20d.txt",
    "007.txt",
    "~tilde",
    "__HIVE_DEFAULT_PARTITION__",
    "k=v/[odd]*:name?",
    "ü😀.txt",
    "long" * 100,
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet; tables missing from `rows_by_table` are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, _TYPES[type_name]) for column, type_name in columns]
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(5)
    file_names = [
        *_EDGE_CASE_FILE_NAMES,
        *(f"work-{number}.txt" for number in range(12)),
    ]
    return {
        "text_lines": _text_lines(rng, file_names),
        "file_catalog": _file_catalog(
            rng, [*file_names[2:], "hot.txt", "numbers", "no-lines.txt"]
        ),
        "text_files": _text_files(rng),
        "file_changes": _file_changes(rng),
        "documents": [
            (doc_id, text, None, rng.choice([None, "", "all", "web"]), None)
            for doc_id, text in enumerate(
                [None, *_EDGE_CASE_TEXTS * 2, _random_text(rng, 900)]
            )
        ],
        "legacy_counts": _legacy_counts(),
        "archive_texts": _archive_texts(),
        "archive_reports": _archive_reports(),
        "sequence_files": _sequence_files(),
        "stop_words": _number_entries(
            general=[
                "the",
                "and",
                "the",
                None,
                "",
                " bend",
                "River",
                "didn't",
                "2024",
                "ab😀",
            ],
            extra=["stone", "never", "back\\slash", "${spark.master}", "echo\nbridge"],
            qaa=["river"],
            qab=[None],
        ),
        "skip_patterns": _number_entries(
            punctuation=[f"\\{mark}" for mark in string.punctuation]
            + [None, "", r"\,"],
            markup=[
                r"^[^ \t]+\t",
                r"\[[^\]]*\]",
                "<[^<>]*>",
                r"https?://\S+",
                "[0-9]+$",
                "e\nr",
            ],
            typographic=["[“”]", "’s?", None, "-{2,}", "<[^<>]*>"],
            draft=["[.,]", "(unclosed", "(unclosed", "[0-9]+"],
            blank=[None],
        ),
        "run_requests": [
            (1, "*", "punctuation", "general", None),
            (2, "*", "punctuation", "general", 100),
            (3, "work-?.txt", "markup", "extra", 3),
            (4, "*o*t*", None, None, 5000),
            (5, "ü?.txt", "blank", "qab", 1),
            (6, "k=v/[odd]*", None, "extra", 7),
            (7, "*%*", "typographic", None, 7),
            (8, "", None, None, 7),
            (9, "*", None, None, 0),
            (10, "*", "draft", None, 5),
            (11, "*", "draft", "General", 5),
            (12, "*", "general", None, 5),
            (13, None, None, None, 5),
            (14, "*.csv", None, None, 5),
            (-15, "a_b.txt", None, None, 5),
        ],
        "watch_terms": list(
            enumerate(
                [
                    None,
                    "",
                    "?!",
                    "River",
                    " river ",
                    "the river",
                    "echo",
                    "echo echo",
                    "never seen",
                ]
                + [
                    "the river the river the river s bend",
                    "stone-wall",
                    "МОСТ été",
                    "the",
                    "2024",
                ]
            )
        ),
    }


def _random_text(rng: random.Random, n_words: int) -> str:
    words = (
        rng.choice(rng.choice([_COMMON_WORDS, _RARE_WORDS])) for _ in range(n_words)
    )
    case_funcs = [str, str, str, str.title, str.upper]
    return "".join(
        rng.choice(case_funcs)(word) + rng.choice([" ", " ", ", "]) for word in words
    )


def _number_entries(**lists: list[str | None]) -> list[tuple]:
    return [
        (name, line_no, entry)
        for name, entries in lists.items()
        for line_no, entry in reversed(list(enumerate(entries, 1)))
    ]


def _text_lines(rng: random.Random, file_names: list[str | None]) -> list[tuple]:
    lines = [(name, rng.choice([None, *_EDGE_CASE_TEXTS])) for name in file_names * 3]
    lines += [(name, _random_text(rng, rng.randrange(12))) for name in file_names * 5]
    lines += [
        ("hot.txt", _random_text(rng, rng.choice([0, 1, 1, 2, 20]))) for _ in range(200)
    ]
    lines += [("hot.txt", text) for text in _EDGE_CASE_TEXTS] + [
        ("numbers", "1 22 333")
    ]
    two_hours = timedelta(hours=2)
    microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        timedelta(minutes=5),
        two_hours,
        two_hours + microsecond,
        -microsecond,
    ]
    rows = []
    for line_id, (name, text) in enumerate(lines):
        arrived_at = START + timedelta(
            rng.choice([0, 1, 2, 8, 9, 20]), hours=rng.randrange(24)
        )
        pre_epoch = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
        written_at = rng.choice(
            [None, pre_epoch, *(arrived_at - delay for delay in delays * 2)]
        )
        rows.append((line_id, name, rng.randrange(1, 60), text, written_at, arrived_at))
    spike_row = (
        len(rows),
        "hot.txt",
        1,
        "comet river",
        START,
        START + timedelta(days=9),
    )
    rows += rng.choices(rows, k=30) + [spike_row] * 150
    rng.shuffle(rows)
    return rows


def _file_catalog(rng: random.Random, file_names: list[str]) -> list[tuple]:
    return [
        (
            file_id,
            name,
            rng.choice([None, "", "all", "Ames", "Öberg"]),
            rng.choice([None, "verse", "essay", "letters"]),
            rng.choice([None, "qaa", "qaa", "qab", "q/z"]),
            rng.choice([None, -5, 1600, 1609, 1750]),
        )
        for file_id, name in enumerate(file_names, -6)
    ]


def _text_files(rng: random.Random) -> list[tuple]:
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    bodies = {
        "a/odd.txt": "\n".join(_EDGE_CASE_TEXTS),
        "a/mixed.txt": "one\r\ntwo\rthree\n\n\r\rriver",
        "a/empty.txt": "",
        "a/empty.txt.gz": "",
        "a/only-mark.txt": bom,
        "a/mark-and-ending.txt": f"{bom}\n",
        "a/two-marks.txt.gz": f"{bom}{bom}river\r\n{bom}stone\r",
        "a/wordless.txt": "the 12 ox\n",
        "a/at 12:30.txt": "noon",
        "a/-_mytxt-1.txt": "a😀 dusk",
    }
    visible = ["top.txt", "a/all.txt", "a/-.txt", "a/a-b.txt", "b/ab.txt", "a/same.txt"]
    visible += [
        "b/same.txt",
        "b/c/d e+f%20g.txt.gz",
        "k=v/[x]{y}*.txt",
        "b/ü😀.txt",
        "b/~x",
    ]
    hidden = [
        "a/_h.txt",
        "a/.h",
        "_tmp/x.txt",
        "b/.cache/y.txt",
        "a/_k=v",
        "_k=v/z",
        "a/_metadata",
    ]
    bodies |= {
        path: _random_text(rng, rng.choice([5, 400])) for path in visible + hidden
    }
    return [
        (path, body, START - timedelta(rng.randrange(30)))
        for path, body in bodies.items()
    ]


def _file_changes(rng: random.Random) -> list[tuple]:
    paths = [
        "top.txt",
        "a/same.txt",
        "a/a-b.txt",
        "a/_h.txt",
        "new/one.txt",
        *["new/hot.txt"] * 4,
    ]
    operations = ["put", "put", "put", "delete", "touch", "PUT", None]
    changes = [
        (
            rng.choice(paths),
            rng.choice(operations),
            rng.choice([None, _random_text(rng, 5), _random_text(rng, 200)]),
            rng.choice([0, 0, 23, 24, 100, 300]),
        )
        for _ in range(60)
    ]
    changes += [
        ("a/mixed.txt", "put", "river\nthree\ntwo\none", 5),
        ("a/all.txt", "delete", None, 6),
        ("a/wordless.txt", "put", "\N{ZERO WIDTH NO-BREAK SPACE}river", 7),
        ("never/there.txt", "delete", None, 8),
        ("a/odd.txt", "chmod", None, -50),
    ]
    rows = [
        (
            change_id,
            path,
            operation,
            body,
            START + timedelta(hours=hour),
            START + timedelta(day),
        )
        for change_id, (path, operation, body, hour) in enumerate(changes)
        for day in [rng.randrange(13, 30)]
    ]
    return rows + rng.choices(rows, k=10)


def _legacy_counts() -> list[tuple]:
    max_int32 = 2**31 - 1
    return [
        *((1, f"{word}------big.txt", 1 + len(word) % 3) for word in _RARE_WORDS),
        *[(1, "river------a-b.txt", 2)] * 3,
        (1, "river------ab.txt", 3),
        (1, "river------all", 5),
        (2, "river------a-b.txt", 2),
        (2, "river------all.txt", 4),
        (2, "river------a-ll", 1),
        (2, "river------.txt", 1),
        (2, "river------all", 7),
        (1, "flood------one", max_int32),
        (1, "flood------two", max_int32),
        (1, "flood------all", -2),
        (1, "dash--------all", 1),
        (1, "in------side------x.txt", 1),
        (1, "Two Words, 1: x------x.txt", 1),
        (1, "1234------x.txt", 1),
        (1, "stone------x.txt", 1),
        (1, "été------x.txt", 1),
        (1, "zero------x.txt", 0),
        (1, "none------x.txt", None),
        *(
            (3, key, 1)
            for key in [None, "", "cut---", "------", "------all", "word------"]
        ),
    ]


def _archive_texts() -> list[tuple]:
    stems = [
        "right",
        "tied",
        "short",
        "gap",
        "unsorted",
        "stale",
        "twice",
        "garbled",
        "lost",
    ]
    return [
        *((1, f"{stem}.txt", b"oak oak, ELM\r\nash") for stem in stems),
        (2, "all.txt", b"\xef\xbb\xbfriver caf\xe9"),
        (2, "mytxt-1.txt.gz", "a😀 ox river".encode()),
        (2, "_hidden.txt", b"secret"),
        (2, "empty.txt", b""),
    ]


def _archive_reports() -> list[tuple]:
    oak, ash, elm = "1: oak,2", "2: ash,1", "3: elm,1"
    reports = {
        (1, "right"): [oak, ash, elm],
        (1, "tied"): [oak, "2: elm,1", "3: ash,1"],
        (1, "short"): [oak, ash],
        (1, "gap"): [oak, ash],
        (1, "unsorted"): ["1: ash,1", "2: oak,2", elm],
        (1, "stale"): ["1: oak,3", ash, elm],
        (1, "twice"): [oak, ash, "3: ash,1"],
        (1, "garbled"): [
            None,
            "",
            "3: elm,01",
            "5: ash,1",
            "5: ,1",
            f"6: oak,{10**18}",
            "7: oak",
        ],
        (2, "all"): ["1: river,2", "2: caf\N{REPLACEMENT CHARACTER},1", "3: a😀,1"],
        (-3, ""): ['1: "a, b": 1,2,7'],
    }
    rows = [
        (run_id, f"{label}-r-00000", line_no, line)
        for (run_id, label), report_lines in reports.items()
        for line_no, line in enumerate(report_lines, 1)
    ]
    return [*rows, (1, "gap-r-00000", 4, "4: elm,1"), (2, "notes", 1, oak)]


def encode_sequence_file(*records: tuple[bytes, int]) -> bytes:
    """Serialize records as a Hadoop SequenceFile, with a sync marker between records."""
    class_names = b"\x19org.apache.hadoop.io.Text\x20org.apache.hadoop.io.IntWritable"
    sync, encoded = bytes(range(16)), []
    for key, cnt in records:
        size = (
            bytes([len(key)])
            if len(key) < 128
            else b"\x8e" + len(key).to_bytes(2, "big")
        )
        text = size + key
        encoded.append(
            struct.pack(">ii", len(text) + 4, len(text)) + text + struct.pack(">i", cnt)
        )
    return (
        b"SEQ\x06" + class_names + bytes(6) + sync + (b"\xff" * 4 + sync).join(encoded)
    )


def _sequence_files() -> list[tuple]:
    max_int32 = 2**31 - 1
    valid_file = encode_sequence_file(
        *[(b"flood------a-b.txt", max_int32)] * 2,
        (b"flood------ab.txt", 2),
        (b"dash--------all", 1),
        (b"caf\xe9------all.txt", 1),
        (b"x" * 300 + b"------all", 4),
        *(
            (key, 1)
            for key in (b"", b"cut---", b"------all", b"a\rb------all", b"oak------a\n")
        ),
        (b"zero------all", 0),
        (b"wrapped------all", -5),
    )
    return [
        (1, "part-r-00000", valid_file),
        (1, "part-r-00001", valid_file[:-1]),
        (1, "part-r-00002", encode_sequence_file()),
        (1, "part-r-00003", b""),
        (1, "_temporary/0/part-r-00000", valid_file),
        (1, "notes.txt", b"counted on a Tuesday"),
        (-2, "deep/part.gz", encode_sequence_file((b"flood------ab.txt", 1))),
    ]
