"""Builders for small test datasets. All names, hosts and malformed lines are synthetic."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailsift.operators.attempts import PROGRAMMING, SINGLE_CHOICE
from trailsift.operators.covisits import ANCHOR
from trailsift.sources.folder import COHORT_FOLDERS, PARSERS

DAY = date(2015, 3, 20)
NOON = datetime(2015, 3, 20, 12)

_DATED_LINE_FIELDS = [("file_date", pa.date32()), ("line", pa.string())]
_COHORT_FILE_FIELDS = [
    ("file_name", pa.string()),
    ("cohort", pa.int32()),
    ("body", pa.string()),
]
_SOURCE_FIELDS = dict.fromkeys(PARSERS, _COHORT_FILE_FIELDS) | {
    "order_records": _DATED_LINE_FIELDS,
    "access_log": _DATED_LINE_FIELDS,
    "url_dictionary": [("line_no", pa.int64()), ("line", pa.string())],
    "submission_log": [
        ("file_date", pa.date32()),
        ("cohort", pa.int32()),
        ("line", pa.string()),
    ],
}


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame through Arrow so that it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_access_log_line(
    client: str, url: str, offset_seconds: int = 0, method: str = "GET"
) -> str:
    """Build an access log line for a request made ``offset_seconds`` after ``NOON``."""
    timestamp = NOON + timedelta(seconds=offset_seconds)
    return f'{client} - - [{timestamp:%d/%b/%Y:%H:%M:%S} +0000] "{method} {url} HTTP/1.1" 200 10'


def make_submission_line(
    submission_id: object, student: str, assignment: str, timestamp: str, grade: object
) -> str:
    """Build a submission log line; ``timestamp`` is UTC, formatted as ``yyyy-MM-dd HH:mm``."""
    return f"{submission_id}\t{student}\t{assignment}\t{timestamp}:00+00:00\t{grade}"


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write one Parquet table per source; omitted sources are written as empty tables."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for source, fields in _SOURCE_FIELDS.items():
        schema = pa.schema(fields)
        rows = [dict(zip(schema.names, row)) for row in tables.get(source, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{source}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[tuple]]:
    """Read the rows of each source's Parquet table, keyed by source name."""
    tables = {
        source: pq.read_table(f"{data_dir}/{source}.parquet")
        for source in _SOURCE_FIELDS
    }
    return {
        source: list(
            zip(*(table[name].to_pylist() for name, _ in _SOURCE_FIELDS[source]))
        )
        for source, table in tables.items()
    }


def write_text_files(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the sources as raw text files. Accepts the same rows as :func:`write_tables`."""
    contents: dict[str, str] = defaultdict(str)
    for source, rows in tables.items():
        for *metadata, text in sorted(rows, key=lambda row: row[0]):
            if text is None:
                continue
            if source == "url_dictionary":
                contents[source] += text + "\n"
            elif source == "submission_log":
                contents[f"{metadata[1]}/{source}/{metadata[0]}/grader.log"] += (
                    text + "\n"
                )
            elif source in COHORT_FOLDERS:
                contents[f"{metadata[1]}/{COHORT_FOLDERS[source]}/{metadata[0]}"] = text
            else:
                contents[f"{source}/{metadata[0]}/part.txt"] += text + "\n"
    for relative_path, text in contents.items():
        write_file(data_dir / relative_path, text)
    return str(data_dir)


def write_file(path: Path, text: str) -> str:
    """Write text to a file verbatim, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_lines(directory: Path) -> list[str]:
    """Recursively read the lines of all part files in a directory, in path order."""
    part_files = sorted(directory.rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def copy_with_edge_cases(source_dir: str, target_dir: Path) -> str:
    """Copy a data directory and append edge-case rows."""
    tables = read_tables(source_dir)
    for source, rows in {
        **_make_site_edge_cases(),
        **_make_course_edge_cases(),
    }.items():
        tables[source] += rows
    for name in ("orders.parquet", "customer.parquet"):
        pq.write_table(pq.read_table(f"{source_dir}/{name}"), target_dir / name)
    return write_tables(target_dir, **tables)


def _make_site_edge_cases() -> dict[str, list[tuple]]:
    order_lines = [
        *[' +077 |"Tab\tby\\|x|95-03-01\r'] * 25,
        *["-5||x|1995-99-99", "-5| |x| 1990 ??????"] * 13,
        *[
            "9223372036854775808|Too large|x|1995-01-01",
            "7.0|Decimal|x|1995-01-01",
            "8|Cut|x|1995",
        ],
        *[
            "\x1f8|Control|x|1995-01-01",
            "８|Wide|x|1995-01-01",
            "8|Five|x|1995-01-01|",
            "",
            None,
        ],
    ]
    log_lines = [
        *(
            make_access_log_line("odd", f"/odd/{name}")
            for name in (ANCHOR, "😀.jpg", "～.jpg", "a\tb.jpg")
        ),
        *(
            make_access_log_line("edge", "/odd/😀.jpg", seconds)
            for seconds in (0, 1800, 3601, 43199, 43200)
        ),
        make_access_log_line("edge", f"/odd/{ANCHOR}", 3601, "POST"),
        make_access_log_line("edge", "/odd/x.jpg/", 5),
        make_access_log_line("edge", "/odd/x.jpg", 5, "HEAD"),
        make_access_log_line("edge", "/odd/x.jpg", 5).replace("Mar", "mar"),
        make_access_log_line("edge", "/odd/x.jpg", 5).replace("20/Mar", "30/Feb"),
        make_access_log_line("edge", "/odd/x.jpg", 5).replace("+0000", "-1230"),
        make_access_log_line("[edge]", "/odd/x.jpg", 5)
        + ' "/odd/y.jpg" /odd/z.jpg "NotHTTP"',
        *[
            '/alone.jpg "GET',
            '"POST\t/a.jpg',
            'c "GET  HTTP',
            'c HTTP "GET /a',
            "\t one \r",
            None,
        ],
        'c "POST /twin/1 HTTP "GET',
    ]
    similar_clients = {f"twin{n}": range(n % 3, 20) for n in range(8)} | {
        "😀": range(20),
        "～": range(20),
    }
    visits = [
        (
            date(2015, 4, 14) if url_index > 17 else DAY,
            make_access_log_line(client, f"/twin/{url_index}"),
        )
        for client, url_indices in similar_clients.items()
        for url_index in url_indices
    ]
    dictionary_lines = [
        f"{-(2**63) + url_index} /twin/{url_index}" for url_index in range(20)
    ]
    dictionary_lines += [
        "5000000000 /odd/x.jpg",
        "+007\t /odd/x.jpg",
        " 8  /padded ",
        "9",
        "x /a",
        None,
    ]
    return {
        "order_records": [(date(1996, 2, 1), line) for line in order_lines],
        "access_log": [(DAY, line) for line in log_lines] + visits,
        "url_dictionary": list(enumerate(dictionary_lines, start=10**6)),
    }


def _make_course_edge_cases() -> dict[str, list[tuple]]:
    students = ["", "a\\t", "b\r", "😀", "～", "2494"]
    grades = [
        [40, 95, 100],
        [-1, -5],
        [110, 90],
        [50, 50],
        ["85.5", 70],
        [" +7 ", 2**31 - 1],
    ]
    log_lines = [
        make_submission_line(
            f"o{attempt}",
            student,
            assignment,
            f"{{0}}-03-31 23:5{8 + attempt // 2}",
            grade,
        )
        for shift, assignment in enumerate(["p1", "p2", "choice", "essay"])
        for student, grade_history in zip(students, grades[shift:] + grades[:shift])
        for attempt, grade in enumerate(grade_history)
    ]
    log_lines += [
        make_submission_line(
            f"c{student}{task}",
            student,
            f"p{task}",
            f"{{0}}-04-0{task} 10:{minute}",
            100,
        )
        for student, minute in (("copy1", "05"), ("copy2", "15"), ("copy3", "16"))
        for task in (1, 2, 3)
    ]
    log_lines += ["1\tz\tp1\t{0}-04-01 01:00:00+05:30\t60\textra"] * 2
    log_lines += [
        f"2\tz\tp1\t{{0}}-{timestamp}\t60"
        for timestamp in ("02-30 10:00:00+00:00", "03-01 10:00:00Z")
    ]
    schedule = (
        "\n{0}-03-01 00:00:00+00:00\n{0}-03-31 23:58:00+00:00\n{0}-04-02 00:00:00-01:00"
    )
    files_by_source = {
        "class_files": {
            "odd 班+%20": "odd\noddwork\n oddexam  oddexam nothing\t\n"
            + "\n".join(students * 2),
            "bare": "bare\noddwork\noddexam",
            "unscored": "unscored\noddwork\n\nnobody",
            "partly": "partly\noddwork\noddexam\nnobody\nz\nnobody\n \ncopy1",
        },
        "homework_files": {"oddwork": "\np1\n\np2\np2\nchoice\n", "blank": " \n"},
        "exam_files": {"oddexam": "Simualtion\np1\np1\nchoice\nessay", "empty": ""},
        "assignment_files": {
            **{f"p{task}": "program" + schedule for task in (1, 2, 3)},
            **{
                "choice": "choice",
                "essay": "essay\nNone",
                "orphan": "untyped" + schedule,
            },
        },
        "exercise_files": {
            "program": f"title\n{PROGRAMMING}",
            "choice": f"title\n{SINGLE_CHOICE}\r",
            "essay": f"title\n{PROGRAMMING}\r\ntext",
            "untyped": "title",
        },
        "submission_files": {
            "o0": "z\np1\n{0}-03-01 10:00:00+00:00\nc\n 55\r\nfeedback",
            "ungraded": "z\np1\n{0}-03-01 10:00:00+00:00\nc\nNone",
        },
    }
    cohorts = (2013, 2014)
    return {
        "submission_log": [
            (date(year, 4, 1 + i % 2 * 29) + timedelta(i % 3), year, line.format(year))
            for year in cohorts
            for i, line in enumerate(log_lines)
        ],
        **{
            source: [
                (name, year, bodies[name].format(year))
                for year in cohorts
                for name in bodies
            ]
            for source, bodies in files_by_source.items()
        },
    }
