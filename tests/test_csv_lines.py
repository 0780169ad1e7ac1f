"""Tests for reading single-line CSV review files split across partitions."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from heliovine.jobs.files import ingest_csv_lines
from heliovine.jobs.stages import TuningOptions
from heliovine.jobs.study import Study
from heliovine.sources.csv_lines import read_lines
from heliovine.sources.datasets import Dataset
from heliovine.sources.folders import Location
from tests.helpers import assert_same_rows, collect_rows

HEADER = ",points,country"
VALID_LINES = {'7,88,"A, ""B"""': (7, "88", 'A, "B"'), '"-8", 9\\,': (-8, " 9\\", None)}

# These lines are intentionally malformed.
MALFORMED_LINES = [
    '1,88,"open',
    'shut",2',
    '1,8"8,A',
    '1,"8"8,A',
    "1,88,A,",
    "x,88,A",
    f"{2**63},8,A",
    " ",
    HEADER,
]


@pytest.fixture(scope="module")
def in_parts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "37")
    return session


def test_lines_are_parsed_or_quarantined_regardless_of_split_boundaries(
    in_parts, tmp_path
):
    lines = [HEADER, *VALID_LINES, *MALFORMED_LINES, "", *VALID_LINES]
    csv_path = tmp_path / "a.csv"
    output = Location(in_parts, str(tmp_path / "out"))
    csv_path.write_bytes(
        "".join(
            line + ("\n", "\r", "\r\n")[i % 3] for i, line in enumerate(lines)
        ).encode()
    )
    assert read_lines(in_parts, str(csv_path)).rdd.getNumPartitions() > 3

    raw_df = ingest_csv_lines({"mine": str(csv_path)}, output).read()
    assert_same_rows(
        collect_rows(raw_df.select("row_no", "points", "country")),
        [*VALID_LINES.values()] * 2,
    )
    malformed_df = (
        Dataset(output / "broken_lines").read().filter("endswith(file, '/a.csv')")
    )
    assert sorted(row.broken_line for row in malformed_df.collect()) == sorted(
        MALFORMED_LINES
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="broken line in .*a.csv"
    ):
        ingest_csv_lines({"mine": str(csv_path)}, output, strict=True)


def test_rejects_file_with_mismatched_header(folder, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,88,Aria\n")
    (tmp_path / "b.csv").write_text(",country,points\n1,A,88\n")
    with pytest.raises(ValueError, match="b.csv lacks the header"):
        ingest_csv_lines({"mine": str(tmp_path)}, folder)


def test_study_merges_record_per_line_files(in_parts, tmp_path):
    for name in ("reviews_base", "reviews_extended"):
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([HEADER, *VALID_LINES, *VALID_LINES])
        )
    study = Study(
        in_parts,
        str(tmp_path),
        str(tmp_path / "out"),
        tuning=TuningOptions(record_per_line=True),
    )
    merged_df = study.run("merge_reviews").read("reviews")
    assert collect_rows(merged_df.select("country", "points")) == [('A, "B"', 88)]
