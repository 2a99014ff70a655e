import csv
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starsift import schemas
from starsift.plans.preparation import ingest
from starsift.plans.stores import numbered_predictions_export
from starsift.sources import csv_files, csv_records
from tests.support import make_df, records, setting, texts, collect_sorted_tuples

HEADER = list(csv_files.REVIEW_HEADER)

_TEXT_FRAGMENTS = [*'a ,"\\\n\r\t#é\N{COOKIE}', '""', "\r\n", "NA", "null", "\\N"]
_FIELD_LISTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=6).map("".join), min_size=200
)


def write_csv(path: Path, rows, **options) -> str:
    with path.open("w", newline="", encoding=options.pop("encoding", "utf-8")) as file:
        csv.writer(file, **options).writerows(rows)
    return str(path)


def read_part_files(output_dir) -> list[dict]:
    rows = []
    for part_file in Path(output_dir).glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@given(values=_FIELD_LISTS)
def test_csv_export_round_trips_in_spark_and_python(spark, tmp_path_factory, values):
    output_dir = str(tmp_path_factory.mktemp("export"))
    df = texts(spark, values)
    csv_files.export_csv(df, output_dir)
    reloaded_df = csv_files.read_csv_export(spark, output_dir, df.schema)
    assert collect_sorted_tuples(reloaded_df) == [
        (i, value or None) for i, value in enumerate(values)
    ]
    assert {
        int(r["review_id"]): r["text"] for r in read_part_files(output_dir)
    } == dict(enumerate(values))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@given(values=_FIELD_LISTS)
def test_read_review_files_preserves_text(spark, tmp_path_factory, line_end, values):
    rows = [HEADER, *([i, *[value] * 9] for i, value in enumerate(values))]
    path = tmp_path_factory.mktemp("files") / "reviews.csv"
    write_csv(path, rows, lineterminator=line_end)
    reviews_df = csv_files.read_review_files(spark, str(path), numbered=True)
    expected = [(i, value or None, value or None) for i, value in enumerate(values)]
    assert collect_sorted_tuples(reviews_df, "row_no", "summary", "text") == expected


@given(values=_FIELD_LISTS)
def test_parse_review_records_preserves_text(spark, values):
    lines = [",".join(['"' + value.replace('"', '""') + '"'] * 10) for value in values]
    parsed_df = csv_files.parse_review_records(
        make_df(spark, schemas.CSV_RECORDS, list(enumerate(lines)))
    )
    expected = [(i, value or None, value or None) for i, value in enumerate(values)]
    assert collect_sorted_tuples(parsed_df, "row_no", "review_id", "text") == expected


def test_ingest_matches_columns_by_name_and_counts_dropped_rows(spark, tmp_path):
    header = [name for name in reversed(HEADER) if name != "ProfileName"] + ["Extra"]
    rows = [
        ["fine", "s", "9", "4.9", "1,204", " 2 ", "u", "p", "r1", "x"],
        ["", "", "", "5"],
        ["t"],
    ]
    source = write_csv(tmp_path / "in.csv", [header, *rows], encoding="utf-8-sig")
    for _ in range(2):
        result = ingest(spark, source, str(tmp_path / "raw"))
    assert (result.records, result.dropped) == (3, 2)
    assert collect_sorted_tuples(result.snapshot) == [
        ("r1", "p", "u", None, 2, None, 4, 9, "s", "fine")
    ]


def test_header_only_file_produces_empty_snapshot(spark, tmp_path):
    source = write_csv(tmp_path / "in.csv", [HEADER])
    for numbered in (False, True):
        result = ingest(spark, source, str(tmp_path / "raw"), numbered)
        assert (result.records, result.dropped, result.snapshot.count()) == (0, 0, 0)


def test_error_lists_all_missing_columns(spark, tmp_path):
    source = write_csv(
        tmp_path / "in.csv", [[n for n in HEADER if n not in ("Score", "Text")]]
    )
    with pytest.raises(csv_files.MissingColumnsError, match="Score, Text"):
        csv_files.read_review_files(spark, source)


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_files.read_review_files(spark, str(tmp_path / "absent.csv"))


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [HEADER, range(10)])
    write_csv(tmp_path / "b.csv", [HEADER[::-1], range(10)])
    with pytest.raises(Exception, match="header does not conform"):
        records(csv_files.read_review_files(spark, str(tmp_path)))


def test_rows_are_numbered_across_files_in_filename_order(spark, tmp_path):
    for name, ids in {
        "a": range(3),
        "b": range(3, 500),
        "c": [],
        "d": range(500, 520),
    }.items():
        write_csv(tmp_path / f"{name}.csv", [HEADER, *([i] * 10 for i in ids)])
    reviews_df = csv_files.read_review_files(spark, str(tmp_path), numbered=True)
    assert collect_sorted_tuples(reviews_df, "row_no", "review_id") == [
        (i, str(i)) for i in range(520)
    ]


@pytest.mark.parametrize(
    "line_end, split_bytes", [("\n", 170), ("\r\n", 411), ("\r\n", 10**6)]
)
def test_parsed_rows_are_independent_of_split_size(
    spark, tmp_path, line_end, split_bytes
):
    raw_to_parsed = {
        "good\rstuff": "good\rstuff",
        '5" wide': '5" wide',
        '"a\r\nb"': "a\r\nb",
        '"say ""hi"",\n""twice""\n"': 'say "hi",\n"twice"\n',
        '"' + "1,2,3\n\n" * 90 + '"': "1,2,3\n\n" * 90,
        "plain": "plain",
    }
    lines = [
        f"{i},,,,,,,,{field},{field}" for i, field in enumerate([*raw_to_parsed] * 2)
    ]
    lines = ["", ",".join(HEADER), *lines, "", 'last,,,,,,,,x,"never\nclosed']
    (tmp_path / "one.csv").write_bytes(line_end.join(lines).encode())
    expected = [(i, text, text) for i, text in enumerate([*raw_to_parsed.values()] * 2)]
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        reviews_df = csv_files.read_review_files(spark, str(tmp_path), numbered=True)
        assert collect_sorted_tuples(reviews_df, "row_no", "summary", "text") == [
            *expected,
            (12, "x", "never\nclosed"),
        ]
        assert (reviews_df.select(F.spark_partition_id()).distinct().count() > 1) == (
            split_bytes < 1000
        )


def test_unclosed_quote_exceeding_byte_limit_raises(spark, tmp_path, monkeypatch):
    (tmp_path / "open.csv").write_text(
        ",".join(HEADER) + '\n1,"open\n' + "2,next\n" * 100
    )
    monkeypatch.setattr(csv_records, "MAX_OPEN_BYTES", 200)
    with pytest.raises(Exception, match="a quote stays open"):
        csv_files.read_review_files(spark, str(tmp_path))


def test_submission_has_expected_header(spark, odd_dir, tmp_path):
    result_df = numbered_predictions_export(spark, odd_dir, str(tmp_path))
    assert sorted(
        (int(r["ID"]), int(r["Score"])) for r in read_part_files(tmp_path)
    ) == collect_sorted_tuples(result_df)
