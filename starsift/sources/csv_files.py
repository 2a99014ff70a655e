"""Read and write standard CSV: doubled quotes, multiline quoted fields, literal backslashes."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.columns import once
from starsift.sources import files
from starsift.sources.csv_records import read_records

# Maps the header fields of a review file to column names.
REVIEW_HEADER = {
    "Id": "review_id",
    "ProductId": "product_id",
    "UserId": "user_id",
    "ProfileName": "profile_name",
    "HelpfulnessNumerator": "helpfulness_numerator",
    "HelpfulnessDenominator": "helpfulness_denominator",
    "Score": "score",
    "Time": "review_time",
    "Summary": "summary",
    "Text": "text",
}
_OPTIONAL_FIELDS = {"ProfileName"}

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingColumnsError(ValueError):
    """Raised when a review file is missing required columns."""


def read_review_files(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read review CSV files as string columns, matched by header name. Empty fields are null.

    Raises ValueError if headers differ between files. With `numbered`, `row_no` is a zero-based
    record index across all files, ordered by file name. Large files are split across tasks.
    """
    raw_csv = read_records(spark, path)
    headers = {tuple(next(csv.reader([header]))) for header in raw_csv.headers}
    if len(headers) > 1:
        raise ValueError(
            f"in {path}, one file's header does not conform to that of another"
        )
    header = next(iter(headers), ())
    if missing := [
        n for n in REVIEW_HEADER if n not in header and n not in _OPTIONAL_FIELDS
    ]:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    reviews_df = parse_review_records(raw_csv.records, header)
    return reviews_df if numbered else reviews_df.drop("row_no")


def parse_review_records(
    records_df: DataFrame, header: tuple[str, ...] = tuple(REVIEW_HEADER)
) -> DataFrame:
    """Parse raw records (`row_no`, `csv_record`) into the columns of `read_review_files`."""
    schema = ", ".join(f"at_{index} string" for index in range(len(header)))
    fields = once(F.from_csv("csv_record", schema, _DIALECT))
    by_name = {name: F.col(f"fields.at_{header.index(name)}") for name in header}
    null_col = F.lit(None).cast("string")
    columns = (
        by_name.get(name, null_col).alias(column)
        for name, column in REVIEW_HEADER.items()
    )
    return records_df.select("row_no", fields.alias("fields")).select(
        *columns, "row_no"
    )


def export_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files, each with a header, overwriting any previous export."""
    files.safe_overwrite_writer(df, folder).format("csv").options(
        **_DIALECT, header=True
    ).save()


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `export_csv`. Lossless except that empty strings become null."""
    return spark.read.options(**_DIALECT).csv(
        folder, schema, header=True, multiLine=True
    )


def export_submission(numbered: DataFrame, folder: str) -> DataFrame:
    """Export `line_no` and `predicted` with the header `ID,Score`, and read them back."""
    columns = ("line_no", "predicted")
    submission_df = numbered.select(*columns).toDF("ID", "Score")
    export_csv(submission_df, folder)
    return read_csv_export(numbered.sparkSession, folder, submission_df.schema).toDF(
        *columns
    )
