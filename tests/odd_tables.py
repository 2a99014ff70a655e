"""A small, fully synthetic test dataset with edge-case rows for every table."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from starsift import schemas
from tests.support import make_arrow_table

NOW = datetime(2025, 3, 10, 12, 0, tzinfo=UTC)

TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}",
    "\x1c\x85",
    "NA",
    "null",
    "5/5 !!!",
    "good",
    "good",
    "GOOD",
    "GOOD tea, really very good!!!!!",
    "not good but never bad???",
    "good bad!",
    "slightly bad, not not awful????",
    "but good but bad",
    "so-so ... (good) \N{THUMBS UP SIGN}",
    "don't love it\N{NO-BREAK SPACE}awful\x1fbad",
    '  padded, with "quotes", a \\ and a\r\nline break\n',
    '"',
    '"good" at both ends"',
    "ends with a backslash\\",
    "#good, with a lone\rreturn",
    "<b>good</b> &amp; caf&eacute; &lt;awful&gt; &#98;ad &copy http://x.example/good Awwww",
    "Biscuits: the teas_2 and 3rd cans \N{VULGAR FRACTION ONE HALF} ÉCLAIR Чай 'tis",
    "tea " * 511 + "good awful",
    "good " * 900,
]

LEXICON = [
    *[("good", "valence", 2.0), ("bad", "valence", -2.0), ("love", "valence", 3.2)],
    *[("awful", "valence", -3.1), ("so-so", "valence", -0.3), ("tea", "valence", 0.0)],
    ("\N{THUMBS UP SIGN}", "valence", 1.7),
    *[
        ("very", "booster", 0.0),
        ("really", "booster", 0.0),
        ("slightly", "dampener", 0.0),
    ],
    *[("not", "negator", 0.0), ("never", "negator", 0.0), ("don't", "negator", 0.0)],
]

WORD_FORMS = [
    *[
        ("the", "the", True),
        ("and", "and", True),
        ("can", "can", True),
        ("don't", "don't", True),
    ],
    *[
        ("biscuits", "biscuit", False),
        ("cans", "can", False),
        ("biscuit", "cookie", False),
    ],
]

MODEL_WEIGHTS = [
    (token, *weights, [(i + 1) * (d % 7 - 3) / 8 for d in range(100)])
    for i, (token, *weights) in enumerate(
        [
            ("good", -1.0, 0.0, 1.5),
            ("bad", 1.5, 0.0, -1.0),
            ("awful", 4.0, 0.0, -2.0),
            ("tea", 0, 0, 0),
        ]
    )
]

_IDS = ["1", "1", "1", "7", "07", "manual-1", "", "-3", "12"]
_NAMES = [
    None,
    "",
    "hot",
    "hot",
    "hot",
    "Hot",
    "all",
    "é",
    "\N{COOKIE}",
    "\N{FULLWIDTH TILDE}",
]
_SCORES = [None, -1, 0, 1, 1, 2, 3, 4, 5, 5, 6]
_VOTES = [None, 0, 0, 1, 3, -2, 2**31 - 1]
_LABELS = [
    None,
    "negative",
    "neutral",
    "positive",
    "positive",
    "Positive",
    "unknown",
    "",
]
_RATIOS = [None, 0.0, 0.05, 0.125, 0.3, 0.4, 0.4, 0.5995, 0.6, 0.8, 1.0, 1.5]
_LATENCIES = [None, 0.0, 2.675, 100.0, 100.0, 1e6]
_AGES = [timedelta(minutes=m) for m in (0, 0, 0.5, 5, 30, 30.001, 60, 1440, 1441, 9000)]
_TIMESTAMPS = [
    None,
    *(NOW - age for age in _AGES),
    datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
]
_TIMESTAMP_STRINGS = [
    *[None, "", "pending", "2025-02-30 10:00:00", "2025-03-01", "2025-03-01 24:00:00"],
    *["2025-03-01 10:00:00.1234567", " 2025-03-01 10:00:00", "2025-03-01 10:00:00\n"],
    *[
        "2025-03-01 23:59:59.9",
        "2025-03-02T05:29:59.9+05:30",
        "2025-03-01T22:00:00-08:00",
    ],
    *["2024-02-29T00:00:00Z", "1969-12-31 23:59:59.5"],
]
_NUMBER_STRINGS = [
    "",
    "5",
    "1",
    "3",
    " 4 ",
    "+2",
    "-0.9",
    "4.9",
    "4.0",
    "five",
    "1,204",
    "9" * 11,
]
_MALFORMED_MESSAGES = [
    *[
        None,
        "",
        "null",
        "42",
        '"text"',
        "[]",
        '[{"review_id": "1", "text": "good"}]',
        "{}",
        " {} ",
    ],
    *[
        '{"review_id": "1", "text": "cut',
        '{"review_id": "1", "text": "good"} extra',
        "{'a': 1}",
    ],
    '{"REVIEW_ID": "1", "TEXT": "good"}',
    '{"review_id": 17, "text": [1, {"a": null}], "score": "5", "review_time": 1.0}',
    '{"review_id": "2", "text": true, "score": 99999999999, "processed_at": "then"}',
    '{"user_id": 5, "feature1": "1.5", "feature2": 1e3, "label": 1}',
]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every table to `output_dir` as Parquet. Tables missing from `tables` are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_lookup_tables() -> dict[str, list]:
    """Return the three lookup tables, whose size is independent of the review count."""
    return {
        "lexicon": LEXICON,
        "word_forms": WORD_FORMS,
        "model_weights": MODEL_WEIGHTS,
    }


def generate_edge_case_tables(
    seed: int = 7, num_rows: int = 6 * len(TEXTS)
) -> dict[str, list]:
    """Generate tables from random combinations of edge-case values, deterministic per seed."""
    choice = random.Random(seed).choice

    def make_review(i: int) -> dict:
        return {
            "review_id": choice([*_IDS, str(i)]),
            **{
                name: choice(_NAMES)
                for name in ("product_id", "user_id", "profile_name")
            },
            "helpfulness_numerator": choice(_VOTES),
            "helpfulness_denominator": choice(_VOTES),
            "score": choice(_SCORES),
            "review_time": choice(
                [None, -1, 0, 1_704_067_199, 1_704_067_200, 1_717_977_600_000]
            ),
            "summary": choice(TEXTS[:-2]),
            "text": TEXTS[i % len(TEXTS)],
        }

    def make_prediction(i: int) -> dict:
        return make_review(i) | {
            "record_id": i,
            "seq": i,
            "prediction": choice(_LABELS),
            "class_id": choice([None, -1, 0, 1, 2]),
            "confidence": choice(_RATIOS),
            "error": choice(
                [None, None, "", " ", "timeout after 30 s", "timeout after 5 s"]
            ),
            "api_latency_ms": choice(_LATENCIES),
            "processed_at": choice(_TIMESTAMP_STRINGS),
            "batch_id": choice([0, 0, 1, 1023, 1024, -1, 2**40, 300 + i]),
        }

    def make_csv_record(i: int) -> str:
        fields = list(make_review(i).values())
        fields[4:8] = (choice(_NUMBER_STRINGS) for _ in range(4))
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        writer.writerow(
            choice([fields, fields, fields, [*fields, "extra"], fields[:7]])
        )
        return buffer.getvalue().removesuffix("\r\n")

    def make_metric(i: int) -> tuple:
        name = choice(["reviews_per_batch", "sentiment_count"])
        return (
            i,
            choice([None, 0, 1]),
            choice(_TIMESTAMPS),
            name,
            choice(_LATENCIES),
            choice(_LABELS),
        )

    def make_model_scores(i: int) -> dict:
        ratios = {name: choice(_RATIOS) for name in schemas.MODEL_SCORES.names}
        compound = choice([None, -1.0, -0.15, -0.05, 0.0, 0.0499, 0.05, 0.35, 0.95])
        return ratios | {"review_id": i - 9, "lex_compound": compound}

    row_ids = range(num_rows)
    events = [
        json.dumps(make_review(i) | {"event_time": choice(_TIMESTAMP_STRINGS)})
        for i in row_ids
    ]
    messages = [*events, *events[:30], *_MALFORMED_MESSAGES]
    feed_rows = [make_prediction(i) for i in row_ids]
    realtime_rows = [
        make_prediction(i)
        | {
            "id": i**7 - 5,
            "batch_id": choice([None, 0, 1]),
            "processed_at": choice(_TIMESTAMPS),
        }
        for i in row_ids
    ]
    return get_lookup_tables() | {
        "reviews": [make_review(i) | {"review_id": i - 3} for i in row_ids],
        "review_csv": [(i, make_csv_record(i)) for i in row_ids],
        "review_topic": [
            (i, None, value, choice(_TIMESTAMPS[1:]))
            for i, value in enumerate(messages)
        ],
        "prediction_feed": feed_rows + feed_rows[:20],
        "scored_reviews": [make_prediction(i) for i in row_ids],
        "failed_records": [
            make_prediction(i) | {"review_id": choice(["1", f"f{i % 40}"])}
            for i in row_ids
        ],
        "realtime_predictions": realtime_rows,
        "streaming_metrics": [make_metric(i) for i in row_ids],
        "model_scores": [make_model_scores(i) for i in row_ids],
    }
