"""Tests for building, encoding and decoding events. Malformed messages are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.types import StructType

from starsift import schemas
from starsift.operators import events
from starsift.sources.csv_files import parse_review_records
from tests.support import make_df, records, collect_sorted_tuples


def make_messages_df(spark, values):
    return make_df(
        spark, schemas.TOPIC_MESSAGES, [(i, None, v) for i, v in enumerate(values)]
    )


def parse_csv_lines(spark, lines):
    return parse_review_records(
        make_df(spark, schemas.CSV_RECORDS, list(enumerate(lines, 7)))
    )


def test_encoded_message_includes_null_fields_and_unescaped_unicode(spark):
    record = ',P1,,"Zoë, Z.",x,2,4.0,soon,, très bon '
    [message] = records(
        events.encode_events(events.build_events(parse_csv_lines(spark, [record])))
    )
    body = json.loads(message["msg_value"])
    age = datetime.now(UTC) - datetime.fromisoformat(body.pop("event_time"))
    assert timedelta() <= age < timedelta(minutes=5)
    assert message["msg_key"] == "7" and "très" in message["msg_value"]
    assert list(body) == schemas.REVIEWS.names
    assert list(body.values()) == [
        "7",
        "P1",
        "",
        "Zoë, Z.",
        0,
        2,
        None,
        None,
        "",
        "très bon",
    ]


def test_limit_counts_only_records_with_text(spark):
    lines = ["a,,,,,,,,, ", "b,,,,,,,,,text", "c", "d,,,,,,,,,NA", "e,,,,,,,,,text"]
    limited_df = events.build_events(parse_csv_lines(spark, lines), 2)
    assert collect_sorted_tuples(limited_df, "review_id") == [("b",), ("d",)]


def test_parse_events_requires_single_valid_json_object(spark):
    valid = '{"review_id": "1", "text": "ok"}'
    invalid = [
        valid[:-1],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]",
        f"[{valid}]",
    ]
    invalid += [valid.replace('"', "'"), valid.replace("ok", "o\nk"), json.dumps(valid)]
    invalid += [
        valid[:-1] + tail
        for tail in (', "x": NaN}', ', "x": 01}', ', "x": "\\q"}', ",}")
    ]
    invalid += [
        valid + tail
        for tail in ('],"closed":true} not json', '],"x":[1', ",{}]}", ',"')
    ]
    invalid += [
        valid[:-1] + tail
        for tail in (f", {'1' * 1200}: 1}}", f', "x": 0{"1" * 1200}}}')
    ]
    parsed_df = events.parse_events(
        make_messages_df(spark, [f" \n{valid}\t", *invalid])
    )
    assert collect_sorted_tuples(parsed_df, "msg_offset") == [(0,)]


def test_invalid_value_nulls_only_its_field_and_duplicate_keys_use_last_value(spark):
    fields = [
        '"5"',
        "4.0",
        "5e0",
        "true",
        "2147483648",
        "[5]",
        '{"a": 1, "a": 2}',
        "9" * 1200,
    ]
    fields += ['5, "score": "5"', '"x", "score": 5']
    values = [
        f'{{"review_id": 17, "score": {field}, "text": {{"a": [1, 2]}}}}'
        for field in fields
    ]
    parsed = records(events.parse_events(make_messages_df(spark, values)), "msg_offset")
    assert [event["score"] for event in parsed] == [None] * 9 + [5]
    assert {(event["review_id"], event["text"]) for event in parsed} == {
        ("17", '{"a":[1,2]}')
    }


def test_decode_messages_supports_custom_schema(spark):
    schema = StructType.fromDDL("ok boolean, tags array<string>, size double")
    values = [
        '{"ok": true, "tags": ["a"], "size": 2}',
        '{"ok": "true", "tags": 3, "size": "2"}',
        "?",
    ]
    assert collect_sorted_tuples(
        events.decode_messages(make_messages_df(spark, values), schema)
    ) == [
        (0, True, ["a"], 2.0),
        (1, None, None, None),
        (2, None, None, None),
    ]


def test_payload_drops_only_top_level_processed_at(spark):
    body = {
        "b": None,
        "A": {"processed_at": 1, "list": [0.1, None, "é"]},
        "big": 10**25,
    }
    values = [json.dumps(body), json.dumps(body | {"processed_at": "then"}), "[1]"]
    plain, timestamped, non_object = records(
        events.with_payload(make_messages_df(spark, values)), "msg_offset"
    )
    for row in (plain, timestamped):
        assert (json.loads(row["payload"]), row["field_names"]) == (body, "A,b,big")
    assert non_object["payload"] is None


def test_payload_strips_processed_at_and_preserves_other_fields_verbatim(spark):
    other_fields = f'"n": {{"a": 1, "a": [2, {{}}]}},"big": 1e400, "long": {"7" * 1200}, "s": "}},\\""'
    values = [
        f'{{"processed_at": {{"x": [1, 2]}},{other_fields}}}',
        f' {{{other_fields}, "processed\\u005fat": 1, "processed_at": null}} ',
        '{ "processed_at" : "only" }',
    ]
    actual = collect_sorted_tuples(
        events.with_payload(make_messages_df(spark, values)), "payload", "field_names"
    )
    assert actual == [(f"{{{other_fields}}}", "big,long,n,s")] * 2 + [("{}", "")]


def test_decoding_fuzzed_messages_matches_strict_json_parser(spark):
    def parse_strict(value):
        try:
            body = json.loads(value, parse_constant=int)
        except ValueError:
            return None
        return body if isinstance(body, dict) else None

    def make_fuzzed_message(rng):
        value = (
            '{"review_id":"7","text":"a \\"b\\":","score":4,"more":{"x":[1,2.5,null]}}'
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(value))
            value = (
                value[:pos]
                + rng.choice(fragments)
                + value[pos + rng.choice([0, 0, 1, 2, 9]) :]
            )
        return value

    fragments = [
        *'{}[]",:\\ -.e01\n\x00/',
        "",
        "",
        "]}",
        '"score":',
        "true",
        "NaN",
        "1" * 1100,
    ]
    values = [make_fuzzed_message(random.Random(seed)) for seed in range(20_000)]
    messages_df = make_messages_df(spark, values)
    name_rows = collect_sorted_tuples(
        events.with_payload(messages_df), "msg_offset", "field_names"
    )
    decoded_rows = collect_sorted_tuples(
        events.decode_messages(
            messages_df, StructType.fromDDL("text string, score int")
        )
    )
    for value, (_, field_names), (_, text, score) in zip(
        values, name_rows, decoded_rows, strict=True
    ):
        body = parse_strict(value)
        assert field_names == (None if body is None else ",".join(sorted(body))), value
        input_text, input_score = ((body or {}).get(name) for name in ("text", "score"))
        assert text == input_text or not isinstance(input_text, str | None), value
        fits_int32 = type(input_score) is int and abs(input_score) < 2**31
        assert score == (input_score if fits_int32 else None), value
