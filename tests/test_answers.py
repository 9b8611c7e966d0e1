"""Tests for API response parsing, checked against Python's JSON parser on deliberately corrupted bodies."""

from __future__ import annotations

import json
from random import Random

import pytest

from laurelmart.sources.answers import explode_awards, parse_calls
from tests.awkward_inputs import BAD_PAYLOADS
from tests.support import call, calls, rows

BODY = '{"a":1,"resultSets":[{"headers":["TEAM","\\u00e9"],"rowSet":[["x",12,2.0],[],[null]]},{"rowSet":[[]]}],"z":[]}'
EXTRA_RESULT_SETS = [
    '{"rowSet":5}',
    '{"rowSet":5,"a":1,"a":2}',
    '{"headers":[{"a":1,"a":2}]}',
    "7",
    '"text"',
    "[[]]",
    "null",
]


def build_body_with_result_set(extra_result_set: str) -> str:
    return BODY.replace('{"rowSet":[[]]}', extra_result_set)


def extract_expected_entries(payload: str | None) -> list[list] | None:
    try:
        result_set = json.loads(payload)["resultSets"][0]
        items_by_type = {str: result_set["headers"], list: result_set["rowSet"]}
    except (ValueError, TypeError, LookupError, RecursionError):
        return None
    if not all(
        type(items) is list and all(type(item) is item_type for item in items)
        for item_type, items in items_by_type.items()
    ):
        return None
    to_json = json.JSONEncoder(separators=(",", ":")).encode
    return [
        [cell if cell is None or type(cell) is str else to_json(cell) for cell in row]
        for row in result_set["rowSet"]
    ]


def parse_bodies(spark, bodies: list[str | None]) -> list[tuple]:
    responses_df = calls(
        spark,
        *(
            {**call(response_id, 7, body), "http_status": 200}
            for response_id, body in enumerate(bodies)
        ),
    )
    parsed = parse_calls(responses_df).select("payload", "entries").toArrow()
    return list(zip(parsed["payload"].to_pylist(), parsed["entries"].to_pylist()))


def test_parsed_entries_match_reference_parser_on_fuzzed_bodies(spark):
    rng = Random(8)

    def corrupt(body: str) -> str:
        start = rng.randrange(len(body) + 1)
        replacement = rng.choice(
            ["", "", *'[]{}",: 1\n\\', "null", "[]", "{}", '""', ",1", "1,", ",[1]"]
        )
        return (
            body[:start]
            + replacement
            + body[start + rng.choice([0, 0, 1, 1, 2, 6, 8]) :]
        )

    valid_bodies = [BODY] * 4 + [
        build_body_with_result_set(result_set) for result_set in EXTRA_RESULT_SETS
    ]
    bodies = [BODY[:length] for length in range(len(BODY) + 1)] + BAD_PAYLOADS
    bodies += [corrupt(rng.choice(valid_bodies)) for _ in range(8000)]
    bodies += [corrupt(corrupt(rng.choice(valid_bodies))) for _ in range(8000)]
    bodies += [
        "[" * 100_000,
        '{"resultSets":[{"headers":' + "[" * 100_000,
        BODY.replace('"TEAM"', '{"a":1,"a":2}'),
    ]
    assert [
        (body, entries)
        for body, entries in parse_bodies(spark, bodies)
        if entries != extract_expected_entries(body)
    ] == []


def test_body_must_be_single_json_object(spark):
    templates = [
        '{},"x":1',
        '{},"whole":true}}<html>',
        'null,"body":{}',
        "{0},{0}",
        "{}]}}",
        '{}],"x":[1',
        "[{}]",
    ]
    double_encoded = json.dumps(
        {"resultSets": [json.dumps({"headers": [], "rowSet": []}), 5]}
    )
    assert {
        entries
        for _, entries in parse_bodies(
            spark, [double_encoded, *(template.format(BODY) for template in templates)]
        )
    } == {None}


@pytest.mark.parametrize("later", EXTRA_RESULT_SETS)
def test_ignores_extra_result_sets(spark, later):
    ((_, entries),) = parse_bodies(spark, [build_body_with_result_set(later)])
    assert entries == [["x", "12", "2.0"], [], [None]]


def test_header_lookup_is_case_sensitive_and_uses_last_match(spark):
    result_set = {
        "headers": ["TEAM", "PERSON_ID", "TEAM", "season"],
        "rowSet": [["a", 2**70, "", "b", "c"], ["a"]],
    }
    awards_df = explode_awards(
        parse_calls(calls(spark, call(1, 7, json.dumps({"resultSets": [result_set]}))))
    )
    assert rows(awards_df, "entry_no", "person_id", "team", "season") == [
        (0, str(2**70), "", None),
        (1, None, None, None),
    ]
