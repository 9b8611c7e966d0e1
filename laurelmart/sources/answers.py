"""Parsing of awards service responses: JSON payloads with a list of headers and a list of rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelmart.operators.rows import last_per_key
from laurelmart.operators.sizes import repartition_for_parsing
from laurelmart.schemas import AWARD_HEADER

# Sort key for ordering calls chronologically.
CALL_ORDER = ("requested_at", "response_id")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Parse headers as a variant because array<string> would silently accept numbers.
_RESULT_SET_DDL = "headers: variant, rowSet: array<array<string>>"

# Random field name, so a payload cannot spoof the JSON envelope it is parsed in.
_JSON_SENTINEL = f"frame_{uuid.uuid4().hex}"


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def _parse_first_result_set(payload: Column, element_type: str) -> Column:
    """Return the first result set, or null unless the JSON is valid and all result sets match ``element_type``.

    Spark stops parsing after the first JSON value. Wrapping the payload in an array with a trailing sentinel
    makes anything other than exactly one value produce a corrupt record or an unexpected array length.
    """
    envelope = F.concat(
        F.lit(f'{{"{_JSON_SENTINEL}":['),
        payload,
        F.lit(f',{{"{_JSON_SENTINEL}":true}}]}}'),
    )

    def extract_first(parsed: Column) -> Column:
        values = parsed[_JSON_SENTINEL]
        is_valid = (
            parsed["flawed"].isNull()
            & (F.array_size(values) == 2)
            & F.get(values, 1)[_JSON_SENTINEL]
        )
        return F.when(is_valid, F.get(F.get(values, 0)["resultSets"], 0))

    schema = f"{_JSON_SENTINEL} array<struct<resultSets: array<{element_type}>, {_JSON_SENTINEL}: boolean>>, flawed string"
    return _evaluate_once(
        F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_first
    )


def _parse_first_result_set_fallback(payload: Column) -> Column:
    """Handle result sets with mixed schemas by extracting all as strings and parsing only the first."""

    def validate_result_set(parsed: Column) -> Column:
        # Once extracted as a string, an object is indistinguishable from a JSON string that encodes one.
        is_object = F.get_json_object(payload, "$.resultSets[0].headers").isNotNull()
        return F.when(
            parsed["flawed"].isNull() & parsed["rowSet"].isNotNull() & is_object,
            parsed.dropFields("flawed"),
        )

    result_set_json = _parse_first_result_set(payload, "string")
    return _evaluate_once(
        F.from_json(
            result_set_json,
            f"struct<{_RESULT_SET_DDL}, flawed: string>",
            _STRICT_JSON_OPTIONS,
        ),
        validate_result_set,
    )


def _parse_headers_and_entries(result_set: Column) -> Column:
    """Return a struct of ``headers`` (array of strings) and ``entries`` (array of arrays), or null if either is invalid."""
    raw_headers = result_set["headers"]
    entries = result_set["rowSet"]
    return _evaluate_once(
        F.when(
            F.schema_of_variant(raw_headers).isin("ARRAY<STRING>", "ARRAY<VOID>"),
            raw_headers.cast("array<string>"),
        ),
        lambda headers: F.when(
            F.forall(headers, F.isnotnull) & F.forall(entries, F.isnotnull),
            F.struct(headers.alias("headers"), entries.alias("entries")),
        ),
    )


def parse_calls(responses_df: DataFrame) -> DataFrame:
    """Add a ``failed`` flag and the parsed ``headers``, ``entries`` and ``award_rows`` (null for failed calls).

    A call succeeds if it has status 200 and a complete JSON object whose first result set has an array
    of strings as headers and an array of arrays as rows. Malformed payloads never raise an error.
    """
    payload = F.when(F.col("http_status") == 200, F.col("payload"))
    result_set = F.coalesce(
        _parse_first_result_set(payload, f"struct<{_RESULT_SET_DDL}>"),
        _parse_first_result_set_fallback(payload),
    )
    # Use a generator so each payload is parsed once. The optimizer would inline a regular column's
    # expression into every filter that references it.
    parsed_df = repartition_for_parsing(responses_df).select(
        "*", F.inline(F.array(_evaluate_once(result_set, _parse_headers_and_entries)))
    )
    return parsed_df.withColumns(
        {
            "failed": F.isnull("entries"),
            "award_rows": F.array_size("entries").cast("bigint"),
        }
    )


def summarize_calls(responses_df: DataFrame) -> DataFrame:
    """Return one summary row per distinct call, deduplicating after parsing to avoid shuffling payloads."""
    return (
        parse_calls(responses_df)
        .select("session_id", "player_id", *CALL_ORDER, "failed", "award_rows")
        .distinct()
    )


def get_successful_calls(responses_df: DataFrame) -> DataFrame:
    """Return successful calls, including duplicates, without the raw payload."""
    successful_df = parse_calls(responses_df).filter(~F.col("failed"))
    return successful_df.select(
        "player_id", *CALL_ORDER, "headers", "entries", "award_rows"
    )


def get_latest_per_player(calls_df: DataFrame) -> DataFrame:
    """Return the latest call for each player."""
    return last_per_key(calls_df, ["player_id"], CALL_ORDER)


def explode_awards(
    calls_df: DataFrame, keep: Sequence[str] = ("player_id",)
) -> DataFrame:
    """Explode calls into one row per entry, with the ``keep`` columns, a zero-based ``entry_no`` and the award columns.

    Each value is looked up by the last matching header, and is null if the header or the value is
    missing. Header indexes are resolved once per call rather than once per entry.
    """
    # array_position returns 0 for a missing header, which makes the index null.
    index_exprs = [
        f"int(size(headers) - nullif(array_position(reverse(headers), '{header}'), 0)) AS {column}"
        for column, header in AWARD_HEADER.items()
    ]
    return (
        calls_df.selectExpr(*keep, "entries", *index_exprs)
        .selectExpr("*", "posexplode(entries) AS (entry_no, entry)")
        .selectExpr(
            *keep,
            "entry_no",
            *(f"get(entry, {column}) AS {column}" for column in AWARD_HEADER),
        )
    )
