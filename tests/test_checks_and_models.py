from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.operators.rates import RateModel
from laurelmart.plans.calls import failure_model
from laurelmart.plans.calls.drift import detect_schema_drift
from laurelmart.plans.calls.sessions import apply_limits
from laurelmart.plans.harvest.limits import Limits
from laurelmart.plans.prices.history import PRICE_HISTORY, load_history
from laurelmart.plans.quality.players import cluster_player_ids
from laurelmart.plans.quality.readings import CastViolation, find_cast_violations
from laurelmart.plans.reports import activity_model
from laurelmart.sources.answers import summarize_calls
from laurelmart.sources.inputs import Inputs
from tests.support import (
    NOON,
    build_response_body,
    to_row_multiset,
    call,
    calls,
    create_df,
    rows,
)


def test_strict_cast_check_reports_column_and_value(spark):
    valid_row = {
        "person_id": " 7",
        "all_nba_team_number": "(null)",
        "award_month": "",
        "award_week": "2/28/2011",
    }
    assert find_cast_violations(
        create_df(spark, schemas.RAW_AWARDS, [valid_row]), strict=True
    ).isEmpty()
    with pytest.raises(CastViolation, match="award_week holds '2/30/2011'"):
        find_cast_violations(
            create_df(
                spark, schemas.RAW_AWARDS, [{**valid_row, "award_week": "2/30/2011"}]
            ),
            strict=True,
        )


def test_schema_drift_distinguishes_header_lists_with_same_concatenation(spark):
    header_lists = [[], [""], ["a", "b"], ["a,b"], ["z,", "TEAM", 'q"', "b", "b"]]
    payloads = (
        json.dumps({"resultSets": [{"headers": headers, "rowSet": []}]})
        for headers in header_lists
    )
    responses_df = calls(
        spark,
        *(
            call(response_id, 7, payload)
            for response_id, payload in enumerate(payloads)
        ),
    )
    assert rows(
        detect_schema_drift(responses_df), "layout", "calls", "extra_headers"
    ) == [
        ("", 1, ""),
        ('""', 1, '""'),
        ('"a,b"', 1, '"a,b"'),
        ('"z,",TEAM,"q""",b,b', 1, 'b,"q""","z,"'),
        ("a,b", 1, "a,b"),
    ]


def test_clusters_player_ids_transitively_by_shared_awards(spark):
    player_seasons = [
        ("3", "ann", "1990"),
        ("02", "ANN", "1990"),
        ("2", "Ann", "1991"),
        ("1", "Ann", "1991"),
    ]
    player_seasons += [("4", "Ann ", "1990"), ("5", "", "1990"), ("6", "", "1990")]
    records = [
        {
            "person_id": person_id,
            "first_name": name,
            "last_name": "Lee",
            "team": "Owls",
            "season": season,
        }
        for person_id, name, season in player_seasons
    ]
    result = rows(cluster_player_ids(create_df(spark, schemas.RAW_AWARDS, records)))
    assert result == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


@pytest.mark.parametrize(
    ("limits", "processed", "reason"),
    [
        (Limits(), 5, "finished"),
        (Limits(players=5, errors=3), 5, "finished"),
        (Limits(players=3, errors=2), 3, "player_limit"),
        (Limits(players=4, errors=2), 3, "error_limit"),
    ],
)
def test_call_that_reaches_limit_is_still_processed(spark, limits, processed, reason):
    session_df = calls(
        spark,
        *(
            call(response_id, 7, None if response_id % 2 else build_response_body())
            for response_id in range(1, 6)
        ),
    )
    summary_df = apply_limits(summarize_calls(session_df), limits)
    assert rows(summary_df, "processed", "last_response_id", "stop_reason") == [
        (processed, processed, reason)
    ]


def test_price_load_overwrites_only_requested_symbols(spark, warehouse):
    days = [
        datetime(2023, 12, 15),
        datetime(2023, 12, 16),
        datetime(2024, 1, 15),
        datetime(2024, 1, 16),
    ]
    records = [
        {"symbol": symbol, "bar_date": day, "fetched_at": NOON}
        for symbol in "AB"
        for day in days
    ]
    bars_df = create_df(spark, schemas.PRICE_BARS, records)
    for _ in range(2):
        assert load_history(warehouse, bars_df, days[2], NOON) == {
            "symbols": 2,
            "bars": 6,
        }
    assert load_history(warehouse, bars_df, days[2], NOON, months=1, symbols=["A"]) == {
        "symbols": 1,
        "bars": 2,
    }
    expected = [("A", day) for day in (*days[1:3], NOON)] + [
        ("B", day) for day in (*days[:3], NOON)
    ]
    assert rows(warehouse.read(PRICE_HISTORY), "symbol", "bar_date") == expected


def test_failure_model_beats_baseline_without_label_leakage(spark, warehouse):
    """Synthetic failures occur in bursts, and calls for every tenth player always fail."""
    rng, failed, history = Random(4), False, []
    for response_id in range(6000):
        player_id = rng.randrange(300)
        failed = player_id % 10 == 0 or rng.random() < (0.6 if failed else 0.05)
        history.append(
            call(
                response_id,
                player_id,
                None if failed else build_response_body(),
                days=response_id / 100,
                session_id=response_id // 50,
            )
        )

    def predict(records):
        return failure_model.predict_failures(
            warehouse, summarize_calls(calls(spark, *records)), NOON + timedelta(30)
        )

    scored_df, errors = predict(history)
    assert (
        scored_df.count() == 3000
        and errors["model_error"] < 0.8 * errors["baseline_error"]
    )
    assert (
        RateModel.load(warehouse, failure_model.MODEL_NAME).features
        == failure_model.FEATURES
    )
    rescored_df, _ = predict(
        [
            *history[:-1],
            {
                **history[-1],
                "http_status": 200,
                "payload": build_response_body() if failed else "",
            },
        ]
    )
    assert to_row_multiset(
        rescored_df, "response_id", "fail_probability"
    ) == to_row_multiset(scored_df, "response_id", "fail_probability")


def test_activity_model_beats_baseline_without_label_leakage(spark, warehouse, folders):
    inputs = Inputs(spark, folders["sample"])
    scored_df, errors = activity_model.predict_activity(
        warehouse, inputs.raw_awards, inputs.players
    )
    assert errors["model_error"] < errors["baseline_error"]

    saved_model = RateModel.load(warehouse, activity_model.MODEL_NAME)
    predictions = to_row_multiset(scored_df, "player_id", "active_probability")
    features_df = activity_model.build_player_features(inputs.raw_awards)
    assert (
        to_row_multiset(features_df.select("player_id", saved_model.probability()))
        == predictions
    )

    flipped_labels_df = inputs.players.withColumn(
        "is_active", F.col("is_active") != (F.col("id") % 5 == 0)
    )
    rescored_df, _ = activity_model.predict_activity(
        warehouse, inputs.raw_awards, flipped_labels_df
    )
    assert (
        to_row_multiset(rescored_df, "player_id", "active_probability") == predictions
    )
