"""Small synthetic input tables that cover the edge cases the schemas allow.

Values are sampled from short lists, so duplicates, ties and near matches are common, and each table
is skewed with about a third of its rows on one key. The malformed JSON and CSV below is intentional.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from laurelmart.schemas import AWARD_COLUMNS, AWARD_HEADER, STANDARD_HEADER

TEAMS = [
    (0, "Zero Club", "ZC", "Nought", "North", 1900),
    (1, "Red Owls", "RO", "Owlton", "North", 1950),
    (2, "RED OWLS", "RO2", "Owlton", None, None),
    (3, "red owls", None, None, "South", 2001),
    (4, "Gießen Füchse", "GF", "Gießen", "West", 1960),
    (5, "Blue Herons", "BH (interim)", "Marsh", "East", 1970),
    (6, None, None, "Nowhere", None, 2024),
    (7, "Ox", "éééééé", "Ford", "", 1980),
    (8, "Blue Heroes", "ééééé", "Marsh", "East", 1971),
    (9, "🦉 Night Owls", "NO", "Dusk", "West", 1999),
]
UNLISTED_TEAMS = [(0, "-", "-", "-", "-", 0), (77, "Folded", "F", None, None, None)]
PLAYER_IDS = [-(2**63), -5, 0, *range(1, 60), 2**53 + 1, 2**63 - 1]
HOT_PLAYER = 7

NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    "ANN",
    "Bo",
    "Zoë",
    "Weiß",
    "WEISS",
    "タナカ",
    "\U0001f600",
    "ｚ",
    "é" * 51,
]
RAW_TEAM_NAMES = [
    *[team[1] for team in TEAMS] * 3,
    *[
        "",
        " Red Owls",
        "Red\xa0Owls",
        "Red Owl",
        "Rd Owl",
        "Rd Ol",
        "GIESSEN FÜCHSE",
        "Blue Heros",
        "O",
        "Night Owls",
    ],
]
RANKS = [
    None,
    None,
    "",
    "1",
    "2.0",
    "02",
    "+3 ",
    "-1",
    "10",
    "1.05",
    "1.",
    "(null)",
    "(a) 1\n(b)",
    "1\n",
    "\t1",
    "٣",
]
RANKS += ["2147483647", "2147483648", "1.0.0", "1e1"]
SEASONS = [
    None,
    "",
    "1997-98",
    "1997",
    "1997/98",
    "1998-99",
    "1999-00",
    "2001-02",
    "2022-23",
    "0042",
]
SEASONS += ["97", "2023 (short)", "__HIVE_DEFAULT_PARTITION__", "a=b%2F"]
DATES = [
    None,
    None,
    "",
    "2011-02-27",
    "2011-02-27T00:00:00",
    "2011-02-27 00:00:00",
    "2/27/2011",
    "02/07/2011",
]
DATES += [
    "2/30/2011",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31 23:59:59",
    "2024-03-10 02:30:00",
]
DATES += [
    "2011-02-27T24:00:00",
    "2011-02-27 23:59:60",
    "2011-2-27",
    " 2011-02-27",
    "2011-02-27\n",
    "2011",
    "week 14",
]
TITLES = [
    None,
    "",
    "MVP",
    "MVP",
    "All-Star",
    " padded ",
    'a "b", c\\',
    "two\nlines",
    "two\r\nlines",
    "cr\r",
    "x" * 256,
]
TITLES += ["é" * 129, "#hash", "NULL"]
LABELS = [None, None, None, "", "Award", "Award", "NULL", "y" * 26]
EDGE_CASE_PRICES = [None, float("nan"), float("inf"), 0.0, 9.0]
INVALID_IDS = [
    None,
    "",
    "n/a",
    "7.0",
    "9223372036854775808",
    "7\n",
    "\t7",
    "+",
    "1 2",
    "٧",
]

# Close to the daylight saving time transition in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1)

BAD_PAYLOADS = [
    None,
    "",
    "null",
    "<html>busy</html>",
    '{"message":"try again"}',
    '{"resultSets":[]}',
    '{"resultSets":[null]}',
    json.dumps({"resultSets": ['{"headers":[],"rowSet":[]}']}),
    '{"resultSets":{"headers":[],"rowSet":[]}}',
    '[{"resultSets":[{"headers":[],"rowSet":[]}]}]',
    '{"resultSets":[{"headers":["TEAM"]}]}',
    '{"resultSets":[{"rowSet":[["Ox"]]}]}',
    '{"resultSets":[{"headers":"TEAM","rowSet":[["Ox"]]}]}',
    '{"resultSets":[{"headers":["TEAM",1],"rowSet":[["Ox"]]}]}',
    '{"resultSets":[{"headers":["TEAM",null],"rowSet":[["Ox"]]}]}',
    '{"resultSets":[{"headers":["TEAM"],"rowSet":[["Ox"],null]}]}',
    '{"resultSets":[{"headers":["TEAM"],"rowSet":[["Ox"],"Ox",["Ox"]]}]}',
    '{"resultSets":[{"headers":["TEAM"],"rowSet":[{"TEAM":"Ox"}]}]}',
    '{"resultSets":[{"headers":["TEAM"],"rowSet":[["Ox"]]}]',
    '{"resultSets":[{"headers":["TEAM"],"rowSet":[["Ox"]]}]}}',
    '{"resultSets":[{"headers":["TEAM"],"rowSet":[["Ox"]]}]} trailing',
    '{"resultSets":[{"headers":["TEAM"],"rowSet":[["Ox"]]},{"headers":["TE',
    "{'resultSets':[{'headers':['TEAM'],'rowSet':[['Ox']]}]}",
    '{"ResultSets":[{"headers":["TEAM"],"rowSet":[["Ox"]]}]}',
]
EXTRA_RESULT_SETS = [
    [],
    [],
    [{"headers": ["TEAM"], "rowSet": [["Ox"]]}],
    [{"headers": 5, "rowSet": [5, {}]}],
    [5],
    [[1]],
]


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def often(self, hot_value, other_values):
        return hot_value if self.random.random() < 1 / 3 else self.pick(other_values)

    def with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 8)
            + [rows[0]] * (len(rows) // 5)
        )
        self.random.shuffle(rows)
        return rows

    def award(self, player_id: int) -> tuple:
        pick = self.pick
        raw_id = pick(
            [str(player_id)] * 5
            + [f" {player_id} ", f"{player_id:+025}", pick(INVALID_IDS)]
        )
        if self.random.random() < 0.5:
            details = ("MVP", pick(["1", "1.0"]), pick(SEASONS[:4]))
            labels = ("Award", None, "")
        else:
            details = (pick(TITLES), pick(RANKS), pick(SEASONS))
            labels = (pick(LABELS), pick(LABELS), pick(LABELS))
        dates = (pick(DATES), pick(DATES))
        return (
            raw_id,
            pick(NAMES),
            pick(NAMES),
            pick(RAW_TEAM_NAMES),
            *details,
            *dates,
            pick(LABELS),
            *labels,
            None,
        )

    def csv_lines(self) -> list[tuple]:
        header = ",".join(STANDARD_HEADER)
        headers = [header, "\N{BYTE ORDER MARK}" + header, header.lower()]
        headers += [header.replace("S", "ſ"), header + ",", header[10:], ""]

        def format_field(value: str | None) -> str:
            unquoted = value is None or (
                value and not set(value) & set('",') and self.random.random() < 0.8
            )
            return (value or "") if unquoted else '"' + value.replace('"', '""') + '"'

        def make_line() -> str:
            record = ",".join(
                map(format_field, self.award(self.pick(PLAYER_IDS)))
            ).replace("\n", " ")
            malformed = [
                record + ",",
                record + '"',
                '"' + record,
                ' "x"' + record,
                record.partition(",")[2],
            ]
            return self.pick(
                [record] * 12
                + malformed
                + headers
                + [" ", "," * 13, '"' + '""x' * 9000 + '"' + "," * 13]
            )

        files = {
            f"{n}.csv": [first, *(make_line() for _ in range(3 if n else 120))]
            for n, first in enumerate(headers)
        }
        files["typed.csv"] = [
            header,
            "1,2.5,99999999999999999999, +7 ,1.,.5,1e3" + "," * 7,
            '-2,3,1,""' + "," * 10,
        ]
        files["bare.csv"] = [header]
        return [
            (name, line_no, text)
            for name, lines in files.items()
            for line_no, text in enumerate(lines, 1)
        ]

    def payload(self, awards: list[tuple]) -> str:
        standard = list(STANDARD_HEADER)
        header_variants = [standard] * 6 + [
            standard[::-1],
            standard[:7],
            ["Z", *standard, "TEAM", "team", "Z"],
            [],
        ]
        headers = self.pick(header_variants)
        rows = []
        for award in awards:
            fields = {
                AWARD_HEADER[name]: value
                for name, value in zip(AWARD_COLUMNS, award, strict=True)
            }
            fields |= self.pick(
                [{}, {}, {"PERSON_ID": 2**70, "ALL_NBA_TEAM_NUMBER": 2}]
            )
            row = [fields.get(name, "Ox") for name in headers]
            rows.append(self.pick([row] * 6 + [row[:5], row[:15], [*row, "spare"], []]))
        body = {
            "resultSets": [
                {"name": "awards", "headers": headers, "rowSet": rows},
                *self.pick(EXTRA_RESULT_SETS),
            ]
        }
        text = json.dumps(
            body, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )
        return text + self.pick(["", "\n"])

    def responses(self) -> list[tuple]:
        rows = []
        awards_by_player = {
            player: [self.award(player) for _ in range(6)]
            for player in [*PLAYER_IDS, 999]
        }
        for index, response_id in enumerate(self.random.sample(range(-50, 5000), 420)):
            player = self.often(
                50, [*PLAYER_IDS[:3], *PLAYER_IDS[20:-6], *PLAYER_IDS[-2:], 999]
            )
            sent_at = START_TIME + timedelta(
                days=self.pick([-20, 0, 0, 60]), minutes=30 * self.random.randrange(6)
            )
            latency = timedelta(
                microseconds=self.pick(
                    [0, 5_000, 15_000, 505_000, -15_000, 7_200_000_000]
                )
            )
            status = self.pick([200] * 7 + [None, 503])
            payload = self.payload(
                self.random.choices(awards_by_player[player], k=self.pick([0, 1, 4, 9]))
            )
            if index < 2 * len(BAD_PAYLOADS) or player == 49:
                status = 200
                payload = BAD_PAYLOADS[index % len(BAD_PAYLOADS)]
            finished_at = self.pick([None, sent_at + latency, sent_at + latency])
            error = self.pick([None, "reset"])
            rows.append(
                (
                    response_id,
                    self.often(1, range(2, 30)),
                    player,
                    sent_at,
                    finished_at,
                    status,
                    payload,
                    error,
                )
            )
        return [
            *rows,
            (
                9000,
                99,
                3,
                datetime(2024, 4, 30, 23, 59, 59, 999999),
                None,
                None,
                None,
                None,
            ),
        ]

    def stored_facts(self, players: list[tuple]) -> list[tuple]:
        pick, rows = self.pick, []
        load_times = [
            None,
            datetime(2023, 1, 1),
            datetime(2023, 1, 1, 0, 0, 0, 1),
            datetime(2024, 7, 1, 0, 0, 1),
            START_TIME,
        ]
        for _ in range(500):
            player = self.often(
                players[PLAYER_IDS.index(HOT_PLAYER)],
                [*players[:30], (888, "Gone", None, True)],
            )
            team_id, name, *attributes, year = pick(TEAMS + UNLISTED_TEAMS)
            team = (
                team_id,
                pick([name and name.upper()] * 4 + [name]),
                *attributes,
                pick([year or 0] * 4 + [year]),
            )
            typical = ("MVP", 1, pick(SEASONS[:4]), "Award", None, "")
            edge_case = (
                pick(TITLES),
                pick([None, 0, 2, 10, 20, 30, 40]),
                pick(SEASONS),
                pick(LABELS),
                pick(LABELS),
                None,
            )
            player = pick([player] * 4 + [(player[0], pick(NAMES), player[2], None)])
            rows.append(
                (
                    self.often(1, range(-3, 900)),
                    *player,
                    *team,
                    *pick([typical, edge_case]),
                    pick(load_times),
                )
            )
        return rows + [
            (pick([row[0], 950]), *row[1:-1], pick(load_times)) for row in rows[:150]
        ]

    def run_events(self) -> list[tuple]:
        pick, rows = self.pick, []
        steps = [
            "create",
            "delete",
            "delete",
            "extract",
            "transform",
            "read_id",
            "load",
            "load",
            "LOAD",
        ]
        durations_us = [
            0,
            0,
            0,
            120_000,
            500_000,
            505_000,
            505_001,
            515_000,
            -15_000,
            2_000_000,
            600_000_000,
        ]
        for event_id in self.random.sample(range(-10, 9000), 900):
            started_at = START_TIME + timedelta(
                minutes=10 * self.often(3, range(160)), microseconds=pick([0, 0, 0, 1])
            )
            ended_at = pick(
                [None] + [started_at + timedelta(microseconds=pick(durations_us))] * 9
            )
            run = (
                self.often(1, range(2, 150)),
                pick(steps),
                pick(["refresh"] * 4 + ["rebuild", "Refresh"]),
            )
            error = pick([None] * 12 + ["", "falló\nañ😀 100%s"])
            row_count = pick([None, 0, 5, 70, 10**6])
            player = self.often(7, [None, *range(20)])
            attempt = pick([1, 1, 2])
            rows.append(
                (
                    event_id,
                    *run,
                    player,
                    attempt,
                    started_at,
                    ended_at,
                    row_count,
                    error,
                )
            )
        return rows

    def price_bars(self) -> list[tuple]:
        pick, bars = self.pick, {}
        days = [
            datetime(year, 6, day) for year in (2023, 2024) for day in range(10, 19)
        ]
        for _ in range(260):
            symbol = self.often("AA", ["aa", "", "B B", "Ç", "D", "E", "F"])
            key = (symbol, pick(days), START_TIME + timedelta(pick([0, 1, 2])))
            prices = [
                pick([typical] * 14 + EDGE_CASE_PRICES)
                for typical in (2.0, 3.0, 1.0, 2.5)
            ]
            bars[key] = (
                *key[:2],
                *prices,
                pick([10, 10, 10, 0, -1, None]),
                pick([0.0, None]),
                0.0,
                key[2],
            )
        return [
            *bars.values(),
            ("OLD", datetime(2023, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, START_TIME),
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of each input table, keyed by table name."""
    generator = _TestDataGenerator(seed)
    flags = [True, True, False, None]
    players = [
        (pid, generator.pick(NAMES), generator.pick(NAMES), generator.pick(flags))
        for pid in PLAYER_IDS
    ]
    awarded_ids = [*PLAYER_IDS[:30], *PLAYER_IDS[-2:], 777, 888]
    awards = [
        generator.award(generator.often(HOT_PLAYER, awarded_ids)) for _ in range(700)
    ]
    return {
        "teams": generator.with_copies(TEAMS),
        "players": generator.with_copies(players),
        "raw_awards": generator.with_copies(
            [*awards, (None,) * 14, ("",) * 14, ("666", *[None] * 13)]
        ),
        "award_csv_lines": generator.csv_lines(),
        "no_award_players": generator.with_copies(
            [(pid,) for pid in (3, 28, 30, 31, 32, 33, 34, 58, 999, 1234)]
        ),
        "api_responses": generator.with_copies(generator.responses()),
        "stored_facts": generator.with_copies(generator.stored_facts(players)),
        "run_events": generator.with_copies(generator.run_events()),
        "alert_subscriptions": [
            (
                1,
                " ERROR  ERROR TIMEOUT",
                "a@example.invalid  a@example.invalid ñ@example.invalid ",
            ),
            (
                2,
                "AVISO error ERROR,TIMEOUT ERROR\tTIMEOUT",
                "b@example.invalid\tc@example.invalid",
            ),
            (3, None, "d@example.invalid"),
            (4, "ERROR", None),
            (5, "ERROR", " "),
        ],
        "price_bars": generator.with_copies(generator.price_bars()),
    }
