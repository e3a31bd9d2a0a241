"""Six small edge-case tables with many ties, nulls, duplicates and malformed strings.

All data is synthetic, including the deliberately corrupted API responses and files.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from courtside.schemas import BEST_PLAYER_STATS, COUNTERS, SIDES
from tests.rows import (
    CSV_HEADER,
    api_response,
    article,
    csv_body,
    csv_line,
    june,
    line,
    snapshot,
    upload,
)

NAMES = [
    *(
        "Al Ames",
        "AL AMES",
        " Al Ames ",
        "Al Ames, Jr.",
        "Ames Jr",
        'Bo "Bees" Bell',
        "Cy Cole",
        "Cý Cole",
    ),
    *(
        "Di\nDunn",
        "Di\r\nDunn",
        "Ed \\ Eck\\",
        '"',
        "#1 Fan",
        "Solo",
        "Žan Öz",
        "\U0001f3c0 Ace",
        "Ａ Ace",
    ),
    *("", "NULL", "null", "Null", None, "Ana " + "de la " * 20 + "Paz"),
]
TEAMS = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "bbb",
    "C,C",
    "BBB ",
    "unknown",
    "*",
    "",
    "NULL",
    "null",
    None,
]
CLUBS = [
    "Ash Owls",
    "Ash Owls",
    "Ash Owls",
    "ASH OWLS",
    "Elm Bees",
    "Owls",
    "Ünd-Ice 76ers",
    "",
    "!!",
    None,
]
SEASONS = [
    "1983-84",
    "1984-85",
    "1999-00",
    "2000-01",
    "2020-21",
    "2021-22",
    "2022-23",
    "2023-24",
]
TIMES = [
    *(
        "2024-06-20T12:34:56Z",
        "2024-06-20T12:34:56",
        "2024-06-20T18:04:56+05:30",
        "2024-06-20T23:00:00.25-05:00",
    ),
    *(
        "2024-03-10T02:30:00",
        "1970-01-01T00:00:00Z",
        "2024-02-30T00:00:00Z",
        "2024-06-20T25:00:00Z",
    ),
    *("2024-06-20", "2024-06-20 12:34:56", "soon", "", None),
]
CONTENTS = [
    *(
        None,
        "",
        "None",
        "Al Ames. Hoops!",
        "a" * 100 + "." + "b" * 99,
        "a" * 201,
        "a" * 250,
        "." + "a" * 250,
    ),
    *(
        "a.\nb." + "c" * 250,
        "\U0001f3c0" * 201,
        "filler " * 3000 + "Cy Cole whoops " + NAMES[-1],
    ),
]


def _malformed_payloads(valid: str) -> list[str | None]:
    return [
        *(
            None,
            "",
            " ",
            "<html>502</html>",
            valid[:-1],
            valid[: len(valid) // 2],
            valid + " junk",
            valid + valid,
        ),
        *(
            valid + "}",
            valid.replace('"', "'"),
            '{"x": tru, ' + valid[1:],
            '{"status": "error"}',
            "{}",
        ),
    ]


def _drop_and_nullify_fields(rng: Random, fields: dict) -> dict:
    """Return a copy of ``fields`` with some keys randomly dropped or set to null."""
    return {
        key: value if rng.random() > 0.08 else None
        for key, value in fields.items()
        if rng.random() > 0.08
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 30
    rng.shuffle(all_rows)
    return all_rows


def player_seasons(rng: Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(3200):
        row = line(
            rng.choice([None, -7, 2, 10, *rng.sample(range(900), 40)]),
            rng.choice(SEASONS),
            season_type=rng.choice(
                ["Regular Season"] * 6 + ["Playoffs", "Playoffs", "Pre Season"]
            ),
            player=rng.choice(NAMES),
            team=rng.choice(TEAMS + [f"T{rng.randrange(40)}"] * 4),
            fetched_at=june(rng.choice([1, 9, 10, 20])),
        )
        skill_level = (row["player_id"] or 0) % 4
        row |= {
            name: rng.choice([None, -3, 0, *[100 * skill_level + 10] * 12])
            for name in COUNTERS
        }
        row["gp"] = rng.choice([None, -1, 0, 4, *[80] * 12])
        row["pts"] = rng.choice([None, -5000, 0, 106, 5000, *[1000 * skill_level] * 12])
        rows_by_key[
            row["player_id"], row["season"], row["season_type"], row["fetched_at"]
        ] = row
    return _with_duplicates(rng, list(rows_by_key.values()))


def game_snapshots(rng: Random) -> list[dict]:
    game_dates = [
        date(2023, 7, 31),
        date(2023, 8, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 6, 20),
    ]
    rows_by_key = {}
    for _ in range(500):
        row = snapshot(
            rng.choice([None, "07", *(str(rng.randrange(300)) for _ in range(30))]),
            rng.choice(CLUBS),
            rng.choice(CLUBS),
            [rng.choice([None, 0, 90, 90, 95, 100, 101, 130]) for _ in SIDES],
            game_status=rng.choice([None, 1, 2, *[3] * 12]),
            game_date=rng.choice(game_dates),
            fetched_at=june(rng.choice([1, 10, 19])),
        )
        for side in SIDES:
            row[f"{side}_best_player_name"] = rng.choice(NAMES)
            row |= {
                f"{side}_best_player_{stat}": rng.choice([None, 9, 10, 30])
                for stat in BEST_PLAYER_STATS
            }
        rows_by_key[row["game_id"], row["fetched_at"]] = row
    return _with_duplicates(rng, list(rows_by_key.values()))


def _make_responses(
    rng: Random, payloads: list[str | None], days: list[int]
) -> list[dict]:
    rows = []
    for fetch_id, payload in enumerate(payloads):
        day = rng.choice(days)
        rows.append(
            api_response(
                fetch_id,
                payload,
                day,
                fetched_at=june(day) + timedelta(hours=rng.choice([0, 0, 47, 48])),
            )
        )
    return _with_duplicates(rng, [*rows, api_response(-1, "<html>", day=5)])


def _dumps(rng: Random, value: object) -> str:
    return json.dumps(
        value, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def scoreboard_payloads(rng: Random) -> list[dict]:
    def make_game() -> dict:
        teams = {
            f"{side}Team": {"teamName": rng.choice(CLUBS), "score": rng.randrange(5)}
            for side in SIDES
        }
        leaders = {
            f"{side}Leaders": {"name": rng.choice(NAMES), "points": 30, "assists": 0}
            for side in SIDES
        }
        nested_fields = {
            key: _drop_and_nullify_fields(rng, value)
            for key, value in {**teams, "gameLeaders": leaders}.items()
        }
        game_id = rng.choice(["07", "", "0042300405", str(rng.randrange(290, 310))])
        return _drop_and_nullify_fields(
            rng,
            {
                "gameId": game_id,
                "gameStatus": rng.randint(1, 3),
                "GAMEID": "x",
                **nested_fields,
            },
        )

    scoreboards = [
        {"scoreboard": {"games": [make_game() for _ in range(rng.randrange(6))]}}
        for _ in range(40)
    ]
    scoreboards += [
        {"scoreboard": None},
        {"scoreboard": {"games": None}},
        {"scoreboard": {"games": [{}]}, "complete": 0},
    ]
    payloads = [_dumps(rng, scoreboard) for scoreboard in scoreboards]
    return _make_responses(
        rng,
        payloads + _malformed_payloads('{"scoreboard": {"games": [{"gameId": "1"}]}}'),
        [1, 10, 18, 19, 21],
    )


def news_payloads(rng: Random) -> list[dict]:
    def make_article() -> dict:
        fields = {
            "source": _drop_and_nullify_fields(
                rng, {"id": 1, "name": rng.choice(["Wire", "null", ""])}
            ),
            "author": rng.choice(["Al Ames", "al ames"]),
            "title": rng.choice(["Žan Öz stays", 'He said "no"']),
            "description": "",
            "url": rng.choice(
                [
                    "",
                    "https://news.example/a",
                    "https://news.example/A",
                    "https://news.example/b",
                ]
            ),
            "publishedAt": rng.choice(TIMES),
            "content": rng.choice(CONTENTS[:-1]),
        }
        return _drop_and_nullify_fields(rng, fields)

    articles = [{}, *(make_article() for _ in range(60))]
    articles += [
        {**articles[1], "content": "a" * length, "publishedAt": time}
        for length in (201, 202)
        for time in TIMES
    ]
    payloads = [
        _dumps(rng, {"articles": rng.choices(articles, k=rng.randrange(12))})
        for _ in range(50)
    ]
    invalid_payloads = [
        '{"articles": null}',
        *_malformed_payloads('{"articles": [{"url": "u"}]}'),
    ]
    return _make_responses(rng, payloads + invalid_payloads, [1, 7, 8, 10, 14, 15, 19])


def article_index(rng: Random) -> list[dict]:
    timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        june(20) - timedelta(microseconds=1),
    ]
    timestamps += [
        june(14),
        june(15),
        june(20),
        june(20),
        june(21, 23),
        june(21, 23),
        june(22),
    ]

    def make_text() -> str | None:
        words = [
            rng.choice(NAMES),
            rng.choice(["HOOPS", "Whoops", "hoop s"]),
            rng.choice(CLUBS),
        ]
        return rng.choice(
            [None, "", *[rng.choice([" ", "-", "_", ""]).join(filter(None, words))] * 8]
        )

    article_templates = [
        {
            "title": make_text(),
            "description": make_text(),
            "content": rng.choice(CONTENTS),
            "url": rng.choice(
                [
                    None,
                    "",
                    *(f"https://news.example/{rng.randrange(150)}" for _ in range(8)),
                ]
            ),
            "news_source": rng.choice([None, "unknown", "Wire", "wire", ""]),
            "published_at": rng.choice(timestamps),
            "author": rng.choice([None, "", "Al Ames", "Cy Cole"]),
        }
        for _ in range(250)
    ]
    return [
        article(
            article_id,
            **rng.choice(article_templates),
            lang=rng.choice([None, "EN", "fr", *["en"] * 12]),
            popularity=rng.choice([None, -1, 0, 5, 5, 900]),
            indexed_at=rng.choice(
                [datetime(2024, 5, 14, 23), datetime(2024, 5, 15), june(10), june(15)]
            ),
        )
        for article_id in range(-5, 450)
    ]


def landed_files(rng: Random) -> list[dict]:
    valid_csv_values = [
        "12.0",
        "26.5",
        "-0.5",
        "0.49",
        '"7"',
        '"NULL"',
        '""',
        "null",
        "",
        "007",
        "9" * 17 + ".5",
    ]
    invalid_csv_values = [
        "n/a",
        "Null",
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "1e3",
        '"1,234"',
        "9" * 19,
        "١",
    ]
    names = ['"Ames, Jr."', '"Bo ""Bees"" Bell"', " Al ", '"null"', "Žan Öz", '""""']
    csv_bodies = [
        *(
            "",
            "\n",
            CSV_HEADER,
            csv_body(CSV_HEADER),
            csv_body("", csv_line(), "", csv_line()),
            csv_body(" "),
        ),
        *(
            "\n" + csv_line(),
            csv_body(csv_line()).replace("\n", "\r\n"),
            csv_body(csv_line())[:-4],
        ),
        csv_body(
            *(csv_line(player=name) for name in names),
            *(csv_line("x1", pts=value) for value in valid_csv_values),
        ),
        *(csv_body(csv_line(), csv_line(pts=value)) for value in invalid_csv_values),
        csv_body(csv_line(pts="x"), csv_line() + ",1", csv_line()),
        'pts,"Player",min,other\n5,Al,3.5,x\n6,Bo,,y\n7,Cy\n',
    ]

    def make_json_bodies(key: str, record: dict) -> list[str]:
        def render_record(value: str) -> str:
            return json.dumps(record)[:-1] + f', "{key}": {value}}}'

        valid_values = [
            "1",
            "26.5",
            "-0.5",
            '"26.5"',
            '"-3"',
            "null",
            "1e3",
            "2.5E7",
            "1e-7",
            "12345678.5",
            '"0007"',
        ]
        invalid_values = [
            '"DNP"',
            '""',
            "[1]",
            "{}",
            "true",
            '"1e3"',
            '" 1"',
            '"null"',
            str(2**63),
            "1e30",
        ]
        sample = render_record("1")
        valid_records = [render_record(value) for value in valid_values]
        return [
            *(
                "",
                "\n",
                "[]",
                " [\n]\n",
                "[{}]",
                sample,
                f"[{sample}",
                f"[{sample}] x",
                f"[{sample},]",
                f"{sample}\n{sample[:-1]}",
            ),
            *(
                f"{sample},{sample}",
                f"[{', '.join(valid_records)}]",
                "\r\n\r\n".join(valid_records),
                f'[{{"{key.swapcase()}": "x"}}]',
            ),
            *(
                f"[{sample}, {render_record(value)}, {render_record(value)}]"
                for value in invalid_values
            ),
        ]

    def make_ranking_body() -> str:
        records = (
            {"PLAYER_ID": rng.randrange(6), "RANK": rng.randint(1, 3)}
            for _ in range(rng.randrange(7))
        )
        return json.dumps([_drop_and_nullify_fields(rng, record) for record in records])

    bodies = [
        *(("player_stats", body) for body in csv_bodies),
        *(
            ("scores", body)
            for body in make_json_bodies(
                "home_score", {"game_id": "007", "home_team": "NULL"}
            )
        ),
        *(
            ("top_100", body)
            for body in make_json_bodies(
                "PTS", {"PLAYER_ID": 2544, "PLAYER": "", "MIN": 2, "MINS": "x"}
            )
        ),
        *(("top_100", make_ranking_body()) for _ in range(25)),
    ]
    bodies += rng.choices(bodies, k=40) + [("scores", "[]")] * 20
    rng.shuffle(bodies)
    desks = ["north", "north", "south", "_east", "west coast", "süd"]
    uploads = [
        upload(file_id, feed, body, rng.choice(desks), rng.choice([1, 11, 12, 20]))
        for file_id, (feed, body) in enumerate(bodies)
    ]
    return [*uploads, upload(-1, "player_stats", CSV_HEADER, desk="idle")]


TABLES = {
    build.__name__: build(Random(7))
    for build in (
        player_seasons,
        game_snapshots,
        scoreboard_payloads,
        news_payloads,
        article_index,
        landed_files,
    )
}
