"""Generate small edge-case tables. All values are synthetic test data.

The data includes a hot key (one name accounts for a third of the staged rows), duplicate keys,
numeric boundary values, and timestamps that fall in a daylight saving time gap.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import unicodedata
from dataclasses import astuple
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfline.config import (
    CATEGORY_RULES,
    STAR_SHARE_FIELDS,
    DROPPED_FIELDS,
    FeedGroup,
)

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
TEXT = pa.string()
TIME = pa.timestamp("us")
INT = pa.int32()
REVIEWS_TYPE = pa.list_(pa.struct([("type", TEXT), ("value", TEXT), ("gauge", TEXT)]))

GROUPS = [
    *(
        FeedGroup.standard("rank", name)
        for name in ("skincare", "food", "healthcare", "silent")
    ),
    *(FeedGroup.standard("pb", name) for name in ("idealforman", "acme")),
]
FEED_GROUP_PAIRS = [(g.feed, g.name) for g in GROUPS if g.name != "silent"] + [
    ("rank", "manual")
]

HOT_KEY_NAME = "묶음 세트"
# The last two names sort differently by code point than by UTF-16 code unit.
NAMES = [
    "a",
    "A",
    "a ",
    "크림",
    unicodedata.normalize("NFD", "크림"),
    "b\u00a0",
    "가" * 167,
    "～",
    "😀",
]
NAMES += [f"item {i}" for i in range(14)]
INVALID_TIMESTAMPS = [
    "",
    "2025-06-31 10:00:00",
    "2025-06-18 24:00:00",
    "2025-06-18T10:00:00",
    "junk",
]
INVALID_TIMESTAMPS += [
    "2025-6-8 1:00:00",
    " 2025-06-18 10:00:00",
    "2025-06-18 10:00:00\n",
    "2025-06-18",
]
DAYS = [
    dt.date(2025, 3, 9),
    *(dt.date(2025, 6, day) for day in (14, 15, 16, 17, 18, 20, 21, 22, 23, 24, 29)),
]
TIMES_OF_DAY = ["00:00:00", "02:30:00", "09:30:00", "09:30:01", "17:00:00", "23:59:59"]
LABELS = [
    "sale",
    " sale",
    "Sale",
    "gift",
    "쿠폰 ",
    "",
    " ",
    None,
    "가" * 34,
    "～",
    "😀",
]

RAW_NAMES = [
    "[a] {b} Cream (c)",
    "[x]Cream",
    "Cream",
    "  Aqua \t Gel\n",
    "a(b) c",
    "[a[b]c] d",
    "(a[b)c] d",
]
RAW_NAMES += [
    "[open Cream",
    "[a\nb] c",
    "[a\u2028b] c",
    "[only]",
    "",
    " ",
    None,
    "[ NEW ][new]\x0bToner",
]
RAW_NAMES += [
    "[É] 크림\u00a0",
    "（전각） 크림",
    "[] [ ] Balm",
    "가" * 170,
    *(f"chain {n}" for n in range(9)),
]
RAW_NUMBERS = [
    "12,900",
    "0",
    "",
    None,
    " 7 ",
    "\t8\n",
    "-3.9",
    "+4",
    "5.",
    "5.00",
    ".5",
    "1e3",
    "12,900원",
]
RAW_NUMBERS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "999+",
    "81%",
    "12.7%",
    "%",
    "１２",
    "007",
    "9" * 30,
]
RAW_RATINGS = [
    "4.5",
    " 4.5",
    "4,5",
    "",
    " ",
    None,
    "47",
    "4.5점",
    "NaN",
    "4.5f",
    "-1",
    ".5",
    "5.",
]
RAW_SIZES = [
    "50ml",
    "1.5 g",
    "25mL * 10",
    "50ml*2 + 10g",
    "10ml*2*3",
    "50ml x2",
    "1,500ml",
    "30 gummies",
]
RAW_SIZES += [
    "200ml 옵션1 30ml+5g 옵션2 80ml",
    "옵션1 로션 150ml",
    "1L 50ML",
    "0ml",
    "5g*0",
    "1.2.3g",
    "",
    None,
]
RAW_SIZES += ["옵션\n40ml", "3g* ", "99999999999ml*99999999999"]
RAW_TIMES = [
    None,
    "2025-03-09 02:30:00",
    "2025-07-07 09:41:07",
    "2025-07-07 10:00:00",
    "2025-07-08 00:00:10",
]
RAW_TIMES += ["2025-07-06 23:59:59"] * 4 + INVALID_TIMESTAMPS[:5]
FILE_NAME_TEMPLATES = [
    "rank_x_{date}_093000.json",
    "rank_x_{date}_023000",
    "x_{date}.json",
    "rank_SkinCare_{date}_235900.json",
]
FILE_NAME_TEMPLATES += [
    "Rank x+y_{date}_120000 (1).json",
    "x_latest.json",
    "x_20250706_{date}_010203.json",
    "x_9{date}9.v2.json",
]
FILE_NAME_TEMPLATES += [
    "x%20[1]{{2}}_{date}_101010.json",
    "한글_{date}_111111.json",
    "x_20250631_{date}.json",
]

# A mix of intentionally malformed JSON bodies and unusual but parseable ones.
EDGE_CASE_JSON_BODIES = [
    '{"goodsName": "q", FLAGLIST /* list? */ : "[1]", "saleprice": -20000000.5}',
    '{"goodsName" /* : */ : " [x] 크림 😀", "원산지": "국내", "flagList": [" a\\":", "😀"]}',
    '{"goodsName": "e", "salePrice": "1.5E7", "rank": 0.0001, "reviewDetail": [1, "x", {}]}',
    '{"goodsName": "t", "flagList": "[1],b", "reviewDetail": "none", "review_detail": [{}]}',
    "",
    " \n",
    "[]",
    "{}",
    "null",
    "[1, 2]",
    "<html>503</html>",
    '{"error": "slow down", "retryAfter": 3}',
    '[{"goodsName": "a"},]',
    '[{"goodsName": "a"}, null]',
    '[{"goodsName": "a"}, [{"goodsName": "b"}]]',
    '[{"goodsName": "a"}, {"goodsName": "cut',
    '[{"goodsName": "a", "GOODSNAME": null}]',
    '[{"goodsName": "[tag only]"}]',
    '{"goodsName": "first", "rank": 1}\n{"goodsName": "second"}',
    "// dump\n[ /* page */ {goodsName: 'it\\'s \\(x) y', rank: 007, "
    "isPB: 'true', pctOf5: '5\\%'}] end",
    '[{"goodsName": "x", "goodsname": "y", "isPb": 1, "isPB": false, "origin": 1, "origin": "kr"}]',
    '[{"goodsName": 12, "brandName": ["a", 1], "link": true, '
    '"isPB": 70000, "salePrice": 12345678.9}]',
    '[{"goodsName": "f", "flagList": "[\\"a\\",\\"b\\"]"}, '
    '{"goodsName": "g", "flagList": [1, null, ""]}]',
    '[{"goodsName": "r", "reviewDetail": [null, {"TYPE": "t", "gauge": 72}], '
    '"review_detail": [{}]}]',
    '[{"goodsName": "s", "reviewDetail": null, "review_detail": [{"type": "t", "type": "u"}, {}]}]',
    "/* it's */ {goodsName: '1', rank: 1, isPB: \"true\", x: {a: 1, a: 2}, "
    "flagList: ['\\'', null]} {",
]

PILOT_FILE_NAME_TEMPLATES = (
    *"STEM.json _STEM.json .STEM.json .STEM.crc STEM STEM[1].txt STEM*.json STEM#2?.json".split(),
    *(
        "STEM {a,b}.json",
        "STEM%20 100%.json",
        "try=2_STEM.json",
        "재수집 STEM.json._COPYING_",
    ),
)
# Fields with no cleaning rule. Each file samples a field's JSON values from one of its lists.
PILOT_FIELD_VALUES = {
    "lot": [["12", "7"], ['"0082"', '"1,200.5"'], ['"X7"', "1.50"], ["1.5", "2.25"]],
    "stock": [["3", "-1"], ["null"]],
    "weight": [["102"], ["3.125", "20"], ["0.00000001"]],
    "gift.wrap": [["true", "false"], ["0", "1"]],
    "reach": [["1000000000000000435759032"], ["51.333333333333336"]],
    "feed": [['"app"', '"[draft]"']],
    "배송 메모": [['"Keep dry "'], ["[]"]],
    "sizes": [["[]"], ["[10, null, 20]"], ['[7.50, "1,000", ""]']],
    "codes": [["[1.5, 10]"], ['["a", 2]']],
    "seller": [['"상회"'], ['{"name": "상회", "grade": 1}']],
    "box": [
        ["{}"],
        ['{"w": 1, "구역": null}'],
        ['{"w": 0.5, "구역": {"days": [[1, 2], []]}}'],
    ],
    "options": [['[{"extra": 3600}, ""]'], ['[{"extra": 400.5, "soldOut": true}]']],
}


def _write_table(
    output_dir: Path, table_name: str, column_types: dict, rows: list[dict]
) -> None:
    table = pa.Table.from_pylist(rows, pa.schema(column_types))
    pq.write_table(table, output_dir / f"{table_name}.parquet", row_group_size=200)


def _generate_reviews(pick) -> list | None:
    def generate_review():
        gauge = pick(["72%", "0%", "72.5%", "", None, " 5 %", "x", "3000000000"])
        return pick(
            [
                None,
                *[
                    {
                        "type": pick(["t", "", None, "가" * 17]),
                        "value": pick(["v", None]),
                        "gauge": gauge,
                    }
                ]
                * 4,
            ]
        )

    return pick(
        [
            None,
            [],
            [generate_review()],
            [generate_review(), generate_review(), generate_review()],
        ]
    )


def _generate_raw_record(rng: random.Random, feed: str) -> dict:
    pick = rng.choice
    name = pick(RAW_NAMES)
    # Consecutive "chain" names share a link, forming one connected component with a long path.
    is_chained = name and name.startswith("chain")
    link = (
        f"p{int(name[-1]) + pick([0, 1])}"
        if is_chained
        else pick([None, "", "", f"q{rng.randrange(60)}"])
    )
    record = {
        "brandname": pick(["Acme", " Acme", "", None]),
        "goodsname": name,
        "createdat": pick(RAW_TIMES),
        "category": pick([None, None, "", "other", "가" * 7]),
        "avgreview": pick(RAW_RATINGS),
        "capacity": pick(RAW_SIZES),
        "detail": pick([None, " d "]),
        "link": link,
        "reviewdetail": _generate_reviews(pick),
        **{key: pick([None, "", key]) for key in ("totalcomment", "ingredient")},
        **{
            key: pick(RAW_NUMBERS)
            for key in (
                "saleprice",
                "originalprice",
                "numofreviews",
                *STAR_SHARE_FIELDS,
            )
        },
    }
    if feed == "rank":
        flags = pick([None, [], ["a", "a", None], ["", " b"], ["가" * 34]])
        indicators = {key: pick([True, False, None]) for key in ("ispb", "issoldout")}
        return {**record, **indicators, "rank": pick(RAW_NUMBERS), "flaglist": flags}
    return {
        **record,
        **{
            key: pick([0, 1, 2, None, 32767, 32768, -(2**40)])
            for key in ("ispb", "issoldout")
        },
        **{
            key: pick([None, "", key])
            for key in ("totalcoment", "ingredients", "origin", *DROPPED_FIELDS[:-1])
        },
        "flaglist": pick([None, "", "a, b,", "a", '["a","b"]']),
        "review_detail": _generate_reviews(pick),
    }


def _build_source_paths(feed: str, dates: list[str]) -> list[str]:
    directories = [
        FeedGroup.standard(f, name).directory
        for f, name in FEED_GROUP_PAIRS
        if f == feed
    ]
    directories.append(f"{directories[0]}/archive")
    return sorted(
        {
            f"{directory}/{template.format(date=date)}"
            for directory in directories
            for template in FILE_NAME_TEMPLATES
            for date in dates
        }
    )


def _write_listings(
    output_dir: Path, rng: random.Random, feed: str, table_name: str
) -> None:
    paths = rng.sample(
        _build_source_paths(feed, ["20250706", "20250707", "20250708"]), 40
    )
    arrival_times = [
        dt.datetime(2025, 7, 7, 10, 41, 7),
        dt.datetime(2025, 7, 7, 11),
        dt.datetime(2025, 7, 8),
        dt.datetime(2025, 7, 10),
    ]
    records = [
        {"source_path": rng.choice(paths), **_generate_raw_record(rng, feed)}
        for _ in range(400)
    ]
    records += rng.sample(records, 60)
    rows = [
        {"record_id": i, "landed_at": rng.choice(arrival_times), **r}
        for i, r in enumerate(records)
    ]
    column_types = dict.fromkeys(rows[0], TEXT)
    indicator_type = pa.bool_() if feed == "rank" else pa.int64()
    column_types.update(
        record_id=pa.int64(),
        landed_at=TIME,
        ispb=indicator_type,
        issoldout=indicator_type,
        reviewdetail=REVIEWS_TYPE,
    )
    column_types.update(
        {"flaglist": pa.list_(TEXT)}
        if feed == "rank"
        else {"review_detail": REVIEWS_TYPE}
    )
    _write_table(output_dir, table_name, column_types, rows)


def _write_snapshot_files(output_dir: Path, rng: random.Random) -> None:
    raw_field_names = {
        "goodsname": "goodsName",
        "createdat": "createdAt",
        "ispb": "isPB",
        "flaglist": "flagList",
    }
    rows = []
    for feed in ("rank", "pb"):
        paths = rng.sample(
            _build_source_paths(feed, ["20250714", "20250715", "20250716"]), 70
        )
        for index, path in enumerate(paths):
            records = [
                _generate_raw_record(rng, feed) for _ in range(rng.randint(1, 4))
            ]
            renamed_records = [
                {raw_field_names.get(key, key): value for key, value in r.items()}
                for r in records
            ]
            body = (
                EDGE_CASE_JSON_BODIES[index]
                if index < len(EDGE_CASE_JSON_BODIES)
                else json.dumps(renamed_records, ensure_ascii=index % 2 == 0)
            )
            landed_at = dt.datetime(
                2025, 7, rng.randint(14, 18), *rng.choice([(0, 0, 0), (23, 59, 59)])
            )
            rows.append({"path": path, "landed_at": landed_at, "body": body})
    _write_table(
        output_dir,
        "snapshot_files",
        {"path": TEXT, "landed_at": TIME, "body": TEXT},
        rows,
    )


def _generate_ingredient_list(rng: random.Random, name: str) -> str:
    cluster = NAMES.index(name) % 3 if name in NAMES else 0
    ingredients = [
        f"i{n}" for n in range(cluster * 3, cluster * 3 + 9) if rng.random() < 0.93
    ]
    return rng.choice(
        ["", " , ", *[", ".join([*ingredients, *ingredients[:1], ""])] * 6]
    )


def _write_staged_tables(output_dir: Path, rng: random.Random) -> None:
    pick = rng.choice
    products, flags, reviews = [], [], []
    for _ in range(1500):
        (feed, group), day, time_of_day = (
            pick(FEED_GROUP_PAIRS),
            pick(DAYS),
            pick(TIMES_OF_DAY),
        )
        name = pick([HOT_KEY_NAME, pick(NAMES), pick(NAMES)])
        created_at = (
            pick(INVALID_TIMESTAMPS) if rng.random() < 0.08 else f"{day} {time_of_day}"
        )
        stem = pick(
            [
                *[f"{group}_{day:%Y%m%d}_{time_of_day[:2]}0000"] * 12,
                "latest",
                "x_20250631",
                "x_202506180",
            ]
        )
        written_at = dt.datetime.combine(day, dt.time(12)) + dt.timedelta(
            days=pick([0, 0, 0, 0, 3])
        )
        common_fields = {
            "feed": feed,
            "source_group": group,
            "written_at": written_at,
            "goodsname": name,
        }
        category = pick([None, "", "푸드", "스킨케어", "가" * 7])
        star_shares = pick(
            [
                (60, 20, 10, 5, 5),
                (0, 0, 0, 0, 0),
                (None, 1, 1, 1, 1),
                (101, 0, 0, 0, -1),
                (INT_MAX,) * 5,
                (50, 47, 0, 0, 0),
            ]
        )
        product = {
            "folder": f"pp_{stem}_product",
            **common_fields,
            "brandname": pick(["Acme", " Acme ", "acme", "", None, "😀", "～"]),
            "ispb": pick([0, 0, 0, 1, 70000]),
            "saleprice": pick(
                [0, -5, 800, 1000, 1000, 1250, 70000, 140000, INT_MAX, INT_MIN]
            ),
            "originalprice": pick([0, 800, 1000, 2000, INT_MAX, INT_MIN]),
            "issoldout": pick([0, 0, 1, 1, 2]),
            "createdat": created_at,
            "category": category,
            "rank": pick([None, 0, -1, *range(1, 14), 500]),
            "totalcomment": pick([None, "", "좋음", "매우좋음"]),
            "numofreviews": pick([None, 0, -1, 5, 9, 40, INT_MAX]),
            "avgreview": pick([None, 0.0, 4.25, 4.5, 4.8, 5.0, 47.0]),
            **dict(zip(STAR_SHARE_FIELDS, star_shares)),
            "capacity": pick([None, 0.0, 0.1, 30.5, 100.0, 125.0, 12345678.0]),
            "detail": pick(["", "d", "가" * 70, "가" * 167, "x" * 501]),
            "ingredients": _generate_ingredient_list(rng, name),
        }
        products += [product] * pick([0, 1, 1, 1, 1, 1, 2])
        child_fields = {**common_fields, "createdat": created_at or None}
        for _ in range(pick([0, 1, 2, 3])):
            flags.append(
                {"folder": f"pp_{stem}_flag", **child_fields, "flagname": pick(LABELS)}
            )
            review = {
                "type": pick(["t", "u", "", None]),
                "value": pick(["v", "w", "😀", "～", "", None, "가" * 17]),
            }
            review["gauge"] = pick([None, -1, 0, 50, 50, 100, 101])
            reviews.append(
                {
                    "folder": f"pp_{stem}_reviewDetail",
                    **child_fields,
                    **review,
                    "category": category,
                }
            )

    int_column_types = dict.fromkeys(
        (
            "ispb",
            "saleprice",
            "originalprice",
            "issoldout",
            "rank",
            "numofreviews",
            "gauge",
            *STAR_SHARE_FIELDS,
        ),
        INT,
    )
    column_types = {
        **int_column_types,
        "written_at": TIME,
        "avgreview": pa.float32(),
        "capacity": pa.float64(),
    }
    for name, rows in (
        ("staged_products", products),
        ("staged_flags", flags),
        ("staged_reviews", reviews),
    ):
        _write_table(
            output_dir,
            name,
            {key: column_types.get(key, TEXT) for key in rows[0]},
            rows,
        )


def _write_pilot_files(output_dir: Path, rng: random.Random) -> None:
    def generate_record(fields: dict[str, list[str]]) -> str:
        values = {
            key: rng.choice([*choices * 3, "null", '""'])
            for key, choices in fields.items()
        }
        unknown_members = [f'"{key}": {value}' for key, value in values.items()]
        known_members = [
            f'"goodsName": "{rng.choice(["a", "b", "크림", "[tag]"])}"',
            '"flagList": "x,y"',
        ]
        return (
            "{"
            + ", ".join(
                known_members + [m for m in unknown_members if rng.random() < 0.9]
            )
            + "}"
        )

    directories = [group.directory for group in GROUPS]
    directories += [
        f"{directories[0]}/_temporary",
        f"{directories[0]}/.a/b",
        "elsewhere",
    ]
    rows = []
    for index, template in enumerate(PILOT_FILE_NAME_TEMPLATES * 4):
        sampled_fields = rng.sample(sorted(PILOT_FIELD_VALUES.items()), 6)
        fields = {
            rng.choice([key, key.upper()]): rng.choice(pools)
            for key, pools in sampled_fields
        }
        body = (
            "["
            + ", ".join(generate_record(fields) for _ in range(rng.randint(1, 4)))
            + "]"
        )
        # Some bodies are intentionally empty or truncated.
        body = rng.choice(
            [*[body] * 12, "", body[:-9], "[]", '{"error": "busy", "lot": 0.125}']
        )
        stem = f"n{index}_{rng.choice([20250714, 20250715, 20250716, 20250631])}"
        path = f"{rng.choice(directories[:2] * 3 + directories)}/{template.replace('STEM', stem)}"
        rows.append({"path": path, "landed_at": dt.datetime(2025, 7, 20), "body": body})
    _write_table(
        output_dir, "pilot_files", {"path": TEXT, "landed_at": TIME, "body": TEXT}, rows
    )


def write_all_tables(output_dir: Path, seed: int = 7) -> None:
    """Generate all shop tables and write them to `output_dir` as Parquet files."""
    rng = random.Random(seed)
    groups = [
        {"source_group": g.name, "feed": g.feed, "raw_dir": f"{g.directory}/"}
        for g in GROUPS
    ]
    _write_table(output_dir, "feed_groups", dict.fromkeys(groups[0], TEXT), groups)
    rule_types = {
        "priority": pa.int64(),
        "keyword": TEXT,
        "label": TEXT,
        "overrides": pa.bool_(),
    }
    rules = [dict(zip(rule_types, astuple(rule))) for rule in reversed(CATEGORY_RULES)]
    _write_table(output_dir, "category_rules", rule_types, rules)
    _write_listings(output_dir, rng, "rank", "rank_listings")
    _write_listings(output_dir, rng, "pb", "brand_listings")
    _write_snapshot_files(output_dir, rng)
    _write_staged_tables(output_dir, rng)
    _write_listings(output_dir, rng, "rank", "night_listings")
    _write_pilot_files(output_dir, rng)
