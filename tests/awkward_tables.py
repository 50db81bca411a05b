"""Small test tables covering edge cases. All data, including the corrupt files, is synthetic.

Timestamps lie on a grid that hits every interval boundary exactly, or misses it by a microsecond, and
that includes a daylight saving time gap. Some lists, names, URLs and folders are hot keys.
"""

import csv
import io
import json
import random
import unicodedata
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from ranklake.sources.tables import SCHEMAS
from tests.helpers import (
    make_arrow_table,
    make_item_html,
    make_page_html,
    make_parquet_bytes,
)

BASE_TIMESTAMP = datetime(2025, 3, 1, 2, 30)
CUTOFF = datetime(2025, 3, 10)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
BASE_URL = "https://shop.example/best"
FIELDS = ["rank", "name", "original_price", "sale_price"]

FRUIT_SUBGROUPS = [
    ("pear", 11, "배"),
    ("pear", 12, "돌배"),
    ("a/b", 13, "pear"),
    ("a_b", 0, None),
    (None, 14, "무명"),
]
CATEGORY_GROUPS = [
    ("fruit", 1, "과일", FRUIT_SUBGROUPS),
    (
        "fruit_box",
        2,
        "fruit",
        [("pear", 11, " 배 "), ("", None, ""), None, ("", 21, "빈칸")],
    ),
    ("Fruit", 1, "과일", [("plum", 15, "자두"), ("pear", 11, None)]),
    ("home:deco", 3, None, []),
    ("tools", -4, "공구", None),
]
DATASETS = (
    ["shop_all"] * 4
    + ["shop_fruit"] * 3
    + [
        "shop_fruit_box_pear",
        "shop_fruit_boxes",
        'shop_tools_"가/나", 😀\\%41',
        "",
        " padded ",
        "shop_" + "긴" * 120,
    ]
)
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "N/A",
    "[특가]",
    '휴지 "특대", 30롤',
    "줄\n바꿈",
    "줄\r\n바꿈\r",
    " 끝\\",
    "#첫",
    "😀 빵",
    "～ 빵",
    "ＲＩＣＥ　１ＫＧ",
    "rice 1kg",
    "1KG\tRice",
    unicodedata.normalize("NFD", "햅쌀 1kg"),
    "햅쌀 1kg",
    "물 1,500ml x0",
    "물 0.007kg 007개",
    '""',
]
NAME_TOKENS = "햅쌀 우유 김치 두부 비누 수건 국산 [특가] 대용량 500g 1.5L x6 3팩 Acme 한빛".split()
RANKS = [
    *map(str, range(1, 16)),
    "007",
    "200",
    "201",
    "0",
    "000",
    "AD",
    "",
    None,
    "1\n",
    "٣",
    "999999999",
    "1000000000",
]
VALID_PRICES = [
    "1,000",
    "1000",
    "950",
    "800",
    "1,100",
    "1,210",
    "3,000",
    "333",
    "999,999,999,999",
]
INVALID_PRICES = [None, "", "N/A", "0", "9,900원", " 900", "1,000,000,000,000", ","]
EDGE_CASE_CSV = [
    None,
    b"",
    b"\xef\xbb\xbf\r\n\n",
    b"a,b",
    b"a,a\n1,2\n",
    b'a,b\n1,"open\n',
    b'a,b\n1,"x"y\n',
    b"a,b\n1,2,3\n",
    b"\xff\xfe\xff",
    b'\n\na,"b\r\nc",\r\n\r\n+1,1e3\n-02,.5,TRUE\n3,"N/A",false',
    b'n,big,d,e\n1,1234567890123456789,2025-01-01\n,1., x \n""\n',
    "sale_price,rank,name,original_price,memo\n900,007,쌀,N/A,x\n".encode("cp949"),
    b"name,rank\nnull,1\n",
]
EDGE_CASE_JSON = [
    None,
    b"",
    b"[]",
    b"[1]",
    b'{"rank": "1"}',
    b'[{"rank": "1"}] x',
    b'[{"rank": NaN}]',
    b'[{"name": "cut',
    b"\xff",
    b'\xef\xbb\xbf[{"rank": 1, "name": null, "x": [1]}, {"rank": 1.50, "sale_price": true, "name": "\\uc300"}]',
]


def write(folder, tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )


def generate_tables(seed):
    rng = random.Random(seed)
    names = _generate_names(rng)
    menu_html = '<nav><ul><li><a href="/a?x=1&amp;y=2"> A &amp; B </a><li>none<li><a>bare</a></ul></nav>'
    menu_html += "<nav><ul>" + "<li><a href>z</a>" * 5
    votes = [1] * 9 + [0, None]
    keywords = [
        ("food", "쌀"),
        ("food", "햅쌀"),
        ("food", "쌀"),
        ("food", ""),
        (None, "빵"),
        ("odd", None),
    ]
    return {
        "category_groups": CATEGORY_GROUPS,
        **_generate_requests_and_pages(rng),
        **_generate_exports_and_runs(rng),
        "lake_files": _generate_lake_files(rng),
        "listing_rows": _generate_listing_rows(rng, names),
        "label_keywords": keywords
        + [
            ("odd", keyword) for keyword in ("😀", "～", " ", "[특", "1.5", "%", "Rice")
        ],
        "name_labels": [
            (i, rng.choice(names), rng.choice(votes), _random_timestamp(rng))
            for i in range(150)
        ],
        "pages": [
            (1, "a", menu_html),
            (2, None, None),
            (3, "b", "<nav><ul><li><a href='/cut'>cu"),
            (4, "c", "<p>no menu"),
        ],
    }


def _random_timestamp(rng, days=16):
    return (
        BASE_TIMESTAMP
        + rng.randrange(4 * days) * 6 * HOUR
        + rng.choice([0, 0, 0, 0, 1, -1]) * TICK
    )


def _random_delay(rng):
    return rng.choice([MINUTE] * 8 + [HOUR, HOUR + TICK, 4 * DAY, -5 * DAY])


def _generate_names(rng):
    short_names = [
        " ".join(rng.sample(NAME_TOKENS, rng.randint(1, 7))) for _ in range(25)
    ]
    near_duplicates = [f"{name} {rng.choice(NAME_TOKENS)}" for name in short_names[:15]]
    tokens = [f"w{i}" for i in range(40)]
    long_names = [
        " ".join(tokens[start : start + rng.randint(10, 17)])
        for start in range(0, 24)
        if rng.random() < 0.8
    ]
    return [*EDGE_CASE_NAMES, *short_names, *near_duplicates, *long_names]


def _generate_listing_rows(rng, names):
    recurring_names = rng.sample(names[2:], 6)
    rows = []
    captures = {(rng.choice(DATASETS), _random_timestamp(rng)) for _ in range(220)} | {
        ("shop_once", BASE_TIMESTAMP + 8 * DAY)
    }
    captures |= {
        ("shop_all", BASE_TIMESTAMP + 8 * DAY + minutes * MINUTE)
        for minutes in range(0, 240, 30)
    }
    for dataset, captured_at in sorted(captures):
        listed_names = rng.choice(
            [[None]]
            + [rng.sample(recurring_names, 5) + rng.choices(names, k=rng.randrange(25))]
            * 19
        )
        rng.shuffle(listed_names)
        delay = _random_delay(rng)
        stride = rng.choice([1, 1, 3000])
        for position, name in enumerate(listed_names):
            prices = [
                rng.choice(
                    [base_price] * 14 + VALID_PRICES + rng.sample(INVALID_PRICES, 2)
                )
                for base_price in ("1,100", "1,000")
            ]
            loaded_at = captured_at + (
                delay if rng.random() < 0.9 else _random_delay(rng)
            )
            rows.append(
                (
                    dataset,
                    captured_at,
                    position * stride,
                    rng.choice(RANKS),
                    name,
                    *prices,
                    loaded_at,
                )
            )
    return rows + rng.choices(rows, k=100) + [rows[7]] * 500


def _record(rng):
    name = rng.choice(
        ["우유 식빵", "A &amp; <b>B</b>", '휴지 "특대", 30롤', "null", "", "😀", None]
    )
    return [
        rng.choice(["1", "2", "007", "", None]),
        name,
        *rng.choices(["9,900", "900", "", None], k=2),
    ]


def _generate_requests_and_pages(rng):
    nfd_name = unicodedata.normalize("NFD", "과일")
    groups = ["fruit"] * 6 + [
        "fruit_box",
        "Fruit",
        "home:deco",
        "tools",
        " FRUIT ",
        nfd_name,
        "",
        None,
    ]
    sub_groups = [
        "pear",
        "pear",
        "a/b",
        "a_b",
        "a|b",
        "box_pear",
        "배",
        "무명",
        "",
        None,
        "긴" * 200,
        "x+y %41",
    ]
    queries = (
        ["groupCode=1"] * 5
        + ["groupCode=1&subGroupCode=11"] * 3
        + [
            "groupCode=1&subGroupCode=13",
            "groupCode=2&subGroupCode=11",
            "groupCode=3",
            "groupCode=-4",
            "groupCode=01",
            "subGroupCode=15&groupCode=1#top",
            "subGroupCode=11",
            "groupCode=&groupCode=1",
            "x=?&groupCode=1&subGroupCode=0",
        ]
    )
    urls = [BASE_URL] * 2 + [f"{BASE_URL}?{query}" for query in queries]
    urls += [None, f"{BASE_URL}/", f"{BASE_URL}#?groupCode=1"]

    def random_event_time():
        near_midnight_offset = rng.choice([timedelta(0), -2 * HOUR - 35 * MINUTE])
        day = BASE_TIMESTAMP + rng.randrange(6, 10) * DAY
        return (
            day
            + near_midnight_offset
            + rng.choice([0, 5, 10]) * MINUTE
            + rng.choice([0, 0, 1]) * TICK
        )

    requests = [
        (request_id, random_event_time(), rng.choice(groups), rng.choice(sub_groups))
        for request_id in range(150)
    ]
    pages = []
    for page_id in range(-1, 90):
        html = make_page_html(
            *(
                make_item_html(*_record(rng))
                for _ in range(rng.choice([0, 1, 3, 6, 6, 6, 6, 6, 203]))
            )
        )
        unclosed_html = html.replace("</p>", "").replace("</li>", "")
        truncated_html = html.partition("9,900")[0]
        html = rng.choice(
            [html] * 6 + [unclosed_html, truncated_html, "<p>busy", "", None]
        )
        captured_at = random_event_time()
        pages.append(
            (
                page_id,
                rng.choice(urls),
                captured_at,
                captured_at + _random_delay(rng),
                html,
            )
        )
    return {"crawl_requests": requests + requests[:10], "listing_pages": pages}


def _generate_exports_and_runs(rng):
    folders = ["hot"] * 4 + ["한 글", "a/b", "..", ""]
    stems = ["shop_all"] * 3 + [
        "_draft",
        "v1.2",
        "쌀 a+b 50%",
        "긴" * 100,
        ".hidden",
        "old/shop_all",
        "../out",
    ]

    def random_event_time():
        return (
            BASE_TIMESTAMP
            + rng.randrange(7, 10) * DAY
            + rng.choice([0, 10, 20, 70, 4000]) * timedelta(seconds=1)
        )

    writes = []
    for _ in range(70):
        records = [
            [value or "N/A" for value in _record(rng)] for _ in range(rng.randrange(4))
        ]
        csv_buffer = io.StringIO()
        csv.writer(csv_buffer).writerows(
            [["", *FIELDS], *([index, *record] for index, record in enumerate(records))]
        )
        duplicate_records = records[: rng.choice([0, 0, 1])]
        json_bytes = json.dumps(
            [dict(zip(FIELDS, record)) for record in records + duplicate_records]
        ).encode()
        folder, stem, written_at = (
            rng.choice(folders),
            rng.choice(stems),
            random_event_time(),
        )
        csv_bytes = rng.choice(
            [csv_buffer.getvalue().encode("utf-8-sig"), rng.choice(EDGE_CASE_CSV)]
        )
        writes.append(
            (folder, stem + rng.choice([".csv"] * 9 + [".CSV"]), written_at, csv_bytes)
        )
        writes.append(
            (
                folder,
                f"{stem}.json",
                written_at,
                rng.choice([json_bytes, json_bytes, rng.choice(EDGE_CASE_JSON)]),
            )
        )
    writes += [
        ("hot", f"odd{i}.csv", random_event_time(), content)
        for i, content in enumerate(EDGE_CASE_CSV)
    ]
    writes += [
        ("hot", f"odd{i + 3}.json", random_event_time(), content)
        for i, content in enumerate(EDGE_CASE_JSON)
    ]
    writes += [
        (folder, name, random_event_time(), content)
        for folder, name, _, content in rng.sample(writes, 40)
    ]
    rng.shuffle(writes)
    runs = [
        (run_id, rng.choice([*folders, "unknown"]), random_event_time())
        for run_id in range(50)
    ] + [(50, "hot", BASE_TIMESTAMP)]
    return {
        "export_files": [(file_id, *write) for file_id, write in enumerate(writes)],
        "load_runs": runs,
    }


def _generate_lake_files(rng):
    names = ["쌀", None, "쌀"]
    prices = ["9,900", "", "9,900"]
    listing = {
        "Unnamed: 0": [0, 1, 2],
        **dict(zip(FIELDS, ([1, 2, 1], names, prices, prices))),
    }
    doubles = [1.25e11, -1.5e-7, 12345678901.5]
    tables = [
        listing,
        dict(reversed(listing.items())),
        {column: values[::-1] for column, values in listing.items()},
        {column: values + values[:1] for column, values in listing.items()},
        {column: pa.array(values).slice(0, 0) for column, values in listing.items()},
        {
            "name": names,
            "rank": [1.0, None, 2.5],
            "sale_price": doubles,
            "original_price": [7, 8, None],
        },
        {
            "flag": [True, None],
            "day": [date(2025, 1, 2), None],
            "tags": [["a", None], None],
            "raw": [b"\xff", b""],
        },
        {
            "flag": pa.array([1, 0], pa.int32()),
            "day": [BASE_TIMESTAMP, None],
            "point": [{"x": 1, "y": 0.5}, None],
        },
    ]

    def random_content():
        options = {
            "compression": rng.choice(["snappy", "gzip", "none"]),
            "row_group_size": rng.choice([2, 100]),
        }
        valid_bytes = make_parquet_bytes(rng.choice([listing] * 6 + tables), **options)
        return rng.choice(
            [valid_bytes] * 14
            + [
                valid_bytes[:-9],
                valid_bytes[:4] + bytes(60) + valid_bytes[64:],
                b"",
                None,
            ]
        )

    files = {}
    for _ in range(130):
        snapshot_at = (
            BASE_TIMESTAMP
            + rng.randrange(12) * DAY
            + rng.choice([0, 1, 2, 600]) * MINUTE
        )
        root = rng.choice(["shop"] * 4 + ["test"])
        dataset = rng.choice(["shop_all"] * 4 + ["_a.b_1", "쌀 +%=:"])
        stem = f"/{root}/{snapshot_at:%Y/%m/%d/%H/%M}/{dataset}"
        files[f"{stem}.snappy.parquet"] = random_content()
        if rng.random() < 0.4:
            files[f"/verify{stem}_1.snappy.parquet"] = random_content()
    edge_case_paths = [
        "/shop/2025/02/30/00/00/a.snappy.parquet",
        "/shop/2025/03/01/24/00/a.snappy.parquet",
        "/shop/2025/3/01/00/00/a.snappy.parquet",
        "/shop/2025/03/01/00/00/.snappy.parquet",
        "/shop/2025/03/01/00/00/_SUCCESS",
        "/shop/a.snappy.parquet._COPYING_",
        "/verify/shop/2025/04/01/00/00/a_1.snappy.parquet",
        "/verify/shop/2025/13/01/00/00/a_1.snappy.parquet",
        "/top",
        "top",
        "/../up",
        "",
        f"/shop/2025/03/02/00/00/{'긴' * 100}.snappy.parquet",
    ]
    return [
        *files.items(),
        *((path, make_parquet_bytes(listing)) for path in edge_case_paths),
    ]
