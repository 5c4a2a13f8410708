"""Small synthetic input tables that cover many edge cases.

Values are sampled from short lists, so ties, duplicates and nulls are common. The data is skewed:
one upload, sheet and run hold a third of the rows. Ids are spaced so groups span several blocks.
"""

import json
import random
from pathlib import Path

from tests.support import (
    append_to_tables,
    minutes_after_start,
    sample_dir,
    read_sample_rows,
)
from tests.vendor_model import build_sheet_xml, make_vendor_file, workbook

ID_STEP = 701
SITE_IDS = [
    None,
    "",
    " ",
    "7",
    "007",
    "a1",
    "A1",
    " A1",
    "A1\xa0",
    *(f"S{n}" for n in range(40)),
]
NUMBERS = [
    None,
    None,
    "",
    "0",
    "-0",
    "12",
    " 12.5\t",
    "-3",
    "+.5",
    "4.",
    "1e1",
    "1e999",
    "12d",
]
NUMBERS += ["12,5", "nan", "0.5", "two", "9e30", "٣"]
PRICES = [
    None,
    None,
    "0",
    "Rs. 42,000",
    "₹1,20,000/-",
    "1.5 Lakh",
    "-500",
    ".5",
    "ask",
    "41000",
]
FORMATS = [
    None,
    "",
    "nan",
    "Hoarding",
    "Hoarding",
    "Hoarding",
    " hoarding\xa0",
    "Hordng",
    "_",
]
FORMATS += [
    "Bus Shelter",
    "BUS_SHELTER",
    "Skywalk",
    "Digital OOH",
    "Café  Board",
    "Cafe_Board",
]
LIGHTS = [
    None,
    "",
    " led ",
    "back lit",
    "FL",
    "bl ",
    "semi-lit",
    "Digital backlit",
    "AMBIENT",
]
TEXTS = [
    None,
    "",
    " \t",
    "navi-mumbai",
    " o'neil 2b ",
    "ÎLE  verte\n",
    'a, "b" \\',
    "पुणे",
    "nan",
]
IMAGES = [None, "", " None ", "[]", "[ ]", "http://x/all.jpg", "a, ,b,a,"]
# The antimeridian, both poles, the equator, a typical city, and invalid coordinates.
CENTRES = [
    (10.0, 179.9998),
    (10.0, -179.9998),
    (89.9997, 20.0),
    (-89.9997, -160.0),
    (0.0, 0.0),
]
CENTRES += [(48.1, 11.5), (11.5, 48.1), (95.0, 10.0)]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    points = [
        (
            round(lat + rng.uniform(-3e-4, 3e-4), 6),
            round(lon + rng.uniform(-2e-4, 2e-4), 6),
        )
        for lat, lon in CENTRES * 10
    ]
    points += [
        (0.0, 0.0),
        (0.0, 7.0),
        (90.0, 0.0),
        (90.0, 120.0),
        (10.0, 180.0),
        (10.0, -180.0),
    ]
    return append_to_tables(
        folder,
        site_rows=_make_site_rows(rng, points),
        site_inventory=_make_inventory(rng, points),
        geocoder_replies=_make_geocoder_replies(rng, points),
        places=_places(rng),
        profile_replies=_make_profile_replies(rng),
        profile_store=_make_profile_store(rng),
        listings=_listings(rng),
        run_history=_make_run_history(rng),
        log_lines=_make_log_lines(rng),
        category_entries=_make_categories(rng),
        vendor_files=_files(rng, points),
        target_fields=read_sample_rows(sample_dir("sf0.001"), "target_fields"),
    )


def _group(rng: random.Random, num_groups: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(2, num_groups)


def _random_fields(rng: random.Random, choices: list, *names: str) -> dict:
    return {name: rng.choice(choices) for name in names}


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _make_raw_site(rng: random.Random, points: list) -> dict:
    lat, lon = rng.choice(points)
    coordinates = [
        None,
        "0,0",
        "0, 0",
        "5",
        "x,1",
        f"{lon}, {lat}",
        f"{lon},{lat},900",
        f"{lat} {lon}",
    ]
    image_urls = f"http://x/{rng.randrange(500)}.jpg, http://x/{rng.randrange(900)}.jpg"
    return {
        "billboard_id": rng.choice(SITE_IDS),
        "latitude": rng.choice([str(lat)] * 30 + NUMBERS),
        "longitude": rng.choice([str(lon)] * 4 + [None]),
        "coordinates": rng.choice(coordinates),
        "dimensions": rng.choice(
            [None, "20.5 w x 10H", "20x10", "W20 H10", "1.2.3W", "8 * 4"]
        ),
        "format_type": rng.choice(FORMATS),
        "lighting_type": rng.choice(LIGHTS),
        "image_urls": rng.choice(IMAGES + [image_urls] * 7),
        **_random_fields(
            rng, NUMBERS, "width_ft", "height_ft", "quantity", "frequency_per_minute"
        ),
        **_random_fields(
            rng, PRICES, "minimal_price", "base_rate_per_month", "card_rate_per_month"
        ),
        **_random_fields(
            rng, TEXTS, "city", "district", "area", "locality", "location"
        ),
    }


def _make_site_rows(rng: random.Random, points: list) -> list[dict]:
    sites = [_make_raw_site(rng, points) for _ in range(150)]
    rows = []
    for index in rng.sample(range(900), 900):
        upload_id = _group(rng, 16)
        rows.append(
            {
                "row_id": index * ID_STEP,
                "upload_id": upload_id,
                "vendor_id": upload_id % 2 if rng.random() < 0.9 else 5,
                "file_name": "sites.csv" if upload_id % 5 else "Sites.csv",
                "uploaded_at": minutes_after_start(upload_id * 7 % 5),
                **rng.choice(sites),
            }
        )
    return [*rows, {**rows[0], "row_id": -1, "upload_id": 99, "billboard_id": None}]


def _make_inventory(rng: random.Random, points: list) -> list[dict]:
    rates = [None, 0.0, -0.5, -1234.5, 999.99, 42000.0, 1234567.9]
    rows = []
    for index in rng.sample(range(-100, 500), 600):
        lat, lon = rng.choice([*points, (None, 3.0), (3.0, None)])
        sheet_id = _group(rng, 12)
        rows.append(
            {
                "row_id": index * ID_STEP,
                "sheet_id": sheet_id,
                "received_at": minutes_after_start(sheet_id),
                "billboard_id": "S1" if sheet_id == 12 else rng.choice(SITE_IDS),
                "lat": lat,
                "lon": lon,
                "format_type": rng.choice(FORMATS[:7] if sheet_id % 2 else FORMATS),
                "lighting_type": rng.choice(LIGHTS),
                "image_urls": rng.choice(IMAGES),
                **_random_fields(
                    rng, [None, 0.0, -2.0, 20.0, 10 / 3], "width_ft", "height_ft"
                ),
                **_random_fields(
                    rng, [None, 0, -2, 1, 6], "quantity", "frequency_per_minute"
                ),
                **_random_fields(
                    rng, rates, "base_rate_per_month", "card_rate_per_month"
                ),
                **_random_fields(
                    rng, rates, "base_rate_per_unit", "card_rate_per_unit"
                ),
                **_random_fields(
                    rng, TEXTS, "city", "district", "area", "locality", "location"
                ),
            }
        )
    return rows


def _make_json_body(rng: random.Random, payload: dict) -> str | None:
    """Serialize the payload as JSON, deliberately corrupting it about 25% of the time."""
    text = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        "busy",
        "{}",
        "null",
        f"[{text}]",
        text[:-1],
        text + "x",
        text + "}",
    ]
    malformed += [
        f"{text},{text}",
        text.replace('"', "'"),
        '{"status": "OK", "results": {}}',
    ]
    return rng.choice(malformed) if rng.random() < 0.25 else text


def _make_geocoder_replies(rng: random.Random, points: list) -> list[dict]:
    component_types = [
        "locality",
        "sublocality",
        "neighborhood",
        "route",
        "political",
        "Route",
    ]

    def make_result() -> dict:
        components = [
            {
                "long_name": rng.choice(TEXTS),
                "types": rng.sample(component_types, rng.randint(0, 2)),
            }
            for _ in range(rng.randint(0, 5))
        ]
        result = {
            "formatted_address": rng.choice(TEXTS),
            "address_components": [*components, {}],
        }
        return rng.choice([result] * 8 + [{}])

    rows = []
    for reply_id in range(300):
        lat, lon = rng.choice(points[10:])
        results = [make_result() for _ in range(rng.choice([0, 1, 1, 1, 2]))]
        status = rng.choice(["OK"] * 6 + ["ok"])
        rows.append(
            {
                "reply_id": reply_id,
                "lat": lat,
                "lon": lon,
                "fetched_at": minutes_after_start(
                    rng.choice([0] + [44_640, 50_000, 60_000] * 5)
                ),
                "http_status": rng.choice([None, 404, 500, 503, 503, 504] + [200] * 7),
                "body": _make_json_body(rng, {"status": status, "results": results}),
            }
        )
    return rows


def _places(rng: random.Random) -> list[dict]:
    points = [
        (lat + rng.uniform(-4e-3, 4e-3), lon + rng.uniform(-4e-3, 4e-3))
        for lat, lon in CENTRES * 4
    ]
    return [
        {
            "place_id": place_id,
            "lat": lat,
            "lon": lon,
            "kind": rng.choice([None, "market", " Station", "zoo"]),
            **_random_fields(rng, TEXTS, "name", "street", "area", "city"),
        }
        for place_id, (lat, lon) in enumerate(rng.choices([*points, (None, 1.0)], k=60))
    ]


def _make_profile_replies(rng: random.Random) -> list[dict]:
    def make_result() -> dict:
        profile = {
            "title": rng.choice(TEXTS),
            "inner": {"title": "no", "scores": [1.5, None]},
        }
        fields = {
            "billboard_id": rng.choice(SITE_IDS),
            "status": rng.choice(
                ["success"] * 3 + ["error", "SUCCESS", "skipped", None]
            ),
            "error": rng.choice(TEXTS),
            "profile": rng.choice([profile, profile, {}, None]),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    rows = [
        {
            "sheet_id": sheet_id,
            "batch_num": batch_num,
            "attempt": attempt,
            "received_at": minutes_after_start(rng.choice([0, 1439, 1440])),
            "http_status": rng.choice([None, 503, 200, 200]),
            "body": _make_json_body(
                rng, {"results": [make_result() for _ in range(rng.randint(0, 14))]}
            ),
        }
        for sheet_id in range(1, 14)
        for batch_num in range(1, 15 if sheet_id == 1 else 5)
        for attempt in range(1, 5)
        if rng.random() < 0.8
    ]
    return _shuffle_with_duplicates(rng, rows)


def _make_profile_store(rng: random.Random) -> list[dict]:
    profiles = [
        None,
        "",
        "{}",
        '{"title": "Old"}',
        '{"title": "cut',
        '{"title": "Old"} junk',
        "[]",
    ]
    return [
        {
            "billboard_id": site_id,
            "profile": rng.choice(profiles),
            "market_id": rng.choice(
                [None, "", " ", "gone", *(f"L{site_id}-{n}" for n in range(4))]
            ),
            "organization_id": rng.choice([None, "", " ", "old"]),
            **_random_fields(
                rng, [None, minutes_after_start(-5)], "computed_at", "synced_at"
            ),
        }
        for site_id in [
            "",
            " ",
            "7",
            "A1",
            "retired",
            *(f"S{n}" for n in range(1, 40, 2)),
        ]
    ]


def _listings(rng: random.Random) -> list[dict]:
    return [
        {
            "id": f"L{site_id}-{index}",
            "source_iid": site_id if rng.random() < 0.8 else rng.choice(SITE_IDS),
            "organization_id": rng.choice([None, "", " ", "o1", "o2"]),
            "created_at": minutes_after_start(rng.randrange(100)),
        }
        for site_id in SITE_IDS
        for index in range(rng.randrange(5))
    ]


def _make_run_history(rng: random.Random) -> list[dict]:
    states = [
        None,
        "Completed",
        "Completed",
        "Running",
        "Paused",
        "Crashed",
        "completed",
    ]
    return [
        {
            "run_id": run_id,
            "parent_run_id": None if run_id < 18 else _group(rng, 22),
            "name": rng.choice(
                [None, "process_batch_task-1", "processXbatchXtask", "store"]
            ),
            "state_name": rng.choice(states),
            "exit_code": rng.choice([None, 0, 1, -15]),
            **_random_fields(
                rng,
                [
                    None,
                    minutes_after_start(1),
                    minutes_after_start(2),
                    minutes_after_start(900),
                ],
                "start_time",
                "end_time",
            ),
        }
        for run_id in range(1, 160)
    ]


def _make_log_lines(rng: random.Random) -> list[dict]:
    def make_message() -> str:
        a, b = rng.randrange(12), rng.randrange(9)
        return rng.choice(
            [
                *(
                    "",
                    " \xa0",
                    "  indented \r",
                    "Retrying after ERROR",
                    "KeyException",
                    "WARNING",
                ),
                *(
                    ">>> Step 1: Tidy: ids ",
                    ">>> Step 2",
                    "a >>> b | c: d >>> Step 3",
                    "a - b",
                ),
                f"INFO >>> Step 2 Progress | rows_2nd pass: {a} | cached | : | t: 1:2 | t:",
                *(
                    "Saving Output: a.csv... b...",
                    "Saving Output:",
                    "Saving Output >>> Step 9",
                ),
                f"PROGRESS >>> Batch {a}/{b} | processed: {b} | remaining: {a}",
                f"PROGRESS >>> BATCH >>> remaining: x remaining: {b} success: 5",
                f"BATCH >>> Batch 1/2 | success: {a} | errors: {b} | errors: 9",
                "BATCH >>> nothing" if b else "PIPELINE_COMPLETE >>> done",
                *(f"View at https://runs.example/{a}... now", "View at https:// x"),
                *(
                    f"FLOW_RUN_ID >>> id{a} >>> x",
                    "x >>> y FLOW_RUN_ID >>> z",
                    "FLOW_RUN_ID >>>",
                ),
            ]
        )

    prefixes = [
        "",
        "",
        "",
        "10:42:07.318 | INFO    | Task 'a-b' - ",
        " 10:42:07.318 | X | s - ",
    ]
    prefixes += [
        "10:42:07.318\xa0|\tERROR | run\xa0-\xa0",
        "10:42:07.318 | info | s - ",
    ]
    rows = [
        {
            "run_id": _group(rng, 22),
            "line_no": index * ID_STEP,
            "ts": minutes_after_start(rng.randrange(36_000) / 100),
            "line": (
                rng.choice(prefixes) + make_message() if rng.random() < 0.95 else None
            ),
        }
        for index in range(900)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _make_categories(rng: random.Random) -> list[dict]:
    names = [
        "Hoarding",
        "HOARDING",
        "Bus_Shelter",
        "bus shelter",
        "Gantry",
        "Café_Board",
        "ab",
    ]
    return [
        {
            "entry_id": index * ID_STEP * 9,
            "name": rng.choice(names),
            "category_id": rng.choice([None, " ", f"c{index}", f"\xa0c{index} "]),
        }
        for index in rng.sample(range(30), 30)
    ]


def _files(rng: random.Random, points: list) -> list[dict]:
    aliases = {
        "billboard_id": "Site Code",
        "latitude": "Lat",
        "longitude": "lng",
        "city": "Town",
    }
    aliases |= {
        "location": "address",
        "image_urls": "image_url",
        "width_ft": "Wd. (ft)",
    }
    aliases |= {"area": "district", "district": "area"}
    files = []
    for file_id in range(1, 61):
        sites = [_make_raw_site(rng, points) for _ in range(rng.randrange(25))]
        fields = rng.sample(list(_make_raw_site(rng, points)), rng.randint(14, 20))
        headers = [
            aliases.get(name, name) if rng.random() < 0.6 else name for name in fields
        ]
        renames = {
            header: name for header, name in zip(headers, fields) if rng.random() < 0.9
        }
        spec = {
            "rename_mapping": renames
            | rng.choice([{}, {"absent": "city"}, {"note": "city"}]),
            "static_mapping": rng.choice(
                [None, {"quantity": "2"}, {"city": "", "tag": "NA"}]
            ),
            "keep_columns": rng.choice([None, [*fields, "note", "tag", "absent"]]),
        }
        spec = rng.choice([spec] * 20 + [None, "", "[]", {}, json.dumps(spec)[:-1]])
        rows = [[f" {headers[0]}\xa0", *headers[1:], "note", headers[1]]]
        rows += [
            [site[name] or "" for name in fields] + ["N/A", "second"] for site in sites
        ]
        if file_id % 4 == 0:
            overrides = {"original_filename": f"book{file_id % 3}.XLSX"}
            files.append(
                make_vendor_file(
                    file_id, workbook(build_sheet_xml(rows)), spec, **overrides
                )
            )
            continue
        lines = [
            ",".join('"' + cell.replace('"', '""') + '"' for cell in row)
            for row in rows
        ]
        parseable = [[], [""], ["", ",,", 'short 5" row\rx']]
        malformed = [['"open'], ["," * 40]]
        trailing_lines = rng.choice(parseable * 5 + malformed)
        text = rng.choice(["\n", "\r\n"]).join(lines + trailing_lines)
        content = text.encode(rng.choice(["utf-8", "utf-8-sig", "cp1252"]), "replace")
        files.append(
            make_vendor_file(
                file_id, content, spec, original_filename=f"s.{file_id % 20}"
            )
        )
    invalid_contents = [b"", b"\n\n", b"a,b\n\x81\xff"]
    files += [
        make_vendor_file(70 + index, content, {})
        for index, content in enumerate(invalid_contents)
    ]
    return [
        *files,
        make_vendor_file(80, workbook("")[:-30], {}, original_filename="cut.xlsx"),
    ]
