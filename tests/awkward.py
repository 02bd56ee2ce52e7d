"""Small test tables that cover the edge cases their schemas allow.

All data is synthetic, including the messages, addresses, phone numbers and corrupted files.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.workbook_maker import workbook

NAN, INF = math.nan, math.inf
MAX_INT = 2**31 - 1

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
BOOL = pa.bool_()
TIMESTAMP = pa.timestamp("us")
ORDER_ITEM = pa.struct(
    {"product": TEXT, "department": TEXT, "unit_price": DOUBLE, "quantity": INT}
)

TEXT_FRAGMENTS = [
    "the",
    "The",
    "und",
    "ist",
    "Kiste",
    "btw",
    "BTW,",
    "faq!",
    "ggü",
    "hause",
    "huase",
    "house",
    "hosue",
    "ohsue",
    "ca",
    "hose",
    "xyzzyq",
    "Straße",
    "strase",
    "ponies",
    "hopping",
    "relational",
    "good",
    "GOOD",
    "bad",
    "δοκιμή",
    "日本語",
    "extraordinary",
    "__init__",
    "#tag",
    "#Tag_x",
    "##zwei2",
    "#",
    "@kim",
    "a@b@c",
    "kim.o-n@mail.example",
    "https://shop.example/a#top",
    "555-010-12345",
    "٣٤٥",
    "7",
    "😀",
    "👍🏽",
    "👍",
    "✈️✈",
    "🧑‍🔧x",
    "end.",
    "what?!",
    "...",
]
TOKEN_SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\u00a0", "\u2003", ""]
VALID_AMOUNTS = [
    "12.5",
    "3",
    " 7.25 ",
    "-4",
    "+.5",
    "5.",
    "1e2",
    "2E-1",
    "0.1",
    "0.2",
    "-0.3",
]
INVALID_AMOUNTS = [
    "",
    "NaN",
    "12,50",
    "8d",
    "1e999",
    "Infinity",
    ".",
    "1.2.3",
    "5\n",
    "\t5",
    "٣",
    "0x10",
    None,
]
LISTING_TIMES = [
    "2021-03-07 18:05:09",
    " 07.03.2021, 18:05:09 ",
    "07.03.2021",
    "März 07, 2021 18:05",
    "Dezember 31, 2020 23:59",
    "2021-03-28 02:30:00",
    "29.02.2020",
    "29.02.2021",
    "31.04.2021",
    "2021-03-07 24:00:00",
    "2021-03-07 18:05:60",
    "7.3.2021",
    "märz 07, 2021 18:05",
    "March 07, 2021 18:05",
    "2021-03-07",
    "07.03.2021\n",
    "00.01.2021",
    "",
]


class _DataGenerator(random.Random):
    def pick(self, *values):
        """Return a skewed sampler that draws the first value more than a third of the time."""
        return lambda: values[0] if self.random() < 0.34 else self.choice(values)

    def gappy(self, sampler, *edge_values):
        return lambda: (
            self.choice([None, *edge_values]) if self.random() < 0.12 else sampler()
        )

    def whole(self, low, high):
        return lambda: self.randint(low, high)

    def time(self, start, days):
        return lambda: start + timedelta(
            days=self.randrange(days), minutes=150 * self.randrange(9)
        )

    def several(self, sampler, *lengths):
        return lambda: [sampler() for _ in range(self.choice(lengths))]

    def prose(self):
        return "".join(
            self.choice(TEXT_FRAGMENTS) + self.choice(TOKEN_SEPARATORS)
            for _ in range(self.choice([0, 1, 5, 12, 60]))
        )

    def rows(self, count, key, **columns):
        return [
            {key: row_id, **{name: sampler() for name, (_, sampler) in columns.items()}}
            for row_id in range(1, count + 1)
        ]

    def table(self, count, key, *, copies=0, adjust=None, **columns):
        rows = self.rows(count, key, **columns)
        for row in rows if adjust else ():
            row.update(adjust(row))
        rows += self.choices(rows[:3], k=copies)
        self.shuffle(rows)
        return pa.Table.from_pylist(
            rows,
            pa.schema(
                {key: LONG, **{name: dtype for name, (dtype, _) in columns.items()}}
            ),
        )


def _flights(m):
    def make_delay_sampler():
        return m.gappy(
            lambda: float(int(m.expovariate(0.05)) - 10), NAN, INF, -INF, -0.0
        )

    def get_carrier_overrides(row):
        if row["flight_id"] <= 3:
            return {
                "carrier": "ONE" if row["flight_id"] == 1 else "TWO",
                "dest": f"RARE{row['flight_id'] // 2}",
            }
        return {"MUTE": {"dep_delay": None}, "FLAT": {"dep_delay": 0.1}}.get(
            row["carrier"], {}
        )

    precip_sampler = m.gappy(m.pick(0.0, 0.1, 0.7), NAN)
    return m.table(
        400,
        "flight_id",
        adjust=get_carrier_overrides,
        sched_dep=(
            TIMESTAMP,
            lambda: m.time(datetime(2023, m.choice([2, 3, 11]), 25), 3)(),
        ),
        carrier=(TEXT, m.pick("AA", "aa", "AA ", "ÄÖ", "", None, "MUTE", "FLAT")),
        flight_no=(INT, m.gappy(m.whole(-3, 40))),
        tailnum=(TEXT, m.gappy(m.pick("T1", "", "t1", "T2", "😀", "\uffff"))),
        origin=(TEXT, m.pick("N", "S")),
        dest=(TEXT, m.pick("HUB", "a", "B", "Ü", "😀", "\uffff", "")),
        dep_delay=(DOUBLE, make_delay_sampler()),
        arr_delay=(DOUBLE, make_delay_sampler()),
        air_time=(DOUBLE, m.gappy(lambda: 1e6 + m.random())),
        plane_age=(INT, m.gappy(m.whole(0, 30))),
        seats=(INT, m.gappy(m.pick(180, 20))),
        origin_precip=(DOUBLE, precip_sampler),
        origin_visib=(DOUBLE, m.gappy(lambda: 9.9)),
        dest_precip=(DOUBLE, precip_sampler),
        dest_visib=(DOUBLE, m.gappy(m.pick(10.0, 3.0, 0.0), INF)),
    )


def _airlines(m):
    codes = iter(["AA", "AA", "aa", None, "ÄÖ", "IDLE", "FLAT", "FLAT"])
    names = iter(
        [
            "Old Air",
            "New Air",
            "New Air",
            "Nameless",
            None,
            "Idle Air",
            "Flat Air",
            None,
        ]
    )
    return m.table(
        8,
        "airline_id",
        carrier=(TEXT, codes.__next__),
        airline_name=(TEXT, names.__next__),
    )


def _used_cars(m):
    brands = [
        "velmora",
        "korvath",
        "ostrel",
        "Velmora",
        "velmora ",
        "brümmel",
        "",
        "x" * 30,
        "🚗",
        *"abc",
        "unpriced",
        "flat",
    ]
    return m.table(
        400,
        "car_id",
        adjust=lambda row: {"unpriced": {"price": None}, "flat": {"price": 2500}}.get(
            row["brand"], {}
        ),
        brand=(TEXT, m.gappy(m.pick(*brands))),
        model_name=(TEXT, m.gappy(lambda: f"model {m.randrange(45)}")),
        body_type=(TEXT, m.gappy(m.pick(*[f"body {number}" for number in range(12)]))),
        gearbox=(TEXT, m.gappy(m.pick("manual", "automatic"), "Manual")),
        fuel=(TEXT, m.gappy(m.pick("petrol", "diesel", "diesel", "lpg"))),
        accident=(BOOL, m.gappy(m.pick(False, True))),
        horsepower=(INT, m.gappy(m.whole(40, 200), 0, -5, 100, 50_000)),
        price=(
            INT,
            m.gappy(lambda: m.pick(1500, 250 * m.randrange(60))(), -700, 1_234_567),
        ),
        age=(INT, m.gappy(m.whole(0, 30))),
        age_class=(
            TEXT,
            m.gappy(m.pick("aged", "like_new", "mid_age", "vintage"), "unknown"),
        ),
        km=(INT, m.gappy(lambda: m.pick(150, 5 * m.randrange(30))())),
    )


def _raw_cars(m):
    prices = [
        "$7,250",
        " $900 ",
        "1,2,34.50",
        "$3000.",
        "$$5",
        "$ 800",
        "on request",
        "",
        "-900",
        "$2,000\n",
    ]
    return m.table(
        200,
        "crawl_id",
        copies=100,
        ad_id=(LONG, lambda: m.pick(1, m.randrange(40))()),
        crawled_at=(
            TIMESTAMP,
            lambda: m.time(datetime(2021, 3, 27, microsecond=m.choice([0, 250])), 2)(),
        ),
        listed_text=(TEXT, m.gappy(m.pick(*LISTING_TIMES))),
        title=(
            TEXT,
            m.gappy(
                m.prose,
                "2021",
                "٢٠",
                " 12",
                "😀 Turbo TOP!TOP! turbo",
                "weiß",
                "a\nb\nc",
            ),
        ),
        brand=(TEXT, m.gappy(m.pick("velmora", "ostrel"))),
        reg_year=(INT, m.gappy(m.whole(1998, 2022), 1000, 9999, 1900, -MAX_INT)),
        horsepower=(INT, m.gappy(m.whole(45, 155))),
        odometer_text=(
            TEXT,
            m.gappy(
                m.pick(
                    "85,000km", " 5 000 km ", "12", "km", "1234567890km", "5kmkm", "5KM"
                )
            ),
        ),
        price_text=(TEXT, m.gappy(m.pick(*prices))),
    )


def _shoppers(m):
    def generate_features_and_labels(row):
        tier = m.choice([0, 0, 1, 2, 3])
        a = m.gauss(2 * (tier % 2) - 1, 0.6)
        b = m.gauss(2 * (tier // 2) - 1, 0.6)
        labels = {
            "bought": int(a - b + m.gauss(0, 0.5) > 0),
            "renewed": int(a * a + b * b + m.gauss(0, 0.3) < 2),
            "tier": tier,
        }
        cluster = m.choice([1, 1, 2, 3])
        return {
            "x1": m.gappy(lambda: round(50 + 10 * a), NAN, INF)(),
            "x2": m.gappy(lambda: round(3 + b, 1))(),
            "income": m.gappy(
                lambda: int(round(m.gauss(30_000 * cluster, 6000), -3))
            )(),
            "annual_spend": m.gappy(
                lambda: int(round(m.gauss(9000 * (cluster % 2) + 4000, 1500), -2))
            )(),
            **{name: m.gappy(lambda: value)() for name, value in labels.items()},
        }

    placeholder_spec = (INT, lambda: None)
    servings_spec = (INT, m.pick(None, 7, 7, 0, 300, MAX_INT))
    return m.table(
        400,
        "shopper_id",
        adjust=generate_features_and_labels,
        country=(
            TEXT,
            m.gappy(
                m.pick("Arvenia", "Fjördal", "Fjordal", "belmark", "Dunmere", "Zed")
            ),
        ),
        income=placeholder_spec,
        annual_spend=placeholder_spec,
        mood=(TEXT, m.gappy(m.pick("good", "very bad", "neutral", "Good", "n/a"))),
        **dict.fromkeys(
            ["beer_servings", "wine_servings", "spirit_servings", "cider_servings"],
            servings_spec,
        ),
        **dict.fromkeys(["x1", "x2"], (DOUBLE, lambda: None)),
        **dict.fromkeys(["bought", "renewed", "tier"], placeholder_spec),
    )


def _shop_orders(m):
    field_samplers = {
        "product": m.gappy(
            lambda: m.pick(
                "milk", "Milk", "voucher", "", "öl", f"item {m.randrange(30)}"
            )()
        ),
        "department": m.gappy(m.pick("bakery", "dairy", "grocery"), "garden"),
        "unit_price": m.gappy(m.pick(1.5, 0.25, 9.0), NAN, INF),
        "quantity": m.gappy(m.whole(-1, 3)),
    }
    item_sampler = m.gappy(
        lambda: {name: sampler() for name, sampler in field_samplers.items()}
    )
    edge_timestamps = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 12, 31, 12),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    return m.table(
        200,
        "order_id",
        shopper_id=(LONG, m.gappy(lambda: m.pick(1, m.randrange(30))())),
        ordered_at=(
            TIMESTAMP,
            m.gappy(m.time(datetime(2023, 12, 20), 90), *edge_timestamps),
        ),
        branch=(TEXT, m.gappy(m.pick("main", "Main", "", "süd"))),
        amount_text=(TEXT, lambda: m.choice(VALID_AMOUNTS * 4 + INVALID_AMOUNTS)),
        basket=(pa.list_(ORDER_ITEM), m.gappy(m.several(item_sampler, 0, 1, 2, 3, 9))),
    )


def _class_predictions(m):
    probability_sampler = m.gappy(
        lambda: round(m.random(), 2), NAN, 0.0, 0.5, 0.5, 1.0, INF
    )
    return m.table(
        300,
        "prediction_id",
        copies=150,
        adjust=lambda row: {
            "flat": {"prob": 0.3},
            "no positives": {"truth": 0},
            "blind": {"truth": None, "true_class": 7},
        }.get(row["model_name"], {}),
        model_name=(TEXT, m.pick("busy", "other", "flat", "no positives", "blind")),
        scored_at=(TIMESTAMP, m.time(datetime(2024, 1, 1), 3)),
        truth=(INT, m.gappy(m.whole(0, 1), -1)),
        predicted=(INT, m.gappy(m.whole(0, 1), 2)),
        prob=(DOUBLE, probability_sampler),
        margin=(DOUBLE, m.gappy(lambda: m.gauss(0, 2), NAN, -INF)),
        true_class=(INT, m.gappy(m.whole(0, 2), -1, 4)),
        class_probs=(
            pa.list_(DOUBLE),
            m.gappy(
                m.several(
                    m.gappy(m.pick(0.25, 0.0, 0.5, 1.0), NAN), 4, 4, 4, 4, 3, 5, 0
                )
            ),
        ),
    )


def _price_predictions(m):
    price_sampler = m.gappy(lambda: float(m.randrange(500, 9000)), NAN, INF)
    return m.table(
        300,
        "car_id",
        copies=100,
        adjust=lambda row: {"flat": {"estimate": 0.1}, "broken": {"estimate": NAN}}.get(
            row["workflow_id"], {}
        ),
        workflow_id=(TEXT, m.pick("linear", "forest", "flat", "broken")),
        config_id=(TEXT, m.pick("a", "B")),
        fold=(INT, m.whole(1, 3)),
        truth=(DOUBLE, price_sampler),
        estimate=(DOUBLE, price_sampler),
    )


def _transitions(m):
    return m.table(
        400,
        "episode_id",
        copies=200,
        adjust=lambda row: {
            "episode_id": row["episode_id"] // 4,
            "step_no": row["episode_id"] % 4,
        },
        step_no=(INT, lambda: 0),
        task=(TEXT, m.pick("inventory", "retention", "retention", "Retention")),
        store_id=(LONG, m.pick(1, 2, 3, 4, 5)),
        from_state=(INT, m.whole(0, 3)),
        action_no=(INT, m.whole(0, 2)),
        reward=(DOUBLE, m.gappy(m.pick(0.0, -2.5, 4.0), NAN, INF)),
        next_state=(INT, m.whole(-1, 4)),
        is_done=(BOOL, lambda: m.random() < 0.2),
    )


def _posts(m):
    return m.table(
        120,
        "post_id",
        copies=60,
        shopper_id=(LONG, m.gappy(lambda: m.pick(1, m.randrange(20))())),
        posted_at=(TIMESTAMP, m.time(datetime(2024, 3, 1), 2)),
        lang=(TEXT, m.gappy(m.pick("en", "de", "de", "und"), "EN")),
        body=(TEXT, m.gappy(m.prose)),
    )


def _word_lists(_):
    word_lists = {
        "stop_en": dict.fromkeys(["the", "way"]),
        "stop_de": dict.fromkeys(["und", "ist"]),
        "dict_en": {
            "the": 9.0,
            "house": 5.0,
            "horse": 5.0,
            "hose": None,
            "abc": 1.0,
            "cause": NAN,
            "pause": 0.5,
            "good": 2.0,
        },
        "dict_de": {"hause": 3.0, "straße": 2.0, "ist": 8.0, "a": 1.0, "kiste": None},
        "abbreviation": {
            "btw": "by the way",
            "faq": "questions & answers",
            "ggü": "gegenüber",
            "ca": None,
        },
        "emoji": {
            "😀": ":wide grin:",
            "👍": ":thumb:",
            "👍🏽": ":thumb: mid,  tone:",
            "✈": ":plane:",
            "🧑": None,
            "🔧": ":tool:",
        },
        "sentiment": {
            "good": 0.5,
            "bad": -0.75,
            "the": NAN,
            "und": None,
            "absent": 1.0,
        },
    }
    rows = [
        {
            "list_name": name,
            "term": term,
            "replacement" if isinstance(value, str) else "weight": value,
        }
        for name, entries in word_lists.items()
        for term, value in entries.items()
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {"list_name": TEXT, "term": TEXT, "replacement": TEXT, "weight": DOUBLE}
        ),
    )


def _documents(m):
    null_text_spec = (TEXT, lambda: None)
    return m.table(
        40,
        "doc_id",
        text=(TEXT, m.gappy(m.prose)),
        lang=null_text_spec,
        source=null_text_spec,
        n_chars=(LONG, lambda: None),
    )


def _embeddings(m):
    vector_sampler = m.gappy(
        m.several(m.gappy(lambda: m.gauss(0, 1), NAN, INF), 64, 64, 63, 1, 0)
    )
    return m.table(
        30,
        "vec_id",
        embedding=(pa.list_(pa.float32()), vector_sampler),
        label=(INT, m.whole(0, 3)),
    )


def _import_files(_):
    cells = "".join(
        f"<td>{text}</td>"
        for text in [
            "",
            "+1",
            "",
            "",
            "{}",
            "",
            "3",
            "x",
            "2147483648",
            " 0 ",
            "",
            "4:5",
            "-1",
        ]
    )
    texts_by_kind = {
        "cars_csv": [
            'h\r\n a ,+1,-2,007,"x, ""y""",NA\r\n\r\n"NA",,"3",4,,5\n'
            'short,1\nlong,1,2,3,a,4,5\nw,x,2,3,a,4\n"open,1,2,3,a,4\n',
            '\nb,2147483648,2,3,a,4\n"c"d,1,2,3,a,4\nb, 1,2,3,a,4\nb\rc,1,2,3,"",4\n'
            ' \n#d\\,1,2,3,"""",4\nb,1.0,2,3,a,4',
        ],
        "cars_semicolon": [
            'h\n"a; ""b""";2005;x;1,000km;$5;-5,70\r\n \nshort;1\n\n"open;1\n'
            ' c, d ;1;2;\\;#;5.7;extra\nc\rr;NA;;\t;"";5,\n;;;;;\n',
        ],
        "plain_text": [
            "a\r\nb\rc\n\n d \n",
            "\n",
            "\r\r\n\n",
            "no break",
            "😀\u2028x\x0bx\x85\n\n",
        ],
        "json_records": [
            json.dumps(
                [
                    {
                        "student_no": 1,
                        "cohort": "Süd\n",
                        "height_cm": 180,
                        "hobbies": [],
                        "home": {"distance_km": 2},
                    },
                    {
                        "student_no": 1.0,
                        "cohort": 5,
                        "birth_year": "1990",
                        "height_cm": "1",
                        "hobbies": "chess",
                        "home": 3,
                    },
                    {
                        "student_no": 2**31,
                        "Cohort": "A",
                        "birth_year": True,
                        "height_cm": 1e-7,
                        "hobbies": ["a", 1],
                    },
                    {
                        "hobbies": ["b", "a", "b"],
                        "home": {"distance_km": "far"},
                        "other": {"x": [1]},
                    },
                    {},
                    {},
                ]
            ),
            "[]",
            '{"student_no": 1}',
            '[{"student_no": 1}, 2]',
            '[{"student_no": 1}] x',
            '[{"student_no": 1}]]',
            '[{"student_no": 1}',
            '[{"height_cm": NaN}]',
            "[null]",
            "[{'student_no': 1}]",
        ],
        "json_array": [
            " [[1, null],\n[], [-3]] ",
            "[[]]",
            "[[1], 2]",
            "[[1], null]",
            "[[1.5]]",
            '[["1"]]',
            "[[2147483648]]",
            "[[[1]]]",
            "[[1],]",
        ],
        "films_xml": [
            '<?xml version="1.0" encoding="ISO-8859-1"?><films>'
            '<film no=" +1 "><title> Grün &amp; <![CDATA[<b>]]><!-- c -->!\n</title>'
            "<title>second</title><released>19x</released></film><box><film no='2'/></box><film no='x'><director/>"
            "<released>\t-5</released></film><film/><film/></films>",
            '<films><film no="1"/><film no="2">',
            "<films>&nbsp;</films>",
        ],
        "league_html": [
            f"<!-- <table><tr>{cells}</tr><tr>{cells}</tr></table> -->"
            f"<TABLE class='a>b'><thead><tr>{cells}</tr></thead>"
            f"<tr>{cells.format('&nbsp;<b>Gr&uuml;n</b> &lt;1&gt; ')}</tr><tr><td>note</td></tr>"
            f"<TR >{cells.format('')}</TR></TABLE>"
            f"<table><tr></tr><tr>{cells.format('second table')}</tr></table>",
            "<p>no table</p>",
        ],
    }
    header = ["race", "venue", "grid", None, "driver", "team", "finish", "points"]
    results = [
        header,
        [1, "v", 2, 7, " Kim & Co ", "Red", 2, 18],
        [],
        [1, "v", None, None, None, "red ", 0, "x"],
        [1],
        *[[1, "v", 1, 1, "d", 5, "dnf", 1]] * 3,
    ]
    valid_workbook = workbook(
        {"results": results, "notes & more": [[], ["a", "b", "c", 1.5]]}
    )
    workbooks = [
        valid_workbook,
        workbook({"results": results}, inline=True),
        valid_workbook[:-40],
        b"not a workbook",
        None,
    ]
    files = [
        {"file_kind": kind, "file_text": text}
        for kind, texts in texts_by_kind.items()
        for text in [*texts, "", None]
    ]
    files += [
        {"file_kind": "race_workbook", "file_bytes": content} for content in workbooks
    ]
    rows = [
        {"file_id": file_id, "file_name": "same name ä", **file}
        for file_id, file in enumerate(files, start=-2)
    ]
    schema = {
        "file_id": LONG,
        "file_name": TEXT,
        "file_kind": TEXT,
        "file_text": TEXT,
        "file_bytes": pa.binary(),
    }
    return pa.Table.from_pylist(rows, pa.schema(schema))


def _build_tables():
    builders = [
        _flights,
        _airlines,
        _used_cars,
        _raw_cars,
        _shoppers,
        _shop_orders,
        _class_predictions,
        _price_predictions,
        _transitions,
        _posts,
        _word_lists,
        _documents,
        _embeddings,
        _import_files,
    ]
    return {
        builder.__name__[1:]: builder(_DataGenerator(builder.__name__))
        for builder in builders
    }


def write_edge_case_tables(output_dir):
    for name, table in _build_tables().items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir):
    for name, table in _build_tables().items():
        pq.write_table(table.schema.empty_table(), f"{output_dir}/{name}.parquet")
    return str(output_dir)
