"""Synthetic retail tables that cover edge cases. All ids, texts and malformed lines are made up."""

import random
from datetime import date, datetime, time, timedelta

from shelfwise.functions.tower_network import layer_shapes
from shelfwise.operators.features import RANKER_FEATURES

NAN, INFINITY = float("nan"), float("inf")
AS_OF = datetime(2020, 9, 8)

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_IDS = ["", " ", "007", "7", "all", "A", "a", "a,b", "\uff5e", "\U0001f600"]
ARTICLES = [*EDGE_CASE_IDS, *[f"{number:04d}" for number in range(110)]]
CUSTOMERS = [*EDGE_CASE_IDS, *[f"c{number}" for number in range(50)]]
AGES = [
    None,
    NAN,
    -3.0,
    0.0,
    0.5,
    25.0,
    25.5,
    35.0,
    35.0001,
    55.0001,
    100.0,
    100.5,
    19.0,
    31.0,
    40.0,
]
PRODUCT_TYPES = [
    None,
    "",
    "unknown",
    "unk",
    "T-shirt",
    "t-shirt ",
    "Dress",
    "Dress dress",
    "Café apron",
    "藍染 wrap",
    "x",
]
COLOURS = [None, "", "Black", "BLACK", "Écru", "Pale\xa0blue", "No_2 ½½"]
SECTIONS = [None, "", "Basics", "basics", "Große Linie", "Black label"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    purchases = _purchases(rng)
    return {
        "purchases": purchases,
        "articles": _make_articles(rng),
        "customer_profiles": [
            (customer, AGES[i % len(AGES)])
            for i, customer in enumerate(CUSTOMERS)
            if i % 7 != 3
        ]
        + [("never bought", 50.0)],
        "export_lines": _make_export_lines(),
        "api_requests": _make_requests(rng, purchases),
        "candidate_feeds": _make_feeds(rng),
        "served_lists": _make_served_lists(rng),
        "article_vectors": _vectors(rng, [*ARTICLES, "uncatalogued"]),
        "customer_vectors": _vectors(rng, [*CUSTOMERS[:25], "stranger"]),
        "ranker_nodes": _make_ranker_nodes(rng),
        "tower_units": _tower_units_strategy(rng),
        "segment_centres": [
            (9, 0.0, 0.0, 0.0, 0.0, 0.0),
            (2, 0.0, 0.0, 0.0, 0.0, 0.0),
            (0, 2.0, 2.0, -0.5, 0.0, -1.0),
            (1, -0.5, -0.5, 0.0, 1.0, 1.0),
            (3, 0.5, 0.5, -0.2, -0.5, -0.5),
            (5, -0.4, -0.4, 0.0, -0.5, 0.6),
            (7, 99.0, 99.0, 99.0, 99.0, 99.0),
        ],
    }


def _purchases(rng: random.Random) -> list[tuple]:
    training_days = [
        date(2020, 8, 31) - timedelta(days_ago)
        for days_ago in (0, 0, 1, 5, 14, 27, 28, 29, 60, 300)
    ]
    later_days = [date(2020, 9, day) for day in (1, 4, 7, 8, 8, 15, 22)]
    article_pool = [*ARTICLES[:100], *ARTICLES[:12] * 4, "uncatalogued"]
    rows = []
    for i, customer in enumerate(CUSTOMERS):
        for days, n in (
            (training_days, [0, 1, 2, 3, 5, 6, 15, 16, 30, 31, 70][i % 11]),
            (later_days, [4, 0, 9, 1, 35][i % 5]),
        ):
            rows += [
                (rng.choice(days), customer, rng.choice(article_pool)) for _ in range(n)
            ]
    rows += [(date(2020, 8, 30), "thrice", "007")] * 3 + [
        (date(2020, 9, 9), "thrice", "007")
    ]
    rows += [
        (date(2011, 1, 1), "long ago", "0001"),
        (date(2020, 8, 31), "off catalog", "uncatalogued"),
    ]
    rows += [
        (None, "undated", "7"),
        (date(2020, 8, 31), None, "0105"),
        (date(2020, 9, 30), "empty handed", None),
    ]
    arrival_times = [time(9), time(23, 56), time(23, 57), time(23, 59, 59)]
    return [
        (
            *row,
            datetime.combine(row[0] or date(2020, 9, 7), rng.choice(arrival_times))
            + timedelta(rng.choice([0, 0, 0, 7])),
        )
        for row in rows
    ]


def _make_articles(rng: random.Random) -> list[tuple]:
    rows = [
        (article, rng.choice(PRODUCT_TYPES), rng.choice(COLOURS), rng.choice(SECTIONS))
        for article in ARTICLES[:58]
    ]
    rows += [
        (ARTICLES[58], None, None, None),
        (ARTICLES[59], "soft dress " * 2000, "Black", None),
    ]
    return rows + [(article, "Dress", "Black", "Basics") for article in ARTICLES[60:]]


def _make_export_lines() -> list[tuple]:
    lines = {
        "purchases": [
            "2020-09-23,header,look-alike",
            *["2020-09-23,c1,007"] * 2,
            '"2020-09-23 23:59:59","c ""1""","a,b"',
            '2020-02-29, c1 ,"two\nlines"',
            "2020-09-23,\u2028#\\,\x00\uffff",
            *[
                f"{day},c1,7"
                for day in (
                    "2021-02-29",
                    "2020-9-3",
                    "2020-09-23 24:00:00",
                    "2020-09-23T10:00:00",
                    "",
                )
            ],
            *[
                f"{day},c1,7"
                for day in (
                    " 2020-09-23",
                    "２０２０-09-23",
                    "0000-01-01",
                    "1582-10-10",
                    '"2020-09-23\n"',
                )
            ],
            *[
                "2020-09-23,,7",
                '2020-09-23,c1,""',
                "soon,,",
                ",,",
                " ",
                "2020-09-23,c1",
                "2020-09-23,c1,7,",
            ],
            *[
                '2020-09-23,c1,"7',
                '2020-09-23,c"1,7',
                '2020-09-23,"c1"x,7',
                '2020-09-23, "c1",7',
                None,
                "",
            ],
        ],
        "articles": [
            "article_id,product_type_name,colour_group_name,section_name",
            *[
                "0100,Dress,Black,Basics",
                "0101,Dress,Black,basics",
                '0102,Dress,"",',
                "0048,,,",
                "0103,Cape,Red,X",
            ],
            *[
                "0103,Dress,Black,Basics",
                '0103,"Cut off',
                '"new, odd","13""", Red ,null',
                ",Dress,Black,Basics",
            ],
            'long,"' + 'word, ""quoted"" ' * 3000 + '",Red,X',
        ],
        "customers": [
            "customer_id,age",
            *[
                f"new{i},{age}"
                for i, age in enumerate(
                    [
                        "",
                        '""',
                        "NaN",
                        "nan",
                        "-0.50",
                        "1e3",
                        "+5",
                        "5.",
                        ".5",
                        " 5",
                        "٥",
                    ]
                )
            ],
            *["c1,20", "c1,", "c1,old", " ,NaN", "c2,19.000", ",30", "c4", "c4,1,2"],
        ],
        "returns": ["t_dat,customer_id,article_id", "2020-09-23,c1,7"],
    }
    rows = [
        (name, f"{name}.csv", line_number, text)
        for name, texts in lines.items()
        for line_number, text in enumerate(texts, 1)
    ]
    rows = [(line_id, *row) for line_id, row in enumerate(rows)]
    return rows + rows[::4]


def _make_requests(rng: random.Random, purchases: list[tuple]) -> list[tuple]:
    sizes = [None, None, None, -1, 0, 1, 2, 12, 50, 51, 100, 2**31 - 1]
    customer_pool = [*CUSTOMERS, None, "stranger"]
    rows = [
        (
            AS_OF + timedelta(seconds=rng.randrange(900)),
            rng.choice(
                [
                    "recommend",
                    "recommend",
                    "recommend_batch",
                    "similar",
                    "popular",
                    "health",
                    "Recommend",
                ]
            ),
            rng.choice(customer_pool),
            rng.choice([None, [], [None], rng.choices(customer_pool, k=20)]),
            rng.choice([*ARTICLES, None, "uncatalogued"]),
            rng.choice(
                [None, "all", "18-25", "26-35", "46-55", "55+", "55+ ", "36–45"]
            ),
            rng.choice(sizes),
        )
        for _ in range(250)
    ]
    # Add request bursts around purchases (which arrive just before midnight), at exact multiples of the cached list's TTL.
    for _, customer, _, received_at in rng.sample(purchases, 12):
        offsets = [
            timedelta(
                seconds=60 * rng.randrange(-12, 15), microseconds=rng.choice([0, 0, -1])
            )
            for _ in range(25)
        ]
        rows += [
            (
                received_at + offset,
                "recommend",
                customer,
                None,
                None,
                None,
                rng.choice([None, 12, 5]),
            )
            for offset in offsets
        ]
    rng.shuffle(rows)
    rows = [(request_id, *row) for request_id, row in enumerate(rows, -3)]
    return rows + rows[::5]


def _make_feeds(rng: random.Random) -> list[tuple]:
    sources = [
        "als",
        "two_tower",
        "recency",
        "content",
        "popularity",
        "editorial",
        "ALS",
        "",
    ]
    scores = [None, NAN, -0.5, 0.0, 0.25, 0.25, 0.9, 3.0]
    rows = [
        (
            customer,
            rng.choice(sources),
            rng.randrange(-1, 25),
            rng.choice([*ARTICLES, None, "uncatalogued"]),
            rng.choice(scores),
        )
        for i, customer in enumerate([*CUSTOMERS[:30], "stranger"])
        for _ in range([1, 12, 16, 40, 400][i % 5])
    ]
    return [*rows, *rows[::9], ("c1", "als", 2**31 - 1, "0109", 1.0)]


def _make_served_lists(rng: random.Random) -> list[tuple]:
    ages_seconds = [-5, 0, 0.5, 1, 180, 180, 240, 299.999999, 300, 90_000]
    article_pool = [*ARTICLES[:40], None, "uncatalogued"]
    rows = [
        (
            rng.choice(["live", "live", "lookalike"]),
            rng.choice([*CUSTOMERS, "stranger", "undated"]),
            rng.choice([12, 12, 12, 5, 0, -2, 400]),
            AS_OF - timedelta(seconds=rng.choice(ages_seconds)),
            rng.choice(
                [
                    None,
                    [],
                    [None],
                    *[
                        rng.choices(article_pool, k=length)
                        for length in (3, 12, 12, 12, 45)
                    ],
                ]
            ),
        )
        for _ in range(220)
    ]
    return [
        (list_id, *row)
        for list_id, row in enumerate([*rows, ("silent", "stranger", 12, AS_OF, None)])
    ]


def _vectors(rng: random.Random, ids: list[str]) -> list[tuple]:
    def random_vector() -> list[float]:
        return [rng.gauss(0.02, 0.12) for _ in range(64)]

    duplicate = random_vector()
    edge_cases = [
        None,
        [],
        random_vector()[:32],
        random_vector() + [1.0],
        [0.0] * 64,
        [0.0] * 64,
        duplicate,
        duplicate,
        duplicate,
    ]
    edge_cases += [
        [invalid_value, *random_vector()[1:]]
        for invalid_value in (NAN, INFINITY, -INFINITY, None)
    ]
    embeddings = edge_cases + [random_vector() for _ in ids[len(edge_cases) :]]
    rng.shuffle(embeddings)
    return list(zip(ids, embeddings))


def _make_ranker_nodes(rng: random.Random) -> list[tuple]:
    ids = iter(rng.sample(range(10**12), 2000))
    nodes = []

    def build_subtree(tree: int, depth: int, levels: int) -> int:
        node_id, is_leaf = next(ids), levels == 0
        children = (
            (-1, -1)
            if is_leaf
            else (
                build_subtree(tree, depth + 1, levels - 1),
                build_subtree(tree, depth + 1, levels // 2),
            )
        )
        feature = rng.choice([*RANKER_FEATURES[1:], "AGE", "recency_score", ""])
        nodes.append(
            (
                node_id,
                tree,
                depth,
                is_leaf,
                feature,
                rng.choice([-1.0, 0.0, 0.25, 3.0]),
                *children,
                rng.randrange(-8, 9) / 64,
            )
        )
        return node_id

    for tree, levels in enumerate([0, 1, 3, 5, 12]):
        build_subtree(10 * tree, 0, levels)
    return nodes


def _tower_units_strategy(rng: random.Random) -> list[tuple]:
    units = [
        (
            tower,
            layer,
            unit + 1,
            [rng.gauss(0, 0.1) for _ in range(n_inputs)],
            rng.gauss(0, 0.1),
        )
        for tower, shapes in layer_shapes(64).items()
        for layer, (n_units, n_inputs) in enumerate(shapes, 1)
        for unit in range(n_units)
    ]
    rng.shuffle(units)
    return [(unit_id, *unit) for unit_id, unit in enumerate(units)]
