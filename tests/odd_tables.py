"""Small standard tables of edge-case rows. All data, including malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from offerloom.sources.tables import SCHEMAS
from tests.support import build_arrow_table, v1_line, v2_line

CLUSTERS = [
    -(2**63),
    -7,
    0,
    1,
    2,
    3,
    5,
    999,
    1000,
    2**40,
    2**63 - 1,
    *[4] * 6,
    *range(20, 50),
]
NAMES = [
    *[None, None, "", " ", "Lamp", "lamp", "LAMP ", "Desk  lamp", "Black set", "null"],
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER L}amp\N{IDEOGRAPHIC SPACE}",
    "\N{ELECTRIC LIGHT BULB} lamp",
    "blac\N{KELVIN SIGN}\x1f\n",
]
PRICES = [
    None,
    None,
    "",
    "12.5",
    "12.50",
    "49.9999",
    "50",
    "007",
    "$5",
    "5\n",
    "1.23456",
    "1" * 13,
]
CODES = [
    "",
    "N/A",
    "0000000",
    *(f"CODE-{number:03}" for number in range(45)),
    "CODE-001 ",
]
URLS = [
    "https://A.test/1",
    "http://a.test:80/",
    "https://www.b.test?q",
    "c.test/x",
    "",
    "x://",
]
NODES = [
    "<https://A.test/1>",
    "<http://open",
    "<HTTP://a>",
    "",
    *(f"_:n{n}" for n in range(60)),
]
TITLE_WORDS = [
    "Alpha",
    "alpha",
    "beta",
    "gamma-2",
    "delta",
    "X9",
    "\N{KELVIN SIGN}it",
    "set",
]
SPECS = [
    None,
    "",
    "{}",
    "[1]",
    '{"a',
    '{"a.b":"","A":"\\"x\\""}',
    '{"a.b":"1","n":1,"z":null}',
]
SENTENCES = [
    *[
        "1",
        "pn1=1",
        "pn1=2",
        "pp1=1",
        "pn10=1&pn1=2",
        "pp1=2 & pn1=1",
        "pn1=1&pn1=1",
        "pp2=1",
    ],
    *[
        "pn1=1&pn1=2",
        "pn9=1",
        "pn1=3&pp1=1&pn10=2",
        "",
        " 1",
        "1&pn1=1",
        "pn1=01",
        "pn1=1\n",
    ],
]
DEFINITIONS = [
    "pn1=1:0.5;pn1=2:0.25; pn1=3:0.25;\N{NO-BREAK SPACE}pn10=1:1;pn10=2:3",
    "pp1=1:0.333333;pp1=2:0.333333;pp1=3:0.333333;pp2=1:0;pp2=2:0.0;",
    "pn1=1:0.9;;pn1=5:0,1;pn2=2:1 ;PN3=1:1;pn4=0:1;pn5=1:12.5;pn6=1:0.9999989",
    "",
    None,
]
MALFORMED_LINES = [
    "",
    " \t",
    "\N{IDEOGRAPHIC SPACE}\x1c",
    "null",
    "[]",
    "{}",
    "7",
    "{'id': 1}",
    '{"a',
]
INVALID_IDS = [
    None,
    "",
    "x",
    "1.0",
    1.5,
    12.0,
    True,
    2**63,
    str(-(2**63) - 1),
    [1],
    {"a": 1},
    "+",
]
INVALID_LISTS = [
    None,
    0,
    "",
    "[]",
    {},
    {"/a": "b"},
    [None],
    [[]],
    ["x"],
    [{"/a": "b"}, 5, {}],
]


def write_empty_tables(output_dir):
    return _write_tables(output_dir, dict.fromkeys(SCHEMAS, []))


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    pick = rng.choice
    url_node_pairs = rng.sample([(url, node) for url in URLS for node in NODES], 90)
    offer_keys = [
        (3 * index - 9, *pair) for index, pair in enumerate(url_node_pairs[:70])
    ]
    offers = [
        {
            "offer_key": pick([2**50, 0, 0, *rng.sample(range(-9, 210, 3), 30)]),
            "cluster_id": pick(CLUSTERS),
            "p_name": pick(NAMES),
            "p_price": pick(PRICES),
            "p_pricecurrency": pick([None, "", "USD", "usd"]),
            "p_brand": pick([None, None, "", "Acme", "ACME"]),
            "p_sku": pick([None, pick(CODES)]),
        }
        for _ in range(130)
    ]
    catalog = [
        {
            "id": offer_id,
            "cluster_id": pick(CLUSTERS),
            "category": pick([None, "", "Home", "Tools"]),
            "title": pick([pick(NAMES), *[" ".join(rng.sample(TITLE_WORDS, 6))] * 3]),
            "description": pick([None, "", "long \N{ELECTRIC LIGHT BULB}\n" * 6000]),
            "brand": pick([None, "", "Acme"]),
            "price": pick(PRICES),
            "keyvaluepairs": pick(SPECS),
        }
        for offer_id in range(-3, 70)
    ]
    identifiers = [
        (rng.randrange(-3, 80), pick(["/sku", "/mpn"]), pick(CODES)) for _ in range(80)
    ]
    attrs = ["p_name", "p_price"]
    tagged_values = [
        (
            pick("abz"),
            pick(CLUSTERS[:8]),
            pick([*attrs * 4, "p_sku"]),
            pick(["", "x"]),
            sentence,
        )
        for sentence in SENTENCES * 12
    ]
    reviews = [
        (
            n,
            offer["cluster_id"],
            attr,
            offer[attr] or "",
            pick([None, True, False]),
            _random_timestamp(rng),
        )
        for n, (offer, attr) in enumerate(
            (pick(offers), pick(attrs)) for _ in range(120)
        )
    ]
    tables = {
        "offer_lines_v1": _build_delivery_rows(
            rng, _generate_v1_lines(rng, url_node_pairs[50:])
        ),
        "offer_lines_v2": _build_delivery_rows(rng, _generate_v2_lines(rng)),
        "offers": offers + offers[:15],
        "offer_keys": offer_keys,
        "catalog_offers": catalog,
        "catalog_identifiers": identifiers + identifiers[:3],
        "dictionary_texts": [
            (sign * (index + 1), name, pick(attrs), text)
            for name, sign in (("a", 1), ("b", -1))
            for index, text in enumerate(DEFINITIONS)
        ],
        "tagged_values": tagged_values + tagged_values[:20],
        "value_reviews": reviews + reviews[:10],
        "pair_labels": [
            (label_id, rng.randrange(75), rng.randrange(75), pick([None, True, False]))
            for label_id in range(-5, 60)
        ],
    }
    return _write_tables(output_dir, tables)


def _generate_v1_lines(rng, url_node_pairs):
    pick = rng.choice

    def make_objects():
        keys = ["/name", "/name", "/price", "/Name", "name", "/gtin13", "/sku", ""]
        values = [
            None,
            "[",
            "[]",
            "[Acme",
            " x ",
            *(f"[{name}]" for name in NAMES[2:] * 2),
        ]
        return [
            {pick(keys): pick(values) for _ in range(pick([0, 1, 2]))} for _ in range(3)
        ]

    def make_line():
        url, node = pick(url_node_pairs)
        cluster = pick(CLUSTERS)
        fields = {"url": url, "nodeID": node, pick(["extra", "URL"]): pick(INVALID_IDS)}
        list_fields = {
            "identifiers": make_objects(),
            "schema.org_properties": make_objects(),
        }
        return v1_line(
            cluster=pick([cluster, f"{cluster:+05}"]), fields=fields | list_fields
        )

    return [
        *(make_line() for _ in range(90)),
        *(v1_line(cluster=invalid_id) for invalid_id in INVALID_IDS),
        *(
            v1_line(fields={"identifiers": invalid_list})
            for invalid_list in INVALID_LISTS
        ),
        v1_line(cluster="x", fields={"schema.org_properties": 1}),
        v1_line(without="nodeID", fields={"nodeid": "_:n1", "url": None}),
        v1_line() + v1_line(),
        f"[{v1_line()}]",
    ]


def _generate_v2_lines(rng):
    pick = rng.choice
    id_types = ["/sku", "/mpn", ""]
    values = [
        "[a, b]",
        "[a,b]",
        "[c, ]",
        "abc",
        "",
        "x",
        "[]",
        "[, ]",
        "[ d]",
        "[e]",
        "[f]",
        None,
    ]

    def make_line():
        offer_id = rng.randrange(50, 90)
        return v2_line(
            pick([offer_id, f"00{offer_id}"]),
            title=pick(NAMES),
            price=pick(PRICES),
            keyValuePairs=pick([None, {}, {"b": None, "a.'": '"'}]),
            identifiers=[
                {pick(id_types): pick(values)} for _ in range(pick([0, 1, 2]))
            ],
        )

    return [
        *(make_line() for _ in range(90)),
        *(v2_line(invalid_id) for invalid_id in INVALID_IDS),
        *(v2_line(identifiers=invalid_list) for invalid_list in INVALID_LISTS),
        v2_line(without="title", Title="x"),
        v2_line(None, without="keyValuePairs"),
    ]


def _build_delivery_rows(rng, texts):
    """Build rows with sparse line numbers starting below zero. File names don't sort in line order."""
    clean_lines = texts[:8]
    mixed_lines = texts + MALFORMED_LINES
    rng.shuffle(mixed_lines)
    return [
        (
            index**2 - 4,
            f"part {9 - index // 4}=%.gz",
            rng.choice([None, _random_timestamp(rng)]),
            text,
        )
        for index, text in enumerate(clean_lines + mixed_lines)
    ]


def _random_timestamp(rng):
    return datetime(2024, 3, 1, 23, 59) + timedelta(minutes=rng.randrange(3))


def _write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            build_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
