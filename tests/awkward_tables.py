"""Small edge-case input tables, skewed so that one client accounts for a third of the purchases.

All values, including the malformed lines, are synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import add_parquet_file, block, make_location, make_purchase

NAN, INFINITY = float("nan"), float("inf")

COMMON_PRODUCT_NAMES = [f"item {letter}" for letter in "abcdefghijklmn"]
EDGE_CASE_PRODUCT_NAMES = [
    *(
        None,
        "",
        " ",
        "null",
        "#1",
        "Item A",
        " item  a ",
        "item\N{NO-BREAK SPACE}a",
        "item a x200",
    ),
    *(
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "x" * 3000,
    ),
    *(
        '12" pan',
        '"',
        "pots, pans",
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
    ),
    # These two sort in opposite orders by code point and by UTF-16 code unit.
    *("\N{FULLWIDTH TILDE}", "\N{SHOPPING TROLLEY}"),
]
COMMON_CATEGORIES = [f"aisle {number}" for number in range(11)]
EDGE_CASE_CATEGORIES = [None, "", "Aisle 1", "aisle 1 ", 'odds, "ends"', "NA"]
EDGE_CASE_PRICES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -1.0,
    0.004,
    0.01,
    1 / 3,
    1e-7,
    99_999.5,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "1583496000000",
        "2020-03-06T12:00:00+03:00",
        "2020-03-06 12:00:00.000Z",
    ),
    *(
        "2020-13-06T12:00:00.000Z",
        "2020-02-30T12:00:00.000Z",
        "2020-03-06T24:00:00.000Z",
    ),
    *("2020-03-06T23:59:60.000Z", "2020-03-06T25:00:00.000Z 2020-03-06T12:00:00.000Z"),
    *(
        " 2020-03-06T12:00:00.000Z",
        "2020-03-06T12:00:00.000123+03:00",
        "2020-03-06T12:00:00.000",
    ),
    *(
        "2020-03-06T12:00:00.000+18:00",
        "2020-03-06T12:00:00.000+18:01",
        "2020-03-06T12:00:00.000-03:60",
    ),
    *(
        "2020-02-29T00:00:00.000-00:30",
        "1969-12-31T23:58:59.999Z",
        "2036-02-07T06:28:16.000+05:45",
    ),
    *(
        "0000-01-01T12:00:00.000Z",
        "0001-01-01T12:00:00.000",
        "1582-10-10T12:00:00.000",
        "9999-12-31T23:59:59.999",
    ),
    # In New York, the first local time falls in a DST gap and the second in a DST overlap.
    *("2020-03-08T02:30:00.000-05:00", "2020-11-01T01:30:00.000-04:00"),
]
HOT_CLIENT_IP = "10.1.2.3"
COMMON_CLIENT_IPS = [
    *(f"10.1.2.{host}" for host in (0, 4, 63, 64, 127, 128, 255)),
    *(f"192.168.{subnet}.9" for subnet in range(14)),
    *(
        "10.1.3.0",
        "10.0.255.255",
        "10.200.0.1",
        "9.255.255.255",
        "11.0.0.0",
        "0.0.0.0",
        "255.255.255.255",
    ),
    *(
        "127.255.255.255",
        "128.0.0.0",
        "172.16.0.5",
        "172.16.0.6",
        "172.16.1.1",
        "172.16.2.1",
        "172.16.3.1",
    ),
]
EDGE_CASE_CLIENT_IPS = [
    *(
        None,
        "",
        "unknown",
        "010.001.002.003",
        "10.1.2",
        "10.1.2.3.4",
        "10.1.2.256",
        "0010.1.2.3",
        "::1",
    ),
    *(
        " 10.1.2.3",
        "10.1.2.3\n",
        "+10.1.2.3",
        "10.1.2.3:80",
        "10.1.2.3/32",
        "10.1.2.\N{FULLWIDTH DIGIT THREE}",
    ),
]

LOCATIONS = [
    make_location(1, "Arden", "Ash", zone="America/New_York"),
    make_location(2, "Arden", "Ash", zone="Asia/Kathmandu"),
    make_location(3, "Brill, Union of", None, zone="Australia/Adelaide"),
    make_location(4, "Brill, Union of", "", zone="UTC"),
    make_location(5, "ARDEN", 'The "Docks"', zone="europe/berlin"),
    make_location(6, " ", continent=None, zone="+03:00"),
    make_location(7, None),
    make_location(8, ""),
    *(
        make_location(20 + number, f"Isle {number}", continent="", zone="Nowhere/Unset")
        for number in range(12)
    ),
]
BLOCKS = [
    block("0.0.0.0/0", None, latitude=0.0, longitude=0.0),
    block("10.0.0.0/8", 1, registered=3, latitude=-0.5, longitude=180.0),
    *[
        block(
            "10.1.0.0/16", 3, registered=4, proxy=True, latitude=90.0, longitude=-180.0
        )
    ]
    * 2,
    block(
        "010.001.000.000/16",
        2,
        registered=8,
        proxy=None,
        satellite=True,
        latitude=90.5,
        longitude=0.0,
    ),
    block("10.1.0.0/20", 5, latitude=NAN, longitude=1.0),
    block("10.1.0.0/21", 1, registered=999, latitude=-0.1, longitude=180.0),
    *(
        block("10.1.2.0/26", 4),
        block("10.1.2.64/26", 3),
        block("10.1.2.3/32", 7),
        block("10.1.2.3/24", 1),
    ),
    *(
        block("127.255.255.254/31", 6),
        block("128.0.0.0/09", 6),
        block("255.255.255.255/32", 2),
    ),
    *(block("172.16.0.0/30", 3), block("172.16.0.7/32", 1), block("172.16.0.8/29", 2)),
    *(
        block("172.16.1.0/24", 8),
        block("172.16.2.0/24", 999),
        block("172.16.3.0/24", None),
    ),
    *(block(f"192.168.{number}.0/24", 20 + number) for number in range(12)),
    *(
        block(text, 1)
        for text in (None, "", " ", "network", "10.1.2.0", "10.1.2.0/", "10.1.2.0/33")
    ),
    *(
        block(text, 1)
        for text in ("10.1.2.0/024", " 10.1.2.0/24", "10.1.2/24", "2001:db8::/32")
    ),
]

MALFORMED_PURCHASE_LINES = [
    *(
        "",
        "   ",
        "\t",
        "heartbeat",
        ",,,,",
        "#lamp,home",
        "lamp;home;5;2020-03-06T12:00:00.000Z;10.1.2.3",
    ),
    "product_name,product_category,product_price,tstmp,client_ip",
    "2020-03-01T00:00:00.000Z lamp,home,5,2020-03-06T12:00:00.000Z,10.1.2.3",
    "lamp,home,5,2020-03-06T12:00:00.000Z,10.1.2.3" + ",extra" * 21_000,
    '"","",5,"2020-03-06T12:00:00.000Z","10.1.2.3"',
    *(
        f"lamp,home,{price},2020-03-06T12:00:00.000Z,10.1.2.3"
        for price in (
            "5.",
            ".5",
            "+5",
            "-5.1E2",
            "1e999",
            "n/a",
            "$5",
            '"5,1"',
            "5,1",
            " 5",
            "5d",
            "0x10",
            ".",
        )
    ),
    'lamp,home,"1,250",2020-03-06T12:00:00.000Z,10.1.2.3',
    "lamp,home,$5,2020-03-06T12:00:00.000Z, 10.1.2.3:80,app,2",
    "lamp,home,5,2020-03-06T12:00:00.000Z,10.1.2.3,home,6,2020-03-06T12:00:01.000Z,10.1.2.3",
]
BLOCK_LINES = [
    *["network,geoname_id,registered_country_geoname_id", "", "  "] * 2,
    "10.0.0.0/8,1,3,,0,1,00501,-0.5,180,1000",
    *["10.1.0.0/16,2,,,TRUE,False,Q1 1,1e1,n/a,NaN,extra", "10.1.0.0/16,4,,,yes,2"] * 2,
    *(
        "10.1.0.0/20,5",
        "10.1.0.0/20,n/a",
        "0.0.0.0/0",
        "10.1.2.0/26, 4",
        "10.1.2.64/26,3.0",
    ),
    *(
        "192.168.0.0/17,+21",
        "172.16.0.0/12,99999999999999999999",
        ",1",
        " ,1",
        '"10.9.0.0/16","1"',
        "bad,1",
    ),
]
LOCATION_LINES = [
    *(
        "geoname_id,locale_code,continent_code",
        "",
        "n/a,en,NA,Mainland,AR,Arden",
        ",en,NA,Mainland,AR,Arden",
    ),
    "1,en,NA,Mainland,AR,Arden,01,,Ash,007,America/New_York,0",
    *(
        "2,en,NA,Mainland,AR,Arden,,,Ash,,,true,extra",
        "2,en,NA,Mainland,AR,New Arden,,,Ash,,,unset",
    ),
    *['4,en,NA,Mainland,BR,"Brill, Union of",,,""'] * 2,
    *(
        '5,en,NA,Mainland,AR,ARDEN,,,"The ""Docks"""',
        "7,en",
        "8",
        "21,en,,,, Isle 1 ",
        "500,en,,,,Newland",
    ),
]


def purchases(count: int = 900, seed: int = 1) -> list[tuple]:
    """Generate purchases on five-minute boundaries to produce timestamp ties and exact 10- or 30-minute gaps."""
    rng = random.Random(seed)

    def sample_value(common_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.2 else common_values)

    def sample_timestamp() -> datetime:
        day_offset = timedelta(days=rng.choice([0, 1, 2, 4, 5, 6, 7, 8]))
        time_offset = timedelta(
            minutes=5 * rng.randrange(48), milliseconds=rng.choice([0, 0, 0, 1])
        )
        return datetime(2020, 3, 5, 23) + day_offset + time_offset

    rows = [
        make_purchase(
            sample_value(COMMON_PRODUCT_NAMES, EDGE_CASE_PRODUCT_NAMES),
            sample_value(COMMON_CATEGORIES, EDGE_CASE_CATEGORIES),
            sample_value([round(rng.uniform(5, 50), 2)], EDGE_CASE_PRICES),
            sample_value([sample_timestamp()], EDGE_CASE_TIMESTAMPS),
            (
                HOT_CLIENT_IP
                if index % 3 == 0
                else sample_value(COMMON_CLIENT_IPS, EDGE_CASE_CLIENT_IPS)
            ),
        )
        for index in range(count)
    ]
    rows += [*rng.sample(rows, count // 10), *[(None,) * 5] * 2]
    rng.shuffle(rows)
    return rows


def purchase_lines(seed: int = 2) -> list[tuple]:
    """Generate raw purchase CSV lines, including malformed lines and both early and late arrival times."""
    rng = random.Random(seed)
    lines = [
        line
        for row in purchases(400, seed)
        if len((line := _to_csv_line(row)).splitlines()) == 1
    ]
    lines += MALFORMED_PURCHASE_LINES
    rng.shuffle(lines)
    return [
        (
            7 * index,
            datetime(2020, 3, 6)
            + timedelta(microseconds=rng.randrange(8 * 86_400_000_000)),
            line,
        )
        for index, line in enumerate(lines)
    ]


def build_all_tables() -> dict[str, list[tuple]]:
    """Return the rows of all six input tables, keyed by table name."""
    return {
        "purchases": purchases(),
        "purchase_lines": purchase_lines(),
        "geo_blocks": BLOCKS,
        "geo_block_lines": list(enumerate(BLOCK_LINES)),
        "geo_locations": LOCATIONS,
        "geo_location_lines": list(enumerate(LOCATION_LINES)),
    }


def write_tables(data_dir: Path, num_files: int = 2) -> None:
    """Write all six input tables, splitting each across ``num_files`` Parquet files."""
    for name, rows in build_all_tables().items():
        for file_index in range(num_files):
            add_parquet_file(data_dir, name, rows[file_index::num_files])


def _to_csv_line(row: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(["NaN" if value != value else value for value in row])
    return buffer.getvalue().removesuffix("\r\n")
