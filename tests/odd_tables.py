"""Small edge-case tables, each skewed so that one hot key holds about a third of the rows.

All companies, reports, labels and model replies are synthetic, and many are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta

NBSP, WIDE_SPACE, ZERO_WIDTH, BOM, EMOJI = map(
    chr, (0xA0, 0x3000, 0x200B, 0xFEFF, 0x1F4C8)
)
YEARS = (2019, 2020, 2021, 2023)
FIGURES = ("1,200", "11,200", "350", "0", "7.5", "42")
SEGMENTS = ("Autumn Goods", "Harbor Freight", "Column Labs", "Retail")
VALUE_VARIANTS = (
    *FIGURES,
    *SEGMENTS,
    *(
        "1200",
        "$1,200 million",
        "1.2 billion",
        "1.2",
        "1_200",
        "1.2e3",
        "350 thousand",
        "(350)",
        "-350",
        "$(42) bn",
    ),
    *(
        "-0",
        "inf",
        "NaN",
        "5%",
        "1d",
        "42 millions",
        "42 million\nor so",
        "7.5 Million\r\n",
        f"{NBSP}350{WIDE_SPACE}",
    ),
    *("None", " null ", "", "$", "million"),
    *("RETAIL", "retail ", "Retial", f"R{EMOJI}tail", 'the "Retail", unit', "a\rb"),
)
VARIABLES = (
    "Total Revenues",
    "Net Income",
    "Business Segment",
    "Loud",
    "Nowhere",
    "Anything",
)
TICKERS = (
    "HOT",
    "HOT-B",
    "BARE",
    "PART",
    "LONG",
    "ZERO",
    "MUTE",
    "TEST",
    "#TAG",
    "GONE",
)


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(
        2024,
        3,
        rng.choice((1, 10, 10, 14, 15, 15, 20)),
        rng.choice((0, 2)),
        rng.choice((0, 0, 10, 59)),
    )


def _random_ticker(rng: random.Random) -> str:
    return "HOT" if rng.random() < 0.3 else rng.choice(TICKERS)


def _case(rng: random.Random) -> tuple:
    if rng.random() < 1 / 3:
        return "HOT", 2020, "Total Revenues"
    return (
        _random_ticker(rng),
        rng.choice(YEARS),
        rng.choice(VARIABLES[:3] * 3 + VARIABLES + ("net income", "")),
    )


def _random_section(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(
            (
                None,
                "",
                f" \t{NBSP}",
                "Not applicable.",
                "x" * 199 + "\n",
                EMOJI * 199,
                EMOJI * 200,
            )
        )
    words = []
    length = rng.choice((60, 120, 500, 501, 900, 901, 950, 3400))
    while len(words) < length:
        figure = rng.choice(FIGURES)
        segment = rng.choice(SEGMENTS)
        filler = (
            "plant ships rose fell {0} 100%s Größe infinite cost (net) plan".split()
        )
        words += rng.choices(filler, k=rng.randrange(200))
        words += rng.choice(
            (
                f"Total revenues were ${figure} million.",
                f"TOTAL REVENUES {figure};",
                f"Net income was -${figure}.",
                f"Net income was ${figure}bn",
                f"The {segment} segment, EPS{ZERO_WIDTH} aside,",
            )
        ).split()
    separators = rng.choices(
        (" ", "  ", "\r\n", NBSP, "\x1c", f" {WIDE_SPACE}"),
        (50, 1, 1, 1, 1, 1),
        k=length,
    )
    return "".join(separator + word for separator, word in zip(separators, words))


def _random_vector(rng: random.Random) -> list | None:
    valid = [rng.gauss(0, 1) for _ in range(64)]
    invalid = (
        None,
        [],
        valid[:63],
        [0.0] * 64,
        [None, *valid[1:]],
        [*valid[1:], float("nan")],
        [float("-inf")] * 64,
    )
    return rng.choices((valid, [0.5, -0.25] * 32, rng.choice(invalid)), (5, 3, 2))[0]


def _random_filings(rng: random.Random) -> list[dict]:
    ciks = (
        "7",
        "0000000042",
        f"{NBSP}42 ",
        "42",
        "00099",
        "12345678901",
        "0",
        "0000000000",
        "88",
        "",
        None,
    )
    rows = []
    for i in range(64):
        sections = {
            name: _random_section(rng)
            for name in (
                "section_1",
                "section_2",
                "section_7",
                "section_7a",
                "section_8",
            )
        }
        if i % 7 == 0:
            sections["section_8"] = sections["section_7"]
        if len(sections["section_8"] or "") > 3000 and i % 7:
            sections[
                "section_8"
            ] += f". Total revenues were ${FIGURES[i % 5]} bn in FISCAL{NBSP}2018."
        rows.append(
            {
                "filing_id": (i - 8) * 3_000_000_001,
                "filename": rng.choice(("a.htm", None)),
                "cik": "0000000007" if i % 3 == 0 else rng.choice(ciks),
                "year": rng.choice(YEARS),
                "split": rng.choice(("train",) * 10 + ("test", "Train")),
                "landed_at": _random_timestamp(rng),
                **sections,
            }
        )
    for filing_id, (cik, split) in enumerate((("55", "train"), ("66", "test")), 1):
        rows.append(
            {
                "filing_id": filing_id,
                "cik": cik,
                "year": 2020,
                "split": split,
                "landed_at": _random_timestamp(rng),
            }
        )
    return rows


def _random_catalog(rng: random.Random) -> list[tuple]:
    def random_embedding() -> list[float]:
        return [rng.gauss(0, 2) for _ in range(64)]

    financial_sections = ["section_7", None, "section_8"]
    return [
        (
            "Total Revenues",
            "total revenues",
            financial_sections,
            ["total revenue"] * 2,
            r"revenues were \$([0-9,.]+) ",
            random_embedding(),
        ),
        (
            "Net Income",
            "net income",
            financial_sections,
            [None, "net income"],
            r"income was (-?\$[0-9,]+(?:bn)?)",
            random_embedding(),
        ),
        (
            "Business Segment",
            "segment",
            ["section_1"],
            [],
            r"The ([A-Z]\w+(?: [A-Z]\w+)?) segment",
            [0.0] * 64,
        ),
        (
            "Loud",
            "???",
            ["section_7A"],
            ["EPS"],
            r"(Column) Labs segment",
            random_embedding()[:10],
        ),
        ("Nowhere", None, ["section_7a"], ["retail"], r"(never) written", None),
        ("Anything", "", None, [""], None, random_embedding()),
    ]


def _random_reply_body(rng: random.Random, variable: str) -> str | None:
    values = rng.choices(
        (*VALUE_VARIANTS, *FIGURES * 3, *SEGMENTS * 3, None), k=rng.randrange(6)
    )
    quote = rng.choice(
        (
            None,
            7,
            " ",
            f"TOTAL  revenues\nwere{NBSP}$350",
            "GRÖßE plan",
            EMOJI * 2,
            "never said",
        )
    )
    valid = json.dumps(
        {
            "variable": rng.choice((variable, variable.lower(), 3)),
            "values": values,
            "context": quote,
        }
    )
    field_value = rng.choice(
        (
            0,
            "0",
            350,
            7.5,
            False,
            True,
            "",
            "NONE",
            None,
            {},
            {"a": [1]},
            [42, ["x"]],
            "1,200",
        )
    )
    nonconforming = json.dumps({rng.choice(("value", "values", "Values")): field_value})
    malformed = rng.choice(
        (
            None,
            "",
            valid[:-3],
            f"```{valid}```",
            f"[{valid}]",
            valid + " x",
            "{'values': []}",
        )
    )
    return rng.choices((valid, nonconforming, malformed), (7, 2, 1))[0]


def _random_download(rng: random.Random, download_id: int) -> str | None:
    entries = [
        {
            "cik_str": 500 + download_id,
            "ticker": f"chain{download_id}",
            "title": "Société",
        },
        {
            "cik_str": f"0{501 + download_id}",
            "ticker": f"CHAIN{download_id}",
            "title": 5,
        },
        {
            "cik_str": rng.choice((7, "7", 42, -1, 1.5, "", " 7", None)),
            "ticker": rng.choice(("hot", "BARE", "", 9)),
        },
        rng.choice(
            (
                None,
                [],
                "text",
                {"cik_str": "12345678901", "ticker": "0000000007", "extra": {}},
            )
        ),
        {"cik_str": 7, "ticker": f"CLASS{download_id}"},
    ]
    valid = json.dumps(
        {str(9 - position): entry for position, entry in enumerate(entries)},
        indent=download_id % 2 or None,
    )
    return (
        valid
        if download_id < 40
        else (None, "", "{}", "[]", "<html>", valid[:-1], valid + "{}")[
            download_id - 40
        ]
    )


def _random_upload(rng: random.Random) -> str | None:
    values = ('"1,200"', '"a ""b"""', '""', "", " 7 ")
    lines = [",".join(map(str, (*_case(rng), rng.choice(values)))) for _ in range(4)]
    lines += [
        "",
        " ",
        "HOT,2020,Loud,1,200",
        'HOT,2020,Loud,"7',
        'HOT,2020,Loud,7"',
        "HOT,20,Loud,7",
        '"",2020,Loud,7',
    ]
    lines += ['"NEW","2020","Loud",a\rb', lines[0]]
    header = rng.choice(
        ("company,year,variable,value",) * 4
        + (f"{BOM}company,year,variable,value", "Company,year")
    )
    line_ending = rng.choice(("\n", "\r\n"))
    csv_text = line_ending.join([header, *rng.sample(lines, 9)]) + rng.choice(
        ("", line_ending)
    )
    return rng.choices((csv_text, header, None), (8, 1, 1))[0]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    filings = _random_filings(rng)
    filing_ids = [filing["filing_id"] for filing in filings]
    ticker_entries = [
        (None, "HOT"),
        ("7", "hot"),
        ("8", "HOT"),
        ("0007", "HOT-B"),
        ("42", "BARE"),
        ("99", "PART"),
        ("5", None),
    ]
    ticker_entries += [
        ("12345678901", "LONG"),
        ("000", "ZERO"),
        ("55", "MUTE"),
        ("66", "TEST"),
        ("88", "#TAG"),
    ]
    requests = [
        (-1, "MUTE", 2020, None, _random_timestamp(rng)),
        (-2, "TEST", 2020, None, _random_timestamp(rng)),
    ]
    for request_id in range(150):
        company, year, _ = _case(rng)
        company = rng.choice(
            (company, company, company, company.lower(), f" {company}", None)
        )
        year = rng.choice((year,) * 9 + (None,))
        requests.append(
            (
                request_id,
                company,
                year,
                rng.choice((None, "20-F")),
                _random_timestamp(rng),
            )
        )
    replies = []
    for reply_id in range(600):
        case = _case(rng)
        request = requests[2] if reply_id % 3 == 0 else rng.choice(requests)
        replied_at = request[4] + timedelta(
            seconds=rng.choice((-1, 0, 0, 5, 599, 600, 601, 90_000))
        )
        usage = [rng.choice((None, 5, 2_000_000_000)) for _ in range(3)]
        failed = replied_at.day == 1 or rng.random() < 0.05
        response = (
            rng.choice(("big", "Small", "small")),
            _random_reply_body(rng, case[2]),
            "timeout" if failed else None,
        )
        replies.append(
            (
                reply_id,
                rng.choice((request[0],) * 9 + (999,)),
                *case,
                *response,
                *usage,
                replied_at,
            )
        )
    labels = [
        (*_case(rng), rng.choice(VALUE_VARIANTS + FIGURES * 3 + SEGMENTS * 3))
        for _ in range(500)
    ]
    labels = [
        tuple(None if rng.random() < 0.02 else field for field in label)
        for label in labels
    ]
    labels += [
        ("hot", 2020, "Loud", "7"),
        ("MUTE", 2020, "Loud", "7"),
        *[("HOT", 2020, "Total Revenues", "350")] * 60,
    ]
    for offset, variable in enumerate(VARIABLES[:3]):
        body = json.dumps({"values": VALUE_VARIANTS[offset::3]})
        replies.append(
            (
                -1 - offset,
                999,
                "BARE",
                2021,
                variable,
                "big",
                body,
                None,
                1,
                1,
                1,
                datetime(2024, 3, 28),
            )
        )
        labels += [("BARE", 2021, variable, variant) for variant in VALUE_VARIANTS]
    chunk_keys = [(filing_ids[9], rng.randrange(90)) for _ in range(250)]
    chunk_keys += [
        (rng.choice((*filing_ids, 404)), rng.randrange(-1, 9)) for _ in range(500)
    ]
    variable_names = (*VARIABLES, "total revenues", "", "50%s {x}", None)
    questions = [
        (
            filing_ids[9] if i % 3 == 0 else rng.choice((*filing_ids, 404, None)),
            rng.choice(variable_names),
        )
        for i in range(90)
    ]
    return {
        "filings": filings,
        "ticker_directory": [
            (pos - 3, cik, ticker, f"Firm {pos}")
            for pos, (cik, ticker) in enumerate(ticker_entries)
        ],
        "directory_downloads": [
            (i, _random_download(rng, i), _random_timestamp(rng)) for i in range(47)
        ],
        "filing_requests": requests + rng.choices(requests, k=15) + requests[2:3] * 40,
        "variable_catalog": _random_catalog(rng),
        "variable_questions": [
            (
                i,
                *question,
                rng.choice((None, None, 1, 2**31 - 1, 0, -1)),
                _random_vector(rng),
                _random_timestamp(rng),
            )
            for i, question in enumerate(questions)
        ],
        "chunk_vectors": [
            (i - 5, *key, _random_vector(rng), _random_timestamp(rng))
            for i, key in enumerate(chunk_keys)
        ],
        "model_replies": replies + rng.choices(replies, k=40),
        "ground_truth": labels,
        "label_uploads": [
            (i, _random_upload(rng), _random_timestamp(rng)) for i in range(30)
        ],
        "documents": [(i, _random_section(rng)) for i in range(20)]
        + [(20, "plain " * 600 + "THBLE"), (21, None)],
    }
