"""A small set of input tables covering edge cases.

All data is synthetic, including the deliberately corrupted files and payloads.
"""

import json
import math
from datetime import date, datetime, timedelta

from tests.support.builders import (
    observations,
    make_price_page,
    make_sheet_xml,
    workbook,
)

NAN, INF = math.nan, math.inf
NOON = datetime(2021, 1, 15, 12)
OLD = "leading/release_1.csv"
NEW = "leading/release_2.csv"
PRODUCTION_FILE = "short_term/production.csv"


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "indicator_facts": _make_facts(),
        "country_master": [
            *[("AAA", "가나", "high", "north", None)] * 2,
            ("AAA", "가나", "low", "north", "rich"),
            ("TWIN", "가나", "high", "north", "rich"),
            ("BBB", "나다", "low", "south", "poor"),
            ("CCC", "다라", None, "south", None),
            (None, "무명", "low", "south", None),
            ("", "빈칸", "low", "", None),
        ],
        "subject_labels": [
            *[("LDXAMP", "선행 (a.b), `c`")] * 2,
            ("LDXAMP", "Period"),
            ("PRDIND", "output"),
            ("SALRET", "OUTPUT"),
            ("CPIALL", "output"),
            ("UNERAT", None),
            ("EXPGDS", ""),
            (None, "value"),
        ],
        "cube_observations": _make_cube_observations(),
        "series_fetches": _make_fetches(),
        "series_sheets": _make_series_sheets(),
        "instruments": [
            ("u/fx", "USD/원 1.0", "AAA", "fx_rate"),
            ("u/fx2", "USD/원 1.0", "AAA", "fx_rate"),
            ("u/fx3", "USD/원 1.0", "BBB", "dollar_index"),
            ("u/oil", "oil", "AAA", "fx_rate"),
            ("u/flat", "flat", "AAA", "crude_oil"),
            ("u/odd", "", "BBB", "chip_index"),
            ("u/lost", "lost", None, "crude_oil"),
            ("u/gold", "😀", "AAA", None),
        ],
        "price_history": _make_saved_prices(),
        "price_pages": _make_pages(),
        "csv_files": [(path, NOON, text) for path, text in _make_csv_files().items()],
        "workbooks": [
            (path, NOON, content) for path, content in _make_workbooks().items()
        ],
        "workbook_settings": [
            *[("CPI, % y-o-y,", "SA", "사용", "prices", "물가")] * 2,
            ("CPI, % y-o-y,", None, "사용", "prices", "물가"),
            ("cut.xlsx", "SA", "사용", "prices", "물가"),
            ("off", "SA", "사용 ", "prices", "물가"),
            ("half", None, "사용", "prices", "물가"),
            ("gone", "SA", None, "prices", "물가"),
            (None, "SA", "사용", "prices", "물가"),
        ],
    }


def _make_facts() -> list[tuple]:
    def make_fact(
        file,
        location,
        subject,
        period,
        value,
        measure="Level",
        unit="Index",
        name="Ana",
    ):
        subject_name = subject and subject.title()
        return file, location, name, subject, subject_name, measure, unit, period, value

    rows = []
    for phase, location in enumerate(["AAA", "BBB", "CCC", "TWIN"]):
        for month_idx in range(66):
            period = f"{2015 + month_idx // 12}-{month_idx % 12 + 1:02}"
            signal = 100 + 3 * math.sin(month_idx / 5 + phase) + month_idx % 12 / 10
            if location != "BBB" or month_idx not in (7, 20, 21, 22, 50):
                rows.append(make_fact(NEW, location, "LDXAMP", period, signal))
                level = 7.0 if location == "CCC" else signal + month_idx / 4
                rows.append(
                    make_fact(PRODUCTION_FILE, location, "PRDIND", period, level)
                )
    rows.append(make_fact(PRODUCTION_FILE, "AAA", "PRDIND", "2017-03", 10_000.0))
    periods = [
        "2020-01",
        "2020-1",
        "2020M01",
        "2020-13",
        "2020-01\n",
        "２０２０",
        "0999-01",
        "",
    ]
    periods += ["2020-Q2", "2020Q5", "2020.0", "9999-Q4", "0000-01", "2020-00", None]
    for file in (
        OLD,
        NEW,
        PRODUCTION_FILE,
        "short_term/master.csv",
        "leading/release_3.csv.tmp",
    ):
        rows += [
            make_fact(file, "AAA", "SALRET", period, 1.5, measure=period)
            for period in periods
        ]
        for location in ("AAA", "TWIN", " aaa", "ÀAA", "", None):
            for subject in ("CPIALL", "UNERAT", "EXPGDS", "prdind ", "😀", "～", None):
                rows.append(
                    make_fact(
                        file, location, subject, "2020-02", len(rows) / 8, unit=None
                    )
                )
        for month, value in enumerate([None, NAN, INF, 0.0, -0.0, 1e-12, 2.0, 2.0], 1):
            rows.append(
                make_fact(file, "BBB", "SALRET", f"2020-{month:02}", value, name=None)
            )
            rows.append(
                make_fact(
                    file, "BBB", "CPIALL", f"2020-{month:02}", value, unit="Percentage"
                )
            )
    return rows + [
        make_fact(OLD, "AAA", "IMPGDS", "2019-01", 1.0),
        make_fact(OLD, "AAA", "IMPGDS", "2019-02", 1.0),
        make_fact(NEW, "AAA", "IMPGDS", "2019-02", NAN),
    ]


def _make_cube_observations() -> list[tuple]:
    early_ts = datetime(2020, 6, 9, 23, 59)
    midnight_ts = datetime(2020, 6, 12)
    rows = [
        ("pmi", "AAA", "KN.I1", None, "M", date(2020, 5, 1), 51.0, early_ts),
        ("pmi", "AAA", "KN.I1", None, "M", date(2020, 5, 1), 49.0, midnight_ts),
        ("pmi", "AAA", "KN.I1", "ST", "M", date(2020, 5, 1), 50.0, midnight_ts),
        (
            "pmi",
            "AAA",
            "KN.I1",
            None,
            "M",
            date(2020, 4, 15),
            60.0,
            datetime(2020, 6, 20),
        ),
        ("pmi", "AAA", "KN.I1", None, "M", date(2020, 2, 1), 55.0, early_ts),
        ("pmi", "AAA", "KN.I10", None, "M", date(2020, 1, 1), 40.0, early_ts),
        ("pmi", "", "KN.I2", None, "M", date(2020, 1, 1), 1e-7, early_ts),
    ]
    for day in (
        date(2001, 12, 31),
        date(2002, 1, 1),
        date(2020, 12, 31),
        date(2021, 1, 1),
        None,
    ):
        rows.append(("pmi", "BBB", "KN.I3", None, "M", day, 52.0, datetime(2021, 1, 1)))
    for country in ("AAA", "ZZZ", None):
        for measure in ("ST", None):
            series_key = "short_term", country, "PRDIND", measure
            for month, value in enumerate(
                [1.0, 2.0, 3.0, 4.0, NAN, None, 7.0, 8.0, 9.0, INF], 1
            ):
                rows.append((*series_key, "M", date(2020, month, 1), value, early_ts))
            for month, value in ((1, 2.0), (1, 2.02), (5, 5.0), (7, 9.0), (10, 1.0)):
                rows.append((*series_key, "Q", date(2020, month, 1), value, NOON))
            rows.append((*series_key, "Q", date(2020, 1, 1), 2.01, early_ts))
    return rows


def _make_fetches() -> list[tuple]:
    def make_metadata(**attributes) -> str:
        return json.dumps(attributes)

    days = "2020-01-01", "2020-01-02", "2020-02-01"
    dirty_payload = observations(
        *[
            (days[0], value)
            for value in ("1", 3, " 2e0 ", ".", None, "1d", "NaN", "1e999", True)
        ],
        *[
            (day, "5")
            for day in ("2020-02-30", "2020-1-1", "2020-03-01 ", "", None, 20200101)
        ],
    )
    mixed_type_payload = '{"observations": [5, null, "x", [], {"value": 0.5, "date": "2020-01-01"}], "n": {}}'
    responses = [
        ("A", "observations", 2, observations((days[0], "1"), (days[2], "8"))),
        (
            "A",
            "observations",
            1,
            observations((days[0], "1"), (days[1], "2"), (days[2], "7")),
        ),
        ("A", "observations", 3, "<html>busy</html>"),
        (
            "A",
            "observations",
            3,
            observations((days[0], "1.0000000001"), (days[1], "2")),
        ),
        ("B", "observations", 1, dirty_payload),
        *[("B", "observations", 2, None)] * 2,
        ("C", "observations", 1, dirty_payload),
        ("D", "observations", 1, f" {mixed_type_payload}\n"),
        ("E", "observations", 1, observations((days[0], "1"))),
        ("E", "observations", 4, observations()),
        ("F", "observations", 1, observations((days[0], "1")) + " trailing"),
        ("G", "observations", 1, f"[{observations((days[0], '1'))}]"),
        ("H", "observations", 1, '{"observations": "[]"}'),
        (
            "I",
            "observations",
            1,
            '{"observations": {"date": "2020-01-01", "value": "1"}}',
        ),
        ("J", "observations", 1, observations() + "," + observations()),
        ("unlisted", "observations", 1, observations((days[0], "1"))),
        (
            "A",
            "metadata",
            2,
            make_metadata(id="A", title=None, notes="x", extra=[1, 2], units=5),
        ),
        ("A", "metadata", 1, make_metadata(id="A", title="older", Title='café "x"')),
        ("B", "metadata", 1, make_metadata(id="renamed", title="moved", end_mark="1")),
        ("C", "metadata", 1, make_metadata(id=5, title="number")),
        ("D", "metadata", 1, "{'id': 'D'}"),
        ("E", "metadata", 1, '{"id": "E", "title": "cut'),
        ("F", "metadata", 1, ""),
        ("G", "metadata", 1, "null"),
        ("H", "metadata", 1, make_metadata(id="H") + "]"),
        ("unlisted", "metadata", 9, make_metadata(id="A", title="intruder")),
        ("A", "other", 1, make_metadata(id="A")),
    ]
    start_ts = datetime(2020, 12, 12, 2, 30)
    return [
        (fetch_id, series_id, kind, run, start_ts + timedelta(days=23 * run), payload)
        for fetch_id, (series_id, kind, run, payload) in enumerate(responses, 1)
    ]


def _make_series_sheets() -> list[tuple]:
    def make_metadata(title, end="2020-02-01") -> tuple:
        return title, "2020-01-01", end, None, "Index", None, "today"

    rows = [("codes", series_id) for series_id in [*"AABCDEFGHIJ", "never", None]]
    rows += [
        ("stored", series_id, *make_metadata(f"rate {n}"))
        for n, series_id in enumerate("AAZZ")
    ]
    rows += [("stored", None, *make_metadata(title)) for title in ("first", "second")]
    rows += [
        *[("curated", "A", *make_metadata("rate"), "금리", "1")] * 2,
        ("curated", "A", *make_metadata("rate"), "Title", "2"),
        ("curated", "C", *make_metadata("prices"), "물가", "3"),
        ("curated", "C", *make_metadata("prices"), None, "4"),
        ("curated", "D", *make_metadata("open", end=None), "물가", "5"),
    ]
    return [(row_no, *row) for row_no, row in enumerate(rows, 1)]


def _make_saved_prices() -> list[tuple]:
    rows = [
        ("oil", "2020년 06월 03일", "-", "1,000.5", " 2 ", "1d", "1.5 K", "1,0%"),
        ("oil", "2020년 02월 30일", "5", "", "NaN", "0x10", " 1,1.5K ", "-0.5% "),
        ("oil", "2020년 9월 01일", "5", "1e3", "+.5", "5.", "2B", "%"),
        ("oil", "2020년 09월 01일", "6", "\t1", "1e999", "１", "3k", "5 %"),
        ("oil", "2020년 09월 02일 ", "0"),
        ("oil", None, "1"),
        ("oil", None, "2"),
        ("", "2020년 06월 01일", None),
        ("unlisted", "2020년 06월 01일", "-3"),
    ]
    for day_idx in range(35):
        day = date(2020, 6, 1) + timedelta(days=day_idx)
        period = f"{day.year}년 {day.month:02}월 {day.day:02}일"
        rows.append(("USD/원 1.0", period, f"{1200 + 9 * math.sin(day_idx):,.2f}"))
        rows.append(("oil", period, f"{40 + math.cos(day_idx * 2):.2f}"))
        rows.append(("flat", period, "10"))
        if day_idx % 7:
            rows.append(("😀", period, f"{5 + math.sin(day_idx + 1):.2f}"))
    return [(row_no, *row) for row_no, row in enumerate(rows, -3)]


def _make_pages() -> list[tuple]:
    day1 = "2020년 06월 01일"
    day2 = "2020년 06월 02일"
    base_page = make_price_page([(day1, "1")])
    ignored_page = base_page.replace("<td>1<", "<td>decoy<")
    nested_table = "<table><tbody><tr><td>4</td></tr></tbody></table>"
    pages = [
        (
            "u/fx",
            2,
            make_price_page([(day1, "<b>1&#44;300</b>"), (day1, "lower"), ("footer",)]),
        ),
        (
            "u/fx2",
            1,
            make_price_page([(day1, "older run"), (day2, " 7<!-- </td> -->&nbsp;")]),
        ),
        (
            "u/oil",
            1,
            make_price_page([("", "9", day1, "8")], ["변동 %", "종가", "날짜", "종가"]),
        ),
        (
            "u/oil",
            1,
            make_price_page([(day2, "1 < 2"), ("wide", "1", "last", "2", "row")]),
        ),
        ("u/oil", 5, make_price_page([(day1, "1"), ("short",), (day2, "2")])),
        ("u/oil", 5, make_price_page([(day1, "1")], ["날짜", " 종가"])),
        ("u/oil", 5, make_price_page([("footer",)])),
        ("u/oil", 5, base_page.replace("<table>", "<div><table>")),
        ("u/oil", 5, base_page.replace("id=", "data-id=")),
        ("u/oil", 5, None),
        ("u/oil", 5, ""),
        ("u/flat", 1, make_price_page([(day1, "10")])),
        (
            "u/odd",
            1,
            f"<!--{ignored_page}--><script>'{ignored_page}'</script>{base_page}",
        ),
        (
            "u/lost",
            1,
            base_page.upper().replace('ID="RESULTS_BOX">', "T='>' ID=results_box><BR>"),
        ),
        (
            "u/gold",
            1,
            make_price_page([(day1, nested_table)]).replace(
                'box">', f'box"><div>{nested_table}</div>'
            ),
        ),
        ("u/unknown", 1, base_page),
    ]
    return [
        (page_id, url, run, NOON, html)
        for page_id, (url, run, html) in enumerate(pages, 1)
    ]


def _make_csv_files() -> dict[str, str]:
    commodity_header = "Country Name,Country Code,Commodity Name,Commodity Code,Unit Name,Unit Code,Attribute"
    country_header = (
        "Country Code,Short Name,Table Name,Long Name,2-alpha code,Region,Income Group"
    )
    indicator_header = (
        "Topic,Series Code,Indicator Name,Unit of measure,Periodicity,Base Period"
    )
    return {
        "indicator_extract/a.csv": (
            '\N{BYTE ORDER MARK}"LOCATION",Subject,SUBJECT,Country,TIME,Value,Value,Unit\r\n\r\n'
            'AAA,"two\r\n\r\nlines, ""quoted""",PRDIND,Ana,2020-01, 1e1 ,9,\r\n'
            'TWIN,5" pipe,CPIALL,Ana,2020-01,4,9,Index\n'
            ',"",,NA,2020-01,2,9,""\n'
            "AAA,x,PRDIND,Ana,2020-01,3,9,Percentage\n"
            'AAA,x,PRDIND,Ana,2020-02,"12,5",9,\n'
            'short\n \n""\n1,2,3,4,5,6,7,8,\n'
            'AAA,x,PRDIND,Ana,2020-03,1,9,"never closed\nAAA,x'
        ),
        "indicator_extract/b.csv": "\n\nValue,Time\n1,2020",
        "indicator_extract/header.csv": "LOCATION,Value",
        "indicator_extract/empty.csv": "",
        "indicator_extract/a.csv.bak": "Value\n1,2",
        "commodity_index/a.csv": (
            f"{commodity_header},2020Q1,2020M1,2020M01,2020M13\n"
            'W,W,n,GOLD,Index,IX,Value,121,"120",,n.a.\n'
            "W,W,n,GOLD,US Dollars,USD,Value,,1560,1600,1\n"
            "W,W,n,GOLD,Percent,PC,Value,1,2,3,4\n"
            "W,W,n,,US Dollars,USD,Value,1,2,3,4\n"
            "W,W,n,TEA,US Dollars,USD,Value,1,0,0,4\n"
            "W,W,n,GOLD,Index,IX,Value,1\n"
        ),
        "commodity_index/narrow.csv": "Commodity Code,Unit Name\nGOLD,Index\n",
        "commodity_meta/a.csv": (
            "Commodity Name,Commodity Code,Metadata Attribute,Metadata Value\n"
            + 'Gold,GOLD,Commodity Definition,"Spot, ""fine"""\n' * 2
            + "Gold,GOLD,Commodity Definition,Second\nNameless,,Commodity Definition,No code\n"
            + "Tea,TEA,Source,Exchange\nTea,TEA,Commodity Definition,\n"
        ),
        "country_catalog/a.csv": (
            f"{country_header},WB-2 code\n"
            + 'NAM,N,"Korea, Rep.",L,NA,,,NA\n' * 2
            + "B,,Japan,,,,,\nC,,Japan,,,,,\nC,,Nippon,,,,,\nA,,Nippon,,,,,\nD,,,,,,,\nE,,,,,,,\n"
            + ",,Japan,,,,,\nF,, ÉIRE ,,,,,\n"
        ),
        "country_catalog/partial.csv": "Country Code,Table Name\nG,Nippon\n",
        "indicator_catalog/a.csv": f"{indicator_header},Aggregation method,Source\n"
        + "".join(
            f"{topic},NA,,,,,,\n" for topic in ("A: b: c", "Health", "", ":", "A：b")
        ),
        "indicator_catalog/partial.csv": f"{indicator_header}\nA:b,1,2,3,4,5\n",
    }


def _make_workbooks() -> dict[str, bytes]:
    header = [None, "Korea, Rep.", " japn", None, " japn", "eire", "Atlantis"]
    january_row = ["2020M01", 1.5, " 2 ", 3, 4, "..", 5]
    mixed_type_row_xml = (
        '<row r="9"><c r="A9" t="s"><v>0</v></c><c r="B9"><f>1+1</f><v>2</v></c>'
        '<c r="C9" t="e"><v>#N/A</v></c><c r="D9"/><c r="E9" t="s"><v>1</v></c>'
        '<c r="AA9" t="str"><f>A1</f><v>a &amp; b</v></c></row>'
    )
    monitor_xlsx = workbook(
        {
            "monthly": make_sheet_xml([header, [None, 9], january_row])
            + mixed_type_row_xml,
            "quarterly": make_sheet_xml(
                [header, ["2020Q2", 0.5], ["2020Q5", 1], ["Q1", 2], ["1", 3]]
            ),
            "Monthly": make_sheet_xml([header, [2020.0, 0.75], ["2020M01", 1]]),
            "notes & more": "",
        },
        shared=["<r><t>2020</t></r><r><t>M02 </t></r><rPh><t>hint</t></rPh>", "<t/>"],
    )
    price_rows = [
        [
            "",
            "Crude   oil, avg.\t",
            "Copra",
            "Tea",
            "tea",
            "Rice 5-pct",
            "Rice 5-star",
            None,
            "X",
        ],
        [
            None,
            "($/bbl) ",
            "($/mt)",
            "($/kg)",
            "($/kg)",
            "($/mt)",
            "($/mt)",
            "($/oz)",
            "u",
        ],
        [None, "CRUDE", "COPRA_2", "TEA", "copra", "R1", "R2", "GOLD", None],
        ["2020M01", 61.5, 700, 2, "3", 1, 2, 1580, 1],
        ["2020M01", 62.5, None, "..", "…"],
        [None, 1, 1, 1],
        ["2020M13", 5],
    ]
    return {
        "monitor/CPI, % y-o-y,.xlsx": monitor_xlsx,
        "monitor/cut.xlsx.xlsx": monitor_xlsx[:-40],
        "monitor/off.xlsx": monitor_xlsx,
        "monitor/half.xlsx": b"",
        "monitor/unlisted.xlsx": workbook(
            {"annual": make_sheet_xml([[1]]), "broken": "<row>"}
        ),
        "monitor/copy.xlsx.bak": monitor_xlsx,
        "commodity_prices/a.xlsx": workbook(
            {
                "Annual Prices": make_sheet_xml(price_rows, 5),
                "Monthly Prices": make_sheet_xml(price_rows, 5),
            }
        ),
        "commodity_prices/headers.xlsx": workbook(
            {"Monthly Prices": make_sheet_xml(price_rows[:2], 5)}
        ),
        "commodity_prices/cut.xlsx": monitor_xlsx[:100],
    }
