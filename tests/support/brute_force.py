"""Plain Python references for the document jobs. Each takes an input folder and returns rows."""

import re
from collections import defaultdict
from functools import cache
from statistics import fmean

import pyarrow.parquet as pq
from macropanel.plans.prices.markets import WATCHED_KINDS
from tests.support.documents import (
    csv_rows,
    number,
    parse_result_table,
    parse_workbook_sheets,
)


@cache
def table(folder, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def means(pairs):
    non_null_pairs = ((key, value) for key, value in pairs if None not in (*key, value))
    return [
        (*key, fmean(values)) for key, values in group_by_key(non_null_pairs).items()
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def _read_csv_records(folder, start):
    for path, _, text in table(folder, "csv_files"):
        if path.startswith(start) and path.endswith(".csv"):
            header, *records = csv_rows(text) or [[]]
            for record_no, record in enumerate(records, 1):
                yield path, record_no, header, record


def _read_csv_fields(folder, start, names, required=False):
    for path, record_no, header, record in _read_csv_records(folder, start):
        if len(record) == len(header) and (not required or set(names) <= set(header)):
            values = [
                record[header.index(name)] if name in header else None for name in names
            ]
            yield path, record_no, tuple(values), list(zip(header, record))


def csv_record_rejects(folder):
    for path, record_no, header, record in _read_csv_records(folder, ""):
        if len(record) != len(header):
            yield path, record_no, len(header), len(record)


def indicator_csv_ingest(folder):
    columns = ["LOCATION", "Country", "SUBJECT", "Subject", "TIME", "Unit", "Value"]
    for path, record_no, values, _ in _read_csv_fields(
        folder, "indicator_extract/", columns
    ):
        yield path, record_no, *values[:-1], number(values[-1])


def _join_extract_lookups(folder):
    return (
        ((period, name, country, income, region, "월간", "OECD", indicator), value)
        for *_, location, country, subject, _, period, unit, value in indicator_csv_ingest(
            folder
        )
        for code, name, income, region, _ in table(folder, "country_master")
        if code == location and unit != "Percentage"
        for subject_code, indicator in set(table(folder, "subject_labels"))
        if subject_code == subject
    )


def indicator_csv_panel(folder):
    return means(_join_extract_lookups(folder))


def country_dimension(folder):
    columns = [
        "Country Code",
        "Short Name",
        "Table Name",
        "Long Name",
        "2-alpha code",
        "Region",
    ]
    columns += ["Income Group", "WB-2 code"]
    return [
        values
        for _, _, values, _ in _read_csv_fields(
            folder, "country_catalog/", columns, True
        )
    ]


def indicator_topics(folder):
    columns = [
        "Series Code",
        "Indicator Name",
        "Unit of measure",
        "Periodicity",
        "Base Period",
    ]
    columns += ["Aggregation method", "Source", "Topic"]
    for _, _, (*values, topic), _ in _read_csv_fields(
        folder, "indicator_catalog/", columns, True
    ):
        yield *values, *[*(topic.split(":", 1) if topic else []), None, None][:2]


def _read_code_names(folder):
    records = _read_csv_fields(
        folder, "country_catalog/", ["Country Code", "Table Name"]
    )
    return {values for _, _, values, _ in records if values[0]}


def country_identity_groups(folder):
    groups = {code: {code} for code, _ in _read_code_names(folder)}
    for codes in group_by_key(
        (name, code) for code, name in _read_code_names(folder) if name
    ).values():
        merged = set().union(*(groups[code] for code in codes))
        groups.update(dict.fromkeys(merged, merged))
    return [(code, min(group), len(group)) for code, group in groups.items()]


def country_name_match(folder):
    catalog = [
        (name.strip(" ").lower(), code)
        for code, name in _read_code_names(folder)
        if name
    ]
    cells = [cell for cell in workbook_cells(folder) if cell[0].startswith("monitor/")]
    for name in {
        text for _, _, row, column, _, text in cells if row == 1 and column > 1
    }:
        distances = [
            (edit_distance(name.strip(" ").lower(), candidate), code)
            for candidate, code in catalog
        ]
        distance, code = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        yield name, code, distance


def commodity_index_long(folder):
    columns = ["Commodity Code", "Unit Name", "Attribute"]
    for path, record_no, values, cells in _read_csv_fields(
        folder, "commodity_index/", columns
    ):
        for col_idx, (period, text) in enumerate(cells[7:], 8):
            yield path, record_no, col_idx, *values, period, number(text)


def commodity_index_panel(folder):
    columns = [
        "Metadata Attribute",
        "Commodity Code",
        "Commodity Name",
        "Metadata Value",
    ]
    metadata = {
        values
        for _, _, values, _ in _read_csv_fields(folder, "commodity_meta/", columns)
    }
    definitions = group_by_key(
        (m[1], m[2:]) for m in metadata if m[0] == "Commodity Definition"
    )
    cells = means(
        ((period.replace("M", "-"), *definition, unit), value)
        for *_, code, unit, _, period, value in commodity_index_long(folder)
        for definition in definitions[code]
        if unit in ("Index", "US Dollars")
    )
    for key, unit_values in group_by_key(
        (cell[:3], cell[3:]) for cell in cells
    ).items():
        yield *key, dict(unit_values).get("Index"), dict(unit_values).get("US Dollars")


@cache
def _read_workbooks(folder):
    files = table(folder, "workbooks")
    return {
        path: parse_workbook_sheets(content)
        for path, _, content in files
        if path.endswith(".xlsx")
    }


def workbook_cells(folder):
    for path, sheets in _read_workbooks(folder).items():
        for sheet, cells in (sheets or {}).items():
            for (row, column), text in cells.items():
                yield path, sheet, row, column, cells.get((row, 1)), text


def economic_monitor(folder):
    quarter_ends = {"Q1": "-03-31", "Q2": "-06-30", "Q3": "-09-30", "Q4": "-12-31"}
    settings = group_by_key(
        (f"monitor/{s[0]}.xlsx", s) for s in table(folder, "workbook_settings")
    )
    for path, sheet, row, column, label, text in workbook_cells(folder):
        if row == 1 or column == 1 or not label:
            continue
        period = {
            "monthly": label.replace("M", "-"),
            "quarterly": (
                label[:4] + quarter_ends[label[-2:]]
                if label[-2:] in quarter_ends
                else None
            ),
        }.get(sheet, label[:4] + "-01-01")
        country = _read_workbooks(folder)[path][sheet].get((1, column))
        for name, adjusted, flag, category, indicator in settings[path]:
            fact = (
                period,
                sheet,
                indicator,
                name,
                adjusted,
                category,
                country,
                number(text),
            )
            if flag == "사용" and None not in fact:
                yield fact


def monitor_country_list(folder):
    files_by_country = group_by_key(
        (fact[6], fact[3]) for fact in economic_monitor(folder)
    )
    return [
        (country, len(set(files)), len(files))
        for country, files in files_by_country.items()
    ]


def monitor_country_panel(folder):
    code_by_name = {name: code for name, code, _ in country_name_match(folder)}
    return means(
        ((code_by_name[country], file, sheet, period, adjusted, indicator), value)
        for period, sheet, indicator, file, adjusted, _, country, value in economic_monitor(
            folder
        )
        if sheet in ("monthly", "quarterly", "annual")
    )


def stream_monitor_workbooks(folder):
    for key, facts in group_by_key(
        ((f[3], f[1]), f) for f in economic_monitor(folder)
    ).items():
        periods, *_, countries, values = zip(*facts)
        yield *key, len(facts), len(set(countries)), min(periods), max(periods), fmean(
            values
        )


def stream_country_means(folder):
    extract_pairs = [
        pair
        for pair in _join_extract_lookups(folder)
        if None not in (*pair[0], pair[1])
    ]
    pairs = [
        (("extract", key[7], key[1], key[5], key[0]), value)
        for key, value in extract_pairs
    ]
    pairs += [
        (("monitor", f[2], f[6], f[1], f[0]), f[7]) for f in economic_monitor(folder)
    ]
    return [
        (*key, len(values), fmean(values))
        for key, values in group_by_key(pairs).items()
    ]


def monitor_workbook_audit(folder):
    files = {
        p[8:-5]: sheets
        for p, sheets in _read_workbooks(folder).items()
        if p.startswith("monitor/")
    }
    settings = group_by_key(
        (s[0], s) for s in table(folder, "workbook_settings") if s[0] is not None
    )
    for name in files.keys() | settings.keys():
        enabled = [row for row in settings[name] if row[2] == "사용"]
        failures = {
            "no_file": name not in files,
            "unlisted": not settings[name],
            "disabled": not enabled,
            "incomplete_settings": all(None in row for row in enabled),
            "unreadable": files.get(name) is None,
        }
        status = next(filter(failures.get, failures), "ok")
        sheet_count = len(files[name]) if status == "ok" else None
        yield name, len(settings[name]), len(enabled), status, sheet_count


@cache
def _read_pages(folder):
    instrument_by_url = {url: name for url, name, *_ in table(folder, "instruments")}
    return [
        (page_id, run, instrument_by_url.get(url), html, *parse_result_table(html))
        for page_id, url, run, _, html in table(folder, "price_pages")
    ]


def _reshape_rows(headers, rows):
    if not headers or any(len(row) != len(headers) for row in rows[:-1]):
        return []
    return list(zip(*[(cell for row in rows for cell in row)] * len(headers)))


def price_page_cells(folder):
    for page_id, *_, headers, rows in _read_pages(folder):
        for row_idx, row in enumerate(_reshape_rows(headers, rows), 1):
            for col_idx, (header, text) in enumerate(zip(headers, row), 1):
                yield page_id, row_idx, col_idx, header, text


def price_page_audit(folder):
    for page_id, _, instrument, html, headers, rows in _read_pages(folder):
        failures = {
            "unlisted": instrument is None,
            "no_response": html is None,
            "no_table": not headers,
            "missing_header": not {"날짜", "종가"} <= set(headers),
            "ragged": any(len(row) != len(headers) for row in rows[:-1]),
            "no_rows": sum(map(len, rows)) < len(headers),
        }
        yield page_id, instrument, len(headers), len(rows), next(
            filter(failures.get, failures), "ok"
        )


def _read_old_and_new_prices(folder):
    existing = {
        row[1:3]: (*row[3:], None)
        for row in sorted(table(folder, "price_history"))[::-1]
    }
    updates = {}
    columns = ["날짜", "종가", "시가", "고가", "저가", "거래량", "변동 %"]
    for page_id, _, instrument, _, headers, rows in sorted(
        _read_pages(folder), key=lambda p: p[1::-1]
    ):
        if instrument is not None and set(columns[:2]) <= set(headers):
            for row in reversed(_reshape_rows(headers, rows)):
                period, *values = (
                    row[headers.index(c)] if c in headers else None for c in columns
                )
                updates[instrument, period] = (*values, page_id)
    return existing, updates


def stream_price_upsert(folder):
    existing, updates = _read_old_and_new_prices(folder)
    return [(*key, *row) for key, row in (existing | updates).items()]


def price_history_update(folder):
    return [row[:-1] for row in stream_price_upsert(folder)]


def price_upsert_changes(folder):
    existing, updates = _read_old_and_new_prices(folder)
    for instrument, keys in group_by_key(
        (key[0], key) for key in existing | updates
    ).items():
        unchanged = [
            existing[key][:-1] == updates[key][:-1]
            for key in keys
            if key in existing and key in updates
        ]
        inserted, retained = (
            sum(key not in prices for key in keys) for prices in (existing, updates)
        )
        yield instrument, inserted, unchanged.count(False), unchanged.count(
            True
        ), retained


def market_close_panel(folder):
    listings = group_by_key(
        (row[0], row[1:]) for row in {r[1:] for r in table(folder, "instruments")}
    )
    quotes_by_market = group_by_key(
        (market, (period, (kind, number(close and close.replace(",", "")))))
        for instrument, period, close, *_ in price_history_update(folder)
        for market, kind in listings[instrument]
        if None not in (market, period) and kind in WATCHED_KINDS
    )
    for market, quotes in quotes_by_market.items():
        for position, (period, closes) in enumerate(
            sorted(group_by_key(quotes).items())[::-1], 1
        ):
            close_by_kind = dict(means(((kind,), close) for kind, close in closes))
            yield market, period, position, *map(close_by_kind.get, WATCHED_KINDS)


def stream_market_closes(folder):
    return [
        (market, period, *closes)
        for market, period, _, *closes in market_close_panel(folder)
    ]
