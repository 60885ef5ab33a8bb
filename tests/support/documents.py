"""Simple reference parsers for CSV, XLSX and HTML, built on the standard library."""

import csv
import io
import math
import re
import zipfile
from html.parser import HTMLParser
from xml.dom import minidom
from xml.etree.ElementTree import Element, SubElement
from xml.parsers.expat import ExpatError


def number(text: str | None) -> float | None:
    """Parse a finite decimal number, returning None for any other input."""
    if text and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def csv_rows(text: str) -> list[list[str | None]]:
    """Parse CSV text into records, including the header. Empty fields become None."""
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return [[field or None for field in record] for record in reader if record]


def parse_workbook_sheets(
    content: bytes,
) -> dict[str, dict[tuple[int, int], str]] | None:
    """Return cell text keyed by sheet and ``(row, column)``, or None if the file is unreadable."""

    def read_elements(part: str, tag: str) -> list:
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    def extract_text(node, tag: str) -> str:
        elements = [
            n for n in node.getElementsByTagName(tag) if n.parentNode.tagName != "rPh"
        ]
        return "".join(child.data for n in elements for child in n.childNodes)

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        targets, shared_strings, sheets = {}, [], {}
        for rel in read_elements("_rels/workbook.xml.rels", "Relationship"):
            targets[rel.getAttribute("Id")] = target = rel.getAttribute("Target")
            if "sharedStrings" in rel.getAttribute("Type"):
                shared_strings = [
                    extract_text(item, "t") for item in read_elements(target, "si")
                ]
        for sheet in read_elements("workbook.xml", "sheet"):
            cells = sheets[sheet.getAttribute("name")] = {}
            for cell in read_elements(targets[sheet.getAttribute("r:id")], "c"):
                letters, row = re.fullmatch(
                    r"([A-Z]+)(\d+)", cell.getAttribute("r")
                ).groups()
                column = sum(
                    (ord(c) - 64) * 26**i for i, c in enumerate(reversed(letters))
                )
                value = extract_text(cell, "v") or extract_text(cell, "t")
                value = (
                    shared_strings[int(value)]
                    if cell.getAttribute("t") == "s"
                    else value
                )
                if value:
                    cells[int(row), column] = value
        return sheets
    except (zipfile.BadZipFile, ExpatError):
        return None


def parse_result_table(html: str | None) -> tuple[list[str], list[list[str]]]:
    """Return the headers and body rows of the table directly under ``results_box``."""
    parser = _HtmlTreeBuilder()
    parser.feed(html or "")
    table = parser.open[0].find(".//*[@id='results_box']/table")
    if table is None:
        return [], []
    headers = ["".join(cell.itertext()) for cell in table.findall("thead/tr/th")]
    rows = table.findall("tbody/tr")
    return headers, [
        ["".join(cell.itertext()) for cell in row.findall("td")] for row in rows
    ]


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "meta", "img"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data
