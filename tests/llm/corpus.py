"""Helpers for building small synthetic corpora."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support.builders import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "aa": "the ing er ou sh and ly wh ed tion".split(),
    "bb": "sch ung ei ö keit ver pf tz ge ü".split(),
    "cc": "да но при ко ть ый же ли ст ов".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def document(doc_id: int | None, text: str | None, lang="aa", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, blank and long texts, a duplicate row and a duplicate id."""
    return [
        document(900, None),
        document(901, ""),
        document(902, " \t\r\n\x0b\x0c"),
        document(903, "12 + 34 ?"),
        document(904, generate_text(904, 20_000)),
        document(905, generate_text(905, 30), None, None),
        *[document(906, generate_text(906, 30))] * 2,
        document(907, generate_text(1907, 30)),
        document(907, generate_text(2907, 30)),
        document(None, generate_text(908, 30)),
        document(909, "ÉCOLE Straße x\x1cy 😀 é <|endoftext|> it's ΟΔΟΣ\0"),
        document(-910, "Two Words"),
        (None,) * 5,
    ]


def write_table(folder: Path, name: str, schema: str, rows: list[tuple]) -> str:
    pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def with_conflicting_columns(df, *names: str):
    """Add string columns whose names collide with those an operator uses."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "row", "a.b"))
    )
