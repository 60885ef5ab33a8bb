"""Generate weakly supervised PII training data from an unlabelled corpus.

Snippets are sampled from real documents, and labelled values are inserted between their words:
regex matches from the same document, synthetic PII (including formats that the patterns miss) and
non-PII hard negatives.
"""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.documents import get_texts
from macropanel.llm.pii_patterns import SPANS_TYPE, Span, find_candidate_spans
from macropanel.storage.scratch import stage_to_parquet

# Template placeholders: N is a digit, C the first digit of a card number, Y a year, B a number up
# to 255, X a hexadecimal digit, Z a letter or digit, U an uppercase letter or digit, W a word from
# the document, T a top-level domain and P any punctuation mark.
PII_TEMPLATES = {
    "email": [
        *(
            "W@W.T",
            "W.W@W.T",
            "WNN@W.T",
            "W_W@W-W.T",
            "W.NN@WN.W.T",
            "W+W@W.W.T",
            "W-W.N@W.T",
        ),
        *("W @ W.T", "W.W @ W.T", "W(at)W.T", "W.W[at]W.T"),
    ],
    "ip": [
        *("B.B.B.B", "B.B.B.B", "B.B.N.N", "B.N.N.B", "B[.]B[.]B[.]B"),
        *(
            "2XXX" + ":XXXX" * 7,
            "2XXX:XXX:XXXX::XXXX:XXX:XXXX",
            "2XXX:XXX::X",
            "fe80::XXX:XXXX",
        ),
    ],
    "card": [
        *("CNNNNNNNNNNNNNNN", "CNNNNNNNNNNNNNN", "CNNN NNNNNN NNNNN"),
        *("CNNN NNNN NNNN NNNN", "CNNN-NNNN-NNNN-NNNN", "CNNN.NNNN.NNNN.NNNN"),
    ],
    "phone": [
        *("+N (NNN) NNN-NNNN", "+NN NN NNNN NNNN", "+NNNNNNNNNNN", "+N-NNN-NNN-NNNN"),
        *("+NN N NN NN NN NN", "(NNN) NNN-NNNN", "NNN-NNN-NNNN", "NNN.NNN.NNNN"),
        *(
            "0NN NNNN NNNN",
            "0N NN NN NN NN",
            "0NN/NNNNNNN",
            "0NNN NNNNNNN",
            "0NN-NNNN-NNNN",
        ),
    ],
    "secret": [
        *(
            "X" * 24,
            "X" * 32,
            "X" * 40,
            "Z" * 24,
            "Z" * 40,
            "U" * 20,
            "AKIA" + "U" * 16,
        ),
        *("ghp_" + "Z" * 36, "sk-" + "Z" * 32, "sk_live_" + "Z" * 24),
    ],
}
NON_PII_TEMPLATES = [
    *(
        "N",
        "NN",
        "NNN",
        "NNNN",
        "NNNNN",
        "NNNNNNN",
        "N.N",
        "NN.NN",
        "N,NNN,NNN",
        "$NNN.NN",
        "NN%",
    ),
    *("+N.N%", "(Y)", "[NN]", "Y-Y", "NNN-NNN", "NN NNN", "N.N.N", "vN.NN.N", "#NNNNN"),
    *("Y-NN-NN", "NN/NN/Y", "NN.NN.Y", "NN:NN:NN", "Y-NN-NN NN:NN", "W-W N.N."),
    *(
        "Y Y Y Y",
        "Y Y Y Y Y",
        "1NNNNNNNNN",
        "1NNNNNNNNNNNN",
        "978-N-NN-NNNNNN-N",
        "978NNNNNNNNNN",
    ),
    *(
        "W.T",
        "W.W.T",
        "https://W.T/W/NNNNN",
        "@W",
        "W(W)",
        "W[N]",
        "W_W",
        "W-W",
        "WNN",
        "W's",
    ),
    *(
        "W=W",
        'W = "W"',
        "WWWW",
        "UUUU",
        "AAAAAAAAAA",
        "P",
        "PPP",
        "WP",
        "WPPP",
        "PWP",
        "W P W",
    ),
]

_PLACEHOLDER_VALUES = {
    "N": string.digits,
    "C": "3456",
    "Y": [str(year) for year in range(1800, 2050)],
    "B": [str(number) for number in range(256)],
    "X": "0123456789abcdef",
    "Z": string.ascii_letters + string.digits,
    "U": string.ascii_uppercase + string.digits,
    "T": ["com", "org", "net", "info", "de", "fr", "co.uk"],
    "P": string.punctuation,
}

# Templates for the text surrounding an inserted value.
_CONTEXT_TEMPLATES = ["{}"] * 8 + [
    "{}.",
    "{},",
    "({})",
    "<{}>",
    '"{}"',
    "W: {}",
    "{}P",
    "{}PPP",
    "{}\n",
]
_CONTEXT_TEMPLATES += ["W={}", 'W = "{}"', "W_W: {}"]

SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def bootstrap_labels(
    docs_df: DataFrame, max_docs: int = 1000, num_examples: int = 8000
) -> DataFrame:
    """Generate about ``num_examples`` short ``(text, spans)`` rows from up to ``max_docs`` texts.

    Samples the distinct texts with the lowest hashes. Null and empty texts are skipped.
    """
    hashed_df = docs_df.filter("text != ''").select(
        "text", F.xxhash64("text").alias("draw")
    )
    lowest_hashes_df = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(max_docs)
    )
    num_docs, max_hash = lowest_hashes_df.agg(F.count("*"), F.max("draw")).first()
    examples_per_doc = -(-num_examples // max(num_docs, 1))

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in get_texts(batch):
                rng, regex_spans = Random(text), list(find_candidate_spans(text))
                texts, spans = zip(
                    *(example(text, regex_spans, rng) for _ in range(examples_per_doc))
                )
                yield pa.record_batch(
                    {"text": texts, "spans": pa.array(spans, SPANS_ARROW_TYPE)}
                )

    sample_df = (
        hashed_df.filter(F.col("draw") <= F.lit(max_hash)).select("text").distinct()
    )
    return stage_to_parquet(
        sample_df.mapInArrow(generate_examples, f"text string, spans {SPANS_TYPE}")
    )


def example(text: str, regex_spans: list[Span], rng: Random) -> tuple[str, list[Span]]:
    """Build a labelled example by inserting up to three values into a random snippet of ``text``.

    ``regex_spans`` are the pattern matches in ``text``. A snippet that overlaps one is discarded.
    """
    start = rng.randrange(len(text))
    end = start + rng.choice([20, 40, 40, 120])
    is_pii_free = all(
        span_end <= start or span_start >= end
        for _, span_start, span_end in regex_spans
    )
    segments = [
        ("", word, "", None) for word in text[start:end].split(" ") if is_pii_free
    ]
    placeholders = _PLACEHOLDER_VALUES | {
        "W": [word for _, word, _, _ in segments if word.isalpha()] or ["name"]
    }

    def fill_template(template: str) -> str:
        return "".join(rng.choice(placeholders.get(char, char)) for char in template)

    for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
        kind = rng.choice([*PII_TEMPLATES, *[None] * len(PII_TEMPLATES)])
        value = fill_template(rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)))
        if regex_spans and rng.random() < 0.5:
            kind, span_start, span_end = rng.choice(regex_spans)
            value = text[span_start:span_end]
        prefix, suffix = map(fill_template, rng.choice(_CONTEXT_TEMPLATES).split("{}"))
        segments.insert(rng.randint(0, len(segments)), (prefix, value, suffix, kind))

    output, spans = "", []
    for prefix, value, suffix, kind in segments:
        output += prefix
        if kind:
            spans.append((kind, len(output), len(output) + len(value)))
        output += value + suffix + " " * (suffix != "\n")
    return output.removesuffix(" "), spans
