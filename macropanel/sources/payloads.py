"""Parsers for stored JSON responses from a time series API: observations and metadata.

Both parsers add a ``problem`` to each fetch: ``no_response`` for a null payload, ``malformed``
unless the whole payload is one JSON object, and ``no_data`` if the object lacks the requested data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import optimization_barrier, all_not_null
from macropanel.functions.numbers import parse_decimal
from macropanel.functions.periods import parse_iso_date
from macropanel.sources.tables import spread

# Sort key that orders fetches from oldest to newest.
FETCH_ORDER = ["batch_seq", "fetch_id"]

REJECT_COLUMNS = ["series_id", "batch_seq", "fetch_id", "problem", "rejected_text"]

_ENTRY_SCHEMA = "struct<date: string, value: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 is the JSON text up to the next number outside a string; group 2 is that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'


def parse_observations(fetches: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``entries``, its ``observations`` array with fields kept as strings."""
    parsed_df = _with_parsed_document(
        fetches, f"struct<observations: array<{_ENTRY_SCHEMA}>, end_mark: string>"
    )
    document = F.col("document")
    # A single non-object entry nulls the whole typed array, so fall back to parsing entry by entry.
    raw_entries = F.from_json(
        "payload", "observations array<string>", _STRICT_JSON_OPTIONS
    )["observations"]
    fallback_entries = F.transform(
        raw_entries,
        lambda entry: F.from_json(entry, _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    entries = F.when(
        document.isNotNull(), F.coalesce(document["observations"], fallback_entries)
    )
    return _with_problem(
        parsed_df.withColumn("entries", optimization_barrier(entries)),
        F.col("entries").isNotNull(),
    )


def parse_metadata(fetches: DataFrame) -> DataFrame:
    """Replace ``payload`` with an ``attributes`` map, which needs a string ``id`` to be valid.

    Values that are neither strings nor null are kept as their JSON text.
    """
    parsed_df = _with_parsed_document(fetches, "map<string, string>")
    id_type = F.schema_of_variant(
        F.from_json("payload", "id variant", _STRICT_JSON_OPTIONS)["id"]
    )
    attributes_df = parsed_df.withColumn(
        "attributes",
        optimization_barrier(_entries_with_exact_numbers(F.col("document"))),
    )
    return _with_problem(
        attributes_df.withColumn(
            "attributes", _deduplicate_map_keys(F.col("attributes"))
        ),
        id_type.eqNullSafe("STRING"),
    )


def explode_observations(fetches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one ``(*passthrough_cols, period, value)`` row per entry with a valid date and finite value.

    If ``passthrough_cols`` includes ``problem``, a rejected fetch yields one row with a null
    ``period`` and ``value``.
    """
    is_reject = (
        all_not_null("problem") if "problem" in passthrough_cols else F.lit(False)
    )
    typed_entry = F.struct(
        parse_iso_date(F.col("entry.date")).alias("period"),
        parse_decimal(F.col("entry.value")).alias("value"),
    )
    return (
        fetches.select(*passthrough_cols, F.explode_outer("entries").alias("entry"))
        .select(*passthrough_cols, optimization_barrier(typed_entry).alias("typed"))
        .select(*passthrough_cols, "typed.*")
        .filter(all_not_null("period", "value") | is_reject)
    )


def _with_parsed_document(fetches: DataFrame, schema: str) -> DataFrame:
    """Add ``document``: the parsed payload if it is exactly one JSON object, otherwise null.

    ``from_json`` stops after the first value and ignores trailing content. The payload is therefore
    parsed as the first element of an array whose second must be a sentinel holding the payload hash.
    """
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(',{"end_mark":"'), sentinel, F.lit('"}]')
    )
    parsed_pair = F.from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    return (
        spread(fetches)
        .withColumn("pair", optimization_barrier(parsed_pair))
        .withColumn(
            "document",
            F.when(F.get("pair", 1)["end_mark"] == sentinel, F.get("pair", 0)),
        )
    )


def _with_problem(parsed_df: DataFrame, has_data: Column) -> DataFrame:
    problem = (
        F.when(F.col("payload").isNull(), "no_response")
        .when(F.col("document").isNull(), "malformed")
        .when(~has_data, "no_data")
    )
    return (
        parsed_df.withColumn("problem", optimization_barrier(problem))
        .withColumn(
            "rejected_text", F.when(F.col("problem").isNotNull(), F.col("payload"))
        )
        .drop("payload", "pair", "document")
    )


def _entries_with_exact_numbers(attributes: Column) -> Column:
    """Return the map's entries, re-parsing numbers as quoted strings because ``from_json`` rounds them."""
    quoted_payload = F.regexp_replace("payload", _NEXT_NUMBER_PATTERN, '$1"$2"')
    values = F.zip_with(
        F.map_values(attributes),
        F.map_values(
            F.from_json(quoted_payload, "map<string, string>", _STRICT_JSON_OPTIONS)
        ),
        lambda parsed, exact: F.when(
            parsed.substr(1, 1).isin("[", "{"), parsed
        ).otherwise(exact),
    )
    entries = F.zip_with(
        F.map_keys(attributes), values, lambda k, v: F.struct(k.alias("key"), v)
    )
    return F.when(attributes.isNotNull(), entries)


def _deduplicate_map_keys(entries: Column) -> Column:
    """Build a map from the last entry for each key, since ``from_json`` preserves duplicate keys."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.map_from_entries(
        F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(entries)
    )
