"""Finding licence statements with ordered signature rules, in built-in expressions only.

A text is read as lower-case words, so line breaks, comment marks and punctuation do not matter.
Each word is looked up among the rules' keywords, and only where one stands are that keyword's
rules tried, on the words around it. Matches that overlap are then resolved among their neighbours.
Both steps look a fixed number of words ahead and back, so work is linear in the text.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import let, long_array_literal, string_array_literal
from macropanel.llm.license_rules import (
    CONFIDENCE,
    KEYWORD_MARKER,
    PRIORITY,
    RULES,
    Rule,
)

# In lower-case text: a run of ASCII letters, digits and anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# No standard rule spans more words than this on either side of its keyword.
CONTEXT_RADIUS = 20

_OUTPUT_COLUMNS = ["n_words", "matches", "detections", "licenses", "score"]


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = CONTEXT_RADIUS
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``detections``, ``licenses`` and ``score``, replacing such.

    ``matches`` has a ``(start, end, rule, kind, label)`` for every place where a rule fits, in
    order of place; words count from 0 and the end is exclusive. ``detections`` are the matches that
    no other suppresses. A match suppresses those of lower priority that it overlaps, and those of
    its own priority that it contains; on the same words the earlier rule wins. A guard, which has
    no label, only suppresses. ``licenses`` are the distinct labels detected, sorted, and ``score``
    is the confidence of the best detection, 0 without any. A rule sees ``reach`` words either way.

    Texts of any length are scanned whole. A null or empty one has no words and no matches. All
    rows and other columns stay, repeated rows too, and nothing is shuffled.
    """

    def scan(words: Column) -> Column:
        return let(
            _match_rules_by_position(words, rules, reach),
            lambda places: report(words, places),
        )

    def report(words: Column, places: Column) -> Column:
        kept = _add_rule_metadata(_filter_suppressed_matches(places, reach), rules)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _add_rule_metadata(F.flatten(places), rules).alias("matches"),
            F.filter(kept, lambda match: match["label"].isNotNull()).alias(
                "detections"
            ),
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    scanned = docs.drop(*_OUTPUT_COLUMNS).select(
        "*", F.inline_outer(F.array(let(words, scan)))
    )
    confidence = F.create_map(
        *(F.lit(item) for pair in CONFIDENCE.items() for item in pair)
    )
    scores = F.transform("detections.kind", lambda kind: confidence[kind])
    return scanned.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct("detections.label")),
            "score": F.coalesce(F.array_max(scores), F.lit(0.0)),
        }
    )


def _match_rules_by_position(
    words: Column, rules: Sequence[Rule], reach: int
) -> Column:
    """For each keyword in the text at which any rule fits, ``(start, end, rule, priority)``s."""
    by_keyword = defaultdict(list)
    for no, rule in enumerate(rules):
        by_keyword[rule.keyword].append(no)
    priorities = long_array_literal(PRIORITY[rule.kind] for rule in rules)

    def attempts(keyword: Column, context: Column) -> Column:
        """One branch per keyword keeps every pattern a literal, which is compiled only once."""

        def attempt(no: int) -> Column:
            found = F.regexp_extract(context, f" ({rules[no].pattern}) ", 1)
            return F.struct(F.lit(no).alias("rule"), found.alias("text"))

        def branch(earlier: Column, word: str) -> Column:
            return earlier.when(
                keyword == word, F.array(*map(attempt, by_keyword[word]))
            )

        return reduce(branch, by_keyword, F.when(keyword.isNull(), None))

    def matches_at(at: Column) -> Column:
        def located(found: Column) -> Column:
            start = at - _count_spaces(
                F.substring_index(found["text"], KEYWORD_MARKER, 1)
            )
            return F.struct(
                start.alias("start"),
                (start + _count_spaces(found["text"]) + 1).alias("end"),
                found["rule"].alias("rule"),
                priorities[found["rule"]].alias("priority"),
            )

        tried = let(
            _keyword_context(words, at, reach),
            lambda context: attempts(words[at], context),
        )
        return F.transform(F.filter(tried, lambda found: found["text"] != ""), located)

    keywords = F.transform(
        words, lambda word, at: F.when(word.isin(list(by_keyword)), at)
    )
    places = F.transform(F.array_compact(keywords), matches_at)
    return F.filter(places, lambda matches: F.size(matches) > 0)


def _keyword_context(words: Column, at: Column, reach: int) -> Column:
    """The words around a keyword, which is marked, with a space before and after each."""
    first = F.greatest(at - reach, F.lit(0))
    before = F.slice(words, first + 1, at - first)
    after = F.slice(words, at + 2, reach)
    marked = F.concat(F.lit(KEYWORD_MARKER), words[at])
    return F.concat_ws(" ", F.lit(""), before, marked, after, F.lit(""))


def _filter_suppressed_matches(places: Column, reach: int) -> Column:
    """Matches can overlap only if their keywords are within twice the reach of each other."""

    def survivors(matches: Column, no: Column) -> Column:
        near = F.flatten(
            F.slice(places, F.greatest(no - 2 * reach, F.lit(0)) + 1, 4 * reach + 1)
        )
        return F.filter(
            matches, lambda own: ~F.exists(near, lambda rival: _suppresses(rival, own))
        )

    return F.flatten(F.transform(places, survivors))


def _suppresses(rival: Column, own: Column) -> Column:
    overlaps = (rival["start"] < own["end"]) & (own["start"] < rival["end"])
    contains = (rival["start"] <= own["start"]) & (own["end"] <= rival["end"])
    is_longer = rival["end"] - rival["start"] > own["end"] - own["start"]
    wins_among_equals = contains & (is_longer | (rival["rule"] < own["rule"]))
    lead = rival["priority"] - own["priority"]
    return overlaps & ((lead > 0) | (lead == 0) & wins_among_equals)


def _add_rule_metadata(matches: Column, rules: Sequence[Rule]) -> Column:
    kinds = string_array_literal(r.kind for r in rules)
    labels = string_array_literal(r.label for r in rules)

    def describe(match: Column) -> Column:
        return F.struct(
            *(match[name].alias(name) for name in ("start", "end", "rule")),
            kinds[match["rule"]].alias("kind"),
            labels[match["rule"]].alias("label"),
        )

    return F.transform(F.sort_array(matches), describe)


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
