"""Group rare spelling variants under frequent words at edit distance 1.

Every prefix is a node in a forward trie and every suffix a node in a reversed trie. Each word is
indexed by (prefix, suffix) node pairs: a *skip* entry around each letter and a *gap* entry at each
letter boundary. Two skip entries with the same key indicate a substitution, and a skip entry that
matches a gap entry indicates an insertion. Node ids are collision-free, so matches need no
verification. The index stores only counts and best candidates, so word pairs are never
materialized.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import let
from macropanel.llm.tries import sample_range_boundaries, with_trie_nodes
from macropanel.operators.lookups import lookup
from macropanel.operators.ranking import with_global_row_number
from macropanel.storage.scratch import stage_to_parquet

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

_PAIR_COLUMNS = ["prefix", "suffix"]


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` letters.

    Only ASCII is lowercased. Long texts are not truncated, and null or empty text yields no words.
    Duplicate rows yield duplicate words, null ids are preserved, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{min_length},}}+"), 0
    )
    word = F.col("word")
    # translate() is slow, so apply it only to the few words that are not already lowercase.
    lowercased = (
        F.when(F.lower(word) == word, word)
        .otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))
        .alias("word")
    )
    return docs.select("doc_id", F.explode(matches).alias("word")).select(
        "doc_id", lowercased
    )


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return ``(word, n)`` for non-null words that meet the length and count thresholds."""
    words = occurrences.select("word").filter(F.length("word") >= min_length)
    return (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(vocabulary: DataFrame, dominance: float = 5) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each ``word`` with frequency ``n``.

    ``n_near`` counts the neighbors: words one code point insertion, deletion or substitution away.
    The most frequent neighbor, with ties broken by code point order, is the word's ``form`` if it
    is at least ``dominance`` times as frequent; otherwise ``form`` and ``form_n`` are null.
    ``root`` is found by following forms transitively, and is the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null word or without a positive count are
    dropped, other columns are ignored, and empty input returns no rows. Cost is linear in word
    length.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    valid = vocabulary.filter("word IS NOT NULL AND n > 0")
    counts = stage_to_parquet(valid.groupBy("word").agg(F.sum("n").alias("n")))
    # Assign ids in rank order, so the best candidate in any set is the one with the minimum id.
    words = with_global_row_number(counts, [F.desc("n"), "word"], "id")
    candidates = words.selectExpr("id AS best", "word AS best_word", "n AS best_n")
    is_dominant = F.col("best_n") >= dominance * F.col("n")
    word_forms = stage_to_parquet(
        lookup(
            words.join(_find_neighbors(words), "id", "left"), candidates, ["best"]
        ).select(
            "word",
            F.when(is_dominant, F.col("best_word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_dominant, F.col("best_n")).alias("form_n"),
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_neighbors(words: DataFrame) -> DataFrame:
    """Return ``(id, n_near, best)``; ``best`` is the minimum neighbor id or the word's own id."""
    entries = stage_to_parquet(_build_index_entries(words))
    word_id = F.col("id")
    is_skip = F.col("skips")
    starts_run = F.col("starts_run")
    index = (
        entries.groupBy(*_PAIR_COLUMNS)
        .agg(
            F.count_if(is_skip).alias("skipping"),
            F.min(F.when(is_skip, word_id)).alias("best_skipping"),
            F.count_if(starts_run).alias("longer"),
            F.min(F.when(starts_run, word_id)).alias("best_longer"),
            F.min(F.when(~is_skip, word_id)).alias("shorter"),
        )
        .filter("skipping > 1 OR longer > 0 AND shorter IS NOT NULL")
    )
    shorter_id = F.when(starts_run, F.col("shorter"))
    neighbor_count = F.when(
        is_skip, F.col("skipping") - shorter_id.isNull().cast("int")
    )
    best_id = F.when(is_skip, F.least("best_skipping", shorter_id))
    return (
        entries.join(index, _PAIR_COLUMNS)
        .groupBy("id")
        .agg(
            F.sum(neighbor_count.otherwise(F.col("longer"))).alias("n_near"),
            F.min(best_id.otherwise(F.col("best_longer"))).alias("best"),
        )
    )


def _build_index_entries(words: DataFrame) -> DataFrame:
    """Return ``(id, prefix, suffix, skips, starts_run)`` for pairs of nodes other words may share.

    Deleting any letter from a run of identical letters gives the same word, so only the first one,
    flagged by ``starts_run``, counts as an insertion.
    """
    with_nodes = words.select("id", "word")
    for output_col, text in {
        "prefixes": F.col("word"),
        "suffixes": F.reverse("word"),
    }.items():
        with_nodes = with_trie_nodes(
            with_nodes, text, output_col, sample_range_boundaries(words, text)
        )

    def build_entries(letters: Column, skips: bool) -> Column:
        def build_entry(prefix: Column, position: Column) -> Column:
            differs_from_previous = ~F.get(letters, position).eqNullSafe(
                F.get(letters, position - 1)
            )
            return F.struct(
                prefix.alias("prefix"),
                F.get("suffixes", F.size(letters) - position - int(skips)).alias(
                    "suffix"
                ),
                F.lit(skips).alias("skips"),
                (F.lit(skips) & differs_from_previous).alias("starts_run"),
            )

        return F.transform("prefixes", build_entry)

    entries = let(
        F.regexp_extract_all("word", F.lit("(?s)."), 0),
        lambda letters: F.concat(
            build_entries(letters, skips=True), build_entries(letters, skips=False)
        ),
    )
    return with_nodes.select("id", F.inline(entries)).filter("suffix IS NOT NULL")


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words that have a form, using pointer jumping (path doubling)."""
    links = word_forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not links.filter("moved").isEmpty():
        next_hops = links.selectExpr("word AS root", "root AS further")
        links = stage_to_parquet(
            lookup(links, next_hops, ["root"]).selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    return links.drop("moved")
