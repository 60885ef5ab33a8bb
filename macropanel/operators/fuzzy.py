"""An exact edit-distance join, implemented as an equi-join on blocking signatures.

Two strings within two edits become equal after deleting at most two characters from each, so these
deletion variants serve as signatures that unrelated strings rarely share. The number of variants is
quadratic in the length, so long strings are split into three segments instead: two edits leave one
segment intact and shift it by at most two positions. Every candidate pair is verified on the full
strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDIT_DISTANCE = 2

_MAX_DELETION_TEXT_LENGTH = 48


def fuzzy_match(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return ``(text, match, distance)`` for all text-candidate pairs at most two edits apart.

    Both inputs must have a single column. Distance counts insertions, deletions and substitutions.
    """
    probe_df = _blocking_signatures(
        texts_df.toDF("text").distinct(), slack=MAX_EDIT_DISTANCE
    )
    index_df = _blocking_signatures(
        candidates_df.toDF("text").distinct(), slack=0
    ).toDF("match", "signature")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    return (
        probe_df.join(index_df.hint("merge"), "signature")
        .select(
            "text",
            "match",
            F.levenshtein("text", "match", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _blocking_signatures(texts_df: DataFrame, slack: int) -> DataFrame:
    """Return ``(text, signature)``. Segments cover all lengths and offsets within ``slack``."""
    length = F.length("text")
    deletions_df = (
        texts_df.filter(length <= _MAX_DELETION_TEXT_LENGTH)
        .withColumn("i", F.explode(F.sequence(F.lit(1), length + 1)))
        .withColumn("j", F.explode(F.sequence(F.col("i"), F.greatest("i", length))))
        .selectExpr(
            "text",
            "xxhash64(left(text, i - 1) || substr(text, i + 1, j - i - 1) || substr(text, j + 1))",
        )
    )
    segments_df = (
        texts_df.filter(length > _MAX_DELETION_TEXT_LENGTH - MAX_EDIT_DISTANCE)
        .withColumn("whole", F.explode(F.sequence(length - slack, length + slack)))
        .withColumn("third", F.explode(F.sequence(F.lit(0), F.lit(2))))
        .withColumn("shift", F.explode(F.sequence(F.lit(-slack), F.lit(slack))))
        .withColumn("start", F.expr("third * (whole div 3) + shift + 1"))
        .filter(F.col("start") >= 1)
        .selectExpr("text", "xxhash64(whole, third, substr(text, start, whole div 3))")
    )
    return deletions_df.union(segments_df).toDF("text", "signature")
