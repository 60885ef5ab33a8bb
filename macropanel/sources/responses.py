"""Read the manifests of saved responses and match their entries to the response files.

A response does not record its request or fetch time, so JSON Lines manifests give each file's
``path``, an id and the other columns of its row. A fetcher may overwrite the same file repeatedly,
in which case the file holds only the response for the latest entry that references it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from macropanel.functions.columns import all_of, optimization_barrier, all_not_null
from macropanel.operators.lookups import lookup
from macropanel.operators.upsert import union_by_name
from macropanel.storage.files import SharedPath
from macropanel.storage.scratch import stage_to_parquet


def read_lists(spark: SparkSession, folder: str, columns: StructType) -> DataFrame:
    """Read manifests into one ``(entry, problem, rejected_text)`` row per id or malformed line.

    The id is the first field of ``columns``. A line is ``malformed`` unless it is a single JSON
    object with a valid value for every column. Identical entries are deduplicated, and an id with
    conflicting entries is flagged as ``repeated_id``.
    """
    paths = [folder] if SharedPath(spark, folder).exists() else []
    line = F.regexp_replace(F.make_valid_utf8("value"), "\\A\N{BYTE ORDER MARK}", "")
    # ``from_json`` ignores trailing content, so require the line to parse twice within an array.
    pair = F.from_json(
        F.format_string("[%1$s,%1$s]", "rejected_text"), ArrayType(columns)
    )
    lines = (
        spark.read.text(paths, recursiveFileLookup=True)
        .select(line.alias("rejected_text"))
        .filter(F.trim("rejected_text") != "")
        .withColumn("pair", optimization_barrier(pair))
        .select(
            "rejected_text",
            F.when(F.size("pair") == 2, F.get("pair", 0)).alias("entry"),
        )
    )
    entry = F.col("entry")
    is_complete = all_of(entry[name].isNotNull() for name in columns.names)
    by_id = lines.filter(is_complete).groupBy(entry[columns.names[0]].alias("id"))
    entries = by_id.agg(
        F.min(entry).alias("entry"),
        F.when(F.min(entry) != F.max(entry), "repeated_id").alias("problem"),
        F.max("rejected_text").alias("rejected_text"),
    )
    malformed = lines.filter(~is_complete).withColumn("problem", F.lit("malformed"))
    return stage_to_parquet(union_by_name(entries.drop("id"), malformed))


def match_responses_to_files(
    manifest: DataFrame, files: DataFrame, ledger: DataFrame, allow_corrections: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the entries to ingest with their file's current content, and the rejected entries.

    An entry is ingested with its id as ``path``, so ``ledger`` maps each id to the content first
    found for it. That mapping is immutable unless ``allow_corrections`` is set, in which case a
    file overwritten without a new manifest line replaces the response of its latest entry.

    An entry that was never ingested is rejected as ``overwritten`` once a newer entry references
    its file. The latest entry is rejected as ``not_saved`` while its file is missing or unchanged
    since it was ingested for another entry.
    """
    entry = F.col("entry")
    fingerprint = F.struct("size", "modified_at")
    entry_id = entry[manifest.schema["entry"].dataType.names[0]]
    sort_key = F.struct(entry["batch_seq"], entry_id)
    entries = (
        manifest.filter(~all_not_null("problem"))
        .withColumns({"path": entry_id.cast("string"), "file": entry["path"]})
        .join(ledger.select("path", fingerprint.alias("landed")), "path", "left")
        .join(files.withColumnRenamed("path", "file"), "file", "left")
    )
    by_file = entries.groupBy("file").agg(
        F.max(sort_key).alias("newest"),
        F.bool_or(fingerprint.eqNullSafe(F.col("landed"))).alias("taken"),
    )
    is_latest = sort_key == F.col("newest")
    is_ingested = all_not_null("landed")
    is_saved = all_not_null("size") & ~F.col("taken")
    problem = (
        F.when(is_ingested, None)
        .when(~is_latest, "overwritten")
        .when(~is_saved, "not_saved")
    )
    is_pending = is_latest & is_saved & (~is_ingested | F.lit(allow_corrections))
    classified = stage_to_parquet(
        lookup(entries, by_file, ["file"], "inner").withColumns(
            {"problem": problem, "due": is_pending}
        )
    )
    pending = classified.filter("due").select(
        "path", "size", "modified_at", "file", entry
    )
    rejects = union_by_name(manifest, classified).filter(all_not_null("problem"))
    return pending, rejects.select(
        entry["path"].alias("path"), "problem", "rejected_text"
    )
