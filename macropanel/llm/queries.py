"""Queries that run each corpus operator on a full input table and return a compact report."""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import optimization_barrier, string_array_literal
from macropanel.llm.centroids import (
    assign_clusters,
    filter_complete_vectors,
    fit_centroids,
    with_inertia,
)
from macropanel.llm.language import identify_language, train_language_model
from macropanel.llm.license_rules import PLAIN_NAME_RULES, RULES
from macropanel.llm.licenses import scan_licenses
from macropanel.llm.lines import drop_recurring_lines
from macropanel.llm.mixing import plan_source_mix
from macropanel.llm.packing import pack_pieces
from macropanel.llm.pii import detect_pii, train_tagger
from macropanel.llm.pii_labels import bootstrap_labels
from macropanel.llm.pii_patterns import KINDS
from macropanel.llm.salvage import read_archives
from macropanel.llm.search import quantise, top_k_search
from macropanel.llm.sharding import assign_shards
from macropanel.llm.simhash import find_near_duplicate_groups
from macropanel.llm.tokens import tokenize_to_pieces
from macropanel.llm.warc import PAGE_ID_FIELD, write_archives
from macropanel.operators.lookups import lookup
from macropanel.sources.tables import spread, table_path
from macropanel.storage.files import SharedPath
from macropanel.storage.scratch import new_scratch_folder, stage_to_parquet

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

# Upper bound on the size of a table value, so every record written from one can be read back.
MAX_VALUE_BYTES = 2**31

# Assigned cyclically to the sources in sorted order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(table_path(input_dir, table_name))


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the standard tokenizer. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near duplicates."""
    docs_df = spread(read_corpus(spark, input_dir))
    groups_df = find_near_duplicate_groups(docs_df, shingle_words=4, max_distance=4)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs_df = read_corpus(spark, input_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs_df.filter("NOT held_out"))
    return identify_language(
        spread(docs_df.select("doc_id", "held_out", "text")), model
    ).drop("text")


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_corpus(spark, input_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise(F.col("embedding")).alias("vector")
    )
    queries_df = vectors_df.filter("vec_id % 100 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_search(vectors_df, queries_df, k=10)


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences, with a CRC32 of each piece's token ids."""
    docs_df = spread(read_corpus(spark, input_dir))
    pieces_df = tokenize_to_pieces(
        docs_df, tokenizer_file(tokenizer_dir), SEQUENCE_TOKENS, by_word=True
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the regex matches."""
    docs_df = read_corpus(spark, input_dir).select("doc_id", "text")
    pii_df = detect_pii(spread(docs_df), train_tagger(bootstrap_labels(docs_df)))

    def count_matches(kind: str) -> Column:
        matches = F.filter("base_spans", lambda span: span["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        items = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return pii_df.select(
        "doc_id",
        *map(count_matches, KINDS),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_shards(
    spark: SparkSession, input_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    metadata_df = read_corpus(spark, input_dir).select(
        *("doc_id", "lang", "source"),
        (F.length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    cluster_cols = ["lang", "source", "size"]
    tiebreak_cols = ["size", "text_crc32", "doc_id"]
    return assign_shards(
        stage_to_parquet(metadata_df), cluster_cols, num_shards, tiebreak_cols
    ).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "curve_index"),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove boilerplate lines whose templates recur across documents."""
    return drop_recurring_lines(
        spread(read_corpus(spark, input_dir).select("doc_id", "text"))
    )


def archived_pages(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and index the records.

    Revisit records are resolved to their original responses. If ``folder`` is not given, the
    archives are written to a scratch directory that is removed when the application exits.
    """
    scratch_dir = new_scratch_folder(spark, "archives")
    write_archives(
        spread(read_corpus(spark, input_dir, "pages")), folder or scratch_dir
    )
    SharedPath(spark, scratch_dir).remove_at_exit()
    records_df, gaps_df = read_archives(
        spark, folder or scratch_dir, max_member_bytes=MAX_VALUE_BYTES
    )
    if gap := gaps_df.first():
        raise OSError(f"an archive was damaged in writing: {gap}")
    fields = F.col("fields")
    index_df = stage_to_parquet(
        records_df.select(
            fields[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses_df = (
        index_df.filter("record_type = 'response'").drop("record_type").distinct()
    )
    originals_df = responses_df.withColumnRenamed("page_id", "original")
    records_df = index_df.select("page_id", "record_type", "response")
    return lookup(records_df, originals_df, ["response"]).selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        "if(record_type = 'revisit', original, NULL) AS refers_to",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default source weights."""
    mix = plan_source_mix(spread(read_corpus(spark, input_dir)), SOURCE_WEIGHTS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def embedding_clusters(
    spark: SparkSession, input_dir: str, dimensions: int = 64
) -> DataFrame:
    """Group the embeddings into eight clusters and report each cluster's inertia."""
    embeddings_df = spread(read_corpus(spark, input_dir, "embeddings"))
    vector = optimization_barrier(quantise(F.col("embedding"))).alias("vector")
    vectors_df = stage_to_parquet(
        filter_complete_vectors(embeddings_df.select("vec_id", vector), dimensions)
    )
    centroids = fit_centroids(vectors_df, dimensions, clusters=8, passes=10, seed=3)
    digests = (
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    )
    assigned_df = stage_to_parquet(
        assign_clusters(vectors_df, centroids).select("vec_id", "cluster", "distance")
    )
    digest = string_array_literal(digests)[F.col("cluster")]
    return with_inertia(assigned_df).withColumn("centroid_sha256", digest)


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licences and the positions of literal mentions of common licences."""
    scanned_df = scan_licenses(
        spread(read_corpus(spark, input_dir).select("doc_id", "text"))
    )
    name_rule_ids = [RULES.index(rule) for rule in PLAIN_NAME_RULES]
    name_matches = F.filter("matches", lambda match: match["rule"].isin(name_rule_ids))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned_df.withColumn("base", name_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "licenses")).alias("labels"),
        "score",
        format_labels(F.col("licenses")).alias("resolved_labels"),
    )
