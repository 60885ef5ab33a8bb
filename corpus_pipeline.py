"""Pipeline that turns raw documents into training sequences.

Each stage consumes the previous stage's output and processes texts in full, without truncation.
All stages but the last preserve their input columns, including extra columns whose names collide
with an operator's own. Nulls, ties and duplicate rows are handled by the underlying operator.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.documents import WORD_PATTERN
from macropanel.llm.language import identify_language, train_language_model
from macropanel.llm.lines import drop_recurring_lines
from macropanel.llm.mixing import plan_source_mix, build_mixed_documents
from macropanel.llm.packing import assemble_sequences, pack_tokens
from macropanel.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_corpus,
    tokenizer_file,
)
from macropanel.llm.simhash import drop_near_duplicates
from macropanel.llm.tokens import tokenize_to_pieces
from macropanel.session import build_session
from macropanel.sources.tables import spread, table_path
from macropanel.storage.scratch import stage_to_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score below ``MIN_LANGUAGE_SCORE``.

    A null ``lang`` is filled with the prediction. If there are no labels to train on, every
    document that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_pack_row(spread(docs)), model)
    confident_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    lang = F.coalesce("row.lang", "lang_pred")
    return _unpack_row(
        confident_df.withColumn("row", F.col("row").withField("lang", lang))
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line only in its first document, and drop documents that become blank."""
    cleaned_df = drop_recurring_lines(_pack_row(docs), keep_first=True)
    filtered_df = cleaned_df.filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _update_char_count(_unpack_row(filtered_df))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each connected group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the source weights. Copies keep their id."""
    return _update_char_count(
        build_mixed_documents(docs, plan_source_mix(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each, with its ``ids``, to a training sequence.

    Rows that share an id, such as copies from source mixing, are numbered by ``copy``. Other input
    columns are dropped.
    """
    options = {"by_word": True, "with_document": True}
    pieces_df = tokenize_to_pieces(
        spread(docs), tokenizer_file(), SEQUENCE_TOKENS, **options
    )
    return pack_tokens(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write ``sequences`` and ``pieces``, which records their layout."""
    parser = argparse.ArgumentParser(
        description="Build training sequences from raw documents."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for sequences.parquet and pieces.parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    pieces_df = run(spark, args.input)
    pieces_df.drop("ids").write.parquet(table_path(args.output, "pieces"))
    assemble_sequences(pieces_df).write.parquet(table_path(args.output, "sequences"))


def _pack_row(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that an operator's output cannot overwrite its columns."""
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    return docs.select("doc_id", "text", row)


def _unpack_row(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(char_count, "n_chars"))


if __name__ == "__main__":
    main()
