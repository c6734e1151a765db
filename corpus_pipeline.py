"""From raw documents to token ids: language ID, line and document dedup, decontamination, BPE.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
including extra ones. Every stage handles null, empty and very long texts, and empty tables.
Duplicate rows with the same ``doc_id`` count as one document and are kept or dropped together.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit, struct

from tillstream.llm.byte_bpe import MULTILINGUAL_RANKS, ByteBpe
from tillstream.llm.corpus import read_corpus, stored, vocabulary_path
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.language import LANGUAGE_VOCABULARY, LanguageModel
from tillstream.llm.line_dedup import LineIndex
from tillstream.llm.vocabularies import read_sentence_pieces

MIN_LANGUAGE_SCORE = 0.5


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so operator outputs cannot overwrite them."""
    passthrough_cols = [col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(packed_df: DataFrame, columns: list[str]) -> DataFrame:
    return packed_df.select(
        *(name if name == "text" else f"others.`{name}`" for name in columns)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents that have a ``lang`` label. If there are none, texts
    cannot be scored and every text that contains a letter is kept.
    """
    model = LanguageModel.fit(
        docs, read_sentence_pieces(vocabulary_path(LANGUAGE_VOCABULARY))
    )
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = model.identify(_pack_passthrough_columns(docs))
    return _unpack_passthrough_columns(
        scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE), docs.columns
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and recompute ``n_chars``.

    Only the document with the largest ``doc_id`` keeps a shared line. Documents left blank by the
    removal are dropped. Texts that were already null or empty are kept as empty strings.
    """
    cleaned_df = LineIndex.build(docs).drop_common_lines(
        _pack_passthrough_columns(docs)
    )
    filtered_df = cleaned_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return _unpack_passthrough_columns(filtered_df, docs.columns).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null texts are encoded as empty strings. Existing columns with the same names are overwritten.
    """
    tokenizer = ByteBpe.from_ranks(vocabulary_path(MULTILINGUAL_RANKS))
    original_bytes = coalesce("text", lit("")).cast("binary")
    derived_cols = {
        "n_tokens": array_size("token_ids").cast("bigint"),
        "lossless": col("decoded_bytes") == original_bytes,
    }
    encoded_df = tokenizer.round_trip(docs).withColumns(derived_cols)
    return encoded_df.drop("text", "decoded_bytes", "token_starts", "token_ends")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
