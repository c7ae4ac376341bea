"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory.
All stages except the last preserve the input columns, regardless of their names, and return an
empty DataFrame for empty input. Texts are never truncated.
"""

import argparse
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from termwise.llm import jobs
from termwise.llm.byte_pairs import Vocabulary
from termwise.llm.language import fit_language_model, identify_languages
from termwise.llm.near_duplicates import drop_near_duplicates
from termwise.llm.packing import tokenize_and_split, pack_pieces, compute_num_shards
from termwise.llm.quality import assess_quality
from termwise.llm.repeats import remove_repeats
from termwise.session import get_session
from termwise.workspace import new_temp_path

MIN_LANGUAGE_SHARE = 1 / 3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which one known language covers at least a third of the letters.

    Languages are learned from ``lang``. Spans that match none, such as gibberish, count toward no
    language. Null texts are dropped, but a null ``lang`` does not exclude a row. If ``lang`` is
    entirely null, only texts without letters are dropped. Duplicate rows get the same result.
    """
    model = fit_language_model(docs)
    is_known = (
        col("score") >= MIN_LANGUAGE_SHARE if model.languages else col("n_letters") > 0
    )
    return _filter_and_unwrap(identify_languages(_wrap_rows(docs), model), is_known)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short, repetitive or mostly boilerplate.

    The line classifier is trained on the labelled documents in the data directory. The filter
    depends only on the text, so duplicate rows get the same result and other nulls are ignored.
    """
    assessed_df = assess_quality(_wrap_rows(docs), jobs.get_line_model(spark, sf_dir))
    return _filter_and_unwrap(assessed_df, col("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Duplicate rows are kept once. Rows with a null id or no words pass through unchanged.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id.

    Updates ``n_chars`` and drops documents that lose all their words. Rows with a null text or id
    pass through unchanged. Duplicate rows get the same result.
    """
    deduped_df = remove_repeats(_wrap_rows(docs))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_intact = col("n_removed") == 0
    deduped_df = deduped_df.withColumn(
        "row", when(is_intact, col("row")).otherwise(updated_row)
    )
    return _filter_and_unwrap(
        deduped_df, is_intact | (col("n_removed") < col("n_words"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Duplicates and null ids are packed too. A null text yields only the end-of-document token.
    """
    vocabulary = Vocabulary(jobs.tokenizer_path(jobs.BYTE_PAIR_FILE))
    packed_df = pack_pieces(
        tokenize_and_split(docs, vocabulary, jobs.END_OF_DOCUMENT),
        compute_num_shards(docs),
    )
    return packed_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to ``output_dir/<stage>``, which must not exist yet,
    and read back. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        stage_path = posixpath.join(output_dir, name)
        result_df.write.parquet(stage_path)
        docs = spark.read.schema(result_df.schema).parquet(stage_path)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest the full row in a struct so operators cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _filter_and_unwrap(wrapped_df: DataFrame, condition: Column) -> DataFrame:
    return wrapped_df.filter(condition).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir, arguments.output_dir)
