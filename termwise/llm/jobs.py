"""Jobs that run the operators on the documents, labels and pages tables in a data directory."""

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from termwise.llm import piece_codec
from termwise.llm.byte_pairs import Vocabulary
from termwise.llm.extraction import extract_main_text
from termwise.llm.language import fit_language_model, identify_languages
from termwise.llm.licenses import scan_licenses
from termwise.llm.near_duplicates import find_near_duplicates
from termwise.llm.packing import tokenize_and_split, pack_pieces, compute_num_shards
from termwise.llm.pieces import PieceModel
from termwise.llm.quality import LineModel, assess_quality, fit_line_model
from termwise.llm.repeats import remove_repeats
from termwise.llm.search import build_index, search
from termwise.llm.sketches import SimilarityConfig
from termwise.llm.token_counts import count_tokens
from termwise.workspace import exists, materialize

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
QUERY_SAMPLE_INTERVAL = 50
FOLDS = 5


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def get_line_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Fit the line classifier on labelled documents, or return the prior if there are no labels."""
    labels_path = table_path(data_dir, "labels")
    if not exists(spark, labels_path):
        return LineModel()
    return fit_line_model(
        read_documents(spark, data_dir), spark.read.parquet(labels_path)
    )


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 50th document, using its full text as the query."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    index = materialize(build_index(docs))
    return search(index, queries.select(col("doc_id").alias("query_id"), "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, based on 80% word-bigram similarity."""
    docs = read_documents(spark, data_dir)
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2)).drop("row_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages each document repeats from earlier ones, and a hash of its remaining text."""
    deduplicated = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    remaining_text = coalesce("text", lit(""))
    normalized_text = regexp_replace(
        remaining_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "repeats")


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, boilerplate lines and quality filter result."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return assess_quality(docs, get_line_model(spark, data_dir)).drop("text")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))


def build_packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_documents(spark, data_dir)
    vocabulary = Vocabulary(tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir))
    chunks = tokenize_and_split(docs, vocabulary, END_OF_DOCUMENT).select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(chunks, compute_num_shards(docs))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence phrases and notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and marking the rest as ``held_out``."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", (fold == 0).alias("held_out")
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).drop("text", "lang")


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    model = PieceModel(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, model).drop("text")


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to its text."""
    model = PieceModel(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return piece_codec.encode(docs, model, verify=True).select(
        "doc_id", array_size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )
