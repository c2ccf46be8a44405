"""Queries that run the corpus operators with production settings on the full tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.decontamination import find_contamination
from formbook.llm.jaccard import jaccard_join
from formbook.llm.language import train_language_model
from formbook.llm.licenses import detect_document_licenses, train_license_model
from formbook.llm.neighbours import find_nearest_neighbours
from formbook.llm.packing import pack_documents
from formbook.llm.sharding import assign_shards
from formbook.llm.token_files import read_token_files, write_token_files
from formbook.llm.tokens import Vocabulary
from formbook.llm.toxicity import THRESHOLD, train_toxicity_model
from formbook.llm.url_filter import ALLOW, BLOCK, Rule, UrlPolicy, classify_urls
from formbook.llm.vector_index import build_index
from formbook.sources.folders import create_scratch_folder
from formbook.sources.tables import read_table

SHARDS = 8
SEQUENCE_TOKENS = 2048
NEIGHBOURS = 5
QUERY_EVERY = 50
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and score, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    prediction = train_language_model(docs.filter(~is_held_out)).predict("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    ).select(
        "doc_id",
        "held_out",
        F.col("prediction.language").alias("lang_pred"),
        "prediction.score",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return jaccard_join(read_table(spark, sf_dir, "documents")).groups()


def near_duplicate_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the output of ``near_duplicate_groups`` plus each document's number of direct matches."""
    return jaccard_join(read_table(spark, sf_dir, "documents")).link_counts()


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, length and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    write_token_files(read_table(spark, sf_dir, "documents"), folder, vocabulary)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, co-locating duplicate texts."""
    return assign_shards(read_table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "offset",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence family, or ``unknown``, with the supporting evidence."""
    docs = read_table(spark, sf_dir, "documents")
    return detect_document_licenses(docs, train_license_model(docs)).withColumn(
        "families", F.array_join("families", ",")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using URL rules or its host's trust and distrust scores."""
    return classify_urls(read_table(spark, sf_dir, "pages"), UrlPolicy(URL_RULES))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    report = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(build_index(embeddings), queries, NEIGHBOURS)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return pack_for_training(read_table(spark, sf_dir, "documents")).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents using the production vocabulary and sequence length."""
    return pack_documents(
        docs, Vocabulary.load("word_bpe_49k.json", end_id=0), SEQUENCE_TOKENS
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
