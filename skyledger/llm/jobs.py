"""Jobs that run the corpus operators with production settings. Each job takes `(spark, data_dir)`."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, language, simhash, token_counts
from skyledger.llm.embedding_dedup import find_near_duplicate_vectors
from skyledger.llm.licence_catalogue import load_known_licences
from skyledger.llm.licences import scan_licences
from skyledger.llm.mixing import Mixture, MixtureConfig
from skyledger.llm.neighbours import NeighbourGraph
from skyledger.llm.style_tree import extract_main_text
from skyledger.llm.tokenizer import load_tokenizer
from skyledger.operators.joins import distinct_values
from skyledger.sources.dataset import read_table

ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
DUPLICATE_COSINE = 0.95
NEIGHBOURS = 20
QUERY_ID_STRIDE = 20


def compute_encoding_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, and add SHA-256 digests of both results for comparison across systems."""
    encoded = bpe.encode_and_decode(
        docs.select("doc_id", "text"), load_tokenizer(ENCODING_TOKENIZER)
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests, "packed_ids")


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus word count, with source weights cycling 3, 1, 2 and at most two epochs."""
    sources = sorted(
        distinct_values(docs, "source"), key=lambda source: (source is None, source)
    )
    config = MixtureConfig(
        dict(zip(sources, cycle(SOURCE_WEIGHT_CYCLE))), share=1.5, max_epochs=2
    )
    return Mixture(docs, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), config)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and decode each document, returning the token count and a digest of each result."""
    return compute_encoding_digests(read_table(spark, data_dir, "documents")).drop(
        "packed_ids"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and find the truncation point for documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs, load_tokenizer(COUNTING_TOKENIZER), CONTEXT_TOKENS
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "fitting_chars",
        "fitting_tokens",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licences and notices in every document."""
    scanned = scan_licences(
        read_table(spark, data_dir, "documents"), load_known_licences(spark)
    )
    return scanned.select(
        "doc_id",
        "licences",
        (F.size("licences") > 0).alias("has_licence"),
        "is_licence_text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mixture."""
    return build_standard_mixture(read_table(spark, data_dir, "documents")).taken()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all, flagging the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predicted = language.classify(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and keep the minimum id in each group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), DUPLICATE_COSINE
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for every 20th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourGraph(vectors).search(
        vectors.where(F.col("vec_id") % QUERY_ID_STRIDE == 0), NEIGHBOURS
    )
