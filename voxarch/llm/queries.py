"""Corpus report queries. Each applies one operator to a full table using its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.llm import decontamination, mixing, simhash, warc
from voxarch.llm.chat_template import format_turns, parse_conversations
from voxarch.llm.labelled import is_held_out
from voxarch.llm.prefix_forest import nearest_neighbours
from voxarch.llm.pretokens import resolve_tokenizer_path
from voxarch.llm.quality import QualityModel, quality_score, train_quality_model
from voxarch.llm.tables import read_corpus_table, read_documents
from voxarch.llm.token_counts import count_tokens
from voxarch.llm.token_store import read_token_store, write_token_store
from voxarch.llm.toxicity import toxicity_score, train_toxicity_model
from voxarch.sources.scratch import resolve_output_dir

QUALITY_CUTOFF = 0.3
TOXICITY_CUTOFF = 0.5

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_PASSES = 2

STORE_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

COUNT_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

QUERY_STRIDE = 50
N_NEIGHBOURS = 5


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss spans."""
    return format_turns(read_corpus_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows, parse them back, and hash the turns and loss text."""
    newline = F.lit("\n")
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
        ),
        "",
    )
    return parse_conversations(format_turns(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    warc_dir = resolve_output_dir(spark, data_dir, output_dir, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    read_result = warc.read_warc(
        spark, warc_dir, quarantine_dir=f"{warc_dir}/_quarantine", with_payloads=False
    )
    return warc.resolve_revisits(read_result.records).drop("url", "payload")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 AND page_id IS NOT NULL
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def store_tokens(
    docs: DataFrame, store_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to a token store, read it back, and return each one's offset, token count and checksum."""
    write_token_store(
        docs,
        store_dir,
        resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    stored_docs = read_token_store(docs.sparkSession, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token IDs, read them back, and return a per-document summary."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return store_tokens(docs, resolve_output_dir(spark, data_dir, output_dir, "tokens"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, searching across all embeddings."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )


def plan_standard_mix(sizes: DataFrame) -> DataFrame:
    """Build a plan that allocates :data:`MIX_BUDGET` across sources according to :data:`SOURCE_WEIGHTS`."""
    sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(sizes), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(
        sizes, mixing.compute_capped_targets(sources, [MIX_BUDGET], MAX_PASSES)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    sizes = mixing.compute_document_sizes(read_documents(spark, data_dir))
    return mixing.mix_report(sizes, plan_standard_mix(sizes)).drop("budget")


def _load_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", F.col(column).alias("label"))


def _predict_with_cutoff(docs: DataFrame, score: Column, cutoff: float) -> DataFrame:
    scored_docs = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def train_standard_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the corpus quality model on text and recorded length, excluding the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_quality_model(
        docs, _load_training_labels(spark, data_dir, "quality"), metadata=["n_chars"]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the cutoff."""
    docs = read_documents(spark, data_dir)
    return _predict_with_cutoff(
        docs,
        quality_score(docs, train_standard_quality_model(spark, data_dir)),
        QUALITY_CUTOFF,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using a model trained without the held-out fold."""
    labels = _load_training_labels(spark, data_dir, "toxic")
    model = train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )
    docs = read_documents(spark, data_dir)
    return _predict_with_cutoff(docs, toxicity_score(docs, model), TOXICITY_CUTOFF)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNT_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items and split them into questions and answers."""
    return decontamination.split_items(read_corpus_table(spark, data_dir, "benchmark"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, with its question and answer overlap."""
    return decontamination.contamination_report(
        read_documents(spark, data_dir), benchmark_items(spark, data_dir)
    )
