"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Large outputs, such as texts and token ids, are reported as checksums. Tokenizer files are read from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmargin.llm.dedup.embeddings import embedding_components
from shelfmargin.llm.dedup.exact_repeats import find_repeats
from shelfmargin.llm.dedup.fuzzy_passages import remove_passages
from shelfmargin.llm.dedup.simhash import simhash_components
from shelfmargin.llm.filters.toxicity import (
    CATEGORY_SEEDS,
    score_toxicity,
    train_toxicity,
)
from shelfmargin.llm.filters.urls import ALLOW, BLOCK, classify_urls, create_rule_table
from shelfmargin.llm.tokens.packing import (
    SequenceLimits,
    split_into_pieces,
    pack_pieces,
)
from shelfmargin.llm.tokens.piece_codec import encode_pieces
from shelfmargin.llm.tokens.token_files import read_token_files, write_token_files
from shelfmargin.scratch import new_scratch_path

# A duplicate span of more than 50 words counts as a passage, regardless of its byte length.
PASSAGE_WORDS = 51

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parsed AS (
    SELECT row_number() OVER () AS line, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(r.host || r.path) DESC) = 1
"""


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the rule that determined it."""
    pages_df = load_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, create_rule_table(spark, URL_RULES)).drop("url")


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates passages of 50+ words from earlier documents."""
    deduplicated_df = remove_passages(_read_document_texts(spark, data_dir))
    return deduplicated_df.withColumn(
        "kept_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    ).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by 400-byte substrings repeated in the corpus.

    ``n_passage_words`` counts the words in repeated passages, which may be shorter than 400 bytes.
    """
    byte_count = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    passage_word_count = F.expr(
        "aggregate(word_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return find_repeats(
        _read_document_texts(spark, data_dir), min_bytes=400, min_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        byte_count.alias("n_bytes"),
        (byte_count - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        passage_word_count.alias("n_passage_words"),
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, with library parity and round-trip checks."""
    encoded_df = encode_pieces(
        _read_document_texts(spark, data_dir), get_tokenizer_path("piece_bpe_32k.model")
    )
    return _replace_ids_with_checksum(encoded_df)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings with a cosine similarity of at least 0.95."""
    return embedding_components(
        load_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a SimHash Hamming distance of at most 2."""
    return simhash_components(
        _read_document_texts(spark, data_dir), shingle_words=3, max_distance=2
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a 2,048-token sequence and an offset within it."""
    texts_df = _read_document_texts(spark, data_dir)
    limits = SequenceLimits(tokens=2048)
    pieces_df = split_into_pieces(
        texts_df,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
        length=limits.tokens,
    )
    return pack_pieces(_replace_ids_with_checksum(pieces_df), texts_df.count(), limits)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity by category, using a classifier chain trained on the labels."""
    texts_df = _read_document_texts(spark, data_dir)
    model = train_toxicity(
        texts_df, load_table(spark, data_dir, "labels"), seeds=CATEGORY_SEEDS
    )
    return score_toxicity(texts_df, model).drop("text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, then read each document's ids back."""
    output_dir = new_scratch_path(spark, "token-files")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        _read_document_texts(spark, data_dir), output_dir, tokenizer_path, end_id=1
    )
    return _replace_ids_with_checksum(read_token_files(spark, output_dir))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
