"""Corpus jobs that run the operators with production settings over a directory of Parquet tables.

Each job returns one row per document, page, chunk or search result. Where the full output is large,
it returns counts and digests that can be used to audit a run or compare it with another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from loadbay.llm.bpe import ID_TYPE, BytePairCodec, decode_documents, encode_documents
from loadbay.llm.extraction import extract_main_text
from loadbay.llm.identifiers import IDENTIFIER_KINDS
from loadbay.llm.licenses import scan_licenses
from loadbay.llm.near_duplicates import find_near_duplicates
from loadbay.llm.packing import pack_documents
from loadbay.llm.quality import evaluate_quality
from loadbay.llm.salting import join_salted
from loadbay.llm.sanitising import sanitise
from loadbay.llm.search import top_inner_products
from loadbay.llm.sharding import assign_shards
from loadbay.llm.urls import UrlRule, classify_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS, RECORD_OVERHEAD = 40, 16
NEIGHBOURS = 5
QUERY_EVERY = 50
EMBEDDING_SCALE = 256

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# A page's URL path ends with its document id, e.g. /en/1234.html.
_URL_DOC_ID_PATTERN = r"://[^/?#]*(?:/[^/?#]*)?/([0-9]+)"

# Brute-force reference query for nearest_embeddings, in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor({EMBEDDING_SCALE} * x::DOUBLE)) AS v
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= {NEIGHBOURS}
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL; a page is bad if its document is low quality or toxic."""
    pages = read_table(spark, data_dir, "pages")
    doc_id = regexp_extract("url", _URL_DOC_ID_PATTERN, 1).try_cast("long")
    labels = read_table(spark, data_dir, "labels")
    labelled_urls = join_salted(
        pages.select("url", doc_id.alias("doc_id")),
        labels.selectExpr(
            "bigint(doc_id) AS doc_id", "quality = 0 OR toxic = 1 AS is_bad"
        ),
        "doc_id",
    )
    return classify_urls(pages, labelled_urls, URL_RULES)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts adjacent."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = assign_shards(records, col("size"), col("text_hash"), SHARDS)
    # Adding a shard shifts every size-based boundary, so no document has a stable grown_shard.
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every 50th embedding by integer inner product, excluding itself."""

    def quantise(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(EMBEDDING_SCALE * x.cast("double")))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = load_default_codec()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), codec)
    return decode_documents(encoded, codec).selectExpr(
        "doc_id",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_piece_manifest(read_table(spark, data_dir, "documents"))


def build_piece_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return one row per chunk, with a checksum instead of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, load_default_codec()).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *metric_columns, "base_failed", "kept", "outliers")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII identifiers by kind and list all spans that would be redacted."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sanitise(docs, spans_column="spans").select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
