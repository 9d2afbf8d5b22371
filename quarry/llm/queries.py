"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_contamination
from quarry.llm.filter_audit import audit_filters
from quarry.llm.jaccard_join import link_similar
from quarry.llm.language import identify_language, learn_dictionaries
from quarry.llm.manifest import build_manifest
from quarry.llm.nearest import top_inner_products
from quarry.llm.pack import pack
from quarry.llm.passages import remove_known_passages
from quarry.llm.personal_data import find_personal_data, span_text
from quarry.llm.repeats import remove_repeats
from quarry.llm.resample import resample
from quarry.llm.toxicity import learn_lexicon, score_toxicity
from quarry.llm.url_filter import ALLOW, BLOCK, judge_urls
from quarry.sources.tables import table_path

URL_RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold_of(id_column: str, folds: int) -> Column:
    """Which of so many parts a row belongs to: the CRC-32 of its id as text, modulo."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least 75 % of a benchmark item."""
    return find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by their resemblance to those labelled good."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for the url of every page."""
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document. A quarter is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    known = learn_dictionaries(documents, ~held_out)
    return identify_language(documents.select("doc_id", "text"), known).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners by inner product for every twentieth vector id."""
    return top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by similar text."""
    return link_similar(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    lexicon = learn_lexicon(documents, _table(spark, tables_dir, "labels"), ~held_out)
    return score_toxicity(documents.select("doc_id", "text"), lexicon).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC-32 of each list of token ids, as little-endian 32-bit numbers."""
    bounds, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens. A checksum stands for the ids."""
    digest = F.arrow_udf(ids_crc32, "long")
    return pack(_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", digest("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")

    def of(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(span_text(of(*base)), 256).alias("base_sha256"),
        span_text(F.col("personal_data")).alias("spans"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat."""
    return remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of applying them."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def tamper_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks every document against a Merkle tree of the table. A fifth of the texts are
    lower-cased on purpose, to show that the check notices it."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    changed = F.when(fold_of("doc_id", 5) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return build_manifest(_table(spark, tables_dir, "documents"), changed, with_proofs=False)


def documents_without_known_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    return remove_known_passages(_table(spark, tables_dir, "documents"), with_text=False)
