"""The corpus operators applied to whole tables with their standard parameters.

Each job takes (spark, tables_dir), reads every document or vector whole and returns one row for each.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrx.llm import bpe
from tallyrx.llm.centroids import cluster
from tallyrx.llm.columns import WORD, whole_text
from tallyrx.llm.exact_dedup import find_copies
from tallyrx.llm.license_scan import MAIN_PHRASES, places_of, with_licenses
from tallyrx.llm.line_dedup import drop_repeated_lines
from tallyrx.llm.mixing import mixing_plan, with_copies
from tallyrx.llm.near_dedup import near_duplicates
from tallyrx.llm.perplexity import judge
from tallyrx.llm.quality_rules import check_rules
from tallyrx.llm.secret_scan import RULES, find_secrets
from tallyrx.llm.sharding import kd_shards
from tallyrx.session import checkpoint_dir, ship_package


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that were labelled good."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").filter("quality = 1").select("doc_id")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifiers in each document, and how freely they let it be reused."""
    scanned = with_licenses(documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    scanned = scanned.withColumn("main", places_of("licenses", MAIN_PHRASES))
    place = F.transform("main", lambda found: found["place"])
    label = F.create_map(*[F.lit(x) for pair in MAIN_PHRASES.items() for x in pair])
    main = F.transform("main", lambda found: F.element_at(label, found["phrase"]))
    return scanned.select("doc_id", "licenses.n_words", F.size("main").cast("bigint").alias("n_base"),
                          F.array_min(place).alias("first_word"), F.array_max(place).alias("last_word"),
                          F.array_join(F.array_sort(F.array_distinct(main)), ",").alias("base_labels"),
                          F.array_join("licenses.labels", ",").alias("labels"), "licenses.score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one of each that stays."""
    return near_duplicates(documents(spark, tables_dir), width=4)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the text they decode to, with the byte-level
    vocabulary in the folder that TOKENIZER_DIR names."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ship_package(spark)
    tokens = documents(spark, tables_dir).select("doc_id", bpe.round_trip(whole_text("text"), definition).alias("tokens"))
    return tokens.select("doc_id", bpe.n_tokens("tokens.token_ids").alias("n_tokens"), F.sha2("tokens.token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("tokens.decoded"), 256).alias("decoded_sha256"))


def model_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's perplexity under a model of the trusted documents, and whether its language's range holds it."""
    return judge(documents(spark, tables_dir), trusted_ids(spark, tables_dir))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes that keep documents of like length, source and language together."""
    text = whole_text("text")
    docs = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang")
    code = lambda name: F.crc32(F.coalesce(name, F.lit("")).cast("binary"))
    placed = kd_shards(docs, "doc_id", "size", {"length": F.log1p("size"), "source": code("source"), "lang": code("lang")}, shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    size = F.regexp_count(whole_text("text"), F.lit(WORD)).cast("bigint")
    docs = documents(spark, tables_dir).select("doc_id", "source", size.alias("size"))
    mixed = with_copies(docs, mixing_plan(docs, "doc_id", "source", "size"), "doc_id", "source")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one of each that stays."""
    return find_copies(documents(spark, tables_dir))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that the quality rules are about, and each document's verdict."""
    judged = check_rules(documents(spark, tables_dir).select("doc_id", "text")).drop("text").select("doc_id", "measures.*", "failed_rules")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & (F.size("failed_rules") == 0)})


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that earlier documents hold."""
    kept = drop_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where secrets stand in each document, from a ledger that starts empty, so that every text is scanned."""
    ledger = f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"), ledger)
    main = [rule.kind for rule in RULES[:3]]
    text = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in main],
                        F.sha2(text(F.filter("findings", lambda f: f["kind"].isin(main))), 256).alias("base_sha256"),
                        text(F.col("findings")).alias("spans"), "blob")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the vectors in ``embeddings``, after three rounds of k-means."""
    placed = cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), clusters=16, rounds=3, width=64)
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
