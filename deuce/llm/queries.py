"""Each operator over the whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deuce.llm.hard_negatives import hard_negatives
from deuce.llm.language import language, learn_profiles
from deuce.llm.lexical import lexical_search
from deuce.llm.licenses import license_matches
from deuce.llm.mixing import capped_shares, mix_sources
from deuce.llm.packing import pack_sequences, tokenizer_path
from deuce.llm.secret_scan import secret_spans
from deuce.llm.simhash import near_duplicates
from deuce.llm.staging import staged
from deuce.llm.token_files import read_token_files, write_token_files
from deuce.llm.topk import exact_top_k, scaled_components, usable
from deuce.llm.toxicity import ToxicityModel, labelled_sample, toxicity, train_toxicity
from deuce.llm.urls import judge_urls
from deuce.llm.vectors import near_vectors
from deuce.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3, 1, 2)
TOXIC_FROM = 0.7
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_bucket(buckets: int) -> Column:
    """Bucket of a document for held-out tests: checksum of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def word_count(text: str) -> Column:
    """White-space separated words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_quotas(sized: DataFrame) -> tuple[dict, dict]:
    """(sizes, quotas) per source: sources in name order, null last, weigh 3, 1, 2 and so on.

    The quotas share out one and a half times all words, at most twice a source's own.
    """
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k, s in enumerate(names)}
    return sizes, capped_shares(sizes, weights, 1.5 * sum(sizes.values()), 2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = table(spark, folder, "documents")
    sized = staged(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    sizes, quotas = weighted_quotas(sized)
    known = F.broadcast(
        spark.createDataFrame(
            [(s, sizes[s], float(quotas[s])) for s in sizes], "name string, source_size long, target double"
        )
    )
    mixed = mix_sources(sized, quotas, F.array("source"), F.col("size"))
    return mixed.join(known, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("mix_copies")).alias("taken"), "source"
    )


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain findings, and all spans."""
    found = secret_spans(table(spark, folder, "documents"))
    counts = [
        F.size(F.array_remove(F.transform("base", lambda s: s["kind"] == F.lit(k)), False)).cast("long").alias(f"n_{k}")
        for k in ("assign", "access", "hex")
    ]
    digest = F.sha2(_written("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _written("spans").alias("spans"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_sequences(table(spark, folder, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def trained_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model learned from labelled documents outside the held-out third."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(id_bucket(3) != 1)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return train_toxicity(labelled_sample(docs, labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the sentences to blame."""
    judged = table(spark, folder, "documents").select(
        "doc_id", toxicity(F.col("text"), trained_toxicity(spark, folder)).alias("found")
    )
    return judged.select(
        "doc_id",
        (id_bucket(3) == 1).alias("held_out"),
        "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "found.sentences",
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding, within its label."""
    return near_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", "label")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document.

    The score is 1 for a whole notice or license text, one half for a license that
    is only named or whose text only begins like the license's.
    """
    rows = table(spark, folder, "documents").select("doc_id", license_matches(F.col("text")).alias("found"))
    named = F.filter("found.matches", lambda m: m["kind"] == "phrase")
    rows = rows.select("doc_id", "found.n_words", "found.matches", named.alias("named"))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform("named", lambda m: m["start"])
    return rows.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("named").alias("base_labels"),
        labels("matches").alias("labels"),
        F.when(F.exists("matches", lambda m: m["kind"] == "notice"), 1.0).when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(id_bucket(4) != 2))
    found = docs.select("doc_id", language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", (id_bucket(4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth embedding, by integer inner product."""
    vectors = table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    vectors = vectors.select("vec_id", scaled_components(F.col("embedding")).alias("scaled"))
    return exact_top_k(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "scaled", k=10)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, for its five nearest rows of the same label.

    Every seventh row counts under the next of the ten labels, so that close
    vectors with different labels occur.
    """
    vectors = table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.select("vec_id", moved.alias("label"), scaled_components(F.col("embedding"), 256).alias("scaled"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0, "vec_id", "scaled", "label")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search(table(spark, folder, "benchmark"), table(spark, folder, "documents"), k=10)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the corpus files, read back from them."""
    files = scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), files, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    length = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, files).select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
