"""Jobs that apply the corpus operators to the stored corpus tables."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.decontamination import find_benchmark_passages
from tickforge.llm.html_text import main_text
from tickforge.llm.jaccard_join import near_duplicate_components
from tickforge.llm.language_id import identify_languages
from tickforge.llm.lm_scoring import score_documents
from tickforge.llm.merkle import dataset_manifest, folded_root, row_digest
from tickforge.llm.mixing import mix_sources
from tickforge.llm.phrases import mine_phrases
from tickforge.llm.pieces import decoded_text, encode_pieces
from tickforge.llm.quality_rules import quality_measures
from tickforge.llm.sharding import assign_shards
from tickforge.llm.storage import table
from tickforge.llm.suffix_dedup import remove_repeated_passages
from tickforge.llm.token_files import tokenized


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(table(spark, tables_dir, "documents"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, repetition and compression measures of every document, and whether it stays."""
    return quality_measures(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign_shards(table(spark, tables_dir, "documents"), 24)
    return placed.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in freshly written token files."""
    return tokenized(table(spark, tables_dir, "documents"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    texts = main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    found = identify_languages(docs.drop("lang"), docs.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, also with changed numbers, names or units."""
    return find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def mixture_by_source(docs: DataFrame, collections: dict[str, str] | None = None, budget: float | None = None) -> DataFrame:
    """Documents mixed over collection, language and source, to weights that do not follow size.

    ``collections`` names the collection of a source; sources that it does not name
    form one of their own.  Collections are equal, English gets twice the weight of
    each other language, and the sources of one language are equal.  Small sources
    are read up to twice, and what they can't use goes to their siblings.
    """
    named = [F.lit(part) for item in (collections or {}).items() for part in item]
    collection = F.element_at(F.create_map(*named), F.coalesce("source", F.lit(""))) if named else F.lit(None)
    levels = {"collection": collection, "lang": F.col("lang"), "source": F.col("source")}
    weights = [F.lit(1), F.when(F.col("lang") == "en", 2).otherwise(1), F.lit(1)]
    return mix_sources(docs, levels, weights, budget, max_epochs=2)


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mixture that holds every source at least once, with the epoch of each copy."""
    mixed = mixture_by_source(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "mix_leaf.*", F.col("mix_tokens").alias("n_tokens"), F.col("mix_epoch").alias("epoch"))


def language_model_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like the documents labelled as good, against all others."""
    good = table(spark, tables_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return score_documents(table(spark, tables_dir, "documents"), good)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere.

    A passage may start or end inside a character; what is left of one becomes a
    replacement character in ``kept_text``.
    """
    cleaned = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return cleaned.withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, tried on documents of which half have lost their line breaks."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    received = row_digest([*[F.col(c) for c in columns[:-1]], joined])
    manifest = dataset_manifest(table(spark, tables_dir, "documents"), columns, keep={"received": received})
    proof = F.sha2(F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    folded = manifest.withColumn("folded_root", folded_root(F.col("received"), F.col("siblings")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def piece_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and checksum of every document's piece ids, and the checksum of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("string")
    def ids_sha256(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ids: hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())

    encoded = encode_pieces(table(spark, tables_dir, "documents"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_sha256("ids").alias("ids_sha256"), F.sha2(decoded_text("ids", model), 256).alias("decoded_sha256")
    )


def phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words of each language."""
    return mine_phrases(table(spark, tables_dir, "documents"))
