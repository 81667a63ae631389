"""A corpus from raw documents to token files, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one reads it.  All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.decontamination import find_benchmark_passages
from tickforge.llm.jaccard_join import near_duplicate_components
from tickforge.llm.jobs import mixture_by_source
from tickforge.llm.quality_rules import quality_measures
from tickforge.llm.storage import stored, table
from tickforge.llm.token_files import tokenized


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or compress unlike prose."""
    return quality_measures(docs).where("quality.kept").select(*docs.columns)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of id and text, so that rows with a null or repeated id are told apart."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component: the one with the smallest id.

    Ids may be null or repeated: each different text counts as a document of its own,
    and a null id comes last.  Of rows with equal id and text, one stays.
    """
    keyed = _with_row_key(docs)
    components = near_duplicate_components(keyed, "row_key").select("row_key", "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    chosen = keyed.select("row_key", "doc_id").join(components, "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return keyed.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also in re-parameterised form, whatever their id."""
    keyed = _with_row_key(docs)
    leaks = find_benchmark_passages(keyed, table(spark, sf_dir, "benchmark"), "row_key").select("row_key").distinct()
    return keyed.join(leaks, "row_key", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of underweight sources up to once; every document stays."""
    return mixture_by_source(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and return their index."""
    return tokenized(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
