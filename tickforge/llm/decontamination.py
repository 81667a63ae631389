"""Benchmark passages in documents, also with other numbers, names or units.

Numbers, capitalised names and units become typed placeholders.  Word windows of
the resulting templates are hashed and joined with those of the benchmark items.
Where the windows of an item mostly occur in a document, the values behind the
placeholders are compared: one value of the item must stand for one value of the
document all along.  A sentence of the same build but about other things has no
such mapping.  Windows of placeholders alone fit any list, so they do not count; an
item that has no others, such as a list of numbers, is found by its values.

A capitalised word is a placeholder wherever it stands, so a name at the start of a
sentence is one too.  Other words that start a sentence, those that the benchmark
also has in lower case, may stand for anything.

Everything is built from Spark's own functions; texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.storage import stored

#: Benchmark windows up to which they are sent to every executor (about 100 MB); beyond, the join shuffles.
MOST_SENT_WINDOWS = 2_000_000
_NAME = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+"
_NUMBER = r"(?<![\p{L}\p{N}])[$€£]?\p{N}[\p{N}.,]*"
_UNIT = (
    r"(\u0001d\S*) ?(km/h|mph|km|cm|mm|kg|mg|ml|m|g|l|%|miles?|meters?|metres?|feet|foot|inch(?:es)?|yards?|pounds?|ounces?|grams?|lit(?:er|re)s?|"
    r"seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent)(?!\p{L})"
)


def _marked(text: Column) -> Column:
    """The text with its slots written as a mark, the slot type and the value."""
    text = F.regexp_replace(F.translate(text, "\u0001", " "), _NAME, "\u0001n$0")
    return F.regexp_replace(F.regexp_replace(text, _NUMBER, "\u0001d$0"), _UNIT, "$1 \u0001u$2")


def _template_words(text: Column) -> Column:
    """Lower-cased words, with slots cut to their type."""
    plain = F.lower(F.regexp_replace(_marked(text), r"\u0001([dnu])\S*", " \u0001$1 "))
    return F.array_remove(F.split(plain, r"[^\p{L}\p{N}\u0001]+"), "")


def _valued_words(text: Column) -> Column:
    """The same words, with slots keeping their value."""
    return F.regexp_extract_all(F.lower(_marked(text)), F.lit(r"\u0001[dnu]\S*|[\p{L}\p{N}]+"), 0)


def _exact_words(text: Column) -> Column:
    """The same words, without punctuation after a value."""
    return F.transform(_valued_words(text), lambda w: F.regexp_replace(w, r"[^\p{L}\p{N}]+$", ""))


def _named_words(items: DataFrame) -> DataFrame:
    """``item, item_words``: the valued words of each item, with capitalised words that are no names left blank."""
    words = items.select("item", _valued_words(F.col("text")).alias("item_words"))
    plain = items.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![\p{L}\p{N}])\p{Ll}+(?![\p{L}\p{N}])"), 0)).alias("word")).distinct()
    capitalised = words.select("item", F.explode(F.array_distinct("item_words")).alias("value"))
    capitalised = capitalised.withColumn("word", F.regexp_extract("value", r"^\u0001n(\p{L}+)", 1)).where("word != ''")
    common = capitalised.join(plain, "word", "left_semi").groupBy("item").agg(F.collect_set("value").alias("common"))
    named = F.transform("item_words", lambda w: F.when(F.array_contains("common", w), "").otherwise(w))
    return words.join(common, "item", "left").select("item", named.alias("item_words"))


def _windows(words: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words; a shorter text has one of all its words."""
    return F.expr(
        f"case when size({words}) > 0 then transform(sequence(1, greatest(1, size({words}) - {width - 1})), i -> xxhash64(slice({words}, i, {width}))) end"
    )


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """``item, item_at, window, by_value, n_windows``: the windows by which each item is found.

    Places with the same values count once, so that a text that repeats itself does not
    meet itself at every turn.
    """
    words = items.select("item", _template_words(F.col("text")).alias("words"), _exact_words(F.col("text")).alias("exact"))
    places = F.expr(
        f"""transform(sequence(1, greatest(1, size(words) - {width - 1})), i -> struct(i - 1 as item_at, xxhash64(slice(words, i, {width})) as template,
        xxhash64(slice(exact, i, {width})) as exact, exists(slice(words, i, {width}), w -> ascii(w) != 1) as has_words))"""
    )
    found = words.where("size(words) > 0").select("item", F.explode(places).alias("at")).select("item", "at.*")
    found = found.join(found.groupBy("item").agg((~F.max("has_words")).alias("by_value")), "item").where("has_words or by_value")
    found = found.withColumn("window", F.when(F.col("by_value"), F.col("exact")).otherwise(F.col("template")))
    found = found.groupBy("item", "by_value", "window", "exact").agg(F.min("item_at").alias("item_at")).drop("exact")
    return found.join(found.groupBy("item").agg(F.count_distinct("window").alias("n_windows")), "item")


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", width: int = 5, share: float = 0.75,
) -> DataFrame:
    """``id_col, item_col, n_matched, n_windows, n_slots, n_changed`` for every leaked item of every document.

    An item has leaked when at least ``share`` of its ``width``-word template
    windows occur in the document with consistent slots.  ``n_slots`` counts the
    distinct slot values met, ``n_changed`` those that differ from the item's.

    Null, empty and blank texts on either side match nothing, and neither does an
    empty table.  Documents with a null id are not reported.  Repeated ids count as one
    document.  Of different benchmark texts with one id, the one that matches best is
    reported.  Other columns are not read.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null and text is not null")
    items = items.distinct().withColumn("item", F.xxhash64("item_id", "text"))
    windows = stored(_item_windows(items, width), "benchmark-windows")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")

    def likely(by_value: bool) -> DataFrame:
        wanted = windows.where(F.col("by_value") == by_value).select("item", "window", "n_windows").distinct()
        wanted = F.broadcast(wanted) if windows.count() <= MOST_SENT_WINDOWS else wanted
        words = texts.select("id", (_exact_words if by_value else _template_words)(F.col("text")).alias("words"))
        met = words.select("id", F.explode(F.array_distinct(_windows("words", width))).alias("window")).join(wanted, "window")
        enough = F.count_distinct("window") >= F.lit(share) * F.first("n_windows")
        return met.groupBy("id", "item").agg(enough.alias("enough")).where("enough").select("id", "item", F.lit(by_value).alias("by_value"))

    kinds = [row["by_value"] for row in windows.select("by_value").distinct().collect()] or [False]
    pairs = stored(reduce(DataFrame.union, [likely(kind) for kind in kinds]), "likely-leaks")
    held = texts.join(pairs.select("id", "by_value").distinct(), "id")
    words = F.when(F.col("by_value"), _exact_words(F.col("text"))).otherwise(_template_words(F.col("text")))
    places = held.select("id", "by_value", words.alias("words")).select("id", "by_value", F.posexplode(_windows("words", width)).alias("at", "window"))
    places = stored(places, "likely-windows")
    expected = pairs.drop("by_value").join(windows, "item")
    aligned = expected.join(places, ["id", "by_value", "window"]).withColumn("shift", F.col("at") - F.col("item_at"))
    aligned = stored(aligned.select("id", "item", "window", "n_windows", "item_at", "shift"), "window-matches")

    doc_words = texts.join(pairs.select("id").distinct(), "id", "left_semi").select("id", _valued_words(F.col("text")).alias("doc_words"))
    item_words = _named_words(items)
    runs = aligned.groupBy("id", "item", "shift").agg(F.collect_set("item_at").alias("places"))
    slots = (
        runs.join(item_words.where(F.exists("item_words", lambda w: w.startswith("\u0001"))), "item").join(doc_words, "id")
        .withColumn("place", F.explode(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + width - 1))))))
        .select("id", "item", "shift", F.expr("get(item_words, place)").alias("value"), F.expr("get(doc_words, place + shift)").alias("doc_value"))
        .where(F.col("value").startswith("\u0001"))
        .groupBy("id", "item", "shift", "value").agg(F.count_distinct("doc_value").alias("values"), F.min("doc_value").alias("doc_value"))
        .groupBy("id", "item", "shift")
        .agg(F.max("values").alias("values"), F.count("*").alias("slots"), F.count_if(F.col("value") != F.col("doc_value")).alias("changed"))
    )
    kept = aligned.join(slots, ["id", "item", "shift"], "left").where("values is null or values = 1")
    leaked = kept.groupBy("id", "item").agg(
        F.count_distinct("window").alias("n_matched"), F.first("n_windows").alias("n_windows"),
        F.coalesce(F.max("slots"), F.lit(0)).alias("n_slots"), F.coalesce(F.max("changed"), F.lit(0)).alias("n_changed"),
    ).where(F.col("n_matched") >= F.lit(share) * F.col("n_windows"))
    counts = F.struct("n_matched", "n_windows", "n_slots", "n_changed")
    best = leaked.join(items.select("item", "item_id"), "item").groupBy("id", "item_id").agg(F.max_by(counts, F.col("n_matched") / F.col("n_windows")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), "best.*")
