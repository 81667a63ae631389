"""Language identification: the language family first, then the language.

Features are the shares of hashed letter trigrams of the whole text.  Linear
support vector machines separate each pair of families, and inside a family each
pair of languages; the pair votes decide.  A closely related pair therefore has a
machine of its own, trained on these two languages alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
#: Families of common languages; a language that is not listed is its own family.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "pl": "slavic", "cs": "slavic", "uk": "slavic", "bg": "slavic", "sk": "slavic",
}
_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def trigram_shares(text: str | None) -> np.ndarray | None:
    """Root-scaled, unit-length trigram shares; None for a text without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _LETTERS[codes]
    if not letter.any():
        return None
    keep = letter | np.append(True, letter[:-1])
    codes = np.concatenate(([32], np.where(letter, codes, 32)[keep], [32])).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    counts = np.bincount((mixed ^ (mixed >> np.uint32(15))) % BUCKETS, minlength=BUCKETS)
    return np.sqrt(counts / counts.sum(), dtype=np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, with the bias last, of a linear machine with squared hinge loss; ``y`` is -1 or 1."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    rate = np.float32(1 / (4 + penalty))
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (weight * y * slack))
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w


def train_machines(labelled: DataFrame, text_col: str, lang_col: str, per_language: int, families: dict[str, str]) -> list[tuple]:
    """``(level, first, second, weights)`` of every pair of families and of languages in one family.

    At most ``per_language`` different texts of each language are used, those with
    the lowest hashes.  Only hashes are sorted, in parts of a language first.  Each machine is fitted by its own task.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    rows = rows.withColumn("key", F.xxhash64("text"))
    chosen = rows.select("lang", "key").distinct()
    for group in (["lang", F.pmod("key", F.lit(64))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("key"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_language).drop("place")
    sample = rows.join(chosen, ["lang", "key"], "left_semi").dropDuplicates(["lang", "key"]).select("lang", "text")
    langs = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    family = {lang: families.get(lang, lang) for lang in langs}
    pairs = [("family", a, b) for a, b in combinations(sorted(set(family.values())), 2)]
    pairs += [("language", a, b) for a, b in combinations(langs, 2) if family[a] == family[b]]
    uses = [(lang, *pair, sign) for lang in langs for pair in pairs for sign, side in ((1, pair[1]), (-1, pair[2])) if side == (family[lang] if pair[0] == "family" else lang)]
    if not uses:
        return []
    spark = labelled.sparkSession

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        shares = [trigram_shares(t) for t in frame["text"]]
        seen = [i for i, s in enumerate(shares) if s is not None]
        x = np.stack([shares[i] for i in seen]) if seen else np.zeros((0, BUCKETS), dtype=np.float32)
        weights = fit_machine(x, frame["sign"].to_numpy(dtype=np.float32)[seen])
        return pd.DataFrame({"level": frame["level"][:1], "a": frame["a"][:1], "b": frame["b"][:1], "weights": [weights.tolist()]})

    use = spark.createDataFrame(uses, "lang string, level string, a string, b string, sign int")
    fitted = sample.join(F.broadcast(use), "lang").groupBy("level", "a", "b").applyInPandas(fit, "level string, a string, b string, weights array<float>")
    return [tuple(r) for r in fitted.orderBy("level", "a", "b").collect()]


def _vote(names: list[str], machines: dict, shares: np.ndarray) -> tuple[str, float]:
    """The name with most won pairs, and how clearly it won its closest pair."""
    wins, least = dict.fromkeys(names, 0.0), dict.fromkeys(names, 1.0)
    for a, b in combinations(names, 2):
        w = machines[a, b]
        chance = 1 / (1 + np.exp(-4 * float(w[:-1] @ shares + w[-1])))
        for name, p in ((a, chance), (b, 1 - chance)):
            wins[name] += (p > 0.5) + p / 1000
            least[name] = min(least[name], p)
    best = max(names, key=wins.__getitem__)
    return best, least[best]


def identify_languages(
    docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1_500, families: dict[str, str] | None = None
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), learned from ``labelled``.

    Only the text is read for a prediction.  A text that is null or has no letter
    is ``und`` with score 0, and so is every text when there are no labels.  With
    one label all texts with letters get it.  Rows and other columns stay; columns
    already named ``lang_pred`` or ``score`` are replaced.
    """
    families = FAMILIES if families is None else families
    machines = train_machines(labelled, text_col, lang_col, per_language, families)
    langs = sorted(r[0] for r in labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(lang_col).distinct().collect())
    groups: dict[str, list[str]] = {}
    for lang in langs:
        groups.setdefault(families.get(lang, lang), []).append(lang)
    fitted = {level: {(a, b): np.array(w, dtype=np.float32) for kind, a, b, w in machines if kind == level} for level in ("family", "language")}

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                shares = trigram_shares(text) if langs else None
                if shares is None:
                    out.append(("und", 0.0))
                    continue
                family, sure = _vote(sorted(groups), fitted["family"], shares)
                lang, surer = _vote(groups[family], fitted["language"], shares)
                out.append((lang, float(sure * surer)))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
