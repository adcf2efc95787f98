"""Language identification by words, backing off to character n-grams.

Each language keeps the log frequency of its known words.  A word that no language knows is judged
by its character n-grams: by the longest length at which any of them is known, then shorter ones.
The scores of all words of a text add up to the likelihood of each language.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.storage import table

UNKNOWN = "und"
LONGEST_GRAM = 5
TRAIN_ROWS, MODEL_WORDS = 20_000, 20_000
_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies per language, in the order of ``languages``."""

    languages: list[str]
    words: dict[str, tuple[float, ...]] = field(default_factory=dict)
    grams: dict[str, tuple[float, ...]] = field(default_factory=dict)

    def score(self, word: str) -> tuple[float, ...] | None:
        """Log frequency of a lower-case word in each language; None if nothing of it is known."""
        if found := self.words.get(word):
            return found
        padded = f" {word} "
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i:i + n]))]
            if known:
                return tuple(sum(x) / len(known) for x in zip(*known))
        return None


def _log_table(counts: dict[str, list[float]], languages: int) -> dict[str, tuple[float, ...]]:
    totals = [sum(c[i] for c in counts.values()) + len(counts) * 0.1 for i in range(languages)]
    return {k: tuple(math.log((c[i] + 0.1) / max(totals[i], 1)) for i in range(languages)) for k, c in counts.items()}


def letters(text: str) -> list[str]:
    """Lower-case runs of letters."""
    words = [w for w in _NOT_LETTERS.split(text.lower()) if w]
    if all(map(str.isalpha, words)):
        return words
    # numerals such as ½, ² and Ⅷ count as word characters, but are no letters
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def train(labelled: DataFrame, train_rows: int = TRAIN_ROWS, model_words: int = MODEL_WORDS) -> LanguageModel:
    """Learn from a sample of about ``train_rows`` rows of (text, lang), null languages left out.

    The model keeps the ``model_words`` most frequent words of each language and their n-grams.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    share = min(1.0, train_rows / max(labelled.select("lang").count(), 1))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= int(share * (1 << 30)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(batch["text"], batch["lang"]):
                found[lang].update(letters(text))
            yield pd.DataFrame([(lang, w, n) for lang, c in found.items() for w, n in c.items()],
                               columns=["lang", "word", "n"])

    counted = (sample.select("text", "lang").mapInPandas(count, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    best = (counted.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("n", "word")), False).alias("w"))
            .select("lang", F.slice("w", 1, model_words).alias("w")).collect())
    languages = sorted(r.lang for r in best)
    words: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(languages))
    grams: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(languages))
    for row in best:
        at = languages.index(row.lang)
        for n, word in row.w:
            words[word][at] += n
            weight = math.sqrt(n)  # frequent words would otherwise drown the shape of rare ones
            padded = f" {word} "
            for size in range(1, min(LONGEST_GRAM, len(padded)) + 1):
                for i in range(len(padded) - size + 1):
                    grams[padded[i:i + size]][at] += weight
    return LanguageModel(languages, _log_table(words, len(languages)), _log_table(grams, len(languages)))


class _Rows(dict):
    """Row of the score table for each token as written; new tokens are scored when first met."""

    MOST = 200_000

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.size = model, max(len(model.languages), 1)
        self.table = np.zeros((1 << 12, self.size + 1))
        self.used = 1  # row 0: no letters

    def __missing__(self, token: str) -> int:
        parts = letters(token)
        scores = [found for part in parts if (found := self.model.score(part))]
        row = 0
        if parts:
            row, self.used = self.used, self.used + 1
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            total = scores[0] if len(scores) == 1 else [sum(x) for x in zip(*scores)] or [0.0] * self.size
            self.table[row] = (*total, len(parts))
        self[token] = row
        return row

    def trim(self) -> None:
        if len(self) > self.MOST:
            self.clear()
            self.used = 1


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of lang and score (probability of that language, 0 to 1) of a text.

    A null text, or one without letters, is ``und`` with score 0; so is every text if the model
    knows no language.  Ties go to the first language by name.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = _Rows(model)
        for batch in batches:
            langs, scores = [], []
            for text in batch:
                found = np.fromiter(map(rows.__getitem__, (text or "").split()), np.int64)
                total = rows.table[found].sum(axis=0)
                rows.trim()
                if not total[-1] or not model.languages:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(total[:-1].argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(total[:-1] - total[best]).sum()))
            yield pd.DataFrame({"lang": langs, "score": scores})

    return predict(text.cast("string"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that is kept out of training."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from a model of the documents outside the held-out third."""
    docs = table(spark, root, "documents")
    model = train(docs.filter(~held_out()).select("text", "lang"))
    return (docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def with_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, in their own columns.

    The model is learnt from those of ``docs`` that have a language; without any, all documents
    with letters stay.
    """
    model = train(docs.select("text", "lang"))
    if not model.languages:
        return docs.filter(F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}"))
    return docs.filter(language_of(F.col("text"), model)["lang"] != UNKNOWN)
