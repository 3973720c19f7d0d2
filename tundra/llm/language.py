"""Language identification that allows for documents in several languages.

Each language is a distribution over hashed three-byte sequences, learnt from labelled
documents.  A document is a mixture of languages: expectation-maximisation estimates the
proportions from the likelihoods of its sequences, and a language stays in the mixture only
if it raises the log-likelihood by more than a penalty.  The largest proportion names the
language and is the score.

The model is fitted on a sample of about ``sample_docs`` labelled documents, chosen by a hash
of their ids; its size is bounded by the number of languages times ``FEATURES``.

Defined results for unusual rows: a text that is NULL or has no letter is ``und`` with
score 0, and so is every text if nothing is labelled; a document with a NULL id is never
learnt from and counts as held out.  A text of many megabytes is read whole, in no more than
``FEATURES`` numbers per language.  Columns of the input that are named like one of the result
are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.llm.common import text_batches
from tundra.sources.tables import load

FEATURES = 1 << 16


def features(text: str, slice_bytes: int = 1 << 20) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in the lower-cased text, with a blank at
    either end.  Beside the text itself, this takes the same memory however long it is."""
    whole = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    n = np.zeros(FEATURES, np.int64)
    for at in range(0, len(whole) - 2, slice_bytes):
        b = whole[at:at + slice_bytes + 2].astype(np.uint32)
        n += np.bincount(((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16), minlength=FEATURES)
    return n


def mixture(likely: np.ndarray, n: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``likely`` (distinct sequences x languages) that maximise the
    likelihood of a text with ``n`` of each sequence, and its logarithm."""
    share = np.full(likely.shape[1], 1 / likely.shape[1], np.float32)
    if len(share) > 1:
        for _ in range(rounds):
            new = share * ((n / (likely @ share)) @ likely) / n.sum()
            moved, share = np.abs(new - share).max(), new
            if moved < 1e-3:
                break
    return share, float(np.log(likely @ share) @ n)


def languages_of(likely: np.ndarray, n: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The chosen languages (column numbers) and their proportions: the least likely one is
    dropped for as long as that costs less than ``penalty`` times the log of the length."""
    chosen = np.arange(likely.shape[1])
    share, fit = mixture(likely, n)
    while len(chosen) > 1:
        fewer = np.delete(chosen, share.argmin())
        less, worse = mixture(likely[:, fewer], n)
        if fit - worse > penalty * np.log(n.sum() + 1):
            break
        chosen, share, fit = fewer, less, worse
    return chosen, share


def learn(labelled: DataFrame, sample_docs: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages, and the probability of each feature (row) in each of them (column)."""
    labelled = labelled.where("text is not null and lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    part = min(1.0, sample_docs / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < round(part * (1 << 20)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                seen[lang] = seen.get(lang, 0) + features(text)
        for lang, n in seen.items():
            yield pd.DataFrame({"lang": lang, "feature": (at := np.flatnonzero(n)), "n": n[at]})

    counts = (sample.select("lang", "text").mapInPandas(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((FEATURES, len(names)), 0.5)
    table[counts["feature"].to_numpy(int), np.searchsorted(names, counts["lang"].to_numpy(str)) if names else []] += counts["n"]
    return names, table / table.sum(axis=0)


def identify_languages(docs: DataFrame, labelled: DataFrame, penalty: float = 3.0, sample_docs: int = 20_000) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``mixture``, a map from each language found
    to its proportion."""
    docs = text_batches(docs)
    names, table = learn(labelled, sample_docs)
    ratios = (table / table.max(axis=1, keepdims=True)).astype(np.float32) if names else table

    @F.pandas_udf("lang_pred string, score double, mixture map<string, double>")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(text: str | None):
            if not names or not text or not any(map(str.isalpha, text)):
                return "und", 0.0, {}
            n = features(text)
            at = np.flatnonzero(n)
            chosen, share = languages_of(ratios[at], n[at].astype(np.float64), penalty)
            best = share.argmax()
            return names[chosen[best]], min(1.0, float(share[best])), {names[c]: float(s) for c, s in zip(chosen, share)}
        for batch in texts:
            yield pd.DataFrame([one(t) for t in batch], columns=["lang_pred", "score", "mixture"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "mixture")]
    return docs.select(F.struct(*kept).alias("doc"), predict("text").alias("found")).select("doc.*", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.  A quarter of them, chosen by a checksum of the
    id, is held out of the training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")
