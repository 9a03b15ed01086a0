"""Language of texts and web pages by fusing several kinds of evidence.

Letter statistics of each language give the likelihood of a text. The declared markup
language, the address suffix and the host add evidence whose reliability is measured on the
corpus itself: grouped sums of the texts' own posteriors, where a host with few pages leans
on its domain and a domain on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.html_text import page_text
from martsmith.llm.store import stored

#: Pairs of neighbouring bytes.
PAIRS = 1 << 16
#: Byte pairs overlap and depend on each other; so much of their evidence counts.
TRUST = 0.3
#: Pages' worth of evidence that a wider group lends to a narrower one.
LEAN = 5.0


def _pairs(text: str | None) -> np.ndarray:
    raw = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.int32)
    return raw[:-1] * 256 + raw[1:]


def letter_statistics(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of byte pairs, counted over all rows.

    ``texts`` has columns ``text`` and ``lang``. Tasks send sums, one row per pair at most.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                pairs = _pairs(text)
                if len(pairs):
                    total = sums.setdefault(lang, np.zeros(PAIRS, np.int64))
                    if len(pairs) > PAIRS // 8:
                        total += np.bincount(pairs, minlength=PAIRS)
                    else:
                        np.add.at(total, pairs, 1)
        for lang, total in sums.items():
            pair = np.nonzero(total)[0]
            yield pd.DataFrame({"lang": lang, "pair": pair, "n": total[pair]})

    counted = texts.where("lang is not null").mapInPandas(count, "lang string, pair int, n long")
    found = counted.groupBy("lang", "pair").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((len(languages), PAIRS), 0.5)
    table[[languages.index(lang) for lang in found["lang"]], found["pair"]] += found["n"]
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def text_evidence(rows: DataFrame, statistics: np.ndarray) -> DataFrame:
    """Replaces column ``text`` by ``likelihood``: one log-likelihood per language, best 0."""

    @F.pandas_udf("array<double>")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for text in batch:
                total = TRUST * statistics[:, _pairs(text)].sum(1, dtype=np.float64)
                out.append((total - total.max(initial=-np.inf) if len(total) else total).tolist())
            yield pd.Series(out)

    return rows.withColumn("likelihood", weigh("text")).drop("text")


def _normal(logs: Column) -> Column:
    """Probabilities from log-weights."""
    top = F.array_max(logs)
    powers = F.transform(logs, lambda x: F.exp(x - top))
    total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
    return F.transform(powers, lambda x: x / total)


def _sums(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Expected pages of each language per group."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("posterior")[i]) for i in range(count)]).alias("pages"))


def _lean(own: Column, wider: Column) -> Column:
    """Shares of a group's languages, smoothed by ``LEAN`` pages of the wider group's shares."""
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(own, wider, lambda n, share: (n + LEAN * share) / (total + LEAN))


def fuse(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """Adds ``language``, ``confidence`` and drops what they were computed from.

    ``evidence`` has ``likelihood``, ``host``, ``domain``, ``suffix`` and ``declared``; null
    means that a row lacks this evidence, which then says nothing.
    """
    count = len(languages)
    rows = evidence.withColumn("posterior", _normal(F.col("likelihood")))
    pages = np.array(rows.agg(*[F.sum(F.col("posterior")[i]) for i in range(count)]).first(), float)
    shares = (np.nan_to_num(pages) + 1) / (np.nan_to_num(pages).sum() + count)
    base = F.array(*[F.lit(float(share)) for share in shares])

    domains = _sums(rows.where("domain is not null"), ["domain"], count)
    domains = domains.select("domain", _lean(F.col("pages"), base).alias("wider"))
    hosts = _sums(rows.where("host is not null"), ["host", "domain"], count).join(domains, "domain")
    hosts = hosts.select("host", _lean(F.col("pages"), F.col("wider")).alias("prior"))
    fused = rows.join(hosts, "host", "left")
    logs = F.zip_with("likelihood", F.coalesce("prior", base), lambda x, p: x + F.log(p))
    for kind in ("suffix", "declared"):
        # P(evidence | language) up to a constant: the shares of its pages against those of all.
        found = _sums(rows.where(F.col(kind).isNotNull()), [kind], count)
        lift = F.zip_with(_lean(F.col("pages"), base), base, lambda p, b: F.log(p / b))
        fused = fused.join(found.select(kind, lift.alias(f"{kind}_lift")), kind, "left")
        nothing = F.transform("likelihood", lambda x: F.lit(0.0))
        logs = F.zip_with(logs, F.coalesce(f"{kind}_lift", nothing), lambda x, y: x + y)
    names = F.array(*map(F.lit, languages))
    return (
        fused.withColumn("posterior", _normal(logs))
        .withColumn("confidence", F.array_max("posterior"))
        .withColumn("language", F.get(names, (F.array_position("posterior", F.col("confidence")) - 1).cast("int")))
        .drop("likelihood", "posterior", "prior", "suffix_lift", "declared_lift")
    )


def identify(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """Language of every document and every web page.

    ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) teach the letter statistics;
    their source plays the part of a host. ``pages`` have ``page_id``, ``url`` and ``html``, of
    which the main text is read. Returns ``doc_id`` or ``page_id`` (the other is null),
    ``language`` and ``confidence``. Without any text, the remaining evidence decides; without
    labelled texts in ``documents`` the language is null. Other columns are ignored.
    """
    languages, statistics = letter_statistics(documents.select("text", "lang"))

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_text(page or "") for page in batch], dtype=object)

    none = F.lit(None).cast("string")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    labels = F.split(host, r"\.")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    known = lambda text: F.when(text != "", text)
    web = pages.select(
        F.lit(None).cast("long").alias("doc_id"),
        F.col("page_id").cast("long").alias("page_id"),
        main_text("html").alias("text"),
        known(host).alias("host"),
        known(F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - 1), 2), ".")).alias("domain"),
        known(F.element_at(labels, -1)).alias("suffix"),
        known(declared).alias("declared"),
    )
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.lit(None).cast("long").alias("page_id"),
        "text",
        F.concat(F.lit("source "), "source").alias("host"),
        F.when(F.col("source").isNotNull(), F.lit("sources")).alias("domain"),
        none.alias("suffix"),
        none.alias("declared"),
    )
    rows = texts.unionByName(web)
    if not languages:
        return rows.select("doc_id", "page_id", none.alias("language"), F.lit(None).cast("double").alias("confidence"))
    evidence = stored(text_evidence(rows, statistics), "evidence")
    return fuse(evidence, languages).select("doc_id", "page_id", "language", "confidence")
