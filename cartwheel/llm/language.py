"""Language of web pages by Bayesian fusion of four kinds of evidence.

- the text itself, by byte trigrams counted over all documents of known language
- the language that the page's markup declares
- the suffix of its address
- what else its host serves: a prior smoothed towards the host's domain, which is smoothed
  towards all pages

How far a declaration or a suffix can be trusted is learned from the pages: grouped sums of
the text's votes say how often each of them goes with each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import map_batches, slices, stored, table

BUCKETS = 1 << 13
#: The trigrams of a text count as so many independent ones at most; neighbours depend on each other.
INDEPENDENT = 15.0
#: Pages that a host's, a domain's or a declaration's own counts are weighed against.
SMOOTHING = 5.0


def _trigrams(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    mixed = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (``text``, ``lang``) and the log-likelihood of each trigram bucket in each of them.

    Rows without text or language are left out. The result has one row per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))[:] += np.bincount(_trigrams(text), minlength=BUCKETS)
        for lang, own in counts.items():
            at = np.nonzero(own)[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(own[at])], names=["lang", "bucket", "n"])

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    rows = (map_batches(known, count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    languages = sorted(set(rows["lang"]))
    counts = np.ones((len(languages), BUCKETS))
    counts[[languages.index(lang) for lang in rows["lang"]], rows["bucket"]] += rows["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _visible_text(html: Column) -> Column:
    without_code = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(F.regexp_replace(without_code, "<[^>]*>", " "), "&[#\\w]+;|\\s+", " ")


def _evidence(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1)
    return (pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
            .select("page_id", host.alias("host"), F.lower(declared).alias("declared"), _visible_text(F.col("html")).alias("text"))
            .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
            .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1)))


def detect(pages: DataFrame, languages: list[str], likelihoods: np.ndarray) -> DataFrame:
    """Name the most probable language of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. What a page lacks
    (null or empty address, markup or text) is no evidence for any language. Repeated rows are
    judged once each. Ties go to the first language by name. An empty table gives no rows; if
    ``languages`` is empty, every language and probability is null.

    Returns page_id, language, probability, text_language (by the text alone), declared.
    """
    columns = _evidence(pages)
    if not languages:
        return columns.selectExpr("page_id", "CAST(NULL AS string) AS language", "CAST(NULL AS double) AS probability",
                                  "CAST(NULL AS string) AS text_language", "declared")
    shared = pages.sparkSession.sparkContext.broadcast(likelihoods)
    n = len(languages)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            votes = np.zeros((batch.num_rows, n))
            for i, text in enumerate(batch.column("text").to_pylist()):
                grams = _trigrams(text)
                if len(grams):
                    votes[i] = shared.value[:, grams].mean(axis=1) * min(len(grams), INDEPENDENT)
            votes = np.exp(votes - votes.max(axis=1, keepdims=True))
            votes /= votes.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "domain", "suffix", "declared")),
                 pa.array(votes.tolist(), pa.list_(pa.float64()))],
                names=["page_id", "host", "domain", "suffix", "declared", "votes"])

    kind = pages.schema["page_id"].dataType.simpleString()
    voted = stored(map_batches(columns, vote, f"page_id {kind}, host string, domain string, suffix string, "
                                              "declared string, votes array<double>"), "page-votes")

    def sums(*keys: str, name: str) -> DataFrame:
        """The votes of all pages with these values, and their number."""
        return (voted.where(F.col(keys[-1]) != "")
                .groupBy(*keys).agg(F.count("*").alias("pages"), *(F.sum(F.col("votes")[i]).alias(f"v{i}") for i in range(n)))
                .select(*keys, F.struct(F.array(*(f"v{i}" for i in range(n))).alias("votes"), "pages").alias(name)))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def shares(name: str, prior: Column) -> Column:
        """How the votes of the other pages are shared out, smoothed by ``SMOOTHING`` further pages that follow the prior.

        A page's own vote is taken off: its text is evidence already.
        """
        others = F.zip_with(F.col(name)["votes"], F.col("votes"), lambda all_votes, own: F.greatest(all_votes - own, F.lit(0.0)))
        return F.zip_with(others, prior, lambda v, p: (v + SMOOTHING * p) / (F.col(name)["pages"] - 1 + SMOOTHING))

    overall = voted.agg(*(F.coalesce(F.avg(F.col("votes")[i]), F.lit(1.0 / n)).alias(f"g{i}") for i in range(n))).first()
    everywhere = F.array(*(F.lit(max(float(g), 1e-6)) for g in overall))
    neutral = F.array(*(F.lit(1.0) for _ in range(n)))
    hosts = sums("domain", "host", name="of_host").join(sums("domain", name="of_domain"), "domain", "left").drop("domain")

    def lift(name: str) -> Column:
        """How much more often a language comes with this value than without regard to it."""
        return F.when(F.col(name).isNull(), neutral).otherwise(
            F.zip_with(shares(name, everywhere), everywhere, lambda own, usual: own / usual))

    # A host without a domain above it, such as a plain name, is smoothed towards all pages.
    of_domain = F.when(F.col("of_domain").isNull(), everywhere).otherwise(shares("of_domain", everywhere))
    weights = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.get("votes", i) * F.get("host_prior", i)
                          * F.get("declared_lift", i) * F.get("suffix_lift", i))
    names = F.array(*map(F.lit, languages))

    def best(values: Column) -> Column:
        return F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))

    return (voted.join(hosts, "host", "left").join(sums("declared", name="of_declared"), "declared", "left")
            .join(sums("suffix", name="of_suffix"), "suffix", "left")
            .withColumn("domain_prior", of_domain)
            .withColumn("host_prior", F.when(F.col("of_host").isNull(), neutral).otherwise(shares("of_host", F.col("domain_prior"))))
            .withColumn("declared_lift", lift("of_declared")).withColumn("suffix_lift", lift("of_suffix"))
            .withColumn("weights", weights)
            .select("page_id", best(F.col("weights")).alias("language"),
                    (F.array_max("weights") / total(F.col("weights"))).alias("probability"),
                    best(F.col("votes")).alias("text_language"), "declared"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with text likelihoods counted over all documents."""
    return detect(table(spark, folder, "pages"), *train(table(spark, folder, "documents")))
