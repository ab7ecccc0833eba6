"""Which languages a text is written in, and in what proportions.

Character trigrams, as hashed byte triples, are counted per language over labelled
documents.  A text is then a mixture: expectation-maximisation finds the proportions
that make its trigrams most likely, and a language stays in the mixture only if it
raises the likelihood by more than its penalty, half the logarithm of the number
of trigrams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import words
from lakeferry.llm.tables import put, small_batches, table

BUCKETS = 1 << 15
STEPS = 12
#: How many times further below the median than the lowest hundredth of labelled texts a text in these languages may lie.
SPREAD = 4
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def _trigrams(text: str) -> np.ndarray:
    """Bucket of every byte triple of the text, in lower case and with one space around it."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint64)
    triples = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    return (words.mix(triples) % np.uint64(BUCKETS)).astype(np.int64)


def trigram_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the probability of each bucket in each, from all rows of (text, lang) without nulls.

    Only sums per language and bucket leave the executors, so the size of the model does not follow the data.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                sums[lang] = sums.get(lang, 0) + np.bincount(_trigrams(text), minlength=BUCKETS)
            for lang, n in sums.items():
                used = np.flatnonzero(n)
                columns = [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    rows = labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, bucket long, n long")
    with small_batches(labelled.sparkSession):
        sums = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[sums["bucket"], np.searchsorted(languages, sums["lang"])] += sums["n"]
    return languages, counts / counts.sum(0)


def least_likelihood(labelled: DataFrame, languages: list[str], model: np.ndarray) -> float:
    """Mean log-likelihood of a trigram below which a text counts as written in none of the languages.

    It lies far below what the labelled texts reach in their own language, and never above that of random trigrams.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(np.log(model))

    @F.arrow_udf("double")
    def own(texts: pa.Array, langs: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), langs.to_pylist())
        return pa.array([float(shared.value[_trigrams(text), languages.index(lang)].mean()) for text, lang in pairs], pa.float64())

    with small_batches(labelled.sparkSession):
        found = labelled.select("text", "lang").dropna().select(own("text", "lang").alias("own"))
        low, middle = found.agg(F.percentile_approx("own", [0.01, 0.5])).first()[0]
    return min(-float(np.log(BUCKETS)), middle - SPREAD * (middle - low))


def proportions(counts: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Share of each language in a text, from the counts of its buckets and their probabilities; 0 for those not in the mixture."""
    total = counts.sum()

    def fit(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        own, share = likely[:, chosen], np.full(len(chosen), 1 / len(chosen))
        for _ in range(STEPS if len(chosen) > 1 else 0):
            share = share * (own.T @ (counts / (own @ share))) / total
        return share, counts @ np.log(own @ share) - len(chosen) * np.log(total) / 2

    chosen = np.arange(likely.shape[1])
    share, value = fit(chosen)
    while len(chosen) > 1:
        smaller = np.delete(chosen, np.argmin(share))
        other, better = fit(smaller)
        if better < value:
            break
        chosen, share, value = smaller, other, better
    out = np.zeros(likely.shape[1])
    out[chosen] = share
    return out


def identify_languages(docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``docs`` with the main language ``lang_pred`` and its share ``score``, the share of each in ``languages``, and ``likelihood``.

    ``likelihood`` is the mean logarithm of the probability that this mixture gives the trigrams of the text.

    ``und`` with score 0 stands for a null text or one without a letter, and for all
    texts if the model has no language.  A tie goes to the first name in alphabetical
    order.  Nothing is shuffled; columns named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, shares map<string, double>, likelihood double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, shares, likelihoods = [], [], [], []
        for text in texts:
            text = text.as_py()
            if not languages or text is None or not LETTER.search(text):
                names.append(UNKNOWN), scores.append(0.0), shares.append({}), likelihoods.append(None)
                continue
            buckets = np.bincount(_trigrams(text), minlength=BUCKETS)
            used = np.flatnonzero(buckets)
            found = proportions(buckets[used], shared.value[used])
            best = int(np.argmax(found))
            names.append(languages[best]), scores.append(min(1.0, float(found[best])))
            shares.append({languages[i]: float(found[i]) for i in np.flatnonzero(found)})
            likelihoods.append(float(buckets[used] @ np.log(shared.value[used] @ found) / buckets.sum()))
        kinds = (pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64()), pa.float64())
        columns = [pa.array([list(x.items()) for x in v] if k == 2 else v, kinds[k]) for k, v in enumerate((names, scores, shares, likelihoods))]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "shares", "likelihood"])

    found = docs.withColumn("_found", predict("text"))
    return put(
        found, lang_pred=F.col("_found.lang"), score=F.col("_found.score"), languages=F.col("_found.shares"),
        likelihood=F.col("_found.likelihood"),
    ).drop("_found")


def held_out() -> Column:
    """Every third document, by a checksum of its id, never trains the model."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the main language by a model of the other two thirds of the documents, and its share."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    languages, model = trigram_model(docs.where(~held_out()))
    return identify_languages(docs.drop("lang"), languages, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages"
    )
