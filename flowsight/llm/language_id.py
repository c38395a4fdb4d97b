"""Language identification in two steps: the language family, then the language within it.

A text is the relative frequency of its hashed three-byte grams, with letters
lower-cased and everything but letters as space.  A linear support vector
machine per family finds the family; within it one machine for each pair of
languages votes.  All are trained with numpy on a bounded sample that holds
about as many texts of every language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.llm.byte_grams import gram_codes, text_bytes, text_slices
from flowsight.llm.words import hash_limit
from flowsight.session import table_path

BITS = 12
#: Distinct labelled texts to learn from on average, all languages together.
SAMPLE = 4000
UNKNOWN = "und"
#: Documents whose language is less sure than this are not kept.
LEAST_SCORE = 0.5
#: Languages that are easily mistaken for one another; one not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "af", "is"],
    "romance": ["fr", "es", "pt", "it", "ca", "ro", "gl"],
    "slavic": ["pl", "cs", "sk", "sl", "hr", "sr", "bs", "ru", "uk", "be", "bg", "mk"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
}

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTERS = np.where(_UPPER, _BYTES + 32, np.where((_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128), _BYTES, 32)
                    ).astype(np.uint8)


@dataclass
class LanguageModel:
    """Weights per gram and machine, and what each machine decides."""

    weights: np.ndarray  # (2**BITS, machines)
    bias: np.ndarray
    families: list[list[str]]
    pairs: list[tuple[str, str]]  # one per machine after those of the families


def _frequencies(texts: pa.Array) -> np.ndarray:
    rows = []
    for part in text_slices(texts):
        data, bounds = text_bytes(part)
        codes = gram_codes(_LETTERS[data], 3, BITS).astype(np.int64)
        codes += np.repeat(np.arange(len(part)), np.diff(bounds)) << BITS
        counts = np.bincount(codes, minlength=len(part) << BITS).reshape(len(part), -1)
        rows.append((counts / np.diff(bounds)[:, None]).astype(np.float32))
    return np.concatenate(rows)


def _machine(x: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss; both sides weigh the same."""
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w, b, dw, db = np.zeros(x.shape[1], np.float32), 0.0, 0.0, 0.0
    rate = 0.5 / max(1.0, float((share[:, None] * x * x).sum()))
    for _ in range(300):
        slack = np.maximum(0, 1 - y * (x @ (w + 0.9 * dw) + b + 0.9 * db)) * y * share
        dw = 0.9 * dw + rate * (2 * slack @ x - 1e-4 * w)
        db = 0.9 * db + rate * 2 * slack.sum()
        w, b = w + dw, b + db
    return w, b


def _train(x: np.ndarray, langs: np.ndarray) -> LanguageModel:
    """Fit all machines; ``x`` is standardised in place."""
    known = sorted(set(langs.tolist()))
    named = [[lang for lang in known if lang in members] for members in FAMILIES.values()]
    families = [f for f in named if f] + [[lang] for lang in known if not any(lang in f for f in named)]
    center, scale = x.mean(axis=0), 1 / (x.std(axis=0) + 1e-4)
    x -= center
    x *= scale
    weights, bias = [], []
    for family in families:
        own = np.isin(langs, family)
        w, b = _machine(x, own) if not own.all() else (np.zeros(x.shape[1], np.float32), 1.0)
        weights.append(w)
        bias.append(b)
    pairs = [pair for family in families for pair in combinations(family, 2)]
    for first, second in pairs:
        both = np.isin(langs, [first, second])
        w, b = _machine(x[both], langs[both] == first)
        weights.append(w)
        bias.append(b)
    folded = np.stack(weights, axis=1) * scale[:, None]
    return LanguageModel(folded.astype(np.float32), np.array(bias) - center @ folded, families, pairs)


def _train_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model learned from all rows (lang, grams) of a task, as one row."""
    langs, grams = [], []
    for batch in batches:
        langs += batch.column("lang").to_pylist()
        grams += [np.frombuffer(g.as_buffer(), np.float16) for g in batch.column("grams")]
    if langs:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_train(np.stack(grams).astype(np.float32), np.array(langs, object)))],
                                                   pa.binary())], names=["model"])


def language_sample(labelled: DataFrame) -> DataFrame | None:
    """About ``SAMPLE`` distinct texts, as many of each language: lang, key and grams. None if there is none."""
    labelled = (labelled.select("text", F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("key"))
                .where("text IS NOT NULL AND lang IS NOT NULL"))
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count_distinct("key").alias("n")).collect()}
    if not counts:
        return None
    limits = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, hash_limit(SAMPLE / len(counts) / n))])
    chosen = labelled.where(F.col("key") <= limits[F.col("lang")])

    def run(batches):
        seen = set()
        for batch in batches:
            first = {}
            for i, text in enumerate(zip(batch.column("lang").to_pylist(), batch.column("key").to_pylist())):
                if text not in seen:
                    first.setdefault(text, i)
            seen.update(first)
            if first:
                new = batch.take(pa.array(first.values(), pa.int64()))
                vectors = _frequencies(new.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [new.column("lang"), new.column("key"), pa.array([v.astype(np.float16).tobytes() for v in vectors], pa.binary())],
                    names=["lang", "key", "grams"])

    return chosen.mapInArrow(run, "lang string, key bigint, grams binary").dropDuplicates(["lang", "key"])


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from rows of (``text``, ``lang``); null on either side is ignored. None if no row is left.

    Equal texts of a language count once, so that many copies of one do not fill
    the sample.  One task fits the model on the sample; the driver gets the weights.
    """
    sample = language_sample(labelled)
    if sample is None:
        return None
    # in a fixed order, for the same model wherever the rows come from
    found = sample.repartition(1).sortWithinPartitions("lang", "key").mapInArrow(_train_batches, "model binary").first()
    return pickle.loads(found.model) if found else None


def _decide(margins: np.ndarray, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    sure = lambda m: 1 / (1 + np.exp(-np.clip(3 * m, -50, 50)))
    n = len(model.families)
    family = margins[:, :n].argmax(axis=1)
    score = sure(margins[np.arange(len(family)), family])
    langs = np.array([f[0] for f in model.families], object)[family]
    for k, members in enumerate(model.families):
        rows = np.flatnonzero(family == k)
        if len(members) > 1 and len(rows):
            votes = np.zeros((len(rows), len(members)))
            weakest = np.full((len(rows), len(members)), np.inf)
            for m, (a, b) in enumerate(model.pairs):
                if a in members:
                    margin = margins[rows, n + m]
                    for lang, own in ((a, margin), (b, -margin)):
                        i = members.index(lang)
                        votes[:, i] += (own > 0) + sure(own) / 1000  # margins settle ties of votes
                        weakest[:, i] = np.minimum(weakest[:, i], own)
            best = votes.argmax(axis=1)
            langs[rows] = np.array(members, object)[best]
            score[rows] *= sure(weakest[np.arange(len(rows)), best])
    return langs.tolist(), score


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of lang_pred and score; ``und`` and 0 for null, for texts without a letter, and without a model.

    Depends on the text alone, so repeated rows get the same; an empty table gives no rows.
    """

    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in text_slices(texts):
            data, bounds = text_bytes(part)
            letters = _LETTERS[data]
            found, score = [UNKNOWN] * len(part), np.zeros(len(part))
            if model is not None:
                codes = gram_codes(letters, 3, BITS)
                sums = [np.add.reduceat(w[codes], bounds[:-1], dtype=np.float64) for w in model.weights.T.copy()]
                found, score = _decide(np.stack(sums, axis=1) / np.diff(bounds)[:, None] + model.bias, model)
            plain = np.logical_or.reduceat((letters != 32) & (letters < 128), bounds[:-1])
            for i in np.flatnonzero(~plain).tolist():
                if not any(map(str.isalpha, part[i].as_py() or "")):
                    found[i], score[i] = UNKNOWN, 0
            langs += found
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate([*scores, []]))],
                                          names=["lang_pred", "score"])

    return F.arrow_udf(predict, T.StructType().add("lang_pred", "string").add("score", "double"))(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, by a checksum, is kept from learning; null ids are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predicted_language(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def keep_languages(docs: DataFrame, languages: Sequence[str] | None = None, score: float = LEAST_SCORE) -> DataFrame:
    """The documents in one of the ``languages``, by default in any learned one; all columns kept.

    A document goes if another language is predicted, if the prediction's score is
    below ``score``, or if it has no letter.  Repeated rows are judged alike.  Where
    nothing can be learned, for want of labels, every text with a letter stays.
    """
    model = learn_languages(docs.where(~held_out(docs["doc_id"])))
    if model is None:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = predicted_language(docs["text"], model)
    wanted = F.lit(languages is None) | F.coalesce(found["lang_pred"].isin(list(languages or [])), F.lit(False))
    return docs.where((found["score"] >= score) & (found["lang_pred"] != UNKNOWN) & wanted)
