"""A convolutional text classifier for toxic documents, trained on Spark.

A word is the sum of two rows of a hashed embedding table, one for the word
and one for its first letters, so unseen forms of a known word still count.
Filters over one, two and three words slide along the whole text, the largest
response of each is kept, and a logistic unit weighs them.  A threshold per
language, told from the text's own function words, is set on labelled texts
that training did not see; scores are shifted so that it always lies at 0.7.

The labelled texts are dealt to parts of a few thousand.  In each pass every part
trains a copy of the model in numpy, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.word_hashes import hash_words
from tablesift.operators.frames import mark_possible
from tablesift.session import checkpoint_root

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
SIZE = 16
FILTERS = 8
THRESHOLD = 0.7
# Frequent words by which a text's language is told.
FUNCTION_WORDS = {
    "en": "the and of to is that with for",
    "de": "der die und das ist nicht mit ein",
    "fr": "le les des et est une dans du",
    "es": "el los las y una por con del",
}
_TOGETHER = 1 << 16
# Texts scored together, to bound the working memory.
_SCORED = 500
# Labelled texts in a part, passes over them, and the learning rate.
_PART, _PASSES, _RATE = 4000, 4, 0.02
# Parameters are added up as whole numbers, so that their order doesn't matter.
_UNIT = 1 << 40
# Steps of a threshold per unit, and the largest one.
_STEPS, _LARGEST = 1024, 30


class Texts(NamedTuple):
    """Hashed words of several texts; `rows` are the two embedding rows of each."""

    rows: np.ndarray
    counts: np.ndarray
    language: np.ndarray


def read_texts(texts: pa.Array) -> Texts:
    hashed = hash_words(texts)
    of = np.repeat(np.arange(len(hashed.counts)), hashed.counts)
    votes = np.array([np.bincount(of[np.isin(hashed.words, hash_words(pa.array(words.split())).words)],
                                  minlength=len(hashed.counts)) for words in FUNCTION_WORDS.values()])
    language = np.where(votes.max(axis=0) > 0, votes.argmax(axis=0), len(votes))
    rows = np.stack([hashed.words % BUCKETS, BUCKETS + hashed.prefixes % BUCKETS], axis=1).astype(np.int32)
    return Texts(rows, hashed.counts, language)


class Classifier:
    """`thresholds` has the logit to reach per language, the last for none."""

    def __init__(self, table: np.ndarray, filters: list[np.ndarray], output: np.ndarray, bias: float):
        self.table, self.filters, self.output, self.bias = table, filters, output, bias
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    def responses(self, rows: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Each filter at each word; beyond a text's end there is nothing."""
        words = self.table[rows].sum(axis=1)
        out = []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            sums = words @ weights[0]
            for k in range(1, width):
                same = (of[k:] == of[:-k])[:, None]
                sums[:-k] += (words[k:] @ weights[k]) * same
            out.append(sums)
        return np.concatenate(out, axis=1)

    def pooled(self, texts: Texts) -> np.ndarray:
        """The largest response of each filter in each text, 0 at least."""
        best = np.zeros((len(texts.counts), FILTERS * len(WIDTHS)), np.float32)
        of = np.repeat(np.arange(len(texts.counts)), texts.counts)
        for a in range(0, len(of), _TOGETHER):
            # The last windows look a few words beyond this part.
            rows, part = texts.rows[a:a + _TOGETHER + max(WIDTHS) - 1], of[a:a + _TOGETHER + max(WIDTHS) - 1]
            found = self.responses(rows, part)[:_TOGETHER]
            part = part[:_TOGETHER]
            begin = np.flatnonzero(np.diff(part, prepend=-1))
            best[part[begin]] = np.maximum(best[part[begin]], np.maximum.reduceat(found, begin, axis=0))
        return best

    def logits(self, texts: Texts) -> np.ndarray:
        return self.pooled(texts) @ self.output + self.bias

    def scores(self, texts: Texts) -> np.ndarray:
        z = self.logits(texts) - self.thresholds[texts.language] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30)))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        parts = [self.scores(read_texts(texts.slice(a, _SCORED))) for a in range(0, len(texts), _SCORED)]
        return np.concatenate([np.empty(0), *parts])

    def parameters(self) -> np.ndarray:
        """All that training changes, in rows as wide as the table's."""
        rest = np.concatenate([*[w.ravel() for w in self.filters], self.output, [self.bias]])
        rest = np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)
        return np.concatenate([self.table, rest]).astype(np.float32)

    @staticmethod
    def of(parameters: np.ndarray) -> Classifier:
        rest, n = parameters[2 * BUCKETS:].ravel(), SIZE * FILTERS
        ends = np.cumsum([*[w * n for w in WIDTHS], FILTERS * len(WIDTHS)])
        *filters, output, bias = np.split(rest, ends)
        filters = [f.reshape(w, SIZE, FILTERS).copy() for w, f in zip(WIDTHS, filters, strict=True)]
        return Classifier(parameters[:2 * BUCKETS].copy(), filters, output.copy(), float(bias[0]))


def _texts_with(texts: Texts, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many toxic and how many clean texts have each row of the table."""
    of = np.repeat(np.arange(len(toxic)), texts.counts)
    found = np.zeros((2, 2 * BUCKETS), np.int64)
    for column in texts.rows.T:
        seen = np.unique(of.astype(np.int64) * (2 * BUCKETS) + column)
        doc, row = seen // (2 * BUCKETS), seen % (2 * BUCKETS)
        for label in (0, 1):
            found[label] += np.bincount(row[toxic[doc] == label], minlength=2 * BUCKETS)
    return found[1], found[0]


def _start(with_toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, seed: int = 0) -> Classifier:
    """Embeddings whose first number is how much more often toxic texts have
    the word, and filters that begin by reading it."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.05, (2 * BUCKETS, SIZE)).astype(np.float32)
    odds = np.log((with_toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    used = with_toxic + clean > 0
    table[used, 0] = odds[used] / 4
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0, :] += 1 / len(weights)
    n = FILTERS * len(WIDTHS)
    return Classifier(table, filters, np.full(n, 4 / n, np.float32), -3.0)


def train(model: Classifier, texts: Texts, toxic: np.ndarray, weights: tuple[float, float], seed: list[int]) -> None:
    """One pass of stochastic gradients; only a filter's strongest place learns.
    `weights` are those of a clean and of a toxic text."""
    ends = np.concatenate([[0], np.cumsum(texts.counts)])
    for i in np.random.default_rng(seed).permutation(len(toxic)):
        rows = texts.rows[ends[i]:ends[i + 1]]
        if not len(rows):
            continue
        found = model.responses(rows, np.zeros(len(rows), np.int8))
        place, top = found.argmax(axis=0), found.max(axis=0)
        active = top > 0
        top = np.where(active, top, 0)
        p = 1 / (1 + np.exp(-np.clip(top @ model.output + model.bias, -30, 30)))
        error = np.float32(np.clip((p - toxic[i]) * weights[toxic[i]], -2, 2) * _RATE)
        back = error * model.output * active
        model.output -= error * top
        model.bias -= float(error)
        for k, (width, filters) in enumerate(zip(WIDTHS, model.filters, strict=True)):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for j in range(width):
                at = place[own] + j
                inside = at < len(rows)
                at, g = np.minimum(at, len(rows) - 1), back[own] * inside
                words = model.table[rows[at]].sum(axis=1)
                for side in (0, 1):
                    np.subtract.at(model.table, rows[at, side], g[:, None] * filters[j].T)
                filters[j] -= words.T * g


def calibrate(model: Classifier, language: np.ndarray, z: np.ndarray, toxic: np.ndarray, clean: np.ndarray,
              least: int = 20) -> None:
    """For each language the threshold with the fewest errors, in the middle
    of the gap where it lies.  `toxic` and `clean` count the texts of a language
    with the logit `z`.  Languages with fewer than `least` toxic texts share one
    threshold."""

    def best(own: np.ndarray) -> float:
        values, at = np.unique(z[own], return_inverse=True)
        missed, wrong = np.bincount(at, toxic[own]), np.bincount(at, clean[own])
        errors = np.concatenate([[0], np.cumsum(missed)]) + np.concatenate([np.cumsum(wrong[::-1])[::-1], [0]])
        cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
        good = np.flatnonzero(errors == errors.min())
        return float(cuts[good[len(good) // 2]])

    if toxic.sum() and clean.sum():
        model.thresholds[:] = best(np.ones(len(z), bool))
        for k in range(len(model.thresholds)):
            own = language == k
            if toxic[own].sum() >= least and clean[own].sum() >= least:
                model.thresholds[k] = best(own)


def _labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, toxic: str) -> DataFrame:
    """part, id, toxic, language, words: every labelled text, its words hashed,
    stored in parts of about the same number of texts.  A partition is one part."""
    checkpoint_root(docs.sparkSession)
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull())
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(toxic).cast("int").alias("toxic")).checkpoint())
    parts = max(1, known.count() // _PART)
    key = F.xxhash64(F.col("id").cast("string"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = mark_possible(texts, key, known.select(key), "labelled").where("labelled").select("id", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = read_texts(batch["text"])
            words = (own.rows[:, 0].astype(np.uint32) | (own.rows[:, 1] - BUCKETS).astype(np.uint32) << np.uint32(16)).view(np.int32)
            ends = np.concatenate([[0], np.cumsum(own.counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(own.language, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(words))],
                ["id", "language", "words"])

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(key, F.lit(parts)).cast("int")).repartitionById(parts, F.col("part"))

    # Words and labels are dealt alike, so joining them moves nothing again.
    words = found.mapInArrow(hashed, f"id {dict(found.dtypes)['id']}, language int, words array<int>")
    return (dealt(words).join(dealt(known), ["part", "id"])
            .select("part", key.alias("id"), "toxic", "language", "words").checkpoint())


def _read_part(part: pa.Table, learn: bool) -> tuple[Texts, np.ndarray]:
    """The texts of a part that teach, or every fourth, which only calibrates."""
    part = part.sort_by("id")
    place = np.arange(len(part))
    part = part.take(pa.array(place[(place % 4 != 0) == learn]))
    words = part["words"].combine_chunks()
    counts = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = words.flatten().to_numpy().view(np.uint32)
    rows = np.stack([flat & np.uint32(BUCKETS - 1), (flat >> np.uint32(16)) + np.uint32(BUCKETS)], axis=1).astype(np.int32)
    return Texts(rows, counts, part["language"].to_numpy()), part["toxic"].to_numpy()


def _of_parts(examples: DataFrame, of_part: Callable[[pa.Table], dict[str, np.ndarray]], columns: list[str]) -> DataFrame:
    """What `of_part` finds in each part, read where it is stored: every pass
    needs all words, so grouping them again would move them each time."""
    schema = pa.schema([(c, pa.int64()) for c in columns])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if batches:
            found = of_part(pa.Table.from_batches(batches))
            yield from pa.table({c: np.asarray(v, np.int64) for c, v in found.items()}, schema=schema).to_batches()

    return examples.mapInArrow(whole, ", ".join(f"{c} long" for c in columns))


def _add_up(examples: DataFrame, of_part: Callable[[pa.Table], dict[str, np.ndarray]], keys: list[str],
            sums: list[str]) -> dict[str, np.ndarray]:
    """Sums over all parts of what `of_part` finds in each, by `keys`."""
    found = _of_parts(examples, of_part, keys + sums)
    added = found.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).toArrow().sort_by([(k, "ascending") for k in keys])
    return {c: added[c].to_numpy() for c in keys + sums}


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic") -> Classifier:
    """Train on all labelled documents; every fourth of them only calibrates.
    Rows without an id or label are no examples; of repeated labels the highest
    counts."""
    examples = _labelled_texts(docs, labels, doc_id, text, toxic)

    def count(part: pa.Table) -> dict[str, np.ndarray]:
        texts, marks = _read_part(part, True)
        with_toxic, clean = _texts_with(texts, marks)
        used = np.flatnonzero(with_toxic + clean)
        return {"row": np.append(used, 2 * BUCKETS), "toxic": np.append(with_toxic[used], marks.sum()),
                "clean": np.append(clean[used], (1 - marks).sum())}

    seen = np.zeros((2, 2 * BUCKETS + 1), np.int64)  # the last for all texts
    counts = _add_up(examples, count, ["row"], ["toxic", "clean"])
    seen[:, counts["row"]] = counts["toxic"], counts["clean"]
    n_toxic, n_clean = seen[:, -1].tolist()
    model = _start(seen[0, :-1], seen[1, :-1], n_toxic, n_clean)
    weights = tuple((n_toxic + n_clean) / max(1, 2 * n) for n in (n_clean, n_toxic))

    values = [f"v{i}" for i in range(SIZE)]
    for turn in range(_PASSES):
        before = model.parameters()

        def learn(part: pa.Table, before=before, turn=turn) -> dict[str, np.ndarray]:
            own = Classifier.of(before)
            train(own, *_read_part(part, True), weights, [turn, part["part"][0].as_py()])
            after = own.parameters()
            changed = np.flatnonzero((after != before).any(axis=1))
            whole = np.rint(after[changed].astype(np.float64) * _UNIT)
            return {"row": changed, "parts": np.ones(len(changed)), **dict(zip(values, whole.T, strict=True))}

        # A word's row is averaged over the parts that have the word.
        learnt = _add_up(examples, learn, ["row"], ["parts", *values])
        before[learnt["row"]] = np.stack([learnt[v] for v in values], axis=1) / _UNIT / learnt["parts"][:, None]
        model = Classifier.of(before)

    def check(part: pa.Table) -> dict[str, np.ndarray]:
        texts, marks = _read_part(part, False)
        steps = np.rint(np.clip(model.logits(texts), -_LARGEST, _LARGEST) * _STEPS)
        return {"language": texts.language, "step": steps, "toxic": marks, "clean": 1 - marks}

    found = _add_up(examples, check, ["language", "step"], ["toxic", "clean"])
    calibrate(model, found["language"], found["step"] / _STEPS, found["toxic"], found["clean"])
    return model


def toxicity_score(text: Column, model: Classifier) -> Column:
    """0 to 1, toxic from 0.7; null and empty texts are scored as texts
    without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score_texts(texts))

    return score(text)
