"""Language identification by a linear-chain conditional random field over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lanehouse.llm.bytehash import ASCII_LOWER, RangeHasher, mix, row_chunks, text_buffer, words
from lanehouse.session import prepare

#: Labelled documents per language that the model is fitted on, and the length of the stretch taken from each,
#: which starts at a place drawn by the document's id.
TRAIN_DOCS, TRAIN_CHARS = 500, 4000
#: Training sequences whose gradient is worked out at once.
TRAIN_BATCH = 2000
#: Words that are labelled together; longer texts are labelled in stretches of this length.
STRETCH = 256
FEATURE_BITS = 16
#: Times a word must occur in the training sample to enter the lexicon.
LEXICON_COUNT = 4

IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = IS_LETTER[128:] = True


def _split_unspaced(data: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with every character of a script without spaces as a word of its own.

    These are Thai, Lao, Burmese, Khmer, kana and Chinese characters, told by their first two UTF-8 bytes.
    """
    lead = np.flatnonzero(data >= 0xE0)
    first, second = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    unspaced = (((first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)) | ((first == 0xE1) & np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F)))
                | ((first >= 0xE3) & (first <= 0xE9)) | ((first == 0xF0) & (second >= 0xA0)))
    at = lead[unspaced]
    if not len(at):
        return start, end, row
    after = at + np.where(data[at] == 0xF0, 4, 3)
    inside = after < end[np.searchsorted(start, at, side="right") - 1]
    cut = np.unique(np.concatenate([start, at, after[inside]]))
    word = np.searchsorted(start, cut, side="right") - 1
    return cut, np.minimum(np.r_[cut[1:], len(data)], end[word]), row[word]


def word_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of every word (affixes, an inner n-gram, the whole word last) and the word's row."""
    data = ASCII_LOWER[data]
    start, end, row = _split_unspaced(data, *words(data, ends, IS_LETTER))
    if not len(start):
        return np.zeros((0, 6), dtype=np.int64), row
    hashes = RangeHasher(data)
    middle = (start + end) // 2
    pieces = [(start, np.minimum(start + 2, end)), (start, np.minimum(start + 3, end)),
              (np.maximum(end - 2, start), end), (np.maximum(end - 3, start), end),
              (np.maximum(middle - 1, start), np.minimum(middle + 2, end)), (start, end)]
    slots = [(mix(hashes.ranges(a, b) + np.uint64(k + 1)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
             for k, (a, b) in enumerate(pieces)]
    return np.stack(slots, axis=1), row


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label posteriors of ``sequences x words x labels`` scores, and the expected label moves.

    ``real`` marks the words; every sequence's words come first. ``moves`` is the matrix of transition scores.
    """
    n, length, k = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, back = np.empty((length, n, k)), np.ones((length, n, k))
    ahead[0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        a = (ahead[t - 1] @ step) * emit[:, t]
        ahead[t] = a / a.sum(axis=1, keepdims=True)
    expected = np.zeros((k, k))
    for t in range(length - 2, -1, -1):
        later = emit[:, t + 1] * back[t + 1]
        b = later @ step.T
        back[t] = np.where(real[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
        pair = (ahead[t][:, :, None] * step) * later[:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        expected += pair[real[:, t + 1]].sum(axis=0)
    posterior = (ahead * back).transpose(1, 0, 2)
    return posterior / posterior.sum(axis=2, keepdims=True), expected


def _posteriors(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Label posteriors only, as ``forward_backward`` gives them."""
    n, length, k = scores.shape
    emit = np.ascontiguousarray(np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2))
    step = np.exp(moves - moves.max()).astype(emit.dtype)
    ahead = np.empty_like(emit)
    ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        a = (ahead[t - 1] @ step) * emit[t]
        ahead[t] = a / a.sum(axis=1, keepdims=True)
    back = np.ones((n, k), dtype=emit.dtype)
    for t in range(length - 2, -1, -1):
        b = (emit[t + 1] * back) @ step.T
        back = np.where(real[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1).astype(emit.dtype)
        ahead[t] *= back
    posterior = ahead.transpose(1, 0, 2)
    return posterior / posterior.sum(axis=2, keepdims=True)


@dataclass
class LanguageModel:
    """Learned languages, feature weights per language and transition scores."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def label_words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language posteriors of every word of some texts, and each word's text."""
        slots, row = word_features(data, ends)
        k = len(self.languages)
        out = np.zeros((len(row), k), dtype=np.float32)
        if not len(row):
            return out, row
        scores = np.zeros((len(row), k), dtype=np.float32)
        for column in slots.T:
            scores += self.weights[column]
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        place = np.arange(len(row)) - np.repeat(first, np.diff(np.r_[first, len(row)]))
        heads = np.flatnonzero(place % STRETCH == 0)
        sizes = np.diff(np.r_[heads, len(row)])
        order = np.argsort(sizes, kind="stable")
        for part in np.array_split(order, max(1, len(order) // 256)):
            length = int(sizes[part].max())
            at = heads[part][:, None] + np.arange(length)
            real = np.arange(length) < sizes[part][:, None]
            padded = np.where(real[:, :, None], scores[np.minimum(at, len(row) - 1)], np.float32(0))
            out[at[real]] = _posteriors(padded, real, self.moves)[real]
        return out, row


def fit(texts: list[str], labels: list[str], rounds: int = 50, seed: int = 7) -> LanguageModel:
    """Maximum likelihood by adaptive gradient steps.

    Training sequences splice fragments of several documents, short ones whole, so that the transitions between
    languages inside one text are learned as well as the words.
    """
    data, ends = text_buffer(pa.array(texts, pa.large_string()))
    parts = [(np.zeros((0, 6), np.int32), np.zeros(0, np.int64))]
    for a, b in row_chunks(ends):
        slots, row = word_features(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
        parts.append((slots.astype(np.int32), row + a))
    slots, row = (np.concatenate(p) for p in zip(*parts))
    languages = sorted({labels[i] for i in np.unique(row)})
    k = max(len(languages), 1)
    weights, moves = np.zeros((1 << FEATURE_BITS, k)), np.zeros((k, k))
    if len(languages) < 2:
        return LanguageModel(languages, weights.astype(np.float32), moves)
    known = np.bincount(slots[:, -1], minlength=1 << FEATURE_BITS) >= LEXICON_COUNT
    number = {x: i for i, x in enumerate(languages)}
    truth = np.array([number.get(x, 0) for x in labels])[row]
    rng = np.random.default_rng(seed)
    fragment = 16
    # The same share of every language, whatever its share of the sample.
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    size = np.diff(np.r_[first, len(row)])
    starts = np.flatnonzero((np.arange(len(row)) - np.repeat(first, size)) % fragment == 0)
    stops = np.minimum(starts + fragment, np.repeat(first + size, size)[starts])
    by_language = [np.flatnonzero(truth[starts] == j) for j in range(k)]
    pick = np.concatenate([rng.choice(x, 1000) for x in by_language])
    follow = np.where(rng.random(len(pick)) < 0.9, pick, rng.permutation(pick))
    last = np.where(rng.random(len(pick)) < 0.9, follow, rng.permutation(pick))
    at = np.concatenate([starts[p][:, None] + np.arange(fragment) for p in (pick, follow, last)], axis=1)
    real = at < np.concatenate([np.repeat(stops[p][:, None], fragment, axis=1) for p in (pick, follow, last)], axis=1)
    # The words of short fragments move together; the padding comes last.
    order = np.argsort(~real, axis=1, kind="stable")
    at, real = np.minimum(np.take_along_axis(at, order, axis=1), len(row) - 1), np.take_along_axis(real, order, axis=1)
    x, y = slots[at], truth[at]
    use = np.repeat(real[:, :, None], x.shape[2], axis=2)
    use[:, :, -1] &= known[x[:, :, -1]]
    seen_moves = np.zeros((k, k))
    np.add.at(seen_moves, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    sum_w, sum_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        gradient, expected = -1e-6 * weights, np.zeros((k, k))
        # All sequences count in every step; only the memory is that of a few.
        for p in range(0, len(y), TRAIN_BATCH):
            part = slice(p, p + TRAIN_BATCH)
            scores = np.zeros((*y[part].shape, k))
            for slot, used in zip(np.moveaxis(x[part], 2, 0), np.moveaxis(use[part], 2, 0)):
                scores += weights[slot] * used[..., None]
            error, moved = forward_backward(scores, real[part], moves)
            expected += moved
            error *= -1 / len(y)
            np.put_along_axis(error, y[part][..., None], np.take_along_axis(error, y[part][..., None], axis=2) + 1 / len(y), axis=2)
            for slot, used in zip(np.moveaxis(x[part], 2, 0), np.moveaxis(use[part], 2, 0)):
                for j in range(k):
                    gradient[:, j] += np.bincount(slot[used], error[..., j][used], 1 << FEATURE_BITS)
        sum_w += gradient**2
        weights += 0.2 * gradient / np.sqrt(sum_w)
        g = (seen_moves - expected) / len(y) - 1e-3 * moves
        sum_m += g**2
        moves += 0.1 * g / np.sqrt(sum_m)
    weights[~known & (np.bincount(x[:, :, :-1][real].ravel(), minlength=1 << FEATURE_BITS) == 0)] = 0
    return LanguageModel(languages, weights.astype(np.float32), moves)


def fit_from(docs: DataFrame) -> LanguageModel:
    """Fit on a sample of labelled documents (``doc_id, text, lang``), about ``TRAIN_DOCS`` per language.

    The sample is bounded by the parameters, so it may be gathered on the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, TRAIN_DOCS / n))) for lang, n in counts.items()])
    draw = F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    start = 1 + F.pmod(F.xxhash64(F.lit("stretch"), "doc_id"), F.greatest(F.length("text") - TRAIN_CHARS, F.lit(0)) + 1).cast("int")
    rows = labelled.where(draw < share).select(F.substring("text", start, F.lit(TRAIN_CHARS)).alias("text"), "lang", "doc_id").collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` (the language of most words) and ``score`` (its share of them, 0 to 1).

    Every word of every text is labelled. A text that is null or has no letter is ``und`` with score 0,
    as is every text if the model learned no language. Existing columns stay, but for an earlier
    ``lang_pred`` or ``score``. Ties go to the first language in alphabetical order.
    """
    docs = docs.drop("lang_pred", "score")
    plain = docs.withColumn("_has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    names = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_buffer(batch.column(names.index("text")))
            letters = batch.column(len(names)).to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch))
            for a, b in row_chunks(ends) if model.languages else ():
                found, row = model.label_words(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
                mass = np.stack([np.bincount(row, c, b - a) for c in found.T], axis=1)
                best[a:b] = mass.argmax(axis=1)
                score[a:b] = mass.max(axis=1) / np.maximum(mass.sum(axis=1), 1e-9)
            known = letters & (score > 0)
            labels = np.where(known, np.array([*model.languages, "und"], dtype=object)[best], "und")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(labels, pa.string()), pa.array(np.where(known, np.clip(score, 0, 1), 0.0))],
                names=[*names, "lang_pred", "score"])

    fields = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return plain.mapInArrow(predict, fields)


def predicted_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    prepare(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_from(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
