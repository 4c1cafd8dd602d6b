"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of two, three and four
bytes slide over each window, the strongest response of each filter is kept,
and a softmax layer turns these into language probabilities; a text's windows
are averaged by length.  The network is trained with NumPy on a bounded
sample and applied to every byte of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelframe.llm.arrays import documents, slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Documents a language that the network learns from, and characters from each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1000, 500
#: Languages that the network tells apart: those with the most documents.
MOST_LANGUAGES = 100
#: What a text without any letter gets.
UNDETERMINED = "und"

_FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_ASCII_LETTER = np.isin(_FOLD, range(97, 123))


@dataclass
class ByteNetwork:
    """Weights: per width one table (tap, byte, filter) and a bias; then the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    offset: np.ndarray

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Language scores of windows, given as rows of ``WINDOW`` bytes padded with 0."""
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        pooled = []
        for table, bias in zip(self.pair_tables(), self.biases):
            response = table[0][pairs]
            for tap, rest in enumerate(table[1:], 1):
                used = rest[pairs[:, 2 * tap:]] if len(rest) > 256 else rest[windows[:, 2 * tap:]]
                response = response[:, :used.shape[1]]
                response += used
            while response.shape[1] > 1:  # halve until one is left
                half = (response.shape[1] + 1) // 2
                response = np.maximum(response[:, :half], response[:, -half:])
            pooled.append(np.maximum(response[:, 0] + bias, 0))
        return np.concatenate(pooled, axis=1) @ self.dense + self.offset

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Taps joined two by two, so that a filter needs half the look-ups."""
        if not hasattr(self, "_pairs"):
            self._pairs = [[(t[i][:, None] + t[i + 1][None]).reshape(-1, t.shape[2]) if i + 1 < len(t) else t[i]
                            for i in range(0, len(t), 2)] for t in self.tables]
        return self._pairs

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_pairs"}


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` bytes, with each row's document and length."""
    sizes = np.diff(offsets)
    rows = -(-sizes // WINDOW)
    doc = np.repeat(np.arange(len(sizes)), rows)
    first = np.cumsum(rows) - rows
    windows = np.zeros(int(rows.sum()) * WINDOW, np.uint8)
    for a, b, row in zip(offsets[:-1], offsets[1:], first):
        windows[row * WINDOW:row * WINDOW + b - a] = data[a:b]
    lengths = np.minimum(WINDOW, sizes[doc] - (np.arange(len(doc)) - first[doc]) * WINDOW)
    return _FOLD[windows].reshape(-1, WINDOW), doc, lengths


def train(texts: list[str], languages: list[str], epochs: int = 6, batch: int = 128, rate: float = 0.01,
          seed: int = 5) -> ByteNetwork:
    """Fit the network to labelled texts with Adam; a third of the windows are shortened at random."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    x, doc, lengths = cut_windows(*text_bytes(pa.array(texts, pa.string())))
    y = np.searchsorted(names, languages)[doc] if names else doc
    short = rng.random(len(x)) < 1 / 3
    keep = np.where(short, rng.integers(12, WINDOW, len(x)), WINDOW)
    x = np.where(np.arange(WINDOW) < keep[:, None], x, 0).astype(np.uint8)
    weights = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights += [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
    weights += [rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
                np.zeros(len(names), np.float32)]
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    k = len(WIDTHS)
    for _ in range(epochs if len(names) > 1 else 0):
        order = rng.permutation(len(x))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            own, pooled, peaks = x[rows], [], []
            for table, bias in zip(weights[:k], weights[k:2 * k]):
                span = WINDOW - len(table) + 1
                response = sum(table[tap][own[:, tap:tap + span]] for tap in range(len(table)))
                peaks.append(response.argmax(axis=1))
                pooled.append(np.maximum(response.max(axis=1) + bias, 0))
            hidden = np.concatenate(pooled, axis=1)
            out = hidden @ weights[-2] + weights[-1]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            out /= out.sum(axis=1, keepdims=True)
            out[np.arange(len(rows)), y[rows]] -= 1
            out /= len(rows)
            back = (out @ weights[-2].T) * (hidden > 0)
            slopes = []
            for i, table in enumerate(weights[:k]):
                own_back = back[:, i * FILTERS:(i + 1) * FILTERS]
                seen = np.stack([own[np.arange(len(rows))[:, None], peaks[i] + tap] for tap in range(len(table))])
                cell = (np.arange(len(table))[:, None, None] * 256 + seen) * FILTERS + np.arange(FILTERS)
                slopes.append(np.bincount(cell.ravel(), np.broadcast_to(own_back, cell.shape).ravel(), table.size)
                              .reshape(table.shape))
            slopes += [back[:, i * FILTERS:(i + 1) * FILTERS].sum(axis=0) for i in range(k)]
            slopes += [hidden.T @ out, out.sum(axis=0)]
            step += 1
            for i, slope in enumerate(slopes):
                mean[i] += 0.1 * (slope - mean[i])
                spread[i] += 0.001 * (slope * slope - spread[i])
                weights[i] -= (rate * (mean[i] / (1 - 0.9 ** step))
                               / (np.sqrt(spread[i] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return ByteNetwork(names, weights[:k], weights[k:2 * k], weights[-2], weights[-1])


def train_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
             sample_documents: int = SAMPLE_DOCUMENTS) -> ByteNetwork:
    """Train on an excerpt of at most ``sample_documents`` documents of each language.

    The sample is drawn by a hash of the id, the excerpt from anywhere in the
    text; rows without a language or text are left out, as are languages
    beyond the ``MOST_LANGUAGES`` most frequent.
    """
    chance = F.xxhash64(F.lit("sample"), F.col(id_col))
    start = F.pmod(chance, F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    excerpts = (docs.where(F.col(language_col).isNotNull() & (F.length(text_col) > 0))
                .select(F.col(language_col).alias("language"), chance.alias("chance"),
                        F.col(text_col).substr(start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")))
    # About twice the sample is ranked, so that no task ranks all documents of a frequent language.
    languages = (excerpts.groupBy(F.col("language").alias("of")).agg(F.count("*").alias("documents"))
                 .orderBy(F.col("documents").desc(), "of").limit(MOST_LANGUAGES))
    share = F.col("chance").cast("double") / 2.0 ** 64 + 0.5
    excerpts = (excerpts.join(languages, F.col("language") == F.col("of"))
                .where(share * F.col("documents") <= 2 * sample_documents + 100))
    best = Window.partitionBy("language").orderBy("chance", "text")
    rows = (excerpts.withColumn("n", F.row_number().over(best)).where(F.col("n") <= sample_documents)
            .orderBy("language", "n").collect())
    return train([r["text"] for r in rows], [r["language"] for r in rows])


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = np.r_[0, np.cumsum(_ASCII_LETTER[data], dtype=np.int64)]
    found = letters[offsets[1:]] > letters[offsets[:-1]]
    for row in np.flatnonzero(~found):
        text = data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace")
        found[row] = any(map(str.isalpha, text))
    return found


def language_of(text: Column, network: ByteNetwork) -> Column:
    """Language and score (0 to 1) of each text, as a struct.

    Texts that are null or have no letter, and all texts if the network knows
    no language, get ``und`` and score 0.
    """
    names = np.array([*network.languages, UNDETERMINED], object)

    def predict(part: pa.RecordBatch) -> pa.StructArray:
        data, offsets = text_bytes(part.column("text"))
        known = _has_letter(data, offsets) & bool(network.languages)
        windows, doc, lengths = cut_windows(data, offsets)
        total = np.zeros((part.num_rows, len(names) - 1))
        for at in range(0, len(windows) if network.languages else 0, 128):
            scores = network.logits(windows[at:at + 128]) * lengths[at:at + 128, None]
            np.add.at(total, doc[at:at + 128], scores)
        total /= np.maximum(np.diff(offsets), 1)[:, None]
        chance = np.exp(total - total.max(axis=1, keepdims=True, initial=-1e9))
        best = np.where(known, total.argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
        score = np.where(known, 1 / np.maximum(chance.sum(axis=1), 1), 0.0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["language", "score"])

    @F.arrow_udf(StructType().add("language", "string").add("score", "double"))
    def identify(texts: pa.Array) -> pa.Array:
        parts = [predict(part) for part in slices(pa.record_batch({"text": texts}), "text")]
        return pa.concat_arrays(parts) if parts else predict(pa.record_batch({"text": texts}))

    return identify(text)


def held_out(id_column: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, that training leaves out."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, after training on four fifths of them."""
    docs = documents(spark, tables_dir)
    network = train_on(docs.where(~held_out(docs["doc_id"])))
    return (docs.select("doc_id", language_of(docs["text"], network).alias("found"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    F.col("found.language").alias("lang_pred"), "found.score"))
