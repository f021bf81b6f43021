"""Quality scores by a vote of the most similar labelled texts in a latent-semantic space."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.shared import Shared

SAMPLE = 4096
SHAPES = 256
WORDS = 768
TERMS = SHAPES + WORDS + 3
TOPICS = 32
NEIGHBOURS = 25
SHARPNESS = 8
MEMO_WORDS = 500_000

LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")


class TextTerms:
    """Relative term frequencies of texts; ``Shared``, each Python worker's copy keeps its memo.

    A word counts as itself and by its shape, with runs of letters and digits as one sign
    each, both hashed. Three more terms are the shares of words that equal the word before,
    of words seen earlier in the text, and of lines seen earlier.
    """

    def __init__(self):
        self.memo: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {"memo": {}}

    def code(self, word: str) -> int:
        shape = DIGITS.sub("0", LETTERS.sub("a", word))[:6]
        return zlib.crc32(word.lower().encode()) << 8 | zlib.crc32(shape.encode()) % SHAPES

    def frequencies(self, text: str) -> np.ndarray:
        out, words = np.zeros(TERMS, np.float32), text.split()
        if not words:
            return out
        try:
            codes = np.fromiter(map(self.memo.__getitem__, words), np.int64, len(words))
        except KeyError:
            if len(self.memo) > MEMO_WORDS:
                self.memo = {}
            self.memo.update((w, self.code(w)) for w in set(words) if w not in self.memo)
            codes = np.fromiter(map(self.memo.__getitem__, words), np.int64, len(words))
        out[:SHAPES] = np.bincount(codes & 255, minlength=SHAPES)
        out[SHAPES:-3] = np.bincount((codes >> 8) % WORDS, minlength=WORDS)
        lines = [line for line in text.split("\n") if line and not line.isspace()]
        out[-3:] = (np.count_nonzero(codes[1:] == codes[:-1]), len(codes) - len(np.unique(codes)),
                    len(lines) - len(set(lines)))
        return out / len(words)


class NeighbourVote:
    """Labelled vectors and the projection to them; its size is bounded by the sample."""

    def __init__(self, frequencies: np.ndarray, labels: np.ndarray):
        used = np.count_nonzero(frequencies, axis=0)
        self.weights = np.log((1 + len(labels)) / (1 + used)) + 0.2
        weighted = frequencies * self.weights
        _, _, axes = np.linalg.svd(weighted, full_matrices=False)
        self.axes = axes[:TOPICS].T
        self.labels, self.prior = labels, float(labels.mean())
        self.vectors = self.project(frequencies)

    def project(self, frequencies: np.ndarray) -> np.ndarray:
        """Unit vectors of latent topics; a text without words stays zero."""
        vectors = (frequencies * self.weights) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, frequencies: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity.

        A text like none of them gets the share of label 1 in the sample.
        """
        cosines = self.project(frequencies) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, near, 1), 0) ** SHARPNESS
        total = weights.sum(1)
        votes = (weights * self.labels[near]).sum(1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, votes, self.prior), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
        text_col: str = "text", sample: int = SAMPLE) -> NeighbourVote | None:
    """Learn from at most ``sample`` labelled documents, drawn by a hash of their ids.

    Rows without a label or document are left out; None if nothing remains.
    """
    drawn = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
             .filter("_id IS NOT NULL AND _label IS NOT NULL")
             .orderBy(F.xxhash64("_id"), "_label").limit(sample))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    labelled = texts.join(F.broadcast(drawn), F.col("_doc") == F.col("_id"))  # at most sample rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = TextTerms()
        for batch in batches:
            found = [terms.frequencies(t or "").tobytes() for t in batch["_text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["_doc"], batch["_label"], pa.array(found, pa.binary())],
                                             ["id", "label", "terms"])

    kind = texts.schema["_doc"].dataType.simpleString()
    rows = (labelled.select("_doc", "_label", "_text")
            .mapInArrow(run, f"id {kind}, label double, terms binary").toArrow()
            .sort_by([("id", "ascending"), ("label", "ascending")]))
    if not rows.num_rows:
        return None
    data = b"".join(rows["terms"].to_pylist())
    return NeighbourVote(np.frombuffer(data, np.float32).reshape(-1, TERMS).astype(np.float64),
                         rows["label"].to_numpy())


def score_documents(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                    text_col: str = "text", out: str = "score") -> DataFrame:
    """Every document with the column ``out``: how likely its label is 1, from 0 to 1.

    Only the whole text is scored; a null text is empty. An existing column ``out`` is
    replaced. Without any labelled document all scores are 0.5.
    """
    own = docs.drop(out)
    model = fit(docs, labels, label_col, id_col, text_col)
    if model is None:
        return own.withColumn(out, F.lit(0.5))
    context = docs.sparkSession.sparkContext
    shared_terms, shared_model, names = Shared(context, TextTerms()), Shared(context, model), own.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, vote = shared_terms.get(), shared_model.get()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = np.stack([terms.frequencies(t or "") for t in batch[text_col].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*(batch[n] for n in names), pa.array(vote.score(found), pa.float64())], [*names, out])

    return own.mapInArrow(run, own.withColumn(out, F.lit(0.0)).schema)
