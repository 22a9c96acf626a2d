"""Names a text's language with error-correcting output codes over character n-grams.

Each language has a codeword of bits. Binary classifiers on hashed byte trigrams predict the bits, and the codeword
with the smallest loss, weighted by how often each classifier was right in training, names the language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.tokens import small_batches

BUCKETS = 1 << 12
#: Most training documents of each language.
TRAINING_ROWS = 800
#: Below this difference between the two best languages' scores, a text is flagged as ambiguous.
CLEAR = 0.2
UNKNOWN = "und"
#: ASCII letters in lower case; the bytes of other letters stay; all else is one separator.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigrams(texts: list[str | None]) -> np.ndarray:
    """One row for each text: the root of each trigram bucket's share of its trigrams, a vector of length 1."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts):
        b = LETTERS[np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), np.uint8)]
        if len(b) > 2:
            code = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
            row[:] = np.sqrt(np.bincount(code >> np.uint32(20), minlength=BUCKETS) / len(code))
    return out


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of n languages. Up to seven have every split in two; more have random splits."""
    if n <= 7:
        return np.array([[1 if split >> i & 1 else -1 for split in range(1, max(1 << n - 1, 2))] for i in range(n)])
    rng, bits = np.random.default_rng(n), 15 * int(np.ceil(np.log2(n)))
    while True:
        code = rng.choice([-1, 1], (n, bits))
        if (np.abs(code.sum(axis=0)) < n).all() and len(np.unique(code, axis=0)) == n:
            return code


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """The language, its score from 0 to 1 and whether another one is close, for each text."""
        margins = trigrams(texts) @ self.weights + self.bias
        losses = np.logaddexp(0, -margins[:, None, :] * codewords(len(self.languages))) @ self.trust
        chances = np.exp(losses.min(axis=1, keepdims=True) - losses)
        chances /= chances.sum(axis=1, keepdims=True)
        ranked = np.sort(chances, axis=1)
        close = ranked[:, -1] - (ranked[:, -2] if len(self.languages) > 1 else 0) < CLEAR
        named = zip(texts, chances.argmax(axis=1), ranked[:, -1], close)
        return [(self.languages[i], float(s), bool(c)) if any(map(str.isalpha, text or "")) else (UNKNOWN, 0.0, False) for text, i, s, c in named]


def fit(features: np.ndarray, labels: list[str], steps: int = 150, rate: float = 60.0) -> LanguageModel:
    """Logistic regression for every bit at once, with each language weighing the same."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    wanted = codewords(len(languages))[target].astype(np.float32)
    share = (1 / np.bincount(target)[target] / len(languages)).astype(np.float32)[:, None]
    weights, bias = np.zeros((features.shape[1], wanted.shape[1]), np.float32), np.zeros(wanted.shape[1], np.float32)
    for _ in range(steps):
        pull = share * wanted / (1 + np.exp(np.clip(wanted * (features @ weights + bias), -30, 30)))
        weights += rate * (features.T @ pull - 1e-5 * weights)
        bias += pull.sum(axis=0)
    right = (np.sign(features @ weights + bias) == wanted).astype(np.float32)
    return LanguageModel(languages, weights, bias, (share * right).sum(axis=0))


def train(documents: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learns from about `rows` documents of each value of lang; None if no document has one."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    least = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < least[F.col("lang")] * (1 << 30))

    def features(batches):
        for batch in small_batches(batches):
            rows = pa.array([x.tobytes() for x in trigrams(batch["text"].to_pylist())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["lang"], rows], ["lang", "features"])

    sample = chosen.select("text", "lang").mapInArrow(features, "lang string, features binary").toArrow()
    if not sample.num_rows:
        return None
    return fit(np.stack([np.frombuffer(x.as_py(), np.float32) for x in sample["features"]]), sample["lang"].to_pylist())


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every document; `und` for a text without a letter or no model."""
    names, kinds = ["doc_id", "lang_pred", "score", "ambiguous"], [pa.int64(), pa.string(), pa.float64(), pa.bool_()]

    def predict(batches):
        for batch in small_batches(batches):
            texts = batch["text"].to_pylist()
            found = model.predict(texts) if model else [(UNKNOWN, 0.0, False)] * len(texts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(x, t) for x, t in zip(zip(*found), kinds[1:])]], names)

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
