"""Tell a text's language with character language models learned from labelled texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.common import saved, ship_code, small_batches

#: Characters per n-gram: a 64-bit key holds four.
ORDER = 4

#: N-grams kept per language, the most frequent first; they bound the model that is sent to every task.
GRAMS = 250_000

#: Nats added to the rejection limit of a text of one character; it falls with the root of the length.
ALLOWANCE = 4.0

#: Characters scored at once.
BLOCK = 1_000_000

#: N-grams that a task gathers, over all languages, before it counts those of the language with the most.
GATHERED = 4_000_000

UNKNOWN = "und"


#: Which characters are letters. There are none from 0x33000 on, so the last entry stands for all of those.
LETTERS = np.array([chr(i).isalpha() for i in range(0x33000)])


def characters(text: str) -> np.ndarray:
    """Lower-cased letters as 16-bit codes, with one 0 before, between and after runs of letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
    codes = np.where(letters, codes % 65521 + 1, 0).astype(np.uint64)
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    return codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]


def grams(codes: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each character but the first mark; what lies before the text reads as marks."""
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << np.uint64(16 * back)
    return keys[1:]


@dataclass
class KneserNey:
    """Interpolated Kneser-Ney models of several languages in arrays sorted by n-gram key.

    For each order there are the keys seen in any language with each
    language's log-probability of the last character after the others, and
    the contexts with the log-weight that each language leaves to the next
    lower order.
    """

    languages: list[str]
    keys: dict[int, np.ndarray] = field(default_factory=dict)
    logs: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    weights: dict[int, np.ndarray] = field(default_factory=dict)
    #: Highest usual cross-entropy of each language's labelled texts.
    limits: dict[str, float] = field(default_factory=dict)
    floor: float = -12.0

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> KneserNey:
        """From each language's n-gram keys and counts."""
        model = cls(sorted(counts))
        tables = [counts[language] for language in model.languages]
        orders = {ORDER: tables}
        for order in range(ORDER - 1, 0, -1):
            # A lower order counts in how many different contexts an n-gram was seen.
            mask = np.uint64((1 << 16 * order) - 1)
            orders[order] = [np.unique(keys & mask, return_counts=True) for keys, _ in orders[order + 1]]
        for order in range(1, ORDER + 1):
            model._add(order, orders[order])
        return model

    def _add(self, order: int, tables: list[tuple[np.ndarray, np.ndarray]]) -> None:
        keys = np.unique(np.concatenate([table[0] for table in tables]))
        above, parents = np.unique(keys >> np.uint64(16), return_inverse=True)
        seen = np.zeros((len(keys), len(tables)))
        weights = np.ones((len(above), len(tables)))
        for column, (own, counts) in enumerate(tables):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            places = np.searchsorted(keys, own)
            totals = np.bincount(parents[places], counts, len(above))
            kinds = np.bincount(parents[places], minlength=len(above))
            known = totals > 0
            weights[known, column] = discount * kinds[known] / totals[known]
            seen[places, column] = np.maximum(counts - discount, 0) / totals[parents[places]]
        lower = np.exp(self.score(keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
        self.keys[order], self.logs[order] = keys, np.log(seen + weights[parents] * lower).astype(np.float32)
        self.contexts[order], self.weights[order] = above, np.log(weights).astype(np.float32)

    def score(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each n-gram's last character, one column per language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), self.floor, np.float32)
        places = np.minimum(np.searchsorted(self.keys[order], keys), len(self.keys[order]) - 1)
        found = self.logs[order][places]
        missed = np.flatnonzero(self.keys[order][places] != keys)
        if len(missed):
            rest = keys[missed]
            lower = self.score(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            places = np.minimum(np.searchsorted(self.contexts[order], rest >> np.uint64(16)), len(self.contexts[order]) - 1)
            known = self.contexts[order][places] == rest >> np.uint64(16)
            found[missed] = lower + np.where(known[:, None], self.weights[order][places], 0)
        return found

    def cross_entropy(self, codes: np.ndarray) -> np.ndarray:
        """Nats per character under each language."""
        keys, total = grams(codes), np.zeros(len(self.languages))
        for begin in range(0, len(keys), BLOCK):
            total -= self.score(keys[begin:begin + BLOCK]).sum(axis=0, dtype=np.float64)
        return total / len(keys)


def count_grams(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """How often each n-gram occurs in each language's texts, over whole texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}
        for batch in small_batches(batches):
            for language, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = grams(characters(text))
                waiting.setdefault(language, []).append(own)
                sizes[language] = sizes.get(language, 0) + len(own)
                if sum(sizes.values()) > GATHERED:
                    most = max(sizes, key=sizes.get)
                    del sizes[most]
                    yield counted(most, waiting.pop(most))
        for language, own in waiting.items():
            yield counted(language, own)

    def counted(language: str, own: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(own), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])

    ship_code(labelled.sparkSession)
    texts = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    return texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", max_grams: int = GRAMS) -> KneserNey | None:
    """Models of all languages of the labelled texts, or None without any.

    Counts cover all labelled texts. Each language keeps its `max_grams` most
    frequent n-grams, which bounds what the driver gathers and sends. The
    rejection is calibrated for each language on all of its own texts.
    """
    counts = saved(count_grams(labelled, text_column, language_column))
    tables = {}
    for (language,) in counts.select("lang").distinct().collect():
        top = counts.filter(F.col("lang") == language).orderBy(F.desc("n"), "gram").limit(max_grams).toPandas()
        keys = top["gram"].to_numpy().view(np.uint64)
        tables[language] = keys[np.argsort(keys)], top["n"].to_numpy()[np.argsort(keys)]
    if not tables:
        return None
    model = KneserNey.fit(tables)
    texts = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    usual = identify_languages(texts, model, "lang", "text")
    quantiles = usual.filter("entropy is not null").groupBy("lang").agg(F.percentile_approx("entropy", 0.999).alias("limit"))
    model.limits = {row.lang: row.limit for row in quantiles.collect()}
    return model


def identify_languages(docs: DataFrame, model: KneserNey | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language with the lowest cross-entropy per character for every whole text.

    Returns the id column, `lang_pred`, `score` (the language's share of the
    probability, 0 to 1), `entropy` (nats per character) and `rejected`: the
    text is unlike all learned languages. Its entropy is then half above the
    language's calibrated limit, with an allowance for short texts. Null
    texts, texts without a letter and all texts under no model are `und`,
    rejected, with score 0 and a null entropy. Repeated rows each get their
    row. Other columns are ignored.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                codes = characters(text or "")
                if model is None or not codes.any():
                    rows.append((UNKNOWN, 0.0, None, True))
                    continue
                entropy = model.cross_entropy(codes)
                best = int(entropy.argmin())
                share = 1 / np.exp(np.maximum((entropy[best] - entropy) * min(len(codes), 50), -700)).sum()
                language = model.languages[best]
                limit = 1.5 * model.limits.get(language, 0.0) + ALLOWANCE / len(codes) ** 0.5
                rows.append((language, float(share), float(entropy[best]), bool(entropy[best] > limit)))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True))],
                names=["_id", "lang_pred", "score", "entropy", "rejected"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("_id"), F.col(text_column)).mapInArrow(
        predict, f"_id {id_type}, lang_pred string, score double, entropy double, rejected boolean"
    ).withColumnRenamed("_id", id_column)
