"""Count a subword tokenizer's tokens with a transducer compiled from its vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.common import ship_code

SPACE = "▁"

#: Code points per chunk of a text; longer texts are counted in several tasks.
CHUNK = 65_536

#: Words and states remembered per worker before its tables start anew.
REMEMBERED = 400_000


class TokenTransducer:
    """A deterministic transducer whose transitions carry the change in the number of tokens.

    Byte-pair merging gives every prefix of a text one last token, and a
    token may follow another only if merging the two texts together yields
    just these two. So a state needs only the last tokens and relative
    counts at the places where a vocabulary entry could still begin. States
    are built when a text first reaches them.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        plain = [i for i in ids if not (pieces.is_control(i) or pieces.is_byte(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
        self.scores = {pieces.id_to_piece(i): pieces.get_score(i) for i in plain}
        self.prefixes = {piece[:n] for piece in self.scores for n in range(len(piece))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self._restart()

    def _restart(self) -> None:
        self.words: dict[str, int] = {"": 0}
        self.states: dict[tuple, dict] = {}
        self.start = self._state("", (None,), (0,))

    def _state(self, suffix: str, last: tuple, counts: tuple) -> dict:
        return self.states.setdefault((suffix, last, counts), {None: (suffix, last, counts)})

    def merged(self, text: str) -> list[str]:
        """The text's tokens by merging the best adjacent pair, leftmost first, until none is in the vocabulary."""
        parts = list(text)
        while True:
            scored = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            best = max((x for x in scored if x[0] is not None), default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = ["".join(parts[-best[1]:2 - best[1]])]

    def _may_follow(self, left: str | None, right: str) -> bool:
        if left is None:
            return True
        if (left, right) not in self.pairs:
            self.pairs[left, right] = self.merged(left + right) == [left, right]
        return self.pairs[left, right]

    def _step(self, state: dict, char: str) -> tuple[dict, int]:
        suffix, last, counts = state[None]
        read = suffix + char
        for begin in range(len(read)):
            token = read[begin:]
            if (token in self.scores or len(token) == 1) and self._may_follow(last[begin], token):
                break
        # A character outside the vocabulary is written as its bytes.
        count = counts[begin] + (1 if token in self.scores else len(char.encode("utf-8", "surrogatepass")))
        last, counts = (*last, token), (*counts, count)
        begins = [i for i in range(len(read) + 1) if read[i:] in self.prefixes]
        # Places where no entry can still begin are blanked, so that more texts lead to the same state.
        size = len(read) - begins[0] + 1
        known, relative = [None] * size, [0] * size
        for i in begins:
            known[i - begins[0]], relative[i - begins[0]] = last[i], counts[i] - count
        state[char] = (self._state(read[begins[0]:], tuple(known), tuple(relative)), count)
        return state[char]

    def _word(self, word: str) -> int:
        if len(self.words) > REMEMBERED:
            self.words = {"": 0}
        if len(self.states) > REMEMBERED:
            self._restart()
        state, total = self.start, 0
        for char in word:
            state, change = state.get(char) or self._step(state, char)
            total += change
        self.words[word] = total
        return total

    def count(self, text: str) -> int:
        """Tokens of a text that starts at a word boundary; spaces are written as the vocabulary's space mark.

        No vocabulary entry joins a character to a space after it, and none holds a line feed.
        """
        if "  " in text:
            words = re.findall(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", text.replace(" ", SPACE))
        else:
            words = text.replace(" ", " " + SPACE).replace("\n", " \n ").split(" ")
        counts = list(map(self.words.get, words))
        if None in counts:
            counts = [self._word(word) if count is None else count for word, count in zip(words, counts, strict=True)]
        return sum(counts)


_BOUNDARY = re.compile("(?<=[^ ]) ")


def chunk_map(transducer: TokenTransducer, chunk: str) -> tuple[str, int | None, str]:
    """What a chunk does to any state before it: (text up to its first word boundary, tokens, text after its last).

    Without a boundary the count is None and all text is in the first part.
    """
    first = _BOUNDARY.search(chunk)
    if not first:
        return chunk, None, ""
    last = chunk.rfind(" ")
    while last > first.start() and chunk[last - 1] == " ":
        last -= 1
    last = max(last, first.start())
    return chunk[:first.start()], transducer.count(chunk[first.start():last]), chunk[last:]


def compose(transducer: TokenTransducer, left: tuple, right: tuple) -> tuple[str, int | None, str]:
    """The map of two neighbouring chunks; the operation is associative."""
    if left[1] is None:
        head = left[0] + right[0]
        if right[1] is None:
            return chunk_map(transducer, head)
        first = chunk_map(transducer, head)
        return (head, *right[1:]) if first[1] is None else (first[0], first[1] + transducer.count(first[2]) + right[1], right[2])
    middle = left[2] + right[0]
    if right[1] is None:
        rest = chunk_map(transducer, middle)
        return (*left[:2], middle) if rest[1] is None else (left[0], left[1] + transducer.count(rest[0]) + rest[1], rest[2])
    return left[0], left[1] + transducer.count(middle) + right[1], right[2]


def scan(transducer: TokenTransducer, maps: list[tuple]) -> tuple:
    """All maps composed pairwise, level by level."""
    while len(maps) > 1:
        pairs = [compose(transducer, *maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
        maps = pairs + maps[len(pairs) * 2:]
    return maps[0]


@lru_cache(maxsize=2)
def compiled(model: bytes) -> TokenTransducer:
    """A worker's transducer, which keeps the states built so far from task to task."""
    return TokenTransducer(model)


def count_tokens(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Tokens of every whole text under a byte-pair model file of the sentencepiece library, without added tokens.

    Texts are cut into chunks, each chunk is reduced to a state map, and the
    maps of a text are composed, so one very long text is spread over tasks.

    Returns the id column and `n_tokens`. Null and empty texts have none.
    Rows that repeat an id need equal texts and count once. Other columns
    are ignored.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    ship_code(docs.sparkSession)

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            parts = [chunk_map(transducer, text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([p[i] for p in parts], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.string())))],
                names=["_id", "place", "head", "inner", "tail"],
            )

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        for batch in batches:
            counts = []
            for parts in batch.column(1).to_pylist():
                head, inner, tail = scan(transducer, [(p["head"], p["inner"], p["tail"]) for p in parts])
                counts.append(transducer.count(head) + (inner or 0) + transducer.count(tail))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["_id", "n_tokens"])

    # The library puts a space before the first word, and nothing into an empty text. It reads its space mark as a space.
    text = F.when(F.coalesce(F.length(text_column), F.lit(0)) > 0,
                  F.concat(F.lit(" "), F.replace(F.col(text_column), F.lit(SPACE), F.lit(" ")))).otherwise("")
    pieces = F.when(F.length("_text") <= chunk, F.array("_text")).otherwise(F.transform(
        F.sequence(F.lit(0), F.floor((F.length("_text") - 1) / chunk).cast("int")),
        lambda i: F.substring(F.col("_text"), i * chunk + 1, F.lit(chunk)),
    ))
    id_type = docs.schema[id_column].dataType.simpleString()
    chunks = docs.select(F.col(id_column).alias("_id"), text.alias("_text")).select("_id", F.posexplode(pieces).alias("place", "_text"))
    mapped = chunks.mapInArrow(maps, f"_id {id_type}, place int, head string, inner long, tail string")
    gathered = mapped.groupBy("_id").agg(F.sort_array(F.collect_set(F.struct("place", "head", "inner", "tail"))).alias("parts"))
    return gathered.mapInArrow(totals, f"_id {id_type}, n_tokens long").withColumnRenamed("_id", id_column)
