"""SentencePiece encoding and decoding with a given model file.

A text's blanks become marks, and the text is cut into marked words, which no
piece crosses. The distinct words of a batch are sorted, so that words with a
common prefix are neighbours, as in a trie walked depth-first. A forward pass
finds the best segmentation of every prefix of a word; the states of the prefix
that a word shares with the one before are kept.

For a unigram model the best segmentation has the largest sum of scores. In a
byte-pair model it is the one that merging would give: of the pieces that can end
a prefix exactly one follows the piece before it without a merge between them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from runorder.llm.common import table

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
CHUNK_BYTES = 1_000_000  # text whose distinct words are encoded together
KNOWN_WORDS = 120_000  # words remembered from earlier chunks of a task
KNOWN_PAIRS = 500_000  # pairs of pieces, likewise


class Pieces:
    """The vocabulary of a byte-pair model with byte fallback, and the words encoded so far."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        special = [i for i in ids if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)]
        self.byte_ids = {int(self.model.id_to_piece(i)[3:5], 16): i for i in ids if self.model.is_byte(i)}
        own = set(ids) - set(special) - set(self.byte_ids.values())
        self.ids = {self.model.id_to_piece(i): i for i in own}
        self.texts = [b""] * len(ids)
        for text, i in self.ids.items():
            self.texts[i] = text.replace(MARK, " ").encode()
        for byte, i in self.byte_ids.items():
            self.texts[i] = bytes([byte])
        self.longest = max(map(len, self.ids))
        self.scores = {text: self.model.get_score(i) for text, i in self.ids.items()}
        self.words: dict[str, list[int]] = {}
        self.follows: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging of a short text: the best-scored neighbours first, the leftmost on ties."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def apart(self, before: int, piece: int) -> bool:
        """Whether merging keeps two pieces apart, or, with none (0) before, makes the piece at all."""
        parts = [self.texts[i].decode().replace(" ", MARK) for i in (before, piece) if i]
        return self.merge("".join(parts)) == parts

    def encode_words(self, words: list[str]) -> None:
        """Encode ``words``, sorted: a walk through their trie.

        State i belongs to the first i letters: the piece that ends them, and the pieces up to there as a
        linked list. A letter outside the vocabulary becomes bytes, and nothing merges across it (piece 0).
        Short pieces, the likeliest, are tried first.
        """
        last, paths, previous = [0], [()], ""
        piece_of, follows, size = self.ids.get, self.follows, len(self.texts)
        for word in words:
            shared = min(len(previous), len(word))
            while word[:shared] != previous[:shared]:
                shared -= 1
            del last[shared + 1:], paths[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - self.longest - 1), -1):
                    piece = piece_of(word[start:end])
                    if piece is None:
                        continue
                    pair = last[start] * size + piece
                    fits = follows.get(pair)
                    if fits is None:
                        fits = follows[pair] = self.apart(last[start], piece)
                    if fits:
                        last.append(piece)
                        paths.append((paths[start], piece))
                        break
                else:
                    path = paths[end - 1]
                    for byte in word[end - 1].encode():
                        path = (path, self.byte_ids[byte])
                    last.append(0)
                    paths.append(path)
            previous = word
            tokens = []
            path = paths[-1]
            while path:
                path, piece = path
                tokens.append(piece)
            tokens.reverse()
            self.words[word] = tokens

    def blanks(self, n: int) -> list[int]:
        """Pieces of n marks in a row; all other merges come before these."""
        return self.model.encode(" " * (n - 1)) if n > 1 else [self.ids[MARK]]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        # Of several marks before a word, only the last can join it.
        heads = {w: w.lstrip(MARK) for w in set(chain.from_iterable(cut)).difference(self.words)}
        single = {MARK + tail if w[0] == MARK else w for w, tail in heads.items()}
        self.encode_words(sorted(single.difference(self.words)))
        for word, tail in heads.items():
            marks = len(word) - len(tail)
            if marks > 1:
                joined = self.words[MARK + tail]
                alone = not tail or joined[0] == self.ids[MARK]
                self.words[word] = [*self.blanks(marks if alone else marks - 1), *joined[alone:]]
        for words in cut:
            yield np.fromiter(chain.from_iterable(map(self.words.__getitem__, words)), np.int32)
        if len(self.words) > KNOWN_WORDS:  # common words are in every chunk, so those of the last one are kept
            self.words = {word: self.words[word] for word in set(chain.from_iterable(cut))}
        if len(self.follows) > KNOWN_PAIRS:
            self.follows.clear()

    def decode(self, ids: np.ndarray) -> str:
        """Text of pieces, without the mark that encoding puts first. Bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(1)
def pieces(model_name: str) -> Pieces:
    return Pieces(SparkFiles.get(model_name))


def chunks(texts: pa.Array) -> Iterator[list[str]]:
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size > CHUNK_BYTES:
            yield part
            part, size = [], 0
    yield part


def token_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.array([], np.int32)))


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the ids of the whole text's pieces; a column of that name is replaced.

    Null and empty texts have no tokens. The ids equal those of the sentencepiece library.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        model = pieces(name)
        return token_lists([ids for part in chunks(texts) for ids in model.encode(part)])

    return docs.withColumn("tokens", tokens(text))


def decode(encoded: DataFrame, model_file: str, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its tokens stand for, in column ``text``. Null tokens give an empty text.

    It is the encoded text, but for the mark U+2581, which becomes a blank.
    """
    encoded.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        model = pieces(name)
        return pa.array([model.decode(row.values.to_numpy()) if row.is_valid else "" for row in ids], pa.string())

    return encoded.withColumn(text, texts(tokens))


def encode_checked(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``encode``, and ``round_trip``: whether decoding the tokens gives the text back (a null text counts as empty).

    Both happen in one pass, and rows leave it chunk by chunk, so a task never holds the tokens of a whole batch.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    kept = docs.drop("tokens", "round_trip")
    at = kept.columns.index(text)
    schema = StructType([*kept.schema, StructField("tokens", ArrayType(IntegerType())), StructField("round_trip", BooleanType())])
    names = schema.names

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pieces(name)
        for batch in batches:
            done = 0
            for part in chunks(batch.column(at)):
                rows = list(model.encode(part))
                same = [model.decode(ids) == plain for plain, ids in zip(part, rows)]
                columns = [*batch.slice(done, len(part)).columns, token_lists(rows), pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(part)

    return kept.mapInArrow(both, schema)


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's tokens, and whether decoding them gives the text back."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_checked(docs, model_file).select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), "round_trip")
