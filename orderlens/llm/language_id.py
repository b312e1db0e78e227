"""Language identification by unigram pieces, summed over all segmentations of a word.

Each language has a probability for every piece of a fixed public vocabulary. A word can be cut into
pieces in many ways; its probability is the sum over all of them, which a forward pass over the word
gives. A text's score for a language is the sum of the log probabilities of its words. One more model,
of letters and arbitrary pieces, stands for all languages that weren't learned.

The piece probabilities are learned by expectation maximisation: each round counts how often every
piece is expected in the labelled words, given the probabilities of the round before. All work is
done on distinct words, as UTF-8 bytes and many words at a time.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.store import stored
from orderlens.llm.words import CODES, Words, arrow_texts, hashed_words, pieces, range_hashes, rolling_sums, separator_table

UNKNOWN = "und"
#: A classifier is fitted on at most so many labelled documents of each language.
TRAINING_DOCUMENTS = 2_000
TRAINING_ROUNDS = 3
#: Weight of the uniform distribution that keeps pieces unseen in a language possible.
SMOOTHING = 0.5
#: In a language that wasn't learned, so many pieces are single letters, as frequent as in all languages
#: together; the others are any piece of the vocabulary.
LETTER_SHARE = 0.8

#: Distinct words whose scores a task remembers before it starts afresh, and bytes of words scored at once.
KNOWN_WORDS = 500_000
BLOCK_BYTES = 1 << 16

#: Letters are the ASCII ones and all bytes of other characters.
_NO_LETTERS = separator_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def vocabulary_file(folder: str | None = None) -> str:
    """The default vocabulary, in `folder` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(path: str) -> list[bytes]:
    """The lower-case letter pieces of a sentencepiece model, word-start marks removed, with all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = {model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()) if not model.is_byte(i)}
    letters = {p.encode() for p in names if p.isalpha() and p == p.lower()}
    return sorted(letters | {bytes([b]) for b in range(256)})


@dataclass
class PieceModel:
    """Piece probabilities per language; `hashes` are those of the pieces, sorted, and `sizes` their different lengths."""

    languages: list[str]
    hashes: np.ndarray
    sizes: np.ndarray
    probabilities: np.ndarray  # by piece and language

    @staticmethod
    def uniform(vocabulary: Collection[bytes], languages: list[str]) -> PieceModel:
        hashes = np.sort(np.array([piece_hash(p) for p in vocabulary], dtype=np.uint64))
        return PieceModel(languages, hashes, np.unique([len(p) for p in vocabulary]), np.full((len(hashes), len(languages)), 1 / len(hashes)))

    @cached_property
    def maybe(self) -> np.ndarray:
        """For the low bits of a hash, whether any piece has them."""
        table = np.zeros(1 << 20, dtype=bool)
        table[self.hashes & np.uint64(len(table) - 1)] = True
        return table

    def with_general(self, letters: np.ndarray) -> PieceModel:
        """Add `und` as the last language: any language written in `letters` (how often each piece of one byte occurs)."""
        general = LETTER_SHARE * letters / letters.sum() + (1 - LETTER_SHARE) / len(letters)
        return replace(self, languages=[*self.languages, UNKNOWN], probabilities=np.hstack([self.probabilities, general[:, None]]))


def piece_hash(piece: bytes) -> int:
    data = np.frombuffer(piece, dtype=np.uint8)
    return int(range_hashes(rolling_sums(data, CODES), np.array([0]), np.array([len(data)]))[0])


@dataclass
class Lattice:
    """All pieces in words of equal length, ordered by where they end and by word.

    Single bytes are pieces, so that one ends at every byte of every word.
    """

    size: tuple[int, int]  # words, and bytes of each
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    @staticmethod
    def of(model: PieceModel, words: np.ndarray) -> Lattice:
        """`words` has a row of bytes for each word."""
        count, length = words.shape
        sums, found = rolling_sums(words.reshape(-1), CODES), []
        for size in model.sizes[model.sizes <= length]:
            at = (np.arange(length - size + 1)[:, None] + np.arange(count) * length).reshape(-1)
            wanted = range_hashes(sums, at, at + size)
            own = np.flatnonzero(model.maybe[wanted & np.uint64(len(model.maybe) - 1)])
            piece = np.minimum(np.searchsorted(model.hashes, wanted[own]), len(model.hashes) - 1)
            known = model.hashes[piece] == wanted[own]
            start, word = np.divmod(own[known], count)
            found.append((word, start, start + size, piece[known]))
        return Lattice._ordered((count, length), *(np.concatenate(x) for x in zip(*found, strict=True)))

    @staticmethod
    def _ordered(size: tuple[int, int], words: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray) -> Lattice:
        order = np.argsort(ends * size[0] + words, kind="stable")
        return Lattice(size, words[order], starts[order], ends[order], pieces[order])

    def backwards(self) -> Lattice:
        """The same pieces with positions counted from the end of the word."""
        return Lattice._ordered(self.size, self.words, self.size[1] - self.ends, self.size[1] - self.starts, self.pieces)

    def forward(self, model: PieceModel) -> np.ndarray:
        """Log probability of the first `end` bytes of each word over all segmentations, by end, word and language."""
        count, length = self.size
        reached = np.zeros((length + 1, count, len(model.languages)))
        firsts = np.searchsorted(self.ends * count + self.words, np.arange(count, (length + 1) * count + 1))
        for end in range(1, length + 1):
            begin, until = firsts[(end - 1) * count], firsts[end * count]
            word, before = self.words[begin:until], reached[end - 1]
            ways = np.exp(reached[self.starts[begin:until], word] - before[word]) * model.probabilities[self.pieces[begin:until]]
            reached[end] = before + np.log(np.add.reduceat(ways, firsts[(end - 1) * count : end * count] - begin))
        return reached


def expected_pieces(model: PieceModel, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur `counts` times (by word and language)."""
    lattice = Lattice.of(model, words)
    ahead, behind = lattice.forward(model), lattice.backwards().forward(model)
    around = ahead[lattice.starts, lattice.words] + behind[words.shape[1] - lattice.ends, lattice.words] - ahead[-1][lattice.words]
    expected = np.exp(around) * model.probabilities[lattice.pieces] * counts[lattice.words]
    return np.stack([np.bincount(lattice.pieces, column, len(model.hashes)) for column in expected.T], axis=1)


def in_blocks(rows: np.ndarray, length: int) -> list[np.ndarray]:
    """`rows`, words of `length` bytes, in blocks of about `BLOCK_BYTES`."""
    return np.array_split(rows, 1 + len(rows) * length // BLOCK_BYTES) if len(rows) else []


def words_by_length(words: Words, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The given words as rows of bytes, A-Z in lower case, by length: positions in `rows`, and the bytes."""
    starts, lengths = words.starts[rows], words.ends[rows] - words.starts[rows]
    order = np.argsort(lengths, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        data = words.data[starts[at][:, None] + np.arange(lengths[at[0]])]
        yield at, np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, languages = arrow_texts(batch["text"]), batch["lang"].to_pylist()
        for first, group in pieces(texts):
            words = hashed_words(group, _NO_LETTERS)
            names, codes = np.unique(languages[first : first + len(group)], return_inverse=True)
            for code, name in enumerate(names):
                own = np.flatnonzero(codes[words.owners] == code)
                _, rows, counts = np.unique(words.hashes[own], return_index=True, return_counts=True)
                for at, data in words_by_length(words, own[rows]):
                    column = pa.array([bytes(row) for row in data], pa.binary())
                    yield pa.record_batch([pa.array([str(name)] * len(column)), column, pa.array(counts[at])], names=["lang", "word", "n"])


def _expectation(model: PieceModel):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(model.probabilities)
        for batch in batches:
            words = batch["word"].to_pylist()
            lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
            counts = np.zeros((len(words), len(model.languages)))
            counts[np.arange(len(words)), [model.languages.index(x) for x in batch["lang"].to_pylist()]] = batch["n"].to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                for rows in in_blocks(own, length):
                    data = np.frombuffer(b"".join(words[i] for i in rows), dtype=np.uint8).reshape(len(rows), length)
                    total += expected_pieces(model, data, counts[rows])
        piece, language = np.nonzero(total)
        yield pa.record_batch([pa.array(piece), pa.array(language), pa.array(total[piece, language])], names=["piece", "language", "n"])

    return count


def _expected_counts(words: DataFrame, model: PieceModel) -> np.ndarray:
    """How often each piece is expected in `words` (lang, word, n), by piece and language; none is zero."""
    expected = words.mapInArrow(_expectation(model), "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full_like(model.probabilities, SMOOTHING)
    counts[expected["piece"], expected["language"]] += expected["n"]
    return counts


def train(labelled: DataFrame, vocabulary: list[bytes], documents: int = TRAINING_DOCUMENTS, rounds: int = TRAINING_ROUNDS) -> PieceModel:
    """Fit the piece probabilities of every `lang` in `labelled` (doc_id, text, lang), and of other languages.

    At most `documents` documents of each language are used, chosen by a hash of their id. What
    reaches the driver is one number per piece and language. Rows without a language or text are
    ignored; without any left, the model has no language.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    known = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    model = PieceModel.uniform(vocabulary, sorted(known))
    if not known:
        return model
    # Keeps twice the wanted number at most, by a share of the hash range that fits the language.
    share = F.create_map(*[F.lit(x) for lang, n in known.items() for x in (lang, min(1.0, documents / n))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    tasks = labelled.sparkSession.sparkContext.defaultParallelism
    words = rows.where(chosen).select("text", "lang").mapInArrow(_count_words, "lang string, word binary, n long")
    words = stored(words.groupBy("lang", "word").agg(F.sum("n").alias("n")).repartition(tasks), "language-words")
    letters = _expected_counts(words, replace(model, sizes=np.array([1]))).sum(axis=1)
    for _ in range(rounds):
        counts = _expected_counts(words, model)
        model = replace(model, probabilities=counts / counts.sum(axis=0))
    return model.with_general(letters)


class WordScores:
    """Log probabilities of words by language, remembered by the hash of the word."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.scores = np.zeros((0, len(self.model.languages)))

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.ones(len(hashes), dtype=bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.scores[np.searchsorted(self.hashes, hashes)]

    def learn(self, hashes: np.ndarray, words: dict[int, list[tuple[np.ndarray, np.ndarray]]]) -> None:
        """Score new words. `words` has their bytes by length, with positions in `hashes`, which may repeat."""
        distinct, first = np.unique(hashes, return_index=True)
        wanted = np.zeros(len(hashes), dtype=bool)
        wanted[first] = True
        fresh = np.zeros((len(hashes), len(self.model.languages)))
        for length, found in words.items():
            at, data = (np.concatenate(x) for x in zip(*found, strict=True))
            for rows in in_blocks(np.flatnonzero(wanted[at]), length):
                fresh[at[rows]] = Lattice.of(self.model, data[rows]).forward(self.model)[-1]
        at = np.searchsorted(self.hashes, distinct)
        self.hashes, self.scores = np.insert(self.hashes, at, distinct), np.insert(self.scores, at, fresh[first], axis=0)


def text_languages(texts: list[bytes], known: WordScores) -> tuple[np.ndarray, np.ndarray]:
    """For each text the index of its likeliest learned language, and the chance that it is in this language."""
    seen, hashes, by_length, count = [], [], defaultdict(list), 0
    for first, group in pieces(texts):
        words = hashed_words(group, _NO_LETTERS)
        distinct, rows, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        seen.append((first, len(group), words.owners.astype(np.int32), distinct, which.astype(np.int32)))
        new = known.missing(distinct)
        for at, data in words_by_length(words, rows[new]):
            by_length[data.shape[1]].append((at + count, data))
        hashes.append(distinct[new])
        count += len(hashes[-1])
    if count:
        known.learn(np.concatenate(hashes), by_length)
    totals = np.zeros((len(texts), len(known.model.languages)))
    for first, length, owners, distinct, which in seen:
        own = known.of(distinct)
        for language in range(totals.shape[1]):
            totals[first : first + length, language] = np.bincount(owners, own[which, language], length)
    if len(known.hashes) > KNOWN_WORDS:
        known.clear()
    chances = np.exp(totals - totals.max(axis=1, keepdims=True))
    best = totals[:, :-1].argmax(axis=1)
    return best, chances[np.arange(len(best)), best] / chances.sum(axis=1)


def _predict(model: PieceModel):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in batches:
            best, score = text_languages(arrow_texts(batch["text"]), known)
            lettered = np.array(batch["lettered"].to_pylist(), dtype=bool)
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    return predict


def _recognised(model: PieceModel, least: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in batches:
            yield batch.filter(pa.array(text_languages(arrow_texts(batch["text"]), known)[1] >= least))

    return keep


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, lang_pred, score for every row of `docs`, from the whole text.

    `score` is the chance of the language against the others learned and any unknown one. Texts that are null or have no letter
    get `und` and 0, as does every text if the model has no language. Of equally likely languages the
    first by name is taken.
    """
    lettered = F.coalesce(_has_letter(), F.lit(False))
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def held_out() -> Column:
    """Whether a document is kept from training: one in four, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def learned_model(docs: DataFrame, vocabulary: str | None = None) -> PieceModel:
    """Train on the documents that aren't held out, with the vocabulary file at `vocabulary`."""
    return train(docs.where(~F.coalesce(held_out(), F.lit(False))), read_vocabulary(vocabulary or vocabulary_file()))


def with_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose language is recognised with a score of at least `least`, columns unchanged.

    Texts in a language that `docs` doesn't name go, as do those that are null or have no letter. If `docs` names no language at all, no row is recognised.
    """
    model = learned_model(docs)
    return docs.where(_has_letter()).mapInArrow(_recognised(model, least), docs.schema) if model.languages else docs.limit(0)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document of the `documents` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    named = identify(docs, learned_model(docs))
    return named.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
