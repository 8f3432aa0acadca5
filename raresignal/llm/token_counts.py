"""How many tokens texts have under a unigram vocabulary, without making the tokens.

A unigram tokenizer splits a word into the pieces with the highest sum of scores. An Aho-Corasick
automaton names all pieces that end at each place of a word, and the best sum up to each place is
carried on together with its number of pieces. Equal sums go to the piece that begins first, as in
public unigram tokenizers. Words begin at spaces and pieces never cross them, so each task solves a
word once and remembers its count.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.llm.words import slices

SPACE = "▁"  # stands for the space before a word
UNKNOWN_PENALTY = 10.0  # below the lowest score of any piece
REMEMBERED_WORDS = 1_000_000  # then a task starts to remember anew


@dataclass
class Vocabulary:
    scores: dict[str, float]
    has_bytes: bool  # unknown characters become one token a byte, else one token

    @classmethod
    def read(cls, path: str, *, ranked: bool = False) -> Vocabulary:
        """Pieces of a sentencepiece model file.

        A vocabulary of merges holds ranks, not probabilities. With `ranked` its pieces get scores
        by Zipf's law: minus the logarithm of the rank.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        score = (lambda rank, i: -math.log(rank)) if ranked else (lambda rank, i: model.get_score(i))
        # Single precision, so that sums are exact and ties are ties wherever a word is cut.
        pieces = {model.id_to_piece(i): float(np.float32(score(rank, i))) for rank, i in enumerate(plain, 2)}
        return cls(pieces, any(model.is_byte(i) for i in ids))


class WordCounts(dict):
    """Number of pieces by word, found when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.has_bytes = vocabulary.has_bytes

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = n = self.solve(word)
        return n

    def solve(self, word: str) -> int:
        best, pieces, closed = [-math.inf] * (len(word) + 1), [0] * (len(word) + 1), 0
        best[0] = 0.0

        def close(upto: int) -> None:
            """Places that no more pieces end at: their last character may also be unknown."""
            nonlocal closed
            while closed < upto:
                closed += 1
                c = word[closed - 1]
                if c not in self.single and best[closed - 1] + self.unknown > best[closed]:
                    best[closed] = best[closed - 1] + self.unknown
                    pieces[closed] = pieces[closed - 1] + (len(c.encode("utf-8", "surrogatepass")) if self.has_bytes else 1)

        for last, (length, score) in self.automaton.iter(word):  # the longest piece first at each place
            close(last)
            begin = last + 1 - length
            if best[begin] + score > best[last + 1]:
                best[last + 1], pieces[last + 1] = best[begin] + score, pieces[begin] + 1
        close(len(word))
        return pieces[-1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_chars and n_tokens of every row of `docs` (doc_id, text); NULL and empty texts have none.

    Every space starts a word, and so does a text that begins without one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as its file
    # Characters in no piece stand alone whatever is around them; cutting there keeps words few.
    strange = re.compile(f"([^{re.escape(''.join(sorted(set(''.join(vocabulary.scores)))))}])") if vocabulary.scores else re.compile("(.)", re.S)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(sent.value)
        for batch in slices(batches):
            tokens = []
            for text in batch["text"].to_pylist():
                words = (text or "").replace(SPACE, " ").split(" ")
                if not words[0]:  # an empty text, or one that begins with a space
                    del words[0]
                known = strange.sub(" \\1 ", SPACE + f" {SPACE}".join(words)) if words else ""
                tokens.append(sum(map(counts.__getitem__, filter(None, known.split(" ")))))
            chars = [len(x or "") for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chars, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_chars", "n_tokens"])

    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(count, f"doc_id {dict(plain.dtypes)['doc_id']}, n_chars long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary is by default the one in the folder TOKENIZER_DIR."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), Vocabulary.read(path, ranked=True))
