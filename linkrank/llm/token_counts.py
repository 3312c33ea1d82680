"""Unigram token counts that share work between words with a common start.

A unigram tokenizer splits a word into the vocabulary pieces whose scores add up
highest. The best score of a word's first i characters depends on those alone, so the
distinct words of a task go into a trie whose nodes hold that score and its number
of pieces: each shared prefix is scored once, and a word's last node has its count.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.files import read_table

WORD_START = "▁"
VOCABULARY = "piece_bpe_32k.model"
# Nodes after which a task starts a new trie, which bounds its memory.
MAX_NODES = 2_000_000
# Characters of a word that enter the trie; a longer one is scored by itself.
SHARED_LENGTH = 64


def piece_scores(scores: dict[str, float]) -> dict[str, float]:
    """Log-probabilities of pieces from the scores of a model file. A unigram model stores
    them as they are. A merge-based model only ranks its pieces, in whole numbers; there
    Zipf's law turns a rank into a probability, so counts are those of a unigram tokenizer
    over the same pieces, not the model's own."""
    if any(score != int(score) for score in scores.values()):
        return scores
    ranked = sorted(scores, key=lambda piece: -scores[piece])
    return {piece: -math.log(rank + 2) for rank, piece in enumerate(ranked)}


def load_pieces(path: str) -> dict[str, float]:
    """:func:`piece_scores` of a piece vocabulary file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return piece_scores({model.id_to_piece(i): model.get_score(i) for i in usual})


class PrefixScores:
    """The trie. A node is ``[score, tokens, children]``; the root stands for ``''``."""

    def __init__(self, pieces: dict[str, float], max_nodes: int = MAX_NODES):
        # Pieces letter by letter from their end, so that a walk back from a position
        # stops as soon as no piece ends that way. Key '' holds a piece's score.
        self.endings: dict = {}
        for piece, score in pieces.items():
            at = self.endings
            for letter in reversed(piece):
                at = at.setdefault(letter, {})
            at[""] = score
        # A character outside the vocabulary costs one token for each of its bytes.
        self.byte_score = min(pieces.values(), default=0.0) - 10.0
        self.max_nodes = max_nodes
        self.root: list = [0.0, 0, {}]
        self.nodes = 1

    def _best(self, word: str, end: int, path: list[list]) -> list:
        """The node for ``word[:end]``, given those of all shorter prefixes: the best
        score and, of equally good splits, the fewest tokens."""
        score, tokens = -math.inf, 0
        at, start = self.endings, end
        while start and (at := at.get(word[start - 1])) is not None:
            start -= 1
            piece = at.get("")
            if piece is not None:
                before = path[start]
                total = before[0] + piece
                if total > score or (total == score and before[1] + 1 < tokens):
                    score, tokens = total, before[1] + 1
        if not tokens:
            before, width = path[-1], len(word[end - 1].encode("utf-8", "surrogatepass"))
            score, tokens = before[0] + self.byte_score * width, before[1] + width
        return [score, tokens, {}]

    def count(self, word: str) -> int:
        """Tokens of ``word``."""
        if self.nodes > self.max_nodes:
            self.root, self.nodes = [0.0, 0, {}], 1
        node = self.root
        path = [node]
        for end, letter in enumerate(word, 1):
            child = node[2].get(letter)
            if child is None:
                child = self._best(word, end, path)
                if end <= SHARED_LENGTH:
                    node[2][letter] = child
                    self.nodes += 1
            node = child
            path.append(node)
        return node[1]


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs``, over its whole text.

    A word is a run without white space and starts with a word mark; white space itself
    is no token. A null, empty or blank text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixScores(shared.value)
        known: dict[str, int] = {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = Counter((text.as_py() or "").split())
                total = 0
                for word, times in found.items():
                    n = known.get(word)
                    if n is None:
                        if len(known) >= MAX_NODES:
                            known.clear()
                        n = known[word] = trie.count(WORD_START + word)
                    total += n * times
                words.append(sum(found.values()))
                tokens.append(total)
            yield pa.record_batch(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count_batches, "doc_id long, n_words long, n_tokens long"
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Token counts of the whole ``documents`` table. ``vocabulary`` is a piece model
    file on the driver; by default the one in the folder ``TOKENIZER_DIR`` names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read_table(spark, tables_dir, "documents"), load_pieces(path))
