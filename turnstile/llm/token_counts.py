"""Token counts under a unigram vocabulary, with the forward scores of shared prefixes computed once.

Each task keeps a trie of the distinct pre-tokens it has met. A node holds the best score of
its prefix and the number of pieces that reach it, so a new pre-token only pays for the
characters that no earlier one had, and a repeated one costs a look-up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstile.llm.pieces import Vocabulary, load_vocabulary, units
from turnstile.llm.tables import table

#: Nodes after which a task starts a new trie, so that its memory stays bounded.
TRIE_NODES = 500_000


class CountTrie(dict):
    """Piece counts by pre-token; a missing one is inserted and counted."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.children: dict[int, int] = {}
        self.best, self.pieces = [0.0], [0]

    def __missing__(self, word: str) -> int:
        vocabulary, scores = self.vocabulary, self.vocabulary.scores
        path = [0]
        for end, character in enumerate(word, 1):
            step = path[-1] << 21 | ord(character)
            node = self.children.get(step)
            if node is None:
                # Longer last pieces win ties.
                best = None
                for start in range(end - 1, max(-1, end - vocabulary.longest - 1), -1):
                    piece = word[start:end]
                    if piece in scores:
                        score = self.best[path[start]] + scores[piece]
                        if best is None or score >= best[0]:
                            best = score, self.pieces[path[start]] + 1
                    elif piece not in vocabulary.tails:
                        break
                if character not in scores:
                    n = len(character.encode("utf-8", "surrogatepass"))
                    spelled = self.best[path[-1]] + n * vocabulary.byte_score, self.pieces[path[-1]] + n
                    best = spelled if best is None or spelled[0] > best[0] else best
                node = self.children[step] = len(self.best)
                self.best.append(best[0])
                self.pieces.append(best[1])
            path.append(node)
        self[word] = self.pieces[path[-1]]
        return self[word]


def token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_units, n_tokens`` for every row: pre-tokens, and pieces of the best segmentation.

    Null and empty texts have 0 of both. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = CountTrie(vocabulary)
        for batch in batches:
            n_units, n_tokens = [], []
            for text in batch.column("text"):
                words = units(text.as_py() or "")
                n_units.append(len(words))
                n_tokens.append(sum(map(trie.__getitem__, words)))
                if len(trie.best) > TRIE_NODES:
                    trie.clear()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_units, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_units", "n_tokens"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_units", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token counts of all documents."""
    return token_counts(table(spark, data_dir, "documents"), load_vocabulary())
