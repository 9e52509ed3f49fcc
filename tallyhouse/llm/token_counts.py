"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is stored as a trie. On a mismatch, a failure link leads to the node for the suffix that
remains after popping the longest matching tokens, and the number of popped tokens is precomputed
(Song et al., "Fast WordPiece Tokenization", 2021). No byte of a word is read twice.
"""

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import sizes_to_offsets, iter_text_slices
from tallyhouse.llm.corpus import text_or_empty

# The automaton is sent to every task and has at most one node per vocabulary byte.
MAX_VOCABULARY_BYTES = 4 * 2**20
COUNTS = ("n_words", "n_tokens", "n_unknown")

_SLICE_BYTES = 8 * 2**20
_ROOT, _DEAD = 0, -1


def read_vocabulary(path: str) -> list[bytes]:
    """Read the tokens from a SentencePiece `.model`, a `.tiktoken` rank file or a WordPiece `.txt` list.

    Word-initial tokens are normalized to have a leading space, regardless of how the file marks them.
    """
    file = Path(path)
    if file.suffix == ".model":
        model = SentencePieceProcessor(model_proto=file.read_bytes())
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = [
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_checks)
        ]
        return [
            token.replace("▁", " ").encode() for token in model.id_to_piece(regular_ids)
        ]
    if file.suffix == ".tiktoken":
        return [
            base64.b64decode(line.split()[0]) for line in file.read_bytes().splitlines()
        ]
    if file.suffix == ".txt":
        return [
            line[2:] if line.startswith(b"##") else b" " + line
            for line in file.read_bytes().split()
        ]
    raise ValueError(f"not a .model, .tiktoken or .txt vocabulary: {path}")


class WordPieceCounter:
    """Longest-match automaton for a vocabulary. Edges are keyed by `node << 8 | byte`."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for token in filter(None, vocabulary):
            node = _ROOT
            for byte in token:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        self.edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self.failure = [_DEAD] * len(children)
        self.popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                link = (
                    (_ROOT, 1) if node in terminal_nodes else self._leave(parent, byte)
                )
                self.failure[node], self.popped[node] = link
                queue.append(node)

    def _leave(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until `byte` matches, and return the next node and the popped token count."""
        popped = 0
        while self.failure[node] != _DEAD:
            node, popped = self.failure[node], popped + self.popped[node]
            if next_node := self.edges.get(node << 8 | byte):
                return next_node, popped
        return _DEAD, 0

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching cannot tokenize it."""
        node = _ROOT
        n_tokens = 0
        get_edge = self.edges.get
        for byte in b" " + word:
            next_node = get_edge(node << 8 | byte)
            if next_node is None:
                next_node, popped = self._leave(node, byte)
                if next_node == _DEAD:
                    return 0
                n_tokens += popped
            node = next_node
        while node > _ROOT:
            node, n_tokens = self.failure[node], n_tokens + self.popped[node]
        return n_tokens if node == _ROOT else 0


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add n_words, n_tokens and n_unknown without a shuffle. All are 0 for null or blank text.

    Words are split on ASCII whitespace and may be of any length. As in WordPiece, a word that cannot
    be tokenized counts as one token, and n_unknown is the number of such words.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    if sum(map(len, vocabulary)) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"a vocabulary may hold {MAX_VOCABULARY_BYTES} bytes at most: {vocabulary_path}"
        )
    counter = WordPieceCounter(vocabulary)

    @arrow_udf("array<bigint>")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counts = [
            _count_slice(texts[row_slice], counter)
            for row_slice, _ in iter_text_slices(texts, _SLICE_BYTES)
        ]
        return pa.array(np.concatenate(counts).tolist(), pa.list_(pa.int64()))

    counts_col = count_tokens_udf(text_or_empty().cast("binary"))
    return docs.withColumns(
        {name: counts_col[index] for index, name in enumerate(COUNTS)}
    )


def _count_slice(texts: pa.Array, counter: WordPieceCounter) -> np.ndarray:
    """Return one row of COUNTS per text, running the automaton once per distinct word."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    is_word = pc.binary_length(words.dictionary).to_numpy() > 0
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    n_tokens = np.fromiter(
        map(counter.count, distinct_words), np.int64, len(distinct_words)
    )
    counts_by_word = (
        is_word,
        is_word * np.maximum(n_tokens, 1),
        is_word & (n_tokens == 0),
    )
    indices = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    return np.column_stack(
        [
            np.diff(sizes_to_offsets(values[indices])[offsets])
            for values in counts_by_word
        ]
    )
