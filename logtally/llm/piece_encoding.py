"""Encoding of texts into the pieces of a merge-type vocabulary, and back.

A text starts as single characters. An agenda holds every adjacent pair of symbols that
together form a piece, best score first and leftmost among equals; the first pair is merged,
its new neighbours join the agenda, and so on until no pair is left. What is no piece by
then is written as its bytes. Words that occur again are looked up. Every word that is new
in a batch is compared with what the sentencepiece library makes of it, and the library
decodes the batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from logtally.llm.word_hashes import slices

#: The mark that stands for a space in pieces.
SPACE = "▁"
#: Words remembered by a worker, and the longest that it remembers.
KNOWN_WORDS, KNOWN_LENGTH = 1 << 19, 40
NO_PIECE = float("inf")


class KnownWords(dict[str, list[int]]):
    """The piece numbers of words; ``new`` has the words merged since it was last cleared."""

    def __init__(self, merge: Callable[[str], list[int]]):
        super().__init__()
        self.merge, self.new = merge, []

    def __missing__(self, word: str) -> list[int]:
        numbers = self.merge(word)
        self.new.append((word, numbers))
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = numbers
        return numbers


class PieceEncoder:
    """The pieces of a vocabulary, given as the bytes of a sentencepiece model of the merge type."""

    def __init__(self, model: bytes):
        read = sentencepiece_model_pb2.ModelProto.FromString(model)
        special = any(p.type in (p.USER_DEFINED, p.UNUSED) for p in read.pieces)
        if read.trainer_spec.model_type != read.trainer_spec.BPE or not read.trainer_spec.byte_fallback or special:
            raise ValueError("needs a merge-type vocabulary with bytes for unknown characters and plain pieces only")
        self.library = SentencePieceProcessor(model_proto=model)
        self.prefix = int(read.normalizer_spec.add_dummy_prefix)
        self.pieces = {p.piece: i for i, p in enumerate(read.pieces) if p.type == p.NORMAL}
        self.order = {p.piece: -p.score for p in read.pieces if p.type == p.NORMAL}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Where no piece has a space after another character, words can be encoded one by one.
        alone = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if alone else r"(?s).+").findall
        self.simple = alone and self.prefix and read.normalizer_spec.escape_whitespaces
        self.known = KnownWords(self.merge)

    def merge(self, word: str) -> list[int]:
        """The piece numbers of ``word``, by merging adjacent symbols in order of score."""
        found: list[int] = []
        for symbol in self._merge_short(word) if len(word) <= KNOWN_LENGTH else self._merge_long(word):
            if symbol in self.pieces:
                found.append(self.pieces[symbol])
            else:
                found += [self.bytes[b] for b in symbol.encode()]
        return found

    def _merge_short(self, word: str) -> list[str]:
        """Merge with the agenda as a list: the score of each pair at the place of its left symbol."""
        score, symbols = self.order.get, list(word)
        agenda = [score(left + right, NO_PIECE) for left, right in zip(word, word[1:])]
        while agenda and (best := min(agenda)) != NO_PIECE:
            at = agenda.index(best)
            symbols[at] = pair = symbols[at] + symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = score(pair + symbols[at + 1], NO_PIECE)
            if at:
                agenda[at - 1] = score(symbols[at - 1] + pair, NO_PIECE)
        return symbols

    def _merge_long(self, word: str) -> Iterator[str]:
        """Merge with the agenda as a heap, whose time hardly grows faster than the word."""
        order, symbols = self.order, list(word)
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        agenda = [(order[pair], left, left + 1, pair) for left in range(len(word) - 1)
                  if (pair := symbols[left] + symbols[left + 1]) in order]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(pair):
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = end = after[right]
            if end < len(word):
                before[end] = left
                if (joined := pair + symbols[end]) in order:
                    heappush(agenda, (order[joined], left, end, joined))
            if (start := before[left]) >= 0 and (joined := symbols[start] + pair) in order:
                heappush(agenda, (order[joined], start, left, joined))
        return filter(None, symbols)

    def words(self, text: str) -> list[str]:
        """The stretches of a normalised text that no piece reaches across."""
        if self.simple and SPACE * 2 not in text:
            return text.replace(SPACE, " " + SPACE).split(" ")[1:]
        return self.split(text)

    def encode(self, text: str) -> list[int]:
        """The piece numbers of ``text``, without marks for its begin and end."""
        return list(chain.from_iterable(map(self.known.__getitem__, self.words(self.library.normalize(text)))))

    def check(self) -> None:
        """Compare the words that were new since the last check with the library's encoding.

        They are put together to texts of some hundred words. Only a run of spaces would join
        the word that follows, so it ends its text."""
        new = self.known.new
        cuts = [0, *(i for i, (word, _) in enumerate(new, 1) if i % 256 == 0 or word.endswith(SPACE)), len(new)]
        parts = [new[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]
        texts = ["".join(word for word, _ in part) for part in parts]
        numbers = [list(chain.from_iterable(n for _, n in part)) for part in parts]
        if self.library.encode([text[self.prefix:] for text in texts], num_threads=1) != numbers:
            raise ValueError("ids differ from those of the sentencepiece library")
        new.clear()


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker and vocabulary, with the words it remembers."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text): doc_id, ids and the text decoded from them.

    ``model`` holds the bytes of a sentencepiece model of the merge type. A null or empty text
    has no ids and an empty decoded text. Rows are neither merged nor dropped. Fails where
    the ids of a word differ from the library's own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            found = [pieces.encode(text) for text in texts]
            pieces.check()
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32())),
                                   pa.array(pieces.library.decode(found, num_threads=1), pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")
