"""SentencePiece encoding and decoding. An Aho-Corasick automaton over the pieces drives a one-pass Viterbi search."""

import heapq
import math
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import eq, itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor

from aeromart.llm.batches import to_list_array, map_texts, chunk_ranges

# The space marker in model files, the unknown piece's decoded text, and its penalty relative to the lowest score.
SPACE_MARK = "▁"
UNKNOWN_MARK = " ⁇ "
UNKNOWN_PENALTY = 10.0

MAX_CACHED_WORDS = 400_000
MAX_CACHED_LENGTH = 32
IDS_PER_BATCH = 1 << 20

# Word boundaries fall before a space, at a line feed, and between a letter and a comma or period. If no piece
# crosses a boundary, every segmentation splits at all of them, so words can be segmented independently.
_WORD_PATTERN = r" *+[^ \n,.]++(?<=[a-zA-Z])| *+[^ \n]+| +|\n"
_CROSS_WORD_PATTERN = re.compile(r"(?s)[^ ] |[a-zA-Z][,.]|.\n|\n.")


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` maps each piece to its id and log-probability; ``spellings`` holds the decoded bytes for each id."""

    pieces: dict[str, tuple[int, float]]
    spellings: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file. Only the driver needs access to the file.

    Unigram scores are used as is. A BPE model stores integer merge ranks instead, which are converted to
    log-probabilities using Zipf's law. Its ids decode as usual, but the most likely segmentation may differ
    from the one that BPE merges would produce.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    scores, piece_bytes, byte_ids = {}, [], {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            byte_ids[int(piece[1:-1], 16)] = piece_id
            piece_bytes.append(bytes.fromhex(piece[3:-1]))
        elif model.is_unknown(piece_id):
            piece_bytes.append(UNKNOWN_MARK.encode())
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            piece_bytes.append(b"")
        else:
            scores[piece_id] = model.get_score(piece_id)
            piece_bytes.append(piece.replace(SPACE_MARK, " ").encode())
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = {
            piece_id: -math.log(rank * harmonic_sum)
            for rank, piece_id in enumerate(scores, 1)
        }
    pieces = {
        piece_bytes[piece_id].decode(): (piece_id, score)
        for piece_id, score in scores.items()
    }
    return Vocabulary(pieces, piece_bytes, byte_ids, model.unk_id())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    carried: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Return each row's ``carried`` columns and the token ``ids`` of its text's most likely segmentation.

    A space is prepended and no normalization is applied. Out-of-vocabulary characters use byte fallback, so
    decoding is lossless; the unknown id is used only if the vocabulary has no byte pieces. With ``verify``, the
    same task decodes the ids and reports in ``round_trip`` whether the result matches the input.

    Null or empty texts have no ids, and long texts are not truncated. Ties go to the segmentation with the
    longer last piece. Duplicate rows and rows with a null id are encoded like any other.
    """
    segmenter = _Segmenter(vocabulary)
    piece_bytes = pa.array(vocabulary.spellings, pa.binary())

    def encode_batch(texts: list[bytes]) -> Iterator[Sequence]:
        packed_ids = [segmenter.encode(text.decode(errors="replace")) for text in texts]
        ids = to_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32),
            [len(buffer) // 4 for buffer in packed_ids],
        )
        yield ids
        if verify:
            yield [
                *map(eq, _decode_ids(ids, piece_bytes, vocabulary.unknown_id), texts)
            ]

    return map_texts(
        docs,
        encode_batch,
        "ids array<int>, round_trip boolean" if verify else "ids array<int>",
        carried,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing column of that name.

    A null array decodes to null and an empty array to an empty string. Out-of-vocabulary ids decode to the unknown
    piece, and invalid UTF-8 to the replacement character.
    """
    piece_bytes = pa.array(vocabulary.spellings, pa.binary())
    unknown_id = vocabulary.unknown_id

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_ranges(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), IDS_PER_BATCH
            ):
                rows = batch.slice(start, stop - start)
                yield rows.append_column(
                    "text",
                    pa.array(
                        _decode_ids(rows["ids"], piece_bytes, unknown_id), pa.binary()
                    ),
                )

    encoded = encoded.drop("text")
    decoded = encoded.mapInArrow(
        decode_batches, encoded.withColumn("text", lit(None).cast("binary")).schema
    )
    return decoded.withColumn(
        "text",
        when(col("ids").isNotNull(), make_valid_utf8(col("text").cast("string"))),
    )


def _decode_ids(
    ids: pa.ListArray, piece_bytes: pa.BinaryArray, unknown_id: int
) -> list[bytes]:
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    pieces = piece_bytes.take(
        np.where((flat_ids >= 0) & (flat_ids < len(piece_bytes)), flat_ids, unknown_id)
    )
    texts = pc.binary_join(
        to_list_array(pieces, ids.value_lengths().fill_null(0).to_numpy()), b""
    )
    return [text.removeprefix(b" ") for text in texts.to_pylist()]


class _Segmenter(dict):
    """Tokenizer with a bounded cache that maps each word, including leading spaces, to its packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.characters = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self.unknown_score = (
            min(score for _, score in vocabulary.pieces.values()) - UNKNOWN_PENALTY
        )
        self.unit = re.compile(
            "(?s).+"
            if any(map(_CROSS_WORD_PATTERN.search, vocabulary.pieces))
            else _WORD_PATTERN
        )

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, (piece_id, score) in self.vocabulary.pieces.items():
            automaton.add_word(
                piece, (len(piece), score, array("i", [piece_id]).tobytes())
            )
        automaton.make_automaton()
        return automaton

    def encode(self, text: str) -> bytes:
        return (
            b"".join(map(self.__getitem__, self.unit.findall(" " + text)))
            if text
            else b""
        )

    def __missing__(self, word: str) -> bytes:
        ids = self._viterbi(word)
        if len(word) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _viterbi(self, word: str) -> bytes:
        """Return the best segmentation's packed ids. The automaton yields all pieces ending at each position."""
        matches = self.automaton.iter(word)
        if not self.characters.issuperset(word):
            fallback_matches = [
                (end, self._spelled_out(char))
                for end, char in enumerate(word)
                if char not in self.characters
            ]
            matches = heapq.merge(matches, fallback_matches, key=itemgetter(0))
        # Index -1 holds the score of the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        last_piece = [None] * len(word)
        for end, piece in matches:
            score = best_scores[end - piece[0]] + piece[1]
            if score > best_scores[end]:
                best_scores[end] = score
                last_piece[end] = piece
        reversed_ids, end = [], len(word) - 1
        while end >= 0:
            length, _, ids = last_piece[end]
            reversed_ids.append(ids)
            end -= length
        return b"".join(reversed_ids[::-1])

    def _spelled_out(self, character: str) -> tuple[int, float, bytes]:
        byte_ids = self.vocabulary.byte_ids
        ids = (
            [byte_ids[byte] for byte in character.encode()]
            if byte_ids
            else [self.vocabulary.unknown_id]
        )
        return 1, self.unknown_score, array("i", ids).tobytes()
