"""SentencePiece encoding and decoding, using a Viterbi search that shares work between words with a common prefix.

Each task normalizes its texts, splits them into words at boundaries that no piece can span, and deduplicates the words.
Processing them in sorted order is a depth-first traversal of their trie. Each word reuses the forward scores of the
prefix it shares with the previous word, so each trie node is scored once.

A unigram model allows any piece to follow any other. A BPE model allows only pairs that its merges would leave intact,
and exactly one path consists of such pairs: the one BPE merging produces. In both cases the ids match SentencePiece's.
"""

import math
import os
from codecs import utf_32_le_decode
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import sentencepiece_model_pb2

from fundloom.llm.batches import (
    to_python_strings,
    to_binary_array,
    to_bytes_and_offsets,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slices,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Subtracted from the lowest piece score of a unigram model to score an unknown character.
UNKNOWN_PENALTY = 10.0
# A task clears its word cache when either limit is exceeded.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_BYTES = 32 << 20

# A trie node: (best path score, last piece of that path, longest suffix that is a proper prefix of a piece).
LatticeNode = tuple[float, str, str]


def read_model(path: str | None = None) -> bytes:
    """Read and validate a model file on the driver. Defaults to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    if spec.trainer_spec.model_type not in (
        spec.trainer_spec.UNIGRAM,
        spec.trainer_spec.BPE,
    ):
        raise ValueError("Only unigram and BPE models are supported")
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in spec.pieces):
        raise ValueError("Models with user-defined or unused pieces are not supported")
    return model


def encode(text: Column | str, model: bytes) -> Column:
    """Encode each text as piece ids, without truncation or BOS/EOS tokens.

    A null text returns null and an empty text returns an empty array. Out-of-vocabulary characters use byte fallback if
    the model supports it, and the unknown id otherwise. The model treats U+2581 as a space. Ties between paths go to
    the longer last piece. Each row is encoded independently, regardless of other columns or duplicate rows.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in batches:
            yield pa.concat_arrays(
                [encoder.encode(texts[chunk]) for chunk in slices(texts)]
            )

    limit_arrow_batch_size(SparkSession.active())
    # Marked non-deterministic only to stop the optimizer from re-evaluating the UDF for each reference to its result.
    return arrow_udf(encode_batches, "array<int>").asNondeterministic()(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode each array of piece ids to text. A null array returns null.

    Control pieces are skipped. Null or out-of-range ids decode as the unknown piece, and byte pieces that are not
    valid UTF-8 decode as U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, batches)

    limit_arrow_batch_size(SparkSession.active())
    return make_valid_utf8(arrow_udf(decode_batches, "binary")(ids).cast("string"))


def encode_with_round_trip_check(text: Column | str, model: bytes) -> Column:
    """Return a struct of the encoded `ids` and a `round_trip` flag that is true if they decode to the original text.

    Both steps run in one UDF to avoid sending the ids, which are larger than the text, back to Python.
    """

    def encode_and_check_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)
        for texts in batches:
            ids = pa.concat_arrays(
                [encoder.encode(texts[chunk]) for chunk in slices(texts)]
            )
            round_trip_ok = pc.equal(
                decoder.decode(ids), texts.cast(pa.binary())
            ).fill_null(True)
            yield pa.StructArray.from_arrays(
                [ids, round_trip_ok], ["ids", "round_trip"]
            )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(
        encode_and_check_batches, "ids array<int>, round_trip boolean"
    ).asNondeterministic()(text)


class MemoizingDict(dict):
    """A dictionary that computes and caches the value for a missing key."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> object:
        value = self[key] = self.compute(key)
        return value


class Lattice:
    """Viterbi search for each word's best segmentation. With `merging`, only valid BPE segmentations are allowed."""

    def __init__(self, scores: dict[str, float], merging: bool) -> None:
        self.scores, self.merging = scores, merging
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.beginnings = {piece[:end] for piece in scores for end in range(len(piece))}
        self.forget()

    def forget(self) -> None:
        self.endings, self.merges = MemoizingDict(self._endings), MemoizingDict(
            self._merges
        )
        self.may_follow = MemoizingDict(
            lambda piece: MemoizingDict(partial(self._stay_apart, second=piece))
        )

    def best_paths(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield each word with its pieces in sorted order, which is a depth-first traversal of the word trie."""
        forward, prev_word = [(0.0, "", "")], ""
        for word in sorted(words):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word, strict=False):
                if char != prev_char:
                    break
                prefix_len += 1
            del forward[prefix_len + 1 :]
            for character in word[prefix_len:]:
                forward.append(self._step(forward, character))
            path, end, prev_word = [], len(word), word
            while end:
                path.append(piece := forward[end][1])
                end -= len(piece)
            yield word, path[::-1]

    def _step(self, forward: list[LatticeNode], character: str) -> LatticeNode:
        """Compute the next node for `character`, given the nodes from the root to its parent in `forward`."""
        partial_match, candidates = self.endings[forward[-1][2] + character]
        best_score, best_piece = -math.inf, ""
        for piece, score, may_follow in candidates:
            prev_score, prev_piece, _ = forward[-len(piece)]
            if prev_score + score > best_score and (
                may_follow is None or may_follow[prev_piece]
            ):
                best_score, best_piece = prev_score + score, piece
                if self.merging:
                    break
        return best_score, best_piece, partial_match

    def _endings(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that is a proper prefix of a piece, and the pieces ending `text`, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            (
                suffix,
                self.scores.get(suffix, self.unknown_score),
                self.may_follow[suffix] if self.merging else None,
            )
            for suffix in suffixes
            if suffix in self.scores or len(suffix) == 1
        ]
        return next(suffix for suffix in suffixes if suffix in self.beginnings), pieces

    def _merges(self, text: str) -> list[tuple[float, str, str]]:
        """Apply BPE merges to `text`, best pair first. Return (next merge score, first part, last part) per step."""
        parts, steps = list(text), []
        while True:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            steps.append(
                (best_score := max(scores, default=-math.inf), parts[0], parts[-1])
            )
            if best_score == -math.inf:
                return steps
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _stay_apart(self, first: str, second: str) -> bool:
        """Return whether `second` merges into one piece after `first`, with no cross-boundary merge taking priority."""
        right_steps = self.merges[second]
        if not first or right_steps[-1][1] != second:
            return right_steps[-1][1] == second
        left_steps = self.merges[first]
        left_idx = 0
        right_idx = 0
        while True:
            (left_score, _, left_part), (right_score, right_part, _) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_score = self.scores.get(left_part + right_part, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            left_idx, right_idx = (
                (left_idx + 1, right_idx)
                if left_score >= right_score
                else (left_idx, right_idx + 1)
            )


class Encoder:
    """Encodes batches of texts, caching ids across batches so that only uncached words are searched."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.mark = processor.normalize
        self.unknown = processor.unk_id()
        self.ids = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(spec.pieces)
            if piece.type == piece.NORMAL
        }
        self.byte_ids = None
        if spec.trainer_spec.byte_fallback:
            self.byte_ids = [
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
            ]
        scores = {
            piece: spec.pieces[piece_id].score for piece, piece_id in self.ids.items()
        }
        self.lattice = Lattice(
            scores, spec.trainer_spec.model_type == spec.trainer_spec.BPE
        )
        self.piece_ids = MemoizingDict(self._piece_ids)
        self.remembered: dict[bytes, bytes] = {}
        self.remembered_bytes = 0

        # Lookup table of the character bigrams that occur within a piece. Any other bigram is a word boundary.
        bigrams = _to_code_points(
            "".join({a + b for piece in self.ids for a, b in pairwise(piece)})
        )
        alphabet = np.unique(bigrams)
        self.letter_of = np.zeros(0x110000, np.int32)
        self.letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self.joined = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        self.joined[self.letter_of[bigrams[0::2]], self.letter_of[bigrams[1::2]]] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [self.mark(text) for text in to_python_strings(texts)]
        code_points = _to_code_points("".join(normalized))
        text_starts = lengths_to_offsets([len(text) for text in normalized])
        alphabet_idx = self.letter_of.take(code_points)
        is_start = np.ones(len(code_points) + 1, bool)
        is_start[1:-1] = ~self.joined.take(
            alphabet_idx[:-1] * len(self.joined) + alphabet_idx[1:]
        )
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start)

        words = to_binary_array(
            code_points, word_starts * code_points.itemsize
        ).dictionary_encode()
        data, offsets = to_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        ids = data.view(np.int32)
        offsets = offsets[np.searchsorted(word_starts, text_starts)] // ids.itemsize
        if self.byte_ids is None:
            ids, offsets = self._join_unknowns(ids, offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the piece ids of each UTF-32 encoded word as packed int32 bytes."""
        if (
            len(self.remembered) > MAX_CACHED_WORDS
            or self.remembered_bytes > MAX_CACHED_BYTES
        ):
            self.remembered, self.remembered_bytes = {}, 0
            self.lattice.forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        uncached = {
            utf_32_le_decode(word)[0]: word
            for word in words
            if word not in self.remembered
        }
        self.remembered_bytes += sum(map(len, uncached.values()))
        for word, path in self.lattice.best_paths(uncached):
            self.remembered[uncached[word]] = b"".join(
                map(self.piece_ids.__getitem__, path)
            )
        return pa.array(list(map(self.remembered.get, words)), pa.large_binary())

    def _piece_ids(self, piece: str) -> bytes:
        fallback = (
            [self.byte_ids[byte] for byte in piece.encode()]
            if self.byte_ids
            else self.unknown
        )
        return np.array(self.ids.get(piece, fallback), np.int32).tobytes()

    def _join_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text into one."""
        is_unknown = ids == self.unknown
        duplicate_idx = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return np.delete(ids, duplicate_idx), offsets - np.searchsorted(
            duplicate_idx, offsets
        )


class Decoder:
    """Decodes piece ids by concatenating the bytes of their surface forms."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.has_leading_space = spec.normalizer_spec.add_dummy_prefix
        surfaces = []
        for piece_id, piece in enumerate(spec.pieces):
            if piece.type == piece.BYTE:
                surfaces.append(bytes.fromhex(piece.piece[3:5]))
            elif piece.type == piece.UNKNOWN:
                surfaces.append(spec.trainer_spec.unk_surface.encode())
                self.unknown = piece_id
            else:
                surfaces.append(
                    b""
                    if piece.type == piece.CONTROL
                    else piece.piece.replace(SPACE_MARK, " ").encode()
                )
        self.surfaces = pa.array(surfaces, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        data, offsets = to_bytes_and_offsets(self.surfaces.take(ids))
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if self.has_leading_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(id_lists.is_valid(), texts.cast(pa.binary()), None)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
