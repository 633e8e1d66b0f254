"""SentencePiece models on the tokenizers library.

The model file is parsed and its pieces, scores, normaliser and byte fallback
are rebuilt as a tokenizers model. No piece of such a vocabulary continues
over the start of a word, so texts are encoded word by word: each distinct
word once, in multithreaded batches, and the ids are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from metricwatch.llm.words import text_slices

# Marks the beginning of a word in pieces.
MARKER = "▁"

# Distinct words whose ids are remembered within a task.
CACHED_WORDS = 300_000

_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6
_SPACED = re.compile(" ( *[^ ]*)")


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best joined piece first."""
    found = [
        (-score, len(piece[:cut]), piece[:cut], piece[cut:])
        for piece, score in scores.items()
        for cut in range(1, len(piece))
        if piece[:cut] in scores and piece[cut:] in scores
    ]
    return [(left, right) for _, _, left, right in sorted(found)]


class PieceCodec:
    """Encodes texts to piece ids and decodes them again.

    ``model`` holds the bytes of a SentencePiece unigram or BPE model file.
    Models with user-defined pieces, a marker behind words or none before the
    first word are refused.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        trainer, rules = proto.trainer_spec, proto.normalizer_spec
        kinds = {piece.type for piece in proto.pieces}
        crossing = re.compile(f"[^{MARKER}]{MARKER}")
        if (
            trainer.model_type not in (_UNIGRAM, _BPE)
            or _USER_DEFINED in kinds
            or trainer.treat_whitespace_as_suffix
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)
            or any(crossing.search(piece.piece) for piece in proto.pieces)
        ):
            raise ValueError("the model has pieces or rules that are not supported")
        unknown = next(i for i, piece in enumerate(proto.pieces) if piece.type == _UNKNOWN)
        if trainer.model_type == _UNIGRAM:
            entries = [(piece.piece, piece.score) for piece in proto.pieces]
            rebuilt = models.Unigram(entries, unknown, trainer.byte_fallback)
        else:
            scores = {piece.piece: piece.score for piece in proto.pieces if piece.type == _NORMAL}
            rebuilt = models.BPE(
                {piece.piece: i for i, piece in enumerate(proto.pieces)}, _merges(scores),
                unk_token=proto.pieces[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback,
            )
        self.whole, self.tokenizer = Tokenizer(rebuilt), Tokenizer(rebuilt)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Split(MARKER, "merged_with_next")
        self.begins_word = np.array([piece.piece.startswith(MARKER) for piece in proto.pieces])
        self.normalizer = normalizers.Precompiled(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.single_spaces = rules.remove_extra_whitespaces
        self.surfaces = [self._surface(piece.piece, piece.type) for piece in proto.pieces]
        self._forget()

    @staticmethod
    def _surface(piece: str, kind: int) -> bytes:
        if kind == _BYTE:
            return bytes([int(piece[3:5], 16)])
        if kind == _UNKNOWN:
            return " ⁇ ".encode()
        return b"" if kind == _CONTROL else piece.replace(MARKER, " ").encode()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.begins = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one multithreaded batch and remember their ids.

        Words are encoded in long rows. A piece with a marker begins the next
        word; words with spaces of their own are few and encoded one by one.
        """
        spaced = [word for word in words if " " in word or MARKER in word]
        plain = [word for word in words if " " not in word and MARKER not in word] if spaced else words
        rows = [MARKER + MARKER.join(plain[i : i + 5000]) for i in range(0, len(plain), 5000)]
        ids = self._ids(self.tokenizer, rows)
        begins = np.flatnonzero(self.begins_word[ids])
        single = [self._ids(self.whole, [MARKER + word.replace(" ", MARKER)]) for word in spaced]
        lengths = np.concatenate([np.diff(np.append(begins, len(ids))), [len(x) for x in single]]).astype(np.int64)
        self.places.update(zip(plain + spaced, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, ids, *single])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(lengths)])

    @staticmethod
    def _ids(tokenizer: Tokenizer, rows: list[str]) -> np.ndarray:
        found = tokenizer.encode_batch_fast(rows, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(x.ids for x in found), np.int32)

    def words(self, text: str) -> list[str]:
        """The normalised text cut before each run of spaces, without each run's first space."""
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        if self.single_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return []
        words = text.split(" ")
        return words if "" not in words else _SPACED.findall(" " + text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin and end."""
        if len(self.places) > CACHED_WORDS:
            self._forget()
        split = [self.words(text) for text in texts]
        flat = list(chain.from_iterable(split))
        if new := sorted(set(flat).difference(self.places)):
            self._learn(new)
        at = np.fromiter(map(self.places.__getitem__, flat), np.int64, len(flat))
        lengths = self.begins[at + 1] - self.begins[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.begins[at] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        word_ends = np.cumsum([0, *map(len, split)])
        return ids, np.concatenate([[0], ends])[word_ends]

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids, without the space before its first word."""
        text = b"".join([self.surfaces[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


@lru_cache(maxsize=2)
def _original(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _encode_batches(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, original = _codec(model), _original(model)
        for whole in batches:
            for batch in text_slices(whole, 1, 2 << 20):
                texts = [text or "" for text in batch.column(1).to_pylist()]
                ids, bounds = codec.encode(texts)
                flat = ids.tolist()
                own = [flat[low:high] for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                columns = [
                    batch.column(0),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
                    pa.array([codec.decode(x) == text for x, text in zip(own, texts)]),
                    pa.array([original.encode(text) == x for x, text in zip(own, texts)], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "piece_ids", "round_trip", "parity"])

    return run


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text with the SentencePiece model file whose bytes are ``model``.

    Returns ``doc_id``, ``n_pieces``, ``piece_ids``, ``round_trip`` (whether
    the ids decode to the text again, which a model that normalises texts need
    not give) and ``parity``: whether the original library gives the same ids.
    Null and empty texts have no pieces.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encode_batches(model), "doc_id long, n_pieces long, piece_ids array<int>, round_trip boolean, parity boolean"
    )
