"""SentencePiece encoding and decoding with the tokenizers library.

A SentencePiece model file is a protocol buffer. Its pieces, scores and
normaliser settings are read here and rebuilt as a ``tokenizers`` pipeline,
which encodes a batch of texts at a time on several threads and gives the
same ids as the original library. One case differs: runs of spaces longer than
the longest piece of spaces alone, which the two libraries merge in another
order. Texts with such a run are encoded by the original library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, normalizers

from ontrack.llm.words import released

MARK = "▁"
# Characters encoded at a time: bounds a task's memory however long the texts are.
BATCH_CHARS = 500_000
# Characters of distinct words remembered in each Python worker, before it starts afresh.
KNOWN_CHARS = 1_000_000
# Threads that encode a batch, in each Python worker.
THREADS = "2"
# Piece types and model types as numbered in the model file.
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
            continue
        size = number() if kind == 2 else {1: 8, 5: 4}[kind]
        yield field, data[at:at + size]
        at += size


class PieceModel:
    """What a SentencePiece model file says."""

    def __init__(self, data: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer, normaliser = {}, {}
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                score = float(np.frombuffer(piece.get(2, b"\0\0\0\0"), "<f4")[0])
                self.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, 1)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normaliser = dict(_fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.character_map = normaliser.get(2, b"")
        self.leading_mark = bool(normaliser.get(3, 1))
        self.single_spaces = bool(normaliser.get(4, 1))
        self.unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every split of a piece into two pieces, those of better pieces first."""
    ranks = {piece: i for i, (piece, _, kind) in enumerate(model.pieces) if kind not in (UNKNOWN, CONTROL, BYTE)}
    merges = []
    for piece, rank in ranks.items():
        splits = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks]
        merges += [(-model.pieces[rank][1], ranks[a], ranks[b], a, b) for a, b in splits]
    return [(a, b) for *_, a, b in sorted(merges)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The model's pieces as a tokenizer of normalised texts."""
    unknown = model.pieces[model.unknown][0]
    if model.kind == BPE:
        # Callers remember words themselves, so the library's own memory would only cost time.
        return Tokenizer(models.BPE(
            {piece: i for i, (piece, _, _) in enumerate(model.pieces)}, _merges(model), cache_capacity=0,
            unk_token=unknown, fuse_unk=True, byte_fallback=model.byte_fallback))
    if model.kind == UNIGRAM:
        return Tokenizer(models.Unigram([(p, s) for p, s, _ in model.pieces], model.unknown, model.byte_fallback))
    raise ValueError("only unigram and BPE models are supported")


def build_normaliser(model: PieceModel) -> Callable[[str], str]:
    """The model's character map, treatment of spaces, and space marks."""
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.single_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    mapped = normalizers.Sequence(steps).normalize_str if steps else str
    lead = MARK if model.leading_mark else ""

    def normalise(text: str) -> str:
        text = mapped(text)
        return lead + text.replace(" ", MARK) if text else ""

    return normalise


def piece_bytes(piece: str, kind: int) -> bytes:
    """What a piece adds to a decoded text."""
    if kind == BYTE:
        return bytes([int(piece[3:5], 16)])
    if kind == CONTROL:
        return b""
    return " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode()


class PieceEncoder:
    """The tokenizer of a model file, with the original library for long runs of spaces.

    If no piece of the model spans a word's end, each distinct word is encoded
    once and remembered, and a text's ids are put together from its words'.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = PieceModel(file.read())
        self.tokenizer = build_tokenizer(model)
        self.normalise = build_normaliser(model)
        by_word = not any(MARK in piece.lstrip(MARK) for piece, _, _ in model.pieces)
        self.words = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if by_word else r"(?s:.+)")
        # Ids as bytes: they join fast, and the garbage collector need not visit them.
        self.known: dict[str, bytes] = {}
        self.known_chars = 0
        self.bytes = [piece_bytes(piece, kind) for piece, _, kind in model.pieces]
        self.leading = model.leading_mark
        longest = max((len(piece) for piece, _, _ in model.pieces if piece and not piece.strip(MARK)), default=1)
        self.long_gap = re.compile(f"[ {MARK}]{{{longest + 1},}}") if longest > 1 else None
        self.original = SentencePieceProcessor(model_file=path) if longest > 1 else None

    def _learn(self, words: set[str]) -> None:
        """Encodes the words not known yet, together; forgets the others when there are too many."""
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {}, 0
        new = [word for word in words if word not in self.known]
        self.known_chars += sum(map(len, new))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((word, array("i", e.ids).tobytes()) for word, e in zip(new, encoded))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.words.findall(self.normalise(text)) for text in texts]
        self._learn(set(chain.from_iterable(split)))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for i, text in enumerate(texts):
            if self.long_gap and ("  " in text or MARK in text) and self.long_gap.search(text):
                ids[i] = np.array(self.original.encode(text), np.int32)
        return ids

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.leading else text


_built: dict[str, PieceEncoder] = {}


def load_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, built once per Python process."""
    if path not in _built:
        _built[path] = PieceEncoder(path)
    return _built[path]


def in_lots(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts with about ``BATCH_CHARS`` characters together; null as empty."""
    lot, size = [], 0
    for text in texts:
        text = text or ""
        if lot and size + len(text) > BATCH_CHARS:
            yield lot
            lot, size = [], 0
        lot.append(text)
        size += len(text)
    if lot:
        yield lot


def _shared_model(path: str) -> str:
    """Sends the model file to every executor; returns the name it has there."""
    SparkSession.active().sparkContext.addFile(path)
    return os.path.basename(path)


def _worker_encoder(name: str) -> PieceEncoder:
    # Read when the library starts its threads; more than a task's share of
    # cores only adds memory, as each thread keeps its own.
    os.environ.setdefault("RAYON_NUM_THREADS", THREADS)
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    return load_encoder(SparkFiles.get(name))


def encode(text: str, model_path: str) -> Column:
    """Piece ids of a text column, without start and end marks; none for null and empty."""
    name = _shared_model(model_path)

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        encoder = _worker_encoder(name)
        return pd.Series([ids for lot in in_lots(texts) for ids in encoder.encode(lot)], dtype=object)

    return encoded(text)


def decode(ids: str, model_path: str) -> Column:
    """The normalised text of an array column of piece ids; null for null."""
    name = _shared_model(model_path)

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        encoder = _worker_encoder(name)
        return pd.Series([None if r is None else encoder.decode(r) for r in rows], dtype=object)

    return decoded(ids)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` as doc_id, n_pieces, piece_ids and decodes: whether they give the text back.

    A null text has no pieces and counts as given back. Rows repeat as in the
    input. One Python worker encodes and decodes, so a text crosses to Python
    once, and each lot goes back as soon as it is done.
    """
    name = _shared_model(model_path)
    texts = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(name)
        for batch in released(batches):
            at = 0
            for lot in in_lots(value.as_py() for value in batch.column("text")):
                ids = encoder.encode(lot)
                sizes = np.array([len(i) for i in ids], np.int64)
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                decodes = [encoder.decode(i) == text for i, text in zip(ids, lot)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(lot)), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(decodes)],
                    names=["doc_id", "n_pieces", "piece_ids", "decodes"])
                at += len(lot)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(coded, f"doc_id {id_type}, n_pieces long, piece_ids array<int>, decodes boolean")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_model())
