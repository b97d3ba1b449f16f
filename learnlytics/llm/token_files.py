"""Token ids of all documents as flat binary files that readers map into memory.

A folder written by :func:`write_token_files` holds, for each range of
doc_ids, three files of little-endian numbers:

* ``NAME.ids``: the ids of all its documents on end, unsigned, 16 or 32 bits each as the index says;
* ``NAME.offsets``: where each document begins among them, 64 bits each, and the end;
* ``NAME.docs``: the doc_ids, 64 bits each (the smallest number stands for NULL).

The Parquet table ``index`` beside them lists the files in doc_id order, with
the number of ids and documents before each.  Files that no row of the index
names come from attempts that were lost; readers never see them.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import new_work_dir
from .tables import written

#: Where byte-level BPE cuts a text before it merges bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The character that stands for each byte in such a vocabulary: its own if visible, else the next from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTES = {b: b for b in _VISIBLE} | {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in _VISIBLE)}
#: A space between other white space: the only one that the tokenizer can join with what comes before it.
INNER_SPACE = re.compile(r"\s \s")
#: Words whose ids a worker remembers before it starts over.
REMEMBERED = 600_000
NO_ID = -(2**63)


class _Pieces(dict):
    """Ids of pieces of text that the vocabulary's model turned into tokens before, as bytes."""

    def __init__(self, model, kind: str):
        self.model, self.kind = model, kind

    def ids(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        tokens = self.model.tokenize(piece.replace(" ", chr(BYTES[0x20])) if plain else piece.encode().decode("latin-1").translate(BYTES))
        return array(self.kind, [t.id for t in tokens]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self.ids(piece)
        return ids


class _Words(dict):
    """Ids of words with the space before them; a word of letters alone is one piece."""

    def __init__(self, pieces: _Pieces):
        self.pieces, self.cut = pieces, regex.compile(PIECES).findall

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self.pieces.ids(" " + word)
        else:
            ids = b"".join([self[p[1:]] if p[0] == " " and p[1:].isalpha() else self.pieces[p] for p in self.cut(" " + word)])
        self[word] = ids
        return ids


class Encoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Byte-level BPE first cuts a text into pieces, never merges bytes across
    them, and starts a piece at every space but those within white space.  So
    a text may be cut before its spaces, and words keep their ids everywhere.
    Texts that hold one of the tokens added to the vocabulary, such as an end
    marker, go through the tokenizer itself, which has rules of its own for them.
    Ids take 16 bits if the vocabulary allows it, else 32.
    """

    def __init__(self, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        self.width = 2 if max(tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        self.kind = "H" if self.width == 2 else "I"
        self.end = array(self.kind, [end_id]).tobytes()
        self.tokenizer = tokenizer
        added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.pieces = _Pieces(tokenizer.model, self.kind)
        self.words = _Words(self.pieces)

    def encode(self, text: str) -> bytes:
        """The ids of a text and the end id."""
        if self.added.search(text):
            return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + self.end
        if len(self.words) + len(self.pieces) > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        first, *words = [text] if INNER_SPACE.search(text) else text.split(" ")
        start = b"".join([self.pieces[p] for p in self.words.cut(first)])
        return start + b"".join(map(self.words.__getitem__, words)) + self.end


_encoders: dict[tuple[str, int], Encoder] = {}


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder.removeprefix('file:')}")


def _write(tokenizer: str, end_id: int, folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (tokenizer, end_id) not in _encoders:
            _encoders[tokenizer, end_id] = Encoder(tokenizer, end_id)
        encoder = _encoders[tokenizer, end_id]
        store, top = _store(folder)
        name, docs, sizes = uuid.uuid4().hex, [], []
        with store.open_output_stream(f"{top}/{name}.ids") as out:
            for batch in batches:
                for text in batch.column(1):
                    ids = encoder.encode(text.as_py() or "")
                    out.write(ids)
                    sizes.append(len(ids) // encoder.width)
                docs.append(batch.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy())
        if not sizes:
            return
        all_docs = np.concatenate(docs)
        for end, values in (("offsets", np.concatenate([[0], np.cumsum(sizes)])), ("docs", all_docs)):
            with store.open_output_stream(f"{top}/{name}.{end}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([int(all_docs[0])], pa.int64()), pa.array([len(sizes)], pa.int64()),
             pa.array([int(sum(sizes))], pa.int64()), pa.array([8 * encoder.width], pa.int32())],
            ["name", "first_doc", "n_docs", "n_tokens", "id_bits"])
    return write


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write them in ascending doc_id order; returns the index table.

    ``tokenizer`` is the JSON file of a byte-level BPE vocabulary, and every
    document ends with ``end_id``.  ``folder`` is a new folder on storage that all tasks share.
    NULL and empty texts hold the end id alone.  Rows with equal doc_ids stay side
    by side, ordered by text, and those without a doc_id come first.
    """
    store, top = _store(folder)
    store.create_dir(top)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = written(ordered.mapInArrow(_write(tokenizer, end_id, folder),
                                       "name string, first_doc long, n_docs long, n_tokens long, id_bits int"), "token-files")
    # One row per file: the bases of a file are sums over the files before it.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    index = files.select("name", "id_bits", "first_doc", "n_docs", "n_tokens",
                         F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("docs_before"),
                         F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("tokens_before"))
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_documents(folder: str, name: str, id_bits: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, position in the file, ids) of every document of one file."""
    store, top = _store(folder)
    ids, offsets, docs = (_mapped(store, f"{top}/{name}.{end}", kind)
                          for end, kind in (("ids", f"<u{id_bits // 8}"), ("offsets", "<i8"), ("docs", "<i8")))
    for doc, lo, hi in zip(docs.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        yield (None if doc == NO_ID else doc), lo, ids[lo:hi]


def token_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the files of ``folder``."""
    index = spark.read.parquet(f"{folder}/index").select("name", "id_bits", "tokens_before")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, bits, base in zip(frame["name"], frame["id_bits"], frame["tokens_before"]):
                rows = [(doc, base + at, len(ids), zlib.crc32(ids.astype("<u4"))) for doc, at, ids in read_documents(folder, name, bits)]
                yield pd.DataFrame({"doc_id": pd.array([r[0] for r in rows], "Int64"), "start": [r[1] for r in rows],
                                    "n_tokens": [r[2] for r in rows], "ids_crc32": [r[3] for r in rows]})

    return index.repartition(index.count() or 1).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` below the shared checkpoint folder and list what they hold.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default it is the folder that TOKENIZER_DIR names.
    """
    folder = new_work_dir(docs.sparkSession, "tokens")
    write_token_files(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return token_ranges(docs.sparkSession, folder)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the files written for all documents, with a checksum."""
    return tokenized(spark.read.parquet(f"{data_dir}/documents.parquet"))
