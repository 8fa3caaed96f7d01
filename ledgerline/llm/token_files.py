"""Token-id files for training: flat unsigned integers plus 64-bit document offsets.

A token folder holds one part per range of document ids, and ``index.json``. Each part has
three flat little-endian files: token ids (16 bits when the vocabulary fits, else 32),
document offsets (64 bits, one more than the documents) and document ids (64 bits, with the
smallest value standing for null). Parts follow ascending document id. Offsets count
within their part; the part's base, a prefix sum over the parts before it, makes them
global. Readers memory-map the files, so opening a folder costs nothing per token.

Each task writes files under names of its own and reports them only when it succeeds, and
the index lists reported files alone. A task that is repeated after a lost executor leaves
at most an unlisted file behind. The folder must be one that all executors share.
"""

from __future__ import annotations

import json
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import pieces
from ledgerline.llm.common import partitions

NULL_ID = -(2**63)
PART = "part int, documents bigint, tokens bigint, stem string"


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(
    spark: SparkSession,
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> dict:
    """Encode every whole text, append ``end_id``, write the folder and return its index.

    Null and empty texts hold the end id alone. Null document ids come first, and rows that
    share an id follow each other. Other columns are ignored. An empty table gives an index without parts.
    """
    source = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    n = partitions(spark)
    cuts = source.agg(F.percentile_approx("id", [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))
    tokenizer_json = pieces.read_tokenizer(tokenizer_path)
    shared = spark.sparkContext.broadcast(pieces.SharedTokenizer(tokenizer_json))
    vocabulary = max(pieces.load(tokenizer_json).get_vocab_size(), end_id + 1)
    width = "<u2" if vocabulary <= 2**16 else "<u4"

    def encode(batches):
        convert = shared.value.encode
        end = pieces.little_endian([end_id])
        for batch in batches:
            ids = batch.column(0).fill_null(NULL_ID).to_numpy(zero_copy_only=False)
            tokens = [np.frombuffer(convert(t or "") + end, "<u4").astype(width).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(cuts, ids, "right"), pa.int32()), pa.array(ids), pa.array(tokens, pa.binary())],
                ["part", "id", "tokens"],
            )

    def write(batches):
        files, at = None, 0
        for batch in batches:
            if files is None:
                part = batch.column(0)[0].as_py()
                stem = f"{part:06d}-{uuid.uuid4().hex}"
                system, root = _filesystem(folder)
                files = [system.open_output_stream(f"{root}/{stem}.{kind}") for kind in ("tokens", "offsets", "ids")]
                files[1].write(np.zeros(1, "<u8").tobytes())
                documents_here = 0
            for value in batch.column(2):
                files[0].write(value.as_buffer())
            lengths = np.array([len(v.as_buffer()) for v in batch.column(2)], np.int64) // np.dtype(width).itemsize
            ends = at + np.cumsum(lengths)
            files[1].write(ends.astype("<u8").tobytes())
            files[2].write(batch.column(1).to_numpy().astype("<i8").tobytes())
            at, documents_here = int(ends[-1]), documents_here + len(ends)
        if files is not None:
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "documents": documents_here, "tokens": at, "stem": stem}],
                pa.schema([("part", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()), ("stem", pa.string())]),
            )

    system, root = _filesystem(folder)
    system.create_dir(root, recursive=True)
    written = (
        source.mapInArrow(encode, "part int, id bigint, tokens binary")
        .repartitionById(len(cuts) + 1, "part")
        .sortWithinPartitions("id", "tokens")
        .mapInArrow(write, PART)
        .collect()  # one row per part
    )
    parts, base = [], 0
    for row in sorted(written, key=lambda r: r["part"]):
        parts.append(row.asDict() | {"base": base})
        base += row["tokens"]
    index = {"width": width, "tokens": base, "parts": parts}
    with system.open_output_stream(f"{root}/index.json") as file:
        file.write(json.dumps(index).encode())
    return index


def read_index(folder: str) -> dict:
    """The index of a token folder."""
    system, root = _filesystem(folder)
    with system.open_input_stream(f"{root}/index.json") as file:
        return json.loads(file.read())


class TokenPart:
    """One part of a token folder; files on a mounted file system are memory-mapped."""

    def __init__(self, folder: str, width: str, part: dict):
        system, root = _filesystem(folder)
        local = isinstance(system, fs.LocalFileSystem)

        def flat(kind: str, dtype: str) -> np.ndarray:
            path = f"{root}/{part['stem']}.{kind}"
            if local:
                return np.memmap(path, dtype, "r")
            with system.open_input_file(path) as file:
                return np.frombuffer(file.read(), dtype)

        self.base = part["base"]
        self.tokens, self.offsets, self.ids = flat("tokens", width), flat("offsets", "<u8"), flat("ids", "<i8")

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.tokens[int(self.offsets[i]) : int(self.offsets[i + 1])]


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: its id, global start, length and ids (32-bit little-endian)
    with their CRC-32. The ids are null unless ``with_ids``. Parts are read in parallel."""
    index = read_index(folder)
    parts, width = index["parts"], index["width"]

    def read(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                part = TokenPart(folder, width, parts[k])
                for low in range(0, len(part), 1000):
                    rows = range(low, min(low + 1000, len(part)))
                    ids = [part[i].astype("<u4").tobytes() for i in rows]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([None if part.ids[i] == NULL_ID else int(part.ids[i]) for i in rows], pa.int64()),
                            pa.array([part.base + int(part.offsets[i]) for i in rows], pa.int64()),
                            pa.array([len(x) // 4 for x in ids], pa.int64()),
                            pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                            pa.array(ids, pa.binary()) if with_ids else pa.nulls(len(ids), pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "token_ids"],
                    )

    one_each = spark.range(0, len(parts), 1, max(1, len(parts)))
    return one_each.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, token_ids binary")
