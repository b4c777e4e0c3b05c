"""Token ids of a corpus as compact files in document order.

Ids are replaced by their rank in the corpus (0 for the most frequent) and
written byte-aligned: a rank takes one to four bytes, and the lengths are kept
apart from them as two-bit codes, four to a control byte.  Frequent ids thus
take one byte, and a reader finds all lengths by looking the control bytes up
in a table, without a step per value.

On disk a corpus is a folder with two Parquet tables.  ``ranks`` lists the ids
by rank.  ``documents`` has a row per document with ``doc_id``, ``n_tokens``,
``control`` and ``data``, in ascending order of ``doc_id`` (null first) over its
numbered files; ``part`` and ``before`` tell where in the corpus a document's
ids start.  Spark writes and reads both, so any store it reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import binaries, elements_of, text_groups, texts_of
from quarry.llm.tokens import encoder
from quarry.session import stored

#: For each control byte, the bytes taken by its four values.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
_MASK = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def _codes_at(sizes: np.ndarray) -> np.ndarray:
    """Where the length codes of documents of these sizes stand, as each begins with a control byte of its own."""
    room = -(-sizes // 4) * 4
    return np.repeat(np.cumsum(room - sizes) - (room - sizes), sizes) + np.arange(sizes.sum())


def encode_documents(ranks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and data bytes of the unsigned 32-bit integers of documents, each with where a document's end.

    The documents lie one behind the other in ``ranks``; ``sizes`` counts the integers of each.
    """
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control_ends = np.cumsum(-(-sizes // 4))
    padded = np.zeros(4 * int(control_ends[-1]), dtype=np.uint8)
    padded[_codes_at(sizes)] = code
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]]
    return control, control_ends, data, np.append(0, np.cumsum(code + 1, dtype=np.int64))[np.cumsum(sizes)]


def decode_documents(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers that :func:`encode_documents` wrote for documents of these sizes."""
    length = LENGTHS[control].ravel()[_codes_at(sizes)]
    start = np.cumsum(length) - length
    # Four bytes from every position; what belongs to the next value is masked out.
    words = np.ndarray((len(data) + 1,), dtype="<u4", buffer=data.tobytes() + b"\0\0\0\0", strides=(1,))
    return words[start] & _MASK[length]


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of one document."""
    control, _, data, _ = encode_documents(ranks, np.array([len(ranks)]))
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The integers behind :func:`encode_ranks`."""
    return decode_documents(np.frombuffer(control, dtype=np.uint8), np.frombuffer(data, dtype=np.uint8), np.array([count]))


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode ``text``, end every document with ``end_id`` and write the corpus to ``folder``.

    A null text is empty, so the document is ``end_id`` alone.  Rows that
    repeat a ``doc_id`` are kept, in no promised order among themselves.  The
    driver holds one count per distinct token id, at most the vocabulary.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, total = encoder(tokenizer).encode_all, np.zeros(end_id + 1, dtype=np.int64)
        for part in text_groups(batches, 1 << 18):  # numpy needs some hundred times this
            ids, counts = encode_all(texts_of(part))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, np.uint32(end_id)).astype("<u4")
            own = np.bincount(ids)
            if len(own) > len(total):
                own, total = total, own
            total[: len(own)] += own
            values = binaries(ids, ends + np.arange(1, len(ends) + 1))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), values, pa.nulls(len(part), pa.list_(pa.int64()))], names)
        # The last row of a task holds its count of each id.
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total], pa.list_(pa.int64()))], names)

    names = ["doc_id", "ids", "counts"]
    encoded = stored(docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, counts array<long>"), "tokens")
    tokens = encoded.filter("ids IS NOT NULL").select("doc_id", "ids")
    counts = encoded.filter("ids IS NULL").select(F.posexplode("counts").alias("id", "n")).filter("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = counts.toPandas().sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(dtype=np.int64)
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_id = F.asc_nulls_first("doc_id")
    in_order = tokens.repartitionByRange(parts, by_id).sortWithinPartitions(by_id)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # a worker that encoded before needs its memory for other things now
        number, before = TaskContext.get().partitionId(), 0
        for part in text_groups(batches, column="ids"):
            sizes = pc.binary_length(part.column("ids")).to_numpy().astype(np.int64) // 4
            control, control_ends, data, data_ends = encode_documents(rank[elements_of(part.column("ids"), "<u4")], sizes)
            ends = before + np.cumsum(sizes)
            columns = [pa.array(sizes), binaries(control, control_ends), binaries(data, data_ends)]
            places = [pa.array(np.full(len(part), number, dtype=np.int32)), pa.array(ends - sizes)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, *places], coded_names)
            before = int(ends[-1])

    coded_names = ["doc_id", "n_tokens", "control", "data", "part", "before"]
    coded = in_order.mapInArrow(shorten, "doc_id long, n_tokens long, control binary, data binary, part int, before long")
    coded.write.option("compression", "zstd").parquet(f"{folder}/documents")
    ranks = pd.DataFrame({"rank": np.arange(len(by_rank)), "id": by_rank}).astype("int64")
    docs.sparkSession.createDataFrame(ranks, "rank long, id long").coalesce(1).write.parquet(f"{folder}/ranks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a written corpus: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(f"{folder}/documents")
    table = spark.read.parquet(f"{folder}/ranks").toPandas().sort_values("rank")["id"].to_numpy(dtype="<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_groups(batches, column="data"):
            control, data = (elements_of(part.column(c), "u1") for c in ("control", "data"))
            sizes = part.column("n_tokens").to_numpy()
            ids = binaries(table[decode_documents(control, data, sizes)], np.cumsum(sizes))
            kept = ["doc_id", "part", "before", "n_tokens"]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), ids], [*kept, "ids"])

    # One row per part, of which there are as many as shuffle partitions.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    decoded = files.mapInArrow(decode, "doc_id long, part int, before long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(first), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")
