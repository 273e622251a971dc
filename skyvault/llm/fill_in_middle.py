"""Fill-in-the-middle training texts: a document's middle moves to its end, behind markers that say what was cut out.

No text is put together in memory. A document is cut into pieces of whole tokens, each with its position in the output.
Spark deals the pieces out by document and sorts them by position inside the partitions (``repartition`` followed by
``sortWithinPartitions``, one shuffle with a secondary sort), and a task streams them into one running digest after another.
To restore the text, the pieces of the output are read again: their markers tell which section they belong to, a second sort
of the same partitions brings the sections back into their first order, and a second digest runs over them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skyvault.llm.shared import map_batches
from skyvault.llm.textarrays import texts
from skyvault.session import ship_package

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
_SECTIONS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}    # where a marker's section lies in the document
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True

# Columns beside the id: pieces of outputs, pieces on their way back to the text, and results.
_PIECE = "text_key long, place int, piece binary, n_tokens long, form string, prefix_chars long, middle_chars long"
_PIECE_NAMES = ["id", *(column.split()[0] for column in _PIECE.split(", "))]
_PLACED = ("text_key long, section int, place int, n_tokens long, form string, prefix_chars long, middle_chars long, copies long, "
           "output_sha256 string, piece binary")
_RESULT = "n_tokens long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string, output string"


def tokens(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens (runs of A-Z and a-z, any other character by itself) of UTF-8 texts that lie one after the other.

    First byte of each token, index of each text's first token with one more for the end, and the number of characters
    before each byte.
    """
    character = (buf & 0xC0) != 0x80
    begins = character.copy()
    letter = _LETTER[buf]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True      # a text's first token begins anew, whatever came before
    start = np.flatnonzero(begins)
    return start, np.searchsorted(start, offsets), np.concatenate([[0], np.cumsum(character)])


def cut_pieces(docs: DataFrame, seed: str, plain_percent: int, suffix_first_percent: int, piece_tokens: int) -> DataFrame:
    """The output of each row of ``docs`` (id, text) as pieces of up to ``piece_tokens`` tokens, numbered by ``place``."""
    id_type = docs.schema["id"].dataType.simpleString()
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text")).select(
        "id", "text", F.xxhash64("text").alias("text_key"), draws.alias("draws"), F.col("text").rlike("<[PSM]>").alias("marked"))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        draws, marked = batch.column("draws").to_pylist(), batch.column("marked").to_pylist()
        for at, to, buf, offsets in texts(batch.column("text")):
            start, first, before = tokens(buf, offsets)
            data, start = buf.tobytes(), np.append(start, len(buf))
            rows, places, pieces, about = [], [], [], []
            for i in range(to - at):
                h1, h2, h3, h4 = (int(draws[at + i][j:j + 8], 16) for j in (0, 8, 16, 24))
                a, b = int(first[i]), int(first[i + 1])
                n = b - a
                low, high = (a + x for x in sorted((h1 % (n + 1), h2 % (n + 1))))
                if not n or marked[at + i] or h3 % 100 >= 100 - plain_percent:
                    form, order, sizes = "plain", [(b"", a, b)], (None, None)
                else:
                    form = "spm" if h4 % 100 < suffix_first_percent else "psm"
                    order = [(PREFIX, a, low), (SUFFIX, high, b), (MIDDLE, low, high)]
                    if form == "spm":
                        order[:2] = order[1::-1]
                    edges = before[start[[a, low, high]]]
                    sizes = (int(edges[1] - edges[0]), int(edges[2] - edges[1]))
                place = 0
                for marker, begin, end in order:
                    for t in range(begin, max(end, begin + 1), piece_tokens):
                        last = min(t + piece_tokens, end)
                        pieces.append(marker + data[start[t]:start[last]])
                        rows.append(at + i)
                        places.append(place)
                        about.append((n, form, *sizes))
                        marker, place = b"", place + 1
            n, form, prefix, middle = zip(*about)
            kept = batch.select(["id", "text_key"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(places, pa.int32()), pa.array(pieces, pa.binary()), pa.array(n, pa.int64()), pa.array(form),
                 pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())], _PIECE_NAMES)

    return map_batches(docs, cut, f"id {id_type}, {_PIECE}")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 4_000_000, most_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; ``schema`` has one binary or text column named piece or output."""
    heavy = next(i for i, name in enumerate(schema.names) if name in ("piece", "output"))
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[heavy] or b"")
        if size > most_bytes or len(block) >= most_rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block, size = [], 0
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def fill_in_middle(docs: DataFrame, id_column: str, text_column: str, seed: str = "1", plain_percent: int = 10,
                   suffix_first_percent: int = 20, piece_tokens: int = 16_384, with_output: bool = True) -> DataFrame:
    """Each document in fill-in-the-middle form, with digests of the output and of the text restored from it.

    A document of n tokens is cut at two of its n + 1 token edges, drawn from the SHA-256 of ``<seed>:<id>``. Forms:
    ``psm`` is <P>prefix<S>suffix<M>middle, ``spm`` is <S>suffix<P>prefix<M>middle, for ``suffix_first_percent`` of those cut,
    and ``plain`` is the text itself: for ``plain_percent`` of the documents, for empty ones and for those that hold a marker.

    One row for each row of ``docs``: the id, n_tokens, form, prefix_chars and middle_chars (null if plain), output (null
    without ``with_output``, which spares tasks from holding a whole text), output_sha256 and restored_sha256. A null text
    counts as empty and a null id as an empty one. Rows with the same id and text are put together once and returned each
    time. Other columns of ``docs`` don't matter.
    """
    ship_package(docs.sparkSession)
    pieces = cut_pieces(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), seed, plain_percent,
                        suffix_first_percent, piece_tokens)
    placed_type, result_type = (T.StructType([pieces.schema["id"], *T.StructType.fromDDL(d)]) for d in (_PLACED, _RESULT))
    placed_schema, result_schema = to_arrow_schema(placed_type), to_arrow_schema(result_type)
    dealt = pieces.repartition("id", "text_key").sortWithinPartitions("id", "text_key", "place")

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest each output; hand on its pieces without markers, each with the section it belongs to, and a row about the document."""

        def rows() -> Iterator[tuple]:
            document = about = None
            for id_, key, place, piece, *facts in rows_of(batches):
                if (id_, key) != document:
                    if document is not None:
                        yield *document, -1, 0, *about, copies, digest.hexdigest(), b"".join(output)
                    document, about, copies, last, section = (id_, key), facts, 0, -1, 0
                    digest, output = hashlib.sha256(), []
                copies += place == 0
                if place == last:       # the same piece of a repeated row
                    continue
                last = place
                digest.update(piece)
                if with_output:
                    output.append(piece)
                if facts[1] != "plain" and piece[:3] in _SECTIONS:
                    section, piece = _SECTIONS[piece[:3]], piece[3:]
                yield *document, section, place, None, None, None, None, None, None, piece
            if document is not None:
                yield *document, -1, 0, *about, copies, digest.hexdigest(), b"".join(output)

        yield from in_batches(rows(), placed_schema)

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest each document's pieces in their first order; the row about the document comes before them."""

        def rows() -> Iterator[tuple]:
            about = None
            for id_, _, section, _, *facts, copies, sha, piece in rows_of(batches):
                if section == -1:
                    if about is not None:
                        yield from _repeated(about, digest)
                    about, digest = (id_, *facts, sha, piece.decode() if with_output else None, copies), hashlib.sha256()
                else:
                    digest.update(piece)
            if about is not None:
                yield from _repeated(about, digest)

        yield from in_batches(rows(), result_schema)

    placed = dealt.mapInArrow(put_together, placed_type).sortWithinPartitions("id", "text_key", "section", "place")
    return placed.mapInArrow(put_back, result_type).withColumnRenamed("id", id_column)


def _repeated(about: tuple, digest) -> Iterator[tuple]:
    *facts, output, copies = about
    for _ in range(copies):
        yield *facts, digest.hexdigest(), output
