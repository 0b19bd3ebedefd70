"""Fill-in-the-middle training texts: a text's middle lines moved to its end, and back.

Where a text may be cut is given by the rank of a line's end. A rank index stores all these
places compactly: straight pieces from rank to byte offset, and for each rank how far the
place lies from its piece, in one byte. A cut is predicted from the piece and then corrected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.stored import per_batch
from lendscope.llm.words import Texts, texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class RankIndex:
    """Increasing offsets by rank, as straight pieces with residuals of one byte.

    Pieces begin at the ranks in ``firsts``, and are halved until no offset is more than 127 away.
    """

    def __init__(self, offsets: np.ndarray, firsts: np.ndarray):
        self.pieces, self.size = firsts, len(offsets)
        while True:
            lasts = np.append(self.pieces[1:], self.size) - 1
            self.starts, self.rises = offsets[self.pieces], offsets[lasts] - offsets[self.pieces]
            self.runs = np.maximum(1, lasts - self.pieces)
            residuals = offsets - self.predict(np.arange(self.size))
            far = np.maximum.reduceat(np.abs(residuals), self.pieces) > 127
            if not far.any():
                break
            self.pieces = np.sort(np.append(self.pieces, (self.pieces[far] + lasts[far] + 1) // 2))
        self.residuals = residuals.astype(np.int8)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Offsets on the pieces, at most 127 from the true ones."""
        piece = np.searchsorted(self.pieces, ranks, "right") - 1
        return self.starts[piece] + (ranks - self.pieces[piece]) * self.rises[piece] // self.runs[piece]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self.predict(ranks) + self.residuals[ranks]


def line_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins and each of its lines ends, and the rank at which each text's places begin."""
    ends = np.flatnonzero(texts.data == 0x0A) + 1
    # A last line without a line break ends with its text.
    open_ends = texts.offsets[1:][(np.diff(texts.offsets) > 0) & (texts.data[texts.offsets[1:] - 1] != 0x0A)] if len(texts.data) else ends
    ends = np.sort(np.append(ends, open_ends))
    owner = np.searchsorted(texts.offsets, ends, "left") - 1
    # Of equal offsets, the last belongs to the text that isn't empty.
    counts = np.bincount(owner, minlength=len(texts))
    firsts = np.append(0, np.cumsum(counts + 1))[:-1]
    places = np.empty(len(ends) + len(texts), np.int64)
    begins = np.zeros(len(places), bool)
    begins[firsts] = True
    places[begins], places[~begins] = texts.offsets[:-1], ends
    return places, firsts


def _moved(middle_percent: int, suffix_first_percent: int):
    def move(batch: pa.RecordBatch) -> pa.RecordBatch:
        numbers = np.stack([batch.column(f"h{k}").to_numpy() for k in (1, 2, 3, 4)])
        lines, forms, outputs, sizes = [], [], [], []
        for texts in texts_of(batch.column("text")):
            places, firsts = line_ends(texts)
            index = RankIndex(places, firsts)
            n = np.diff(np.append(firsts, len(places))) - 1
            h1, h2, h3, h4 = numbers[:, texts.first : texts.first + len(texts)]
            one, two = h1 % (n + 1), h2 % (n + 1)
            cuts = np.stack([texts.offsets[:-1], index[firsts + np.minimum(one, two)], index[firsts + np.maximum(one, two)], texts.offsets[1:]], axis=1)
            characters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))[cuts]
            data = texts.data.tobytes()
            for i, (a, b, c, d) in enumerate(cuts.tolist()):
                text = data[a:d]
                if not text or h3[i] % 100 >= middle_percent or b"<P>" in text or b"<S>" in text or b"<M>" in text:
                    forms.append("plain")
                    outputs.append(text)
                elif h4[i] % 100 < suffix_first_percent:
                    forms.append("spm")
                    outputs.append(b"<S>%b<P>%b<M>%b" % (data[c:d], data[a:b], data[b:c]))
                else:
                    forms.append("psm")
                    outputs.append(b"<P>%b<S>%b<M>%b" % (data[a:b], data[c:d], data[b:c]))
            lines.append(n)
            sizes.append(np.diff(characters[:, :3], axis=1))
        sizes, plain = np.concatenate(sizes), np.array(forms) == "plain"
        columns = [np.concatenate(lines), forms, pa.array(sizes[:, 0], mask=plain), pa.array(sizes[:, 1], mask=plain), pa.array(outputs, pa.binary())]
        return pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns)], names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return move


def move_middles(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7, middle_percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """Cut each text at two line ends and move what lies between them to its end.

    Returns the id, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), or ``plain``
    for a text left as it is: an empty or null one, one that holds a marker, or one that isn't
    among the ``middle_percent``. Cuts and form follow from the seed and the id alone, so
    repeated rows get equal results, and rows without an id are cut alike.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    numbers = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"), *numbers)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output binary"
    moved = rows.mapInArrow(per_batch(_moved(middle_percent, suffix_first_percent)), schema)
    return moved.withColumnRenamed("id", id_column).withColumn("output", F.col("output").cast("string"))


def restored_text(form: Column, output: Column) -> Column:
    """The text that an output of :func:`move_middles` was made from."""
    between = lambda a, b: F.substring_index(F.substring_index(output, a, -1), b, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
