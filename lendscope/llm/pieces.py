"""Exact byte-pair encoding into subword pieces, and decoding, by backtracking.

A merge-type tokenizer joins neighbouring pieces, best rank first, until nothing can
be joined. Its result is the only sequence of pieces in which every two neighbours,
joined and encoded alone, give those same two pieces again. So a word can be encoded
from left to right: take the longest piece that fits, check it against the piece
before, and step back when no piece fits. Places from which no way leads on are kept
in a bit field, so none is tried twice.

An Aho-Corasick automaton tells how far pieces reach from a place. Texts are cut where
no piece crosses: before spaces, at line feeds, and between letters and other
characters. Such runs repeat, so each task keeps the encoding of recent ones.
"""

from __future__ import annotations

import re
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from lendscope.llm.stored import KEPT, per_batch, text_rows

SPACE = "▁"
NORMAL, BYTE = 1, 6

#: Words whose encoding a task keeps; when there are more, it starts afresh.
KEPT_WORDS = 200_000


class PieceModel:
    """The pieces and ranks of a merge-type model with byte fallback, and encoding by them."""

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto()
        model.ParseFromString(serialized)
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("a merge-type model with byte fallback is needed")
        if rules.name != "identity" or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("a model that leaves texts unchanged is needed")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.names = [piece.piece for piece in model.pieces]
        self.scores = {piece.piece: piece.score for piece in model.pieces if piece.type == NORMAL}
        self.ids = {piece.piece: i for i, piece in enumerate(model.pieces) if piece.type == NORMAL}
        self.bytes = {int(piece.piece[3:5], 16): i for i, piece in enumerate(model.pieces) if piece.type == BYTE}
        self.byte_of = {i: value for value, i in self.bytes.items()}
        if any(SPACE in name.lstrip(SPACE) or name.startswith(SPACE * 2) and name.strip(SPACE) for name in self.ids):
            raise ValueError("pieces may have one space before a word, or be all spaces")
        self.fitting: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[tuple[int, ...], str]] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds how far pieces reach from a place, apart from runs of spaces and pieces that merging never makes."""
        automaton = ahocorasick.Automaton()
        for name in self.ids:
            if len(name) == 1 or name in self.halves:
                automaton.add_word(name, len(name))
        automaton.make_automaton()
        return automaton

    @cached_property
    def runs(self) -> re.Pattern:
        """Cuts a text into runs that no piece crosses.

        Letters with the spaces before them, a line feed, or other characters with the spaces
        before them. If the model has pieces across such borders, only spaces begin a new run.
        """
        letters = sorted({c for name in self.ids for c in name if c.isalpha()})
        own = "".join(map(re.escape, letters))
        runs = re.compile(f"{SPACE}*[{own}]+|\n|{SPACE}*[^{own}{SPACE}\n]+|{SPACE}+")
        if all(runs.fullmatch(name) for name in self.ids):
            return runs
        return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merge(self, symbols: list[str], down_to: int = 1) -> list[str]:
        """Join neighbours, best score and then leftmost first, until none can be joined or few enough are left."""
        while len(symbols) > down_to:
            best = max(
                ((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores),
                default=None,
            )
            if best is None:
                break
            i = -best[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    @cached_property
    def halves(self) -> dict[str, tuple[str, str]]:
        """The two pieces whose joining made each longer piece, for all that merging makes."""
        made = {}
        for name in self.ids:
            if len(name) > 1 and not name.startswith(SPACE * 2):
                parts = self.merge(list(name), down_to=2)
                if len(parts) == 2:
                    made[name] = (parts[0], parts[1])
        return made

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbours stay as they are when their characters are merged anew."""
        if len(self.fitting) >= KEPT_WORDS:
            self.fitting.clear()
        found = self.fitting[left, right] = self.merge_again(left, right)
        return found

    def merge_again(self, left: str, right: str) -> bool:
        """Undo the merges next to the border of two pieces, the latest first.

        The border holds if at no time the two pieces beside it could be joined sooner
        than the merge undone last. Of equal merges the left one comes first.
        """
        scores, halves = self.scores, self.halves
        sooner, also_equal = -float("inf"), False
        while True:
            across = scores.get(left + right)
            if across is not None and (across > sooner or also_equal and across == sooner):
                return False
            from_left, from_right = left in halves, right in halves
            if not from_left and not from_right:
                return True
            if from_left and (not from_right or scores[left] < scores[right]):
                sooner, also_equal, left = scores[left], False, halves[left][1]
            else:
                sooner, also_equal, right = scores[right], True, halves[right][0]

    def split(self, word: str) -> list[str]:
        """The pieces of a string without runs of spaces; characters that no piece has stand alone."""
        made, reach, fitting, longest = self.halves, self.automaton.longest_prefix, self.fitting, self.longest_piece
        if word in made:
            return [word]
        pieces: list[str] = []
        failed, at = 0, 0
        end = max(reach(word[:longest]), 1)
        while True:
            while end > at:
                piece = word[at:end]
                if (piece in made or end == at + 1) and not failed >> end & 1:
                    if not pieces:
                        break
                    pair = (pieces[-1], piece)
                    fits = fitting.get(pair)
                    if fits or fits is None and self.fits(*pair):
                        break
                end -= 1
            if end == at:
                failed |= 1 << at
                at -= len(pieces[-1])
                end = at + len(pieces.pop()) - 1
                continue
            pieces.append(piece)
            at = end
            if at == len(word):
                return pieces
            end = at + max(reach(word[at : at + longest]), 1)

    def encode_run(self, spaces: int, word: str) -> list[int]:
        """The ids of some spaces and the word behind them.

        Runs of spaces have the lowest rank of all: what a word leaves of them is joined last, from the left.
        """
        pieces = self.split(SPACE * (spaces > 0) + word) if word else []
        rest = spaces - (spaces > 0 and bool(word))
        if rest and pieces and pieces[0] == SPACE:
            pieces, rest = pieces[1:], rest + 1
        ids: list[int] = []
        while rest:
            run = next(n for n in range(min(rest, self.longest_run), 0, -1) if SPACE * n in self.ids)
            ids.append(self.ids[SPACE * run])
            rest -= run
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[value] for value in piece.encode())
        return ids

    @cached_property
    def longest_piece(self) -> int:
        return max(map(len, self.halves), default=1)

    @cached_property
    def longest_run(self) -> int:
        return max(len(name) for name in self.ids if not name.strip(SPACE))

    def plain(self, ids: list[int] | tuple[int, ...]) -> str:
        """The text of some ids, with every space; bytes that are no UTF-8 become U+FFFD."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.names[i] for i in ids]).replace(SPACE, " ")
        out = bytearray()
        for i in ids:
            out += bytes([self.byte_of[i]]) if i in self.byte_of else self.names[i].replace(SPACE, " ").encode()
        return out.decode("utf-8", "replace")

    def decode(self, ids: list[int]) -> str:
        """The text that gave ``ids``."""
        text = self.plain(ids)
        return text[1:] if self.prefix and text.startswith(" ") else text

    def look_up(self, run: str) -> tuple[tuple[int, ...], str]:
        """Ids and decoded text of a run: spaces, then characters without a space."""
        found = self.known.get(run)
        if found is None:
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            word = run.lstrip(SPACE)
            ids = tuple(self.encode_run(len(run) - len(word), word))
            found = self.known[run] = (ids, self.plain(ids))
        return found

    def encode(self, text: str) -> tuple[list[int], str]:
        """The ids of a text, and the text that they decode to."""
        if not text:
            return [], ""
        text = self.prefix + text.replace(" ", SPACE)
        runs = self.runs.findall(text)
        known = self.known
        found = [known.get(run) or self.look_up(run) for run in runs]
        decoded = "".join([x[1] for x in found])
        return list(chain.from_iterable([x[0] for x in found])), decoded[1:] if self.prefix else decoded


def _model(name: str) -> PieceModel:
    """The task's copy of a model file that the session has handed to all executors."""
    if name not in KEPT:
        with open(SparkFiles.get(name), "rb") as file:
            KEPT[name] = PieceModel(file.read())
    return KEPT[name]


def encode_pieces(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again: the id column, ``ids`` and ``decoded``.

    ``ids`` has no begin or end marks. A null text reads as empty, with no ids and an empty
    ``decoded``. Each row stands for itself, so null ids and repeated rows stay as they are.
    """
    documents.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = _model(name)
        ids, sizes, decoded = [], [0], []
        for text in batch.column("text"):
            found, plain = model.encode((text.as_py() or b"").decode("utf-8", "replace"))
            ids.append(np.array(found, np.int32))
            sizes.append(len(found))
            decoded.append(plain)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(ids)))
        return pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(decoded, pa.string())], names=["id", "ids", "decoded"])

    rows = text_rows(documents, id_column, text_column)
    found = rows.mapInArrow(per_batch(encode, keep=name), f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")
    return found.withColumnRenamed("id", id_column)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Digests of :func:`encode_pieces` rows: number of ids, and SHA-256 of the ids and of the decoded text."""
    return encoded.select(
        *(c for c in encoded.columns if c not in ("ids", "decoded")),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
