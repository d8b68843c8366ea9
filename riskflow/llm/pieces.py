"""Byte-pair encoding with a SentencePiece vocabulary, in time linear in the text.

For every prefix of a text the last token of its encoding is unique, so the encoder keeps one token per prefix. An
Aho-Corasick automaton lists the vocabulary pieces that end at a position; the one that is compatible with the last
token of the prefix before it is stored. The ids are then read off backwards.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
CACHED_CHUNKS, CACHED_LENGTH = 800_000, 48


def merge(text: str, ranks: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Byte-pair merges carried out one by one, best rank first, then leftmost; also the parts of the last merge."""
    parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
    queue, last = [], None

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(parts) and (rank := ranks.get(parts[i] + parts[after[i]])) is not None:
            heapq.heappush(queue, (rank, i, parts[i], parts[after[i]]))

    for i in range(len(parts) - 1):
        offer(i)
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i] if parts[i] == left else len(parts)
        if not left or j >= len(parts) or parts[j] != right:
            continue
        parts[i], parts[j], after[i], last = left + right, "", after[j], (left, right)
        if after[i] < len(parts):
            before[after[i]] = i
        offer(before[i])
        offer(i)
    return [p for p in parts if p], last


class Vocabulary:
    """The tables of a SentencePiece byte-pair model that the encoder needs; built once and sent to the executors."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ranks = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.surfaces = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        #: For each piece that encodes to itself: the parts of its last merge and when that merge takes place.
        self.splits: dict[str, tuple[str, str, float]] = {}
        for piece in sorted(self.ids, key=len):
            if len(piece) == 1:
                self.splits[piece] = ("", "", -1.0)
            elif piece.strip(SPACE):
                whole, last = merge(piece, self.ranks)
                if len(whole) == 1:
                    self.splits[piece] = (*last, max(self.ranks[piece], *(self.splits[p][2] for p in last)))
        if any(SPACE in piece[1:] and piece.strip(SPACE) for piece in self.ids):
            raise ValueError("pieces that reach across white space are not supported")
        self.breaks = "" if any("\n" in piece for piece in self.ids) else "\n"


class Borders(dict):
    """Whether two neighbouring tokens stay apart, worked out when first asked for; "" stands for no token.

    Merges are undone from the latest to the earliest on both sides of the border. The tokens join if, at some stage,
    the two symbols at the border would have merged before the merge that was just undone.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.v = vocabulary

    def __missing__(self, pair: tuple[str, str]) -> bool:
        (a, b), splits, ranks, limit, ahead = pair, self.v.splits, self.v.ranks, float("inf"), False
        apart = True
        while a and b and apart:
            rank = ranks.get(a + b, float("inf"))
            apart = not (rank < limit or ahead and rank == limit)
            if splits[a][2] > splits[b][2]:  # of equal merges the left one comes first
                a, limit, ahead = splits[a][1], splits[a][2], False
            else:
                b, limit, ahead = splits[b][0], splits[b][2], True
        self[pair] = apart
        return apart


class Chunks(dict):
    """Ids, written with commas, of runs of spaces with the characters that follow them; short ones are remembered."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.v = vocabulary
        self.written = {piece: str(i) for piece, i in vocabulary.ids.items()}
        self.borders = Borders(vocabulary)
        self.automaton = ahocorasick.Automaton()
        for piece in vocabulary.splits:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def last_tokens(self, text: str) -> list[str]:
        """The last token of every prefix of a text without inner spaces; "" where a character has no piece."""
        last, borders = [""] * (len(text) + 1), self.borders
        for end, piece in self.automaton.iter(text):
            if not last[end + 1] and borders[last[end + 1 - len(piece)], piece]:
                last[end + 1] = piece
        return last

    def tokens(self, text: str) -> list[str]:
        """Written ids of a text without inner spaces, recovered backwards from its last tokens."""
        last, at, found = self.last_tokens(text), len(text), []
        while at:
            if piece := last[at]:
                found.append(self.written[piece])
                at -= len(piece)
            else:
                at -= 1
                found += [str(self.v.bytes[b]) for b in reversed(text[at].encode())]
        return found[::-1]

    def __missing__(self, text: str) -> str:
        word = text.lstrip(SPACE)
        spaces = len(text) - len(word)
        found = self.tokens(SPACE * (spaces > 0) + word)
        if spaces > 1:  # the last space belongs to the word if it merges with it, else to the other spaces
            alone = found[0] == self.written[SPACE]
            run, _ = merge(SPACE * (spaces - 1 + alone), self.v.ranks)
            found = [self.written[piece] for piece in run] + found[alone:]
        known = ",".join(found)
        if len(text) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[text] = known
        return known


class Encoder:
    """Encodes and decodes whole texts; the chunks between spaces are independent of each other."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.chunks = Chunks(vocabulary)
        self.surfaces = {str(i): surface for i, surface in vocabulary.surfaces.items()}
        stop = vocabulary.breaks
        self.cut = re.compile(f"{SPACE}+[^{SPACE}{stop}]*|[^{SPACE}{stop}]+" + (f"|{stop}" if stop else ""))

    def encode(self, text: str) -> str:
        """Ids of a text in decimal, joined by commas."""
        return ",".join(map(self.chunks.__getitem__, self.cut.findall(SPACE + text.replace(" ", SPACE)))) if text else ""

    def decode(self, ids: str) -> str:
        """The text of such ids, without the space that encoding puts in front."""
        return b"".join(map(self.surfaces.__getitem__, ids.split(","))).removeprefix(b" ").decode("utf-8", "replace") if ids else ""


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """All columns of the documents plus token_ids, an array of the ids of the whole text, without begin or end ids.

    A null or empty text has no ids; a column token_ids of the input is replaced; repeated rows are encoded one by one.
    """
    vocabulary = Vocabulary(path or model_path())

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for batch in texts:
            yield pd.Series([[int(i) for i in encoder.encode(text or "").split(",") if i] for text in batch])

    return docs.withColumn("token_ids", ids(F.col("text").cast("string")))


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """All columns plus decoded_text, the text of token_ids; null ids give an empty text."""
    vocabulary = Vocabulary(path or model_path())

    @F.pandas_udf("string")
    def text(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for batch in ids:
            yield pd.Series([encoder.decode("" if row is None else ",".join(map(str, row))) for row in batch])

    return encoded.withColumn("decoded_text", text("token_ids"))


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """One row per document: its number of tokens and digests of its ids and of the text decoded from them."""
    vocabulary = Vocabulary(path or model_path())

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text)
                n_tokens = ids.count(",") + 1 if ids else 0
                rows.append((n_tokens, sha256(ids.encode()).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest()))
            found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=batch.index)
            yield pd.concat([batch[["doc_id"]].astype("Int64"), found], axis=1)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(digest, SCHEMA)
