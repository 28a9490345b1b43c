"""Packing tokenised documents into sequences by vector best-fit."""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, islice, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.stored import stored

REMEMBERED = 500_000  # words a task remembers the ids of
TOGETHER = 100  # texts whose new words are looked up at once
GROUP_PIECES = 8_000  # pieces that are packed together


class WordIds(dict):
    """Token ids by word, as bytes.

    Serves files of byte-level pair encodings with word ends, in which white
    space never joins or changes tokens, so a text's ids are those of its words
    in turn.  Their merges are run by ``tiktoken``, for which a zero byte stands
    for the word end; it gives the same ids in a fraction of the time."""

    def __init__(self, file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as f:
            model = json.load(f)
        self.parts = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        end = model["model"]["end_of_word_suffix"]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end): i
                 for token, i in model["model"]["vocab"].items()}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for token, i in ranks.items() if token.endswith(b"\0")]] = True
        # Zero is taken, the separators are white space to Python alone, and special tokens may hold any text.
        self.unusual = [*"\0\x1c\x1d\x1e\x1f", *(t["content"] for t in model["added_tokens"])]

    def _parts(self, word: str) -> list[str]:
        # A final sigma is lowered like any other.
        lower = (word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")).lower()
        return [lower] if lower.isascii() and lower.isalpha() else self.parts.findall(lower)

    def learn(self, words: list[str]) -> None:
        """Find the ids of new words, all in one go."""
        parts = [self._parts(w) for w in words]
        ids = np.array(self.merges.encode_ordinary("".join(f"{p}\0" for of in parts for p in of)), "<u4")
        ends = np.append(0, np.flatnonzero(self.ends[ids]) + 1)[np.cumsum([0, *map(len, parts)])] * 4
        raw = ids.tobytes()
        self.update(zip(words, [raw[i:j] for i, j in pairwise(ends.tolist())], strict=True))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text.

        Frequent words come up early, so when there are too many, the latest
        are forgotten."""
        for some in batched(texts, TOGETHER):
            if len(self) > REMEMBERED:
                for word in list(islice(self, REMEMBERED // 2, None)):
                    del self[word]
            split = [None if any(c in t for c in self.unusual) else t.split() for t in some]
            found = [[*map(self.get, words)] if words else words for words in split]
            gaps = [[w for w, i in zip(words, ids, strict=True) if i is None] if ids and None in ids else None
                    for words, ids in zip(split, found, strict=True)]
            if any(gaps):
                self.learn(sorted({w for words in gaps if words for w in words}))
            for text, words, ids, new in zip(some, split, found, gaps, strict=True):
                if words is None:
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
                else:
                    yield np.frombuffer(b"".join(map(self.__getitem__, words) if new else ids), "<u4")


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters are themselves, the others follow from U+0100 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _word_ids(file: str) -> WordIds:
    """Kept from task to task: most of the work is the first sight of a word."""
    return WordIds(file)


def token_pieces(df: DataFrame, text: Column, keep: list[str], tokenizer: str, max_tokens: int, end_id: int = 0) -> DataFrame:
    """One row per piece of each document: own (the columns ``keep``), piece, start, length, ids_crc32.

    A document is the ids of its text and ``end_id``; null text is empty.
    Only documents longer than ``max_tokens`` are cut.  ``tokenizer`` is a
    tokenizer file on this machine, sent to the executors."""
    name = tokenizer.rsplit("/", 1)[-1]
    df.sparkSession.sparkContext.addFile(tokenizer)

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _word_ids(SparkFiles.get(name))
        for texts in batches:
            found = []
            for ids in words.encode([t or "" for t in texts]):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                found.append([(i, s, min(max_tokens, len(ids) - s), zlib.crc32(ids[s:s + max_tokens].tobytes()))
                              for i, s in enumerate(range(0, len(ids), max_tokens))])
            yield pd.Series(found)

    own = F.struct(*keep).alias("own")
    return df.select(own, pieces(text).alias("found")).select("own", F.inline("found"))


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The bin of each piece, longest first.

    A piece needs tokens, a document's place and attention cost (its length
    squared).  Of the open bins with room for all three it takes the one whose
    left-over capacity would have the smallest weighted norm."""
    order = np.argsort(-lengths, kind="stable")
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1) / capacity
    scale = np.sqrt(weights)
    bins = np.empty(len(lengths), np.int64)
    left = np.empty((len(lengths), 3))  # of the bins that can still take a piece
    names = np.empty(len(lengths), np.int64)
    used = opened = 0
    slack = 1e-9
    for n, i in enumerate(order):
        need = needs[i]
        rest = left[:used] - need
        norm = np.where((rest >= -slack).all(axis=1), ((rest * scale) ** 2).sum(axis=1), np.inf)
        at = int(norm.argmin()) if used else -1
        if at < 0 or norm[at] == np.inf:
            at, used = used, used + 1
            left[at], names[at] = 1.0, opened
            opened += 1
        left[at] -= need
        bins[i] = names[at]
        if n % 64 == 63:  # pieces get shorter: drop bins too full for the shortest
            room = (left[:used] >= needs[order[-1]] - slack).all(axis=1)
            kept = int(room.sum())
            left[:kept], names[:kept] = left[:used][room], names[:used][room]
            used = kept
    return bins


def pack(df: DataFrame, text: Column, tokenizer: str, max_tokens: int = 2048,
         max_documents: int | None = None, max_attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
         keep: list[str] | None = None) -> DataFrame:
    """Pack documents into sequences of at most ``max_tokens`` tokens.

    Returns the columns ``keep`` (default: all) with piece, start, length,
    ids_crc32, sequence_id and offset, one row per piece.  A sequence also holds at most ``max_documents`` pieces and
    ``max_attention`` attention cost, the sum of squared lengths; by default
    these are the most that the token limit allows, so they only steer.
    ``weights`` are those of tokens, places and attention in the choice.

    Pieces are dealt by hash into groups of about ``GROUP_PIECES``.  Each is
    packed on its own, which costs about one half-empty sequence a group.
    Null text is an empty document; repeated rows are packed each; an empty
    table gives an empty result.  Columns with the added names are replaced."""
    added = ("piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    pieces = stored(
        token_pieces(df, text, [c for c in keep or df.columns if c not in added], tokenizer, max_tokens)
        .withColumn("n", F.monotonically_increasing_id()), "pieces")
    groups = 1 + pieces.count() // GROUP_PIECES
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2], float)

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("n", ignore_index=True)
        pdf["bin"] = best_fit(pdf.length.to_numpy(), capacity, np.array(weights))
        pdf["offset"] = pdf.groupby("bin").length.cumsum() - pdf.length
        return pdf[["n", "group", "bin", "offset"]]

    placed = (pieces.select("n", "length", F.pmod(F.xxhash64("n", F.lit("pack")), F.lit(groups)).alias("group"))
              .groupBy("group").applyInPandas(place, "n long, group long, bin long, offset long"))
    return (pieces.join(placed, "n")
            .select("own.*", "piece", "start", "length", "ids_crc32",
                    (F.shiftleft("group", 32) + F.col("bin")).alias("sequence_id"), "offset"))
