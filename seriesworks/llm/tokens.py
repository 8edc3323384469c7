"""Token ids and token counts of whole texts under a public tokenizer file."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_PIECES = 200_000  # about 45 MB in each Python worker
# The split rule of byte-level BPE files, as the tokenizers library applies it.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Up to here, every Unicode version sorts characters into the same classes.
LAST_STABLE = "\u024f"
# A token never spans from a visible character to a following blank or line end.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


class _PieceIds(dict):
    """Ids of text pieces, each encoded once while it stays in the cache.

    ``prefix`` is put before every piece on encoding. With ``prefix`` " ", pieces
    whose ends could merge with the blank after them raise ValueError.
    """

    def __init__(self, encode: Callable[[str], list[int]], prefix: str = ""):
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, piece: str) -> bytes:
        if self.prefix and (not piece or piece[-1].isspace()):
            raise ValueError(piece)
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = np.array(self.encode(self.prefix + piece), "<u4").tobytes()
        return ids


def _byte_level_ranks(model: dict) -> dict[bytes, int] | None:
    """Bytes of each token by id, or None if ids don't follow the order of merges."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocab = model["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or any(c not in vocab for c in byte):
        return None
    last = max(merged)
    tokens = [t for t, i in vocab.items() if i <= last and all(c in byte for c in t)]
    return {bytes(byte[c] for c in t): vocab[t] for t in tokens}


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit integers.

    Ids are those of the file's own library: sentencepiece for ``.model``,
    tokenizers otherwise, without begin, end or other added tokens; special
    strings inside a text are treated as the library does by default. For plain
    byte-level BPE files, texts are cut at safe boundaries and repeated pieces
    are encoded once.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.array(pieces.encode(text), "<u4").tobytes()

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    splitter = spec.get("pre_tokenizer") or {}
    ranks = None
    if spec["model"].get("type") == "BPE" and not spec.get("normalizer") and plain.items() <= splitter.items():
        ranks = _byte_level_ranks(spec["model"])
    if ranks is None:
        return lambda text: np.array(whole(text), "<u4").tobytes()

    ordinary = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    piece_ids = lambda piece: ordinary(piece) if piece.isascii() or max(piece) <= LAST_STABLE else whole(piece)
    words, pieces = _PieceIds(piece_ids, " "), _PieceIds(piece_ids)
    added = [t["content"] for t in spec.get("added_tokens", [])]

    def encode(text: str) -> bytes:
        if any(t in text for t in added):
            return np.array(whole(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        try:
            if first and not first[-1].isspace():
                return pieces[first] + b"".join(map(words.__getitem__, rest))
        except ValueError:
            pass
        return b"".join(map(pieces.__getitem__, SAFE_BOUNDARY.split(text)))

    return encode


def spread_by_bytes(texts: DataFrame, tasks: int) -> DataFrame:
    """The rows dealt over ``tasks`` tasks that get about equal bytes of text.

    ``texts`` needs ``doc_id``, ``text`` and ``n_bytes``. Each partition deals its
    texts in order of size, so every task gets its share of long and short ones.
    """
    turn = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    dealt = texts.sortWithinPartitions("n_bytes", "doc_id", "text").withColumn("task", F.pmod(turn, F.lit(tasks)).cast("int"))
    return dealt.repartitionById(tasks, "task").drop("task")


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Token count of every text, for budgets and length filters.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Rows
    come back one for one, repeated ones too, as ``doc_id, n_bytes`` (UTF-8),
    ``n_tokens, over_limit``. A null text counts as empty: no bytes, no tokens.
    Texts are spread over the session's number of shuffle partitions by their bytes.
    Only lengths leave the Python workers.
    """

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_bytes": batch["n_bytes"],
                "n_tokens": [len(encode(t)) // 4 if t else 0 for t in batch["text"]],
            })

    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = spread_by_bytes(sized, tasks).mapInPandas(lengths, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the tokenizer file of TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
