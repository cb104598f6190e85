"""SentencePiece BPE encoding by backtracking, and decoding, without the library's encoder.

Byte-pair merging gives one token sequence per text, and a sequence is that one exactly if every
adjacent pair of tokens survives merging its joined characters again. The encoder therefore walks
the text with the longest token at each position (from one Aho-Corasick pass), keeps it if it is
compatible with the token before, else tries the next shorter one, and steps back when none fits.
A bit per position remembers where no continuation exists, so no position fails twice and the
work stays linear for texts without spaces.

The vocabulary's tokens hold the space sign only in front, so a text splits before each run of
spaces into parts that encode on their own; recent parts are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import groupby

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.batches import add_columns

SPACE = "▁"
NONE = float("-inf")
PART = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceCoder:
    """Encoder and decoder of one BPE model with byte fallback, identity normalisation and a leading space."""

    def __init__(self, model: bytes, remembered: int = 400_000):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        special = {i for i in range(size) if vocabulary.is_control(i) or vocabulary.is_unknown(i)}
        raw = {i for i in range(size) if vocabulary.is_byte(i)}
        names = [vocabulary.id_to_piece(i) for i in range(size)]
        self.ids = {names[i]: i for i in range(size) if i not in special | raw}
        self.score = {p: vocabulary.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or {*"".join(self.ids)} - self.ids.keys():
            raise ValueError("the model has tokens with inner spaces or characters without a token of their own")
        self.characters = {p for p in self.ids if len(p) == 1}
        self.byte_ids = {int(names[i][3:5], 16): i for i in raw}
        self.end = vocabulary.eos_id()
        text = [b"" if vocabulary.is_control(i) else " ⁇ ".encode() if vocabulary.is_unknown(i)
                else bytes([int(names[i][3:5], 16)]) if i in raw else names[i].replace(SPACE, " ").encode()
                for i in range(size)]
        self.bytes_of = text
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None) for p in self.ids}
        self.longest = ahocorasick.Automaton()
        for p in self.ids:
            self.longest.add_word(p, len(p) - 1)
        self.longest.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}
        self.remembered = remembered

    def merged(self, text: str) -> list[str]:
        """Plain byte-pair merging of a short string: the best-scored pair first, the left one of equals."""
        out, score = list(text), self.score.get
        scores = [score(a + b, NONE) for a, b in zip(out, out[1:])]
        while scores and (best := max(scores)) > NONE:
            at = scores.index(best)
            out[at:at + 2] = [out[at] + out[at + 1]]
            del scores[at]
            if at < len(scores):
                scores[at] = score(out[at] + out[at + 1], NONE)
            if at:
                scores[at - 1] = score(out[at - 1] + out[at], NONE)
        return out

    def compatible(self, before: str, token: str) -> bool:
        """Whether merging the joined characters gives just these two tokens again."""
        key = (before, token)
        if (known := self.pairs.get(key)) is None:
            if len(self.pairs) >= 3 * self.remembered:
                self.pairs.clear()
            known = self.pairs[key] = self.merged(before + token) == [t for t in key if t]
        return known

    def tokens(self, text: str) -> list[str]:
        """Tokens of a text whose characters all have tokens."""
        size = len(text)
        reach = [0] * size  # the longest token from each position, less one; a later end is a longer one
        for end, more in self.longest.iter(text):
            reach[end - more] = more
        failed = bytearray(size + 1)  # 1: no valid continuation from here
        out: list[str] = []
        known, shorter = self.pairs.get, self.shorter
        at, before, token = 0, "", text[:reach[0] + 1] if text else None
        while at < size:
            if token is None:
                failed[at] = 1
                token = shorter[back := out.pop()]
                before = out[-1] if out else ""
                at -= len(back)
                continue
            after = at + len(token)
            if not failed[after]:
                if (fits := known((before, token))) is None:
                    fits = self.compatible(before, token)
                if fits:
                    out.append(token)
                    at, before = after, token
                    token = text[at:at + reach[at] + 1] if at < size else None
                    continue
            token = shorter[token]
        return out

    def _part(self, part: str) -> bytes:
        if self.characters.issuperset(part):
            return array("i", map(self.ids.__getitem__, self.tokens(part))).tobytes()
        ids = []
        for known, run in groupby(part, self.characters.__contains__):
            run = "".join(run)
            ids += [self.ids[t] for t in self.tokens(run)] if known else [self.byte_ids[b] for b in run.encode("utf-8")]
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text with the end id; null counts as empty."""
        found, known = [], self.parts.get
        for part in PART.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            if (ids := known(part)) is None:
                ids = self._part(part)
                if len(part) <= 64:
                    if len(self.parts) >= self.remembered:
                        self.parts.clear()
                    self.parts[part] = ids
            found.append(ids)
        return np.frombuffer(b"".join([*found, np.int32(self.end).tobytes()]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, without the space that encoding puts in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Adds ``ids`` (token ids with the end id) and ``decoded`` (their text) to documents (``text``, any others).

    The model file is read once here and travels with the tasks. Null and empty texts give the end
    id alone and an empty text. Rows are coded on their own; columns named alike are replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def coder():
        c = PieceCoder(model)

        def row(text):
            ids = c.encode(text)
            return ids, c.decode(ids)

        return row

    return add_columns(docs, "ids array<int>, decoded string", coder)


def token_digests(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    coded = encode_documents(docs.select("doc_id", "text"), model_path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
