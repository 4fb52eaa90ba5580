"""Token counts of whole texts under a byte-pair vocabulary, by the whole-token shortcut.

Most words of a text are single entries of the vocabulary.  Before the job starts, every
vocabulary string is encoded alone, and those that come out as exactly one token are
kept with the count 1.  A text is then cut into the tokenizer's pre-tokens; kept ones
are counted by a look-up, and the merge rules run only for the rest, once for each
distinct pre-token that a worker meets.
"""

import json
import os
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollsight.llm.words import chunks

REMEMBERED = 400_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Strings that the tokenizer encodes as exactly one token and one pre-token when they stand alone."""
    names = sorted({tokenizer.decode([i]).strip() for i in range(tokenizer.get_vocab_size(with_added_tokens=False))} - {""})
    pattern = _split_pattern(tokenizer)
    encoded = tokenizer.encode_batch(names, add_special_tokens=False)
    return [n for n, e in zip(names, encoded) if len(e) == 1 and pattern.findall(n) == [n]]


def _split_pattern(tokenizer: Tokenizer) -> regex.Pattern:
    """The pattern whose matches are the pre-tokens."""
    steps = json.loads(tokenizer.to_str())["pre_tokenizer"]
    steps = steps.get("pretokenizers", [steps])
    split = steps[0]
    if split["type"] != "Split" or not split["invert"] or split["behavior"] != "Removed" or any(s["type"] != "ByteLevel" or s["use_regex"] for s in steps[1:]):
        raise ValueError("the tokenizer must cut texts by one pattern whose matches are the pre-tokens")
    return regex.compile(split["pattern"]["Regex"])


class TokenCounter:
    """Counts tokens as ``tokenizer`` does, encoding only pre-tokens that are not known yet."""

    def __init__(self, model: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)
        self.pattern = _split_pattern(self.tokenizer)
        added = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # White space and controls on which pattern engines differ go to the tokenizer as well.
        self.special = regex.compile("|".join([*added, r"[\x1c-\x1f\x85᠎​]"]))

    def pieces(self, text: str) -> list[str]:
        """Pre-tokens of a text."""
        if text.isascii():
            return self.pattern.findall(text.lower())
        return self.pattern.findall(self.tokenizer.normalizer.normalize_str(text))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text (null: 0)."""
        plain = [self.pieces(t) if t and not self.special.search(t) else [] for t in texts]
        new = list(set().union(*plain) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.whole)
            new = list(set().union(*plain) - self.known.keys())
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        look = self.known.__getitem__
        return [len(self.tokenizer.encode(t, add_special_tokens=False)) if t and not p and self.special.search(t) else sum(map(look, p)) for t, p in zip(texts, plain)]


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of ``text`` (long; null or empty: 0), as the tokenizer in ``tokenizer_file`` encodes it.

    Begin, end and added tokens are left out; strings of special tokens inside a text count as
    the tokenizer treats them by default.  Texts are never truncated.  The file is read where the
    job is started and must be in lower case with one split pattern (see ``_split_pattern``).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    whole = whole_tokens(Tokenizer.from_str(model))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        counter = TokenCounter(model, whole)
        for texts in batches:
            yield pa.array(np.concatenate([counter.count(part.to_pylist()) for _, part in chunks(texts)] or [[]]), pa.int64())

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns of these names are replaced; every other column and row stays, repeated rows included.
    """
    counted = docs.withColumn("n_tokens", token_count(F.col("text"), tokenizer_file))
    return counted.withColumn("n_bytes", F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long"))).withColumn("over_limit", F.col("n_tokens") > limit)
