"""Encoding with the tokenizers library, each distinct piece of text once per worker.

Byte-pair merges never cross the boundaries that a tokenizer's splitting rule sets, and
for the common rules every run of white space is such a boundary. Text can then be cut there
and the ids of its pieces put together. Most pieces of a corpus repeat, so a table of
pieces saves nearly all calls of the library. Tokenizers with any other rule, and texts
that contain a special string, are encoded whole.
"""

from __future__ import annotations

import array
import functools
import json
import os
import re
import sys
from dataclasses import dataclass

# White space as the tokenizers library matches it (the Unicode property White_Space).
SPACES = "\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WITH_SPACE = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
WITHOUT_SPACE = re.compile(f"[^{SPACES}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, which jobs broadcast so that workers need no file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load(tokenizer_json: str):
    """The tokenizer, set to encode whole texts without padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cutting_rule(tokenizer_json: str) -> re.Pattern | None:
    """The pattern whose matches can be encoded on their own, or None if there is none."""
    settings = json.loads(tokenizer_json)
    steps = settings["pre_tokenizer"] or {}
    steps = steps.get("pretokenizers", [steps])
    first = steps[0]
    if first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"]:
        return WITH_SPACE if settings["normalizer"] is None else None
    drops_space = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
    pattern = first.get("pattern", {}).get("Regex", "")
    if drops_space and r"[^\s" in pattern and r"\s" not in pattern.replace(r"[^\s", ""):
        return WITHOUT_SPACE
    return None


class PieceTable(dict):
    """What each piece of text encodes to, filled as pieces appear.

    A full table keeps what it has (frequent pieces come early) and encodes other
    pieces anew each time, so its size is bounded and its answers never change.
    """

    def __init__(self, tokenizer, value, known=(), limit: int = 800_000):
        super().__init__(known)
        self.tokenizer, self.value, self.limit = tokenizer, value, limit

    def __missing__(self, piece: str):
        found = self.value(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) < self.limit:
            self[piece] = found
        return found


def little_endian(ids: list[int]) -> bytes:
    """Token ids as unsigned 32-bit little-endian integers."""
    packed = array.array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def encoder(tokenizer_json: str):
    """A function from text to its ids as bytes, with a table of pieces of its own."""
    tokenizer = load(tokenizer_json)
    rule = cutting_rule(tokenizer_json)
    special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    table = PieceTable(tokenizer, little_endian)

    def encode(text: str) -> bytes:
        if rule is None or any(s in text for s in special):
            return little_endian(tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(table.__getitem__, rule.findall(text)))

    return encode


@dataclass
class SharedTokenizer:
    """A tokenizer as jobs broadcast it.

    Each worker process makes one encoder on first use. Its table of pieces goes with the broadcast,
    when the worker turns to other work, and takes no memory from later jobs.
    """

    tokenizer_json: str

    @functools.cached_property
    def encode(self):
        return encoder(self.tokenizer_json)
