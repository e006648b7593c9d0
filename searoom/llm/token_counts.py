"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE encoding of
its own bytes (Berglund and van der Merwe, 2023). So exactly one of the tokens ending at a position is
compatible with the last token of the preceding prefix, and the count is that prefix's count plus one.
Counts are not monotonic, since a complete word often takes fewer tokens than its prefix.
"""

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from operator import sub

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, transform, when
from tokenizers.pre_tokenizers import ByteLevel

from searoom.llm.frames import Chunks, add_python_columns, sanitize_text_column

# Maximum number of cached pre-tokens, which take about 150 MB.
_MAX_CACHE_SIZE = 1_000_000
_NO_TOKEN = -1
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
# When truncated to two characters, these pre-tokens split into an apostrophe and a letter.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def count_tokens(
    docs: DataFrame,
    counter: "PrefixCounter",
    budgets: Sequence[int] = (),
    keep_table: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens` for the full text and `fitting_chars`, the length of the longest prefix within each budget.

    With `keep_table`, `prefix_tokens[i]` is the token count of the first i characters, which `longest_prefix`
    can query for other budgets later. Null is treated as empty text, which has no tokens. Duplicate rows are kept.
    Input columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("A budget of tokens cannot be negative")

    def build_row(counts: np.ndarray) -> tuple:
        row = int(counts[-1]), [
            int(np.flatnonzero(counts <= budget)[-1]) for budget in budgets
        ]
        return (*row, counts) if keep_table else row

    def count_prefixes(chunks: Chunks) -> Iterator[list]:
        for (texts,) in chunks:
            yield [build_row(counter.prefix_counts(text)) for text in texts]

    schema = "n_tokens bigint, fitting_chars array<int>" + (
        ", prefix_tokens array<int>" if keep_table else ""
    )
    return add_python_columns(
        docs, [sanitize_text_column(text_column)], count_prefixes, schema
    )


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within a token budget, using stored prefix counts."""
    return array_max(
        transform(prefix_tokens, lambda count, n_chars: when(count <= budget, n_chars))
    )


class PrefixCounter:
    """Prefix token counter for a byte-level BPE `tokenizers` file. Each added token counts as one token."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _check_supported(config)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        letter, digit, space = _character_classes()
        self._piece = re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+"
        )
        self._spaces = re.compile(f"[{space}][{space}]+")
        self._merges = _MergeTable(config["model"]["merges"])
        self._steps = _StepCache(self._merges)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return the token count of `text[:i]`, encoded on its own, for each i from 0 to `len(text)`."""
        counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for match in self._added.finditer(text):
            # An incomplete added token is tokenized as ordinary text.
            counts[start + 1 : match.end()] = counts[start] + self._ordinary_counts(
                text[start : match.end() - 1]
            )
            counts[match.end()] = counts[match.start()] + 1
            start = match.end()
        counts[start + 1 :] = counts[start] + self._ordinary_counts(text[start:])
        return counts

    def _ordinary_counts(self, text: str) -> np.ndarray:
        deltas = np.frombuffer(
            b"".join(map(self._steps.__getitem__, self._pieces(text))), np.int16
        )
        counts = np.cumsum(deltas, dtype=np.int32)
        # A whitespace run is split before its last character if text follows, but is one pre-token at a prefix's end.
        for run in self._spaces.finditer(text):
            count_before = counts[run.start() - 1] if run.start() else 0
            counts[run.end() - 1] = count_before + sum(array("h", self._steps[run[0]]))
        return counts

    def _pieces(self, text: str) -> list[str]:
        if _NON_BMP_PATTERN.search(text):
            return [
                text[start:end]
                for _, (start, end) in ByteLevel(
                    add_prefix_space=False
                ).pre_tokenize_str(text)
            ]
        return self._piece.findall(text)


class _MergeTable:
    """BPE merge table with token IDs in rank order: the 256 bytes, then one token per merge."""

    def __init__(self, merges: list) -> None:
        # Tokenizer files encode printable bytes as themselves and the rest as code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        to_latin_1 = {256 + i: byte for i, byte in enumerate(unprintable)}
        vocab = {chr(byte): byte for byte in range(256)}
        self._halves: list[tuple[int, int] | None] = [None] * 256
        for merge in merges:
            left, right = (
                part.translate(to_latin_1)
                for part in (merge.split() if isinstance(merge, str) else merge)
            )
            if left + right in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    "Each token must come from one merge of two earlier tokens"
                )
            vocab[left + right] = len(vocab)
            self._halves.append((vocab[left], vocab[right]))
        self._merged = {pair: token for token, pair in enumerate(self._halves) if pair}
        # Store each token with its length and a cache of which preceding tokens are compatible with it.
        self._endings = ahocorasick.Automaton()
        for token_text, token in vocab.items():
            if token < 256 or self._stay_apart(*self._halves[token], until=token):
                self._endings.add_word(
                    token_text, (token, len(token_text), {_NO_TOKEN: True})
                )
        self._endings.make_automaton()

    def steps(self, pretoken: str) -> bytes:
        """Return the token count delta for each character of a pre-token, packed as 16-bit integers."""
        raw = pretoken.encode()
        last_tokens, counts, resolved_end = [_NO_TOKEN], [0], -1
        for end, (token, size, can_follow) in self._endings.iter(raw.decode("latin-1")):
            if end > resolved_end:
                is_compatible = can_follow.get(last_tokens[-size])
                if is_compatible is None:
                    is_compatible = can_follow[last_tokens[-size]] = self._stay_apart(
                        last_tokens[-size], token
                    )
                if is_compatible:
                    last_tokens.append(token)
                    counts.append(counts[-size] + 1)
                    resolved_end = end
        if len(raw) > len(pretoken):
            counts = [
                count for count, byte in zip(counts, raw + b" ") if byte & 0xC0 != 0x80
            ]
        elif pretoken in _LONG_CONTRACTIONS:
            counts[2] = 2
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def forget(self) -> None:
        """Clear the token pair compatibility caches."""
        for _, _, can_follow in self._endings.values():
            can_follow.clear()
            can_follow[_NO_TOKEN] = True

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Check that no merge ranked before `until` crosses the token boundary, by undoing merges in reverse order."""
        while self._merged.get((left, right), until) >= until:
            if max(left, right) < 256:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                # When the same merge applies at two positions, BPE takes the leftmost.
                until, right = right + 1, self._halves[right][0]
        return False


class _StepCache(dict):
    """Cache of token count deltas by pre-token, cleared when it reaches `_MAX_CACHE_SIZE`."""

    def __init__(self, merges: _MergeTable) -> None:
        self._merges = merges

    def __missing__(self, pretoken: str) -> bytes:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
            self._merges.forget()
        self[pretoken] = deltas = self._merges.steps(pretoken)
        return deltas


def _character_classes() -> list[str]:
    """Build BMP letter, digit and whitespace regex classes by probing `tokenizers`, as Unicode versions differ."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes: dict[str, list[list[int]]] = {"a": [], "0": [], "\t": []}
    for code_point in (*range(0xD800), *range(0xE000, 0x10000)):
        for example, spans in classes.items():
            if len(pre_tokenize(example + chr(code_point))) == 1:
                if spans and spans[-1][1] == code_point - 1:
                    spans[-1][1] = code_point
                else:
                    spans.append([code_point, code_point])
                break
    return [
        "".join(rf"\u{first:04x}-\u{last:04x}" for first, last in spans)
        for spans in classes.values()
    ]


def _check_supported(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(map(model.get, unsupported_options))
        or any(
            token.get(rule)
            for token in config["added_tokens"]
            for rule in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            "Prefix counts need plain byte-level BPE without normalization"
        )
