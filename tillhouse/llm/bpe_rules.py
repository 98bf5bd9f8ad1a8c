"""A word-level BPE tokenizer expressed as the transitions of a deterministic finite-state transducer.

BPE applies merges by rank, anywhere in a word. Its output is nevertheless the unique tokenization of the word in
which every adjacent pair is compatible, meaning it would remain the same two tokens if encoded alone (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). After each byte, the last token is therefore the one that ends
there and is compatible with its predecessor. A state only needs to track the candidate starts of an incomplete token.

A transition emits the change in token count: 1 for a byte that starts a token, 0 or less for one that causes merges.
"""

import json
import re
import unicodedata
from pathlib import Path

from tokenizers import Tokenizer, normalizers

# The pre-tokenization implemented below: a word is a contraction, a run of letters, one digit, or a run of symbols.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_CONTRACTION_PREFIXES = frozenset(
    word[:length] for word in _CONTRACTIONS for length in range(1, len(word))
)
_SPACE, _LETTER, _DIGIT, _MARK = range(4)

_NO_TOKEN = -1
_ROOT = 0

# A state is a flat tuple to save memory: the buffered prefix of a possible contraction, the character class of the
# current word, the token count delta if the word ends here, and then three integers per candidate start of an
# incomplete token: its trie node, the previous token, and the token count at that position minus the current count.
_NEW_WORD_STATE = (_ROOT, _NO_TOKEN, 0)
START_STATE = ("", _SPACE, 0, *_NEW_WORD_STATE)


class BpeRules:
    """Transition rules for a `tokenizers` file that uses lowercasing, byte-level BPE and an end-of-word suffix."""

    def __init__(self, path: str):
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        _validate_tokenizer_spec(spec, path)
        tokenizer = Tokenizer.from_str(spec_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._characters: dict[int, list] = {}
        self._read_merges(spec["model"])

    def segments(self, text: str) -> list[str]:
        """Split `text` on special tokens, each of which counts as one token, and NFC-normalize the segments."""
        return [
            (
                segment
                if unicodedata.is_normalized("NFC", segment)
                else normalizers.NFC().normalize_str(segment)
            )
            for segment in self._specials.split(text)
        ]

    def step(self, state: tuple, code_point: int) -> tuple[tuple, int]:
        """Consume one character of a segment and return the next state and the token count delta."""
        return self._feed(state, self._describe(code_point))

    def _read_merges(self, model: dict) -> None:
        """Assign token IDs in merge order and insert the reachable tokens into a trie."""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merged_tokens = [left + right for left, right in merges]
        tokens = sorted(model["vocab"].keys() - set(merged_tokens)) + merged_tokens
        token_ids = {token: token_id for token_id, token in enumerate(tokens)}
        self._parts = [None] * (len(tokens) - len(merges)) + [
            (token_ids[left], token_ids[right]) for left, right in merges
        ]
        self._merges = {
            parts: token_id for token_id, parts in enumerate(self._parts) if parts
        }
        if len(token_ids) < len(tokens) or any(
            max(parts) > token_id for parts, token_id in self._merges.items()
        ):
            raise ValueError("every token must come from one merge of earlier tokens")

        suffix = model["end_of_word_suffix"]
        reachable = set()
        self._nodes, self._inner, self._final = {}, {}, {}
        for token_id, (token, parts) in enumerate(
            zip(tokens, self._parts, strict=True)
        ):
            byte_chars = token.removesuffix(suffix)
            if (
                reachable.issuperset(parts) and self._stay_apart(*parts, token_id)
                if parts
                else len(byte_chars) == 1
            ):
                reachable.add(token_id)
                node = _ROOT
                for byte in byte_chars[:-1]:
                    node = self._nodes.setdefault(
                        _edge_key(node, byte), len(self._nodes) + 1
                    )
                (self._inner if byte_chars == token else self._final)[
                    _edge_key(node, byte_chars[-1])
                ] = token_id

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Check that no merge before `rank_limit` crosses the tokens' boundary, undoing their merges in reverse."""
        while left != _NO_TOKEN:
            if self._merges.get((left, right), rank_limit) < rank_limit:
                return False
            if left > right and self._parts[left]:
                rank_limit, left = left, self._parts[left][1]
            elif self._parts[right]:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                break
        return True

    def _describe(self, code_point: int) -> list[tuple[str, int, str]]:
        """Normalize a code point into (character, class, bytes) tuples, using the tokenizer's own Unicode tables."""
        if code_point not in self._characters:
            self._characters[code_point] = list(
                map(self._classified, self._normalizer.normalize_str(chr(code_point)))
            )
        return self._characters[code_point]

    def _classified(self, character: str) -> tuple[str, int, str]:
        pre_tokenize = self._splitter.pre_tokenize_str
        if not (pre_tokens := pre_tokenize(character)):
            return character, _SPACE, ""
        char_class = (
            _LETTER
            if len(pre_tokenize(f"a{character}")) == 1
            else _MARK if len(pre_tokenize(f"!{character}")) == 1 else _DIGIT
        )
        return character, char_class, pre_tokens[0][0]

    def _feed(
        self, state: tuple, characters: list[tuple[str, int, str]]
    ) -> tuple[tuple, int]:
        total_delta = 0
        for character in characters:
            state, delta = (
                self._after_held(state[0], character)
                if state[0]
                else self._after(state, *character)
            )
            total_delta += delta
        return state, total_delta

    def _after(
        self, state: tuple, character: str, char_class: int, byte_chars: str
    ) -> tuple[tuple, int]:
        if char_class == state[1] and char_class in (_LETTER, _MARK):
            return self._extended(state[3:], char_class, byte_chars)
        if char_class == _SPACE:
            return START_STATE, state[2]
        if character in _CONTRACTION_PREFIXES:
            return (character, *START_STATE[1:]), state[2]
        next_state, delta = self._extended(_NEW_WORD_STATE, char_class, byte_chars)
        return next_state, state[2] + delta

    def _after_held(
        self, prefix: str, character: tuple[str, int, str]
    ) -> tuple[tuple, int]:
        word = prefix + character[0]
        if word in _CONTRACTION_PREFIXES:
            return (word, *START_STATE[1:]), 0
        if word in _CONTRACTIONS:
            state, delta = self._extended(_NEW_WORD_STATE, _LETTER, word)
            return START_STATE, delta + state[2]
        state, delta = self._extended(_NEW_WORD_STATE, _MARK, prefix[0])
        state, replay_delta = self._feed(
            state, [*((letter, _LETTER, letter) for letter in prefix[1:]), character]
        )
        return state, delta + replay_delta

    def _extended(
        self, candidates: tuple, char_class: int, byte_chars: str
    ) -> tuple[tuple, int]:
        """Append bytes to a word and return the next state and the token count delta, assuming the word continues."""
        total_delta = 0
        for byte in byte_chars:
            next_candidates, last_token, word_end_delta = [], None, None
            for i in range(0, len(candidates), 3):
                node, prev_token, relative_count = candidates[i : i + 3]
                edge = _edge_key(node, byte)
                if (
                    last_token is None
                    and edge in self._inner
                    and self._stay_apart(prev_token, self._inner[edge])
                ):
                    last_token, delta = self._inner[edge], relative_count + 1
                if (
                    word_end_delta is None
                    and edge in self._final
                    and self._stay_apart(prev_token, self._final[edge])
                ):
                    word_end_delta = relative_count + 1
                if edge in self._nodes:
                    next_candidates += self._nodes[edge], prev_token, relative_count
            next_candidates[2::3] = [
                relative_count - delta for relative_count in next_candidates[2::3]
            ]
            candidates = (*next_candidates, _ROOT, last_token, 0)
            total_delta = total_delta + delta
        return ("", char_class, word_end_delta - delta, *candidates), total_delta


def _edge_key(node: int, byte: str) -> int:
    """Pack a trie node and a byte into one key. `byte` is its vocabulary character, whose code point is below 512."""
    return node << 9 | ord(byte)


def _validate_tokenizer_spec(spec: dict, path: str) -> None:
    model = spec["model"]
    normalizer_steps = (spec["normalizer"] or {}).get("normalizers")
    split_step, *byte_level_steps = (spec["pre_tokenizer"] or {}).get(
        "pretokenizers", [None]
    )
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and normalizer_steps
        == [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}]
        and split_step
        == {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and [step["type"] for step in byte_level_steps] == ["ByteLevel"]
        and not (
            byte_level_steps[0]["add_prefix_space"] or byte_level_steps[0]["use_regex"]
        )
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            f"{path} is not a lower-casing, byte-level BPE tokenizer with word ends"
        )
