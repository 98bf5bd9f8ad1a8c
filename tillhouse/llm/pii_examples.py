"""Synthetic training examples for the entity tagger, for use when no annotated text is available.

Synthetic PII and hard negatives (non-PII that resembles it) are injected into corpus passages. Names and name-like
negatives are then repeated without their context cue, so the tagger must use its skip edges to tell them apart.
"""

import random
import re
import string

from tillhouse.llm.pii_patterns import Span

# Phrase templates, keyed by the label of the bracketed entity. Placeholders: N is one or two capitalised words, # is
# a digit, and {n-m x} is n to m characters from alphabet x.
_PHRASE_TEMPLATES = {
    "name": """
        Mr. [N] | Mrs. [N] | Ms. [N] | Mr [N] | Dr. [N] | Prof. [N] | Dear [N], | my name is [N] | Name: [N]
        Author: [N] | signed by [N] | written by [N] | Regards, [N] | Sincerely, [N] | contact [N] | patient [N]
        [N] <a@example.com> | Herr [N] | Frau [N] | Monsieur [N] | Madame [N] | Señor [N] | Señora [N]
    """,
    "number": """
        [{12-19 d}] | [{16-16 d}] | [{16-16 d}] | [#### #### #### ####] | [####-####-####-####] | [###-##-####]
        ([###) ###-####] | [###-###-####] | [###.###.####] | call [###-####] | phone [{9-11 d}] | Tel. [#### ######]
        account [{8-11 d}] | account number [{8-11 d}] | passport [{1-2 u}{7-8 d}] | IBAN [{2-2 u}{18-22 d}]
    """,
    "secret": """
        token = "[{32-64 h}]" | token = "[{20-48 b}]" | secret = "[{24-48 b}]" | api_key=[{20-40 b}]
        key: [{32-40 h}] | Bearer [{24-60 b}] | password: [{7-15 b}#] | password = "[{7-15 b}#]"
    """,
    "address": """
        [{1-4 d} N Street] | [{1-4 d} N Avenue] | [{1-4 d} N Road] | [{1-3 d} N Lane] | [{1-3 d} N Drive]
        [{1-3 d} Rue N] | [Calle N {1-3 d}]
    """,
    "none": """
        [N] | [N] | [N] | [N] | [N N] | [N], | in [N] | the [N] | this is [N] | powered by [N] | Title: [N] | "[N]"
        [{2-5 u}] | [{2-4 u}] N | N {1-4 d} | {1-4 d} N | [{1-4 d}] | [{1-7 d}] | 20## | 20##-##-## | ##/##/20##
        ##:## | ##.## | #,###,### | ##% | 19##-20## | version #.# | N #.#. | {2-2 u} {2-2 u}-{2-2 u} #.#
        {1-2 u}{1-3 d} | ISBN 978{10-10 d} | commit {40-40 h} | checksum: {32-64 h} | mode = "N"
    """,
}
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "u": string.ascii_uppercase,
    "b": string.ascii_letters + string.digits,
}
_PLACEHOLDER_PATTERN = re.compile(r"\bN\b|#|\{(\d+)-(\d+) (\w)\}")
_KINDS_PER_PASSAGE = (
    "name",
    "name",
    "number",
    "secret",
    "address",
    "none",
    "none",
    "none",
    "none",
    "none",
    "none",
)
_MIN_WORDS = 60


def generate_synthetic_example(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Inject synthetic phrases into `passage` and return the resulting text and its PII spans.

    The original words are labelled as non-PII. Words containing a digit or "@" are dropped, as they may be real PII.
    """
    rng = random.Random(seed)
    words = [
        word for word in re.findall(r"\S+\s", passage) if not re.search(r"[\d@]", word)
    ]
    words += [
        _random_word(rng) + rng.choice([" "] * 8 + [", ", ". "])
        for _ in range(_MIN_WORDS - len(words))
    ]
    segments = [("none", word, "", "") for word in _add_web_noise(words, rng)]
    for kind in _KINDS_PER_PASSAGE:
        template = rng.choice(
            _PHRASE_TEMPLATES[kind].strip().replace("\n", "|").split("|")
        ).strip()
        phrase = _PLACEHOLDER_PATTERN.sub(
            lambda placeholder: _fill_placeholder(placeholder, rng), template
        )
        prefix, entity, suffix = (
            re.split(r"[][]", phrase) if "[" in phrase else (phrase, "", "")
        )
        mentions = [(prefix, entity, suffix)]
        if entity.replace(" ", "").isalpha():
            mentions += [
                ("", _random_name_variant(entity, rng), "")
                for _ in range(rng.choice([0, 0, 1, 2, 4]))
            ]
        for prefix, entity, suffix in mentions:
            separator = (
                " "
                if suffix
                else rng.choice(
                    [" ", " ", " ", ", ", ". ", ".\n", "\n", _random_punctuation(rng)]
                )
            )
            segments.insert(
                rng.randrange(len(segments) + 1),
                (kind, prefix, entity, suffix + separator),
            )

    text, spans = "", []
    for kind, prefix, entity, suffix in segments:
        if kind != "none":
            spans.append(Span(kind, len(text + prefix), len(text + prefix + entity)))
        text += prefix + entity + suffix
    return text, spans


def _add_web_noise(words: list[str], rng: random.Random) -> list[str]:
    """Apply web-style noise to a random run of words: title case, all caps, keyword stuffing or extra punctuation."""
    start = rng.randrange(len(words))
    window = slice(start, start + rng.randint(2, 16))
    transforms = [
        str.title,
        str.upper,
        lambda _: words[start].title(),
        lambda word: word.title().rstrip() + _random_punctuation(rng),
    ]
    return [
        *words[:start],
        *map(rng.choice(transforms), words[window]),
        *words[window.stop :],
    ]


def _random_punctuation(rng: random.Random) -> str:
    return rng.choice(["", " "]) + rng.choice("!?*|#&%$;") * rng.randint(1, 3) + " "


def _random_word(rng: random.Random) -> str:
    syllables = (
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )
    return "".join(syllables) + rng.choice(["", "n", "r", "l", "th"])


def _fill_placeholder(placeholder: re.Match, rng: random.Random) -> str:
    if placeholder[0] == "N":
        return " ".join(_random_word(rng).title() for _ in range(rng.randint(1, 2)))
    min_length, max_length, alphabet = (
        placeholder.groups() if placeholder[3] else (1, 1, "d")
    )
    return "".join(
        rng.choices(
            _ALPHABETS[alphabet], k=rng.randint(int(min_length), int(max_length))
        )
    )


def _random_name_variant(name: str, rng: random.Random) -> str:
    part = rng.choice(name.split())
    return rng.choice([name, part, part, part, part.upper(), f"{part}s"])
