"""Synthetic sentences with labelled PII, for training when no annotated text is available.

All names, numbers and credentials are randomly generated. Hard negatives, such as versions, dates
and order numbers, are included without labels.
"""

import string
from collections.abc import Iterator
from random import Random

from assayer.llm.pii_features import CUE_WORDS
from assayer.llm.pii_patterns import Span, luhn_checksum

Example = tuple[str, list[Span]]

# Template syntax: # is any digit, N is a digit from 2 to 9, {name} is a key of
# `_FIELD_GENERATORS`, and < > delimit the entity.
_ENTITY_TEMPLATES = {
    "email": (
        "<{word}@{word}.{tld}>",
        "<{word}.{word}@{word}.{word}.{tld}>",
        "<{word}.##@{word}#.{word}.{tld}>",
        "<{word}_{word}##@{word}-{word}.{tld}>",
        "<{word} at {word} dot {tld}>",
        "<{word}.{word} [at] {word} [dot] {tld}>",
        "<{word} [at] {word} [dot] {tld}>",
        "<{word}(at){word}(dot){tld}>",
    ),
    "ip": ("<{byte}.{byte}.{byte}.{byte}>",),
    "card": ("<{card}>", "<{spaced_card}>"),
    "phone": (
        "<+# (N##) N##-####>",
        "<+N# ## #### ####>",
        "<+N##########>",
        "<(N##) N##-####>",
        "<N##-N##-####>",
        "{phone} <N##-N##-####>",
        "{phone} <(N##) N##-####>",
        "{phone}: <0## ### ####>",
        "{phone} <0# ## ## ## ##>",
    ),
    "secret": (
        '{secret} = "<{key}>"',
        "{secret}=<{key}>",
        "{word}_{secret}: <{key}>",
        "{secret} <{key}>",
        "password: <{Word}##>",
        "password = '<{word}{word}>'",
    ),
    "ssn": ("<###-##-####>", "SSN: <###-##-####>", "SSN <###-##-####>"),
    "name": (
        "{title} <{Word} {Word}>",
        "{title}. <{Word} {Word}>",
        "{title}. <{Word}> {word}",
    ),
    "address": ("<{house} {Word} {street}>", "<{house} {Word} {Word} {street}>"),
}
_NEGATIVE_TEMPLATES = (
    "{number} #.#",
    "{number} #",
    "{number} #.##.#",
    "{number} #######",
    "{number} ###-#-##-######-#",
    "{number} {key}",
    "{WORD}-{WORD} #.#",
    "{Word} {Word} #.#",
    "{Word} 20##",
    "{house} {Word} {Word}",
    "{house} {word}",
    "(c) 20## {Word} {Word}",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#:##:##",
    "19##-20##",
    "$#,###.##",
    "##.#%",
    "#.####",
    "{no_card}",
    "{no_card}",
    "{spaced_no_card}",
    "{byte}.9##.{byte}.{byte}",
    "9##.{byte}.{byte}.{byte}",
    "{byte}.{byte}.{byte}",
    "{word}#",
    "@{word}",
    "{word} dot {word}",
    "at {house}",
    "{title} {word}",
    "{secret} {word} #",
    "password {word}",
)
ENTITY_KINDS = tuple(_ENTITY_TEMPLATES)


def _random_word(random: Random) -> str:
    return "".join(random.choices(string.ascii_lowercase, k=random.randint(4, 9)))


def _random_card_number(random: Random, is_valid: bool, separator: str = "") -> str:
    payload = random.choice("3456") + "".join(random.choices(string.digits, k=14))
    checksum_error = 0 if is_valid else random.randint(1, 9)
    digits = payload + str((checksum_error - luhn_checksum(payload + "0")) % 10)
    return separator.join(digits[i : i + 4] for i in range(0, 16, 4))


def _key(random: Random) -> str:
    letters = random.choice(("abcdef", string.ascii_letters, string.ascii_uppercase))
    length = random.choice((16, 20, 24, 32, 40, 64))
    return (
        "".join(random.choices(letters + string.digits, k=length - 2))
        + letters[0]
        + "7"
    )


def _cue(role: str, *case_funcs):
    return lambda random: random.choice(case_funcs)(
        random.choice(CUE_WORDS[role].split())
    )


_FIELD_GENERATORS = {
    "word": _random_word,
    "Word": lambda random: _random_word(random).title(),
    "WORD": lambda random: _random_word(random).upper(),
    "tld": lambda random: random.choice(("com", "org", "net")),
    "byte": lambda random: str(random.randrange(random.choice((10, 256, 256)))),
    "house": lambda random: str(random.randrange(1, 10 ** random.randint(1, 4))),
    "card": lambda random: _random_card_number(random, True),
    "no_card": lambda random: _random_card_number(random, False),
    "spaced_card": lambda random: _random_card_number(
        random, True, random.choice(" -")
    ),
    "spaced_no_card": lambda random: _random_card_number(
        random, False, random.choice(" -")
    ),
    "key": _key,
    "title": _cue("title", str.title),
    "street": _cue("street", str.title),
    "secret": _cue("secret", str.lower, str.upper),
    "phone": _cue("phone", str.lower, str.title),
    "number": _cue("number", str.lower, str.title),
}


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield sentences of random words, each containing one or two entities or hard negatives."""
    random = Random(seed)
    for _ in range(count):
        text, spans = _random_filler(random), []
        for _ in range(random.choice((1, 1, 2))):
            kind = random.choice(ENTITY_KINDS)
            template = random.choice(
                _ENTITY_TEMPLATES[kind]
                if random.random() < 0.55
                else _NEGATIVE_TEMPLATES
            )
            prefix, _, rest = _fill_template(template, random).partition("<")
            entity, _, suffix = rest.partition(">")
            if entity:
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
            text += (
                prefix
                + entity
                + suffix
                + _random_ending(random)
                + _random_filler(random)
            )
        yield text, spans


def _fill_template(template: str, random: Random) -> str:
    digit_choices = {"#": string.digits, "N": string.digits[2:]}
    parts = []
    for literal, field, _, _ in string.Formatter().parse(template):
        parts += [random.choice(digit_choices.get(char, char)) for char in literal]
        parts.append(_FIELD_GENERATORS[field](random) if field else "")
    return "".join(parts)


def _random_ending(random: Random) -> str:
    noise = random.choice("!#$%&*|;)") * random.randint(1, 3)
    endings = (" ", ". ", ", ", ".\n", f"{noise} ", f" {noise} ")
    return random.choices(endings, weights=(12, 2, 2, 1, 1, 1))[0]


def _random_filler(random: Random) -> str:
    fields = random.choices(
        ("word", "Word", "WORD", None), (14, 3, 1, 1), k=random.randint(0, 3)
    )
    return "".join(
        (_FIELD_GENERATORS[f](random) if f else "at") + _random_ending(random)
        for f in fields
    )
