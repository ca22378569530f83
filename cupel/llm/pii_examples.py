"""Generate training sentences for the PII model by mixing synthetic values with corpus words."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from cupel.llm.corpus import bounded_sample, text_or_empty
from cupel.llm.pii_patterns import Span, iban_remainder, passes_luhn

# Value formats and optional prefixes per kind. In a format, # is a digit, ^ an uppercase letter, ~ a
# hex digit and * a letter or digit; {...} is a named placeholder. Kind "" is for non-PII values.
_FORMATS = {
    "email": [
        *(
            "{name}@{name}.com",
            "{name}.{name}##@{name}.org",
            "{name}.##@mail#.{name}.com",
        ),
        *(
            "{name} [at] {name} [dot] com",
            "{name}(at){name}.net",
            "{name} at {name} dot com",
        ),
        *(
            "{name}.{name} [at] {name}.org",
            "{name}[at]{name}[dot]org",
            "{name} @ {name}.com",
        ),
    ],
    "ip": [
        *(
            "{octet}.{octet}.{octet}.{octet}",
            "2001:db8:~~~~::~~~#",
            "fe80::~~~~:~~~~:~~~~:~~~~",
        ),
        "2###:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ],
    "phone": [
        *("+1 (###) ###-####", "+## ## #### ####", "+###########", "+## ### ### ###"),
        *("(###) ###-####", "###-###-####", "###.###.####", "1-800-###-####"),
        *("0# ## ## ## ##", "0## #### ####"),
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "^^" + "#" * 20,
    ],
    "secret": ["~" * 40, "~" * 32, "***#" * 8, "{name}_#" + "*" * 28, "^^^^#^^#^^" * 2],
    "": [
        *(
            "#",
            "##",
            "###",
            "#####",
            "########",
            "##########",
            "#.#",
            "##.##",
            "#,###,###",
        ),
        *(
            "$###.##",
            "##%",
            "#th",
            "[##]",
            "###-###",
            "## ## ##",
            "# ### ###",
            "# # # # # #",
        ),
        *(
            "19##",
            "20##",
            "(19##)",
            "19##-20##",
            "20##-##-##",
            "##/##/20##",
            "##.##.20##",
        ),
        *("##:##", "##:##:##", "#.#.#", "v#.##.#", "#.#.#.9##", "3##.###.#.###"),
        *("{name}##", "^^-####", "978-#-###-#####-#", "@{name}", "dot", "the dot com"),
        *("################", "#### #### #### ####", "### ### ### ### ###"),
    ],
}
_PREFIXES = {
    "email": ["email: ", "contact ", "<"],
    "ip": ["host ", "from ", "ip="],
    "card": ["card ", "card number: "],
    "phone": ["call ", "phone: ", "tel. "],
    "ssn": ["SSN ", "social security number: "],
    "iban": ["IBAN ", "account: "],
    "secret": ['token = "', "api_key=", "password: ", "secret: '", "Bearer ", "key = "],
    "": ["version ", "Version ", "in ", "page ", "order ", "ISBN ", "("],
}
# After these prefixes, a value that looks like a secret is a public checksum.
_CHECKSUM_PREFIXES = ["commit ", "sha1: ", "md5 ", "checksum = ", "revision "]
_SUFFIXES = ["", "", "", ".", ",", ")", '"', "!!", ";", "***", "?"]


def build_synthetic_examples(
    docs: DataFrame, count: int = 2000
) -> list[tuple[str, list[Span]]]:
    """Build `count` labelled sentences, using filler words from at most `count` documents."""
    text = text_or_empty()
    offset = pmod(xxhash64(text), greatest(length(text) - 100, lit(1))).cast("int")
    sample = bounded_sample(docs.select(text.alias("text")), count, "text")
    excerpts = sample.select(
        make_valid_utf8(substring(text, offset + 1, 100))
    ).collect()
    words = [word for (excerpt,) in sorted(excerpts) for word in excerpt.split()[1:-1]]
    return list(
        generate_sentences(
            [word for word in words if not re.search("[0-9@]", word)], count
        )
    )


def generate_sentences(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences of random `words` and one or two synthetic values, with their PII spans."""
    rng = Random(seed)

    def generate_filler(max_words: int) -> str:
        return "".join(
            f"{rng.choice(words)} " for _ in range(rng.randint(0, max_words)) if words
        )

    for _ in range(count):
        text, spans = generate_filler(3), []
        for _ in range(rng.choice([1, 1, 2])):
            kind = rng.choice([*_FORMATS, "email", "phone", "secret", *[""] * 6])
            prefix = rng.choice(_PREFIXES[kind])
            value = _generate_value(kind, rng)
            if kind == "secret" and rng.random() < 0.25:
                kind, prefix = "", rng.choice(_CHECKSUM_PREFIXES)
            elif rng.random() < (0.1 if kind == "secret" else 0.7):
                prefix = ""
            text += prefix + value
            if kind:
                spans.append(Span(kind, len(text) - len(value), len(text)))
            text += f"{rng.choice(_SUFFIXES)} {generate_filler(2)}"
        yield text, spans


def _generate_value(kind: str, rng: Random) -> str:
    alphabets = {
        "#": string.digits,
        "^": string.ascii_uppercase,
        "~": string.hexdigits[:16],
        "*": string.ascii_letters + string.digits,
    }

    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "{name}":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        if match[0] == "{octet}":
            return str(rng.randrange(256))
        return rng.choice(alphabets[match[0]])

    template = rng.choice(_FORMATS[kind])
    while True:
        value = re.sub(r"[#^~*]|\{\w+\}", fill_placeholder, template)
        digits = re.sub("[^0-9]", "", value)
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
        if (
            kind not in ("card", "")
            or len(digits) < 12
            or passes_luhn(digits) == (kind == "card")
        ):
            return value
