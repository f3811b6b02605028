"""Small synthetic training sets for bootstrapping the URL filter and PII tagger until real labels are available.

All data is generated from word lists with a fixed seed. None of the addresses, people or keys is real.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.personal_data import is_card
from riskframe.session import create_small_table

# Words typical of gambling, pharmacy spam, adult, piracy, fraud and tracking sites.
_BLOCKED_TOPICS = """
    casino bets betting poker slots jackpot roulette lottery bonus win free pills viagra cialis meds cheap discount
    replica porn xxx escort nude camgirls hookup torrent warez crack keygen payday loans cash prize giveaway ads
    adserver banner popup click track tracker affiliate
""".split()
# Words typical of sites with useful content.
_ALLOWED_TOPICS = """
    news daily times journal press wiki docs manual guide help forum community library archive museum history science
    research university school learn health recipes garden travel weather music books poetry sport city council law
    software code energy nature design studio notes review
""".split()
_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "en.", "shop.")
_DOMAINS = ("example.com", "example.net", "example.org", "example", "test")
_PATH_TEMPLATES = (
    "",
    "en/#",
    "de/####",
    "fr/###.html",
    "es/####/",
    "index.html",
    "20##/0#/{}",
    "{}/###",
    "page/{}.php",
)

_FIRST_NAMES = """
    Aisha Alice Anna Carlos Chen Claire Daniel David Elena Emily Emma Fatima Hans Ivan James Jane John Jorge Julia Laura
    Linda Lucas Maria Mary Michael Mohammed Olivia Paul Peter Pierre Priya Robert Sarah Sofia Thomas Wei William Yuki
""".split()
_STREETS = ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard", "St", "Ave")
_COMMON_WORDS = """
    the of and to a in is it that for on with as at by from this be or are was an not you we my your me he she i de la
    le en et les un que el y der die das und name call number key dear phone address account card code general public
    license version new under
""".split()

# Phrases with PII marked as ``{kind:format}``. Placeholders in the format are expanded by ``_fill_template``.
_PII_TEMPLATES = (
    *(f"{title} {{name:^}}" for title in ("Mr.", "Mrs.", "Ms.", "Dr.", "Mr", "Prof.")),
    *(
        f"{prefix} {{name:^ ^}}"
        for prefix in (
            "Mr.",
            "Dr.",
            "my name is",
            "My name is",
            "Name:",
            "signed by",
            "Regards,",
        )
    ),
    *(
        f"{prefix} {{name:% ^}}"
        for prefix in ("", "", "", "", "", "", "Dear", "contact")
    ),
    *(
        f"{{address:{number} {street} &}}"
        for number in ("#", "##", "###", "####")
        for street in ("^", "^ ^")
    ),
    *(
        f"{{email:{user}@{domain}}}"
        for user in ("~", "~.~", "~.##")
        for domain in ("~.com", "~#.example.com", "~.org")
    ),
    "{email:~ [at] ~ [dot] com}",
    "{email:~(at)~.org}",
    "{phone:(###) ###-####}",
    "{phone:###-###-####}",
    "{phone:+# (###) ###-####}",
    "{phone:+## ## #### ####}",
    "call {phone:### ### ####}",
    "phone: {phone:#### ######}",
    "{ip:###.###.#.##}",
    "{ip:##.###.##.###}",
    "{ip:##.##.###.#}",
    "{card:################}",
    "{card:#### #### #### ####}",
    "{card:####-####-####-####}",
    "{national_id:###-##-####}",
    "SSN {national_id:###-##-####}",
    *(
        f"{prefix}={{secret:*}}"
        for prefix in ("password", "PASSWORD", "secret", "token", "api_key")
    ),
    "password: {secret:*}",
    "Bearer {secret:*}",
    'api_key = "{secret:*}"',
    'token: "{secret:*}"',
    "{secret:AKIA$}",
    "key {secret:AKIA$}",
    "{secret:ghp_*}",
)
# Numbers, codes and capitalised words that resemble PII but are not.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "^ ^",
        "^ ^ ^",
        "the ^ ^",
        "in ^",
        "^, ^",
        "^. ^",
        "^ ^ ^ ^ ^",
        "the ^ &",
        "| ^ | ~ |",
        "by ^ ~",
        "is ^ ~",
    ),
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "#.#",
        "version #.#.##",
        "#,###,###",
        "##.##",
        "####-##-##",
        "##/##/####",
    ),
    *(
        "##:##",
        "####-####",
        "pages ###-###",
        "(####)",
        "+##",
        "# + ## = ##",
        "## ~",
        "## ^",
        "order #########",
    ),
    *(
        "~=~",
        "~=##",
        '"~"',
        "~_~",
        "~#",
        "~-~",
        "~.com",
        "@~",
        "~!!",
        "~... ^",
        "the password is ~",
        "commit *",
    ),
)


def generate_url_examples(
    spark: SparkSession, rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``url`` and ``blocked`` rows. A third of the URLs contain a blocked topic in their host or path."""
    rng = Random(seed)
    return create_small_table(
        spark,
        [_generate_url(rng, i % 3 == 0) for i in range(rows)],
        "url string, blocked boolean",
    )


def generate_pii_examples(
    spark: SparkSession, rows: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate ``text`` rows with labelled PII ``spans``, each with a ``kind``, ``start`` and ``end``."""
    rng = Random(seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return create_small_table(
        spark, [_generate_labelled_sentence(rng) for _ in range(rows)], schema
    )


def _generate_pseudoword(rng: Random) -> str:
    num_syllables = rng.choice((1, 1, 2, 2, 2, 3, 3, 4, 6, 9))
    return "".join(
        rng.choice("bcdfghklmnprstvw")
        + rng.choice("aeiou")
        + rng.choice(("", "", *"nrst"))
        for _ in range(num_syllables)
    )


def _generate_url(rng: Random, blocked: bool) -> tuple[str, bool]:
    words = [
        rng.choice((rng.choice(_ALLOWED_TOPICS), _generate_pseudoword(rng)))
        for _ in range(3)
    ]
    if blocked:
        for index in rng.choice(((0,), (0, 1), (0, 1), (0, 2), (0, 1, 2))):
            words[index] = rng.choice(_BLOCKED_TOPICS)
    site = rng.choice(
        (words[0], "-".join(words[:2]), "-".join(words[1::-1]), "".join(words[:2]))
    )
    path = _fill_template(rng, rng.choice(_PATH_TEMPLATES).format(words[2]))
    return (
        f"https://{rng.choice(_SUBDOMAINS)}{site}.{rng.choice(_DOMAINS)}/{path}",
        blocked,
    )


def _fill_template(rng: Random, template: str) -> str:
    key_alphabet = rng.choice(
        (string.hexdigits[:16], string.ascii_letters + string.digits)
    )
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: _generate_pseudoword(rng),
        "^": lambda: _generate_pseudoword(rng).capitalize(),
        "%": lambda: rng.choice(_FIRST_NAMES),
        "&": lambda: rng.choice(_STREETS),
        "*": lambda: "".join(
            rng.choices(key_alphabet, k=rng.choice((10, 12, 18, 24, 32, 40)))
        ),
        "$": lambda: "".join(rng.choices(string.ascii_uppercase + "234567", k=16)),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _make_valid(kind: str, value: str) -> str:
    """Fix a card number's check digit or wrap IP octets into 0-255. Other values are returned unchanged."""
    if kind == "card":
        return next(filter(is_card, (value[:-1] + digit for digit in string.digits)))
    return (
        ".".join(str(int(octet) % 256) for octet in value.split("."))
        if kind == "ip"
        else value
    )


def _generate_filler_text(rng: Random) -> str:
    """Generate a few words in the style of prose, headings, very short sentences or spam."""
    capitalize_weight, period_weight, max_symbols = rng.choice(
        ((1, 1, 0), (1, 1, 0), (1, 1, 0), (12, 1, 0), (8, 8, 0), (2, 1, 3))
    )
    repeated_word = rng.choice(
        (*_STREETS, *_FIRST_NAMES[:3], "at", "dot", "com", rng.choice(_COMMON_WORDS))
    )
    text = f"{repeated_word} " * 8 if rng.random() < 0.02 else ""
    for _ in range(rng.randrange(6)):
        word = rng.choice((rng.choice(_COMMON_WORDS), _generate_pseudoword(rng)))
        text += rng.choices(
            (word, word.capitalize(), word.upper()),
            (8, capitalize_weight, 0.3 + max_symbols),
        )[0]
        text += rng.choices(("", ",", "."), (8, 1, period_weight))[0]
        text += (
            rng.choice(string.punctuation) * rng.randint(bool(max_symbols), max_symbols)
            + " "
        )
    return text


def _generate_labelled_sentence(rng: Random) -> tuple[str, list[dict]]:
    text, spans = _generate_filler_text(rng), []
    for _ in range(2):
        template = rng.choice(
            rng.choice((_PII_TEMPLATES, _PII_TEMPLATES, _HARD_NEGATIVE_TEMPLATES))
        )
        prefix, *mention = re.split(r"\{(\w+):(.*)\}", template)
        text += _fill_template(rng, prefix)
        if mention:
            kind = mention[0]
            value = _make_valid(mention[0], _fill_template(rng, mention[1]))
            suffix = mention[2]
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += value + suffix
        text += rng.choice((" ", " ", " ", ". ", ", ")) + _generate_filler_text(rng)
    return text, spans
