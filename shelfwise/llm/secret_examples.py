"""Synthetic labelled training data for the secret tagger: prose and code with fake credentials and hard negatives.

All values are randomly generated when training starts; none is a real credential.
"""

from __future__ import annotations

import random
import re
import string

# Template syntax: {name} expands to a random choice, and {name:low-high} to low to high characters from an alphabet.
ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "mark": string.punctuation,
    "vowel": "aeiou",
    "VOWEL": "AEIOU",
    "equals": "=",
    "dash": "-",
}
PLACEHOLDER_CHOICES = {
    "key": (
        "password passwd pwd pass passphrase secret token apikey api_key access_key secret_key private_key "
        "client_secret auth auth_token credential DB_PASSWORD API_KEY"
    ).split(),
    "setting": "id uuid request_id order version user name host port url size count".split(),
    "is": ["=", " = ", ": ", ":"],
    "uuid": ["{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}"],
    "value": [
        "{base62:10-40}",
        "{base36:10-32}",
        "{hex:12-64}",
        "{base64:20-44}",
        "{urlsafe:16-44}",
        "{uuid}",
    ],
    # Publicly documented formats of access keys, personal and bot tokens, payment keys and JSON Web Tokens.
    "issued": [
        "AKIA{base32:16-16}",
        "AIza{urlsafe:35-35}",
        "ghp_{base62:36-36}",
        "gho_{base62:36-36}",
        "glpat-{base62:20-20}",
        "xoxb-{digit:11-13}-{digit:11-13}-{base62:24-24}",
        "xoxp-{digit:11-13}-{digit:11-13}-{base62:24-32}",
        "sk_live_{base62:24-32}",
        "sk-{base62:32-48}",
        "eyJ{urlsafe:17-33}.eyJ{urlsafe:30-60}.{urlsafe:43-43}",
    ],
    "word": ["{lower:2-9}", "{lower:2-9}", "{lower:10-30}"],
    "title": ["{upper:1-1}{lower:2-9}"],
    "blank": [
        "None",
        "null",
        "true",
        "false",
        '""',
        "$ENV_{upper:4-8}",
        "<{word}>",
        "********",
        "{digit:1-4}",
    ],
    "abbreviation": [
        "{lower:1-5}{digit:1-3}",
        "{upper:1-5}{digit:1-4}",
        "{spoken}{digit:1-2}{spoken}",
    ],
    "syllable": ["{lower:1-1}{vowel:1-1}", "{lower:1-1}{vowel:1-1}{lower:1-1}"],
    "spoken": ["{syllable}{syllable}", "{syllable}{syllable}", "{syllable}{spoken}"],
    "Spoken": ["{upper:1-1}{syllable}", "{upper:1-1}{spoken}"],
    "name": [
        "{lower:1-12}",
        "{lower:2-9}",
        "{key}",
        "{setting}",
        "{lower:2-9}_{name}",
        "_{name}",
        "__{lower:3-12}__",
        "{lower:2-9}.{name}",
        "{title}{title}",
        "{upper:2-5}{title}{title}",
        "{lower:2-6}{title}{upper:1-1}{lower:1-2}{title}",
        "{upper:2-9}_{upper:2-9}_{digit:1-4}",
        "{abbreviation}_{name}",
        "{abbreviation}{Spoken}",
        "{Spoken}{digit:0-1}{Spoken}{Spoken}",
        "{spoken}{spoken}{digit:1-4}",
        "{digit:1-4}{Spoken}",
        "{upper:2-2}{VOWEL:1-1}{upper:1-1}{VOWEL:1-1}{upper:1-2}{VOWEL:1-1}{upper:1-3}{digit:1-2}",
        "{abbreviation}",
    ],
    "literal": [
        "{digit:1-5}",
        "{digit:1-1}.{digit:6-18}e-{digit:1-3}",
        "0x{hex:2-16}",
        "0x{digit:1-6}FFFFFFFF",
        '"{lower:2-9} {lower:2-9}"',
        "'{name}'",
        '"{name}"',
        '"{name}"',
        '"{title}-{title}"',
        "{digit:1-2}.{digit:6-18}",
        "{digit:1-1}.{digit:6-18}E+{digit:1-3}",
        "'{lower:2-9}-{abbreviation}-{lower:2-9}'",
        "'{lower:2-2}_{upper:2-2}.{upper:3-3}{digit:4-4}-{digit:1-2}'",
        "'/{lower:3-9}/{name}/{abbreviation}.{lower:2-4}'",
        "'{uuid}'",
        "r'{mark:1-6}{lower:1-3}{mark:1-9}a-zA-Z0-9{mark:1-6}'",
        r"b'\x{hex:2-2}\x{hex:2-2}\u{hex:4-4}'",
        "'{run}'",
        '"{run}{run}"',
    ],
    "run": [
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.digits,
        string.hexdigits,
    ],
    "term": [
        "{name}",
        "{literal}",
        "{name}({term})",
        "{name}[{term}]",
        "{name}({literal}, {name}={term})",
    ],
    "rule": ["{equals:3-70}", "{dash:3-70}", "+{dash:3-20}+{equals:3-20}+"],
    "line": [
        "{name} = {term}",
        "{name} = {term} {mark:1-2} {term}",
        "{term}",
        "{literal}: {term},",
        "if {term} == {term}:",
        "return {term}",
        "def {name}({name}, {name}={term}):",
        "class {name}({name}):",
        "# {lower:2-9} {name} {lower:2-9} {lower:2-9}.",
        "# {rule}",
    ],
}
# The markers « and » delimit the secret.
SECRET_TEMPLATES = (
    "{key}{is}«{value}»",
    '{key}{is}"«{value}»"',
    "{key}{is}'«{value}»'",
    '"{key}": "«{value}»",',
    "{key}{is}«{issued}»",
    "«{issued}»",
    "«{issued}»",
    '"«{issued}»"',
    "«{issued}».",
    "Authorization: Bearer «{value}»",
    "Authorization: Bearer «{issued}»",
    "Authorization: Basic «{base64:22-42}==»",
    "{lower:4-8}://{word}:«{base62:10-24}»@{word}.example.com/{word}",
)
HARD_NEGATIVE_TEMPLATES = (
    "{key}{is}{blank}",
    "{word} {key} {word} {word}",
    "{key}: {lower:2-9} {word} {word}",
    "{key} = {word}({word})",
    "{setting}{is}{uuid}",
    '{setting}{is}"{word}"',
    "{setting}{is}{digit:1-12}",
    "{word}{is}{word}",
    "{uuid}",
    "{word}.{digit:1-3}@{lower:3-6}{digit:1-2}.example.com",
    "{digit:1-3}.{digit:1-3}.{digit:1-3}.{digit:1-3}",
    "+{digit:1-2} ({digit:3-3}) {digit:3-3}-{digit:4-4}",
    "{digit:4-4}-{digit:2-2}-{digit:2-2}T{digit:2-2}:{digit:2-2}:{digit:2-2}Z",
    "{digit:5-19}",
    "{title} {upper:2-4}-{upper:2-4} {digit:1-1}.{digit:1-1}.",
    "https://{word}.example.org/{word}/{digit:2-8}?{word}={word}",
    "{lower:2-6}{title}{title}{title}",
    "{title}{title}{title}{title}{digit:1-2}",
    "{word}_{word}{digit:1-2}",
    "{upper:3-30}!! {upper:3-30}",
    "{word}### | {word}*** {word}$$$",
    "{lower:20-60}",
    "https://{lower:3-9}.example.org/{title}/{name}-{digit:4-8}-{lower:2-9}/{abbreviation}#{name}",
    *PLACEHOLDER_CHOICES["line"],
)
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)-(\d+))?\}")


def fill_template(template: str, rng: random.Random) -> str:
    """Recursively replace the template's placeholders with random values."""

    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if min_length is None:
            return fill_template(rng.choice(PLACEHOLDER_CHOICES[name]), rng)
        return "".join(
            rng.choices(
                ALPHABETS[name], k=rng.randint(int(min_length), int(max_length))
            )
        )

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)


def generate_training_file(
    document: str, rng: random.Random
) -> tuple[str, int, list[tuple[int, int]]]:
    """Generate a file with one training passage, and return its text, the passage offset and the secret spans.

    The surrounding text is the given document, generated source code, or empty.
    """
    file_type = rng.choice(("document", "document", "code", "code", "nothing"))
    lines = [
        fill_template("{line}\n", rng)
        for _ in range(rng.randint(3, 25) if file_type == "code" else 0)
    ]
    words = (document if file_type == "document" else " ".join(lines)).split(" ")
    first = rng.randrange(len(words))
    end = first + rng.choice((0, 4, 12))
    prefix, (passage, passage_spans) = " ".join(
        [*words[:first], ""]
    ), generate_training_passage(" ".join(words[first:end]), rng)
    file_spans = [
        (len(prefix) + start, len(prefix) + stop) for start, stop in passage_spans
    ]
    return prefix + passage + " ".join(words[end:]), len(prefix), file_spans


def generate_training_passage(
    passage: str, rng: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert a few secrets or hard negatives between the passage's words, and return the text and the secret spans."""
    parts = re.sub("[«»]", '"', passage).split(" ")
    for _ in range(rng.randint(1, 3)):
        templates = SECRET_TEMPLATES if rng.random() < 0.4 else HARD_NEGATIVE_TEMPLATES
        parts.insert(
            rng.randint(0, len(parts)), fill_template(rng.choice(templates), rng)
        )
    marked_text = "".join(part + rng.choice("     \n") for part in parts)
    matches = enumerate(re.finditer("«.*?»", marked_text))
    return re.sub("[«»]", "", marked_text), [
        (match.start() - 2 * i, match.end() - 2 * i - 2) for i, match in matches
    ]
