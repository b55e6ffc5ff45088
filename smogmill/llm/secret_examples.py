"""Synthetic findings for bootstrapping a secret model before reviewed findings are available.

Every value is randomly generated in the format of a common credential or a harmless hard negative.
None of them is, or was derived from, a real credential.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from smogmill.llm.secret_network import CandidateContext

ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "signs": string.ascii_letters + string.digits + "!#$%*^",
}

# Pairs of (prefix templates, value templates). {hex:8-12} expands to 8 to 12 characters of that
# alphabet, {word} to a corpus word, {Word} to a capitalized one and {is} to an assignment operator.
SECRET_TEMPLATES = [
    (
        ["", "{word}{is}", "token{is}", "key{is}"],
        [
            "ghp_{mixed:36}",
            "sk-{mixed:32-48}",
            "sk_live_{mixed:24}",
            "AIza{urlsafe:35}",
            "xoxb-{digits:11}-{mixed:24}",
            "glpat-{urlsafe:20}",
            "AKIA{upper:16}",
            "ASIA{upper:16}",
            "eyJ{urlsafe:17-33}.eyJ{urlsafe:30-60}.{urlsafe:43}",
            "{base64:40-88}",
            "{hex:32-64}",
        ],
    ),
    (
        [
            "Authorization: Bearer ",
            "Authorization: Basic ",
            "access_key{is}",
            "private_key{is}",
            "SECRET_KEY{is}",
            "credential{is}",
            "auth{is}",
            "api key is ",
            "secret{is}",
        ],
        ["{mixed:16-48}", "{urlsafe:20-60}", "{base64:22-42}==", "{hex:16-40}"],
    ),
    (
        [
            "password{is}",
            "pwd{is}",
            "pass{is}",
            "DB_PASS{is}",
            "passphrase{is}",
            "password is ",
        ],
        ["{signs:8-20}", "{mixed:10-20}", "{Word}{word}{digits:2-4}", "{hex:12-20}"],
    ),
]
HARD_NEGATIVE_TEMPLATES = [
    (
        ["", "{word}{is}", "see ", "name{is}", "file{is}", "{word}.{digits:2}@"],
        [
            "{word}{Word}{Word}",
            "{Word}{Word}{Word}{digits:1-2}",
            "{word}_{word}_{digits:1-4}",
            "/{word}/{word}{digits:1}/{word}.txt",
            "{word}{digits:1}.{word}.com",
            "{word}{word}",
            "{word}-{digits:1}.{digits:1-2}.{digits:1}-rc{digits:1}",
            "{word}{word}.{digits:1-3}",
            "{word}-{word}-20{digits:2}",
            "{Word}{word}",
        ],
    ),
    (
        ["", "id{is}", "order ", "date{is}", "request ", "{word}{is}"],
        [
            "{hex:8}-{hex:4}-4{hex:3}-a{hex:3}-{hex:12}",
            "INV-20{digits:2}-{digits:5}",
            "20{digits:2}-0{digits:1}-1{digits:1}T1{digits:1}",
            "{digits:6-16}",
            "IMG_{digits:8}.jpg",
        ],
    ),
    (
        ["password{is}", "pwd{is}", "SECRET_KEY{is}", "auth{is}"],
        [
            "********",
            "$DB_PASSWORD",
            "YOUR_KEY_HERE",
            "settings.{word}_key",
            "get{Word}{Word}",
        ],
    ),
]
ASSIGNMENTS = ["=", " = ", ": ", '="', ' = "', '": "', "='", " = '"]

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)(?:-(\d+))?)?\}")
_DEFAULT_WORDS = (
    "the user data name config value server main report file list with index".split()
)


def generate_synthetic_findings(
    count: int, vocabulary: Sequence[str] = (), seed: int = 0
) -> Iterator[tuple[CandidateContext, bool]]:
    """Yield ``(context, is_secret)`` pairs, alternating between secrets and hard negatives.
    Surrounding text is sampled from ``vocabulary`` so that it resembles the corpus."""
    rng = random.Random(seed)

    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if name == "is":
            return rng.choice(ASSIGNMENTS)
        if name in ALPHABETS:
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(ALPHABETS[name], k=length))
        word = rng.choice(rng.choice([vocabulary or _DEFAULT_WORDS, _DEFAULT_WORDS]))
        return word.capitalize() if name == "Word" else word

    for i in range(count):
        is_secret = i % 2 == 0
        prefix_template, value_template = map(
            rng.choice,
            rng.choice(SECRET_TEMPLATES if is_secret else HARD_NEGATIVE_TEMPLATES),
        )
        before = _PLACEHOLDER_PATTERN.sub(
            expand_placeholder,
            rng.choice(["", "{word}.\n", "{Word} {word}, {word} "]) + prefix_template,
        )
        quote = before[-1] if before.endswith(("'", '"')) else ""
        after = _PLACEHOLDER_PATTERN.sub(
            expand_placeholder,
            rng.choice(["", "\n{Word}", ". {Word}", " {word} {word}"]),
        )
        yield CandidateContext(
            before,
            _PLACEHOLDER_PATTERN.sub(expand_placeholder, value_template),
            quote + after,
        ), is_secret
