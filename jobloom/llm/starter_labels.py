"""Small synthetic training sets for bootstrapping the taggers when no hand-labelled examples exist yet.

Each example is one of the templates below, embedded in generated text. In a template, `{a|b}` is a choice,
`<name>` is a random value of that type, and `«kind:…»` marks a span. All names, numbers and credentials
are randomly generated, not real. Labels from the target corpus will perform better; add them with `union`.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.session import create_literal_df

SCHEMA = "file_name string, text string, spans array<struct<kind: string, start: long, end: long>>"

_PII_TEMPLATES = [
    "{|write to |e-mail: |contact }«email:<word>{|.<word>|_<word>|<2 digits>|.<2 digits>}"
    "@<word>{|<1 digits>}{|.<word>}.{com|org|net|de}»",
    "{|write to |mail }«email:<word>{|.<word>} {[at]|(at)} <word>{ [dot] | (dot) |.}{com|org|net}»",
    "{|call |phone: |Tel. |fax }"
    "«phone:{(<3 digits>) <3 digits>-|<3 digits>-<3 digits>-|<3 digits>.<3 digits>.}<4 digits>»",
    "{|call |mobile: }«phone:+{<1 digits> (<3 digits>) <3 digits>-<4 digits>|<2 digits> <5 digits> <5 digits>}»",
    "{call|phone:|Tel.|mobile|call me on} «phone:{<10 digits>|<5 digits> <5 digits>|<3 digits> <4 digits> <4 digits>}»",
    "{|host |from |IP }«ip:<byte>.<byte>.<byte>.<byte>»",
    "{|host |IP }«ip:<4 hex>:<4 hex>:<4 hex>:<4 hex>:<4 hex>:<4 hex>:<4 hex>:<4 hex>»",
    "{card|card number:|Visa|paid with} «card:{<16 digits>|<4 digits> <4 digits> <4 digits> <4 digits>}»",
    "{|card }«card:<4 digits>-<4 digits>-<4 digits>-<4 digits>»",
    "{Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|my name is|Name:|signed by|Regards,} «name:<Word>{| <Word>| <Word>}»{,|.| <word>}",
    "{|lives at |address: }«address:{<2 digits>|<3 digits>|<4 digits>} <Word> {Street|Road|Avenue|Lane|Drive}»",
    "{born|born on|DOB:|date of birth:} «birth_date:{<2 digits>/<2 digits>/<year>|<year>-<2 digits>-<2 digits>}»",
    "{|SSN |SSN: }«id_number:<3 digits>-<2 digits>-<4 digits>»",
    "{passport|passport number|passport no.} «id_number:<1 capitals>{<7 digits>|<8 digits>}»",
    # Hard negatives: text that resembles PII but is not.
    "{version|Version|release|section|License, version|CC BY-NC} <1 digits>{|.<1 digits>|.<2 digits>.<1 digits>}{|.}",
    "{on|since|published|updated} {<2 digits>/<2 digits>/<year>|<year>-<2 digits>-<2 digits>|<year>}",
    "{|order |invoice |ISBN |total }{<5 digits>|<8 digits>|<10 digits>|<16 digits>|<3 digits>,<3 digits>.<2 digits>}",
    "{pages|from|in} {<2 digits>-<3 digits>|<year>-<year>|<2 digits>:<2 digits>|<3 digits> <Word> <word>|(<year>)}",
    "{the|in|at|by|under the} <Word> <Word>{| <Word>| Street}",
    "{call|name|card|address|phone|dear|born|contact|@} <word>",
    '<word> = "{<40 hex>|<word>}"',
]

_CREDENTIAL_TEMPLATE = (
    "{<20 mixed>|<32 mixed>|<40 mixed>|<32 hex>|<40 hex>|<14 mixed>{/|+|-|_}<24 mixed>}"
)
_SECRET_NAME_TEMPLATE = "{password|passwd|pwd|secret|token|TOKEN|api_key|client_secret|auth|DB_PASSWORD|SECRET_KEY|access_key|passphrase}"
_SECRET_TEMPLATES = [
    _SECRET_NAME_TEMPLATE + "{=|: | = }«secret:" + _CREDENTIAL_TEMPLATE + "»",
    _SECRET_NAME_TEMPLATE + '{=|: | = |": }"«secret:' + _CREDENTIAL_TEMPLATE + '»"',
    '{password|passwd|pwd|DB_PASSWORD}{=|: | = }"«secret:{<10 mixed>|<Word><2 digits>{|!}|<6 mixed>{#|$|@}<4 mixed>}»"',
    "{the password is|my key is|with the token|--password|--token} «secret:{<12 mixed>|<20 mixed>|<32 mixed>}»",
    "{Authorization: |}{Bearer|Basic} «secret:{<32 mixed>|<40 mixed>|eyJ<20 mixed>.eyJ<40 mixed>.<32 mixed>}»",
    "{|use |key }«secret:{ghp_<36 mixed>|sk_live_<24 mixed>|sk-<48 mixed>|xoxb-<12 digits>-<24 mixed>}»",
    "{postgres|mysql|mongodb|https}://<word>:«secret:{<10 mixed>|<16 mixed>}»@<word>.<word>/<word>",
    # Hard negatives: text that resembles a secret but is not.
    _SECRET_NAME_TEMPLATE
    + '{=|: | = }{None|null|""|"changeme"|$<WORD>|os.environ["<WORD>"]|get_<word>()|<word>.<word>}',
    "{commit|checksum:|sha256:|id=|integrity sha512-|etag|build} {<40 hex>|<32 hex>|<8 hex>|<20 mixed>|<40 mixed>}",
    "{|id: |uuid=}<8 hex>-<4 hex>-<4 hex>-<4 hex>-<12 hex>",
    "{the|a|your|each} {password|secret|token|key} {is |}<word>",
    "{|order |+<1 digits> (<3 digits>) }{<16 digits>|<3 digits>-<4 digits>|<byte>.<byte>.<byte>.<byte>}",
    "{<word>.<2 digits>@|https://}<word><1 digits>.<word>.com{|/<word>/<12 mixed>}",
    "{<word><Word><Word><Word>|<word><word><word><word>|<WORD><WORD><WORD>}",
]

_ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "capitals": string.ascii_uppercase,
    "mixed": string.ascii_letters + string.digits,
}
_FUNCTION_WORDS = "a and are as at by de der die el for from in is it la le me my no of on que that the to und was with".split()
# Context lines placed before and after an example in non-prose files.
_FILE_CONTEXT_TEMPLATES = {
    "app.env": "{<WORD>=<word>|<word>: <4 digits>|<word>_<word> = true|# <word> <word>}",
    "main.py": "{<word> = <word>(<word>, <2 digits>)|def <word>(<word>):|return <word>.<word>();}",
    "packages.lock": "{<word> <1 digits>.<2 digits> <40 mixed>|<word>: <40 hex>}",
}


def generate_pii_examples(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate labelled sentences that contain either PII or a hard negative."""
    return _generate_examples(spark, _PII_TEMPLATES, [None], count, seed)


def generate_secret_examples(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate labelled prose, config and code snippets that contain either a secret or a hard negative."""
    return _generate_examples(
        spark,
        _SECRET_TEMPLATES,
        ["notes.md"] * 3 + list(_FILE_CONTEXT_TEMPLATES),
        count,
        seed,
    )


def _generate_examples(
    spark: SparkSession,
    templates: Sequence[str],
    file_names: Sequence[str | None],
    count: int,
    seed: int,
) -> DataFrame:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        file_name = rng.choice(file_names)
        if file_name in _FILE_CONTEXT_TEMPLATES:
            markup = _fill_template(
                "\n".join(
                    [
                        _FILE_CONTEXT_TEMPLATES[file_name],
                        rng.choice(templates),
                        _FILE_CONTEXT_TEMPLATES[file_name],
                    ]
                ),
                rng,
            )
        else:
            markup = _embed_in_prose(_fill_template(rng.choice(templates), rng), rng)
        rows.append((rng.choice([file_name, None]), *_parse_span_markup(markup)))
    return create_literal_df(spark, rows, SCHEMA)


def _random_word(chance: random.Random) -> str:
    alphabet = chance.choice([string.ascii_lowercase] * 3 + ["aeiounrstéñü", "abcdeft"])
    return "".join(
        chance.choices(
            alphabet,
            k=chance.choice(
                [2, 3, 4, 4, 5, 5, 6, 6, 7, 8, 9, 10, 11, 12, 14, 16, 19, 22]
            ),
        )
    )


_PLACEHOLDER_GENERATORS: dict[str, Callable[[random.Random], str]] = {
    "word": _random_word,
    "Word": lambda chance: _random_word(chance).title(),
    "WORD": lambda chance: _random_word(chance).upper(),
    "byte": lambda chance: str(chance.randrange(256)),
    "year": lambda chance: str(chance.randrange(1940, 2030)),
}


def _fill_template(template: str, chance: random.Random) -> str:
    while "{" in template:
        template = re.sub(
            r"\{([^{}]*)\}", lambda match: chance.choice(match[1].split("|")), template
        )
    template = re.sub(
        r"<(\d+) (\w+)>",
        lambda match: "".join(chance.choices(_ALPHABETS[match[2]], k=int(match[1]))),
        template,
    )
    return re.sub(
        r"<(\w+)>", lambda match: _PLACEHOLDER_GENERATORS[match[1]](chance), template
    )


def _embed_in_prose(phrase: str, chance: random.Random) -> str:
    """Insert the phrase among random words, occasionally adding noise to mimic scraped text."""
    noise = chance.choice([""] * 20 + ["!!", " |", "###", "***", "$$$", "%%%", "&&&"])
    words = []
    for _ in range(chance.choice([0, 2, 4, 6, 10, 20, 30])):
        word = (
            chance.choice(_FUNCTION_WORDS)
            if chance.random() < 0.3
            else _random_word(chance)
        )
        apply_case = (
            str.upper
            if noise == "!!"
            else chance.choice([str.lower, str.lower, str.title])
        )
        words += [
            apply_case(word) + chance.choice([""] * 7 + [",", ".", ".", ".\n"])
        ] * chance.choice([1] * 30 + [7])
    words.insert(chance.randint(0, len(words)), phrase)
    return " ".join(word + noise for word in words).replace("\n ", "\n")


def _parse_span_markup(markup: str) -> tuple[str, list[dict]]:
    text, spans = "", []
    for prefix, kind, value in re.findall("([^«]*)(?:«(\\w+):([^»]*)»)?", markup):
        text += prefix + value
        if kind:
            spans.append(
                {"kind": kind, "start": len(text) - len(value), "end": len(text)}
            )
    return text, spans
