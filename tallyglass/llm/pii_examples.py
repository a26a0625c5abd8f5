"""Generate labelled PII examples for an unlabelled corpus by inserting synthetic entities into its text.

All values are randomly generated from the templates below, so none come from real people. Hard
negatives, such as dates, versions and numbers that fail the Luhn check, are inserted without a label.
"""

import re
from functools import partial
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, substring

from tallyglass.llm.batches import make_row_udf
from tallyglass.llm.documents import hash_to_unit_interval, sanitized_text
from tallyglass.llm.pii_features import STREETS, TITLES
from tallyglass.llm.pii_patterns import Span, luhn_sum

# Template syntax: # is a random digit, {name} is a placeholder, and < and > delimit the entity.
_PII_TEMPLATES = {
    "email": (
        "<{mailbox}@{host}>",
        "mailto:<{mailbox}@{host}>",
        "<{mailbox} [at] {word} [dot] {domain}>",
        "<{mailbox}[at]{host}>",
    ),
    "ip": (
        "<{octet}.{octet}.{octet}.{octet}>",
        "host <{octet}.{octet}.{octet}.{octet}>",
        "<{octet}.{octet}.{octet}.{octet}>:####",
        "<{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}>",
    ),
    "card": ("<{card}>", "<{card}>", "<{grouped_card}>", "card <{grouped_card}>"),
    "phone": (
        "<+# (###) ###-####>",
        "<+## (##) #####-####>",
        "<+## ## #### ####>",
        "<+#-###-###-####>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "tel: <0### #######>",
    ),
    "id": (
        "<###-##-####>",
        "SSN <###-##-####>",
        "<###.###.###-##>",
        "CPF <###########>",
    ),
    "secret": (
        '{credential} = "<{any_key}>"',
        "{credential}: <{any_key}>",
        "{credential}=<{any_key}>",
        "Bearer <{key}>",
        "Bearer <{letter_key}>",
        "password: <{word}{word}{word}>",
    ),
    "name": (
        "{title} <{Word} {Word}>",
        "{title}. <{Word} {Word}>",
        "{title}. <{Word}>",
        "name is <{Word} {Word}>",
        "name: <{Word} {Word}>",
        "Name: <{Word} {Word}>",
    ),
    "address": ("<{number} {Word} {street}>", "<{number} {Word} {Word} {street}>"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{not_a_card}",
    "{not_a_card}",
    "{not_a_card}",
    "{grouped_not_a_card}",
    "order ############",
    "ISBN 978-#-####-####-#",
    "20##-0#-1#",
    "1#.0#.20##",
    "1#:0#:0#",
    "19##-20##",
    "(19##)",
    "{Word}, Version #.#",
    "{Word} {Word}, version #",
    "v#.##.#",
    "3##.{octet}.9##.{octet}",
    "$#,###.##",
    "+#.#%",
    "{number}",
    "[{number}]",
    "{number} {Word} {Word}",
    "{number} {Word} {Word} {Word}",
    "{Word} {Word}",
    "commit {hex40}",
    "{hex40}",
    '{word} = "{word}"',
    "@{word}",
    "{word}{word}{word}{word}",
    "{Word}: {word}{word}",
    "{Word}: {Word} {Word}",
    "{credential} {word}",
)
_PLACEHOLDER_CHOICES = {
    "any_key": ("{key}", "{letter_key}"),
    "credential": ("token", "TOKEN", "password", "secret", "key", "api_key"),
    "domain": ("com", "org", "net", "de", "co.uk"),
    "host": ("{word}.{domain}", "{word}.{word}.{domain}", "{word}#.{word}.{domain}"),
    "mailbox": ("{word}", "{word}.{word}", "{word}.##", "{word}##", "{Word}_{word}"),
    "street": STREETS,
    "title": TITLES,
}
_PLACEHOLDER_PATTERN = re.compile(r"#|\{(\w+)\}")
_EXCERPT_LENGTH = 400
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_EXAMPLE_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def generate_synthetic_examples(
    docs: DataFrame, *, count: int = 4000, excerpts: int = 1000
) -> DataFrame:
    """Generate `count` short (`text`, `spans`) rows, sampling context from at most `excerpts` documents."""
    texts_df = docs.select(
        sanitized_text(), hash_to_unit_interval("doc_id", "text").alias("lot")
    )
    start = (
        pmod(F.hash("lot"), greatest(F.length("text") - _EXCERPT_LENGTH, lit(1))) + 1
    )
    sample_df = (
        texts_df.select("lot", substring("text", start, _EXCERPT_LENGTH))
        .orderBy("lot")
        .limit(excerpts)
    )
    # Drop words that could be real PII, since they would appear in the examples unlabelled.
    prose = [
        w
        for _, text in sample_df.collect()
        for w in text.split()
        if not re.search(r"[\d@=]", w)
    ]
    example = make_row_udf(partial(_generate_example, prose=prose), _EXAMPLE_TYPE)(
        "id"
    ).alias("example")
    return docs.sparkSession.range(0, count, 1, 1).select(example).select("example.*")


def _generate_example(number: int, prose: list[str]) -> tuple[str, list[Span]]:
    rng = Random(number)

    def sample_context() -> str:
        offset = rng.randrange(len(prose) + 1)
        length = rng.choice((0, 1, 3, 4, 5))
        words = prose[offset : offset + length] or [
            _random_word(rng) for _ in range(length)
        ]
        return "".join(word + rng.choice("       \n") for word in words)

    text, spans = sample_context(), []
    for _ in range(rng.choice((1, 2))):
        kind = rng.choice([*_PII_TEMPLATES, *[None] * 6])
        rendered = _fill_template(
            rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES)), rng
        )
        if kind:
            start = rendered.index("<")
            end = rendered.index(">") - 1
            spans.append(Span(kind, len(text) + start, len(text) + end))
        separator = rng.choice((" ", " ", " ", " ", ". ", ", ", "! ", "* ", "\n"))
        text += re.sub("[<>]", "", rendered) + separator + sample_context()
    return text, spans


def _fill_template(template: str, rng: Random) -> str:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def fill_placeholder(placeholder: re.Match) -> str:
        match name := placeholder[1]:
            case None:
                return rng.choice(digits)
            case "word":
                return _random_word(rng)
            case "Word":
                return _random_word(rng).title()
            case "number":
                return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
            case "octet":
                return str(rng.randrange(rng.choice((10, 100, 256, 256))))
            case "hex4" | "hex40":
                return random_string(digits + "abcdef", int(name[3:]))
            case "key" | "letter_key":
                letters = rng.choice(
                    ("abcdef", ascii_lowercase, ascii_uppercase, ascii_letters)
                )
                return random_string(
                    digits * (name == "key") + letters, rng.randint(20, 64)
                )
            case "card" | "not_a_card":
                payload = random_string(digits, rng.choice((14, 15, 15, 15, 18)))
                checksum_error = 0 if name == "card" else rng.randint(1, 9)
                return payload + str((checksum_error - luhn_sum(payload + "0")) % 10)
            case "grouped_card" | "grouped_not_a_card":
                ungrouped = _fill_template(f"{{{name.removeprefix('grouped_')}}}", rng)
                return rng.choice(" -").join(re.findall(".{1,4}", ungrouped))
        return _fill_template(rng.choice(_PLACEHOLDER_CHOICES[name]), rng)

    return _PLACEHOLDER_PATTERN.sub(fill_placeholder, template)


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
