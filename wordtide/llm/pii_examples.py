"""Synthetic training data for the PII tagger, for teams without labelled data of their own.

No real PII is used: all names, addresses and credentials are random letters and digits.
"""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template syntax: <a|b> is a choice, # a digit, {name} a random value, and «kind:...» a labelled span.
_PII_TEMPLATES = (
    "<Mr|Mrs|Ms|Dr|Prof|Sr|Sra>. «name:{Word}< {Word}|>»",
    "<Herr|Frau|Monsieur|Madame|Señor|Señora|Dear> «name:{Word} {Word}»",
    "<My|my|Her|His|their> name is «name:{Word}< {Word}| {Word}|>»",
    "<Name|Patient|Customer|Contact>: «name:{Word} {Word}»",
    "<|lives at |Address: >«address:<#|##|###|####> {Word} <Street|Avenue|Road|Lane|Drive|Boulevard>»",
    "<|mail |Email: >«email:{word}<|.{word}|.##|_#>@<{word}|{word}#|{word}#.{word}>.<com|org|net|de>»",
    "«email:{word}<|.{word}> <[at]|(at)> {word} <[dot]|(dot)> <com|org|net>»",
    "<|call |Phone: |Tel. >«phone:<(###) ###-####|###-###-####|###.###.####>»",
    "<call|Phone:|Tel.|Fax:> «phone:<0## #### ####|0### ######|###-####>»",
    "«phone:+<# (###) ###-####|## ## #### ####|##-###-#######>»",
    "<|host |from >«ip:<##|1##>.<#|##|1##>.<#|##|1##>.<#|##|1##>»",
    "<card|Card:|Visa|Amex> «card:<################|#### #### #### ####|#### ###### #####>»",
    "<|SSN |SSN: >«national_id:###-##-####»",
    "<born on|born|DOB:|Birthday:> «birth_date:<##/##/19##|19##-##-##|##.##.19##>»",
    "<password|passwd|secret|token|api_key><=| = |: >«secret:<{hex}|{hex}|{key}>»",
    '<password|secret|token|api_key>< = |=|: >"«secret:<{hex}|{hex}|{key}>»"',
    "«secret:AKIA{KEY}»",
)

# Hard negatives: text that resembles PII but is not.
_NON_PII_TEMPLATES = (
    "<{Word} {Word}|{Word} {Word} {Word}|{WORD}|{WORD} {WORD} {WORD}|{Word}: {Word} {Word}|{WORD} {Word} {Word}>",
    "<{Word}|{word}|In|De|La|Er|Es|Der|Die|The>. {Word} {Word}",
    "<Version|version|release|section> <#|#.#|#.#.#|#.##.#>",
    "<Copyright|©|Copyright (c)|in|since> <19##|20##|20##-20##>< {Word}| {Word} {Word}|>",
    "<on|Date:|until|updated> <##/##/20##|20##-##-##|##.##.20##>",
    "<#|##|###|####|#####|#,###|##.#%|$##.##|##:##|##-##|###-###|(###)|(20##)|[#]>< {Word}| {Word} {Word}||>",
    "<### ### ####|## #### ##|#### #### ###|##### ## ######|########|################|############>",
    "<|commit |id |sha |{word}=|{word} = ><{hex}|{key}|{word}|##>",
    "<{noise}|{noise} {noise}|{noise} {noise} {noise}|{key} {key}>",
    "<https://{word}.com/{word}|www.{word}.org|{word}.txt|{word}_{word}|{word}-{word}|@{word}|{word}...>",
    '<"{word} {word}"|"{Word}"|({word})|[{word}]|{word}: {word}|{word} = "{word}">',
    "<the|a|your|The> <password|secret|token|name|card|street|call|host|patient|dot|mail>< is| at|>",
)
_COMMON_WORDS = (
    "the of and to in is it at on for a de la le el que en un der die das und".split()
)


def generate_training_examples(
    spark: SparkSession, lines: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ``spans`` that mix random words, synthetic PII and hard negatives."""
    rng = Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(lines)], schema)
    )


def _generate_example(rng: Random) -> dict:
    templates = [
        rng.choice(_PII_TEMPLATES),
        *rng.choices(_NON_PII_TEMPLATES, k=2),
        *(_generate_filler_text(rng) for _ in range(3)),
    ]
    template = " ".join(rng.sample(templates, rng.randint(1, len(templates))))
    text, spans = "", []
    for plain_part, kind, pii_part in re.findall(
        "([^«]*)(?:«(\\w+):([^»]*)»)?", template + rng.choice(["", "."])
    ):
        text += _fill_template(plain_part, rng)
        if kind:
            start = len(text)
            text = text + _fill_template(pii_part, rng)
            spans.append({"kind": kind, "start": start, "end": len(text)})
    return {"text": text, "spans": spans}


def _generate_filler_text(rng: Random) -> str:
    templates = (
        ["{word}"] * 5
        + rng.choices(_COMMON_WORDS, k=3)
        + ["{word},", "{word}.", "{word}. {Word}", "{Word}"]
    )
    repeated_words = [rng.choice(_COMMON_WORDS)] * rng.choice([0] * 9 + [8])
    return " ".join(rng.choices(templates, k=rng.randint(1, 5)) + repeated_words)


def _fill_template(template: str, rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_word() -> str:
        return random_string(ascii_lowercase + "éñü", 1, rng.choice([6, 10, 10, 24]))

    generators = {
        "#": lambda: random_string(digits, 1, 1),
        "{word}": random_word,
        "{Word}": lambda: random_word().capitalize(),
        "{WORD}": lambda: random_word().upper(),
        "{hex}": lambda: random_string(digits + "abcdef", 12, 44),
        "{key}": lambda: random_string(ascii_letters + digits, 8, 32),
        "{KEY}": lambda: random_string(ascii_uppercase + digits, 16, 16),
        "{noise}": lambda: random_string(
            punctuation + rng.choice(["", digits, ascii_letters]), 1, 12
        ),
    }
    variant = re.sub(
        "<([^>]*)>", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(r"#|\{\w+\}", lambda match: generators[match[0]](), variant)
