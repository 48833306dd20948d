"""Generate synthetic training examples for the PII detector, for teams without labelled data.

Real PII is rarely available for training. The usual substitute is to insert generated identifiers,
along with similar-looking non-PII values (hard negatives), into passages from the target corpus.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    passes_luhn,
)
from tallywatch.llm.text import text_or_empty

PASSAGE_CHARS = 160

# Common formats for each kind. "#" is any digit, "%" a digit from 2 to 9, "?" a Luhn check digit;
# NAME is a word, TLD a top-level domain, BYTE a number up to 255 and HEX up to four hex digits.
PII_FORMATS = {
    "email": (
        "NAME@NAME.TLD",
        "NAME.NAME##@NAME#.NAME.TLD",
        "NAME @ NAME.TLD",
        "NAME [at] NAME [dot] TLD",
        "NAME.NAME(at)NAME.TLD",
        "NAME##[at]NAME.NAME.TLD",
        "NAME (at) NAME (dot) TLD",
        "NAME at NAME dot TLD",
        "NAME.## at NAME# dot NAME dot TLD",
        "NAME dot NAME at NAME dot TLD",
    ),
    "ip": (
        "BYTE.BYTE.BYTE.BYTE",
        "BYTE[.]BYTE[.]BYTE[.]BYTE",
        "BYTE.BYTE.BYTE[.]BYTE",
        "2###:HEX:HEX:HEX:HEX:HEX:HEX:HEX",
        "2###:HEX::HEX",
        "fe80::HEX:HEX:HEX",
    ),
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "4###.####.####.###?",
        "5###.####.####.###?",
        "37## ###### ####?",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+%# ## #######",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%#/#######",
        "00%# ### ######",
    ),
}
# Formats that count as PII only after a context keyword, such as mistyped card numbers.
CONTEXT_DEPENDENT_FORMATS = {
    "email": ("NAME at NAME.TLD",),
    "card": ("4### #### #### ####", "5###############"),
    "phone": ("%#########", "%##-####", "%## ### ###"),
}
# Hard negatives: dates, amounts, product numbers, versions, times, etc.
NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "20##-0%-2# 1#:2#:3#",
    "19##-20##",
    "19## 19## 20## 20##",
    "% ### ###",
    "%## ### ###",
    "%####.##",
    "#.########",
    "%#.###### %#.######",
    "## ## ## ## ## ## ##",
    "BYTE BYTE BYTE BYTE BYTE",
    "978-#-###-#####-#",
    "%######",
    "%##-####",
    "1#########",
    "%#########",
    "#############",
    "################",
    "#### #### #### ####",
    "###-#######-#######",
    "HEXa########bHEX",
    "#.#.%##.%##",
    "1#:2#:3#",
    "a#:#b:##:c#:##:#d",
    "NAME at NAME.TLD",
    "NAME at www.NAME.TLD/NAME",
    "NAME at #.##",
    "NAME @ ##.##",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "info", "de", "fr", "es")


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled examples (``text``, ``spans``) for ``fit_detector``.

    Samples up to ``sample_size`` documents by hash and takes one passage from each. Every example
    inserts a generated value into one of these passages, or into an empty one if ``docs`` is empty.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    text = text_or_empty()
    start = (
        F.pmod(doc_hash, F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    passage = F.make_valid_utf8(F.substring(text, start, PASSAGE_CHARS))
    sample_df = docs.select(doc_hash.alias("draw"), passage.alias("passage")).sort(
        "draw", "passage"
    )
    passages = [row.passage for row in sample_df.take(sample_size)] or [""]
    rng = random.Random(seed)
    examples = [_generate_example(rng.choice(passages), rng) for _ in range(count)]
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    schema = pa.schema([("text", pa.string()), ("spans", pa.list_(span_type))])
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(examples, schema))


def _generate_example(passage: str, rng: random.Random) -> dict:
    random_value = rng.random()
    if random_value < 0.5:
        kind = None
        formats = NON_PII_FORMATS
        has_keyword = rng.random() < 0.4
    elif random_value < 0.9:
        kind, formats = rng.choice(list(PII_FORMATS.items()))
        has_keyword = rng.random() < 0.5
    else:
        (kind, formats), has_keyword = (
            rng.choice(list(CONTEXT_DEPENDENT_FORMATS.items())),
            True,
        )
    keyword_prefix = rng.choice(
        CONTEXT_KEYWORDS.get(kind, NON_PII_KEYWORDS)
    ) + rng.choice((" ", ": ", " is ", " number "))
    words = passage.split(" ")
    insert_index = rng.randint(0, len(words))
    before = " ".join([*words[:insert_index], keyword_prefix if has_keyword else ""])
    value = _fill_template(rng.choice(formats), rng)
    after = " ".join([rng.choice(("", "", ".", ",")), *words[insert_index:]])
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before + value)}]
        if kind
        else []
    )
    return {"text": before + value + after, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "%": lambda: rng.randint(2, 9),
        "BYTE": lambda: rng.randint(0, 255),
        "HEX": lambda: f"{rng.getrandbits(rng.choice((4, 12, 16))):x}",
        "TLD": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "NAME": lambda: "".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))
        ),
    }
    value = re.sub(
        "|".join(generators), lambda match: str(generators[match[0]]()), template
    )
    candidates = (value.replace("?", digit) for digit in string.digits)
    return next(
        (
            candidate
            for candidate in candidates
            if passes_luhn(re.sub(r"\D", "", candidate))
        ),
        value,
    )
