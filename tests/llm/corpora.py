"""Small corpora. All texts here, the junk and the personal data too, are made up for the tests."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.tables import create_small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "ka ri sto vel na gor mi tek ul san".split(),
    "south": "lo me chu pa ze bi fa que ño da".split(),
    "east": "жи ла то мор ве ку ра сти но бе".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "123 456 !!! ???",
    "no break space and \x00 nul \x1c separator",
    "ÀÉÎ İSTANBUL ΟΔΟΣ é \U0001f697\U0001f697 漢字かな",
]


def prose(seed: int, words: int = 80, lang: str = "north") -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    ]
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in tokens)


def make_low_quality_text(seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = prose(seed).split()
    variants = [
        (f"{word.upper()}!!" for word in words),
        (f"{word}#$%" for word in words),
        words[:1] * len(words),
    ]
    return " ".join(variants[seed % 3])


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, numbered from 0 unless ``ids`` is given."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts))
    return create_small_table(spark, rows, "doc_id long, text string")


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    return create_small_table(spark, list(enumerate(values)), "doc_id long, label int")


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
