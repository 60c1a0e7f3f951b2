"""Builders for small test corpora. All languages and texts, including the low-quality ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Each synthetic language has its own syllables and a few stop words.
LANGUAGES = {
    "north": ("sk vald orm bjø rn ulf gar dr".split(), "og at en til".split()),
    "south": ("ma li so ré na vo ce pi".split(), "la de um que".split()),
    "east": ("жи ва ро ска мо ле ну ты".split(), "и на не по".split()),
}

# Intermediate and output column names that could collide with columns already in the input.
CONFLICTING_COLUMN_NAMES = (
    *"row row_key serial size node component kept count key position range origin ids length start".split(),
    *"rank score shard slot number part digest value id code _salt _ways".split(),
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00",
    "1234 ?!",
    "Ünï\u00a0cöde 漢字 🙂 e\u0301",
    "x" * 40_000,
)


def prose(chance: random.Random, words: int, language: str = "south") -> str:
    syllables, stop_words = LANGUAGES[language]
    generated_words, starts_sentence = [], True
    for _ in range(words):
        is_stop_word = chance.random() < 0.3
        word = (
            chance.choice(stop_words)
            if is_stop_word
            else "".join(chance.choices(syllables, k=chance.randint(2, 4)))
        )
        word = word.capitalize() if starts_sentence else word
        starts_sentence = chance.random() < 0.1
        generated_words.append(word + "." * starts_sentence)
    return " ".join(generated_words)


def junk(chance: random.Random, words: int, language: str = "south") -> str:
    clean_words = prose(chance, words, language).split()
    variants = (
        " ".join(word + chance.choice("#$%&*") * 3 for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words[:15] * (words // 15)),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(word for word in clean_words[:6] for _ in range(words // 6)),
    )
    return chance.choice(variants)


def replace_random_words(
    chance: random.Random, text: str, num_replacements: int
) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with unique words."""
    words = text.split()
    for index in chance.sample(range(len(words)), num_replacements):
        words[index] = f"w{chance.getrandbits(48):x}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **extra_columns: pa.Array,
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and a column for each conflicting name."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return create_df_with_conflicting_columns(spark, columns)


def create_df_with_conflicting_columns(
    spark: SparkSession, columns: dict[str, pa.Array]
) -> DataFrame:
    sentinel_values = pa.array(
        ["mine"] * len(next(iter(columns.values()))), pa.string()
    )
    conflicting_columns = {
        name: sentinel_values
        for name in CONFLICTING_COLUMN_NAMES
        if name not in columns
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(3)


def make_edge_case_documents() -> tuple[list[str | None], list[int | None]]:
    """Return texts and ids covering null, empty and very long texts, duplicate rows, a duplicate id and null ids."""
    rng = random.Random(3)
    regular_texts = [prose(rng, rng.randint(1, 400)) for _ in range(30)]
    texts = [*regular_texts, *EDGE_CASE_TEXTS, prose(rng, 30_000)]
    rows = [*zip(texts, rng.sample(range(-20, 200), len(texts)), strict=True)]
    rows += [
        rows[0],
        rows[0],
        rows[-1],
        ("another text", rows[1][1]),
        ("without an id", None),
        (regular_texts[2], None),
    ]
    return [text for text, _ in rows], [doc_id for _, doc_id in rows]
