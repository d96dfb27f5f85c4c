"""Helpers for building small test corpora. All words are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from keyturn.llm.definitions import get_definition_sql


class Writer:
    """Generate deterministic synthetic text from a vocabulary of three-syllable words."""

    def __init__(
        self, seed: int = 0, syllables: str = "ka lo mi ru te sa no vi de pu"
    ) -> None:
        self.random = Random(seed)
        self.vocabulary = [
            "".join(parts) for parts in product(syllables.split(), repeat=3)
        ]

    def words(self, n_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, k=n_words)

    def sentence(self, n_words: int = 8) -> str:
        return " ".join(self.words(n_words)).capitalize() + "."

    def paragraph(self, n_sentences: int = 5) -> str:
        return " ".join(
            self.sentence(self.random.randint(7, 12)) for _ in range(n_sentences)
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.words(1)[0]
        return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_ordered(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect(config={"threads": 2}) as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(get_definition_sql(name)).fetchall()
