"""Helpers for generating synthetic text in artificial languages and building test tables."""

import random

import duckdb

from footfall.sources.literals import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "north": "sk br ing or the wh and st ould ight ea".split(),
    "south": "la ci ón ñe que ado mi os rí ba go".split(),
    "east": "ко на ст ры ли щи за бо ве ть мя".split(),
}


def words(rng: random.Random, n_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    remaining = words(rng, n_words, language)
    sentences = []
    while remaining:
        length = rng.randint(4, 14)
        sentences.append(" ".join(remaining[:length]).capitalize() + ".")
        remaining = remaining[length:]
    return " ".join(sentences)


def table(spark, rows, schema=DOCUMENTS_SCHEMA, clashing=()):
    """Create a DataFrame with an extra string column per name in ``clashing``, to test column name collisions."""
    extra_ddl = "".join(f", `{name}` string" for name in clashing)
    return create_local_dataframe(
        spark, [(*row, *clashing) for row in rows], schema + extra_ddl
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()
