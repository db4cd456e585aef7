"""Helpers for building small test corpora. All generated words and texts are synthetic."""

import random
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from airledger.llm.tokens import resolve_tokenizer_path
from airledger.sources.inputs import input_path
from tests.building import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row result score kept salt token content size label group root document ids origin a.b".split()


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text with twelve words per sentence and four sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    separators = (
        ".\n" if position % 48 == 0 else ". " if position % 12 == 0 else " "
        for position in range(1, n_words)
    )
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank, very long and non-ASCII texts, duplicate rows and duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "É é 漢字 🙂 a\x00b   İß <|endoftext|> x́  y\n\n"),
        (6, prose(6, 120_000)),
        (7, prose(7, 60)),
        (7, prose(7, 60)),
        (8, prose(8, 70)),
        (8, prose(9, 70)),
        (None, prose(10, 80)),
        (-(2**62), "x" * 3000),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def encode_texts(texts: list[str | None], tokenizer_name: str) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token id."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def read_sample_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(input_path(data_dir, name))


def read_sample_rows(data_dir: str) -> list[tuple]:
    return list(
        read_sample_table(data_dir, "documents")[["doc_id", "text"]].itertuples(
            index=False, name=None
        )
    )
