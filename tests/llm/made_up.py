"""Synthetic test documents."""

import random
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_VOCABULARY = """
    the of and to in a is that for it as was with be by on not this are or from at which but have
    river garden window morning letter market bridge winter kitchen station forest teacher village
    carried opened followed painted noticed gathered crossed repaired counted watched described
    quiet narrow yellow distant careful ancient gentle heavy bright empty wooden early patient
    harbour engine blanket ladder meadow candle journey island pocket valley library basket story
""".split()

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """
    row own document fingerprint tree line keys stay outcome origin size draw target taken score
    spans hints token_ids variety kept file directory license page host rule verdict token _0
""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length=80):
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=length)) + "."


def create_docs_df(spark, rows):
    records = [Doc(*row)._asdict() for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def create_docs_from_texts(spark, texts):
    return create_docs_df(spark, enumerate(texts))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


EDGE_CASE_DOCS = [
    Doc(1, f"{prose(1)}\n\n{prose(2)}\r\n"),
    Doc(2, None, None, None),
    Doc(3, ""),
    Doc(4, " \t\n\x0b\x0c\r "),
    Doc(None, prose(3)),
    Doc(5, prose(4), source="books"),
    Doc(5, prose(4), source="books"),
    Doc(6, prose(5)),
    Doc(6, prose(6)),
    Doc(-7, "Ünï 한국어 😀 x y \x00 \x1c\x85 İ <|endoftext|> it's", "ko"),
    Doc(8, "\n".join(prose(100 + line, 12) for line in range(3_000))),
    Doc(9, "a" * 60_000 + " " + "7" * 60_000),
    Doc(2**63 - 2, "two words"),
]
