"""Small synthetic corpora for tests."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df
from tickertone.llm.tables import SCHEMAS
from tickertone.sources.tables import table_path

_SYLLABLES = "an be ci do en fa go hu in ka lo mi no or pa re si tu ve ür".split()
_STOP_WORDS = "the of and to a in is that".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bin component_id count draw features fingerprint first group identity kept key line load offset
    payload position positions quality rank sequence_id shard slice slot spans stays text_hash turn
    votes words
""".split()


def generate_prose(seed, num_words):
    """Generate random sentences with a realistic proportion of stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() + "." * (i % 12 == 11) for i in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "word",
    "Two WORDS",
    "a a a a",
    "ÄRGER İstanbul ǅ ß 😀 中文字符 \xa0\u2003\u2028 x\x00y\x1c z\x85 ",
    "It's  <|endoftext|> they'll\r\n\r\n  go   ",
    "x" * 50_000,
    generate_prose("long", 30_000),
]

# Edge-case texts and ids: a duplicate row, one id with two texts, null ids, and the bigint limits.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS, start=9_000),
    *[(9_100, generate_prose("twice", 80))] * 2,
    (9_101, generate_prose("one", 80)),
    (9_101, generate_prose("other", 80)),
    (None, generate_prose("nameless", 80)),
    (None, None),
    (-(2**63), generate_prose("lowest", 80)),
    (2**63 - 1, generate_prose("highest", 80)),
]


def documents(spark, rows):
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def write_corpus(output_dir, **tables):
    """Write the corpus tables. Rows may omit trailing columns, and omitted tables are empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def uses_python_worker(df):
    return bool(
        re.search("Python|Pandas|Arrow", df._jdf.queryExecution().simpleString())
    )
