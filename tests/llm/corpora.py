"""Small test corpora. All prose here is synthetic, built from invented words."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ta ré vo ßi wen dor pil ask ur ñe fay".split()
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that the operators use internally.
CLASHING_NAMES = """
    row word bits passes count hash content keep_id group_size kept score predicted size target
    copies rate lane lot length ids piece start offset sequence_id n_tokens n_words n_shingles
    component_id tokens matches spans fold book bucket parcel toxic id vector root n_links
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÄÖÜ İ ΟΔΟΣ é J̌ 字字 😀😀 \x00\x1c   \u0085 a  b",
    "it's 'll <|endoftext|> x<|startoftext|>.<|ENDOFTEXT|>  3.14, ok?!  \n\n end ",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, some of which occur frequently."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(3, 12))
        sentence = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        ]
        sentences.append(" ".join(sentence).replace("ka", "Ka", 1) + rng.choice(".,!"))
        num_words -= length
    return " ".join(sentences)


def make_edge_case_rows(*texts: str) -> list[tuple[int | None, str | None]]:
    """Build rows from ``texts`` plus edge cases, a very long text, a duplicate and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 60_000)]))
    return [
        *rows,
        (-(2**62), generate_text(-2, 9)),
        rows[0],
        (None, generate_text(-3, 9)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, source])`` rows, adding metadata and clashing columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    metadata = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return with_clashing_columns(
        spark.createDataFrame(table).repartition(3).withColumns(metadata)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CLASHING_NAMES, F.create_map(F.lit("a"), F.lit("clash")))
    )


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def plain_words_of(text: str | None) -> list[str]:
    return words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def find_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
