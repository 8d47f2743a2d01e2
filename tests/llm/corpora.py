"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa

LONG_DOC_WORD_COUNT = 250_000
# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "key",
    "place",
    "score",
    "label",
    "count",
    "digest",
    "kept",
    "found",
    "token_ids",
    "_salt",
    "_scatter",
    "a.b`c",
]
_SYLLABLES = "ba ko ri mu te sa ne vi po du fe gi"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(seed: int, count: int, syllables: str = _SYLLABLES) -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(seed, count))


def replace_random_words(original: list[str], seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    positions = set(random.Random(seed).sample(range(len(original)), num_edits))
    return " ".join(
        f"x{seed}y{i}" if i in positions else word for i, word in enumerate(original)
    )


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))


def shingles(tokens: list[str], width: int = 5) -> set[tuple]:
    """Return all ``width``-word shingles. A shorter, non-empty input forms a single shingle."""
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def table(spark, rows, schema: str):
    """Create a DataFrame from ``rows`` with at most two partitions."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns) if rows else [], schema).coalesce(2)


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with IDs starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by the first column, nulls last, then by the remaining columns."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row[1:])))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, generate_text(4, 60)),
    (4, generate_text(4, 60)),
    (5, generate_text(4, 60)),
    (6, generate_text(6, 40)),
    (6, generate_text(7, 40)),
    (None, generate_text(6, 40)),
    (None, generate_text(8, 40)),
    (None, None),
    (-7, "123 !!! \x00 🙂"),
    (2**62 + 1, generate_text(9, LONG_DOC_WORD_COUNT)),
    (8, "z" * 100_000),
]
