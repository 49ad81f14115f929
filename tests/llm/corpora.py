"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row document data value name place digest part size shard slot block draw origin budget "
    "n_tokens epoch score sketch words ids id position piece label group node payload offset kept "
    "removed covered count layout nodes site prediction lang_pred"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random text in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    syllables = "ba ke di mo ru sa te li no fu ga pe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, generate_text(1, 90)),
    (None, generate_text(2, 90)),
    (4, generate_text(2, 90)),
    (5, generate_text(3, 120)),
    (5, generate_text(3, 120)),
    (6, generate_text(4, 80)),
    (6, generate_text(5, 80)),
    (-7, "ÉÀ straße 漢字 🙂\x00   end"),
    (2**62 + 1, generate_text(6, 30_000)),
    (8, "z" * 5000),
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
):
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: lit("extra") for name in [*CLASHING_COLUMNS, "dotted.name"]}
    return spark.createDataFrame(rows, schema).repartition(3).withColumns(extra_columns)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, using a null-safe sort order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InArrow", "InPandas"))
