"""Small synthetic corpora and reference implementations shared by several tests."""

import math
import random
import re

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = {
    code_point: code_point + 32 for code_point in range(ord("A"), ord("Z") + 1)
}

# Column names the operators use internally, added to inputs to check that collisions are harmless.
CONFLICTING_COLUMNS = (
    "ids start length tie part rank kept n_words cohort fingerprint size set_id key digest prefix "
    "component_id word count row_id held_out findings host rule verdict speaker document "
    "vector block position piece phrase shard whitened n_links"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "Two  words",
    "It's what we'd've said, isn't it?!  'Twas 1234.5%\n\n\nTHE END.\r\n",
    "naïve café cafe\u0301 ΟΔΟΣ İstanbul ß ǅ 日本語のテキスト 🙂🙂 \u200b\ufeff",
    "a\u00a0 b \u00a0c\u2003\u2003d\x85e\x1cf \x00 g \u0301h é é  é\n é",
    "a <|endoftext|>  <|endoftext|>b\n <|startoftext|>. <|ENDOFTEXT|> <|endof",
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "ab" * 20_000,
    "la " * 30_000,
]

INVALID_VECTORS = [
    None,
    *([invalid, *[1.0] * 7] for invalid in (None, math.nan, math.inf, -math.inf)),
]


def split_words(text, lower=False):
    return WORD_PATTERN.findall(
        (text or "").translate(ASCII_LOWERCASE_TABLE) if lower else text or ""
    )


def generate_text(seed, length=120):
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = "ka lo mi ten ur sa bri on el tu va nor".split()
    words = []
    for _ in range(length):
        is_frequent = rng.random() < 0.3
        word = "".join(
            rng.choices(syllables, k=1 if is_frequent else rng.randint(2, 4))
        )
        if not words or words[-1].endswith((". ", "\n")):
            word = word.capitalize()
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0])
    return "".join(words).rstrip()


def awkward_rows():
    """Return (doc_id, text) rows with null, negative, extreme and duplicate ids and a duplicate row."""
    rows = [(3 * index - 9, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + seed, generate_text(seed, 40 + 90 * seed)) for seed in range(8)]
    rows += [
        (None, generate_text(20)),
        (None, None),
        (2**63 - 1, generate_text(21)),
        (-(2**63), generate_text(1, 130)),
    ]
    rows += [
        (500, generate_text(22)),
        (500, generate_text(22)),
        (501, generate_text(23)),
        (501, generate_text(24)),
    ]
    random.Random(0).shuffle(rows)
    return rows


def documents(spark, rows, partitions=3):
    """Create a DataFrame of (doc_id, text[, lang, source]) rows, plus conflicting columns."""
    rows = [(*row, None, None)[:4] for row in rows]
    rdd = spark.sparkContext.parallelize(rows, partitions)
    schema = "doc_id long, text string, lang string, source string"
    return with_clashes(spark.createDataFrame(rdd, schema))


def clustered_vectors(count, dimensions, seed=0):
    """Generate clustered vectors with varied norms and cosine similarities above and below 0.95."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // 10, dimensions))
    vectors = rng.choice(centres, count) + rng.normal(0, 0.25, (count, dimensions))
    return vectors * rng.uniform(0.1, 9, (count, 1))


def embeddings(spark, rows, partitions=3):
    """Create a DataFrame of (vec_id, embedding) rows, plus conflicting columns."""
    rdd = spark.sparkContext.parallelize(rows, partitions)
    return with_clashes(
        spark.createDataFrame(rdd, "vec_id long, embedding array<double>")
    )


def with_clashes(df):
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b c"])
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(edges):
    """Map each vertex in the edge list to the smallest vertex in its connected component."""
    labels = {vertex: vertex for edge in edges for vertex in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
